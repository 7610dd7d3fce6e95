"""DuckDB reference queries for the final output of the jobs in `streams`, over the full input."""

from tarry.plans.offsets_sql import OFFSET_RESUME_SCAN
from tarry.plans.shared_sql import (
    ACCEPTED_PINGS,
    DECODED_MESSAGES,
    WATERMARKED_PINGS,
    MESSAGES,
    SAVED_HISTORY,
    VALID_PINGS,
    build_marginal_dwell_sql,
    build_dwell_sql,
    floor_to,
    build_in_order_dwell_sql,
    to_epoch_millis,
    build_visits_sql,
)

_ADMITTED_PINGS = f"""
{VALID_PINGS} AND {to_epoch_millis("received_at")} - event_ms BETWEEN -300000 AND 14400000
"""


def _build_accepted_pings_sql(consumed_sql: str) -> str:
    return f"""
    SELECT * FROM ({DECODED_MESSAGES})
    SEMI JOIN ({consumed_sql}) USING (topic, partition_no, msg_offset)
    WHERE topic = 'page-pings' AND reason IS NULL
    QUALIFY coalesce(max(event_ms) OVER (
        PARTITION BY id, mac ORDER BY {floor_to(to_epoch_millis("appended_at"), 5000)}
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0) - event_ms <= 14400000
    """


DWELL_STREAM_JOB = f"""
SELECT id, mac, stay_ms, max_event_ms FROM ({build_dwell_sql(_build_accepted_pings_sql(MESSAGES))})
"""

RESUMED_DWELL_JOB = f"""
WITH accepted AS ({_build_accepted_pings_sql(OFFSET_RESUME_SCAN)})
SELECT id, mac, stay_ms, messages
FROM ({build_dwell_sql("FROM accepted")})
JOIN (SELECT id, mac, count(*) AS messages FROM accepted GROUP BY ALL) USING (id, mac)
"""

OFFSET_TRACKING_JOB = f"""
SELECT store_key,
    coalesce(until_offset::VARCHAR, store_value) AS store_value,
    until_offset IS NOT NULL AS advanced
FROM offset_store
FULL JOIN (
    SELECT topic || '-' || partition_no AS store_key, max(msg_offset) + 1 AS until_offset
    FROM ({OFFSET_RESUME_SCAN})
    WHERE topic = 'page-pings'
    GROUP BY ALL
) USING (store_key)
"""

PING_INGEST_JOB = f"""
SELECT topic, partition_no, msg_offset, id, mac, mmac, event_ms
FROM ({DECODED_MESSAGES})
WHERE reason IS NULL
"""

DWELL_RESTART_JOB = f"""
SELECT id, mac,
    count(*) FILTER (NOT expired) AS accepted_pings,
    count(*) FILTER (expired) AS expired_pings,
    stay_ms,
    max_event_ms
FROM ({WATERMARKED_PINGS}) JOIN ({build_dwell_sql(ACCEPTED_PINGS)}) USING (id, mac)
GROUP BY ALL
"""

STATE_RESTORE_JOB = f"""
WITH saved AS ({build_dwell_sql(SAVED_HISTORY)}),
judged AS (
    SELECT id, mac, event_ms,
        coalesce(greatest(mark_ms, max_event_ms) - event_ms > 14400000, false) AS too_late
    FROM ({WATERMARKED_PINGS}) LEFT JOIN saved USING (id, mac)
),
together AS (SELECT id, mac, event_ms FROM judged WHERE NOT too_late UNION ALL {SAVED_HISTORY})
SELECT id, mac,
    coalesce(s.stay_ms, 0) + coalesce(t.stay_ms, 0) - coalesce(saved.stay_ms, 0) AS stay_ms,
    t.max_event_ms,
    coalesce(late_count, 0) AS expired_pings,
    s.stay_ms IS NOT NULL AS restored
FROM key_states s
FULL JOIN (
    SELECT id, mac, count(*) FILTER (too_late) AS late_count FROM judged GROUP BY ALL
) USING (id, mac)
LEFT JOIN ({build_dwell_sql("FROM together")}) t USING (id, mac)
LEFT JOIN saved USING (id, mac)
"""

STREAM_STATE_EXPORT = f"""
WITH marks AS (
    SELECT id, mac, coalesce(max(mark_ms), 0) AS mark_ms FROM ({WATERMARKED_PINGS}) GROUP BY ALL
), open_times AS (
    SELECT id, mac, unnest(list_append(range(start_ms, end_ms, 300000), end_ms)) AS event_ms
    FROM ({build_visits_sql(ACCEPTED_PINGS)}) JOIN marks USING (id, mac)
    WHERE end_ms >= mark_ms - 14400000 - 300000
)
SELECT id, mac, list(event_ms ORDER BY event_ms) AS times, stay_ms, max_event_ms AS max_ms,
    visits, accepted_pings, expired_pings
FROM open_times
JOIN ({DWELL_RESTART_JOB}) USING (id, mac)
JOIN (SELECT id, mac, visits FROM ({build_dwell_sql(ACCEPTED_PINGS)})) USING (id, mac)
GROUP BY ALL
"""

EXPIRED_PING_BACKFILL = f"""
SELECT id, mac,
    kept.stay_ms AS streamed_ms,
    whole.distinct_times - kept.distinct_times AS recovered_times,
    whole.stay_ms - kept.stay_ms AS recovered_ms,
    whole.stay_ms
FROM ({build_dwell_sql(ACCEPTED_PINGS)}) kept JOIN ({build_dwell_sql(VALID_PINGS)}) whole USING (id, mac)
WHERE recovered_times > 0
"""

DWELL_STORE_SYNC_JOB = f"""
SELECT store_key,
    coalesce(total::VARCHAR, s.store_value) AS store_value,
    CASE WHEN total IS NULL THEN 'kept' WHEN s.store_value IS NULL THEN 'inserted'
        ELSE 'replaced' END AS action
FROM dwell_store s
FULL JOIN (
    SELECT id || '-' || mac AS store_key, sum(stay_ms) AS total
    FROM ({build_dwell_sql(ACCEPTED_PINGS)})
    GROUP BY ALL
) USING (store_key)
"""

STREAM_DWELL_CHANGES = f"""
SELECT id, mac, batch_id, in_order_ms,
    (rise_ms - in_order_ms)::BIGINT AS compensation_ms,
    (sum(rise_ms) OVER (PARTITION BY id, mac ORDER BY batch_id))::BIGINT AS stay_ms
FROM ({build_in_order_dwell_sql(ACCEPTED_PINGS)})
JOIN (
    SELECT id, mac, arrival AS batch_id, sum(added_ms) AS rise_ms
    FROM ({build_marginal_dwell_sql(ACCEPTED_PINGS)})
    GROUP BY ALL
) USING (id, mac, batch_id)
WHERE rise_ms > 0
"""

STREAM_LONG_STAY_ALERTS = f"""
SELECT id, mac, min(batch_id) AS batch_id, min(stay_ms) AS stay_ms
FROM ({STREAM_DWELL_CHANGES})
WHERE stay_ms >= 1800000
GROUP BY id, mac
"""

STREAM_PAGE_DWELL = f"""
SELECT id, count(DISTINCT mac) AS visitors, count(*) AS visits, sum(length_ms)::BIGINT AS stay_ms
FROM ({build_visits_sql(ACCEPTED_PINGS)})
GROUP BY id
"""

STREAM_PAGE_VISITS = f"""
SELECT id, mac, start_ms, end_ms, length_ms FROM ({build_visits_sql(_ADMITTED_PINGS)})
"""

STREAM_PAGE_TRAFFIC = f"""
SELECT id, window_start_ms,
    count(DISTINCT mac) AS visitors, count(DISTINCT (mac, event_ms)) AS distinct_pings
FROM (
    SELECT *, event_ms - event_ms % 60000 - unnest(range(5)) * 60000 AS window_start_ms
    FROM ({_ADMITTED_PINGS})
)
GROUP BY ALL
"""
