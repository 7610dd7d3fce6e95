"""DuckDB reference queries for the jobs in `upkeep`, over the full input."""

from tarry.plans.shared_sql import (
    ACCEPTED_PINGS,
    DECODED_MESSAGES,
    STORED_NUMBER,
    VALID_PINGS,
    build_marginal_dwell_sql,
    build_dwell_sql,
    floor_to,
    to_epoch_millis,
)

# The new job's batch numbers are shifted so that they all sort after the old job's.
STATE_HANDOVER_JOB = f"""
WITH ends AS (
    SELECT topic, partition_no, max(msg_offset) AS last_offset
    FROM ping_messages
    WHERE appended_at < '2025-03-18 19:00:00'
    GROUP BY ALL
), consumed AS (
    SELECT id, mac, event_ms,
        coalesce(msg_offset <= last_offset, false) AS by_old_job,
        {floor_to(to_epoch_millis("appended_at"), 5000)} + if(by_old_job, 0, 1e17::BIGINT) AS batch
    FROM ({DECODED_MESSAGES}) LEFT JOIN ends USING (topic, partition_no)
    WHERE topic = 'page-pings' AND reason IS NULL
), judged AS (
    SELECT *, coalesce(max(event_ms) OVER (
        PARTITION BY id, mac ORDER BY batch RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0) - event_ms <= 14400000 AS accepted
    FROM consumed
)
SELECT id, mac,
    count(*) FILTER (accepted) AS accepted_pings,
    count(*) FILTER (NOT accepted) AS expired_pings,
    whole.visits,
    whole.stay_ms,
    handed.stay_ms AS handed_ms
FROM judged
JOIN ({build_dwell_sql("FROM judged WHERE accepted")}) whole USING (id, mac)
LEFT JOIN ({build_dwell_sql("FROM judged WHERE accepted AND by_old_job")}) handed USING (id, mac)
GROUP BY ALL
"""

_PINGS_BEFORE_STORE_RESET = f"""
FROM ({ACCEPTED_PINGS})
WHERE batch_id <= (SELECT max(batch_id) FROM pings WHERE received_at < '2025-03-12 19:00:00')
"""


def _build_store_entries_sql(pings_sql: str) -> str:
    return f"""
    SELECT id || '-' || mac AS store_key, sum(stay_ms)::VARCHAR AS store_value
    FROM ({build_dwell_sql(pings_sql)})
    GROUP BY ALL
    """


STORE_REPUBLISH_JOB = f"""
SELECT store_key, whole.store_value, refilled.store_value AS refilled_value
FROM ({_build_store_entries_sql(ACCEPTED_PINGS)}) whole
LEFT JOIN ({_build_store_entries_sql(_PINGS_BEFORE_STORE_RESET)}) refilled USING (store_key)
"""

GROWING_LOG_JOB = f"""
WITH logged AS (
    SELECT DISTINCT topic, partition_no, msg_offset,
        appended_at < '2025-03-19' AS in_first_run, {STORED_NUMBER} AS stored
    FROM (FROM ping_messages UNION ALL FROM legacy_messages)
    LEFT JOIN offset_store ON store_key = topic || '-' || partition_no
), first_run AS (
    SELECT 1 AS run_no, topic, partition_no,
        stored AS from_offset,
        greatest(stored, max(msg_offset) + 1) AS until_offset,
        count(*) FILTER (stored IS NULL OR msg_offset >= stored) AS messages,
        true AS discovered
    FROM logged
    WHERE in_first_run
    GROUP BY topic, partition_no, stored
), resumed AS (
    SELECT topic, partition_no, msg_offset,
        coalesce(until_offset, stored) AS reached, run_no IS NULL AS is_new
    FROM logged LEFT JOIN first_run USING (topic, partition_no)
)
FROM first_run
UNION ALL
SELECT 2, topic, partition_no, reached,
    greatest(reached, max(msg_offset) + 1),
    count(*) FILTER (reached IS NULL OR msg_offset >= reached),
    is_new
FROM resumed
GROUP BY topic, partition_no, reached, is_new
"""

LIVE_LOOKUP_JOB = f"""
WITH accepted AS (
    FROM (SELECT *, {floor_to(to_epoch_millis("received_at"), 5000)} AS slot FROM ({VALID_PINGS}))
    QUALIFY coalesce(max(event_ms) OVER (
        PARTITION BY id, mac ORDER BY slot RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0) - event_ms <= 14400000
)
SELECT request_id, store_key, count(added_ms) > 0 AS found, sum(added_ms)::BIGINT AS stay_ms
FROM dwell_lookups
LEFT JOIN ({build_marginal_dwell_sql("FROM accepted", "slot")})
    ON store_key = id || '-' || mac AND arrival < {floor_to(to_epoch_millis("requested_at"), 5000)}
GROUP BY ALL
"""

PING_ARCHIVE_COMPACTION_JOB = f"""
SELECT ping_id, batch_id, received_at::DATE AS received_day, {to_epoch_millis("received_at")} AS received_ms,
    id, mac, mmac, event_ms
FROM pings
"""
