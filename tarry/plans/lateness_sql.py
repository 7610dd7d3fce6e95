"""DuckDB reference queries for the jobs in `lateness`."""

from tarry.plans.shared_sql import (
    ACCEPTED_PINGS,
    WATERMARKED_PINGS,
    VALID_PINGS,
    build_marginal_dwell_sql,
    build_dwell_sql,
    build_in_order_dwell_sql,
    to_epoch_millis,
)

DEDUPE_PINGS = f"""
SELECT id, mac, event_ms, ping_id, batch_id, mmac,
    count(*) OVER (PARTITION BY id, mac, event_ms) AS copies
FROM ({VALID_PINGS})
QUALIFY row_number() OVER (PARTITION BY id, mac, event_ms ORDER BY batch_id, ping_id) = 1
"""

RECORD_LATENESS = f"""
SELECT ping_id, id, mac, event_ms,
    max(event_ms) OVER (
        PARTITION BY id, mac ORDER BY batch_id, ping_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS prior_max_ms,
    greatest(prior_max_ms - event_ms, 0) AS lateness_ms
FROM ({VALID_PINGS})
"""

BATCH_SPLIT = f"""
SELECT id, mac, batch_id, mark_ms,
    count(*) FILTER (mark_ms IS NULL OR event_ms >= mark_ms) AS in_order_pings,
    count(*) FILTER (event_ms < mark_ms) AS late_pings,
    greatest(mark_ms, max(event_ms)) AS new_mark_ms
FROM ({WATERMARKED_PINGS})
GROUP BY id, mac, batch_id, mark_ms
"""

BATCH_INCREMENT = build_in_order_dwell_sql(WATERMARKED_PINGS)

LATE_MARGINAL = f"""
SELECT ping_id, id, mac, event_ms,
    CASE
        WHEN count(*) OVER history = 0 THEN 'first'
        WHEN row_number() OVER same_time > 1 THEN 'duplicate'
        WHEN event_ms < min(event_ms) OVER history THEN 'before'
        WHEN event_ms > max(event_ms) OVER history THEN 'after'
        ELSE 'between'
    END AS placement,
    CASE WHEN row_number() OVER same_time > 1 THEN 0 ELSE t.added_ms END AS added_ms
FROM ({VALID_PINGS})
JOIN ({build_marginal_dwell_sql(VALID_PINGS)}) t USING (id, mac, event_ms)
WINDOW
    history AS (
        PARTITION BY id, mac ORDER BY batch_id, event_ms, ping_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ),
    same_time AS (PARTITION BY id, mac, event_ms ORDER BY batch_id, ping_id)
"""

BATCH_COMPENSATION = f"""
SELECT id, mac, batch_id,
    list(event_ms ORDER BY event_ms) AS late_times,
    list(added_ms ORDER BY event_ms, ping_id) AS each_ms,
    sum(added_ms)::BIGINT AS compensation_ms
FROM ({WATERMARKED_PINGS})
JOIN (SELECT ping_id, added_ms FROM ({LATE_MARGINAL})) USING (ping_id)
WHERE event_ms < mark_ms
GROUP BY ALL
"""

LATE_DROPPED = f"""
SELECT ping_id, id, mac, batch_id, event_ms, mark_ms,
    mark_ms - event_ms AS lateness_ms,
    min(batch_id) OVER (PARTITION BY id, mac, event_ms) < batch_id AS seen_before
FROM ({WATERMARKED_PINGS})
QUALIFY expired
"""

DWELL_WITH_RETENTION = f"""
SELECT id, mac, kept.stay_ms, whole.stay_ms AS full_stay_ms,
    whole.stay_ms - kept.stay_ms AS lost_ms, expired_pings
FROM ({build_dwell_sql(ACCEPTED_PINGS)}) kept
JOIN ({build_dwell_sql(VALID_PINGS)}) whole USING (id, mac)
JOIN (
    SELECT id, mac, count(*) FILTER (expired) AS expired_pings FROM ({WATERMARKED_PINGS}) GROUP BY ALL
) USING (id, mac)
"""

RETENTION_SENSITIVITY = f"""
WITH retentions AS (
    SELECT unnest([0, 300000, 3600000, 14400000, 86400000]::BIGINT[]) AS retention_ms
), accepted AS (
    SELECT * FROM ({WATERMARKED_PINGS})
    JOIN retentions ON coalesce(mark_ms - event_ms, 0) <= retention_ms
)
SELECT retention_ms,
    (SELECT count(*) FROM ({VALID_PINGS}))
        - (SELECT count(*) FROM accepted a WHERE a.retention_ms = r.retention_ms) AS expired_pings,
    coalesce(sum(kept.stay_ms), 0)::BIGINT AS stay_ms,
    coalesce(sum(whole.stay_ms - kept.stay_ms), 0)::BIGINT AS lost_ms,
    count(*) FILTER (kept.stay_ms < whole.stay_ms) AS short_keys
FROM retentions r
LEFT JOIN ({build_dwell_sql("FROM accepted", "id, mac, retention_ms")}) kept USING (retention_ms)
LEFT JOIN ({build_dwell_sql(VALID_PINGS)}) whole USING (id, mac)
GROUP BY retention_ms
"""

GATEWAY_DELIVERY_HEALTH = f"""
SELECT mmac,
    count(*) AS ping_count,
    count(*) FILTER (event_ms < mark_ms) AS late_pings,
    count(*) FILTER (expired) AS expired_pings,
    count(*) FILTER (delay_ms < 0) AS ahead_pings,
    list(delay_ms ORDER BY delay_ms)[(count(*) + 1) // 2] AS median_delay_ms,
    max(delay_ms) AS max_delay_ms
FROM (SELECT *, {to_epoch_millis("received_at")} - event_ms AS delay_ms FROM ({WATERMARKED_PINGS}))
WHERE mmac IS NOT NULL
GROUP BY mmac
"""
