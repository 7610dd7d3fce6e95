"""DuckDB reference queries for the jobs in `state`."""

from tarry.plans.shared_sql import (
    WATERMARKED_PINGS,
    SAVED_HISTORY,
    STORED_NUMBER,
    VALID_PINGS,
    build_dwell_sql,
    to_epoch_millis,
)

DWELL_FROM_TIME_LISTS = f"""
SELECT id, mac,
    coalesce(distinct_times, 0) AS distinct_times,
    coalesce(h.stay_ms, 0) AS list_stay_ms,
    coalesce(visits, 0) AS visits
FROM key_states LEFT JOIN ({build_dwell_sql(SAVED_HISTORY)}) h USING (id, mac)
"""

STATE_VALIDATION = f"""
SELECT * FROM (
    SELECT id, mac, unnest([
        CASE WHEN len(times) = 0 THEN 'empty' END,
        CASE WHEN len(list_filter(times, lambda t: t > 0)) < len(times) THEN 'bad_entry' END,
        CASE WHEN list_filter(times, lambda t: t IS NOT NULL) <> list_sort(list_distinct(times))
            THEN 'not_ascending' END,
        CASE WHEN max_ms <> coalesce(max_event_ms, 0) THEN 'max_mismatch' END,
        CASE WHEN s.stay_ms < coalesce(h.stay_ms, 0) THEN 'stay_too_low' END
    ]) AS problem
    FROM key_states s LEFT JOIN ({build_dwell_sql(SAVED_HISTORY)}) h USING (id, mac)
)
WHERE problem IS NOT NULL
"""

STATE_HISTORY_PURGE = f"""
SELECT id, mac, kept AS times, stay_ms, newest AS max_ms, len(times) - len(kept) AS removed_entries
FROM (
    SELECT *,
        list_sort(list_distinct(list_filter(times, lambda t: t > 0 AND t >= newest - 14400000)))
            AS kept
    FROM (
        SELECT s.*, coalesce(max_event_ms, 0) AS newest
        FROM key_states s LEFT JOIN ({build_dwell_sql(SAVED_HISTORY)}) USING (id, mac)
    )
)
"""

KEY_STATE_EXPORT = f"""
SELECT id, mac,
    list(DISTINCT event_ms ORDER BY event_ms) AS times,
    stay_ms,
    max_event_ms AS max_ms,
    distinct_times - count(DISTINCT event_ms) AS purged_times
FROM ({VALID_PINGS}) JOIN ({build_dwell_sql(VALID_PINGS)}) USING (id, mac)
WHERE event_ms >= max_event_ms - 14400000
GROUP BY id, mac, stay_ms, max_event_ms, distinct_times
"""

STATE_MERGE = f"""
WITH history AS ({SAVED_HISTORY}),
marks AS (SELECT id, mac, max(event_ms) AS mark_ms FROM history GROUP BY ALL),
backlog AS (SELECT * FROM ({VALID_PINGS}) LEFT JOIN marks USING (id, mac)),
above AS (
    SELECT id, mac, event_ms FROM backlog WHERE mark_ms IS NULL OR event_ms > mark_ms
    UNION ALL FROM marks
),
below AS (
    SELECT id, mac, event_ms FROM backlog WHERE mark_ms - event_ms BETWEEN 1 AND 14400000
    UNION ALL FROM history
)
SELECT id, mac,
    CASE WHEN has_pings IS NULL THEN 'state_only' WHEN s.stay_ms IS NULL THEN 'pings_only'
        ELSE 'both' END AS origin,
    coalesce(a.stay_ms, 0) AS in_order_ms,
    coalesce(b.stay_ms - h.stay_ms, 0) AS compensation_ms,
    coalesce(s.stay_ms, 0) + in_order_ms + compensation_ms AS stay_ms
FROM key_states s
FULL JOIN (SELECT DISTINCT id, mac, true AS has_pings FROM backlog) USING (id, mac)
LEFT JOIN ({build_dwell_sql("FROM above")}) a USING (id, mac)
LEFT JOIN ({build_dwell_sql("FROM below")}) b USING (id, mac)
LEFT JOIN ({build_dwell_sql("FROM history")}) h USING (id, mac)
"""

IDLE_KEY_EVICTION = f"""
SELECT id, mac,
    coalesce(received_ms, max_ms) AS last_seen_ms,
    epoch_ms(TIMESTAMP '2025-03-17') - last_seen_ms AS idle_ms,
    max_ms IS NOT NULL AS has_saved_state
FROM key_states
FULL JOIN (
    SELECT id, mac, max({to_epoch_millis("received_at")}) AS received_ms FROM ({VALID_PINGS}) GROUP BY ALL
) USING (id, mac)
WHERE idle_ms > 604800000
"""

DWELL_STORE_REBUILD = f"""
SELECT id || '-' || mac AS store_key, sum(stay_ms)::VARCHAR AS store_value
FROM ({build_dwell_sql(VALID_PINGS)})
GROUP BY ALL
"""

DWELL_POINT_LOOKUP = f"""
SELECT store_key, store_value IS NOT NULL AS found, store_value, {STORED_NUMBER} AS stay_ms
FROM (SELECT 'home-02:00:00:00:00:00' AS store_key) LEFT JOIN dwell_store USING (store_key)
"""

DWELL_BULK_LOOKUP = f"""
SELECT request_id, store_key, store_value IS NOT NULL AS found, {STORED_NUMBER} AS stay_ms
FROM dwell_lookups LEFT JOIN dwell_store USING (store_key)
"""

STORE_KEY_COLLISIONS = f"""
WITH keyed AS (SELECT *, id || '-' || mac AS store_key FROM ({VALID_PINGS}))
SELECT id, mac, store_key,
    count(*) OVER (PARTITION BY store_key) AS sharing_keys,
    own.stay_ms,
    pooled.stay_ms AS pooled_stay_ms
FROM ({build_dwell_sql("FROM keyed", "id, mac, store_key")}) own
JOIN ({build_dwell_sql("FROM keyed", "store_key")}) pooled USING (store_key)
QUALIFY sharing_keys > 1
"""

STORE_STATE_RECONCILE = f"""
SELECT store_key, state_ms, {STORED_NUMBER} AS stored_ms,
    CASE
        WHEN store_value IS NULL THEN 'not_stored'
        WHEN state_ms IS NULL THEN 'no_state'
        WHEN stored_ms IS NULL THEN 'unreadable'
        WHEN stored_ms < state_ms THEN 'behind'
        WHEN stored_ms > state_ms THEN 'ahead'
        ELSE 'equal'
    END AS status
FROM (
    SELECT id || '-' || mac AS store_key, sum(stay_ms)::BIGINT AS state_ms
    FROM key_states
    GROUP BY ALL
)
FULL JOIN dwell_store USING (store_key)
"""

STORE_KEY_MIGRATION = f"""
SELECT store_key,
    CASE count(p.id) WHEN 0 THEN 'unknown' WHEN 1 THEN 'resolved' ELSE 'ambiguous' END AS status,
    count(p.id) AS candidates,
    CASE WHEN candidates = 1 THEN min(p.id) END AS id,
    CASE WHEN candidates = 1 THEN min(p.mac) END AS mac,
    {STORED_NUMBER} AS stay_ms
FROM dwell_store
LEFT JOIN (SELECT id, mac FROM key_states UNION SELECT id, mac FROM pings) p
    ON p.id || '-' || p.mac = store_key
GROUP BY store_key, store_value
"""

FROZEN_KEY_REPAIR = f"""
WITH judged AS (
    SELECT *, NOT ahead AND coalesce(max(event_ms) FILTER (NOT ahead) OVER (
        PARTITION BY id, mac ORDER BY batch_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0) - event_ms <= 14400000 AS accepted
    FROM (SELECT *, event_ms - {to_epoch_millis("received_at")} > 14400000 AS ahead FROM ({WATERMARKED_PINGS}))
), counts AS (
    SELECT id, mac,
        count(*) FILTER (ahead) AS ahead_pings,
        count(*) FILTER (expired AND accepted) AS freed_pings
    FROM judged
    GROUP BY ALL
)
SELECT id, mac, ahead_pings, freed_pings,
    frozen.stay_ms AS frozen_ms, coalesce(thawed.stay_ms, 0) AS stay_ms, thawed.max_event_ms
FROM counts
JOIN ({build_dwell_sql("FROM judged WHERE NOT expired")}) frozen USING (id, mac)
LEFT JOIN ({build_dwell_sql("FROM judged WHERE accepted")}) thawed USING (id, mac)
WHERE ahead_pings > 0
"""
