"""DuckDB reference queries for the jobs in `history`."""

from tarry.plans.shared_sql import (
    VALID_PINGS,
    build_marginal_dwell_sql,
    build_dwell_sql,
    build_gaps_sql,
    to_epoch_millis,
    build_visits_sql,
)

DWELL_RUNNING = f"""
SELECT b.id, b.mac, batch_id,
    (sum(coalesce(sum(t.added_ms), 0)) OVER by_batch)::BIGINT AS stay_ms,
    coalesce(sum(t.added_ms), 0)::BIGINT AS added_ms,
    lead(batch_id) OVER by_batch AS next_batch_id
FROM (SELECT DISTINCT id, mac, batch_id FROM ({VALID_PINGS})) b
LEFT JOIN ({build_marginal_dwell_sql(VALID_PINGS)}) t ON b.id = t.id AND b.mac = t.mac AND batch_id = arrival
GROUP BY b.id, b.mac, batch_id
WINDOW by_batch AS (PARTITION BY b.id, b.mac ORDER BY batch_id)
"""

DWELL_DAILY_SNAPSHOT = f"""
WITH known AS (
    SELECT * FROM ({VALID_PINGS})
    JOIN (SELECT DISTINCT received_at::DATE AS snapshot_day FROM ({VALID_PINGS}))
        ON received_at::DATE <= snapshot_day
)
SELECT snapshot_day, id, mac, stay_ms, active
FROM ({build_dwell_sql("FROM known", "snapshot_day, id, mac")})
JOIN (
    SELECT snapshot_day, id, mac, bool_or(received_at::DATE = snapshot_day) AS active
    FROM known
    GROUP BY ALL
) USING (snapshot_day, id, mac)
"""

DWELL_LOOKUP_AS_OF = f"""
SELECT request_id,
    (
        SELECT sum(added_ms)::BIGINT FROM ({build_marginal_dwell_sql(VALID_PINGS, "received_at")})
        WHERE id || '-' || mac = store_key AND arrival <= requested_at
    ) AS known_ms,
    (
        SELECT sum(counted_ms)::BIGINT FROM ({build_gaps_sql(VALID_PINGS)})
        WHERE id || '-' || mac = store_key AND event_ms <= {to_epoch_millis("requested_at")}
    ) AS settled_ms
FROM dwell_lookups
"""

DAILY_DWELL_RESTATEMENT = f"""
WITH dated AS (SELECT *, event_ms - event_ms % 86400000 AS day_start_ms FROM ({VALID_PINGS})),
in_time AS (SELECT * FROM dated WHERE {to_epoch_millis("received_at")} < day_start_ms + 86400000)
SELECT id, day_start_ms,
    coalesce(sum(reported.stay_ms), 0)::BIGINT AS reported_ms,
    sum(whole.stay_ms)::BIGINT AS final_ms,
    final_ms - reported_ms AS correction_ms
FROM ({build_dwell_sql("FROM dated", "id, mac, day_start_ms")}) whole
LEFT JOIN ({build_dwell_sql("FROM in_time", "id, mac, day_start_ms")}) reported
    USING (id, mac, day_start_ms)
GROUP BY id, day_start_ms
HAVING final_ms <> reported_ms
"""

_OLD_PINGS = f"{VALID_PINGS} AND received_at < TIMESTAMP '2025-03-09 19:00:00'"

VISIT_TABLE_MERGE = f"""
SELECT v.id, v.mac, v.start_ms, v.end_ms,
    count(o.start_ms) AS old_visits,
    CASE
        WHEN old_visits = 0 THEN 'inserted'
        WHEN old_visits > 1 THEN 'joined'
        WHEN min(o.start_ms) = v.start_ms AND min(o.end_ms) = v.end_ms THEN 'unchanged'
        ELSE 'extended'
    END AS action
FROM ({build_visits_sql(VALID_PINGS)}) v
LEFT JOIN ({build_visits_sql(_OLD_PINGS)}) o
    ON v.id = o.id AND v.mac = o.mac AND o.start_ms BETWEEN v.start_ms AND v.end_ms
GROUP BY v.id, v.mac, v.start_ms, v.end_ms
"""
