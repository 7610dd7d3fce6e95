"""DuckDB reference queries for the jobs in `dwell`."""

from tarry.plans.shared_sql import (
    VALID_PINGS,
    build_dwell_sql,
    build_gaps_sql,
    to_epoch_millis,
    build_visits_sql,
)

DWELL_TOTAL = f"""
SELECT id, mac, stay_ms, distinct_times, max_event_ms FROM ({build_dwell_sql(VALID_PINGS)})
"""

ADJACENT_GAPS = build_gaps_sql(VALID_PINGS)

PAGE_VISITS = f"""
SELECT id, mac, start_ms, end_ms, length_ms, distinct_times, visit_no,
    start_ms - lag(end_ms) OVER (PARTITION BY id, mac ORDER BY start_ms) AS away_ms
FROM ({build_visits_sql(VALID_PINGS)})
"""

DWELL_BY_PAGE = f"""
SELECT id,
    count(*) AS visitors,
    count(*) FILTER (k.stay_ms > 0) AS staying_visitors,
    sum(k.stay_ms)::BIGINT AS stay_ms,
    avg(k.stay_ms) AS mean_stay_ms
FROM ({build_dwell_sql(VALID_PINGS)}) k
GROUP BY id
"""

DWELL_BY_VISITOR = f"""
SELECT mac,
    count(*) AS page_count,
    sum(k.stay_ms)::BIGINT AS stay_ms,
    first(id ORDER BY k.stay_ms DESC, id) AS top_id,
    max(k.stay_ms) AS top_stay_ms
FROM ({build_dwell_sql(VALID_PINGS)}) k
GROUP BY mac
"""

DWELL_BY_PAGE_HOUR = f"""
SELECT id, hour_start_ms, sum(overlap_ms)::BIGINT AS stay_ms, count(DISTINCT mac) AS visitors
FROM (
    SELECT *,
        least(end_ms, hour_start_ms + 3600000) - greatest(start_ms, hour_start_ms) AS overlap_ms
    FROM (
        SELECT *, unnest(range(start_ms - start_ms % 3600000, end_ms, 3600000)) AS hour_start_ms
        FROM ({build_visits_sql(VALID_PINGS)})
    )
)
WHERE overlap_ms > 0
GROUP BY ALL
"""

VISITOR_PRESENCE_TIME = f"""
WITH edges AS (
    SELECT mac, unnest([start_ms, end_ms]) AS at_ms, unnest([1, -1]) AS change
    FROM ({build_visits_sql(VALID_PINGS)})
), stretches AS (
    SELECT mac,
        sum(sum(change)) OVER by_time AS pages,
        coalesce(lead(at_ms) OVER by_time - at_ms, 0) AS length_ms
    FROM edges
    GROUP BY mac, at_ms
    WINDOW by_time AS (PARTITION BY mac ORDER BY at_ms)
)
SELECT mac,
    sum(length_ms * pages)::BIGINT AS stay_ms,
    sum(length_ms * sign(pages))::BIGINT AS present_ms,
    stay_ms - present_ms AS overlap_ms
FROM stretches
GROUP BY mac
"""

GAP_LIMIT_SENSITIVITY = f"""
SELECT id, gap_limit_ms,
    coalesce(sum(gap_ms) FILTER (gap_ms <= gap_limit_ms), 0)::BIGINT AS stay_ms,
    count(DISTINCT mac) + count(*) FILTER (gap_ms > gap_limit_ms) AS visits
FROM (
    SELECT *, unnest([30000, 60000, 120000, 300000, 600000, 1800000]::BIGINT[]) AS gap_limit_ms
    FROM ({build_gaps_sql(VALID_PINGS)})
)
GROUP BY ALL
"""

_TIMED_EVENTS = f"""
SELECT user_id, {to_epoch_millis("ts")} AS event_ms FROM events WHERE user_id IS NOT NULL AND event_ms > 0
"""

EVENT_LOG_DWELL = f"""
SELECT user_id, stay_ms, visits, max_event_ms FROM ({build_dwell_sql(_TIMED_EVENTS, "user_id")})
"""

VISITOR_JOURNEYS = f"""
WITH numbered AS (
    SELECT mac, event_ms,
        count(*) FILTER (gap_ms > 300000) OVER (PARTITION BY mac ORDER BY event_ms) AS journey
    FROM ({build_gaps_sql(VALID_PINGS, "mac")})
)
SELECT mac,
    min(event_ms) AS start_ms,
    max(event_ms) AS end_ms,
    first(id ORDER BY event_ms, id) AS entry_id,
    first(id ORDER BY event_ms DESC, id) AS exit_id,
    count(DISTINCT id) AS page_count,
    sum(counted_ms)::BIGINT AS stay_ms
FROM ({build_gaps_sql(VALID_PINGS)}) JOIN numbered USING (mac, event_ms)
GROUP BY mac, journey
"""
