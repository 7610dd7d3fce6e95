"""DuckDB reference queries for the jobs in `audience`."""

from tarry.plans.shared_sql import (
    VALID_PINGS,
    build_dwell_sql,
    build_gaps_sql,
    build_visits_sql,
)

_DATED_VISITS = f"""
SELECT *, start_ms - start_ms % 86400000 AS day_start_ms FROM ({build_visits_sql(VALID_PINGS)})
"""

PAGE_DAILY_ENGAGEMENT = f"""
SELECT id, day_start_ms,
    count(*) AS visits,
    count(*) FILTER (length_ms = 0) AS bounces,
    count(DISTINCT mac) AS visitors,
    count(DISTINCT mac) FILTER (visit_no = 1) AS new_visitors,
    sum(length_ms)::BIGINT AS stay_ms,
    max(length_ms) AS longest_ms
FROM ({_DATED_VISITS})
GROUP BY ALL
"""

TOP_VISITORS_PER_PAGE = f"""
SELECT id,
    (row_number() OVER (PARTITION BY id ORDER BY stay_ms DESC, mac))::INTEGER AS place,
    mac,
    stay_ms,
    stay_ms / sum(stay_ms) OVER (PARTITION BY id) AS page_share
FROM ({build_dwell_sql(VALID_PINGS)})
WHERE stay_ms > 0
QUALIFY place <= 10
"""

PAGE_PEAK_OCCUPANCY = f"""
WITH visits AS ({_DATED_VISITS}),
moments AS (
    SELECT DISTINCT id, day AS day_start_ms, greatest(start_ms, day) AS at_ms
    FROM (SELECT *, unnest(generate_series(day_start_ms, end_ms, 86400000)) AS day FROM visits)
)
SELECT m.id, m.day_start_ms, count(*) AS peak_visitors, at_ms AS peak_at_ms
FROM moments m JOIN visits v ON m.id = v.id AND at_ms BETWEEN start_ms AND end_ms
GROUP BY m.id, m.day_start_ms, at_ms
QUALIFY row_number() OVER (PARTITION BY m.id, m.day_start_ms ORDER BY count(*) DESC, at_ms) = 1
"""

VISITOR_COHORT_RETURN = f"""
WITH visits AS ({_DATED_VISITS}),
members AS (SELECT mac, min(day_start_ms) AS cohort_day_ms FROM visits GROUP BY mac)
SELECT cohort_day_ms,
    (day_start_ms - cohort_day_ms) // 86400000 AS days_later,
    count(DISTINCT mac) AS visitors,
    sum(length_ms)::BIGINT AS stay_ms,
    count(DISTINCT mac) / any_value(size) AS return_rate
FROM visits
JOIN members USING (mac)
JOIN (SELECT cohort_day_ms, count(*) AS size FROM members GROUP BY ALL) USING (cohort_day_ms)
GROUP BY ALL
"""

RESIDENT_DEVICES = f"""
SELECT id, mac,
    count(*) FILTER (day_ms >= 10800000) AS long_days,
    sum(day_ms)::BIGINT AS stay_ms,
    sum(day_ms) / sum(sum(day_ms)) OVER (PARTITION BY id) AS page_share
FROM (
    SELECT id, mac, event_ms // 86400000, sum(counted_ms) AS day_ms
    FROM ({build_gaps_sql(VALID_PINGS)})
    GROUP BY ALL
)
GROUP BY id, mac
QUALIFY long_days >= 3
"""

PAGE_TRANSITIONS = f"""
SELECT from_id, id AS to_id,
    count(*) AS moves, count(DISTINCT mac) AS visitors, sum(length_ms)::BIGINT AS next_stay_ms
FROM (
    SELECT *, lag(id) OVER by_start AS from_id, lag(end_ms) OVER by_start AS left_ms
    FROM ({build_visits_sql(VALID_PINGS)})
    WINDOW by_start AS (PARTITION BY mac ORDER BY start_ms, id)
)
WHERE from_id <> id AND start_ms - left_ms <= 300000
GROUP BY ALL
"""

PAGE_AUDIENCE_OVERLAP = f"""
WITH audiences AS (
    SELECT id, mac, count(*) OVER (PARTITION BY id) AS size
    FROM ({build_dwell_sql(VALID_PINGS)})
    WHERE stay_ms > 0 AND mac <> ''
)
SELECT a.id AS id_a, b.id AS id_b,
    count(*) AS shared_visitors, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM audiences a JOIN audiences b ON a.mac = b.mac AND a.id < b.id
GROUP BY a.id, b.id, a.size, b.size
HAVING count(*) >= 2
"""

SITE_COMPONENTS = f"""
WITH RECURSIVE named AS ({VALID_PINGS} AND id <> ''),
heard AS (SELECT DISTINCT id, mmac FROM named WHERE mmac <> ''),
reached(id, other_id) AS (
    SELECT DISTINCT id, id FROM named
    UNION
    SELECT r.id, b.id FROM reached r JOIN heard a ON r.other_id = a.id JOIN heard b USING (mmac)
)
SELECT id, site_id,
    count(*) OVER (PARTITION BY site_id) AS site_pages,
    (sum(page_ms) OVER (PARTITION BY site_id))::BIGINT AS site_stay_ms
FROM (SELECT id, min(other_id) AS site_id FROM reached GROUP BY id)
JOIN (SELECT id, sum(stay_ms) AS page_ms FROM ({build_dwell_sql("FROM named")}) GROUP BY id) USING (id)
"""

APPROX_HOT_KEYS = f"""
SELECT id, mac, count(*) AS ping_count, (SELECT count(*) FROM ({VALID_PINGS})) AS total_pings
FROM ({VALID_PINGS})
GROUP BY id, mac
HAVING count(*) * 1000 >= total_pings
"""
