"""DuckDB reference queries for the jobs in `offsets`."""

from tarry.plans.shared_sql import (
    DECODED_MESSAGES,
    MESSAGES,
    STORED_NUMBER,
    build_dwell_sql,
    floor_to,
    to_epoch_millis,
)

_WITH_STORED_OFFSET = f"""
SELECT m.*, {STORED_NUMBER} AS stored_offset, coalesce(msg_offset >= stored_offset, true) AS pending
FROM ({MESSAGES}) m LEFT JOIN offset_store ON store_key = topic || '-' || partition_no
"""

_WITH_DELIVERIES = f"""
SELECT topic, partition_no, msg_offset,
    count(*) FILTER (from_offset <= msg_offset AND msg_offset < until_offset) AS deliveries,
    deliveries = 0
        AND coalesce(min(from_offset) <= msg_offset AND msg_offset < max(until_offset), false)
        AS skipped
FROM ({MESSAGES}) LEFT JOIN offset_commits USING (topic, partition_no)
GROUP BY topic, partition_no, msg_offset
"""

OFFSET_KEY_PARSE = f"""
SELECT store_key,
    CASE WHEN good THEN head END AS topic,
    CASE WHEN good THEN tail::INTEGER END AS partition_no,
    {STORED_NUMBER} AS until_offset,
    CASE WHEN NOT good THEN 'bad_key' WHEN until_offset IS NULL THEN 'bad_value' ELSE 'ok' END
        AS status
FROM (
    SELECT *,
        string_split(store_key, '-')[-1] AS tail,
        coalesce(array_to_string(string_split(store_key, '-')[:-2], '-'), '') AS head,
        head <> '' AND regexp_full_match(tail, '0|[1-9][0-9]{{0,8}}') AS good
    FROM offset_store
)
"""

STARTING_OFFSETS = f"""
SELECT topic, partition_no, stored_offset,
    min(msg_offset) FILTER (pending) AS first_pending_offset,
    count(*) FILTER (pending) AS pending_messages,
    CASE
        WHEN stored_offset IS NULL THEN 'no_offset'
        WHEN stored_offset < min(msg_offset) THEN 'before_log'
        WHEN stored_offset <= max(msg_offset) THEN 'in_log'
        WHEN stored_offset = max(msg_offset) + 1 THEN 'at_end'
        ELSE 'beyond_log'
    END AS status
FROM ({_WITH_STORED_OFFSET})
GROUP BY topic, partition_no, stored_offset
"""

OFFSET_RESUME_SCAN = f"""
SELECT topic, partition_no, msg_offset, msg_key, msg_value FROM ({_WITH_STORED_OFFSET})
WHERE pending
"""

OFFSET_RANGES = f"""
SELECT topic, partition_no, {floor_to(to_epoch_millis("appended_at"), 5000)} AS batch_start_ms,
    min(msg_offset) AS from_offset, max(msg_offset) + 1 AS until_offset, count(*) AS messages
FROM ({MESSAGES})
GROUP BY ALL
"""

LOG_OFFSET_HOLES = f"""
SELECT topic, partition_no,
    lag(msg_offset) OVER (PARTITION BY topic, partition_no ORDER BY msg_offset) + 1 AS from_offset,
    msg_offset AS until_offset,
    until_offset - from_offset AS missing_offsets
FROM ({MESSAGES})
QUALIFY missing_offsets > 0
"""

OFFSET_REWIND = f"""
SELECT topic, partition_no, topic || '-' || partition_no AS store_key, rewind_offset,
    count(*) FILTER (msg_offset >= rewind_offset) AS replay_messages
FROM (
    SELECT *, coalesce(
        min(msg_offset) FILTER (appended_at >= TIMESTAMP '2025-03-19') OVER whole,
        max(msg_offset) OVER whole + 1
    ) AS rewind_offset
    FROM ({MESSAGES})
    WINDOW whole AS (PARTITION BY topic, partition_no)
)
GROUP BY ALL
"""

OFFSET_LEDGER_UPSERT = """
SELECT store_key,
    coalesce(last_offset::VARCHAR, store_value) AS store_value,
    coalesce(commit_count, 0) AS writes,
    coalesce(last_offset < top_offset, false) AS rewound
FROM offset_store
FULL JOIN (
    SELECT topic || '-' || partition_no AS store_key,
        last(until_offset ORDER BY committed_at, commit_id) AS last_offset,
        max(until_offset) AS top_offset,
        count(*) AS commit_count
    FROM offset_commits
    GROUP BY ALL
) USING (store_key)
"""

CONSUMER_LAG = f"""
WITH appended AS (SELECT *, {floor_to(to_epoch_millis("appended_at"), 3600000)} AS hour FROM ping_messages),
committed AS (SELECT *, {floor_to(to_epoch_millis("committed_at"), 3600000)} AS hour FROM offset_commits)
SELECT *, log_end_offset - committed_offset AS lag_offsets
FROM (
    SELECT topic, partition_no, hour AS hour_start_ms,
        (
            SELECT max(msg_offset) + 1 FROM appended a
            WHERE a.topic = h.topic AND a.partition_no = h.partition_no AND a.hour <= h.hour
        ) AS log_end_offset,
        (
            SELECT last(until_offset ORDER BY committed_at, commit_id) FROM committed c
            WHERE c.topic = h.topic AND c.partition_no = h.partition_no AND c.hour <= h.hour
        ) AS committed_offset
    FROM (
        SELECT topic, partition_no, hour FROM appended
        UNION SELECT topic, partition_no, hour FROM committed
    ) h
)
"""

OFFSET_COMMIT_AUDIT = """
SELECT commit_id, topic, partition_no, from_offset,
    lag(until_offset) OVER (PARTITION BY topic, partition_no ORDER BY committed_at, commit_id)
        AS expected_offset,
    CASE WHEN from_offset < expected_offset THEN 'replay' ELSE 'skip' END AS finding,
    abs(from_offset - expected_offset) AS distance
FROM offset_commits
QUALIFY from_offset <> expected_offset
"""

MESSAGE_DELIVERY_AUDIT = f"""
SELECT topic, partition_no,
    count(*) FILTER (deliveries = 1) AS once_messages,
    count(*) FILTER (deliveries > 1) AS repeated_messages,
    count(*) FILTER (skipped) AS skipped_messages,
    count(*) FILTER (deliveries = 0 AND NOT skipped) AS outside_messages,
    max(deliveries) AS max_deliveries
FROM ({_WITH_DELIVERIES})
GROUP BY ALL
"""

SKIPPED_OFFSET_REPAIR = f"""
WITH audited AS (
    SELECT * FROM ({DECODED_MESSAGES})
    JOIN ({_WITH_DELIVERIES}) USING (topic, partition_no, msg_offset)
    WHERE reason IS NULL AND (skipped OR deliveries > 0)
)
SELECT id, mac, skipped_pings,
    coalesce(consumed.stay_ms, 0) AS consumed_ms, repaired.stay_ms AS repaired_ms
FROM (SELECT id, mac, count(*) AS skipped_pings FROM audited WHERE skipped GROUP BY ALL)
JOIN ({build_dwell_sql("FROM audited")}) repaired USING (id, mac)
LEFT JOIN ({build_dwell_sql("FROM audited WHERE NOT skipped")}) consumed USING (id, mac)
"""
