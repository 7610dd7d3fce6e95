"""DuckDB reference queries for the jobs in `ingest`."""

from tarry.plans.shared_sql import (
    TIME_OF_DAY_PATTERN,
    DECODED_MESSAGES,
    MESSAGE_FIELDS,
    MONTH_PATTERN,
    WEEKDAY_PATTERN,
    build_dwell_sql,
)

MESSAGE_QUARANTINE = f"""
SELECT topic, partition_no, msg_offset, reason, msg_value
FROM ({DECODED_MESSAGES})
WHERE reason IS NOT NULL
"""

QUARANTINE_COUNTS = (
    f"SELECT reason, count(*) AS messages FROM ({MESSAGE_QUARANTINE}) GROUP BY ALL"
)

INGEST_QUALITY_REPORT = f"""
SELECT topic, append_day, rows_read, messages, invalid_messages, distinct_pings,
    messages - invalid_messages - distinct_pings AS resent_messages
FROM (
    SELECT topic, appended_at::DATE AS append_day, count(*) AS rows_read
    FROM ping_messages
    GROUP BY ALL
)
JOIN (
    SELECT topic, appended_at::DATE AS append_day,
        count(*) AS messages,
        count(reason) AS invalid_messages,
        count(DISTINCT (id, mac, event_ms)) FILTER (reason IS NULL) AS distinct_pings
    FROM ({DECODED_MESSAGES})
    GROUP BY ALL
) USING (topic, append_day)
"""

EVENT_TIME_PARSE = f"""
SELECT time_text,
    CASE WHEN slash_ms IS NOT NULL THEN 'slash' WHEN zoned_ms IS NOT NULL THEN 'zoned'
        ELSE 'unreadable' END AS time_form,
    event_ms,
    count(*) AS messages
FROM ({DECODED_MESSAGES})
WHERE time_text IS NOT NULL
GROUP BY ALL
"""

MESSAGE_FIELD_DRIFT = f"""
SELECT appended_at::DATE AS append_day,
    field_name,
    CASE WHEN field_type = 'VARCHAR' THEN 'string'
        WHEN field_type IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(field_type)
        ELSE 'number' END AS json_type,
    count(*) AS messages,
    field_name IN ('id', 'mac', 'mmac', 'time') AND field_type = 'VARCHAR' AS expected
FROM ({MESSAGE_FIELDS})
WHERE field_name IS NOT NULL
GROUP BY ALL
"""

QUARANTINE_REPLAY = rf"""
WITH decoded AS ({DECODED_MESSAGES}),
sound AS (SELECT id, mac, event_ms FROM decoded WHERE reason IS NULL),
retried AS (
    SELECT id, mac, epoch_ms(CASE
        WHEN regexp_full_match(time_text, '{WEEKDAY_PATTERN} {MONTH_PATTERN} \d\d {TIME_OF_DAY_PATTERN} \d{{4}}')
            THEN try_strptime(time_text[5:], '%b %d %H:%M:%S %Y')
        WHEN regexp_full_match(time_text, '\d\d/\d\d/\d{{4}} {TIME_OF_DAY_PATTERN}')
            THEN try_strptime(time_text, '%m/%d/%Y %H:%M:%S')
    END) AS event_ms
    FROM decoded
    WHERE reason = 'bad_time'
),
recovered AS (SELECT * FROM retried WHERE event_ms > 0)
SELECT id, mac, recovered_messages,
    coalesce(before.stay_ms, 0) AS stay_before_ms, after.stay_ms AS stay_after_ms
FROM (SELECT id, mac, count(*) AS recovered_messages FROM recovered GROUP BY ALL)
JOIN ({build_dwell_sql("FROM sound UNION ALL FROM recovered")}) after USING (id, mac)
LEFT JOIN ({build_dwell_sql("FROM sound")}) before USING (id, mac)
"""

DWELL_BACKFILL_JOB = f"""
SELECT id, mac, id || '-' || mac AS store_key, stay_ms, min_event_ms, max_event_ms
FROM ({build_dwell_sql(f"FROM ({DECODED_MESSAGES}) WHERE reason IS NULL")})
"""
