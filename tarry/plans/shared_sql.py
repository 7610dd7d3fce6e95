"""Shared SQL fragments for the `*_sql` modules.

Those modules define a DuckDB reference query for each job, using the job's default parameters.
The queries are written for clarity rather than scale. Tests compare job output against them.
"""

VALID_PINGS = (
    "SELECT * FROM pings WHERE id IS NOT NULL AND mac IS NOT NULL AND event_ms > 0"
)

WATERMARKED_PINGS = f"""
SELECT *, coalesce(mark_ms - event_ms > 14400000, false) AS expired
FROM (
    SELECT *, max(event_ms) OVER (
        PARTITION BY id, mac ORDER BY batch_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS mark_ms
    FROM ({VALID_PINGS})
)
"""

ACCEPTED_PINGS = f"SELECT * FROM ({WATERMARKED_PINGS}) WHERE NOT expired"

STORED_NUMBER = "CASE WHEN regexp_full_match(store_value, '[0-9]{1,18}') THEN store_value::BIGINT END"

MESSAGES = "SELECT DISTINCT * FROM ping_messages"

# One row per message and top-level JSON field, keeping the last occurrence of a duplicate key.
# A message with no fields gets one row with null field columns.
MESSAGE_FIELDS = f"""
SELECT m.*, f.key AS field_name, f.type AS field_type, f.value ->> '$' AS field_text
FROM (
    SELECT *, CASE WHEN json_valid(msg_value) THEN json_type(msg_value) = 'OBJECT' ELSE false END
        AS is_object
    FROM ({MESSAGES})
) m
LEFT JOIN json_each(CASE WHEN is_object THEN msg_value ELSE '{{}}' END) f ON true
QUALIFY row_number() OVER (
    PARTITION BY topic, partition_no, msg_offset, f.key ORDER BY f.id DESC
) = 1
"""

WEEKDAY_PATTERN = "(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun)"
MONTH_PATTERN = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
TIME_OF_DAY_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"

DECODED_MESSAGES = rf"""
WITH records AS (
    SELECT topic, partition_no, msg_offset, appended_at, msg_value, is_object,
        max(field_text) FILTER (field_name = 'id') AS id,
        max(field_text) FILTER (field_name = 'mac') AS mac,
        max(field_text) FILTER (field_name = 'mmac') AS mmac,
        max(field_text) FILTER (field_name = 'time') AS time_text
    FROM ({MESSAGE_FIELDS})
    GROUP BY ALL
), split AS (
    SELECT *, regexp_extract(
        regexp_replace(time_text, '(GMT|UTC)$', '+0000'),
        '^(?:{WEEKDAY_PATTERN}, )?(\d\d {MONTH_PATTERN} \d{{4}} {TIME_OF_DAY_PATTERN}) ([+-])([01]\d|2[0-3])([0-5]\d)$',
        ['local', 'sign', 'hours', 'minutes']
    ) AS zoned
    FROM records
), timed AS (
    SELECT * EXCLUDE (zoned),
        CASE WHEN regexp_full_match(time_text, '\d{{4}}/\d\d/\d\d {TIME_OF_DAY_PATTERN}')
            THEN epoch_ms(try_strptime(time_text, '%Y/%m/%d %H:%M:%S')) END AS slash_ms,
        epoch_ms(try_strptime(zoned.local, '%d %b %Y %H:%M:%S'))
            - try_cast(zoned.sign || zoned.hours AS BIGINT) * 3600000
            - try_cast(zoned.sign || zoned.minutes AS BIGINT) * 60000 AS zoned_ms,
        coalesce(slash_ms, zoned_ms) AS event_ms
    FROM split
)
SELECT *, CASE
    WHEN NOT is_object THEN 'bad_json'
    WHEN id IS NULL THEN 'missing_id'
    WHEN mac IS NULL THEN 'missing_mac'
    WHEN event_ms IS NULL THEN 'bad_time'
    WHEN event_ms <= 0 THEN 'nonpositive_time'
END AS reason
FROM timed
"""

SAVED_HISTORY = """
SELECT DISTINCT * FROM (SELECT id, mac, unnest(times) AS event_ms FROM key_states)
WHERE event_ms > 0
"""


def floor_to(expr: str, width: int) -> str:
    return f"(({expr}) - ((({expr}) % {width}) + {width}) % {width})"


def to_epoch_millis(timestamp: str) -> str:
    return f"({floor_to(f'epoch_us({timestamp})', 1000)} // 1000)"


def build_gaps_sql(pings_sql: str, keys: str = "id, mac") -> str:
    """Build SQL for `previous_ms`, `gap_ms` and `counted_ms` per key and distinct event time."""
    return f"""
    SELECT *,
        lag(event_ms) OVER (PARTITION BY {keys} ORDER BY event_ms) AS previous_ms,
        event_ms - previous_ms AS gap_ms,
        CASE WHEN gap_ms <= 300000 THEN gap_ms ELSE 0 END AS counted_ms
    FROM (SELECT DISTINCT {keys}, event_ms FROM ({pings_sql}))
    """


def build_dwell_sql(pings_sql: str, keys: str = "id, mac") -> str:
    """Build SQL for per-key `stay_ms`, `visits`, `distinct_times` and min/max event times."""
    return f"""
    SELECT {keys},
        sum(counted_ms)::BIGINT AS stay_ms,
        1 + count(*) FILTER (gap_ms > 300000) AS visits,
        count(*) AS distinct_times,
        min(event_ms) AS min_event_ms,
        max(event_ms) AS max_event_ms
    FROM ({build_gaps_sql(pings_sql, keys)})
    GROUP BY {keys}
    """


def build_visits_sql(pings_sql: str) -> str:
    """Build SQL that sessionizes pings into visits.

    Each visit has `visit_no`, `start_ms`, `end_ms`, `length_ms` and `distinct_times`.
    """
    return f"""
    SELECT id, mac, visit_no,
        min(event_ms) AS start_ms,
        max(event_ms) AS end_ms,
        end_ms - start_ms AS length_ms,
        count(*) AS distinct_times
    FROM (
        SELECT *, 1 + count(*) FILTER (gap_ms > 300000) OVER (
            PARTITION BY id, mac ORDER BY event_ms
        ) AS visit_no
        FROM ({build_gaps_sql(pings_sql)})
    )
    GROUP BY id, mac, visit_no
    """


def build_marginal_dwell_sql(pings_sql: str, arrival_col: str = "batch_id") -> str:
    """Build SQL for each distinct event time's first `arrival` and marginal dwell.

    `added_ms` is the dwell that the event time adds to the pings that arrived before it.
    """
    return f"""
    WITH firsts AS (
        SELECT id, mac, event_ms, min({arrival_col}) AS arrival FROM ({pings_sql}) GROUP BY ALL
    ), neighbours AS (
        SELECT a.id, a.mac, a.event_ms, a.arrival,
            a.event_ms - max(b.event_ms) FILTER (b.event_ms < a.event_ms) AS below,
            min(b.event_ms) FILTER (b.event_ms > a.event_ms) - a.event_ms AS above
        FROM firsts a
        LEFT JOIN firsts b
            ON a.id = b.id AND a.mac = b.mac AND abs(a.event_ms - b.event_ms) <= 300000
            AND (b.arrival, b.event_ms) < (a.arrival, a.event_ms)
        GROUP BY a.id, a.mac, a.event_ms, a.arrival
    )
    SELECT id, mac, event_ms, arrival,
        CASE WHEN below + above <= 300000 THEN 0 ELSE coalesce(below, 0) + coalesce(above, 0) END
            AS added_ms
    FROM neighbours
    """


def build_in_order_dwell_sql(watermarked_pings_sql: str) -> str:
    """Build SQL for `in_order_ms` and `boundary_ms` per key and batch."""
    clamped_times_sql = f"""
    SELECT id, mac, batch_id, mark_ms, unnest([mark_ms, greatest(event_ms, mark_ms)]) AS event_ms
    FROM ({watermarked_pings_sql})
    """
    return f"""
    SELECT id, mac, batch_id,
        sum(counted_ms)::BIGINT AS in_order_ms,
        coalesce(sum(counted_ms) FILTER (previous_ms = mark_ms), 0)::BIGINT AS boundary_ms
    FROM ({build_gaps_sql(clamped_times_sql, "id, mac, batch_id, mark_ms")})
    GROUP BY ALL
    """
