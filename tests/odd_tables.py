"""Small input tables of edge-case rows. All data is synthetic, including the corrupt messages."""

import json
import random
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tarry.functions.clock import DAY_MS, HOUR_MS, epoch_ms
from tarry.settings import BATCH_MS, GAP_MS, RETENTION_MS
from tarry.sources.tables import SCHEMAS

PINGS_START_MS = epoch_ms(datetime(2025, 3, 3))
LOG_START_MS = epoch_ms(datetime(2025, 3, 18, 20))

HOT_KEY = ("home", "02:00:00:00:00:00")
EDGE_CASE_KEYS = [
    ("a-b", "c"),
    ("a", "b-c"),
    ("", ""),
    ("", "c"),
    ("a", ""),
    (" home", "c"),
    ("HOME", "c"),
    ("café", "c"),
    ("café", "c"),
    ("\U0001f6d2", "c"),
    ("～", "c"),
    ("x" * 3_000, "c"),
    ("null", "null"),
    *((page, device) for page in ("home", "a", "shop") for device in ("c", "d", "e")),
]
# Steps and delays include boundary values: exactly at the thresholds and 1 ms off.
STEPS_MS = [
    0,
    1,
    999,
    40_000,
    150_000,
    GAP_MS - 1,
    GAP_MS,
    GAP_MS + 1,
    2 * GAP_MS,
    HOUR_MS,
]
DELAYS_MS = [
    -GAP_MS - 1,
    -GAP_MS,
    GAP_MS,
    HOUR_MS,
    RETENTION_MS,
    RETENTION_MS + 1,
    2 * DAY_MS,
]
EDGE_CASE_VALUES = [
    None,
    "",
    "null",
    "plain text",
    "{}",
    "[]",
    '[{"id":"a","mac":"c","time":"2025/03/18 21:00:00"}]',
    '{"id":"a","mac":"c","time":"2025/03/18 21:0',
    '{"id":"a","mac":"c","time":"2025/03/18 21:00:00"} trailing',
    '{"id":"a","mac":"c","time":"2025/03/18 21:00:00"}{"id":"b"}',
    '{"id":"a","mac":"c","time":"2025/03/18 21:00:00"},{"id":"b"}]',
    "{'id':'a','mac':'c','time':'2025/03/18 21:00:00'}",
    ' \n{"time":"2025/03/18 21:00:01", "mac":"c", "id":"a"}\t ',
    '{"ID":"a","mac":"c","time":"2025/03/18 21:00:00"}',
    '{"id":"a","mac":null,"time":"2025/03/18 21:00:00"}',
    '{"id":"first","id":"a","mac":"c","time":"2025/03/18 21:00:02"}',
    '{"id":"a","id":null,"mac":"c","time":"2025/03/18 21:00:02"}',
    '{"\\u0069d":"caf\\u00e9","mac":"\\"c\\\\","time":"2025\\/03\\/18 21:00:03"}',
    '{"id":17,"mac":true,"mmac":[1,"2"],"time":"2025/03/18 21:00:04"}',
    '{"id":{"id":"a"},"mac":"c","extra":{"time":1.5},"":"","time":"2025/03/18 21:00:05"}',
    '{"inner":{"id":"a","mac":"c","time":"2025/03/18 21:00:00"}}',
    '{"id":"a","mac":"c","time":1742331600000}',
    '{"id":"a","mac":"c"}',
    json.dumps(
        {"id": "a", "mac": "c", "time": "2025/03/18 21:00:06", "pad": 'x"' * 20_000}
    ),
]
EDGE_CASE_TIMES = [
    "2025/02/30 10:00:00",
    "2025/03/18 24:00:00",
    "2025/3/18 9:00:00",
    " 2025/03/18 21:00:00",
    "2025/03/18 21:00:00\n",
    "2025-03-18T21:00:00Z",
    "1742331600000",
    "1970/01/01 00:00:00",
    "01 Jan 1970 07:59:59 +0800",
    "Fri, 18 Mar 2025 21:00:07 UTC",
    "18 mar 2025 21:00:00 GMT",
    "18 Mar 2025 20:30:08 -0030",
    "18 Mar 2025 21:00:00 PST",
    "Thu Jan 01 00:00:00 1970",
    "02/30/2025 10:00:00",
    "",
]
EDGE_CASE_OFFSET_KEYS = [
    "",
    "-",
    "-1",
    "--1",
    "t",
    "t-",
    "t-1\n",
    "t\n-1",
    "t-1234567890",
]
EDGE_CASE_NUMBERS = ["", "-5", " 7", "7\n", "1e3", "٧", "9" * 19, "007"]

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<bigint>": pa.list_(pa.int64()),
}


def moment(ms: int, microseconds: int = 0) -> datetime:
    return datetime.fromtimestamp(0, UTC) + timedelta(
        milliseconds=ms, microseconds=microseconds
    )


def to_arrow_table(name: str, rows: Sequence[tuple]) -> pa.Table:
    """Convert tuples to an Arrow table using the schema of the named input table."""
    columns = (column.split() for column in SCHEMAS[name].split(","))
    schema = pa.schema(
        {column: _ARROW_TYPES[data_type] for column, data_type in columns}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(output_dir: Path, rows_by_table: Mapping[str, Sequence[tuple]]) -> str:
    """Write all input tables to `output_dir`; tables missing from `rows_by_table` are empty."""
    output_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        table = to_arrow_table(name, rows_by_table.get(name, []))
        tz_naive_fields = [
            (
                field.with_type(pa.timestamp("us"))
                if pa.types.is_timestamp(field.type)
                else field
            )
            for field in table.schema
        ]
        pq.write_table(
            table.cast(pa.schema(tz_naive_fields)), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _generate_event_times(
    rng: random.Random, start_ms: int, count: int, steps: Sequence[int]
) -> list[int]:
    times = [start_ms]
    while len(times) < count:
        times.append(times[-1] + rng.choice(steps))
    return times


def generate_edge_case_pings(seed: int = 0) -> list[tuple]:
    """Generate late, duplicate, incomplete and incorrectly timestamped pings with unordered IDs."""
    rng = random.Random(seed)
    events = []
    for day in (0, 2, 6, 9, 12):
        start_ms = PINGS_START_MS + day * DAY_MS + rng.choice([18, 23]) * HOUR_MS
        events += [
            (HOT_KEY, time)
            for time in _generate_event_times(rng, start_ms, 170, STEPS_MS[:7])
        ]
        for key in rng.sample(EDGE_CASE_KEYS, 14):
            events += [
                (key, time)
                for time in _generate_event_times(
                    rng, start_ms, rng.randint(1, 25), STEPS_MS
                )
            ]
    deliveries = []
    for key, time in events:
        for _copy in range(rng.choice([1, 1, 1, 1, 2, 3])):
            delay = (
                rng.choice(DELAYS_MS) if rng.random() < 0.3 else rng.randrange(3_000)
            )
            in_burst = rng.random() < 0.2
            deliveries.append(
                (key, time, time - time % -HOUR_MS if in_burst else time + delay)
            )
    arrival_ms = PINGS_START_MS + 9 * DAY_MS
    deliveries += [
        (EDGE_CASE_KEYS[0], time, arrival_ms) for time in (None, 0, -5, 1, GAP_MS + 1)
    ]
    deliveries += [
        (key, arrival_ms, arrival_ms)
        for key in (("a", None), (None, "c"), (None, None))
    ]
    deliveries += [
        (EDGE_CASE_KEYS[-1], arrival_ms + 365 * DAY_MS, arrival_ms),
        (("b", "c"), None, arrival_ms),
    ]
    deliveries += [(("idle", "c"), arrival_ms + 365 * DAY_MS, PINGS_START_MS)]
    ids = rng.sample(range(-(2**40), 2**40), len(deliveries))
    return [
        (
            ping_id,
            received_ms // BATCH_MS,
            moment(received_ms, rng.choice([0, 999])),
            *key,
            rng.choice([None, "", f"gateway-{len(key[0] or '') % 7}"]),
            time,
        )
        for ping_id, (key, time, received_ms) in zip(ids, deliveries, strict=True)
    ]


def _format_time_randomly(rng: random.Random, ms: int) -> str:
    return rng.choice(
        [
            *[f"{moment(ms):%Y/%m/%d %H:%M:%S}"] * 4,
            f"{moment(ms):%d %b %Y %H:%M:%S} GMT",
            f"{moment(ms + 8 * HOUR_MS):%a, %d %b %Y %H:%M:%S} +0800",
            f"{moment(ms):%a %b %d %H:%M:%S %Y}",
            f"{moment(ms):%m/%d/%Y %H:%M:%S}",
        ]
    )


def generate_edge_case_messages(seed: int = 0) -> list[tuple]:
    """Generate a log with offset gaps, duplicate rows, very large offsets and invalid payloads."""
    rng = random.Random(seed)
    edge_case_payloads = [
        *EDGE_CASE_VALUES,
        *(json.dumps({"id": "a", "mac": "c", "time": t}) for t in EDGE_CASE_TIMES),
    ]
    messages = [
        (LOG_START_MS + rng.randrange(9 * HOUR_MS), value)
        for value in edge_case_payloads * 2
    ]
    for page, device in [HOT_KEY] * 8 + EDGE_CASE_KEYS:
        for time in _generate_event_times(
            rng, LOG_START_MS + rng.randrange(8) * HOUR_MS, 20, STEPS_MS
        ):
            record = {
                "id": page,
                "mac": device,
                "mmac": "g",
                "time": _format_time_randomly(rng, time),
            }
            delay = rng.choice(DELAYS_MS) if rng.random() < 0.3 else 0
            messages.append(
                (time + delay, json.dumps(record, ensure_ascii=rng.random() < 0.5))
            )
    next_offsets = {
        ("page-pings", 0): 0,
        ("page-pings", 1): 65_500,
        ("page-pings", 2): 900,
        ("page-pings", 10): 2**33,
        ("page-pings-1", 0): 5,
        ("Page-Pings", 0): 2**19 - 50,
    }
    rows = []
    for appended_ms, value in sorted(messages, key=lambda message: message[0]):
        partition = rng.choice(list(next_offsets))
        appended_at = moment(appended_ms + rng.choice([0, 0, 0, -7_000]))
        row = (
            *partition,
            next_offsets[partition],
            appended_at,
            rng.choice([None, "c"]),
            value,
        )
        rows += [row] * rng.choice([1, 1, 1, 1, 2])
        next_offsets[partition] += rng.choice([1, 1, 1, 1, 1, 2, 9])
    return rng.sample(rows, len(rows))


def _generate_edge_case_legacy_messages() -> list[tuple]:
    """Generate a log of free-form timestamps a minute apart. Partition 1 starts on day two."""
    times = [
        "Tue Mar 18 16:00:00 EST 2025",
        "3/18/25 9:01 PM",
        "18 march 2025 21:02 (a)",
        "now",
    ]
    values = [json.dumps({"id": "old", "mac": "c", "time": time}) for time in times]
    return [
        ("legacy-pings", n // 3, n, moment(LOG_START_MS + 2 * n * HOUR_MS), None, value)
        for n, value in enumerate(values)
    ] * 2


def _generate_edge_case_commits(rng: random.Random) -> list[tuple]:
    initial_offsets = {
        ("page-pings", 0): 9,
        ("page-pings", 1): 65_490,
        ("page-pings", 10): 2**33,
        ("x", 3): 0,
    }
    rows = []
    for partition, offset in initial_offsets.items():
        for commit_ms in _generate_event_times(
            rng, LOG_START_MS, 30, [0, 0, 5_000, HOUR_MS]
        ):
            from_offset = offset + rng.choice([0, 0, 0, 0, -12, 11])
            offset = from_offset + rng.choice([-3, 0, 1, 6, 20])
            rows.append((moment(commit_ms), *partition, from_offset, offset))
    rows += rows[::9]
    return [
        (n, *row)
        for n, row in zip(rng.sample(range(9_999), len(rows)), rows, strict=True)
    ]


def _generate_edge_case_states(rng: random.Random) -> list[tuple]:
    time_lists = [
        [],
        [None],
        [0, -5],
        [PINGS_START_MS + 7 * DAY_MS],
        [9, 3, None, 3, 0],
    ]
    keys = [
        *EDGE_CASE_KEYS[2:7],
        ("only", "saved"),
        HOT_KEY,
        *EDGE_CASE_KEYS[:2],
        *EDGE_CASE_KEYS[-4:],
    ]
    while len(time_lists) < len(keys):
        time_lists.append(
            _generate_event_times(rng, PINGS_START_MS + 13 * HOUR_MS, 40, STEPS_MS[1:])
        )
    return [
        (
            *key,
            times,
            rng.choice([0, 10**8]),
            rng.choice([0, *filter(None, times[-1:])]),
            3,
        )
        for key, times in zip(keys, time_lists, strict=True)
    ]


def generate_edge_case_rows(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    pings = generate_edge_case_pings(seed)
    store_keys = list(
        dict.fromkeys(f"{page}-{device}" for page, device in [HOT_KEY, *EDGE_CASE_KEYS])
    )
    values = [*EDGE_CASE_NUMBERS, "0", "5", str(10**8), "9" * 18]
    lookup_keys = [*store_keys, *store_keys[:1] * 9, None, "", "unknown"]
    return {
        "pings": pings,
        "ping_messages": generate_edge_case_messages(seed),
        "legacy_messages": _generate_edge_case_legacy_messages(),
        "offset_store": [
            ("page-pings-0", "60"),
            ("page-pings-1", " 65600"),
            ("page-pings-01", "65600"),
            ("page-pings-2", "99999"),
            ("page-pings-10", f"00{2**33 + 40}"),
            ("page-pings-1-0", "2"),
            *((key, "1") for key in EDGE_CASE_OFFSET_KEYS),
            *((f"retired-{n}", value) for n, value in enumerate(EDGE_CASE_NUMBERS)),
        ],
        "offset_commits": _generate_edge_case_commits(rng),
        "key_states": _generate_edge_case_states(rng),
        "dwell_store": [
            (key, rng.choice(values)) for key in [*store_keys[:-2], "b-c", "nobody"]
        ],
        "dwell_lookups": [
            (n, rng.choice(pings)[2], rng.choice(lookup_keys)) for n in range(300)
        ],
        "events": [
            (
                n % 50,
                None if ms is None else moment(ms, 999),
                rng.choice([None, 0, -1, 7]),
                None,
            )
            for n, (*_, ms) in enumerate(pings)
        ],
    }
