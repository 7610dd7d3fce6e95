"""Test JSON and timestamp parsing. All messages are synthetic, including the corrupt ones."""

import json
import random
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from tarry.functions import time_text
from tarry.functions.clock import HOUR_MS, epoch_ms
from tarry.operators import messages
from tarry.plans.catalog import all_jobs
from tarry.plans.ingest import (
    event_time_parse,
    free_form_backfill_job,
    lenient_time_parse,
)
from tests.compare import collect_sorted_rows
from tests.odd_tables import EDGE_CASE_VALUES, to_arrow_table, moment, write_tables

BASE_MS = epoch_ms(datetime(2025, 3, 17, 9, 30))
JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
    dict: "object",
    list: "array",
}


def create_messages_df(spark, values):
    rows = [
        ("t", 0, offset, moment(0), None, value) for offset, value in enumerate(values)
    ]
    return spark.createDataFrame(to_arrow_table("ping_messages", rows))


def parse_json_object(text, **options):
    try:
        parsed = json.loads(text or "", **options)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


@pytest.fixture(scope="module")
def mangled():
    """Return payloads fuzzed with random character deletions, insertions and substitutions."""
    rng = random.Random(0)
    seed_payloads = [
        value for value in EDGE_CASE_VALUES if value and len(value) < 1_000
    ]
    seed_payloads.append(
        '{"id":"a:","a:":"\\u12ab","mac" : -120.50e+10, "n": [10, {"m": "\\\\"}], "b":false}'
    )
    seed_payloads += [
        '{"id":1.10,"mac":"1.50,","x":[-0, 2E+3]}',
        '{"mac":"\\":1.0}","id": -0.50e-1 }',
    ]
    values = list(EDGE_CASE_VALUES)
    for text in rng.choices(seed_payloads, k=4_000):
        for _edit in range(rng.randint(1, 2)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *'"\\{}[],: 01\n'])
                + text[pos + rng.randint(0, 1) :]
            )
        values.append(text)
    return values


@pytest.mark.parametrize(
    ("read", "wanted"),
    [
        (
            time_text.current_time_ms,
            {
                "2025/03/17 09:30:00": BASE_MS,
                "17 Mar 2025 09:30:00 UTC": BASE_MS,
                "Mon, 17 Mar 2025 17:30:00 +0800": BASE_MS,
                "Sun, 17 Mar 2025 09:00:00 -0030": BASE_MS,
                "01 Jan 1970 00:00:00 +0100": -HOUR_MS,
                "2025/02/29 09:30:00": None,
                "2025/03/17 24:00:00": None,
                "2025/13/01 09:30:00": None,
                "2025/3/17 9:30:00": None,
                "2025/03/17 09:30:00 ": None,
                "31 Apr 2025 09:30:00 GMT": None,
                "17 MAR 2025 09:30:00 GMT": None,
                "17 Mar 2025 09:30:00": None,
                "1500/02/29 09:30:00": None,
                "03/17/2025 09:30:00": None,
            },
        ),
        (
            time_text.retired_time_ms,
            {
                "Mon Mar 17 09:30:00 2025": BASE_MS,
                "Fri Mar 17 09:30:00 2025": BASE_MS,
                "03/17/2025 09:30:00": BASE_MS,
                "17/03/2025 09:30:00": None,
                "2025/03/17 09:30:00": None,
            },
        ),
        (
            time_text.free_form_time_ms,
            {
                "Mar 17, 2025 9:30 AM": BASE_MS,
                "march 17 2025 9:30 pm": BASE_MS + 12 * HOUR_MS,
                "Monday, 17 March 2025 04:30 EST": BASE_MS,
                "17 Mar 2025 17:30:00 GMT+0800 (local time)": BASE_MS,
                "17 Mar 2025 17:30:00 +8": BASE_MS,
                "Mon Mar 17 09:30:00 2025": BASE_MS,
                "3/17/25 9:30": BASE_MS,
                "3/17/44": epoch_ms(datetime(2044, 3, 17)),
                "3/17/45": epoch_ms(datetime(1945, 3, 17)),
                "3/17/2045": epoch_ms(datetime(2045, 3, 17)),
                "2025/02/45 09:30:00": BASE_MS,
                "2025-03-17T09:30:00Z": None,
                "1742203800000": None,
                "clock not set": None,
                "": None,
            },
        ),
    ],
    ids=["current", "retired", "free form"],
)
def test_parses_timestamp_formats(spark, read, wanted):
    parsed_df = create_messages_df(spark, wanted).select(
        "msg_value", read(col("msg_value"))
    )
    assert dict(collect_sorted_rows(parsed_df)) == wanted


def test_lenient_parsing_only_changes_rows_rejected_by_strict_parsing(
    spark, medium_dir
):
    strict = collect_sorted_rows(event_time_parse(spark, medium_dir))
    lenient = collect_sorted_rows(lenient_time_parse(spark, medium_dir))
    changed = [
        (old, new) for old, new in zip(strict, lenient, strict=True) if old != new
    ]
    assert changed
    for (text, time_format, _, count), new in changed:
        assert time_format == "unreadable"
        assert new == (text, "free_form", new[2], count) and new[2] is not None


def test_reports_first_matching_rejection_reason(spark):
    expected = {
        "not json": "bad_json",
        '{"mac": null, "time": "soon"}': "missing_id",
        '{"id": "", "time": "soon"}': "missing_mac",
        '{"id": "", "mac": " ", "time": "soon"}': "bad_time",
        '{"id": 1, "mac": 2, "time": "1970/01/01 00:00:00"}': "nonpositive_time",
        '{"id": 1, "mac": 2, "time": "1970/01/01 00:00:01"}': None,
    }
    decoded_df = messages.decode(create_messages_df(spark, expected))
    assert (
        dict(collect_sorted_rows(decoded_df.select("msg_value", "reason"))) == expected
    )


def test_decoding_matches_strict_json_parser(spark, mangled):
    decoded_df = messages.decode(create_messages_df(spark, mangled)).select(
        "msg_offset", "reason", "id"
    )
    for offset, reason, page in collect_sorted_rows(decoded_df):
        record = parse_json_object(mangled[offset], parse_float=str, parse_int=str)
        assert (reason == "bad_json") == (record is None), mangled[offset]
        if record is not None and isinstance(record.get("id"), str | None):
            assert page == record.get("id"), mangled[offset]


@pytest.mark.parametrize("job", ["dwell_backfill_job", "dwell_stream_job"])
def test_preserves_numeric_literals_verbatim(spark, tmp_path, job):
    pages = ["1.10", "1.1", "1e3", "-0", "1E400", '{"a":[1.50,-0,"2.50",7]}']
    pages += ["12345678901234567890.5", "12345678901234567891.5"]
    values = (
        f'{{"id":{page},"mac":"c","time":"2025/03/17 09:3{minute}:00"}}'
        for minute, page in enumerate(pages)
    )
    rows = [
        ("page-pings", 0, n, moment(0), None, value) for n, value in enumerate(values)
    ]
    totals_df = all_jobs()[job](spark, write_tables(tmp_path, {"ping_messages": rows}))
    assert collect_sorted_rows(totals_df.select("id", "stay_ms")) == [
        (page, 0) for page in sorted(pages)
    ]


def test_free_form_backfill_reads_both_logs_with_custom_gap_threshold(spark, odd_dir):
    current_df = all_jobs()["dwell_backfill_job"](
        spark, odd_dir, gap_ms=60_000, free_form_times=True
    )
    combined_df = free_form_backfill_job(spark, odd_dir, gap_ms=60_000)
    last_ms = epoch_ms(datetime(2025, 3, 18, 21, 2))
    assert collect_sorted_rows(combined_df.where("id = 'old'")) == [
        ("old", "c", 120_000, 3, last_ms)
    ]
    common_columns = ["id", "mac", "stay_ms", "max_event_ms"]
    assert collect_sorted_rows(
        combined_df.where("id != 'old'").select(common_columns)
    ) == collect_sorted_rows(current_df.select(common_columns))


def test_field_type_profile_matches_strict_json_parser(spark, mangled):
    fields = (
        field for text in mangled for field in (parse_json_object(text) or {}).items()
    )
    expected = Counter((name, JSON_TYPES[type(value)]) for name, value in fields)
    profile_df = messages.profile_field_types(create_messages_df(spark, mangled))
    assert {
        (name, json_type): count
        for _, name, json_type, count, _ in collect_sorted_rows(profile_df)
    } == expected
