"""Test license scanning against a brute-force window search. Text around notices is synthetic."""

import random
import re

import pytest

from tarry.llm import jobs
from tarry.llm.license_templates import TEMPLATES
from tarry.llm.licenses import ScanSettings, find_licenses, scan_licenses
from tests.compare import collect_sorted_rows
from tests.llm.rows import documents, prose, uses_python_udf
from tests.llm.sql import run_sql


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return list(zip(words, words[1:], words[2:], strict=False))


def match_licenses_brute_force(texts):
    best_scores, settings = {}, ScanSettings()
    for doc_id, doc_shingles in enumerate(map(shingles, texts)):
        for template in TEMPLATES:
            template_shingles = shingles(template.text)
            for start in range(0, len(doc_shingles), settings.stride):
                window = doc_shingles[
                    max(start - len(template_shingles), 0) : start
                    + settings.window
                    + len(template_shingles)
                ]
                containment = len(set(template_shingles).intersection(window)) / len(
                    set(template_shingles)
                )
                if containment >= max(
                    0.8, best_scores.get((doc_id, template.license), 0)
                ):
                    best_scores[doc_id, template.license] = containment
    return sorted((*match, containment) for match, containment in best_scores.items())


@pytest.mark.parametrize(
    "settings", [ScanSettings(), ScanSettings(window=6, rows_per_band=2)]
)
def test_lsh_bands_satisfy_miss_probability_bound(settings):
    collision_probability = settings.least_similarity**settings.rows_per_band
    assert (1 - collision_probability) ** settings.bands <= settings.miss_probability


def test_finds_exact_and_edited_templates_at_any_offset(spark):
    rng, texts = random.Random(0), []
    for i, template in enumerate(TEMPLATES * 2):
        words = template.text.split()
        if i >= len(TEMPLATES):
            words[rng.randrange(len(words))] = "changed"
        texts.append(f"{prose(i, i % 29)} {' '.join(words)} {prose(1, i % 7)}")
    result_df = find_licenses(documents(spark, enumerate(texts)))
    assert collect_sorted_rows(
        result_df.select("doc_id", "license", "containment")
    ) == match_licenses_brute_force(texts)


def test_handles_edge_case_rows_license_versions_and_ties(spark):
    gpl = next(
        t.text for t in TEMPLATES if t.license == "GPL-2.0" and "published" in t.text
    )
    texts = [
        None,
        "",
        f"under the MIT {prose(0, 200)} the MIT License",
        f"{prose(0, 100_000)}\nALL RIGHTS\nRESERVED",
        gpl,
        "CC BY 4.0, or else CC BY-NC 4.0. Released under the MIT License.",
    ]
    result_df = scan_licenses(
        documents(spark, [*enumerate(texts), (4, gpl), (None, gpl)])
    )
    assert not uses_python_udf(result_df)
    assert collect_sorted_rows(result_df) == [
        (None, ["GPL-2.0"], "copyleft", 1),
        *((doc_id, [], None, None) for doc_id in range(3)),
        (3, ["All-Rights-Reserved"], "proprietary", 1),
        (4, ["GPL-2.0"], "copyleft", 1),
        (5, ["CC-BY-4.0", "CC-BY-NC-4.0", "MIT"], "non-commercial", 1),
    ]


def test_detected_licenses_match_mentions_in_sample_corpus(spark, medium_dir):
    mentions_sql = "SELECT doc_id, regexp_matches(text, '(?i)license|rights reserved') FROM documents"
    result_df = jobs.license_scan(spark, medium_dir).selectExpr(
        "doc_id", "size(licenses) > 0"
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        run_sql(mentions_sql, medium_dir)
    )


def test_empty_input_returns_no_licenses(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
