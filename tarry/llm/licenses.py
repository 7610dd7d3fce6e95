"""Detect license notices in documents using only built-in DataFrame functions.

Each text is split into overlapping *windows* of word shingles, and each template into *pieces*
short enough to fit entirely within a window. Candidates are found by joining windows to pieces on
their MinHash LSH band keys. Each candidate is then verified by exact containment: the fraction of
the template's shingles found around the window.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    arrays_zip,
    broadcast,
    coalesce,
    collect_list,
    exists,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tarry.functions.binding import let
from tarry.llm.frames import map_ngrams, null_to_empty
from tarry.llm.license_templates import CATEGORIES, TEMPLATES, LicenseTemplate
from tarry.workspace import materialize

_MAX_INDEX_ROWS = 1_000_000
_LOW_32_BITS = (1 << 32) - 1


@dataclass(frozen=True)
class ScanSettings:
    """Settings for matching texts against license templates.

    Attributes:
        shingle_words: Number of words per shingle.
        window: Number of shingles per window.
        piece: Maximum number of shingles per template piece. Windows overlap by `piece - 1`.
        min_containment: Minimum fraction of a template's shingles required for a match.
        rows_per_band: Number of MinHash values per band. A short notice covers so little of a
            window that using more than one requires thousands of bands.
        miss_probability: Upper bound on the false negative rate of candidate retrieval.
    """

    shingle_words: int = 3
    window: int = 16
    piece: int = 4
    min_containment: float = 0.8
    rows_per_band: int = 1
    miss_probability: float = 1e-6

    def __post_init__(self) -> None:
        if not (1 <= self.piece < self.window and 0 < self.min_containment <= 1):
            raise ValueError(
                "a piece must be shorter than a window, and containment in (0, 1]"
            )

    @property
    def stride(self) -> int:
        return self.window - self.piece + 1

    @property
    def least_similarity(self) -> float:
        """Lower bound on the Jaccard similarity of a match's best piece-window pair.

        A text that meets `min_containment` for a template also meets it for at least one piece.
        """
        min_overlaps = {
            size: math.ceil(self.min_containment * size)
            for size in range(1, self.piece + 1)
        }
        return min(
            overlap / (self.window + size - overlap)
            for size, overlap in min_overlaps.items()
        )

    @property
    def bands(self) -> int:
        """Minimum number of bands needed to meet `miss_probability` at `least_similarity`."""
        collision_probability = self.least_similarity**self.rows_per_band
        return math.ceil(
            math.log(self.miss_probability) / math.log1p(-collision_probability)
        )


def _hash_shingles(text_col: str, shingle_words: int) -> Column:
    """Hash each lowercased word shingle. A text shorter than `shingle_words` yields one shingle."""
    words = regexp_extract_all(lower(null_to_empty(text_col)), lit(r"[\p{L}\p{N}]+"), 0)
    return let(
        transform(words, lambda word: xxhash64(word)),
        lambda hashes: map_ngrams(
            hashes, shingle_words, lambda _, *ngram: xxhash64(*ngram)
        ),
    )


def _with_band_keys(
    df: DataFrame, length: int, stride: int, settings: ScanSettings
) -> DataFrame:
    """Explode each window of `length` `shingles` into a row per band, with `start` and `band_key`.

    Each hash function multiplies by an odd number modulo 2^32. Higher-order functions are avoided
    so that the exploded rows exist only inside a single whole-stage codegen loop.
    """
    last_index = F.size("shingles") - 1
    starts = sequence(
        lit(0), greatest(last_index - (length - stride), lit(0)), lit(stride)
    )
    shingle_cols = {
        f"member_{offset}": shiftright(
            F.col("shingles")[least(F.col("start") + offset, last_index)], 32
        )
        for offset in range(length)
    }
    # Inlining this struct turns the shingles into variables read once, outside the band loop.
    window_struct = struct(
        *(coalesce(col, lit(0)).alias(name) for name, col in shingle_cols.items())
    )

    def min_hash(multiplier: str) -> Column:
        """Return the window's MinHash value, tagged with the hash function's multiplier."""
        permuted = [
            (F.col(name) * F.col(multiplier)).bitwiseAND(_LOW_32_BITS)
            for name in shingle_cols
        ]
        return shiftleft(multiplier, 32).bitwiseOR(least(lit(_LOW_32_BITS), *permuted))

    multipliers = [f"multiplier_{row}" for row in range(settings.rows_per_band)]
    band_template = ", ".join(
        f"bigint(hash({{0}}, '{name}') | 1) AS {name}" for name in multipliers
    )
    bands_sql = ", ".join(
        f"struct({band_template.format(band_id)})" for band_id in range(settings.bands)
    )
    return (
        df.withColumn("start", explode(starts))
        .select("*", inline(array(window_struct)))
        .select("*", expr(f"inline(array({bands_sql}))"))
        .withColumn("band_key", reduce(xxhash64, map(min_hash, multipliers)))
        .drop(*shingle_cols, *multipliers)
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate], shingle_words: int
) -> DataFrame:
    columns = zip(LicenseTemplate._fields, *templates, strict=True)
    fields = [lit(values).alias(name) for name, *values in columns]
    exploded_df = spark.range(0, 1, 1, 1).select(posexplode(arrays_zip(*fields)))
    return exploded_df.select(F.col("pos").alias("template"), "col.*").select(
        "template",
        "license",
        "family",
        "category",
        _hash_shingles("text", shingle_words).alias("shingles"),
    )


def _build_band_index(templates_df: DataFrame, settings: ScanSettings) -> DataFrame:
    pieces_df = _with_band_keys(templates_df, settings.piece, settings.piece, settings)
    index_df = materialize(pieces_df.select("band_key", "template"))
    if index_df.count() > _MAX_INDEX_ROWS:
        raise ValueError(
            "too many templates for one scan; scan for them in several parts"
        )
    return index_df


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Return one row for each license detected in a document's full `text`.

    The columns are `doc_id`, `license`, `family`, `category` and `containment`, the highest
    fraction of a template's shingles found within one template length of a window. Null and empty
    texts have no matches. Rows with the same `doc_id`, including null, count as one document. Other
    columns are ignored. A template shorter than a shingle only matches a text of just those words.
    """
    if not templates:
        raise ValueError("a scan needs a template")
    templates_df = materialize(
        _build_template_table(docs.sparkSession, templates, settings.shingle_words)
    )
    doc_shingles_df = docs.select(
        "doc_id", _hash_shingles("text", settings.shingle_words).alias("shingles")
    )
    lookup_df = templates_df.withColumn("wanted", array_distinct("shingles"))
    lookup_df = lookup_df.withColumn("reach", F.size("shingles")).drop("shingles")
    slice_start = greatest(F.col("start") - F.col("reach"), lit(0))
    slice_end = F.col("start") + settings.window + F.col("reach")
    matched_shingles = array_intersect(
        F.slice("shingles", slice_start + 1, slice_end - slice_start), "wanted"
    )
    return (
        _with_band_keys(doc_shingles_df, settings.window, settings.stride, settings)
        .join(broadcast(_build_band_index(templates_df, settings)), "band_key")
        .join(broadcast(lookup_df), "template")
        .groupBy("doc_id", "license", "family", "category")
        .agg(F.max(F.size(matched_shingles) / F.size("wanted")).alias("containment"))
        .where(F.col("containment") >= settings.min_containment)
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Aggregate `find_licenses` results to one row per `doc_id`. Empty input returns no rows.

    Only the best-matching licenses in each family are reported, including ties.

    Returns:
        `doc_id`, a sorted and possibly empty `licenses` array, the most restrictive `category`
        and the highest `containment`. The last two are null if no license is detected.
    """

    def is_best_in_family(match: Column) -> Column:
        return ~exists(
            "matches",
            lambda other: (other.family == match.family)
            & (other.containment > match.containment),
        )

    def rank_category(category: Column) -> Column:
        rank = array_position(lit(list(CATEGORIES)), category)
        return struct(rank.alias("rank"), category.alias("name"))

    match = struct("license", "family", "category", "containment").alias("match")
    matches_df = find_licenses(docs, templates, settings).select("doc_id", match)
    return (
        matches_df.unionByName(docs.select("doc_id"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(collect_list("match").alias("matches"))
        .withColumn("best", F.filter("matches", is_best_in_family))
        .select(
            "doc_id",
            sort_array("best.license").alias("licenses"),
            array_max(transform("best.category", rank_category))["name"].alias(
                "category"
            ),
            array_max("best.containment").alias("containment"),
        )
    )
