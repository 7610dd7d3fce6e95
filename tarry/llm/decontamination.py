"""Detect benchmark items in documents, including copies with different numbers, names or units.

Texts are tokenized into a template in which each number, name and unit is a typed *placeholder*.
Sliding windows over the template are hash-joined with the benchmark's windows. Matches that place
an item at the same document offset form an *alignment*, which counts only if its substitutions are
consistent: each item value maps to one document value, and distinct names remain distinct.

Only DataFrame functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    greatest,
    initcap,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tarry.functions.binding import let
from tarry.llm.frames import filter_by_id, null_to_empty
from tarry.operators.skew import fits_broadcast, salted_join, bloom_prefilter
from tarry.workspace import materialize

# Templates encode placeholders by their type code and all other tokens by their hash.
_NUMBER, _NAME, _UNIT = 1, 2, 3
# Chinese and Japanese have no spaces between words, so each of their characters is a token.
_HAN_OR_KANA = r"\x{3005}-\x{9FFF}\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}"
_WORD = r"[\p{L}\p{M}&&[^" + _HAN_OR_KANA + r"]]+|\p{L}\p{M}*"
_TOKEN = _WORD + r"|[0-9]++(?:[.,][0-9]++)*+|[\p{N}\p{Sc}%°]"
_CAPITALISED = r"^\p{Lu}\p{M}*\p{Ll}"

# Spelled-out English numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, currency, etc. These nouns have regular plurals;
# `UNITS` adds irregular forms, abbreviations and symbols.
_UNIT_NOUNS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile
    milligram gram kilogram ounce pound ton tonne
    milliliter millilitre liter litre pint quart gallon
    second minute hour day week month year
    cent dollar euro rupee
    degree joule calorie watt volt acre hectare
""".split()
UNITS = [
    *_UNIT_NOUNS,
    *(f"{noun}s" for noun in _UNIT_NOUNS),
    *"mm cm km inch inches foot feet ft mg kg oz lb lbs ml mph kph yen percent".split(),
    *"$€£¥₹%°",
]

# English words that are capitalized at the start of a sentence and must not be treated as names.
SENTENCE_OPENERS = """
    after all an and are as at before but by calculate can compute did do does each every explain
    find for from given he her his how if in is it its let of on she so solve suppose that the
    their then there these they this to was we what when where which while who why with you
""".split()


@dataclass(frozen=True)
class LeakSettings:
    """Thresholds for detecting benchmark leakage.

    Attributes:
        window: Window size in tokens. A shorter item forms a single window.
        min_tokens: Minimum item tokens a document must match. A shorter item must match in full.
        min_item_tokens: Items with fewer tokens are treated as common phrases and ignored.
        min_consistency: Minimum fraction of non-conflicting substitutions in an alignment.
    """

    window: int = 8
    min_tokens: int = 13
    min_item_tokens: int = 5
    min_consistency: float = 0.9


def _template_token(word: Column, value: Column) -> Column:
    number_or_unit = when(value.isin(NUMBER_WORDS), _NUMBER).otherwise(_UNIT)
    starts_with_digit = value < "a"
    is_name = (word != value) & word.rlike(_CAPITALISED) & ~value.isin(SENTENCE_OPENERS)
    return (
        when(value.isin(NUMBER_WORDS + UNITS), number_or_unit)
        .when(starts_with_digit, _NUMBER)
        .when(is_name, _NAME)
        .otherwise(xxhash64(value))
    )


def _caseless_token(token: Column, value: Column) -> Column:
    return when(token == _NAME, xxhash64(value)).otherwise(token)


def _canonicalize(text: Column) -> Column:
    """Tokenize `text` into a struct of lowercase `values`, `template` and `caseless` template.

    Names are detected by capitalization, so the caseless template treats them as ordinary words.
    """

    def from_template(values: Column, template: Column) -> Column:
        caseless = zip_with(template, values, _caseless_token)
        return struct(
            values.alias("values"),
            template.alias("template"),
            caseless.alias("caseless"),
        )

    def from_values(words: Column, values: Column) -> Column:
        template = zip_with(words, values, _template_token)
        return let(template, lambda template: from_template(values, template))

    def from_words(words: Column) -> Column:
        return let(transform(words, lower), lambda values: from_values(words, values))

    return let(regexp_extract_all(null_to_empty(text), lit(_TOKEN), 0), from_words)


def _is_placeholder(token: Column) -> Column:
    return shiftright(token, 2) == 0


def _has_word(template: Column) -> Column:
    return ~(
        _is_placeholder(array_min(template)) & _is_placeholder(array_max(template))
    )


def _explode_windows(
    texts: DataFrame, widths: Column, template_cols: Sequence[str]
) -> DataFrame:
    """Explode `tokens` to one row per window and join `key`, with `start`, `values` and `template`.

    Each window gets a case-insensitive key, plus a key for each of `template_cols` that has a name
    in that window. A window of only placeholders, such as part of a numeric table, is too generic
    to match as a template. It is keyed on its values instead, so it only matches verbatim.
    """

    def slice_window(tokens_col: str) -> Column:
        return F.slice(tokens_col, col("start") + 1, col("width"))

    values = slice_window("tokens.values")
    caseless = slice_window("tokens.caseless")
    caseless_key = when(_has_word(caseless), xxhash64(caseless)).otherwise(
        xxhash64(values)
    )
    masked_name_keys = [
        when(array_contains(template, _NAME) & _has_word(template), xxhash64(template))
        for template in map(slice_window, template_cols)
    ]
    last_start = greatest(size("tokens.values") - col("width"), lit(0))
    return (
        texts.withColumn("width", explode(widths))
        .withColumn("start", explode(sequence(lit(0), last_start)))
        .withColumn("key", explode(array(caseless_key, *masked_name_keys)))
        .where(col("key").isNotNull())
        .withColumns({"values": values, "template": slice_window("tokens.template")})
        .drop("tokens")
    )


def _build_benchmark_index(benchmark: DataFrame, settings: LeakSettings) -> DataFrame:
    """Index items in caseless, original and title-case forms, as name detection depends on case."""
    items = materialize(
        benchmark.select("item_id", "text")
        .distinct()
        .select(
            "item_id",
            xxhash64("text").alias("spelling"),
            _canonicalize(col("text")).alias("tokens"),
            _canonicalize(initcap("text"))["template"].alias("titled"),
        )
    ).withColumn("item_tokens", size("tokens.values"))
    eligible_items = items.where(col("item_tokens") >= max(settings.min_item_tokens, 1))
    width = array(least("item_tokens", lit(settings.window)))
    windows = _explode_windows(eligible_items, width, ["tokens.template", "titled"])
    windows = windows.drop("titled").distinct()
    return materialize(
        windows.withColumnsRenamed({"start": "item_start", "values": "item_values"})
    )


def _align_tokens(
    docs: DataFrame, index: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Pair each item token in a matching window with the corresponding document token."""
    texts = docs.select(
        "doc_id", explode(array(_canonicalize(col("text")))).alias("tokens")
    )
    windows = _explode_windows(texts, lit(list(widths)), ["tokens.template"])
    windows = windows.select("doc_id", "start", "key", "values")
    if fits_broadcast(index):
        joined = windows.join(broadcast(index), "key")
    else:
        candidates = materialize(bloom_prefilter(windows, ["key"], index.select("key")))
        joined = salted_join(candidates, index, ["key"], spread_by="doc_id")
    # Title case makes ordinary words look like names, so allow substitutions only at the item's
    # original placeholders.
    token_matches = transform(
        "template",
        lambda token, i: _is_placeholder(token)
        | (get("values", i) == get("item_values", i)),
    )
    offset = col("at")
    return (
        joined.where(array_min(token_matches))
        .select("*", posexplode("values").alias("at", "value"))
        .groupBy(
            "doc_id",
            "item_id",
            "item_tokens",
            "spelling",
            (col("start") - col("item_start")).alias("shift"),
            (col("item_start") + offset).alias("position"),
            get("template", offset).alias("type"),
            get("item_values", offset).alias("item_value"),
            "value",
        )
        .agg(F.max(col("values") == col("item_values")).alias("verbatim"))
    )


def _evaluate_alignments(
    aligned_tokens: DataFrame, min_consistency: float
) -> DataFrame:
    """Collect each alignment's matched item `positions` and the subset matched `verbatim`.

    An alignment with inconsistent substitutions keeps only the positions from verbatim windows.
    """

    def count_duplicates(values: Column) -> Column:
        return size(values) - size(array_distinct(values))

    substitution = when(
        _is_placeholder(col("type")), struct("type", "item_value", "value")
    )
    names = F.filter("fillings", lambda x: x["type"] == _NAME)
    conflicts = count_duplicates(col("fillings.item_value")) + count_duplicates(
        names["value"]
    )
    is_consistent = size("fillings") - conflicts >= min_consistency * size("fillings")
    matched_positions = when(is_consistent, col("positions")).otherwise(col("verbatim"))
    return (
        aligned_tokens.groupBy("doc_id", "item_id", "item_tokens", "spelling", "shift")
        .agg(
            collect_list("position").alias("positions"),
            collect_list(when(col("verbatim"), col("position"))).alias("verbatim"),
            collect_set(substitution).alias("fillings"),
        )
        .withColumn("positions", matched_positions)
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Find `benchmark` items (`item_id`, `text`) anywhere in the `text` of `docs`.

    Null text, empty text and empty input produce no matches. Rows that share an id, including a
    null id, are treated as one document or item, so duplicates count once. Other columns are
    ignored.

    Returns:
        One row per document and leaked item: `doc_id`, `item_id`, the number of item tokens matched
        (`matched_tokens`), their fraction of the item (`coverage`), and whether any matched only
        with substituted values (`reparameterised`).
    """
    index = _build_benchmark_index(benchmark, settings)
    widths = sorted(row.width for row in index.select("width").distinct().collect())
    aligned_tokens = _align_tokens(docs, index, widths or [settings.window])
    is_verbatim = array_contains("verbatim", col("position"))
    return (
        _evaluate_alignments(aligned_tokens, settings.min_consistency)
        .withColumn("position", explode("positions"))
        .groupBy("doc_id", "item_id", "position")
        .agg(
            F.max("item_tokens").alias("item_tokens"),
            F.max(is_verbatim).alias("verbatim"),
        )
        .groupBy("doc_id", "item_id")
        .agg(
            count("*").alias("matched_tokens"),
            (count("*") / F.max("item_tokens")).alias("coverage"),
            (~F.min("verbatim")).alias("reparameterised"),
        )
        .where((col("matched_tokens") >= settings.min_tokens) | (col("coverage") == 1))
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Aggregate the results of `find_leaks` to one row per `doc_id`.

    Returns:
        `doc_id`, a `contaminated` flag, the number of leaked items (`n_items`), and the `item_id`,
        `matched_tokens` and `reparameterised` of the longest leak, with ties broken by the lowest
        `item_id`. For a clean document, the last three are null, 0 and false.
    """
    leak = struct((-col("matched_tokens")).alias("rank"), "item_id", "reparameterised")
    leaks = find_leaks(docs, benchmark, settings).select("doc_id", leak.alias("leak"))
    return (
        leaks.unionByName(docs.select("doc_id"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(count("leak").alias("n_items"), F.min("leak").alias("longest"))
        .select(
            "doc_id",
            (col("n_items") > 0).alias("contaminated"),
            "n_items",
            "longest.item_id",
            zeroifnull(-col("longest.rank")).alias("matched_tokens"),
            coalesce("longest.reparameterised", lit(False)).alias("reparameterised"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop rows whose `doc_id` is null or reported by `find_leaks`, leaving the rest unchanged."""
    docs = docs.where(col("doc_id").isNotNull())
    contaminated_ids = materialize(
        find_leaks(docs, benchmark, settings).select("doc_id").distinct()
    )
    return filter_by_id(docs, contaminated_ids, keep=False)
