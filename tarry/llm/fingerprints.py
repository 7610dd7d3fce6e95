"""Order MinHash fingerprints (Marçais et al., 2019), as column expressions.

A text is treated as a sequence of word k-mers, each tagged with its occurrence number so that
repeats count. For each of many orderings, the smallest few k-mers are selected, sorted by text
position and hashed as a tuple. Two tuples match only if the texts share those k-mers *in the same
order*, so the fraction of matching tuples tracks edit distance. Plain MinHash ignores k-mer order.

The orderings are evenly spaced rotations of a single hash ring: the smallest k-mers under a
rotation are those just after its origin. One sort covers all orderings, and no shuffle is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    equal_null,
    flatten,
    get,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tarry.functions.binding import let
from tarry.llm.frames import map_ngrams, null_to_empty

# Kana and Han are written without spaces, so each such character is a word.
_WORD = r"[^\s\x{3040}-\x{9FFF}]+|\S"

# An entry packs a hash into the high 32 bits of a long and a text position into the low 32 bits.
_POSITION_MASK = (1 << 32) - 1
_HASH_MASK = ~_POSITION_MASK


def _pack_entry(position: Column, *hashed: Column) -> Column:
    return xxhash64(*hashed).bitwiseAND(_HASH_MASK).bitwiseOR(position)


def _indices(array: Column) -> Column:
    return transform(array, lambda _, index: index)


def _matches_previous_hash(entries: Column, entry: Column, index: Column) -> Column:
    return (
        entry.bitwiseXOR(get(entries, index - 1)).bitwiseAND(_HASH_MASK).eqNullSafe(0)
    )


def _sorted_kmers(words: Column, k: int) -> Column:
    """Return packed k-mers sorted by hash, then position. Fewer than `k` words form one k-mer."""
    return sort_array(map_ngrams(words, k, _pack_entry))


def _rehash_repeats(repeats: Column) -> Column:
    """Rehash each entry of the sorted `repeats` with its index among repeats of the same k-mer."""

    def rehash_entry(entry: Column, occurrence: Column) -> Column:
        return _pack_entry(
            entry.bitwiseAND(_POSITION_MASK), entry.bitwiseAND(_HASH_MASK), occurrence
        )

    def rehash_groups(group_starts: Column) -> Column:
        def rehash_group(start: Column, index: Column) -> Column:
            end = coalesce(get(group_starts, index + 1), F.size(repeats))
            return transform(F.slice(repeats, start + 1, end - start), rehash_entry)

        return flatten(transform(group_starts, rehash_group))

    group_starts = F.filter(
        _indices(repeats), lambda i: ~_matches_previous_hash(repeats, repeats[i], i)
    )
    return let(group_starts, rehash_groups)


def _disambiguate_occurrences(kmers: Column) -> Column:
    """Give each occurrence of a k-mer its own hash. The first occurrence keeps the original."""
    first_occurrences = F.filter(
        kmers, lambda entry, i: ~_matches_previous_hash(kmers, entry, i)
    )
    repeats = F.filter(kmers, lambda entry, i: _matches_previous_hash(kmers, entry, i))
    return concat(first_occurrences, let(repeats, _rehash_repeats))


def _hash_in_text_order(entries: Column) -> Column:
    by_position = transform(
        entries,
        lambda entry: shiftleft(entry, 32).bitwiseOR(shiftrightunsigned(entry, 32)),
    )
    return F.hash(
        transform(sort_array(by_position), lambda e: e.bitwiseAND(_POSITION_MASK))
    )


def _hash_tuples_after_origins(ring_with_origins: Column, tuple_size: int) -> Column:
    """Hash the entries that follow each origin in a sorted array of entries and origins."""

    def is_origin(entry: Column) -> Column:
        return entry.bitwiseAND(_POSITION_MASK) == _POSITION_MASK

    def add_wraparound(ring: Column) -> Column:
        return concat(ring, F.slice(ring, 1, tuple_size))

    def hash_tuples(ring: Column) -> Column:
        size = least(lit(tuple_size), shiftright(F.size(ring), 1))
        origin_indices = array_remove(
            transform(
                ring_with_origins,
                lambda entry, i: when(is_origin(entry), i).otherwise(-1),
            ),
            -1,
        )
        return transform(
            origin_indices,
            lambda i, rank: _hash_in_text_order(F.slice(ring, i - rank + 1, size)),
        )

    return let(
        let(
            F.filter(ring_with_origins, lambda entry: ~is_origin(entry)), add_wraparound
        ),
        hash_tuples,
    )


def signature(
    text: Column | str, k: int = 2, tuple_size: int = 2, tuples: int = 64
) -> Column:
    """Return the Order MinHash signature of the full text as an array of `tuples` integers.

    Words are split on whitespace of any kind or length. Null, empty and blank texts have the same
    signature. If a text has fewer than `tuple_size` k-mers, every tuple contains all of them.
    """
    if min(k, tuple_size, tuples) < 1:
        raise ValueError("k, tuple_size and tuples must be positive")
    origins = [(i << 64) // tuples - (1 << 63) | _POSITION_MASK for i in range(tuples)]
    words = regexp_extract_all(null_to_empty(text), lit(_WORD), 0)
    entries = let(
        let(words, lambda tokens: _sorted_kmers(tokens, k)), _disambiguate_occurrences
    )
    ring_with_origins = sort_array(concat(entries, lit(origins)))
    return let(
        ring_with_origins, lambda ring: _hash_tuples_after_origins(ring, tuple_size)
    )


def signature_to_hex(signature: Column | str) -> Column:
    """Encode a signature as a hex string with eight digits per tuple."""
    digits = transform(
        signature, lambda x: lpad(F.hex(x.bitwiseAND(_POSITION_MASK)), 8, "0")
    )
    return lower(array_join(digits, ""))


def signature_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching tuples: 1 for identical texts, 0 for unrelated ones."""
    return F.size(array_remove(zip_with(left, right, equal_null), False)) / F.size(left)


def fingerprint_documents(docs: DataFrame, **settings: int) -> DataFrame:
    """Return `doc_id`, the `signature` of `text` and its hex-encoded `fingerprint`.

    `settings` are passed to `signature`. Duplicate rows and null ids are processed like any other
    row. Other columns are ignored, and empty input returns no rows.
    """
    signatures = docs.select("doc_id", signature("text", **settings).alias("signature"))
    return signatures.withColumn("fingerprint", signature_to_hex("signature"))
