"""Hierarchical language identification: predict the family, then the language within it.

Each family has a one-vs-rest linear SVM. Within the predicted family, one-vs-one SVMs vote on the
language, so each only learns to separate two closely related languages. All classifiers use the
same features: hashed words and byte trigrams of the full text.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    lit,
    map_from_arrays,
    struct,
    when,
)

from tarry.llm.frames import map_text_chunks, hash_to_uniform
from tarry.llm.linear_svm import SparseRows, fit_svm
from tarry.llm.words import SPACE, Words, iter_chunk_slices

UNDETERMINED = "und"

# ISO 639-1 codes by language family. An unlisted label is treated as its own family.
FAMILIES = {
    "Baltic": ("lt", "lv"),
    "Celtic": ("br", "cy", "ga", "gd"),
    "Finnic": ("et", "fi"),
    "Germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "Indo-Aryan": ("as", "bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "Iranian": ("fa", "ku", "ps", "tg"),
    "Malayo-Polynesian": ("id", "jv", "ms", "su", "tl"),
    "Romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "Semitic": ("am", "ar", "he", "mt"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
}

_FEATURE_BITS = 18
_DIMENSIONS = 1 << _FEATURE_BITS
_TRIGRAM_MULTIPLIER = np.uint32(0x9E3779B1)
# Maps the SVM target margin of 1 to a confidence of 0.98.
_CONFIDENCE_SLOPE = 4.0


def _extract_features(texts: pa.Array) -> SparseRows:
    """Encode each text as a unit vector: the square roots of its relative feature frequencies."""
    words = Words.of_letters(texts)
    data = words.data.astype(np.uint32)
    centers = np.flatnonzero(words.data != SPACE)
    trigrams = (data[:-2] << 16 | data[1:-1] << 8 | data[2:])[
        centers - 1
    ] * _TRIGRAM_MULTIPLIER
    trigram_counts = np.diff(np.searchsorted(centers, words.text_starts))
    row_offsets = np.arange(len(texts) + 1, dtype=np.uint32) << _FEATURE_BITS
    flat_indices = [
        np.repeat(row_offsets[:-1], counts) | hashes >> (32 - _FEATURE_BITS)
        for hashes, counts in (
            (trigrams, trigram_counts),
            (words.hashes().astype(np.uint32), words.counts),
        )
    ]
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    lengths = np.diff(np.searchsorted(flat_indices, row_offsets))
    frequencies = (counts / np.repeat(trigram_counts + words.counts, lengths)).astype(
        np.float32
    )
    return SparseRows(
        lengths, (flat_indices % _DIMENSIONS).astype(np.int32), np.sqrt(frequencies)
    )


def _margins_to_confidence(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(_CONFIDENCE_SLOPE / 2 * margins)


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


@dataclass(frozen=True)
class Family:
    """A language family, with its one-vs-rest SVM and a one-vs-one SVM per language pair."""

    languages: tuple[str, ...]
    against_rest: np.ndarray
    duels: Mapping[tuple[int, int], np.ndarray]

    @classmethod
    def fit(
        cls, languages: Sequence[str], features: SparseRows, labels: np.ndarray
    ) -> "Family":
        label_masks = [(labels == language).astype(int) for language in languages]
        pairwise_weights = {
            (first, second): fit_svm(
                features, label_masks[first] - label_masks[second], _DIMENSIONS
            )
            for first, second in combinations(range(len(languages)), 2)
        }
        return cls(
            tuple(languages),
            fit_svm(features, 2 * sum(label_masks) - 1, _DIMENSIONS),
            pairwise_weights,
        )

    def vote(self, features: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's top-voted language and the confidence of its lowest pairwise margin."""
        margins = np.full(
            (len(self.languages), len(self.languages), len(features)), np.inf
        )
        for (first, second), weights in self.duels.items():
            margins[first, second] = features.dot(weights)
            margins[second, first] = -margins[first, second]
        min_confidence = _margins_to_confidence(margins.min(axis=1))
        winners = ((margins > 0).sum(axis=1) + min_confidence).argmax(axis=0)
        return (
            np.array(self.languages, object)[winners],
            min_confidence[winners, np.arange(len(features))],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted hierarchical classifier. Its size depends only on the number of languages."""

    families: tuple[Family, ...]

    def predict(self, text: Column) -> Column:
        """Return a struct of `lang_pred` and `score`, as described in `identify_languages`."""
        unknown = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
        if not self.families:
            return unknown

        @arrow_udf("struct<lang_pred: string, score: double>")
        def predict_language(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self._decide(_extract_features(texts[chunk]))
                    for chunk in iter_chunk_slices(texts)
                ]
            )

        return when(_has_letter(text), predict_language(text)).otherwise(unknown)

    def _decide(self, features: SparseRows) -> pa.StructArray:
        margins = np.array(
            [features.dot(family.against_rest) for family in self.families]
        )
        family_ids = margins.argmax(axis=0)
        sorted_margins = np.sort(margins, axis=0)
        runner_up = sorted_margins[-2] if len(self.families) > 1 else -np.inf
        languages = np.empty(len(features), object)
        scores = _margins_to_confidence((sorted_margins[-1] - runner_up) / 2)
        for family_id in np.unique(family_ids):
            row_indices = np.flatnonzero(family_ids == family_id)
            languages[row_indices], confidence = self.families[family_id].vote(
                features.take(row_indices)
            )
            scores[row_indices] *= confidence
        return pa.StructArray.from_arrays(
            [pa.array(languages), scores], ["lang_pred", "score"]
        )


def _sample_features(train_df: DataFrame, max_examples: int) -> pa.Table:
    """Collect features for up to `max_examples` distinct texts, roughly balanced by language."""
    train_df = train_df.select(
        col("lang").cast("string"), "text", hash_to_uniform("text").alias("lot")
    )
    train_df = train_df.where(col("lang").isNotNull() & _has_letter(col("text")))
    counts_df = train_df.groupBy("lang").agg(approx_count_distinct("lot"))
    counts_by_lang = dict(counts_df.orderBy("lang").take(max_examples))
    if len(counts_by_lang) == max_examples:
        raise ValueError("max_examples must exceed the number of languages")
    count_map = map_from_arrays(
        lit(list(counts_by_lang)), lit(list(counts_by_lang.values()))
    )
    expected_rank = col("lot") * count_map.cast("map<string, long>")[col("lang")]

    def featurize(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        features = _extract_features(batch["text"])
        offsets = np.append(features.starts, len(features.columns)).astype(np.int32)
        yield (
            batch.drop_columns("text")
            .append_column(
                "columns", pa.ListArray.from_arrays(offsets, features.columns)
            )
            .append_column("values", pa.ListArray.from_arrays(offsets, features.values))
        )

    ranked_df = train_df.select("lang", expected_rank.alias("rank"), "text")
    sampled_df = ranked_df.where(
        col("rank") * len(counts_by_lang) <= max_examples
    ).distinct()
    schema = "lang string, rank double, columns array<int>, values array<float>"
    features_df = map_text_chunks(sampled_df, "text", featurize, schema)
    return features_df.orderBy("rank", "lang").limit(max_examples).toArrow()


def fit_language_model(
    train_df: DataFrame,
    max_examples: int = 4000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Train a language classifier on the `text` and `lang` columns of `train_df`.

    Args:
        train_df: Labeled documents. Rows with a null `lang` or no letters are skipped, and
            duplicate rows count once. Other columns are ignored.
        max_examples: Maximum number of full texts used to fit the SVMs. The budget is split
            evenly across languages, and texts are sampled by hash.
        families: Language labels grouped by family.
    """
    sample = _sample_features(train_df, max_examples)
    columns = sample["columns"].combine_chunks()
    values = sample["values"].combine_chunks()
    parts = columns.value_lengths(), columns.flatten(), values.flatten()
    features = SparseRows(*(part.to_numpy() for part in parts))
    labels = sample["lang"].to_numpy()
    distinct_labels = set(labels)
    family_groups = [
        sorted(distinct_labels.intersection(members)) for members in families.values()
    ]
    singleton_groups = [
        [language]
        for language in sorted(distinct_labels.difference(*families.values()))
    ]
    groups = filter(None, family_groups + singleton_groups)
    return LanguageModel(
        tuple(Family.fit(languages, features, labels) for languages in groups)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for each row of `docs`, using its full `text`.

    The score is the product of the family and language confidences. Each is 0.5 on a tie, which
    resolves to the first family or language. Null texts and texts without letters get `und` with
    score 0, as do all texts if the model had no training data. Duplicate rows and null ids are
    scored like any other row, and extra columns are ignored. Empty input returns an empty
    DataFrame.
    """
    predictions_df = docs.select("doc_id", model.predict(col("text")).alias("found"))
    return predictions_df.select("doc_id", "found.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.35,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Filter to rows identified as one of `languages` (default: any) with at least `min_score`."""
    prediction = model.predict(col("text"))
    language = prediction["lang_pred"]
    is_target_language = (
        language != UNDETERMINED
        if languages is None
        else language.isin(list(languages))
    )
    return docs.where(is_target_language & (prediction["score"] >= min_score))
