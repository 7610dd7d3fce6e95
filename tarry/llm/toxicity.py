"""Toxicity detection using maximal-scoring segments of token log-odds.

A *token* is a word or one of its stems. Each token's log-odds of appearing in a toxic document is
estimated from labelled documents and smoothed with a Dirichlet prior. Significantly toxic tokens
form the lexicon; all other words share a small negative background score. Each text is then
scanned for maximal segments. Since the scores are log-odds, a clean text of `n` words is expected
to have about `n * exp(-s)` segments of score `s`, so `s - ln n` is a segment's length-normalised
*evidence*. The evidence of significant segments is summed and calibrated with a Gumbel
distribution.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, count_distinct

from tarry.llm.frames import map_text_chunks, hash_to_uniform
from tarry.llm.segments import GumbelCalibration, maximal_segments
from tarry.llm.words import MAX_TEXTS_PER_CHUNK, Words, iter_chunk_slices, mix64
from tarry.workspace import materialize

THRESHOLD = 0.3

_STEM_BYTES = (4, 6)
_CONTEXT_WORDS = 4
# Prior strength as a document pseudocount per token, split in proportion to the classes.
_PRIOR_DOCUMENTS = 1.0
_MIN_LOG_ODDS = 2.5
_MIN_LOG_LIKELIHOOD_RATIO = 6.0
_PREFILTER_BITS = 20
_PASSAGES_TYPE = (
    "array<struct<start: int, end: int, log_odds: double, p_value: double>>"
)
_PASSAGES_ARROW_TYPE = pa.list_(
    pa.struct(
        {"start": "int32", "end": "int32", "log_odds": "double", "p_value": "double"}
    )
)


def _tokens(words: Words) -> np.ndarray:
    """Hash words and their stems, one row per token type, reserving low bits for the text index."""
    stems = [mix64(words.prefixes(length) << 8 | length) for length in _STEM_BYTES]
    return np.array([words.hashes(), *stems]).view(np.int64) & -MAX_TEXTS_PER_CHUNK


def _count_tokens(labelled: DataFrame) -> DataFrame:
    """Count the `toxic` and `clean` documents that contain each `token`.

    Toxic documents are deduplicated by the words that follow the token. Otherwise, duplicate
    documents or a shared footer would cause ordinary words to be scored as toxic.
    """

    def extract_occurrences(chunk: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = Words.of_letters(chunk["text"])
        text_idx = words.text_numbers()
        unique_keys, first_idx = np.unique(_tokens(words) | text_idx, return_index=True)
        tokens = unique_keys & -MAX_TEXTS_PER_CHUNK
        word_idx = first_idx % max(len(text_idx), 1)
        is_toxic = chunk["toxic"].to_numpy()[text_idx[word_idx]] == 1
        contexts = words.phrase_hashes(_CONTEXT_WORDS)[word_idx[is_toxic]].astype(
            np.int32
        )
        clean_tokens, counts = np.unique(tokens[~is_toxic], return_counts=True)
        names = ["token", "context", "clean"]
        yield pa.record_batch(
            [tokens[is_toxic], contexts, np.zeros(len(contexts), np.int64)], names
        )
        yield pa.record_batch(
            [clean_tokens, pa.nulls(len(clean_tokens), pa.int32()), counts], names
        )

    return (
        map_text_chunks(
            labelled, "text", extract_occurrences, "token long, context int, clean long"
        )
        .groupBy("token")
        .agg(count_distinct("context").alias("toxic"), F.sum("clean").alias("clean"))
    )


def _log_odds(
    n_toxic: np.ndarray, n_clean: np.ndarray, toxic_rate: float
) -> np.ndarray:
    """Return smoothed log-odds from token counts, or 0 for tokens not significantly toxic."""
    log_odds, log_likelihood_ratio = 0.0, 0.0
    for sign, count, rate in ((1, n_toxic, toxic_rate), (-1, n_clean, 1 - toxic_rate)):
        expected = np.maximum(n_toxic + n_clean, 1) * rate
        log_odds += sign * np.log(count / rate + _PRIOR_DOCUMENTS)
        log_likelihood_ratio += count * np.log(np.maximum(count, 1) / expected)
    is_significant = (log_odds >= _MIN_LOG_ODDS) & (
        log_likelihood_ratio >= _MIN_LOG_LIKELIHOOD_RATIO
    )
    return np.where(is_significant, log_odds, 0.0)


@dataclass(frozen=True)
class Lexicon:
    """A lookup table of token toxicity scores.

    Attributes:
        tokens: Sorted token hashes.
        scores: Three rows of per-token log-odds: using all documents, leaving out one clean
            document containing the token, and leaving out one toxic document.
        background: The negative score for words not in the lexicon.
    """

    tokens: np.ndarray
    scores: np.ndarray
    background: float

    @classmethod
    def fit(cls, labelled: DataFrame) -> "Lexicon":
        counts = materialize(_count_tokens(labelled))
        sums = counts.agg(F.sum("toxic"), F.sum("clean")).first()
        total_toxic, total_clean = ((total or 0) + 1 for total in sums)
        toxic_rate = total_toxic / (total_toxic + total_clean)
        is_enriched = col("toxic") / total_toxic > 2 * (col("clean") - 1) / total_clean
        has_min_support = (
            col("toxic") * -math.log(toxic_rate) >= _MIN_LOG_LIKELIHOOD_RATIO
        )
        candidates = (
            counts.where(is_enriched & has_min_support).toArrow().sort_by("token")
        )
        tokens, n_toxic, n_clean = (column.to_numpy() for column in candidates.columns)
        variants = (
            (n_toxic, n_clean),
            (n_toxic, np.maximum(n_clean - 1, 0)),
            (n_toxic - 1, n_clean),
        )
        scores = np.array([_log_odds(*variant, toxic_rate) for variant in variants])
        in_lexicon = scores[0] > 0
        has_score = scores.any(axis=0)
        background_ratio = (1 - n_toxic[in_lexicon].sum() / total_toxic) / (
            1 - n_clean[in_lexicon].sum() / total_clean
        )
        return cls(
            tokens[has_score],
            scores[:, has_score],
            min(math.log(background_ratio), -1e-3),
        )

    def scan(
        self, texts: pa.Array, labels: pa.Array | None = None
    ) -> tuple[np.ndarray, list]:
        """Return the evidence and significant passages for each text in a chunk.

        If `labels` is given, the texts must be training examples and are scored leave-one-out.
        """
        words = Words.of_letters(texts)
        variants = (
            np.zeros(len(texts), int) if labels is None else labels.to_numpy() + 1
        )
        word_scores = self._word_scores(words, variants)
        hits = np.flatnonzero(word_scores)
        # Collapse the background words before each hit into one scan step, followed by the hit.
        gap_scores = (np.diff(hits, prepend=-1) - 1) * self.background
        steps = np.column_stack([gap_scores, word_scores[hits]])
        starts, ends = (
            positions[hits].tolist() for positions in words.character_spans()
        )
        evidence = np.full(len(texts), -np.inf)
        passages = [[] for _ in range(len(texts))]
        log_lengths = np.log(np.maximum(words.counts, 1)).tolist()
        for i, (first, end) in enumerate(
            pairwise(np.searchsorted(hits, words.bounds).tolist())
        ):
            if first == end:
                continue
            segments = maximal_segments(steps[first:end].ravel().tolist())
            margins = [segment.score - log_lengths[i] for segment in segments]
            evidence[i] = sum(margin for margin in margins if margin > 0) or max(
                margins
            )
            for (start, stop, score), margin in zip(segments, margins, strict=True):
                if margin > 0:
                    span = starts[first + start // 2], ends[first + stop // 2 - 1]
                    passages[i].append((*span, score, -math.expm1(-math.exp(-margin))))
        return evidence, passages

    def _word_scores(self, words: Words, variants: np.ndarray) -> np.ndarray:
        """Return each word's maximum token score, or 0 if none of its tokens is in the lexicon."""
        tokens = _tokens(words)
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[self.tokens >> (64 - _PREFILTER_BITS)] = True
        token_type, word_idx = np.nonzero(prefilter[tokens >> (64 - _PREFILTER_BITS)])
        token_idx = (
            np.searchsorted(self.tokens, tokens[token_type, word_idx], "right") - 1
        )
        is_match = self.tokens[token_idx] == tokens[token_type, word_idx]
        word_idx = word_idx[is_match]
        token_idx = token_idx[is_match]
        max_scores = np.zeros(tokens.shape[1])
        np.maximum.at(
            max_scores,
            word_idx,
            self.scores[variants[words.text_numbers()[word_idx]], token_idx],
        )
        return max_scores


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    calibration: GumbelCalibration

    def predict(self, text: Column) -> Column:
        """Return a struct column of `score` and `passages`, as described in `score_toxicity`."""

        def score_chunk(texts: pa.Array) -> pa.StructArray:
            evidence, passages = self.lexicon.scan(texts)
            columns = [
                self.calibration.probability(evidence),
                pa.array(passages, _PASSAGES_ARROW_TYPE),
            ]
            return pa.StructArray.from_arrays(columns, ["score", "passages"])

        @arrow_udf(f"struct<score: double, passages: {_PASSAGES_TYPE}>")
        def predict_toxicity(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [score_chunk(texts[chunk]) for chunk in iter_chunk_slices(texts)]
            )

        return predict_toxicity(text)


def _calibrate(lexicon: Lexicon, labelled: DataFrame) -> GumbelCalibration:
    """Fit the Gumbel calibration to a histogram of leave-one-out evidence (a few hundred bins)."""

    @arrow_udf("double")
    def compute_evidence(texts: pa.Array, labels: pa.Array) -> pa.Array:
        parts = [
            lexicon.scan(texts[chunk], labels[chunk])[0]
            for chunk in iter_chunk_slices(texts)
        ]
        return pa.array(np.round(np.minimum(np.concatenate(parts), 100) * 4) / 4)

    histogram = (
        labelled.select(compute_evidence("text", "toxic").alias("evidence"), "toxic")
        .groupBy("evidence")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - col("toxic")).alias("clean"))
        .toArrow()
        .sort_by("evidence")
    )
    return GumbelCalibration.fit(*(column.to_numpy() for column in histogram.columns))


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_labels: int = 200_000
) -> ToxicityModel:
    """Train on the `text` of `docs`, joined on `doc_id` to `labels` where `toxic` is 0 or 1.

    Null labels and ids are ignored, and conflicting labels resolve to toxic. Without toxic
    examples, every text scores 0. Labels are sampled by id hash up to `max_labels`, which also
    bounds the broadcast size and the vocabulary from which the lexicon is selected.
    """
    labels = labels.select("doc_id", col("toxic").cast("int")).where("toxic IN (0, 1)")
    sample = materialize(
        labels.where(hash_to_uniform("doc_id") * labels.count() <= max_labels)
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(hash_to_uniform("doc_id"))
        .limit(max_labels)
    )
    labelled = (
        docs.select("doc_id", "text").join(broadcast(sample), "doc_id").drop("doc_id")
    )
    lexicon = Lexicon.fit(labelled)
    return ToxicityModel(lexicon, _calibrate(lexicon, labelled))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Score the full `text` of every row in `docs` for toxicity.

    Null or empty text scores the same as any text with no toxic words. Duplicate rows and null ids
    are scored normally, and other columns are ignored. Empty input returns no rows.

    Returns:
        `doc_id`; `score`, the probability of being toxic; `predicted`, 1 if `score` is at least
        `threshold`; and `passages`, the segments expected less than once by chance (E-value below
        1), each with `start` and exclusive `end` offsets in code points, `log_odds` and `p_value`.
    """
    scored = docs.select("doc_id", model.predict(col("text")).alias("found"))
    predicted = (col("found.score") >= threshold).cast("int")
    return scored.select(
        "doc_id", "found.score", predicted.alias("predicted"), "found.passages"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged."""
    return docs.where(model.predict(col("text"))["score"] < threshold)
