"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a codeword. Each bit splits the languages into two classes and is predicted by a naive
Bayes classifier over hashed byte n-grams. Decoding is loss-weighted (Escalera, Pujol and Radeva, 2008): the distance
from a text to a codeword is the logistic loss of each bit, weighted by that classifier's accuracy on the language.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    arrow_udf,
    count,
    count_if,
    create_map,
    lit,
    pmod,
    posexplode,
    struct,
    xxhash64,
)
from pyspark.sql.functions import col

from riskloom.llm.batches import to_list_array
from riskloom.llm.relations import named, sanitize_text
from riskloom.sources.scratch import ScratchTables

UNDETERMINED = "und"
# Limits the model size. A column with more distinct values than this is not a language label column.
MAX_LANGUAGES = 512
_FEATURE_BITS = 17
_MAX_NGRAM_LENGTH = 4
_WINDOW_BYTES = 1 << 14
_SMOOTHING = 0.01
# Translation table that maps non-letter ASCII bytes to spaces.
_LETTERS_ONLY = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_PREDICTION_SCHEMA = "struct<language: string, score: double, is_ambiguous: boolean>"


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model.

    ``codewords`` (+1 or -1) and ``reliability`` are indexed by (language, bit), and ``weights`` by (feature, bit).
    An extra last column of ``weights`` measures n-gram coverage: its margin is negative when too few of a text's
    n-grams were seen in training.
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return the log-likelihood ratio for each text and bit, summed over all n-grams.

        Because n-grams overlap, the sum is divided by the square root of their count.
        """
        margins = np.zeros((len(texts), self.weights.shape[1]))
        for margin, text in zip(margins, texts):
            ngram_count = 1
            for features in extract_ngram_features(text.as_py() or ""):
                margin += np.ones(len(features), np.float32) @ self.weights.take(
                    features, axis=0
                )
                ngram_count += len(features)
            margin /= math.sqrt(ngram_count)
        return margins

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return a score for each text and language: the softmax of the negative weighted loss against each codeword."""
        losses = [
            np.logaddexp(0, -bit * margins)
            @ (self.reliability * (self.codewords == bit)).T
            for bit in (1, -1)
        ]
        distances = sum(losses) / self.reliability.sum(axis=1)
        scores = np.exp(distances.min(axis=1, keepdims=True) - distances)
        return scores / scores.sum(axis=1, keepdims=True)

    def predict(self, text: Column | str, min_score_gap: float = 0.1) -> Column:
        """Classify the whole text and return a struct of ``language``, ``score`` (0 to 1) and ``is_ambiguous``.

        A prediction is ambiguous if the top two scores differ by less than ``min_score_gap``, or if the text is
        mostly out of vocabulary (e.g. in an unknown script). If the text is null or has no letters, or the model
        has no languages, the result is ``und`` with a score of 0 and is not ambiguous.
        """

        def classify(texts: pa.Array) -> pa.Array:
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            margins = self.margins(texts)
            scores = self.decode(margins[:, :-1])
            has_low_coverage = margins[:, -1] < 0
            second_best, best = np.sort(np.pad(scores, [(0, 0), (1, 0)]))[:, -2:].T
            labels = np.where(
                has_letter,
                np.array(self.languages, object)[scores.argmax(axis=1)],
                UNDETERMINED,
            )
            fields = [
                labels,
                best * has_letter,
                has_letter & (has_low_coverage | (best - second_best < min_score_gap)),
            ]
            return pa.StructArray.from_arrays(
                fields, ["language", "score", "is_ambiguous"]
            )

        if not self.languages:
            return struct(lit(UNDETERMINED), lit(0.0), lit(False)).cast(
                _PREDICTION_SCHEMA
            )
        return arrow_udf(classify, _PREDICTION_SCHEMA)(sanitize_text(text))


def fit_language_model(
    documents: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    sample_per_language: int = 10_000,
) -> LanguageModel:
    """Fit a model on whole labelled texts, sampling up to roughly ``sample_per_language`` texts per language.

    Texts are sampled by hash and deduplicated. Rows with a null label, an ``und`` label or no letters are
    ignored; if no rows remain, the model has no languages.
    """
    labelled = documents.select(
        named(label_column).cast("string").alias("language"),
        sanitize_text(named(text_column)).alias("text"),
    ).filter((col("language") != UNDETERMINED) & col("text").rlike(r"\p{L}"))
    text_counts = (
        labelled.groupBy("language")
        .agg(approx_count_distinct("text"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(f"{label_column} has more than {MAX_LANGUAGES} values")
    if not text_counts:
        return LanguageModel((), *np.empty((3, 0, 0)))

    languages = tuple(sorted(language for language, _ in text_counts))
    text_count = create_map(*[lit(value) for row in text_counts for value in row])[
        col("language")
    ]
    sampled_texts = labelled.filter(
        pmod(xxhash64("text"), text_count) < sample_per_language
    ).distinct()
    language_index = array_position(lit(list(languages)), col("language")) - 1
    with ScratchTables(documents.sparkSession) as scratch:
        sample = scratch.table(sampled_texts.withColumn("language", language_index))
        code = codewords(len(languages))
        counts = _count_features(sample, len(languages))
        weights = np.column_stack(
            [_fit_bit_weights(counts, code), _fit_coverage_weights(counts)]
        ).astype(np.float32, order="C")
        model = LanguageModel(languages, code, weights, np.abs(code))
        return replace(model, reliability=_estimate_bit_reliability(sample, model))


def filter_identified_languages(
    documents: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Return the rows whose predicted language is neither ``und`` nor ambiguous, preserving all columns.

    A model with no languages cannot classify, so it only filters out texts with no letters.
    """
    if not model.languages:
        return documents.filter(named(text_column).rlike(r"\p{L}"))
    prediction = model.predict(named(text_column))
    return documents.filter(
        (prediction["language"] != UNDETERMINED) & ~prediction["is_ambiguous"]
    )


def codewords(num_languages: int) -> np.ndarray:
    """Build a +1/-1 codeword per language, using an exhaustive code for up to six, else the best of 100 random codes."""
    if num_languages <= 6:
        split_masks = np.arange(1, max(2, 1 << num_languages - 1))
        return (split_masks >> np.arange(num_languages)[:, None] & 1) * 2 - 1
    balanced = np.tile(
        np.resize([1.0, -1.0], (num_languages, 1)),
        math.ceil(10 * math.log2(num_languages)),
    )
    codes = (
        np.random.default_rng(seed).permuted(balanced, axis=0) for seed in range(100)
    )
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max()
    ).astype(np.int64)


def extract_ngram_features(text: str) -> Iterator[np.ndarray]:
    """Yield the hashed byte n-grams (2 to 4 bytes) of the lowercased text, one bounded window at a time."""
    data = np.frombuffer(
        f" {text} ".lower().encode().translate(_LETTERS_ONLY), np.uint8
    )
    data = data[np.append(True, (data[1:] != ord(" ")) | (data[:-1] != ord(" ")))]
    for start in range(0, len(data), _WINDOW_BYTES):
        ngrams = [
            window := data[
                start : start + _WINDOW_BYTES + _MAX_NGRAM_LENGTH - 1
            ].astype(np.uint32)
        ]
        for length in range(1, _MAX_NGRAM_LENGTH):
            ngrams.append(ngrams[-1][:-1] << 8 | window[length:])
        # Fibonacci hashing: the multiplier is approximately 2^32 divided by the golden ratio.
        yield np.concatenate(
            [ngram[:_WINDOW_BYTES] for ngram in ngrams[1:]]
        ) * 0x9E3779B1 >> 32 - _FEATURE_BITS


def _count_features(sample: DataFrame, num_languages: int) -> np.ndarray:
    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["language"].unique():
                counts = np.zeros(1 << _FEATURE_BITS, np.int64)
                for text in batch["text"].filter(pc.equal(batch["language"], language)):
                    for features in extract_ngram_features(text.as_py()):
                        np.add.at(counts, features, 1)
                observed = np.flatnonzero(counts)
                yield pa.record_batch(
                    {
                        "cell": observed + (language.as_py() << _FEATURE_BITS),
                        "count": counts[observed],
                    }
                )

    totals = (
        sample.mapInArrow(count_ngrams, "cell bigint, count bigint")
        .groupBy("cell")
        .agg(F.sum("count"))
        .toArrow()
    )
    flat_indices, counts = (column.to_numpy() for column in totals.columns)
    return np.bincount(flat_indices, counts, num_languages << _FEATURE_BITS).reshape(
        num_languages, -1
    )


def _fit_bit_weights(counts: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Compute each feature's log-likelihood ratio for each bit, weighting the languages in a class equally."""
    frequencies = counts / counts.sum(axis=1, keepdims=True).clip(1)
    class_probs = (
        frequencies.T @ (code == bit) / (code == bit).sum(axis=0).clip(1)
        for bit in (1, -1)
    )
    log_positive, log_negative = (
        np.log(probs + _SMOOTHING / len(probs)) for probs in class_probs
    )
    return log_positive - log_negative


def _fit_coverage_weights(counts: np.ndarray) -> np.ndarray:
    """Compute weights whose sum is negative when a text's fraction of known n-grams is under half the expected coverage.

    The expected coverage is the Good-Turing estimate for the language with the lowest coverage.
    """
    expected_coverage = (
        1 - ((counts == 1).sum(axis=1) / counts.sum(axis=1).clip(1)).max()
    )
    return counts.any(axis=0) - expected_coverage / 2


def _estimate_bit_reliability(sample: DataFrame, model: LanguageModel) -> np.ndarray:
    """Return the Laplace-smoothed training accuracy for each language and bit."""

    def evaluate_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_correct = (
                model.margins(batch["text"])[:, :-1]
                * model.codewords[batch["language"].to_numpy()]
                > 0
            )
            yield pa.record_batch(
                {"language": batch["language"], "is_right": to_list_array(is_correct)}
            )

    evaluated = sample.mapInArrow(
        evaluate_bits, "language bigint, is_right array<boolean>"
    )
    grouped = evaluated.select(
        "language", posexplode("is_right").alias("bit", "is_right")
    ).groupBy("language", "bit")
    reliability = np.full(model.codewords.shape, 0.5)
    for language, bit, accuracy in grouped.agg(
        (count_if("is_right") + 1) / (count("*") + 2)
    ).collect():
        reliability[language, bit] = accuracy
    return reliability
