"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.llm.buffers import (
    GOLDEN_RATIO_64,
    blocks,
    code_points,
    lengths_to_offsets,
    run_starts,
)
from dayloom.llm.expressions import null_to_empty

UNDETERMINED = "und"

_BLOCK_BYTES = 2**20
_CHARS_PER_BATCH = 2**16
_MAX_WEIGHTS = 2**26
_SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities: one prior per language, and one weight per language and hash bucket.

    ``usual`` is the expected mean n-gram weight of unseen text in each language.
    """

    languages: tuple[str, ...]
    priors: np.ndarray
    weights: np.ndarray
    usual: np.ndarray
    longest_gram: int
    hash_bits: int


def train_language_model(
    docs: DataFrame, longest_gram: int = 4, hash_bits: int = 18, smoothing: float = 0.1
) -> LanguageModel:
    """Train on the n-gram counts of rows with non-null ``lang`` and ``text``, including duplicates.

    Tasks emit only pre-aggregated counts. Model size depends only on the number of languages and
    ``hash_bits``, and is validated before the counts are collected to the driver.
    """
    labelled = docs.select("lang", "text").dropna()
    max_languages = _MAX_WEIGHTS >> hash_bits
    doc_counts_by_lang = dict(
        sorted(labelled.groupBy("lang").count().take(max_languages + 1))
    )
    if len(doc_counts_by_lang) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages need fewer than {hash_bits} hash bits"
        )
    languages = tuple(doc_counts_by_lang)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = _NgramHasher(longest_gram, hash_bits)
        totals = defaultdict(lambda: np.zeros(2**hash_bits, np.int64))
        for block in blocks(batches, "text", _BLOCK_BYTES):
            for lang in block["lang"].unique():
                for _, buckets in hasher.of(
                    block["text"].filter(pc.equal(block["lang"], lang))
                ):
                    np.add.at(totals[lang.as_py()], buckets, 1)
        for lang, counts in totals.items():
            nonzero_buckets = np.flatnonzero(counts)
            cells = (languages.index(lang) << hash_bits) + nonzero_buckets
            yield pa.record_batch({"cell": cells, "n": counts[nonzero_buckets]})

    partial_counts = labelled.mapInArrow(count_ngrams, "cell long, n long")
    total_counts = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full((len(languages), 2**hash_bits), smoothing)
    counts.flat[total_counts["cell"].to_numpy()] += total_counts["n"].to_numpy()
    doc_counts = np.array(list(doc_counts_by_lang.values()), float)
    priors = np.log(doc_counts / doc_counts.sum())
    weights = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)
    expected_weights = np.array(
        [_leave_one_out_mean_weight(smoothed, smoothing) for smoothed in counts]
    )
    return LanguageModel(
        languages, priors, weights, expected_weights, longest_gram, hash_bits
    )


def _leave_one_out_mean_weight(smoothed: np.ndarray, smoothing: float) -> float:
    """Return the leave-one-out mean weight of a language's training n-grams."""
    observed = smoothed[smoothed > smoothing]
    return np.average(
        np.log((observed - 1) / (smoothed.sum() - 1)), weights=observed - smoothing
    )


def predict_language(
    spark: SparkSession, model: LanguageModel, text_col: str = "text"
) -> Column:
    """Return a struct column with each text's most likely ``lang`` and its posterior ``score``.

    The result is :data:`UNDETERMINED` with score 0 if the text is null or has no letters, or if the
    model has no languages. Ties go to the language that sorts first. Long texts are scored in
    chunks without truncation. Empty input yields no rows.
    """
    return _prediction_column(spark, model, text_col, lang="string", score="double")


def filter_identified_language(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65, min_fit: float = 0.6
) -> DataFrame:
    """Return the rows, unchanged, whose predicted language meets ``min_score`` and ``min_fit``.

    The posterior only ranks the known languages, so a text must also reach ``min_fit``. Fit is the
    mean n-gram weight, scaled from a uniform baseline (0) to the language's expected weight (1).
    Rows without letters are always dropped. If the model has no languages, all other rows are kept.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    prediction = _prediction_column(
        docs.sparkSession, model, "text", score="double", fit="double"
    )
    scored_docs = docs.select(F.struct("*").alias("doc"), prediction.alias("guess"))
    score = F.col("guess.score")
    fit = F.col("guess.fit")
    return scored_docs.filter(
        (score > 0) & (score >= min_score) & (fit >= min_fit)
    ).select("doc.*")


def _prediction_column(
    spark: SparkSession, model: LanguageModel, text_col: str, **fields: str
) -> Column:
    """Build a struct column of :func:`_predict` outputs; ``fields`` maps their names to SQL types."""
    broadcast_model = spark.sparkContext.broadcast(model)

    @F.arrow_udf(", ".join(f"{name} {data_type}" for name, data_type in fields.items()))
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = _NgramHasher(
            broadcast_model.value.longest_gram, broadcast_model.value.hash_bits
        )
        for texts in batches:
            text_blocks = blocks(
                [pa.record_batch({"text": texts})], "text", _BLOCK_BYTES
            )
            predictions = (
                _predict(broadcast_model.value, hasher, block["text"])
                for block in text_blocks
            )
            yield pa.concat_arrays(
                [batch.select(list(fields)).to_struct_array() for batch in predictions]
            )

    # Mark the UDF nondeterministic so that filter pushdown does not score every text again.
    return predict.asNondeterministic()(null_to_empty(text_col))


def _predict(
    model: LanguageModel, hasher: _NgramHasher, texts: pa.Array
) -> pa.RecordBatch:
    best_lang = np.full(len(texts), len(model.languages))
    score, fit, ngram_counts = np.zeros((3, len(texts)))
    if model.languages:
        log_probs = np.tile(model.priors, (len(texts), 1))
        for rows, buckets in hasher.of(texts):
            starts = run_starts(rows)
            ngram_counts[rows[starts]] += np.diff(starts, append=len(rows))
            for lang, weights in enumerate(model.weights):
                sums = np.add.reduceat(weights.take(buckets), starts, dtype=float)
                log_probs[rows[starts], lang] += sums
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        odds = np.exp(log_probs - log_probs.max(axis=1, keepdims=True))[has_letters]
        best_lang[has_letters], score[has_letters] = odds.argmax(axis=1), 1 / odds.sum(
            axis=1
        )
        mean = (
            log_probs[has_letters].max(axis=1) - model.priors[best_lang[has_letters]]
        ) / ngram_counts[has_letters]
        baseline = -model.hash_bits * np.log(2)
        fit[has_letters] = (mean - baseline) / np.maximum(
            model.usual[best_lang[has_letters]] - baseline, 1e-9
        )
    labels = pa.array([*model.languages, UNDETERMINED]).take(best_lang)
    return pa.record_batch({"lang": labels, "score": score, "fit": fit})


class _NgramHasher:
    """Hashes character n-grams after lowercasing and collapsing each run of non-letters to a space."""

    def __init__(self, longest_gram: int, hash_bits: int):
        self._longest = longest_gram
        self._shift = np.uint64(64 - hash_bits)
        self._folded = np.zeros(sys.maxunicode + 1, np.uint32)

    def of(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of the sparse count matrix as ascending row indices and their hash buckets."""
        chars, offsets = self._letters(texts)
        for start in range(0, len(chars), _CHARS_PER_BATCH):
            chunk = chars[start : start + _CHARS_PER_BATCH + self._longest].astype(
                np.uint64
            )
            lengths = np.diff(offsets.clip(start, start + len(chunk)))
            rows = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
            hashes = np.zeros(min(len(chunk), _CHARS_PER_BATCH), np.uint64)
            for end_offset in range(self._longest):
                ends = slice(end_offset, end_offset + _CHARS_PER_BATCH)
                count = len(chunk[ends])
                hashes = (hashes[:count] + chunk[ends]) * GOLDEN_RATIO_64
                same_row = rows[:count] == rows[ends]
                yield rows[:count][same_row], (hashes[same_row] >> self._shift).view(
                    np.int64
                )

    def _letters(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        codes, offsets = code_points(pc.binary_join_element_wise(" ", texts, " ", ""))
        chars = self._folded.take(codes)
        if not chars.all():
            for code in np.unique(codes[chars == 0]):
                is_letter = unicodedata.category(chr(code))[0] in "LM"
                self._folded[code] = ord(chr(code).lower()[0]) if is_letter else _SPACE
            chars = self._folded.take(codes)
        keep_mask = chars != _SPACE
        keep_mask[1:] |= chars[:-1] != _SPACE
        keep_mask[offsets[:-1]] = True
        return chars[keep_mask], lengths_to_offsets(
            np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
        )
