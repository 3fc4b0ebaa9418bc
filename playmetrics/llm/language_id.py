"""Language identification using multinomial naive Bayes over hashed character n-grams.

Text is lowercased and each run of non-letters is collapsed to one space. Each chunk of texts is converted to a
sparse matrix of n-gram counts. Training sums the counts by language, pre-aggregating within each task; scoring
multiplies them by the broadcast matrix of log probabilities. The text itself is never shuffled.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmetrics.llm.arrow_text import (
    CHUNK_BYTES,
    CHUNK_ROWS,
    iter_chunk_slices,
    code_points,
    with_arrow_batch_limit,
    map_characters,
)
from playmetrics.llm.columns import sanitize_text, with_struct_fields
from playmetrics.session import shipped

UNDETERMINED = "und"
# Limit on languages times hash buckets; keeps the broadcast within 128 MiB.
MAX_MODEL_CELLS = 2**25
_SPACE = ord(" ")
_GOLDEN_RATIO = np.uint32(0x9E3779B1)


class LanguageModel(NamedTuple):
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    """One row per language and one column per hash bucket."""
    longest_ngram: int


def _normalize_character(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE
    )


def _padded_text() -> Column:
    """Pad ``text`` with spaces to mark the outer word boundaries, or return an empty string if it has no letters."""
    return F.when(
        F.col("text").rlike(r"\p{L}"),
        F.concat(F.lit(" "), sanitize_text("text"), F.lit(" ")),
    ).otherwise("")


def _normalized_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated, normalized code points of all texts and the row index of each code point."""
    points, offsets = code_points(texts)
    letters = map_characters(points, _normalize_character, np.uint32)
    rows = np.repeat(np.arange(len(texts), dtype=np.uint32), np.diff(offsets))
    keep_mask = np.ones(len(letters), bool)
    keep_mask[1:] = (
        (letters[1:] != _SPACE) | (letters[:-1] != _SPACE) | (rows[1:] != rows[:-1])
    )
    return letters[keep_mask], rows[keep_mask]


def ngram_counts(
    texts: pa.Array, max_n: int, hash_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield sparse (row, bucket, count) matrices, each sorted by row, that sum to the texts' n-gram counts."""
    for chunk in iter_chunk_slices(texts):
        letters, rows = _normalized_code_points(texts[chunk])
        for start in range(0, len(letters), CHUNK_BYTES):
            hashes = np.zeros(CHUNK_BYTES, np.uint32)
            cells = []
            for offset in range(max_n):
                ngram_ends = slice(start + offset, start + offset + CHUNK_BYTES)
                size = len(letters[ngram_ends])
                hashes = (
                    hashes[:size] ^ hashes[:size] >> 15 ^ letters[ngram_ends]
                ) * _GOLDEN_RATIO
                cell = rows[ngram_ends] << hash_bits | hashes >> (32 - hash_bits)
                cells.append(cell[rows[start : start + size] == rows[ngram_ends]])
            cell, count = np.unique(np.concatenate(cells), return_counts=True)
            cell = cell.astype(np.int64)
            yield chunk.start + (cell >> hash_bits), cell & (2**hash_bits - 1), count


def train_language_model(
    docs: DataFrame, longest_ngram: int = 3, hash_bits: int = 17, smoothing: float = 0.1
) -> LanguageModel:
    """Train on all rows with a non-null ``lang`` and at least one letter in ``text``, including duplicates.

    N-grams of 1 to ``longest_ngram`` characters are hashed to ``hash_bits`` bits. ``smoothing`` is added to
    every count. If no rows qualify, the model has no languages.
    """
    if (
        longest_ngram < 1
        or smoothing <= 0
        or not 1 < 2**hash_bits <= 2**32 // CHUNK_ROWS
    ):
        raise ValueError("the n-gram length, hash size or smoothing is out of range")
    labelled = with_arrow_batch_limit(docs).filter(F.isnotnull("lang"))
    max_languages = MAX_MODEL_CELLS >> hash_bits
    languages = sorted(
        row.lang for row in labelled.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(
            f"{hash_bits} hash bits leave room for only {max_languages} languages"
        )
    # Each language has one cell per hash bucket, plus a final cell for its document count.
    width = 2**hash_bits + 1

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(languages) * width, np.int64)
        for batch in batches:
            language_offsets = (
                width * pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            )
            np.add.at(
                totals,
                language_offsets + width - 1,
                pc.binary_length(batch["text"]).to_numpy() > 0,
            )
            for row, bucket, occurrences in ngram_counts(
                batch["text"], longest_ngram, hash_bits
            ):
                np.add.at(totals, language_offsets[row] + bucket, occurrences)
        yield pa.record_batch(
            {"cell": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    texts = labelled.select("lang", _padded_text().alias("text"))
    cells = (
        texts.mapInArrow(shipped(count_ngrams), "cell long, count long")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros((len(languages), width))
    counts.flat[cells[0].to_numpy()] = cells[1].to_numpy()
    has_docs = counts[:, -1] > 0
    ngrams = counts[has_docs, :-1] + smoothing
    n_docs = counts[has_docs, -1]
    log_priors = np.log(n_docs / n_docs.sum())
    log_probabilities = np.log(ngrams / ngrams.sum(axis=1, keepdims=True))
    return LanguageModel(
        list(compress(languages, has_docs)),
        log_priors,
        np.float32(log_probabilities),
        longest_ngram,
    )


def _score_languages(
    model: LanguageModel, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unnormalized log posterior and coverage (fraction of common n-grams) for each language and text."""
    num_buckets = model.log_probabilities.shape[1]
    log_likelihoods, common_counts = np.zeros((2, len(model.languages), len(texts)))
    ngram_totals = np.zeros(len(texts))
    uniform_log_prob = -math.log(num_buckets)
    for row, bucket, count in ngram_counts(
        texts, model.longest_ngram, num_buckets.bit_length() - 1
    ):
        starts = np.flatnonzero(np.diff(row, prepend=-1))
        ngram_totals[row[starts]] += np.add.reduceat(count, starts)
        for language, log_probabilities in enumerate(model.log_probabilities):
            weights = log_probabilities[bucket]
            log_likelihoods[language, row[starts]] += np.add.reduceat(
                weights * count, starts
            )
            common_counts[language, row[starts]] += np.add.reduceat(
                (weights > uniform_log_prob) * count, starts
            )
    # N-grams overlap, so each character has been counted this many times.
    overlap = model.longest_ngram * (model.longest_ngram + 1) / 2
    return model.log_priors[
        :, None
    ] + log_likelihoods / overlap, common_counts / np.maximum(ngram_totals, 1)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the whole ``text``, and its probability as ``score``.

    The score is relative to the trained languages, so it can be high for an unseen language. Use ``coverage`` to
    detect this: it is the fraction of n-grams with above-uniform probability in the predicted language.

    Text that is null or has no letters is labelled ``und`` with a score and coverage of 0, as is all text if the
    model has no languages. Ties are broken by language in code point order. Each row is scored on its text alone.
    """
    if not model.languages:
        zero_scores = (F.lit(0.0).alias(name) for name in ("score", "coverage"))
        return with_struct_fields(
            docs, F.struct(F.lit(UNDETERMINED).alias("lang_pred"), *zero_scores)
        )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def predict(texts: pa.Array) -> pa.Array:
        task_model = LanguageModel(*broadcast_model.value)
        (logits, coverages), has_letter = (
            _score_languages(task_model, texts),
            pc.binary_length(texts).to_numpy() > 0,
        )
        best_index = logits.argmax(axis=0)
        language = pc.if_else(
            has_letter, pa.array(task_model.languages).take(best_index), UNDETERMINED
        )
        score = has_letter / np.exp(logits - logits.max(axis=0)).sum(axis=0)
        coverage = coverages[best_index, np.arange(len(texts))]
        return pa.StructArray.from_arrays(
            [language, score, coverage], ["lang_pred", "score", "coverage"]
        )

    # Mark the UDF nondeterministic so that Spark does not evaluate it twice when its result is filtered.
    predict_udf = F.arrow_udf(
        shipped(predict), "lang_pred string, score double, coverage double"
    ).asNondeterministic()
    return with_struct_fields(with_arrow_batch_limit(docs), predict_udf(_padded_text()))


def filter_by_language_confidence(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    min_coverage: float = 0.25,
) -> DataFrame:
    """Run ``identify_languages`` and keep rows with a detected language that meet ``min_score`` and ``min_coverage``.

    With n-grams of up to three characters, known unigrams alone give a coverage of one third. The default
    therefore rejects text in an unseen script but keeps text that merely contains many rare words.
    """
    is_confident = (F.col("score") >= min_score) & (F.col("coverage") >= min_coverage)
    return identify_languages(docs, model).filter(
        (F.col("lang_pred") != UNDETERMINED) & is_confident
    )
