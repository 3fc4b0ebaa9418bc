"""Word, character and line counts for each text, and the derived features used by the quality models."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from playmetrics.llm.arrow_text import (
    iter_chunk_slices,
    code_points,
    to_binary_array,
    with_arrow_batch_limit,
    map_characters,
    utf8_bytes,
)
from playmetrics.llm.columns import WHITESPACE_CHARS, sanitize_text, with_struct_fields
from playmetrics.session import shipped

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5
COUNT_COLUMNS = (
    "n_words",
    "n_distinct_words",
    "n_repeat_words",
    "word_chars",
    "n_letters",
    "n_capitals",
    "n_digits",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
)
_COUNTS_TYPE = pa.struct(dict.fromkeys(COUNT_COLUMNS, pa.int64()))
_SPACE, _SMALL, _CAPITAL, _DIGIT, _SYMBOL, _OTHER = range(6)


def _character_kind(character: str) -> int:
    if character in WHITESPACE_CHARS:
        return _SPACE
    if character in SYMBOLS:
        return _SYMBOL
    category = unicodedata.category(character)
    return (
        _CAPITAL
        if category == "Lu"
        else {"L": _SMALL, "M": _SMALL, "N": _DIGIT}.get(category[0], _OTHER)
    )


def _count_flags_per_segment(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))


def _character_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    char_codes, offsets = code_points(texts)
    kinds = map_characters(char_codes, _character_kind, np.uint8)
    n_spaces, n_capitals, n_digits, n_symbols, n_other = (
        _count_flags_per_segment(kinds == kind, offsets)
        for kind in (_SPACE, _CAPITAL, _DIGIT, _SYMBOL, _OTHER)
    )
    word_chars = np.diff(offsets) - n_spaces
    return {
        "word_chars": word_chars,
        "n_letters": word_chars - n_digits - n_symbols - n_other,
        "n_capitals": n_capitals,
        "n_digits": n_digits,
        "n_symbols": n_symbols,
    }


def _in_repeated_window(word_ids: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the words covered by an n-gram that occurs more than once."""
    mask = np.zeros(len(word_ids), bool)
    if len(word_ids) >= WINDOW_WORDS:
        ngrams = np.ascontiguousarray(sliding_window_view(word_ids, WINDOW_WORDS))
        ngram_bytes = pa.Array.from_buffers(
            pa.binary(ngrams[0].nbytes), len(ngrams), [None, pa.py_buffer(ngrams)]
        )
        ngram_ids = ngram_bytes.dictionary_encode().indices.to_numpy()
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        for offset in range(WINDOW_WORDS):
            mask[offset : offset + len(is_repeated)] |= is_repeated
    return mask


def _word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = utf8_bytes(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    after_boundary = np.concatenate([[True], ~in_word])
    after_boundary[offsets] = True
    is_word_start = in_word & after_boundary[:-1]
    word_offsets = np.searchsorted(np.flatnonzero(is_word_start), offsets)

    word_bytes = data[in_word]
    words = to_binary_array(
        word_bytes, np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    )
    text_index = np.repeat(np.arange(len(texts)), np.diff(word_offsets))
    # Scope word ids to each text so that n-grams never match across texts.
    encoded_words = pa.array(
        text_index << 32 | words.dictionary_encode().indices.to_numpy()
    ).dictionary_encode()
    return {
        "n_words": np.diff(word_offsets),
        "n_distinct_words": np.bincount(
            encoded_words.dictionary.to_numpy() >> 32, minlength=len(texts)
        ),
        "n_repeat_words": _count_flags_per_segment(
            _in_repeated_window(encoded_words.indices.to_numpy()), word_offsets
        ),
    }


def _line_counts(texts: pa.Array) -> dict[str, list[int]]:
    lines_per_text = [
        [line for line in text.split("\n") if line.strip(WHITESPACE_CHARS)]
        for text in texts.to_pylist()
    ]
    return {
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
    }


def _text_counts(texts: pa.Array) -> pa.Array:
    chunks = [pa.array([], _COUNTS_TYPE)]
    for chunk_slice in iter_chunk_slices(texts):
        counts = (
            _word_counts(texts[chunk_slice])
            | _character_counts(texts[chunk_slice])
            | _line_counts(texts[chunk_slice])
        )
        chunks.append(
            pa.StructArray.from_arrays(
                [pa.array(counts[name], pa.int64()) for name in COUNT_COLUMNS],
                COUNT_COLUMNS,
            )
        )
    return pa.concat_arrays(chunks)


def with_text_counts(docs: DataFrame) -> DataFrame:
    """Add exact word, character and line counts over the full ``text``. All counts are 0 for null text.

    Words are delimited by ASCII whitespace and compared without normalisation. ``word_chars`` counts their code
    points, including ``n_letters`` (which includes ``n_capitals``), ``n_digits`` and ``n_symbols``.
    ``n_repeat_words`` counts words in a 5-gram that occurs more than once in the text. ``n_lines`` counts non-blank
    lines, and ``n_dup_lines`` counts those that duplicate an earlier line.
    """
    counts = F.arrow_udf(shipped(_text_counts), from_arrow_type(_COUNTS_TYPE))(
        sanitize_text("text")
    )
    return with_struct_fields(with_arrow_batch_limit(docs), counts)


def style_statistics() -> dict[str, Column]:
    """Return style features derived from the counts, transformed to be roughly Gaussian for ordinary prose.

    Proportions use the variance-stabilising arcsine square root transform. Every ratio is smoothed with
    pseudocounts equivalent to a few plain words, so it is finite for empty texts and not extreme for short ones.
    """
    counts = {name: F.col(name) for name in COUNT_COLUMNS}

    def arcsine_sqrt(count: Column, total: Column) -> Column:
        return F.asin(F.sqrt(count / total))

    n_chars = counts["word_chars"] + 50
    n_words = counts["n_words"] + 10
    return {
        "word_length": F.log(n_chars / n_words),
        "variety": F.log(counts["n_distinct_words"] + 10) / F.log(n_words),
        "capitals": arcsine_sqrt(counts["n_capitals"] + 1, counts["n_letters"] + 50),
        "digits": arcsine_sqrt(counts["n_digits"], n_chars),
        "symbols": arcsine_sqrt(counts["n_symbols"], n_chars),
        "punctuation": arcsine_sqrt(
            counts["word_chars"]
            - counts["n_letters"]
            - counts["n_digits"]
            - counts["n_symbols"]
            + 1,
            n_chars,
        ),
        "repeated_words": arcsine_sqrt(counts["n_repeat_words"], n_words),
        "repeated_lines": arcsine_sqrt(counts["n_dup_lines"], counts["n_lines"] + 1),
    }
