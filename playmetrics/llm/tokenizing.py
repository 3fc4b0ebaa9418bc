"""Token ids from a ``tokenizers`` file, inside a task.

A byte-level BPE never merges a word with the previous word, with a line feed or with punctuation, and a corpus
repeats its words. So the tokenizer is shown only the words that the task has not met yet, and the texts are put
together from the results. That gives the same ids several times faster. Any other kind of tokenizer is shown
the whole texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from playmetrics.llm.arrow_text import (
    iter_chunk_slices,
    to_binary_array,
    lengths_to_offsets,
    utf8_bytes,
)

# Distinct words are joined to texts of this many, because each text costs the tokenizer a fixed amount.
WORDS_PER_TEXT = 256
# The words met so far are forgotten once they take more room than this.
KNOWN_WORD_BYTES = 2**23
# Bytes that never start white space in UTF-8, nor a special token, before which white space stays in one piece.
_STARTS_WORD = np.array(
    [byte > 0x20 and byte not in b"<\xc2\xe1\xe2\xe3" for byte in range(256)]
)
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])
# A special token that no cut can fall into.
_UNSPLIT_TOKEN_PATTERN = re.compile(r"<[\w|/>]*", re.ASCII)

Encoded = tuple[np.ndarray, np.ndarray]
"""The ids of several texts end to end, and the offsets at which they start, with the total last."""


def _splits_before_words(tokenizer: Tokenizer) -> bool:
    splitter = tokenizer.pre_tokenizer
    return (
        isinstance(tokenizer.model, models.BPE)
        and not (
            tokenizer.model.continuing_subword_prefix
            or tokenizer.model.end_of_word_suffix
        )
        and tokenizer.normalizer is None
        and isinstance(splitter, pre_tokenizers.ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
        and all(tokenizer.token_to_id(byte) is not None for byte in splitter.alphabet())
        and all(
            _UNSPLIT_TOKEN_PATTERN.fullmatch(token.content)
            and not (token.lstrip or token.rstrip)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _separator_before_word_mask(
    gap: str, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """For each byte and for the end: whether it is ``gap`` with a word of the same text right behind it."""
    found = np.zeros(len(data) + 1, bool)
    gaps = np.flatnonzero(data[:-1] == ord(gap))
    found[gaps] = _STARTS_WORD[data[gaps + 1]]
    found[offsets - 1] = False
    return found


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The texts cut into words, and the offsets of each text's words.

    A word keeps the space before it. A line feed before it and a full stop or comma behind it are words of their
    own, or every such combination would be new to the tokenizer.
    """
    data, offsets = utf8_bytes(texts)
    line_feeds = _separator_before_word_mask("\n", data, offsets)
    is_cut = (
        _separator_before_word_mask(" ", data, offsets)
        | line_feeds
        | np.roll(line_feeds, 1)
    )
    marks = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    is_cut[marks] |= _IS_ALPHANUMERIC[data[marks - 1]]
    is_cut[offsets] = True
    cuts = np.flatnonzero(is_cut)
    return to_binary_array(data, cuts), np.searchsorted(cuts, offsets)


class TextEncoder:
    """Encodes texts whole and without special tokens of the tokenizer's own."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget_words()
        self._token_bytes = None
        if _splits_before_words(self._tokenizer):
            vocabulary = self._tokenizer.get_vocab()
            self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
            self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, parts: Sequence[pa.Array]) -> Iterator[Encoded]:
        """The ids of each array of texts in turn. A call indexes the known words anew, so pass megabytes at once."""
        if self._token_bytes is None:
            yield from map(self._encode_whole, parts)
            return
        words, first_words = zip(*map(_split_into_words, parts), strict=True)
        for used, firsts in zip(self._number_words(words), first_words, strict=True):
            starts = self._id_offsets[used]
            counts = self._id_offsets[used + 1] - starts
            offsets = lengths_to_offsets(counts)
            yield self._word_ids[
                np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])
            ], offsets[firsts]

    def _forget_words(self) -> None:
        self._words, self._word_ids, self._id_offsets = (
            pa.array([], pa.binary()),
            np.empty(0, "u4"),
            lengths_to_offsets([]),
        )

    def _number_words(self, parts: Sequence[pa.Array]) -> list[np.ndarray]:
        """The place of each word among the known ones, after encoding and adding those that are new."""
        if self._words.nbytes > KNOWN_WORD_BYTES:
            self._forget_words()
        known = len(self._words)
        numbered = pa.concat_arrays([self._words, *parts]).dictionary_encode()
        pa.default_memory_pool().release_unused()
        ids, offsets = self._encode_words(numbered.dictionary[known:])
        self._id_offsets = np.concatenate(
            [self._id_offsets, offsets[1:] + len(self._word_ids)]
        )
        self._words, self._word_ids = numbered.dictionary, np.concatenate(
            [self._word_ids, ids]
        )
        return np.split(
            numbered.indices.to_numpy()[known:],
            np.cumsum([len(part) for part in parts])[:-1],
        )

    def _encode_whole(self, texts: pa.Array) -> Encoded:
        ids, lengths = [np.empty(0, np.uint32)], []
        for rows in iter_chunk_slices(texts):
            strings = texts[rows].cast(pa.string()).to_pylist()
            encoded = [
                text.ids
                for text in self._tokenizer.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(encoded), np.uint32))
            lengths += map(len, encoded)
        return np.concatenate(ids), lengths_to_offsets(lengths)

    def _encode_words(self, words: pa.Array) -> Encoded:
        data, offsets = utf8_bytes(words)
        # A word that brings no space along would merge with whatever stood before it.
        begins_text = ~_separator_before_word_mask(" ", data, offsets)[offsets]
        begins_text[::WORDS_PER_TEXT] = True
        ids, _ = self._encode_whole(to_binary_array(data, offsets[begins_text]))
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
