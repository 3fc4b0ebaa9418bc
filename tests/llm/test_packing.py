from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from playmetrics.llm import packing, tokenizing
from playmetrics.llm.tokenizing import TextEncoder
from tests import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_document,
    documents,
    make_df,
    generate_text,
    tokenizer_file,
    with_extra_columns,
)
from tests.support import sort_rows, rows

FRAGMENTS = [
    " ",
    " ",
    " ",
    "\n",
    "\t",
    "the",
    "é",
    "'s",
    "'",
    "12",
    ".",
    "<|endoftext|>",
    "\0",
    "\x1c",
    "\x7f",
    "€",
]
FRAGMENTS += [
    "\u00a0",
    "\u2003",
    "\u3000",
    "\u1680",
    "\x85",
    "\ufeff",
    "\U0001f3b5",
    "日本",
    "\n\n",
    "\r",
    ",",
    "<",
]


def decode_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    path = tokenizer_file(request.param)
    return TextEncoder(Path(path).read_text()), Tokenizer.from_file(path)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1),
        min_size=1,
    )
)
@example([[""], ["a ", "b", " ", " c"], ["", ""], [generate_text(1, 3000)]])
@example(
    [
        [
            "a.\n\nb, c \nd...\n",
            "e",
            ".5,\n's",
            "a\n\n<|endoftext|>.\n<b>",
            "x\n\n\u00a0y",
        ]
    ]
)
def test_word_cached_encoding_matches_reference_tokenizer(encoders, batches):
    encoder, tokenizer = encoders
    for texts, (ids, offsets) in zip(
        batches, encoder.encode([pa.array(texts) for texts in batches]), strict=True
    ):
        actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


@pytest.mark.parametrize("special", ["<|end|>", "[END]", "<end.of,text>"])
def test_whitespace_merge_before_special_token_matches_reference_tokenizer(special):
    # Synthetic vocabulary: single bytes plus one token for two spaces.
    tokens = [*sorted(pre_tokenizers.ByteLevel.alphabet()), "ĠĠ"]
    tokenizer = Tokenizer(
        models.BPE({token: n for n, token in enumerate(tokens)}, [("Ġ", "Ġ")])
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.add_special_tokens([special])
    text = f"one  {special}  two"
    ((ids, _),) = TextEncoder(tokenizer.to_str()).encode([pa.array([text])])
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@settings(deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 30)))
def test_histogram_packing_matches_per_piece_greedy_packing(histogram):
    pack_lengths = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        pack_lengths.sort()
        if pack_lengths and pack_lengths[0] + length <= 32:
            pack_lengths[0] += length
        else:
            pack_lengths.append(length)
    patterns = packing.shortest_pack_first(histogram, 32)
    packed_counts = Counter()
    for pattern in patterns:
        packed_counts.update(
            {length: repeats * pattern.sequences for length, repeats in pattern.runs}
        )
    assert packed_counts == histogram
    assert sorted(
        pattern.used for pattern in patterns for _ in range(pattern.sequences)
    ) == sorted(pack_lengths)
    assert len(patterns) <= 2 * len(histogram)


def test_plan_for_trillions_of_pieces_has_few_patterns_and_low_padding():
    histogram = {length: 10**12 // (200 + length) for length in range(1, 2049)}
    patterns = packing.shortest_pack_first(histogram, 2048)
    assert len(patterns) <= 4096
    assert sum(length * n for length, n in histogram.items()) > 0.99 * 2048 * sum(
        p.sequences for p in patterns
    )


def test_split_assigns_each_token_to_exactly_one_piece(spark, monkeypatch):
    monkeypatch.setattr(packing, "TEXT_BYTES_AT_ONCE", 100_000)
    monkeypatch.setattr(tokenizing, "KNOWN_WORD_BYTES", 1000)
    records = [
        make_document(n, text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, " a" * 63, " a" * 64])
    ] + [make_document(None, "twice")] * 2
    docs = with_extra_columns(documents(spark, records), "ids", "length")
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = []
    for doc_id, text, *_ in records:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [
            (doc_id, n, len(ids[n : n + 64]), len(ids), ids[n : n + 64])
            for n in range(0, len(ids), 64)
        ]
    pieces = packing.tokenize_and_split(
        docs.coalesce(1), tokenizer_file(), end_id=1, max_length=64
    ).collect()
    assert sort_rows(
        (*piece[:-1], decode_token_ids(piece.ids)) for piece in pieces
    ) == sort_rows(expected)


def test_packing_is_contiguous_and_deterministic_with_skewed_lengths_and_duplicates(
    spark, without_broadcasts
):
    length = F.when(F.col("id") % 3 == 0, 40).otherwise(
        F.pmod(F.hash("id"), F.lit(128)) + 1
    )
    pieces = spark.range(6000).select(
        F.when(F.col("id") % 6 > 0, F.col("id")).alias("doc_id"), length.alias("length")
    )
    pieces = with_extra_columns(pieces, "rank", "slice", "offset")
    columns = ["sequence_id", "offset", "length", "doc_id"]
    packed = rows(packing.pack_pieces(pieces, 128), *columns)
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, piece_length, _ in packed:
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += piece_length
    assert sort_rows(row[2:] for row in packed) == rows(pieces, "length", "doc_id")
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    assert max(sequence_lengths.values()) <= 128 and sum(
        sequence_lengths.values()
    ) > 0.95 * 128 * len(sequence_lengths)
    with support.settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            rows(packing.pack_pieces(pieces.repartition(5, "doc_id"), 128), *columns)
            == packed
        )


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    records = [(n, n, np.full(n, n, "<u4").tobytes()) for n in (9, 8, 7, 3)]
    packed = packing.pack_pieces(
        make_df(spark, "doc_id long, length long, ids binary", records), 10
    )
    sequences = packing.assemble_sequences(
        packed, pad_id=70_000, max_length=10
    ).collect()
    assert sorted(
        (row.doc_ids, row.lengths, decode_token_ids(row.ids)) for row in sequences
    ) == [
        ([7, 3], [7, 3], [7] * 7 + [3] * 3),
        ([8], [8], [8] * 8),
        ([9], [9], [9] * 9 + [70_000]),
    ]


def test_rejects_pieces_with_invalid_length(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack_pieces(
            make_df(spark, "length long", [(None,), (0,), (11,), (10,)]), 10
        )


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(st.integers(1, 30), st.integers(1, 10**9)),
    st.integers(30, 33),
    st.sampled_from([0, 0.02, 0.2]),
)
def test_extra_splits_bound_padding_for_any_histogram(
    histogram, max_length, max_padding
):
    splits = packing.plan_extra_splits(histogram, max_length, max_padding)
    counts = Counter()
    assert all(
        sum(parts) == length and min(parts) > 0 for length, parts in splits.items()
    )
    for length, n_pieces in histogram.items():
        for part in splits.get(length, [length]):
            counts[part] += n_pieces
    padding = sum(
        (max_length - p.used) * p.sequences
        for p in packing.shortest_pack_first(counts, max_length)
    )
    assert (
        padding
        <= max_padding * sum(length * n for length, n in histogram.items()) + max_length
    )


def test_extra_splits_apply_only_to_lengths_causing_excess_padding():
    histogram = {length: 10**9 // (200 + length) for length in range(1, 2049)}
    assert packing.plan_extra_splits(histogram, 2048, 0.02) == {}
    assert packing.plan_extra_splits(
        histogram | {1100: sum(histogram.values()) // 2}, 2048, 0.02
    ) == {1100: [1024, 76]}


def test_duplicates_just_over_half_max_length_pack_losslessly_within_padding_limit(
    spark, without_broadcasts
):
    texts = [" ".join(map(str, range(34)))] * 200 + [
        None,
        "",
        *(generate_text(n, n) for n in range(1, 40)),
    ]
    docs = documents(
        spark, [make_document(n, text) for n, text in enumerate(texts)]
    ).coalesce(1)
    pieces = with_extra_columns(
        packing.tokenize_and_split(docs, tokenizer_file(), end_id=1, max_length=64),
        "part",
        "skipped",
    )
    packed = packing.pack_with_padding_limit(pieces, 64).collect()
    tokens_by_doc = defaultdict(list)
    sequence_lengths = Counter()
    for piece in sorted(packed, key=lambda piece: piece.start):
        assert (piece.start, piece.length) == (
            len(tokens_by_doc[piece.doc_id]),
            len(decode_token_ids(piece.ids)),
        )
        tokens_by_doc[piece.doc_id] += decode_token_ids(piece.ids)
    for piece in sorted(packed, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    encode = Tokenizer.from_file(tokenizer_file()).encode
    assert tokens_by_doc == {
        n: [*encode(text or "", add_special_tokens=False).ids, 1]
        for n, text in enumerate(texts)
    }
    assert (
        max(sequence_lengths.values()) <= 64
        and 64 * len(sequence_lengths) <= 1.02 * sequence_lengths.total() + 64
    )
