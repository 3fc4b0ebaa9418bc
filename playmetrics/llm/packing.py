"""Pack tokenised documents into training sequences using shortest-pack-first histogram packing (Krell et al. 2021).

``tokenize_and_split`` splits documents into pieces that fit in a sequence. ``pack_pieces`` plans the packing from
the length histogram alone, whose size is independent of the corpus size, and joins the resulting patterns back to
the pieces by their rank within each length. ``pack_with_padding_limit`` first re-splits lengths that would cause
excessive padding. ``assemble_sequences`` builds the padded sequences.

Token ids are serialised in binary columns as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import heapq
import os
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from itertools import accumulate
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmetrics.llm.arrow_text import (
    iter_chunk_slices,
    to_binary_array,
    with_arrow_batch_limit,
    lengths_to_offsets,
)
from playmetrics.llm.columns import sanitize_text, row_hash, unwrap_rows, wrap_rows
from playmetrics.llm.tokenizing import TextEncoder
from playmetrics.session import (
    IterationCheckpoint,
    materialize,
    shipped,
    shuffle_partitions,
    create_small_dataframe,
)

ID_BYTES = 4
# Approximate amount of text that each task buffers at a time.
TEXT_BYTES_AT_ONCE = 4 * 2**20
PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
PARTS_SCHEMA = "length long, skipped long, part long"
RUNS_SCHEMA = "length long, first_rank long, repeats long, sequences long, first_sequence long, first_offset long"


class PackingPattern(NamedTuple):
    """A sequence layout, run-length encoded as (length, repeats), and the number of sequences that use it."""

    used: int
    runs: tuple[tuple[int, int], ...]
    sequences: int

    def extended(self, length: int, sequences: int) -> PackingPattern:
        *previous_runs, (last_length, repeats) = self.runs
        runs = (
            (*previous_runs, (last_length, repeats + 1))
            if last_length == length
            else (*self.runs, (length, 1))
        )
        return PackingPattern(self.used + length, runs, sequences)


def _buffer_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch["text"]):
            buffer.append(batch[chunk_slice])
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= TEXT_BYTES_AT_ONCE:
                yield buffer
                buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def _build_pieces_batch(
    doc_ids: pa.Array,
    ids: np.ndarray,
    offsets: np.ndarray,
    max_length: int,
    end_id: int,
) -> pa.RecordBatch:
    doc_tokens = np.diff(offsets) + 1
    piece_counts = -(-doc_tokens // max_length)
    doc_index = np.repeat(np.arange(len(piece_counts)), piece_counts)
    start = (
        np.arange(len(doc_index)) - lengths_to_offsets(piece_counts)[doc_index]
    ) * max_length
    length = np.minimum(doc_tokens[doc_index] - start, max_length)
    terminated_ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens[doc_index],
            "ids": to_binary_array(
                terminated_ids.view(np.uint8), ID_BYTES * lengths_to_offsets(length)
            ),
        }
    )


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, end_id: int, max_length: int = 2048
) -> DataFrame:
    """Tokenise each ``text`` in full, append ``end_id``, and split every ``max_length`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``
    (the document's token count) and ``ids``. A document that fits in one sequence is never split. Null or empty
    text yields only ``end_id``. Each row is a separate document, even if its id is duplicated or null.
    ``tokenizer_file`` is read on the driver and broadcast to the executors.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = None
        for chunks in _buffer_chunks(batches):
            encoder = encoder or TextEncoder(tokenizer_json.value)
            for chunk, (ids, offsets) in zip(
                chunks, encoder.encode([chunk["text"] for chunk in chunks]), strict=True
            ):
                yield _build_pieces_batch(
                    chunk["doc_id"], ids, offsets, max_length, end_id
                )

    texts = with_arrow_batch_limit(docs).select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    return texts.mapInArrow(shipped(tokenize), PIECES_SCHEMA)


def shortest_pack_first(
    histogram: Mapping[int, int], max_length: int
) -> list[PackingPattern]:
    """Compute packing patterns for a histogram of piece lengths.

    Lengths are assigned in descending order to the least-filled sequences, and new sequences are opened only when
    none has capacity. All sequences sharing a pattern are updated in bulk. Each length adds at most two patterns,
    so the pattern count is independent of the number of pieces.
    """
    patterns: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].used + length <= max_length:
            shortest = heapq.heappop(patterns)
            n_assigned = min(remaining, shortest.sequences)
            heapq.heappush(patterns, shortest.extended(length, n_assigned))
            if n_assigned < shortest.sequences:
                heapq.heappush(
                    patterns,
                    shortest._replace(sequences=shortest.sequences - n_assigned),
                )
            remaining -= n_assigned
        n_full, remainder = divmod(remaining, max_length // length)
        for repeats, sequences in (max_length // length, n_full), (remainder, 1):
            if repeats and sequences:
                heapq.heappush(
                    patterns,
                    PackingPattern(length * repeats, ((length, repeats),), sequences),
                )
    return sorted(patterns, reverse=True)


def _split_length(length: int, max_length: int) -> tuple[int, int]:
    """Split ``length`` at the largest ``max_length // 2**k`` below it, since those sizes pack well together."""
    head = max_length
    while head >= length:
        head //= 2
    return head, length - head


def plan_extra_splits(
    histogram: Mapping[int, int], max_length: int, max_padding: float
) -> dict[int, list[int]]:
    """Plan splits by length that limit padding to a ``max_padding`` fraction of all tokens plus one sequence.

    Each iteration plans the packing and splits the leading lengths of the sequences that account for half of the
    padding. The loop terminates because pieces only get shorter and single-token pieces leave no gaps.
    """
    padding_budget = (
        max_padding * sum(length * n_pieces for length, n_pieces in histogram.items())
        + max_length
    )
    splits = {length: [length] for length in histogram}
    while True:
        counts, padding_by_length = Counter(), Counter()
        for length, parts in splits.items():
            for part in parts:
                counts[part] += histogram[length]
        for pattern in shortest_pack_first(counts, max_length):
            padding_by_length[pattern.runs[0][0]] += (
                max_length - pattern.used
            ) * pattern.sequences
        if padding_by_length.total() <= padding_budget:
            return {length: parts for length, parts in splits.items() if len(parts) > 1}
        new_splits, padding_to_remove = {}, padding_by_length.total() / 2
        for length, padding in padding_by_length.most_common():
            if length > 1 and padding_to_remove > 0:
                new_splits[length], padding_to_remove = (
                    _split_length(length, max_length),
                    padding_to_remove - padding,
                )
        splits = {
            length: [size for part in parts for size in new_splits.get(part, [part])]
            for length, parts in splits.items()
        }


def _apply_extra_splits(
    pieces: DataFrame, splits: Mapping[int, list[int]]
) -> DataFrame:
    """Replace each ``tokenize_and_split`` row whose length is in ``splits`` with one row per part."""
    split_rows = (
        (length, end - part, part)
        for length, parts in splits.items()
        for part, end in zip(parts, accumulate(parts), strict=True)
    )
    # Safe to broadcast: a piece has at most one part per token, so the sequence length bounds the table size.
    parts = F.broadcast(
        create_small_dataframe(
            pieces.sparkSession, split_rows, StructType.fromDDL(PARTS_SCHEMA)
        )
    )
    part_offset = F.coalesce("skipped", F.lit(0))
    length = F.coalesce("part", "length")
    return unwrap_rows(
        wrap_rows(pieces, length=F.col("length")).join(parts, "length", "left"),
        start=F.col("row.start") + part_offset,
        length=length,
        ids=F.col("row.ids").substr(
            (ID_BYTES * part_offset + 1).cast("int"), (ID_BYTES * length).cast("int")
        ),
    )


def _numbered_runs(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield one ``RUNS_SCHEMA`` row per pattern run, mapping a range of piece ranks to sequences and offsets."""
    next_rank, first_sequence = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            yield length, next_rank[
                length
            ], repeats, pattern.sequences, first_sequence, offset
            next_rank[length] += repeats * pattern.sequences
            offset += repeats * length
        first_sequence += pattern.sequences


class _PieceCounts(NamedTuple):
    """Checkpointed pieces with their hash bucket (``slice``), row counts per bucket, and the length histogram."""

    sliced: DataFrame
    slices: DataFrame
    histogram: dict[int, int]


def _count_pieces(
    pieces: DataFrame, max_length: int, checkpoint: IterationCheckpoint
) -> _PieceCounts:
    # One length can account for a third of all pieces, so rank within hash-range buckets to avoid skew.
    bucket_bits = shuffle_partitions(pieces.sparkSession).bit_length()
    checkpointed = checkpoint.store(
        wrap_rows(pieces, length=F.col("length").cast("long"), order=row_hash(pieces))
    )
    bucketed = checkpointed.withColumn("slice", F.shiftright("order", 64 - bucket_bits))
    bucket_counts = materialize(bucketed.groupBy("length", "slice").count())

    valid_length = F.when(F.col("length").between(1, max_length), F.col("length"))
    histogram = dict(bucket_counts.groupBy(valid_length).sum("count").collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have from 1 to {max_length} tokens"
        )
    return _PieceCounts(bucketed, bucket_counts, histogram)


def _assign_positions(piece_counts: _PieceCounts, max_length: int) -> DataFrame:
    bucketed, bucket_counts, histogram = piece_counts
    # Safe to broadcast: at most two patterns per length, each with fewer than sqrt(2 * max_length) runs.
    runs = _numbered_runs(shortest_pack_first(histogram, max_length))
    runs = F.broadcast(
        create_small_dataframe(
            bucketed.sparkSession, runs, StructType.fromDDL(RUNS_SCHEMA)
        )
    )

    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("slice")
    ) - F.col("count")
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy("length", "slice").orderBy("order")) - 1
    )
    rank_in_run = F.col("rank") - F.col("first_rank")
    assigned = (
        bucketed.join(
            bucket_counts.select("length", "slice", bucket_offset.alias("before")),
            ["length", "slice"],
        )
        .withColumn("rank", F.col("before") + rank_in_bucket)
        .join(runs, "length")
        .filter(
            (rank_in_run >= 0) & (rank_in_run < F.col("repeats") * F.col("sequences"))
        )
    )
    return unwrap_rows(
        assigned,
        sequence_id=F.col("first_sequence") + rank_in_run % F.col("sequences"),
        offset=F.col("first_offset")
        + F.floor(rank_in_run / F.col("sequences")) * F.col("length"),
    )


def pack_pieces(pieces: DataFrame, max_length: int = 2048) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, based on its ``length``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Duplicate rows are separate pieces with
    their own positions. Pieces of equal length are ranked by row hash, so the result is independent of
    partitioning and row order. Raises ``ValueError`` if a length is null, below 1 or above ``max_length``.
    """
    return _assign_positions(
        _count_pieces(pieces, max_length, IterationCheckpoint()), max_length
    )


def pack_with_padding_limit(
    pieces: DataFrame,
    max_length: int = 2048,
    max_padding: float = 0.02,
    summarise: Callable[[DataFrame], DataFrame] = lambda pieces: pieces,
) -> DataFrame:
    """Pack ``tokenize_and_split`` rows, limiting padding to a ``max_padding`` fraction of all tokens plus one sequence.

    Mixed lengths pack well without further splits, as in ``pack_pieces``. However, many duplicates of a text just
    over half a sequence long would each waste the other half. Such lengths are split again, which requires a second
    scan of ``pieces``. ``summarise`` is applied before pieces are checkpointed and shuffled, and may replace ``ids``.
    """
    if max_padding < 0:
        raise ValueError("the padding may not be negative")
    checkpoint = IterationCheckpoint()
    piece_counts = _count_pieces(summarise(pieces), max_length, checkpoint)
    if splits := plan_extra_splits(piece_counts.histogram, max_length, max_padding):
        piece_counts = _count_pieces(
            summarise(_apply_extra_splits(pieces, splits)), max_length, checkpoint
        )
    return _assign_positions(piece_counts, max_length)


def assemble_sequences(
    packed_pieces: DataFrame, pad_id: int, max_length: int = 2048
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and the ordered ``doc_ids`` and ``lengths`` of its pieces.

    Sequences are padded to ``max_length`` unless their token count is already a power of two.
    """
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("tokens")
    )
    pad_length = F.when(F.bit_count("tokens") == 1, 0).otherwise(
        max_length - F.col("tokens")
    )
    padding = F.lit(pad_id.to_bytes(ID_BYTES, "little") * max_length).substr(
        F.lit(1), ID_BYTES * pad_length.cast("int")
    )
    return sequences.select(
        "sequence_id",
        F.concat(
            F.aggregate(
                "pieces.ids",
                F.lit(b""),
                lambda ids, piece_ids: F.concat(ids, piece_ids),
            ),
            padding,
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )
