"""Near-duplicate detection with SimHash (Charikar 2002), using Golay-code fuzzy hashing for candidate generation.

Two fingerprints match if their Hamming distance is at most ``k``. Split them into ``k + 1`` segments in cyclic
order. By the pigeonhole principle some segment matches exactly, and one such segment is followed by a segment that
differs in at most one bit. A blocking key therefore combines a segment's exact bits with a codeword index for the
next segment: each fingerprint is indexed under the nearest codeword and probes all nearby ones. Joining on these
keys and verifying the distance finds every match, with far fewer candidates than blocking on segments alone.

Identical fingerprints are deduplicated into one node, so any number of exact duplicates costs a single row.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmetrics.llm.arrow_text import CHUNK_BYTES, with_arrow_batch_limit
from playmetrics.llm.columns import row_hash, unwrap_rows, wrap_rows
from playmetrics.llm.components import with_component_minimum
from playmetrics.llm.golay import INDEX_BITS, WORD_BITS, GolayDecoder, bit_masks
from playmetrics.operators.joins import join_dimension
from playmetrics.session import materialize, materialized, shipped

HASH_SEED = 42
MAX_HAMMING_DISTANCE = 4
# Above this many fingerprints per key, enumerating their Hamming neighbourhoods is cheaper than pairwise comparison.
HOT_KEY_THRESHOLD = 64
_SPACE_OR_END = re.compile(rb"\s|\Z")


def _shingles(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield all shingles of a text in batches small enough to hash at once."""
    words, start = [], 0
    while start < len(text):
        stop = _SPACE_OR_END.search(text, start + CHUNK_BYTES).end()
        words, start = words + text[start:stop].lower().split(), stop
        if len(words) > shingle_words:
            yield map(
                b" ".join,
                zip(*(words[i:-1] for i in range(shingle_words)), strict=False),
            )
            words = words[-shingle_words:]
    # The remaining words are the final shingle, or the whole text if it is shorter than one shingle.
    if words:
        yield iter([b" ".join(words)])


def _fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8), bitorder="little")
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        n_shingles += len(hashes)
    return int(
        np.packbits(2 * bit_counts > n_shingles, bitorder="little").view("<i8")[0]
    )


def fingerprint(text_col: str = "text", shingle_words: int = 3) -> Column:
    """Return a text's 64-bit SimHash as a long. A bit is set if it is set in over half of the XXH64 shingle hashes.

    Only ASCII letters are lower-cased. A text shorter than ``shingle_words`` is treated as one shingle, and null
    or blank text has fingerprint zero. Long texts are hashed in chunks, without truncation.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text.as_py() or b"", shingle_words) for text in texts],
            pa.int64(),
        )

    return F.arrow_udf(shipped(simhash), "long")(F.col(text_col).cast("binary"))


def _materialize_fingerprints(
    docs: DataFrame, id_col: Column, shingle_words: int
) -> DataFrame:
    return materialize(
        with_arrow_batch_limit(docs).select(
            id_col, fingerprint("text", shingle_words).alias("node")
        )
    )


def _blocking_keys(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Generate every blocking ``key`` that a fingerprint probes; ``filed`` marks the keys it is indexed under."""
    decoder = GolayDecoder()
    n_segments = max(max_distance, 1) + 1
    bounds = [64 * i // n_segments for i in range(n_segments + 1)]

    def generate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = batch["node"].to_numpy()
            segments = [
                (fingerprints >> bounds[i]) % 2 ** (bounds[i + 1] - bounds[i])
                for i in range(n_segments)
            ]
            for i, segment in enumerate(segments):
                codeword_indices = decoder.nearby(
                    segments[(i + 1) % n_segments] % 2**WORD_BITS
                )
                row, probe_rank = np.nonzero(codeword_indices >= 0)
                key = (
                    segment[row] << INDEX_BITS | codeword_indices[row, probe_rank]
                ) * n_segments + i
                yield pa.record_batch(
                    {"key": key, "node": fingerprints[row], "filed": probe_rank == 0}
                )

    return nodes.select("node").mapInArrow(
        shipped(generate_keys), "key long, node long, filed boolean"
    )


def _links_by_midpoints(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Return edges with the same connected components as pairwise comparison, at a fixed cost per fingerprint.

    Two fingerprints are within ``max_distance`` if and only if they share a midpoint. Each enumerates all values
    within half that distance (rounded up) and, for each value, is linked to the smallest fingerprint within half
    the distance (rounded down) of it. The number of fingerprints per midpoint is bounded by the neighbourhood size.
    """
    masks = np.array(bit_masks(64, (max_distance + 1) // 2), np.uint64).view(np.int64)
    probes = nodes.select("node", F.explode(F.lit(masks)).alias("mask"))
    midpoints = probes.groupBy(F.col("node").bitwiseXOR(F.col("mask"))).agg(
        F.collect_list("node").alias("visitors"),
        F.min(F.when(F.bit_count("mask") <= max_distance // 2, F.col("node"))).alias(
            "partner"
        ),
    )
    return midpoints.select(
        F.explode(F.array_remove("visitors", F.col("partner"))).alias("node"), "partner"
    )


def link_fingerprints(
    nodes: DataFrame, max_distance: int = 2, hot_key_threshold: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Return edges that connect all distinct fingerprints (column ``node``) within Hamming distance ``max_distance``.

    Large near-duplicate clusters create a few hot keys. Their fingerprints are linked by midpoints instead of by
    pairwise comparison. Both methods are exact, so ``hot_key_threshold`` affects cost but not the connected components.
    """
    if not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(f"the bit distance must be from 0 to {MAX_HAMMING_DISTANCE}")
    with materialized(_blocking_keys(nodes, max_distance)) as keys:
        key_counts = keys.groupBy("key").agg(
            F.count("*").alias("size"), F.bool_or("filed").alias("occupied")
        )
        with materialized(
            key_counts.filter(F.col("occupied") & (F.col("size") > 1)).select(
                "key", "size"
            )
        ) as shared_keys:
            candidates = materialize(join_dimension(keys, shared_keys, "key", "inner"))

    is_hot_key = F.col("size") > hot_key_threshold
    indexed = candidates.filter(~is_hot_key & F.col("filed")).select(
        "key", F.col("node").alias("partner")
    )
    is_match = F.bit_count(F.col("node").bitwiseXOR(F.col("partner"))) <= max_distance
    verified_pairs = (
        candidates.filter(~is_hot_key)
        .join(indexed, "key")
        .filter((F.col("partner") < F.col("node")) & is_match)
    )
    hot_key_nodes = candidates.filter(is_hot_key).select("node").distinct()
    return verified_pairs.select("node", "partner").unionByName(
        _links_by_midpoints(hot_key_nodes, max_distance)
    )


def _group_minima(
    fingerprints: DataFrame, value: Column, max_distance: int
) -> DataFrame:
    """Return each fingerprint's smallest ``value``, and the smallest in its connected component as ``minimum``."""
    nodes = materialize(fingerprints.groupBy("node").agg(F.min(value).alias("value")))
    return with_component_minimum(
        nodes, link_fingerprints(nodes, max_distance), "value"
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id`` (smallest id in its connected component).

    Texts without words have fingerprint zero and are matched like any other. Duplicate rows are preserved. Grouping
    depends only on the text, even for rows with the same id, and ``component_id`` is null only if every id in the
    component is null.
    """
    fingerprints = _materialize_fingerprints(docs, F.col("doc_id"), shingle_words)
    groups = _group_minima(fingerprints, F.col("doc_id"), max_distance).select(
        "node", F.col("minimum").alias("component_id")
    )
    return join_dimension(fingerprints, groups, "node", "inner").select(
        "doc_id", F.col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each ``near_duplicate_groups`` group.

    The row with the smallest id is kept (nulls last), with ties broken by row hash.
    """
    row_key = F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", row_hash(docs).alias("digest")
    )
    fingerprints = _materialize_fingerprints(
        docs, row_key.alias("identity"), shingle_words
    )
    representatives = _group_minima(
        fingerprints, F.col("identity"), max_distance
    ).filter(F.col("value") == F.col("minimum"))
    keys_to_keep = materialize(representatives.select(F.to_json("value").alias("key")))
    # Rows are deduplicated map-side before the shuffle. A string key lets the join reuse that shuffle.
    return unwrap_rows(
        wrap_rows(docs, key=F.to_json(row_key))
        .dropDuplicates(["key"])
        .join(keys_to_keep, "key", "semi")
    )
