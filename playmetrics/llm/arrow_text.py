"""Helpers for processing Arrow strings as NumPy buffers in Python workers. Strings must be non-null, valid UTF-8."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Chunk size limits keep intermediate arrays small regardless of Spark's batch size.
CHUNK_BYTES = 2**18
CHUNK_ROWS = 2**10
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**21


def with_arrow_batch_limit(df: DataFrame) -> DataFrame:
    """Set the session's Arrow batch limit to 2 MiB unless already configured, and return ``df`` unchanged.

    Spark's default is 64 MB, and each task holds several copies of a batch in off-heap memory.
    """
    if df.sparkSession.conf.get(BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_SETTING, BATCH_BYTES)
    return df


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and each text's start offset. The final offset is the total length."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    if not offsets[-1]:
        return np.empty(0, np.uint8), offsets
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    return (
        np.frombuffer(
            data_buffer,
            np.uint8,
            offsets[-1],
            np.frombuffer(offsets_buffer, np.int64, 1, 8 * texts.offset)[0],
        ),
        offsets,
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and character offsets, in the same layout as ``utf8_bytes``."""
    joined_text = str(utf8_bytes(texts)[0].data, "utf-8")
    return np.frombuffer(joined_text.encode("utf-32-le"), "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data`` and ``offsets`` without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices within the chunk size limits. An oversized text gets its own chunk."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + CHUNK_BYTES, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + CHUNK_ROWS)
        yield slice(start, stop)
        start = stop


def map_characters(
    codepoints: np.ndarray, map_fn: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map code points through a lookup table, calling ``map_fn`` once per distinct character."""
    is_present = np.zeros(codepoints.max(initial=0) + 1, bool)
    is_present[codepoints] = True
    lookup = np.zeros(len(is_present), dtype)
    lookup[is_present] = [
        map_fn(chr(codepoint)) for codepoint in np.flatnonzero(is_present)
    ]
    return lookup[codepoints]
