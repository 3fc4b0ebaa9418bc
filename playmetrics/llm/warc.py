"""Write web pages to a sharded, byte-for-byte reproducible WARC archive, and read them back.

Records are sorted by reversed host and path, and range-partitioned into shards of roughly equal size. One task
streams each shard to files with one gzip member per record, rolling over at a compressed size limit. Each file
is written under a temporary name and renamed when complete. Writing the manifest commits the archive.

File names include a content hash, so task retries are idempotent. Files left by an interrupted job are either
reused or ignored, since no manifest lists them.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import json
import math
import uuid
from collections.abc import Iterator
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from playmetrics.llm.arrow_text import with_arrow_batch_limit
from playmetrics.llm.columns import sanitize_text
from playmetrics.llm.urls import url_host, url_path
from playmetrics.llm.warc_records import (
    BLANK_LINE,
    PAGE_ID_FIELD,
    info_record,
    page_record,
    read_records,
)
from playmetrics.operators.joins import join_dimension
from playmetrics.session import materialized, shipped
from playmetrics.sources.filesystem import SharedPath

MANIFEST_NAME = "manifest.jsonl"
MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
        "first_key": pa.string(),
        "last_key": pa.string(),
    }
)
RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
    }
)
COMPRESSION_LEVEL = 6
HEADER_BYTES = 500
SORT_KEY_URL_CHARS = 200
SAMPLED_KEYS_PER_SHARD = 32
# The default number of shards is the square root of the size in this unit: 20 for 100 MB, 20,000 for 100 TB.
SHARDING_UNIT_BYTES = 2**18
READ_BATCH_BYTES = 2**22


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style directory URI to an Arrow filesystem and path."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), folder.removeprefix("file:")
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _with_sort_key(pages: DataFrame) -> DataFrame:
    """Return pages with their ``payload``, its ``digest``, and a sort ``key`` shared only by duplicate rows."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(
        "page_id", sanitize_text("url").alias("url"), payload.alias("payload")
    )
    reversed_host = F.array_join(F.reverse(F.split(url_host("url"), r"\.")), ",")
    url_key = F.left(
        F.concat(reversed_host, F.lit(")"), url_path("url")), F.lit(SORT_KEY_URL_CHARS)
    )
    key = F.concat_ws(
        " ", url_key, F.col("page_id").cast("string"), F.sha1(F.concat("digest", "url"))
    )
    return pages.withColumn("digest", F.sha2("payload", 256)).withColumn("key", key)


def _shard_number(index: DataFrame, total_bytes: int, shards: int) -> Column:
    """Assign each row a shard number by range-partitioning on ``key``.

    Spark's built-in range partitioning resamples on every run. Here keys are sampled by hash, with probability
    proportional to record size, so the same pages always produce the same shard boundaries.
    """
    bytes_per_sample = math.ceil(total_bytes / (shards * SAMPLED_KEYS_PER_SHARD))
    sampled = index.where(
        F.pmod(F.xxhash64("key"), F.lit(bytes_per_sample))
        < F.col("size") + HEADER_BYTES
    )
    sampled_keys = sorted(row.key for row in sampled.select("key").distinct().collect())
    bounds = (
        [sampled_keys[len(sampled_keys) * i // shards] for i in range(1, shards)]
        if sampled_keys
        else []
    )
    broadcast_bounds = index.sparkSession.sparkContext.broadcast(bounds)

    def assign_shards(keys: pa.Array) -> pa.Array:
        return pa.array(
            [
                bisect.bisect_right(broadcast_bounds.value, key)
                for key in keys.to_pylist()
            ],
            pa.int32(),
        )

    return F.arrow_udf(shipped(assign_shards), "int")("key")


def _find_revisits(index: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return the ``key`` of each page with a duplicate payload, and the key and URL of the ``original`` storing it."""
    candidates = index.where(F.col("size") >= min_revisit_bytes)
    payloads = candidates.groupBy("digest").agg(
        F.max(F.struct("page_id", "key", "url")).alias("original"),
        F.count("*").alias("pages"),
    )
    duplicates = join_dimension(
        candidates, payloads.where(F.col("pages") > 1).drop("pages"), "digest", "inner"
    )
    return duplicates.where(F.col("key") != F.col("original.key")).select(
        "key", "original"
    )


def _compress_record(record: bytes) -> bytes:
    return gzip.compress(record, COMPRESSION_LEVEL, mtime=0)


def _iter_gzip_members(
    rows: Iterator[dict], date: str, min_revisit_bytes: int
) -> Iterator[tuple[str, bytes]]:
    """Yield each page's key and compressed record. Rows must be sorted, with each revisit marker before its page."""
    for key, key_rows in groupby(rows, itemgetter("key")):
        original, copy_counter = None, count()
        for row in key_rows:
            if row["original"]:
                original = (f"{row['original']['key']} 0", row["original"]["url"])
                continue
            name = f"{key} {next(copy_counter)}"
            yield key, _compress_record(
                page_record(
                    name, date, row["page_id"], row["url"], row["payload"], original
                )
            )
            if not original and len(row["payload"]) >= min_revisit_bytes:
                original = (name, row["url"])


class _TempArchiveFile:
    """An archive file that is being written under a temporary name."""

    def __init__(self, folder: str, stem: str, first_key: str, date: str):
        self._files, self._folder = _resolve_filesystem(folder)
        self._stem, self._draft = (
            stem,
            f"{self._folder}/.{stem}.{uuid.uuid4().hex}.draft",
        )
        self._stream = self._files.open_output_stream(self._draft, buffer_size=2**20)
        self._hash = hashlib.sha256()
        self._entry = {"records": 0, "first_key": first_key}
        self.size = 0
        self._write(_compress_record(info_record(f"{stem} {first_key}", date)))

    def _write(self, member: bytes) -> None:
        self._stream.write(member)
        self._hash.update(member)
        self.size += len(member)

    def add(self, key: str, member: bytes) -> None:
        self._write(member)
        self._entry |= {"records": self._entry["records"] + 1, "last_key": key}

    def commit(self) -> dict:
        """Move the file to its final path and return its manifest entry."""
        self._stream.close()
        digest = self._hash.hexdigest()
        name = f"{self._stem}-{digest[:16]}.warc.gz"
        if self._files.get_file_info(f"{self._folder}/{name}").is_file:
            self._files.delete_file(self._draft)
        else:
            self._files.move(self._draft, f"{self._folder}/{name}")
        return self._entry | {"file": name, "bytes": self.size, "sha256": digest}


def _write_shard(
    members: Iterator[tuple[str, bytes]],
    folder: str,
    shard: int,
    date: str,
    max_file_bytes: int,
) -> list[dict]:
    entries, temp_file = [], None
    for key, member in members:
        if temp_file and temp_file.size + len(member) > max_file_bytes:
            entries.append(temp_file.commit())
            temp_file = None
        temp_file = temp_file or _TempArchiveFile(
            folder, f"pages-{shard:06}-{len(entries):05}", key, date
        )
        temp_file.add(key, member)
    return [*entries, temp_file.commit()]


def write_archive(
    pages: DataFrame,
    folder: str,
    date: str = "1970-01-01T00:00:00Z",
    max_file_bytes: int = 10**9,
    min_revisit_bytes: int = 1000,
    shards: int | None = None,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``, dated ``date``, and return the manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is stored as a
    response record and the others as revisit records. Null ids rank lowest, ties go to the last page in sort
    order, and duplicates of a row refer to its first record. Null html becomes an empty payload, and a null or
    empty URL is written as ``about:blank``. Only a single-page file can exceed ``max_file_bytes``. Empty input
    produces an empty manifest. Raises ``FileExistsError`` if ``folder`` already contains a manifest.

    Payloads are shuffled once. ``folder`` may be on any filesystem supported by both Hadoop and Arrow.
    """
    target = SharedPath(pages.sparkSession, folder)
    if (target / MANIFEST_NAME).exists():
        raise FileExistsError(f"{target} already holds an archive")
    target.make_folder()
    folder, keyed_pages = str(target), _with_sort_key(with_arrow_batch_limit(pages))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for i in range(0, len(batch), 64)
            for row in batch.slice(i, 64).to_pylist()
        )
        for shard, shard_rows in groupby(rows, itemgetter("shard")):
            entries = _write_shard(
                _iter_gzip_members(shard_rows, date, min_revisit_bytes),
                folder,
                shard,
                date,
                max_file_bytes,
            )
            yield pa.RecordBatch.from_pylist(entries, MANIFEST_SCHEMA)

    with materialized(
        keyed_pages.withColumn("size", F.length("payload").cast("long")).drop("payload")
    ) as index:
        total_bytes = index.agg(F.sum(F.col("size") + HEADER_BYTES)).first()[0] or 1
        shards = shards or math.ceil(math.sqrt(total_bytes / SHARDING_UNIT_BYTES))
        manifest_rows = (
            keyed_pages.drop("digest")
            .unionByName(
                _find_revisits(index, min_revisit_bytes), allowMissingColumns=True
            )
            .withColumn("shard", _shard_number(index, total_bytes, shards))
            .repartitionById(shards, "shard")
            .sortWithinPartitions("shard", "key", F.isnull("original"))
            .mapInArrow(shipped(write_partition), from_arrow_schema(MANIFEST_SCHEMA))
            .collect()
        )
    (target / MANIFEST_NAME).create_text(
        "".join(json.dumps(entry.asDict()) + "\n" for entry in sorted(manifest_rows))
    )
    return read_manifest(pages.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a committed archive's manifest: each file's page count, size, SHA-256 and sort key range."""
    return spark.read.schema(from_arrow_schema(MANIFEST_SCHEMA)).json(
        f"{folder}/{MANIFEST_NAME}", mode="FAILFAST"
    )


def _read_file(folder: str, name: str, expected_records: int) -> Iterator[dict]:
    filesystem, path = _resolve_filesystem(folder)
    with filesystem.open_input_stream(
        f"{path}/{name}", compression=None
    ) as raw, gzip.GzipFile(fileobj=raw) as stream:
        for fields, block in read_records(stream):
            if fields["WARC-Type"] == "warcinfo":
                continue
            expected_records -= 1
            yield {
                "page_id": (
                    int(fields[PAGE_ID_FIELD]) if PAGE_ID_FIELD in fields else None
                ),
                "url": fields["WARC-Target-URI"],
                "record_type": fields["WARC-Type"],
                "record_id": fields["WARC-Record-ID"],
                "refers_to_record": fields.get("WARC-Refers-To"),
                "payload_digest": base64.b32decode(
                    fields["WARC-Payload-Digest"].removeprefix("sha1:")
                ).hex(),
                "payload": (
                    block.partition(BLANK_LINE)[2]
                    if fields["WARC-Type"] == "response"
                    else None
                ),
                "file": name,
            }
    if expected_records:
        raise ValueError(
            f"{name} does not have the number of records that the manifest states"
        )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read page records from the files in an archive's manifest, streaming each file in one task.

    A revisit has a null ``payload``; its ``refers_to_record`` is the ``record_id`` of the response that stores it.
    A missing or corrupt record fails the job.
    """
    folder = str(SharedPath(spark, folder))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            for record in _read_file(folder, entry["file"], entry["records"]):
                records.append(record)
                buffered_bytes += HEADER_BYTES + len(record["payload"] or b"")
                if buffered_bytes >= READ_BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, RECORDS_SCHEMA)
                    records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, RECORDS_SCHEMA)

    files = read_manifest(spark, folder).select("file", "records")
    return files.repartition(max(files.count(), 1)).mapInArrow(
        shipped(read_partition), from_arrow_schema(RECORDS_SCHEMA)
    )
