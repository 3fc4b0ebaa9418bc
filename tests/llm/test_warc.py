import base64
import gzip
import hashlib
import io
import json
import re
import zlib
from itertools import pairwise
from unittest import mock

import pytest
from pyspark.errors import PySparkException

from playmetrics.llm.warc import MANIFEST_NAME, read_archive, write_archive
from playmetrics.llm.warc_records import page_record, read_records
from playmetrics.sources.filesystem import SharedPath
from tests.llm.support import (
    LONG_TEXT,
    PAGES_SCHEMA,
    make_df,
    generate_text,
    with_extra_columns,
)
from tests.support import Stopped, sort_rows, rows, settings

# Skewed input: a third of the pages share the same URL.
CRAWL = [
    (
        n,
        f"https://site{n % 7}.example/{n}" if n % 3 else "https://hot.example/",
        generate_text(n),
    )
    for n in range(600)
]
SMALL_FILE_OPTIONS = {"max_file_bytes": 30_000, "shards": 5}


def read_file_contents(folder):
    return {
        file.name: file.read_bytes()
        for file in folder.iterdir()
        if not file.name.endswith(".crc")
    }


def members(data):
    while data:
        decompressor = zlib.decompressobj(wbits=31)
        yield decompressor.decompress(data)
        data = decompressor.unused_data


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("archive") / "with space"
    write_archive(
        make_df(spark, PAGES_SCHEMA, CRAWL), str(folder), **SMALL_FILE_OPTIONS
    )
    return folder


def test_round_trip_preserves_pages(spark, archive):
    actual = rows(
        read_archive(spark, str(archive)), "page_id", "url", "payload", "payload_digest"
    )
    assert actual == [
        (n, url, html.encode(), hashlib.sha1(html.encode()).hexdigest())
        for n, url, html in CRAWL
    ]


def test_files_are_range_partitioned_and_rolled_by_compressed_size(archive):
    files = read_file_contents(archive)
    manifest = [json.loads(line) for line in files.pop(MANIFEST_NAME).splitlines()]
    assert [entry["file"] for entry in manifest] == sorted(files)
    for entry in manifest:
        data = files[entry["file"]]
        assert (entry["bytes"], entry["sha256"]) == (
            len(data),
            hashlib.sha256(data).hexdigest(),
        )
        assert len(list(members(data))) == entry["records"] + 1
        assert len(data) <= 30_000
    shard_by_file = {entry["file"]: entry["file"].split("-")[1] for entry in manifest}
    for entry, next_entry in pairwise(manifest):
        assert entry["last_key"] < next_entry["first_key"]
        assert (
            entry["bytes"] > 29_000
            or shard_by_file[entry["file"]] != shard_by_file[next_entry["file"]]
        )
    shard_sizes = [
        sum(entry["records"] for entry in manifest if shard_by_file[entry["file"]] == n)
        for n in set(shard_by_file.values())
    ]
    assert len(shard_sizes) == 5 and max(shard_sizes) < len(CRAWL) / 3


def test_each_gzip_member_is_one_valid_warc_record(archive):
    for record in members(next(archive.glob("*.warc.gz")).read_bytes()):
        header, block = re.fullmatch(
            rb"WARC/1\.1\r\n(.*?)\r\n\r\n(.*)\r\n\r\n", record, re.DOTALL
        ).groups()
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n"))
        assert {"WARC-Type", "WARC-Record-ID", "WARC-Date"} < set(fields)
        assert int(fields["Content-Length"]) == len(block)
        assert (
            base64.b32decode(fields["WARC-Block-Digest"].removeprefix("sha1:"))
            == hashlib.sha1(block).digest()
        )


def test_failed_write_publishes_nothing_and_retry_is_byte_identical(
    spark, archive, tmp_path
):
    pages = make_df(spark, PAGES_SCHEMA, CRAWL[::-1]).repartition(3)
    with mock.patch.object(
        SharedPath, "create_text", side_effect=Stopped
    ), pytest.raises(Stopped):
        write_archive(pages, str(tmp_path), **SMALL_FILE_OPTIONS)
    with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
        read_archive(spark, str(tmp_path))
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        write_archive(pages, str(tmp_path), **SMALL_FILE_OPTIONS)
    assert read_file_contents(tmp_path) == read_file_contents(archive)
    with pytest.raises(FileExistsError):
        write_archive(pages, str(tmp_path))


def test_handles_revisits_nulls_duplicates_and_warc_injection(
    spark, tmp_path, without_broadcasts
):
    # Synthetic URL and payload that try to inject WARC syntax.
    malicious_url = "http://x/\r\nWARC-Type: revisit é"
    malicious_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    large_html, small_html = "é" * 500, "x" * 999
    pages = [(n, f"http://a/{n}", large_html) for n in (1, 3, 3, None)] + [
        (4, "http://a/", small_html)
    ] * 2
    pages += [(5, None, None), (6, malicious_url, malicious_html), (7, "", LONG_TEXT)]
    write_archive(
        with_extra_columns(make_df(spark, PAGES_SCHEMA, pages), "payload", "shard"),
        str(tmp_path),
        max_file_bytes=2000,
    )
    records = read_archive(spark, str(tmp_path)).collect()
    page_id_by_record_id = {
        record.record_id: record.page_id
        for record in records
        if record.record_type == "response"
    }
    assert len({record.record_id for record in records}) == len(pages)
    assert sort_rows(
        (
            row.page_id,
            row.url,
            row.payload,
            page_id_by_record_id.get(row.refers_to_record),
        )
        for row in records
    ) == [
        (None, "http://a/None", None, 3),
        (1, "http://a/1", None, 3),
        (3, "http://a/3", None, 3),
        (3, "http://a/3", large_html.encode(), None),
        *[(4, "http://a/", small_html.encode(), None)] * 2,
        (5, "about:blank", b"", None),
        (
            6,
            "http://x/%0D%0AWARC-Type:%20revisit%20%C3%A9",
            malicious_html.encode(),
            None,
        ),
        (7, "about:blank", LONG_TEXT.encode(), None),
    ]


@pytest.mark.parametrize(
    "damage",
    [lambda record: record[:-5], lambda record: record.replace(b"hello", b"jello")],
)
def test_corrupt_record_raises(damage):
    # Deliberately corrupted for the test.
    record = damage(
        page_record("name", "2025-01-01T00:00:00Z", 1, "http://a/", b"hello", None)
    )
    with pytest.raises(ValueError, match="damaged"):
        list(read_records(io.BytesIO(record)))


def test_file_with_missing_records_raises(spark, archive, tmp_path):
    for name, data in read_file_contents(archive).items():
        (tmp_path / name).write_bytes(
            data if name == MANIFEST_NAME else gzip.compress(next(members(data)))
        )
    with pytest.raises(PySparkException, match="number of records"):
        read_archive(spark, str(tmp_path)).collect()
