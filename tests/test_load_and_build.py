"""End-to-end tests from CSV batches to validated marts, using the library API and the CLI."""

import re
from types import SimpleNamespace

import pytest

from playmetrics.cli import main
from playmetrics.sources.catalog import scan_table, unique_namespace
from playmetrics.sources.warehouse import Warehouse
from tests.support import add_files, make_play, rows, table

VALID_PLAYS = [make_play(stream_source="Algorithmic", is_skipped=True)] * 5 + [
    make_play(stream_source="Editorial")
] * 15


@pytest.fixture
def target(spark, tmp_path):
    raw, marts = (
        Warehouse(spark, f"{tmp_path}/{name}", name)
        for name in map(unique_namespace, ("raw", "marts"))
    )
    options = ["--target", str(tmp_path), "--raw", raw.namespace]
    return SimpleNamespace(
        raw=raw,
        marts=marts,
        raw_options=options,
        options=[*options, "--marts", marts.namespace],
    )


def test_missing_input_reports_one_line_error(tmp_path, capsys):
    assert main(["validate", "--data", str(tmp_path)]) == 1
    assert capsys.readouterr().err.startswith("FAILED: neither")


def test_add_delivery_is_idempotent_per_batch_name(target, tmp_path):
    options = [
        "--data",
        add_files(tmp_path / "data", plays=VALID_PLAYS),
        "--target",
        str(tmp_path),
    ]
    for batch_name in ("monday", "tuesday", "monday"):
        assert (
            main(
                [
                    "add-delivery",
                    batch_name,
                    *options,
                    "--marts",
                    target.marts.namespace,
                ]
            )
            == 0
        )
        assert (
            main(
                [
                    "compact",
                    "--target",
                    str(tmp_path),
                    "--marts",
                    target.marts.namespace,
                ]
            )
            == 0
        )
    assert target.marts.files("staged_streams").count() == 1
    assert target.marts.table("staged_streams").count() == 40
    assert rows(
        target.marts.table("listener_totals"), "user_id", "streams", "skips"
    ) == [(1, 40, 10)]
