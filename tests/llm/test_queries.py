"""Test the built-in queries on Parquet tables with sample data, edge-case rows and empty inputs."""

import math
import struct
import zlib

import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playmetrics.llm import queries
from playmetrics.llm.__main__ import main
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    PAGES_SCHEMA,
    make_document,
    make_df,
    generate_text,
    tokenizer_file,
    with_extra_columns,
)
from tests.support import assert_close, assert_matches_sql, data_folder, rows

# Maps each query to the input table whose rows its output must cover.
QUERIES = {
    queries.simhash_groups: "documents",
    queries.texts_without_boilerplate: "documents",
    queries.archive_round_trip: "pages",
    queries.source_mix: "documents",
    queries.quality_verdicts: "documents",
    queries.language_predictions: "documents",
    queries.packed_pieces: "documents",
    queries.quality_scores: "documents",
    queries.embedding_groups: "embeddings",
    queries.url_verdicts: "pages",
}
EDGE_CASE_INPUTS = {
    ("documents", DOCUMENTS_SCHEMA): [
        *(make_document(n, text) for n, text in enumerate(EDGE_CASE_TEXTS)),
        *(
            make_document(
                20 + n, f"Menu \n{generate_text(n, 40, 'bb')}\nMenu", "bb", None
            )
            for n in range(12)
        ),
        *[make_document(20, generate_text(1))] * 3,
        *[
            make_document(None, None, None, None),
            make_document(None, generate_text(2), None, ""),
        ]
        * 2,
    ],
    ("labels", "doc_id long, quality int"): [(n // 2, n % 3 or None) for n in range(60)]
    + [(None, 1), (4, 0), (5, 0)],
    ("pages", PAGES_SCHEMA): [
        (n, text, text) for n, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    + [(None, None, "y" * 1000)] * 2,
    ("embeddings", "vec_id long, embedding array<float>"): [
        *enumerate(
            [
                None,
                [],
                [0, 0],
                [None, 1],
                [math.nan, 1],
                [1, 0],
                [1, 0.3],
                [1, 0.6],
                [0, 1],
                [1, 0, 0],
            ]
        ),
        *[(None, [0, 2])] * 2,
    ],
}


def stored(spark, folder, tables):
    for (name, schema), records in tables.items():
        df = with_extra_columns(
            make_df(spark, schema, records),
            "score",
            "size",
            "held_out",
            "host",
            "length",
        )
        df.coalesce(2).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory):
    return stored(spark, tmp_path_factory.mktemp("awkward"), EDGE_CASE_INPUTS)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return stored(
        spark, tmp_path_factory.mktemp("empty"), dict.fromkeys(EDGE_CASE_INPUTS, [])
    )


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_queries_preserve_edge_case_rows_and_handle_empty_input(
    spark, awkward, empty, query
):
    result = query(spark, awkward)
    empty_result = query(spark, empty)
    assert (empty_result.dtypes, empty_result.count()) == (result.dtypes, 0)
    if sql := queries.sql_definition(query.__name__):
        assert_matches_sql(result, sql, awkward)
    per_input_df = (
        result.filter("start = 0") if query is queries.packed_pieces else result
    )
    input_df = spark.read.parquet(f"{awkward}/{QUERIES[query]}.parquet")
    assert [row[:1] for row in rows(per_input_df)] == rows(input_df, result.columns[0])


@pytest.mark.parametrize(
    "name",
    [query.__name__ for query in QUERIES if queries.sql_definition(query.__name__)],
)
def test_queries_match_reference_sql(spark, name):
    folder = data_folder("sf0.01")
    assert_matches_sql(
        getattr(queries, name)(spark, folder), queries.sql_definition(name), folder
    )


@pytest.mark.parametrize(
    ("query", "table", "label", "prediction", "folds", "held_out"),
    [
        (queries.language_predictions, "documents", "lang", "lang_pred", 5, 0),
        (queries.quality_scores, "labels", "quality", "predicted", 3, 1),
    ],
    ids=["language", "quality"],
)
def test_predicts_held_out_labels_without_leakage(
    spark, tmp_path, query, table, label, prediction, folds, held_out
):
    tables = {
        name: spark.read.parquet(f"{data_folder('sf0.01')}/{name}.parquet")
        for name in ("documents", "labels")
    }
    result = query(spark, data_folder("sf0.01")).collect()
    true_labels = dict(rows(tables[table], "doc_id", label))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == held_out)
        for row in result
    )
    correct = [
        row[prediction] == true_labels[row.doc_id]
        for row in result
        if row.held_out and row.doc_id in true_labels
    ]
    assert sum(correct) >= 0.97 * len(correct)

    is_held_out = F.col("doc_id").isin([row.doc_id for row in result if row.held_out])
    dummy_label = F.lit(0).cast(tables[table].schema[label].dataType)
    tables[table] = tables[table].withColumn(
        label, F.when(is_held_out, dummy_label).otherwise(F.col(label))
    )
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert_close(query(spark, str(tmp_path)).collect(), result)


def test_fingerprints_and_checksums_are_unsigned(spark, tmp_path):
    texts = [f"word {n}" for n in range(100)]
    folder = stored(
        spark,
        tmp_path,
        {
            ("documents", DOCUMENTS_SCHEMA): [
                make_document(n, text) for n, text in enumerate(texts)
            ]
        },
    )
    hex_digests = [xxhash.xxh64_hexdigest(text.encode(), seed=42) for text in texts]
    assert rows(queries.simhash_groups(spark, folder), "doc_id", "fingerprint") == list(
        enumerate(hex_digests)
    )
    encodings = Tokenizer.from_file(tokenizer_file()).encode_batch(
        texts, add_special_tokens=False
    )
    checksums = [
        zlib.crc32(struct.pack(f"<{len(encoding.ids) + 1}I", *encoding.ids, 1))
        for encoding in encodings
    ]
    assert rows(queries.packed_pieces(spark, folder), "doc_id", "ids_crc32") == list(
        enumerate(checksums)
    )


def test_sample_documents_pack_with_under_one_percent_padding(spark):
    chunks = queries.packed_pieces(spark, data_folder("sf0.01"))
    sequence_lengths = chunks.groupBy("sequence_id").agg(F.sum("length").alias("used"))
    max_length, mean_length = sequence_lengths.agg(F.max("used"), F.avg("used")).first()
    assert max_length <= 2048 and mean_length > 0.99 * 2048


def test_cli_exposes_all_queries(spark, awkward, tmp_path):
    assert set(queries.all_queries().values()) == set(QUERIES)
    main(["url_verdicts", "--data", awkward, "--output", f"{tmp_path}/out"])
    assert rows(spark.read.parquet(f"{tmp_path}/out")) == rows(
        queries.url_verdicts(spark, awkward)
    )
