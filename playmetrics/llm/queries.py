"""Queries that run the corpus operators with standard settings. Each takes ``(spark, data_dir)``.

The data directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding), each with a ``.parquet`` suffix.

Queries that can be expressed in plain SQL have a DuckDB equivalent in ``sql/<name>.sql``.
"""

from __future__ import annotations

import inspect
import os
from collections.abc import Callable
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.llm.boilerplate import remove_boilerplate
from playmetrics.llm.columns import fold_number, word_count
from playmetrics.llm.embedding_dedup import find_embedding_duplicates
from playmetrics.llm.language_id import identify_languages, train_language_model
from playmetrics.llm.mixing import mix_sources, cyclic_weights
from playmetrics.llm.packing import tokenize_and_split, pack_with_padding_limit
from playmetrics.llm.quality_classifier import fit_discriminant, score_quality
from playmetrics.llm.quality_rules import apply_quality_rules
from playmetrics.llm.simhash import near_duplicate_groups
from playmetrics.llm.text_statistics import with_text_counts
from playmetrics.llm.url_filter import Rule, classify_urls
from playmetrics.llm.warc import read_archive, write_archive
from playmetrics.operators.joins import join_dimension
from playmetrics.session import materialize, create_scratch_dir, repartition_small_input
from playmetrics.sources.parquet_files import read_with_inferred_schema

SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 1
SEQUENCE_LENGTH = 2048
URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions in this module, keyed by name."""
    module_functions = [
        value
        for value in globals().values()
        if inspect.isfunction(value) and value.__module__ == __name__
    ]
    queries = [
        function
        for function in module_functions
        if "data_dir" in inspect.signature(function).parameters
    ]
    return {
        query.__name__: query for query in queries if not query.__name__.startswith("_")
    }


def sql_definition(name: str) -> str | None:
    """Return the SQL equivalent of the query function ``name``, or None if it has none."""
    sql_file = resources.files(__package__) / "sql" / f"{name}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


def standard_mix(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Sample 1.5 times the total word count, with source weights cycling through 5, 2 and 1 and at most two epochs."""
    return mix_sources(
        docs, cyclic_weights(5, 2, 1), total_share=1.5, max_epochs=2, size=size
    )


def _with_checksums(pieces: DataFrame) -> DataFrame:
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )


def standard_packing(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's position in the training sequences, with its token ids replaced by a checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_and_split(docs, tokenizer_file, END_ID, SEQUENCE_LENGTH)
    return pack_with_padding_limit(pieces, SEQUENCE_LENGTH, summarise=_with_checksums)


def _read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return repartition_small_input(
        read_with_inferred_schema(spark, data_dir, "documents").select(
            "doc_id", "text", *columns
        )
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest document id in its near-duplicate group."""
    groups = near_duplicate_groups(
        _read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in more than 10% of a site's documents, using ``source`` as the site."""
    return remove_boilerplate(_read_documents(spark, data_dir, "source"), site="source")


def archive_round_trip(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive (in a scratch directory by default), read it back and list its records."""
    target = target or create_scratch_dir(spark)
    write_archive(read_with_inferred_schema(spark, data_dir, "pages"), target)
    payload_cols = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha1("payload"),
    }
    records = materialize(
        read_archive(spark, target)
        .withColumns(payload_cols)
        .drop("payload", "url", "file")
    )

    responses = records.filter(F.col("record_type") == "response")
    originals = responses.select("record_id", "page_id", *payload_cols).toDF(
        "refers_to_record", "refers_to", *payload_cols
    )
    revisits = join_dimension(
        records.filter(F.col("record_type") == "revisit").drop(*payload_cols),
        originals,
        "refers_to_record",
    )
    resolved = responses.unionByName(revisits, allowMissingColumns=True)
    return resolved.select("page_id", *payload_cols, "record_type", "refers_to")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document, with its source's size and target."""
    # Scan the text only once. Keep its hash so that documents with null or duplicate ids are sampled independently.
    sizes = _read_documents(spark, data_dir, "source").select(
        "doc_id",
        "source",
        word_count("text").alias("size"),
        F.xxhash64("text").alias("text_hash"),
    )
    mixed = standard_mix(materialize(sizes), F.col("size"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that pass the base rules and are not outliers for their language and source."""
    text_counts = materialize(
        with_text_counts(_read_documents(spark, data_dir, "lang", "source")).drop(
            "text"
        )
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return apply_quality_rules(text_counts).select(
        "doc_id", *count_cols, "base_failed", "kept", "distance"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. Training excludes one of five folds and documents with a null id."""
    docs = _read_documents(spark, data_dir, "lang")
    fold = fold_number("doc_id", 5)
    predictions = identify_languages(
        docs.drop("lang"), train_language_model(docs.filter(fold != 0))
    )
    return predictions.select(
        "doc_id", fold.eqNullSafe(0).alias("held_out"), "lang_pred", "score"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens, returning one row per piece."""
    return standard_packing(_read_documents(spark, data_dir), tokenizer_dir)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good, holding out one of three folds from training.

    Labels are deduplicated. A document with both labels is used as a training example for both classes.
    """
    text_counts = materialize(
        with_text_counts(_read_documents(spark, data_dir)).drop("text")
    )
    fold = fold_number("doc_id", 3)
    labels = (
        read_with_inferred_schema(spark, data_dir, "labels")
        .filter(fold != 1)
        .select("doc_id", "quality")
        .distinct()
    )
    model = fit_discriminant(
        join_dimension(text_counts, labels, "doc_id", "inner"), "quality"
    )
    return score_quality(text_counts, model).select(
        "doc_id", fold.eqNullSafe(1).alias("held_out"), "score", "predicted"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count at cosine similarity >= 0.95 and the first vector in its duplicate group."""
    return find_embedding_duplicates(
        read_with_inferred_schema(spark, data_dir, "embeddings"), threshold=0.95
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by the standard host rules, falling back to the terms in its URL."""
    return classify_urls(
        read_with_inferred_schema(spark, data_dir, "pages").select("page_id", "url"),
        URL_RULES,
    ).drop("url")
