"""Five-stage pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. No stage reads
other tables from the data directory ``sf_dir``. All but the last return exactly the ``documents`` columns.
Every stage accepts null and duplicate ids, null languages and sources, and empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.llm.boilerplate import remove_boilerplate
from playmetrics.llm.language_id import (
    filter_by_language_confidence,
    train_language_model,
)
from playmetrics.llm.mixing import repeat_copies
from playmetrics.llm.queries import (
    MAX_BIT_DISTANCE,
    SHINGLE_WORDS,
    standard_mix,
    standard_packing,
)
from playmetrics.llm.simhash import drop_near_duplicates
from playmetrics.session import (
    IterationCheckpoint,
    repartition_small_input,
    start_session,
)
from playmetrics.sources.filesystem import SharedPath
from playmetrics.sources.parquet_files import read_with_inferred_schema

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents with low-confidence predictions.

    Null texts, texts with no letters and texts in a script that no known language uses are dropped. Unlabelled
    documents are classified like the rest, so all rows are dropped if none has a label. In the remaining rows,
    duplicates included, ``lang`` is overwritten with the predicted language.
    """
    docs = repartition_small_input(docs.select(DOCUMENT_COLUMNS))
    classified_df = filter_by_language_confidence(docs, train_language_model(docs))
    return classified_df.withColumn("lang", F.col("lang_pred")).select(DOCUMENT_COLUMNS)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in over 10% of a source's documents and recompute ``n_chars``. No rows are dropped."""
    cleaned_df = remove_boilerplate(docs.select(DOCUMENT_COLUMNS), site="source")
    return cleaned_df.withColumn("n_chars", F.length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the standard mixture weights, preserving their ids. Texts with no words are dropped."""
    return repeat_copies(standard_mix(docs.select(DOCUMENT_COLUMNS))).select(
        DOCUMENT_COLUMNS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its position in a sequence. Duplicate documents are each packed."""
    return standard_packing(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the final result. Each stage writes Parquet for the next to read.

    If ``target`` is set, outputs are kept there in one directory per stage. Otherwise they are written to shared
    scratch space, and each is deleted once the next has been written.
    """
    docs = read_with_inferred_schema(spark, sf_dir, "documents")
    checkpoint = IterationCheckpoint()
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        if target:
            SharedPath(spark, f"{target}/{name}").replace_folder(
                result_df.write.parquet
            )
            docs = spark.read.parquet(f"{target}/{name}")
        else:
            docs = checkpoint.store(result_df)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--target", required=True, help="the folder for the results of the stages"
    )
    args = parser.parse_args()
    run(start_session(args.local), args.data, args.target)
