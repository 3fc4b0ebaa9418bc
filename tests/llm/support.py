"""Helpers for building small test corpora. All texts, pages and addresses are synthetic."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Hashable, Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmetrics.session import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PAGES_SCHEMA = "page_id long, url string, html string"
SYLLABLES = {
    "aa": "ka lo mi ten ra su vek no di pal".split(),
    "bb": "sch üb or zwe ung ät pfi euch gr öl".split(),
    "cc": "да но ли ст ва ре ко ми пу же".split(),
}


def make_df(spark: SparkSession, schema: str, records: Iterable[tuple]) -> DataFrame:
    return create_small_dataframe(spark, records, StructType.fromDDL(schema))


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "aa",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def documents(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    return make_df(spark, DOCUMENTS_SCHEMA, records)


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return documents(
        spark, [make_document(doc_id, text) for doc_id, text in enumerate(texts)]
    )


def generate_text(seed: int, n_words: int = 80, lang: str = "aa") -> str:
    """Generate deterministic text from synthetic words, with a few sentences per line."""
    rng = random.Random(seed)
    words = []
    is_sentence_start = True
    for _ in range(n_words):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        (separator,) = rng.choices([" ", ", ", ". ", ".\n"], [80, 8, 9, 3])
        words.append((word.capitalize() if is_sentence_start else word) + separator)
        is_sentence_start = "." in separator
    return "".join(words).strip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


LONG_TEXT = generate_text(0, 120_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "two\x0bwords ",
    "ÉCOLE École école\u00a0x \u2003y\x1cz \x85",
    "a b c a b c a b c a b c\n\na b c\r\na b c\n \n ",
    "\U0001f3b5 nul\0byte 12345 #*$%&|<>",
    "1234 !?",
    "x" * 300_000,
    LONG_TEXT,
]


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add map-typed columns under ``names`` and common temporary column names, to test for collisions."""
    dummy_map = F.create_map(F.lit("left"), F.lit("alone"))
    return df.withColumns(
        dict.fromkeys(
            ["row", "key", "node", "count", "_salt", "a.b `c`", *names], dummy_map
        )
    )


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    parent = {node: node for node in nodes}

    def find(node: Hashable) -> Hashable:
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find, edge))
        parent[max_root] = min_root
    return {node: find(node) for node in parent}


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)
