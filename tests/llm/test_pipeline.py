from collections import Counter

import corpus_pipeline
from playmetrics.session import materialize
from tests.llm.support import (
    LONG_TEXT,
    make_document,
    documents,
    generate_text,
    with_extra_columns,
    split_words,
)
from tests.support import sort_rows, rows

FOOTER = "Kalo miten rasu."
ARTICLE = generate_text(1000, 4000)
CLEAN_DOCS = [
    make_document(
        n,
        generate_text(n, 60, "aa" if n % 2 else "bb"),
        "aa" if n % 2 else "bb",
        f"site {n % 3}",
    )
    for n in range(150)
]
CORPUS = [
    *(
        make_document(
            n, f"{text}\n{FOOTER}" if source == "site 0" else text, lang, source
        )
        for n, text, lang, source, _ in CLEAN_DOCS
    ),
    make_document(200, None),
    make_document(201, ""),
    make_document(202, "12 345 !"),
    make_document(210, ARTICLE, None, None),
    make_document(211, f"{ARTICLE} ka", source="mirror"),
    make_document(212, CLEAN_DOCS[1][1], source="mirror"),
    CLEAN_DOCS[2],
    make_document(None, LONG_TEXT, source="site 1"),
]


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    docs, results = documents(spark, CORPUS), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(
            stage(
                spark,
                with_extra_columns(docs, "score", "size", "copies", "length"),
                str(tmp_path),
            )
        )
        results[name] = docs.collect()
        assert name == "packing" or docs.dtypes == documents(spark, []).dtypes

    identified = [
        (n, text, lang or "aa", *rest)
        for n, text, lang, *rest in CORPUS
        if n not in (200, 201, 202)
    ]
    assert sort_rows(results["language_id"]) == sort_rows(identified)
    stripped = [
        make_document(n, text.removesuffix(f"\n{FOOTER}"), lang, source)
        for n, text, lang, source, _ in identified
    ]
    assert sort_rows(results["line_dedup"]) == sort_rows(stripped)
    deduplicated = {record for record in stripped if record[0] not in (211, 212)}
    assert sort_rows(results["simhash_near_dedup"]) == sort_rows(deduplicated)

    mixed_counts = Counter(map(tuple, results["source_mixing"]))
    assert set(mixed_counts) <= deduplicated and max(mixed_counts.values()) == 2
    sampled_words, available_words = (
        sum(len(split_words(record[1])) for record in records)
        for records in (mixed_counts.elements(), deduplicated)
    )
    assert abs(sampled_words - 1.5 * available_words) <= len(split_words(LONG_TEXT)) / 2
    packed_counts = Counter(
        piece.doc_id for piece in results["packing"] if piece.start == 0
    )
    assert packed_counts == {
        record[0]: copies for record, copies in mixed_counts.items()
    }

    documents(spark, CORPUS).write.parquet(f"{tmp_path}/documents.parquet")
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == sort_rows(
        results["packing"]
    )


def test_every_stage_handles_empty_input_and_all_null_rows(spark, tmp_path):
    def count_output_rows(records):
        return [
            stage(spark, documents(spark, records), str(tmp_path)).count()
            for _, stage in corpus_pipeline.STAGES
        ]

    assert count_output_rows([]) == [0, 0, 0, 0, 0]
    assert count_output_rows([make_document(None, None, None, None)] * 2) == [
        0,
        2,
        1,
        0,
        2,
    ]


def test_writes_each_stage_output_to_target_directory(spark, tmp_path):
    documents(
        spark,
        [
            make_document(1, generate_text(1)),
            make_document(2, generate_text(1)),
            make_document(3, None),
        ],
    ).write.parquet(f"{tmp_path}/documents.parquet")
    corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/stages")
    row_counts = [
        spark.read.parquet(f"{tmp_path}/stages/{name}").count()
        for name, _ in corpus_pipeline.STAGES
    ]
    assert row_counts == [2, 2, 1, 2, 2]
