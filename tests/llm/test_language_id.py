import math
import re
from collections import Counter

import pyarrow as pa
import pytest

from playmetrics.llm.language_id import (
    identify_languages,
    filter_by_language_confidence,
    ngram_counts,
    train_language_model,
)
from tests.llm.support import (
    LONG_TEXT,
    SYLLABLES,
    make_document,
    documents,
    make_numbered_documents,
    generate_text,
    with_extra_columns,
)
from tests.support import assert_close, rows

LANGUAGES = list(SYLLABLES)
TRAINING_DOCS = [
    make_document(n, generate_text(n, 40, LANGUAGES[n % 4 % 3]), LANGUAGES[n % 4 % 3])
    for n in range(60)
]


def plain_ngrams(text):
    normalized = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
    return Counter(
        normalized[start : start + n]
        for n in (1, 2, 3)
        for start in range(len(normalized) - n + 1)
    )


@pytest.fixture(scope="module")
def model(spark):
    invalid_docs = [
        make_document(100, generate_text(1, 40, "bb"), None),
        make_document(101, None, "dd"),
        make_document(102, "123", "ee"),
    ]
    return train_language_model(
        documents(spark, TRAINING_DOCS + invalid_docs), hash_bits=22
    )


def test_ngram_counts_match_reference():
    texts = ["ab", "Ab, AB! 12 ab", LONG_TEXT, "é"]
    actual = [Counter() for _ in texts]
    for matrix in ngram_counts(pa.array([f" {text} " for text in texts]), 3, 22):
        for row, bucket, count in zip(*matrix, strict=True):
            actual[row][bucket] += count
    assert [sorted(counts.values()) for counts in actual] == [
        sorted(plain_ngrams(text).values()) for text in texts
    ]


def test_identifies_short_held_out_texts(spark, model):
    held_out = documents(
        spark,
        [
            make_document(n, generate_text(n, 4, LANGUAGES[n % 3]), LANGUAGES[n % 3])
            for n in range(100, 400)
        ],
    )
    assert all(
        lang == predicted
        for lang, predicted in rows(
            identify_languages(held_out, model), "lang", "lang_pred"
        )
    )


def test_scores_are_naive_bayes_posteriors(spark, model):
    def reference_predict(text):
        scores = {}
        for lang in LANGUAGES:
            texts = [record[1] for record in TRAINING_DOCS if record[2] == lang]
            counts = sum(map(plain_ngrams, texts), Counter())
            smoothed_total = counts.total() + 0.1 * 2**22
            log_likelihood = sum(
                n * math.log((counts[ngram] + 0.1) / smoothed_total)
                for ngram, n in plain_ngrams(text).items()
            )
            scores[lang] = len(texts) * math.exp(log_likelihood / 6)
        return (
            text,
            max(scores, key=scores.get),
            max(scores.values()) / sum(scores.values()),
        )

    texts = ["o", "lor", "kaüb", "q"]
    actual = rows(
        identify_languages(make_numbered_documents(spark, texts), model),
        "text",
        "lang_pred",
        "score",
    )
    assert_close(actual, map(reference_predict, texts), tolerance=1e-5)


def test_long_text_is_not_truncated(spark, model):
    text = f"{generate_text(1, 50_000, 'aa')} {generate_text(2, 120_000, 'cc')}"
    assert rows(
        identify_languages(make_numbered_documents(spark, [text]), model), "lang_pred"
    ) == [("cc",)]


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    records = [
        make_document(None, text, "bb", None)
        for text in (None, "", " 12 ?! \U0001f3b5", generate_text(5), generate_text(5))
    ]
    docs = with_extra_columns(
        documents(spark, records), "lang_pred", "score", "results"
    )
    assert model.languages == LANGUAGES
    assert (
        rows(identify_languages(docs, model), "lang_pred", "score")
        == [("aa", 1.0)] * 2 + [("und", 0.0)] * 3
    )
    assert (
        rows(filter_by_language_confidence(docs, model, min_score=0), "text")
        == [(generate_text(5),)] * 2
    )


def test_tie_breaks_alphabetically_and_fails_confidence_filter(spark):
    docs = documents(
        spark, [make_document(1, "same", "zz"), make_document(2, "same", "yy")]
    )
    model = train_language_model(docs)
    assert (
        rows(identify_languages(docs, model), "lang_pred", "score") == [("yy", 0.5)] * 2
    )
    assert filter_by_language_confidence(docs, model).isEmpty()


def test_model_trained_without_labels_predicts_undetermined(spark):
    docs = documents(spark, [make_document(1, generate_text(1), None)])
    assert rows(
        identify_languages(docs, train_language_model(docs)), "lang_pred", "score"
    ) == [("und", 0.0)]


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="only 8 languages"):
        train_language_model(
            documents(spark, [make_document(n, "text", f"lang {n}") for n in range(9)]),
            hash_bits=22,
        )


def test_unseen_script_is_filtered_out_despite_high_score(spark, model):
    greek = (
        generate_text(7, 400)
        .lower()
        .translate(str.maketrans("adeiklmnoprstuv", "αδεικλμνοπρστυβ"))
    )
    docs = make_numbered_documents(
        spark, [greek, generate_text(7, 400), f"{generate_text(8, 400)} {greek[:500]}"]
    )
    (_, score, coverage), *_ = rows(
        identify_languages(docs, model), "doc_id", "score", "coverage"
    )
    assert score > 0.99
    assert coverage == pytest.approx(
        plain_ngrams(greek)[" "] / plain_ngrams(greek).total(), abs=0.01
    )
    assert rows(filter_by_language_confidence(docs, model), "doc_id") == [(1,), (2,)]
