import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playmetrics.llm.quality_classifier import (
    MIN_VARIANCE,
    fit_discriminant,
    score_quality,
)
from playmetrics.llm.quality_rules import apply_quality_rules, robust_estimates
from playmetrics.llm.text_statistics import (
    COUNT_COLUMNS,
    style_statistics,
    with_text_counts,
)
from playmetrics.session import materialize
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_document,
    documents,
    make_df,
    make_numbered_documents,
    generate_text,
    with_extra_columns,
    split_words,
)
from tests.support import sort_rows, rows

# Synthetic low-quality text: all caps, symbol noise, a keyword list and a table of numbers.
TEXT_CORRUPTIONS = [
    lambda text: text.upper(),
    lambda text: text.replace(" ", "#$% "),
    lambda text: " | ".join(word for word in split_words(text) if len(word) > 6),
    lambda text: " ".join(
        f"{n * 7919}.{len(word)}" for n, word in enumerate(split_words(text))
    ),
]


def reference_counts(text):
    tokens = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(tokens[n : n + 5]) for n in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    characters = "".join(tokens)
    return {
        "n_words": len(tokens),
        "n_distinct_words": len(set(tokens)),
        "n_repeat_words": len(
            {
                n + k
                for n, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for k in range(5)
            }
        ),
        "word_chars": len(characters),
        "n_letters": sum(map(str.isalpha, characters)),
        "n_capitals": sum(map(str.isupper, characters)),
        "n_digits": sum(map(str.isdigit, characters)),
        "n_symbols": len(re.findall("[#*$%&|<>]", characters)),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
    }


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "a ", "b\n", "É", "#", "7\t", "\u00a0"])).map(
            "".join
        ),
        min_size=200,
    )
)
@example(EDGE_CASE_TEXTS)
@example(["a a a", "a a a", "a a a a a", "a a a a a", "a a a a a a"] * 2000)
def test_text_counts_match_reference(spark, texts):
    expected = [(n, *reference_counts(text).values()) for n, text in enumerate(texts)]
    assert (
        rows(
            with_text_counts(make_numbered_documents(spark, texts)),
            "doc_id",
            *COUNT_COLUMNS,
        )
        == expected
    )


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # Synthetic input with deliberately invalid UTF-8.
    invalid_df = spark.range(1).select(F.lit(b"ab \xff").cast("string").alias("text"))
    assert rows(with_text_counts(invalid_df), "n_words", "word_chars") == [(2, 3)]


def test_robust_estimates_tolerate_20_percent_outliers_and_match_exact_c_steps(
    spark, without_broadcasts
):
    rng = np.random.default_rng(0)
    true_cov = np.array([[1.0, 0.8], [0.8, 1.0]])
    clean = rng.multivariate_normal([3, -2], true_cov, 4000)
    contaminated = np.vstack([clean, rng.normal([7, -6], 0.3, (1000, 2))])
    groups = {"clean": clean, "tainted": contaminated, "copies": np.ones((50, 2))}
    records = [
        (name, vector)
        for name, vectors in groups.items()
        for vector in vectors.tolist()
    ]
    vectors = materialize(make_df(spark, "group string, vector array<double>", records))
    estimates = dict(robust_estimates(vectors, [0.01, 0.01]).collect())

    def get_covariance(name):
        whitening = np.reshape(estimates[name].whitening, (2, 2))
        return np.linalg.inv(whitening.T @ whitening)

    subset = clean
    for _ in range(50):
        centered = contaminated - subset.mean(axis=0)
        subset = contaminated[
            np.argsort(
                (centered @ np.linalg.inv(np.cov(subset.T)) * centered).sum(axis=1)
            )[:3750]
        ]
    exact = np.cov(subset.T)
    assert estimates["tainted"].centre == pytest.approx(subset.mean(axis=0), abs=0.02)
    assert get_covariance("tainted") / get_covariance("tainted")[0, 0] == pytest.approx(
        exact / exact[0, 0], abs=0.02
    )
    assert get_covariance("clean") == pytest.approx(true_cov, abs=0.1)
    assert estimates["copies"].centre == pytest.approx([1, 1])


def test_rejects_low_quality_text_unless_typical_for_source(spark):
    records = [make_document(n, generate_text(n, 30 + n)) for n in range(200)] + [
        make_document(200, LONG_TEXT)
    ]
    records += [
        make_document(300 + n, TEXT_CORRUPTIONS[n % 4](generate_text(n, 150)))
        for n in range(24)
    ]
    records += [
        make_document(400 + n, generate_text(n).upper(), source="telegrams")
        for n in range(40)
    ]
    result = apply_quality_rules(
        materialize(with_text_counts(documents(spark, records)))
    )
    assert rows(result.filter(~F.col("kept")), "doc_id", "base_failed") == [
        (300 + n, False) for n in range(24)
    ]


def test_base_rule_thresholds_with_nulls_duplicates_and_column_name_collisions(spark):
    def make_text_with_repeated_ngram(n_words):
        return (
            "a b c d e " + " ".join(f"w{n}" for n in range(n_words - 10)) + " a b c d e"
        )

    texts = [
        None,
        "",
        generate_text(1, 9),
        make_text_with_repeated_ngram(49),
        generate_text(1, 10),
        make_text_with_repeated_ngram(50),
    ]
    records = [
        make_document(n, text, source=f"alone {n}") for n, text in enumerate(texts)
    ]
    records += [make_document(None, generate_text(2), None, None)] * 3
    docs = with_extra_columns(
        documents(spark, records),
        "n_words",
        "group",
        "vector",
        "estimate",
        "kept",
        "results",
    )
    expected = [(n, n < 4, n >= 4) for n in range(6)] + [(None, False, True)] * 3
    assert rows(
        apply_quality_rules(with_text_counts(docs)), "doc_id", "base_failed", "kept"
    ) == sort_rows(expected)


@pytest.fixture(scope="module")
def labelled(spark):
    """Return labelled documents in which every fifth text is low quality."""
    texts = [
        (
            generate_text(n, 20 + n % 300)
            if n % 5
            else TEXT_CORRUPTIONS[n % 4](generate_text(n, 20 + n % 300))
        )
        for n in range(900)
    ]
    return materialize(
        with_text_counts(make_numbered_documents(spark, texts)).withColumn(
            "label", F.sign(F.col("doc_id") % 5)
        )
    )


def test_classifier_accuracy_on_held_out_texts(labelled):
    model = fit_discriminant(labelled.filter("doc_id < 600"), "label")
    predictions = rows(
        score_quality(labelled.filter("doc_id >= 600"), model), "label", "predicted"
    )
    assert sum(label == predicted for label, predicted in predictions) >= 0.98 * len(
        predictions
    )


@pytest.mark.parametrize(("pooling", "shrinkage"), [(0.0, 0.0), (0.7, 0.3)])
def test_scores_match_regularised_gaussian_posterior(labelled, pooling, shrinkage):
    labelled = labelled.withColumn("label", F.sign(F.col("doc_id") % 3))
    scored = score_quality(
        labelled, fit_discriminant(labelled, "label", pooling, shrinkage)
    )
    data = np.array(
        scored.select(
            "score", "label", F.log1p("n_words"), *style_statistics().values()
        ).collect()
    )
    features = data[:, 2:]
    class_features = [data[data[:, 1] == label, 2:] for label in (0, 1)]
    pooled_cov = sum(
        len(samples) * np.cov(samples.T, bias=True) for samples in class_features
    ) / len(data)

    def log_density(samples):
        blended_cov = (1 - pooling) * np.cov(
            samples.T, bias=True
        ) + pooling * pooled_cov
        covariance = (1 - shrinkage) * blended_cov + np.diag(
            shrinkage * np.diag(blended_cov) + MIN_VARIANCE
        )
        centered = features - samples.mean(axis=0)
        distances = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        return (
            math.log(len(samples) + 1)
            - (distances + np.linalg.slogdet(covariance)[1]) / 2
        )

    log_negative, log_positive = map(log_density, class_features)
    assert data[:, 0] == pytest.approx(
        np.exp(log_positive - np.logaddexp(log_negative, log_positive)), abs=1e-8
    )


def test_edge_case_texts_get_valid_probabilities(spark, labelled):
    docs = with_extra_columns(
        documents(spark, [make_document(None, text) for text in EDGE_CASE_TEXTS * 2]),
        "score",
        "good",
        "vector",
    )
    scored = rows(
        score_quality(with_text_counts(docs), fit_discriminant(labelled, "label")),
        "score",
        "predicted",
    )
    assert len(scored) == 2 * len(EDGE_CASE_TEXTS)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5) for score, predicted in scored
    )


@pytest.mark.parametrize(
    ("label", "expected"),
    [(None, (0.5, 1)), (7, (0.5, 1)), (0, (0.1, 0)), (1, (0.9, 1))],
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(labelled, label, expected):
    model = fit_discriminant(
        labelled.filter("doc_id < 8").withColumn("label", F.lit(label)), "label"
    )
    assert rows(
        score_quality(labelled, model)
        .select(F.round("score", 9), "predicted")
        .distinct()
    ) == [expected]
