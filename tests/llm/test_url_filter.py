"""Test URL filtering. All URLs in this module are synthetic."""

import random
import re

import pytest

from playmetrics.llm import url_filter
from playmetrics.llm.queries import URL_RULES
from playmetrics.llm.url_filter import Rule, Term, classify_urls
from tests.llm.support import make_df, with_extra_columns
from tests.support import sort_rows, physical_plan, rows


def run_url_filter(spark, urls, *args, **kwargs):
    return classify_urls(make_df(spark, "url string", zip(urls)), *args, **kwargs)


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://WWW.Example.COM/en/x?q#f",
            "www.example.com",
            "/en/x",
            "www.example.com/en/",
            "allow",
        ),
        (
            "https://a.b.www.example.com/en/",
            "a.b.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://awww.example.com/en/",
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        (
            "http://myexample.com/en/warez",
            "myexample.com",
            "/en/warez",
            "com/",
            "allow",
        ),
        ("http://example.com", "example.com", "", None, "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
        ("x://net/fr/a\nb://c", "net", "/fr/a\nb://c", "net/fr/", "block"),
        ("http://É.example.net/de/warez", "É.example.net", "/de/warez", None, "block"),
        ("example.net/es/", "", "", None, "allow"),
        ("://", "", "", None, "allow"),
    ]
    result = run_url_filter(spark, [case[0] for case in cases], URL_RULES)
    assert rows(result, "url", "host", "path", "rule", "verdict") == sort_rows(cases)
    assert "Exchange" not in physical_plan(result)


def test_block_rule_takes_precedence_on_tie(spark):
    rules = [
        Rule("allow", "a.org", "/"),
        Rule("block", "org", "/xy"),
        Rule("allow", "org", "/xy"),
    ]
    assert rows(
        run_url_filter(spark, ["http://a.org/xyz"], rules, terms=[]), "rule", "verdict"
    ) == [("org/xy", "block")]


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    expected = {
        "http://a.example/WAREZ2": "block",
        "http://a.example/%77arez": "block",
        "http://a.example/softwarez": "allow",
        "http://bestonlinecasinos.example/": "block",
        "http://a.example/?q=payday+loans": "block",
        "http://casino.example/casino/casino": "allow",
        "http://casino-bonus.example/": "block",
        "http://a.example/free-download": "allow",
        "http://essex.example/alphabets/spills": "allow",
    }
    assert dict(rows(run_url_filter(spark, expected), "url", "verdict")) == expected


def test_overlapping_terms_match_per_term_regex_search(spark):
    terms = [
        Term("ab", 1),
        Term("aba", 2, inside_words=True),
        Term("b a", 4),
        Term("bb", 8),
        Term("aaa", strict=True),
    ]
    rng = random.Random(0)
    urls = ["".join(rng.choices("aaabbB-/1", k=14)) for _ in range(2000)]

    def get_expected_row(url):
        text = " ".join(re.findall("[a-z]+", url.lower()))
        matches = [
            term
            for term in terms
            if re.search(term.text if term.inside_words else rf"\b{term.text}\b", text)
        ]
        soft_weights = [term.weight for term in matches if not term.strict]
        return (
            url,
            float(sum(soft_weights)),
            (
                "block"
                if len(soft_weights) < len(matches)
                or len(soft_weights) > 1
                and sum(soft_weights) >= 5
                else "allow"
            ),
        )

    result = run_url_filter(spark, urls, terms=terms, min_soft_weight=5)
    assert rows(result, "url", "soft_weight", "verdict") == sort_rows(
        map(get_expected_row, urls)
    )


def test_handles_nulls_duplicates_long_urls_and_column_name_collisions(spark):
    pages = make_df(
        spark,
        "url string",
        zip([None, None, "", "http://" + "a." * 200_000 + "org/keygen"]),
    )
    result = classify_urls(
        with_extra_columns(pages, "host", "rule", "verdict", "found"), URL_RULES
    )
    assert rows(result, "rule", "verdict", "strict_terms") == [
        (None, "allow", [])
    ] * 3 + [(None, "block", ["keygen"])]


def test_rejects_invalid_or_oversized_filter_lists(spark, monkeypatch):
    with pytest.raises(ValueError, match="listed twice"):
        run_url_filter(spark, [], terms=[Term("a-b"), Term("A b")])
    with pytest.raises(ValueError, match="allow or block"):
        run_url_filter(spark, [], [Rule("ignore", "org")])
    monkeypatch.setattr(url_filter, "MAX_LIST_CHARACTERS", 10)
    with pytest.raises(ValueError, match="10 characters"):
        run_url_filter(spark, [])
