import re

import pytest

from playmetrics.llm.boilerplate import remove_boilerplate
from playmetrics.llm.urls import url_host
from tests.llm.support import LONG_TEXT, make_df, with_extra_columns
from tests.support import sort_rows, physical_plan, rows

PAGES_SCHEMA = "host string, text string"


def run_boilerplate_removal(spark, pages, **options):
    return rows(
        remove_boilerplate(make_df(spark, PAGES_SCHEMA, pages), **options),
        "host",
        "text",
    )


def test_line_frequency_is_computed_per_site(spark, without_broadcasts):
    small_site = [("small", f"Menu\nstory {n}") for n in range(4)]
    large_site = [
        ("large", f"Menu\nstory {n}" if n < 40 else f"story {n}") for n in range(400)
    ]
    assert run_boilerplate_removal(spark, small_site + large_site) == sort_rows(
        [("small", f"story {n}") for n in range(4)] + large_site
    )


def test_counts_lines_once_per_page_and_requires_minimum_page_count(spark):
    pages = [("a", "refrain\nrefrain\nrefrain\nrefrain"), ("a", "refrain\nverse")]
    assert run_boilerplate_removal(spark, pages) == sort_rows(pages)


def test_handles_nulls_blanks_duplicates_long_texts_and_column_collisions(spark):
    pages = [
        (None, " Footer\r\n\nfirst\n \nFooter"),
        (None, f"{LONG_TEXT}\n\nFooter"),
        (None, "Footer\n\nfooter\n"),
        (None, None),
        (None, ""),
        *[("", "all\nrepeated")] * 3,
        ("", "Footer"),
    ]
    input_df = with_extra_columns(
        make_df(spark, PAGES_SCHEMA, pages), "lines", "table", "site_key", "N_LINES"
    )
    result = remove_boilerplate(input_df)
    assert result.columns == [*input_df.columns[:-1], "n_lines", "n_removed_lines"]
    assert rows(result, "host", "text", "n_removed_lines") == sort_rows(
        [
            (None, "\nfirst\n ", 2),
            (None, f"{LONG_TEXT}\n", 1),
            (None, "\nfooter\n", 1),
            (None, None, 0),
            (None, "", 0),
            *[("", "", 2)] * 3,
            ("", "Footer", 0),
        ]
    )


def test_groups_by_url_host_without_python_udfs_or_shuffling_text(spark):
    urls = [
        "https://A.example/1",
        "http://a.example?2",
        "https://a.example#3",
        "https://b.example/",
    ]
    pages = make_df(
        spark, "url string, text string", [(url, "Home") for url in urls]
    ).withColumn("host", url_host("url"))
    result = remove_boilerplate(pages)
    assert not re.search("Python|Arrow|Pandas|Exchange hash", physical_plan(result))
    assert rows(result, "host", "text") == [
        *[("a.example", "")] * 3,
        ("b.example", "Home"),
    ]


def test_rejects_zero_max_ratio(spark):
    with pytest.raises(ValueError, match="ratio"):
        remove_boilerplate(make_df(spark, PAGES_SCHEMA, []), max_ratio=0)
