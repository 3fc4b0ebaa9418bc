"""Remove boilerplate lines repeated across a site's pages, such as menus, footers and cookie notices.

Lines are scored by per-site document frequency: the fraction of the site's pages that contain the line. Only
line hashes are shuffled, after map-side aggregation. Pages are then joined to a small per-site boilerplate
lookup, which avoids exploding texts into rows and reassembling them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmetrics.llm.columns import WHITESPACE_CHARS, group_key, unwrap_rows, wrap_rows
from playmetrics.operators.joins import join_dimension
from playmetrics.session import materialize

# Number of hash buckets per site, so that a line lookup does not scan all of the site's boilerplate hashes.
SLOTS = 256


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(WHITESPACE_CHARS)))


def find_boilerplate_lines(
    docs: DataFrame, site: str = "host", max_ratio: float = 0.1, min_pages: int = 3
) -> DataFrame:
    """Return each site's boilerplate lines: ``site_key``, ``line_hash``, ``pages`` with the line, and ``site_pages``.

    Regardless of site size, the result has at most ``1 / max_ratio`` times the site's average lines per page.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError("the boilerplate ratio must be above 0 and at most 1")
    site_key = group_key(site).alias("site_key")
    hashes = F.array_remove(
        F.array_distinct(F.transform(F.split("text", "\n"), _line_hash)),
        _line_hash(F.lit("")),
    )
    line_hashes_df = docs.select(site_key, hashes.alias("hashes")).select(
        "site_key", F.explode("hashes").alias("line_hash")
    )
    line_counts_df = line_hashes_df.groupBy("site_key", "line_hash").agg(
        F.count("*").alias("pages")
    )
    frequent_lines_df = materialize(line_counts_df.filter(F.col("pages") >= min_pages))
    site_totals_df = materialize(
        docs.groupBy(site_key).agg(F.count("*").alias("site_pages"))
    )
    return join_dimension(
        frequent_lines_df, site_totals_df, "site_key", "inner"
    ).filter(F.col("pages") / F.col("site_pages") > max_ratio)


def remove_boilerplate(
    docs: DataFrame, site: str = "host", max_ratio: float = 0.1, min_pages: int = 3
) -> DataFrame:
    """Remove lines from ``text`` that appear on more than ``max_ratio`` of the pages with the same ``site``.

    A line must also appear on at least ``min_pages`` pages, so small sites do not lose all their content. Lines are
    split on line feeds and trimmed of whitespace for comparison. Adds ``n_lines`` and ``n_removed_lines``.

    Each row counts as one page and is preserved, even if it is a duplicate or loses all its lines. A line counts
    once per page. Blank lines and lines exactly at ``max_ratio`` are kept. Null text stays null and has zero
    lines, and rows with a null site are grouped as one site.
    """
    lookup_df = (
        find_boilerplate_lines(docs, site, max_ratio, min_pages)
        .groupBy("site_key", F.pmod("line_hash", F.lit(SLOTS)).alias("slot"))
        .agg(F.collect_list("line_hash").alias("hashes"))
        .groupBy("site_key")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("slot", "hashes"))).alias(
                "table"
            )
        )
    )

    def is_content(line: Column) -> Column:
        bucket = F.try_element_at("table", F.pmod(_line_hash(line), F.lit(SLOTS)))
        return ~F.coalesce(F.array_contains(bucket, _line_hash(line)), F.lit(False))

    def count_lines(lines_col: str) -> Column:
        return F.coalesce(F.array_size(lines_col), F.lit(0)).cast("long")

    pages_df = join_dimension(
        wrap_rows(docs, site_key=group_key(site)), materialize(lookup_df), "site_key"
    )
    pages_df = pages_df.withColumn("lines", F.split("row.text", "\n")).withColumn(
        "content", F.filter("lines", is_content)
    )
    return unwrap_rows(
        pages_df,
        text=F.array_join("content", "\n"),
        n_lines=count_lines("lines"),
        n_removed_lines=count_lines("lines") - count_lines("content"),
    )
