"""Publish the standard reports as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmetrics.functions.measures import count_plays
from playmetrics.operators import business, charts
from playmetrics.operators.breakouts import viral_breakouts
from playmetrics.operators.grouping import union_with_label
from playmetrics.operators.seasons import seasonality
from playmetrics.schemas import DIM_TIME, DIM_TRACK, FACT
from playmetrics.session import materialized, run_concurrently
from playmetrics.sources.catalog import scan_table
from playmetrics.sources.filesystem import SharedPath
from playmetrics.sources.warehouse import Warehouse


def publish_business_answers(star_namespace: str, warehouse: Warehouse) -> DataFrame:
    """Write each of the seven business reports to a table of the same name; return their row and play counts.

    The star schema tables are resolved once, so all reports use the same snapshot. The reports run
    concurrently, each reading only the columns it needs.
    """
    spark = warehouse.spark
    plays, tracks, calendar = (
        scan_table(spark, star_namespace, table.name)
        for table in (FACT, DIM_TRACK, DIM_TIME)
    )
    reports = {
        "discovery_efficiency": business.discovery_efficiency(plays),
        "genre_quality": business.genre_quality(plays, tracks),
        "frontline_vs_catalog": business.frontline_vs_catalog(plays, tracks),
        "seasonality": seasonality(plays, calendar),
        "viral_breakouts": viral_breakouts(plays, tracks, calendar),
        "circadian": business.circadian(plays),
        "subscriber_vs_free": business.subscriber_vs_free(plays),
    }

    def publish_report(name: str) -> tuple[str, DataFrame]:
        report_df = warehouse.materialize_table(name, reports[name])
        stream_count = count_plays(
            "total_streams" if name == "seasonality" else "streams"
        )
        return name, report_df.agg(
            F.count("*").alias("result_rows"), stream_count.alias("streams")
        )

    return union_with_label(
        "question", dict(run_concurrently(spark, publish_report, reports))
    )


def publish_charts(plays: DataFrame, tracks: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the four chart datasets as plain Parquet at ``<output_dir>/<chart>`` and return the written rows."""
    spark = plays.sparkSession
    datasets = charts.chart_datasets(plays, tracks)

    def publish_chart(name: str) -> tuple[str, DataFrame]:
        SharedPath(spark, f"{output_dir}/{name}").replace_folder(
            datasets[name].write.parquet
        )
        return name, spark.read.schema(datasets[name].schema).parquet(
            f"{output_dir}/{name}"
        )

    return union_with_label(
        "chart", dict(run_concurrently(spark, publish_chart, datasets))
    )


def publish_charts_from_text(
    plays: DataFrame, tracks: DataFrame, output_dir: str
) -> DataFrame:
    """Run ``publish_charts`` on text input read by header name. Plays are parsed once; missing columns are null."""
    with materialized(
        plays.to(FACT.schema).select(
            "track_id", "listen_date", "stream_source", "is_skipped"
        )
    ) as parsed:
        return publish_charts(parsed, tracks.to(DIM_TRACK.schema), output_dir)
