"""Mix sources to target weights using Pareto order sampling (Rosén 1997).

Each source is assigned a target size. Every document first gets one copy per full epoch of its source that fits
in the target. The remainder is a fixed-size sample with unequal probabilities: documents are ranked by their
random odds divided by their inclusion odds, and selected in rank order until the target is met.

To avoid sorting a whole source, a histogram of the ranks locates the band containing the sample cutoff, and only
that band is sorted. For a source with n documents, the histogram and the band each have about sqrt(n) rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmetrics.llm.columns import (
    group_key,
    row_hash,
    unwrap_rows,
    word_count,
    wrap_rows,
)
from playmetrics.operators.joins import SkewSafeJoiner
from playmetrics.session import materialize

# Sentinel log odds for documents that are always included or excluded; exceeds that of any random draw.
CERTAIN_LOG_ODDS = 1000.0


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Column:
    """Map each source to its weight, using ``default`` for unlisted sources."""
    weight = F.lit(default)
    for source, value in weights.items():
        weight = F.when(F.col("source").eqNullSafe(source), value).otherwise(weight)
    return weight


def cyclic_weights(*weights: float) -> Column:
    """Assign weights round-robin to the sources in code point order, with the null source last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.get(F.array(*map(F.lit, weights)), source_index % len(weights))


def _with_targets(
    sources: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Allocate the budget by ``weight``, capping each source and redistributing the excess (water-filling).

    Sources reach their caps in order of cap per unit weight. Each source gives a candidate level (remaining budget
    per unit of remaining weight) that assumes all preceding sources are capped. The maximum is the actual level.
    """
    global_window = Window.partitionBy()
    weight = F.col("weight")
    cap = float(max_epochs) * F.col("source_size")
    asc_window = Window.orderBy(F.try_divide(cap, weight).asc_nulls_last(), "key")
    desc_window = Window.orderBy(
        F.try_divide(cap, weight).desc_nulls_first(), F.desc("key")
    )
    remaining_budget = total_share * F.sum("source_size").over(global_window) - (
        F.sum(cap).over(asc_window) - cap
    )
    levels = sources.withColumn(
        "level", F.try_divide(remaining_budget, F.sum(weight).over(desc_window))
    )
    return levels.withColumn(
        "target",
        F.least(cap, weight * F.coalesce(F.max("level").over(global_window), F.lit(0))),
    )


def _source_plans(
    sizes: DataFrame, weight: Column, total_share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's ``target``, number of full epochs (``certain``) and remaining ``sample_size``."""
    sources = sizes.groupBy("key", "source").agg(
        F.sum("size").alias("source_size"),
        F.sum(F.col("size") * F.col("preference")).alias("preferred_size"),
        F.ceil(F.sqrt(F.count("*"))).alias("bands_per_unit"),
    )
    weighted = sources.withColumn(
        "weight", F.greatest(weight.cast("double"), F.lit(0.0))
    )
    full_epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    sample_size = F.col("target") - full_epochs * F.col("source_size")
    return _with_targets(weighted, total_share, max_epochs).select(
        "key",
        "source_size",
        "target",
        "bands_per_unit",
        full_epochs.alias("certain"),
        sample_size.alias("sample_size"),
        # Inclusion probability per unit of preference, scaled so that the expected size equals sample_size.
        F.coalesce(F.try_divide(sample_size, "preferred_size"), F.lit(0.0)).alias(
            "inclusion_rate"
        ),
    )


def _with_sampling_rank(docs: DataFrame) -> DataFrame:
    """Add ``rank``, the log ratio of random odds to inclusion odds, and its histogram bucket as ``band``."""

    def log_odds(probability: Column) -> Column:
        logit = F.log(probability / (1 - probability))
        return (
            F.when(probability >= 1, CERTAIN_LOG_ODDS)
            .when(probability <= 0, -CERTAIN_LOG_ODDS)
            .otherwise(logit)
        )

    rank = log_odds(F.col("draw")) - log_odds(
        F.col("inclusion_rate") * F.col("preference")
    )
    return docs.withColumn("rank", rank).withColumn(
        "band", F.floor(F.col("rank") * F.col("bands_per_unit"))
    )


def _remaining_quota(docs: DataFrame, order_col: str, quota_col: str) -> DataFrame:
    """Sum ``size`` by source and ``order_col``, and add ``missing``, the quota left after all preceding groups."""
    totals = docs.groupBy("key", order_col, quota_col).agg(F.sum("size").alias("size"))
    preceding_size = F.sum("size").over(
        Window.partitionBy("key").orderBy(order_col)
    ) - F.col("size")
    return totals.withColumn("missing", F.col(quota_col) - preceding_size)


def mix_sources(
    docs: DataFrame,
    weight: Column,
    total_share: float = 1.0,
    max_epochs: float = 2.0,
    size: Column | None = None,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count, adding ``size``, ``source_size``, ``target``, ``copies`` and ``taken``.

    A budget of ``total_share`` times the corpus size is split across ``source`` values by ``weight`` (for example,
    ``named_weights``). Targets are capped at ``max_epochs`` times the source size and computed in a single task
    from one row per source. Per source, ``taken`` (copies times size) sums to within half a document of the target.

    ``size`` defaults to the word count of ``text``; pass a constant to count documents. Sampling probability is
    proportional to ``preference``. It defaults to the logarithm of the size, which slightly favours articles over
    fragments; a quality score is a common alternative.

    Random draws are hashes of ``seed`` and the row, so results are deterministic regardless of partitioning or
    row order. Duplicate rows tie and are included or excluded together as one document. A null source forms its
    own group. Null or negative sizes, weights and preferences are treated as 0; documents of size 0 get no copies.
    """
    if total_share < 0 or max_epochs < 0:
        raise ValueError("neither the share nor the epochs may be negative")
    rows = wrap_rows(
        docs,
        key=group_key("source"),
        source=F.col("source"),
        size=F.greatest(
            (word_count("text") if size is None else size).cast("long"), F.lit(0)
        ),
        preference=(
            F.lit(None)
            if preference is None
            else F.greatest(F.nanvl(preference, F.lit(0.0)), F.lit(0.0))
        ),
        draw=(F.shiftrightunsigned(F.xxhash64(F.lit(seed), row_hash(docs)), 12) + 0.5)
        / 2**52,
    ).withColumn("preference", F.coalesce("preference", F.log1p("size")))
    sizes = materialize(rows.drop("row"))
    joiner = SkewSafeJoiner(sizes)

    def rank_documents(documents: DataFrame, plans: DataFrame) -> DataFrame:
        return _with_sampling_rank(joiner.join(documents, plans, "key"))

    plans = materialize(_source_plans(sizes, weight, total_share, max_epochs))
    bands = _remaining_quota(
        rank_documents(sizes, plans), "band", "sample_size"
    ).filter(F.col("missing") > 0)
    last_bands = bands.groupBy("key").agg(
        F.max("band").alias("last_band"), F.min("missing").alias("from_last_band")
    )
    plans = materialize(plans.join(last_bands, "key", "left"))

    last_band_docs = rank_documents(sizes, plans).filter(
        F.col("band") == F.col("last_band")
    )
    ranks = _remaining_quota(last_band_docs, "rank", "from_last_band").filter(
        F.col("missing") >= F.col("size") / 2
    )
    plans = materialize(
        plans.join(
            ranks.groupBy("key").agg(F.max("rank").alias("last_rank")), "key", "left"
        )
    )

    is_sampled = (F.col("band") < F.col("last_band")) | (
        F.col("rank") <= F.col("last_rank")
    )
    copies = (
        F.when(F.col("size") == 0, 0)
        .when(is_sampled, F.col("certain") + 1)
        .otherwise(F.col("certain"))
    )
    return unwrap_rows(
        rank_documents(rows, plans),
        size=F.col("size"),
        source_size=F.col("source_size"),
        target=F.col("target"),
        copies=copies,
        taken=copies * F.col("size"),
    )


def repeat_copies(mixed: DataFrame) -> DataFrame:
    """Explode each row from ``mix_sources`` into ``copies`` rows, with a zero-based ``copy`` index."""
    copies = wrap_rows(mixed).select(
        "row",
        F.posexplode(F.array_repeat(F.lit(True), F.col("row.copies").cast("int"))),
    )
    return unwrap_rows(copies, copy=F.col("pos"))
