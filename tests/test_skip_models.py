"""Validate skip models against reference implementations, injected effects and held-out plays."""

import random
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmetrics.models import skip_odds, skip_segments
from playmetrics.operators.insights import SEGMENT_FACTORS
from playmetrics.queries import engagement, sql_definition
from playmetrics.schemas import SOURCES
from tests.support import (
    assert_close,
    calendar_days,
    data_folder,
    make_play,
    rows,
    run_sql,
    table,
)


def known(plays, *columns):
    return [play for play in plays if all(play[name] is not None for name in columns)]


@pytest.fixture(params=["awkward", "sf0.001"])
def folder(request, awkward_folder):
    if request.param == "awkward":
        request.getfixturevalue("without_broadcasts")
        return awkward_folder
    return data_folder(request.param)


def test_odds_ratios_are_null_under_quasi_complete_separation(spark, awkward_tables):
    plays = [
        row | {"is_skipped": True} if row["stream_source"] == "Radio" else row
        for row in awkward_tables["plays"]
    ]
    calendar = table(spark, "calendar_days", calendar_days("2025-01-01", "2025-12-31"))
    assert (
        rows(
            skip_odds.skip_odds_ratios(table(spark, "plays", plays), calendar),
            "odds_ratio",
        )
        == [(None,)] * 9
    )


def test_best_path_matches_row_level_greedy_search(spark, folder):
    plays = known(
        run_sql(sql_definition("described_plays"), folder).to_pylist(), "is_skipped"
    )
    expected = []
    remaining_factors = set(SEGMENT_FACTORS)
    while True:
        groups = defaultdict(list)
        for factor in remaining_factors:
            for row in known(plays, factor):
                groups[
                    factor,
                    (
                        str(row[factor]).lower()
                        if factor.startswith("is_")
                        else str(row[factor])
                    ),
                ].append(row)
        candidates = [
            (-Fraction(sum(row["is_skipped"] for row in group), len(group)), *key)
            for key, group in groups.items()
            if len(group) >= 30 and 20 * len(group) >= len(plays)
        ]
        if not candidates:
            break
        neg_skip_rate, factor, value = min(candidates)
        plays = groups[factor, value]
        remaining_factors.remove(factor)
        expected.append(
            (len(expected) + 1, factor, value, len(plays), float(-100 * neg_skip_rate))
        )
    assert len(expected) >= 2
    assert_close(engagement.decomposition_best_path(spark, folder).collect(), expected)


def random_plays(skip_probability):
    rng = random.Random(2)
    for user_id in range(12_000):
        source = rng.choice([*SOURCES, None])
        platform_id = rng.choice([1, 2, None])
        play = make_play(user_id=user_id, stream_source=source, platform_id=platform_id)
        yield play | {
            "listen_hour": rng.randrange(25),
            "is_skipped": rng.random() < skip_probability(play),
        }


def test_injected_segment_is_detected_and_confirmed_on_holdout(spark):
    plays = random_plays(
        lambda play: (
            0.7 if (play["stream_source"], play["platform_id"]) == ("Radio", 2) else 0.2
        )
    )
    segments_df = skip_segments.skip_top_segments(
        table(spark, "plays", plays), ["stream_source", "platform_id"]
    )
    (segment,) = segments_df.collect()
    assert set(segment.rule.split(" and ")) == {
        "stream_source is 'Radio'",
        "platform_id is '2'",
    }
    assert segment.share_pct == pytest.approx(100 / 15, abs=1)
    assert (segment.skip_rate_pct, segment.held_out_skip_rate_pct) == pytest.approx(
        (70, 70), abs=8
    )


def test_held_out_listeners_do_not_affect_segment_selection(spark):
    skip_rates = {"Radio": 0.6, "Search": 0.4}
    plays = table(
        spark,
        "plays",
        random_plays(lambda play: skip_rates.get(play["stream_source"], 0.1)),
    )
    altered_label = F.when(
        F.xxhash64("user_id") >= 2**62, F.col("stream_source") == "Search"
    ).otherwise(F.col("is_skipped"))
    before, after = (
        rows(
            skip_segments.skip_top_segments(df, ["stream_source"]),
            "segment_rank",
            "rule",
        )
        for df in (plays, plays.withColumn("is_skipped", altered_label))
    )
    assert len(before) == 2 and after == before


def test_random_noise_yields_no_segments(spark):
    plays = table(spark, "plays", random_plays(lambda play: 0.25))
    assert skip_segments.skip_top_segments(
        plays, ["stream_source", "platform_id"]
    ).isEmpty()


def test_segments_generalize_to_held_out_listeners(spark):
    segments = engagement.skip_top_segments(spark, data_folder("sf0.01")).collect()
    assert len(segments) >= 2
    assert "stream_source is 'Algorithmic'" in segments[0].rule
    assert all(
        segment.held_out_skip_rate_pct > segment.skip_rate_pct / segment.lift
        for segment in segments
    )
