import csv
import math
from fractions import Fraction

import pytest
from hypothesis import settings
from pyspark.sql import functions as F
from playmetrics.functions.measures import percent, round_half_up
from playmetrics.functions.plays import (
    completion_ratio,
    is_engaged_stream,
    part_of_day,
    release_type,
)
from playmetrics.schemas import FLAG, INTEGER, NUMBER, build_schema
from playmetrics.session import create_small_dataframe


def evaluate(spark, expression, values, **columns):
    return [
        row[0]
        for row in create_small_dataframe(spark, values, build_schema(**columns))
        .select(expression)
        .collect()
    ]


@pytest.mark.parametrize("places", [1, 2])
def test_percentages_of_counts_are_rounded_exactly(spark, places):
    counts = [
        (count, total)
        for total in (3, 16, 400, 2000, 8000)
        for count in range(min(total, 500))
    ]
    counts += [(1235 * 10**10, 10**14), (1235 * 10**10 - 1, 10**14)]
    scale = 10**places
    expected = [
        math.floor(Fraction(100 * scale * count, total) + Fraction(1, 2)) / scale
        for count, total in counts
    ]
    assert (
        evaluate(spark, percent("a", "b", places), counts, a=INTEGER, b=INTEGER)
        == expected
    )


@pytest.mark.parametrize("places", [None, 1])
def test_percent_is_null_for_zero_or_null_denominator(spark, places):
    assert (
        evaluate(
            spark,
            percent("a", "b", places),
            [(1, 0), (0, 0), (1, None)],
            a=INTEGER,
            b=INTEGER,
        )
        == [None] * 3
    )


def test_rounds_half_away_from_zero_despite_floating_point_error(spark):
    means = [(22.249999999999996,), (-22.249999999999996,), (22.2499,), (None,)]
    assert evaluate(spark, round_half_up(F.col("x"), 1), means, x=NUMBER) == [
        22.3,
        -22.3,
        22.2,
        None,
    ]


def test_completion_ratio_is_capped_and_null_for_zero_or_null_duration(spark):
    plays = [(50, 200), (300, 200), (50, 0), (50, None)]
    assert evaluate(spark, completion_ratio("a", "b"), plays, a=INTEGER, b=INTEGER) == [
        0.25,
        1.0,
        None,
        None,
    ]


def test_is_engaged_stream_uses_three_valued_logic(spark):
    cases = {
        (False, 101, 200): True,
        (False, 100, 200): False,
        (True, 200, 200): False,
        (True, 200, None): False,
        (None, 10, 200): False,
        (None, 200, 200): None,
        (False, 200, 0): None,
    }
    engaged = evaluate(
        spark, is_engaged_stream("s", "a", "b"), cases, s=FLAG, a=INTEGER, b=INTEGER
    )
    assert engaged == list(cases.values())


def test_release_type_defaults_to_catalog(spark):
    labels = evaluate(
        spark, release_type(), [(True,), (False,), (None,)], is_frontline=FLAG
    )
    assert labels == ["Frontline (new)", "Catalog", "Catalog"]


def test_part_of_day_boundaries(spark):
    hours = {
        -1: None,
        0: "night",
        5: "night",
        6: "morning",
        17: "afternoon",
        18: "evening",
        24: None,
        2**40: None,
    }
    assert evaluate(spark, part_of_day(), zip(hours), listen_hour=INTEGER) == list(
        hours.values()
    )


def parse_strict_csv_line(line):
    """Parse an RFC 4180 line, or return None if malformed. Unlike ``csv.reader``, reject quotes in unquoted fields."""
    try:
        fields = next(csv.reader([line], strict=True)) or [""]
    except csv.Error:
        return None
    remaining = line
    for field in fields:
        if remaining.startswith('"'):
            remaining = remaining[len(field) + field.count('"') + 3 :]
        elif '"' in field:
            return None
        else:
            remaining = remaining[len(field) + 1 :]
    return fields
