import math
from decimal import Decimal

import pytest

from playmetrics.models import seasonal
from tests.support import calendar_days, day, make_play, rows, table


@pytest.mark.parametrize(
    ("freak_day", "tolerance"), [(None, 1e-6), (day("2024-12-14"), 0.08)]
)
def test_forecast_captures_trend_seasonality_and_weekends_despite_outlier(
    spark, freak_day, tolerance
):
    def simulate_revenue(date):
        level = (100 + 5 * (date.year * 12 + date.month - 2025 * 12)) * (
            200 if date == freak_day else 1
        )
        return Decimal(
            level
            * (13 if date.month in (7, 12) else 10)
            * (3 if date.weekday() >= 5 else 2)
        )

    days = calendar_days("2024-12-01", "2025-12-31")
    plays = table(
        spark,
        "plays",
        [
            make_play(
                listen_date=row["time_key"], revenue=simulate_revenue(row["time_key"])
            )
            for row in days
        ],
    )
    dimensions = table(spark, "platforms", [{"platform_id": 1}]), table(
        spark, "calendar_days", days
    )
    for row in seasonal.revenue_forecast(
        plays, *dimensions, day("2025-12-01"), day("2025-12-31")
    ).collect():
        assert row.forecast_revenue == pytest.approx(
            float(row.actual_revenue), rel=tolerance
        )


def test_forecasts_dates_beyond_calendar_range(spark):
    days = calendar_days("2025-01-01", "2025-02-02")
    plays = table(
        spark,
        "plays",
        [make_play(listen_date=row["time_key"], revenue=Decimal(4)) for row in days],
    )
    dimensions = table(spark, "platforms", [{"platform_id": 1}]), table(
        spark, "calendar_days", days[:31]
    )
    forecast = seasonal.revenue_forecast(
        plays, *dimensions, day("2025-02-01"), day("2025-02-03")
    )
    assert rows(forecast, "actual_revenue", "forecast_revenue") == [(0, 4.0)] * 3


def test_forecast_fits_trend_on_short_history(spark):
    days = calendar_days("2025-01-01", "2025-03-31")
    plays = [
        make_play(listen_date=row["time_key"], revenue=Decimal(10 * row["month"]))
        for row in days
    ]
    dimensions = table(spark, "platforms", [{"platform_id": 1}]), table(
        spark, "calendar_days", days
    )
    forecast = seasonal.revenue_forecast(
        table(spark, "plays", plays), *dimensions, *[day("2025-04-01")] * 2
    )
    assert forecast.first().forecast_revenue == pytest.approx(40)
