"""Forecast daily revenue per city as its recent baseline multiplied by shop-wide weekday and seasonal factors.

The factors are pooled across cities because most have too few daily orders to estimate their own.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.scratch import materialize

_BASELINE_DAYS = 28
# Exactly 52 weeks, so that weekdays align year over year.
_YEAR_DAYS = 364
# One year of history is noisy, so its seasonal effect is damped by this factor.
_SEASONALITY_WEIGHT = 0.5


def forecast_revenue_by_city(
    customers: DataFrame, orders: DataFrame, start_date: date, weeks: int = 4
) -> DataFrame:
    """Return forecast and actual daily revenue for ``weeks`` weeks from ``start_date``, per city with prior orders."""
    if not 0 < 7 * weeks <= _YEAR_DAYS:
        raise ValueError("the forecast must cover 1 to 52 weeks")
    day_offset = F.date_diff("order_date", F.lit(start_date)).alias("day")
    spend = (
        orders.dropna(subset="order_date")
        .groupBy("customer_id", day_offset)
        .agg(F.sum("total_amount").alias("revenue"))
    )
    spend_with_city = spend.join(customers, "customer_id", "left")
    # Wrap the city in a struct to make the join key null-safe.
    daily = materialize(
        spend_with_city.groupBy(F.struct("city").alias("place"), "day").agg(
            F.sum("revenue").alias("revenue")
        )
    )

    history = daily.filter("day < 0")
    baselines = history.groupBy("place").agg(
        (_sum_revenue_over_days(-_BASELINE_DAYS, 0) / _BASELINE_DAYS).alias("level")
    )
    forecast = baselines.select(
        "place",
        "level",
        F.posexplode(F.lit(_compute_daily_factors(history, weeks))).alias(
            "day", "factor"
        ),
    )
    return forecast.join(daily, ["place", "day"], "left").select(
        "place.city",
        F.date_add(F.lit(start_date), "day").alias("forecast_date"),
        F.expr("level * factor AS forecast_revenue"),
        F.expr("cast(coalesce(revenue, 0) AS decimal(38,2)) AS actual_revenue"),
    )


def _compute_daily_factors(history: DataFrame, weeks: int) -> list[float]:
    """Return each forecast day's revenue multiplier relative to the recent daily mean."""
    year_ago = -_YEAR_DAYS
    weekday_totals, weekly_levels, prior_year_baseline = history.agg(
        F.array(
            *(
                _sum_revenue_over_days(year_ago + weekday, 0, step=7)
                for weekday in range(7)
            )
        ),
        F.array(
            *(
                _sum_revenue_over_days(year_ago + 7 * week, year_ago + 7 * (week + 1))
                / 7
                for week in range(weeks)
            )
        ),
        _sum_revenue_over_days(year_ago - _BASELINE_DAYS, year_ago) / _BASELINE_DAYS,
    ).first()
    weekday_factors = [
        7 * revenue / sum(weekday_totals) if any(weekday_totals) else 1.0
        for revenue in weekday_totals
    ]
    # Cap the effect at +100%: for a shop that had just opened a year ago, the increase is growth, not seasonality.
    seasonal_effects = [
        min(level / prior_year_baseline - 1, 1.0) if prior_year_baseline else 0.0
        for level in weekly_levels
    ]
    return [
        (1 + _SEASONALITY_WEIGHT * effect) * factor
        for effect in seasonal_effects
        for factor in weekday_factors
    ]


def _sum_revenue_over_days(start: int, end: int, step: int = 1):
    predicate = f"day >= {start} AND day < {end} AND (day - ({start})) % {step} = 0"
    return F.expr(f"double(coalesce(sum(revenue) FILTER (WHERE {predicate}), 0))")
