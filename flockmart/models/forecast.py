"""Daily new member forecasts for the coming weeks."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    expr,
    lit,
    posexplode,
    try_divide,
)

from flockmart.functions.columns import alias_columns
from flockmart.models.training import ModelResult, report_result
from flockmart.scratch import checkpoint

# A year of whole weeks, so that every weekday occurs equally often in it.
_YEAR_DAYS = 364

# Yearly exponential decay for a country's level, and for the weekday and seasonal patterns.
_LEVEL_DECAY = 0.3
_PATTERN_DECAY = 0.75

# Smoothing window for the seasonal pattern.
_SEASON_DAYS = 28

# Pseudocount added to both sides of a ratio, shrinking it towards 1 when data is sparse.
_DAMPING = 10


def forecast_new_members(
    people: DataFrame, first_day: date, days: int = 56
) -> ModelResult:
    """Forecast new members per country for ``days`` days from ``first_day``, alongside actuals.

    Uses the full history, weighting recent years most. A country's forecast is its daily mean
    times two factors shared by all countries: a weekday factor and a seasonal factor. The latter
    compares the same weeks of earlier years with the preceding mean, so it also captures growth.

    The metric is the mean absolute error of the daily totals, relative to a baseline that predicts
    the recent daily mean.
    """
    if not 0 < days <= _YEAR_DAYS - _SEASON_DAYS:
        raise ValueError(f"a forecast covers 1 to {_YEAR_DAYS - _SEASON_DAYS} days")
    new_members = people.groupBy(
        "country", datediff("per_join_date", lit(first_day)).alias("ahead")
    )
    new_members = checkpoint(new_members.agg(*alias_columns(actual="count(*)")))
    history = new_members.filter("ahead < 0")

    # Both factors need only one total per day.
    totals = dict(history.groupBy("ahead").sum("actual").collect())
    season_factors, total_year_weight = _season_factors(totals, days)
    weekday_factors = [_weekday_factor(totals, day) for day in range(7)]
    factors = [
        weekday_factors[day % 7] * factor for day, factor in enumerate(season_factors)
    ]

    weight = F.pow(_LEVEL_DECAY, expr(f"(-1 - ahead) div {_YEAR_DAYS}"))
    level = F.sum(col("actual") * weight) / (_YEAR_DAYS * total_year_weight)
    predictions = (
        history.groupBy("country")
        .agg(*alias_columns(level=level))
        .select("country", "level", posexplode(lit(factors)).alias("ahead", "factor"))
        .join(new_members, ["country", "ahead"], "left")
        .select(
            date_add(lit(first_day), "ahead").alias("date_actual"),
            "country",
            *alias_columns(actual="coalesce(actual, 0)", forecast="level * factor"),
        )
    )
    recent_mean = _count_new_members(totals, -days, days) / days
    daily = predictions.groupBy("date_actual").agg(
        *alias_columns(a="sum(actual)", f="sum(forecast)")
    )
    errors = (F.sum(F.abs(col("a") - estimate)) for estimate in (col("f"), recent_mean))
    relative_mae = daily.agg(try_divide(*errors)).first()[0]
    return report_result(
        predictions, "error relative to the recent daily mean", relative_mae
    )


def _count_new_members(totals: dict[int, int], start: int, days: int) -> int:
    """Count new members over ``days`` days from ``start``, an offset from the first forecast day."""
    return sum(totals.get(day, 0) for day in range(start, start + days))


def _years_ago(day: int) -> int:
    return (-1 - day) // _YEAR_DAYS


def _weekday_factor(totals: dict[int, int], day: int) -> float:
    weighted = {
        offset: count * _PATTERN_DECAY ** _years_ago(offset)
        for offset, count in totals.items()
    }
    weekday_total = sum(
        count for offset, count in weighted.items() if (day - offset) % 7 == 0
    )
    return (7 * weekday_total + _DAMPING) / (sum(weighted.values()) + _DAMPING)


def _season_factors(totals: dict[int, int], days: int) -> tuple[list[float], float]:
    """Return each forecast day's seasonal factor, and the total year weight for the level."""
    observed, expected = [0.0] * days, 0.0
    weighted_count = total_year_weight = 0.0
    history_start = min(totals, default=-1) // 7 * 7
    for origin in range(history_start // _YEAR_DAYS * _YEAR_DAYS, 0, _YEAR_DAYS):
        if weighted_count:
            weight = _PATTERN_DECAY ** _years_ago(origin)
            window_start = origin - _SEASON_DAYS // 2
            expected += (
                weight * weighted_count / total_year_weight * _SEASON_DAYS / _YEAR_DAYS
            )
            for day in range(days):
                observed[day] += weight * _count_new_members(
                    totals, window_start + day, _SEASON_DAYS
                )
        weighted_count = _LEVEL_DECAY * weighted_count + _count_new_members(
            totals, origin, _YEAR_DAYS
        )
        total_year_weight = _LEVEL_DECAY * total_year_weight + min(
            1, (origin + _YEAR_DAYS - history_start) / _YEAR_DAYS
        )
    return [
        (count + _DAMPING) / (expected + _DAMPING) for count in observed
    ], total_year_weight
