"""Forecast a year's incident counts from earlier years, per type and month or per block.

Each series is forecast as an exponentially weighted mean of its history, extrapolated along a
linear trend. The trend and seasonality of a sparse series are shrunk toward those of the region.
Every sum runs in a fixed order or over integers, so forecasts do not depend on row order.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    make_date,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from beatbook.operators.counting import count_by_key, sum_where, sum_columns
from beatbook.operators.filters import filter_qualifying, drop_nulls
from beatbook.operators.ranking import order_by_measure, rank_rows
from beatbook.sources.tables import read_incidents
from beatbook.workspace import materialize

# Weight of each year relative to the following year.
_DECAY = 0.7
# Damps trends fitted on very few years; measured in weighted squared years.
_TREND_DAMPING = 1.0
# Weighted historical incident count at which a series' own trend or seasonality gets the same
# weight as the region's.
_TREND_SMOOTHING_WEIGHT = 2_000
_SEASON_SMOOTHING_WEIGHT = 2_000
_MONTHS = range(1, 13)


def forecast_types(
    incidents: DataFrame, year: int = 2019, report: Callable[[str], None] = print
) -> DataFrame:
    """Return monthly ``forecast`` and ``actual`` counts for each type with historical data."""
    valid_incidents = drop_nulls(incidents, "occurred_at", "primary_type")
    monthly_counts = materialize(
        count_by_key(
            valid_incidents,
            "primary_type",
            F.month("occurred_at").alias("month"),
            _age_in_years(year),
        )
    )
    history = _downweight_spikes(
        monthly_counts.filter(col("age") >= 1), ["primary_type", "month"]
    )
    outcomes = monthly_counts.groupBy("primary_type", "month").agg(
        *_outcome_aggregates()
    )
    forecasts = materialize(
        _compute_seasonal_shares(history)
        .join(_forecast_linear_trend(history, "primary_type"), "primary_type")
        .join(outcomes, ["primary_type", "month"], "left")
        .select(
            "primary_type",
            make_date(lit(year), "month", lit(1)).alias("month_start"),
            zeroifnull("previous").alias("previous"),
            zeroifnull("actual").alias("actual"),
            (col("forecast") * col("season")).alias("forecast"),
        )
    )
    report(_format_forecast_error(forecasts, year))
    return forecasts.drop("previous")


def forecast_blocks(
    incidents: DataFrame, year: int = 2019, report: Callable[[str], None] = print
) -> DataFrame:
    """Return the prior-year count, actual count, forecast and rank of each block with history."""
    valid_incidents = filter_qualifying(drop_nulls(incidents, "occurred_at", "block"))
    yearly_counts = materialize(
        count_by_key(valid_incidents, "block", _age_in_years(year))
    )
    history = _downweight_spikes(yearly_counts.filter(col("age") >= 1), ["block"])
    forecasts = (
        yearly_counts.groupBy("block")
        .agg(*_outcome_aggregates())
        .join(_forecast_linear_trend(history, "block"), "block")
    )
    ranked = rank_rows(forecasts, order_by_measure("forecast", "block"))
    report(_format_forecast_error(ranked, year))
    return ranked


def monthly_type_forecast(
    spark: SparkSession, data_dir: str, *, year: int = 2019
) -> DataFrame:
    """Forecast each type's monthly counts for a year and compare them with the actual counts.

    The model is fitted on earlier years only. Returns ``primary_type``, ``month_start``, ``actual``
    and ``forecast``, and prints the error alongside that of a naive prior-year baseline.
    """
    return forecast_types(read_incidents(spark, data_dir), year)


def next_year_block_forecast(
    spark: SparkSession, data_dir: str, *, year: int = 2019
) -> DataFrame:
    """Predict the most dangerous blocks of a year from each block's history.

    Returns ``block``, its ``previous`` and ``actual`` counts, ``forecast`` and ``rank``, and prints
    the error alongside that of a naive prior-year baseline.
    """
    return forecast_blocks(read_incidents(spark, data_dir), year)


def _age_in_years(year: int) -> Column:
    return (year - F.year("occurred_at")).alias("age")


def _outcome_aggregates() -> list[Column]:
    return [
        sum_where(col("age") == age, "total").alias(name)
        for name, age in (("previous", 1), ("actual", 0))
    ]


def _downweight_spikes(history: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Downweight a year's excess over all later years in its series, e.g. from a bulk filing.

    The weight decreases smoothly as the excess grows. A sustained increase has no excess, and the
    latest year always keeps its full weight because there is no later data to compare it with.
    """
    total = col("total")
    later_years_window = (
        Window.partitionBy(*series_keys)
        .orderBy("age")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    baseline = least(total, zeroifnull(F.max(total).over(later_years_window)))
    excess = total - baseline
    weight = 1 / (1 + F.pow(excess / (3 * baseline + 20), 4))
    damped_total = baseline + F.round(weight * excess).cast("long")
    is_latest = col("age") == history.agg(F.min("age")).scalar()
    return materialize(
        history.withColumn("total", when(is_latest, total).otherwise(damped_total))
    )


def _forecast_linear_trend(history: DataFrame, key: str) -> DataFrame:
    """Compute each key's ``forecast`` for age 0 from its totals at ages 1 and above.

    Fits a weighted linear trend over the years in which the region has data, treating a key's
    missing years as 0. The size of each collected series is bounded by the calendar range.
    """
    region_totals = dict(
        sorted(history.groupBy("age").agg(*sum_columns("total")).collect())
    ) or {1: 0}
    weights = {age: _DECAY ** (age - min(region_totals)) for age in region_totals}
    total_weight = sum(weights.values())
    mean_age = sum(weight * age for age, weight in weights.items()) / total_weight
    sum_of_squares = sum(
        weight * (age - mean_age) ** 2 for age, weight in weights.items()
    )
    leverage = mean_age * total_weight / (sum_of_squares + _TREND_DAMPING)
    region_weighted_total = sum(
        weights[age] * total for age, total in region_totals.items()
    )
    region_moment = sum(
        weights[age] * total * age for age, total in region_totals.items()
    )
    region_mean_age = (
        region_moment / region_weighted_total if region_weighted_total else mean_age
    )

    def weighted_sum(value_fn: Callable[[Column], Column]) -> Column:
        def accumulate(acc: Column, year: Column) -> Column:
            return acc + F.pow(_DECAY, year["age"] - min(region_totals)) * value_fn(
                year
            )

        return aggregate("years", lit(0.0), accumulate)

    weighted_total = weighted_sum(lambda year: year["total"])
    moment = weighted_sum(lambda year: year["total"] * year["age"])
    # The further the mean incident age falls below the mean age of the years, the faster the growth.
    mean_incident_age = (moment + _TREND_SMOOTHING_WEIGHT * region_mean_age) / (
        weighted_total + _TREND_SMOOTHING_WEIGHT
    )
    forecast = (
        weighted_total / total_weight * (1 + leverage * (mean_age - mean_incident_age))
    )
    years = sort_array(collect_list(struct("age", "total"))).alias("years")
    series = history.groupBy(key).agg(years)
    return series.select(key, greatest(forecast, lit(0.0)).alias("forecast"))


def _compute_seasonal_shares(history: DataFrame) -> DataFrame:
    """Return the smoothed share of the annual total as ``season``, per type and ``month``."""
    monthly_totals = array(
        *(sum_where(col("month") == month, "total") for month in _MONTHS)
    )
    seasonal_profile = struct(monthly_totals.alias("by_month"), *sum_columns("total"))
    type_profile = col("own")
    region_profile = col("region")
    month_index = col("month") - 1
    region_share = (region_profile["by_month"][month_index] + 1) / (
        region_profile["total"] + len(_MONTHS)
    )
    seasonal_share = (
        type_profile["by_month"][month_index] + _SEASON_SMOOTHING_WEIGHT * region_share
    ) / (type_profile["total"] + _SEASON_SMOOTHING_WEIGHT)
    return (
        history.groupBy("primary_type")
        .agg(seasonal_profile.alias("own"))
        .withColumn("region", history.agg(seasonal_profile).scalar())
        .withColumn("month", explode(lit(list(_MONTHS))))
        .select("primary_type", "month", seasonal_share.alias("season"))
    )


def _format_forecast_error(forecasts: DataFrame, year: int) -> str:
    model_error, baseline_error = forecasts.agg(
        *(F.sum(F.abs(col(name) - col("actual"))) for name in ("forecast", "previous"))
    ).first()
    return (
        f"Absolute error for {year}: forecast {model_error or 0:.1f}, "
        f"repeating the year before {baseline_error or 0}"
    )
