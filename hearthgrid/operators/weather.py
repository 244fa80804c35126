"""Aggregate daily weather into monthly indices per cell, and compare the archive with its normals.

Duplicates and superseded reports are removed by an aggregation before any window function. That
leaves at most one row per cell and day or month, which bounds the size of window partitions.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthgrid.functions.dates import trunc_to_month
from hearthgrid.functions.hexgrid import weather_cell
from hearthgrid.functions.stats import count_true, snap_to_zero
from hearthgrid.variables import (
    CELL_DAY_KEY,
    CELL_MONTH_KEY,
    DAILY_MEASURES,
    WEATHER_INDICES,
)

# Thresholds of the climate-extremes indices (Zhang et al., 2011), in degrees Celsius and mm.
HOT_DAY_THRESHOLD = 35
VERY_HOT_DAY_THRESHOLD = 40
WARM_NIGHT_THRESHOLD = 20
WET_DAY_THRESHOLD = 1
RAIN_DAY_INDICES = {"haz_r01": WET_DAY_THRESHOLD, "haz_r10": 10, "haz_r20": 20}
RAIN_WINDOW_DAYS = 5

# Minimum hot days per year for a cell's population to count as exposed.
HEAT_EXPOSURE_THRESHOLD_DAYS = 30

BINNED_INDICES = ("haz_t", "haz_txx", "haz_r", "haz_rx5day")
BIN_PERCENTILES = (5, 25, 50, 75, 95)
# Accuracy for `percentile_approx`; the relative rank error is 1 / accuracy.
SKETCH_ACCURACY = 2000


def get_latest_reports(reports: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the measures from the latest report per cell and day, replacing NaN with null.

    Nulls in that report are preserved. Supports streaming input. `extra_aggs` adds aggregates.
    """
    measures = [name for name in reports.columns if name in DAILY_MEASURES]
    return reports.groupBy(CELL_DAY_KEY).agg(
        F.max("received_at").alias("received_at"),
        *(
            F.nanvl(F.max_by(name, "received_at"), F.lit(None)).alias(name)
            for name in measures
        ),
        *extra_aggs,
    )


def get_latest_reports_with_country(
    reports: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return `get_latest_reports` plus the latest report's country code."""
    return get_latest_reports(
        reports, F.max_by("code", "received_at").alias("code"), *extra_aggs
    )


def deduplicate_months(archive: DataFrame) -> DataFrame:
    """Deduplicate the archive by cell and month."""
    return archive.dropDuplicates(CELL_MONTH_KEY)


def rolling_sum(value: Column | str, period: Column | str, n_periods: int) -> Column:
    """Sum `value` per cell over the last `n_periods`; null if any period is missing or null.

    `period` must number days or months consecutively, with at most one row per cell and period.
    """
    window = Window.partitionBy("h3_5").orderBy(period)
    lagged_values = (
        F.lag(value, offset).over(window) for offset in reversed(range(n_periods))
    )
    is_contiguous = (
        F.try_subtract(period, F.lag(period, n_periods - 1).over(window))
        == n_periods - 1
    )
    return F.when(is_contiguous, reduce(add, lagged_values))


def with_rolling_rain(daily_df: DataFrame) -> DataFrame:
    """Add `r_span`, the rolling five-day rainfall total ending on each day."""
    numbered_df = daily_df.withColumn("day_number", F.unix_date("obs_date"))
    return numbered_df.withColumn(
        "r_span", rolling_sum("r", "day_number", RAIN_WINDOW_DAYS)
    )


def _count_days(condition: Column) -> Column:
    return count_true(condition).cast("double")


def temperature_indices() -> dict[str, Column]:
    """Return aggregates for the average daily mean, low, high and range, plus the min and max."""
    return {
        "haz_t": snap_to_zero(F.avg("t")),
        "haz_tn": snap_to_zero(F.avg("tn")),
        "haz_tx": snap_to_zero(F.avg("tx")),
        "haz_dtr": snap_to_zero(F.avg(F.col("tx") - F.col("tn"))),
        "haz_tnn": F.min("tn"),
        "haz_txx": F.max("tx"),
    }


def heat_indices() -> dict[str, Column]:
    """Return aggregates that count hot days, very hot days and warm nights."""
    return {
        "haz_tx35": _count_days(F.col("tx") > HOT_DAY_THRESHOLD),
        "haz_tx40": _count_days(F.col("tx") > VERY_HOT_DAY_THRESHOLD),
        "haz_tr": _count_days(F.col("tn") > WARM_NIGHT_THRESHOLD),
    }


def rain_indices() -> dict[str, Column]:
    """Return rainfall aggregates: total, wet and heavy day counts, wet-day mean and daily max."""
    rain = F.col("r")
    return {
        "haz_r": F.sum(rain),
        **{
            name: _count_days(rain >= threshold)
            for name, threshold in RAIN_DAY_INDICES.items()
        },
        "haz_sdii": F.avg(F.when(rain >= WET_DAY_THRESHOLD, rain)),
        "haz_rx1day": F.max(rain),
    }


def rolling_rain_indices() -> dict[str, Column]:
    """Return the aggregate for maximum five-day rainfall. Apply `with_rolling_rain` first."""
    return {"haz_rx5day": F.max("r_span")}


def soil_indices() -> dict[str, Column]:
    """Return aggregates for mean topsoil moisture and total potential evapotranspiration."""
    return {"haz_mrsos": F.avg("mrsos"), "pet": F.sum("pet")}


def by_month(
    daily_df: DataFrame, indices: Mapping[str, Column], **count_cols: str
) -> DataFrame:
    """Aggregate daily rows into indices per cell and month, without adjusting for missing days.

    Each `name=measure` keyword adds a count of the measure's non-null days before the indices.
    """
    return daily_df.groupBy("h3_5", trunc_to_month("obs_date").alias("timestamp")).agg(
        *(
            F.count(measure).cast("int").alias(name)
            for name, measure in count_cols.items()
        ),
        *(expr.alias(name) for name, expr in indices.items()),
    )


def aggregate_complete_months(reports: DataFrame) -> DataFrame:
    """Aggregate reports into monthly archive rows, keeping only months with every day reported."""
    indices = (
        temperature_indices() | heat_indices() | rain_indices() | rolling_rain_indices()
    )
    aggs = indices | soil_indices() | {"code": F.min("code")}
    return (
        by_month(
            with_rolling_rain(get_latest_reports_with_country(reports)),
            aggs,
            n_days="obs_date",
        )
        .where(F.col("n_days") == F.dayofmonth(F.last_day("timestamp")))
        .select("h3_5", "code", "timestamp", *WEATHER_INDICES, "pet")
    )


def compute_anomalies(archive: DataFrame) -> DataFrame:
    """Compute temperature and rainfall anomalies relative to each cell's calendar-month normal."""
    month_window = Window.partitionBy("h3_5", F.month("timestamp"))
    has_variance = F.min("haz_t").over(month_window) < F.max("haz_t").over(month_window)
    normals = deduplicate_months(archive).withColumns(
        {
            "t_normal": F.avg("haz_t").over(month_window),
            "t_spread": F.when(has_variance, F.stddev_samp("haz_t").over(month_window)),
            "r_normal": F.avg("haz_r").over(month_window),
        }
    )
    anomaly = F.col("haz_t") - F.col("t_normal")
    metrics = {
        "t_normal": F.col("t_normal"),
        "t_anomaly": anomaly,
        "t_z": F.try_divide(anomaly, "t_spread"),
        "r_normal": F.col("r_normal"),
        "r_percent": F.try_divide(100 * F.col("haz_r"), "r_normal"),
    }
    return normals.select(
        *CELL_MONTH_KEY,
        *(snap_to_zero(expr).alias(name) for name, expr in metrics.items()),
    )


def compute_bin_thresholds(
    archive: DataFrame,
    indices: Sequence[str] = BINNED_INDICES,
    percentiles: Sequence[int] = BIN_PERCENTILES,
) -> DataFrame:
    """Compute bin edges as approximate percentiles of each index per country and calendar month."""
    group_keys = ["code", "calendar_month"]
    probabilities = [percentile / 100 for percentile in percentiles]
    sketches = (
        F.struct(
            F.count(name).alias("n_values"),
            F.percentile_approx(name, probabilities, SKETCH_ACCURACY).alias(
                "thresholds"
            ),
        ).alias(name)
        for name in indices
    )
    threshold_map = F.map_from_arrays(F.lit(list(percentiles)), "sketch.thresholds")
    return (
        deduplicate_months(archive)
        .groupBy("code", F.month("timestamp").alias("calendar_month"))
        .agg(*sketches)
        .unpivot(group_keys, list(indices), "variable", "sketch")
        .select("*", F.explode(threshold_map).alias("percent", "threshold"))
        .select(*group_keys, "variable", "percent", "sketch.n_values", "threshold")
    )


def compute_heat_exposure(grid: DataFrame, archive: DataFrame) -> DataFrame:
    """Compute the heat-exposed population per country and year, using cells with all 12 months."""
    cell_population = (
        grid.where(F.col("pop") > 0)
        .groupBy("code", weather_cell().alias("h3_5"))
        .agg(F.sum("pop").alias("pop"))
    )
    annual_hot_days = (
        deduplicate_months(archive)
        .groupBy("h3_5", F.year("timestamp").alias("year"))
        .agg(F.count("haz_tx35").alias("n_months"), F.sum("haz_tx35").alias("hot_days"))
        .where(F.col("n_months") == 12)
    )
    pop, hot_days = F.col("pop"), F.col("hot_days")
    return (
        cell_population.join(annual_hot_days, "h3_5")
        .groupBy("code", "year")
        .agg(
            F.sum(pop).alias("covered_pop"),
            F.sum(
                F.when(hot_days >= HEAT_EXPOSURE_THRESHOLD_DAYS, pop).otherwise(0.0)
            ).alias("exposed_pop"),
            F.sum(pop * hot_days).alias("person_days"),
        )
        .withColumn("mean_hot_days", F.col("person_days") / F.col("covered_pop"))
    )


def aggregate_consecutive_runs(
    df: DataFrame, period: Column, *aggs: Column
) -> DataFrame:
    """Aggregate each maximal run of consecutive periods per cell (gaps and islands).

    The difference between the period and the row number is constant within a run.
    """
    row_number = F.row_number().over(Window.partitionBy("h3_5").orderBy(period))
    return (
        df.withColumn("run", period - row_number)
        .groupBy("h3_5", "run")
        .agg(*aggs)
        .drop("run")
    )
