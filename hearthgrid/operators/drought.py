"""Standardised drought indices, fitted per cell and calendar month, and drought spell detection.

All windows are partitioned by cell, so the rolling totals, fits and spells share one shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthgrid.functions.dates import to_month_index
from hearthgrid.functions.distributions import (
    gamma_cdf,
    generalized_logistic_cdf,
    normal_quantile,
)
from hearthgrid.functions.stats import ZERO_TOLERANCE, snap_to_zero
from hearthgrid.operators.joins import spread
from hearthgrid.operators.weather import (
    aggregate_consecutive_runs,
    deduplicate_months,
    rolling_sum,
)
from hearthgrid.variables import CELL_MONTH_KEY

WINDOW_MONTHS = 6
# Minimum number of usable years required to fit a distribution.
MIN_YEARS = 10
# Scores are clipped at a tail probability of 0.001.
MAX_SCORE = 3.09
DRY_SCORE = -1

SEASON_KEY = ["h3_5", "calendar_month"]


def _build_monthly_series(archive: DataFrame) -> DataFrame:
    """Repartition by cell for downstream windows, deduplicate months and add month indices."""
    return deduplicate_months(spread(archive, "h3_5")).withColumns(
        {"calendar_month": F.month("timestamp"), "month": to_month_index("timestamp")}
    )


def _compute_rolling_rain(archive: DataFrame) -> DataFrame:
    """Compute `total6`, the trailing six-month rainfall, which is null if any month is missing."""
    return _build_monthly_series(archive).withColumn(
        "total6", rolling_sum("haz_r", "month", WINDOW_MONTHS)
    )


def _with_water_balance(months: DataFrame) -> DataFrame:
    balance = rolling_sum(F.col("haz_r") - F.col("pet"), "month", WINDOW_MONTHS)
    return months.withColumn("balance6", F.round(balance, 6))


def _with_score(df: DataFrame, name: str, probability: Column) -> DataFrame:
    score = F.col(name)
    clipped = F.when(F.abs(score) > MAX_SCORE, F.signum(score) * MAX_SCORE).otherwise(
        score
    )
    scored = df.withColumn(name, probability).withColumn(name, normal_quantile(score))
    return scored.withColumn(name, clipped)


def _with_spi(months: DataFrame) -> DataFrame:
    season_window = Window.partitionBy(SEASON_KEY)
    total = F.col("total6")
    positive_total = F.when(total > 0, total)
    stats = months.withColumns(
        {
            "n_years": F.count(total).over(season_window),
            "n_wet": F.count(positive_total).over(season_window),
            "mean": F.avg(positive_total).over(season_window),
            "mean_log": F.avg(F.log(positive_total)).over(season_window),
        }
    )
    log_ratio = F.log("mean") - F.col("mean_log")
    can_fit = (F.col("n_wet") >= MIN_YEARS) & (log_ratio >= ZERO_TOLERANCE)
    fitted = stats.withColumn(
        "shape", F.when(can_fit, (1 + F.sqrt(1 + 4 * log_ratio / 3)) / (4 * log_ratio))
    )
    zero_prob = F.try_divide(F.col("n_years") - F.col("n_wet"), "n_years")
    gamma_prob = gamma_cdf(total, F.col("shape"), F.col("mean"))
    return _with_score(fitted, "haz_spi6", zero_prob + (1 - zero_prob) * gamma_prob)


def _with_spei(months: DataFrame) -> DataFrame:
    balance, rank = F.col("balance6"), F.col("below")
    rank_window = Window.partitionBy(SEASON_KEY).orderBy(balance.asc_nulls_last())
    season_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n = F.count(balance).over(season_window)
    ranked = months.withColumns(
        {
            "below": F.row_number().over(rank_window) - 1,
            "level": F.dense_rank().over(rank_window),
        }
    )
    moments = ranked.withColumns(
        {
            "n_distinct": F.max(F.when(balance.isNotNull(), F.col("level"))).over(
                season_window
            ),
            "b0": F.avg(balance).over(season_window),
            "b1": F.try_divide(F.avg(balance * rank).over(season_window), n - 1),
            "b2": F.try_divide(
                F.avg(balance * rank * (rank - 1)).over(season_window),
                (n - 1) * (n - 2),
            ),
        }
    )
    b0, b1, b2 = F.col("b0"), F.col("b1"), F.col("b2")
    fitted = moments.withColumn(
        "l2", F.when(F.col("n_distinct") >= MIN_YEARS, 2 * b1 - b0)
    )
    fitted = fitted.withColumn("skew", F.try_divide(6 * b2 - 6 * b1 + b0, "l2"))
    probability = generalized_logistic_cdf(balance, b0, F.col("l2"), F.col("skew"))
    return _with_score(fitted, "haz_spei6", probability)


def spi6(archive: DataFrame) -> DataFrame:
    """Compute the six-month standardised precipitation index (McKee, Doesken and Kleist, 1993).

    Positive totals are fitted with a gamma distribution using Thom's shape estimator. Zero totals
    are assigned their empirical probability.
    """
    months = _compute_rolling_rain(archive).dropna(subset="total6")
    return _with_spi(months).select(*CELL_MONTH_KEY, "total6", "haz_spi6")


def spei6(archive: DataFrame) -> DataFrame:
    """Compute the six-month SPEI from rain minus evapotranspiration (Vicente-Serrano et al., 2010).

    Water balances are fitted with a generalized logistic distribution, using the unbiased
    probability-weighted moments `b0`, `b1` and `b2` of the ranked values.
    """
    months = _with_water_balance(_build_monthly_series(archive)).dropna(
        subset="balance6"
    )
    return _with_spei(months).select(*CELL_MONTH_KEY, "balance6", "haz_spei6")


def compute_drought_indices(archive: DataFrame) -> DataFrame:
    """Return `code`, SPI and SPEI for every cell and month. Undefined scores are null."""
    scored = _with_spi(_with_spei(_with_water_balance(_compute_rolling_rain(archive))))
    scores = (snap_to_zero(name).alias(name) for name in ("haz_spi6", "haz_spei6"))
    return scored.select("h3_5", "code", "timestamp", *scores)


def drought_spells(scores: DataFrame) -> DataFrame:
    """Find runs of consecutive dry months per cell in `spi6` output, with duration and severity."""
    return aggregate_consecutive_runs(
        scores.where(F.col("haz_spi6") <= DRY_SCORE),
        to_month_index("timestamp"),
        F.min("timestamp").alias("first_month"),
        F.max("timestamp").alias("last_month"),
        F.count("*").cast("int").alias("n_months"),
        (-F.sum("haz_spi6")).alias("severity"),
        F.min("haz_spi6").alias("lowest_spi6"),
    )
