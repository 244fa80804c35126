"""Weighted order statistics for large groups: quantiles, decile shares and the Gini index.

A cumulative sum over a whole survey would sort it in a single task. Instead, values are bucketed
into narrow log-scale bands, and oversized bands are subdivided. Cumulative sums are then computed
within each band and across the band totals. Equal values are pre-aggregated, so even a value shared
by a third of all rows becomes a single row.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthgrid.functions.stats import snap_to_zero
from hearthgrid.sources.scratch import materialize

# Number of bands per factor of e, giving each a relative width of about 0.4 percent.
BANDS_PER_E = 256
# The scale is linear below this magnitude, so it also orders zero and negative values.
LINEAR_BELOW = 1e-12
# Bands with too many rows to sort in one task are split into equal-width sub-bands.
MAX_BAND_ROWS = 2_000_000
SUB_BANDS_PER_BAND = 256
# Relative tolerance for floating-point error when comparing cumulative weights.
ROUNDING_TOLERANCE = 1e-12

# The grouping keys are packed into one struct so that joins on them are null-safe.
BAND_KEY = ["group", "band"]


def _assign_bands(
    df: DataFrame, keys: list[str], column: str
) -> tuple[DataFrame, DataFrame]:
    """Return the banded rows (`group`, `band`, `value`, `weight`) and a histogram of the bands."""
    value = F.col("value")
    band_min = F.col("lowest")
    band_max = F.col("highest")
    log_value = F.signum(value) * F.log1p(F.abs(value) / LINEAR_BELOW)
    banded = df.select(
        F.struct(*keys).alias("group"), F.col(column).alias("value"), "weight"
    ).withColumn("band", F.floor(log_value * BANDS_PER_E))
    while True:
        histogram = materialize(
            banded.groupBy(BAND_KEY).agg(
                F.count("*").alias("n_rows"),
                F.sum("weight").alias("weight"),
                F.sum(F.col("weight") * value).alias("amount"),
                F.min(value).alias("lowest"),
                F.max(value).alias("highest"),
            )
        )
        oversized = histogram.where(
            (F.col("n_rows") > MAX_BAND_ROWS) & (band_min < band_max)
        )
        if oversized.isEmpty():
            return banded, histogram
        sub_band = F.floor(
            (value - band_min) / (band_max - band_min) * SUB_BANDS_PER_BAND
        ).alias("part")
        banded = (
            banded.join(
                oversized.select(*BAND_KEY, band_min, band_max), BAND_KEY, "left"
            )
            .withColumn("band", F.struct("band", sub_band))
            .select(banded.columns)
        )


def _exclusive_running_sum(
    column: Column | str, partition_keys: list[str], order: str
) -> Column:
    window = Window.partitionBy(partition_keys).orderBy(order)
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(column).over(preceding_rows), F.lit(0.0))


def compute_inequality(df: DataFrame, keys: list[str], column: str) -> DataFrame:
    """Compute the weighted mean, Gini, Theil and mean log deviation of a positive column per group.

    The Gini index is twice the amount-weighted mean rank minus one, which equals the pairwise
    definition without generating pairs. Within-band and between-band ranks are additive.
    """
    banded, _ = _assign_bands(df, keys, column)
    weight, amount = F.col("weight"), F.col("amount")
    values = (
        banded.groupBy(*BAND_KEY, "value")
        .agg(F.count("*").alias("n_rows"), F.sum(weight).alias("weight"))
        .withColumn("amount", weight * F.col("value"))
        .withColumn(
            "rank", _exclusive_running_sum(weight, BAND_KEY, "value") + weight / 2
        )
    )
    bands = values.groupBy(BAND_KEY).agg(
        *(F.sum(name).alias(name) for name in ("n_rows", "weight", "amount")),
        F.sum(amount * F.col("rank")).alias("amount_rank"),
        F.sum(amount * F.log("value")).alias("amount_log"),
        F.sum(weight * F.log("value")).alias("weight_log"),
    )
    mean = F.sum(amount) / F.sum(weight)
    mean_rank = F.sum(F.col("amount_rank") + amount * F.col("lower_bands")) / F.sum(
        amount
    )
    metrics = {
        "n_rows": F.sum("n_rows"),
        "mean": mean,
        "gini": snap_to_zero(2 * mean_rank / F.sum(weight) - 1),
        "theil": snap_to_zero(F.sum("amount_log") / F.sum(amount) - F.log(mean)),
        "mean_log_deviation": snap_to_zero(
            F.log(mean) - F.sum("weight_log") / F.sum(weight)
        ),
    }
    return (
        bands.withColumn(
            "lower_bands", _exclusive_running_sum(weight, ["group"], "band")
        )
        .groupBy("group")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select("group.*", *metrics)
    )


def _find_quantile_bands(histogram: DataFrame, n_quantiles: int) -> DataFrame:
    """Return the bands that contain a quantile cut point, with preceding and group totals."""
    running_window = Window.partitionBy("group").orderBy("band")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def count_cut_points(running_weight: Column) -> Column:
        share = running_weight / F.sum("weight").over(group_window)
        return F.floor((share + ROUNDING_TOLERANCE) * n_quantiles).cast("int")

    weight_before = _exclusive_running_sum("weight", ["group"], "band")
    cumulative = histogram.withColumns(
        {
            "n_rows": F.sum("n_rows").over(group_window),
            "total_weight": F.sum("weight").over(group_window),
            "total_amount": F.sum("amount").over(group_window),
            "weight_before": weight_before,
            "amount_before": _exclusive_running_sum("amount", ["group"], "band"),
            "first_cut": count_cut_points(weight_before) + 1,
            "last_cut": count_cut_points(F.sum("weight").over(running_window)),
        }
    )
    return cumulative.where(F.col("first_cut") <= F.col("last_cut"))


def compute_weighted_quantiles(
    df: DataFrame,
    keys: list[str],
    column: str,
    n_quantiles: int,
    rank_error: float = 0.0,
) -> DataFrame:
    """Compute weighted quantiles per group, with one row per `cut`. Weights must be positive.

    `value` is the smallest value at which the cumulative weight reaches the cut point, and
    `amount_below` is the sum of weight times value up to that point. The first pass builds a
    histogram to find the bands containing cut points. The second pass shuffles only the rows in
    those bands. A band with at most `rank_error` of the total weight is approximated by its maximum.
    """
    banded, histogram = _assign_bands(df, keys, column)
    bands = materialize(_find_quantile_bands(histogram, n_quantiles))
    value = F.col("value")
    weight = F.col("weight")
    total = F.col("total_weight")
    is_resolved = (F.col("lowest") == F.col("highest")) | (weight <= rank_error * total)
    unresolved_bands = bands.where(~is_resolved).drop("weight")
    values = (
        banded.join(unresolved_bands, BAND_KEY, "left_semi")
        .groupBy(*BAND_KEY, "value")
        .agg(F.sum(weight).alias("weight"))
        .join(unresolved_bands, BAND_KEY)
        .unionByName(bands.where(is_resolved).withColumn("value", F.col("highest")))
    )
    increments = {"weight_before": weight, "amount_before": weight * value}
    candidates = values.withColumns(
        {
            name: F.col(name) + _exclusive_running_sum(expr, BAND_KEY, "value")
            for name, expr in increments.items()
        }
    ).withColumn("cut", F.explode(F.sequence("first_cut", "last_cut")))
    weight_to_cut = total * F.col("cut") / n_quantiles - F.col("weight_before")
    amount_below = F.col("amount_before") + weight_to_cut * value
    cut_columns = ["cut", "n_rows", "total_weight", "total_amount"]
    return (
        candidates.where(
            (weight + ROUNDING_TOLERANCE * total >= weight_to_cut)
            | (value == F.col("highest"))
        )
        .groupBy(*BAND_KEY, *cut_columns)
        .agg(
            F.min(value).alias("value"),
            F.min_by(amount_below, value).alias("amount_below"),
        )
        .select("group.*", *cut_columns, "value", "amount_below")
    )


def compute_deciles(df: DataFrame, keys: list[str], column: str) -> DataFrame:
    """Compute the upper bound, mean and share of each exact weighted decile per group."""
    prev_amount = F.lag("amount_below", default=0.0).over(
        Window.partitionBy(keys).orderBy("cut")
    )
    amount = F.col("amount_below") - prev_amount
    return compute_weighted_quantiles(df, keys, column, 10).select(
        *keys,
        F.col("cut").alias("decile"),
        F.col("value").alias("upper_bound"),
        (amount / (F.col("total_weight") / 10)).alias("mean"),
        F.try_divide(amount, "total_amount").alias("share"),
    )
