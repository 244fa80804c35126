"""Null-aware statistics. All aggregates support map-side partial aggregation for any grouping."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Results below this magnitude are floating-point error caused by summation order.
ZERO_TOLERANCE = 1e-9


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def all_not_null(*columns: str) -> Column:
    """Return whether all columns are non-null. Unlike `dropna`, this is pushed down to the scan."""
    return reduce(and_, map(F.isnotnull, columns), F.lit(True))


def snap_to_zero(value: Column | str) -> Column:
    """Replace values within `ZERO_TOLERANCE` of zero with 0 to remove floating-point noise."""
    return F.when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(_to_column(value))


def weighted_mean(value: Column | str, weight: Column | str = "weight") -> Column:
    """Compute the weighted mean, skipping null values and weights; null if the total weight is 0."""
    value = _to_column(value)
    weight = _to_column(weight)
    return F.try_divide(F.sum(weight * value), F.sum(F.when(value.isNotNull(), weight)))


def weighted_sd(value: Column | str, weight: Column | str = "weight") -> Column:
    """Compute the weighted population standard deviation in one pass; exactly 0 for constant input.

    The sum of squared deviations is n * (cov(w * x, x) - mean * cov(w, x)). Spark updates
    covariances around a running mean, avoiding the catastrophic cancellation of a sum of squares.
    """
    value = _to_column(value)
    weight = _to_column(weight)
    mean = weighted_mean(value, weight)
    covariance_term = F.covar_pop(weight * value, value) - mean * F.covar_pop(
        weight, value
    )
    variance = F.try_divide(
        F.count(value) * covariance_term, F.sum(F.when(value.isNotNull(), weight))
    )
    return F.when(F.min(value) == F.max(value), 0.0).otherwise(F.sqrt(F.abs(variance)))


def headcount(flag: Column | str, weight: Column | str = "weight") -> Column:
    """Compute the weighted share of flagged rows; null if any row with a weight has a null flag."""
    weighted_flag = _to_column(weight) * _to_column(flag)
    share = F.try_divide(F.sum(weighted_flag), F.sum(weight))
    return F.when(F.count(weighted_flag) == F.count(weight), share)


def ratio_of_sums(numerator: str, denominator: str) -> Column:
    """Compute sum(numerator) / sum(denominator) over rows where both are non-null."""
    num_col = F.col(numerator)
    denom_col = F.col(denominator)
    return F.try_divide(
        F.sum(F.when(denom_col.isNotNull(), num_col)),
        F.sum(F.when(num_col.isNotNull(), denom_col)),
    )


def count_true(condition: Column) -> Column:
    """Count rows where the condition is true; null if it is null for every row."""
    return F.sum(condition.cast("int"))


def min_struct(columns: Sequence[str], where: Column | None = None) -> Column:
    """Return a struct of `columns` from the group's first row in ascending order, nulls last."""
    fields = []
    for name in columns:
        fields += [F.isnull(name).alias(f"{name}_is_null"), name]
    row = F.struct(*fields)
    return F.min(row if where is None else F.when(where, row))
