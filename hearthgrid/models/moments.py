"""Cross-product sums. Spark aggregates rows into a small matrix that NumPy solves on the driver."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthgrid.functions.stats import ZERO_TOLERANCE, weighted_mean
from hearthgrid.session import register_pickle_by_value
from hearthgrid.sources.scratch import materialize

register_pickle_by_value(__name__)

# Eigenvalues below this threshold, after scaling by the raw sums of squares, are treated as zero.
RANK_TOLERANCE = 1e-11


def compute_cross_products(
    df: DataFrame, columns: Sequence[Column], weight: Column | None = None
) -> np.ndarray:
    """Compute the matrix of summed pairwise products of a few columns in a single aggregation."""
    weighted = columns if weight is None else [weight * column for column in columns]
    upper_indices = np.triu_indices(len(columns))
    sums = df.agg(
        *(F.sum(weighted[i] * columns[j]) for i, j in zip(*upper_indices))
    ).first()
    matrix = np.zeros((len(columns), len(columns)))
    matrix[upper_indices] = matrix.T[upper_indices] = [total or 0.0 for total in sums]
    return matrix


def _compute_partial_grams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    grams = defaultdict(float)
    for batch in batches:
        groups = batch["group"].to_numpy()
        vectors = batch["vector"].flatten().to_numpy().reshape(len(groups), -1)
        for group in np.unique(groups):
            group_vectors = vectors[groups == group]
            grams[group] += group_vectors.T @ group_vectors
    for group, gram in grams.items():
        i, j = np.nonzero(np.triu(gram))
        yield pa.record_batch(
            {"group": np.full(len(i), group), "i": i, "j": j, "sum": gram[i, j]}
        )


def compute_gram_matrices(
    df: DataFrame,
    vector: Column,
    size: int,
    group: Column | None = None,
    n_groups: int = 1,
) -> np.ndarray:
    """Compute one Gram matrix per group from an array column.

    Use instead of `compute_cross_products` when the arrays are too long for one column per product.
    Each task computes partial matrices with NumPy, and Spark sums their entries.
    """
    group = F.lit(0) if group is None else group
    entries = (
        df.select(group.cast("bigint").alias("group"), vector.alias("vector"))
        .mapInArrow(
            _compute_partial_grams, "group bigint, i bigint, j bigint, sum double"
        )
        .groupBy("group", "i", "j")
        .agg(F.sum("sum"))
        .toArrow()
    )
    groups, i, j, sums = (column.to_numpy() for column in entries.columns)
    grams = np.zeros((n_groups, size, size))
    grams[groups, i, j] = grams[groups, j, i] = sums
    return grams


def with_group_means(df: DataFrame, keys: list[str], names: Sequence[str]) -> DataFrame:
    """Add `mean_<name>`, the weighted mean of each column within the row's group."""
    means = df.groupBy(keys).agg(
        *(weighted_mean(name).alias(f"mean_{name}") for name in names)
    )
    return df.join(materialize(means), keys)


def demean_columns(names: Sequence[str]) -> list[Column]:
    """Subtract the means added by `with_group_means`, absorbing a fixed effect per group."""
    return [F.col(name) - F.col(f"mean_{name}") for name in names]


def linear_combination(
    columns: Sequence[Column], coefficients: Sequence[float]
) -> Column:
    """Multiply each column by its coefficient and sum the results."""
    return reduce(
        add, (c * float(b) for c, b in zip(columns, coefficients, strict=True))
    )


def invert_if_full_rank(
    moments: np.ndarray, raw_sum_squares: np.ndarray
) -> np.ndarray | None:
    """Invert a moment matrix, or return None if it is rank deficient.

    `raw_sum_squares` holds each term's sum of squares before absorbing fixed effects. It scales the
    tolerance below which the remaining variation is treated as floating-point error.
    """
    if (raw_sum_squares <= 0).any():
        return None
    scale = np.sqrt(np.outer(raw_sum_squares, raw_sum_squares))
    if np.linalg.eigvalsh(moments / scale)[0] < RANK_TOLERANCE:
        return None
    return np.linalg.inv(moments / scale) / scale


def standardize_columns(df: DataFrame, names: Sequence[str]) -> dict[str, Column]:
    """Return z-score expressions using the population standard deviation, or 0 for constant columns."""
    means, stddevs = df.agg(
        F.array(*map(F.avg, names)), F.array(*map(F.stddev_pop, names))
    ).first()
    return {
        name: (
            (F.col(name) - mean) / stddev
            if stddev and stddev > ZERO_TOLERANCE
            else F.lit(0.0)
        )
        for name, mean, stddev in zip(names, means, stddevs)
    }
