"""Distributed cluster bootstrap of poverty rates that avoids collecting a survey in one task.

Each replicate samples as many clusters as the survey has, with replacement. Clusters are
hash-partitioned into blocks. Each block derives its draw count per replicate from a seed shared
across the survey, then samples that many of its own clusters. The combined result is exactly a
multinomial resample of the whole survey.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthgrid.operators.joins import join_aggregated, spread
from hearthgrid.operators.poverty import compute_cluster_totals
from hearthgrid.session import register_pickle_by_value
from hearthgrid.sources.scratch import materialize
from hearthgrid.variables import SURVEY_KEY

register_pickle_by_value(__name__)

REPLICATES = 1000
CLUSTERS_PER_BLOCK = 2000
CI_QUANTILES = (0.025, 0.975)


def count_draws_before(
    position: int, n_clusters: int, replicates: int, seed: int
) -> np.ndarray:
    """Count the draws that fall in the survey's first `position` clusters, per replicate.

    Bisects the cluster range, splitting the draws binomially at each step. Each split is seeded by
    its range, so all callers get the same splits regardless of `position`.
    """
    low, high = 0, n_clusters
    n_before = np.zeros(replicates, int)
    n_in_range = np.full(replicates, n_clusters)
    while low < position < high:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        n_left = rng.binomial(n_in_range, (middle - low) / (high - low))
        if position < middle:
            high, n_in_range = middle, n_left
        else:
            low = middle
            n_before = n_before + n_left
            n_in_range = n_in_range - n_left
    return n_before + n_in_range if position == high else n_before


def _resample_blocks(blocks: pd.DataFrame) -> pd.DataFrame:
    """Resample each block and return its total weight and poor weight per replicate."""
    totals = []
    for block in blocks.itertuples():
        size = len(block.weight)
        survey_args = (block.n_clusters, block.replicates, block.seed)
        draws = count_draws_before(block.end, *survey_args) - count_draws_before(
            block.end - size, *survey_args
        )
        rng = np.random.default_rng([block.seed, block.end, block.end])
        cluster_draws = rng.multinomial(draws, np.full(size, 1 / size))
        totals.append((cluster_draws @ block.weight, cluster_draws @ block.poor_weight))
    return pd.DataFrame(totals, columns=["weight", "poor_weight"])


def _build_cluster_blocks(clusters: DataFrame, block_clusters: int) -> DataFrame:
    """Hash clusters into deterministically ordered blocks, each with its `end` offset in the survey."""
    cluster_counts = clusters.groupBy("survey").agg(F.count("*").alias("n_clusters"))
    n_blocks = F.ceil(F.col("n_clusters") / block_clusters)
    members = F.collect_list(F.struct("strata", "psu", "weight", "poor_weight"))
    blocks = materialize(
        join_aggregated(clusters, cluster_counts, "survey", "inner")
        .groupBy("survey", F.pmod(F.xxhash64("strata", "psu"), n_blocks).alias("block"))
        .agg(
            F.count("*").alias("size"),
            *(F.sum(name).alias(name) for name in ("weight", "poor_weight")),
            F.sort_array(members).alias("members"),
        )
    )
    survey_window = Window.partitionBy("survey")
    block_offsets = blocks.select(
        "survey",
        "block",
        F.sum("size").over(survey_window.orderBy("block")).alias("end"),
        F.sum("size").over(survey_window).alias("n_clusters"),
        (
            F.sum("poor_weight").over(survey_window)
            / F.sum("weight").over(survey_window)
        ).alias("poverty_rate"),
    )
    return blocks.join(block_offsets, ["survey", "block"])


def compute_bootstrap_errors(
    persons: DataFrame,
    replicates: int = REPLICATES,
    seed: int = 0,
    block_clusters: int = CLUSTERS_PER_BLOCK,
) -> DataFrame:
    """Compute each survey's poverty rate, bootstrap standard error and 95% confidence interval."""
    clusters = materialize(compute_cluster_totals(persons)).withColumn(
        "survey", F.struct(*SURVEY_KEY)
    )
    block_struct = F.struct(
        *(F.col("members")[name].alias(name) for name in ("weight", "poor_weight")),
        "n_clusters",
        "end",
        F.lit(replicates).alias("replicates"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "survey"), 1).alias("seed"),
    )
    resample_udf = F.pandas_udf(
        _resample_blocks, "weight array<double>, poor_weight array<double>"
    )
    survey_cols = ["survey", "n_clusters", "poverty_rate"]
    passthrough_aggs = [F.max(name).alias(name) for name in survey_cols[1:]]
    rate = F.least(F.sum("drawn.poor_weight") / F.sum("drawn.weight"), F.lit(1.0))
    bounds = F.percentile("rate", list(CI_QUANTILES))
    return (
        spread(_build_cluster_blocks(clusters, block_clusters), "survey", "block")
        .select(*survey_cols, resample_udf(block_struct).alias("totals"))
        .select(*survey_cols, "totals.*")
        .select(
            *survey_cols,
            F.posexplode(F.arrays_zip("weight", "poor_weight")).alias("draw", "drawn"),
        )
        .groupBy("survey", "draw")
        .agg(*passthrough_aggs, rate.alias("rate"))
        .groupBy("survey")
        .agg(
            *passthrough_aggs,
            F.stddev("rate").alias("std_error"),
            bounds.alias("bounds"),
        )
        .select(
            "survey.*",
            "n_clusters",
            "poverty_rate",
            "std_error",
            F.array_min("bounds").alias("lower_bound"),
            F.array_max("bounds").alias("upper_bound"),
        )
    )
