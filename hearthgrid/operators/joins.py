"""Join and repartitioning helpers that keep tasks balanced under key skew and row fan-out."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthgrid.functions.stats import all_not_null

# Maximum number of rows per join key that a single task should process.
MATCHES_PER_SALT = 1_000_000


def join_aggregated(
    df: DataFrame, aggregated: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a DataFrame that was just aggregated on the join key.

    Adaptive query execution (AQE) splits a hot key only if both sides come directly from a shuffle.
    A plain join would reuse the aggregate's partitioning and leave the hot key in one task.
    Rebalancing costs an extra shuffle of the smaller side, and lets Spark measure that side and
    broadcast it if it is small enough. The shuffle depends only on the key, so partitioning stays
    deterministic when a task is retried after an executor is lost.
    """
    keys = [on] if isinstance(on, str) else on
    rebalanced = aggregated.withColumn("route", F.xxhash64(*keys)).hint(
        "rebalance", "route"
    )
    return df.join(rebalanced.drop("route"), keys, how)


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    matches_per_salt: int = MATCHES_PER_SALT,
) -> DataFrame:
    """Left join with salting to handle hot keys in `right`.

    AQE splits only the left side of a left join. Each key therefore gets one salt per
    `matches_per_salt` right rows. Its right rows are distributed across those salts, and its left
    rows are replicated to all of them. Non-skewed keys have one salt. Only hot keys are sent to the
    tasks, so the lookup size is at most the row count of `right` divided by `matches_per_salt`.
    """
    key = F.struct(*keys).try_cast(right.select(keys).schema.toNullable())
    hot_keys = (
        right.where(all_not_null(*keys))
        .groupBy(keys)
        .agg(F.ceil(F.count("*") / matches_per_salt).alias("salts"))
        .where(F.col("salts") > 1)
        .agg(F.map_from_entries(F.collect_list(F.struct(key, "salts"))))
    )
    n_salts = F.coalesce(F.try_element_at(hot_keys.scalar(), key), F.lit(1))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    salted_left = left.withColumn("salts", n_salts).withColumn("salt", all_salts)
    # Salt by partition id because a row hash would give exact duplicates the same salt.
    salt_columns = {
        "salt": F.pmod(F.spark_partition_id(), n_salts),
        "matched": F.lit(True),
    }
    joined = salted_left.join(right.withColumns(salt_columns), [*keys, "salt"], "left")
    return joined.where(F.col("matched") | (F.col("salts") == 1)).drop(
        "salts", *salt_columns
    )


def spread(df: DataFrame, *keys: Column | str, at_least: int = 1) -> DataFrame:
    """Repartition across all shuffle partitions before a fan-out or an expensive transformation.

    AQE would otherwise coalesce the data into too few partitions based on its current size.
    Set `at_least` when the work needs more partitions than the session is configured for.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(shuffle_partitions, at_least), *keys)
