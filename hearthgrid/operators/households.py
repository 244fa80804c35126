"""Aggregate harmonized persons to households and detect conflicting household-level values."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from hearthgrid.functions.stats import min_struct
from hearthgrid.operators.joins import join_aggregated
from hearthgrid.variables import (
    EDUCATION_SCALES,
    FILE_HOUSEHOLD_KEY,
    HOUSEHOLD_LEVEL,
    WORK_CODES,
)

# Working age is the half-open interval [ADULT_AGE, RETIREMENT_AGE).
ADULT_AGE = 15
RETIREMENT_AGE = 65
# The relationharm code of the household head.
HEAD_RELATION_CODE = 1

# Person-level variables, grouped by how they are aggregated.
SUM_COLUMNS = ["weight", "t_wage_total", "laborincome"]
ADULT_MAX_COLUMNS = ["literacy", *EDUCATION_SCALES]
HEAD_COLUMNS = ["male", "njobs", *WORK_CODES]
AGGREGATED_COLUMNS = [
    "members",
    "welfare",
    *SUM_COLUMNS,
    "cellphone",
    *ADULT_MAX_COLUMNS,
    "educy",
    "depend",
]

# Maximum number of person rows that a single task should sort.
MEMBERS_PER_TASK = 250_000
# Number of hash buckets used to detect skewed households in bounded memory.
HOUSEHOLD_BUCKETS = 2**16
# Columns that usually distinguish household members, even in a file without person ids.
MEMBER_KEY = [*FILE_HOUSEHOLD_KEY, "pid", "age", "relationharm", "welfare", "weight"]


def is_working_age() -> Column:
    """Return whether a person is of working age, or null if the age is unknown."""
    return (F.col("age") >= ADULT_AGE) & (F.col("age") < RETIREMENT_AGE)


def _aggregate_members(members: GroupedData, *extra_aggs: Column) -> DataFrame:
    is_adult = F.col("age") >= ADULT_AGE
    working_age = is_working_age()
    households = members.agg(
        *extra_aggs,
        F.count("*").alias("members"),
        F.avg("welfare").alias("welfare"),
        *(F.sum(name).alias(name) for name in SUM_COLUMNS),
        F.max("cellphone").alias("cellphone"),
        *(
            F.max(F.when(is_adult, F.col(name))).alias(name)
            for name in ADULT_MAX_COLUMNS
        ),
        F.avg(F.when(is_adult, F.col("educy"))).alias("educy"),
        F.try_divide(F.count_if(~working_age), F.count_if(working_age)).alias("depend"),
        min_struct(
            ["pid", *HEAD_COLUMNS], where=F.col("relationharm") == HEAD_RELATION_CODE
        ).alias("head"),
    )
    return households.select("*", *(f"head.{name}" for name in HEAD_COLUMNS)).drop(
        "head"
    )


def _count_members(persons: DataFrame, bucket: Column) -> tuple[int, dict[int, int]]:
    """Return the total person count of non-skewed buckets and the count of each skewed bucket."""
    is_skewed = F.col("count") > MEMBERS_PER_TASK
    n_regular, skewed_counts = (
        persons.groupBy(bucket.alias("bucket"))
        .count()
        .agg(
            F.sum(F.when(~is_skewed, F.col("count"))),
            F.collect_list(F.when(is_skewed, F.struct("bucket", "count"))),
        )
        .first()
    )
    return n_regular or 0, dict(skewed_counts)


def _repartition_members(
    members: DataFrame, n_members: int, keys: Sequence[str]
) -> DataFrame:
    n_cores = members.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = n_members // (MEMBERS_PER_TASK * n_cores) + 1
    return members.repartition(tasks_per_core * n_cores, *keys)


def _max_partition_size(rows: DataFrame) -> int:
    return rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def _rebalance_skewed_households(members: DataFrame, n_members: int) -> DataFrame:
    """Repartition skewed households by member key if that shrinks the largest partition.

    Repartitioning distributes a household that fills an input split, but also sends exact
    duplicates from all splits to the same partition.
    """
    return min(
        members,
        _repartition_members(members, n_members, MEMBER_KEY),
        key=_max_partition_size,
    )


def _aggregate_by_household(
    persons: DataFrame, splitting: Sequence[str], least: Sequence[str]
) -> DataFrame:
    """Aggregate persons by household key and the additional `splitting` columns.

    Taking the minimum of strings or structs requires a sort-based aggregation. Without a shuffle,
    each task would sort its whole input split, which can be millions of rows for a compressed file.
    Households are therefore first repartitioned into enough tasks for their member count. A null or
    placeholder id can make a household too large for one task. These skewed households are
    partially aggregated across partitions, and only the partial aggregates are merged.
    """
    household_hash = F.xxhash64(*FILE_HOUSEHOLD_KEY)

    def aggregate(members: DataFrame) -> DataFrame:
        # Ids often share a prefix, so sorting by their hash is much faster.
        sort_key = household_hash.alias("household_hash")
        groups = members.groupBy(sort_key, *FILE_HOUSEHOLD_KEY, *splitting)
        return _aggregate_members(groups, *(F.min(n).alias(n) for n in least)).drop(
            "household_hash"
        )

    bucket = F.pmod(household_hash, HOUSEHOLD_BUCKETS)
    n_regular, skewed_counts = _count_members(persons, bucket)
    if not skewed_counts:
        return aggregate(_repartition_members(persons, n_regular, FILE_HOUSEHOLD_KEY))
    is_skewed = bucket.isin(list(skewed_counts))
    regular = aggregate(
        _repartition_members(persons.where(~is_skewed), n_regular, FILE_HOUSEHOLD_KEY)
    )
    return regular.union(
        aggregate(
            _rebalance_skewed_households(
                persons.where(is_skewed), sum(skewed_counts.values())
            )
        )
    )


def get_extra_variables(persons: DataFrame, requested: Iterable[str]) -> list[str]:
    """Return the requested columns of `persons` that are not covered by a roll-up rule."""
    covered = {
        *FILE_HOUSEHOLD_KEY,
        "pid",
        *HOUSEHOLD_LEVEL,
        *AGGREGATED_COLUMNS,
        *HEAD_COLUMNS,
    }
    extra_columns = set(persons.columns) - covered
    return [name for name in requested if name in extra_columns]


def roll_up(
    persons: DataFrame, shared: Sequence[str] = tuple(HOUSEHOLD_LEVEL)
) -> DataFrame:
    """Return one row per file and household, using a single aggregation.

    Weights are summed, so they represent people. All head attributes come from the same member; if
    there are multiple heads, the one with the lowest `pid` is used. Each `shared` variable takes
    its minimum non-null value.
    """
    return _aggregate_by_household(persons, splitting=(), least=shared)


def roll_up_strictly(
    persons: DataFrame, shared: Sequence[str], further: Sequence[str] = ()
) -> DataFrame:
    """Aggregate like `roll_up`, but also group by `shared`, so conflicts produce duplicate ids.

    The `further` variables are not grouping keys and take their minimum non-null value.
    """
    return _aggregate_by_household(persons, splitting=shared, least=further)


def find_conflicts(
    persons: DataFrame, shared: Sequence[str] = tuple(HOUSEHOLD_LEVEL)
) -> DataFrame:
    """Return one row per household and shared variable with conflicting values.

    Null counts as a distinct value. Members with identical values are aggregated into one variant
    before the shuffle, and only households with multiple variants are unpivoted.
    """
    variants = persons.groupBy(*FILE_HOUSEHOLD_KEY, *shared).agg(
        F.count("*").alias("members")
    )
    # Use a struct as the join key so that null ids still match.
    variants = variants.withColumn("household", F.struct(*FILE_HOUSEHOLD_KEY))
    conflicting = (
        variants.groupBy("household")
        .agg((F.max("members") < F.sum("members")).alias("divided"))
        .where("divided")
    )
    string_columns = [F.col(name).cast("string").alias(name) for name in shared]
    member_count = F.sum("members").alias("members")
    return (
        join_aggregated(variants, conflicting, "household", "left_semi")
        .unpivot(["filename", "hhid", "members"], string_columns, "variable", "value")
        .groupBy("filename", "hhid", "variable", "value")
        .agg(member_count)
        .groupBy("filename", "hhid", "variable")
        .agg(F.count("*").alias("n_values"), member_count)
        .where(F.col("n_values") > 1)
    )
