"""Tests for the physical plan properties that determine whether a query scales on a large cluster."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from hearthgrid.operators.interviews import get_earliest_interviews
from hearthgrid.operators.joins import salted_left_join, join_aggregated
from hearthgrid.plans.screening import screen_surveys
from hearthgrid.queries import discover_queries
from hearthgrid.sources.scratch import materialize
from tests.builders import table
from tests.compare import assert_same_table


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def largest_task_share(df: DataFrame) -> float:
    partition_sizes = [
        n_rows for _, n_rows in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def max_sort_rows(df: DataFrame) -> int:
    """Return the maximum number of rows sorted by a single task. AQE must be disabled."""
    nodes = [df._jdf.queryExecution().executedPlan()]
    partition_sizes = []
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Sort":
            partition_sizes += map(
                len, node.child().execute().toJavaRDD().glom().collect()
            )
    return max(partition_sizes)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf[key] = spark.conf.get(key, None)
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("person_welfare", 0),
        ("poverty_headcount", 1),
        ("household_outcomes", 1),
        ("monthly_max_5day_rain", 2),
        ("drought_spells", 1),
        ("spei6", 1),
    ],
)
def test_queries_run_in_jvm_with_expected_shuffle_count(spark, folder, name, shuffles):
    plan = executed_plan(discover_queries()[name](spark, folder))
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert not re.search("Python|Pandas|Arrow|SinglePartition", plan)


def test_poverty_headcount_prunes_unused_columns(spark, folder, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plan = executed_plan(discover_queries()["poverty_headcount"](spark, folder))
    (scan,) = [line for line in plan.splitlines() if "persons.parquet" in line]
    assert "IsNotNull(welfare)" in scan
    assert scan.partition("ReadSchema")[2].count(",") + 1 == 8


@pytest.fixture
def skewed(spark, configure) -> DataFrame:
    """Return a DataFrame in which a third of the rows share one hot key.

    Lowers the session's broadcast and skew thresholds so that Spark treats the data as large.
    """
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "4k",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        }
    )
    return spark.range(300_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha1(string(id)) AS x"
    )


def test_join_aggregated_splits_hot_key_unlike_plain_join(skewed):
    counts_df = skewed.groupBy("key").agg(F.count("*").alias("n"))
    plain_df = skewed.join(counts_df, "key", "left")
    balanced_df = join_aggregated(skewed, counts_df, "key")
    assert_same_table(balanced_df.toArrow(), plain_df.toArrow())
    assert "skew=true" not in executed_plan(plain_df)
    assert "skew=true" in executed_plan(
        balanced_df
    ) and "RoundRobin" not in executed_plan(balanced_df)


def test_salted_left_join_splits_hot_key_on_right_side(spark, skewed, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    left_df = spark.range(5000).selectExpr("int(nullif(id div 2, 7)) AS key")
    plain_df = left_df.join(skewed, "key", "left")
    salted_df = salted_left_join(left_df, skewed, ["key"], 1000)
    assert_same_table(salted_df.toArrow(), plain_df.toArrow())
    assert largest_task_share(plain_df) > 0.9 and largest_task_share(salted_df) < 0.6


@pytest.mark.parametrize("name", ["spi6", "spei6"])
def test_drought_index_pushes_down_cell_filter(spark, folder, name):
    plan = executed_plan(
        discover_queries()[name](spark, folder).where("h3_5 = 'wanted'")
    )
    assert re.search(r"PushedFilters: \[[^]]*EqualTo\(h3_5,wanted\)", plan)


def test_location_wkt_scans_each_table_once(spark, folder):
    assert (
        executed_plan(discover_queries()["location_wkt"](spark, folder)).count(
            "FileScan"
        )
        == 2
    )


def test_survey_job_pushes_down_filename_filter(inputs, configure):
    configure({"spark.sql.maxMetadataStringLength": "9000"})
    screening = screen_surveys(inputs)
    plan = executed_plan(screening.persons(screening.accepted(), ""))
    (scan,) = [line for line in plan.splitlines() if "persons.parquet" in line]
    assert "In(filename" in scan.partition("PushedFilters")[2]


def test_persons_are_shuffled_once_for_spatial_join_and_write(
    inputs, configure, monkeypatch
):
    monkeypatch.setattr(
        "hearthgrid.plans.screening.PERSONS_PER_PART", 500, raising=False
    )
    screening = screen_surveys(inputs)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    prices_df = F.broadcast(inputs.price_factors)
    screening = replace(screening, inputs=inputs.replace(price_factors=prices_df))
    persons_df = screening.persons(screening.accepted(), "")
    plan = inputs.spark._jvm.PythonSQLUtils.explainString(
        persons_df._jdf.queryExecution(), "formatted"
    )
    assert len(re.findall(r"\) Exchange\nInput.*welfare#", plan)) == 1
    partition_stats_df = persons_df.groupBy(F.spark_partition_id()).agg(
        F.count_distinct("dataset"), F.count("*")
    )
    assert {
        (n_datasets, n_rows < 700)
        for _, n_datasets, n_rows in partition_stats_df.collect()
    } == {(1, True)}


def make_skewed_households(spark, hot_hhid: int | None) -> DataFrame:
    """Build one partition of synthetic persons: 400 sharing `hot_hhid`, plus 20 two-person households."""
    hhids = [hot_hhid] * 400 + [*range(1, 21)] * 2
    rows = [
        {
            "hhid": hhid,
            "pid": str(i),
            "welfare": 900 + i,
            "relationharm": 1,
            "lstatus": i % 3 + 1,
        }
        for i, hhid in enumerate(hhids)
    ]
    return table(spark, "persons", rows).coalesce(1)


@pytest.mark.parametrize("crowd_id", [None, 0])
def test_household_outcomes_sorts_hot_key_from_one_input_split_across_tasks(
    spark, tmp_path, configure, monkeypatch, crowd_id
):
    configure({"spark.sql.adaptive.enabled": "false"})
    make_skewed_households(spark, crowd_id).write.parquet(f"{tmp_path}/persons.parquet")
    table(spark, "price_factors", [{}]).write.parquet(
        f"{tmp_path}/price_factors.parquet"
    )
    outcomes_query = discover_queries()["household_outcomes"]
    expected = outcomes_query(spark, str(tmp_path)).toArrow()
    assert sorted(expected["weight"].to_pylist()) == [2] * 20 + [400]

    monkeypatch.setattr("hearthgrid.operators.households.MEMBERS_PER_TASK", 50)
    split_df = outcomes_query(spark, str(tmp_path))
    assert_same_table(split_df.toArrow(), expected)
    assert max_sort_rows(split_df) < 100
