"""Household roll-up, data quality checks and version selection."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hearthgrid.operators import gates, households, poverty, worklist
from hearthgrid.operators.persons import harmonize, with_outcomes, with_welfare
from hearthgrid.queries.surveys import household_outcomes
from hearthgrid.sources.tables import create_local_df
from hearthgrid.variables import HOUSEHOLD_LEVEL
from tests.builders import table
from tests.compare import assert_rows


def members(spark, rows):
    return harmonize(table(spark, "persons", rows))


def test_household_outcomes_match_hand_computed_values(spark):
    input_columns = (
        "pid",
        "relationharm",
        "age",
        "male",
        "educat7",
        "educy",
        "t_wage_total",
    )
    family = [
        ("a1", 2, 38, 0, 3, 6, None),
        ("a2", 1, 40, 1, 5, 12, 7300),
        ("a3", 3, 14, 0, 7, 8, None),
        ("a4", 4, 65, 0, None, None, None),
    ]
    rows = [
        dict(zip(input_columns, member)) | {"hhsize": 4, "weight": 10}
        for member in family
    ]
    elder = dict(zip(input_columns, ("b1", 2, 70, 0, 1, 0, None)))
    elder |= {"hhid": 2, "hhsize": 1, "weight": 20, "welfare": 2920}
    persons_df = members(spark, [*rows, elder])
    prices_df = table(spark, "price_factors", [{}])
    outcomes_df = with_outcomes(households.roll_up(persons_df), prices_df)
    output_columns = [
        "weight",
        "educat7",
        "educy",
        "depend",
        "male",
        "poor_300ln",
        "wages_ppp_2021",
    ]
    assert_rows(
        outcomes_df.select(output_columns),
        [(40.0, 5, 9.0, 1.0, 1, 0, 1.25), (20.0, 1, 0.0, None, None, 1, None)],
    )
    for welfare_df in (outcomes_df, with_welfare(persons_df, prices_df)):
        assert_rows(
            poverty.compute_headcount_ratios(welfare_df).select("rate_300"), [(1 / 3,)]
        )


def test_head_attributes_come_from_a_single_record(spark):
    heads = [
        {"hhid": 1, "pid": "9", "male": 1, "lstatus": 1},
        {"hhid": 1, "pid": "10", "male": None, "lstatus": 2},
        {"hhid": 1, "pid": None, "male": 0, "lstatus": 3},
        {"hhid": None, "pid": "1", "male": None, "lstatus": 1},
        {"hhid": None, "pid": "1", "male": 1, "lstatus": 3},
    ]
    households_df = households.roll_up(
        members(spark, [head | {"relationharm": 1} for head in heads])
    )
    assert_rows(
        households_df.select("hhid", "male", "lstatus"), [("1", None, 2), (None, 1, 3)]
    )


@pytest.mark.parametrize("roll_up", [households.roll_up, households.roll_up_strictly])
def test_roll_up_scales_partitions_with_input_and_sorts_only_after_shuffle(
    spark, monkeypatch, roll_up
):
    monkeypatch.setattr(households, "MEMBERS_PER_TASK", 10, raising=False)
    households_df = roll_up(
        members(spark, [{"hhid": i // 3} for i in range(300)]), HOUSEHOLD_LEVEL
    )
    plan = households_df._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan.partition("Exchange")[2]
    assert households_df.rdd.getNumPartitions() >= 30
    assert_rows(
        households_df.select("hhid", "members"), [(str(i), 3) for i in range(100)]
    )


def test_skewed_null_keys_are_partially_aggregated_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(households, "MEMBERS_PER_TASK", 10)
    households_df = households.roll_up(
        members(spark, [{"hhid": None}] * 40 + [{"hhid": 1}] * 2)
    )
    plan = households_df._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan.rpartition("Exchange")[2]
    assert_rows(households_df.select("hhid", "members"), [(None, 40), ("1", 2)])


def test_household_outcomes_does_not_sort_persons_before_shuffle(spark, folder):
    plan = (
        household_outcomes(spark, folder)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    plan_parts = plan.partition("persons.parquet")[0].rpartition(
        "Exchange hashpartitioning"
    )
    assert plan_parts[1] and "Sort" not in plan_parts[2]


def test_null_counts_as_a_value_in_conflicts(spark):
    rows = [
        *({"hhid": None, "tv": tv} for tv in (1, 1, None)),
        *({"hhid": 1, "strata": strata} for strata in ("a", "a ", "A")),
        *({"hhid": 2, "welfare": welfare} for welfare in (1, 2)),
    ]
    persons_df = members(spark, rows)
    conflicts_df = households.find_conflicts(persons_df).drop("filename")
    assert_rows(conflicts_df, [(None, "tv", 2, 3), ("1", "strata", 3, 3)])
    households_df = households.roll_up_strictly(persons_df, HOUSEHOLD_LEVEL)
    assert_rows(households_df.groupBy("hhid").count(), [(None, 2), ("1", 3), ("2", 1)])


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.none() | st.integers(1, 4), st.integers(1, 9)), min_size=1)
)
def test_roll_up_preserves_population_and_poverty_rates(spark, people):
    rows = [
        {"hhid": hhid, "weight": w, "welfare": 1700 * (hhid or 5)} for hhid, w in people
    ]
    persons_df = members(spark, rows)
    prices_df = table(spark, "price_factors", [{}])
    person_rates_df, household_rates_df = (
        poverty.compute_headcount_ratios(with_welfare(df, prices_df)).drop("n_persons")
        for df in (persons_df, households.roll_up(persons_df.repartition(3)))
    )
    assert_rows(household_rates_df, [tuple(person_rates_df.first())])


def test_missing_share_check_allows_up_to_half_of_months_missing(spark):
    months = {"half": [None, 13], "most": [None, None, 1]}
    rows = [
        {"filename": name, "int_month": m}
        for name, values in months.items()
        for m in values
    ]
    result_df = gates.check_missing_share(
        table(spark, "household_spatial", rows), "int_month"
    )
    assert_rows(
        result_df.select("filename", "passed"), [("half", True), ("most", False)]
    )


def test_unique_key_check_allows_at_most_one_null(spark):
    pids = {"one": [None, "a", "A"], "two": [None, None]}
    rows = [
        {"filename": name, "pid": pid}
        for name, values in pids.items()
        for pid in values
    ]
    result_df = gates.check_unique_key(members(spark, rows), "pid")
    assert_rows(result_df, [("one", 3, 3, 0, 1, True), ("two", 2, 1, 1, 2, False)])


@pytest.mark.parametrize(
    ("rate", "published", "passes"),
    [
        (0.26, 0.34, True),
        (0.249, 0.251, False),
        (0.25, 0.2, True),
        (None, 0.2, False),
        (None, None, True),
    ],
)
def test_rates_are_compared_after_rounding(spark, rate, published, passes):
    rates_df = create_local_df(
        spark, [(rate, published)], "rate double, published double"
    )
    assert_rows(rates_df.select(gates.matches_published("rate")), [(passes,)])


def test_blank_strings_are_not_conversion_failures(spark):
    rows = [
        ("good", " 4 "),
        ("good", "  "),
        ("good", None),
        ("bad", "many"),
        ("bad", "1"),
    ]
    df = create_local_df(spark, rows, "filename string, rooms string")
    result_df = gates.check_convertible(df, {"rooms": "int"})
    assert_rows(result_df, [("good", 0, True), ("bad", 1, False)])


def test_versions_are_compared_as_uppercase_strings(spark):
    versions = {
        "a": ("V10", "V9"),
        "c": ("v9", "V2"),
        "b": ("V9", "v2"),
        "d": ("V9", "V1"),
    }
    rows = [
        {"filename": n, "vermast": m, "veralt": a} for n, (m, a) in versions.items()
    ]
    invalid_rows = [{"vermast": "V99", "veralt": None}, {"code": None}]
    files_df = table(spark, "file_catalog", [*rows, *rows, *invalid_rows])
    assert_rows(
        worklist.filter_latest_version(files_df).select("filename"),
        [("b",), ("c",)] * 2,
    )
    assert_rows(worklist.select_preferred_file(files_df).select("filename"), [("b",)])
    assert_rows(
        worklist.select_preferred_file(files_df, F.desc("filename")).select("filename"),
        [("c",)],
    )
