"""Test harmonization, casting and recoding with boundary values and nulls."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from hearthgrid.functions import recodes
from hearthgrid.functions.casts import convert
from hearthgrid.operators import catalog, interviews, schema
from hearthgrid.operators.persons import harmonize, with_outcomes, with_welfare
from hearthgrid.queries import steps
from hearthgrid.sources.tables import create_local_df
from tests.builders import table
from tests.compare import assert_rows


@pytest.mark.parametrize(
    ("stored_as", "target", "cases"),
    [
        (
            "double",
            "string",
            {1e7 + 1: "10000001", 1e20: "1" + "0" * 20, 2.5: "2.5", None: None},
        ),
        (
            "double",
            "int",
            {2.5: 2, 3.5: 4, -2.7: -3, 2147483647.4: 2147483647, 2147483647.5: None},
        ),
        (
            "string",
            "double",
            {" 1.5 ": 1.5, "-.5": -0.5, "1,5": None, "": None, "NaN": None},
        ),
        (
            "string",
            "int",
            {"007": 7, "4.5": 4, "9+": None, "1d": None, "3000000000": None},
        ),
        ("bigint", "int", {5: 5, 2**40: None}),
        ("string", "date", {"2020-02-29": date(2020, 2, 29), "2021-02-29": None}),
    ],
)
def test_type_conversions(spark, stored_as, target, cases):
    df = create_local_df(spark, [(value,) for value in cases], f"value {stored_as}")
    converted_df = df.select("value", convert(F.col("value"), stored_as, target))
    assert_rows(converted_df, list(cases.items()))


def test_harmonize_coalesces_aliases_before_dropping_incomplete_rows(spark):
    persons = [
        {
            "pid": "alias",
            "code": None,
            "countrycode": "BBB",
            "weight": None,
            "weight_p": 7,
        },
        {
            "pid": "both",
            "countrycode": "BBB",
            "weight": 0,
            "subnatid1": "",
            "subnatid": "North",
        },
        {"pid": "no weight", "weight": None},
        {"pid": "no welfare", "welfare": None},
        {"pid": "no urban", "urban": None},
    ]
    valid_df = harmonize(table(spark, "persons", persons)).select(
        "pid", "code", "weight", "subnatid1"
    )
    assert_rows(valid_df, [("alias", "BBB", 7.0, None), ("both", "AAA", 0.0, "")])


def test_harmonize_handles_missing_columns_and_mismatched_types(spark):
    ddl = "countrycode string, hhid double, welfare string, weight_p float, urban float, x int"
    module_df = harmonize(
        create_local_df(spark, [("AAA", 12000000.0, " 10.5", 2.0, 1.0, 9)], ddl)
    )
    result_df = module_df.select(
        "code", "hhid", "welfare", "weight", "urban", "educat7", "x"
    )
    assert_rows(result_df, [("AAA", "12000000", 10.5, 2.0, 1, None, 9)])


def test_education_flags_use_any_non_null_scale(spark):
    persons = [
        {"pid": "none"},
        {"pid": "seven", "educat7": 3},
        {"pid": "four", "educat4": 4},
        {"pid": "mixed", "educat7": 1, "educat5": 5},
    ]
    flags = recodes.education_flags(
        recodes.EDUCATION_THRESHOLDS | recodes.CORRECTED_EDUCATION_THRESHOLDS
    )
    assert_rows(
        table(spark, "persons", persons).select("pid", *flags.values()),
        [
            ("none", None, None, None, None, None),
            ("seven", 1, 1, 0, 0, 0),
            ("four", 1, 0, 0, 1, 1),
            ("mixed", 1, 1, 1, 1, 1),
        ],
    )


@pytest.mark.parametrize(
    ("code", "flag", "cases"),
    [
        ("internet", "internet_access", {3: 1, 4: 0, 5: None, None: None}),
        ("cooksource", "solidcookfuel", {1: 1, 2: 0, 3: 1, None: None}),
        ("roof", "roof_finished", {30: 0, 31: 1, 39: 1, 40: 0, None: None}),
        ("industrycat4_year", "services_year", {3: 1, 4: 0, None: None}),
    ],
)
def test_flags_handle_boundary_values(spark, code, flag, cases):
    flags = (
        recodes.dwelling_flags()
        | recodes.finished_material_flags()
        | recodes.labor_flags()
    )
    persons_df = table(spark, "persons", [{code: value} for value in cases])
    assert_rows(persons_df.select(code, flags[flag]), list(cases.items()))


def test_price_join_uses_urban_status_only_for_countries_with_both_levels(spark):
    prices = [
        {},
        *(
            {"code": "IND", "datalevel": level, "cpi2021": 3 + level}
            for level in (0, 1)
        ),
    ]
    persons = [
        {"urban": 1},
        {"code": "IND"},
        {"code": "IND", "urban": 1},
        {"code": None},
    ]
    welfare_df = with_welfare(
        harmonize(table(spark, "persons", persons)),
        table(spark, "price_factors", prices),
    )
    assert_rows(
        welfare_df.select("code", "datalevel", "welf_ppp_2021", "poor_300ln"),
        [
            ("AAA", 2, 3.0, 0),
            ("IND", 0, 2.0, 1),
            ("IND", 1, 1.5, 1),
            (None, 2, None, None),
        ],
    )


def test_price_table_overrides_module_price_factors(spark):
    persons_df = harmonize(
        table(spark, "persons", [{}]).withColumn("cpi2021", F.lit(99.0))
    )
    welfare_df = with_welfare(persons_df, table(spark, "price_factors", [{}]))
    assert_rows(welfare_df.select("cpi2021", "welf_ppp_2021"), [(2.0, 3.0)])


def test_outcomes_are_null_for_zero_divisors_but_not_zero_amounts(spark):
    persons = [{"hhsize": 0, "t_wage_total": 9}, {"hhsize": 2, "t_wage_total": 0}]
    outcomes_df = with_outcomes(
        harmonize(table(spark, "persons", persons)),
        table(spark, "price_factors", [{"icp2011": 0}]),
    )
    assert_rows(
        outcomes_df.select(
            "hhsize", "wages_ppp_2021", "welf_ppp_2011", "poor_190ln", "welf_lcu_2011"
        ),
        [(0, None, None, None, 6.0), (2, 0.0, None, None, 6.0)],
    )


def test_interview_dates(spark):
    cases = {
        (2020, 2, None): date(2020, 2, 1),
        (2020, 2, 29): date(2020, 2, 29),
        (2021, 2, 29): None,
        (2020, 4, 0): None,
        (2020, 13, 1): None,
        (None, 1, 1): None,
        (2020, None, 1): None,
        (2**31 - 1, 1, -(2**31)): None,
    }
    rows = [dict(zip(interviews.DATE_PARTS, parts)) for parts in cases]
    result_df = interviews.with_interview_dates(table(spark, "household_spatial", rows))
    assert_rows(
        result_df.select(*interviews.DATE_PARTS, "int_date", "timestamp"),
        [(*parts, day, day and day.replace(day=1)) for parts, day in cases.items()],
    )


def test_spatial_join_takes_dates_from_spatial_module_and_urban_from_survey(spark):
    persons = [
        {"hhid": hhid, "int_year": 1999, "int_month": 1} for hhid in (1, 2, None)
    ]
    spatial = [{"urban": 1, "int_year": 2020, "int_month": month} for month in (5, 6)]
    joined_df = interviews.attach_spatial(
        harmonize(table(spark, "persons", persons)),
        table(spark, "household_spatial", [*spatial, {"hhid": None, "int_month": 7}]),
    )
    assert_rows(
        joined_df.select("hhid", "urban", "int_month"),
        [("1", 0, 5), ("1", 0, 6), ("2", 0, None), (None, 0, None)],
    )


def test_drop_empty_columns_treats_only_nulls_and_empty_strings_as_empty(spark):
    ddl = "nulls int, blank string, spaces string, zeros int"
    df = create_local_df(spark, [(None, "", " ", 0), (None, None, None, None)], ddl)
    assert schema.drop_empty_columns(df).columns == ["spaces", "zeros"]


def test_conform_to_catalog_orders_and_casts_columns_and_preserves_keys(spark):
    df = create_local_df(
        spark, [("p", 2.5, 1, "x")], "pid string, b double, a int, stray string"
    )
    conformed_df = schema.conform_to_catalog(
        df, {"a": "string", "c": "int", "b": "int"}, ["pid"]
    )
    assert conformed_df.dtypes == [("pid", "string"), ("a", "string"), ("b", "int")]
    assert_rows(conformed_df, [("p", "1", 2)])


def test_unknown_catalog_type_raises(spark):
    catalog_df = table(
        spark, "variable_catalog", [{"name": "x", "pos": 1, "type": "complex"}]
    )
    with pytest.raises(ValueError, match="no known type"):
        catalog.get_variable_types(catalog_df)


def test_steps_with_data_dependent_schemas(spark, folder, inputs, database):
    catalog_names = database.sql(
        "SELECT name FROM variable_catalog WHERE interact = 1 ORDER BY pos"
    )
    available_cols = with_outcomes(
        harmonize(inputs.persons), inputs.price_factors
    ).columns
    interaction_cols = [
        name for (name,) in catalog_names.fetchall() if name in available_cols
    ]
    assert (
        interaction_cols
        and steps.select_by_role(spark, folder).columns[3:] == interaction_cols
    )

    pruned_df = steps.drop_empty_columns(spark, folder)
    assert set(harmonize(inputs.persons).columns) - set(pruned_df.columns) == {
        "subnatid3",
        "piped",
    }
