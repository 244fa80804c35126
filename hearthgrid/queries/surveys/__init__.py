"""Survey preparation queries: work list, derived variables and data quality checks."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession

from hearthgrid.functions import money, recodes
from hearthgrid.operators import (
    audits,
    catalog,
    gates,
    households,
    interviews,
    schema,
    worklist,
)
from hearthgrid.operators.persons import harmonize, with_outcomes, with_welfare
from hearthgrid.plans.analysis import load_priced_persons
from hearthgrid.sources.csv_tables import CsvTable
from hearthgrid.sources.scratch import new_scratch_path
from hearthgrid.sources.tables import SCHEMAS, Inputs
from hearthgrid.variables import SURVEY_KEY

PERSON_ID = ["filename", "hhid", "pid"]


def select_person_variables(
    persons: DataFrame, derived_columns: Mapping[str, Column]
) -> DataFrame:
    """Select the person ID columns and the given derived columns."""
    return persons.select(
        *PERSON_ID, *(expr.alias(name) for name, expr in derived_columns.items())
    )


def _build_work_list(inputs: Inputs) -> DataFrame:
    return worklist.build_work_list(
        inputs.file_catalog, inputs.price_factors, inputs.survey_registry
    )


def survey_work_list(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest geocoded version of each survey and whether it is already registered."""
    return worklist.with_work_order(_build_work_list(Inputs(spark, folder)))


def resolve_survey_modules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each survey's spatial, person and cell source files, with their row counts."""
    inputs = Inputs(spark, folder)
    resolved_df = worklist.resolve_modules(
        _build_work_list(inputs),
        inputs.persons,
        inputs.household_spatial,
        inputs.location_cells,
    )
    modules = ("spatial", "person", "cell")
    columns = (
        f"{module}_{suffix}" for suffix in ("file", "rows") for module in modules
    )
    return resolved_df.select(*SURVEY_KEY, *columns)


def catalog_role_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the catalog through CSV and return the ordered variables for each role."""
    csv_table = CsvTable(
        spark, new_scratch_path(spark, "variable_list"), SCHEMAS["variable_catalog"]
    )
    csv_table.write(Inputs(spark, folder).variable_catalog, for_spreadsheets=True)
    return catalog.explode_roles(csv_table.read())


def survey_column_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute column completeness per person file to show which variables are populated."""
    return schema.compute_column_completeness(
        Inputs(spark, folder).persons, ["filename"]
    )


def harmonize_persons(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize person column names and drop rows missing welfare, weight or urban status."""
    return harmonize(Inputs(spark, folder).persons).select(
        *("filename", *SURVEY_KEY, "survname", "hhid", "pid", "subnatid1", "subnatid3"),
        *("hhsize", "weight", "welfare", "urban", "piped"),
    )


def education_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag each person's educational attainment under both the dataset and corrected thresholds."""
    thresholds = recodes.EDUCATION_THRESHOLDS | recodes.CORRECTED_EDUCATION_THRESHOLDS
    return select_person_variables(
        harmonize(Inputs(spark, folder).persons), recodes.education_flags(thresholds)
    )


def labor_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag each person's labor status, self-employment and sector for the last week and year."""
    return select_person_variables(
        harmonize(Inputs(spark, folder).persons), recodes.labor_flags()
    )


def dwelling_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag each person's cooking fuel, internet access, tenure and building materials."""
    flags = recodes.dwelling_flags() | recodes.finished_material_flags()
    return select_person_variables(harmonize(Inputs(spark, folder).persons), flags)


def person_welfare(spark: SparkSession, folder: str) -> DataFrame:
    """Return each person's price factors, daily welfare and flags for the nine poverty lines."""
    return load_priced_persons(Inputs(spark, folder)).select(
        *("filename", *SURVEY_KEY, "hhid", "pid", "weight", "datalevel", "countryname"),
        *money.PRICE_FACTORS,
        *money.daily_welfare(),
        *money.poverty_flags(),
    )


def person_earnings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each person's daily wages and labor income per household member."""
    earnings = money.wages_per_capita() | money.labor_income_per_capita()
    return select_person_variables(load_priced_persons(Inputs(spark, folder)), earnings)


def join_person_spatial(spark: SparkSession, folder: str) -> DataFrame:
    """Join each person to their household's location, area measures and interview date."""
    inputs = Inputs(spark, folder)
    return interviews.attach_spatial(
        harmonize(inputs.persons), inputs.household_spatial
    ).select(
        *(
            "filename",
            *SURVEY_KEY,
            "survname",
            "hhid",
            "pid",
            "urban",
            "loc_id",
            "loc_type",
        ),
        *(*interviews.DATE_PARTS, "int_date", "timestamp"),
        *("ttime_health", "pop_road_2km", "nam_1", "adm1cd_c", "adm2cd_c"),
    )


def household_interviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return each household's earliest interview date and location, used to join weather data."""
    return interviews.get_earliest_interviews(Inputs(spark, folder).household_spatial)


def fieldwork_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly distribution of each survey's interviews, to assess seasonal coverage."""
    return interviews.fieldwork_calendar(household_interviews(spark, folder))


def household_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate persons by household: welfare, income, education, dependency and head variables."""
    return households.roll_up(harmonize(Inputs(spark, folder).persons)).select(
        *("filename", "hhid", *SURVEY_KEY, "survname", "urban", "hhsize"),
        *households.AGGREGATED_COLUMNS,
        *households.HEAD_COLUMNS,
    )


def household_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Derive daily welfare, poverty, earnings and flags from the household aggregates."""
    inputs = Inputs(spark, folder)
    households_df = households.roll_up(harmonize(inputs.persons))
    outcomes = with_outcomes(households_df, inputs.price_factors)
    input_columns = {
        *households_df.columns,
        "datalevel",
        "countryname",
        *money.PRICE_FACTORS,
    }
    derived_columns = [name for name in outcomes.columns if name not in input_columns]
    return outcomes.select(
        "filename", "hhid", *SURVEY_KEY, "countryname", "weight", *derived_columns
    )


def household_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find households whose members have conflicting household-level values, by variable."""
    return households.find_conflicts(harmonize(Inputs(spark, folder).persons))


def check_interview_month(spark: SparkSession, folder: str) -> DataFrame:
    """Check that the interview month is populated in at least half of each spatial file's rows."""
    return gates.check_missing_share(
        Inputs(spark, folder).household_spatial, "int_month"
    )


def check_unique_person_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Check that person IDs are unique within each person file."""
    return gates.check_unique_key(harmonize(Inputs(spark, folder).persons), "pid")


def gate_poverty_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each file's person and household $3.00 poverty rates against the published rate."""
    inputs = Inputs(spark, folder)
    households_df = with_welfare(
        households.roll_up(harmonize(inputs.persons)), inputs.price_factors
    )
    return gates.check_poverty_rate(
        load_priced_persons(inputs), households_df, inputs.published_rates
    )


def module_link_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Audit each survey's join coverage from household to location, cell, boundary and weather."""
    inputs = Inputs(spark, folder)
    return audits.audit_join_coverage(
        inputs.persons,
        inputs.household_spatial,
        inputs.location_cells,
        inputs.grid_cells,
        inputs.weather_monthly,
    )
