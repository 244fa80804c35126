"""Queries that run individual pipeline steps in isolation, for tracing data lineage."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthgrid.functions import money, names, recodes
from hearthgrid.operators import (
    catalog,
    gates,
    households,
    interviews,
    persons,
    schema,
    worklist,
)
from hearthgrid.plans import locations, weather
from hearthgrid.plans.analysis import load_priced_persons
from hearthgrid.plans.households import COUNTRY_NAMES
from hearthgrid.queries.jobs import create_scratch_destinations
from hearthgrid.queries.surveys import PERSON_ID, select_person_variables
from hearthgrid.sources import files
from hearthgrid.sources.csv_tables import CsvTable
from hearthgrid.sources.datasets import (
    DATASET_COLUMN,
    DatasetFolder,
    repartition_by_dataset,
)
from hearthgrid.sources.scratch import new_scratch_path
from hearthgrid.sources.tables import Inputs
from hearthgrid.variables import (
    ALIASES,
    HOUSEHOLD_KEY,
    HOUSEHOLD_LEVEL,
    REQUIRED,
    SURVEY_KEY,
)


def _load_persons(spark: SparkSession, folder: str) -> DataFrame:
    return persons.harmonize(Inputs(spark, folder).persons)


def _load_household_columns(
    spark: SparkSession, folder: str, columns: Iterable[str]
) -> DataFrame:
    return households.roll_up(_load_persons(spark, folder)).select(
        "filename", "hhid", *columns
    )


def _load_module_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return files.build_module_manifest(Inputs(spark, folder).module_files)


def scan_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Read the precomputed monthly weather archive unchanged."""
    return Inputs(spark, folder).weather_monthly


def write_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export household interviews to CSV and read them back."""
    interviews_df = interviews.get_earliest_interviews(
        Inputs(spark, folder).household_spatial
    )
    csv_table = CsvTable(
        spark, new_scratch_path(spark, "interviews"), interviews_df.schema
    )
    csv_table.write(interviews_df)
    return csv_table.read()


def write_survey_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Write all cell rows as one Parquet dataset per survey and read them back."""
    cells = Inputs(spark, folder).location_cells.withColumn(
        DATASET_COLUMN, names.survey_dataset_name("_h3")
    )
    datasets = DatasetFolder(spark, new_scratch_path(spark, "cells"))
    datasets.replace(repartition_by_dataset(cells))
    return datasets.read(cells.schema)


def publish_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all surveys' cells, registered or not, to two destinations and return the report."""
    inputs = Inputs(spark, folder)
    surveys = inputs.location_cells.select(SURVEY_KEY).distinct()
    return locations.publish_cells(inputs, surveys, create_scratch_destinations(spark))


def select_by_role(spark: SparkSession, folder: str) -> DataFrame:
    """Select the person variables that the catalog marks as interaction terms."""
    inputs = Inputs(spark, folder)
    persons_df = persons.with_outcomes(
        _load_persons(spark, folder), inputs.price_factors
    )
    return catalog.select_by_role(
        persons_df, inputs.variable_catalog, "interact", PERSON_ID
    )


def pad_missing_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Add missing standard variables to the raw person records as null columns."""
    return schema.pad_missing_columns(
        Inputs(spark, folder).persons, persons.STANDARD_TYPES
    )


def coalesce_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Coalesce raw person columns with their aliases."""
    return schema.coalesce_aliases(Inputs(spark, folder).persons).select(
        *PERSON_ID, *ALIASES
    )


def normalize_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize the household IDs of spatial rows to strings."""
    return schema.normalize_ids(Inputs(spark, folder).household_spatial)


def drop_by_suffix(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the area measure variants from the spatial rows by column suffix."""
    spatial = Inputs(spark, folder).household_spatial
    return schema.drop_by_suffix(spatial, interviews.VARIANT_SUFFIXES)


def conform_to_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Select, order and cast the spatial columns to match the catalog schema."""
    inputs = Inputs(spark, folder)
    types = catalog.get_variable_types(inputs.variable_catalog)
    return schema.conform_to_catalog(inputs.household_spatial, types)


def drop_empty_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the harmonized person columns that are empty in every file."""
    return schema.drop_empty_columns(_load_persons(spark, folder))


def lookup_country_name(spark: SparkSession, folder: str) -> DataFrame:
    """Return each spatial row's household key and country name."""
    inputs = Inputs(spark, folder)
    household_keys = inputs.household_spatial.select(HOUSEHOLD_KEY)
    return worklist.lookup_country_name(household_keys, inputs.price_factors)


def override_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each spatial row's household key with the published manifest's country name."""
    return schema.override_labels(lookup_country_name(spark, folder), COUNTRY_NAMES)


def filter_complete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return welfare, weight and urban status for persons who have all three."""
    return _load_persons(spark, folder).select(*PERSON_ID, *REQUIRED)


def file_size_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each delivered module is below the 500 MiB limit for in-memory readers."""
    within_limit = files.within_size_limit(weather.WHOLE_FILE_READER_BYTES)
    return _load_module_manifest(spark, folder).withColumn("within_limit", within_limit)


def exclude_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Filter out the cell rows of countries excluded from shape generation."""
    cells = Inputs(spark, folder).location_cells
    return locations.exclude_countries(cells, locations.COUNTRIES_WITHOUT_SHAPES)


def labor_status_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each person was employed, unemployed or inactive in the last week and year."""
    return select_person_variables(
        _load_persons(spark, folder),
        recodes.recall_period_flags(recodes.labor_status_flags),
    )


def self_employment_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each person was self-employed in the last week and year."""
    return select_person_variables(
        _load_persons(spark, folder),
        recodes.recall_period_flags(recodes.self_employment_flags),
    )


def sector_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag each person's employment sector in the last week and year."""
    return select_person_variables(
        _load_persons(spark, folder), recodes.recall_period_flags(recodes.sector_flags)
    )


def cooking_fuel_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each person's household cooks with a solid fuel."""
    return select_person_variables(
        _load_persons(spark, folder), recodes.cooking_fuel_flag()
    )


def internet_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each person's household has internet access."""
    return select_person_variables(
        _load_persons(spark, folder), recodes.internet_flag()
    )


def tenure_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each person's household owns or rents its dwelling."""
    return select_person_variables(_load_persons(spark, folder), recodes.tenure_flags())


def finished_material_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each person's roof, walls and floor are made of finished materials."""
    return select_person_variables(
        _load_persons(spark, folder), recodes.finished_material_flags()
    )


def price_data_level(spark: SparkSession, folder: str) -> DataFrame:
    """Determine whether rural, urban or national prices apply to each person."""
    return select_person_variables(
        _load_persons(spark, folder), {"datalevel": persons.price_data_level()}
    )


def join_price_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each person's country name and price conversion factors."""
    persons_df = load_priced_persons(Inputs(spark, folder))
    return persons_df.select(*PERSON_ID, "countryname", *money.PRICE_FACTORS)


def welfare_ppp(spark: SparkSession, folder: str) -> DataFrame:
    """Return each person's daily welfare in PPP dollars for the three base years."""
    welfare_columns = (f"welf_ppp_{year}" for year in money.BASE_YEARS)
    return load_priced_persons(Inputs(spark, folder)).select(
        *PERSON_ID, *welfare_columns
    )


def welfare_lcu(spark: SparkSession, folder: str) -> DataFrame:
    """Return each person's daily welfare in constant local currency for the three base years."""
    welfare_columns = (f"welf_lcu_{year}" for year in money.BASE_YEARS)
    return load_priced_persons(Inputs(spark, folder)).select(
        *PERSON_ID, *welfare_columns
    )


def poverty_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each person is below each of the nine poverty lines."""
    return select_person_variables(
        load_priced_persons(Inputs(spark, folder)), money.poverty_flags()
    )


def wages_per_capita(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each person's daily wages per household member."""
    return select_person_variables(
        load_priced_persons(Inputs(spark, folder)), money.wages_per_capita()
    )


def labor_income_per_capita(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each person's daily labor income per household member."""
    return select_person_variables(
        load_priced_persons(Inputs(spark, folder)), money.labor_income_per_capita()
    )


def household_mean_welfare(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean welfare of each household's members."""
    return _load_household_columns(spark, folder, ["welfare"])


def household_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Sum weight, wages and labor income by household."""
    return _load_household_columns(spark, folder, households.SUM_COLUMNS)


def household_any_asset(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether any member of each household has a mobile phone."""
    return _load_household_columns(spark, folder, ["cellphone"])


def household_adult_max(spark: SparkSession, folder: str) -> DataFrame:
    """Return the maximum literacy and education level among each household's adults."""
    return _load_household_columns(spark, folder, households.ADULT_MAX_COLUMNS)


def household_adult_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean years of schooling of each household's adults."""
    return _load_household_columns(spark, folder, ["educy"])


def dependency_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Return each household's ratio of children and elderly to working-age members."""
    return _load_household_columns(spark, folder, ["depend"])


def household_head(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sex and employment variables of each household head."""
    return _load_household_columns(spark, folder, households.HEAD_COLUMNS)


def join_household_spatial(spark: SparkSession, folder: str) -> DataFrame:
    """Join each aggregated household to its location, interview date and clinic travel time."""
    households_df = _load_household_columns(spark, folder, [*SURVEY_KEY, "urban"])
    joined_df = interviews.attach_spatial(
        households_df, Inputs(spark, folder).household_spatial
    )
    return joined_df.select(
        *households_df.columns, "loc_id", "int_date", "ttime_health"
    )


def join_location_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Join the shapes of every survey, registered or not, to their interview dates."""
    inputs = Inputs(spark, folder)
    return locations.build_dated_shapes(
        inputs, inputs.location_cells.select(SURVEY_KEY).distinct()
    )


def interview_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return each spatial row's interview date and the date parts it is derived from."""
    interviews_df = interviews.with_interview_dates(
        Inputs(spark, folder).household_spatial
    )
    return interviews_df.select(*HOUSEHOLD_KEY, *interviews.DATE_PARTS, "int_date")


def interview_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return each spatial row's interview month, the join key for monthly weather."""
    interviews_df = interviews.with_interview_dates(
        Inputs(spark, folder).household_spatial
    )
    return interviews_df.select(*HOUSEHOLD_KEY, "timestamp")


def check_missing_welfare_share(spark: SparkSession, folder: str) -> DataFrame:
    """Check that welfare is populated in at least half of each person file's rows."""
    return gates.check_missing_share(Inputs(spark, folder).persons, "welfare")


def check_unique_household_key(spark: SparkSession, folder: str) -> DataFrame:
    """Check that household IDs stay unique per file when grouped by household-level variables."""
    households_df = households.roll_up_strictly(
        _load_persons(spark, folder), HOUSEHOLD_LEVEL
    )
    return gates.check_unique_key(households_df, "hhid")


def parse_dataset_names(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the name of each ingested person file into its components."""
    filenames = Inputs(spark, folder).persons.select("filename").distinct()
    return filenames.withColumns(names.parse_module_name(F.col("filename")))


def build_dataset_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return each delivered module's target dataset names and required spatial file name."""
    return _load_module_manifest(spark, folder).select(
        "path",
        names.survey_dataset_name().alias("households"),
        names.survey_dataset_name("_H3").alias("cells"),
        names.survey_dataset_name("_LOC").alias("shapes"),
        names.weather_dataset_name().alias("weather"),
        names.module_file_name(F.col("stem"), names.SPATIAL_MODULE).alias(
            "spatial_file"
        ),
    )


def latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest delivered version of each survey's full person module, including ties."""
    full_modules = _load_module_manifest(spark, folder).where(
        F.col("module") == names.FULL_PERSON_MODULE
    )
    versions = full_modules.select(
        *SURVEY_KEY, "vermast", "veralt", F.col("path").alias("filename")
    )
    return worklist.filter_latest_version(versions)


def sort_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest delivered versions, numbered and sorted in processing order."""
    preferred_files = worklist.select_preferred_file(latest_version(spark, folder))
    return worklist.with_work_order(preferred_files).orderBy("work_order")


def skip_registered_surveys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the spatial files of unregistered surveys, with their row counts."""
    inputs = Inputs(spark, folder)
    by_file = inputs.household_spatial.groupBy(*SURVEY_KEY, "filename")
    row_counts = by_file.agg(F.count("*").alias("n_rows"))
    flagged_df = worklist.mark_registered(row_counts, inputs.survey_registry)
    return flagged_df.where(~F.col("registered")).drop("registered")


def distinct_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct countries that have geocoded households."""
    return weather.get_surveyed_countries(Inputs(spark, folder).household_spatial)


def weather_for_surveyed(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly weather for the countries in the registry, regardless of file size."""
    inputs = Inputs(spark, folder)
    countries = weather.get_surveyed_countries(inputs.survey_registry)
    return inputs.weather_monthly.join(countries, "code", "left_semi")
