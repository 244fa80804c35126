"""Person modules: harmonize their variables, join prices and derive outcomes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthgrid.functions import money, recodes
from hearthgrid.functions.stats import all_not_null
from hearthgrid.operators.schema import (
    any_conversion_fails,
    coalesce_aliases,
    convert_columns,
    pad_missing_columns,
)
from hearthgrid.sources.tables import get_declared_types
from hearthgrid.variables import CAST_FAILURES, REQUIRED, SURVEY_KEY

# Standard variables missing from the declared schema, plus `hhid`, which is harmonized to string.
STANDARD_TYPES = {"hhid": "string", "subnatid3": "string", "piped": "int"}
# Interview dates come from the spatial module; those in person modules are ignored.
UNUSED_DATE_PARTS = ("int_year", "int_month")

# These countries have rural (0) and urban (1) prices; all others have national ones.
SUBNATIONAL_PRICE_CODES = ("CHN", "IND")
NATIONAL_PRICE_LEVEL = 2
PRICE_KEY = [*SURVEY_KEY, "survname", "datalevel"]


def standardize(persons: DataFrame) -> DataFrame:
    """Ensure every standard variable exists with its standard name and type, keeping all rows."""
    expected_types = get_declared_types("persons") | STANDARD_TYPES
    return coalesce_aliases(
        pad_missing_columns(convert_columns(persons, expected_types), expected_types)
    )


def find_files_with_cast_errors(persons: DataFrame) -> DataFrame:
    """Return files with cast failures in `standardize` or at ingestion, flagged `lost_values`."""
    expected_types = get_declared_types("persons") | STANDARD_TYPES
    cast_failed = any_conversion_fails(persons.drop(*UNUSED_DATE_PARTS), expected_types)
    if CAST_FAILURES in persons.columns:
        cast_failed |= F.col(CAST_FAILURES) > 0
    return (
        persons.where(cast_failed)
        .select("filename", F.lit(True).alias("lost_values"))
        .distinct()
    )


def is_complete() -> Column:
    """Check that welfare, weight and urban status are all non-null."""
    return all_not_null(*REQUIRED)


def harmonize(persons: DataFrame) -> DataFrame:
    """Standardize person records and keep those with the fields needed for prices and weighting."""
    return standardize(persons).where(is_complete())


def price_data_level() -> Column:
    """Return the price data level (rural, urban or national) for a person or household."""
    has_subnational_prices = F.col("code").isin(*SUBNATIONAL_PRICE_CODES)
    return F.when(has_subnational_prices, F.col("urban")).otherwise(
        NATIONAL_PRICE_LEVEL
    )


def project_price_factors(prices: DataFrame) -> DataFrame:
    """Select the join key, country name and conversion factors from the price table."""
    return prices.select(*PRICE_KEY, "countryname", *money.PRICE_FACTORS)


def join_price_factors(df: DataFrame, prices: DataFrame) -> DataFrame:
    """Left join the country name and conversion factors, replacing any already in the module.

    Rows without matching prices are kept, with nulls in those columns.
    """
    base_df = df.drop("countryname", *money.PRICE_FACTORS)
    keyed_df = base_df.withColumn("datalevel", price_data_level())
    return keyed_df.join(project_price_factors(prices), PRICE_KEY, "left")


def with_welfare(df: DataFrame, prices: DataFrame) -> DataFrame:
    """Add price factors, daily welfare and poverty flags to harmonized persons or households."""
    joined_df = join_price_factors(df, prices)
    return joined_df.withColumns(money.daily_welfare()).withColumns(
        money.poverty_flags()
    )


def with_outcomes(df: DataFrame, prices: DataFrame) -> DataFrame:
    """Add every derived variable of the prepared datasets to harmonized persons or households."""
    return with_welfare(df, prices).withColumns(
        money.wages_per_capita()
        | money.labor_income_per_capita()
        | recodes.education_flags()
        | recodes.labor_flags()
        | recodes.dwelling_flags()
    )
