"""Data quality checks for survey modules. Each reports pass or fail per file instead of raising."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthgrid.functions.money import HEADLINE_FLAG
from hearthgrid.functions.names import parse_survey_key
from hearthgrid.functions.stats import headcount
from hearthgrid.operators.schema import any_conversion_fails
from hearthgrid.variables import SURVEY_KEY

MAX_MISSING_SHARE = 0.5

# Decimal places to which a poverty rate must match the published rate: RATE_DIGITS for
# preparation, STRICT_RATE_DIGITS for publication.
RATE_DIGITS = 1
STRICT_RATE_DIGITS = 2


def check_missing_share(
    df: DataFrame, column: str, threshold: float = MAX_MISSING_SHARE
) -> DataFrame:
    """Fail files where the share of nulls in `column` is strictly greater than `threshold`."""
    return (
        df.groupBy("filename")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull(column)).alias("n_missing"),
        )
        .withColumn("missing_share", F.col("n_missing") / F.col("n_rows"))
        .withColumn("passed", F.col("missing_share") <= threshold)
    )


def check_unique_key(df: DataFrame, key: str) -> DataFrame:
    """Fail files with duplicate values of `key`. Repeated nulls also count as duplicates."""
    return (
        df.groupBy("filename", key)
        .agg(F.count("*").alias("copies"))
        .groupBy("filename")
        .agg(
            F.sum("copies").alias("n_rows"),
            F.count("*").alias(f"n_{key}s"),
            F.count_if(F.col("copies") > 1).alias("n_repeated"),
            F.max("copies").alias("max_copies"),
        )
        .withColumn("passed", F.col("n_repeated") == 0)
    )


def with_published_rate(files: DataFrame, published: DataFrame) -> DataFrame:
    """Add `published`, the external poverty rate for the survey parsed from the filename."""
    rates = published.select(*SURVEY_KEY, F.col("headcount").alias("published"))
    keyed_files = files.withColumns(parse_survey_key(F.col("filename")))
    return keyed_files.join(rates, SURVEY_KEY, "left").drop(*SURVEY_KEY)


def matches_published(rate_column: str, digits: int = RATE_DIGITS) -> Column:
    """Return true if there is no published rate, or if the rates match after half-even rounding."""
    rates_match = F.bround(rate_column, digits).eqNullSafe(
        F.bround("published", digits)
    )
    return F.isnull("published") | rates_match


def check_poverty_rate(
    persons: DataFrame, households: DataFrame, published: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Check each file's person and household poverty rates against the published rate.

    `persons` and `households` must already be price-adjusted. `extra_aggs` are computed over each
    file's persons in the same pass.
    """
    rate = headcount(HEADLINE_FLAG)
    person_rates = persons.groupBy("filename").agg(
        rate.alias("person_rate"), *extra_aggs
    )
    household_rates = households.groupBy("filename").agg(rate.alias("household_rate"))
    rates = person_rates.join(household_rates, "filename")
    return with_published_rate(rates, published).withColumns(
        {
            "person_passed": matches_published("person_rate"),
            "household_passed": matches_published("household_rate"),
            "strict_passed": matches_published("household_rate", STRICT_RATE_DIGITS),
        }
    )


def check_convertible(
    df: DataFrame, types: Mapping[str, str], key: str = "filename"
) -> DataFrame:
    """Fail groups containing a value that cannot be converted to its catalog type."""
    conversion_failed = any_conversion_fails(df, types)
    failure_counts = df.groupBy(key).agg(
        F.count_if(conversion_failed).alias("n_failed")
    )
    return failure_counts.withColumn("passed", F.col("n_failed") == 0)
