"""Household interview locations and dates from the survey's spatial module."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthgrid.functions.dates import (
    interview_date,
    to_month_index,
    trunc_to_month,
    from_month_index,
)
from hearthgrid.functions.stats import min_struct
from hearthgrid.operators.joins import salted_left_join
from hearthgrid.operators.schema import (
    convert_columns,
    drop_by_suffix,
    normalize_ids,
    pad_missing_columns,
)
from hearthgrid.variables import HOUSEHOLD_KEY, LOCATION_KEY, SURVEY_KEY

DATE_PARTS = {"int_year": "int", "int_month": "int", "int_day": "int"}

# Suffixes of the variant and source-note columns that accompany the area measures.
VARIANT_SUFFIXES = ("_m1", "_sy", "_ref")


def with_interview_dates(spatial: DataFrame) -> DataFrame:
    """Normalize `hhid` to a string, and add the interview `int_date` and its month `timestamp`."""
    typed = convert_columns(
        pad_missing_columns(normalize_ids(spatial), DATE_PARTS), DATE_PARTS
    )
    with_date = typed.withColumn("int_date", interview_date(*map(F.col, DATE_PARTS)))
    return with_date.withColumn("timestamp", trunc_to_month("int_date"))


def attach_spatial(
    df: DataFrame,
    spatial: DataFrame,
    keys: list[str] = HOUSEHOLD_KEY,
    unique: bool = False,
) -> DataFrame:
    """Left join location, area measures and interview date onto harmonized persons or households.

    Dates always come from the spatial module. For other columns present on both sides, such as
    `urban`, the survey's value takes precedence. A row is repeated for each matching spatial row.
    Set `unique` to skip hot key detection when the spatial join keys are known to be unique.
    """
    left = df.drop(*DATE_PARTS, "int_date", "timestamp")
    interviews = with_interview_dates(drop_by_suffix(spatial, VARIANT_SUFFIXES))
    survey_columns = set(left.columns) - set(keys)
    right = interviews.select(
        [name for name in interviews.columns if name not in survey_columns]
    )
    return (
        left.join(right, keys, "left")
        if unique
        else salted_left_join(left, right, keys)
    )


def get_earliest_interviews(spatial: DataFrame) -> DataFrame:
    """Deduplicate interviews, keeping the earliest for each household."""
    return (
        with_interview_dates(spatial)
        .where(F.isnotnull("hhid"))
        .groupBy("hhid", *SURVEY_KEY)
        .agg(
            min_struct(["int_date", "loc_id", "adm2cd_c"]).alias("visit"),
            F.count("*").alias("n_rows"),
        )
        .select(
            *HOUSEHOLD_KEY,
            "visit.loc_id",
            "visit.adm2cd_c",
            "visit.int_date",
            trunc_to_month("visit.int_date").alias("timestamp"),
            "n_rows",
        )
    )


def location_interview_dates(persons: DataFrame, spatial: DataFrame) -> DataFrame:
    """Collect distinct interview dates by location and the urban status of harmonized persons.

    Both sides are deduplicated first, so duplicate rows cannot fan out in the join.
    The collected set holds at most one entry per calendar day.
    """
    households = persons.select(*HOUSEHOLD_KEY, "urban").distinct()
    interviews = (
        with_interview_dates(spatial)
        .where(F.isnotnull("loc_id"))
        .select(*HOUSEHOLD_KEY, "loc_id", "int_date")
        .distinct()
    )
    dates = F.sort_array(F.collect_set("int_date")).cast("array<string>")
    return (
        households.join(interviews, HOUSEHOLD_KEY)
        .groupBy(*LOCATION_KEY, "urban")
        .agg(
            F.when(F.size(dates) > 0, F.array_join(dates, ", ")).alias("int_dates"),
            F.size(dates).alias("n_dates"),
        )
    )


def fieldwork_calendar(interviews: DataFrame) -> DataFrame:
    """Count households and locations per survey and fieldwork month, filling gaps with zeros."""
    monthly_counts = (
        interviews.where(F.isnotnull("int_date"))
        .groupBy(*SURVEY_KEY, to_month_index("int_date").alias("busy_month"))
        .agg(
            F.count("*").alias("households"),
            F.count_distinct("loc_id").alias("locations"),
        )
    )
    survey_window = Window.partitionBy(SURVEY_KEY)
    running_window = survey_window.orderBy("busy_month")
    fill_end = F.coalesce(F.lead("busy_month").over(running_window) - 1, "busy_month")
    months = monthly_counts.withColumns(
        {
            "months": F.sequence("busy_month", fill_end),
            "cumulative_share": F.sum("households").over(running_window)
            / F.sum("households").over(survey_window),
        }
    ).withColumn("month", F.explode("months"))
    has_interviews = F.col("month") == F.col("busy_month")
    return months.select(
        *SURVEY_KEY,
        from_month_index(F.col("month")).alias("timestamp"),
        *(
            F.when(has_interviews, F.col(n)).otherwise(0).alias(n)
            for n in ("households", "locations")
        ),
        "cumulative_share",
    )
