"""Poverty statistics within and across surveys, from price-adjusted person and household data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthgrid.functions import recodes
from hearthgrid.functions.money import (
    HEADLINE_FLAG,
    HEADLINE_LINE,
    HEADLINE_WELFARE,
    POVERTY_LINES,
)
from hearthgrid.functions.stats import (
    all_not_null,
    snap_to_zero,
    headcount,
    weighted_mean,
    weighted_sd,
)
from hearthgrid.operators.households import is_working_age
from hearthgrid.operators.joins import join_aggregated
from hearthgrid.sources.scratch import materialize
from hearthgrid.variables import HOUSEHOLD_KEY, SURVEY_KEY


def filter_valid_rows(df: DataFrame, *required_cols: str) -> DataFrame:
    """Keep rows valid for weighted statistics: positive weight and non-null `required_cols`."""
    return df.where((F.col("weight") > 0) & all_not_null(*required_cols))


def compute_headcount_ratios(persons: DataFrame) -> DataFrame:
    """Compute each survey's headcount ratio per poverty line; null if any person lacks prices."""
    poverty_lines = [
        cents for year_lines in POVERTY_LINES.values() for cents in year_lines
    ]
    return persons.groupBy(SURVEY_KEY).agg(
        F.count("*").alias("n_persons"),
        F.sum("weight").alias("population"),
        *(
            headcount(f"poor_{cents}ln").alias(f"rate_{cents}")
            for cents in poverty_lines
        ),
    )


def profile(persons: DataFrame) -> DataFrame:
    """Compute poverty rate, gap and severity per survey, and by region, urban status and both.

    The subtotals are rolled up from the finest grain, so person rows are aggregated only once.
    """
    shortfall = F.greatest(
        (HEADLINE_LINE - F.col(HEADLINE_WELFARE)) / HEADLINE_LINE, F.lit(0.0)
    )
    measures = {
        "poverty_rate": F.col(HEADLINE_FLAG),
        "poverty_gap": shortfall,
        "poverty_severity": shortfall * shortfall,
    }
    # Ordered by `grouping_id`, a bitmask of the columns that each grain excludes.
    grains = {
        "region_area": ["subnatid1", "urban"],
        "region": ["subnatid1"],
        "area": ["urban"],
        "survey": [],
    }
    group_keys = [*SURVEY_KEY, *grains["region_area"]]
    base_totals = (
        filter_valid_rows(persons, HEADLINE_WELFARE)
        .groupBy(group_keys)
        .agg(
            F.count("*").alias("n_persons"),
            F.sum("weight").alias("population"),
            *(
                F.sum(F.col("weight") * value).alias(name)
                for name, value in measures.items()
            ),
        )
    )
    return (
        base_totals.groupingSets(
            [SURVEY_KEY + columns for columns in grains.values()], *group_keys
        )
        .agg(
            F.get(F.lit(list(grains)), F.grouping_id().cast("int")).alias("grain"),
            F.sum("n_persons").alias("n_persons"),
            F.sum("population").alias("population"),
            *((F.sum(name) / F.sum("population")).alias(name) for name in measures),
        )
        .select(
            *SURVEY_KEY,
            "grain",
            "subnatid1",
            "urban",
            "n_persons",
            "population",
            *measures,
        )
    )


def compute_cluster_totals(persons: DataFrame) -> DataFrame:
    """Sum `weight` and `poor_weight` per sampling cluster. Null strata and PSUs are valid keys."""
    return (
        filter_valid_rows(persons, HEADLINE_FLAG)
        .groupBy(*SURVEY_KEY, "strata", "psu")
        .agg(
            F.sum("weight").alias("weight"),
            F.sum(F.col("weight") * F.col(HEADLINE_FLAG)).alias("poor_weight"),
        )
    )


def compute_standard_errors(persons: DataFrame) -> DataFrame:
    """Compute each survey's poverty rate and its linearised standard error.

    Assumes a stratified cluster design. Single-cluster strata contribute no variance.
    """
    clusters = compute_cluster_totals(persons).withColumn(
        "survey", F.struct(*SURVEY_KEY)
    )
    surveys = clusters.groupBy("survey").agg(
        F.sum("weight").alias("population"),
        (F.sum("poor_weight") / F.sum("weight")).alias("poverty_rate"),
    )
    score = (F.col("poor_weight") - F.col("poverty_rate") * F.col("weight")) / F.col(
        "population"
    )
    return (
        join_aggregated(clusters, surveys, "survey", "inner")
        .groupBy(*SURVEY_KEY, "strata")
        .agg(
            F.count("*").alias("n_clusters"),
            F.max("poverty_rate").alias("poverty_rate"),
            (F.count("*") * F.var_samp(score)).alias("variance"),
        )
        .groupBy(SURVEY_KEY)
        .agg(
            F.count("*").alias("n_strata"),
            F.sum("n_clusters").alias("n_clusters"),
            F.max("poverty_rate").alias("poverty_rate"),
            snap_to_zero(F.sqrt(F.sum("variance"))).alias("std_error"),
        )
    )


def compute_trends(persons: DataFrame) -> DataFrame:
    """Decompose the poverty change since a country's previous survey into growth and distribution.

    The growth effect (Datt and Ravallion, 1992) is the change that the earlier survey would show
    had all its welfare grown with the mean. The distribution effect is the remainder.
    """
    valid_persons = filter_valid_rows(persons, HEADLINE_WELFARE)
    country_window = Window.partitionBy("code").orderBy("year")
    mean = F.col("mean_welfare")
    next_mean = F.lead("mean_welfare").over(country_window)
    surveys = materialize(
        valid_persons.groupBy(SURVEY_KEY)
        .agg(
            weighted_mean(HEADLINE_WELFARE).alias("mean_welfare"),
            weighted_mean(HEADLINE_FLAG).alias("poverty_rate"),
        )
        .withColumn(
            "growth",
            F.when((mean > 0) & (next_mean > 0), F.try_divide(next_mean, mean)),
        )
    )
    is_poor_after_growth = (
        F.col(HEADLINE_WELFARE) * F.col("growth") < HEADLINE_LINE
    ).cast("int")
    counterfactual_rates = (
        valid_persons.join(surveys.dropna(subset="growth"), SURVEY_KEY)
        .groupBy(SURVEY_KEY)
        .agg(weighted_mean(is_poor_after_growth).alias("grown_rate"))
    )
    rate = F.col("poverty_rate")
    rate_change = rate - F.lag(rate).over(country_window)
    growth_effect = F.lag(F.col("grown_rate") - rate).over(country_window)
    return surveys.join(counterfactual_rates, SURVEY_KEY, "left").select(
        *SURVEY_KEY,
        "mean_welfare",
        "poverty_rate",
        F.lag("year").over(country_window).alias("previous_year"),
        snap_to_zero(rate_change).alias("rate_change"),
        snap_to_zero(growth_effect).alias("growth_effect"),
        snap_to_zero(rate_change - growth_effect).alias("distribution_effect"),
    )


def compute_transitions(households: DataFrame) -> DataFrame:
    """Compute poverty transitions for households in two consecutive survey waves of a country."""
    observations = (
        filter_valid_rows(households, "hhid", HEADLINE_FLAG)
        .groupBy(HOUSEHOLD_KEY)
        .agg(F.max(F.struct("filename", HEADLINE_FLAG, "weight")).alias("latest"))
    )
    household_window = Window.partitionBy("code", "hhid").orderBy("year")
    is_poor = F.col("latest")[HEADLINE_FLAG]
    transition_key = ["code", "year_before", "year_after", "poor_before", "poor_after"]
    transitions = (
        observations.select(
            "code",
            F.lag("year").over(household_window).alias("year_before"),
            F.col("year").alias("year_after"),
            F.lag(is_poor).over(household_window).alias("poor_before"),
            is_poor.alias("poor_after"),
            "latest.weight",
        )
        .groupBy(transition_key)
        .agg(F.count("*").alias("households"), F.sum("weight").alias("population"))
    )
    # First observations are not yet filtered out, so every wave appears as a year_after.
    wave_window = Window.partitionBy("code").orderBy("year_after")
    previous_wave = F.max("year_after").over(
        wave_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    initial_state_window = Window.partitionBy("code", "year_before", "poor_before")
    return (
        transitions.withColumn("previous_wave", previous_wave)
        .where(F.col("year_before") == F.col("previous_wave"))
        .drop("previous_wave")
        .withColumn(
            "share",
            F.col("population") / F.sum("population").over(initial_state_window),
        )
    )


def compute_labor_indicators(persons: DataFrame) -> DataFrame:
    """Compute participation, unemployment, job type and working poverty rates by survey and sex."""
    has_valid_status = F.col("lstatus").isin(*recodes.LABOR_STATUSES.values())
    flags = (
        recodes.labor_status_flags()
        | recodes.self_employment_flags()
        | recodes.sector_flags()
    )

    def weighted_share(flag: str, condition: Column) -> Column:
        return weighted_mean(F.when(condition, F.col(flag)))

    is_employed = F.col("employed") == 1
    return (
        filter_valid_rows(persons)
        .where(is_working_age() & has_valid_status)
        .withColumns(flags)
        .groupBy(*SURVEY_KEY, "male")
        .agg(
            F.sum("weight").alias("population"),
            weighted_mean(1 - F.col("notinlf")).alias("participation_rate"),
            weighted_share("unemployed", F.col("notinlf") == 0).alias(
                "unemployment_rate"
            ),
            weighted_share("selfemployed", is_employed).alias("selfemployed_share"),
            weighted_share("agriculture", is_employed).alias("agriculture_share"),
            weighted_share(HEADLINE_FLAG, is_employed).alias("working_poverty_rate"),
        )
    )


def compute_summary_statistics(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Compute counts, weighted mean and standard deviation, min and max per survey and variable."""
    values = F.array(*variables).cast("array<double>")
    names = F.lit(list(variables)).cast("array<string>")
    return (
        filter_valid_rows(df)
        .select(*SURVEY_KEY, F.posexplode(values).alias("variable", "value"), "weight")
        .groupBy(*SURVEY_KEY, "variable")
        .agg(
            F.count("value").alias("n_known"),
            F.count_if(F.isnull("value")).alias("n_missing"),
            weighted_mean("value").alias("mean"),
            weighted_sd("value").alias("sd"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .withColumn("variable", F.get(names, "variable"))
    )
