"""Poverty, inequality and labor statistics by survey, over time and by weather conditions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthgrid.functions.money import HEADLINE_WELFARE
from hearthgrid.operators import analysis, distribution, poverty
from hearthgrid.operators.catalog import get_variable_types
from hearthgrid.operators.panels import assign_panel_ids
from hearthgrid.operators.persons import harmonize
from hearthgrid.plans.analysis import (
    load_households_with_weather,
    load_priced_households,
    load_priced_persons,
)
from hearthgrid.sources.tables import Inputs
from hearthgrid.variables import SURVEY_KEY

# Maximum rank error of an approximate percentile, as a fraction of the survey's total weight.
PERCENTILE_RANK_ERROR = 0.004


def _load_weighted_welfare(spark: SparkSession, folder: str) -> DataFrame:
    return poverty.filter_valid_rows(
        load_priced_persons(Inputs(spark, folder)), HEADLINE_WELFARE
    )


def poverty_headcount(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each survey's headcount ratio at each of the nine poverty lines."""
    return poverty.compute_headcount_ratios(load_priced_persons(Inputs(spark, folder)))


def poverty_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute $3.00 poverty rate, gap and severity by region and urban status, with subtotals."""
    return poverty.profile(load_priced_persons(Inputs(spark, folder)))


def poverty_standard_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the $3.00 rate's standard error under each survey's stratified cluster design."""
    return poverty.compute_standard_errors(load_priced_persons(Inputs(spark, folder)))


def poverty_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose poverty changes between a country's surveys into growth and redistribution."""
    return poverty.compute_trends(load_priced_persons(Inputs(spark, folder)))


def household_poverty_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute poverty entry, exit and persistence for panel households between survey waves."""
    return poverty.compute_transitions(load_priced_households(Inputs(spark, folder)))


def labor_market_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Compute participation, unemployment, work type and working poverty by survey and sex."""
    return poverty.compute_labor_indicators(load_priced_persons(Inputs(spark, folder)))


def inequality_indices(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weighted Gini, Theil and mean log deviation of positive daily welfare per survey."""
    positive_welfare_df = _load_weighted_welfare(spark, folder).where(
        F.col(HEADLINE_WELFARE) > 0
    )
    indices = distribution.compute_inequality(
        positive_welfare_df, SURVEY_KEY, HEADLINE_WELFARE
    )
    return indices.withColumnsRenamed({"n_rows": "n_persons", "mean": "mean_welfare"})


def welfare_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact weighted deciles of daily welfare per survey, each with its mean and share."""
    deciles = distribution.compute_deciles(
        _load_weighted_welfare(spark, folder), SURVEY_KEY, HEADLINE_WELFARE
    )
    return deciles.withColumnsRenamed(
        {"mean": "mean_welfare", "share": "welfare_share"}
    )


def approx_welfare_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate daily welfare percentiles 1 to 99 per survey, with at most 0.4% rank error."""
    quantiles = distribution.compute_weighted_quantiles(
        _load_weighted_welfare(spark, folder),
        SURVEY_KEY,
        HEADLINE_WELFARE,
        100,
        PERCENTILE_RANK_ERROR,
    )
    return quantiles.where(F.col("cut") < 100).select(
        *SURVEY_KEY,
        F.col("cut").alias("percent"),
        F.col("n_rows").alias("n_persons"),
        "value"
    )


def survey_summary_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weighted statistics per survey for the catalog's outcome and household variables."""
    inputs = Inputs(spark, folder)
    is_numeric = F.col("type").isin("numeric", "integer", "logical")
    is_summary_variable = is_numeric & ((F.col("hh") == 1) | F.isnotnull("outcome"))
    variables = (
        get_variable_types(inputs.variable_catalog, is_summary_variable).keys()
        & inputs.persons.columns
    )
    return poverty.compute_summary_statistics(
        harmonize(inputs.persons), sorted(variables)
    )


def poverty_by_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate poverty and welfare by country and temperature in the year before the interview."""
    return analysis.poverty_by_temperature(
        load_households_with_weather(Inputs(spark, folder))
    )


def location_panel_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Compare poverty and temperature shocks in panel locations across consecutive surveys."""
    inputs = Inputs(spark, folder)
    return analysis.compute_panel_changes(
        load_households_with_weather(inputs), assign_panel_ids(inputs.location_cells)
    )
