"""Models of welfare, poverty and climate, fitted to the input tables."""

from pyspark.sql import DataFrame, SparkSession

from hearthgrid.models import (
    bootstrap,
    climate,
    regression,
    simulation,
    small_area,
    wealth,
)
from hearthgrid.operators.households import roll_up
from hearthgrid.operators.persons import harmonize
from hearthgrid.plans.analysis import (
    load_households_with_weather,
    load_households_with_location,
    load_priced_persons,
)
from hearthgrid.sources.tables import Inputs


def bootstrap_poverty_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster-bootstrap the standard error and interval of each survey's $3.00 poverty rate."""
    return bootstrap.compute_bootstrap_errors(
        load_priced_persons(Inputs(spark, folder))
    )


def weather_welfare_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Regress welfare on temperature and rainfall shocks within surveys, with clustered errors."""
    return regression.shock_regression(
        load_households_with_weather(Inputs(spark, folder))
    )


def two_way_fixed_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Regress welfare on weather shocks with district and interview-month fixed effects."""
    return regression.two_way_fixed_effects(
        load_households_with_weather(Inputs(spark, folder))
    )


def asset_wealth_index(spark: SparkSession, folder: str) -> DataFrame:
    """Score each household on a single wealth index fitted to assets and utilities."""
    return wealth.wealth_index(roll_up(harmonize(Inputs(spark, folder).persons)))


def climate_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster weather cells into five cross-country zones by seasonal temperature and rainfall."""
    return climate.assign_climate_zones(Inputs(spark, folder).weather_monthly)


def small_area_poverty(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the $3.00 poverty rate and its uncertainty for every grid cell, surveyed or not."""
    inputs = Inputs(spark, folder)
    return small_area.build_poverty_map(
        load_households_with_location(inputs),
        inputs.location_cells,
        inputs.grid_cells,
        inputs.weather_monthly,
    )
