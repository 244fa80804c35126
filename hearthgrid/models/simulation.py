"""Isolate the effect of weather on poverty by simulating each survey under every historical year."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthgrid.functions.money import HEADLINE_LINE, HEADLINE_WELFARE
from hearthgrid.functions.stats import weighted_mean
from hearthgrid.models.regression import SHOCKS, shock_regression, select_welfare_sample
from hearthgrid.operators.exposure import LOCATION_SEASON_KEY, shocks_in_every_year
from hearthgrid.operators.joins import join_aggregated
from hearthgrid.sources.scratch import materialize
from hearthgrid.sources.tables import create_local_df
from hearthgrid.variables import LOCATION_KEY, SURVEY_KEY

SCHEMA = """
    code string, year int, weather_year int, households bigint, mean_welfare double,
    poverty_rate double, actual_rate double, newly_poor double"""

# Compare welfare at six decimal places so floating-point error cannot change poverty status.
ROUNDING_TOLERANCE = 5e-7


def _is_poor(welfare: Column) -> Column:
    return welfare < HEADLINE_LINE - ROUNDING_TOLERANCE


def simulate_weather_years(
    households: DataFrame, shocks: DataFrame, slopes: dict[str, float]
) -> DataFrame:
    """Compute counterfactual welfare and poverty per survey and `weather_year`.

    `shocks` is the output of `shocks_in_every_year`. Welfare is adjusted by the change in fitted log
    welfare when these shocks replace the observed ones. Years are exploded after the join, so the
    household-year rows are partially aggregated before any shuffle.
    """
    temp_delta, rain_delta = (F.col("replayed")[name] - F.col(name) for name in SHOCKS)
    temp_slope = slopes["t_shock"] + slopes["t_shock_urban"] * F.col("urban")
    actual = F.col(HEADLINE_WELFARE)
    simulated = F.col("simulated")
    poverty_flags = {
        "poverty_rate": _is_poor(simulated),
        "actual_rate": _is_poor(actual),
        "newly_poor": _is_poor(simulated) & ~_is_poor(actual),
    }
    with_month = households.withColumn("calendar_month", F.month("timestamp"))
    return (
        join_aggregated(with_month, shocks, LOCATION_SEASON_KEY, "inner")
        .withColumn("replayed", F.explode("years"))
        .withColumn(
            "simulated",
            actual * F.exp(temp_slope * temp_delta + slopes["r_shock"] * rain_delta),
        )
        .groupBy(*SURVEY_KEY, F.col("replayed.weather_year").alias("weather_year"))
        .agg(
            F.count("*").alias("households"),
            weighted_mean(simulated).alias("mean_welfare"),
            *(
                weighted_mean(flag.cast("int")).alias(name)
                for name, flag in poverty_flags.items()
            ),
        )
    )


def simulate_weather_poverty(
    households: DataFrame, weights: DataFrame, archive: DataFrame
) -> DataFrame:
    """Fit `shock_regression` and run `simulate_weather_years` on the same sample.

    Returns an empty DataFrame if the coefficients cannot be estimated.
    """
    required_cols = [
        *LOCATION_KEY,
        "timestamp",
        "weight",
        "urban",
        "members",
        HEADLINE_WELFARE,
        *SHOCKS,
    ]
    sample = materialize(
        select_welfare_sample(households, *SHOCKS).select(required_cols)
    )
    slopes = dict(shock_regression(sample).select("term", "coefficient").collect())
    if None in slopes.values():
        return create_local_df(households.sparkSession, [], SCHEMA)
    return simulate_weather_years(
        sample, shocks_in_every_year(sample, weights, archive), slopes
    )
