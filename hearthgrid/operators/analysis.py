"""Summary statistics for households joined to location and weather data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthgrid.functions.money import HEADLINE_FLAG, HEADLINE_WELFARE
from hearthgrid.functions.stats import snap_to_zero, weighted_mean
from hearthgrid.operators.poverty import filter_valid_rows
from hearthgrid.variables import LOCATION_KEY

BAND_DEGREES = 2


def poverty_by_temperature(households: DataFrame) -> DataFrame:
    """Aggregate poverty and welfare by country and two-degree temperature band.

    Bands are based on the mean temperature over the 12 months before the interview.
    """
    # Round first so floating-point error cannot push a boundary value such as 20 into the lower band.
    band = F.floor(F.round("t_12m", 6) / BAND_DEGREES).cast("int") * BAND_DEGREES
    population = F.sum("weight")
    return (
        filter_valid_rows(households, HEADLINE_WELFARE, "t_12m")
        .groupBy("code", band.alias("band"))
        .agg(
            F.count("*").alias("households"),
            population.alias("population"),
            (population / F.sum(population).over(Window.partitionBy("code"))).alias(
                "population_share"
            ),
            weighted_mean(HEADLINE_FLAG).alias("poverty_rate"),
            weighted_mean(HEADLINE_WELFARE).alias("mean_welfare"),
        )
    )


def compute_panel_changes(households: DataFrame, panels: DataFrame) -> DataFrame:
    """Compute the poverty rate, temperature shock and their changes per location panel and year."""
    panel_window = Window.partitionBy("h3_loc_id").orderBy("year")
    changes = {"rate_change": "poverty_rate", "shock_change": "t_shock"}
    return (
        filter_valid_rows(households, HEADLINE_FLAG)
        .join(panels.select(*LOCATION_KEY, "h3_loc_id"), LOCATION_KEY)
        .groupBy("h3_loc_id", "year")
        .agg(
            F.count("*").alias("households"),
            snap_to_zero(weighted_mean(HEADLINE_FLAG)).alias("poverty_rate"),
            snap_to_zero(weighted_mean("t_shock")).alias("t_shock"),
        )
        .withColumn("previous_year", F.lag("year").over(panel_window))
        .withColumns(
            {
                name: snap_to_zero(F.col(metric) - F.lag(metric).over(panel_window))
                for name, metric in changes.items()
            }
        )
    )
