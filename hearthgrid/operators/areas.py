"""Area measures for each survey location, aggregated from its grid cells."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthgrid.functions.hexgrid import parent_cell
from hearthgrid.functions.stats import snap_to_zero, ratio_of_sums, weighted_mean
from hearthgrid.operators.joins import join_aggregated
from hearthgrid.variables import LOCATION_KEY

# Degree-of-urbanisation classes, from very sparse rural to urban centre.
SETTLEMENT_CLASSES = (11, 12, 13, 21, 22, 23, 30)
# Year at index 0 of a cell's `lights` array.
FIRST_LIGHTS_YEAR = 2012
SURROUNDINGS_RESOLUTION = 6


def deduplicate_cells(cells: DataFrame) -> DataFrame:
    """Return one row per location and non-null cell ID."""
    return cells.select(*LOCATION_KEY, "h3_7").where(F.isnotnull("h3_7")).distinct()


def mapped_cells(cells: DataFrame, grid: DataFrame) -> DataFrame:
    """Inner join each location's distinct cells to the grid to add boundaries and measures."""
    return deduplicate_cells(cells).join(grid.drop("code"), "h3_7")


def compute_area_measures(cells: DataFrame, grid: DataFrame) -> DataFrame:
    """Compute area, population, density, sex ratio, flood exposure, roads and travel time per location."""
    percent_female = 100 * ratio_of_sums("pop_female", "pop")
    return (
        mapped_cells(cells, grid)
        .groupBy(LOCATION_KEY)
        .agg(
            F.count("*").alias("n_cells"),
            F.sum("area_km2").alias("area_h3_7"),
            F.sum("pop").alias("pop_2020"),
            ratio_of_sums("pop", "area_km2").alias("pop_2020_density"),
            percent_female.alias("pop_2020_f"),
            (100 - percent_female).alias("pop_2020_m"),
            (100 * ratio_of_sums("pop_flood", "pop")).alias("flood_pop_pct"),
            ratio_of_sums("road_m", "area_km2").alias("road_density"),
            weighted_mean("city_minutes", "pop").alias("ttime_city"),
        )
    )


def compute_urbanisation(cells: DataFrame, grid: DataFrame) -> DataFrame:
    """Compute each location's population percentage by settlement class and its largest class."""
    pop, settlement = F.col("pop"), F.col("dou_class")
    pop_by_class = {
        class_id: F.sum(
            F.when((pop > 0) & (settlement == class_id), pop).otherwise(0.0)
        )
        for class_id in SETTLEMENT_CLASSES
    }
    classified_pop = F.sum(
        F.when((pop > 0) & settlement.isin(*SETTLEMENT_CLASSES), pop)
    )
    max_pop = F.greatest(*pop_by_class.values())
    main_class = F.coalesce(
        *(
            F.when(total == max_pop, class_id)
            for class_id, total in pop_by_class.items()
        )
    )
    return (
        mapped_cells(cells, grid)
        .groupBy(LOCATION_KEY)
        .agg(
            *(
                (100 * pop_by_class[class_id] / classified_pop).alias(
                    f"dou_{class_id}_pop"
                )
                for class_id in pop_by_class
            ),
            F.when(classified_pop > 0, main_class).alias("main_class"),
        )
    )


def brightness(year: Column) -> Column:
    """Return a cell's night lights value for `year`, or null if the year is out of range."""
    return F.get("lights", year - FIRST_LIGHTS_YEAR)


def compute_night_lights(cells: DataFrame, grid: DataFrame) -> DataFrame:
    """Compute each location's brightness in its survey year and the five-year percent change.

    The change uses only cells with values in both years, so missing data does not appear as growth.
    """
    cell_lights = mapped_cells(cells, grid).withColumns(
        {
            "light_now": F.col("area_km2") * brightness(F.col("year")),
            "light_before": F.col("area_km2") * brightness(F.col("year") - 5),
        }
    )
    return cell_lights.groupBy(LOCATION_KEY).agg(
        ratio_of_sums("light_now", "area_km2").alias("viirs_ntl"),
        snap_to_zero(100 * (ratio_of_sums("light_now", "light_before") - 1)).alias(
            "viirs_ntl_5y"
        ),
    )


def compute_parent_areas(cells: DataFrame, grid: DataFrame) -> DataFrame:
    """Compute the total and built-up area of each location's resolution-6 parent cells."""
    parent = parent_cell("h3_7", SURROUNDINGS_RESOLUTION).alias("h3_6")
    totals = grid.groupBy(parent).agg(
        F.count("*").alias("n_cells"),
        F.sum("area_km2").alias("area_km2"),
        F.sum("built_km2").alias("built_km2"),
    )
    parents = cells.dropna(subset="h3_7").select(*LOCATION_KEY, parent).distinct()
    return (
        join_aggregated(parents, totals, "h3_6")
        .groupBy(LOCATION_KEY)
        .agg(
            F.count("*").alias("n_parents"),
            F.coalesce(F.sum("n_cells"), F.lit(0)).alias("n_cells"),
            F.sum("area_km2").alias("area_h3_6"),
            F.sum("built_km2").alias("built_area"),
        )
    )
