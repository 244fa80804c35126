"""Queries for survey locations on the H3 grid: shapes, area measures, panels and weather cells."""

from pyspark.sql import DataFrame, SparkSession

from hearthgrid.operators import areas, audits, interviews, nearest, outlines, panels
from hearthgrid.operators.persons import harmonize
from hearthgrid.sources.tables import Inputs


def _load_cells_and_grid(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    inputs = Inputs(spark, folder)
    return inputs.location_cells, inputs.grid_cells


def cell_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    """Return each location cell as a WKT polygon, with its lower-resolution parent cells."""
    return outlines.cell_boundaries(*_load_cells_and_grid(spark, folder))


def dissolve_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Dissolve each location's cells and return the boundary edges."""
    return outlines.dissolve(*_load_cells_and_grid(spark, folder))


def location_wkt(spark: SparkSession, folder: str) -> DataFrame:
    """Union each location's cells into one WKT geometry, including holes and disjoint parts."""
    return outlines.location_shapes(*_load_cells_and_grid(spark, folder))


def location_interview_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct interview dates by location and urban status."""
    inputs = Inputs(spark, folder)
    return interviews.location_interview_dates(
        harmonize(inputs.persons), inputs.household_spatial
    )


def location_area_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each location's area, population, density, flood exposure, roads and travel time."""
    return areas.compute_area_measures(*_load_cells_and_grid(spark, folder))


def location_urbanisation(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each location's population by the seven settlement classes."""
    return areas.compute_urbanisation(*_load_cells_and_grid(spark, folder))


def location_night_lights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each location's night lights in its survey year and their five-year change."""
    return areas.compute_night_lights(*_load_cells_and_grid(spark, folder))


def location_parent_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the total and built-up area of each location's parent cells."""
    return areas.compute_parent_areas(*_load_cells_and_grid(spark, folder))


def location_panel_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a shared panel ID to locations that cover the same area in different survey years."""
    return panels.assign_panel_ids(Inputs(spark, folder).location_cells)


def nearest_weather_cell(spark: SparkSession, folder: str) -> DataFrame:
    """Map each grid cell to its nearest weather cell, including coastal cells without coverage."""
    inputs = Inputs(spark, folder)
    return nearest.find_nearest_weather_cell(inputs.grid_cells, inputs.weather_monthly)


def approx_ground_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct cell counts per survey, per country and overall."""
    return audits.estimate_cell_coverage(Inputs(spark, folder).location_cells)
