"""Location geometries. Hexagons are dissolved by an aggregation that removes their shared edges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthgrid.functions import hexgrid
from hearthgrid.functions.rings import edges_to_geometry
from hearthgrid.operators.areas import (
    SURROUNDINGS_RESOLUTION,
    deduplicate_cells,
    mapped_cells,
)
from hearthgrid.variables import LOCATION_KEY

ENDPOINT_COLUMNS = ["from_lng", "from_lat", "to_lng", "to_lat"]


def cell_boundaries(cells: DataFrame, grid: DataFrame) -> DataFrame:
    """Return each location cell's parent cells and WKT polygon (null if not in the grid)."""
    polygons = grid.select(
        "h3_7",
        hexgrid.polygon_wkt(F.col("boundary")).alias("geom"),
        hexgrid.crosses_antimeridian(F.col("boundary")).alias("crosses_antimeridian"),
    )
    return (
        deduplicate_cells(cells)
        .join(polygons, "h3_7", "left")
        .select(
            *LOCATION_KEY,
            "h3_7",
            hexgrid.parent_cell("h3_7", SURROUNDINGS_RESOLUTION).alias("h3_6"),
            hexgrid.weather_cell().alias("h3_5"),
            "geom",
            "crosses_antimeridian",
        )
    )


def _encode_vertex(endpoint: str) -> Column:
    x, y = (
        hexgrid.to_microdegrees(f"{endpoint}_{axis}").cast("bigint")
        for axis in ("lng", "lat")
    )
    return F.shiftleft(x, 32) + y


def explode_cell_edges(cells: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Explode each cell's `boundary` into one row per edge, with its endpoints and `keep_cols`.

    `low_corner` and `high_corner` form an undirected edge key, which two cells share if and only
    if they are neighbours. `position` is the zero-based index of the edge within its cell.
    """
    next_vertex = F.get("boundary", (F.col("position") + 1) % F.size("boundary"))
    endpoints = _encode_vertex("from"), _encode_vertex("to")
    projected = cells.select(*keep_cols, "boundary")
    return (
        projected.select("*", F.posexplode("boundary").alias("position", "corner"))
        .select(
            *projected.columns[:-1],
            "position",
            F.col("corner.lng").alias("from_lng"),
            F.col("corner.lat").alias("from_lat"),
            next_vertex["lng"].alias("to_lng"),
            next_vertex["lat"].alias("to_lat"),
        )
        .withColumns(
            {"low_corner": F.least(*endpoints), "high_corner": F.greatest(*endpoints)}
        )
    )


def _aggregate_location_edges(cells: DataFrame, grid: DataFrame) -> DataFrame:
    """Return each location's distinct cell edges, flagging unshared ones as `on_outline`.

    Grouping by location and edge distributes even the largest location across all tasks.
    Every cell is counted once, in the `n_cells` of its first edge.
    """
    edges = explode_cell_edges(
        mapped_cells(cells, grid),
        *LOCATION_KEY,
        hexgrid.cell_id_to_long("h3_7").alias("cell"),
    )
    return edges.groupBy(*LOCATION_KEY, "low_corner", "high_corner").agg(
        (F.count("*") == 1).alias("on_outline"),
        F.count_if(F.col("position") == 0).alias("n_cells"),
        *(F.min(name).alias(name) for name in [*ENDPOINT_COLUMNS, "cell"]),
    )


def dissolve(cells: DataFrame, grid: DataFrame) -> DataFrame:
    """Return each location's outline edges: those that belong to exactly one of its cells."""
    outline = _aggregate_location_edges(cells, grid).where("on_outline")
    return outline.select(
        *LOCATION_KEY, *ENDPOINT_COLUMNS, hexgrid.long_to_cell_id("cell").alias("h3_7")
    )


def location_shapes(cells: DataFrame, grid: DataFrame) -> DataFrame:
    """Return one WKT geometry per location, with its cell, polygon and hole counts.

    Only outline edges are collected per location, never its cells. They take about as much memory
    as the resulting WKT string.
    """
    edge = F.struct(
        *(hexgrid.to_microdegrees(name).alias(name) for name in ENDPOINT_COLUMNS)
    )
    return (
        _aggregate_location_edges(cells, grid)
        .groupBy(LOCATION_KEY)
        .agg(
            F.collect_list(F.when(F.col("on_outline"), edge)).alias("outline"),
            F.sum("n_cells").alias("n_cells"),
        )
        .withColumn("shape", edges_to_geometry(F.col("outline")))
        .select(
            *LOCATION_KEY, "shape.geom", "n_cells", "shape.n_pieces", "shape.n_holes"
        )
    )
