"""Map grid cells without weather coverage to the nearest weather cell by hop count.

A breadth-first search with one Spark job per hop would be slow along a long coastline. Instead, the
grid is partitioned into tiles. Each tile is searched fully within one task, and distances are then
propagated across tile borders. This repeats until no cell's route improves.
"""

import heapq
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthgrid.functions.hexgrid import long_to_cell_id, cell_id_to_long, weather_cell
from hearthgrid.operators.outlines import explode_cell_edges
from hearthgrid.session import register_pickle_by_value
from hearthgrid.sources.scratch import materialize, release

register_pickle_by_value(__name__)

# Cells do not overlap, so a tile of this width contains at most about 40,000 cells.
TILE_DEGREES = 4.0

ROUTE_COLUMNS = ["tile", "cell", "n_steps", "source"]
ROUTE_SCHEMA = ", ".join(f"{name} bigint" for name in ROUTE_COLUMNS)


def _search_tile(key: tuple, offers: pa.Table, links: pa.Table) -> pa.Table:
    """Find the minimum (steps, source) for each reachable cell in a tile.

    Runs a multi-source Dijkstra search seeded with the candidate routes in `offers`.
    """
    neighbours = defaultdict(list)
    for cell, neighbour in zip(links["from"].to_pylist(), links["to"].to_pylist()):
        neighbours[cell].append(neighbour)
    queue = sorted(
        zip(*(offers[name].to_pylist() for name in ("n_steps", "source", "cell")))
    )
    routes = {}
    while queue:
        n_steps, source, cell = heapq.heappop(queue)
        if cell not in routes:
            routes[cell] = (key[0].as_py(), cell, n_steps, source)
            for next_cell in neighbours[cell]:
                if next_cell not in routes:
                    heapq.heappush(queue, (n_steps + 1, source, next_cell))
    columns = [pa.array(values, pa.int64()) for values in zip(*routes.values())]
    return pa.table(columns, ROUTE_COLUMNS)


def _build_neighbour_edges(cells: DataFrame) -> DataFrame:
    """Return one row per uncovered cell and neighbour, with the neighbour's weather cell."""
    edge_key = ["low_corner", "high_corner"]
    edges = explode_cell_edges(cells, "tile", "cell", "source")
    uncovered = materialize(
        edges.where(F.isnull("source")).select(*edge_key, "tile", "cell")
    )
    neighbours = edges.select(
        *edge_key,
        F.col("tile").alias("neighbour_tile"),
        F.col("cell").alias("neighbour"),
        "source",
    )
    return (
        uncovered.join(neighbours, edge_key)
        .where(F.col("cell") != F.col("neighbour"))
        .drop(*edge_key)
    )


def _relax_border_edges(
    border_edges: DataFrame, updated_routes: DataFrame, routes: DataFrame
) -> DataFrame:
    """Extend updated routes across tile borders, keeping only new or improved routes."""
    extended_routes = updated_routes.select(
        F.col("cell").alias("neighbour"),
        (F.col("n_steps") + 1).alias("n_steps"),
        "source",
    )
    route = F.struct("n_steps", "source")
    return (
        border_edges.join(extended_routes, "neighbour")
        .join(routes.select("cell", route.alias("known")), "cell", "left")
        .where(F.isnull("known") | (route < F.col("known")))
        .select(ROUTE_COLUMNS)
    )


def _find_shortest_routes(links: DataFrame) -> DataFrame:
    same_tile = F.col("tile") == F.col("neighbour_tile")
    uncovered = links.where(F.isnull("source"))
    internal_edges = uncovered.where(same_tile).select(
        F.col("tile").alias("within"),
        F.col("neighbour").alias("from"),
        F.col("cell").alias("to"),
    )
    border_edges = uncovered.where(~same_tile).select("tile", "cell", "neighbour")

    one_step = F.lit(1).cast("bigint")
    candidates = (
        links.dropna(subset="source")
        .withColumn("n_steps", one_step)
        .select(ROUTE_COLUMNS)
    )
    routes = candidates.where(F.lit(False))
    while not candidates.isEmpty():
        active_tiles = candidates.select("tile").distinct()
        seed_routes = candidates.unionByName(
            routes.join(active_tiles, "tile", "left_semi")
        )
        active_edges = internal_edges.join(
            active_tiles.toDF("within"), "within", "left_semi"
        )
        by_tile = seed_routes.groupBy("tile").cogroup(active_edges.groupBy("within"))
        tile_routes = by_tile.applyInArrow(_search_tile, ROUTE_SCHEMA)
        stale_dfs = routes, candidates
        routes = materialize(
            tile_routes.unionByName(routes.join(active_tiles, "tile", "left_anti"))
        )
        updated_routes = routes.join(active_tiles, "tile", "left_semi")
        candidates = materialize(
            _relax_border_edges(border_edges, updated_routes, routes)
        )
        release(*stale_dfs)
    return routes


def find_nearest_weather_cell(
    grid: DataFrame, weather: DataFrame, tile_degrees: float = TILE_DEGREES
) -> DataFrame:
    """Return the `h3_5` of the nearest covered cell and its hop count for each grid cell.

    Ties are broken by the lowest weather cell id. Both are null if no covered cell is reachable.
    """
    covered = materialize(
        weather.groupBy("h3_5").agg(cell_id_to_long("h3_5").alias("source"))
    )
    corner = F.get("boundary", 0)
    tile = F.xxhash64(
        *(F.floor(corner[axis] / tile_degrees) for axis in ("lng", "lat"))
    )
    cells = grid.withColumns(
        {"h3_5": weather_cell(), "cell": cell_id_to_long("h3_7"), "tile": tile}
    ).join(covered, "h3_5", "left")
    routes = _find_shortest_routes(materialize(_build_neighbour_edges(cells)))
    reachable = routes.select("cell", "n_steps", F.col("source").alias("nearest"))
    return cells.join(reachable, "cell", "left").select(
        "h3_7",
        long_to_cell_id(F.coalesce("source", "nearest")).alias("h3_5"),
        F.when(F.isnotnull("source"), 0)
        .otherwise(F.col("n_steps").cast("int"))
        .alias("n_steps"),
    )
