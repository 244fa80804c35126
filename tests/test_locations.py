"""Test hex grid shapes, panels and nearest-cell search against plain Python on small lattices."""

import random
import re
from collections import defaultdict
from datetime import date
from itertools import combinations, pairwise

import pytest

from hearthgrid.functions import hexgrid
from hearthgrid.operators import nearest, outlines, panels
from hearthgrid.operators.components import connected_components
from hearthgrid.queries import jobs, locations, steps
from hearthgrid.queries.definitions import load_definition
from hearthgrid.sources.tables import create_local_df
from tests.builders import cell_id, hexagon, lattice_number, hex_ring, table, weather_id
from tests.compare import assert_rows


def collect_shapes(spark, cells_by_loc: dict[str, list], **hexagon_kwargs) -> dict:
    grid = {
        coord: hexagon(*coord, **hexagon_kwargs)
        for cells in cells_by_loc.values()
        for coord in cells
    }
    rows = [
        {"loc_id": name, "h3_7": grid[coord]["h3_7"]}
        for name in cells_by_loc
        for coord in cells_by_loc[name]
    ]
    dirty_rows = [
        *rows[:2],
        {"loc_id": "off the grid", "h3_7": cell_id(1)},
        rows[0] | {"h3_7": None},
    ]
    shapes_df = outlines.location_shapes(
        table(spark, "location_cells", rows + dirty_rows),
        table(spark, "grid_cells", grid.values()),
    )
    return {row.loc_id: row for row in shapes_df.collect()}


def parse_wkt(geom: str) -> list[list[list[tuple]]]:
    return [
        [
            [tuple(map(float, vertex.split())) for vertex in ring.split(", ")]
            for ring in re.findall(r"\(([^()]+)\)", polygon)
        ]
        for polygon in re.findall(r"\(\([^(].*?\)\)", geom)
    ]


def area(ring: list[tuple]) -> float:
    return sum((x - to_x) * (y + to_y) for (x, y), (to_x, to_y) in pairwise(ring)) / 2


def is_inside(point: tuple, ring: list[tuple]) -> bool:
    px, py = point
    crossings = [
        px < x + (py - y) * (to_x - x) / (to_y - y)
        for (x, y), (to_x, to_y) in pairwise(ring)
        if (y > py) != (to_y > py)
    ]
    return sum(crossings) % 2 == 1


def assert_well_formed(shape) -> list[list[tuple]]:
    """Check the winding, sort order and nesting of a shape's rings, and return the rings."""
    polygons = parse_wkt(shape.geom)
    shells = [polygon[0] for polygon in polygons]
    assert shape.geom.startswith("POLYGON" if len(polygons) == 1 else "MULTIPOLYGON")
    assert shells == sorted(shells) and all(area(shell) > 0 for shell in shells)
    for shell, *holes in polygons:
        assert holes == sorted(holes)
        for hole in holes:
            assert area(hole) < 0
            assert shell == min((s for s in shells if is_inside(hole[0], s)), key=area)
    rings = [ring for polygon in polygons for ring in polygon]
    assert all(ring[0] == ring[-1] == min(ring) for ring in rings)
    assert (shape.n_pieces, shape.n_holes) == (
        len(polygons),
        len(rings) - len(polygons),
    )
    return rings


def test_parent_cell_at_multiple_resolutions(spark):
    parents = {
        7: "872830828",
        6: "86283082f",
        5: "85283083f",
        3: "832830fff",
        0: "8029fffff",
    }
    cells_df = create_local_df(spark, [("872830828ffffff",), (None,)], "h3_7 string")
    assert_rows(
        cells_df.select(
            *(hexgrid.parent_cell("h3_7", resolution) for resolution in parents)
        ),
        [tuple(prefix + "ffffff" for prefix in parents.values()), (None,) * 5],
    )


def test_single_cell_produces_exact_wkt(spark):
    assert collect_shapes(spark, {"one": [(0, 0)]}, size=0.5)["one"].geom == (
        "POLYGON ((-0.500000 -0.500000, 0.000000 -1.000000, 0.500000 -0.500000, 0.500000 0.500000, "
        "0.000000 1.000000, -0.500000 0.500000, -0.500000 -0.500000))"
    )


def test_shapes_handle_holes_islands_and_random_cells(spark):
    lattice = [coord for radius in range(9) for coord in hex_ring(radius)]
    rng = random.Random(1)
    cells_by_loc = {
        "solid": hex_ring(0) + hex_ring(1),
        "holed": hex_ring(1),
        "apart": [(0, 0), (2, 0)],
        "nested": hex_ring(1) + hex_ring(3) + hex_ring(5),
    } | {f"scatter {n}": rng.sample(lattice, n) for n in range(60, 200, 10)}
    shapes = collect_shapes(spark, cells_by_loc)
    assert shapes.keys() == cells_by_loc.keys()
    for name, shape in shapes.items():
        assert sum(map(area, assert_well_formed(shape))) == 6 * len(cells_by_loc[name])
    counts = [
        (shapes[name].n_pieces, shapes[name].n_holes) for name in list(cells_by_loc)[:4]
    ]
    assert counts == [(1, 0), (1, 1), (2, 0), (3, 3)]


def test_shape_crossing_antimeridian_is_not_split(spark):
    shape = collect_shapes(spark, {"reef": hex_ring(1)}, west=179.5)["reef"]
    rings = assert_well_formed(shape)
    assert sum(map(area, rings)) == 36
    assert (min(rings[0])[0], max(rings[0])[0]) == (176.5, 182.5)


def test_shapes_match_reference_boundary_edges_and_are_published(
    spark, folder, database
):
    def run_reference_query(name: str) -> list[tuple]:
        return database.sql(load_definition(name)).fetchall()

    expected_edges = defaultdict(set)
    for *loc, x, y, to_x, to_y, _ in run_reference_query("dissolve_locations"):
        expected_edges[tuple(loc)].add(
            (round(x % 360, 6), y, round(to_x % 360, 6), to_y)
        )
    cell_counts = {
        row[:3]: row[3] for row in run_reference_query("location_area_measures")
    }
    shapes = {row[:3]: row for row in locations.location_wkt(spark, folder).collect()}
    assert {loc: shape.n_cells for loc, shape in shapes.items()} == cell_counts
    for loc, shape in shapes.items():
        edges = (edge for ring in assert_well_formed(shape) for edge in pairwise(ring))
        actual_edges = {
            (round(x % 360, 6), y, round(u % 360, 6), v) for (x, y), (u, v) in edges
        }
        assert actual_edges == expected_edges[loc]

    dates = defaultdict(list)
    for row in run_reference_query("location_interview_dates"):
        dates[row[:3]].append(row[3:5])
    expected = [
        (f"{loc[0]}_{loc[1]}_LOC", *loc, shape.geom, *interview_date)
        for loc, shape in shapes.items()
        for interview_date in dates.get(loc, [(None, None)])
    ]
    assert_rows(steps.join_location_dates(spark, folder), expected)
    registered = database.sql(
        "SELECT code, year FROM survey_registry WHERE code <> 'FJI'"
    ).fetchall()
    assert_rows(
        jobs.prepare_locations(spark, folder),
        [row for row in expected if row[1:3] in registered],
    )


def test_connected_components_of_long_chains_and_stars(spark):
    chain, star = range(50_000), range(-300, -2)
    edges = [*pairwise(chain), *((-3, leaf) for leaf in star), (-1, -2), (-2, -1)]
    edges_df = create_local_df(spark, edges, "a int, b int").repartition(8)
    members = defaultdict(set)
    for node, component in connected_components(
        edges_df, links_per_task=10_000
    ).collect():
        members[component].add(node)
    assert sorted(members.values(), key=min) == [set(star), {-1, -2}, set(chain)]


def brute_force_panels(cells_by_loc: dict[tuple, set]) -> list[tuple]:
    panel_by_loc = {loc: {loc} for loc in cells_by_loc}
    for a, b in combinations(cells_by_loc, 2):
        is_similar = 2 * len(cells_by_loc[a] & cells_by_loc[b]) >= len(
            cells_by_loc[a] | cells_by_loc[b]
        )
        if is_similar and a[0] == b[0] and a[1] != b[1] and b not in panel_by_loc[a]:
            merged = panel_by_loc[a] | panel_by_loc[b]
            panel_by_loc |= dict.fromkeys(merged, merged)
    return [
        (
            *loc,
            "_".join(map(str, min(members))),
            len(members),
            len({m[1] for m in members}),
        )
        for loc, members in panel_by_loc.items()
    ]


def random_locations(
    seed: int, n_cells: int, max_sample_size: int, shared_cells: set
) -> dict[tuple, set]:
    rng, cells_by_loc = random.Random(seed), {}
    for i in range(400):
        loc = rng.choice(["AAA", "BBB"]), rng.randint(2018, 2020), f"L{i}"
        start = rng.randrange(n_cells)
        sampled_cells = rng.sample(
            range(start, start + max_sample_size), rng.randint(1, max_sample_size)
        )
        cells_by_loc[loc] = {*sampled_cells, *shared_cells}
    return cells_by_loc


LOCATION_CASES = {
    "overlapping": random_locations(1, 300, 9, set()),
    "one cell in all": random_locations(2, 150, 2, {999}),
    "one core in all": random_locations(3, 200, 8, {996, 997, 998, 999}),
    "crowd of near copies": random_locations(4, 40, 6, set(range(990, 1000)))
    | {("AAA", 2021, "half of the core"): set(range(990, 996))},
    "chain": {("AAA", 2018 + n % 2, f"L{n}"): {n, n + 1, n + 2} for n in range(60)},
    "copies in one year": {("AAA", 2020, f"L{n}"): {1} for n in range(5)},
}


def make_location_cells(spark, cells_by_loc: dict[tuple, set]):
    rows = [
        {"code": code, "year": year, "loc_id": loc_id, "h3_7": cell_id(cell)}
        for (code, year, loc_id), cells in cells_by_loc.items()
        for cell in cells
    ]
    return table(
        spark, "location_cells", [*rows, *rows[:9], {"loc_id": "nowhere", "h3_7": None}]
    )


@pytest.mark.parametrize("places", LOCATION_CASES.values(), ids=list(LOCATION_CASES))
def test_panels_match_brute_force(spark, places):
    assert_rows(
        panels.assign_panel_ids(make_location_cells(spark, places)),
        brute_force_panels(places),
    )


def test_panels_match_brute_force_with_one_hub_per_year(spark, monkeypatch):
    monkeypatch.setattr(panels, "HUBS_PER_YEAR", 1)
    cells_by_loc = LOCATION_CASES["overlapping"]
    assert_rows(
        panels.assign_panel_ids(make_location_cells(spark, cells_by_loc)),
        brute_force_panels(cells_by_loc),
    )


def near_duplicate_clusters(size: int) -> dict[tuple, set]:
    """Build three disconnected clusters of near-duplicate locations.

    Cells shared across clusters are less frequent than cells specific to one cluster.
    """
    rng, cells_by_loc = random.Random(size), {}
    for cluster in range(3):
        cluster_cells = set(range(100 * cluster, 100 * cluster + 12))
        for i in range(size):
            noise = rng.sample(range(1000, 1060), 2)
            cells_by_loc["AAA", 2018 + i % 2, f"{cluster}-{i}"] = {
                *cluster_cells,
                *range(900, 906),
                *noise,
            }
        cells_by_loc |= {
            ("AAA", 2018, f"{cluster}-copy {i}"): cluster_cells for i in range(7 * size)
        }
    return cells_by_loc


def test_candidate_pairs_grow_linearly_for_disconnected_clusters(spark, monkeypatch):
    verify = panels._verified
    n_candidates = defaultdict(int)

    def count_and_verify(candidates, ranked):
        n_candidates[size] += candidates.count()
        return verify(candidates, ranked)

    monkeypatch.setattr(panels, "_verified", count_and_verify)
    for size in (30, 150, 450):
        cells_by_loc = near_duplicate_clusters(size)
        panels_df = panels.assign_panel_ids(make_location_cells(spark, cells_by_loc))
        if size == 30:
            assert_rows(panels_df, brute_force_panels(cells_by_loc))
        assert_rows(
            panels_df.groupBy("h3_loc_id").count().select("count"), [(8 * size,)] * 3
        )
    assert n_candidates[450] < 3.6 * n_candidates[150]


@pytest.mark.parametrize("tile_degrees", [0.25, 90])
def test_nearest_weather_cell_matches_breadth_first_search(spark, tile_degrees):
    rng = random.Random(5)
    land = [(q, r) for q in range(1, 30) for r in range(1, 12) if rng.random() < 0.6]
    source_coords = rng.sample(land, 4)
    visited = frontier = {
        coord: (weather_id(lattice_number(*coord)), 0) for coord in source_coords
    }
    while frontier:
        candidates = defaultdict(list)
        for (q, r), (source, n_steps) in frontier.items():
            for dq, dr in hex_ring(1):
                candidates[q + dq, r + dr].append((source, n_steps + 1))
        frontier = {
            coord: min(candidates[coord])
            for coord in land
            if coord in candidates and coord not in visited
        }
        visited = visited | frontier
    assert len(visited) < len(land)

    monthly_rows = [
        {"h3_5": visited[coord][0], "timestamp": date(2020, 1, 1)}
        for coord in source_coords * 2
    ]
    nearest_df = nearest.find_nearest_weather_cell(
        table(spark, "grid_cells", [hexagon(*coord, size=0.01) for coord in land]),
        table(spark, "weather_monthly", monthly_rows),
        tile_degrees,
    )
    assert_rows(
        nearest_df,
        [
            (hexagon(*coord)["h3_7"], *visited.get(coord, (None, None)))
            for coord in land
        ],
    )


def test_approx_ground_coverage_is_close_to_exact_counts(spark, folder, database):
    exact = database.sql(f"""
        SELECT code, year, count(*), count(DISTINCT h3_7), count(DISTINCT h3_5)
        FROM location_cells JOIN ({load_definition("cell_parents")}) USING (h3_7)
        GROUP BY ROLLUP (code, year)""").fetchall()
    estimates = {
        row[1:3]: row
        for row in locations.approx_ground_coverage(spark, folder).collect()
    }
    assert len(estimates) == len(exact)
    for code, year, n_rows, *counts in exact:
        row, grain = estimates[code, year], (
            "survey" if year else "country" if code else "all"
        )
        assert (row.grain, row.n_rows) == (grain, n_rows)
        assert [row.cells, row.weather_cells] == pytest.approx(counts, rel=0.05, abs=2)
