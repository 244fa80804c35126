"""Builders for small test input tables. All countries, households and values are synthetic."""

import io
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from hearthgrid.functions.money import PRICE_FACTORS
from hearthgrid.sources.tables import SCHEMAS, get_declared_types, create_local_df


def module_name(
    module: str, code: str = "AAA", year: int = 2020, version: str = "V01"
) -> str:
    return f"{code}_{year}_HBS_{version}_M_V01_A_GMD_{module}.dta"


DEFAULT_IDS = {
    "code": "AAA",
    "year": 2020,
    "survname": "HBS",
    "hhid": 1,
    "loc_id": "L1",
}
DEFAULTS = {
    "persons": {
        "filename": module_name("ALL"),
        "welfare": 4380,
        "weight": 1,
        "urban": 0,
    },
    "household_spatial": {"filename": module_name("SPAT")},
    "location_cells": {"filename": module_name("H3")},
    "grid_cells": {"area_km2": 5},
    "price_factors": {"countryname": "Alpha", "datalevel": 2}
    | dict.fromkeys(PRICE_FACTORS, 2),
    "file_catalog": {
        "collection": "GMD",
        "vermast": "V01",
        "veralt": "V01",
        "size_bytes": 1,
    },
    "survey_registry": {"level": "hh", "source": "GMD"},
    "variable_catalog": {"label": "", "unit_hh": 1, "unit_ind": 1},
}


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Build an input table from partial rows, filling in omitted columns from the defaults."""
    columns, rows = get_declared_types(name), list(rows)
    assert all(row.keys() <= columns.keys() for row in rows)
    filled_rows = (DEFAULT_IDS | DEFAULTS.get(name, {}) | row for row in rows)
    return create_local_df(
        spark, ([row.get(c) for c in columns] for row in filled_rows), SCHEMAS[name]
    )


def weather_id(number: int) -> str:
    """Return the resolution-5 H3 id for a cell number."""
    return f"{0x85 << 52 | number << 30 | (1 << 30) - 1:x}"


def cell_id(parent: int, child: int = 0) -> str:
    """Return the H3 id of a resolution-7 cell within `weather_id(parent)`."""
    return f"{0x87 << 52 | parent << 30 | child << 24 | (1 << 24) - 1:x}"


def lattice_number(q: int, r: int) -> int:
    return (q + 500) * 1000 + r + 500


def hexagon(q: int, r: int, size: float = 1.0, west: float = 0.0) -> dict:
    """Build a grid row at axial coordinates (q, r), in its own weather cell. Size 1 has area 6."""
    offsets = ((1, -1), (1, 1), (0, 2), (-1, 1), (-1, -1), (0, -2))
    vertices = (
        ((2 * q + r + dx) * size + west, (3 * r + dy) * size) for dx, dy in offsets
    )
    boundary = [
        {"lng": round(x - 360 * (x > 180), 6), "lat": round(y, 6)} for x, y in vertices
    ]
    return {"h3_7": cell_id(lattice_number(q, r)), "boundary": boundary}


def hex_ring(radius: int) -> list[tuple[int, int]]:
    """Return the axial coordinates at distance `radius` from the origin."""
    span = range(-radius, radius + 1)
    return [
        (q, r) for q in span for r in span if max(abs(q), abs(r), abs(q + r)) == radius
    ]


def report(day_of_year: int, revision: int = 0, cell: int = 1, **measures) -> dict:
    """Build a daily weather report for the given day of 2023."""
    return {
        "h3_5": weather_id(cell),
        "obs_date": date(2023, 1, 1) + timedelta(day_of_year - 1),
        "received_at": datetime(2024, 1, 1, tzinfo=UTC) + timedelta(revision),
    } | measures


def stata_file(columns: dict, version: int = 118, **options) -> bytes:
    buffer = io.BytesIO()
    pd.DataFrame(columns).to_stata(
        buffer, write_index=False, version=version, **options
    )
    return buffer.getvalue()
