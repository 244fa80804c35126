"""Test queries end to end on small synthetic tables against hand-calculated results."""

import math
from datetime import date

import pyarrow.parquet as pq
import pytest

from hearthgrid.queries import discover_queries
from hearthgrid.sources.tables import SCHEMAS
from tests.builders import cell_id, hexagon, module_name, report, table, weather_id
from tests.compare import assert_rows

SURVEY = ("AAA", 2020)
YEARS = (2016, 2018, 2020)


@pytest.fixture(scope="module")
def defaults(spark):
    rows = {"price_factors": [{"year": year} for year in YEARS]}
    return {name: table(spark, name, rows.get(name, [])).toArrow() for name in SCHEMAS}


@pytest.fixture
def run(spark, tmp_path, defaults):
    """Provide a function that runs a query on the given rows.

    By default, every survey has price factors and all other tables are empty.
    """

    def run_query(query_name: str, **rows_by_table: list[dict]):
        overrides = {
            name: table(spark, name, rows).toArrow()
            for name, rows in rows_by_table.items()
        }
        for name, arrow_table in (defaults | overrides).items():
            pq.write_table(arrow_table, tmp_path / f"{name}.parquet")
        return discover_queries()[query_name](spark, str(tmp_path))

    return run_query


def person(
    dollars_per_day: float, weight: float = 1, year: int = 2020, **overrides
) -> dict:
    """Build a person row with the given welfare in dollars per day."""
    fields = {"welfare": dollars_per_day * 1460, "weight": weight, "year": year}
    return {"filename": module_name("ALL", year=year)} | fields | overrides


def months(cell: int, year: int, **series: list) -> list[dict]:
    """Build monthly weather rows for one cell, starting in January of `year`."""
    return [
        {"h3_5": weather_id(cell), "timestamp": date(year + n // 12, n % 12 + 1, 1)}
        | dict(zip(series, values))
        for n, values in enumerate(zip(*series.values()))
    ]


def make_location_tables(**locations: list[dict]) -> dict[str, list[dict]]:
    """Build location and grid rows from each location's per-cell measures.

    Each location lists its cells twice, plus one cell missing from the grid and one null cell.
    """
    cells, grid = [], []
    for index, (loc_id, measures) in enumerate(locations.items()):
        ids = [cell_id(index, child) for child in range(len(measures))]
        grid += [{"h3_7": h3_7} | row for h3_7, row in zip(ids, measures)]
        cells += [
            {"loc_id": loc_id, "h3_7": h3_7} for h3_7 in [*ids, *ids, cell_id(99), None]
        ]
    return {"location_cells": cells, "grid_cells": grid}


def test_poverty_profile_treats_null_region_as_separate_group(run):
    persons = [
        person(1.5, 2, subnatid1="North"),
        person(3, urban=1),
        person(0),
        person(0, 0),
    ]
    groups = [
        ("survey", None, None, 3, 4.0, 0.75, 0.5, 0.375),
        ("region", "North", None, 1, 2.0, 1.0, 0.5, 0.25),
        ("region", None, None, 2, 2.0, 0.5, 0.5, 0.5),
        ("area", None, 0, 2, 3.0, 1.0, 2 / 3, 0.5),
        ("area", None, 1, 1, 1.0, 0.0, 0.0, 0.0),
        ("region_area", "North", 0, 1, 2.0, 1.0, 0.5, 0.25),
        ("region_area", None, 0, 1, 1.0, 1.0, 1.0, 1.0),
        ("region_area", None, 1, 1, 1.0, 0.0, 0.0, 0.0),
    ]
    assert_rows(
        run("poverty_profile", persons=persons), [SURVEY + group for group in groups]
    )


def test_single_cluster_stratum_does_not_contribute_to_standard_error(run):
    persons = [
        person(1, psu="a"),
        person(9),
        person(1, 2, strata="alone"),
        person(1, year=2018),
    ]
    # The null stratum has cluster scores of 1/16 and -3/16, each 1/8 from their mean.
    expected = [
        (*SURVEY, 2, 3, 0.75, math.sqrt(2 * 2 / 64)),
        ("AAA", 2018, 1, 1, 1.0, None),
    ]
    assert_rows(run("poverty_standard_errors", persons=persons), expected)


def test_poverty_change_decomposes_into_growth_and_distribution(run):
    persons = [
        *(person(y, year=2016) for y in (1, 2, 2, 3)),
        person(1, 2),
        person(7, 2),
    ]
    # Doubling all 2016 welfare values would give a poverty rate of 25%.
    assert_rows(
        run("poverty_trends", persons=persons),
        [
            ("AAA", 2016, 2.0, 0.75, *[None] * 4),
            (*SURVEY, 4.0, 0.5, 2016, -0.25, -0.5, 0.25),
        ],
    )


def test_poverty_transitions_exclude_households_that_skip_a_wave(run):
    persons = [person(1, 9, 2016, hhid=hhid) for hhid in (1, 2, 3)]
    persons += [
        person(1, 1, 2018, hhid=1),
        person(5, 3, 2018, hhid=2),
        person(5, hhid=3),
    ]
    persons.append(
        person(9, 7, 2018, hhid=1, filename=module_name("ALL", "AAA", 2018, "V00"))
    )
    assert_rows(
        run("household_poverty_transitions", persons=persons),
        [
            ("AAA", 2016, 2018, 1, 1, 1, 1.0, 0.25),
            ("AAA", 2016, 2018, 1, 0, 1, 3.0, 0.75),
        ],
    )


def test_labor_shares_include_only_working_age_persons_and_non_null_flags(run):
    persons = [
        person(1, 1, age=15, lstatus=1, empstat=4),
        person(9, 3, age=64.5, lstatus=1),
        person(1, 1, age=30, lstatus=2, industrycat4=1),
        person(1, 5, age=30, lstatus=3),
        *(
            person(1, 50, age=age, lstatus=status)
            for age, status in ((65, 1), (14, 1), (30, 4))
        ),
        person(1, 2, age=30, lstatus=3, male=1),
    ]
    assert_rows(
        run("labor_market_indicators", persons=persons),
        [
            (*SURVEY, None, 10.0, 0.5, 0.2, 1.0, None, 0.25),
            (*SURVEY, 1, 2.0, 0.0, *[None] * 4),
        ],
    )


def test_summary_statistics_are_weighted_and_count_nulls(run):
    types = {"rooms": "integer", "tv": "logical", "car": "logical", "roof": "factor"}
    catalog = [
        {"name": n, "pos": pos, "type": types[n], "hh": 1}
        for pos, n in enumerate(types)
    ]
    persons = [
        person(3, 3, rooms=1, tv=1),
        person(3, 1, rooms=5, tv=1),
        person(3),
        person(3, 0, car=1),
    ]
    assert_rows(
        run("survey_summary_statistics", persons=persons, variable_catalog=catalog),
        [
            (*SURVEY, "rooms", 2, 1, 2.0, math.sqrt(3), 1.0, 5.0),
            (*SURVEY, "tv", 2, 1, 1.0, 0.0, 1.0, 1.0),
            (*SURVEY, "car", 0, 3, *[None] * 4),
        ],
    )


def interviews(*visits: tuple) -> dict[str, list[dict]]:
    """Build spatial tables from (`hhid`, year, month) tuples, with one weather cell per `hhid`."""
    locations = [{"year": year, "loc_id": f"L{hhid}"} for hhid, year, _ in visits]
    return {
        "household_spatial": [
            loc | {"hhid": hhid, "int_year": year, "int_month": month}
            for loc, (hhid, year, month) in zip(locations, visits)
        ],
        "location_cells": [
            loc | {"h3_7": cell_id(v[0])} for loc, v in zip(locations, visits)
        ],
        "grid_cells": [
            {"h3_7": cell_id(hhid), "pop": 10} for hhid in {v[0] for v in visits}
        ],
    }


def test_temperature_bands_include_lower_bound_and_handle_negative_values(run):
    temperatures = {1: 20.0, 2: 21.9, 3: -0.5}
    result_df = run(
        "poverty_by_temperature",
        persons=[
            person(1, 1, hhid=1),
            person(5, 3, hhid=2),
            person(2, 4, hhid=3),
            person(1, hhid=4),
        ],
        weather_monthly=[
            m for n, t in temperatures.items() for m in months(n, 2019, haz_t=[t] * 12)
        ],
        **interviews(*((hhid, 2020, 1) for hhid in range(1, 5))),
    )
    assert_rows(
        result_df,
        [("AAA", 20, 2, 4.0, 0.5, 0.25, 4.0), ("AAA", -2, 1, 4.0, 0.5, 1.0, 2.0)],
    )


def test_panel_changes_skip_years_without_households(run):
    result_df = run(
        "location_panel_changes",
        persons=[person(1, year=2016), person(5)],
        weather_monthly=months(1, 2015, haz_t=[10] * 12)
        + months(1, 2019, haz_t=[14] * 12),
        **interviews(*((1, year, 1) for year in YEARS)),
    )
    expected = [
        (2016, 1, 1.0, -2.0, None, None, None),
        (2020, 1, 0.0, 2.0, 2016, -1.0, 4.0),
    ]
    assert_rows(result_df, [("AAA_2016_L1", *row) for row in expected])


def test_cell_missing_from_grid_has_parents_and_null_polygon(run):
    vertices = [
        {"lng": lng, "lat": lat}
        for lng, lat in ((179.5, 0), (-179.25, -1e-6), (179, 2))
    ]
    matched_cell = "872a1072bffffff"
    unmatched_cell = "872a10700ffffff"
    result_df = run(
        "cell_boundaries",
        location_cells=[
            {"h3_7": cell}
            for cell in (matched_cell, matched_cell, unmatched_cell, None)
        ],
        grid_cells=[{"h3_7": matched_cell, "boundary": vertices}],
    )
    ring = "179.500000 0.000000, -179.250000 -0.000001, 179.000000 2.000000, 179.500000 0.000000"
    assert_rows(
        result_df.drop("code", "year", "loc_id"),
        [
            (
                matched_cell,
                "862a1072fffffff",
                "852a1073fffffff",
                f"POLYGON (({ring}))",
                True,
            ),
            (unmatched_cell, "862a10707ffffff", "852a1073fffffff", None, None),
        ],
    )


def test_interview_dates_are_deduplicated_sorted_and_grouped_by_survey_urban_status(
    run,
):
    date_parts = {1: (11, 2), 2: (3, None), 3: (11, 2), 4: (None, 5), 5: (1, 1)}
    spatial = [
        {"hhid": hhid, "urban": 1, "int_year": 2020, "int_month": month, "int_day": day}
        for hhid, (month, day) in date_parts.items()
    ]
    persons = [{"hhid": hhid, "urban": int(hhid == 4)} for hhid in (1, 1, 2, 3, 4)]
    assert_rows(
        run("location_interview_dates", persons=persons, household_spatial=spatial),
        [(*SURVEY, "L1", 0, "2020-03-01, 2020-11-02", 2), (*SURVEY, "L1", 1, None, 0)],
    )


def test_area_ratios_exclude_cells_missing_either_measure(run):
    complete_cell = {"pop": 100, "pop_female": 60, "pop_flood": 10, "city_minutes": 10}
    cells = [
        complete_cell,
        {"pop": 300, "pop_flood": 30, "city_minutes": 50},
        {"area_km2": 2, "road_m": 9},
    ]
    assert_rows(
        run(
            "location_area_measures",
            **make_location_tables(town=cells, waste=[{"pop": 0, "pop_female": 0}]),
        ),
        [
            (*SURVEY, "town", 3, 12.0, 400.0, 40.0, 60.0, 40.0, 10.0, 4.5, 40.0),
            (*SURVEY, "waste", 1, 5.0, 0.0, 0.0, *[None] * 5),
        ],
    )


def test_settlement_class_ties_resolve_to_lowest_class(run):
    class_populations = [(30, 4), (12, 1), (12, 3), (21, 2), (10, 90), (None, 90)]
    town_cells = [
        {"dou_class": dou_class, "pop": pop} for dou_class, pop in class_populations
    ]
    assert_rows(
        run(
            "location_urbanisation",
            **make_location_tables(
                town=town_cells, waste=[{"dou_class": 11, "pop": 0}]
            ),
        ),
        [
            (*SURVEY, "town", 0.0, 40.0, 0.0, 20.0, 0.0, 0.0, 40.0, 12),
            (*SURVEY, "waste", *[None] * 8),
        ],
    )


def test_night_lights_change_excludes_cells_missing_either_year(run):
    def make_lights(value_2015: float | None, value_2020: float) -> list:
        return [7, 7, 7, value_2015, 7, 7, 7, 7, value_2020]

    town_cells = [
        {"lights": make_lights(2, 3)},
        {"lights": make_lights(None, 7), "area_km2": 15},
        {"lights": [9] * 8},
    ]
    tables = make_location_tables(
        town=town_cells, new=[{"lights": make_lights(0, 1)}], dark=[{"lights": []}, {}]
    )
    assert_rows(
        run("location_night_lights", **tables).drop("code", "year"),
        [("town", 6.0, 50.0), ("new", 1.0, None), ("dark", None, None)],
    )


def test_parent_areas_count_each_grid_cell_once(run):
    # Children 0 to 7 share one resolution-6 parent, and 8 to 15 the next.
    cells = [{"h3_7": cell_id(1, child)} for child in (0, 0, 1, 8)] + [
        {"loc_id": "L2", "h3_7": cell_id(2)}
    ]
    grid = [
        {"h3_7": cell_id(1, child), "built_km2": km2}
        for child, km2 in ((0, None), (5, 2), (16, 4))
    ]
    assert_rows(
        run("location_parent_areas", location_cells=cells, grid_cells=grid),
        [(*SURVEY, "L1", 2, 2, 10.0, 2.0), (*SURVEY, "L2", 1, 0, None, None)],
    )


def test_monthly_temperature_uses_latest_reports_and_requires_min_and_max_for_range(
    run,
):
    reports = [report(1, t=99, tn=-99, tx=99), report(1, 1, t=10, tn=4, tx=16)]
    reports += [report(2, t=20, tn=math.nan, tx=30), report(31), report(32, t=math.nan)]
    assert_rows(
        run("monthly_temperature", weather_daily=reports * 2).drop("h3_5"),
        [
            (date(2023, 1, 1), 3, 15.0, 4.0, 23.0, 12.0, 4.0, 30.0),
            (date(2023, 2, 1), 1, *[None] * 6),
        ],
    )


def test_soil_moisture_is_averaged_and_evaporation_is_summed_without_scaling(run):
    reports = [
        report(1, mrsos=10, pet=2),
        report(2, mrsos=20),
        report(3, mrsos=math.nan, pet=3),
    ]
    assert_rows(
        run(
            "monthly_soil_moisture", weather_daily=[*reports, report(32, pet=math.nan)]
        ).drop("h3_5"),
        [(date(2023, 1, 1), 2, 15.0, 5.0), (date(2023, 2, 1), 0, None, None)],
    )


def test_anomalies_use_calendar_month_baseline_across_all_years(run):
    monthly_rows = months(1, 2001, haz_t=[8, 5], haz_r=[10, 0]) * 2
    monthly_rows += months(1, 2002, haz_t=[10, 5], haz_r=[None, 0]) + months(
        1, 2003, haz_t=[12], haz_r=[30]
    )
    assert_rows(
        run("weather_anomalies", weather_monthly=monthly_rows).drop("h3_5"),
        [
            (date(2001, 1, 1), 10.0, -2.0, -1.0, 20.0, 50.0),
            (date(2002, 1, 1), 10.0, 0.0, 0.0, 20.0, None),
            (date(2003, 1, 1), 10.0, 2.0, 1.0, 20.0, 150.0),
            *((date(year, 2, 1), 5.0, 0.0, None, 0.0, None) for year in (2001, 2002)),
        ],
    )


def test_heat_exposure_requires_complete_year_and_thirty_hot_days(run):
    hot_days = {
        1: [30] + [0] * 11,
        2: [29] + [0] * 11,
        3: [30] * 11,
        4: [30] * 11 + [None],
    }
    result_df = run(
        "population_heat_exposure",
        grid_cells=[{"h3_7": cell_id(cell), "pop": 10 * cell} for cell in hot_days],
        weather_monthly=[
            m for n, days in hot_days.items() for m in months(n, 2020, haz_tx35=days)
        ]
        * 2,
    )
    assert_rows(result_df, [(*SURVEY, 30.0, 10.0, 880.0, 880 / 30)])


def test_fieldwork_calendar_fills_empty_months_and_counts_first_visits(run):
    visits = [
        (1, 2020, 11, "a"),
        (1, 2021, 5, "a"),
        (2, 2020, 11, "a"),
        (3, 2020, 11, None),
    ]
    visits += [(4, 2021, 1, "b"), (5, 2021, None, "c")]
    spatial = [
        dict(zip(("hhid", "int_year", "int_month", "loc_id"), visit))
        for visit in visits
    ]
    assert_rows(
        run("fieldwork_calendar", household_spatial=spatial).drop("code", "year"),
        [
            (date(2020, 11, 1), 3, 1, 0.75),
            (date(2020, 12, 1), 0, 0, 0.75),
            (date(2021, 1, 1), 1, 1, 1.0),
        ],
    )


def test_link_coverage_counts_distinct_join_keys_on_each_side(run):
    aliased_row = {"code": None, "countrycode": "AAA", "hhid": 3}
    result_df = run(
        "module_link_coverage",
        persons=[
            {},
            {},
            {"hhid": 2},
            aliased_row,
            {"code": None, "hhid": 8},
            {"hhid": None},
        ],
        household_spatial=[
            {},
            {"hhid": 9, "loc_id": "l1"},
            {"hhid": None, "loc_id": None},
        ],
        location_cells=[
            {"h3_7": cell_id(*indices)} for indices in ((1, 0), (1, 1), (2, 0))
        ]
        + [{"loc_id": "l1"}],
        grid_cells=[{"h3_7": cell_id(2)}],
        weather_monthly=months(1, 2020, haz_t=[None]),
    )
    assert_rows(result_df, [(*SURVEY, 3, 2, 1, 2, 1, 3, 2, 1)])


def test_role_sets_rank_variables_by_position_and_preserve_labels(run):
    label = 'Größe, "net" '
    catalog = [
        {
            "name": "a",
            "pos": 9,
            "type": "numeric",
            "hh": 1,
            "outcome": "Welfare",
            "label": label,
        },
        {"name": "b", "pos": 2, "type": "factor", "hh": 1, "fe": 0, "outcome": ""},
    ]
    assert_rows(
        run("catalog_role_sets", variable_catalog=catalog),
        [
            (role, "a", rank, "double", label)
            for role, rank in (("hh", 2), ("outcome", 1), ("type_numeric", 1))
        ]
        + [(role, "b", 1, "int", "") for role in ("hh", "type_factor")],
    )


def test_prepares_locations_and_weather_for_newly_accepted_survey_in_same_run(run):
    catalog_rows = [
        {"filename": module_name("SPAT", c), "code": c, "module": "SPAT"}
        for c in ("AAA", "BBB")
    ]
    result_df = run(
        "prepare_all_datasets",
        persons=[{"pid": "1"}, {"pid": "2"}, {"pid": "3", "hhid": 2, "urban": 1}],
        household_spatial=[{"hhid": hhid, "int_month": 1} for hhid in (1, 2)],
        location_cells=[{"h3_7": hexagon(0, 0)["h3_7"]}] * 4,
        grid_cells=[hexagon(0, 0)],
        weather_monthly=months(1, 2020, haz_t=[1] * 5),
        file_catalog=[
            *catalog_rows,
            {"filename": "AAA.parquet", "collection": "WEATHER"},
        ],
        variable_catalog=[
            {"name": n, "pos": len(n), "type": "numeric", "weather": len(n)}
            for n in ("t", "tv")
        ],
    )
    survey_counts = {"AAA_2020_ind": 3, "AAA_2020_hh": 2, "AAA_2020_h3": 4}
    row_counts = {
        "surveys": survey_counts
        | {"survey_list": 2, "variable_list": 2, "survey_prep_errors": 1},
        "locations": {"AAA_2020_H3": 4, "AAA_2020_LOC": 2},
        "weather": {"AAA_weather": 5, "weather_varlist": 1},
    }
    assert_rows(
        result_df,
        [(job, *entry) for job in row_counts for entry in row_counts[job].items()],
    )
