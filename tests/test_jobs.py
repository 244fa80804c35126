"""Tests for the batch jobs, using a small synthetic collection with one survey per failure mode."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from hearthgrid.operators import drought
from hearthgrid.plans import (
    analysis,
    households,
    locations,
    revisions,
    surveys,
    weather,
)
from hearthgrid.plans.archive import MonthlyArchive
from hearthgrid.plans.screening import screen_surveys
from hearthgrid.queries import jobs
from hearthgrid.queries.definitions import load_definition
from hearthgrid.sources.datasets import DatasetFolder
from hearthgrid.sources.tables import Inputs
from tests.builders import hexagon, module_name, report, table, weather_id
from tests.compare import assert_rows, assert_same_table

STATUSES = {
    "AAA": "accepted",
    "CIV": "accepted",
    "FJI": "accepted",
    "REG": "registered",
    "NOS": "no_spatial",
    "MON": "missing_months",
    "NOP": "no_persons",
    "INC": "no_persons",
    "PID": "repeated_pid",
    "TWO": "repeated_pid",
    "RAT": "person_rate",
    "DIS": "repeated_hhid",
    "HHR": "household_rate",
    "NOC": "no_cells",
}
ACCEPTED = [code for code, status in STATUSES.items() if status == "accepted"]

# Each survey has one two-person household. These are the per-member overrides of the defaults.
MEMBERS = {
    "AAA": ({"tv": 1, "strata": " ", "psu": "7"},) * 2,
    "CIV": ({"filename": module_name("GPWG", "CIV"), "strata": "", "psu": "north"},)
    * 2,
    "NOP": ({"filename": module_name("ALL", "NOP", version="V00")},) * 2,
    "INC": ({"welfare": None}, {"urban": None}),
    "PID": ({"pid": None}, {"pid": None}),
    "DIS": ({"tv": 1}, {}),
    "HHR": ({"welfare": 1}, {"welfare": 99999}),
}
PUBLISHED_RATES = {"AAA": 0.004, "FJI": 0.04, "RAT": 0.5, "HHR": 0.5}
VARIABLES = {
    **dict.fromkeys(
        ("code", "countryname", "hhid", "strata", "psu", "loc_id"), "character"
    ),
    **dict.fromkeys(("year", "tv", "poor_300ln", "boat", "unheard_of"), "integer"),
    "int_date": "Date",
}


@pytest.fixture(scope="module")
def collection(spark) -> Inputs:
    def make_module_row(name: str, code: str) -> dict:
        return {"filename": module_name(name, code), "code": code}

    cell = hexagon(0, 0)
    table_rows = {
        "persons": [
            make_module_row("ALL", code) | {"pid": str(pid)} | overrides
            for code in STATUSES
            for pid, overrides in enumerate(MEMBERS.get(code, ({}, {})))
        ],
        "household_spatial": [
            make_module_row("SPAT", code)
            | {"int_year": 2020, "int_month": None if code == "MON" else 3}
            for code in [*STATUSES, "TWO"]
            if code != "NOS"
        ],
        "location_cells": [
            make_module_row("H3", code) | {"h3_7": h3_7}
            for code in STATUSES.keys() - {"NOC"}
            for h3_7 in (cell["h3_7"], cell["h3_7"], None)
        ],
        "grid_cells": [cell],
        "weather_monthly": [
            {"h3_5": weather_id(i), "code": code, "timestamp": date(2020, 1, 1)}
            for i, code in enumerate(["AAA", "CIV", "FJI", "ZZZ"])
        ],
        "file_catalog": [
            make_module_row("SPAT", code) | {"module": "SPAT"} for code in STATUSES
        ]
        + [
            {"filename": f"{code}.parquet", "collection": "WEATHER", "size_bytes": size}
            for code, size in {
                "AAA": 1,
                "CIV": 524287999,
                "FJI": 524288000,
                "ZZZ": 1,
            }.items()
        ],
        "price_factors": [
            {"code": code, "countryname": ' "Isle", The '} for code in STATUSES
        ],
        "published_rates": [
            {"code": code, "headcount": rate} for code, rate in PUBLISHED_RATES.items()
        ],
        "survey_registry": [
            {"code": "REG"},
            {"code": "REG"},
            {"code": "AAA", "source": "gmd"},
        ],
        "variable_catalog": [
            {"name": name, "pos": pos, "type": dtype}
            for pos, (name, dtype) in enumerate(VARIABLES.items())
        ],
    }
    inputs = Inputs(
        spark, **{name: table(spark, name, rows) for name, rows in table_rows.items()}
    )
    return inputs.replace(persons=inputs.persons.withColumn("boat", F.lit(1.0)))


def files_in(folder: Path, dataset: str = "") -> set[Path]:
    """Return the part files under `folder` whose parent directory name contains `dataset`.

    Every write generates new file names, so an unchanged set means that nothing was rewritten.
    """
    return {path for path in folder.rglob("part-*") if dataset in path.parent.name}


def test_prepare_surveys_reports_first_failure_and_writes_only_accepted(
    collection, tmp_path
):
    result = surveys.prepare_surveys(collection, str(tmp_path))
    assert_rows(
        result,
        [
            (c, 2020, s, *((2, 1, 3) if c in ACCEPTED else (0, 0, 0)))
            for c, s in STATUSES.items()
        ],
    )
    output = surveys.SurveyOutput(collection.spark, str(tmp_path))
    for level, folder in output.datasets.items():
        assert folder.paths().keys() == {f"{code}_2020_{level}" for code in ACCEPTED}
    stored_df = output.datasets["hh"].read_one("AAA_2020_hh")
    assert stored_df.columns == [name for name in VARIABLES if name != "unheard_of"]
    assert_rows(
        stored_df,
        [
            (
                "AAA",
                ' "Isle", The ',
                "1",
                " ",
                "7",
                "L1",
                2020,
                1,
                0,
                1,
                date(2020, 3, 1),
            )
        ],
    )
    errors_df = output.errors.read().where(F.col("message").startswith(F.col("code")))
    skipped = [
        (code, status) for code, status in STATUSES.items() if code not in ACCEPTED
    ]
    assert_rows(errors_df.select("code", "status"), skipped)
    assert output.variables.read().count() == len(VARIABLES)


def test_clean_first_run_needs_no_registry_and_writes_no_error_log(
    collection, tmp_path
):
    required = (
        "persons",
        "household_spatial",
        "location_cells",
        "price_factors",
        "published_rates",
    )
    inputs = Inputs(
        collection.spark,
        file_catalog=collection.file_catalog.where("code = 'AAA'"),
        **{name: getattr(collection, name) for name in (*required, "variable_catalog")},
    )
    surveys.prepare_surveys(inputs, str(tmp_path))
    output = surveys.SurveyOutput(collection.spark, str(tmp_path))
    assert_rows(output.registry.read().select("level", "obs"), [("ind", 2), ("hh", 1)])
    assert not output.errors.exists()


def test_interrupted_run_resumes_without_duplicates_or_rewrites(collection, tmp_path):
    def interrupt_before_registering(names: list[str]) -> None:
        if names == ["CIV_2020"]:
            raise InterruptedError

    output = surveys.SurveyOutput(collection.spark, str(tmp_path))
    with pytest.raises(InterruptedError):
        surveys.prepare_surveys(
            collection, str(tmp_path), 1, interrupt_before_registering
        )
    committed_files = files_in(tmp_path, "AAA")
    orphan_files = files_in(tmp_path, "CIV")
    assert committed_files and orphan_files and output.registry.read().count() == 5

    surveys.prepare_surveys(collection, str(tmp_path))
    assert (
        files_in(tmp_path, "AAA") == committed_files
        and not files_in(tmp_path) & orphan_files
    )
    dataset_files = files_in(tmp_path, "dataset")
    assert (
        surveys.prepare_surveys(collection, str(tmp_path))
        .where("status = 'accepted'")
        .isEmpty()
    )
    assert files_in(tmp_path, "dataset") == dataset_files
    new_rows = [
        (' "Isle", The ', code, 2020, "HBS", level, obs, "GMD")
        for code in ACCEPTED
        for level, obs in (("ind", 2), ("hh", 1))
    ]
    assert_rows(
        output.registry.read(),
        [*map(tuple, collection.survey_registry.collect()), *new_rows],
    )
    assert_rows(
        output.datasets["ind"].row_counts(),
        [(f"{code}_2020_ind", 2) for code in ACCEPTED],
    )


def test_error_log_lists_every_skipped_survey(spark, folder, database):
    statuses = [
        row[:3] for row in database.sql(load_definition("prepare_surveys")).fetchall()
    ]
    errors_df = jobs.quarantine_surveys(spark, folder).dropna().drop("message")
    assert_rows(errors_df, [row for row in statuses if row[2] != "accepted"])


def test_households_are_published_with_per_survey_schemas(collection, tmp_path):
    spark = collection.spark
    destinations = [f"{tmp_path}/one", f"{tmp_path}/two"]
    metadata = {"AAA": (' "Isle", The ', 11), "CIV": ("Côte d'Ivoire", 9)}
    expected = [
        (
            name,
            code,
            2020,
            1,
            n,
            f"{code}_2020",
            *(module_name(m, code) for m in ("ALL", "SPAT")),
        )
        for code, (name, n) in metadata.items()
    ]
    for _ in range(2):
        manifest_df = households.publish_households(
            collection, destinations, str(tmp_path)
        )
        assert_rows(manifest_df, expected)
    for destination in destinations:
        assert_rows(spark.read.parquet(f"{destination}/surveys.parquet"), expected)
        published = DatasetFolder(spark, f"{destination}/households")
        assert_rows(published.row_counts(), [("AAA_2020", 1), ("CIV_2020", 1)])
        assert not {"strata", "tv"} & set(published.read_one("CIV_2020").columns)


def test_cast_failures_and_strict_rate_failures_are_logged(collection, tmp_path):
    type_col = F.when(F.col("name") == "psu", "integer").otherwise(F.col("type"))
    inputs = collection.replace(
        variable_catalog=collection.variable_catalog.withColumn("type", type_col)
    )
    manifest_df = households.publish_households(
        inputs, [f"{tmp_path}/one"], str(tmp_path)
    )
    assert_rows(manifest_df.select("code"), [("AAA",)])
    errors_df = collection.spark.read.csv(f"{tmp_path}/publish_errors", header=True)
    publish_failures_df = errors_df.where(F.col("code").isin(ACCEPTED)).select(
        "code", "status"
    )
    assert_rows(publish_failures_df, [("CIV", "untyped"), ("FJI", "strict_rate")])


def test_manifest_retains_earlier_surveys_and_excludes_cast_failures(
    collection, tmp_path
):
    spark = collection.spark
    destinations = [f"{tmp_path}/one", f"{tmp_path}/two"]
    rooms_col = F.when(F.col("code") == "CIV", "abc").otherwise("3")
    invalid_inputs = collection.replace(
        persons=collection.persons.withColumn("rooms", rooms_col)
    )
    manifest_df = households.publish_households(
        invalid_inputs, destinations, str(tmp_path)
    )
    assert_rows(manifest_df.select("code"), [("AAA",)])
    errors_df = spark.read.csv(f"{tmp_path}/publish_errors", header=True)
    assert_rows(errors_df.where("status = 'untyped'").select("code"), [("CIV",)])

    registry_df = table(spark, "survey_registry", [{"code": "AAA"}, {"code": "REG"}])
    rerun_inputs = collection.replace(survey_registry=registry_df)
    households.publish_households(rerun_inputs, destinations, str(tmp_path))
    for destination in destinations:
        stored_df = spark.read.parquet(f"{destination}/surveys.parquet")
        assert_rows(stored_df.select("code"), [("AAA",), ("CIV",)])


def test_incremental_runs_add_new_surveys_without_rewriting_published_ones(
    collection, tmp_path
):
    destinations = [f"{tmp_path}/one", f"{tmp_path}/two"]
    log_dir = tmp_path / "logs"
    initial_inputs = collection.replace(
        file_catalog=collection.file_catalog.where("code <> 'CIV'")
    )
    households.publish_new_households(initial_inputs, destinations, str(log_dir))
    published = set(tmp_path.glob("*/households/*=AAA_2020/part-*"))
    households.publish_new_households(collection, destinations, str(log_dir))
    assert (
        len(published) == 2
        and set(tmp_path.glob("*/households/*=AAA_2020/part-*")) == published
    )
    for destination in destinations:
        stored_df = collection.spark.read.parquet(f"{destination}/surveys.parquet")
        assert_rows(stored_df.select("code", "run"), [("AAA", 1), ("CIV", 2)])
    assert {log.parent.name for log in log_dir.glob("*/publish_errors")} == {
        "run_1",
        "run_2",
    }


def test_extra_catalog_variable_varying_within_household_does_not_change_status(
    collection,
):
    age_variable_df = table(
        collection.spark,
        "variable_catalog",
        [{"name": "age", "pos": 99, "type": "numeric"}],
    )
    screening = screen_surveys(
        collection.replace(
            persons=collection.persons.withColumn(
                "age", 30.0 + F.col("pid").cast("double")
            ),
            variable_catalog=collection.variable_catalog.union(age_variable_df),
        )
    )
    assert_rows(screening.verdicts.select("code", "status"), list(STATUSES.items()))
    households_df = surveys.build_household_dataset(screening, screening.accepted())
    assert_rows(households_df.select("age"), [(30.0,)] * len(ACCEPTED))


def test_no_overwrite_skips_only_surveys_complete_in_all_destinations(
    collection, tmp_path
):
    destinations = [f"{tmp_path}/one", f"{tmp_path}/two"]
    registry_df = table(
        collection.spark, "survey_registry", [{"code": c} for c in [*ACCEPTED, "NOC"]]
    )
    inputs = collection.replace(survey_registry=registry_df)
    locations.publish_cells(inputs, registry_df, destinations)
    locations.publish_shapes(inputs, registry_df.where("code = 'AAA'"), destinations)
    locations.publish_shapes(
        inputs, registry_df.where("code = 'CIV'"), destinations[:1]
    )
    files_before = files_in(tmp_path, "AAA")
    assert_rows(
        locations.prepare_locations(inputs, destinations, overwrite=False),
        [
            ("AAA_2020_H3", "kept", 3),
            ("AAA_2020_LOC", "kept", 1),
            ("CIV_2020_H3", "written", 3),
            ("CIV_2020_LOC", "written", 1),
            ("FJI_2020_H3", "written", 3),
        ],
    )
    assert files_in(tmp_path, "AAA") == files_before and files_in(
        tmp_path / "two", "CIV_2020_LOC"
    )


def test_prepare_weather_requires_registered_survey_and_size_limit_is_optional(
    collection, tmp_path, caplog
):
    destinations = [f"{tmp_path}/one", f"{tmp_path}/two"]
    limit = weather.WHOLE_FILE_READER_BYTES
    weather.prepare_weather(collection, destinations)
    files_before = files_in(tmp_path, "AAA")
    registry_df = table(
        collection.spark, "survey_registry", [{"code": code} for code in ACCEPTED * 2]
    )
    inputs = collection.replace(survey_registry=registry_df)
    assert_rows(
        weather.prepare_weather(inputs, destinations, overwrite=False, max_bytes=limit),
        [("AAA_weather", "kept", 1), ("CIV_weather", "written", 1)],
    )
    assert files_in(tmp_path, "AAA") == files_before
    assert caplog.text.count("is skipped") == 1 and "FJI is skipped" in caplog.text
    unlimited_df = weather.prepare_weather(inputs, destinations)
    assert_rows(unlimited_df, [(f"{code}_weather", "written", 1) for code in ACCEPTED])


def test_dataset_without_new_rows_is_not_copied_or_reported_as_written(
    collection, tmp_path
):
    registry_df = table(
        collection.spark, "survey_registry", [{"code": "AAA"}, {"code": "CIV"}]
    )
    inputs = collection.replace(survey_registry=registry_df)
    weather.prepare_weather(inputs, [f"{tmp_path}/one"])
    filtered_inputs = inputs.replace(
        weather_monthly=inputs.weather_monthly.where("code <> 'CIV'")
    )
    actions_df = weather.prepare_weather(
        filtered_inputs, [f"{tmp_path}/one", f"{tmp_path}/two"]
    )
    assert_rows(actions_df, [("AAA_weather", "written", 1), ("CIV_weather", "kept", 1)])
    assert files_in(tmp_path / "two", "AAA") and not files_in(tmp_path / "two", "CIV")


def test_drought_indices_are_published_for_surveyed_countries(spark, folder, inputs):
    surveyed_df = inputs.weather_monthly.join(
        inputs.survey_registry, "code", "left_semi"
    )
    published_df = jobs.publish_drought_indices(spark, folder)
    assert published_df.where("dataset <> code || '_drought'").isEmpty()
    assert (
        published_df.count()
        == surveyed_df.select("h3_5", "timestamp").distinct().count()
    )
    for index_fn in (drought.spi6, drought.spei6):
        columns = ["h3_5", "timestamp", f"haz_{index_fn.__name__}"]
        expected = index_fn(surveyed_df).select(columns).dropna().toArrow()
        assert_same_table(published_df.select(columns).dropna().toArrow(), expected)


def test_drought_job_fits_full_cell_series_and_skips_published_countries(
    spark, tmp_path
):
    monthly_rows = [
        {
            "h3_5": weather_id(1),
            "code": "AAA" if i >= 144 else "ZZZ",
            "timestamp": date(2000 + i // 12, i % 12 + 1, 1),
            "haz_r": None if i == 155 else i**2 % 97,
        }
        for i in range(156)
    ]
    inputs = Inputs(
        spark,
        weather_monthly=table(spark, "weather_monthly", monthly_rows * 2),
        survey_registry=table(
            spark, "survey_registry", [{"code": "AAA"}, {"code": "BBB"}]
        ),
    )
    for overwrite, action in ((True, "written"), (False, "kept")):
        actions_df = weather.publish_drought_indices(inputs, [str(tmp_path)], overwrite)
        assert_rows(actions_df, [("AAA_drought", action, 12)])
    indices_df = spark.read.parquet(f"{tmp_path}/drought")
    assert_rows(indices_df.agg(F.count("haz_spi6"), F.count("haz_spei6")), [(11, 0)])


def test_only_higher_priority_release_replaces_survey(spark, tmp_path):
    target = DatasetFolder(spark, str(tmp_path))

    def merge_release(code: str, version: str, module: str, n_households: int):
        name = module_name(module, code, version=version)
        catalog_row = {
            "filename": name,
            "code": code,
            "vermast": version,
            "module": module,
        }
        persons_df = table(
            spark,
            "persons",
            [{"filename": name, "hhid": n} for n in range(n_households)],
        )
        catalog_df = table(spark, "file_catalog", [catalog_row] * 2)
        actions_df = revisions.merge_releases(target, persons_df, catalog_df)
        return {row.code: row.action for row in actions_df.collect()}

    assert merge_release("AAA", "V02", "GPWG", 5) == {"AAA": "inserted"}
    assert merge_release("BBB", "V01", "ALL", 1) == {"AAA": "kept", "BBB": "inserted"}
    assert merge_release("AAA", "v02", "ALL", 2) == {"AAA": "replaced", "BBB": "kept"}
    files_before = files_in(tmp_path)
    for late_release in (("V01", "ALL", 9), ("v02", "ALL", 2), ("V03", "ALL", 0)):
        assert merge_release("AAA", *late_release) == {"AAA": "kept", "BBB": "kept"}
    assert files_in(tmp_path) == files_before
    row_counts_df = revisions.summarise_stored_releases(target).select("code", "n_rows")
    assert_rows(row_counts_df, [("AAA", 2), ("BBB", 1)])


def test_archive_merge_upserts_complete_months_and_is_idempotent(spark, tmp_path):
    months = [date(1999, 1, 1), date(2023, 1, 1), date(2023, 3, 1)]
    rows = [
        {"h3_5": weather_id(1), "timestamp": month, "haz_t": 5, "haz_r": 5}
        for month in months
    ]
    daily_df = table(
        spark, "weather_daily", [report(day, r=1, code="BBB") for day in range(1, 70)]
    )
    archive = MonthlyArchive(spark, str(tmp_path))
    old_partition_files = []
    for _ in range(2):
        archive.start(table(spark, "weather_monthly", rows * 2))
        archive.merge(daily_df)
        old_partition_files.append(files_in(tmp_path, "1990"))
        assert_rows(
            archive.read().select("timestamp", "code", "haz_t", "haz_r", "origin"),
            [
                (date(1999, 1, 1), "AAA", 5.0, 5.0, "kept"),
                (date(2023, 1, 1), "BBB", None, 31.0, "replaced"),
                (date(2023, 2, 1), "BBB", None, 28.0, "inserted"),
                (date(2023, 3, 1), "AAA", 5.0, 5.0, "kept"),
            ],
        )
    assert old_partition_files[0] and old_partition_files[0] == old_partition_files[1]


def test_rebuilding_analysis_dataset_does_not_duplicate_households(
    collection, tmp_path
):
    for _ in range(2):
        stored_df = analysis.build_analysis_dataset(collection, str(tmp_path))
        assert_rows(
            stored_df.select("code"), [(code,) for code in STATUSES.keys() - {"INC"}]
        )
