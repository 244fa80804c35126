"""Test streaming jobs with late data, restarts and failures just before a batch commits."""

import math
import time
from datetime import date
from pathlib import Path
from urllib.parse import unquote, urlsplit

import pytest
from pyspark.errors import StreamingQueryException

from hearthgrid.sources.datasets import DatasetFolder
from hearthgrid.streaming.batches import start_stream, read_table_stream
from hearthgrid.streaming.heat_spells import HeatSpells
from hearthgrid.streaming.inbox import Inbox
from hearthgrid.streaming.ingest import ModuleIngest
from hearthgrid.streaming.monthly_weather import MonthlyWeather
from hearthgrid.streaming.poverty_monitor import PovertyMonitor
from hearthgrid.streaming.spatial_match import SpatialMatch
from tests.builders import module_name, report, stata_file, table
from tests.compare import assert_rows


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends rows to a source table and returns its stream."""

    def append_rows(name: str, rows: list[dict]):
        table(spark, name, rows).coalesce(1).write.parquet(
            f"{tmp_path}/{name}", mode="append"
        )
        return read_table_stream(spark, f"{tmp_path}/{name}", name)

    return append_rows


def process_available(job, *streams, stop_once: bool = False):
    """Process all available input and return the job's result.

    With `stop_once`, fail between writing and committing a batch, then restart to replay it.
    """
    if stop_once:
        original_add_batch = job.add_batch

        def fail_before_commit(batch_df, batch_id):
            original_add_batch(batch_df, batch_id)
            raise InterruptedError("stopped by the test")

        job.add_batch = fail_before_commit
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            job.start(*streams).awaitTermination()
        job.add_batch = original_add_batch
    job.start(*streams).awaitTermination()
    return job.result()


def test_module_files_are_ingested_exactly_once(spark, tmp_path):
    root = tmp_path / "inbox"
    job = ModuleIngest(spark, f"{tmp_path}/job")
    inbox = Inbox(spark, str(root), f"{tmp_path}/log", files_per_batch=3)
    subdir = root / "_x" / ".y"
    subdir.mkdir(parents=True)
    module_bytes = stata_file(
        {"welfare": [1.0, math.nan], "weight_p": [2.5, 4.0], "urban": [0, 1]}
    )
    (root / "a_ALL.dta").write_bytes(module_bytes)
    process_available(job, inbox.stream())

    (subdir / "a_ALL.dta").write_bytes(module_bytes)
    (subdir / "cut_GPWG.dta").write_bytes(module_bytes[:200])
    (subdir / "empty_ALL.dta").touch()
    (subdir / "a_H3.dta").write_bytes(module_bytes)
    assert_rows(
        process_available(job, inbox.stream(), stop_once=True),
        [
            ("a_ALL.dta", "ingested", 2, 1, 2.5),
            ("_x/.y/a_ALL.dta", "ingested", 2, 1, 2.5),
            ("_x/.y/cut_GPWG.dta", "quarantined", 0, 0, None),
            ("_x/.y/empty_ALL.dta", "quarantined", 0, 0, None),
        ],
    )


def test_running_inbox_logs_new_files(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    inbox = Inbox(spark, f"{tmp_path}/inbox", f"{tmp_path}/log")
    inbox.note_arrivals()
    query = inbox.keep_noting("1 second")
    deadline = time.monotonic() + 90
    (tmp_path / "inbox" / "late").touch()
    while spark.read.parquet(inbox.log).isEmpty() and time.monotonic() < deadline:
        query.awaitTermination(0.5)
    query.stop()
    assert_rows(spark.read.parquet(inbox.log).select("path"), [("late",)])


def test_backlog_is_processed_in_multiple_batches_without_data_loss(
    spark, tmp_path, deliver
):
    for day in (1, 2, 3):
        deliver("weather_daily", [report(day)])
    batch_sizes = []
    stream = read_table_stream(spark, f"{tmp_path}/weather_daily", "weather_daily", 1)
    query = start_stream(
        stream, lambda df, _: batch_sizes.append(df.count()), str(tmp_path), None
    )
    query.awaitTermination()
    assert batch_sizes == [1, 1, 1]


HISTORY = [report(day, cell=cell, tx=40) for cell in range(100) for day in (1, 2, 40)]
HOUSEHOLDS = [{"hhid": hhid} for hhid in range(200)]


@pytest.mark.parametrize(
    ("job_type", "store", "history", "late"),
    [
        (MonthlyWeather, "months", {"weather_daily": HISTORY}, [report(3, tx=41)]),
        (HeatSpells, "runs", {"weather_daily": HISTORY}, [report(3, tx=41)]),
        (
            SpatialMatch,
            "arrivals",
            {"persons": HOUSEHOLDS, "household_spatial": HOUSEHOLDS},
            [{}],
        ),
    ],
)
def test_late_row_reads_and_rewrites_only_affected_bucket(
    spark, tmp_path, deliver, monkeypatch, job_type, store, history, late
):
    job = job_type(spark, f"{tmp_path}/job", buckets=4)
    store = tmp_path / "job" / store
    process_available(job, *(deliver(name, rows) for name, rows in history.items()))
    initial_files = set(store.glob("dataset=*/part-*"))
    read_files = set()
    original_read = DatasetFolder.read

    def read_and_track_files(folder, *args):
        df = original_read(folder, *args)
        read_files.update(Path(unquote(urlsplit(uri).path)) for uri in df.inputFiles())
        return df

    monkeypatch.setattr(DatasetFolder, "read", read_and_track_files)
    job.start(*(deliver(name, late) for name in history)).awaitTermination()
    changed_files = initial_files ^ set(store.glob("dataset=*/part-*"))
    assert len({file.parent for file in initial_files}) >= 4
    assert (
        len({file.parent for file in read_files & initial_files})
        == len({f.parent for f in changed_files})
        == 1
    )
    with pytest.raises(ValueError, match="4 buckets"):
        job_type(spark, f"{tmp_path}/job", buckets=5)


def test_monthly_weather_applies_revisions_and_ignores_stale_reports(
    spark, tmp_path, deliver
):
    job = MonthlyWeather(spark, f"{tmp_path}/job")
    initial_reports = [
        report(1, tx=45, r=9),
        report(2, 5, tx=30, r=1),
        report(1, cell=2, r=7),
    ]
    process_available(
        job, deliver("weather_daily", [*initial_reports, report(32, r=3)])
    )
    late_reports = [report(1, 1, tx=math.nan, r=2), report(2, tx=50, r=50)] * 2
    monthly_df = process_available(
        job, deliver("weather_daily", late_reports), stop_once=True
    )
    assert_rows(
        monthly_df.select("n_days", "haz_txx", "haz_tx35", "haz_r", "haz_rx1day"),
        [
            (2, 30.0, 0.0, 3.0, 2.0),
            (1, None, None, 7.0, 7.0),
            (1, None, None, 3.0, 3.0),
        ],
    )


def test_late_reports_merge_split_and_remove_heat_spells(spark, tmp_path, deliver):
    job = HeatSpells(spark, f"{tmp_path}/job")

    def process_reports(reports: list[dict], stop_once: bool = False):
        result_df = process_available(
            job, deliver("weather_daily", reports), stop_once=stop_once
        )
        return result_df.select("first_day", "n_days", "peak_tx")

    hot_days = [report(day, tx=36) for day in (29, 30, 32, 33, 34, 60, 61, 62)]
    march_spell = (date(2023, 3, 1), 3, 36.0)
    assert_rows(process_reports(hot_days), [(date(2023, 2, 1), 3, 36.0), march_spell])
    assert_rows(
        process_reports([report(31, tx=44)], True),
        [(date(2023, 1, 29), 6, 44.0), march_spell],
    )
    assert_rows(
        process_reports([report(30, 2, tx=35)], True),
        [(date(2023, 1, 31), 4, 44.0), march_spell],
    )
    assert_rows(
        process_reports([report(30, 1, tx=50), report(32, 1, tx=math.nan)]),
        [march_spell],
    )
    assert_rows(job.runs.read().select("n_days"), [(1,), (1,), (2,), (3,)])


def test_poverty_monitor_revalidates_file_as_rows_arrive(spark, tmp_path, deliver):
    prices_df = table(spark, "price_factors", [{}])
    published_df = table(spark, "published_rates", [{"headcount": 0.5}])
    job = PovertyMonitor(prices_df, published_df, f"{tmp_path}/job")
    filename = module_name("ALL")
    incomplete_df = deliver("persons", [{"urban": None}])
    assert_rows(
        process_available(job, incomplete_df), [(filename, 1, 0, 0, None, 0.5, False)]
    )
    half_poor_df = deliver("persons", [{}, {"welfare": 1}])
    assert_rows(
        process_available(job, half_poor_df, stop_once=True),
        [(filename, 3, 2, 0, 0.5, 0.5, True)],
    )
    missing_prices_df = deliver("persons", [{"survname": "other"}])
    assert_rows(
        process_available(job, missing_prices_df),
        [(filename, 4, 3, 1, None, 0.5, False)],
    )


def test_spatial_match_joins_each_pair_once_regardless_of_arrival_order(
    spark, tmp_path, deliver
):
    job = SpatialMatch(spark, f"{tmp_path}/job")
    persons_df = deliver("persons", [{"hhid": 1, "urban": 1}, {"hhid": None}])
    spatial_df = deliver(
        "household_spatial", [{"hhid": 2, "loc_id": None}, {"hhid": None}]
    )
    assert_rows(process_available(job, persons_df, spatial_df), [])
    persons_df = deliver(
        "persons", [{"hhid": 2, "weight": 5}, {"hhid": 1}, {"hhid": 3}]
    )
    spatial_df = deliver("household_spatial", [{"hhid": 1}] * 2)
    assert_rows(
        process_available(job, persons_df, spatial_df, stop_once=True),
        [("AAA", 2020, "L1", 4, 2, 4.0), ("AAA", 2020, None, 1, 0, 5.0)],
    )
    assert job.pairs.read().count() == 5
