"""Test CSV tables, Parquet datasets, keyed tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from hearthgrid.sources import scratch, storage
from hearthgrid.sources.csv_tables import CsvTable
from hearthgrid.sources.datasets import DatasetFolder, ReplicatedDatasets
from hearthgrid.sources.keyed import KeyedTable
from hearthgrid.sources.tables import Inputs, create_local_df
from tests.compare import assert_rows

COLUMNS = "id int, text string"
COLUMNS_WITH_DATASET = f"{COLUMNS}, dataset string"
TEXTS = [
    None,
    "",
    " both ends ",
    'a "b", c',
    "back\\",
    "Côte ≥",
    "two\nlines",
    "NA",
    "#1",
    '"',
]


@pytest.mark.parametrize("for_spreadsheets", [False, True])
def test_csv_round_trips_edge_case_strings(spark, tmp_path, for_spreadsheets):
    rows = [*enumerate(TEXTS), (None, None)]
    table = CsvTable(spark, f"{tmp_path}/list", COLUMNS)
    assert_rows(table.read(), [])
    table.write(create_local_df(spark, rows, COLUMNS), for_spreadsheets)
    header = "\N{BYTE ORDER MARK}id,text\r\n" if for_spreadsheets else "id,text\n"
    assert next(tmp_path.glob("list/*.csv")).read_bytes().startswith(header.encode())
    table.append(create_local_df(spark, rows, COLUMNS).select("text", "id"))
    assert_rows(table.read(), rows * 2)


def test_single_csv_file_supports_null_marker_and_validates_header(spark, tmp_path):
    (tmp_path / "old.csv").write_text('"id","text"\nNA,"x"\n')
    assert_rows(
        CsvTable(spark, f"{tmp_path}/old.csv", COLUMNS).read(null_text="NA"),
        [(None, "x")],
    )
    with pytest.raises(Exception, match="header"):
        CsvTable(
            spark, f"{tmp_path}/old.csv", "text string, id string"
        ).read().collect()


def test_replace_overwrites_only_matching_partitions_and_preserves_data_on_failure(
    spark, tmp_path
):
    folder = DatasetFolder(spark, str(tmp_path))
    edge_cases = [(2, "", "007"), (3, "", "a/b c=%[1]")]
    folder.replace(
        create_local_df(
            spark, [(0, "", "A"), (1, "", "A"), *edge_cases], COLUMNS_WITH_DATASET
        )
    )
    folder.replace(create_local_df(spark, [(9, "", "A")], COLUMNS_WITH_DATASET))
    failing_df = spark.range(9).selectExpr(
        "int(1 / (8 - id)) AS id", "'' AS text", "'A' AS dataset"
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        folder.replace(failing_df)
    assert_rows(folder.read(COLUMNS_WITH_DATASET), [(9, "", "A"), *edge_cases])
    assert_rows(folder.row_counts(["007", "absent"]), [("007", 1)])


def test_dataset_is_published_only_when_fully_replicated(spark, tmp_path):
    replicas = ReplicatedDatasets(spark, [f"{tmp_path}/one", f"{tmp_path}/two"], "kind")
    replicas.first.replace(
        create_local_df(spark, [(1, "", "half")], COLUMNS_WITH_DATASET)
    )
    replicas.replace(
        create_local_df(spark, [(2, "", "whole")], COLUMNS_WITH_DATASET), ["whole"]
    )
    assert replicas.published() == {"whole"}
    with pytest.raises(ValueError, match="twice"):
        ReplicatedDatasets(spark, [f"{tmp_path}/one", f"file:{tmp_path}/one/"], "kind")


def test_upsert_can_move_last_row_out_of_partition(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), COLUMNS, ["id"])
    initial_df = create_local_df(
        spark, [(1, "old", "A"), (2, "old", "B"), (3, "old", "C")], COLUMNS_WITH_DATASET
    )
    table.upsert(initial_df, ["A", "B", "C"])
    table.upsert(
        create_local_df(
            spark, [(1, "new", "B"), (4, "new", "B")], COLUMNS_WITH_DATASET
        ),
        ["A", "B"],
    )
    assert_rows(
        table.read(),
        [(1, "new", "B"), (2, "old", "B"), (3, "old", "C"), (4, "new", "B")],
    )


def test_upsert_recovers_from_interrupted_swap_without_data_loss(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), COLUMNS, ["id"])
    table.upsert(
        create_local_df(
            spark, [(1, "old", "A"), (2, "old", "A")], COLUMNS_WITH_DATASET
        ),
        ["A"],
    )
    original_replace = table.folder.replace

    def fail_after_partial_write(df):
        original_replace(df.where(F.col("id") == 1))
        raise InterruptedError

    monkeypatch.setattr(table.folder, "replace", fail_after_partial_write)
    with pytest.raises(InterruptedError):
        table.upsert(
            create_local_df(spark, [(1, "new", "A")], COLUMNS_WITH_DATASET), ["A"]
        )
    reopened = KeyedTable(spark, str(tmp_path), COLUMNS, ["id"])
    reopened.upsert(
        create_local_df(spark, [(3, "new", "B")], COLUMNS_WITH_DATASET), ["B"]
    )
    assert_rows(reopened.read(), [(1, "new", "A"), (2, "old", "A"), (3, "new", "B")])


def test_materialize_writes_to_shared_folder(spark):
    file, *_ = scratch.materialize(spark.range(3)).inputFiles()
    assert Path(scratch.get_shared_folder(spark)).name in file


def test_release_deletes_only_scratch_tables(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/kept")
    dfs = scratch.materialize(spark.range(3)), spark.read.parquet(f"{tmp_path}/kept")
    files = [df.inputFiles()[0] for df in dfs]
    scratch.release(*dfs)
    storage.delete_temp_folder(spark, f"{tmp_path}/kept")
    assert [storage.exists(spark, file) for file in files] == [False, True]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch.get_shared_folder(session) == "hdfs:///shared"


def test_inputs_raise_on_unknown_or_missing_tables(spark):
    with pytest.raises(ValueError, match="people"):
        Inputs(spark, people=spark.range(1))
    with pytest.raises(LookupError, match="persons"):
        Inputs(spark).persons.count()
