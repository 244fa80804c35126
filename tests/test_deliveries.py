"""Stata ingestion from a table or directory: per-file schemas and quarantine of bad files."""

import io
import re

import numpy as np
import pandas as pd
import pytest
from hearthgrid.plans import ingest
from hearthgrid.queries import deliveries as queries
from hearthgrid.sources.files import (
    build_module_manifest,
    list_files,
    within_size_limit,
)
from hearthgrid.variables import ALIASES
from tests.builders import module_name, stata_file, table
from tests.compare import assert_rows


def inbox(spark, contents: dict):
    return table(
        spark, "module_files", [{"path": p, "content": c} for p, c in contents.items()]
    )


def cast_value(value, target_type: str):
    if isinstance(value, str):
        if target_type == "string":
            return value
        value = (
            float(value) if re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+) *", value) else None
        )
    if value is None or np.isnan(value):
        return None
    if target_type == "int":
        return round(value) if abs(value) < 2**31 else None
    return f"{value:.0f}" if target_type == "string" else float(value)


def read_reference_frames(database, *suffixes: str) -> dict[str, pd.DataFrame | None]:
    """Map each file path with a matching suffix to a pandas DataFrame, or None if unreadable."""
    frames = {}
    for path, content in database.sql(
        "SELECT path, content FROM module_files"
    ).fetchall():
        if path.endswith(suffixes):
            try:
                frames[path] = pd.read_stata(
                    io.BytesIO(content), convert_categoricals=False
                )
            except Exception:
                frames[path] = None
    return frames


def build_reference_rows(frames: dict, column_types: dict) -> list[tuple]:
    rows = []
    for path, frame in frames.items():
        for obs_no, record in enumerate(
            [] if frame is None else frame.to_dict("records"), 1
        ):
            pairs = [
                [cast_value(record.get(n), t) for n in (v, ALIASES.get(v))]
                for v, t in column_types.items()
            ]
            rows.append(
                (
                    path,
                    obs_no,
                    *(
                        alias_value if value is None else value
                        for value, alias_value in pairs
                    ),
                )
            )
    return rows


def test_lists_and_ingests_directory_tree(spark, tmp_path):
    valid_path = f"a b/100%/{module_name('ALL')}"
    empty_path = module_name("GPWG")
    contents = {
        valid_path: stata_file({"pid": ["p"]}),
        empty_path: b"",
        "x/listing.dta": b"?",
        "x.txt": b"?",
    }
    root = tmp_path / "in box"
    for path, content in contents.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    files_df = list_files(spark, str(root), "*.dta")

    manifest_df = build_module_manifest(files_df).select(
        "path", "folder", "module", "dataset", "size_bytes"
    )
    size = len(contents[valid_path])
    assert_rows(
        manifest_df,
        [
            (valid_path, "a b/100%", "ALL", "AAA_2020", size),
            (empty_path, "", "GPWG", "AAA_2020", 0),
        ],
    )
    assert_rows(
        manifest_df.where(within_size_limit(size)).select("path"), [(empty_path,)]
    )

    persons_df = ingest.ingest_persons(files_df, f"{tmp_path}/out")
    assert_rows(persons_df.select("path", "pid"), [(valid_path, "p")])
    (quarantined,) = spark.read.parquet(f"{tmp_path}/out/unreadable_persons").collect()
    assert quarantined.path == empty_path and quarantined.reason


def test_directory_and_table_ingestion_match_for_hidden_paths_and_large_files(
    spark, tmp_path
):
    small_file = stata_file({"pid": ["p"]}, 114)
    large_file = stata_file({"welfare": np.arange(45_000.0)})
    content_by_dir = {
        "_resent": small_file,
        "b/.sync": large_file,
        "c:d/[x]": b"",
        ".y": large_file[:-9_000],
    }
    contents = {
        f"{name}/{module_name('ALL')}": content
        for name, content in content_by_dir.items()
    }
    for path, content in contents.items():
        (tmp_path / "tree" / path).parent.mkdir(parents=True)
        (tmp_path / "tree" / path).write_bytes(content)

    def ingest_and_collect(files_df, output_dir: str) -> list[list]:
        totals_df = (
            ingest.ingest_persons(files_df, output_dir)
            .groupBy("path")
            .sum("obs_no", "welfare")
        )
        unreadable_df = spark.read.parquet(f"{output_dir}/unreadable_persons")
        return [
            sorted(df.collect())
            for df in (build_module_manifest(files_df), totals_df, unreadable_df)
        ]

    spark.conf.set("spark.sql.sources.binaryFile.maxLength", 1_000)
    try:
        directory_results = ingest_and_collect(
            list_files(spark, f"{tmp_path}/tree"), f"{tmp_path}/one"
        )
    finally:
        spark.conf.unset("spark.sql.sources.binaryFile.maxLength")
    assert list(map(len, directory_results)) == [4, 2, 2]
    assert directory_results == ingest_and_collect(
        inbox(spark, contents), f"{tmp_path}/two"
    )


class ByteCountingFile(io.BytesIO):
    """An in-memory file that counts the bytes read from it."""

    n_read = 0

    def read(self, size=-1):
        content = super().read(size)
        self.n_read += len(content)
        return content
