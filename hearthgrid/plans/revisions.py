"""Maintain a person table with the highest-ranked release received for each survey."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthgrid.functions.names import PERSON_MODULES, survey_dataset_name
from hearthgrid.operators.schema import normalize_ids
from hearthgrid.operators.worklist import select_preferred_file
from hearthgrid.sources.datasets import (
    DATASET_COLUMN,
    DatasetFolder,
    repartition_by_dataset,
)
from hearthgrid.sources.scratch import materialize
from hearthgrid.variables import SURVEY_KEY

# Release metadata is stored on every row, which takes almost no space in Parquet. Data and version
# are therefore replaced together and cannot get out of sync.
RELEASE_FIELDS = [*SURVEY_KEY, "filename", "module", "vermast", "veralt"]
RELEASE_COLUMN = """release struct<
    code: string, year: int, filename: string, module: string, vermast: string, veralt: string>"""


def merge_releases(
    table: DatasetFolder, persons: DataFrame, file_catalog: DataFrame
) -> DataFrame:
    """Write each survey's highest-ranked catalog release if it outranks the stored one.

    Entries in `file_catalog` with no rows in `persons` are ignored. Releases are ranked by version,
    then module (full before short), then file name ascending. A new release overwrites all rows of
    its survey and leaves other surveys untouched. Returns every stored survey with the `action`
    taken: inserted, replaced or kept.
    """
    stored_releases = table.read(RELEASE_COLUMN).select("release.*").distinct()
    candidate_releases = (
        file_catalog.where(F.col("module").isin(*PERSON_MODULES))
        .join(persons.select("filename").distinct(), "filename", "left_semi")
        .select(RELEASE_FIELDS)
    )
    stored_files = stored_releases.select(
        *SURVEY_KEY, F.col("filename").alias("stored_file")
    )
    module_order = F.array_position(F.lit(list(PERSON_MODULES)), F.col("module"))
    action = (
        F.when(F.isnull("stored_file"), "inserted")
        .when(F.col("stored_file") == F.col("filename"), "kept")
        .otherwise("replaced")
    )
    merge_actions = materialize(
        select_preferred_file(
            stored_releases.unionByName(candidate_releases), module_order
        )
        .join(stored_files, SURVEY_KEY, "left")
        .withColumn("action", action)
    )
    releases_to_write = merge_actions.where(F.col("action") != "kept").select(
        "filename",
        F.struct(*RELEASE_FIELDS).alias("release"),
        survey_dataset_name().alias(DATASET_COLUMN),
    )
    table.replace(
        repartition_by_dataset(
            normalize_ids(persons).join(releases_to_write, "filename")
        )
    )
    return merge_actions.select(*SURVEY_KEY, "action")


def summarise_stored_releases(table: DatasetFolder) -> DataFrame:
    """Return the file name, row count and household count of each stored survey."""
    return (
        table.read(f"{RELEASE_COLUMN}, hhid string")
        .select("release.*", "hhid")
        .groupBy(*SURVEY_KEY, "filename")
        .agg(
            F.count("*").alias("n_rows"), F.count_distinct("hhid").alias("n_households")
        )
    )
