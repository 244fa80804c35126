"""Convert delivered Stata modules to Parquet and quarantine unreadable files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthgrid.functions.names import CELL_MODULE, PERSON_MODULES, base_name
from hearthgrid.operators import deliveries
from hearthgrid.sources import stata
from hearthgrid.sources.datasets import (
    DATASET_COLUMN,
    DatasetFolder,
    repartition_by_dataset,
)


def quarantine(chunks: DataFrame, path: str) -> None:
    """Write the path and failure reason of each unreadable file in `chunks`."""
    deliveries.unreadable_files(chunks).hint("rebalance").write.parquet(
        path, mode="overwrite"
    )


def _find_empty_file_chunks(module_files: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Decode only the few files that produced no rows again, to avoid materializing all chunks."""
    return stata.decode(
        module_files.join(stored_df.select("path").distinct(), "path", "left_anti")
    )


def ingest_persons(files: DataFrame, folder: str) -> DataFrame:
    """Write all person modules in `files` to one typed table, and return the stored table.

    `files` has `path` and `content` columns, or comes from `sources.files.list_files`. Rows are
    written to `<folder>/persons`, and unreadable paths with their failure reasons to
    `<folder>/unreadable_persons`.
    """
    persons = deliveries.person_rows(deliveries.decode_persons(files))
    persons.write.parquet(f"{folder}/persons", mode="overwrite")
    stored_df = files.sparkSession.read.schema(persons.schema).parquet(
        f"{folder}/persons"
    )
    module_files = deliveries.module_files(files, *PERSON_MODULES)
    quarantine(
        _find_empty_file_chunks(module_files, stored_df), f"{folder}/unreadable_persons"
    )
    return stored_df


def ingest_cells(files: DataFrame, folder: str) -> DataFrame:
    """Write the cell modules in `files` as one dataset per survey, and return all stored cells.

    The CODE_YEAR_H3 datasets are written to `<folder>/cells`, and unreadable paths with their
    failure reasons to `<folder>/unreadable_cells`.
    """
    datasets = DatasetFolder(files.sparkSession, f"{folder}/cells")
    module_files = deliveries.module_files(files, CELL_MODULE)
    chunks = stata.decode(module_files, deliveries.CELL_TYPES)
    survey_prefix = base_name(F.col("path")).substr(1, len("COD_YEAR"))
    cells = stata.observations(chunks, deliveries.CELL_TYPES).select(
        F.concat(survey_prefix, F.lit(f"_{CELL_MODULE}")).alias(DATASET_COLUMN), "*"
    )
    datasets.replace(repartition_by_dataset(cells))
    stored_df = datasets.read(cells.schema)
    quarantine(
        _find_empty_file_chunks(module_files, stored_df), f"{folder}/unreadable_cells"
    )
    return stored_df
