"""Queries that discover and ingest newly delivered Stata files."""

from pyspark.sql import DataFrame, SparkSession
from hearthgrid.plans import ingest
from hearthgrid.sources.files import build_module_manifest
from hearthgrid.sources.scratch import new_scratch_path
from hearthgrid.sources.tables import Inputs


def discover_module_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return a manifest of the delivered modules, with survey, version, module and size."""
    return build_module_manifest(Inputs(spark, folder).module_files)


def ingest_stata_persons(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest person records from all readable modules into one typed table and read it back."""
    return ingest.ingest_persons(
        Inputs(spark, folder).module_files, new_scratch_path(spark, "ingest")
    )


def ingest_stata_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest cells from all readable modules into one dataset per survey and read them back."""
    return ingest.ingest_cells(
        Inputs(spark, folder).module_files, new_scratch_path(spark, "ingest")
    )
