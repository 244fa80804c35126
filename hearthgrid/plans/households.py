"""Publish each survey's household dataset, dropping its empty columns."""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthgrid.functions.names import (
    COLLECTION,
    FULL_PERSON_MODULE,
    SPATIAL_MODULE,
    module_file_name,
    survey_dataset_name,
)
from hearthgrid.operators.catalog import get_unit_variable_types
from hearthgrid.operators.gates import check_convertible
from hearthgrid.operators.persons import find_files_with_cast_errors
from hearthgrid.operators.schema import (
    conform_to_catalog,
    non_empty_counts,
    override_labels,
)
from hearthgrid.plans.screening import ACCEPTED, ERROR_LOG_SCHEMA, screen_surveys
from hearthgrid.plans.surveys import write_error_log
from hearthgrid.session import run_concurrently
from hearthgrid.sources import storage
from hearthgrid.sources.csv_tables import CsvTable
from hearthgrid.sources.datasets import (
    DATASET_COLUMN,
    DatasetFolder,
    ReplicatedDatasets,
    publish_list,
    read_list,
)
from hearthgrid.sources.scratch import create_temp_folder
from hearthgrid.sources.tables import Inputs, collect_to_local_df, create_local_df
from hearthgrid.variables import HOUSEHOLD_KEY, SURVEY_KEY

# Country names that override the price table's names in the manifest.
COUNTRY_NAMES = {"CIV": "Côte d'Ivoire"}

HOUSEHOLDS = "households"
MANIFEST = "surveys"
# The `run` column is written only once there has been a numbered run.
MANIFEST_COLUMNS = """
    countryname string, code string, year int, hh bigint, n_columns int, dataset string,
    gmd_all string, gmd_spat string, run int"""


def _group_by_empty_columns(households: DataFrame) -> dict[tuple[str, ...], list[str]]:
    """Group dataset names by their empty columns, collecting one row of counts per dataset."""
    variables = [name for name in households.columns if name != DATASET_COLUMN]
    datasets_by_empty_columns = defaultdict(list)
    for counts in (
        households.groupBy(DATASET_COLUMN)
        .agg(*non_empty_counts(households, variables))
        .collect()
    ):
        datasets_by_empty_columns[
            tuple(name for name in variables if not counts[name])
        ].append(counts[DATASET_COLUMN])
    return datasets_by_empty_columns


def _build_manifest(
    surveys: DataFrame, dataset_names: list[str], folder: DatasetFolder
) -> DataFrame:
    """Build manifest entries for the given datasets from the data stored in `folder`."""
    spark = folder.spark
    datasets = run_concurrently(
        spark, (partial(folder.read_one, name) for name in dataset_names)
    )
    column_counts = [
        (name, len(df.columns)) for name, df in zip(dataset_names, datasets)
    ]
    dataset_stats = (
        folder.read(f"countryname string, {DATASET_COLUMN} string", dataset_names)
        .groupBy(DATASET_COLUMN)
        .agg(F.min("countryname").alias("countryname"), F.count("*").alias("hh"))
        .join(
            create_local_df(
                spark, column_counts, f"{DATASET_COLUMN} string, n_columns int"
            ),
            DATASET_COLUMN,
        )
    )
    surveys_with_stats = surveys.drop("countryname").join(dataset_stats, DATASET_COLUMN)
    return override_labels(surveys_with_stats, COUNTRY_NAMES).select(
        "countryname",
        *SURVEY_KEY,
        "hh",
        "n_columns",
        DATASET_COLUMN,
        module_file_name(F.col("stem"), FULL_PERSON_MODULE).alias("gmd_all"),
        module_file_name(F.col("stem"), SPATIAL_MODULE).alias("gmd_spat"),
    )


def _read_manifest(spark: SparkSession, destination: str) -> DataFrame:
    return read_list(spark, destination, MANIFEST, StructType.fromDDL(MANIFEST_COLUMNS))


def _merge_existing_entries(
    manifest: DataFrame, destinations: Sequence[str]
) -> DataFrame:
    """Add entries for surveys not in `manifest`, each from the first destination that lists it."""
    for destination in destinations:
        existing_entries = _read_manifest(manifest.sparkSession, destination)
        manifest = collect_to_local_df(
            manifest.unionByName(
                existing_entries.join(manifest, SURVEY_KEY, "left_anti")
            )
        )
    return manifest


def publish_households(
    inputs: Inputs,
    destinations: Sequence[str],
    log_folder: str,
    run_number: int | None = None,
) -> DataFrame:
    """Publish CODE_YEAR for every valid pending survey, and return the stored manifest.

    In addition to the survey job's quality checks, all values must be castable to their catalog
    types and the poverty rate must match the published rate to two decimals. Skipped surveys are
    logged to `<log_folder>/publish_errors`. Datasets differ in their columns, so there is one write
    per distinct schema, and each reads only its own surveys from a staged copy. The manifest retains
    surveys published by earlier runs and tags new entries with `run_number`, if given.
    """
    spark = inputs.spark
    target = ReplicatedDatasets(spark, destinations, HOUSEHOLDS)
    column_types = get_unit_variable_types(inputs.variable_catalog, "hh")
    screening = screen_surveys(inputs)
    households = screening.households(screening.accepted(), "")
    staging_folder = DatasetFolder(spark, create_temp_folder(spark))
    staging_folder.replace(households)
    households = staging_folder.read(households.schema)

    status = (
        F.when(F.col("status") != ACCEPTED, F.col("status"))
        .when(~F.col("passed") | F.col("lost_values"), "untyped")
        .when(~F.col("strict_passed"), "strict_rate")
        .otherwise(ACCEPTED)
    )
    verdicts = collect_to_local_df(
        screening.verdicts.withColumn(DATASET_COLUMN, survey_dataset_name())
        .join(
            check_convertible(households, column_types, DATASET_COLUMN),
            DATASET_COLUMN,
            "left",
        )
        .join(
            find_files_with_cast_errors(inputs.persons).toDF(
                "person_file", "lost_values"
            ),
            "person_file",
            "left",
        )
        .withColumn("status", status)
    )
    accepted_surveys = verdicts.where(F.col("status") == ACCEPTED)
    conformed_df = conform_to_catalog(
        households, column_types, keep=[DATASET_COLUMN, *HOUSEHOLD_KEY]
    )
    datasets_by_empty_columns = _group_by_empty_columns(
        conformed_df.join(accepted_surveys, DATASET_COLUMN, "left_semi")
    )

    def publish_datasets(
        empty_columns: Sequence[str], dataset_names: list[str]
    ) -> None:
        target.replace(
            conformed_df.where(F.col(DATASET_COLUMN).isin(dataset_names)).drop(
                *empty_columns
            ),
            dataset_names,
        )

    error_log = CsvTable(spark, f"{log_folder}/publish_errors", ERROR_LOG_SCHEMA)
    write_tasks = [
        partial(publish_datasets, empty_columns, names)
        for empty_columns, names in datasets_by_empty_columns.items()
    ]
    run_concurrently(
        spark, [*write_tasks, partial(write_error_log, error_log, verdicts)]
    )

    published_names = [
        name for names in datasets_by_empty_columns.values() for name in names
    ]
    new_entries = _build_manifest(accepted_surveys, published_names, target.first)
    new_entries = collect_to_local_df(
        new_entries.withColumn("run", F.lit(run_number).cast("int"))
    )
    manifest = _merge_existing_entries(new_entries, destinations)
    if run_number is None and manifest.dropna(subset="run").isEmpty():
        manifest = manifest.drop("run")
    return publish_list(manifest, destinations, MANIFEST)


def publish_new_households(
    inputs: Inputs, destinations: Sequence[str], log_folder: str
) -> DataFrame:
    """Run `publish_households` for the surveys that are not yet in every destination's manifest.

    A published survey keeps its dataset and manifest entry, even if a newer version is listed later.
    Skipped surveys are retried. Runs are numbered from 1, including those that publish nothing.
    Each run logs to `<log_folder>/run_<number>`, and the manifest records each survey's `run`.
    """
    spark = inputs.spark
    counter_path = f"{log_folder}/last_run"
    manifests = [_read_manifest(spark, destination) for destination in destinations]
    (last_manifest_run,) = reduce(DataFrame.union, manifests).agg(F.max("run")).first()
    run_number = (
        max(last_manifest_run or 0, int(storage.read_text(spark, counter_path) or 0))
        + 1
    )
    storage.write_text(spark, counter_path, str(run_number))

    published_surveys = reduce(
        DataFrame.intersect, (manifest.select(SURVEY_KEY) for manifest in manifests)
    )
    registry = collect_to_local_df(
        published_surveys.withColumn("source", F.lit(COLLECTION))
    )
    if inputs.has("survey_registry"):
        registry = inputs.survey_registry.unionByName(
            registry, allowMissingColumns=True
        )
    updated_inputs = inputs.replace(survey_registry=registry)
    return publish_households(
        updated_inputs, destinations, f"{log_folder}/run_{run_number}", run_number
    )
