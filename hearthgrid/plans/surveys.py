"""The survey job: write person, household and cell datasets for every valid survey."""

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthgrid.functions.names import COLLECTION, survey_dataset_name
from hearthgrid.operators.catalog import get_unit_variable_types
from hearthgrid.operators.schema import conform_to_catalog
from hearthgrid.plans.screening import (
    ERROR_LOG_SCHEMA,
    ScreeningResult,
    build_error_log,
    screen_surveys,
)
from hearthgrid.session import run_concurrently
from hearthgrid.sources.csv_tables import CsvTable
from hearthgrid.sources.datasets import DATASET_COLUMN, DatasetFolder, get_dataset_names
from hearthgrid.sources.tables import (
    SCHEMAS,
    Inputs,
    collect_to_local_df,
    columns_ddl,
    create_local_df,
)
from hearthgrid.variables import HOUSEHOLD_KEY, SURVEY_KEY

LEVELS = ("ind", "hh", "h3")
REGISTERED_LEVELS = ("ind", "hh")
COUNT_COLUMNS = [f"n_{level}" for level in LEVELS]

# Number of surveys written and then registered per batch. A restart loses at most one batch.
SURVEYS_PER_COMMIT = 200


class SurveyOutput:
    """The datasets and metadata tables in the survey job's output folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.datasets = {
            level: DatasetFolder(spark, f"{folder}/{level}") for level in LEVELS
        }
        self.registry = CsvTable(
            spark, f"{folder}/survey_list", SCHEMAS["survey_registry"]
        )
        self.variables = CsvTable(
            spark, f"{folder}/variable_list", SCHEMAS["variable_catalog"]
        )
        self.errors = CsvTable(spark, f"{folder}/survey_prep_errors", ERROR_LOG_SCHEMA)

    def with_counts(self, surveys: DataFrame) -> DataFrame:
        """Add the stored row count for each level, or null if the dataset does not exist."""
        survey_names = get_dataset_names(
            surveys.withColumn(DATASET_COLUMN, survey_dataset_name())
        )
        for level, folder in self.datasets.items():
            counts = folder.row_counts({f"{name}_{level}" for name in survey_names})
            surveys_with_dataset = surveys.withColumn(
                DATASET_COLUMN, survey_dataset_name(f"_{level}")
            )
            surveys = surveys_with_dataset.join(
                counts.withColumnRenamed("n_rows", f"n_{level}"), DATASET_COLUMN, "left"
            )
        return surveys.drop(DATASET_COLUMN)


def write_error_log(log: CsvTable, verdicts: DataFrame) -> None:
    """Log skipped surveys. If there are none, clear any existing log but do not create one."""
    errors = build_error_log(verdicts)
    if log.exists() or not errors.isEmpty():
        log.write(errors)


def build_person_dataset(screening: ScreeningResult, surveys: DataFrame) -> DataFrame:
    """Build CODE_YEAR_ind rows using the catalog's person variables, column order and types."""
    column_types = get_unit_variable_types(screening.inputs.variable_catalog, "ind")
    persons = screening.persons(surveys, "_ind")
    return conform_to_catalog(
        persons, column_types, keep=[DATASET_COLUMN, *HOUSEHOLD_KEY, "pid"]
    )


def build_household_dataset(
    screening: ScreeningResult, surveys: DataFrame
) -> DataFrame:
    """Build CODE_YEAR_hh rows using the catalog's household variables, column order and types."""
    column_types = get_unit_variable_types(screening.inputs.variable_catalog, "hh")
    households = screening.households(surveys, "_hh")
    return conform_to_catalog(
        households, column_types, keep=[DATASET_COLUMN, *HOUSEHOLD_KEY]
    )


def _write_datasets(
    screening: ScreeningResult, surveys: DataFrame, output: SurveyOutput
) -> None:
    folders = output.datasets
    run_concurrently(
        surveys.sparkSession,
        [
            lambda: folders["ind"].replace(build_person_dataset(screening, surveys)),
            lambda: folders["hh"].replace(build_household_dataset(screening, surveys)),
            lambda: folders["h3"].replace(screening.cells(surveys, "_h3")),
        ],
    )


def build_registry_rows(surveys_with_counts: DataFrame) -> DataFrame:
    """Unpivot `n_ind` and `n_hh` into one registry row per survey and level."""
    count_columns = [F.col(f"n_{level}").alias(level) for level in REGISTERED_LEVELS]
    unpivoted_df = surveys_with_counts.unpivot(
        ["countryname", *SURVEY_KEY, "survname"], count_columns, "level", "obs"
    )
    return unpivoted_df.withColumn("source", F.lit(COLLECTION))


def prepare_surveys(
    inputs: Inputs,
    folder: str,
    surveys_per_commit: int = SURVEYS_PER_COMMIT,
    on_written: Callable[[list[str]], None] | None = None,
    untyped: Collection[str] = (),
) -> DataFrame:
    """Prepare all pending surveys, and return each listed survey's status and stored row counts.

    The registry in `folder` tracks completed surveys; the first run initializes it from the input
    registry, if any. All checks run before any data is written, and a survey is registered only
    after its three datasets are complete. The job can therefore be restarted at any point: it skips
    registered surveys and overwrites those that were written but not registered.

    `on_written` is called with each batch's CODE_YEAR names after writing and before registration.
    `untyped` lists person files rejected on delivery for cast errors; their surveys are skipped.
    """
    spark = inputs.spark
    output = SurveyOutput(inputs.spark, folder)
    if not output.registry.exists():
        empty_registry = create_local_df(spark, [], output.registry.schema)
        output.registry.append(
            inputs.survey_registry if inputs.has("survey_registry") else empty_registry
        )
    screening = screen_surveys(
        inputs.replace(survey_registry=output.registry.read()), untyped
    )
    run_concurrently(
        spark,
        [
            partial(
                output.variables.write, inputs.variable_catalog, for_spreadsheets=True
            ),
            partial(write_error_log, output.errors, screening.verdicts),
        ],
    )

    accepted_names = get_dataset_names(
        screening.accepted().withColumn(DATASET_COLUMN, survey_dataset_name())
    )
    counts = create_local_df(
        spark, [], f"code string, year int, {columns_ddl(COUNT_COLUMNS, 'bigint')}"
    )
    for start in range(0, len(accepted_names), surveys_per_commit):
        batch_names = accepted_names[start : start + surveys_per_commit]
        batch_surveys = screening.accepted().where(
            survey_dataset_name().isin(batch_names)
        )
        _write_datasets(screening, batch_surveys, output)
        if on_written:
            on_written(batch_names)
        batch_counts = collect_to_local_df(output.with_counts(batch_surveys))
        output.registry.append(build_registry_rows(batch_counts))
        counts = counts.union(batch_counts.select(counts.columns))
    statuses = screening.verdicts.select(*SURVEY_KEY, "status")
    return statuses.join(counts, SURVEY_KEY, "left").fillna(0, COUNT_COLUMNS)
