"""Run data quality checks on every listed survey, and build output rows for those that pass.

Each check runs on all surveys at once. Failures are returned as rows rather than raised as
exceptions, so a failing survey does not affect the others.
"""

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthgrid.functions.money import HEADLINE_FLAG
from hearthgrid.functions.names import (
    PERSON_MODULES,
    module_file_name,
    survey_dataset_name,
)
from hearthgrid.operators import gates, worklist
from hearthgrid.operators.catalog import get_unit_variable_types
from hearthgrid.operators.households import get_extra_variables, roll_up_strictly
from hearthgrid.operators.interviews import DATE_PARTS, attach_spatial
from hearthgrid.operators.persons import harmonize, with_outcomes, with_welfare
from hearthgrid.operators.schema import normalize_ids
from hearthgrid.session import run_concurrently
from hearthgrid.sources.datasets import DATASET_COLUMN, repartition_by_dataset
from hearthgrid.sources.scratch import materialize
from hearthgrid.sources.tables import Inputs, collect_to_local_df, create_local_df
from hearthgrid.variables import HOUSEHOLD_LEVEL, SURVEY_KEY

ACCEPTED = "accepted"

SKIP_MESSAGES = {
    "registered": "already in the registry",
    "no_spatial": "the spatial module has no rows",
    "missing_months": "more than half of the spatial rows lack an interview month",
    "no_persons": "no person module has a person with welfare, weight and urban status",
    "repeated_pid": "a person id occurs more than once after matching the spatial module",
    "person_rate": "the poverty rate of persons differs from the published one",
    "repeated_hhid": "members of a household disagree on a household-level variable",
    "household_rate": "the poverty rate of households differs from the published one",
    "no_cells": "the cell module has no rows",
    "untyped": "a value cannot be converted to its catalog type",
    "strict_rate": "the poverty rate of households differs from the published one at two decimals",
}

ERROR_LOG_SCHEMA = "code string, year int, status string, message string"

# Spatial rows are relabeled with their person file's name, so the join matches within that file.
JOIN_KEY = ["hhid", "filename", *SURVEY_KEY]

# Approximate maximum persons per dataset partition. One task builds and writes each partition.
PERSONS_PER_PART = 300_000
PART_COLUMN = "dataset_part"


def _filter_to_survey_files(
    df: DataFrame, surveys: DataFrame, file_column: str
) -> DataFrame:
    """Filter module rows to the files listed in the `file_column` of `surveys`.

    The file names (one per survey) are pushed down to the scan to skip surveys from earlier runs.
    """
    return df.where(
        F.col("filename").isin(
            [name for (name,) in surveys.select(file_column).collect() if name]
        )
    )


def _filter_with_dataset_name(
    df: DataFrame, surveys: DataFrame, file_column: str, suffix: str
) -> DataFrame:
    """Filter module rows to the surveys' files and add each survey's dataset name."""
    dataset_lookup = surveys.select(
        F.col(file_column).alias("filename"),
        survey_dataset_name(suffix).alias(DATASET_COLUMN),
    )
    return _filter_to_survey_files(df, surveys, file_column).join(
        dataset_lookup, "filename"
    )


def _copartition_by_household(
    surveys: DataFrame, suffix: str, *tables: DataFrame
) -> list[DataFrame]:
    """Co-partition the rows of the surveys' person files by dataset and household.

    All tables use the same partitioning, so one shuffle serves both the join and the later write.
    """
    file_sizes = surveys.select(
        "person_file", survey_dataset_name(suffix), "person_rows"
    )
    partition_ranges, total_partitions = [], 0
    for filename, dataset_name, row_count in file_sizes.collect():
        partition_ranges.append(
            (
                filename,
                dataset_name,
                total_partitions,
                n_partitions := row_count // PERSONS_PER_PART + 1,
            )
        )
        total_partitions += n_partitions
    schema = f"filename string, {DATASET_COLUMN} string, first_part int, own_parts int"
    partition_lookup = F.broadcast(
        create_local_df(surveys.sparkSession, partition_ranges, schema)
    )

    def repartition_table(df: DataFrame) -> DataFrame:
        # Persons with a null hhid never match in the join, so they need not be co-located.
        id_columns = (
            F.col(name).cast("string") for name in ("hhid", "pid") if name in df.columns
        )
        partition_id = F.col("first_part") + F.pmod(
            F.hash(F.coalesce(*id_columns)), "own_parts"
        )
        assigned_df = (
            df.drop(DATASET_COLUMN)
            .join(partition_lookup, "filename")
            .withColumn(PART_COLUMN, partition_id)
        )
        return assigned_df.drop("first_part", "own_parts").repartitionById(
            max(total_partitions, 1), PART_COLUMN
        )

    return [repartition_table(df) for df in tables]


def _spatial_by_person_file(spatial: DataFrame, surveys: DataFrame) -> DataFrame:
    file_mapping = surveys.select(
        "spatial_file", F.col("person_file").alias("filename")
    )
    survey_spatial = normalize_ids(
        _filter_to_survey_files(spatial, surveys, "spatial_file")
    )
    renamed_df = survey_spatial.withColumnRenamed("filename", "spatial_file")
    return renamed_df.join(file_mapping, "spatial_file").drop("spatial_file")


def _find_files_with_duplicate_matches(
    households: DataFrame, duplicate_keys: DataFrame
) -> DataFrame:
    """Find files where the spatial join would duplicate a person, without running that join."""
    files = (
        households.join(duplicate_keys, JOIN_KEY, "left_semi")
        .select("filename")
        .distinct()
    )
    return files.withColumn("doubly_matched", F.lit(True))


def _validate_files(
    inputs: Inputs, persons: DataFrame, households: DataFrame, duplicate_keys: DataFrame
) -> DataFrame:
    """Return one row of check results per person file that has complete person records."""
    prices = inputs.price_factors
    # Files with duplicate ids fail before the rate check applies, so both checks use one row per id.
    by_pid = (
        with_welfare(persons, prices)
        .groupBy("filename", "pid")
        .agg(
            F.count("*").alias("copies"),
            *(F.max(c).alias(c) for c in ("weight", HEADLINE_FLAG)),
        )
    )
    pid_unique = (F.max("copies") == 1).alias("pid_unique")
    hhid_unique = F.col("passed").alias("hhid_unique")
    households_with_welfare = with_welfare(households, prices)
    return (
        gates.check_poverty_rate(
            by_pid, households_with_welfare, inputs.published_rates, pid_unique
        )
        .join(
            gates.check_unique_key(households, "hhid").select("filename", hhid_unique),
            "filename",
        )
        .join(
            _find_files_with_duplicate_matches(households, duplicate_keys),
            "filename",
            "left",
        )
        .withColumnRenamed("filename", "person_file")
    )


def _has_cast_errors(cast_error_files: Collection[str]) -> Column:
    """Check whether the person module that a survey would use is in `cast_error_files`."""
    full_rejected, short_rejected = (
        module_file_name(F.col("stem"), module).isin(list(cast_error_files))
        for module in PERSON_MODULES
    )
    return full_rejected | (short_rejected & F.isnull("person_file"))


def _status() -> Column:
    """Return the first applicable reason to skip a survey, or `ACCEPTED` if there is none."""
    return (
        F.when(F.col("registered"), "registered")
        .when(F.isnull("spatial_file"), "no_spatial")
        .when(~F.col("months_known"), "missing_months")
        .when(F.col("untyped"), "untyped")
        .when(F.isnull("pid_unique"), "no_persons")
        .when(~F.col("pid_unique") | F.col("doubly_matched"), "repeated_pid")
        .when(~F.col("person_passed"), "person_rate")
        .when(~F.col("hhid_unique"), "repeated_hhid")
        .when(~F.col("household_passed"), "household_rate")
        .when(F.isnull("cell_file"), "no_cells")
        .otherwise(ACCEPTED)
    )


def build_error_log(verdicts: DataFrame) -> DataFrame:
    """Build an error log with one message per skipped survey."""
    messages = F.map_from_arrays(
        F.lit(list(SKIP_MESSAGES)), F.lit(list(SKIP_MESSAGES.values()))
    )
    message = F.format_string(
        "%s %d skipped: %s", "code", "year", messages[F.col("status")]
    )
    skipped_surveys = verdicts.where(F.col("status") != ACCEPTED)
    return skipped_surveys.select(*SURVEY_KEY, "status", message.alias("message"))


@dataclass(frozen=True)
class ScreeningResult:
    """Validation results for all listed surveys, with methods to build the accepted surveys' rows.

    These methods take rows of `verdicts` and set each output row's dataset to CODE_YEAR + `suffix`.
    Their output is partitioned by dataset and ready to write.
    """

    inputs: Inputs
    verdicts: DataFrame
    rolled_up: DataFrame
    repeated_spatial_keys: DataFrame

    def accepted(self) -> DataFrame:
        """Return the validation results of the surveys that passed every check."""
        return self.verdicts.where(F.col("status") == ACCEPTED)

    def _enrich(self, df: DataFrame, surveys: DataFrame, suffix: str) -> DataFrame:
        # Duplicate spatial keys match no person in an accepted survey, so drop them before shuffling.
        spatial = _spatial_by_person_file(self.inputs.household_spatial, surveys)
        unique_spatial = spatial.join(self.repeated_spatial_keys, JOIN_KEY, "left_anti")
        partitioned_df, unique_spatial = _copartition_by_household(
            surveys,
            suffix,
            _filter_to_survey_files(df, surveys, "person_file"),
            unique_spatial,
        )
        # Outcomes double the width of a row, so they are derived after the last shuffle.
        joined_df = attach_spatial(
            partitioned_df,
            unique_spatial,
            [DATASET_COLUMN, *JOIN_KEY, PART_COLUMN],
            unique=True,
        )
        return with_outcomes(joined_df, self.inputs.price_factors)

    def persons(self, surveys: DataFrame, suffix: str) -> DataFrame:
        """Return persons with their location, interview date and outcomes."""
        return self._enrich(harmonize(self.inputs.persons), surveys, suffix)

    def households(self, surveys: DataFrame, suffix: str) -> DataFrame:
        """Return households with their location, interview date and outcomes."""
        return self._enrich(self.rolled_up, surveys, suffix)

    def cells(self, surveys: DataFrame, suffix: str) -> DataFrame:
        """Return the cell module rows with their values unchanged."""
        return repartition_by_dataset(
            _filter_with_dataset_name(
                self.inputs.location_cells, surveys, "cell_file", suffix
            )
        )


def screen_surveys(
    inputs: Inputs, cast_error_files: Collection[str] = ()
) -> ScreeningResult:
    """Select each survey's files and assign it a `status`. Only scratch tables are written.

    The cheap checks run first, so persons are aggregated only for surveys that can still pass.
    `cast_error_files` lists person files excluded from the inputs because their values could not be
    cast. There is no fallback to the short module for these files.
    """
    spatial = inputs.household_spatial
    listed_surveys = worklist.build_work_list(
        inputs.file_catalog, inputs.price_factors, inputs.survey_registry
    )
    month_checks = gates.check_missing_share(spatial, "int_month").select(
        F.col("filename").alias("spatial_file"), F.col("passed").alias("months_known")
    )
    resolved_surveys = worklist.resolve_modules(
        listed_surveys, inputs.persons, spatial, inputs.location_cells
    )
    resolved_surveys = resolved_surveys.withColumn(
        "untyped", _has_cast_errors(cast_error_files)
    )
    surveys = collect_to_local_df(
        resolved_surveys.join(month_checks, "spatial_file", "left")
    )

    pending_surveys = surveys.where(
        ~F.col("registered") & F.col("months_known") & ~F.col("untyped")
    )
    persons = _filter_to_survey_files(
        harmonize(inputs.persons), pending_surveys, "person_file"
    ).drop(*DATE_PARTS)
    extra_variables = get_extra_variables(
        persons, get_unit_variable_types(inputs.variable_catalog, "hh")
    )
    spatial_key_counts = (
        _spatial_by_person_file(spatial, pending_surveys).groupBy(JOIN_KEY).count()
    )
    households, duplicate_keys = run_concurrently(
        inputs.spark,
        [
            partial(
                materialize, roll_up_strictly(persons, HOUSEHOLD_LEVEL, extra_variables)
            ),
            partial(materialize, spatial_key_counts.where(F.col("count") > 1)),
        ],
    )

    file_checks = _validate_files(inputs, persons, households, duplicate_keys)
    verdicts = surveys.join(file_checks, "person_file", "left").withColumn(
        "status", _status()
    )
    return ScreeningResult(
        inputs, collect_to_local_df(verdicts), households, duplicate_keys
    )
