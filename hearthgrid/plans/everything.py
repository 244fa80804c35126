"""Run the survey, location and weather jobs in order."""

from collections.abc import Sequence
from functools import reduce
from posixpath import basename

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthgrid.plans.locations import prepare_locations
from hearthgrid.plans.surveys import SurveyOutput, prepare_surveys
from hearthgrid.plans.weather import VARIABLE_LIST, prepare_weather
from hearthgrid.sources.datasets import DATASET_COLUMN
from hearthgrid.sources.tables import Inputs


def _count_rows(dataset_name: str, df: DataFrame) -> DataFrame:
    return df.groupBy(F.lit(dataset_name).alias(DATASET_COLUMN)).agg(
        F.count("*").alias("n_rows")
    )


def prepare_all(
    inputs: Inputs,
    folder: str,
    destinations: Sequence[str],
    overwrite: bool = True,
    max_weather_bytes: int | None = None,
) -> DataFrame:
    """Run all three jobs and return each stored dataset with its `job` and `n_rows`.

    The downstream jobs read the registry that the survey job writes to `folder`, so they include
    the newly accepted surveys.
    """
    prepare_surveys(inputs, folder)
    output = SurveyOutput(inputs.spark, folder)
    updated_inputs = inputs.replace(survey_registry=output.registry.read())
    location_report = prepare_locations(updated_inputs, destinations, overwrite)
    weather_report = prepare_weather(
        updated_inputs, destinations, overwrite, max_weather_bytes
    )

    metadata_tables = (output.registry, output.variables, output.errors)
    variables = inputs.spark.read.parquet(f"{destinations[0]}/{VARIABLE_LIST}.parquet")
    counts_by_job = {
        "surveys": [datasets.row_counts() for datasets in output.datasets.values()]
        + [
            _count_rows(basename(table.path), table.read()) for table in metadata_tables
        ],
        "locations": [location_report],
        "weather": [weather_report, _count_rows(VARIABLE_LIST, variables)],
    }
    reports = (
        counts_df.select(F.lit(job).alias("job"), DATASET_COLUMN, "n_rows")
        for job, job_counts in counts_by_job.items()
        for counts_df in job_counts
    )
    return reduce(DataFrame.union, reports)
