"""Queries that run the batch jobs against new scratch folders and return their output."""

from pyspark.sql import DataFrame, SparkSession

from hearthgrid.plans import (
    analysis,
    everything,
    households,
    locations,
    surveys,
    weather,
)
from hearthgrid.plans.archive import MonthlyArchive
from hearthgrid.plans.screening import build_error_log, screen_surveys
from hearthgrid.sources.datasets import DATASET_COLUMN, DatasetFolder
from hearthgrid.sources.scratch import new_scratch_path
from hearthgrid.sources.tables import SCHEMAS, Inputs


def create_scratch_destinations(spark: SparkSession) -> list[str]:
    """Return new scratch paths for the primary and mirror destinations."""
    return [new_scratch_path(spark, "primary"), new_scratch_path(spark, "mirror")]


def prepare_surveys(spark: SparkSession, folder: str) -> DataFrame:
    """Prepare all pending surveys and return each survey's status and dataset sizes."""
    return surveys.prepare_surveys(
        Inputs(spark, folder), new_scratch_path(spark, "surveys")
    )


def prepare_individuals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows that the survey job writes to the person datasets."""
    screening = screen_surveys(Inputs(spark, folder))
    return surveys.build_person_dataset(screening, screening.accepted())


def prepare_households(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows that the survey job writes to the household datasets."""
    screening = screen_surveys(Inputs(spark, folder))
    return surveys.build_household_dataset(screening, screening.accepted())


def quarantine_surveys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the survey job's error log rows: the first failure for each skipped survey."""
    return build_error_log(screen_surveys(Inputs(spark, folder)).verdicts)


def survey_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Prepare all pending surveys and return the registry with the accepted surveys added."""
    output_path = new_scratch_path(spark, "surveys")
    surveys.prepare_surveys(Inputs(spark, folder), output_path)
    return surveys.SurveyOutput(spark, output_path).registry.read()


def publish_household_surveys(spark: SparkSession, folder: str) -> DataFrame:
    """Run the stricter poverty check, publish households without empty columns and return the manifest."""
    inputs = Inputs(spark, folder)
    log_path = new_scratch_path(spark, "logs")
    return households.publish_households(
        inputs, create_scratch_destinations(spark), log_path
    )


def prepare_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Publish registered surveys' cells and shapes and return the shapes with interview dates."""
    destinations = create_scratch_destinations(spark)
    locations.prepare_locations(Inputs(spark, folder), destinations)
    datasets = DatasetFolder(spark, f"{destinations[-1]}/{locations.SHAPES}")
    return datasets.read(locations.SHAPE_SCHEMA)


def prepare_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and read back monthly weather for surveyed countries with a file below 500 MiB."""
    destinations = create_scratch_destinations(spark)
    max_bytes = weather.WHOLE_FILE_READER_BYTES
    weather.prepare_weather(Inputs(spark, folder), destinations, max_bytes=max_bytes)
    datasets = DatasetFolder(spark, f"{destinations[-1]}/{weather.WEATHER}")
    return datasets.read(f"{DATASET_COLUMN} string, {SCHEMAS['weather_monthly']}")


def publish_drought_indices(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and read back the six-month drought indices for surveyed countries."""
    destinations = create_scratch_destinations(spark)
    weather.publish_drought_indices(Inputs(spark, folder), destinations)
    datasets = DatasetFolder(spark, f"{destinations[-1]}/{weather.DROUGHT}")
    return datasets.read(weather.DROUGHT_SCHEMA)


def prepare_all_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Run the survey, location and weather (500 MiB limit) jobs and list all stored datasets."""
    inputs = Inputs(spark, folder)
    output_path = new_scratch_path(spark, "surveys")
    destinations = create_scratch_destinations(spark)
    max_bytes = weather.WHOLE_FILE_READER_BYTES
    return everything.prepare_all(
        inputs, output_path, destinations, max_weather_bytes=max_bytes
    )


def upsert_monthly_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the daily feed's completed months into the monthly archive and return all its rows."""
    inputs = Inputs(spark, folder)
    archive = MonthlyArchive(spark, new_scratch_path(spark, "archive"))
    archive.start(inputs.weather_monthly)
    archive.merge(inputs.weather_daily)
    return archive.read()


def build_analysis_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return household outcomes with controls, location and pre-interview weather."""
    return analysis.build_analysis_dataset(
        Inputs(spark, folder), new_scratch_path(spark, "analysis")
    )
