"""Weather job: publish monthly weather data for surveyed countries."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthgrid.functions.names import parse_survey_key, weather_dataset_name
from hearthgrid.operators import drought
from hearthgrid.session import run_concurrently
from hearthgrid.sources.datasets import (
    DATASET_COLUMN,
    ReplicatedDatasets,
    repartition_by_dataset,
    publish_list,
)
from hearthgrid.sources.files import within_size_limit
from hearthgrid.sources.tables import Inputs

log = logging.getLogger(__name__)

WEATHER = "weather"
VARIABLE_LIST = "weather_varlist"
DROUGHT = "drought"
DROUGHT_SCHEMA = """
    dataset string, h3_5 string, code string, timestamp date, haz_spi6 double, haz_spei6 double"""

WEATHER_COLLECTION = "WEATHER"
# Suggested size limit (500 MiB) when readers load a country's entire weather file into memory.
WHOLE_FILE_READER_BYTES = 500 * 1024**2


def get_surveyed_countries(registry: DataFrame) -> DataFrame:
    """Return the distinct country codes in the registry."""
    return registry.select("code").distinct()


def get_weather_countries(
    catalog: DataFrame, max_bytes: int | None = None
) -> DataFrame:
    """Return each country `code` with weather files, and whether any file is `within_limit`."""
    filename = F.col("filename")
    weather_files = catalog.where(
        (F.col("collection") == WEATHER_COLLECTION) & filename.endswith(".parquet")
    )
    by_country = weather_files.groupBy(parse_survey_key(filename)["code"].alias("code"))
    return by_country.agg(F.bool_or(within_size_limit(max_bytes)).alias("within_limit"))


def prepare_weather(
    inputs: Inputs,
    destinations: Sequence[str],
    overwrite: bool = True,
    max_bytes: int | None = None,
) -> DataFrame:
    """Publish each country's weather unchanged as CODE_weather, plus the weather variable list.

    If `overwrite` is False, skip countries whose dataset exists in every destination. If
    `max_bytes` is set, skip countries with no file below that size and log a warning. The archive
    is already split by country, so rows are filtered at the scan and written without a shuffle.
    Return a report with `dataset`, `action` and `n_rows`.
    """
    datasets = ReplicatedDatasets(inputs.spark, destinations, WEATHER)
    published = set() if overwrite else datasets.published()
    pending = {}
    countries = get_weather_countries(inputs.file_catalog, max_bytes).join(
        get_surveyed_countries(inputs.survey_registry), "code", "left_semi"
    )
    for name, code, within_limit in countries.select(
        weather_dataset_name(), "*"
    ).collect():
        if not within_limit:
            log.warning(
                "%s is skipped: it has no weather file below %d bytes.", code, max_bytes
            )
        elif name not in published:
            pending[name] = code
    weather_df = inputs.weather_monthly.where(
        F.col("code").isin(list(pending.values()))
    )
    variables = inputs.variable_catalog.where(F.col("weather") == 1)
    written, _ = run_concurrently(
        inputs.spark,
        [
            partial(
                datasets.replace,
                weather_df.withColumn(DATASET_COLUMN, weather_dataset_name()),
                pending,
            ),
            partial(publish_list, variables, destinations, VARIABLE_LIST),
        ],
    )
    return datasets.report(written)


def publish_drought_indices(
    inputs: Inputs, destinations: Sequence[str], overwrite: bool = True
) -> DataFrame:
    """Publish SPI-6 and SPEI-6 for surveyed countries as CODE_drought and return a dataset report.

    Every month in the archive gets a row, even if its indices are null. Each cell is fitted on its
    full time series, including months stored under another country. Adding a month changes the fits
    and therefore all index values. Set `overwrite` to False only to resume an interrupted run: it
    skips countries whose dataset exists in every destination.
    """
    datasets = ReplicatedDatasets(inputs.spark, destinations, DROUGHT)
    published = set() if overwrite else datasets.published()
    dataset_name = F.concat("code", F.lit(f"_{DROUGHT}"))
    countries = (
        get_surveyed_countries(inputs.survey_registry)
        .dropna()
        .select(dataset_name, "code")
    )
    pending = {
        name: code for name, code in countries.collect() if name not in published
    }
    archive = inputs.weather_monthly
    is_pending = F.col("code").isin(list(pending.values()))
    cells = archive.where(is_pending).select("h3_5").distinct()
    indices = drought.compute_drought_indices(archive.join(cells, "h3_5", "left_semi"))
    drought_df = indices.where(is_pending).withColumn(DATASET_COLUMN, dataset_name)
    return datasets.report(
        datasets.replace(repartition_by_dataset(drought_df), pending)
    )
