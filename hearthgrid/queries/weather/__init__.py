"""Queries for per-cell weather indices and the weather exposure of locations and households."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthgrid.operators import audits, drought, weather
from hearthgrid.operators.interviews import get_earliest_interviews
from hearthgrid.plans.analysis import load_interviews_with_weather
from hearthgrid.sources.tables import Inputs
from hearthgrid.variables import CELL_DAY_KEY, DAILY_MEASURES, HOUSEHOLD_KEY


def _read_latest_daily_weather(spark: SparkSession, folder: str) -> DataFrame:
    return weather.get_latest_reports(Inputs(spark, folder).weather_daily)


def current_daily_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest report and the number of distinct reports for each cell and day."""
    n_reports = F.count("*").cast("int").alias("n_reports")
    daily_df = weather.get_latest_reports_with_country(
        Inputs(spark, folder).weather_daily.distinct(), n_reports
    )
    return daily_df.select(
        *CELL_DAY_KEY, "code", "received_at", *DAILY_MEASURES, "n_reports"
    )


def monthly_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the daily feed into monthly temperature means and extremes per cell."""
    return weather.by_month(
        _read_latest_daily_weather(spark, folder),
        weather.temperature_indices(),
        n_days="obs_date",
    )


def monthly_heat_days(spark: SparkSession, folder: str) -> DataFrame:
    """Count hot days, very hot days and warm nights per cell and month."""
    return weather.by_month(
        _read_latest_daily_weather(spark, folder), weather.heat_indices(), n_days="tx"
    )


def monthly_precipitation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly rainfall, wet and heavy-rain days, intensity and daily maximum per cell."""
    return weather.by_month(
        _read_latest_daily_weather(spark, folder), weather.rain_indices(), n_days="r"
    )


def monthly_max_5day_rain(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the maximum rainfall per cell over five-day rolling windows ending in each month."""
    daily_df = weather.with_rolling_rain(_read_latest_daily_weather(spark, folder))
    return weather.by_month(daily_df, weather.rolling_rain_indices(), n_spans="r_span")


def monthly_soil_moisture(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly mean topsoil moisture and total potential evapotranspiration per cell."""
    return weather.by_month(
        _read_latest_daily_weather(spark, folder),
        weather.soil_indices(),
        n_days="mrsos",
    )


def weather_series_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in each cell's monthly series, as a quality check before joining to surveys."""
    return audits.find_series_gaps(Inputs(spark, folder).weather_monthly)


def weather_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Compute temperature and rainfall anomalies relative to each cell's calendar-month normal."""
    return weather.compute_anomalies(Inputs(spark, folder).weather_monthly)


def approx_weather_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate temperature and rainfall percentiles per country and calendar month."""
    return weather.compute_bin_thresholds(Inputs(spark, folder).weather_monthly)


def spi6(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the six-month standardised precipitation index (SPI) per cell and month."""
    return drought.spi6(Inputs(spark, folder).weather_monthly)


def spei6(spark: SparkSession, folder: str) -> DataFrame:
    """Compute six-month SPEI (standardised rain minus evapotranspiration) per cell and month."""
    return drought.spei6(Inputs(spark, folder).weather_monthly)


def drought_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return each weather cell's drought spells with their duration and severity."""
    return drought.drought_spells(spi6(spark, folder))


def population_heat_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the population exposed to extreme heat per country and year."""
    inputs = Inputs(spark, folder)
    return weather.compute_heat_exposure(inputs.grid_cells, inputs.weather_monthly)
