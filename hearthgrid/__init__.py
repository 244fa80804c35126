"""Spark pipelines for preparing and analysing household survey, location and weather data."""

__version__ = "0.1.0"
