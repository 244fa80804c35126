"""Schemas and readers for the twelve input tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthgrid.sources import storage
from hearthgrid.variables import (
    ASSETS,
    DAILY_MEASURES,
    DWELLING_CODES,
    EDUCATION_SCALES,
    WEATHER_INDICES,
    WORK_CODES,
)


def columns_ddl(names: Iterable[str], data_type: str) -> str:
    """Build a DDL schema string for columns that share a data type."""
    return ", ".join(f"{name} {data_type}" for name in names)


SCHEMAS = {
    "persons": f"""
        filename string, code string, countrycode string, year int, survname string, hhid bigint,
        pid string, subnatid1 string, subnatid string, subnatid2 string, strata string, psu string,
        int_year int, int_month int, welfare double, weight double, weight_p double, hhsize int,
        hsize int, urban int, t_wage_total double, laborincome double, age double, male int,
        relationharm int, literacy int, {columns_ddl(EDUCATION_SCALES, "int")}, educy double,
        {columns_ddl(WORK_CODES, "int")}, njobs int, cellphone int, {columns_ddl(DWELLING_CODES, "int")},
        rooms int, {columns_ddl(ASSETS, "int")}, agriland int, area_agriland double""",
    "household_spatial": """
        filename string, code string, year int, survname string, hhid bigint, urban int,
        loc_id string, loc_type string, int_year int, int_month int, int_day int,
        ttime_health double, pop_road_2km double, nam_1 string, adm1cd_c string, adm2cd_c string""",
    "location_cells": "filename string, code string, year int, loc_id string, h3_7 string",
    "grid_cells": """
        h3_7 string, code string, boundary array<struct<lng: double, lat: double>>,
        area_km2 double, pop double, pop_female double, pop_flood double, dou_class int,
        built_km2 double, road_m double, city_minutes double, lights array<double>""",
    "weather_monthly": f"""
        h3_5 string, code string, timestamp date, {columns_ddl(WEATHER_INDICES, "double")},
        pet double""",
    "weather_daily": f"""
        h3_5 string, code string, obs_date date, received_at timestamp,
        {columns_ddl(DAILY_MEASURES, "double")}""",
    "module_files": "path string, modified_at timestamp, content binary",
    "file_catalog": """
        filename string, collection string, module string, code string, year int, survname string,
        vermast string, veralt string, size_bytes bigint, listed_at timestamp""",
    "price_factors": """
        code string, countryname string, year int, survname string, datalevel int, cpi2011 double,
        cpi2017 double, cpi2021 double, icp2011 double, icp2017 double, icp2021 double""",
    "published_rates": "code string, year int, headcount double",
    "survey_registry": """
        countryname string, code string, year int, survname string, level string, obs bigint,
        source string""",
    "variable_catalog": """
        name string, pos int, label string, type string, unit_hh int, unit_ind int, unit_firm int,
        outcome string, weather int, interact int, hh int, ind int, firm int, area int, fe int,
        weight int""",
}

# These tables may have extra pass-through columns, so their schemas are inferred from the files.
OPEN_SCHEMA_TABLES = {
    "persons",
    "household_spatial",
    "location_cells",
    "weather_monthly",
}


def get_declared_types(table_name: str) -> dict[str, str]:
    """Map each declared column of an input table to its Spark type."""
    schema = StructType.fromDDL(SCHEMAS[table_name])
    return {field.name: field.dataType.simpleString() for field in schema}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`, which may be a single file or a folder of Parquet files."""
    reader = (
        spark.read if name in OPEN_SCHEMA_TABLES else spark.read.schema(SCHEMAS[name])
    )
    return reader.parquet(f"{folder}/{name}.parquet", mergeSchema=True)


class Inputs:
    """Exposes the input tables as attributes, such as `inputs.persons`.

    Tables passed as keyword arguments are used as is. All others are loaded lazily from `folder`,
    so only the tables that a job accesses need to exist.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **tables: DataFrame
    ):
        if unknown := tables.keys() - SCHEMAS.keys():
            raise ValueError(f"Unknown input tables: {sorted(unknown)}")
        self.spark = spark
        self._folder = folder
        self._tables = tables

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._tables:
            if self._folder is None:
                raise LookupError(
                    f"Input table {name} was not given, and there is no folder."
                )
            self._tables[name] = read_table(self.spark, self._folder, name)
        return self._tables[name]

    def has(self, name: str) -> bool:
        """Return whether a table was passed in or exists in the input folder."""
        if name in self._tables or self._folder is None:
            return name in self._tables
        return storage.exists(self.spark, f"{self._folder}/{name}.parquet")

    def replace(self, **tables: DataFrame) -> "Inputs":
        """Return a copy with the given tables overridden."""
        return Inputs(self.spark, self._folder, **(self._tables | tables))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small local DataFrame that has size statistics and needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_to_local_df(df: DataFrame) -> DataFrame:
    """Collect a small DataFrame (one row per survey) so later filters trigger no Spark job."""
    return create_local_df(df.sparkSession, df.collect(), df.schema)
