"""Select the surveys to prepare and resolve their input files and versions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthgrid.functions.names import (
    CELL_MODULE,
    COLLECTION,
    PERSON_MODULES,
    SPATIAL_MODULE,
    version_sort_key,
    drop_last_chars,
)
from hearthgrid.variables import SURVEY_KEY


def filter_catalog(catalog: DataFrame, collection: str, module: str) -> DataFrame:
    """Return the catalog entries for the given collection and module."""
    return catalog.where(
        (F.col("collection") == collection) & (F.col("module") == module)
    )


def _first_per_survey(
    files: DataFrame, rank_expr: Column, *tie_breakers: Column | str
) -> DataFrame:
    version_order = (
        version_sort_key(F.col(name)).desc() for name in ("vermast", "veralt")
    )
    survey_window = Window.partitionBy(SURVEY_KEY).orderBy(
        *version_order, *tie_breakers
    )
    return (
        files.dropna(subset=[*SURVEY_KEY, "vermast", "veralt"])
        .withColumn("place", rank_expr.over(survey_window))
        .where(F.col("place") == 1)
        .drop("place")
    )


def filter_latest_version(files: DataFrame) -> DataFrame:
    """Keep each survey's files with the highest master and adaptation version, including ties.

    Versions are compared as uppercase strings, and files with a null survey key or version are
    dropped. Spark keeps only each task's top-ranked rows per survey before the shuffle.
    """
    return _first_per_survey(files, F.rank())


def select_preferred_file(files: DataFrame, *tie_breakers: Column) -> DataFrame:
    """Select one latest-version file per survey: the first by `tie_breakers`, then by filename."""
    return _first_per_survey(files, F.row_number(), *tie_breakers, "filename")


def lookup_country_name(surveys: DataFrame, prices: DataFrame) -> DataFrame:
    """Add `countryname` from the price table, using the lexicographically first name per code."""
    country_names = prices.groupBy("code").agg(
        F.min("countryname").alias("countryname")
    )
    return surveys.join(country_names, "code", "left")


def mark_registered(surveys: DataFrame, registry: DataFrame) -> DataFrame:
    """Add `registered`: whether an earlier run prepared the survey from this collection."""
    registered_keys = (
        registry.where(F.col("source") == COLLECTION).select(SURVEY_KEY).distinct()
    )
    flagged = surveys.join(
        registered_keys.withColumn("registered", F.lit(True)), SURVEY_KEY, "left"
    )
    return flagged.fillna({"registered": False})


def build_work_list(
    catalog: DataFrame, prices: DataFrame, registry: DataFrame
) -> DataFrame:
    """List the latest geocoded version of each survey, with the filename stem its modules share."""
    stem = drop_last_chars(F.col("filename"), len(f"{SPATIAL_MODULE}.dta"))
    latest_files = select_preferred_file(
        filter_catalog(catalog, COLLECTION, SPATIAL_MODULE)
    ).select(
        *SURVEY_KEY, "survname", "vermast", "veralt", "filename", stem.alias("stem")
    )
    return mark_registered(lookup_country_name(latest_files, prices), registry)


def with_work_order(surveys: DataFrame) -> DataFrame:
    """Number the surveys from 1 by country and year. Expects one row per country and year."""
    return surveys.withColumn(
        "work_order", F.row_number().over(Window.orderBy(SURVEY_KEY))
    )


def _select_module_files(df: DataFrame, col_prefix: str, *modules: str) -> DataFrame:
    """Return the filename and row count per stem for the first non-empty module in `modules`."""
    filename = F.col("filename")
    suffixes = F.lit([f"{module}.dta" for module in modules])
    return (
        df.groupBy("filename")
        .count()
        .select("*", F.posexplode(suffixes).alias("preference", "ending"))
        .where(filename.endswith(F.col("ending")))
        .groupBy(drop_last_chars(filename, F.length("ending")).alias("stem"))
        .agg(
            F.min_by("filename", "preference").alias(f"{col_prefix}_file"),
            F.min_by("count", "preference").alias(f"{col_prefix}_rows"),
        )
    )


def resolve_modules(
    surveys: DataFrame, persons: DataFrame, spatial: DataFrame, cells: DataFrame
) -> DataFrame:
    """Add each survey's spatial, person and cell file, with their row counts.

    Any file with rows is eligible, whether or not it is in the catalog. The short person module is
    the fallback for the full one; files from other versions are never used.
    """
    return (
        surveys.join(
            _select_module_files(spatial, "spatial", SPATIAL_MODULE), "stem", "left"
        )
        .join(_select_module_files(persons, "person", *PERSON_MODULES), "stem", "left")
        .join(_select_module_files(cells, "cell", CELL_MODULE), "stem", "left")
        .fillna(0, ["spatial_rows", "person_rows", "cell_rows"])
    )
