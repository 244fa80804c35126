"""The location job: publish each registered survey's grid cells and location shapes."""

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthgrid.functions.names import survey_dataset_name
from hearthgrid.operators.interviews import location_interview_dates
from hearthgrid.operators.outlines import location_shapes
from hearthgrid.operators.persons import harmonize
from hearthgrid.session import run_concurrently
from hearthgrid.sources.datasets import (
    DATASET_COLUMN,
    ReplicatedDatasets,
    repartition_by_dataset,
    get_dataset_names,
)
from hearthgrid.sources.tables import Inputs
from hearthgrid.variables import LOCATION_KEY, SURVEY_KEY

CELLS = "location_cells"
SHAPES = "location_shapes"
SHAPE_SCHEMA = """
    dataset string, code string, year int, loc_id string, geom string, urban int,
    int_dates string"""

# These countries cross the antimeridian, so their shapes need longitudes that many GIS tools reject.
COUNTRIES_WITHOUT_SHAPES = ("FJI",)


def exclude_countries(df: DataFrame, country_codes: Collection[str]) -> DataFrame:
    """Filter out rows with the given country codes."""
    return df.where(~F.col("code").isin(list(country_codes)))


def build_dated_shapes(inputs: Inputs, surveys: DataFrame) -> DataFrame:
    """Build the surveys' shapes with interview dates, one row per location and urban status."""

    def filter_to_surveys(df: DataFrame) -> DataFrame:
        return df.join(surveys, SURVEY_KEY, "left_semi")

    shapes = location_shapes(
        filter_to_surveys(inputs.location_cells), inputs.grid_cells
    )
    interview_dates = location_interview_dates(
        filter_to_surveys(harmonize(inputs.persons)),
        filter_to_surveys(inputs.household_spatial),
    )
    return shapes.join(interview_dates, LOCATION_KEY, "left").select(
        survey_dataset_name("_LOC").alias(DATASET_COLUMN),
        *LOCATION_KEY,
        "geom",
        "urban",
        "int_dates"
    )


def _get_dataset_names(surveys: DataFrame, suffix: str) -> list[str]:
    return get_dataset_names(
        surveys.withColumn(DATASET_COLUMN, survey_dataset_name(suffix))
    )


def publish_cells(
    inputs: Inputs, surveys: DataFrame, destinations: Sequence[str]
) -> DataFrame:
    """Publish the surveys' cell rows unchanged as CODE_YEAR_H3, and return a dataset report."""
    target = ReplicatedDatasets(inputs.spark, destinations, CELLS)
    dataset_names = _get_dataset_names(surveys, "_H3")
    cells = inputs.location_cells
    survey_cells = cells.join(surveys, SURVEY_KEY, "left_semi").select(cells.columns)
    output_df = repartition_by_dataset(
        survey_cells.withColumn(DATASET_COLUMN, survey_dataset_name("_H3"))
    )
    return target.report(target.replace(output_df, dataset_names))


def publish_shapes(
    inputs: Inputs,
    surveys: DataFrame,
    destinations: Sequence[str],
    without_shapes: Collection[str] = COUNTRIES_WITHOUT_SHAPES,
) -> DataFrame:
    """Publish the output of `build_dated_shapes` as CODE_YEAR_LOC, and return a dataset report."""
    surveys = exclude_countries(surveys, without_shapes)
    target = ReplicatedDatasets(inputs.spark, destinations, SHAPES)
    dataset_names = _get_dataset_names(surveys, "_LOC")
    return target.report(
        target.replace(
            repartition_by_dataset(build_dated_shapes(inputs, surveys)), dataset_names
        )
    )


def prepare_locations(
    inputs: Inputs,
    destinations: Sequence[str],
    overwrite: bool = True,
    without_shapes: Collection[str] = COUNTRIES_WITHOUT_SHAPES,
) -> DataFrame:
    """Publish cells and shapes for the registered surveys, and return a report of stored datasets.

    If `overwrite` is False, a survey is skipped when both of its datasets exist in every
    destination. Otherwise both are rewritten. The report has `dataset`, `action` and `n_rows`.
    """

    def is_published(kind: str, suffix: str) -> Column:
        published_names = ReplicatedDatasets(
            inputs.spark, destinations, kind
        ).published()
        return survey_dataset_name(suffix).isin(published_names)

    surveys = inputs.survey_registry.select(SURVEY_KEY)
    if not overwrite:
        surveys = surveys.where(
            ~(is_published(CELLS, "_H3") & is_published(SHAPES, "_LOC"))
        )
    cell_report, shape_report = run_concurrently(
        inputs.spark,
        [
            partial(publish_cells, inputs, surveys, destinations),
            partial(publish_shapes, inputs, surveys, destinations, without_shapes),
        ],
    )
    return cell_report.union(shape_report)
