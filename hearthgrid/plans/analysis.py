"""Analysis dataset for modeling: household outcomes with controls, location and prior weather."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthgrid.functions.money import HEADLINE_FLAG, HEADLINE_WELFARE
from hearthgrid.functions.names import survey_dataset_name
from hearthgrid.operators.areas import compute_area_measures
from hearthgrid.operators.exposure import exposure_by_month
from hearthgrid.operators.households import roll_up
from hearthgrid.operators.interviews import (
    get_earliest_interviews,
    with_interview_dates,
)
from hearthgrid.operators.joins import join_aggregated
from hearthgrid.operators.location_weather import LOCATION_MONTH_KEY, weather_weights
from hearthgrid.operators.persons import harmonize, with_welfare
from hearthgrid.sources.datasets import (
    DATASET_COLUMN,
    DatasetFolder,
    repartition_by_dataset,
)
from hearthgrid.sources.tables import Inputs
from hearthgrid.variables import HOUSEHOLD_KEY, LOCATION_KEY, SURVEY_KEY

ANALYSIS_COLUMNS = [
    *("filename", "hhid", *SURVEY_KEY),
    *("weight", "urban", "members", "depend", "educy", HEADLINE_WELFARE, HEADLINE_FLAG),
    *("loc_id", "adm2cd_c", "timestamp"),
    *("t_12m", "r_12m", "hot_days_12m", "t_shock", "r_shock"),
    *("pop_2020_density", "ttime_city"),
]


def load_priced_persons(inputs: Inputs) -> DataFrame:
    """Load harmonized persons from all files, with daily welfare and poverty flags."""
    return with_welfare(harmonize(inputs.persons), inputs.price_factors)


def load_priced_households(inputs: Inputs) -> DataFrame:
    """Load households with a non-null id from all files, with daily welfare and poverty flags."""
    persons_with_hhid = harmonize(inputs.persons.where(F.isnotnull("hhid")))
    return with_welfare(roll_up(persons_with_hhid), inputs.price_factors)


def load_households_with_location(inputs: Inputs) -> DataFrame:
    """Left-join each household's interview location and date onto `load_priced_households`."""
    interviews = get_earliest_interviews(inputs.household_spatial)
    return load_priced_households(inputs).join(interviews, HOUSEHOLD_KEY, "left")


def load_interviews_with_weather(inputs: Inputs) -> DataFrame:
    """Load each household's earliest interview with its prior weather exposure, where available."""
    spatial = inputs.household_spatial
    weights = weather_weights(inputs.location_cells, inputs.grid_cells)
    exposure = exposure_by_month(
        with_interview_dates(spatial), weights, inputs.weather_monthly
    )
    return join_aggregated(
        get_earliest_interviews(spatial), exposure, LOCATION_MONTH_KEY
    )


def load_households_with_weather(inputs: Inputs) -> DataFrame:
    """Left-join each household's interview and prior weather onto `load_priced_households`."""
    return load_priced_households(inputs).join(
        load_interviews_with_weather(inputs), HOUSEHOLD_KEY, "left"
    )


def build_analysis_dataset(inputs: Inputs, path: str) -> DataFrame:
    """Write one dataset per survey, with one row per household id, and return the stored rows.

    Every join is a left join to a table with unique keys, so no household is dropped or duplicated.
    A rerun overwrites only the surveys that it has rows for.
    """
    area_measures = compute_area_measures(inputs.location_cells, inputs.grid_cells)
    analysis_df = join_aggregated(
        load_households_with_weather(inputs), area_measures, LOCATION_KEY
    ).select(ANALYSIS_COLUMNS)
    datasets = DatasetFolder(inputs.spark, path)
    datasets.replace(
        repartition_by_dataset(
            analysis_df.withColumn(DATASET_COLUMN, survey_dataset_name())
        )
    )
    return datasets.read(analysis_df.schema)
