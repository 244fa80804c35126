"""Data quality audits of the raw inputs: join coverage, spatial coverage and weather series gaps."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthgrid.functions.dates import to_month_index, from_month_index
from hearthgrid.functions.hexgrid import weather_cell
from hearthgrid.operators.joins import join_aggregated
from hearthgrid.operators.schema import coalesce_aliases, normalize_ids
from hearthgrid.variables import SURVEY_KEY

# 2^14 registers give a standard error of 0.8 percent in at most 8 KB per sketch.
HLL_LG_CONFIG_K = 14


def _compare_ids(
    id_col: str, left: DataFrame, right: DataFrame, **conditions: Column
) -> DataFrame:
    """Count the distinct IDs per survey that meet each condition on `in_left` and `in_right`."""

    def tag_side(df: DataFrame, is_left: bool) -> DataFrame:
        return df.select(*SURVEY_KEY, id_col, F.lit(is_left).alias("is_left"))

    return (
        tag_side(left, True)
        .union(tag_side(right, False))
        .groupBy(*SURVEY_KEY, id_col)
        .agg(F.max("is_left").alias("in_left"), (~F.min("is_left")).alias("in_right"))
        .groupBy(SURVEY_KEY)
        .agg(
            *(
                F.count(F.when(condition, F.col(id_col))).alias(label)
                for label, condition in conditions.items()
            )
        )
    )


def _count_cell_matches(
    cells: DataFrame, grid: DataFrame, weather: DataFrame
) -> DataFrame:
    grid_cells = grid.select("h3_7", F.lit(True).alias("has_boundary"))
    weather_cells = (
        weather.select("h3_5").distinct().withColumn("has_weather", F.lit(True))
    )
    survey_cells = cells.select(*SURVEY_KEY, "h3_7").dropna(subset="h3_7").distinct()
    return (
        join_aggregated(
            survey_cells.withColumn("h3_5", weather_cell()), weather_cells, "h3_5"
        )
        .join(grid_cells, "h3_7", "left")
        .groupBy(SURVEY_KEY)
        .agg(
            F.count("*").alias("cells"),
            F.count_if(F.isnull("has_boundary")).alias("cells_without_boundary"),
            F.count_if(F.isnull("has_weather")).alias("cells_without_weather"),
        )
    )


def audit_join_coverage(
    persons: DataFrame,
    spatial: DataFrame,
    cells: DataFrame,
    grid: DataFrame,
    weather: DataFrame,
) -> DataFrame:
    """Count unmatched join keys per survey across households, locations, cells, boundaries and weather."""
    in_left = F.col("in_left")
    in_right = F.col("in_right")
    audits = [
        _compare_ids(
            "hhid",
            normalize_ids(coalesce_aliases(persons)).where(F.isnotnull("code")),
            normalize_ids(spatial),
            households=in_left,
            households_without_spatial=~in_right,
            spatial_without_persons=~in_left,
        ),
        _compare_ids(
            "loc_id",
            spatial,
            cells.withColumn("loc_id", F.when(F.isnotnull("h3_7"), F.col("loc_id"))),
            locations=in_left,
            locations_without_cells=~in_right,
        ),
        _count_cell_matches(cells, grid, weather),
    ]
    combined = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), audits)
    count_cols = [name for name in combined.columns if name not in SURVEY_KEY]
    return (
        combined.groupBy(SURVEY_KEY)
        .agg(*(F.sum(n).alias(n) for n in count_cols))
        .fillna(0, count_cols)
    )


def estimate_cell_coverage(cells: DataFrame) -> DataFrame:
    """Estimate distinct grid and weather cell counts per survey, per country and overall.

    Each task emits one HyperLogLog sketch per survey, and these are merged for the coarser grains.
    """
    ids = {"cells": F.col("h3_7"), "weather_cells": weather_cell()}
    grain = F.when(F.grouping("code") == 1, "all").when(
        F.grouping("year") == 1, "country"
    )
    return (
        cells.dropna(subset="h3_7")
        .groupBy(SURVEY_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.hll_sketch_agg(cell, HLL_LG_CONFIG_K).alias(name)
                for name, cell in ids.items()
            ),
        )
        .rollup(SURVEY_KEY)
        .agg(
            grain.otherwise("survey").alias("grain"),
            F.sum("n_rows").alias("n_rows"),
            *(F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in ids),
        )
        .select("grain", *SURVEY_KEY, "n_rows", *ids)
    )


def find_series_gaps(weather: DataFrame) -> DataFrame:
    """Find each cell's runs of months missing temperature or rainfall over the archive's date range.

    Each cell's distinct observed months are padded with sentinels one month before and after the
    range. A difference of more than one between consecutive entries indicates a gap.
    """
    month = to_month_index("timestamp")
    period = weather.select(
        F.struct((F.min(month) - 1).alias("before"), (F.max(month) + 1).alias("after"))
    ).scalar()
    observed_months = F.collect_set(
        F.when(F.isnotnull("haz_t") & F.isnotnull("haz_r"), month)
    )
    month_pairs = F.arrays_zip(
        F.concat(F.array("period.before"), "known").alias("earlier"),
        F.concat("known", F.array("period.after")).alias("later"),
    )
    earlier, later = F.col("earlier"), F.col("later")
    return (
        weather.groupBy("h3_5")
        .agg(F.sort_array(observed_months).alias("known"))
        .withColumn("period", period)
        .select("h3_5", F.inline(month_pairs))
        .where(later - earlier > 1)
        .select(
            "h3_5",
            from_month_index(earlier + 1).alias("first_month"),
            from_month_index(later - 1).alias("last_month"),
            (later - earlier - 1).alias("n_months"),
        )
    )
