"""Grid-cell poverty estimates from a nested-error model (Battese, Harter and Fuller, 1988).

Log welfare is the sum of a survey intercept, a linear function of area and climate predictors, a
location effect and a household effect. Both effects are assumed to be normal. The model is fitted
to location means, then applied to all cells using each country's latest survey as the baseline.
Estimates for cells sampled in that survey are shrunk towards the observed values.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthgrid.functions.distributions import normal_cdf
from hearthgrid.functions.hexgrid import weather_cell
from hearthgrid.functions.money import HEADLINE_LINE
from hearthgrid.functions.stats import weighted_mean, weighted_sd
from hearthgrid.models import moments
from hearthgrid.models.regression import OUTCOME, select_welfare_sample
from hearthgrid.operators.areas import deduplicate_cells, mapped_cells
from hearthgrid.operators.weather import deduplicate_months
from hearthgrid.session import run_concurrently
from hearthgrid.sources.scratch import materialize
from hearthgrid.variables import LOCATION_KEY, SURVEY_KEY

PREDICTORS = [
    "density",
    "built",
    "roads",
    "remoteness",
    "lights",
    "urban",
    "flood",
    "heat",
    "rain",
]
MIN_URBAN_CLASS = 21

# Ridge penalty on the standardized predictors, which matters only with few locations.
RIDGE_PENALTY = 1.0
# A location with this many households has half the weight of one whose mean is known exactly.
HALF_WEIGHT_HOUSEHOLDS = 4
# Floor on log welfare variances, so tiny samples do not produce overconfident estimates.
MIN_VARIANCE = 1e-3
Z_95 = 1.959964


@dataclass(frozen=True)
class AreaModel:
    """Fitted slopes, their covariance, and the location and household variance components."""

    slopes: np.ndarray
    covariance: np.ndarray
    location_variance: float
    household_variance: float

    def noise(self) -> Column:
        """Return the residual variance of a location's observed mean."""
        return self.location_variance + self.household_variance / F.col("n_effective")


def build_cell_predictors(grid: DataFrame, archive: DataFrame) -> DataFrame:
    """Build each cell's `PREDICTORS`, standardized over the grid, imputing nulls with the mean (0)."""
    climate = (
        deduplicate_months(archive)
        .groupBy("h3_5")
        .agg(F.avg("haz_t").alias("heat"), F.log1p(F.avg("haz_r")).alias("rain"))
    )
    area = F.col("area_km2")
    measures = {
        "h3_5": weather_cell(),
        "density": F.log1p(F.col("pop") / area),
        "built": F.col("built_km2") / area,
        "roads": F.log1p(F.col("road_m") / area),
        "remoteness": F.log1p("city_minutes"),
        "lights": F.log1p(F.try_element_at(F.array_compact("lights"), F.lit(-1))),
        "urban": (F.col("dou_class") >= MIN_URBAN_CLASS).cast("double"),
        "flood": F.try_divide("pop_flood", "pop"),
    }
    enriched = grid.withColumns(measures).join(climate, "h3_5", "left")
    cells = materialize(enriched.select("h3_7", "code", "pop", *PREDICTORS))
    return cells.withColumns(moments.standardize_columns(cells, PREDICTORS)).fillna(
        0.0, PREDICTORS
    )


def _aggregate_location_welfare(households: DataFrame) -> DataFrame:
    """Compute the mean and variance of log welfare and the effective sample size per location."""
    weight = F.col("weight")
    return (
        select_welfare_sample(households, "loc_id")
        .groupBy(LOCATION_KEY)
        .agg(
            weighted_mean(OUTCOME).alias(OUTCOME),
            F.pow(weighted_sd(OUTCOME), 2).alias("variance"),
            (F.pow(F.sum(weight), 2) / F.sum(weight * weight)).alias("n_effective"),
        )
    )


def _build_training_locations(
    welfare: DataFrame, cells: DataFrame, predictors: DataFrame
) -> DataFrame:
    """Join location welfare to population-weighted predictors and add their survey means."""
    # Add 1 so the weighted mean is defined even if all of a location's cells have zero population.
    pop_weight = F.greatest("pop", F.lit(0.0)) + 1
    location_predictors = (
        mapped_cells(cells, predictors)
        .groupBy(LOCATION_KEY)
        .agg(*(weighted_mean(name, pop_weight).alias(name) for name in PREDICTORS))
    )
    n = F.col("n_effective")
    weighted = welfare.join(location_predictors, LOCATION_KEY).withColumn(
        "weight", n / (n + HALF_WEIGHT_HOUSEHOLDS)
    )
    return moments.with_group_means(
        materialize(weighted), SURVEY_KEY, [*PREDICTORS, OUTCOME]
    )


def _residual(slopes: np.ndarray) -> Column:
    *x, y = moments.demean_columns([*PREDICTORS, OUTCOME])
    return y - moments.linear_combination(x, slopes)


def fit_area_model(locations: DataFrame) -> AreaModel:
    """Fit slopes by within-survey weighted ridge regression and variances by method of moments."""
    weight, n = F.col("weight"), F.col("n_effective")
    products = moments.compute_cross_products(
        locations, moments.demean_columns([*PREDICTORS, OUTCOME]), weight
    )
    inverse = np.linalg.inv(
        products[:-1, :-1] + RIDGE_PENALTY * np.eye(len(PREDICTORS))
    )
    slopes = inverse @ products[:-1, -1]

    model_dof = float(np.trace(inverse @ products[:-1, :-1]))
    residual_dof = F.greatest(
        F.count("*") - F.count_distinct(*SURVEY_KEY) - model_dof, F.lit(1.0)
    )
    error_var = F.sum(weight * F.pow(_residual(slopes), 2)) / residual_dof
    household_var = F.try_divide(F.sum(n * F.col("variance")), F.sum(n - 1))
    location_var = error_var / F.avg(weight) - household_var * weighted_mean(1 / n)
    error_var, location_var, household_var = locations.agg(
        *(
            F.greatest(variance, F.lit(MIN_VARIANCE))
            for variance in (error_var, location_var, household_var)
        )
    ).first()
    return AreaModel(slopes, error_var * inverse, location_var, household_var)


def _compute_country_baselines(locations: DataFrame, model: AreaModel) -> DataFrame:
    """Return the means and the variance of mean log welfare for each country's latest survey."""
    weight = F.col("weight")
    level_variance = F.sum(weight * weight * model.noise()) / F.pow(F.sum(weight), 2)
    return (
        locations.groupBy(
            *SURVEY_KEY, *(f"mean_{name}" for name in [*PREDICTORS, OUTCOME])
        )
        .agg(level_variance.alias("level_variance"))
        .withColumn("latest", F.max("year").over(Window.partitionBy("code")))
        .where(F.col("year") == F.col("latest"))
        .drop("latest")
    )


def _compute_pooled_baseline(
    baselines: DataFrame, model: AreaModel
) -> dict[str, float]:
    """Compute a fallback for unsurveyed countries from the mean and variance of the baselines."""
    means = [F.col(f"mean_{name}") for name in PREDICTORS]
    intercept = F.col(f"mean_{OUTCOME}") - moments.linear_combination(
        means, model.slopes
    )
    intercept_variance = F.coalesce(
        F.var_samp(intercept), F.lit(model.household_variance)
    )
    pooled = baselines.agg(
        *(
            F.avg(f"mean_{name}").alias(f"mean_{name}")
            for name in [*PREDICTORS, OUTCOME]
        ),
        (intercept_variance + F.avg("level_variance")).alias("level_variance"),
    ).first()
    return {name: value for name, value in pooled.asDict().items() if value is not None}


def _compute_local_residuals(
    locations: DataFrame, cells: DataFrame, model: AreaModel
) -> DataFrame:
    """Return each surveyed cell's highest shrinkage factor (`trust`) and that location's `residual`."""
    residual_struct = F.struct(
        (model.location_variance / model.noise()).alias("trust"),
        _residual(model.slopes).alias("residual"),
    )
    return (
        deduplicate_cells(cells)
        .join(
            locations.select(*LOCATION_KEY, residual_struct.alias("evidence")),
            LOCATION_KEY,
        )
        .groupBy("h3_7", "code")
        .agg(F.max("evidence").alias("evidence"))
        .select("h3_7", "code", "evidence.*")
    )


def build_poverty_map(
    households: DataFrame, cells: DataFrame, grid: DataFrame, archive: DataFrame
) -> DataFrame:
    """Estimate the expected poverty rate, standard error and 95% interval for each grid cell.

    `year` is the baseline survey's year. Countries without a survey get a null year and a wide
    interval. `surveyed` indicates whether the baseline survey sampled the cell. Estimates are null
    only if no household could be located.
    """
    predictors, welfare = run_concurrently(
        grid.sparkSession,
        [
            lambda: build_cell_predictors(grid, archive),
            lambda: materialize(_aggregate_location_welfare(households)),
        ],
    )
    locations = _build_training_locations(welfare, cells, predictors)
    model = fit_area_model(locations)
    baselines = materialize(_compute_country_baselines(locations, model))
    residuals = _compute_local_residuals(
        locations.join(baselines, SURVEY_KEY, "left_semi"), cells, model
    )

    x = moments.demean_columns(PREDICTORS)
    shrinkage = F.col("trust")
    factors = np.linalg.cholesky(model.covariance).T
    slope_variance = sum(
        F.pow(moments.linear_combination(x, factor), 2) for factor in factors
    )
    mean = (
        F.col(f"mean_{OUTCOME}")
        + moments.linear_combination(x, model.slopes)
        + shrinkage * F.col("residual")
    )
    fit_variance = F.pow(1 - shrinkage, 2) * (F.col("level_variance") + slope_variance)
    variance = (1 - shrinkage) * model.location_variance + fit_variance
    # Scale the distance to the poverty line and its standard error by the household effect's SD.
    household_sd = math.sqrt(model.household_variance)
    z_score, z_se = F.col("gap"), F.col("doubt")
    estimates = {
        "poverty_rate": normal_cdf(z_score / F.sqrt(1 + z_se * z_se)),
        "std_error": (normal_cdf(z_score + z_se) - normal_cdf(z_score - z_se)) / 2,
        "lower_bound": normal_cdf(z_score - Z_95 * z_se),
        "upper_bound": normal_cdf(z_score + Z_95 * z_se),
    }
    return (
        predictors.join(residuals, ["h3_7", "code"], "left")
        .withColumn("surveyed", F.isnotnull("trust"))
        .join(baselines, "code", "left")
        .fillna(
            {"trust": 0.0, "residual": 0.0} | _compute_pooled_baseline(baselines, model)
        )
        .withColumns(
            {
                "gap": (math.log(HEADLINE_LINE) - mean) / household_sd,
                "doubt": F.sqrt(variance) / household_sd,
            }
        )
        .withColumns(estimates)
        .withColumn("poor_people", F.col("pop") * F.col("poverty_rate"))
        .select("h3_7", *SURVEY_KEY, "surveyed", "pop", *estimates, "poor_people")
    )
