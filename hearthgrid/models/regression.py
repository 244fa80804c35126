"""How weather before the interview moves the logarithm of household welfare."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthgrid.functions.dates import to_month_index
from hearthgrid.functions.money import HEADLINE_WELFARE
from hearthgrid.functions.stats import snap_to_zero
from hearthgrid.models import moments
from hearthgrid.operators.location_weather import LOCATION_MONTH_KEY, in_months
from hearthgrid.operators.poverty import filter_valid_rows
from hearthgrid.sources.scratch import materialize
from hearthgrid.sources.tables import create_local_df
from hearthgrid.variables import LOCATION_KEY, SURVEY_KEY, WEATHER_INDICES

SHOCKS = ["t_shock", "r_shock"]
OUTCOME = "log_welfare"

DISTRICT_KEY = ["code", "adm2cd_c"]
# Two crossed sets of effects use up so many degrees of freedom that small samples are not reported.
MIN_TWO_WAY_HOUSEHOLDS = 1000

SCREEN_LAGS = (1, 2, 3)
# An index with less variance than this within years gets no slope.
MIN_SCREEN_VARIANCE = 1e-6


def select_welfare_sample(households: DataFrame, *needed: str) -> DataFrame:
    """Households with positive weight and welfare and these columns known, plus `log_welfare`."""
    positive = filter_valid_rows(households, *needed).where(F.col(HEADLINE_WELFARE) > 0)
    return positive.withColumn(OUTCOME, F.log(HEADLINE_WELFARE))


def shock_regression(households: DataFrame) -> DataFrame:
    """Weighted least squares with survey effects, and errors clustered by location; a row per term.

    One pass sums the moments around the survey means, and a second each location's scores.
    Estimates are null if the terms are collinear.
    """
    terms = {
        **{name: F.col(name) for name in SHOCKS},
        "urban": F.col("urban").cast("double"),
        "t_shock_urban": F.col("t_shock") * F.col("urban"),
        "log_members": F.log("members"),
    }
    k, variables = len(terms), [*terms, OUTCOME]
    sample = select_welfare_sample(households, *SHOCKS).withColumns(terms)
    sample = materialize(sample.select(*LOCATION_KEY, "weight", *variables))
    sample = moments.with_group_means(sample, SURVEY_KEY, variables)

    *x, y = moments.demean_columns(variables)
    weight = F.col("weight")
    products = moments.compute_cross_products(
        sample, [*x, y, *map(F.col, terms)], weight
    )
    bread = moments.invert_if_full_rank(products[:k, :k], np.diag(products)[k + 1 :])
    slopes = np.zeros(k) if bread is None else bread @ products[:k, k]

    residual = y - moments.linear_combination(x, slopes)
    clusters = sample.groupBy(LOCATION_KEY).agg(
        F.count("*").cast("double").alias("n"),
        *(
            F.sum(weight * residual * column).alias(name)
            for name, column in zip(terms, x)
        ),
    )
    scores = moments.compute_cross_products(
        clusters, [*map(F.col, terms), F.col("n"), F.lit(1.0)]
    )
    counts = round(scores[-1, -2]), round(scores[-1, -1])
    if bread is None:
        estimates = [(None, None)] * k
    else:
        errors = np.sqrt(np.abs(np.diag(bread @ scores[:k, :k] @ bread)))
        estimates = zip(slopes.tolist(), errors.tolist())
    return create_local_df(
        households.sparkSession,
        [(term, *estimate, *counts) for term, estimate in zip(terms, estimates)],
        "term string, coefficient double, std_error double, n_households bigint, n_clusters bigint",
    )


def _compute_district_moments(
    cells: DataFrame, variables: list[str], months: list[int]
) -> np.ndarray:
    """The part of the cross products of variables and month dummies that district means explain."""
    districts = cells.groupBy(DISTRICT_KEY).agg(
        F.sum("weight").alias("weight"),
        F.array(*(F.sum(name) for name in variables)).alias("totals"),
        F.map_from_entries(F.collect_list(F.struct("month", "weight"))).alias(
            "by_month"
        ),
    )
    dummies = F.transform(
        F.lit(months), lambda m: F.coalesce(F.col("by_month")[m], F.lit(0.0))
    )
    vector = F.transform(
        F.concat("totals", dummies), lambda total: total / F.sqrt("weight")
    )
    return moments.compute_gram_matrices(
        districts, vector, len(variables) + len(months)
    )[0]


def _fit_two_way_slopes(
    cells: DataFrame, variables: list[str], by_month: list
) -> list[float | None]:
    """Slopes after taking out district means, and then the month dummies that remain."""
    weights = np.array([month["weight"] for month in by_month])
    totals = np.array([[month[name] for name in variables] for month in by_month])
    raw = np.array(
        [[sum(m[f"{a}_{b}"] for m in by_month) for a in variables] for b in variables]
    )
    within = np.block([[raw, totals.T], [totals, np.diag(weights)]])
    within -= _compute_district_moments(
        cells, variables, [month["month"] for month in by_month]
    )

    # Month effects are free along one direction for each connected set of districts and months.
    n, scale = len(variables), np.sqrt(weights)
    values, vectors = np.linalg.eigh(within[n:, n:] / np.outer(scale, scale))
    varying = values > moments.RANK_TOLERANCE
    explained = (
        (within[:n, n:] / scale) @ vectors[:, varying] / np.sqrt(values[varying])
    )
    left = within[:n, :n] - explained @ explained.T
    inverse = moments.invert_if_full_rank(left[:-1, :-1], np.diag(raw)[:-1])
    return [None] * (n - 1) if inverse is None else (inverse @ left[:-1, -1]).tolist()


def two_way_fixed_effects(
    households: DataFrame, min_households: int = MIN_TWO_WAY_HOUSEHOLDS
) -> DataFrame:
    """The effects of the two shocks, with an effect per district and per interview month.

    The solution is direct, with no iteration. Districts, which grow with the data, are absorbed on
    the cluster. What is solved here has one row per calendar month.
    """
    variables = [*SHOCKS, OUTCOME]
    weight = F.col("weight")
    sums = {"n": F.lit(1), "weight": weight} | {
        name: weight * F.col(name) for name in variables
    }
    sums |= {
        f"{a}_{b}": weight * F.col(a) * F.col(b) for a in variables for b in variables
    }
    cells = materialize(
        select_welfare_sample(households, *SHOCKS, "adm2cd_c")
        .groupBy(*DISTRICT_KEY, to_month_index("timestamp").alias("month"))
        .agg(*(F.sum(value).alias(name) for name, value in sums.items()))
    )
    by_month = (
        cells.groupBy("month")
        .agg(*(F.sum(name).alias(name) for name in sums))
        .collect()
    )
    n_households = sum(month["n"] for month in by_month)
    counts = n_households, cells.select(DISTRICT_KEY).distinct().count(), len(by_month)
    enough = by_month and n_households >= min_households
    slopes = (
        _fit_two_way_slopes(cells, variables, by_month)
        if enough
        else [None] * len(SHOCKS)
    )
    return create_local_df(
        households.sparkSession,
        [(term, slope, *counts) for term, slope in zip(SHOCKS, slopes)],
        "term string, coefficient double, n_households bigint, n_districts bigint, n_months bigint",
    )


def screen_weather_indices(
    households: DataFrame, weights: DataFrame, archive: DataFrame
) -> DataFrame:
    """The slope of log welfare on each weather index and lag, per country, with year intercepts.

    Households of one location and month share their weather, so they are summed before the join,
    and location weather is computed only for the months that some lag points to.
    """
    weight, x = F.col("weight"), F.col("x")
    visits = materialize(
        select_welfare_sample(households, "loc_id", "timestamp")
        .groupBy(LOCATION_MONTH_KEY)
        .agg(
            F.count("*").alias("n_households"),
            F.sum(weight).alias("weight"),
            F.sum(weight * F.col(OUTCOME)).alias("y"),
        )
    )
    lagged = visits.withColumn(
        "lag_months", F.explode(F.lit(list(SCREEN_LAGS)))
    ).withColumn("timestamp", F.add_months("timestamp", -F.col("lag_months")))
    years = (
        lagged.join(
            in_months(weights, lagged, archive, WEATHER_INDICES), LOCATION_MONTH_KEY
        )
        .select("*", F.posexplode(F.array(*WEATHER_INDICES)).alias("variable", "x"))
        .dropna(subset="x")
        .groupBy(*SURVEY_KEY, "variable", "lag_months")
        .agg(
            *(F.sum(name).alias(name) for name in ("n_households", "weight", "y")),
            F.sum(weight * x).alias("x"),
            F.sum(weight * x * x).alias("xx"),
            F.sum(x * F.col("y")).alias("xy"),
        )
    )
    spread = F.sum(F.col("xx") - x * x / weight)
    slope = F.try_divide(F.sum(F.col("xy") - x * F.col("y") / weight), spread)
    return (
        years.groupBy("code", "variable", "lag_months")
        .agg(
            F.sum("n_households").alias("n_households"),
            F.when(
                spread / F.sum(weight) >= MIN_SCREEN_VARIANCE, snap_to_zero(slope)
            ).alias("slope"),
        )
        .withColumn("variable", F.get(F.lit(WEATHER_INDICES), "variable"))
    )
