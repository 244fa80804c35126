"""Test models against dense NumPy reference solutions and for accuracy on held-out data."""

from datetime import date
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hearthgrid.models import (
    bootstrap,
    climate,
    regression,
    small_area,
    wealth,
)
from hearthgrid.plans.analysis import (
    load_households_with_weather,
    load_households_with_location,
)
from hearthgrid.queries import models as queries
from hearthgrid.queries.definitions import load_definition
from hearthgrid.sources.scratch import materialize
from hearthgrid.sources.tables import create_local_df
from hearthgrid.variables import ASSETS, LOCATION_KEY, SURVEY_KEY
from tests.builders import cell_id, table
from tests.compare import assert_rows


@pytest.fixture(scope="module")
def sample(database) -> pd.DataFrame:
    pdf = database.sql(load_definition("build_analysis_dataset")).df()
    pdf = pdf[(pdf.weight > 0) & (pdf.welf_ppp_2021 > 0)]
    return pdf.assign(y=np.log(pdf.welf_ppp_2021))


@pytest.fixture(scope="module")
def households(inputs):
    return materialize(load_households_with_weather(inputs))


def dummies(pdf: pd.DataFrame, keys: list[str]) -> np.ndarray:
    group_ids = pdf.groupby(keys).ngroup().to_numpy()
    return np.eye(group_ids.max() + 1)[group_ids]


def least_squares(pdf: pd.DataFrame, design: np.ndarray) -> np.ndarray:
    sqrt_weights = np.sqrt(pdf.weight.to_numpy())
    return np.linalg.lstsq(
        design * sqrt_weights[:, None], pdf.y * sqrt_weights, rcond=None
    )[0]


@pytest.mark.parametrize(
    ("model", "r_shock"),
    [
        (regression.shock_regression, "0.3 * t_shock + year"),
        (regression.shock_regression, "0.1 * year"),
        (
            regression.two_way_fixed_effects,
            "0.1 * month(timestamp) + ascii(right(adm2cd_c, 1))",
        ),
        (regression.two_way_fixed_effects, "0.0"),
        (regression.shock_regression, "NULL"),
        (regression.two_way_fixed_effects, "NULL"),
    ],
)
def test_coefficients_are_null_without_unique_solution(households, model, r_shock):
    estimates_df = model(
        households.withColumn("r_shock", F.expr(r_shock).cast("double"))
    )
    assert {row.coefficient for row in estimates_df.collect()} == {None}


def test_wealth_index_matches_numpy_svd(spark, folder, database):
    pdf = (
        database.sql(load_definition("rolled_up_households"))
        .df()
        .dropna(subset=["hhid", *ASSETS])
    )
    assets = pdf[ASSETS].to_numpy(float)
    standardized = (assets - assets.mean(axis=0)) / assets.std(axis=0)
    _, sigma, vt = np.linalg.svd(standardized, full_matrices=False)
    scores = standardized @ vt[0] * np.sign(vt[0].sum())
    explained_share = sigma[0] ** 2 / (sigma @ sigma)
    expected = [(*row, explained_share) for row in zip(pdf.filename, pdf.hhid, scores)]
    assert_rows(queries.asset_wealth_index(spark, folder), expected)


def test_wealth_index_ignores_constant_assets(spark):
    persons_df = table(
        spark, "persons", [dict.fromkeys(ASSETS, 1) | {"tv": tv} for tv in (0, 1)]
    )
    score_cols = ["wealth_index", "explained_share"]
    assert_rows(
        wealth.wealth_index(persons_df).select(score_cols), [(-1.0, 1.0), (1.0, 1.0)]
    )
    assert_rows(
        wealth.wealth_index(persons_df.where("tv = 1")).select(score_cols),
        [(None, None)],
    )


def test_climate_zones_are_a_good_k_means_solution(spark, folder, database):
    monthly_pdf = database.sql(
        "SELECT DISTINCT *, month(timestamp) AS month FROM weather_monthly"
    ).df()
    normals = monthly_pdf.pivot_table(["haz_t", "haz_r"], "h3_5", "month").dropna()
    zones = (
        queries.climate_zones(spark, folder).toPandas().set_index("h3_5").sort_index()
    )
    assert zones.index.equals(normals.index) and set(zones.zone) == set(range(5))
    features = (normals - normals.mean()) / normals.std(ddof=0)
    centroids = features.groupby(zones.zone).mean().to_numpy()
    distances = np.linalg.norm(features.to_numpy()[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        zones.distance, distances[range(len(zones)), zones.zone], atol=1e-9
    )
    np.testing.assert_allclose(zones.annual_rain, normals.haz_r.sum(axis=1))
    assert (distances.argmin(axis=1) == zones.zone).mean() >= 0.95
    assert (zones.distance**2).sum() <= features.size / 2


@pytest.mark.parametrize("kinds", [1, 3])
def test_zone_count_does_not_exceed_distinct_climate_profiles(spark, kinds):
    rows = [
        {
            "h3_5": str(cell),
            "timestamp": date(2020, month, 1),
            "haz_t": cell % kinds,
            "haz_r": 1,
        }
        for cell in range(6)
        for month in range(1, 13)
    ]
    zones_df = climate.assign_climate_zones(table(spark, "weather_monthly", rows))
    assert_rows(
        zones_df.select("zone", "distance"), [(cell % kinds, 0.0) for cell in range(6)]
    )


def test_draws_are_split_multinomially_between_blocks():
    cumulative_draws = [
        bootstrap.count_draws_before(position, 100, 4000, seed=7)
        for position in (0, 13, 50, 100)
    ]
    counts = np.diff(cumulative_draws, axis=0)
    shares = np.array([0.13, 0.37, 0.5])
    assert (counts >= 0).all() and (counts.sum(axis=0) == 100).all()
    np.testing.assert_allclose(counts.mean(axis=1), 100 * shares, rtol=0.02)
    covariance = 100 * (np.diag(shares) - np.outer(shares, shares))
    np.testing.assert_allclose(np.cov(counts), covariance, rtol=0.15)


def test_bootstrap_matches_linearised_standard_error(spark, folder, database):
    persons_pdf = database.sql(load_definition("weighted_welfare")).df()
    results = {
        row[:2]: row
        for row in queries.bootstrap_poverty_errors(spark, folder).collect()
    }
    for survey, pdf in persons_pdf.groupby(SURVEY_KEY):
        actual = results.pop(survey)
        rate = np.average(pdf.poor, weights=pdf.weight)
        person_scores = pdf.weight * (pdf.poor - rate) / pdf.weight.sum()
        cluster_scores = person_scores.groupby(
            [pdf.strata, pdf.psu], dropna=False
        ).sum()
        assert (actual.n_clusters, actual.poverty_rate) == (
            len(cluster_scores),
            pytest.approx(rate),
        )
        assert 0 <= actual.lower_bound <= actual.upper_bound <= 1
        if len(cluster_scores) >= 30:
            assert actual.std_error == pytest.approx(
                np.linalg.norm(cluster_scores), rel=0.25
            )
    assert not results


def test_bootstrap_over_many_blocks_is_accurate_and_deterministic(spark):
    rows = [("AAA", 2020, None, str(psu), 1.0, int(psu % 4 == 0)) for psu in range(400)]
    schema = "code string, year int, strata string, psu string, weight double, poor_300ln int"
    persons_df = create_local_df(spark, rows, schema)
    actual = bootstrap.compute_bootstrap_errors(persons_df, block_clusters=3).first()
    assert actual.std_error == pytest.approx(np.sqrt(0.25 * 0.75 / 400), rel=0.1)
    rerun_df = bootstrap.compute_bootstrap_errors(
        persons_df.repartition(5), block_clusters=3
    )
    assert_rows(rerun_df, [tuple(actual)])


def test_poverty_map_covers_all_cells_with_higher_std_error_where_unsurveyed(
    spark, folder, inputs
):
    cells = queries.small_area_poverty(spark, folder).toPandas()
    assert cells.h3_7.is_unique and len(cells) == inputs.grid_cells.count()
    assert (cells.lower_bound >= 0).all() and (cells.upper_bound <= 1).all()
    assert cells.poverty_rate.between(cells.lower_bound, cells.upper_bound).all()
    assert (
        cells.std_error[cells.surveyed].mean() < cells.std_error[~cells.surveyed].mean()
    )


def test_poverty_map_intervals_have_near_nominal_coverage(spark):
    """Check coverage on a simulated country of 2,400 cells, with 12 households in every other cell."""
    rng = np.random.default_rng(11)
    n_cells = 2400
    sigma = 0.5
    minutes = rng.lognormal(4, 0.8, n_cells)
    means = np.log(3) + 1.6 - 0.4 * np.log1p(minutes) + rng.normal(0, 0.25, n_cells)
    true_rates = {
        cell_id(n): NormalDist(mean, sigma).cdf(np.log(3))
        for n, mean in enumerate(means)
    }
    surveyed_cells = range(0, n_cells, 2)
    household_rows = [
        ("AAA", 2020, str(n), rng.uniform(1, 3), float(welfare))
        for n in surveyed_cells
        for welfare in rng.lognormal(means[n], sigma, 12)
    ]
    schema = "code string, year int, loc_id string, weight double, welf_ppp_2021 double"
    grid = [
        {"h3_7": cell_id(n), "pop": 100, "city_minutes": m}
        for n, m in enumerate(minutes)
    ]
    poverty_map = small_area.build_poverty_map(
        create_local_df(spark, household_rows, schema),
        table(
            spark,
            "location_cells",
            [{"loc_id": str(n), "h3_7": cell_id(n)} for n in surveyed_cells],
        ),
        table(spark, "grid_cells", grid),
        table(spark, "weather_monthly", []),
    ).toPandas()
    covered = poverty_map.h3_7.map(true_rates).between(
        poverty_map.lower_bound, poverty_map.upper_bound
    )
    coverage = covered.groupby(poverty_map.surveyed).mean()
    assert len(coverage) == 2 and coverage.between(0.92, 0.98).all(), coverage


def test_poverty_map_outperforms_national_rate_on_held_out_locations(inputs, database):
    households_df = materialize(
        load_households_with_location(inputs).dropna(subset=["loc_id", "poor_300ln"])
    )
    households_df = households_df.withColumn(
        "fold", F.pmod(F.xxhash64(*LOCATION_KEY), 3)
    )
    pdf = households_df.select(*LOCATION_KEY, "fold", "weight", "poor_300ln").toPandas()
    pdf["poor"] = pdf.weight * pdf.poor_300ln
    location_cells = database.sql(load_definition("mapped_cells")).df()[
        [*LOCATION_KEY, "h3_7"]
    ]
    tables = (inputs.location_cells, inputs.grid_cells, inputs.weather_monthly)
    fold_predictions = []
    for fold in range(3):
        poverty_map = small_area.build_poverty_map(
            households_df.where(F.col("fold") != fold), *tables
        ).toPandas()
        loc_totals = (
            location_cells.merge(poverty_map)
            .groupby(LOCATION_KEY)[["poor_people", "pop"]]
            .sum()
        )
        national_totals = (
            pdf[pdf.fold != fold].groupby(SURVEY_KEY)[["poor", "weight"]].sum()
        )
        fold_predictions.append(
            pdf[pdf.fold == fold]
            .join(
                (loc_totals.poor_people / loc_totals["pop"]).rename("mapped"),
                LOCATION_KEY,
            )
            .join(
                (national_totals.poor / national_totals.weight).rename("national"),
                SURVEY_KEY,
            )
        )
    held_out = pd.concat(fold_predictions).dropna()
    # Rates are population shares, so weight errors by the number of people each household represents.
    map_mse, national_mse = (
        np.average(
            (held_out.poor_300ln - held_out[rate_col]) ** 2, weights=held_out.weight
        )
        for rate_col in ("mapped", "national")
    )
    assert len(held_out) > 1000 and map_mse < national_mse
