"""Test weighted order statistics against reference calculations on edge-case distributions."""

import numpy as np
import pytest

from hearthgrid.functions.stats import weighted_sd
from hearthgrid.operators import distribution
from hearthgrid.queries import poverty as queries
from hearthgrid.queries.definitions import load_definition
from hearthgrid.sources.tables import create_local_df
from hearthgrid.variables import SURVEY_KEY
from tests.compare import assert_rows

RNG = np.random.default_rng(0)
VALUES = {
    "spread": RNG.lognormal(size=300),
    "narrow": 5 + RNG.random(300) * 1e-6,
    "tied": RNG.choice([1.0, 2.0, 2.0, 2.0, 7.0], 300),
    "extreme": 10 ** RNG.uniform(-20, 20, 50),
    "single": np.array([3.0]),
    None: 1 + np.arange(20) * 1e-5,
}
SAMPLES = {group: (y, RNG.integers(1, 9, len(y))) for group, y in VALUES.items()}


def make_samples_df(spark, samples: dict, weight_unit: float = 1.0):
    rows = [
        (group, y, w * weight_unit)
        for group in samples
        for y, w in zip(*samples[group])
    ]
    return create_local_df(spark, rows, "group string, y double, weight double")


@pytest.fixture(
    params=[distribution.MAX_BAND_ROWS, 2], ids=["whole bands", "divided bands"]
)
def band_limit(request, monkeypatch):
    monkeypatch.setattr(distribution, "MAX_BAND_ROWS", request.param)


def test_inequality_matches_pairwise_reference(spark, band_limit):
    expected = []
    for group, (y, w) in SAMPLES.items():
        share = w / w.sum()
        mean = share @ y
        gini = share @ np.abs(y[:, None] - y) @ share / (2 * mean)
        ratio = y / mean
        theil = share @ (ratio * np.log(ratio))
        mean_log_deviation = -share @ np.log(ratio)
        expected.append((group, len(y), mean, gini, theil, mean_log_deviation))
    assert_rows(
        distribution.compute_inequality(
            make_samples_df(spark, SAMPLES), ["group"], "y"
        ),
        expected,
    )


@pytest.mark.parametrize("weight_unit", [1.0, 0.1])
def test_deciles_match_sample_expanded_by_weight(spark, band_limit, weight_unit):
    samples = SAMPLES | {
        "signed": (np.array([-4.0, -1.0, 0.0, 0.0, 2.0, 3.0]), np.full(6, 10)),
        "even": (np.arange(1.0, 11.0), np.full(10, 1)),
    }
    expected = []
    for group, (y, w) in samples.items():
        population = np.sort(np.repeat(y, 10 * w))
        for decile, decile_values in enumerate(population.reshape(10, -1), 1):
            share = decile_values.sum() / population.sum() if population.sum() else None
            expected.append(
                (group, decile, decile_values[-1], decile_values.mean(), share)
            )
    deciles_df = distribution.compute_deciles(
        make_samples_df(spark, samples, weight_unit), ["group"], "y"
    )
    assert_rows(deciles_df, expected)
    assert {row[:3] for row in deciles_df.collect()} == {row[:3] for row in expected}


def test_approx_percentiles_are_within_rank_tolerance(spark, folder, database):
    surveys = database.sql(load_definition("weighted_welfare")).df().groupby(SURVEY_KEY)
    estimates = (
        queries.approx_welfare_percentiles(spark, folder).toPandas().groupby(SURVEY_KEY)
    )
    assert estimates.groups.keys() == surveys.groups.keys()
    for survey_key, persons in surveys:
        actual = estimates.get_group(survey_key).sort_values("percent")
        assert actual.percent.tolist() == list(range(1, 100))
        assert (
            actual.value.is_monotonic_increasing
            and (actual.n_persons == len(persons)).all()
        )
        y = persons.y.to_numpy()
        share = persons.weight.to_numpy() / persons.weight.sum()
        values = actual.value.to_numpy()[:, None]
        assert ((y < values) @ share <= actual.percent / 100 + 0.005).all()
        assert ((y <= values) @ share >= actual.percent / 100 - 0.005).all()


def test_weighted_sd_is_numerically_stable_for_large_values(spark):
    samples = {
        "far": (1e9 + np.array([1.0, 2.0, 5.0]), [3, 1, 2]),
        "flat": ([0.1] * 3, [3, 1, 2]),
    }
    stddev_df = make_samples_df(spark, samples).groupBy("group").agg(weighted_sd("y"))
    assert_rows(stddev_df, [("far", np.std([1, 1, 1, 2, 5, 5])), ("flat", 0)])
