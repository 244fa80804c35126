"""Distribution column expressions, checked against the standard library and closed forms."""

import math
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from hearthgrid.functions.distributions import gamma_cdf, normal_cdf, normal_quantile
from hearthgrid.sources.tables import create_local_df


def evaluate(spark, column_fn, values):
    """Evaluate a column function on the values, also asserting that null input returns null."""
    df = create_local_df(spark, [(value,) for value in [None, *values]], "x double")
    null_result, *results = (
        result for (result,) in df.select(column_fn(F.col("x"))).collect()
    )
    assert null_result is None
    return results


def test_normal_quantile_matches_stdlib(spark):
    probabilities = [
        1e-11,
        1e-5,
        0.0749,
        0.075,
        *(step / 100 for step in range(1, 100)),
        1 - 1e-9,
    ]
    expected = [*map(NormalDist().inv_cdf, probabilities), -math.inf, math.inf]
    actual = evaluate(spark, normal_quantile, [*probabilities, 0.0, 1.0])
    assert actual == pytest.approx(expected, rel=1e-14, abs=0)
    tail_probability = math.erfc(8 / math.sqrt(2)) / 2
    assert evaluate(spark, normal_quantile, [tail_probability]) == pytest.approx(
        [-8], rel=1e-8
    )


def test_normal_cdf_matches_stdlib(spark):
    z_scores = [step / 4 for step in range(-60, 61)]
    actual = evaluate(spark, normal_cdf, z_scores)
    assert actual == pytest.approx([*map(NormalDist().cdf, z_scores)], rel=0, abs=1e-13)


@pytest.mark.parametrize("shape", [1, 3, 40, 2000])
def test_gamma_cdf_matches_poisson_tail_for_integer_shapes(spark, shape):
    def poisson_tail(x: float) -> float:
        return 1 - sum(
            math.exp(n * math.log(x) - x - math.lgamma(n + 1)) for n in range(shape)
        )

    values = [shape * factor for factor in (0.01, 0.5, 0.97, 1, 1.05, 2, 9, 500)]
    shape_col = F.lit(float(shape))
    actual = evaluate(
        spark, lambda x: gamma_cdf(x, shape_col, shape_col), [*values, 0.0, -1.0]
    )
    assert actual == pytest.approx([*map(poisson_tail, values), 0, 0], rel=0, abs=1e-11)
