"""Probability distributions as column expressions.

Only built-in functions are used, so evaluation stays in the JVM and predicate pushdown still works.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthgrid.functions.binding import let

# Below this skew, fall back to the standard logistic formula to avoid catastrophic cancellation.
SKEW_TOLERANCE = 1e-8

# Numerator and denominator coefficients of the normal quantile, highest degree first, from
# algorithm AS 241 (Wichura, 1988): for probabilities from 0.075 to 0.925, and for the tails.
CENTRAL_QUANTILE_COEFFS = (
    """2509.0809287301227 33430.575583588128 67265.770927008701 45921.953931549871
       13731.693765509461 1971.5909503065514 133.14166789178438 3.3871328727963666""",
    """5226.4952788528546 28729.085735721943 39307.895800092711 21213.794301586596
       5394.1960214247511 687.18700749205791 42.313330701600911 1""",
)
TAIL_QUANTILE_COEFFS = (
    """7.7454501427834141e-4 0.022723844989269185 0.24178072517745061 1.2704582524523684
       3.6478483247632046 5.7694972214606914 4.6303378461565453 1.4234371107496836""",
    """1.0507500716444168e-9 5.4759380849953449e-4 0.015198666563616457 0.14810397642748007
       0.68976733498510000 1.6763848301838038 2.0531916266377588 1""",
)
# Stirling series for log-gamma. The argument is shifted into the range where it is accurate enough.
STIRLING_COEFFS = (1 / 1188, -1 / 1680, 1 / 1260, -1 / 360, 1 / 12)
STIRLING_SHIFT = 10


def _eval_polynomial(x: Column, coefficients: Sequence[float | str]) -> Column:
    return reduce(lambda acc, coeff: acc * x + coeff, map(float, coefficients))


def _eval_rational(x: Column, polynomials: tuple[str, str]) -> Column:
    numerator, denominator = map(str.split, polynomials)
    return let(
        x, lambda t: _eval_polynomial(t, numerator) / _eval_polynomial(t, denominator)
    )


def _log_factorial(a: Column) -> Column:
    z = a + STIRLING_SHIFT
    correction = _eval_polynomial(1 / (z * z), STIRLING_COEFFS) / z
    log_gamma_z = (z - 0.5) * F.log(z) - z + math.log(math.tau) / 2 + correction
    return log_gamma_z - F.log(math.prod(a + step for step in range(1, STIRLING_SHIFT)))


def _regularized_lower_gamma(shape: Column, upper_limit: Column) -> Column:
    """Evaluate the regularized lower incomplete gamma function's power series, last term first."""

    def eval_series(params: Column) -> Column:
        a, x = params["a"], params["x"]
        n_terms = F.ceil(F.greatest(x - a, F.lit(0)) + 8 * F.sqrt(x)).cast("int") + 12
        term_indices = F.sequence(n_terms, F.lit(1))
        series_sum = F.aggregate(
            term_indices, F.lit(1.0), lambda acc, n: 1 + acc * x / (a + n)
        )
        return (
            F.when(x > a + 10 * F.sqrt(a) + 40, 1.0)
            .when(x > 0, F.exp(a * F.log(x) - x - _log_factorial(a)) * series_sum)
            .when(x <= 0, 0.0 * a)
        )

    unclamped = let(F.struct(shape.alias("a"), upper_limit.alias("x")), eval_series)
    return let(unclamped, lambda p: F.when(p > 1, 1.0).otherwise(p))


def normal_cdf(score: Column) -> Column:
    """Evaluate the standard normal CDF at `score`, accurate to about 13 decimal places."""
    return (
        1 + F.signum(score) * _regularized_lower_gamma(F.lit(0.5), score * score / 2)
    ) / 2


def normal_quantile(probability: Column) -> Column:
    """Evaluate the standard normal inverse CDF. The result is infinite at 0 and 1.

    Accurate to full precision for |z| <= 6.6, and to at least eight digits for |z| <= 8.
    """

    def compute_z_score(p: Column) -> Column:
        centred, tail_p = p - 0.5, F.least(p, 1 - p)
        central_z = centred * _eval_rational(
            0.425**2 - centred * centred, CENTRAL_QUANTILE_COEFFS
        )
        tail_z = F.when(
            tail_p > 0,
            _eval_rational(F.sqrt(-F.log(tail_p)) - 1.6, TAIL_QUANTILE_COEFFS),
        )
        tail_z = F.signum(centred) * tail_z.otherwise(math.inf)
        return F.when(F.abs(centred) <= 0.425, central_z).otherwise(tail_z)

    return let(probability, compute_z_score)


def gamma_cdf(value: Column, shape: Column, mean: Column) -> Column:
    """Evaluate the gamma CDF at `value` for the given shape and mean."""
    return _regularized_lower_gamma(shape, F.try_divide(value * shape, mean))


def generalized_logistic_cdf(
    value: Column, l1: Column, l2: Column, skew: Column
) -> Column:
    """Evaluate the generalized logistic CDF at `value` for the given L-moments.

    `skew` is the L-skewness (l3 / l2). The parameterization follows Hosking and Wallis (1997).
    With nonzero skew, the support is bounded on one side, beyond which the CDF is 0 or 1.
    """
    standardized = F.try_divide(value - l1, l2)
    angle = skew * math.pi
    power_base = (1 + skew * standardized) * F.try_divide(angle, F.sin(angle))
    return (
        F.when(F.abs(skew) < SKEW_TOLERANCE, 1 / (1 + F.exp(-standardized)))
        .when(
            power_base > 0, 1 / (1 + F.pow(power_base, F.try_divide(F.lit(-1.0), skew)))
        )
        .when(power_base <= 0, (skew < 0).cast("double"))
    )
