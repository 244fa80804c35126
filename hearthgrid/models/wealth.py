"""Asset-based wealth index following Filmer and Pritchett (2001)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthgrid.models.moments import compute_cross_products, linear_combination
from hearthgrid.sources.scratch import materialize
from hearthgrid.variables import ASSETS


def wealth_index(households: DataFrame) -> DataFrame:
    """Score households with complete asset data on the assets' first principal component.

    Assets are standardized across all files, and zero-variance assets are excluded. The sign is
    chosen so that the loadings have a positive sum. Scores are null if all assets are constant.
    """
    complete_cases = materialize(
        households.select("filename", "hhid", *ASSETS).dropna()
    )
    assets = [F.col(name).cast("double") for name in ASSETS]
    products = compute_cross_products(complete_cases, [F.lit(1.0), *assets])
    n, totals = products[0, 0], products[0, 1:]
    # Covariance scaled by n^2. For a constant asset, the two terms are equal and cancel to 0.
    scaled_cov = n * products[1:, 1:] - np.outer(totals, totals)
    has_variance = np.diag(scaled_cov) > 0

    score = explained_share = F.lit(None).cast("double")
    if has_variance.any():
        scaled_sd = np.sqrt(np.diag(scaled_cov)[has_variance])
        correlation = scaled_cov[np.ix_(has_variance, has_variance)] / np.outer(
            scaled_sd, scaled_sd
        )
        variances, components = np.linalg.eigh(correlation)
        loadings = components[:, -1] * (-1 if components[:, -1].sum() < 0 else 1)
        centred = [
            asset - total / n
            for asset, total, keep in zip(assets, totals, has_variance)
            if keep
        ]
        score = linear_combination(centred, loadings * n / scaled_sd)
        explained_share = F.lit(float(variances[-1] / has_variance.sum()))
    return complete_cases.select(
        "filename",
        "hhid",
        score.alias("wealth_index"),
        explained_share.alias("explained_share"),
    )
