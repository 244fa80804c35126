"""Cluster weather cells into climate zones by monthly temperature and rainfall."""

from functools import reduce
from operator import add

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthgrid.models.moments import standardize_columns
from hearthgrid.operators.weather import deduplicate_months
from hearthgrid.sources.scratch import materialize
from hearthgrid.sources.tables import create_local_df

NUM_ZONES = 5
# Maximum k-means attempts. Lloyd's algorithm can leave a cluster empty, which triggers a retry.
NUM_KMEANS_STARTS = 5

NORMAL_COLUMNS = {
    f"{index}_{month}": (index, month)
    for index in ("haz_t", "haz_r")
    for month in range(1, 13)
}


def compute_monthly_normals(archive: DataFrame) -> DataFrame:
    """Average temperature and rainfall by calendar month, keeping cells with all 24 values."""
    means = (
        F.avg(F.when(F.col("month") == month, F.col(index))).alias(name)
        for name, (index, month) in NORMAL_COLUMNS.items()
    )
    monthly_weather = deduplicate_months(archive).withColumn(
        "month", F.month("timestamp")
    )
    return monthly_weather.groupBy("h3_5").agg(*means).dropna()


def _build_profiles(normals: DataFrame) -> DataFrame:
    """Return each cell's `annual_rain` and `profile`, its normals standardized across all cells."""
    profile = F.array(*standardize_columns(normals, list(NORMAL_COLUMNS)).values())
    rain = reduce(
        add,
        (
            F.col(name)
            for name, (index, _) in NORMAL_COLUMNS.items()
            if index == "haz_r"
        ),
    )
    return normals.select("h3_5", rain.alias("annual_rain"), profile.alias("profile"))


def _run_kmeans(profiles: DataFrame, k: int, seed: int) -> DataFrame:
    if k < 2:
        return profiles.withColumn("cluster", F.lit(0))
    vectors = profiles.withColumn("features", array_to_vector("profile"))
    kmeans = KMeans(
        predictionCol="cluster", k=k, seed=seed, initSteps=k, maxIter=100, tol=1e-3
    )
    return kmeans.fit(vectors).transform(vectors)


def assign_climate_zones(
    archive: DataFrame, n_zones: int = NUM_ZONES, seed: int = 0
) -> DataFrame:
    """Assign each cell a `zone` using k-means and compute its `distance` to the zone centroid."""
    profiles = _build_profiles(materialize(compute_monthly_normals(archive)))
    k = profiles.select("profile").distinct().limit(n_zones).count()
    centroid = F.array(
        *(F.avg(F.get("profile", i)) for i in range(len(NORMAL_COLUMNS)))
    )
    for attempt in range(NUM_KMEANS_STARTS):
        clustered = _run_kmeans(profiles, k, seed + attempt)
        centroids = sorted(clustered.groupBy("cluster").agg(centroid).collect())
        if len(centroids) == k:
            break
    zone_lookup = create_local_df(
        archive.sparkSession,
        [(zone, *row) for zone, row in enumerate(centroids)],
        "zone int, cluster int, centre array<double>",
    )
    diffs = F.zip_with("profile", "centre", lambda value, mean: value - mean)
    distance = F.sqrt(
        F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)
    )
    return clustered.join(zone_lookup, "cluster").select(
        "h3_5", "annual_rain", "zone", distance.alias("distance")
    )
