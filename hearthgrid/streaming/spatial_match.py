"""Join streams of person and spatial records that can arrive out of order and arbitrarily late."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hearthgrid.operators.interviews import with_interview_dates
from hearthgrid.operators.persons import harmonize
from hearthgrid.streaming.batches import BatchLog, bucket_column, start_stream
from hearthgrid.variables import HOUSEHOLD_KEY, LOCATION_KEY, SURVEY_KEY

PERSON_FIELDS = ["filename", "pid", "weight", "urban"]
LOCATION_FIELDS = ["loc_id", "int_date"]
PAIR_SCHEMA = """
    code string, year int, hhid string, filename string, pid string, weight double, urban int,
    loc_id string, int_date date"""

TOTALS = ["n_pairs", "n_urban", "population"]
TOTAL_SCHEMA = """
    code string, year int, loc_id string, n_pairs bigint, n_urban bigint, population double"""


def _join_new_pairs(new_records: DataFrame, prior_records: DataFrame) -> DataFrame:
    """Return the person-spatial pairs in which at least one row is new, using a single join."""
    candidates = prior_records.union(new_records.where(~F.col("is_person")))
    right_side = candidates.withColumn("is_person", ~F.col("is_person")).alias("other")
    # Each record type has nulls in the other type's fields.
    fields = (
        F.coalesce(f"new.{c}", f"other.{c}").alias(c)
        for c in PERSON_FIELDS + LOCATION_FIELDS
    )
    matched = new_records.alias("new").join(right_side, [*HOUSEHOLD_KEY, "is_person"])
    return matched.select(*HOUSEHOLD_KEY, *fields)


class SpatialMatch:
    """Appends each person-spatial pair to `pairs` exactly once and aggregates by location.

    A matching row can arrive arbitrarily late, so every record must be retained. Records go to a
    Parquet log rather than a state store: it holds far more, and a batch join on it can split a
    skewed household key. A pair is emitted in the batch in which its later row arrives. The log is
    bucketed by household and sorted by survey, so a batch reads only its own buckets and surveys.
    """

    def __init__(self, spark: SparkSession, base_dir: str, buckets: int | None = None):
        self.folder = base_dir
        self.bucket = bucket_column(spark, base_dir, buckets, *HOUSEHOLD_KEY)
        self.arrivals = BatchLog(
            spark, f"{base_dir}/arrivals", f"{PAIR_SCHEMA}, is_person boolean"
        )
        self.pairs = BatchLog(spark, f"{base_dir}/pairs", PAIR_SCHEMA)
        self.totals = BatchLog(spark, f"{base_dir}/totals", TOTAL_SCHEMA)

    def start(
        self, persons: DataFrame, spatial: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query over raw person rows and spatial rows."""
        person_records = harmonize(persons).select(*HOUSEHOLD_KEY, *PERSON_FIELDS)
        spatial_records = with_interview_dates(spatial).select(
            *HOUSEHOLD_KEY, *LOCATION_FIELDS
        )
        records = person_records.withColumn("is_person", F.lit(True)).unionByName(
            spatial_records.withColumn("is_person", F.lit(False)),
            allowMissingColumns=True,
        )
        valid_records = records.dropna(subset=HOUSEHOLD_KEY)
        return start_stream(valid_records, self.add_batch, self.folder, interval)

    def add_batch(self, records: DataFrame, batch_id: int) -> None:
        """Join new person rows to all spatial rows, and prior person rows to new spatial rows."""
        bucketed = records.withColumn("bucket", self.bucket).hint("rebalance", "bucket")
        new_records = self.arrivals.add(
            bucketed.drop("bucket"), batch_id, self.bucket, order=SURVEY_KEY
        )
        buckets, codes, years = new_records.agg(
            *map(F.collect_set, [self.bucket, *SURVEY_KEY])
        ).first()
        survey_filter = F.col("code").isin(codes) & F.col("year").isin(years)
        prior_records = self.arrivals.read_before(batch_id, buckets).where(
            survey_filter
        )
        pairs = self.pairs.add(_join_new_pairs(new_records, prior_records), batch_id)
        batch_totals = pairs.groupBy(LOCATION_KEY).agg(
            F.count("*").alias("n_pairs"),
            F.count_if(F.col("urban") == 1).alias("n_urban"),
            F.sum("weight").alias("population"),
        )
        self.totals.add(batch_totals, batch_id)

    def result(self) -> DataFrame:
        """Return the running totals per location."""
        return (
            self.totals.read()
            .groupBy(LOCATION_KEY)
            .agg(*(F.sum(c).alias(c) for c in TOTALS))
        )
