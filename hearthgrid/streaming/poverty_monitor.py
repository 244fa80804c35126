"""Monitor each survey file's completeness and poverty rate as its person rows arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hearthgrid.functions.money import HEADLINE_FLAG
from hearthgrid.functions.stats import headcount
from hearthgrid.operators.gates import matches_published, with_published_rate
from hearthgrid.operators.persons import is_complete, standardize, with_welfare
from hearthgrid.sources.datasets import DATASET_COLUMN
from hearthgrid.sources.keyed import KeyedTable
from hearthgrid.streaming.batches import start_stream

COLUMNS = """
    filename string, n_received bigint, n_kept bigint, n_unpriced bigint, poverty_rate double,
    published double, passed boolean"""

# There is only one validation result per file, so they all fit in a single dataset.
VERDICTS = "verdicts"


def file_totals(persons: DataFrame, prices: DataFrame) -> DataFrame:
    """Return per-file received, kept and unpriced row counts and the poverty rate of kept rows."""
    is_valid = is_complete()
    return (
        with_welfare(standardize(persons), prices)
        .groupBy("filename")
        .agg(
            F.count("*").alias("n_received"),
            F.count_if(is_valid).alias("n_kept"),
            F.count_if(is_valid & F.isnull(HEADLINE_FLAG)).alias("n_unpriced"),
            headcount(HEADLINE_FLAG, F.when(is_valid, F.col("weight"))).alias(
                "poverty_rate"
            ),
        )
    )


class PovertyMonitor:
    """Maintains a validation result per file. Streaming state is a few running sums per file."""

    def __init__(self, prices: DataFrame, published: DataFrame, base_dir: str):
        self.prices = prices
        self.published = published
        self.folder = base_dir
        self.verdicts = KeyedTable(
            prices.sparkSession, f"{base_dir}/{VERDICTS}", COLUMNS, ["filename"]
        )

    def start(self, persons: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query over raw person rows."""
        totals = file_totals(persons, self.prices)
        return start_stream(
            totals, self.add_batch, self.folder, interval, mode="complete"
        )

    def add_batch(self, totals: DataFrame, batch_id: int) -> None:
        """Validate all files' running totals against published rates and overwrite the results."""
        validation_results = with_published_rate(totals, self.published).withColumns(
            {
                "passed": matches_published("poverty_rate"),
                DATASET_COLUMN: F.lit(VERDICTS),
            }
        )
        self.verdicts.rewrite(validation_results, [VERDICTS])

    def result(self) -> DataFrame:
        """Return the validation results as of the latest batch."""
        return self.verdicts.read().drop(DATASET_COLUMN)
