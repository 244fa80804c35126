"""Typed CSV tables for human-readable files: the registry, catalog and error log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthgrid.sources import storage
from hearthgrid.sources.tables import SCHEMAS, create_local_df

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Escape quotes by doubling them (RFC 4180) and preserve whitespace in values.
DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Nulls are written as empty fields and empty strings as "". The reader only distinguishes them
# when `nullValue` is non-empty, so use a Unicode noncharacter that should never occur in text.
NULL_SENTINEL = chr(0xFFFF)


class CsvTable:
    """A CSV file or folder of CSV files with an explicit schema."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def exists(self) -> bool:
        """Return whether a committed file exists, ignoring leftovers from interrupted writes."""
        return any(
            name[0] not in "_." for name in storage.children(self.spark, self.path)
        )

    def read(self, null_text: str = NULL_SENTINEL) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist.

        A header mismatch or malformed row fails the read. Empty fields are read as null; pass
        `null_text` if the file also uses an explicit null marker, such as NA.
        """
        if not self.exists():
            return create_local_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).options(**DIALECT)
        return reader.csv(
            self.path,
            multiLine=True,
            nullValue=null_text,
            mode="FAILFAST",
            enforceSchema=False,
        )

    def write(self, df: DataFrame, for_spreadsheets: bool = False) -> None:
        """Overwrite the table. `for_spreadsheets` adds a byte-order mark and CRLF line endings."""
        first_col = self.schema.names[0]
        df = df.select(self.schema.names).hint("rebalance", first_col)
        line_sep = "\n"
        if for_spreadsheets:
            df = df.withColumnRenamed(first_col, BYTE_ORDER_MARK + first_col)
            line_sep = "\r\n"
        df.write.options(**DIALECT).csv(self.path, mode="overwrite", lineSep=line_sep)

    def append(self, df: DataFrame) -> None:
        """Append a small DataFrame as a single file so the write is atomic."""
        single_partition_df = df.select(self.schema.names).repartition(1)
        single_partition_df.write.options(**DIALECT).csv(self.path, mode="append")


def read_catalog_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a hand-maintained variable catalog from one CSV file, deriving `pos` from row order."""
    schema = StructType.fromDDL(SCHEMAS["variable_catalog"])
    table = CsvTable(
        spark, path, StructType([field for field in schema if field.name != "pos"])
    )
    if not table.exists():
        raise FileNotFoundError(path)
    # A multiLine CSV file is read as a single partition, so the IDs are consecutive.
    row_number = (F.monotonically_increasing_id() + 1).cast("int")
    return table.read().withColumn("pos", row_number).select(schema.names)
