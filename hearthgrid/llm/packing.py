"""Pack tokenised documents into fixed-capacity training sequences, splitting only overlong ones."""

from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthgrid.llm.bpe import ID_TYPE
from hearthgrid.llm.frames import broadcast_if_small
from hearthgrid.llm.patterns import PackingPlan, plan_packing
from hearthgrid.session import register_pickle_by_value
from hearthgrid.sources.scratch import materialize

register_pickle_by_value(__name__)

MAX_SEQUENCE_LENGTH = 2048
PLACEMENT_COLUMNS = ("sequence_id", "offset")


def split_into_pieces(
    encoded_df: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH, eos_id: int = 0
) -> DataFrame:
    """Split encoded documents into rows of `doc_id`, `piece`, `start`, `length` and `ids`.

    `eos_id` is appended to each document, so null or empty ids yield a single-token piece. Only
    documents that exceed the capacity are split, into full-length pieces plus any remainder.
    """
    token_bytes = ID_TYPE.itemsize
    eos = np.array([eos_id], ID_TYPE).tobytes()
    terminated_df = encoded_df.select(
        "doc_id", F.concat(F.coalesce("ids", F.lit(b"")), F.lit(eos)).alias("ids")
    )
    starts = F.sequence(F.lit(1), F.length("ids"), F.lit(capacity * token_bytes))
    pieces = F.transform(
        starts, lambda start: F.substring("ids", start, capacity * token_bytes)
    )
    return terminated_df.select(
        "doc_id", F.posexplode(pieces).alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        (F.length("ids") / token_bytes).cast("long").alias("length"),
        "ids",
    )


class Slots(NamedTuple):
    """A packing plan as a lookup table for pieces indexed from 0 in order of length.

    Each slot assigns pieces starting at `first_piece` to sequences starting at `first_sequence`,
    `per_sequence` at a time. The slot count is bounded by the number of patterns, regardless of
    corpus size.
    """

    first_piece: np.ndarray
    length: np.ndarray
    first_sequence: np.ndarray
    per_sequence: np.ndarray
    offset: np.ndarray

    @classmethod
    def of(cls, plan: PackingPlan) -> "Slots":
        """Assign sequence ids and build one slot per distinct length in each pattern."""
        rows, sequence_id = [], 0
        for pattern, n_sequences in plan.items():
            offset = 0
            for length, per_sequence in Counter(pattern).items():
                rows.append(
                    (
                        length,
                        sequence_id,
                        per_sequence,
                        offset,
                        per_sequence * n_sequences,
                    )
                )
                offset += length * per_sequence
            sequence_id += n_sequences
        *columns, piece_counts = np.array(sorted(rows), np.int64).reshape(-1, 5).T
        return cls(np.cumsum(piece_counts) - piece_counts, *columns)

    def place(self, indices: pa.Array) -> pa.Array:
        """Return the sequence id and offset for each piece index."""
        indices = indices.to_numpy()
        slot = np.searchsorted(self.first_piece, indices, side="right") - 1
        repeat, position = np.divmod(
            indices - self.first_piece[slot], self.per_sequence[slot]
        )
        placements = (
            self.first_sequence[slot] + repeat,
            self.offset[slot] + position * self.length[slot],
        )
        return pa.StructArray.from_arrays(placements, PLACEMENT_COLUMNS)


def _length_histogram(pieces_df: DataFrame, capacity: int) -> np.ndarray:
    length = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for value, count in pieces_df.groupBy(length).count().collect():
        histogram[value] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces have no length between 1 and {capacity}."
        )
    return histogram


def _index_by_length(pieces_df: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Index pieces from 0 in order of length, salting skewed lengths to balance the tasks."""
    n_partitions = int(pieces_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_salt = histogram.sum() // n_partitions + 1

    def get_by_length(values: np.ndarray) -> Column:
        return F.get(F.lit(values), F.col("length").cast("int"))

    salt = F.pmod(F.xxhash64("piece"), get_by_length(histogram // rows_per_salt + 1))
    salted_df = pieces_df.withColumn("salt", salt)
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    start_index = (
        get_by_length(np.cumsum(histogram) - histogram) + running_count - F.col("count")
    )
    starts_df = (
        salted_df.groupBy("length", "salt")
        .count()
        .select("length", "salt", start_index.alias("first"))
    )
    rank = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy(F.xxhash64("piece"))
    )
    return (
        salted_df.withColumn("rank", rank)
        .join(broadcast_if_small(materialize(starts_df), 32), ["length", "salt"])
        .select("piece", (F.col("first") + F.col("rank") - 1).alias("number"))
    )


def pack_sequences(
    pieces_df: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Bin-pack pieces contiguously into sequences, adding or replacing `sequence_id` and `offset`.

    Every `length` must be between 1 and the capacity. All other columns are preserved, and only the
    length histogram is collected to the driver. Pieces of equal length are placed in hash order,
    and duplicate rows are placed separately. Empty input returns no rows.
    """
    pieces_df = pieces_df.drop(*PLACEMENT_COLUMNS).select(
        "length", F.struct("*").alias("piece")
    )
    pieces_df = materialize(pieces_df)
    histogram = _length_histogram(pieces_df, capacity)
    fitted_plan, residual_plan = plan_packing(histogram)
    slots = Slots.of(fitted_plan + residual_plan)

    @F.arrow_udf("sequence_id long, offset long")
    def place_pieces(indices: pa.Array) -> pa.Array:
        return slots.place(indices)

    indexed_df = _index_by_length(pieces_df, histogram)
    return indexed_df.select("piece", place_pieces("number").alias("place")).select(
        "piece.*", "place.*"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate each sequence's `ids`, with piece `doc_ids` and `offsets` for attention masks."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
