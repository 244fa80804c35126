"""Exact top-k inner product search, running blocks of queries against one M-tree per shard."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from hearthgrid.llm.batches import Batches, runs
from hearthgrid.llm.mtree import MTree
from hearthgrid.session import register_pickle_by_value

register_pickle_by_value(__name__)

SHARD_ROWS = 16_384
QUERY_BLOCK_ROWS = 32_768
QUERIES_PER_SEARCH = 4_096
MAX_TASKS = 100_000


def is_finite(vector: Column | str) -> Column:
    """Check that all vector components are finite. Never true if any component is null."""
    return F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _search_tiles(k: int, batches: Batches) -> Batches:
    for tile in runs(batches, ["tile"]):
        is_query = tile["asks"].to_numpy()
        ids = tile["id"].to_numpy()
        vectors = _to_matrix(tile["vector"])
        if is_query.all():
            continue
        tree = MTree(vectors[~is_query])
        query_rows = np.flatnonzero(is_query)
        hashes = tile["hash"].to_numpy()
        for start in range(0, len(query_rows), QUERIES_PER_SEARCH):
            rows = query_rows[start : start + QUERIES_PER_SEARCH]
            hits = tree.search(vectors[rows], k, ids[rows], ids[~is_query])
            query_idx, hit_idx = np.nonzero(hits.rows != hits.no_row)
            yield pa.record_batch(
                {
                    "query_id": ids[rows[query_idx]],
                    "query_hash": hashes[rows[query_idx]],
                    "vec_id": ids[~is_query][hits.rows[query_idx, hit_idx]],
                    "score": hits.scores[query_idx, hit_idx],
                }
            )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = QUERY_BLOCK_ROWS,
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for each query's top `k` by inner product.

    Both inputs need `vec_id` and `embedding` columns. Candidates with the query's own id are
    excluded, and ties are broken by the smaller id. Scores are exact longs if both inputs have
    integer embeddings, and doubles otherwise. Rows with a null id or vector, or with a null or
    non-finite component, are dropped. Shorter vectors are zero-padded. Duplicate candidates are
    kept, while queries are deduplicated. If there are fewer than `k` candidates, all are returned.
    If either input is empty, the result is empty.

    Each task holds one query block and one candidate shard, and emits up to `k` rows per query.
    """
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    )
    numeric_type = (
        "long" if all(isinstance(t, IntegralType) for t in element_types) else "double"
    )

    def prepare_vectors(df: DataFrame, is_query: bool) -> DataFrame:
        return (
            df.where(F.isnotnull("vec_id") & is_finite("embedding"))
            .select(
                F.col("vec_id").cast("long").alias("id"),
                F.col("embedding").cast(f"array<{numeric_type}>").alias("vector"),
            )
            .withColumns({"hash": F.xxhash64("id", "vector"), "asks": F.lit(is_query)})
        )

    queries, candidates = prepare_vectors(queries, True).distinct(), prepare_vectors(
        candidates, False
    )
    n_blocks = max(1, math.ceil(queries.count() / block_rows))
    n_shards = max(1, math.ceil(candidates.count() / shard_rows))
    n_tiles = n_blocks * n_shards
    block_start = F.pmod("hash", F.lit(n_blocks)) * n_shards
    query_tiles = F.sequence(block_start, block_start + n_shards - 1)
    # Salt the hash with the partition id so that heavily duplicated rows don't skew one shard.
    shard = F.pmod(F.xxhash64("hash", "partition"), F.lit(n_shards))
    shard_tiles = F.sequence(shard, F.lit(n_tiles - 1), F.lit(n_shards))
    candidates = candidates.withColumn("partition", F.spark_partition_id())
    sharded = candidates.withColumn("tile", F.explode(shard_tiles))
    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        F.desc("score"), "vec_id"
    )
    output_schema = f"query_id long, query_hash long, vec_id long, score {numeric_type}"
    return (
        queries.withColumn("tile", F.explode(query_tiles))
        .union(sharded.drop("partition"))
        .repartitionById(
            min(n_tiles, MAX_TASKS), (F.col("tile") % MAX_TASKS).cast("int")
        )
        .sortWithinPartitions("tile", "id")
        .mapInArrow(partial(_search_tiles, k), output_schema)
        .withColumn("rank", F.row_number().over(rank_window))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
