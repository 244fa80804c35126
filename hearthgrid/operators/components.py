"""Connected components of a graph represented as an edge list."""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthgrid.session import register_pickle_by_value
from hearthgrid.sources.scratch import materialize, release

register_pickle_by_value(__name__)

EDGES_PER_TASK = 1_000_000


def _rebatch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Concatenate record batches into batches of roughly `size` rows."""
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= size:
            yield pa.concat_batches(pending)
            pending = []
    if pending:
        yield pa.concat_batches(pending)


def _find_local_roots(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node in its component, within each batch of edges."""
    for batch in _rebatch(batches, size):
        endpoints = pa.concat_arrays([batch["a"], batch["b"]]).dictionary_encode()
        indices = endpoints.indices.to_numpy()
        nodes = endpoints.dictionary
        ranks = np.empty(len(nodes), np.int64)
        ranks[indices] = np.concatenate([batch["a_rank"], batch["b_rank"]])
        order = np.argsort(ranks)
        edges = np.argsort(order)[indices].reshape(2, -1)
        roots = np.arange(len(nodes))
        while ((edge_roots := roots[edges])[0] != edge_roots[1]).any():
            np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
        root_idx = order[roots]
        yield pa.record_batch(
            {
                "node": nodes.take(order),
                "rank": ranks[root_idx],
                "component": nodes.take(root_idx),
            }
        )


def _build_merge_map(edges: DataFrame, seed: int, size: int) -> DataFrame:
    """Map each node to its lowest-ranked local root across all tasks, using pseudo-random ranks."""
    schema = "node {0}, rank bigint, component {0}".format(dict(edges.dtypes)["a"])
    return (
        edges.withColumns({f"{end}_rank": F.xxhash64(F.lit(seed), end) for end in "ab"})
        .mapInArrow(partial(_find_local_roots, size), schema)
        .groupBy("node")
        .agg(F.min_by("component", "rank").alias("component"))
    )


def _relabel(df: DataFrame, column: str, merge_map: DataFrame) -> DataFrame:
    """Replace each node in `column` with its merge target, leaving unmapped nodes unchanged."""
    targets = merge_map.select(
        F.col("node").alias(column), F.col("component").alias("target")
    )
    joined = df.join(targets, column, "left")
    return joined.withColumn(column, F.coalesce("target", column)).select(df.columns)


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each `node` in the edge list (`a`, `b`) with its connected `component` label.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020), sped up by having each task
    contract `links_per_task` edges at a time. An iteration removes a constant fraction of the nodes
    on average, and usually nearly all, so even a long chain takes few iterations on a shrinking
    table. The last iteration is the one whose edges all fit in a single task.
    """
    edges = materialize(edges.select("a", "b"))
    merge_maps = []
    for seed in count():
        n_tasks = edges.count() // links_per_task + 1
        merge_map = materialize(
            _build_merge_map(edges.coalesce(n_tasks), seed, links_per_task)
        )
        merge_maps.append(merge_map)
        if n_tasks == 1:
            break
        contracted = materialize(
            _relabel(_relabel(edges, "a", merge_map), "b", merge_map)
            .where(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct()
        )
        release(edges)
        edges = contracted
    release(edges)
    components = merge_maps.pop()
    for merge_map in reversed(merge_maps):
        components = _relabel(merge_map, "component", components)
    return components
