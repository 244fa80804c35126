"""Exact Jaccard similarity self-join on word shingles, using R-trees over count vectors.

A single tree over the whole corpus would not fit in one task, and its search cost would grow with
the corpus. The shingle sets are therefore partitioned into *neighbourhoods* such that no similar
pair spans two of them. Each neighbourhood has its own trees (see `rtree`) to find and verify pairs.

1. Filter out documents that share too few signatures with other documents to have a match.
2. Deduplicate the remaining shingle sets, so that exact duplicates are compared only once.
3. Group sets that share one of their rarest signatures, as similar sets must, into neighbourhoods.
4. Split large neighbourhoods into blocks, replicating the most typical set (the *anchor*) to each.
5. Probe other blocks only with the sets that were not connected to the anchor in their own block.

Shingles are compared by 64-bit hashes. No step samples or truncates the data.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthgrid.llm.batches import Batches, runs, slice_batches
from hearthgrid.llm.frames import broadcast_if_small, text_or_empty, select_doc_text
from hearthgrid.llm.rtree import ShingleSetIndex
from hearthgrid.llm.shingles import Sets, Similarity
from hearthgrid.operators.components import connected_components
from hearthgrid.operators.joins import join_aggregated
from hearthgrid.session import register_pickle_by_value
from hearthgrid.sources.scratch import materialize, release

register_pickle_by_value(__name__)

# Target block size in shingles. Each set counts as its own size plus a fixed overhead.
SHINGLES_PER_BLOCK = 500_000
SET_OVERHEAD = 100
# Sets whose sizes lie within this factor are indexed together in the cross-block search.
BAND_WIDTH = 1.02
TILE_KEYS = ("neighbourhood", "band", "index_block", "probe_block")


def _append_long_columns(
    batch: pa.RecordBatch, **columns: np.ndarray | None
) -> pa.RecordBatch:
    """Append long columns to the batch. A value of None produces an all-null column."""
    for name, values in columns.items():
        column = (
            pa.nulls(len(batch), pa.int64()) if values is None else pa.array(values)
        )
        batch = batch.append_column(name, column)
    return batch


def _compute_text_signatures(similarity: Similarity, batches: Batches) -> Batches:
    """Yield one row per signature, plus one per text and level with the `needed` match count.

    Each batch emits at most two copies of a signature; further copies are counted as shared
    locally. A text's `size` is set only on the row for its own level.
    """
    for batch in slice_batches(batches, "text"):
        sets = similarity.shingle_sets(batch["text"])
        for level_offset, (rows, groups, needed, signatures) in enumerate(
            similarity.signatures(sets)
        ):
            text_indices = np.repeat(np.arange(len(rows)), groups)
            order = signatures.argsort()
            is_redundant = np.zeros(len(order), bool)
            is_redundant[order[2:]] = signatures[order[2:]] == signatures[order[:-2]]
            texts = pa.record_batch(
                {"doc_id": batch["doc_id"].take(rows), "groups": groups}
            )
            yield _append_long_columns(
                texts,
                signature=None,
                needed=needed
                - np.bincount(text_indices[is_redundant], minlength=len(rows)),
                size=None if level_offset else sets.sizes,
            )
            emitted = texts.take(text_indices[~is_redundant])
            yield _append_long_columns(
                emitted, signature=signatures[~is_redundant], needed=None, size=None
            )


def _compute_set_signatures(similarity: Similarity, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "shingles"):
        sets = Sets.from_binaries(batch["shingles"])
        metadata = batch.drop_columns("shingles")
        for rows, groups, needed, signatures in similarity.signatures(sets):
            levels = _append_long_columns(
                metadata.take(rows), groups=groups, needed=needed
            )
            set_indices = np.repeat(np.arange(len(rows)), groups)
            yield _append_long_columns(levels.take(set_indices), signature=signatures)


def _shingle_texts(similarity: Similarity, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text"):
        sets = similarity.shingle_sets(batch["text"])
        metadata = _append_long_columns(batch.drop_columns("text"), size=sets.sizes)
        yield metadata.append_column("shingles", sets.to_binaries())


def _explode_shingles(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "shingles"):
        sets = Sets.from_binaries(batch["shingles"])
        nodes = np.repeat(batch["node"].to_numpy(), sets.sizes)
        yield pa.record_batch({"node": nodes, "shingle": sets.hashes.view(np.int64)})


def _build_tile_index(
    tile: pa.Table, percent: int
) -> tuple[ShingleSetIndex, np.ndarray]:
    sets = Sets.from_binaries(tile["shingles"].combine_chunks())
    return ShingleSetIndex(sets, tile["indexed"].to_numpy(), percent), np.flatnonzero(
        tile["probes"]
    )


def _merge_labels(percent: int, batches: Batches) -> Batches:
    """Union the labels of similar sets in each tile, mapping each merged label `a` to its root `b`.

    Sets in the same component are not compared, which keeps large near-duplicate clusters cheap.
    """
    for tile in runs(batches, TILE_KEYS):
        index, probes = _build_tile_index(tile, percent)
        labels = tile["label"].combine_chunks().dictionary_encode()
        codes = labels.indices.to_numpy()
        roots = np.arange(len(labels.dictionary))
        unvisited = np.ones(len(codes), bool)
        for row in probes:
            unvisited[row], root = False, roots[codes[row]]
            if (candidate_mask := unvisited & (roots[codes] != root)).any():
                matched_roots = np.append(
                    roots[codes[index.partners(row, candidate_mask)[0]]], root
                )
                roots[np.isin(roots, matched_roots, kind="table")] = matched_roots.min()
        merged = np.flatnonzero(roots != np.arange(len(roots)))
        label_values = labels.dictionary
        yield pa.record_batch(
            {"a": label_values.take(merged), "b": label_values.take(roots[merged])}
        )


def _find_similar_pairs(percent: int, batches: Batches) -> Batches:
    for tile in runs(batches, TILE_KEYS):
        (index, probes), nodes = (
            _build_tile_index(tile, percent),
            tile["label"].to_numpy(),
        )
        for row in probes:
            matches, scores = index.partners(row, nodes > nodes[row])
            probe_nodes = np.full(len(matches), nodes[row])
            yield pa.record_batch(
                {"a": probe_nodes, "b": nodes[matches], "jaccard": scores}
            )


def _count_unshared_shingles(sets: DataFrame) -> DataFrame:
    """Return the `count` of shingles unique to each `node`."""
    shingle_counts = (
        sets.mapInArrow(_explode_shingles, "node long, shingle long")
        .groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("node").alias("node"))
    )
    return shingle_counts.where(F.col("holders") == 1).groupBy("node").count()


def _init_labels(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("label", F.col("node"))


def _relabel(df: DataFrame, label_mapping: DataFrame) -> DataFrame:
    """Remap `label` using the (old, new) pairs in `label_mapping`, keeping unmapped labels."""
    joined = df.join(label_mapping.toDF("label", "new_label"), "label", "left")
    return joined.withColumn("label", F.coalesce("new_label", "label")).drop(
        "new_label"
    )


def _hash_block_id(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(block_count_col))


def _all_block_ids(block_count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(block_count_col) - 1)


class JaccardJoin:
    """Similarity self-join that returns matching documents as pairs or connected components.

    Each row is a separate document, so `doc_id` may be null or duplicated. Null texts and texts
    without words have no shingles and never match. The Jaccard threshold is inclusive. Texts are
    never truncated, and empty input produces empty output.
    Intermediate tables are written to the shared checkpoint directory.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: Similarity = Similarity(),
        block_shingles: int = SHINGLES_PER_BLOCK,
    ):
        self.docs, self.similarity = docs, similarity
        self.blocks_needed = F.ceil(
            F.sum(F.col("size") + SET_OVERHEAD) / block_shingles
        )
        self.roster = materialize(self._screen())
        self.rows = materialize(self._shingle_candidates())
        self.sets = materialize(self._distinct_sets())
        self.members = materialize(self._neighbourhoods())

    def _screen(self) -> DataFrame:
        """Return each distinct `doc_id`, with `size` set only if it is unique and cannot match."""
        schema = "doc_id long, groups long, signature long, needed long, size long"
        signature_window = Window.partitionBy("signature").orderBy("signature")
        is_shared = F.coalesce(
            *(F.lag("groups", offset).over(signature_window) for offset in (1, -1))
        ).isNotNull()
        salt = F.xxhash64("doc_id", "size", "needed")
        is_singleton = (F.sum("n_rows") == 1) & (F.min("needed") > 0)
        return (
            select_doc_text(self.docs)
            .mapInArrow(partial(_compute_text_signatures, self.similarity), schema)
            .withColumn("signature", F.coalesce("signature", salt))
            .withColumn("needed", F.coalesce("needed", F.when(is_shared, -1)))
            .dropna(subset="needed")
            .groupBy("doc_id", "groups")
            .agg(F.sum("needed"), F.count("size"), F.max("size"))
            .toDF("doc_id", "groups", "needed", "n_rows", "size")
            .groupBy("doc_id")
            .agg(F.when(is_singleton, F.max("size")).alias("size"))
        )

    def _shingle_candidates(self) -> DataFrame:
        """Compute the shingle set and its `fingerprint` for each row that may have a match."""
        texts = select_doc_text(self.docs)
        candidate_ids = broadcast_if_small(
            self.roster.where(F.col("size").isNull()).select("doc_id"), 16
        )
        schema = "doc_id long, text_hash long, size long, shingles binary"
        return (
            texts.join(
                candidate_ids,
                texts["doc_id"].eqNullSafe(candidate_ids["doc_id"]),
                "left_semi",
            )
            .withColumn("text_hash", F.xxhash64("text"))
            .mapInArrow(partial(_shingle_texts, self.similarity), schema)
            .withColumn("fingerprint", F.unhex(F.sha2("shingles", 256)))
        )

    def _distinct_sets(self) -> DataFrame:
        """Deduplicate the shingle sets, giving each a `node` id and its canonical row, `first`."""
        sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
        return (
            self.rows.where(F.col("size") > 0)
            .groupBy("fingerprint", "size")
            .agg(F.min(sort_key).alias("first"), F.first("shingles").alias("shingles"))
            .withColumn("node", F.monotonically_increasing_id())
        )

    def _neighbourhoods(self) -> DataFrame:
        """Return each candidate `node` with its `neighbourhood`, `blocks` count and `anchor`."""
        signatures = self.sets.select("node", "size", "shingles").mapInArrow(
            partial(_compute_set_signatures, self.similarity),
            "node long, size long, groups long, needed long, signature long",
        )
        shared_signatures = (
            signatures.groupBy("signature")
            .agg(F.count("*").alias("holders"), F.min("node").alias("holder"))
            .where(F.col("holders") > 1)
        )
        frequency_window = Window.partitionBy("node", "groups").orderBy(
            F.desc("holders"), "signature"
        )
        is_rare = F.row_number().over(frequency_window) >= F.col("needed")
        adjacency = materialize(
            join_aggregated(signatures, shared_signatures, "signature", "inner")
            .repartition("node")
            .withColumn("tie", F.when(is_rare, F.col("holder")))
            .groupBy("node", "size")
            .agg(
                F.collect_set("tie").alias("ties"), F.sum("holders").alias("typicality")
            )
            .where(F.size("ties") > 0)
        )
        edges = adjacency.select(F.col("node").alias("a"), F.explode("ties").alias("b"))
        assignments = connected_components(edges).withColumnRenamed(
            "component", "neighbourhood"
        )
        members = adjacency.join(assignments, "node")
        anchor = F.max(F.struct("typicality", "node"))["node"].alias("anchor")
        layout = members.groupBy("neighbourhood").agg(
            self.blocks_needed.alias("blocks"), anchor
        )
        return join_aggregated(members, layout, "neighbourhood", "inner").drop(
            "ties", "typicality"
        )

    def _search(self, tiles: DataFrame, search_fn: Callable, schema: str) -> DataFrame:
        """Partition the sets by tile, sort the anchor first, and apply `search_fn`."""
        tiles = materialize(
            tiles.select(*TILE_KEYS, "node", "anchor", "label", "indexed", "probes")
        )
        return (
            self.sets.select("node", "shingles")
            .join(broadcast_if_small(tiles, 80), "node")
            .repartition(*TILE_KEYS)
            .sortWithinPartitions(*TILE_KEYS, F.col("node") != F.col("anchor"))
            .select(*TILE_KEYS, "label", "indexed", "probes", "shingles")
            .mapInArrow(partial(search_fn, self.similarity.percent), schema)
        )

    def _tiles_within_blocks(self) -> DataFrame:
        is_anchor = F.col("node") == F.col("anchor")
        block_ids = F.when(is_anchor, _all_block_ids("blocks")).otherwise(
            F.array(_hash_block_id("blocks"))
        )
        constants = {"band": 0, "probe_block": 0, "indexed": True, "probes": True}
        return _init_labels(self.members).select(
            "*",
            F.explode(block_ids).alias("index_block"),
            *(F.lit(value).alias(name) for name, value in constants.items()),
        )

    def _tiles_across_blocks(self, members: DataFrame, is_probe: Column) -> DataFrame:
        """Build tiles that pair each probe member with each of its candidate matches exactly once.

        A set's overlap with any other is bounded by its number of non-unique shingles. This bound
        prunes entire size bands, and all of them for most sets at the edge of a large cluster.
        """
        percent = self.similarity.percent
        band_keys = ["neighbourhood", "band"]
        members = materialize(members)
        sets = self.sets.join(
            broadcast_if_small(members.select("node"), 16), "node", "left_semi"
        )
        unshared_counts = _count_unshared_shingles(sets.select("node", "shingles"))
        members = materialize(
            members.join(unshared_counts, "node", "left")
            .withColumn("shared", F.col("size") - F.coalesce("count", F.lit(0)))
            .where(100 * F.col("shared") >= percent * F.col("size"))
            .withColumn("band", F.floor(F.log(BAND_WIDTH, "size")))
        )
        bands = members.groupBy(*band_keys).agg(
            F.min("size").alias("least_size"),
            F.max("shared").alias("most_shared"),
            self.blocks_needed.alias("index_blocks"),
        )
        max_overlap = F.least("shared", "most_shared")
        min_size_sum = F.col("size") + F.col("least_size")
        probes = join_aggregated(
            members.where(is_probe).drop("band"), bands, "neighbourhood", "inner"
        )
        probes = probes.where((100 + percent) * max_overlap >= percent * min_size_sum)
        probe_blocks = self.blocks_needed.alias("probe_blocks")
        block_counts = materialize(
            probes.groupBy(*band_keys, "index_blocks").agg(probe_blocks)
        )

        def assign_tiles(
            df: DataFrame, indexed: bool, hashed_col: str, replicated_col: str
        ) -> DataFrame:
            return df.join(block_counts, band_keys).select(
                *band_keys,
                *("node", "label", "anchor"),
                F.lit(indexed).alias("indexed"),
                F.lit(not indexed).alias("probes"),
                _hash_block_id(f"{hashed_col}s").alias(hashed_col),
                F.explode(_all_block_ids(f"{replicated_col}s")).alias(replicated_col),
            )

        index_side = assign_tiles(members, True, "index_block", "probe_block")
        return index_side.unionByName(
            assign_tiles(
                probes.drop("index_blocks"), False, "probe_block", "index_block"
            )
        )

    def _firsts(self) -> DataFrame:
        """Map each `fingerprint` to the canonical row (`first`) of its component."""
        edge_schema = "a long, b long"
        label_mapping = materialize(
            self._search(self._tiles_within_blocks(), _merge_labels, edge_schema)
        )
        sets = _relabel(
            _init_labels(self.sets).select("fingerprint", "first", "label"),
            label_mapping,
        )
        multi_block_members = _init_labels(self.members).where(F.col("blocks") > 1)
        if not multi_block_members.isEmpty():
            is_unanchored = F.col("label") != F.col("anchor")
            tiles = self._tiles_across_blocks(
                _relabel(multi_block_members, label_mapping), is_unanchored
            )
            components = connected_components(
                self._search(tiles, _merge_labels, edge_schema)
            )
            sets = _relabel(sets, components.select("node", "component"))
        canonical_rows = sets.groupBy("label").agg(F.min("first").alias("first"))
        return join_aggregated(
            sets.drop("first"), canonical_rows, "label", "inner"
        ).drop("label")

    def _per_document(self, canonical_rows: DataFrame, output_col: str) -> DataFrame:
        canonical_id = F.coalesce("first.doc_id", "doc_id")
        candidates = self.rows.join(canonical_rows, "fingerprint", "left").select(
            "doc_id", "size", canonical_id
        )
        singletons = self.roster.dropna(subset="size").select(
            "doc_id", "size", "doc_id"
        )
        return candidates.union(singletons).toDF("doc_id", "n_shingles", output_col)

    def components(self) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `component_id` (the component's lowest id) per row."""
        return self._per_document(self._firsts(), "component_id")

    def classes(self) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `class_id` (lowest id with the same set) per row."""
        return self._per_document(self.sets.select("fingerprint", "first"), "class_id")

    def pairs(self) -> DataFrame:
        """Return `class_a`, `class_b` and `jaccard` for all similar `classes`, lower id first.

        The output is quadratic in cluster size, so prefer `components` unless pairs are required.
        """
        tiles = self._tiles_across_blocks(_init_labels(self.members), F.lit(True))
        pairs = self._search(
            tiles, _find_similar_pairs, "a long, b long, jaccard double"
        )
        for side in "ab":
            pairs = pairs.join(
                self.sets.select("node", "first.doc_id").toDF(side, f"id_{side}"), side
            )
        sorted_ids = F.array_sort(F.array("id_a", "id_b"))
        return pairs.select(
            sorted_ids[0].alias("class_a"), sorted_ids[1].alias("class_b"), "jaccard"
        )

    def duplicates(self) -> DataFrame:
        """Return `doc_id` and `text_hash` for the non-canonical rows of each component.

        A canonical row that has exact duplicates is also included, with `stays` set to true.
        """
        is_canonical = F.struct("doc_id", "text_hash") == F.struct(
            "first.doc_id", "first.text_hash"
        )
        return (
            self.rows.join(self._firsts(), "fingerprint")
            .groupBy("doc_id", "text_hash", is_canonical.alias("stays"))
            .count()
            .where(~F.col("stays") | (F.col("count") > 1))
            .drop("count")
        )

    def release(self) -> None:
        """Release the intermediate tables. Unmaterialized results cannot be read afterwards."""
        release(self.roster, self.rows, self.sets, self.members)


def deduplicate_similar_docs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row per `JaccardJoin` component, choosing the lowest id and retaining all columns."""
    jaccard_join = JaccardJoin(docs, similarity)
    duplicates = materialize(jaccard_join.duplicates())
    jaccard_join.release()

    def filter_by_keys(keys: DataFrame, how: str) -> DataFrame:
        keys = broadcast_if_small(keys, 24).alias("keys")
        same_id = F.col("docs.doc_id").eqNullSafe(F.col("keys.doc_id"))
        same_text = F.xxhash64(text_or_empty("docs.text")) == F.col("keys.text_hash")
        return docs.alias("docs").join(keys, same_id & same_text, how)

    canonical_docs = filter_by_keys(
        duplicates.where("stays"), "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return filter_by_keys(duplicates, "left_anti").union(canonical_docs)
