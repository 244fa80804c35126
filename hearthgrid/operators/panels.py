"""Link locations that cover the same area in different survey years into panels.

Two locations in a country are linked if their years differ and their cell sets have a Jaccard
similarity of at least 0.5. Comparing all locations that share a cell would be quadratic in that
cell's frequency. This set similarity join is exact, and avoids that cost in four ways:

* Locations with the same year, size and revisited cells have the same links. They are
  deduplicated into a single *footprint* and compared once.
* Cells are ordered by ascending frequency. Footprints can only be linked if their prefixes overlap
  (the prefix filter of Xiao, Wang, Lin and Yu, 2008), so frequent cells rarely generate candidate
  pairs and are mostly used for verification.
* In each prefix cell, a footprint is first compared with a few *hubs* (representative footprints)
  per year. Footprints connected this way, such as near-duplicates, skip pairwise comparison.
* Each footprint is then checked against other clusters (the `crowd` column) as a whole. It is
  compared with a cluster's members only if an upper bound on their overlap allows a link.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthgrid.operators.areas import deduplicate_cells
from hearthgrid.operators.components import connected_components
from hearthgrid.operators.joins import join_aggregated
from hearthgrid.sources.scratch import materialize
from hearthgrid.variables import LOCATION_KEY

CELL_KEY = ["code", "h3_7"]

# Cells of similar frequency are hashed into this many tiers. Ranking by tier instead of by cell
# keeps each footprint's window partition small regardless of its cell count.
TIERS_PER_FREQUENCY = 64
HUBS_PER_YEAR = 8


def _build_visits(cells: DataFrame) -> DataFrame:
    """Return each location's cells with a `tier` sort key, null for cells seen in only one year."""
    visits = deduplicate_cells(cells)
    log_frequency = F.floor(F.log2(F.count("*")))
    tier = log_frequency * TIERS_PER_FREQUENCY + F.pmod(
        F.xxhash64("h3_7"), TIERS_PER_FREQUENCY
    )
    revisited_cells = (
        visits.groupBy(CELL_KEY)
        .agg(F.when(F.min("year") < F.max("year"), tier).alias("tier"))
        .dropna(subset="tier")
    )
    return join_aggregated(visits, revisited_cells, CELL_KEY)


def _build_footprints(visits: DataFrame) -> DataFrame:
    """Compute each location's size and footprint (null if too few cells are revisited for a link).

    A cell set is identified by an order-independent 128-bit digest of its members' hashes.
    """
    digests = [
        F.bit_xor(F.when(F.isnotnull("tier"), F.xxhash64(F.lit(seed), "h3_7")))
        for seed in (1, 2)
    ]
    size = F.count("*")
    footprint = F.unhex(F.md5(F.concat_ws("|", *digests, size, "year", "code")))
    return visits.groupBy(LOCATION_KEY).agg(
        size.alias("size"),
        F.when(2 * F.count("tier") >= size, footprint).alias("footprint"),
    )


def _rank_cells(visits: DataFrame, locations: DataFrame) -> DataFrame:
    """Return each footprint's revisited cells, with the count in the same or a later tier."""
    representatives = (
        locations.dropna(subset="footprint")
        .groupBy("footprint", "code", "year", "size")
        .agg(F.min("loc_id").alias("loc_id"))
    )
    footprint_cells = visits.dropna(subset="tier").join(representatives, LOCATION_KEY)
    suffix_window = Window.partitionBy("footprint").orderBy(F.desc("tier"))
    suffix_counts = (
        footprint_cells.groupBy("footprint", "tier")
        .count()
        .select(
            "footprint", "tier", F.sum("count").over(suffix_window).alias("remaining")
        )
    )
    return footprint_cells.join(suffix_counts, ["footprint", "tier"]).drop(
        "loc_id", "tier"
    )


def _is_in_smaller_prefix() -> Column:
    """Check whether a cell is in the prefix used to match footprints of equal or greater size.

    A link needs an overlap of a third of the combined sizes. That is at least two thirds of the
    smaller footprint and half of the larger, and all of it lies at or after the first shared cell.
    """
    return 3 * F.col("remaining") >= 2 * F.col("size")


def _verified(candidates: DataFrame, ranked: DataFrame) -> DataFrame:
    """Return the candidate pairs with a Jaccard similarity of at least 0.5."""
    a_cells, b_cells = (
        ranked.select(
            F.col("footprint").alias(side), "h3_7", F.col("size").alias(f"{side}_size")
        )
        for side in "ab"
    )
    return (
        candidates.distinct()
        .join(a_cells, "a")
        .join(b_cells, ["b", "h3_7"])
        .groupBy("a", "b")
        .agg((3 * F.count("*") >= F.max("a_size") + F.max("b_size")).alias("linked"))
        .where("linked")
        .drop("linked")
    )


def _with_component(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the connected `component` of each row's footprint, or null if it has no edges."""
    components = connected_components(edges).withColumnRenamed("node", "footprint")
    return df.join(components, "footprint", "left")


def _filter_prefix_cells(ranked: DataFrame) -> DataFrame:
    """Keep each footprint's prefix: the cells that could be the first one shared with a match."""
    return ranked.where(2 * F.col("remaining") >= F.col("size"))


def _find_hub_candidates(ranked: DataFrame) -> DataFrame:
    """Pair each footprint with candidate hubs from other years that share a prefix cell.

    A cell's hubs are the footprints with the largest share of their cells in its tier or later.
    """
    hub_order = (F.col("remaining") / F.col("size")).desc(), F.desc("size"), "footprint"
    hub_rank = F.row_number().over(
        Window.partitionBy(*CELL_KEY, "year").orderBy(*hub_order)
    )
    hubs = (
        _filter_prefix_cells(ranked)
        .withColumn("place", hub_rank)
        .where(F.col("place") <= HUBS_PER_YEAR)
        .select(
            *CELL_KEY, F.struct("footprint", "year", "size", "remaining").alias("hub")
        )
    )
    endpoints = "footprint", "hub.footprint"
    return (
        _filter_prefix_cells(ranked)
        .join(hubs, CELL_KEY)
        .where(F.col("year") != F.col("hub.year"))
        .where(
            3 * F.least("remaining", "hub.remaining")
            >= F.col("size") + F.col("hub.size")
        )
        .select(F.least(*endpoints).alias("a"), F.greatest(*endpoints).alias("b"))
    )


def _find_unresolved_cells(ranked: DataFrame) -> DataFrame:
    """Find prefix cells shared by non-hub footprints from different years."""
    yearly_counts = _filter_prefix_cells(ranked).groupBy(*CELL_KEY, "year").count()
    non_hub_years = (
        yearly_counts.where(F.col("count") > HUBS_PER_YEAR).groupBy(CELL_KEY).count()
    )
    return non_hub_years.where(F.col("count") > 1)


def _build_cluster_cells(members: DataFrame) -> DataFrame:
    """Return each cluster's cells, flagging those in more than half of its members as `is_core`.

    `slack` is the maximum of `3 * non-core cell count - size` over the cluster's members.
    """
    sizes = members.groupBy("crowd").agg(
        F.count_distinct("footprint").alias("n_members")
    )
    cells = members.groupBy("crowd", "h3_7").count()
    is_core = 2 * F.col("count") > F.col("n_members")
    cells = join_aggregated(cells, sizes, "crowd", "inner").select(
        "crowd", "h3_7", is_core.alias("is_core")
    )
    bounds = (
        join_aggregated(members, cells, ["crowd", "h3_7"], "inner")
        .groupBy("crowd", "footprint", "size")
        .agg((3 * F.count_if(~F.col("is_core")) - F.col("size")).alias("slack"))
        .groupBy("crowd")
        .agg(F.max("slack").alias("slack"), F.min("size").alias("least_size"))
    )
    return join_aggregated(cells, bounds, "crowd", "inner")


def _find_candidate_clusters(members: DataFrame) -> DataFrame:
    """Pair each footprint with unconnected clusters that may contain a match at least as large.

    They must share a prefix cell with enough cells remaining on both sides for a link.
    """
    clusters = (
        _filter_prefix_cells(members)
        .groupBy(*CELL_KEY, "crowd")
        .agg(F.max("remaining").alias("most_left"), F.max("size").alias("most_size"))
    )
    return (
        join_aggregated(
            members.where(_is_in_smaller_prefix()).drop("crowd"),
            clusters,
            CELL_KEY,
            "inner",
        )
        .where(F.col("year") != F.col("crowd.year"))
        .where(F.col("component") != F.col("crowd.component"))
        .where(
            (F.col("size") <= F.col("most_size"))
            & (3 * F.col("most_left") >= 2 * F.col("size"))
        )
        .select("footprint", "crowd")
        .distinct()
    )


def _find_candidate_pairs(members: DataFrame) -> DataFrame:
    """Find pairs of unconnected footprints that are not pruned by the overlap bounds.

    A footprint's overlap with a cluster member has two upper bounds: its overlap with the whole
    cluster, and its overlap with the cluster's core plus the member's non-core cell count.
    """
    candidate_clusters = materialize(_find_candidate_clusters(members))
    probe_cells = members.drop("crowd").join(candidate_clusters, "footprint")
    target_cells = members.join(
        candidate_clusters.select("crowd").distinct(), "crowd", "left_semi"
    )
    union_bound = 3 * F.count("*") - F.max("least_size")
    core_bound = 3 * F.count_if("is_core") + F.max("slack")
    feasible_clusters = (
        probe_cells.join(_build_cluster_cells(target_cells), ["crowd", "h3_7"])
        .groupBy("footprint", "crowd")
        .agg((F.least(union_bound, core_bound) >= F.max("size")).alias("is_close"))
        .where("is_close")
    )
    probe_prefixes = probe_cells.where(_is_in_smaller_prefix()).join(
        feasible_clusters, ["footprint", "crowd"], "left_semi"
    )
    a_cells, b_cells = (
        df.select("crowd", "h3_7", F.col("footprint").alias(side))
        for df, side in (
            (probe_prefixes, "a"),
            (_filter_prefix_cells(target_cells), "b"),
        )
    )
    return a_cells.join(b_cells, ["crowd", "h3_7"]).select("a", "b")


def _build_footprint_edges(ranked: DataFrame) -> DataFrame:
    """Build enough edges between footprints to connect every panel.

    A *cluster* is a set of same-year footprints connected through hubs, or a single footprint.
    """
    hub_edges = _verified(_find_hub_candidates(ranked), ranked)
    if _find_unresolved_cells(ranked).isEmpty():
        return hub_edges
    hub_edges = materialize(hub_edges)
    members = (
        _with_component(ranked, hub_edges)
        .withColumn("component", F.coalesce("component", "footprint"))
        .withColumn("crowd", F.struct("component", "year"))
    )
    return hub_edges.union(
        _verified(_find_candidate_pairs(materialize(members)), ranked)
    )


def assign_panel_ids(cells: DataFrame) -> DataFrame:
    """Return each location's panel size and ID (`h3_loc_id`, the panel's earliest location)."""
    visits = materialize(_build_visits(cells))
    locations = materialize(_build_footprints(visits))
    labelled = _with_component(
        locations, _build_footprint_edges(materialize(_rank_cells(visits, locations)))
    )
    earliest_location = F.min(F.struct(*LOCATION_KEY))
    panels = (
        labelled.dropna(subset="component")
        .groupBy("component")
        .agg(
            F.concat_ws("_", *(earliest_location[name] for name in LOCATION_KEY)).alias(
                "h3_loc_id"
            ),
            F.count("*").alias("panel_locations"),
            F.size(F.collect_set("year")).alias("panel_years"),
        )
    )
    # Give unlinked locations a unique join key to avoid skew on null.
    location_id = F.concat_ws("_", *LOCATION_KEY)
    rekeyed = labelled.withColumn(
        "component", F.coalesce("component", F.unhex(F.sha1(location_id)))
    )
    return join_aggregated(rekeyed, panels, "component").select(
        *LOCATION_KEY,
        F.coalesce("h3_loc_id", location_id).alias("h3_loc_id"),
        F.coalesce("panel_locations", F.lit(1)).alias("panel_locations"),
        F.coalesce("panel_years", F.lit(1)).alias("panel_years"),
    )
