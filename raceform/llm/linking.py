"""Link similar members within groups of any size without materializing all pairs.

Each task processes a *tile* of bounded weight, compares only members that are not yet connected,
and emits at most one edge per member. A group too large for one tile is hash-partitioned into
blocks, and its most central member, the hub, is replicated to every block. Members connected to the
hub are transitively connected to each other, so a large cluster of near-duplicates resolves in one
pass. Only the members not connected to the hub are then compared against every block.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raceform.llm.arrays import ensure_array
from raceform.operators.joins import join_on
from raceform.session import shuffle_partitions
from raceform.sources.scratch import materialize

# Takes a tile's payloads and returns a function that compares one member with several others.
ComparatorFactory = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]

_TILE_KEYS = ("group", "block", "visit")


def find_spanning_edges(
    members: DataFrame, comparator_factory: ComparatorFactory, block_weight: int
) -> DataFrame:
    """Return ``(node, root)`` edges spanning the components of each group's similarity graph.

    ``members`` is a materialized table of ``group``, ``node``, ``centrality``, ``weight`` and
    ``payload``. A block's total weight is about ``block_weight``; a tile holds at most two blocks.
    """
    groups = members.groupBy("group").agg(
        _block_count(block_weight).alias("blocks"),
        F.max(F.struct("centrality", "node")).getField("node").alias("hub"),
    )
    partitioned = join_on(members, groups, ["group"], "inner").withColumn(
        "block", _hash_bucket("blocks")
    )
    assigned_blocks = F.when(
        F.col("node") == F.col("hub"), _all_buckets("blocks")
    ).otherwise(F.array("block"))
    within_blocks = partitioned.withColumn(
        "block", F.explode(assigned_blocks)
    ).withColumns({"visit": F.lit(0), "asks": F.lit(True), "root": F.col("node")})
    intra_block_edges = materialize(
        _link_tiles(within_blocks, comparator_factory, among_askers=True)
    )
    if groups.filter(F.col("blocks") > 1).isEmpty():
        return intra_block_edges.select("node", "root")

    hub_edges = intra_block_edges.filter("at_hub").select("group", "node", "root")
    multi_block_members = materialize(
        partitioned.filter(F.col("blocks") > 1)
        .join(hub_edges, ["group", "node"], "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    unresolved = multi_block_members.filter(F.col("root") != F.col("hub"))
    probe_block_counts = unresolved.groupBy("group").agg(
        _block_count(block_weight).alias("visits")
    )
    probes = join_on(unresolved, probe_block_counts, ["group"], "inner").withColumn(
        "block", F.explode(_all_buckets("blocks"))
    )
    targets = join_on(
        multi_block_members, probe_block_counts, ["group"], "inner"
    ).withColumn("visit", F.explode(_all_buckets("visits")))
    across_blocks = targets.withColumn("asks", F.lit(False)).unionByName(
        probes.withColumns({"visit": _hash_bucket("visits"), "asks": F.lit(True)})
    )
    cross_block_edges = _link_tiles(
        across_blocks, comparator_factory, among_askers=False
    )
    return intra_block_edges.unionByName(cross_block_edges).select("node", "root")


def _block_count(block_weight: int) -> Column:
    return F.least(F.ceil(F.sum("weight") / block_weight), F.count("*"))


def _hash_bucket(count_col: str) -> Column:
    return F.pmod(F.xxhash64("node", F.lit(count_col)), F.col(count_col))


def _all_buckets(count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_col) - 1)


def _link_tiles(
    tiles: DataFrame, comparator_factory: ComparatorFactory, among_askers: bool
) -> DataFrame:
    """Merge the similar members of each tile into connected components.

    Members with ``asks`` set are probes. Each is compared with later probes if ``among_askers`` is
    true, and with non-probes otherwise. Members start in the component of their ``root``. Each one
    whose root changes emits an edge to its new root, which is the hub if the component contains it.
    """

    def link_tile(tile: pa.Table) -> pa.Table:
        is_similar = comparator_factory(ensure_array(tile["payload"]))
        is_probe = tile["asks"].to_numpy()
        hub = tile["hub"][0].as_py()
        initial_roots = tile["root"].to_numpy()
        roots = initial_roots.copy()
        targets = np.flatnonzero(~is_probe)
        for probe in np.flatnonzero(is_probe).tolist():
            candidates = np.arange(probe + 1, len(roots)) if among_askers else targets
            candidates = candidates[roots[candidates] != roots[probe]]
            if len(candidates) and (match_mask := is_similar(probe, candidates)).any():
                merged_roots = np.append(roots[candidates[match_mask]], roots[probe])
                roots[np.isin(roots, merged_roots)] = (
                    hub if hub in merged_roots else merged_roots.min()
                )
        changed = np.flatnonzero(roots != initial_roots)
        edges = {
            "node": initial_roots[changed],
            "root": roots[changed],
            "at_hub": roots[changed] == hub,
        }
        return pa.table({"group": tile["group"].take(changed), **edges})

    # Tiles are small but CPU-intensive, so fix the partition count to prevent AQE coalescing.
    repartitioned = tiles.select(
        *_TILE_KEYS, "hub", "asks", "root", "payload"
    ).repartition(shuffle_partitions(tiles.sparkSession), *_TILE_KEYS)
    return repartitioned.groupBy(*_TILE_KEYS).applyInArrow(
        link_tile, "group long, node long, root long, at_hub boolean"
    )
