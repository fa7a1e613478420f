"""Connected components of similar items, without comparing all pairs within a bucket.

Items that share a bucket are candidates. The first pass compares each item with its bucket's pivot,
which connects a cluster of near duplicates in a linear number of comparisons. Only pairs that span
different components can still change the result, and a second pass checks all of those in
fixed-size tiles. The result is the same as comparing every candidate pair.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.llm.scratch import Scratch
from vigilake.operators.graph import connected_components
from vigilake.operators.joins import salted_join

PAIR_COLUMNS = ["source", "target"]
EDGE_SCHEMA = "source long, target long"
TILE_KEY = ["key", "row", "column"]
_TILE_SIDE = 512


@dataclass(frozen=True)
class PivotPassResult:
    """The `components` found by the pivot pass and the pairs it compared (`tried`).

    `undecided` holds the non-pivot members of buckets that still span multiple components.
    """

    components: DataFrame
    tried: DataFrame
    undecided: DataFrame


def link_to_pivots(
    scratch: Scratch,
    postings: DataFrame,
    verify: Callable[[DataFrame], DataFrame],
    candidate_filter: Column | str = "true",
) -> PivotPassResult:
    """Compare each `member` of `postings` with the pivot, the smallest member of its bucket `key`.

    A member is a struct with an integer `node`, and occupies `weight` slots in a tile.
    `candidate_filter` is a cheap predicate on a `member` and its `partner`. `verify` filters the
    output of `distinct_pairs` to the similar pairs.
    """
    pivots = postings.groupBy("key").agg(
        F.min("member").alias("partner"), F.count("*").alias("n")
    )
    pivot_pairs = salted_join(postings, pivots.where("n > 1"), ["key"])
    pivot_pairs = scratch.store(pivot_pairs.where("member.node != partner.node")).frame
    candidate_pairs = scratch.store(
        distinct_pairs(pivot_pairs.where(candidate_filter))
    ).frame
    components = _compute_components(scratch, verify(candidate_pairs))

    non_pivots = pivot_pairs.where("n > 2").select(
        "key", "member", "member.node", "weight"
    )
    non_pivots = scratch.store(with_component(non_pivots, components)).frame
    component_weights = non_pivots.groupBy("key", "component").agg(
        F.sum("weight").alias("weight")
    )
    tile_grids = component_weights.groupBy("key").agg(
        F.max_by("component", F.struct("weight", "component")).alias("largest"),
        F.ceil((F.sum("weight") - F.max("weight")) / _TILE_SIDE).alias("rows"),
        F.ceil(F.sum("weight") / _TILE_SIDE).alias("columns"),
    )
    undecided = scratch.store(
        salted_join(non_pivots, tile_grids.where("rows > 0"), ["key"])
    ).frame
    return PivotPassResult(components, candidate_pairs, undecided)


def build_tiles(undecided: DataFrame, *columns: str) -> tuple[DataFrame, DataFrame]:
    """Return the probe and partner sides of a tiled join, each with `component` and `columns`.

    Every member is a partner. Only members outside their bucket's largest component are also
    probes, so that component is never compared with itself. Each probe-partner pair in a bucket
    shares exactly one `TILE_KEY`.
    """

    def hash_to_index(count_col: str) -> Column:
        return F.pmod(F.xxhash64("node"), count_col)

    def explode_indices(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    def assign_tiles(members: DataFrame, row: Column, column: Column) -> DataFrame:
        tiled = members.select("key", row, column, "component", *columns)
        return tiled.toDF(*TILE_KEY, "component", *columns)

    probes = assign_tiles(
        undecided.where("component != largest"),
        hash_to_index("rows"),
        explode_indices("columns"),
    )
    return probes, assign_tiles(
        undecided, explode_indices("rows"), hash_to_index("columns")
    )


def merge_components(
    scratch: Scratch, pivot_pass: PivotPassResult, links: DataFrame
) -> DataFrame:
    """Return the final `component` of each linked `node`, identified by one of its node ids."""
    return _compute_components(scratch, links.union(pivot_pass.components))


def _compute_components(scratch: Scratch, links: DataFrame) -> DataFrame:
    stored = scratch.store(links)
    return scratch.store(connected_components(stored.frame, stored.rows)).frame


def distinct_pairs(candidates: DataFrame) -> DataFrame:
    """Deduplicate `member`-`partner` pairs into `source` and `target` nodes with one shared `key`."""
    node_columns = "member.node", "partner.node"
    pairs = candidates.groupBy(
        F.least(*node_columns).alias("source"),
        F.greatest(*node_columns).alias("target"),
    )
    return pairs.agg(F.min("key").alias("key"))


def assign_node_ids(groups: DataFrame, key: str) -> DataFrame:
    """Add a `node` id, stable across task retries, to each row of a DataFrame aggregated by `key`."""
    return groups.sortWithinPartitions(key).withColumn(
        "node", F.monotonically_increasing_id()
    )


def with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add the `component` of each row's `node`. An isolated node is its own component."""
    joined = salted_join(rows, components, ["node"], "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def join_pair_attributes(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add the columns of `nodes` to each pair, as `source_...` and `target_...`."""
    attribute_columns = [name for name in nodes.columns if name != "node"]
    endpoints = pairs.select("*", F.explode(F.array(*PAIR_COLUMNS)).alias("node"))
    aggregations = [
        F.first(F.when(F.col("node") == F.col(side), F.col(name)), True).alias(
            f"{side}_{name}"
        )
        for side in PAIR_COLUMNS
        for name in attribute_columns
    ]
    return (
        salted_join(endpoints, nodes, ["node"])
        .groupBy(*pairs.columns)
        .agg(*aggregations)
    )
