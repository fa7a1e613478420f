"""Iterative graph algorithms that run to convergence, with no depth limit.

Each iteration ends with a checkpoint to the shared directory, which also measures remaining work.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilake.operators import contraction
from vigilake.operators.joins import lookup_join, prefilter_by_keys
from vigilake.workspace import Checkpoint, checkpoint, materialize, staging

# Pickle the module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(contraction)

_EDGES_PER_BLOCK = 1 << 18
_EDGE_BUCKETS = 1024
_MERGE_FAN_IN = 8


def connected_components(edges: DataFrame, count: int | None = None) -> DataFrame:
    """Return each `node` and its `component`, given undirected edges (`source`, `target`).

    A component is identified by an arbitrary one of its nodes. If the edge `count` is provided,
    the edges are coalesced into only as many blocks as needed, which saves iterations.

    Each iteration splits the sorted edge list into even blocks, co-locating a node's edges unless
    it is a hub, and contracts each component within a block into one leader. A node with several
    leaders links them, and those links form the smaller graph for the next iteration. Leaders are
    chosen with a new hash seed each time, which shrinks even a long chain by a constant factor.
    """
    node_type = edges.schema["source"].dataType.simpleString()
    mappings = []
    while True:
        both_directions = F.array(
            F.struct("source", "target"),
            F.struct(F.col("target").alias("source"), F.col("source").alias("target")),
        )
        find_leaders = partial(contraction.contract_blocks, len(mappings))
        blocks = (
            edges.select(F.inline(both_directions))
            .distinct()
            .orderBy("source", "target")
        )
        if count is not None:
            blocks = blocks.coalesce(count // _EDGES_PER_BLOCK + 1)
        leaders = blocks.mapInPandas(
            find_leaders, f"node {node_type}, leader {node_type}"
        ).withColumn("component", F.min("leader").over(Window.partitionBy("node")))
        is_leader_link = F.col("leader") != F.col("component")
        contracted = checkpoint(leaders, links=F.count_if(is_leader_link))
        mappings.append(contracted.frame.select("node", "component").distinct())
        if not contracted.metrics["links"]:
            break
        edges = contracted.frame.where(is_leader_link).select(
            F.col("leader").alias("source"), F.col("component").alias("target")
        )

    components = mappings.pop()
    for mapping in reversed(mappings):
        merged = lookup_join(
            mapping, components.toDF("component", "coarser"), ["component"], "left"
        )
        components = merged.select(
            "node", F.coalesce("coarser", "component").alias("component")
        )
    return components


def find_roots(parents: DataFrame) -> DataFrame:
    """Return each node's `root` and `depth`, or nulls if its ancestors lead to a cycle.

    `parents` must have one `parent` per `node`. Uses pointer jumping, so depth d takes about
    log2(d) iterations. While any node with a root is unresolved, each iteration resolves at least
    one, so once an iteration makes no progress, all remaining nodes lead to cycles.
    """
    is_resolved = F.col("settled")
    state = checkpoint(
        parents.select(
            "node",
            F.col("parent").alias("ancestor"),
            F.lit(1).cast("long").alias("depth"),
            F.lit(False).alias("settled"),
        ),
        open=F.count("*"),
    )
    prev_unresolved_count = None
    while state.metrics["open"] not in (0, prev_unresolved_count):
        prev_unresolved_count = state.metrics["open"]
        ancestors = state.select(
            ancestor="node", higher="ancestor", rest="depth", at_root="settled"
        )
        updated = lookup_join(
            state.frame.where(~is_resolved), ancestors, ["ancestor"], "left"
        ).select(
            "node",
            F.coalesce("higher", "ancestor"),
            F.col("depth") + F.zeroifnull("rest"),
            F.coalesce("at_root", F.lit(True)),
        )
        # Without the repartition, the union would double the partition count every iteration.
        nodes = state.frame.where(is_resolved).union(updated).repartition("node")
        state = checkpoint(nodes, open=F.count_if(~is_resolved))
    return state.frame.select(
        "node",
        F.when(is_resolved, F.col("ancestor")).alias("root"),
        F.when(is_resolved, F.col("depth")).alias("depth"),
    )


def propagate_min_labels(
    seeds: DataFrame, edges: DataFrame, message_fn: Callable[[Column], Column]
) -> DataFrame:
    """Propagate labels from `seeds` (`node`, `label`) along directed edges (`source`, `target`).

    `message_fn(label)` maps a source's label to the label sent to the target, or null if the edge
    cannot be traversed; it may use the edge's other columns. Returns every reachable node with its
    minimum label, such as a hop count or an arrival time. Only nodes whose label improved in one
    iteration are checkpointed and send messages in the next. Edges are stored by a hash bucket of
    their source, so a small frontier reads few of them.
    """
    with staging(edges.sparkSession, "edges") as path:
        bucketed = edges.withColumn("_edges", _edge_bucket("source"))
        bucketed.hint("rebalance", "_edges").sortWithinPartitions(
            "_edges"
        ).write.parquet(path)
        edges = edges.sparkSession.read.schema(bucketed.schema).parquet(path)
        visited, frontier = _VisitedSet(), _checkpoint_frontier(
            _min_label_per_node(seeds)
        )
        while True:
            visited.add(frontier.frame)
            if not frontier.size:
                return _min_label_per_node(visited.all())
            candidate_edges = edges.where(
                f"_edges IN ({', '.join(map(str, frontier.metrics['buckets']))})"
            )
            out_edges = lookup_join(
                candidate_edges, frontier.select("label", source="node"), ["source"]
            )
            messages = checkpoint(
                _min_label_per_node(
                    out_edges.select("target", message_fn(F.col("label")))
                )
            )
            current_labels = prefilter_by_keys(
                visited.all(), messages.select("node")
            ).toDF("node", "standing")
            frontier = _checkpoint_frontier(
                messages.frame.unionByName(current_labels, allowMissingColumns=True)
                .groupBy("node")
                .agg(F.min("label").alias("label"), F.min("standing").alias("standing"))
                .where("label IS NOT NULL AND (standing IS NULL OR label < standing)")
                .drop("standing")
            )


class _VisitedSet:
    """Accumulated frontiers. Tiered compaction keeps them few, with low write amplification."""

    def __init__(self) -> None:
        self._tiers: list[list[DataFrame]] = []

    def add(self, labels: DataFrame) -> None:
        for tier in self._tiers:
            tier.append(labels)
            if len(tier) < _MERGE_FAN_IN:
                return
            labels = materialize(_min_label_per_node(reduce(DataFrame.union, tier)))
            tier.clear()
        self._tiers.append([labels])

    def all(self) -> DataFrame:
        return reduce(
            DataFrame.union, (labels for tier in self._tiers for labels in tier)
        )


def _edge_bucket(node: str) -> Column:
    return F.pmod(F.xxhash64(F.col(node).cast("string")), F.lit(_EDGE_BUCKETS))


def _checkpoint_frontier(labels: DataFrame) -> Checkpoint:
    return checkpoint(labels, buckets=F.collect_set(_edge_bucket("node")))


def _min_label_per_node(labels: DataFrame) -> DataFrame:
    non_null_labels = labels.toDF("node", "label").where(F.col("label").isNotNull())
    return non_null_labels.groupBy("node").agg(F.min("label").alias("label"))
