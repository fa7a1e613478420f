"""SSH lateral movement analysis. All listings of the same instance are combined.

Instances are never joined pairwise, since a network that allows ingress from itself would yield
a Cartesian product. The graph is built over CIDR blocks instead, of which there are far fewer:
there is an edge from A to B if an instance allows SSH from A and has its address in B. The
traversal starts at a node representing the internet.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.detection.catalog import OVERPRIVILEGED_ROLE
from vigilake.functions.calls import all_not_null
from vigilake.functions.logic import any_true
from vigilake.functions.network import (
    ANY_IPV4_CIDR,
    ipv4_to_long,
    network_block_id,
    cidr_block_id,
    prefix_length,
)
from vigilake.functions.text import format_template
from vigilake.operators.graph import propagate_min_labels
from vigilake.operators.joins import semi_join, lookup_join
from vigilake.posture.network import (
    allows_ssh,
    flatten_valid_instances,
    explode_ingress_rules,
)
from vigilake.workspace import Checkpoint, checkpoint

# A faulty export can repeat one ID across many rows. An ID in more networks or CIDR blocks than
# this is routed through dedicated nodes, so its row count grows additively, not multiplicatively.
MAX_FANOUT = 32

_RESOURCE_KEY = ["resource_id"]
_INTERNET = "internet"


def find_ssh_reachable(
    raw_instances: DataFrame, max_fanout: int = MAX_FANOUT
) -> DataFrame:
    """Return every instance reachable from the internet over SSH, with its minimum `hops`."""
    cidr = F.col("cidr")
    ssh_rules = checkpoint(
        explode_ingress_rules(raw_instances)
        .where(allows_ssh())
        .select("resource_id", cidr, cidr_block_id(cidr).alias("block")),
        lengths=F.collect_set(F.when(all_not_null("block"), prefix_length(cidr))),
    )
    instance_flags = (
        flatten_valid_instances(raw_instances)
        .groupBy("resource_id")
        .agg(
            any_true(F.col("public_access")).alias("is_public"),
            any_true(OVERPRIVILEGED_ROLE.broken()).alias("is_admin"),
        )
    )
    open_ssh_ids = (
        ssh_rules.frame.where(cidr == ANY_IPV4_CIDR).select(_RESOURCE_KEY).distinct()
    )
    entry_points = instance_flags.where("is_public").join(open_ssh_ids, _RESOURCE_KEY)

    egress_networks, ingress_networks = _network_memberships(raw_instances, max_fanout)
    ingress_nodes = checkpoint(
        _network_blocks(ssh_rules.frame, ingress_networks).union(
            entry_points.select(*_RESOURCE_KEY, F.lit(_INTERNET))
        )
    )
    candidate_nodes = _network_blocks(
        _address_blocks(raw_instances, ssh_rules.metrics["lengths"]), egress_networks
    )
    address_nodes = checkpoint(
        semi_join(candidate_nodes, ingress_nodes.select("node")).distinct()
    )

    start_node = (
        raw_instances.sparkSession.range(1)
        .select(F.lit(_INTERNET), F.lit(0))
        .toDF("node", "label")
    )
    edges = _steps(ingress_nodes.frame, address_nodes.frame, max_fanout)
    distances = propagate_min_labels(
        start_node, edges, lambda distance: distance + F.col("hops")
    )
    min_hops = (
        lookup_join(ingress_nodes.frame, distances, ["node"])
        .groupBy(_RESOURCE_KEY)
        .agg(F.min("label").alias("hops"))
    )
    return min_hops.join(instance_flags.drop("is_public"), _RESOURCE_KEY)


def _address_blocks(raw_instances: DataFrame, prefix_lengths: list[int]) -> DataFrame:
    """Return the CIDR `block` containing each instance's private IP at each prefix length."""
    return (
        flatten_valid_instances(raw_instances, "PrivateIpAddress")
        .withColumn("address", ipv4_to_long(F.col("PrivateIpAddress")))
        .withColumn("length", F.explode(F.lit(prefix_lengths).cast("array<int>")))
        .select(
            "resource_id",
            network_block_id(F.col("address"), F.col("length")).alias("block"),
        )
    )


def _network_blocks(blocks: DataFrame, networks: Checkpoint) -> DataFrame:
    """Build a graph `node` ID for every (block, network) pair of each instance."""
    joined = lookup_join(blocks.where(all_not_null("block")), networks, _RESOURCE_KEY)
    return joined.select(
        "resource_id", format_template("{block} {network}").alias("node")
    )


def _steps(
    ingress_nodes: DataFrame, address_nodes: DataFrame, max_fanout: int
) -> DataFrame:
    """Build edges from each instance's allowed source blocks to the blocks containing its IP."""
    relays = _high_fanout_ids(address_nodes, max_fanout).select(
        "*", _resource_scoped_name("via").alias("relay")
    )
    with_relays = lookup_join(address_nodes, relays, _RESOURCE_KEY, "left")
    targets = with_relays.select(
        "resource_id", F.coalesce("relay", "node").alias("target")
    ).distinct()
    return (
        lookup_join(ingress_nodes, targets, _RESOURCE_KEY)
        .select("node", "target", F.lit(1))
        .union(
            with_relays.where(all_not_null("relay")).select("relay", "node", F.lit(0))
        )
        .toDF("source", "target", "hops")
        .distinct()
    )


def _network_memberships(
    raw_instances: DataFrame, max_fanout: int
) -> tuple[Checkpoint, Checkpoint]:
    """Return each instance's egress and ingress `network` memberships.

    Normally both are its VPCs. An ID in more than `max_fanout` VPCs gets two synthetic networks
    instead, `from` and `to` that ID, and every instance sharing a VPC with it is added to them.
    """
    memberships = checkpoint(
        flatten_valid_instances(raw_instances, "VpcId")
        .where(all_not_null("VpcId"))
        .select("resource_id", format_template("in {VpcId}").alias("network"))
        .distinct()
    )
    hubs = checkpoint(_high_fanout_ids(memberships.frame, max_fanout))
    if not hubs.size:
        return memberships, memberships
    non_hub_memberships = lookup_join(memberships.frame, hubs, _RESOURCE_KEY, "anti")
    neighbours = lookup_join(
        memberships.frame.toDF("neighbour", "network"),
        semi_join(memberships.frame, hubs),
        ["network"],
    )

    def build_memberships(hub_prefix: str, neighbour_prefix: str) -> Checkpoint:
        hub_memberships = hubs.frame.select(
            "resource_id", _resource_scoped_name(hub_prefix)
        )
        neighbour_memberships = neighbours.select(
            "neighbour", _resource_scoped_name(neighbour_prefix)
        ).distinct()
        return checkpoint(
            non_hub_memberships.union(hub_memberships).union(neighbour_memberships)
        )

    return build_memberships("from", "to"), build_memberships("to", "from")


def _high_fanout_ids(df: DataFrame, max_fanout: int) -> DataFrame:
    return (
        df.groupBy(_RESOURCE_KEY)
        .count()
        .where(F.col("count") > max_fanout)
        .select(_RESOURCE_KEY)
    )


def _resource_scoped_name(prefix: str) -> Column:
    return format_template(prefix + " {resource_id}")
