"""Effective network exposure of raw EC2 instances, across all records of each instance ID."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.detection.catalog import OPEN_SSH
from vigilake.functions.calls import all_not_null
from vigilake.functions.logic import any_true, is_true
from vigilake.functions.network import ANY_IPV4_CIDR
from vigilake.functions.text import has_text
from vigilake.ingest.resources import flatten_instances, inbound_permissions
from vigilake.operators.timeline import sessionize_spans

SSH_PORT = 22
MAX_PORT = 65535

_ALL_TRAFFIC = "-1"


def world_open_ranges(instances: DataFrame) -> DataFrame:
    """Return the merged TCP port ranges that each public instance opens to 0.0.0.0/0."""
    # Keeping one range per start port caps each instance at 65,536 rows, regardless of duplicates.
    ranges = (
        explode_ingress_rules(instances)
        .where(_is_open_to_internet())
        .groupBy("resource_id", "from_port")
        .agg(F.max("to_port").alias("to_port"))
    )
    sessionized = sessionize_spans(
        ranges,
        ["resource_id"],
        "from_port",
        "to_port",
        lambda start, max_end: start <= max_end + 1,
    )
    return (
        sessionized.groupBy("resource_id", "chain")
        .agg(F.min("from_port").alias("from_port"), F.max("to_port").alias("to_port"))
        .drop("chain")
    )


def world_open_ssh(instances: DataFrame) -> DataFrame:
    """Return the `resource_id` of each public instance that allows SSH from 0.0.0.0/0."""
    ssh_rules = explode_ingress_rules(instances).where(
        _is_open_to_internet() & allows_ssh()
    )
    return ssh_rules.select("resource_id").distinct()


def ssh_rule_disagreements(instances: DataFrame) -> DataFrame:
    """Return instances that the lowest-port SSH rule misclassifies (`missed` or `false_alarm`)."""
    exposed = world_open_ssh(instances).withColumn("exposed", F.lit(True))
    rule_results = (
        flatten_valid_instances(instances)
        .where("public_access")
        .groupBy("resource_id")
        .agg(
            any_true(OPEN_SSH.broken()).alias("flagged"),
            F.min("port_open").alias("lowest_port"),
        )
    )
    verdict = F.when(F.col("flagged"), "false_alarm").otherwise("missed")
    return (
        rule_results.join(exposed, "resource_id", "left")
        .where(F.col("flagged") != is_true(F.col("exposed")))
        .select("resource_id", verdict.alias("verdict"), "lowest_port")
    )


def flatten_valid_instances(instances: DataFrame, *extra_columns: str) -> DataFrame:
    return flatten_instances(
        instances.where(all_not_null("InstanceId")), *extra_columns
    )


def explode_ingress_rules(instances: DataFrame) -> DataFrame:
    """Return one row per instance record, ingress rule and `cidr`, with its TCP port range."""
    protocol = F.col("IpProtocol")
    low = F.col("FromPort")
    high = F.col("ToPort")
    is_all_traffic = protocol == _ALL_TRAFFIC
    is_valid_tcp_range = (
        (protocol == "tcp") & (low <= high) & (high >= 0) & (low <= MAX_PORT)
    )
    from_port = F.when(is_all_traffic | (low < 0), 0).otherwise(low)
    to_port = F.when(is_all_traffic | (high > MAX_PORT), MAX_PORT).otherwise(high)
    return (
        instances.where(all_not_null("InstanceId"))
        .select(
            "InstanceId",
            "VpcId",
            "PublicIpAddress",
            F.inline(inbound_permissions(instances)),
        )
        .where(is_all_traffic | is_valid_tcp_range)
        .select(
            F.col("InstanceId").alias("resource_id"),
            "VpcId",
            has_text(F.col("PublicIpAddress")).alias("is_public"),
            from_port.try_cast("int").alias("from_port"),
            to_port.try_cast("int").alias("to_port"),
            F.explode("IpRanges.CidrIp").alias("cidr"),
        )
    )


def allows_ssh() -> Column:
    return F.lit(SSH_PORT).between(F.col("from_port"), F.col("to_port"))


def _is_open_to_internet() -> Column:
    return F.col("is_public") & (F.col("cidr") == ANY_IPV4_CIDR)
