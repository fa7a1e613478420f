"""Test firewall, usage and history analyses on small, handwritten inventories."""

import random

import duckdb
import pytest

from tests.support import to_arrow_table, assert_matches, at, call, frame, log, rows
from vigilake import schemas
from vigilake.posture import history, hygiene, lateral, network, usage
from vigilake.posture.sql import SSH_REACHABILITY

ANY_IPV4_CIDR = "0.0.0.0/0"


def permission(from_port=22, to_port=22, cidr=ANY_IPV4_CIDR, protocol="tcp"):
    return {
        "IpProtocol": protocol,
        "FromPort": from_port,
        "ToPort": to_port,
        "IpRanges": [{"CidrIp": cidr}],
    }


def make_instance(name, *permissions, public=True, vpc="v", address=None):
    return {
        "InstanceId": name,
        "VpcId": vpc,
        "PublicIpAddress": "192.0.2.1" if public else "",
        "PrivateIpAddress": address,
        "SecurityGroups": [{"IpPermissions": list(permissions)}],
    }


def make_instances_df(*instances):
    return frame(instances, "ec2_instances")


def make_bucket_listings(*states):
    """Build listings for bucket "b" from (file_id, time, is_public) tuples."""
    listings = [
        (
            file_id,
            1,
            at(time),
            "b",
            "S3",
            is_public,
            None,
            "read-only",
            True,
            None,
            position,
        )
        for position, (file_id, time, is_public) in enumerate(states)
    ]
    return frame(
        listings, f"{schemas.SNAPSHOT_SCHEMA}, {schemas.RESOURCE_SCHEMA}, position int"
    )


def test_port_ranges_are_clamped_and_merged_across_listings():
    instances = make_instances_df(
        make_instance(
            "a", permission(-5, 10), permission(3, 4), permission(60000, 2**40)
        ),
        make_instance("a", permission(11, 20), permission(22, 22), permission(40, 30)),
        make_instance("all", permission(None, None, protocol="-1")),
        make_instance(
            "none", permission(protocol="udp"), permission(cidr="10.0.0.0/8")
        ),
        make_instance("private", permission(), public=False),
    )
    assert rows(network.world_open_ranges(instances)) == [
        ("a", 0, 20),
        ("a", 22, 22),
        ("a", 60000, 65535),
        ("all", 0, 65535),
    ]


def test_lowest_port_rule_has_false_negatives_and_false_positives():
    instances = make_instances_df(
        make_instance("hidden", permission(21, 21), permission()),
        make_instance("office", permission(cidr="198.51.100.0/24")),
        make_instance("agreed", permission()),
    )
    disagreements = rows(network.ssh_rule_disagreements(instances))
    assert disagreements == [("hidden", "missed", 21), ("office", "false_alarm", 22)]


def test_ssh_reachability_stays_within_vpcs_and_merges_listings():
    def make_private_instance(name, cidr, **kwargs):
        return make_instance(name, permission(cidr=cidr), public=False, **kwargs)

    instances = make_instances_df(
        make_instance("entry", address="10.0.0.9"),
        make_private_instance("entry", ANY_IPV4_CIDR, vpc="w"),
        make_private_instance("host bits", "10.0.0.15/29", address="10.0.1.1"),
        make_private_instance("second hop", "10.0.1.1/32"),
        make_private_instance("pooled network", "10.0.0.0/8", vpc="w"),
        make_private_instance("other network", "10.0.0.0/8", vpc="x"),
        make_private_instance("outside", "10.0.0.16/29"),
        make_private_instance("malformed", "10.0.0.9/33"),
    )
    assert rows(lateral.find_ssh_reachable(instances), "resource_id", "hops") == [
        ("entry", 0),
        ("host bits", 1),
        ("pooled network", 1),
        ("second hop", 2),
    ]


@pytest.mark.parametrize("many", [0, 1])
def test_ssh_reachability_matches_sql_for_ids_in_multiple_vpcs(many):
    rng = random.Random(4)
    instances = [make_instance("m0", permission(), vpc="v0", address="10.0.0.1")] + [
        make_instance(
            f"m{rng.randint(0, 60)}",
            permission(cidr=f"10.0.{rng.randint(0, 9)}.0/24"),
            vpc=f"v{rng.randint(0, 11)}",
            address=f"10.0.{rng.randint(0, 9)}.1",
        )
        for _ in range(90)
    ]
    connection = duckdb.connect()
    connection.register(
        "ec2_instances",
        to_arrow_table(instances, schemas.TABLE_SCHEMAS["ec2_instances"]),
    )
    reachable_df = lateral.find_ssh_reachable(make_instances_df(*instances), many)
    assert_matches(reachable_df, connection.sql(SSH_REACHABILITY))
    assert reachable_df.where("hops > 2").count() > 0


def test_duplicate_listings_do_not_cause_join_fan_out():
    resources = [
        ("b", "S3", True, None, None, None, None),
        ("b", "IAM", None, None, "admin"),
    ]
    resources_df = frame([*resources, ("unknown", "S3")], "resource_rows")
    enriched_df = usage.enrich_access_log(
        log(call(0, target="b"), call(1), call(2, target=None)), resources_df
    )
    assert [row[6:] for row in rows(enriched_df)] == [
        (True, "IAM", True, True, False),
        *[(False, None, None, None, None)] * 2,
    ]


def test_empty_environment_returns_zero_totals():
    empty_df = frame([], "resource_rows")
    assert rows(hygiene.overview(log(), empty_df)) == [(0, 0, 0, 0, 0, 0)]
    assert rows(hygiene.admin_shares(empty_df)) == [("all", None, 0, 0, None)]


def test_calls_are_matched_to_snapshot_as_of_event_time():
    listings = make_bucket_listings((1, 0, True), (2, 0, False), (3, 90000, False))
    calls = log(*(call(time, target="b") for time in (-1, 0, 0, 89999, 90000)))
    call_counts = rows(history.calls_while_public(calls, listings))
    assert call_counts == [("b", at(0), 3, 1, at(0), at(89999))]


def test_changes_are_attributed_to_last_call_between_snapshots():
    listings = make_bucket_listings(
        (3, 0, False), (1, 100, False), (1, 100, True), (2, 9000, False)
    )
    calls = log(
        call(50, "al", "a", "PutBucketAcl", "b"),
        call(100, "bo", "a", "PutBucketAcl", "b"),
    )
    attributed_df = history.attribute_changes(
        history.detect_setting_changes(listings), calls
    )
    assert rows(attributed_df, "file_id", "old_value", "new_value", "changed_by") == [
        (1, "false", "true", "bo"),
        (2, "true", "false", None),
    ]
