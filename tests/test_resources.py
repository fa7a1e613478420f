"""Tests for flattening raw S3 buckets, EC2 instances and IAM roles."""

from tests.support import frame, rows
from vigilake.ingest.resources import (
    flatten_buckets,
    flatten_instances,
    flatten_roles,
    inventory,
)


def get_flattened_values(flatten, table, id_field, records, column_name):
    records_with_ids = [
        {**record, id_field: f"{index:03}"} for index, record in enumerate(records)
    ]
    return [
        value
        for _, value in rows(
            flatten(frame(records_with_ids, table)), "resource_id", column_name
        )
    ]


def get_bucket_values(column_name, field, values):
    return get_flattened_values(
        flatten_buckets,
        "s3_buckets",
        "BucketId",
        [{field: v} for v in values],
        column_name,
    )


def get_instance_values(column_name, field, values):
    records = [{field: value} for value in values]
    return get_flattened_values(
        flatten_instances, "ec2_instances", "InstanceId", records, column_name
    )


def make_security_group(*ports):
    return {"IpPermissions": [{"FromPort": port} for port in ports]}


def make_policies(*names):
    return [name and {"PolicyArn": f"arn:aws:iam::aws:policy/{name}"} for name in names]


def test_empty_records_use_default_values():
    raw_dfs = [
        frame([{}], table) for table in ("s3_buckets", "ec2_instances", "iam_roles")
    ]
    assert rows(inventory(*raw_dfs)) == [
        ("unknown", "EC2", False, None, "user", False, False),
        ("unknown", "IAM", False, None, "user", True, None),
        ("unknown", "S3", True, None, "read-only", False, None),
    ]


def test_private_bucket_requires_both_public_access_block_flags():
    configs = [
        {"BlockPublicAcls": True, "RestrictPublicBuckets": v}
        for v in (True, False, None)
    ]
    public = get_bucket_values(
        "public_access", "PublicAccessBlockConfiguration", configs
    )
    assert public == [False, True, True]


def test_any_encryption_rule_marks_bucket_as_encrypted():
    configs = [{"Rules": rules} for rules in ([{}], [None], [], None)]
    encrypted = get_bucket_values(
        "encryption", "ServerSideEncryptionConfiguration", configs
    )
    assert encrypted == [True, True, False, False]


def test_lowest_port_skips_nulls_at_every_level():
    security_groups = [
        [
            make_security_group(443),
            None,
            {"IpPermissions": None},
            {"IpPermissions": [None]},
            make_security_group(None, 22),
        ],
        [make_security_group(22, -1)],
        [make_security_group(None)],
        [make_security_group(2**31)],
        [make_security_group(22, -(2**40))],
    ]
    assert get_instance_values("port_open", "SecurityGroups", security_groups) == [
        22,
        -1,
        None,
        None,
        None,
    ]


def test_iam_role_is_derived_from_instance_profile_name():
    profiles = [{"Arn": arn} for arn in ("reader-ADMIN", "spreadsheet", "web", None)]
    access_levels = get_instance_values("iam_role", "IamInstanceProfile", profiles)
    assert access_levels == ["admin", "read-only", "user", "user"]


def test_instance_encryption_uses_only_first_block_device():
    unencrypted = {"Ebs": {"Encrypted": False}}
    encrypted = {"Ebs": {"Encrypted": True}}
    block_devices = [
        [encrypted, unencrypted],
        [unencrypted, encrypted],
        [None, encrypted],
        [],
    ]
    assert get_instance_values("encryption", "BlockDeviceMappings", block_devices) == [
        True,
        False,
        False,
        False,
    ]


def test_public_ip_and_monitoring_state_are_not_trimmed():
    assert get_instance_values("public_access", "PublicIpAddress", ["", " "]) == [
        False,
        True,
    ]
    states = [{"State": "ENABLED"}, {"State": "enabled "}]
    assert get_instance_values("monitoring_enabled", "Monitoring", states) == [
        True,
        False,
    ]


def test_inline_policies_are_used_only_without_attached_policies():
    admin_policies = make_policies("AdministratorAccess")
    cases = [
        (make_policies("ReadOnlyAccess", None, "PowerUserAccess"), None, "admin"),
        ([], admin_policies, "admin"),
        (make_policies(None), admin_policies, "user"),
        (make_policies(None, "CloudWatchReadOnlyAccess"), admin_policies, "read-only"),
        (
            make_policies("AdministratorAccess-Sandbox", "administratoraccess"),
            None,
            "user",
        ),
    ]
    roles = [
        {"AttachedPolicies": attached, "InlinePolicies": inline}
        for attached, inline, _ in cases
    ]
    access_levels = get_flattened_values(
        flatten_roles, "iam_roles", "RoleId", roles, "iam_role"
    )
    assert access_levels == [expected for *_, expected in cases]
