"""End-to-end query tests on small edge-case datasets with hand-computed expected results."""

import json

import pyarrow.parquet as pq
import pytest

from tests.support import to_arrow_table, at, call, failure, login, rows
from vigilake.ingest.resources import ADMIN_POLICIES
from vigilake.investigations import queries as investigations
from vigilake.posture import queries as posture
from vigilake.reporting import queries as reporting
from vigilake.schemas import TABLE_SCHEMAS

PUBLIC_ACCESS_BLOCK = {"BlockPublicAcls": True, "RestrictPublicBuckets": True}
PRIVATE = {"PublicAccessBlockConfiguration": PUBLIC_ACCESS_BLOCK}
ENCRYPTED = {"ServerSideEncryptionConfiguration": {"Rules": [{}]}}
ADMIN = {"AttachedPolicies": [{"PolicyArn": ADMIN_POLICIES[0]}]}


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, collect=rows, **tables):
        for name, schema in TABLE_SCHEMAS.items():
            pq.write_table(
                to_arrow_table(tables.get(name, []), schema),
                tmp_path / f"{name}.parquet",
            )
        return collect(query(spark, str(tmp_path)))

    return run_query


def resource(
    resource_id,
    resource_type="EC2",
    public=False,
    port=None,
    role="user",
    encrypted=True,
    watched=True,
):
    return (resource_id, resource_type, public, port, role, encrypted, watched)


def tags(*pairs):
    return {"Tags": [{"Key": key, "Value": value} for key, value in pairs]}


def record(time, action, user="ana", **parameters):
    caller = (
        {"userIdentity": {"userName": user}, "sourceIPAddress": "a"} if user else {}
    )
    details = {"eventName": action, "requestParameters": parameters}
    return {"eventTime": at(time).isoformat(), **caller, **details}


def test_overlap_requires_distinct_rules_and_can_span_rows(run):
    resources = [resource("m", watched=False), resource("m", encrypted=False)]
    resources += [resource("twice", role="admin")] * 2
    resources.append(resource("unknown", "S3", True, role="admin"))
    calls = [failure(time, ip=str(time)) for time in range(5)]
    assert run(
        reporting.finding_overlap, resource_rows=resources, access_logs=calls
    ) == [
        ("m", 2, "Monitoring Disabled, No Encryption", "MEDIUM"),
        ("user:ana", 2, "Brute Force Attempt, Suspicious IP Behaviour", "HIGH"),
    ]


def test_risk_ranking_gives_ties_the_same_rank_with_gaps(run):
    resources = [resource(name, "S3", True) for name in ("a", "a", "b", "unknown")]
    resources.append(resource("m", role="admin", encrypted=False, watched=False))
    calls = [
        *map(failure, range(5)),
        call(None, target="m"),
        call(0, "ANA", target="A"),
    ]
    assert run(
        reporting.resource_risk_ranking, resource_rows=resources, access_logs=calls
    ) == [
        ("a", 1, 0, 0, 0, 2),
        ("b", 1, 0, 0, 0, 2),
        ("m", 0, 2, 1, 1, 4),
        ("user:ana", 1, 0, 0, 6, 1),
    ]


def test_dashboard_panels_are_sorted_in_display_order(run):
    resources = [
        resource("b", "S3", True),
        resource("m", role="admin"),
        resource("n", role="admin"),
    ]
    panels = run(
        reporting.dashboard_panels, lambda df: df.collect(), resource_rows=resources
    )
    assert [row.label for row in panels] == [
        *("total", "HIGH", "MEDIUM", "LOW"),
        *("Over-Privileged Role", "Public Storage"),
        *("HIGH", "MEDIUM", "LOW"),
        *("Public Storage", "Over-Privileged Role"),
    ]


def test_counts_only_subsequent_policy_attachments_by_role_creator(run):
    create_calls = [call(time, action="CreateRole", target="r") for time in (0, 50)]
    attach_calls = [
        call(time, action="AttachRolePolicy", target="r")
        for time in (-1, 0, 9, 9, 10**7)
    ]
    ignored_calls = [
        call(1, "bo", "a", "AttachRolePolicy", "r"),
        (*attach_calls[2][:-1], "fail"),
    ]
    result = run(
        investigations.create_role_then_attach,
        access_logs=create_calls + attach_calls + ignored_calls,
    )
    assert result == [("ana", "r", at(0), at(9), 3)]


def test_sensitive_bucket_requires_key_and_value_on_same_tag(run):
    sensitive_tag = ("data-classification", "sensitive")
    buckets = [
        {"Name": "twice", **tags(sensitive_tag, sensitive_tag)},
        {"BucketId": "p", **tags(sensitive_tag), **PRIVATE},
        {"BucketId": "safe", **tags(sensitive_tag), **ENCRYPTED},
        {
            "BucketId": "split",
            **tags((sensitive_tag[0], "Sensitive"), ("env", "sensitive")),
        },
    ]
    result = run(posture.sensitive_unencrypted, s3_buckets=buckets)
    assert result == [("p", None, False), ("unknown", "twice", True)]


def test_public_unlogged_does_not_filter_on_bucket_acl(run):
    buckets = [
        {"BucketId": "a", "BucketAcl": "private", **ENCRYPTED},
        {"BucketId": "b", "BucketAcl": "public-read-write"},
        {"BucketId": "blocked", "BucketAcl": "public-read-write", **PRIVATE},
        {"BucketId": "logged", "Logging": {}},
    ]
    assert run(posture.public_unlogged, s3_buckets=buckets) == [
        ("a", None, "private", False, True),
        ("b", None, "public-read-write", True, False),
    ]


def test_role_with_whitespace_description_or_null_tag_counts_as_documented(run):
    roles = [
        {
            "RoleId": "r",
            "Description": "",
            "Tags": [],
            "MaxSessionDuration": 60,
            **ADMIN,
        },
        {"RoleId": "r", "Description": " ", **ADMIN},
        {"RoleId": "tagged", "Tags": [None], **ADMIN},
        {"RoleId": "plain"},
    ]
    assert run(posture.undocumented_admin_role, iam_roles=roles) == [
        ("r", None, None, 60)
    ]


def test_ssh_admin_path_can_span_resource_rows(run):
    resources = [
        resource(name, public=True, port=22, watched=None)
        for name in ("m", "n", "unknown")
    ]
    resources += [
        resource(name, "IAM", role="admin", encrypted=False)
        for name in ("m", "unknown")
    ]
    assert run(posture.ssh_admin_path, resource_rows=resources) == [("m", False, True)]


def test_environment_is_derived_from_first_env_tag(run):
    buckets = [
        tags(("Env", "test"), ("env", "Live"), ("env", "test")),
        {**tags(("env", "live")), **PRIVATE, **ENCRYPTED},
    ]
    roles = [{**tags(("env", ""), ("env", "live")), **ADMIN}]
    assert run(posture.posture_by_environment, s3_buckets=buckets, iam_roles=roles) == [
        ("live", "S3", 2, 1, 0, 0, 1, 0, 1, 0.5),
        ("untagged", "IAM", 1, 0, 0, 1, 0, 0, 1, 1.0),
    ]


def test_multiple_findings_do_not_inflate_resource_call_counts(run):
    resources = [resource("b", "S3", True, encrypted=False)] * 2 + [
        resource("idle", watched=False)
    ]
    calls = [call(5, target="b")] * 2 + [
        call(None, None, "c", target="b", status="fail")
    ]
    assert run(
        posture.flagged_resource_activity, resource_rows=resources, access_logs=calls
    ) == [
        ("b", "No Encryption, Public Storage", 3, 1, 1, 2, at(5)),
        ("idle", "Monitoring Disabled", 0, 0, 0, 0, None),
    ]


def test_assume_role_with_null_timestamp_and_user_counts_as_usage(run):
    resources = [
        resource(name, "IAM", role="admin")
        for name in ("used", "denied", "denied", "idle")
    ]
    calls = [
        call(None, None, action="AssumeRole", target="used"),
        call(1, action="AssumeRole", target="denied", status="fail"),
        call(2, action=None, target="denied"),
    ]
    result = run(posture.unused_admin_roles, resource_rows=resources, access_logs=calls)
    assert result == [("denied", 1, 1, at(2)), ("idle", 0, 0, None)]


def test_counts_only_actions_strictly_after_compromise(run):
    calls = [failure(0), login(9, ip="b"), call(9), call(None), call(10, "bo")]
    calls += [
        call(10, ip="b", target="t"),
        call(10**6, status="fail"),
        call(20, action=None),
    ]
    assert run(investigations.post_compromise_actions, access_logs=calls) == [
        ("ana", "GetObject", 2, 1, 1, 1, at(10), at(10**6)),
        ("ana", "unknown", 1, 0, 0, 0, at(20), at(20)),
    ]


def test_unsafe_log_targets_reports_first_matching_issue(run):
    def make_bucket(name, target, *configs):
        base_config = {
            "BucketId": name,
            "Name": name,
            "Logging": {"TargetBucket": target},
        }
        return {
            key: value
            for config in (base_config, *configs)
            for key, value in config.items()
        }

    buckets = [
        make_bucket("a", "a"),
        make_bucket("b", "a", PRIVATE),
        make_bucket("c", "b"),
        make_bucket("d", "vault"),
    ]
    buckets += [
        make_bucket("vault", "gone", PRIVATE, ENCRYPTED),
        make_bucket("e", None),
    ]
    assert run(posture.unsafe_log_targets, s3_buckets=buckets) == [
        ("a", "a", "a", "itself"),
        ("b", "b", "a", "public"),
        ("c", "c", "b", "unencrypted"),
        ("vault", "vault", "gone", "missing"),
    ]


def test_admin_grant_lifetimes_include_service_initiated_events(run):
    policy_arn = ADMIN_POLICIES[0]
    events = [("Detach", "bo"), ("Attach", "ana"), ("Attach", "bo")]
    events += [("Detach", None), ("Attach", None)]
    records = [
        record(time, f"{operation}RolePolicy", user, roleName="r", policyArn=policy_arn)
        for time, (operation, user) in enumerate(events)
    ]
    assert run(investigations.admin_grant_lifetimes, audit_records=records) == [
        ("r", policy_arn, at(1), "ana", at(3), None),
        ("r", policy_arn, at(4), None, None, None),
    ]


def test_drift_is_attributed_only_to_calls_that_can_change_the_setting(run):
    states = [{**PRIVATE, **ENCRYPTED}, {}, ENCRYPTED]
    snapshots = [
        (
            file_id,
            1,
            at(100 * file_id),
            json.dumps({"S3Buckets": [{"BucketId": "b", **state}]}),
        )
        for file_id, state in enumerate(states)
    ]
    events = [(50, "PutBucketAcl", "ana"), (150, "PutBucketEncryption", None)]
    events.append((160, "PutBucketAcl", "bo"))
    body = json.dumps({"Records": [record(*event, bucketName="b") for event in events]})
    result = run(
        posture.drift_attribution,
        lambda df: rows(df, "file_id", "setting", "changed_at", "changed_by"),
        resource_files=snapshots,
        audit_files=[(1, at(0), body)],
    )
    assert result == [
        (1, "encryption", None, None),
        (1, "public_access", at(50), "ana"),
        (2, "encryption", at(150), None),
    ]
