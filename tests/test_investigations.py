"""Tests for investigations on small scenarios. All users, IP addresses and attacks are synthetic."""

from tests.support import at, call, column, failure, frame, log, login, read_text, rows
from vigilake.ingest.resources import ADMIN_POLICIES
from vigilake.investigations import aftermath, logins, narratives, persistence, sessions
from vigilake.reporting.guide import default_guide


def burst(start, user="ana", ip="a"):
    return [failure(start + attempt * 10, user, ip) for attempt in range(5)]


def make_create_call(seconds, creator, target_user, action="CreateUser"):
    return call(seconds, creator, action=action, target=target_user)


def test_failure_bursts_merge_only_when_they_overlap_or_touch():
    offsets = [0, 0, 0, 0, 300, 600, 600, 600, 600, 901, 902, 903, 904, 905, 1300]
    episodes_df = logins.find_failure_episodes(log(*map(failure, offsets)))
    assert rows(episodes_df, "started_at", "ended_at", "failures") == [
        (at(0), at(600), 9),
        (at(901), at(905), 5),
    ]


def test_brute_force_targets_are_split_by_login_outcome():
    log_df = log(
        *burst(0, "in"),
        login(20, "in"),
        login(9000, "in"),
        *burst(0, "out"),
        login(0, "out"),
        login(60, "out", "elsewhere"),
        login(86400, "out"),
    )
    successes = rows(logins.find_brute_force_successes(log_df))
    assert successes == [("in", "a", at(0).date(), at(0), at(20), 2)]
    assert rows(logins.find_brute_force_without_success(log_df)) == [("out", 5, at(40))]


def test_takeover_requires_later_success_in_first_window():
    log_df = log(
        *[
            login(0),
            failure(5, ip="b"),
            login(5),
            login(9, ip="d"),
            login(9, ip="c"),
            failure(9),
        ],
        *[
            login(0, "bo"),
            login(1, "bo", "b"),
            failure(9000, "bo"),
            login(9001, "bo", "b"),
        ],
    )
    assert rows(logins.find_account_takeovers(log_df)) == [
        ("ana", at(0), 4, at(9), "c", 1)
    ]


def test_credential_stuffing_counts_distinct_users_not_attempts():
    spray_attempts = [failure(450 * i, f"u{i}", "spray") for i in range(5)]
    log_df = log(*spray_attempts, failure(-9000, "u9", "spray"), *burst(0, ip="single"))
    assert rows(logins.find_credential_stuffing_sources(log_df)) == [
        ("spray", at(0), 5, 6, 6)
    ]


def test_simultaneous_new_ips_are_not_counted_as_previously_seen():
    week_seconds = 7 * 86400
    log_df = log(
        login(0),
        login(week_seconds - 1, ip="early"),
        login(week_seconds, ip="x"),
        login(week_seconds, ip="y"),
    )
    assert rows(logins.find_logins_from_new_addresses(log_df)) == [
        ("ana", ip, at(week_seconds), 2, at(week_seconds - 1)) for ip in "xy"
    ]


def test_campaigns_do_not_link_user_and_ip_with_same_value():
    edges = [("bo", "1"), ("ana", "1"), ("ana", "2"), ("cy", "2"), ("1", "3")]
    campaigns_df = logins.find_attack_campaigns(
        log(*(failure(None, user, ip) for user, ip in edges))
    )
    assert rows(campaigns_df) == [
        ("1", "1", 1, 1, 1),
        *((user, "ana", 3, 2, 4) for user in ("ana", "bo", "cy")),
    ]


def test_inactivity_equal_to_session_gap_ends_session():
    offsets = [-899.999999, 0, 899, 899, 1000, 1900]
    sessions_df = sessions.find_busy_admin_sessions(
        log(*(call(offset, "Admin", action=None) for offset in offsets))
    )
    assert rows(sessions_df) == [(at(offsets[0]), at(1000), 5, 0, "")]


def test_creating_own_access_key_is_not_a_cross_user_attempt():
    log_df = log(
        *(
            make_create_call(0, "zoë", name, "CreateAccessKey")
            for name in ("ZOË", "unknown", "bo")
        )
    )
    assert column(persistence.find_cross_user_key_attempts(log_df), "target_user") == [
        "bo"
    ]


def test_lineage_uses_earliest_creation_event():
    log_df = log(
        make_create_call(0, "root", "a"),
        make_create_call(1, "a", "b"),
        make_create_call(2, "b", "a"),
    )
    assert rows(
        persistence.trace_user_lineage(log_df), "created_user", "root_user", "depth"
    ) == [
        ("a", "root", 1),
        ("b", "root", 2),
    ]


def test_compromise_propagates_only_forward_in_time():
    log_df = log(
        *[failure(0), login(10, ip="b"), make_create_call(10, "ana", "too early")],
        *[
            make_create_call(90, "ana", "c"),
            make_create_call(20, "ana", "b"),
            make_create_call(30, "b", "c"),
        ],
        *[
            make_create_call(40, "c", "d", "CreateAccessKey"),
            make_create_call(50, "d", "ana"),
        ],
    )
    assert rows(
        aftermath.find_compromised_accounts(
            log_df, logins.find_account_takeovers(log_df)
        )
    ) == [
        ("ana", at(10), True),
        ("b", at(20), False),
        ("c", at(30), False),
        ("d", at(40), False),
    ]


def test_end_to_end_breach_produces_three_scenarios(spark, tmp_path):
    def make_audit_record(seconds, action, ip="b", error_code=None, **parameters):
        return {
            "eventTime": at(seconds).isoformat(),
            "eventName": action,
            "errorCode": error_code,
            "sourceIPAddress": ip,
            "userIdentity": {"userName": "Ana"},
            "requestParameters": parameters,
        }

    records = [
        *(
            make_audit_record(seconds, "ConsoleLogin", "a", "Denied")
            for seconds in range(5)
        ),
        make_audit_record(10, "ConsoleLogin"),
        make_audit_record(20, "AssumeRole", roleName="r1"),
        make_audit_record(30, "GetObject", bucketName="b1"),
        make_audit_record(40, "CreateUser", userName="spare"),
        make_audit_record(
            50, "AttachUserPolicy", userName="spare", policyArn=ADMIN_POLICIES[0]
        ),
    ]
    public_ingress = {"IpProtocol": "tcp", "IpRanges": [{"CidrIp": "0.0.0.0/0"}]}
    instance = {
        "InstanceId": "m1",
        "PublicIpAddress": "192.0.2.1",
        "SecurityGroups": [
            {"IpPermissions": [{**public_ingress, "FromPort": 0, "ToPort": 1023}]}
        ],
        "IamInstanceProfile": {"Arn": "admin"},
        "Monitoring": {"State": "enabled"},
    }
    attached_policies = [{"PolicyArn": ADMIN_POLICIES[0]}]
    roles = [
        {"RoleId": role_id, "RoleName": name, "AttachedPolicies": attached_policies}
        for role_id, name in (("r1", "web-deployer"), ("r2", "specialist"))
    ]
    scenarios_df = narratives.scenarios(
        frame(records, "audit_records"),
        frame([{"BucketId": "b1"}], "s3_buckets"),
        frame([instance], "ec2_instances"),
        frame(roles, "iam_roles"),
        default_guide(spark),
    )
    assert rows(
        scenarios_df,
        "scenario",
        "subject",
        "evidence",
        "observed_at",
        "steps",
        "priority",
    ) == [
        ("account_takeover", "ana", "observed", at(10), 5, "Immediate"),
        ("ssh_to_control_plane", "m1", "possible", None, 3, "Immediate"),
        ("supply_chain", "r1", "observed", at(20), 5, "High"),
    ]
    narratives.write_scenarios(scenarios_df, str(tmp_path / "scenarios"))
    text = read_text(tmp_path / "scenarios")
    assert text.startswith("## account_takeover: ana (observed)")
    assert "3. At 2025-03-09 00:00:20, the account assumed the admin role r1." in text
    assert "first spare at 2025-03-09 00:00:50" in text
    assert (
        "5. After assuming it, 1 user(s) created an account and gave it admin rights"
        in text
    )
