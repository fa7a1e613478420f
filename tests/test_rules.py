"""Edge-case tests for the eight detection rules."""

import pytest

from tests.support import call, column, failure, frame, log, login, rows
from vigilake.detection.activity_rules import (
    admin_overuse,
    detect_brute_force,
    detect_suspicious_ip,
)
from vigilake.detection.catalog import Thresholds
from vigilake.detection.findings import detect
from vigilake.detection.resource_rules import evaluate_resource_rules
from vigilake.detection.tuning import sweep_thresholds
from vigilake.schemas import FINDING_COLUMNS


def get_reasons_by_resource(findings_df):
    return dict(rows(findings_df, "resource_id", "reason"))


def failures(user, *times):
    return [failure(time, user) for time in times]


def test_resource_can_violate_multiple_rules_and_nulls_violate_none():
    resources = [
        ("worst", "EC2", True, 22, "admin", False, False),
        ("bucket", "S3", True, 22, "read-only", True, False),
        ("spelling", "ec2", True, 22, "Admin", True, False),
        ("lower port", "EC2", True, 21, "user", True, True),
        ("nulls", "EC2", None, None, None, None, None),
    ]
    assert rows(
        evaluate_resource_rules(frame(resources, "resource_rows")),
        "resource_id",
        "rule",
    ) == [
        ("bucket", "Public Storage"),
        ("worst", "Monitoring Disabled"),
        ("worst", "No Encryption"),
        ("worst", "Open SSH Port"),
        ("worst", "Over-Privileged Role"),
    ]


def test_duplicate_rows_without_id_or_type_each_produce_a_finding():
    findings = rows(
        evaluate_resource_rules(frame([{"encryption": False}] * 2, "resource_rows"))
    )
    assert len(findings) == 2
    assert findings[0][:3] == ("MEDIUM", "No Encryption", "unknown")
    assert findings[0][3].startswith("Resource unknown (unknown) has")


def test_brute_force_window_bounds_are_inclusive():
    reasons = get_reasons_by_resource(
        detect_brute_force(
            log(
                *failures("exact", 450, 500, 600, 700, 750),
                *failures("over", 450, 500, 600, 700, 750.000001),
                *failures("copies", 5, 5, 5, 5, 5),
                *failures("undated", 1, 2, 3, 4, *[None] * 5),
                *failures("total", 1, 2, 3, 4, 5, None, None, 999_999),
                *failures("mixed", 1, 2, 3, 4),
                call(5, "mixed", status="fail"),
                *failures(None, 1, 2, 3, 4, 5),
            )
        )
    )
    assert set(reasons) == {"user:exact", "user:copies", "user:total", "user:mixed"}
    assert "had 8 failed" in reasons["user:total"]


def test_suspicious_ip_reports_only_earliest_matching_window():
    reasons = get_reasons_by_resource(
        detect_suspicious_ip(
            log(
                *(
                    login(time, "first", ip)
                    for time, ip in [(0, "a"), (3000, "c"), (4800, "B")]
                ),
                *(login(9000, "first", ip) for ip in "def"),
                *(
                    login(time, "apart", ip)
                    for time, ip in [(0, "a"), (1800.000001, "b")]
                ),
                *(failure(7, "tied", ip) for ip in "ba"),
                *(
                    login(time, "gaps", ip)
                    for time, ip in [(0, "a"), (1, None), (None, "b")]
                ),
            )
        )
    )
    assert set(reasons) == {"user:first", "user:tied"}
    assert "2 distinct IPs within 30 minutes: B, c. " in reasons["user:first"]


def test_admin_overuse_counts_per_date_with_case_insensitive_exact_match():
    names = ["admin", "ADMIN", "Admin", "admin", "admin"]
    calls = [call(86399, name) for name in names] + [call(None, name) for name in names]
    calls += [call(86400, name) for name in [*names[1:], "admin ", "admin2"]]
    (reason,) = column(admin_overuse(log(*calls)), "reason")
    assert "5 action on 2025-03-09." in reason


def test_reasons_reflect_configured_thresholds():
    log_df = log(
        *(
            failure(time, "admin", ip)
            for time, ip in [(0, "a"), (3000, "b"), (7200, "c")]
        )
    )
    thresholds = Thresholds(
        failures=2, failure_minutes=50, addresses=3, address_minutes=120, admin_calls=3
    )
    empty_resources_df = frame([], "resource_rows")
    reasons = dict(
        rows(detect(log_df, empty_resources_df, thresholds), "rule", "reason")
    )
    assert (
        "with 2+ failures within a 50-minute window" in reasons["Brute Force Attempt"]
    )
    assert (
        "3 distinct IPs within 120 minutes: a, b, c."
        in reasons["Suspicious IP Behaviour"]
    )
    assert "3 action" in reasons["Admin Overuse"]

    default_findings_df = detect(log_df, empty_resources_df)
    assert (default_findings_df.columns, rows(default_findings_df)) == (
        list(FINDING_COLUMNS),
        [],
    )


def test_thresholds_must_be_positive():
    with pytest.raises(ValueError):
        Thresholds(failures=0)


def test_threshold_sweep_returns_all_configurations_for_empty_log():
    assert column(sweep_thresholds(log()), "findings") == [0] * 21
