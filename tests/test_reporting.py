"""Tests for reports, listings and dashboard metrics."""

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import column, frame, read_text, rows
from vigilake.detection.catalog import RULES
from vigilake.reporting import dashboard
from vigilake.reporting.guide import default_guide, remediation_plan
from vigilake.reporting.listing import build_explained_listing, write_listing
from vigilake.reporting.report import (
    export_document,
    read_report,
    reconcile_counts,
    store_report,
)
from vigilake.reporting.summary import count_by_severity
from vigilake.schemas import FINDING_SCHEMA

ORDERED_FINDINGS = [
    ("HIGH", "Public Storage", "z", 'a "quoted" — ж\nreason'),
    ("HIGH", "Brute Force Attempt", "user:a", "r"),
    ("MEDIUM", "No Encryption", "b", "r"),
    ("MEDIUM", "No Encryption", "b", "r"),
    ("LOW", "Monitoring Disabled", "a", "r"),
    ("INFO", "House Rule", "a", "r"),
]


@pytest.fixture(scope="module")
def findings(spark):
    return frame(reversed(ORDERED_FINDINGS), FINDING_SCHEMA)


@pytest.fixture(scope="module")
def report(findings, tmp_path_factory):
    return store_report(findings, str(tmp_path_factory.mktemp("report")))


@pytest.fixture(scope="module")
def guide(spark):
    return frame(
        [("Public Storage", "Immediate", "close", "strangers", "block")], "rule_guide"
    )


def test_findings_are_stored_in_order_across_files(findings, tmp_path, as_if_large):
    stored_report = store_report(findings, str(tmp_path / "new" / "report"))
    lines = read_text(tmp_path / "new" / "report" / "findings").splitlines()
    assert [tuple(json.loads(line).values()) for line in lines] == ORDERED_FINDINGS
    ((generated_at, *counts),) = rows(reconcile_counts(stored_report))
    assert counts == [6, 2, 2, 1, 6]
    assert datetime.fromisoformat(generated_at).utcoffset() == timedelta(0)


def test_empty_report_overwrites_existing_report(findings, tmp_path):
    store_report(findings, str(tmp_path))
    empty_report = store_report(frame([], FINDING_SCHEMA), str(tmp_path))
    assert rows(reconcile_counts(empty_report))[0][1:] == (0, 0, 0, 0, 0)
    assert column(dashboard.build_panels(empty_report), "findings") == [0] * 7


@pytest.mark.parametrize("content", [ORDERED_FINDINGS, []])
def test_exported_parts_concatenate_into_valid_json_report(spark, tmp_path, content):
    stored_report = store_report(
        frame(content, FINDING_SCHEMA), str(tmp_path / "report")
    )
    export_document(stored_report, str(tmp_path / "parts"))
    text = read_text(tmp_path / "parts")
    assert [
        tuple(finding.values()) for finding in json.loads(text)["findings"]
    ] == content
    (tmp_path / "whole.json").write_text(text, encoding="utf-8")
    reloaded_report = read_report(spark, str(tmp_path / "whole.json"))
    assert rows(reloaded_report.findings) == sorted(content)
    assert rows(reloaded_report.summary) == rows(stored_report.summary)


def test_failed_overwrite_leaves_no_stale_summary(spark, findings, tmp_path):
    store_report(findings, str(tmp_path))
    failing_df = findings.repartition(2).withColumn(
        "reason", F.raise_error("rule").cast("string")
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        store_report(failing_df, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        read_report(spark, str(tmp_path))


def test_missing_report_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Run the audit first"):
        read_report(spark, str(tmp_path / "absent"))


def test_listing_includes_row_numbers_labels_and_explanations(
    findings, guide, tmp_path, as_if_large
):
    listing_df = build_explained_listing(findings, guide)
    entries = rows(listing_df)
    assert [entry[2:6] for entry in entries] == ORDERED_FINDINGS
    assert [entry[:2] for entry in entries[3:]] == [
        (4, "🟡 MEDIUM"),
        (5, "🔵 LOW   "),
        (6, "INFO"),
    ]
    assert [entry[6:] for entry in entries[:2]] == [
        ("strangers", "block"),
        (None, None),
    ]

    write_listing(listing_df, str(tmp_path / "listing"))
    text = read_text(tmp_path / "listing")
    offsets = [
        text.index(part)
        for part in ["Total findings: 6", *(f"\n{n}. [" for n in "123456")]
    ]
    assert offsets == sorted(offsets)
    assert text.count("Danger:") == 1 and "No findings" not in text


def test_empty_listing_shows_no_findings_message(guide, tmp_path):
    write_listing(
        build_explained_listing(frame([], FINDING_SCHEMA), guide),
        str(tmp_path / "listing"),
    )
    assert "No findings" in read_text(tmp_path / "listing")


def test_filter_affects_only_chart_panels(report):
    finding_filter = dashboard.Selection(
        ["HIGH", "LOW"], ["Public Storage", "No Encryption"]
    )
    panels_df = dashboard.build_panels(report, finding_filter)
    assert rows(panels_df.where("panel LIKE 'by%'")) == [
        ("by_rule", "Public Storage", "HIGH", 1),
        ("by_severity", "HIGH", None, 1),
        ("by_severity", "LOW", None, 0),
        ("by_severity", "MEDIUM", None, 0),
    ]
    is_static_panel = "panel IN ('card', 'rule_option')"
    assert rows(panels_df.where(is_static_panel)) == rows(
        dashboard.build_panels(report).where(is_static_panel)
    )


def test_default_filter_matches_known_severities_and_empty_filter_matches_nothing(
    report,
):
    filtered_rows = dashboard.filter_findings(report).collect()
    assert [row.severity_order for row in filtered_rows] == [0, 0, 1, 1, 2]
    assert rows(dashboard.filter_findings(report, dashboard.Selection(rules=[]))) == []


def test_severity_counts_include_zeros_and_unknown_severities(findings):
    counts = count_by_severity(findings.where("severity <> 'MEDIUM'")).collect()
    assert counts == [("HIGH", 2), ("MEDIUM", 0), ("LOW", 1), ("INFO", 1)]


def test_remediation_plan_includes_rules_missing_from_guide(findings, guide):
    plan = {row[0]: row[2:] for row in rows(remediation_plan(findings, guide))}
    assert plan["Public Storage"] == (1, 1, "Immediate", 1, "close")
    assert plan["No Encryption"] == (2, 1, None, None, None)


def test_default_guide_covers_every_rule(spark):
    assert column(default_guide(spark).dropna(), "rule") == sorted(
        rule.name for rule in RULES
    )
