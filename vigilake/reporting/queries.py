"""Reports over the flat tables in `data_dir`. `out` defaults to a scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from vigilake.detection.catalog import NO_ENCRYPTION, RULES
from vigilake.detection.queries import all_findings
from vigilake.reporting import dashboard, guide, listing, report, summary, triage
from vigilake.sources.tables import read_log, read_table
from vigilake.workspace import scratch_path

# The on-call view excludes low-severity hygiene findings and missing encryption (fixed in bulk).
ON_CALL_FILTER = dashboard.Selection(
    severities=("HIGH", "MEDIUM"),
    rules=tuple(rule.name for rule in RULES if rule is not NO_ENCRYPTION),
)


def write_report(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the JSON report, then read it back and return its summary."""
    return report.reconcile_counts(_write_findings_report(spark, data_dir, out))


def report_document(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export the stored report as one JSON document and return its lines."""
    out = out or scratch_path(spark, "report")
    return report.export_document(
        _write_findings_report(spark, data_dir, out), f"{out}/report_document"
    )


def findings_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count findings by severity."""
    return summary.count_by_severity(all_findings(spark, data_dir))


def report_listing(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the human-readable listing and return its entries."""
    out = out or scratch_path(spark, "listing")
    entries = listing.build_explained_listing(
        all_findings(spark, data_dir), read_table(spark, data_dir, "rule_guide")
    )
    listing.write_listing(entries, f"{out}/listing")
    return entries


def dashboard_panels(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    selection: dashboard.Selection = ON_CALL_FILTER,
) -> DataFrame:
    """Write the report and build the dashboard's cards, rule filter options and charts from it."""
    return dashboard.build_panels(
        _write_findings_report(spark, data_dir, out), selection
    )


def dashboard_listing(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    selection: dashboard.Selection = ON_CALL_FILTER,
) -> DataFrame:
    """Write the report and build the dashboard's findings table from it."""
    return dashboard.filter_findings(
        _write_findings_report(spark, data_dir, out), selection
    )


def findings_recommended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the remediation plan with counts, priority and recommended fix per rule."""
    rule_guide = read_table(spark, data_dir, "rule_guide")
    return guide.remediation_plan(all_findings(spark, data_dir), rule_guide)


def finding_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return resources and users that violate multiple rules."""
    return triage.overlapping_rules(all_findings(spark, data_dir))


def resource_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all flagged resources and users by risk for triage."""
    return triage.risk_ranking(all_findings(spark, data_dir), read_log(spark, data_dir))


def _write_findings_report(
    spark: SparkSession, data_dir: str, out: str | None
) -> report.Report:
    out = out or scratch_path(spark, "report")
    return report.store_report(all_findings(spark, data_dir), f"{out}/report")
