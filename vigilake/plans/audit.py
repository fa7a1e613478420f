"""End-to-end audit pipeline, with standalone parsing and detection stages."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vigilake.detection.catalog import DEFAULT_THRESHOLDS, Thresholds
from vigilake.detection.findings import detect, is_relevant_to_rules
from vigilake.ingest import csv_exports, json_files
from vigilake.ingest.records import normalize_records
from vigilake.reporting.listing import build_explained_listing, write_listing
from vigilake.reporting.report import Report, store_report
from vigilake.sources import files, flat_csv
from vigilake.sources.csv_lines import read_csv_lines
from vigilake.sources.quarantine import Quarantine, get_quarantine
from vigilake.sources.tables import write_table
from vigilake.workspace import materialize

logger = logging.getLogger(__name__)

LOG_CSV = "access_log_csv"
INVENTORY_CSV = "inventory_csv"


def run_audit(
    spark: SparkSession,
    log_path: str,
    inventory_path: str,
    rule_guide: DataFrame,
    out: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> Report:
    """Audit the full log and each account's latest valid snapshot from raw JSON files.

    Overwrites `access_log_csv`, `inventory_csv`, `quarantine`, `report` and `listing` under
    `out`. The rules run on the written CSV, so the report is reproducible from those files alone.
    """
    parse_to_csv(
        spark,
        log_path,
        inventory_path,
        out,
        out,
        quarantine=get_quarantine(out),
        newest_only=True,
    )
    log = flat_csv.read_log_csv(spark, f"{out}/{LOG_CSV}")
    resources = flat_csv.read_resource_csv(spark, f"{out}/{INVENTORY_CSV}")
    findings = detect(
        materialize(log.where(is_relevant_to_rules())), resources, thresholds
    )
    return publish_report(findings, rule_guide, out)


def publish_report(findings: DataFrame, rule_guide: DataFrame, out: str) -> Report:
    """Write findings as JSON to `out`/report and in human-readable form to `out`/listing."""
    entries = build_explained_listing(findings, rule_guide)
    report = store_report(entries, f"{out}/report", is_sorted=True)
    write_listing(entries, f"{out}/listing")
    return report


def parse_to_csv(
    spark: SparkSession,
    log_path: str,
    inventory_path: str,
    log_out: str,
    inventory_out: str,
    *,
    quarantine: Quarantine,
    newest_only: bool = False,
) -> DataFrame:
    """Convert raw JSON files to flat CSV and return a summary of file and item counts.

    Writes to `log_out`/access_log_csv and `inventory_out`/inventory_csv. The summary has one row
    for `logs` and one for `resources`. With `newest_only`, all snapshots are read but only the
    latest valid one per account is written.
    """
    audit_files = files.read_audit_files(spark, log_path)
    with json_files.ingest_log(audit_files, quarantine) as (log, log_counts):
        log_row_count = flat_csv.write_log_csv(log, f"{log_out}/{LOG_CSV}")
    snapshots, inventory_counts = json_files.ingest_snapshots(
        files.read_resource_files(spark, inventory_path), quarantine
    )
    if newest_only:
        snapshots = json_files.newest_snapshots(snapshots)
    resources = json_files.explode_listings(snapshots)
    inventory_row_count = flat_csv.write_resource_csv(
        resources, f"{inventory_out}/{INVENTORY_CSV}"
    )
    return _build_ingest_summary(spark, "logs", log_counts, log_row_count).union(
        _build_ingest_summary(spark, "resources", inventory_counts, inventory_row_count)
    )


def detect_in_csv(
    spark: SparkSession,
    log_path: str,
    inventory_path: str,
    out: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Apply all rules to CSV exports with any column order and write the `out`/findings table."""
    log_lines = read_csv_lines(spark, log_path, "logs")
    log = csv_exports.load_log(
        log_lines, get_quarantine(out), only=is_relevant_to_rules()
    )
    resources = csv_exports.load_resources(
        read_csv_lines(spark, inventory_path, "resources")
    )
    return _store_findings(detect(log, materialize(resources), thresholds), out)


def audit_records(
    records: DataFrame,
    resources: DataFrame,
    out: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Audit nested records and a flat inventory, writing `out`/inventory and `out`/findings."""
    log = normalize_records(records, get_quarantine(out), only=is_relevant_to_rules())
    stored_resources = write_table(resources, f"{out}/inventory")
    return _store_findings(detect(log, stored_resources, thresholds), out)


def _store_findings(findings: DataFrame, out: str) -> DataFrame:
    observation = Observation()
    stored_findings = write_table(
        findings.observe(observation, F.count("*").alias("n")), f"{out}/findings"
    )
    logger.info("Total findings: %d", observation.get["n"])
    return stored_findings


def _build_ingest_summary(
    spark: SparkSession,
    dataset: str,
    counts: json_files.IngestCounts,
    rows_written: int,
) -> DataFrame:
    metrics = {**vars(counts), "rows_written": rows_written}
    return spark.range(1, numPartitions=1).select(
        F.lit(dataset).alias("dataset"),
        *(F.lit(value).cast("bigint").alias(name) for name, value in metrics.items()),
    )
