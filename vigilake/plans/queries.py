"""End-to-end jobs over the tables in `data_dir`. `out` defaults to the shared scratch directory.

An incremental load given a previous run's `out` resumes that run and then processes new files.
"""

from pyspark.sql import DataFrame, SparkSession

from vigilake.ingest.queries import normalize_resources
from vigilake.plans import audit
from vigilake.plans.batches import load_in_batches
from vigilake.plans.findings_history import FindingsHistory
from vigilake.plans.inventory_load import InventoryLoad
from vigilake.plans.log_load import LogLoad
from vigilake.sources.quarantine import get_quarantine
from vigilake.sources.tables import get_delivery_tracker, read_table, table_path
from vigilake.workspace import scratch_path


def audit_end_to_end(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Convert raw JSON to flat CSV, apply all rules, write the report and return its findings."""
    report = audit.run_audit(
        spark,
        table_path(data_dir, "audit_files"),
        table_path(data_dir, "resource_files"),
        read_table(spark, data_dir, "rule_guide"),
        out or scratch_path(spark, "audit"),
    )
    return report.findings


def parse_raw_files(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Convert raw JSON files to flat CSV and return a summary of file and item counts."""
    out = out or scratch_path(spark, "parse")
    return audit.parse_to_csv(
        spark,
        table_path(data_dir, "audit_files"),
        table_path(data_dir, "resource_files"),
        log_out=out,
        inventory_out=out,
        quarantine=get_quarantine(out),
    )


def detect_from_csv(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Detect findings in CSV exports of the log and inventory."""
    csv_path = table_path(data_dir, "csv_files")
    return audit.detect_in_csv(
        spark, csv_path, csv_path, out or scratch_path(spark, "detect")
    )


def audit_raw_tables(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Detect findings in existing tables of nested records and resources."""
    return audit.audit_records(
        read_table(spark, data_dir, "audit_records"),
        normalize_resources(spark, data_dir),
        out or scratch_path(spark, "raw-audit"),
    )


def incremental_log_load(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Incrementally load audit records into a deduplicated log, in delivery order."""
    out = out or scratch_path(spark, "log-load")
    source = get_delivery_tracker(spark, data_dir, "audit_records", out)
    return load_in_batches(LogLoad(spark, out), source, "delivered_at")


def inventory_upsert(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert snapshots into the current inventory, in arrival order."""
    out = out or scratch_path(spark, "inventory-load")
    source = get_delivery_tracker(spark, data_dir, "resource_files", out)
    return load_in_batches(InventoryLoad(spark, out), source, "file_id")


def findings_history_merge(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Audit snapshots in arrival order and merge the results into the findings history."""
    out = out or scratch_path(spark, "findings-history")
    source = get_delivery_tracker(spark, data_dir, "resource_files", out)
    return load_in_batches(FindingsHistory(spark, out), source, "file_id")
