"""Ingestion jobs for the tables in `data_dir`. `out` defaults to the shared scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from vigilake.ingest import csv_exports, json_files, records, resources
from vigilake.sources.csv_lines import read_csv_lines
from vigilake.sources.quarantine import get_quarantine
from vigilake.sources.tables import read_table, read_tables, table_path, write_table
from vigilake.workspace import scratch_path


def normalize_audit_records(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Flatten audit records into the six-column access log, excluding service-to-service calls."""
    out = out or scratch_path(spark, "audit-records")
    raw_records = read_table(spark, data_dir, "audit_records")
    return records.normalize_records(raw_records, get_quarantine(out))


def normalize_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten raw S3 buckets into resource rows."""
    return resources.flatten_buckets(read_table(spark, data_dir, "s3_buckets"))


def normalize_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten raw EC2 instances into resource rows."""
    return resources.flatten_instances(read_table(spark, data_dir, "ec2_instances"))


def normalize_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten raw IAM roles into resource rows."""
    return resources.flatten_roles(read_table(spark, data_dir, "iam_roles"))


def normalize_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten raw S3 buckets, EC2 instances and IAM roles into a single inventory."""
    raw_tables = read_tables(
        spark, data_dir, "s3_buckets", "ec2_instances", "iam_roles"
    )
    return resources.inventory(*raw_tables)


def ingest_audit_files(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Parse JSON audit files and write them as a flat access log table."""
    out = out or scratch_path(spark, "audit-files")
    files = read_table(spark, data_dir, "audit_files")
    with json_files.ingest_log(files, get_quarantine(out)) as (log, _):
        return write_table(log.drop("event_id"), f"{out}/access_log")


def ingest_resource_files(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Parse JSON inventory snapshots and write them as a single flat table."""
    out = out or scratch_path(spark, "resource-files")
    files = read_table(spark, data_dir, "resource_files")
    snapshots, _ = json_files.ingest_snapshots(files, get_quarantine(out))
    return write_table(
        json_files.explode_listings(snapshots).drop("position"), f"{out}/inventory"
    )


def load_log_csv(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load CSV log exports as a typed access log."""
    out = out or scratch_path(spark, "log-csv")
    lines = read_csv_lines(spark, table_path(data_dir, "csv_files"), "logs")
    return csv_exports.load_log(lines, get_quarantine(out))


def load_resource_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV inventory exports as typed resource rows."""
    lines = read_csv_lines(spark, table_path(data_dir, "csv_files"), "resources")
    return csv_exports.load_resources(lines)


def ingest_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics for the audit feed by delivery date."""
    return records.compute_daily_quality(read_table(spark, data_dir, "audit_records"))
