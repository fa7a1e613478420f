"""Replay the tables in `data_dir` as streams. Each function returns its job's final result.

If `out` is omitted, output goes to the shared directory. If `out` points to an earlier run, the
replay resumes that run and then processes any new files in the table.
"""

from pyspark.sql import DataFrame, SparkSession

from vigilake.plans.batches import BatchJob
from vigilake.sources.tables import get_delivery_tracker, read_table
from vigilake.streaming import alerts, feeds, rules
from vigilake.streaming.runner import replay
from vigilake.workspace import scratch_path


def stream_audit_files(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Incrementally ingest JSON audit files into a deduplicated access log."""
    out = out or scratch_path(spark, "audit-file-feed")
    return _replay_table(feeds.AuditIngestJob(spark, out), data_dir, "audit_files", out)


def stream_brute_force(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return brute-force findings with up-to-date failure counts."""
    out = out or scratch_path(spark, "brute-force-watch")
    return _replay_table(
        rules.BruteForceMonitor(spark, out), data_dir, "access_logs", out
    )


def stream_suspicious_ip(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return findings for logins from multiple IP addresses, accounting for late events."""
    out = out or scratch_path(spark, "suspicious-ip-watch")
    return _replay_table(
        rules.SuspiciousIpMonitor(spark, out), data_dir, "access_logs", out
    )


def stream_admin_overuse(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return daily admin overuse findings with up-to-date call counts."""
    out = out or scratch_path(spark, "admin-overuse-watch")
    return _replay_table(
        rules.AdminOveruseWatch(spark, out), data_dir, "access_logs", out
    )


def stream_user_sessions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return the user sessions that meet the minimum call count."""
    out = out or scratch_path(spark, "session-feed")
    return _replay_table(
        feeds.SessionizationJob(spark, out), data_dir, "access_logs", out
    )


def stream_role_then_attach(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return alerts for roles whose creator attached a policy within an hour of creation."""
    out = out or scratch_path(spark, "role-grant-watch")
    return _replay_table(
        alerts.RoleGrantMonitor(spark, out), data_dir, "access_logs", out
    )


def stream_public_bucket_access(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return alerts for object access in public buckets."""
    out = out or scratch_path(spark, "public-bucket-watch")
    job = alerts.PublicBucketMonitor(
        spark, out, read_table(spark, data_dir, "resource_rows")
    )
    return _replay_table(job, data_dir, "access_logs", out)


def stream_failure_monitor(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Count calls and failures per five-minute window, excluding redeliveries and late records."""
    out = out or scratch_path(spark, "failure-monitor")
    tracker = get_delivery_tracker(spark, data_dir, "audit_records", out)
    return replay(
        feeds.FailureMonitor(spark, out), tracker, out, arrival="delivered_at"
    )


def stream_open_findings(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return the open resource findings in each account's latest snapshot."""
    out = out or scratch_path(spark, "open-findings-watch")
    return _replay_table(
        rules.OpenFindingsMonitor(spark, out), data_dir, "resource_files", out
    )


def _replay_table(job: BatchJob, data_dir: str, table_name: str, out: str) -> DataFrame:
    return replay(
        job, get_delivery_tracker(job.table.spark, data_dir, table_name, out), out
    )
