"""Security posture checks over the tables in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from vigilake.ingest import json_files
from vigilake.ingest.resources import inventory
from vigilake.posture import history, hygiene, lateral, network, usage
from vigilake.sources.tables import read_table, read_tables, write_table_by_date
from vigilake.workspace import scratch_path


def environment_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the resources, log events and distinct users in the audited environment."""
    return hygiene.overview(*_read_log_and_resources(spark, data_dir))


def admin_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of resources with admin privileges, overall and by type."""
    return hygiene.admin_shares(read_table(spark, data_dir, "resource_rows"))


def posture_by_environment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the five resource rules by environment tag and resource type."""
    raw_tables = read_tables(
        spark, data_dir, "s3_buckets", "ec2_instances", "iam_roles"
    )
    return hygiene.violations_by_environment(inventory(*raw_tables, "Tags"))


def sensitive_unencrypted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unencrypted buckets that are tagged as sensitive."""
    return hygiene.sensitive_unencrypted_buckets(
        read_table(spark, data_dir, "s3_buckets")
    )


def public_unlogged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return public buckets with access logging disabled."""
    return hygiene.public_unlogged_buckets(read_table(spark, data_dir, "s3_buckets"))


def unsafe_log_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buckets that log to themselves or to a missing, public or unencrypted bucket."""
    return hygiene.unsafe_log_targets(read_table(spark, data_dir, "s3_buckets"))


def undocumented_admin_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return admin roles with neither tags nor a description."""
    return hygiene.undocumented_admin_roles(read_table(spark, data_dir, "iam_roles"))


def ssh_admin_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return instances that have both publicly exposed SSH and admin privileges."""
    return usage.ssh_admin_paths(read_table(spark, data_dir, "resource_rows"))


def enrich_log_with_resources(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Enrich the access log with resource risk flags and write it partitioned by date.

    The output goes under `out`, which defaults to a scratch directory.
    """
    out = out or scratch_path(spark, "enriched-log")
    enriched = usage.enrich_access_log(*_read_log_and_resources(spark, data_dir))
    return write_table_by_date(enriched, f"{out}/enriched_log")


def flagged_resource_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage metrics for each misconfigured resource."""
    return usage.flagged_activity(*_read_log_and_resources(spark, data_dir))


def unused_admin_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return admin roles with no successful AssumeRole call in the log."""
    return usage.unassumed_admin_roles(*_read_log_and_resources(spark, data_dir))


def world_open_port_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the TCP port ranges that public instances open to 0.0.0.0/0."""
    return network.world_open_ranges(read_table(spark, data_dir, "ec2_instances"))


def ssh_rule_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return instances where the lowest-port SSH rule disagrees with the actual ingress rules."""
    return network.ssh_rule_disagreements(read_table(spark, data_dir, "ec2_instances"))


def ssh_lateral_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return instances reachable from the internet over SSH, directly or by lateral movement."""
    return lateral.find_ssh_reachable(read_table(spark, data_dir, "ec2_instances"))


def config_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every security setting change between consecutive snapshots."""
    return history.detect_setting_changes(_read_listings(spark, data_dir)).drop(
        "previous_at"
    )


def drift_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each security setting change to the API call that most likely caused it."""
    changes = history.detect_setting_changes(_read_listings(spark, data_dir))
    return history.attribute_changes(changes, _read_audit_calls(spark, data_dir))


def access_while_public(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the API calls made to buckets while they were public."""
    log = _read_audit_calls(spark, data_dir).where("kept")
    return history.calls_while_public(log, _read_listings(spark, data_dir))


def _read_log_and_resources(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "access_logs", "resource_rows")


def _read_audit_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return json_files.parse_audit_files(read_table(spark, data_dir, "audit_files"))


def _read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    files = read_table(spark, data_dir, "resource_files")
    return json_files.explode_listings(json_files.parse_snapshots(files))
