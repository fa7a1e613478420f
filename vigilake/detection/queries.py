"""Queries that run the rules with default thresholds on the flattened tables in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from vigilake.detection import activity_rules, catalog
from vigilake.detection.findings import detect
from vigilake.detection.resource_rules import evaluate_resource_rules
from vigilake.detection.tuning import sweep_thresholds
from vigilake.sources.tables import read_log, read_table, read_tables


def all_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return findings from all eight rules."""
    return detect(*read_tables(spark, data_dir, "access_logs", "resource_rows"))


def rule_public_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag publicly accessible S3 buckets."""
    return _run_resource_rule(spark, data_dir, catalog.PUBLIC_STORAGE)


def rule_open_ssh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag public EC2 instances whose lowest open port is 22."""
    return _run_resource_rule(spark, data_dir, catalog.OPEN_SSH)


def rule_overprivileged_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag resources with admin privileges."""
    return _run_resource_rule(spark, data_dir, catalog.OVERPRIVILEGED_ROLE)


def rule_no_encryption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag resources without encryption at rest."""
    return _run_resource_rule(spark, data_dir, catalog.NO_ENCRYPTION)


def rule_monitoring_disabled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag EC2 instances with detailed monitoring disabled."""
    return _run_resource_rule(spark, data_dir, catalog.MONITORING_DISABLED)


def rule_brute_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag users with at least five failed calls within five minutes."""
    return activity_rules.detect_brute_force(read_log(spark, data_dir))


def rule_suspicious_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag users with login attempts from at least two distinct IPs within 30 minutes."""
    return activity_rules.detect_suspicious_ip(read_log(spark, data_dir))


def rule_admin_overuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag dates with at least five calls by the admin account."""
    return activity_rules.admin_overuse(read_log(spark, data_dir))


def rule_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count findings for each of 21 threshold configurations of the activity rules."""
    return sweep_thresholds(read_log(spark, data_dir))


def _run_resource_rule(
    spark: SparkSession, data_dir: str, rule: catalog.ResourceRule
) -> DataFrame:
    return evaluate_resource_rules(read_table(spark, data_dir, "resource_rows"), [rule])
