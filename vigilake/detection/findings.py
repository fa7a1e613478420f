"""Run all detection rules and union their findings."""

from pyspark.sql import Column, DataFrame

from vigilake.detection.activity_rules import (
    admin_overuse,
    detect_brute_force,
    detect_suspicious_ip,
)
from vigilake.detection.catalog import DEFAULT_THRESHOLDS, Thresholds
from vigilake.detection.resource_rules import evaluate_resource_rules
from vigilake.functions.calls import is_admin_call, failed, is_login


def detect(
    log_df: DataFrame,
    resources_df: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return findings from all eight rules for a flattened access log and inventory.

    Nothing is deduplicated: duplicate calls and duplicate resource rows each count separately.
    """
    return (
        evaluate_resource_rules(resources_df)
        .unionByName(detect_brute_force(log_df, thresholds))
        .unionByName(detect_suspicious_ip(log_df, thresholds))
        .unionByName(admin_overuse(log_df, thresholds))
    )


def is_relevant_to_rules() -> Column:
    """Return a predicate matching the small subset of calls that the activity rules read.

    Each activity rule scans the log independently, which is cheap in Parquet. If the log needs
    parsing or flattening, it is better to filter it to these calls and materialize it once.
    """
    return failed() | is_login() | is_admin_call()
