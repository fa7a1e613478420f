"""Prioritize flagged resources and users for investigation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.detection.activity_rules import user_resource_id
from vigilake.detection.catalog import SEVERITIES, USER_PREFIX, severity_order
from vigilake.functions.calls import has_specific_resource
from vigilake.functions.text import join_sorted
from vigilake.operators.ordering import with_rank


def overlapping_rules(findings: DataFrame, min_rules: int = 2) -> DataFrame:
    """Return resources and users that violate at least `min_rules` rules, as the risks compound."""
    return (
        _distinct_violations(findings)
        .groupBy("resource_id")
        .agg(
            F.count("*").alias("rule_count"),
            join_sorted(F.collect_set("rule")).alias("rules"),
            F.min_by("severity", severity_order()).alias("top_severity"),
        )
        .where(F.col("rule_count") >= min_rules)
    )


def risk_ranking(findings: DataFrame, log: DataFrame) -> DataFrame:
    """Rank resources and users by high, medium and low rules violated, then by API call count."""
    levels = {severity.lower(): severity for severity in SEVERITIES}
    counts = [
        F.count_if(F.col("severity") == name).alias(level)
        for level, name in levels.items()
    ]
    violation_counts = (
        _distinct_violations(findings).groupBy("resource_id").agg(*counts)
    )
    target_id = F.when(
        ~F.col("resource_id").startswith(USER_PREFIX), F.col("resource_id")
    )
    call_counts = (
        log.select(
            F.explode(F.array(user_resource_id(), target_id)).alias("resource_id")
        )
        .groupBy("resource_id")
        .agg(F.count("*").alias("calls"))
    )
    scored = violation_counts.join(call_counts, "resource_id", "left").fillna(
        0, ["calls"]
    )
    return with_rank(scored, [*levels, "calls"], "risk_rank")


def _distinct_violations(findings: DataFrame) -> DataFrame:
    return (
        findings.where(has_specific_resource())
        .select("resource_id", "rule", "severity")
        .distinct()
    )
