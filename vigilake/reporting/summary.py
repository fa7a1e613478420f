"""Count and sort findings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.detection.catalog import SEVERITIES, rule_order, severity_order
from vigilake.operators.ordering import with_row_number
from vigilake.schemas import FINDING_COLUMNS
from vigilake.workspace import materialize


def report_order() -> list[Column]:
    """Return the report sort keys: severity (highest first), rule, resource ID and reason."""
    return [severity_order(), rule_order(), F.col("resource_id"), F.col("reason")]


def sort_findings(findings: DataFrame) -> DataFrame:
    """Sort and materialize the findings, adding a `position` row number.

    The input is also materialized, because the sort's sampling would otherwise rerun every rule.
    """
    return with_row_number(
        materialize(findings.select(*FINDING_COLUMNS)), report_order(), "position"
    )


def summary_counts() -> list[Column]:
    """Return count expressions: `total` (including unknown severities), `HIGH`, `MEDIUM`, `LOW`."""
    by_severity = [
        F.count_if(F.col("severity") == name).alias(name) for name in SEVERITIES
    ]
    return [F.count("*").alias("total"), *by_severity]


def summarize(findings: DataFrame) -> DataFrame:
    """Return a single row of `summary_counts`, all 0 if there are no findings."""
    return findings.agg(*summary_counts())


def count_by_severity(findings: DataFrame) -> DataFrame:
    """Count findings by severity, highest severity first.

    The three known severities always appear, followed by any unknown ones.
    """
    zero_counts = findings.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(SEVERITIES))), F.lit(0)
    )
    counts = findings.groupBy("severity").count().union(zero_counts)
    totals = counts.groupBy("severity").agg(F.sum("count").alias("findings"))
    return totals.orderBy(severity_order(), "severity")
