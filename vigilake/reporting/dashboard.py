"""Dashboard metrics computed from a stored report. Visualization is left to a BI tool."""

from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.detection.catalog import SEVERITIES, severity_order
from vigilake.functions.logic import sum_if
from vigilake.operators.ordering import sort_evenly
from vigilake.reporting.report import Report
from vigilake.reporting.summary import report_order
from vigilake.schemas import FINDING_COLUMNS
from vigilake.workspace import materialize


@dataclass(frozen=True)
class Selection:
    """The severities and rules selected in the dashboard. None selects all of them."""

    severities: Collection[str] | None = None
    rules: Collection[str] | None = None

    def matches(self) -> Column:
        severities = SEVERITIES if self.severities is None else self.severities
        predicate = F.col("severity").isin(list(severities))
        return (
            predicate
            if self.rules is None
            else predicate & F.col("rule").isin(list(self.rules))
        )


NO_FILTER = Selection()


def filter_findings(report: Report, selection: Selection = NO_FILTER) -> DataFrame:
    """Return the findings that match `selection`, highest severity first."""
    filtered = sort_evenly(report.findings.where(selection.matches()), report_order())
    return filtered.select(severity_order().alias("severity_order"), *FINDING_COLUMNS)


def build_panels(report: Report, selection: Selection = NO_FILTER) -> DataFrame:
    """Return one row per `panel` and `label`, in display order.

    The summary cards and rule filter options cover the whole report. The `by_severity` and
    `by_rule` charts count only findings that match `selection`. Rule options are sorted by name,
    and `by_rule` bars by ascending count.
    """
    counts = materialize(report.findings.groupBy("severity", "rule").count())
    filtered_counts = counts.where(selection.matches())
    severity_sums = [
        sum_if(F.col("severity") == name, "count").alias(name) for name in SEVERITIES
    ]
    panels = {
        "card": report.summary.unpivot([], ["total", *SEVERITIES], "label", "findings"),
        "rule_option": counts.select(F.col("rule").alias("label")).distinct(),
        "by_severity": filtered_counts.agg(*severity_sums).unpivot(
            [], None, "label", "findings"
        ),
        "by_rule": filtered_counts.groupBy(F.col("rule").alias("label")).agg(
            F.min_by("severity", severity_order()).alias("severity"),
            F.sum("count").alias("findings"),
        ),
    }
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (panel.withColumn("panel", F.lit(name)) for name, panel in panels.items()),
    )
    panel_order = F.array_position(F.lit(list(panels)), F.col("panel"))
    label_order = F.array_position(F.lit(["total", *SEVERITIES]), F.col("label"))
    return combined.orderBy(panel_order, label_order, "findings", "label").select(
        "panel", "label", "severity", "findings"
    )
