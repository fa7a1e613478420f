"""Human-readable report with a number, severity label and explanation for each finding."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.functions.text import format_template
from vigilake.reporting.guide import with_advice
from vigilake.reporting.summary import sort_findings, summarize
from vigilake.schemas import FINDING_COLUMNS
from vigilake.sources.tables import write_text

# Red, yellow and blue circle emoji.
_SEVERITY_ICONS = {"HIGH": "🔴", "MEDIUM": "🟡", "LOW": "🔵"}
_SEVERITY_LABELS = {
    severity: f"{icon} {severity:<6}" for severity, icon in _SEVERITY_ICONS.items()
}


def build_explained_listing(findings: DataFrame, guide: DataFrame) -> DataFrame:
    """Return findings in report order with their `position`, severity `label` and guide advice."""
    label = _severity_label().alias("label")
    entries = sort_findings(findings).select("position", label, *FINDING_COLUMNS)
    return with_advice(entries, guide, "why_dangerous", "real_world_fix")


def write_listing(listing: DataFrame, path: str) -> None:
    """Write the output of `build_explained_listing` as text files, ordered by file name."""
    header = _concat_lines(
        F.lit(
            f"Cloud security audit of {datetime.now(timezone.utc):%Y-%m-%d %H:%M:%S} UTC\n"
        ),
        format_template("Total findings: {total}"),
        *(
            format_template(f"  {label}  {{{severity}}}")
            for severity, label in _SEVERITY_LABELS.items()
        ),
        F.when(F.col("total") == 0, "\nNo findings: none of the rules fired."),
    )
    entry = _concat_lines(
        format_template("\n{position}. [{label}] {rule}"),
        format_template("   Subject: {resource_id}"),
        format_template("   Reason:  {reason}"),
        format_template("   Danger:  {why_dangerous}"),
        format_template("   Fix:     {real_world_fix}"),
    )
    write_text(summarize(listing).select(header).union(listing.select(entry)), path)


def _severity_label() -> Column:
    severity = F.col("severity")
    labels = [
        F.when(severity == name, label) for name, label in _SEVERITY_LABELS.items()
    ]
    return F.coalesce(*labels, severity)


def _concat_lines(*lines: Column) -> Column:
    """Concatenate `lines` with newlines, skipping nulls."""
    return F.concat_ws("\n", *lines)
