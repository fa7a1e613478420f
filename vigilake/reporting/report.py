"""Read and write the JSON report.

A report is a directory. `findings` holds one JSON object per line, in report order across its
part files, and `summary` holds one object with `generated_at` and the counts.
"""

import logging
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vigilake import schemas
from vigilake.detection.catalog import SEVERITIES
from vigilake.operators.ordering import with_row_number, sort_evenly
from vigilake.reporting.summary import report_order, summary_counts
from vigilake.sources import folders
from vigilake.sources.tables import write_text
from vigilake.workspace import materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Report:
    """Findings and a single-row `summary` of `generated_at`, `total`, `HIGH`, `MEDIUM` and `LOW`."""

    summary: DataFrame
    findings: DataFrame


def store_report(findings: DataFrame, path: str, is_sorted: bool = False) -> Report:
    """Overwrite the report at `path` with `findings` and return the stored report.

    Summary counts are observed during the write, so they match the written rows exactly. Any
    existing summary is cleared first, so an interrupted run leaves no readable report rather
    than an inconsistent one.
    """
    spark = findings.sparkSession
    findings_path = folders.validate_overwrite_path(spark, f"{path}/findings")
    summary_path = folders.validate_overwrite_path(spark, f"{path}/summary")
    if _has_summary(spark, path):
        spark.range(0).write.json(summary_path, mode="overwrite")
    observation = Observation()
    ordered = findings.select(*schemas.FINDING_COLUMNS)
    if not is_sorted:
        ordered = sort_evenly(materialize(ordered), report_order())
    ordered.observe(observation, *summary_counts()).write.json(
        findings_path, mode="overwrite"
    )
    counts = observation.get
    summary = spark.range(1, numPartitions=1).select(
        F.lit(datetime.now(timezone.utc).isoformat()).alias("generated_at"),
        F.struct(*(F.lit(count).alias(name) for name, count in counts.items())).alias(
            "summary"
        ),
    )
    summary.write.json(summary_path, mode="overwrite")
    logger.info("Stored the report at %s: %s", path, counts)
    return read_report(spark, path)


def read_report(spark: SparkSession, path: str) -> Report:
    """Read a report directory, or a single JSON document containing the summary and findings."""
    if folders.is_file(spark, path):
        raw = spark.read.json(
            path, schemas.REPORT_DOCUMENT_SCHEMA, multiLine=True, mode="FAILFAST"
        )
        findings = raw.select(F.inline("findings"))
    elif _has_summary(spark, path):
        raw = spark.read.json(
            f"{path}/summary", schemas.REPORT_SUMMARY_SCHEMA, mode="FAILFAST"
        )
        findings = spark.read.json(
            f"{path}/findings", schemas.FINDING_SCHEMA, mode="FAILFAST"
        )
    else:
        raise FileNotFoundError(f"There is no report at {path}. Run the audit first.")
    generated_at = F.coalesce("generated_at", F.lit(schemas.UNKNOWN)).alias(
        "generated_at"
    )
    return Report(raw.select(generated_at, "summary.*"), findings)


def document_lines(report: Report) -> DataFrame:
    """Serialize the report as one JSON document, split into rows of `line` number and `text`."""
    header = F.to_json(
        F.struct("generated_at", F.struct("total", *SEVERITIES).alias("summary"))
    )
    first_line = F.concat(F.regexp_replace(header, r"\}$", ""), F.lit(',"findings":['))
    separator = F.when(F.col("line") > 1, ",").otherwise("")
    entry = F.concat(separator, F.to_json(F.struct(*schemas.FINDING_COLUMNS)))
    return (
        with_row_number(report.findings, report_order(), "line")
        .select("line", entry.alias("text"))
        .union(report.summary.select(F.lit(0), first_line))
        .union(report.summary.select(F.col("total") + 1, F.lit("]}")))
    )


def export_document(report: Report, path: str) -> DataFrame:
    """Write and return the `document_lines`, for consumers that need a single-file report.

    Concatenating the part files at `path` in file name order produces that file.
    """
    lines = document_lines(report)
    write_text(lines.orderBy("line").select("text"), path)
    return lines


def reconcile_counts(report: Report) -> DataFrame:
    """Return the stored summary with `stored_findings`, the actual row count of the findings."""
    combined = report.summary.unionByName(
        report.findings.select(F.lit(1).alias("finding")), allowMissingColumns=True
    )
    return combined.agg(
        *(F.max(name).alias(name.lower()) for name in report.summary.columns),
        F.count("finding").alias("stored_findings"),
    )


def _has_summary(spark: SparkSession, path: str) -> bool:
    return (
        folders.exists(spark, f"{path}/summary")
        and folders.size(spark, f"{path}/summary") > 0
    )
