"""Ingest raw JSON audit logs and inventory snapshots.

A file is malformed unless it is one complete JSON object. Malformed files are never partially
ingested: the whole file is quarantined so that it can be fetched again.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from vigilake import schemas
from vigilake.functions.documents import parse_document, split_document
from vigilake.ingest.records import (
    flatten_records,
    has_unreadable_time,
    unreadable_times,
)
from vigilake.ingest.resources import bucket_row, instance_row, role_row
from vigilake.operators.joins import semi_join
from vigilake.schemas import LOG_COLUMNS, SNAPSHOT_COLUMNS
from vigilake.sources.files import repartition_small_scan
from vigilake.sources.quarantine import Quarantine
from vigilake.workspace import checkpoint, staging

_ROW_BUILDERS_BY_SECTION = {
    "S3Buckets": bucket_row,
    "EC2Instances": instance_row,
    "IAMRoles": role_row,
}
# Parsing a larger body without chunking would use too much task memory.
_PARSED_WHOLE_BYTES = 32 << 20


@dataclass(frozen=True)
class IngestCounts:
    """File counts and record or resource counts for one ingestion run."""

    files_read: int
    files_broken: int
    items_read: int
    items_skipped: int = 0


def parse_audit_files(files: DataFrame) -> DataFrame:
    """Parse audit files into `flatten_records` rows with `file_id` and `position` in the file.

    A file without records produces one placeholder row with a null `position` and `kept` set to
    false. If the file is malformed, that row holds it in `broken_file`.
    """
    records = (
        _parse_documents(files, schemas.AUDIT_DOCUMENT_SCHEMA)
        .select("*", F.posexplode_outer("document.Records").alias("position", "record"))
        .withColumn("position", F.col("offset") + F.col("position"))
    )
    metadata_cols = ("file_id", "broken_file", "position")
    return flatten_records(records.select(*metadata_cols, "record.*"), *metadata_cols)


def parse_snapshots(files: DataFrame) -> DataFrame:
    """Parse inventory files into flat `resources` arrays, with malformed files in `broken_file`.

    A large file spans several rows, each with the number of preceding resources as its `offset`.
    """
    sections = [
        F.coalesce(F.transform(F.col("document")[section], to_row), F.array())
        for section, to_row in _ROW_BUILDERS_BY_SECTION.items()
    ]
    return _parse_documents(files, schemas.INVENTORY_DOCUMENT_SCHEMA).select(
        *SNAPSHOT_COLUMNS,
        "broken_file",
        "offset",
        F.concat(*sections).alias("resources")
    )


def get_malformed_files(parsed: DataFrame) -> DataFrame:
    """Return the original input rows of malformed audit files or snapshots."""
    return parsed.where(F.col("broken_file").isNotNull()).select("broken_file.*")


def get_valid_files(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("broken_file").isNull()).drop("broken_file")


def newest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return each account's latest snapshot by `collected_at`, then by highest `file_id`."""
    latest_file_id = F.max(F.struct("collected_at", "file_id"))["file_id"].alias(
        "file_id"
    )
    return semi_join(
        snapshots, checkpoint(snapshots.groupBy("account_id").agg(latest_file_id))
    )


def explode_listings(snapshots: DataFrame) -> DataFrame:
    """Return one row per resource, with its snapshot's columns and its `position` in the file."""
    # With a non-outer explode, Spark would reparse each file just to check for an empty array.
    return (
        snapshots.select(
            "*", F.posexplode_outer("resources").alias("position", "resource")
        )
        .where(F.col("position").isNotNull())
        .withColumn("position", F.col("offset") + F.col("position"))
        .select(*SNAPSHOT_COLUMNS, "resource.*", "position")
    )


@contextmanager
def ingest_log(
    files: DataFrame, quarantine: Quarantine
) -> Iterator[tuple[DataFrame, IngestCounts]]:
    """Parse audit files once, quarantining malformed files and rows with unparseable timestamps.

    Yields the flattened log, with `file_id` and `event_id` as leading columns, and the counts.
    The log is readable only inside the `with` block. Staged data is partitioned by outcome, so
    quarantine writes scan only the error partition.
    """
    position = F.col("position")
    is_user_call = F.col("kept")
    outcome = F.col("outcome")
    observation = Observation()
    parsed = parse_audit_files(files).observe(
        observation,
        F.count_if(F.zeroifnull(position) == 0).alias("files_read"),
        F.count("broken_file").alias("files_broken"),
        F.count(position).alias("items_read"),
        F.count_if(position.isNotNull() & ~is_user_call).alias("items_skipped"),
    )
    rows_to_stage = parsed.where(
        is_user_call | F.col("broken_file").isNotNull()
    ).withColumn(
        "outcome",
        F.when(~is_user_call | has_unreadable_time(), "trouble").otherwise("fine"),
    )
    with staging(files.sparkSession, "parsed-log") as path:
        rows_to_stage.write.parquet(path, partitionBy="outcome")
        staged = files.sparkSession.read.schema(rows_to_stage.schema).parquet(path)
        error_rows = staged.where(outcome == "trouble").drop("outcome")
        quarantine.put("broken_audit_files", get_malformed_files(error_rows))
        quarantine.put(
            "unreadable_times", unreadable_times(get_valid_files(error_rows))
        )
        quarantine.report("audit_files", **observation.get)
        log = staged.where(is_user_call).select("file_id", "event_id", *LOG_COLUMNS)
        yield log, IngestCounts(**observation.get)


def ingest_snapshots(
    files: DataFrame, quarantine: Quarantine
) -> tuple[DataFrame, IngestCounts]:
    """Parse inventory files once and quarantine the malformed ones.

    Returns the valid snapshots, in the format produced by `parse_snapshots`, and the counts.
    """
    parsed = checkpoint(
        parse_snapshots(files),
        files_read=F.count_if(F.col("offset") == 0),
        files_broken=F.count("broken_file"),
        items_read=F.zeroifnull(F.sum(F.size("resources"))),
    )
    quarantine.put("broken_resource_files", get_malformed_files(parsed.frame))
    quarantine.report("resource_files", **parsed.metrics)
    return get_valid_files(parsed.frame), IngestCounts(**parsed.metrics)


def _parse_documents(files: DataFrame, schema: str) -> DataFrame:
    """Add `document` and `offset` columns, and set `broken_file` for malformed files.

    Files that are too large or that Spark's parser rejects fall back to chunked parsing.
    """
    # JSON allows duplicate keys (the last value wins). Spark supports this only via this config.
    files.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    body, document = F.col("body"), F.col("document")
    natively_parsed = F.when(
        F.octet_length(body) <= _PARSED_WHOLE_BYTES, parse_document(body, schema)
    )
    return (
        repartition_small_scan(files)
        .withColumn("document", natively_parsed)
        .withColumn("refused", F.when(document.isNull(), F.struct(*files.columns)))
        .withColumn("pieces", split_document(F.col("refused.body"), schema))
        .withColumn("broken_file", F.when(F.col("pieces").isNull(), F.col("refused")))
        .withColumn("piece", F.explode_outer("pieces"))
        .withColumn("document", F.coalesce("piece.document", document))
        .withColumn("offset", F.zeroifnull("piece.offset"))
    )
