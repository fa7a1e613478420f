"""Track when each resource finding was opened, resolved and reopened across an account's scans.

A link is a pair of an account's scans that are consecutive in time. A finding opens when it is
absent from a link's earlier scan and present in its later one. A new scan adds links, and a
late-arriving scan also removes the link between its neighbours. Merging a batch therefore only
compares the two endpoints of each added or removed link, regardless of the history's length.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake import schemas
from vigilake.detection.resource_rules import evaluate_resource_rules
from vigilake.functions.calls import has_specific_resource
from vigilake.functions.logic import sum_if
from vigilake.functions.times import to_micros
from vigilake.ingest.json_files import ingest_snapshots, explode_listings
from vigilake.operators.joins import semi_join, lookup_join
from vigilake.operators.timeline import with_running_totals
from vigilake.plans.batches import BatchJob
from vigilake.sources.batch_tables import BatchTable, UpsertTable
from vigilake.sources.quarantine import get_quarantine
from vigilake.workspace import checkpoint

_FINDING_KEY = ("account_id", "rule", "resource_id", "severity")
_OBSERVATIONS_SCHEMA = (
    f"{schemas.SNAPSHOT_SCHEMA}, rule string, resource_id string, severity string"
)
_HISTORY_SCHEMA = (
    "account_id bigint, rule string, resource_id string, severity string, "
    "first_seen timestamp_ntz, last_seen timestamp_ntz, times_opened bigint, "
    "resolved_at timestamp_ntz, file_id bigint"
)


class FindingsHistory(BatchJob):
    """Maintains `out`/history: one row per account, rule and resource flagged by any scan."""

    repeatable = True

    def __init__(self, spark: SparkSession, out: str) -> None:
        self.table = UpsertTable(spark, f"{out}/history", _HISTORY_SCHEMA, _FINDING_KEY)
        self._scans = BatchTable(spark, f"{out}/scans", schemas.SNAPSHOT_SCHEMA)
        self._sightings = BatchTable(spark, f"{out}/sightings", _OBSERVATIONS_SCHEMA)
        self._out = out

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        snapshots, _ = ingest_snapshots(batch, get_quarantine(self._out, batch_id))
        findings = evaluate_resource_rules(
            explode_listings(snapshots), keep=schemas.SNAPSHOT_COLUMNS
        )
        self._sightings.append(batch_id, findings.where(has_specific_resource()))
        self._scans.append(batch_id, snapshots)

        endpoints = checkpoint(
            _changed_link_ends(snapshots, self._scans.read(before=batch_id)),
            lowest_file=F.min("file_id"),
        )
        observations = self._sightings.read().where(
            F.col("file_id") >= endpoints.metrics["lowest_file"]
        )
        changes = _link_changes(
            lookup_join(observations, endpoints, ["account_id", "file_id"])
        )
        accounts = endpoints.select("account_id")
        existing = self.table.read(batch_id, only=lambda df: semi_join(df, accounts))
        self.table.upsert(batch_id, _apply_changes(existing, changes))

    def result(self) -> DataFrame:
        return self.table.read().drop("file_id")


def _changed_link_ends(new_scans: DataFrame, old_scans: DataFrame) -> DataFrame:
    """Return both endpoint scans of every added (`sign` 1) or removed (`sign` -1) link.

    `link` and `link_time` are the file ID and timestamp of the link's later scan.
    """
    scans = (
        new_scans.select(*schemas.SNAPSHOT_COLUMNS, F.lit(False).alias("is_old"))
        .union(old_scans.select(*schemas.SNAPSHOT_COLUMNS, F.lit(True)))
        .groupBy("account_id", "file_id", F.col("collected_at").alias("event_time"))
        .agg(F.bool_or("is_old").alias("is_old"))
    )
    is_old = F.col("is_old")
    scan = F.struct("event_time", "file_id")
    with_previous = with_running_totals(
        scans,
        ["account_id"],
        ties=["file_id"],
        previous=(F.max, scan),
        old_previous=(F.max, F.when(is_old, scan)),
    )

    def build_endpoint(sign: int, file_id_col: str) -> Column:
        return F.struct(
            F.lit(sign).alias("sign"),
            F.col(file_id_col).alias("file_id"),
            F.col("file_id").alias("link"),
            F.col("event_time").alias("link_time"),
        )

    added = [build_endpoint(1, "previous.file_id"), build_endpoint(1, "file_id")]
    removed = [
        F.when(is_old, build_endpoint(-1, "old_previous.file_id")),
        F.when(is_old, build_endpoint(-1, "file_id")),
    ]
    return (
        with_previous.where(
            ~is_old | ~F.col("previous").eqNullSafe(F.col("old_previous"))
        )
        .select("account_id", F.inline(F.array(*added, *removed)))
        .where(F.col("file_id").isNotNull())
    )


def _link_changes(observations: DataFrame) -> DataFrame:
    """Compute each link's change to the history of every finding observed at either endpoint."""
    is_later_scan = F.col("file_id") == F.col("link")
    observation = _latest_observation(
        "collected_at", F.when(~is_later_scan, F.col("link_time"))
    )
    return observations.groupBy(*_FINDING_KEY, "link", "sign").agg(
        F.bool_and(is_later_scan).alias("opens"),
        F.min("collected_at").alias("first_seen"),
        F.max(observation).alias("last"),
    )


def _apply_changes(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """Return updated history rows for the findings affected by `changes`."""
    existing = existing.withColumn(
        "last", _latest_observation("last_seen", F.col("resolved_at"))
    )
    times_opened = F.zeroifnull(F.sum("times_opened")) + sum_if(F.col("opens"), "sign")
    return (
        changes.unionByName(existing, allowMissingColumns=True)
        .groupBy(*_FINDING_KEY)
        .agg(
            F.count("link").alias("links"),
            F.min("first_seen").alias("first_seen"),
            F.max("last").alias("last"),
            times_opened.alias("times_opened"),
        )
        .where(F.col("links") > 0)
        .select("*", "last.*")
    )


def _latest_observation(time_col: str, next_scan_time: Column) -> Column:
    """Build a struct whose max selects the latest scan, breaking ties by the earliest next scan."""
    return F.struct(
        F.col(time_col).alias("last_seen"),
        "file_id",
        (-to_micros(next_scan_time)).alias("promptness"),
        next_scan_time.alias("resolved_at"),
    )
