"""Streaming detection rules. Each keeps `out`/findings equal to a batch run on all input so far."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake import schemas
from vigilake.detection import activity_rules
from vigilake.detection.catalog import DEFAULT_THRESHOLDS, Thresholds
from vigilake.detection.resource_rules import evaluate_resource_rules
from vigilake.functions.logic import any_true
from vigilake.functions.times import MINUTE
from vigilake.ingest.json_files import (
    ingest_snapshots,
    explode_listings,
    newest_snapshots,
)
from vigilake.operators.joins import semi_join
from vigilake.plans.batches import BatchJob
from vigilake.plans.inventory_load import SnapshotIndex
from vigilake.sources.batch_tables import UpsertTable
from vigilake.sources.quarantine import get_quarantine
from vigilake.streaming.evidence import EventStore


class BruteForceMonitor(BatchJob):
    """Emit a finding in the batch that completes a failure burst and keep its count up to date.

    Every user with at least one failure has a row; `finding` is null until a burst is detected.
    """

    def __init__(
        self, spark: SparkSession, out: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
    ) -> None:
        schema = f"user_name string, failures bigint, finding struct<{schemas.FINDING_SCHEMA}>"
        self.table = UpsertTable(spark, f"{out}/findings", schema, ["user_name"])
        self._failures = EventStore(
            spark,
            f"{out}/failures",
            "user_name string, event_time timestamp_ntz",
            ["user_name"],
            thresholds.failure_minutes * MINUTE,
        )
        self._thresholds = thresholds

    def prepare(self, df: DataFrame) -> DataFrame:
        return activity_rules.filter_user_failures(df).select("user_name", "event_time")

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        new_failures, history_df = self._failures.add(batch_df, batch_id)
        users = new_failures.select("user_name")
        existing_df = self.table.read(batch_id, only=lambda df: semi_join(df, users))
        bursts_df = activity_rules.aggregate_failures(
            new_failures.frame.unionByName(history_df), self._thresholds
        )
        totals_df = (
            existing_df.select(
                "user_name", "failures", F.col("finding").isNotNull().alias("has_burst")
            )
            .union(new_failures.frame.select("user_name", F.lit(1), F.lit(False)))
            .union(bursts_df.select("user_name", F.lit(0), "has_burst"))
            .groupBy("user_name")
            .agg(
                F.sum("failures").alias("failures"),
                any_true(F.col("has_burst")).alias("flagged"),
            )
        )
        finding = F.struct(*activity_rules.brute_force_finding(self._thresholds))
        self.table.upsert(
            batch_id, totals_df.withColumn("finding", F.when(F.col("flagged"), finding))
        )

    def result(self) -> DataFrame:
        return self.table.read().where(F.col("finding").isNotNull()).select("finding.*")


class SuspiciousIpMonitor(BatchJob):
    """Track each user's earliest suspicious window by event time, regardless of arrival order."""

    def __init__(
        self, spark: SparkSession, out: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
    ) -> None:
        schema = f"user_name string, window_start timestamp_ntz, addresses int, {schemas.FINDING_SCHEMA}"
        self.table = UpsertTable(spark, f"{out}/findings", schema, ["user_name"])
        self._logins = EventStore(
            spark,
            f"{out}/logins",
            "user_name string, ip_address string, event_time timestamp_ntz",
            ["user_name"],
            thresholds.address_minutes * MINUTE,
        )
        self._thresholds = thresholds

    def prepare(self, df: DataFrame) -> DataFrame:
        return activity_rules.logins(df).select("user_name", "ip_address", "event_time")

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        new_logins, history_df = self._logins.add(batch_df, batch_id)
        users = new_logins.select("user_name")
        existing_df = self.table.read(batch_id, only=lambda df: semi_join(df, users))
        attempts_df = new_logins.frame.unionByName(history_df)
        findings_df = activity_rules.collect_window_addresses(
            attempts_df, self._thresholds
        ).select(
            "user_name",
            "window_start",
            "addresses",
            *activity_rules.suspicious_ip_finding(self._thresholds),
        )
        # New logins can only move a finding to an earlier window or add addresses to the same one.
        sort_key = F.struct("window_start", -F.col("addresses"))
        earliest_finding = F.min_by(F.struct(*findings_df.columns), sort_key).alias(
            "best"
        )
        updates_df = (
            findings_df.unionByName(existing_df)
            .groupBy("user_name")
            .agg(earliest_finding)
            .select("best.*")
        )
        self.table.upsert(batch_id, updates_df)

    def result(self) -> DataFrame:
        return self.table.read().select(*schemas.FINDING_COLUMNS)


class AdminOveruseWatch(BatchJob):
    """Maintain one finding for each date on which admin usage breaches the threshold.

    Requires streaming input because the counts live in the state store. The state is a single
    count per calendar date, so it needs no watermark and only a few partitions.
    """

    state_partitions = 4

    def __init__(
        self, spark: SparkSession, out: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
    ) -> None:
        schema = f"event_date date, calls bigint, {schemas.FINDING_SCHEMA}"
        self.table = UpsertTable(spark, f"{out}/findings", schema, ["event_date"])
        self._thresholds = thresholds

    def prepare(self, df: DataFrame) -> DataFrame:
        return activity_rules.admin_calls(df).select("user_name", "event_time")

    def accumulate(self, stream_df: DataFrame) -> DataFrame:
        overuse_dates_df = activity_rules.find_admin_overuse_dates(
            stream_df, self._thresholds
        )
        return overuse_dates_df.select("*", *activity_rules.admin_overuse_finding())

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if "calls" not in batch_df.columns:
            raise ValueError(
                "AdminOveruseWatch needs a stream; use admin_overuse on a table."
            )
        if batch_id in self.table.batches():
            # The batch is already committed, but must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()
        super().apply(batch_df, batch_id)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_id, batch_df)


class OpenFindingsMonitor(BatchJob):
    """Maintain the resource findings for each account's latest valid snapshot."""

    repeatable = True

    def __init__(self, spark: SparkSession, out: str) -> None:
        schema = f"account_id bigint, collected_at timestamp_ntz, position int, {schemas.FINDING_SCHEMA}"
        key_cols = ["account_id", "position", "rule"]
        self.table = UpsertTable(spark, f"{out}/findings", schema, key_cols)
        self._index = SnapshotIndex(spark, f"{out}/newest_snapshots")
        self._out = out

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        snapshots_df, _ = ingest_snapshots(
            batch_df, get_quarantine(self._out, batch_id)
        )
        index_updates = self._index.advance(snapshots_df, batch_id).where("is_new")
        latest_df = newest_snapshots(
            semi_join(snapshots_df, index_updates.select("file_id"))
        )
        accounts = index_updates.select("account_id")
        self.table.upsert(
            batch_id,
            evaluate_resource_rules(
                explode_listings(latest_df),
                keep=["account_id", "collected_at", "position"],
            ),
            remove=self.table.read(batch_id, only=lambda df: semi_join(df, accounts)),
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("position")
