"""Upsert account snapshots, which may arrive out of order, into a single current inventory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake import schemas
from vigilake.functions.calls import has_specific_resource
from vigilake.ingest.json_files import ingest_snapshots, explode_listings
from vigilake.operators.joins import semi_join, lookup_join
from vigilake.plans.batches import BatchJob
from vigilake.sources.batch_tables import UpsertTable
from vigilake.sources.quarantine import get_quarantine
from vigilake.workspace import Checkpoint, checkpoint

_RESOURCE_KEY = ("account_id", "resource_type", "resource_id")
_INVENTORY_SCHEMA = (
    f"account_id bigint, {schemas.RESOURCE_SCHEMA}, first_seen timestamp_ntz, last_seen timestamp_ntz, "
    "is_present boolean, file_id bigint"
)


class SnapshotIndex:
    """Tracks the latest valid snapshot file for each account."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._newest = UpsertTable(spark, path, schemas.SNAPSHOT_SCHEMA, ["account_id"])

    def advance(self, snapshots: DataFrame, batch_id: int) -> Checkpoint:
        """Index a batch and return the latest file for each of its accounts, with an `is_new` flag."""
        incoming = snapshots.select(
            *schemas.SNAPSHOT_COLUMNS, F.lit(True).alias("is_new")
        )
        existing = self._newest.read(before=batch_id).withColumn("is_new", F.lit(False))
        latest_snapshots = checkpoint(
            incoming.unionByName(existing)
            .groupBy("account_id")
            .agg(
                F.max(F.struct("collected_at", "file_id", "is_new")).alias("newest"),
                F.bool_or("is_new").alias("arrived"),
            )
            .where("arrived")
            .select("account_id", "newest.*")
        )
        self._newest.upsert(batch_id, latest_snapshots.frame)
        return latest_snapshots


class InventoryLoad(BatchJob):
    """Maintains `out`/inventory: the last known settings of every resource ever listed.

    Resources missing from their account's latest snapshot are soft-deleted (`is_present` false).
    """

    repeatable = True

    def __init__(self, spark: SparkSession, out: str) -> None:
        self.table = UpsertTable(
            spark, f"{out}/inventory", _INVENTORY_SCHEMA, _RESOURCE_KEY
        )
        self._index = SnapshotIndex(spark, f"{out}/newest_snapshots")
        self._out = out

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        snapshots, _ = ingest_snapshots(batch, get_quarantine(self._out, batch_id))
        latest_snapshots = self._index.advance(snapshots, batch_id)
        accounts = latest_snapshots.select("account_id")
        existing = self.table.read(batch_id, only=lambda df: semi_join(df, accounts))
        timestamp_cols = dict.fromkeys(
            ["first_seen", "last_seen"], F.col("collected_at")
        )
        version = F.struct("last_seen", "file_id", "position", *schemas.SETTING_COLUMNS)
        merged = (
            explode_listings(snapshots)
            .where(has_specific_resource())
            .withColumns(timestamp_cols)
            .unionByName(existing, allowMissingColumns=True)
            .groupBy(*_RESOURCE_KEY)
            .agg(
                F.min("first_seen").alias("first_seen"), F.max(version).alias("latest")
            )
            .select(*_RESOURCE_KEY, "first_seen", "latest.*")
        )
        latest_files = latest_snapshots.select("account_id", newest_file_id="file_id")
        updates = lookup_join(merged, latest_files, ["account_id"]).withColumn(
            "is_present", F.col("file_id") == F.col("newest_file_id")
        )
        self.table.upsert(batch_id, updates)

    def result(self) -> DataFrame:
        return self.table.read().drop("file_id")
