"""Incrementally load audit record deliveries into a log table, deduplicated by event ID."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake import schemas
from vigilake.ingest.records import flatten_records
from vigilake.operators.joins import FILTER_CAPACITY, lookup_join, prefilter_by_keys
from vigilake.plans.batches import BatchJob
from vigilake.sources.batch_tables import BatchTable, DatePartitionedTable, UpsertTable
from vigilake.workspace import Checkpoint, checkpoint, materialize

DELIVERY_SCHEMA = "event_id string, delivered_at timestamp_ntz"

_BUCKETS = 1 << 20


class DeliveryLedger:
    """Tracks the earliest known delivery of each event, sorted by a hash bucket of the event ID.

    The ledger is separate from the log because a redelivery of any age must be detected, even if
    its content differs or its first delivery was skipped. `schema` defines the columns to store.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str = DELIVERY_SCHEMA
    ) -> None:
        self._earliest = UpsertTable(
            spark, path, f"bucket long, {schema}", ["bucket", "event_id"]
        )

    def record(
        self, deliveries: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Upsert a batch. Return its deliveries that are now the earliest for their events, and
        the existing rows they supersede. Rows are superseded only if batches arrive out of order.
        """
        earliest = F.min_by(F.struct(*deliveries.columns), "delivered_at").alias(
            "earliest"
        )
        bucket = F.pmod(F.xxhash64("event_id"), F.lit(_BUCKETS)).alias("bucket")
        events = checkpoint(
            deliveries.groupBy("event_id").agg(earliest).select("earliest.*", bucket),
            events=F.count("*"),
        )
        existing = self._earliest.read(
            batch_id, only=lambda rows: _prefilter_ledger(rows, events)
        )
        existing_by_id = existing.select(
            "event_id", F.struct(*existing.columns).alias("rival")
        )
        updates = lookup_join(events.frame, existing_by_id, ["event_id"], "left").where(
            "rival IS NULL OR delivered_at < rival.delivered_at"
        )
        self._earliest.upsert(batch_id, updates)
        return updates.drop("rival"), updates.where("rival IS NOT NULL").select(
            "rival.*"
        )


def _prefilter_ledger(ledger: DataFrame, events: Checkpoint) -> DataFrame:
    """Filter `ledger` to rows that may match `events`, without shuffling the other rows.

    A batch with too many IDs for a single filter is processed one bucket range at a time.
    """
    event_keys = events.select("bucket", "event_id")
    num_passes = events.metrics["events"] // FILTER_CAPACITY + 1
    if num_passes == 1:
        return prefilter_by_keys(ledger, event_keys)
    range_size = -(-_BUCKETS // num_passes)
    predicates = [
        F.col("bucket").between(start, start + range_size - 1)
        for start in range(0, _BUCKETS, range_size)
    ]
    chunks = [
        materialize(
            prefilter_by_keys(ledger.where(in_range), event_keys.where(in_range))
        )
        for in_range in predicates
    ]
    return reduce(DataFrame.union, chunks)


def flatten_deliveries(records: DataFrame) -> DataFrame:
    """Flatten raw records, including `event_id`, `delivered_at` and the `kept` flag."""
    return flatten_records(records, "delivered_at").drop("raw_time")


class LogLoad(BatchJob):
    """Maintains `out`/access_log, partitioned by event date: each event's first delivery, if `kept`.

    If an earlier delivery arrives late, the superseded row gets a tombstone in `out`/displaced.
    """

    repeatable = True

    def __init__(self, spark: SparkSession, out: str) -> None:
        self.table = DatePartitionedTable(
            spark,
            f"{out}/access_log",
            f"{DELIVERY_SCHEMA}, {schemas.ACCESS_LOG_SCHEMA}",
        )
        self._displaced = BatchTable(spark, f"{out}/displaced", DELIVERY_SCHEMA)
        self._ledger = DeliveryLedger(spark, f"{out}/delivered_ids")

    def prepare(self, rows: DataFrame) -> DataFrame:
        return flatten_deliveries(rows)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        earliest, superseded = self._ledger.record(batch, batch_id)
        self._displaced.append(batch_id, superseded)
        self.table.append(batch_id, earliest.where("kept"))

    def result(self) -> DataFrame:
        tombstones = self._displaced.read(before=self.table.next_batch())
        return lookup_join(self.table.read(), tombstones, tombstones.columns, "anti")
