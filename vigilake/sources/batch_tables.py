"""Parquet tables with exactly-once writes, keyed by batch ID.

Each batch is written to its own partitions (`.../batch=N`) and committed by adding a marker to
`_done`. Readers therefore never see a partial batch, an interrupted batch is overwritten on retry,
and a committed batch is skipped on replay. Each table supports only one writer at a time.
"""

from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vigilake.functions.calls import event_date
from vigilake.sources import folders

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_FULL_SNAPSHOT_MARKER = ".whole"


class BatchTable:
    """An append-only table written one batch at a time."""

    _bookkeeping = "batch bigint"

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.columns = StructType.fromDDL(schema).names
        self._schema = f"{schema}, {self._bookkeeping}"
        self._done = f"{path}/_done"
        self._known_markers: set[str] = set()

    def batches(self, before: int | None = None) -> list[int]:
        """Return committed batch IDs in ascending order, optionally only those below `before`."""
        batch_ids = sorted(
            int(marker.removesuffix(_FULL_SNAPSHOT_MARKER))
            for marker in self._markers()
        )
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def append(self, batch_id: int, df: DataFrame) -> None:
        self._commit(batch_id, df.select(*self.columns))

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, optionally only those with an ID below `before`."""
        return self._scan(self.batches(before), [self.path]).select(*self.columns)

    def size(self, batch_id: int) -> int:
        """Return the size of a batch in bytes."""
        return folders.size(self.spark, self._folder(batch_id))

    def _markers(self) -> set[str]:
        # Markers are append-only, so the cache is valid as long as the count is unchanged.
        if folders.count_entries(self.spark, self._done) != len(self._known_markers):
            self._known_markers = set(folders.list_entries(self.spark, self._done))
        return self._known_markers

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"

    def _commit(self, batch_id: int, df: DataFrame, marker_suffix: str = "") -> None:
        committed_ids = self.batches()
        if batch_id in committed_ids:
            return
        if committed_ids and batch_id < committed_ids[-1]:
            raise ValueError(
                f"Batch {batch_id} cannot follow batch {committed_ids[-1]} in {self.path}."
            )
        self._begin(batch_id, committed_ids)
        self._write(batch_id, df)
        folders.touch(self.spark, f"{self._done}/{batch_id}{marker_suffix}")
        self._known_markers.add(f"{batch_id}{marker_suffix}")

    def _begin(self, batch_id: int, committed_ids: Sequence[int]) -> None:
        """Mark a batch as started, failing if an interrupted batch must be retried first.

        This lets readers filter on a range of batch IDs without picking up uncommitted data.
        """
        marker_path = f"{self.path}/_begun"
        last_id = (
            folders.read_file(self.spark, marker_path)
            if folders.exists(self.spark, marker_path)
            else ""
        )
        if last_id and int(last_id) not in (batch_id, *committed_ids[-1:]):
            raise ValueError(
                f"Batch {last_id} in {self.path} was cut short and must come first."
            )
        if last_id != str(batch_id):
            folders.write_file(self.spark, marker_path, str(batch_id))

    def _write(self, batch_id: int, df: DataFrame) -> None:
        df.write.parquet(self._folder(batch_id), mode="overwrite")

    def _scan(self, batch_ids: Sequence[int], paths: Sequence[str]) -> DataFrame:
        if not batch_ids or not paths:
            empty_array = F.array().cast(f"array<struct<{self._schema}>>")
            return self.spark.range(1).select(F.inline(empty_array)).where("false")
        df = (
            self.spark.read.schema(self._schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )
        return df.where(F.col("batch").between(batch_ids[0], batch_ids[-1]))


class DatePartitionedTable(BatchTable):
    """A batch table partitioned by event date, so late rows land in the correct partition."""

    _bookkeeping = "event_date date, batch bigint"

    def read_dates(
        self, dates: Collection[date | None], before: int | None = None
    ) -> DataFrame:
        """Like `read`, but scan only the `dates` partitions. None selects the null partition."""
        requested = {f"event_date={day or _NULL_PARTITION}" for day in dates}
        partitions = sorted(
            requested.intersection(folders.list_entries(self.spark, self.path))
        )
        paths = [f"{self.path}/{partition}" for partition in partitions]
        return self._scan(self.batches(before), paths).select(*self.columns)

    def _write(self, batch_id: int, df: DataFrame) -> None:
        (
            df.select("*", event_date(), F.lit(batch_id).alias("batch"))
            .hint("rebalance", "event_date")
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(self.path, mode="overwrite", partitionBy=["event_date", "batch"])
        )


class UpsertTable(BatchTable):
    """A merge-on-read batch table with one current row per key.

    Each batch stores only changed rows, and reads resolve the latest version of each key. Once at
    least `compact_after` batches have accumulated and the deltas are at least as large as the base,
    the table is compacted into a full snapshot and older batches are no longer read. Files are
    sorted by key, so a filter on the first key column skips most of each file.
    """

    _bookkeeping = "_removed boolean, batch bigint"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_after: int = 16,
    ) -> None:
        super().__init__(spark, path, schema)
        self._keys = keys
        self._compact_after = compact_after

    def append(self, batch_id: int, df: DataFrame) -> None:
        self.upsert(batch_id, df)

    def upsert(
        self, batch_id: int, df: DataFrame, remove: DataFrame | None = None
    ) -> None:
        """Delete the keys in `remove`, then upsert the rows of `df`."""
        changes_df = df.select(*self.columns, F.lit(False).alias("_removed"))
        if remove is not None:
            common_cols = [name for name in self.columns if name in remove.columns]
            tombstones_df = remove.select(*common_cols, F.lit(True).alias("_removed"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        active_ids = self._live(batch_id)
        if self._worth_compacting(active_ids):
            versions_df = self._versions(active_ids).union(
                changes_df.withColumn("batch", F.lit(batch_id))
            )
            self._commit(batch_id, self._latest(versions_df), _FULL_SNAPSHOT_MARKER)
        else:
            self._commit(batch_id, changes_df)

    def read(
        self,
        before: int | None = None,
        only: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the current row per key, optionally using only batch IDs below `before`.

        `only` filters to the keys of interest before the shuffle that resolves the latest versions.
        """
        active_ids = self._live(before)
        versions_df = (
            only(self._versions(active_ids))
            if only and active_ids
            else self._versions(active_ids)
        )
        current_df = (
            self._latest(versions_df)
            if len(active_ids) > 1
            else versions_df.where("NOT _removed")
        )
        return current_df.select(*self.columns)

    def _write(self, batch_id: int, df: DataFrame) -> None:
        super()._write(batch_id, df.sortWithinPartitions(*self._keys))

    def _live(self, before: int | None) -> list[int]:
        """Return the committed batch IDs from the latest full snapshot onward."""
        batch_ids = self.batches(before)
        markers = self._markers()
        snapshot_indices = [
            i
            for i, batch_id in enumerate(batch_ids)
            if f"{batch_id}{_FULL_SNAPSHOT_MARKER}" in markers
        ]
        return batch_ids[max(snapshot_indices, default=0) :]

    def _versions(self, batch_ids: Sequence[int]) -> DataFrame:
        return self._scan(batch_ids, [self._folder(batch_id) for batch_id in batch_ids])

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        version_order = F.struct("batch", ~F.col("_removed"))
        latest = F.max_by(F.struct(*self.columns, "_removed"), version_order).alias(
            "latest"
        )
        return (
            versions_df.groupBy(*self._keys)
            .agg(latest)
            .select("latest.*")
            .where("NOT _removed")
        )

    def _worth_compacting(self, active_ids: Sequence[int]) -> bool:
        if len(active_ids) < self._compact_after:
            return False
        base_size, *delta_sizes = map(self.size, active_ids)
        return sum(delta_sizes) >= base_size
