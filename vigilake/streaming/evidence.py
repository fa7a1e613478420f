"""Event history for re-evaluating windowed rules when late events arrive."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake.functions.calls import event_date, all_not_null
from vigilake.functions.times import DAY, MINUTE, interval_seconds, time_bucket_index
from vigilake.operators.joins import semi_join
from vigilake.sources.batch_tables import DatePartitionedTable
from vigilake.workspace import Checkpoint, SizedFrame, checkpoint


class EventStore:
    """A date-partitioned store for rules that correlate events by key within `window_seconds`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        window_seconds: int,
    ) -> None:
        self._events = DatePartitionedTable(spark, path, schema)
        self._keys = keys
        self._reach = window_seconds

    def add(self, batch_df: DataFrame, batch_id: int) -> tuple[Checkpoint, DataFrame]:
        """Append a batch and return its checkpoint along with related events from earlier batches.

        These include every event with the same key within the window of a new event, and may also
        include events outside the window.
        """
        new_events = checkpoint(batch_df, dates=F.collect_set(event_date()))
        timestamped_df = new_events.frame.where(all_not_null("event_time"))
        self._events.append(batch_id, timestamped_df)

        # Size the time buckets so that each event's window overlaps at most two of them.
        bucket_seconds = max(2 * self._reach, MINUTE)
        event_time = F.col("event_time")
        max_gap = interval_seconds(self._reach)
        bucket_ids = F.sequence(
            time_bucket_index(event_time - max_gap, bucket_seconds),
            time_bucket_index(event_time + max_gap, bucket_seconds),
        )
        join_keys_df = timestamped_df.select(
            *self._keys, F.explode(bucket_ids).alias("_slice")
        )
        history_df = self._events.read_dates(
            self._around(new_events.metrics["dates"]), before=batch_id
        )
        related_df = semi_join(
            history_df.withColumn(
                "_slice", time_bucket_index(event_time, bucket_seconds)
            ),
            SizedFrame(join_keys_df, 2 * new_events.size),
        )
        return new_events, related_df.drop("_slice")

    def _around(self, dates: Sequence[date]) -> set[date]:
        days = math.ceil(self._reach / DAY)
        ordinals = {
            day.toordinal() + offset
            for day in dates
            for offset in range(-days, days + 1)
        }
        return {
            date.fromordinal(day)
            for day in ordinals
            if 1 <= day <= date.max.toordinal()
        }
