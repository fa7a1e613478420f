"""Streaming jobs that maintain the access log, failure counts and sessions from audit events."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigilake import schemas
from vigilake.functions.calls import event_date, failed, is_login, all_not_null
from vigilake.functions.logic import is_true
from vigilake.functions.times import MINUTE, interval_seconds, time_bucket_start
from vigilake.ingest.json_files import ingest_log
from vigilake.ingest.records import LATE_AFTER_SECONDS, is_late
from vigilake.investigations import sessions
from vigilake.operators.joins import semi_join, prefilter_by_keys
from vigilake.plans.batches import BatchJob
from vigilake.plans.log_load import DELIVERY_SCHEMA, DeliveryLedger, flatten_deliveries
from vigilake.sources.batch_tables import DatePartitionedTable, UpsertTable
from vigilake.sources.quarantine import get_quarantine
from vigilake.workspace import checkpoint, materialize


class AuditIngestJob(BatchJob):
    """Append deduplicated events from JSON audit files to `out`/access_log.

    A record is a duplicate if its event ID and all log columns match another's. Duplicates share
    an event date, so only the batch's date partitions are scanned. Records with a null event ID
    are never deduplicated.
    """

    def __init__(self, spark: SparkSession, out: str) -> None:
        schema = f"event_id string, {schemas.ACCESS_LOG_SCHEMA}"
        self.table = DatePartitionedTable(spark, f"{out}/access_log", schema)
        self._out = out

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        with ingest_log(batch_df, get_quarantine(self._out, batch_id)) as (log_df, _):
            self.table.append(
                batch_id, self._unseen(log_df.select(*self.table.columns), batch_id)
            )

    def _unseen(self, log_df: DataFrame, batch_id: int) -> DataFrame:
        events = checkpoint(
            log_df.where(all_not_null("event_id")).distinct(),
            dates=F.collect_set(event_date()),
        )
        partitions_df = self.table.read_dates(
            [*events.metrics["dates"], None], before=batch_id
        )
        existing_df = prefilter_by_keys(partitions_df, events.select("event_id"))
        join_cond = [
            events.frame[name].eqNullSafe(existing_df[name])
            for name in self.table.columns
        ]
        return events.frame.join(existing_df, join_cond, "anti").union(
            log_df.where(~all_not_null("event_id"))
        )


class FailureMonitor(BatchJob):
    """Maintain call and failure counts per time window in `out`/counts.

    Only the first delivery of each event is counted. Late events and events without a timestamp
    go to `out`/set_aside. Lateness is based on each event's own delivery time, so it does not
    depend on micro-batch boundaries.
    """

    repeatable = True

    def __init__(
        self,
        spark: SparkSession,
        out: str,
        window_seconds: int = 5 * MINUTE,
        late_after_seconds: int = LATE_AFTER_SECONDS,
    ) -> None:
        counts_schema = "window_start timestamp_ntz, calls bigint, failures bigint, failed_logins bigint"
        events_schema = f"{DELIVERY_SCHEMA}, {schemas.ACCESS_LOG_SCHEMA}"
        self.table = UpsertTable(
            spark, f"{out}/counts", counts_schema, ["window_start"]
        )
        self.set_aside = UpsertTable(
            spark, f"{out}/set_aside", events_schema, ["event_id"]
        )
        self._ledger = DeliveryLedger(
            spark, f"{out}/delivered_ids", f"{DELIVERY_SCHEMA}, {counts_schema}"
        )
        self._window = window_seconds
        self._late_after = late_after_seconds

    def prepare(self, df: DataFrame) -> DataFrame:
        return flatten_deliveries(df)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        on_time = F.col("kept") & is_true(~is_late(self._late_after))
        flags = {
            "calls": F.lit(True),
            "failures": failed(),
            "failed_logins": failed() & is_login(),
        }
        flagged_df = batch_df.withColumns(
            {
                "window_start": F.when(
                    on_time, time_bucket_start(F.col("event_time"), self._window)
                ),
                **{name: is_true(flag).cast("long") for name, flag in flags.items()},
            }
        )
        events_df, superseded_df = self._ledger.record(flagged_df, batch_id)
        self.set_aside.upsert(
            batch_id, events_df.where(F.col("kept") & ~on_time), remove=superseded_df
        )

        def to_deltas(df: DataFrame, sign: int) -> DataFrame:
            delta_cols = [(F.col(name) * sign).alias(name) for name in flags]
            return df.where(all_not_null("window_start")).select(
                "window_start", *delta_cols, F.lit(True)
            )

        sum_exprs = [F.sum(name).alias(name) for name in flags]
        counts_df = (
            self.table.read(before=batch_id)
            .withColumn("changed", F.lit(False))
            .union(to_deltas(events_df, 1))
            .union(to_deltas(superseded_df, -1))
            .groupBy("window_start")
            .agg(*sum_exprs, F.bool_or("changed").alias("changed"))
        )
        self.table.upsert(batch_id, counts_df.where("changed"))

    def result(self) -> DataFrame:
        return self.table.read().where(F.col("calls") > 0)


class SessionizationJob(BatchJob):
    """Maintain user sessions in `out`/sessions. A late event may extend a session or merge two.

    Sessions with fewer than `least_calls` calls are excluded from the result, but are still
    stored because later events may extend them.
    """

    def __init__(
        self,
        spark: SparkSession,
        out: str,
        gap_seconds: int = sessions.GAP_SECONDS,
        least_calls: int = sessions.MIN_BUSY_SESSION_CALLS,
    ) -> None:
        schema = f"{sessions.SESSION_SCHEMA}, end_date date"
        self.table = UpsertTable(
            spark, f"{out}/sessions", schema, ["user_name", "session_start"]
        )
        self._gap = gap_seconds
        self._least_calls = least_calls

    def prepare(self, df: DataFrame) -> DataFrame:
        valid_df = df.where(all_not_null("user_name", "event_time"))
        return valid_df.select("user_name", "event_time", "status")

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        cutoff_date = (F.min("session_start") - interval_seconds(self._gap)).cast(
            "date"
        )
        partial_sessions = checkpoint(
            sessions.pieces(batch_df, self._gap), horizon=cutoff_date
        )
        # A session's end never decreases, so this filter cannot drop its latest version while
        # keeping an older one.
        in_lookback = F.col("end_date") >= partial_sessions.metrics["horizon"]
        users = partial_sessions.select("user_name")
        existing_df = self.table.read(
            batch_id, lambda df: semi_join(df.where(in_lookback), users)
        )
        combined_df = partial_sessions.frame.withColumn(
            "is_new", F.lit(True)
        ).unionByName(
            existing_df.withColumn("is_new", F.lit(False)), allowMissingColumns=True
        )
        has_new_events = F.bool_or("is_new").over(
            Window.partitionBy("user_name", "chain")
        )
        changed_df = materialize(
            sessions.chain(combined_df, self._gap)
            .withColumn("grown", has_new_events)
            .where("grown")
        )
        merged_df = sessions.aggregate_sessions(changed_df).withColumn(
            "end_date", F.col("session_end").cast("date")
        )
        self.table.upsert(
            batch_id, merged_df, remove=changed_df.where(~F.col("is_new"))
        )

    def result(self) -> DataFrame:
        return (
            self.table.read()
            .where(F.col("calls") >= self._least_calls)
            .drop("end_date")
        )
