"""Alerts on individual API calls and pairs of calls. Each is written once to `out`/alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake.functions.calls import (
    action_in,
    has_specific_resource,
    succeeded,
    is_attributed_change,
)
from vigilake.functions.times import HOUR, interval_seconds, time_bucket_index
from vigilake.operators.joins import lookup_join
from vigilake.plans.batches import BatchJob
from vigilake.posture.usage import resource_profiles
from vigilake.sources.batch_tables import BatchTable
from vigilake.streaming.evidence import EventStore
from vigilake.workspace import checkpoint

OBJECT_ACTIONS = ("GetObject", "PutObject", "DeleteObject")

_ROLE_KEY = ("user_name", "resource_id")


class PublicBucketMonitor(BatchJob):
    """Alerts on every successful read, write or deletion of an object in a public bucket."""

    def __init__(self, spark: SparkSession, out: str, resources: DataFrame) -> None:
        schema = (
            "event_time timestamp_ntz, user_name string, ip_address string, action string, "
            "resource_id string, unencrypted boolean"
        )
        self.table = BatchTable(spark, f"{out}/alerts", schema)
        self._buckets = checkpoint(
            resource_profiles(resources)
            .where("public_storage")
            .select("resource_id", F.col("no_encryption").alias("unencrypted"))
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.where(
            succeeded() & action_in(*OBJECT_ACTIONS) & has_specific_resource()
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(
            batch_id, lookup_join(batch_df, self._buckets, ["resource_id"])
        )


class RoleGrantMonitor(BatchJob):
    """Alerts when a user attaches a policy to a role shortly after creating the role.

    The calls may arrive in either order. The alert is written in the batch that completes the pair.
    """

    def __init__(
        self, spark: SparkSession, out: str, within_seconds: int = HOUR
    ) -> None:
        key_schema = "user_name string, resource_id string"
        self.table = BatchTable(
            spark,
            f"{out}/alerts",
            f"{key_schema}, created_at timestamp_ntz, attached_at timestamp_ntz",
        )
        self._calls = EventStore(
            spark,
            f"{out}/role_calls",
            f"{key_schema}, action string, event_time timestamp_ntz",
            _ROLE_KEY,
            within_seconds,
        )
        self._within = within_seconds

    def prepare(self, df: DataFrame) -> DataFrame:
        role_calls_df = df.where(is_attributed_change("CreateRole", "AttachRolePolicy"))
        return role_calls_df.select(*_ROLE_KEY, "action", "event_time")

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        new_events, history_df = self._calls.add(batch_df, batch_id)
        calls_df = (
            new_events.frame.withColumn("is_new", F.lit(True))
            .unionByName(history_df.withColumn("is_new", F.lit(False)))
            .groupBy(*batch_df.columns)
            .agg(F.bool_and("is_new").alias("is_new"))
        )
        event_time = F.col("event_time")
        max_delay = interval_seconds(self._within)
        time_bucket = time_bucket_index(event_time, self._within)
        creations_df = calls_df.where(action_in("CreateRole")).select(
            *_ROLE_KEY,
            event_time.alias("created_at"),
            F.col("is_new").alias("new_creation"),
            F.explode(F.array(time_bucket, time_bucket + 1)).alias("slice"),
        )
        attachments_df = calls_df.where(action_in("AttachRolePolicy")).select(
            *_ROLE_KEY,
            event_time.alias("attached_at"),
            "is_new",
            time_bucket.alias("slice"),
        )
        delay = F.col("attached_at") - F.col("created_at")
        alerts_df = creations_df.join(attachments_df, [*_ROLE_KEY, "slice"]).where(
            (F.col("is_new") | F.col("new_creation"))
            & (delay > interval_seconds(0))
            & (delay <= max_delay)
        )
        self.table.append(batch_id, alerts_df)
