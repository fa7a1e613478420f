"""Resource history analysis over the `explode_listings` output of successive snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.functions.calls import (
    is_successful_change,
    all_not_null,
    has_specific_resource,
    succeeded,
)
from vigilake.functions.logic import any_true
from vigilake.operators.joins import lookup_join, prefilter_by_keys
from vigilake.operators.timeline import with_running_totals
from vigilake.schemas import SETTING_COLUMNS
from vigilake.workspace import checkpoint, materialize

# Maps (resource type, setting) to the API actions that can modify the setting.
SETTING_ACTIONS = {
    ("S3", "public_access"): (
        "PutBucketAcl",
        "PutBucketPolicy",
        "DeleteBucketPolicy",
        "PutBucketPublicAccessBlock",
        "DeleteBucketPublicAccessBlock",
    ),
    ("S3", "encryption"): ("PutBucketEncryption", "DeleteBucketEncryption"),
    ("EC2", "public_access"): (
        "AssociateAddress",
        "DisassociateAddress",
        "StartInstances",
        "StopInstances",
    ),
    ("EC2", "port_open"): (
        "AuthorizeSecurityGroupIngress",
        "RevokeSecurityGroupIngress",
        "ModifyInstanceAttribute",
    ),
    ("EC2", "iam_role"): (
        "AssociateIamInstanceProfile",
        "DisassociateIamInstanceProfile",
        "ReplaceIamInstanceProfileAssociation",
    ),
    ("EC2", "encryption"): (
        "AttachVolume",
        "DetachVolume",
        "CreateReplaceRootVolumeTask",
    ),
    ("EC2", "monitoring_enabled"): ("MonitorInstances", "UnmonitorInstances"),
    ("IAM", "iam_role"): (
        "AttachRolePolicy",
        "DetachRolePolicy",
        "PutRolePolicy",
        "DeleteRolePolicy",
    ),
}


def detect_setting_changes(listings: DataFrame) -> DataFrame:
    """Return one row per security setting changed since the resource's listing at `previous_at`."""
    resource_key = ["account_id", "resource_type", "resource_id"]
    states = (
        listings.where(has_specific_resource())
        .groupBy(*resource_key, "file_id", F.col("collected_at").alias("event_time"))
        .agg(F.max_by(F.struct(*SETTING_COLUMNS), "position").alias("settings"))
    )
    state = F.struct("event_time", "file_id", "settings")
    comparisons = [
        F.struct(
            F.lit(setting).alias("setting"),
            F.col("event_time").alias("collected_at"),
            F.col(f"previous.settings.{setting}").cast("string").alias("old_value"),
            F.col(f"settings.{setting}").cast("string").alias("new_value"),
        )
        for setting in SETTING_COLUMNS
    ]
    previous_at = F.col("previous.event_time").alias("previous_at")
    return (
        with_running_totals(
            states, resource_key, ties=["file_id"], previous=(F.max, state)
        )
        .where(all_not_null("previous"))
        .select(*resource_key, "file_id", F.inline(F.array(*comparisons)), previous_at)
        .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def attribute_changes(changes: DataFrame, log: DataFrame) -> DataFrame:
    """Add the likely cause (`changed_at`, `changed_by`, `action`) to `detect_setting_changes` rows.

    The cause is the last call on the resource between the two snapshots that can modify the
    setting. If there is none, the change was not logged and all three columns are null. `log`
    should include calls made by services, for which only `changed_by` is null.
    """
    cause = F.struct(
        F.col("event_time").alias("changed_at"),
        F.col("user_name").alias("changed_by"),
        "action",
    )
    setting_key = ["resource_id", "resource_type", "setting"]
    affected_settings = [
        F.when(
            is_successful_change(*actions),
            F.struct(
                F.lit(resource_type).alias("resource_type"),
                F.lit(setting).alias("setting"),
            ),
        )
        for (resource_type, setting), actions in SETTING_ACTIONS.items()
    ]
    calls = (
        log.select("*", F.inline(F.array_compact(F.array(*affected_settings))))
        .groupBy(*setting_key, "event_time")
        .agg(F.max(cause).alias("call"))
    )
    change_events = changes.withColumn("event_time", F.col("collected_at"))
    # Calls have a null `file_id` and sort first, so a call at the snapshot's timestamp is included.
    timeline = with_running_totals(
        change_events.unionByName(calls, allowMissingColumns=True),
        setting_key,
        ties=["file_id"],
        latest=(F.max, F.col("call")),
    )
    call_in_interval = F.when(
        F.col("latest.changed_at") > F.col("previous_at"), F.col("latest")
    )
    attributed = timeline.where(all_not_null("file_id")).withColumn(
        "cause", call_in_interval
    )
    return attributed.select(*changes.columns, "cause.*")


def calls_while_public(log: DataFrame, listings: DataFrame) -> DataFrame:
    """Aggregate a bucket's successful calls from each snapshot where it was public to the next.

    This is an as-of join. Calls and snapshots are unioned into one timeline per bucket and the
    latest snapshot is forward-filled, which avoids comparing each call with every snapshot. Only
    distinct timestamps enter the timeline, so its size is independent of the bucket's user count.
    """
    states = checkpoint(
        listings.where((F.col("resource_type") == "S3") & has_specific_resource())
        .groupBy("resource_id", "collected_at")
        .agg(any_true(F.col("public_access")).alias("is_public"))
    )
    valid_calls = log.where(
        succeeded() & all_not_null("event_time") & has_specific_resource()
    )
    call_counts = materialize(
        prefilter_by_keys(valid_calls, states.where("is_public").select("resource_id"))
        .groupBy("resource_id", "event_time", "user_name")
        .count()
    )
    snapshots = states.frame.select(
        "resource_id",
        F.col("collected_at").alias("event_time"),
        F.struct("collected_at", "is_public").alias("state"),
    )
    join_keys = ["resource_id", "event_time"]
    call_times = call_counts.select(*join_keys, F.lit(True).alias("is_call")).distinct()
    # Snapshots have a null `is_call` and sort first, so they apply to calls at the same timestamp.
    timeline = with_running_totals(
        call_times.unionByName(snapshots, allowMissingColumns=True),
        ["resource_id"],
        ties=["is_call"],
        in_force=(F.max, F.col("state")),
    )
    public_call_times = timeline.where("is_call AND in_force.is_public")
    return (
        lookup_join(
            call_counts,
            public_call_times.select(*join_keys, "in_force.collected_at"),
            join_keys,
        )
        .groupBy("resource_id", "collected_at")
        .agg(
            F.sum("count").alias("calls"),
            F.count_distinct("user_name").alias("users"),
            F.min("event_time").alias("first_call"),
            F.max("event_time").alias("last_call"),
        )
    )
