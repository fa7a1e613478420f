"""Flatten nested audit records into the access log."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from vigilake.functions.text import empty_to_null, has_text, strip
from vigilake.functions.times import HOUR, parse_iso_time, interval_seconds
from vigilake.schemas import LOG_COLUMNS, UNKNOWN
from vigilake.sources.quarantine import Quarantine
from vigilake.workspace import materialize

LATE_AFTER_SECONDS = HOUR

# The request parameters that can identify a call's target resource, in order of precedence.
_TARGET_PARAMETERS = ("bucketName", "instanceId", "roleName", "userName")


def flatten_records(records: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Flatten each record to `passthrough_cols`, log columns, `event_id`, `raw_time` and `kept`.

    `kept` is false for service-to-service calls, which lack a user or an IP address and would
    otherwise obscure user activity.
    """
    user = F.col("userIdentity.userName")
    address = F.col("sourceIPAddress")
    is_failure = has_text(F.col("errorCode")) | (
        F.lower("responseElements.ConsoleLogin") == "failure"
    )
    return records.select(
        *passthrough_cols,
        parse_iso_time(F.col("eventTime")).alias("event_time"),
        empty_to_null(F.lower(strip(user))).alias("user_name"),
        empty_to_null(strip(address)).alias("ip_address"),
        empty_to_null(F.coalesce("eventName", F.lit(UNKNOWN))).alias("action"),
        _extract_resource_id(F.col("requestParameters")).alias("resource_id"),
        F.when(is_failure, "fail").otherwise("success").alias("status"),
        F.col("eventID").alias("event_id"),
        F.col("eventTime").alias("raw_time"),
        (has_text(user) & has_text(address)).alias("kept"),
    )


def access_log(records: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Return user-initiated calls with `passthrough_cols` and the six log columns."""
    return (
        flatten_records(records, *passthrough_cols)
        .where("kept")
        .drop("event_id", "raw_time", "kept")
    )


def has_unreadable_time() -> Column:
    """Check whether a flattened row has a non-empty timestamp that failed to parse."""
    return has_text(F.col("raw_time")) & F.col("event_time").isNull()


def is_late(threshold_seconds: int = LATE_AFTER_SECONDS) -> Column:
    """Check whether a row's delivery lag exceeds the threshold. Null if `event_time` is null."""
    return F.col("delivered_at") - F.col("event_time") > interval_seconds(
        threshold_seconds
    )


def normalize_records(
    records: DataFrame, quarantine: Quarantine, only: Column | None = None
) -> DataFrame:
    """Build the access log, reporting skipped records and quarantining unparseable timestamps.

    If the filter `only` is given, only matching calls are returned, materialized in a single scan.
    """
    observation = Observation()
    flattened = flatten_records(records)
    observed = flattened.observe(
        observation,
        F.count("*").alias("items_read"),
        F.count_if(~F.col("kept")).alias("items_skipped"),
    )
    if only is not None:
        observed = materialize(
            observed.where(F.col("kept") & (only | has_unreadable_time()))
        )
        flattened = observed.where(only)
    quarantine.put("unreadable_times", unreadable_times(observed))
    quarantine.report("audit_records", **observation.get)
    return flattened.where("kept").select(*LOG_COLUMNS)


def unreadable_times(flattened: DataFrame) -> DataFrame:
    """Return the `kept` rows of `flatten_records` that have an unparseable timestamp.

    These rows also remain in the access log.
    """
    return flattened.where(F.col("kept") & has_unreadable_time()).drop("kept")


def compute_daily_quality(records: DataFrame) -> DataFrame:
    """Count skipped, undated, late and redelivered records per delivery date."""
    delivery_date = F.col("delivered_at").cast("date").alias("delivery_date")
    has_user = has_text(F.col("userIdentity.userName")).alias("has_user")
    is_user_call = F.col("kept")
    daily_counts = (
        flatten_records(records, "delivered_at", has_user)
        .groupBy(delivery_date)
        .agg(
            F.count("*").alias("records"),
            F.count_if(~F.col("has_user")).alias("no_user"),
            F.count_if(F.col("has_user") & ~is_user_call).alias("no_address"),
            F.count_if(is_user_call).alias("kept"),
            F.count_if(is_user_call & ~has_text(F.col("raw_time"))).alias("no_time"),
            F.count_if(is_user_call & has_unreadable_time()).alias("bad_time"),
            F.count_if(is_user_call & is_late()).alias("late"),
        )
    )
    first_deliveries = (
        records.groupBy("eventID")
        .agg(F.min("delivered_at").alias("delivered_at"))
        .groupBy(delivery_date)
        .agg(F.count("*").alias("new_events"))
    )
    return daily_counts.join(first_deliveries, "delivery_date", "left").select(
        *daily_counts.columns,
        (F.col("records") - F.zeroifnull("new_events")).alias("redelivered"),
    )


def _extract_resource_id(parameters: Column) -> Column:
    candidate_ids = [parameters[name] for name in _TARGET_PARAMETERS]
    first_instance_id = F.get(parameters["instancesSet"]["items"], 0)["instanceId"]
    return F.coalesce(
        *map(empty_to_null, [*candidate_ids, first_instance_id]), F.lit(UNKNOWN)
    )
