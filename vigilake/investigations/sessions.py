"""Sessionize each user's calls, splitting on inactivity gaps of `gap_seconds` or more.

Calls in the same `gap_seconds`-wide time bucket always share a session. They are therefore
pre-aggregated before the shuffle into one partial session per user and bucket, and only this
much smaller set of partial sessions is merged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.functions.calls import is_admin_call, failed, all_not_null
from vigilake.functions.text import join_sorted
from vigilake.functions.times import MINUTE, interval_seconds, time_bucket_index
from vigilake.operators.timeline import sessionize_spans

GAP_SECONDS = 15 * MINUTE
MIN_BUSY_SESSION_CALLS = 5

SESSION_SCHEMA = (
    "user_name string, session_start timestamp_ntz, session_end timestamp_ntz, calls bigint, "
    "failures bigint"
)


def find_busy_admin_sessions(
    log: DataFrame,
    gap_seconds: int = GAP_SECONDS,
    min_calls: int = MIN_BUSY_SESSION_CALLS,
) -> DataFrame:
    """Return admin sessions with at least `min_calls` calls, and the distinct actions in each."""
    partial_sessions = pieces(
        log.where(is_admin_call()),
        gap_seconds,
        F.collect_set("action").alias("actions"),
    )
    actions = join_sorted(F.array_distinct(F.flatten(F.collect_list("actions")))).alias(
        "actions"
    )
    sessions = aggregate_sessions(chain(partial_sessions, gap_seconds), actions)
    return sessions.where(F.col("calls") >= min_calls).drop("user_name")


def pieces(log: DataFrame, gap_seconds: int, *extra_aggs: Column) -> DataFrame:
    """Pre-aggregate calls into one partial session per lowercased user name and time bucket.

    The result has the `SESSION_SCHEMA` columns plus `extra_aggs`.
    """
    time_bucket = time_bucket_index(F.col("event_time"), gap_seconds).alias("_slice")
    return (
        log.where(all_not_null("user_name", "event_time"))
        .groupBy(F.lower("user_name").alias("user_name"), time_bucket)
        .agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            F.count("*").alias("calls"),
            F.count_if(failed()).alias("failures"),
            *extra_aggs,
        )
        .drop("_slice")
    )


def chain(partial_sessions: DataFrame, gap_seconds: int) -> DataFrame:
    """Assign the same `chain` ID to a user's partial or existing sessions that should be merged."""
    return sessionize_spans(
        partial_sessions,
        ["user_name"],
        "session_start",
        "session_end",
        lambda start, max_prev_end: start - max_prev_end
        < interval_seconds(gap_seconds),
    )


def aggregate_sessions(sessionized: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one session per user and `chain`, with `SESSION_SCHEMA` columns plus `extra_aggs`."""
    return (
        sessionized.groupBy("user_name", "chain")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("calls").alias("calls"),
            F.sum("failures").alias("failures"),
            *extra_aggs,
        )
        .drop("chain")
    )
