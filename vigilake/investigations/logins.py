"""Analyze login attacks and determine whether they succeeded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigilake.detection.activity_rules import (
    find_brute_forced_users,
    find_first_suspicious_windows,
    logins,
    filter_user_failures,
)
from vigilake.detection.catalog import DEFAULT_THRESHOLDS, Thresholds
from vigilake.functions.calls import (
    event_date,
    failed,
    is_login,
    all_not_null,
    succeeded,
)
from vigilake.functions.logic import any_true
from vigilake.functions.times import DAY, MINUTE, interval_seconds, time_bucket_index
from vigilake.operators import timeline
from vigilake.operators.graph import connected_components
from vigilake.operators.joins import semi_join, lookup_join
from vigilake.workspace import Checkpoint, checkpoint, materialize


def find_failure_episodes(
    log: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Merge each user's overlapping brute-force failure bursts into episodes."""
    user_keys = ["user_name"]
    window_seconds = thresholds.failure_minutes * MINUTE
    failures = filter_user_failures(log).where(all_not_null("event_time"))
    # Bursts that start within one window length overlap, so each time bucket yields a single span.
    bursts = (
        timeline.sliding_counts(failures, user_keys, {"burst": window_seconds})
        .where(F.col("burst") >= thresholds.failures)
        .groupBy(*user_keys, time_bucket_index(F.col("event_time"), window_seconds))
        .agg(F.min("event_time").alias("start"), F.max("burst_end").alias("end"))
    )
    episodes = (
        timeline.sessionize_spans(
            bursts,
            user_keys,
            "start",
            "end",
            lambda start, max_prev_end: start <= max_prev_end,
        )
        .groupBy(*user_keys, "chain")
        .agg(F.min("start").alias("started_at"), F.max("end").alias("ended_at"))
    )
    failure_counts = failures.groupBy(*user_keys, "ip_address", "event_time").agg(
        F.count("*").alias("failures"), F.count_if(is_login()).alias("failed_logins")
    )
    return (
        timeline.range_join(
            failure_counts, episodes, user_keys, "started_at", "ended_at"
        )
        .groupBy(*user_keys, "started_at", "ended_at")
        .agg(
            F.sum("failures").alias("failures"),
            F.sum("failed_logins").alias("failed_logins"),
            F.count_distinct("ip_address").alias("addresses"),
        )
    )


def find_brute_force_successes(
    log: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find brute-forced users' successful logins from an IP that failed earlier on the same date."""
    return _find_logins_after_failures(
        log, checkpoint(find_brute_forced_users(log, thresholds))
    )


def find_brute_force_without_success(
    log: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the brute-forced users not reported by `find_brute_force_successes`.

    These may indicate ongoing attacks or locked-out users.
    """
    attacked_users = checkpoint(find_brute_forced_users(log, thresholds))
    compromised_users = (
        _find_logins_after_failures(log, attacked_users).select("user_name").distinct()
    )
    return attacked_users.frame.join(compromised_users, "user_name", "anti")


def find_account_takeovers(
    log: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find users whose first multi-IP login window contains a success after a failure."""
    attempts = _aggregate_attempts_by_timestamp(logins(log))
    suspicious_windows = find_first_suspicious_windows(logins(log), thresholds)
    window_attempts = materialize(
        timeline.range_join(
            attempts, suspicious_windows, ["user_name"], "window_start", "window_end"
        )
    )
    window_keys = ["user_name", "window_start"]
    attempts_by_time = window_attempts.groupBy(*window_keys, "event_time").agg(
        F.sum("failures").alias("failures"),
        F.min(F.when(F.col("got_in"), F.col("ip_address"))).alias("success_ip"),
    )
    # Each partition is bounded: it holds only the timestamps in one user's first suspicious window.
    window_spec = Window.partitionBy(*window_keys).orderBy("event_time")
    failures_before = F.sum("failures").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    success = F.struct(
        F.col("event_time").alias("success_time"), "success_ip", "failures_before"
    )
    first_successes = (
        attempts_by_time.withColumn("failures_before", failures_before)
        .where(all_not_null("success_ip") & (F.col("failures_before") > 0))
        .groupBy(*window_keys)
        .agg(F.min(success).alias("success"))
    )
    ip_counts = window_attempts.groupBy(*window_keys).agg(
        F.count_distinct("ip_address").alias("addresses")
    )
    return ip_counts.join(first_successes, window_keys).select(
        *ip_counts.columns, "success.*"
    )


def find_credential_stuffing_sources(
    log: DataFrame, min_users: int = 5, window_minutes: int = 30
) -> DataFrame:
    """Find IP addresses with failed logins for at least `min_users` users in a sliding window.

    Per-user rules miss this pattern.
    """
    failure_counts = materialize(
        logins(log)
        .where(failed())
        .groupBy("ip_address", "user_name", "event_time")
        .count()
    )
    peaks = (
        timeline.sliding_distinct(
            failure_counts.drop("count"),
            ["ip_address"],
            "user_name",
            {"users": window_minutes * MINUTE},
        )
        .where(F.col("users") >= min_users)
        .groupBy("ip_address")
        .agg(
            F.min("event_time").alias("window_start"),
            F.max("users").alias("peak_users"),
        )
    )
    totals = failure_counts.groupBy("ip_address").agg(
        F.count_distinct("user_name").alias("users_tried"),
        F.sum("count").alias("failed_logins"),
    )
    return peaks.join(totals, "ip_address")


def find_logins_from_new_addresses(
    log: DataFrame, min_history_days: int = 7
) -> DataFrame:
    """Return each user's first successful login from each new IP address.

    A login is reported only if the user already has `min_history_days` of history as a baseline.
    """
    successes = logins(log).where(succeeded())
    first_logins = successes.groupBy("user_name", "ip_address").agg(
        F.min("event_time").alias("event_time")
    )
    new_ip_counts = (
        successes.select("user_name", "event_time")
        .unionByName(first_logins, allowMissingColumns=True)
        .groupBy("user_name", "event_time")
        .agg(F.count("ip_address").alias("new_addresses"))
    )
    event_time = F.col("event_time")
    history = timeline.with_running_totals(
        new_ip_counts,
        ["user_name"],
        known_addresses=(F.sum, F.col("new_addresses")),
        previous_login=(F.max, event_time),
        earliest_login=(F.min, event_time),
    )
    has_baseline = event_time - F.col("earliest_login") >= interval_seconds(
        min_history_days * DAY
    )
    new_ip_events = history.where((F.col("new_addresses") > 0) & has_baseline)
    return first_logins.join(new_ip_events, ["user_name", "event_time"]).select(
        "user_name",
        "ip_address",
        event_time.alias("first_login"),
        "known_addresses",
        "previous_login",
    )


def find_attack_campaigns(log: DataFrame) -> DataFrame:
    """Group attacked users by connected component in the user-IP graph of failed logins.

    Each campaign is named after its first user in code point order.
    """
    user_node = F.concat(F.lit("user:"), "user_name")
    address_node = F.concat(F.lit("address:"), "ip_address")
    edges = materialize(
        log.where(is_login() & failed() & all_not_null("user_name", "ip_address"))
        .groupBy("user_name", "ip_address")
        .count()
    )
    components = connected_components(
        edges.select(user_node.alias("source"), address_node.alias("target"))
    )
    failures_by_user = edges.groupBy("user_name").agg(F.sum("count").alias("count"))
    nodes = materialize(
        components.join(failures_by_user.withColumn("node", user_node), "node", "left")
    )
    campaign_stats = nodes.groupBy("component").agg(
        F.min("user_name").alias("campaign"),
        F.count("user_name").alias("users"),
        F.count_if(~all_not_null("user_name")).alias("addresses"),
        F.sum("count").alias("failed_logins"),
    )
    members = nodes.where(all_not_null("user_name")).select("user_name", "component")
    return lookup_join(members, campaign_stats, ["component"]).drop("component")


def _aggregate_attempts_by_timestamp(attempts: DataFrame) -> DataFrame:
    """Count `failures` and flag any success as `got_in`, per user, IP address and timestamp."""
    return attempts.groupBy("user_name", "ip_address", "event_time").agg(
        F.count_if(failed()).alias("failures"), any_true(succeeded()).alias("got_in")
    )


def _find_logins_after_failures(log: DataFrame, users: Checkpoint) -> DataFrame:
    attempts = log.where(
        all_not_null("user_name", "ip_address", "event_time")
        & (failed() | (is_login() & succeeded()))
    ).select("user_name", "ip_address", "event_time", "status")
    user_attempts = semi_join(attempts, users.select("user_name"))
    attempts_by_time = _aggregate_attempts_by_timestamp(user_attempts).select(
        "*", event_date()
    )
    group_keys = ["user_name", "ip_address", "event_date"]
    history = timeline.with_running_totals(
        attempts_by_time,
        group_keys,
        failures_before=(F.sum, F.col("failures")),
        first_failure=(F.min, F.when(F.col("failures") > 0, F.col("event_time"))),
    )
    return (
        history.where(F.col("got_in") & all_not_null("first_failure"))
        .groupBy(*group_keys)
        .agg(
            F.min("first_failure").alias("first_failure"),
            F.min("event_time").alias("success_time"),
            F.min("failures_before").alias("failures_before"),
        )
    )
