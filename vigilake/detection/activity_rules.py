"""Rules that detect patterns in the access log.

Each rule separates its detection logic from finding formatting, so that investigations
and streaming jobs can reuse the same logic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.detection.catalog import (
    ADMIN_OVERUSE,
    BRUTE_FORCE,
    DEFAULT_THRESHOLDS,
    SUSPICIOUS_IP,
    USER_PREFIX,
    Thresholds,
)
from vigilake.functions.calls import (
    ADMIN_USER,
    is_admin_call,
    event_date,
    failed,
    is_login,
    all_not_null,
)
from vigilake.functions.logic import any_true
from vigilake.functions.text import join_sorted
from vigilake.functions.times import MINUTE
from vigilake.operators.timeline import (
    first_windows_with_min_distinct,
    sliding_counts,
    range_join,
)


def detect_brute_force(
    log_df: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one finding per user with a burst of failed calls."""
    return find_brute_forced_users(log_df, thresholds).select(
        *brute_force_finding(thresholds)
    )


def detect_suspicious_ip(
    log_df: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one finding per user whose login attempts reach the distinct IP threshold in a window."""
    windows_df = collect_window_addresses(logins(log_df), thresholds)
    return windows_df.select(*suspicious_ip_finding(thresholds))


def admin_overuse(
    log_df: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one finding per date on which the admin account reaches the call threshold."""
    return find_admin_overuse_dates(log_df, thresholds).select(*admin_overuse_finding())


def filter_user_failures(log_df: DataFrame) -> DataFrame:
    """Return failed calls with a non-null user, regardless of action."""
    return log_df.where(failed() & all_not_null("user_name"))


def aggregate_failures(failures_df: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Compute `failures` (including null timestamps), `last_failure` and `has_burst` per user."""
    window_duration = thresholds.failure_minutes * MINUTE
    windows_df = sliding_counts(failures_df, ["user_name"], {"burst": window_duration})
    return windows_df.groupBy("user_name").agg(
        F.sum("events").alias("failures"),
        F.max("event_time").alias("last_failure"),
        any_true(F.col("burst") >= thresholds.failures).alias("has_burst"),
    )


def find_brute_forced_users(log_df: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Return the `aggregate_failures` rows for users with a burst of failed calls."""
    return (
        aggregate_failures(filter_user_failures(log_df), thresholds)
        .where("has_burst")
        .drop("has_burst")
    )


def logins(log_df: DataFrame) -> DataFrame:
    """Return login attempts of any status with a non-null user, IP address and timestamp."""
    return log_df.where(
        is_login() & all_not_null("user_name", "ip_address", "event_time")
    )


def find_first_suspicious_windows(
    logins_df: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Return each user's earliest window of `logins` rows that reaches the distinct IP threshold."""
    window_duration = thresholds.address_minutes * MINUTE
    return first_windows_with_min_distinct(
        logins_df, ["user_name"], "ip_address", thresholds.addresses, window_duration
    )


def collect_window_addresses(logins_df: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Count and list the distinct IPs in each window from `find_first_suspicious_windows`.

    IPs are collected only at this step, for the one window per user reported in the finding.
    """
    windows_df = find_first_suspicious_windows(logins_df, thresholds)
    distinct_ips = F.collect_set("ip_address")
    return (
        range_join(logins_df, windows_df, ["user_name"], "window_start", "window_end")
        .groupBy("user_name", "window_start")
        .agg(
            F.size(distinct_ips).alias("addresses"),
            join_sorted(distinct_ips).alias("address_list"),
        )
    )


def admin_calls(log_df: DataFrame) -> DataFrame:
    return log_df.where(is_admin_call() & all_not_null("event_time"))


def count_admin_calls_by_date(log_df: DataFrame) -> DataFrame:
    return admin_calls(log_df).groupBy(event_date()).agg(F.count("*").alias("calls"))


def find_admin_overuse_dates(log_df: DataFrame, thresholds: Thresholds) -> DataFrame:
    return count_admin_calls_by_date(log_df).where(
        F.col("calls") >= thresholds.admin_calls
    )


def brute_force_finding(thresholds: Thresholds) -> list[Column]:
    """Build the finding columns for a row from `find_brute_forced_users`."""
    return BRUTE_FORCE.finding(
        user_resource_id(),
        least=thresholds.failures,
        minutes=thresholds.failure_minutes,
    )


def suspicious_ip_finding(thresholds: Thresholds) -> list[Column]:
    """Build the finding columns for a row from `collect_window_addresses`."""
    return SUSPICIOUS_IP.finding(user_resource_id(), minutes=thresholds.address_minutes)


def admin_overuse_finding() -> list[Column]:
    """Build the finding columns for a row from `find_admin_overuse_dates`."""
    return ADMIN_OVERUSE.finding(F.lit(USER_PREFIX + ADMIN_USER))


def user_resource_id() -> Column:
    """Build the `resource_id` that identifies the row's user in findings."""
    return F.concat(F.lit(USER_PREFIX), "user_name")
