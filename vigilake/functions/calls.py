"""Shared predicates and column expressions for the flattened access log."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigilake.schemas import UNKNOWN

ADMIN_USER = "admin"
LOGIN_ACTION = "ConsoleLogin"


def failed() -> Column:
    return F.col("status") == "fail"


def succeeded() -> Column:
    return F.col("status") == "success"


def is_login() -> Column:
    return F.col("action") == LOGIN_ACTION


def action_in(*actions: str) -> Column:
    return F.col("action").isin(*actions)


def is_admin_call() -> Column:
    """Check whether the caller is the shared admin account (case-insensitive)."""
    return F.lower("user_name") == ADMIN_USER


def has_specific_resource() -> Column:
    """Check whether `resource_id` identifies a specific resource."""
    return F.col("resource_id") != UNKNOWN


def all_not_null(*columns: str) -> Column:
    """Check that all `columns` are non-null. Unlike `dropna`, this is pushed down to Parquet."""
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def is_successful_change(*actions: str) -> Column:
    """Match successful calls to any of `actions` that have an event time and a known resource."""
    return (
        action_in(*actions)
        & succeeded()
        & all_not_null("event_time")
        & has_specific_resource()
    )


def is_attributed_change(*actions: str) -> Column:
    """Match calls that satisfy `is_successful_change` and have a non-null `user_name`."""
    return is_successful_change(*actions) & all_not_null("user_name")


def event_date() -> Column:
    return F.col("event_time").cast("date").alias("event_date")
