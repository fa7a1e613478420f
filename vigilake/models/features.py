"""Daily per-user count features for the anomaly model and the classifier."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.functions.calls import (
    action_in,
    event_date,
    failed,
    is_login,
    all_not_null,
    succeeded,
)
from vigilake.functions.logic import is_true

# Typical post-login attack stages and the API actions associated with each.
_STAGES = {
    "lookups": ("GetCallerIdentity", "GetRole", "GetUser", "ListRoles"),
    "role_switches": ("AssumeRole",),
    "grants": (
        "AttachRolePolicy",
        "AttachUserPolicy",
        "CreateAccessKey",
        "CreateRole",
        "CreateUser",
    ),
    "reads": ("GetObject",),
}

FEATURES = (
    "calls",
    "failures",
    "addresses",
    "actions",
    "logins",
    "failed_logins",
    "denials",
    *_STAGES,
)


def build_user_day_features(log_df: DataFrame) -> DataFrame:
    """Aggregate `FEATURES` per `user_name` and `event_date`, using only that date's calls."""
    return (
        log_df.where(all_not_null("user_name", "event_time"))
        .groupBy("user_name", event_date())
        .agg(
            F.count("*").alias("calls"),
            F.count_if(failed()).alias("failures"),
            F.count_distinct("ip_address").alias("addresses"),
            F.count_distinct("action").alias("actions"),
            F.count_if(is_login() & succeeded()).alias("logins"),
            F.count_if(is_login() & failed()).alias("failed_logins"),
            F.count_if(~is_true(is_login()) & failed()).alias("denials"),
            *(
                F.count_if(action_in(*actions)).alias(name)
                for name, actions in _STAGES.items()
            ),
        )
    )
