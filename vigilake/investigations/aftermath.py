"""Analyze activity after the likely takeovers detected by `logins.find_account_takeovers`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.functions.calls import (
    failed,
    is_login,
    all_not_null,
    has_specific_resource,
    is_attributed_change,
)
from vigilake.investigations import logins
from vigilake.operators.graph import propagate_min_labels
from vigilake.operators.joins import lookup_join
from vigilake.posture.hygiene import admin_role_ids, exposed_buckets
from vigilake.schemas import UNKNOWN
from vigilake.workspace import materialize

LATERAL_MOVEMENT_ACTIONS = ("CreateUser", "CreateAccessKey")


def get_post_takeover_calls(log: DataFrame, takeovers: DataFrame) -> DataFrame:
    """Return each compromised user's calls strictly after the takeover.

    The takeover's `success_time` and `success_ip` are added to each row.
    """
    takeover_logins = takeovers.select("user_name", "success_time", "success_ip")
    calls = lookup_join(
        log.where(all_not_null("user_name", "event_time")),
        takeover_logins,
        ["user_name"],
    )
    return calls.where(F.col("event_time") > F.col("success_time"))


def summarize_post_takeover_actions(log: DataFrame, takeovers: DataFrame) -> DataFrame:
    """Aggregate calls by compromised user and action, from the takeover to the end of the log."""
    return (
        get_post_takeover_calls(log, takeovers)
        .groupBy("user_name", F.coalesce("action", F.lit(UNKNOWN)).alias("action"))
        .agg(
            F.count("*").alias("calls"),
            F.count_if(failed()).alias("failures"),
            F.count_if(F.col("ip_address") == F.col("success_ip")).alias(
                "calls_from_success_ip"
            ),
            F.count_distinct(
                F.when(has_specific_resource(), F.col("resource_id"))
            ).alias("targets"),
            F.min("event_time").alias("first_call"),
            F.max("event_time").alias("last_call"),
        )
    )


def find_privilege_escalations(
    log: DataFrame, takeovers: DataFrame, raw_roles: DataFrame
) -> DataFrame:
    """Return the first admin role that each compromised user assumed after the takeover."""
    role_assumptions = log.where(is_attributed_change("AssumeRole")).select(
        "user_name", "event_time", "resource_id"
    )
    admin_assumptions = lookup_join(
        role_assumptions, admin_role_ids(raw_roles), ["resource_id"], "semi"
    )
    return (
        get_post_takeover_calls(admin_assumptions, takeovers)
        .groupBy("user_name", "success_time")
        .agg(F.min(F.struct("event_time", "resource_id")).alias("first"))
        .select("user_name", "success_time", "first.*")
        .withColumnsRenamed({"event_time": "escalated_at", "resource_id": "role_id"})
    )


def find_exposed_bucket_reads(
    log: DataFrame, escalations: DataFrame, raw_buckets: DataFrame
) -> DataFrame:
    """Aggregate post-escalation reads by user and exposed bucket.

    `escalations` is the output of `find_privilege_escalations`.
    """
    reads = log.where(is_attributed_change("GetObject")).select(
        "user_name", "event_time", "resource_id"
    )
    reads_by_bucket = (
        lookup_join(reads, escalations, ["user_name"])
        .where(F.col("event_time") > F.col("escalated_at"))
        .groupBy("user_name", "resource_id", "success_time", "escalated_at", "role_id")
        .agg(F.min("event_time").alias("first_read"), F.count("*").alias("read_count"))
    )
    return (
        lookup_join(reads_by_bucket, exposed_buckets(raw_buckets), ["resource_id"])
        .select(*reads_by_bucket.columns, "is_sensitive")
        .withColumnRenamed("resource_id", "bucket_id")
    )


def find_breach_paths(
    log: DataFrame, raw_roles: DataFrame, raw_buckets: DataFrame
) -> DataFrame:
    """Find exposed bucket reads after a takeover and privilege escalation, in two log scans."""
    auth_events = materialize(
        log.where(is_login() | is_attributed_change("AssumeRole"))
    )
    return find_exposed_bucket_reads(
        log,
        find_privilege_escalations(
            auth_events, logins.find_account_takeovers(auth_events), raw_roles
        ),
        raw_buckets,
    )


def find_compromised_accounts(log: DataFrame, takeovers: DataFrame) -> DataFrame:
    """Return the users in `takeovers` and all accounts reachable from them by lateral movement.

    Compromise propagates transitively when an already compromised user creates another user
    or creates an access key for one.
    """
    sources = materialize(
        takeovers.select("user_name", "success_time").toDF("node", "label")
    )
    edges = log.where(is_attributed_change(*LATERAL_MOVEMENT_ACTIONS)).select(
        F.col("user_name").alias("source"),
        F.col("resource_id").alias("target"),
        "event_time",
    )
    event_time = F.col("event_time")
    reachable = propagate_min_labels(
        sources,
        edges.distinct(),
        lambda reached_at: F.when(event_time > reached_at, event_time),
    )
    source_flags = sources.select("node", F.lit(True).alias("is_source"))
    return (
        reachable.join(source_flags, "node", "left")
        .fillna(False, ["is_source"])
        .toDF("user_name", "reached_at", "is_source")
    )
