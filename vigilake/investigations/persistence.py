"""Detect persistence techniques: cross-user access keys, new roles and new users."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.functions.calls import (
    action_in,
    is_successful_change,
    all_not_null,
    has_specific_resource,
    is_attributed_change,
)
from vigilake.ingest.records import access_log, flatten_records
from vigilake.ingest.resources import ADMIN_POLICIES
from vigilake.operators.graph import find_roots
from vigilake.operators.joins import lookup_join
from vigilake.operators.timeline import with_running_totals
from vigilake.workspace import materialize


def find_cross_user_key_attempts(log: DataFrame) -> DataFrame:
    """Find attempts to create an access key for a user other than the caller."""
    is_cross_user = has_specific_resource() & (
        F.lower("user_name") != F.lower("resource_id")
    )
    return log.where(action_in("CreateAccessKey") & is_cross_user).select(
        "event_time",
        "user_name",
        "ip_address",
        F.col("resource_id").alias("target_user"),
        "status",
    )


def find_created_roles_with_policies(log: DataFrame) -> DataFrame:
    """Find roles whose creator attached a policy at any time after creating them."""
    join_keys = ["user_name", "resource_id"]
    attachments = log.where(is_attributed_change("AttachRolePolicy")).select(
        *join_keys, "event_time"
    )
    return (
        _filter_after_creation(
            attachments, log.where(is_attributed_change("CreateRole")), join_keys
        )
        .groupBy(*join_keys, "created_at")
        .agg(
            F.min("event_time").alias("attached_at"), F.count("*").alias("attachments")
        )
    )


def build_log_with_policies(records: DataFrame) -> DataFrame:
    """Build the access log from raw records, including each call's `policy_arn`."""
    return access_log(records, _policy_arn())


def find_backdoor_grants(log: DataFrame) -> DataFrame:
    """Find users and roles that were granted an admin policy by their creator.

    `log` must include `policy_arn`; see `build_log_with_policies`.
    """
    join_keys = ["user_name", "kind", "resource_id"]
    is_creation = is_attributed_change("CreateUser", "CreateRole")
    is_admin_grant = is_attributed_change(
        "AttachUserPolicy", "AttachRolePolicy"
    ) & F.col("policy_arn").isin(*ADMIN_POLICIES)
    identity_type = F.when(
        action_in("CreateUser", "AttachUserPolicy"), "user"
    ).otherwise("role")
    calls = materialize(
        log.where(is_creation | is_admin_grant).withColumn("kind", identity_type)
    )
    grant = F.struct(F.col("event_time").alias("granted_at"), "policy_arn")
    return (
        _filter_after_creation(
            calls.where(is_admin_grant), calls.where(is_creation), join_keys
        )
        .groupBy(*join_keys, "created_at")
        .agg(F.min(grant).alias("first_grant"))
        .select(*join_keys, "created_at", "first_grant.*")
    )


def compute_admin_grant_lifetimes(records: DataFrame) -> DataFrame:
    """Compute each period in which a role had an admin policy attached, from raw records.

    Privileges granted, used and revoked between two snapshots never appear in an inventory.
    A period runs from an attachment to the next detachment; `revoked_at` is null if none follows.
    Calls made by services are included and leave `granted_by` or `revoked_by` null.
    """
    grant_keys = ["resource_id", "policy_arn"]
    is_admin_policy = F.col("policy_arn").isin(*ADMIN_POLICIES)
    policy_changes = (
        flatten_records(records, _policy_arn())
        .where(
            is_successful_change("AttachRolePolicy", "DetachRolePolicy")
            & is_admin_policy
        )
        .groupBy(
            *grant_keys, "event_time", action_in("DetachRolePolicy").alias("revokes")
        )
        .agg(F.min("user_name").alias("user_name"))
    )
    granted_at = F.when(~F.col("revokes"), F.col("event_time"))
    revoked_at = F.when(F.col("revokes"), F.col("event_time"))
    return (
        with_running_totals(
            policy_changes, grant_keys, ties=["revokes"], period=(F.max, revoked_at)
        )
        .groupBy(*grant_keys, "period")
        .agg(
            F.min(granted_at).alias("granted_at"),
            F.min_by("user_name", granted_at).alias("granted_by"),
            F.min(revoked_at).alias("revoked_at"),
            F.min_by("user_name", revoked_at).alias("revoked_by"),
        )
        .where(all_not_null("granted_at"))
        .drop("period")
    )


def trace_user_lineage(log: DataFrame) -> DataFrame:
    """Return each created user with its creator and the root account of its creation chain."""
    creation = F.struct(
        F.col("event_time").alias("created_at"), F.col("user_name").alias("parent")
    )
    creations = materialize(
        log.where(is_attributed_change("CreateUser"))
        .groupBy(F.col("resource_id").alias("node"))
        .agg(F.min(creation).alias("first"))
        .select("node", "first.*")
    )
    return creations.join(find_roots(creations), "node").select(
        F.col("node").alias("created_user"),
        F.col("parent").alias("creator"),
        "created_at",
        F.col("root").alias("root_user"),
        F.col("depth").cast("int"),
    )


def _policy_arn() -> Column:
    return F.col("requestParameters.policyArn").alias("policy_arn")


def _filter_after_creation(
    calls: DataFrame, creations: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Keep calls strictly after the earliest creation matching `join_keys`, adding `created_at`."""
    first_creations = creations.groupBy(*join_keys).agg(
        F.min("event_time").alias("created_at")
    )
    return lookup_join(calls, first_creations, join_keys).where(
        F.col("event_time") > F.col("created_at")
    )
