"""Join the inventory with the access log to measure the usage of misconfigured resources.

A resource can have many inventory records, so the inventory is always reduced to one row per ID
before the join to avoid duplicating log events.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.detection.catalog import OVERPRIVILEGED_ROLE, RESOURCE_RULES
from vigilake.detection.resource_rules import violates_any
from vigilake.functions.calls import action_in, failed, has_specific_resource, succeeded
from vigilake.functions.logic import any_true, is_true
from vigilake.functions.text import join_sorted
from vigilake.operators.joins import lookup_join, prefilter_by_keys
from vigilake.workspace import checkpoint


def resource_profiles(resources: DataFrame) -> DataFrame:
    """Return one row per resource ID with its type, `is_public` and a flag per rule key.

    A rule's flag is true if any record of the resource violates it.
    """
    return (
        resources.where(has_specific_resource())
        .groupBy("resource_id")
        .agg(
            F.min("resource_type").alias("resource_type"),
            any_true(F.col("public_access")).alias("is_public"),
            *(any_true(rule.broken()).alias(rule.key) for rule in RESOURCE_RULES),
        )
    )


def ssh_admin_paths(resources: DataFrame) -> DataFrame:
    """Return instances that have both publicly exposed SSH and admin privileges."""
    return (
        resource_profiles(resources)
        .where("open_ssh AND overprivileged_role")
        .select(
            "resource_id",
            F.col("monitoring_disabled").alias("unmonitored"),
            F.col("no_encryption").alias("unencrypted"),
        )
    )


def enrich_access_log(log: DataFrame, resources: DataFrame) -> DataFrame:
    """Add the target resource's type and risk flags to each event; null if not in the inventory."""
    profiles = resource_profiles(resources).select(
        "resource_id",
        F.lit(True).alias("in_inventory"),
        "resource_type",
        "is_public",
        F.col("overprivileged_role").alias("is_admin"),
        F.col("no_encryption").alias("is_unencrypted"),
    )
    return (
        lookup_join(log, profiles, ["resource_id"], "left")
        .fillna(False, ["in_inventory"])
        .select(*log.columns, *profiles.columns[1:])
    )


def flagged_activity(log: DataFrame, resources: DataFrame) -> DataFrame:
    """Return call, failure, user and IP counts and the last call time per flagged resource."""
    violated_rules = F.array(
        *(F.when(F.col(rule.key), rule.name) for rule in RESOURCE_RULES)
    )
    flagged = checkpoint(
        resource_profiles(resources.where(violates_any())).select(
            "resource_id", join_sorted(violated_rules).alias("rules")
        )
    )
    activity = (
        prefilter_by_keys(
            log.where(has_specific_resource()), flagged.select("resource_id")
        )
        .groupBy("resource_id")
        .agg(
            F.count("*").alias("calls"),
            F.count_if(failed()).alias("failures"),
            F.count_distinct("user_name").alias("users"),
            F.count_distinct("ip_address").alias("addresses"),
            F.max("event_time").alias("last_call"),
        )
    )
    return flagged.frame.join(activity, "resource_id", "left").fillna(0)


def unassumed_admin_roles(log: DataFrame, resources: DataFrame) -> DataFrame:
    """Return admin roles never assumed in the log, which are the safest to scope down."""
    is_admin_role = (F.col("resource_type") == "IAM") & OVERPRIVILEGED_ROLE.broken()
    roles = (
        resources.where(is_admin_role & has_specific_resource())
        .select("resource_id")
        .distinct()
    )
    is_assume_role = is_true(action_in("AssumeRole"))
    activity = (
        log.where(has_specific_resource())
        .groupBy("resource_id")
        .agg(
            F.count_if(is_assume_role & succeeded()).alias("uses"),
            F.count_if(is_assume_role & failed()).alias("denied_attempts"),
            F.count_if(~is_assume_role).alias("other_calls"),
            F.max("event_time").alias("last_call"),
        )
    )
    return (
        roles.join(activity, "resource_id", "left")
        .fillna(0)
        .where("uses = 0")
        .drop("uses")
    )
