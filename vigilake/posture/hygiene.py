"""Checks for misconfigurations that the flat-inventory rules miss, and rule violation metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.detection.catalog import (
    NO_ENCRYPTION,
    OVERPRIVILEGED_ROLE,
    PUBLIC_STORAGE,
    RESOURCE_RULES,
)
from vigilake.detection.resource_rules import violates_any
from vigilake.functions.calls import has_specific_resource
from vigilake.functions.logic import any_true, has_elements, is_true
from vigilake.functions.text import empty_to_null, has_text
from vigilake.ingest.resources import flatten_buckets, flatten_roles
from vigilake.operators.joins import lookup_join

_COUNTED_TYPES = {"bucket_count": "S3", "instance_count": "EC2", "role_count": "IAM"}


def overview(log: DataFrame, resources: DataFrame) -> DataFrame:
    """Return one row with resource counts by type, the call count and the exact user count."""
    resource_type = F.col("resource_type")
    resource_counts = resources.agg(
        *(
            F.count_if(resource_type == type_name).alias(name)
            for name, type_name in _COUNTED_TYPES.items()
        ),
        F.count_if(~is_true(resource_type.isin(*_COUNTED_TYPES.values()))).alias(
            "other_count"
        ),
    )
    activity_counts = log.agg(
        F.count("*").alias("log_events"),
        F.count_distinct("user_name").alias("unique_users"),
    )
    combined = resource_counts.unionByName(activity_counts, allowMissingColumns=True)
    return combined.agg(*(F.max(name).alias(name) for name in combined.columns))


def admin_shares(resources: DataFrame) -> DataFrame:
    """Compute the share of resources with admin privileges, per type and overall (see `scope`)."""
    count_cols = ("resources", "admin_resources")
    by_type = resources.groupBy("resource_type").agg(
        F.count("*").alias("resources"),
        F.count_if(OVERPRIVILEGED_ROLE.broken()).alias("admin_resources"),
    )
    # A rollup would produce no grand total row for an empty inventory.
    totals = by_type.agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in count_cols)
    )
    return (
        by_type.select(F.lit("type").alias("scope"), "*")
        .unionByName(totals.withColumn("scope", F.lit("all")), allowMissingColumns=True)
        .withColumn("admin_share", F.try_divide("admin_resources", "resources"))
    )


def violations_by_environment(resources: DataFrame) -> DataFrame:
    """Count resources violating each rule, by `env` tag and type. Requires the raw `Tags` column."""
    env_tag = F.get(F.filter("Tags", lambda tag: tag["Key"] == "env"), 0)["Value"]
    environment = F.coalesce(empty_to_null(F.lower(env_tag)), F.lit("untagged"))
    return (
        resources.groupBy(environment.alias("environment"), "resource_type")
        .agg(
            F.count("*").alias("resources"),
            *(F.count_if(rule.broken()).alias(rule.key) for rule in RESOURCE_RULES),
            F.count_if(violates_any()).alias("flagged"),
        )
        .withColumn("flagged_share", F.col("flagged") / F.col("resources"))
    )


def sensitive_unencrypted_buckets(raw_buckets: DataFrame) -> DataFrame:
    """Return unencrypted buckets that are tagged as sensitive."""
    return (
        flatten_buckets(raw_buckets, "Name", "Tags")
        .where(_is_tagged_sensitive() & NO_ENCRYPTION.broken())
        .select("resource_id", F.col("Name").alias("bucket_name"), "public_access")
    )


def public_unlogged_buckets(raw_buckets: DataFrame) -> DataFrame:
    """Return public buckets that have no access logging configured."""
    return (
        flatten_buckets(raw_buckets, "Name", "BucketAcl", "Logging")
        .where(PUBLIC_STORAGE.broken() & F.col("Logging").isNull())
        .select(
            "resource_id",
            F.col("Name").alias("bucket_name"),
            F.col("BucketAcl").alias("bucket_acl"),
            is_true(F.col("BucketAcl") == "public-read-write").alias("public_write"),
            "encryption",
        )
    )


def unsafe_log_targets(raw_buckets: DataFrame) -> DataFrame:
    """Return buckets that write access logs to an unsafe target bucket.

    `problem` is the first matching condition: no bucket has the target's name (`missing`), the
    target is the bucket `itself`, or any listing of the target is `public` or `unencrypted`.
    """
    buckets = flatten_buckets(raw_buckets, "Name", "Logging")
    target = F.col("log_target")
    sources = buckets.select("resource_id", "Name", "Logging.TargetBucket").toDF(
        "resource_id", "bucket_name", "log_target"
    )
    targets = buckets.groupBy(F.col("Name").alias("log_target")).agg(
        any_true(PUBLIC_STORAGE.broken()).alias("is_public"),
        any_true(NO_ENCRYPTION.broken()).alias("is_unencrypted"),
    )
    problem = (
        F.when(F.col("is_public").isNull(), "missing")
        .when(target == F.col("bucket_name"), "itself")
        .when(F.col("is_public"), "public")
        .when(F.col("is_unencrypted"), "unencrypted")
    )
    return (
        lookup_join(
            sources.where(has_text(target)).distinct(), targets, ["log_target"], "left"
        )
        .select(*sources.columns, problem.alias("problem"))
        .where(F.col("problem").isNotNull())
    )


def undocumented_admin_roles(raw_roles: DataFrame) -> DataFrame:
    """Return admin roles that have neither tags nor a description."""
    is_documented = has_elements(F.col("Tags")) | has_text(F.col("Description"))
    return (
        flatten_roles(
            raw_roles, "RoleName", "Arn", "MaxSessionDuration", "Tags", "Description"
        )
        .where(OVERPRIVILEGED_ROLE.broken() & ~is_documented)
        .select(
            "resource_id",
            F.col("RoleName").alias("role_name"),
            F.col("Arn").alias("role_arn"),
            F.col("MaxSessionDuration").alias("max_session_seconds"),
        )
    )


def admin_role_ids(raw_roles: DataFrame) -> DataFrame:
    """Return the distinct `resource_id` values of admin roles."""
    admin_roles = flatten_roles(raw_roles).where(
        OVERPRIVILEGED_ROLE.broken() & has_specific_resource()
    )
    return admin_roles.select("resource_id").distinct()


def exposed_buckets(raw_buckets: DataFrame) -> DataFrame:
    """Return the ID and `is_sensitive` flag of unencrypted buckets that are public or sensitive."""
    return (
        flatten_buckets(raw_buckets, "Tags")
        .where(has_specific_resource() & NO_ENCRYPTION.broken())
        .where(PUBLIC_STORAGE.broken() | _is_tagged_sensitive())
        .groupBy("resource_id")
        .agg(any_true(_is_tagged_sensitive()).alias("is_sensitive"))
    )


def _is_tagged_sensitive() -> Column:
    return F.exists(
        "Tags",
        lambda tag: (tag["Key"] == "data-classification")
        & (tag["Value"] == "sensitive"),
    )
