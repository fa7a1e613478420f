"""Flatten raw S3 buckets, EC2 instances and IAM roles into a common resource schema.

The column expressions accept either a DataFrame of raw resources or a struct parsed from JSON.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.functions.logic import has_elements, is_true
from vigilake.functions.text import has_text
from vigilake.schemas import UNKNOWN

RawResource = Column | DataFrame

# AWS managed policies that determine a role's privilege level.
ADMIN_POLICIES = (
    "arn:aws:iam::aws:policy/AdministratorAccess",
    "arn:aws:iam::aws:policy/PowerUserAccess",
)
READ_ONLY_POLICIES = (
    "arn:aws:iam::aws:policy/ReadOnlyAccess",
    "arn:aws:iam::aws:policy/AmazonS3ReadOnlyAccess",
    "arn:aws:iam::aws:policy/CloudWatchReadOnlyAccess",
)


def flatten_buckets(buckets: DataFrame, *keep: str) -> DataFrame:
    """Return one resource row per bucket record, followed by the raw columns in `keep`."""
    return _flatten(buckets, bucket_row(buckets), keep)


def flatten_instances(instances: DataFrame, *keep: str) -> DataFrame:
    """Return one resource row per instance record, followed by the raw columns in `keep`."""
    return _flatten(instances, instance_row(instances), keep)


def flatten_roles(roles: DataFrame, *keep: str) -> DataFrame:
    """Return one resource row per role record, followed by the raw columns in `keep`."""
    return _flatten(roles, role_row(roles), keep)


def inventory(
    buckets: DataFrame, instances: DataFrame, roles: DataFrame, *keep: str
) -> DataFrame:
    """Flatten and union the raw bucket, instance and role tables."""
    return (
        flatten_buckets(buckets, *keep)
        .unionByName(flatten_instances(instances, *keep))
        .unionByName(flatten_roles(roles, *keep))
    )


def bucket_row(bucket: RawResource) -> Column:
    """Build the resource struct for an S3 bucket.

    A bucket is public unless both `BlockPublicAcls` and `RestrictPublicBuckets` are enabled.
    It is encrypted if it has at least one server-side encryption rule.
    """
    access_block = bucket["PublicAccessBlockConfiguration"]
    return _resource_row(
        "S3",
        bucket["BucketId"],
        public=~is_true(
            access_block["BlockPublicAcls"] & access_block["RestrictPublicBuckets"]
        ),
        role=F.lit("read-only"),
        encrypted=has_elements(bucket["ServerSideEncryptionConfiguration"]["Rules"]),
    )


def instance_row(instance: RawResource) -> Column:
    """Build the resource struct for an EC2 instance.

    Only the lowest open port and the first block device are considered. The privilege level is
    inferred from the instance profile ARN.
    """
    profile_arn = F.lower(instance["IamInstanceProfile"]["Arn"])
    return _resource_row(
        "EC2",
        instance["InstanceId"],
        public=has_text(instance["PublicIpAddress"]),
        role=_role_level(profile_arn.contains("admin"), profile_arn.contains("read")),
        encrypted=is_true(
            F.get(instance["BlockDeviceMappings"], 0)["Ebs"]["Encrypted"]
        ),
        port=F.array_min(inbound_permissions(instance)["FromPort"]),
        monitored=is_true(F.lower(instance["Monitoring"]["State"]) == "enabled"),
    )


def role_row(role: RawResource) -> Column:
    """Build the resource struct for an IAM role.

    The privilege level comes from attached policies, falling back to inline policies if none
    are attached. Roles store no data, so they are treated as private and encrypted.
    """
    attached = role["AttachedPolicies"]["PolicyArn"]
    inline = role["InlinePolicies"]["PolicyArn"]
    policies = F.when(has_elements(attached), attached).otherwise(inline)
    privilege_level = _role_level(
        F.arrays_overlap(policies, F.lit(list(ADMIN_POLICIES))),
        F.arrays_overlap(policies, F.lit(list(READ_ONLY_POLICIES))),
    )
    return _resource_row(
        "IAM",
        role["RoleId"],
        public=F.lit(False),
        role=privilege_level,
        encrypted=F.lit(True),
    )


def inbound_permissions(instance: RawResource) -> Column:
    """Flatten the inbound rules of all of an instance's security groups into one array."""
    return F.flatten(F.array_compact(instance["SecurityGroups"]["IpPermissions"]))


def _role_level(is_admin: Column, is_read_only: Column) -> Column:
    return F.when(is_admin, "admin").when(is_read_only, "read-only").otherwise("user")


def _resource_row(
    resource_type: str,
    resource_id: Column,
    *,
    public: Column,
    role: Column,
    encrypted: Column,
    port: Column | None = None,
    monitored: Column | None = None,
) -> Column:
    return F.struct(
        F.coalesce(resource_id, F.lit(UNKNOWN)).alias("resource_id"),
        F.lit(resource_type).alias("resource_type"),
        public.alias("public_access"),
        F.lit(port).try_cast("int").alias("port_open"),
        role.alias("iam_role"),
        encrypted.alias("encryption"),
        F.lit(monitored).cast("boolean").alias("monitoring_enabled"),
    )


def _flatten(df: DataFrame, row_struct: Column, keep: tuple[str, ...]) -> DataFrame:
    return df.select(row_struct.alias("_row"), *keep).select("_row.*", *keep)
