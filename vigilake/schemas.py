"""Explicit schemas for all inputs and flattened tables. Schema inference is never used.

Raw schemas include only the fields that jobs read, and their names match the JSON keys exactly.
Column names in tables are case-insensitive.
"""

# Placeholder for a missing id, action or type.
UNKNOWN = "unknown"

ACCESS_LOG_SCHEMA = (
    "event_time timestamp_ntz, user_name string, ip_address string, action string, "
    "resource_id string, status string"
)
LOG_COLUMNS = (
    "event_time",
    "user_name",
    "ip_address",
    "action",
    "resource_id",
    "status",
)

RESOURCE_SCHEMA = (
    "resource_id string, resource_type string, public_access boolean, port_open int, "
    "iam_role string, encryption boolean, monitoring_enabled boolean"
)
SETTING_COLUMNS = (
    "public_access",
    "port_open",
    "iam_role",
    "encryption",
    "monitoring_enabled",
)
RESOURCE_COLUMNS = ("resource_id", "resource_type", *SETTING_COLUMNS)

SNAPSHOT_SCHEMA = "file_id bigint, account_id bigint, collected_at timestamp_ntz"
SNAPSHOT_COLUMNS = ("file_id", "account_id", "collected_at")

FINDING_SCHEMA = "severity string, rule string, resource_id string, reason string"
FINDING_COLUMNS = ("severity", "rule", "resource_id", "reason")

REPORT_SUMMARY_SCHEMA = "generated_at string, summary struct<total bigint, HIGH bigint, MEDIUM bigint, LOW bigint>"
REPORT_DOCUMENT_SCHEMA = (
    f"{REPORT_SUMMARY_SCHEMA}, findings array<struct<{FINDING_SCHEMA}>>"
)

AUDIT_RECORD_SCHEMA = """
    eventID string, eventTime string, eventName string, errorCode string, sourceIPAddress string,
    userIdentity struct<userName string>,
    responseElements struct<ConsoleLogin string>,
    requestParameters struct<
        bucketName string, instanceId string, roleName string, userName string, policyArn string,
        instancesSet struct<items array<struct<instanceId string>>>>
"""
AUDIT_DOCUMENT_SCHEMA = f"Records array<struct<{AUDIT_RECORD_SCHEMA}>>"

BUCKET_SCHEMA = """
    BucketId string,
    PublicAccessBlockConfiguration struct<BlockPublicAcls boolean, RestrictPublicBuckets boolean>,
    ServerSideEncryptionConfiguration struct<
        Rules array<struct<ApplyServerSideEncryptionByDefault struct<SSEAlgorithm string>>>>
"""
INSTANCE_SCHEMA = """
    InstanceId string, PublicIpAddress string,
    SecurityGroups array<struct<IpPermissions array<struct<
        IpProtocol string, FromPort bigint, ToPort bigint,
        IpRanges array<struct<CidrIp string>>>>>>,
    IamInstanceProfile struct<Arn string>,
    BlockDeviceMappings array<struct<Ebs struct<Encrypted boolean>>>,
    Monitoring struct<State string>
"""
ROLE_SCHEMA = """
    RoleId string,
    AttachedPolicies array<struct<PolicyArn string>>,
    InlinePolicies array<struct<PolicyArn string>>
"""
INVENTORY_DOCUMENT_SCHEMA = (
    f"S3Buckets array<struct<{BUCKET_SCHEMA}>>, EC2Instances array<struct<{INSTANCE_SCHEMA}>>, "
    f"IAMRoles array<struct<{ROLE_SCHEMA}>>"
)

_TAGS_FIELD = "Tags array<struct<Key string, Value string>>"

TABLE_SCHEMAS = {
    "access_logs": ACCESS_LOG_SCHEMA,
    "resource_rows": RESOURCE_SCHEMA,
    "audit_records": f"{AUDIT_RECORD_SCHEMA}, delivered_at timestamp_ntz",
    "s3_buckets": (
        f"{BUCKET_SCHEMA}, {_TAGS_FIELD}, Name string, BucketAcl string, Logging struct<TargetBucket string>"
    ),
    "ec2_instances": f"{INSTANCE_SCHEMA}, {_TAGS_FIELD}, VpcId string, PrivateIpAddress string",
    "iam_roles": (
        f"{ROLE_SCHEMA}, {_TAGS_FIELD}, RoleName string, Arn string, Description string, "
        "MaxSessionDuration bigint"
    ),
    "audit_files": "file_id bigint, delivered_at timestamp_ntz, body string",
    "resource_files": f"{SNAPSHOT_SCHEMA}, body string",
    "csv_files": "file_id bigint, kind string, body string",
    "case_labels": "case_id bigint, user_name string, case_date date, compromised boolean",
    "rule_guide": (
        "rule string, priority string, recommended_fix string, why_dangerous string, "
        "real_world_fix string"
    ),
}
