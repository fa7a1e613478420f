"""DuckDB reference queries that the tests use to validate the ingestion jobs."""

_FLAT_RECORD = r"""
    CASE WHEN regexp_full_match(
        raw_time, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?')
    THEN try_cast(left(raw_time, 19) AS TIMESTAMP) END AS event_time,
    nullif(lower(regexp_replace(raw_user, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), '') AS user_name,
    nullif(regexp_replace(raw_address, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '') AS ip_address,
    nullif(coalesce(raw_action, 'unknown'), '') AS action,
    coalesce([target FOR target IN targets IF target <> ''][1], 'unknown') AS resource_id,
    CASE WHEN error_code <> '' OR lower(outcome) = 'failure' THEN 'fail' ELSE 'success' END
        AS status,
    coalesce(raw_user <> '' AND raw_address <> '', false) AS kept
"""

LOG_COLUMNS = "event_time, user_name, ip_address, action, resource_id, status"

FLAT_RECORDS = f"""
SELECT *, {_FLAT_RECORD}
FROM (
    SELECT eventid AS event_id, delivered_at, eventtime AS raw_time, eventname AS raw_action,
        useridentity.userName AS raw_user, sourceipaddress AS raw_address,
        errorcode AS error_code, responseelements.ConsoleLogin AS outcome,
        p.policyArn AS policy_arn,
        [p.bucketName, p.instanceId, p.roleName, p.userName, p.instancesSet.items[1].instanceId]
            AS targets
    FROM (SELECT *, requestparameters AS p FROM audit_records))
"""

ACCESS_LOG = f"SELECT {LOG_COLUMNS} FROM ({FLAT_RECORDS}) WHERE kept"

FILE_RECORDS = f"""
SELECT *, {_FLAT_RECORD}
FROM (
    SELECT file_id, r ->> '$.eventID' AS event_id, r ->> '$.eventTime' AS raw_time,
        r ->> '$.eventName' AS raw_action, r ->> '$.userIdentity.userName' AS raw_user,
        r ->> '$.sourceIPAddress' AS raw_address, r ->> '$.errorCode' AS error_code,
        r ->> '$.responseElements.ConsoleLogin' AS outcome,
        json_extract_string(json_extract(r, '$.requestParameters'), ['$.bucketName',
            '$.instanceId', '$.roleName', '$.userName', '$.instancesSet.items[0].instanceId'])
            AS targets
    FROM (
        SELECT file_id, unnest(json_extract(body, '$.Records[*]')) AS r
        FROM audit_files WHERE json_valid(body)))
"""

FILE_LOG = f"SELECT file_id, {LOG_COLUMNS} FROM ({FILE_RECORDS}) WHERE kept"

_BUCKET_ROW = """
    coalesce(bucketid, 'unknown') AS resource_id, 'S3' AS resource_type,
    (publicaccessblockconfiguration.BlockPublicAcls
        AND publicaccessblockconfiguration.RestrictPublicBuckets) IS NOT TRUE AS public_access,
    NULL::INT AS port_open, 'read-only' AS iam_role,
    (len(serversideencryptionconfiguration.Rules) > 0) IS TRUE AS encryption,
    NULL::BOOLEAN AS monitoring_enabled
"""

_INSTANCE_ROW = """
    coalesce(instanceid, 'unknown') AS resource_id, 'EC2' AS resource_type,
    (publicipaddress <> '') IS TRUE AS public_access,
    try_cast(list_min([list_min([p.FromPort FOR p IN g.IpPermissions]) FOR g IN securitygroups])
        AS INT) AS port_open,
    CASE WHEN lower(iaminstanceprofile.Arn) LIKE '%admin%' THEN 'admin'
        WHEN lower(iaminstanceprofile.Arn) LIKE '%read%' THEN 'read-only'
        ELSE 'user' END AS iam_role,
    blockdevicemappings[1].Ebs."Encrypted" IS TRUE AS encryption,
    (lower(monitoring.State) = 'enabled') IS TRUE AS monitoring_enabled
"""

_POLICY_NAMES = """[
    regexp_extract(p.PolicyArn, '^arn:aws:iam::aws:policy/(.*)$', 1)
    FOR p IN if(len(attachedpolicies) > 0, attachedpolicies, inlinepolicies)]"""

_ROLE_ROW = f"""
    coalesce(roleid, 'unknown') AS resource_id, 'IAM' AS resource_type, false AS public_access,
    NULL::INT AS port_open,
    CASE WHEN list_has_any({_POLICY_NAMES}, ['AdministratorAccess', 'PowerUserAccess'])
            THEN 'admin'
        WHEN list_has_any({_POLICY_NAMES},
                ['ReadOnlyAccess', 'AmazonS3ReadOnlyAccess', 'CloudWatchReadOnlyAccess'])
            THEN 'read-only'
        ELSE 'user' END AS iam_role,
    true AS encryption, NULL::BOOLEAN AS monitoring_enabled
"""

BUCKET_ROWS = f"SELECT {_BUCKET_ROW} FROM s3_buckets"
INSTANCE_ROWS = f"SELECT {_INSTANCE_ROW} FROM ec2_instances"
ROLE_ROWS = f"SELECT {_ROLE_ROW} FROM iam_roles"
INVENTORY = f"{BUCKET_ROWS} UNION ALL {INSTANCE_ROWS} UNION ALL {ROLE_ROWS}"

BUCKETS_WITH_ROWS = f"SELECT *, {_BUCKET_ROW} FROM s3_buckets"
INSTANCES_WITH_ROWS = f"SELECT *, {_INSTANCE_ROW} FROM ec2_instances"
ROLES_WITH_ROWS = f"SELECT *, {_ROLE_ROW} FROM iam_roles"

VALID_SNAPSHOTS = """
SELECT * FROM resource_files WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
"""

LATEST_SNAPSHOTS = f"""
SELECT * FROM ({VALID_SNAPSHOTS})
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY collected_at DESC, file_id DESC) = 1
"""

NUMBERED_LISTINGS = f"""
WITH items AS (
    SELECT file_id, account_id, collected_at, section,
        unnest(elements) AS item, generate_subscripts(elements, 1) AS place
    FROM (
        SELECT *, json_extract(body, '$.' || section)::JSON[] AS elements
        FROM (
            SELECT *, unnest(['S3Buckets', 'EC2Instances', 'IAMRoles']) AS section
            FROM ({VALID_SNAPSHOTS}))))
SELECT file_id, account_id, collected_at, {_BUCKET_ROW}, place
FROM (
    SELECT *, unnest(from_json(item, '{{"BucketId": "VARCHAR",
        "PublicAccessBlockConfiguration":
            {{"BlockPublicAcls": "BOOLEAN", "RestrictPublicBuckets": "BOOLEAN"}},
        "ServerSideEncryptionConfiguration": {{"Rules": ["JSON"]}}}}'))
    FROM items WHERE section = 'S3Buckets')
UNION ALL
SELECT file_id, account_id, collected_at, {_INSTANCE_ROW}, place
FROM (
    SELECT *, unnest(from_json(item, '{{"InstanceId": "VARCHAR", "PublicIpAddress": "VARCHAR",
        "SecurityGroups": [{{"IpPermissions": [{{"FromPort": "BIGINT"}}]}}],
        "IamInstanceProfile": {{"Arn": "VARCHAR"}}, "Monitoring": {{"State": "VARCHAR"}},
        "BlockDeviceMappings": [{{"Ebs": {{"Encrypted": "BOOLEAN"}}}}]}}'))
    FROM items WHERE section = 'EC2Instances')
UNION ALL
SELECT file_id, account_id, collected_at, {_ROLE_ROW}, place
FROM (
    SELECT *, unnest(from_json(item, '{{"RoleId": "VARCHAR",
        "AttachedPolicies": [{{"PolicyArn": "VARCHAR"}}],
        "InlinePolicies": [{{"PolicyArn": "VARCHAR"}}]}}'))
    FROM items WHERE section = 'IAMRoles')
"""

LISTINGS = f"SELECT * EXCLUDE (place) FROM ({NUMBERED_LISTINGS})"

LATEST_LISTINGS = f"""
SELECT * FROM ({LISTINGS}) WHERE file_id IN (SELECT file_id FROM ({LATEST_SNAPSHOTS}))
"""

QUALITY_BY_DAY = f"""
SELECT delivered_at::DATE AS delivery_date, count(*) AS records,
    count(*) FILTER (coalesce(raw_user, '') = '') AS no_user,
    count(*) FILTER (raw_user <> '' AND coalesce(raw_address, '') = '') AS no_address,
    count(*) FILTER (r.kept) AS kept,
    count(*) FILTER (r.kept AND coalesce(raw_time, '') = '') AS no_time,
    count(*) FILTER (r.kept AND raw_time <> '' AND event_time IS NULL) AS bad_time,
    count(*) FILTER (r.kept AND delivered_at > event_time + INTERVAL 1 HOUR) AS late,
    count(*) FILTER (delivery > 1) AS redelivered
FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY delivered_at) AS delivery
    FROM ({FLAT_RECORDS})) r
GROUP BY 1
"""
