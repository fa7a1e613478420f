"""The posture checks stated in plain DuckDB SQL, which the tests compare the jobs with."""

from vigilake.detection.sql import RESOURCE_FINDINGS
from vigilake.ingest import sql as ingest

OVERVIEW = """
SELECT count(*) FILTER (resource_type = 'S3') AS bucket_count,
    count(*) FILTER (resource_type = 'EC2') AS instance_count,
    count(*) FILTER (resource_type = 'IAM') AS role_count,
    count(*) - bucket_count - instance_count - role_count AS other_count,
    (SELECT count(*) FROM access_logs) AS log_events,
    (SELECT count(DISTINCT user_name) FROM access_logs) AS unique_users
FROM resource_rows
"""

ADMIN_SHARES = """
SELECT if(grouping(resource_type) = 1, 'all', 'type') AS scope, resource_type,
    count(*) AS resources, count(*) FILTER (iam_role = 'admin') AS admin_resources,
    admin_resources / nullif(resources, 0) AS admin_share
FROM resource_rows GROUP BY ROLLUP (resource_type)
"""

VIOLATIONS_BY_ENVIRONMENT = f"""
SELECT environment, resource_type, count(*) AS resources,
    count(*) FILTER (broken[1]) AS public_storage, count(*) FILTER (broken[2]) AS open_ssh,
    count(*) FILTER (broken[3]) AS overprivileged_role,
    count(*) FILTER (broken[4]) AS no_encryption,
    count(*) FILTER (broken[5]) AS monitoring_disabled,
    count(*) FILTER (list_contains(broken, true)) AS flagged, flagged / resources AS flagged_share
FROM (
    SELECT resource_type,
        coalesce(nullif(lower([t."Value" FOR t IN tags IF t."Key" = 'env'][1]), ''), 'untagged')
            AS environment,
        [resource_type = 'S3' AND public_access,
            resource_type = 'EC2' AND port_open = 22 AND public_access, iam_role = 'admin',
            NOT encryption, resource_type = 'EC2' AND NOT monitoring_enabled] AS broken
    FROM ({ingest.BUCKETS_WITH_ROWS} UNION ALL BY NAME {ingest.INSTANCES_WITH_ROWS}
        UNION ALL BY NAME {ingest.ROLES_WITH_ROWS}))
GROUP BY 1, 2
"""

SENSITIVE_UNENCRYPTED_BUCKETS = f"""
SELECT resource_id, name AS bucket_name, public_access FROM ({ingest.BUCKETS_WITH_ROWS})
WHERE NOT encryption
    AND len([t FOR t IN tags IF t."Key" = 'data-classification' AND t."Value" = 'sensitive']) > 0
"""

PUBLIC_UNLOGGED_BUCKETS = f"""
SELECT resource_id, name AS bucket_name, bucketacl AS bucket_acl,
    (bucketacl = 'public-read-write') IS TRUE AS public_write, encryption
FROM ({ingest.BUCKETS_WITH_ROWS}) WHERE public_access AND logging IS NULL
"""

UNSAFE_LOG_TARGETS = f"""
SELECT s.resource_id, s.name AS bucket_name, s.logging.TargetBucket AS log_target,
    CASE WHEN count(t.name) = 0 THEN 'missing' WHEN bool_or(t.name = s.name) THEN 'itself'
        WHEN bool_or(t.public_access) THEN 'public'
        WHEN bool_or(NOT t.encryption) THEN 'unencrypted' END AS problem
FROM ({ingest.BUCKETS_WITH_ROWS}) s
LEFT JOIN ({ingest.BUCKETS_WITH_ROWS}) t ON t.name = s.logging.TargetBucket
WHERE s.logging.TargetBucket <> '' GROUP BY 1, 2, 3 HAVING problem IS NOT NULL
"""

UNDOCUMENTED_ADMIN_ROLES = f"""
SELECT resource_id, rolename AS role_name, arn AS role_arn,
    maxsessionduration AS max_session_seconds
FROM ({ingest.ROLES_WITH_ROWS})
WHERE iam_role = 'admin' AND coalesce(len(tags), 0) = 0 AND coalesce(description, '') = ''
"""

SSH_ADMIN_PATHS = f"""
SELECT resource_id, bool_or(rule = 'Monitoring Disabled') AS unmonitored,
    bool_or(rule = 'No Encryption') AS unencrypted
FROM ({RESOURCE_FINDINGS}) WHERE resource_id <> 'unknown' GROUP BY resource_id
HAVING bool_or(rule = 'Open SSH Port') AND bool_or(rule = 'Over-Privileged Role')
"""

ENRICHED_LOG = """
SELECT l.*, r.resource_id IS NOT NULL AS in_inventory, r.* EXCLUDE (resource_id)
FROM access_logs l LEFT JOIN (
    SELECT resource_id, min(resource_type) AS resource_type,
        bool_or(public_access IS TRUE) AS is_public,
        bool_or((iam_role = 'admin') IS TRUE) AS is_admin,
        bool_or(encryption IS FALSE) AS is_unencrypted
    FROM resource_rows WHERE resource_id <> 'unknown' GROUP BY resource_id
) r ON r.resource_id = l.resource_id
"""

FLAGGED_ACTIVITY = f"""
SELECT resource_id, rules, count(status) AS calls, count(*) FILTER (status = 'fail') AS failures,
    count(DISTINCT user_name) AS users, count(DISTINCT ip_address) AS addresses,
    max(event_time) AS last_call
FROM (
    SELECT resource_id, string_agg(DISTINCT rule, ', ' ORDER BY rule) AS rules
    FROM ({RESOURCE_FINDINGS}) WHERE resource_id <> 'unknown' GROUP BY resource_id)
LEFT JOIN access_logs USING (resource_id)
GROUP BY resource_id, rules
"""

UNASSUMED_ADMIN_ROLES = """
SELECT resource_id, count(*) FILTER (action = 'AssumeRole' AND status = 'fail') AS denied_attempts,
    count(status) FILTER (action IS DISTINCT FROM 'AssumeRole') AS other_calls,
    max(event_time) AS last_call
FROM (
    SELECT DISTINCT resource_id FROM resource_rows
    WHERE resource_type = 'IAM' AND iam_role = 'admin' AND resource_id <> 'unknown')
LEFT JOIN access_logs USING (resource_id)
GROUP BY resource_id HAVING count(*) FILTER (action = 'AssumeRole' AND status = 'success') = 0
"""

PERMISSIONS = """
SELECT instanceid, vpcid, publicipaddress, unnest(p.IpRanges).CidrIp AS cidr,
    if(p.IpProtocol = '-1', 0, p.FromPort) AS low, if(p.IpProtocol = '-1', 65535, p.ToPort) AS high
FROM (
    SELECT *, unnest(g.IpPermissions) AS p
    FROM (SELECT *, unnest(securitygroups) AS g FROM ec2_instances WHERE instanceid IS NOT NULL))
WHERE p.IpProtocol = '-1' OR (p.IpProtocol = 'tcp' AND p.FromPort <= p.ToPort)
"""

WORLD_OPEN_PORT_RANGES = f"""
WITH ranges AS (
    SELECT DISTINCT instanceid AS id, greatest(low, 0) AS first, least(high, 65535) AS last
    FROM ({PERMISSIONS})
    WHERE publicipaddress <> '' AND cidr = '0.0.0.0/0' AND high >= 0 AND low <= 65535)
SELECT s.id AS resource_id, s.first::INT AS from_port, min(e.last)::INT AS to_port
FROM ranges s JOIN ranges e ON e.id = s.id AND e.last >= s.first
WHERE NOT EXISTS (FROM ranges r WHERE r.id = s.id AND s.first - 1 BETWEEN r.first AND r.last)
    AND NOT EXISTS (FROM ranges r WHERE r.id = e.id AND e.last + 1 BETWEEN r.first AND r.last)
GROUP BY 1, 2
"""

SSH_RULE_DISAGREEMENTS = f"""
SELECT resource_id, if(flagged, 'false_alarm', 'missed') AS verdict, lowest_port
FROM (
    SELECT resource_id, bool_or((public_access AND port_open = 22) IS TRUE) AS flagged,
        min(port_open) FILTER (public_access) AS lowest_port
    FROM ({ingest.INSTANCES_WITH_ROWS}) WHERE instanceid IS NOT NULL GROUP BY resource_id)
WHERE flagged <> (resource_id IN (
    SELECT resource_id FROM ({WORLD_OPEN_PORT_RANGES}) WHERE 22 BETWEEN from_port AND to_port))
"""

_IPV4_PATTERN = (
    r"((25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
)
_IPV4_AS_INTEGER = "((o[1] * 256 + o[2]) * 256 + o[3]) * 256 + o[4]"

SSH_REACHABILITY = rf"""
WITH RECURSIVE doors AS (SELECT * FROM ({PERMISSIONS}) WHERE 22 BETWEEN low AND high),
networks AS (SELECT DISTINCT instanceid, vpcid FROM ec2_instances),
addresses AS (
    SELECT DISTINCT instanceid, {_IPV4_AS_INTEGER} AS address
    FROM (
        SELECT instanceid, try_cast(split(privateipaddress, '.') AS BIGINT[]) AS o
        FROM ec2_instances WHERE regexp_full_match(privateipaddress, '{_IPV4_PATTERN}'))),
admitted AS (
    SELECT DISTINCT instanceid, {_IPV4_AS_INTEGER} AS network, 32 - o[5] AS host_bits
    FROM (
        SELECT instanceid, try_cast(regexp_split_to_array(cidr, '[./]') AS BIGINT[]) AS o
        FROM doors WHERE regexp_full_match(cidr, '{_IPV4_PATTERN}/(3[0-2]|[12]?\d)'))),
steps AS MATERIALIZED (
    SELECT DISTINCT a.instanceid AS source, b.instanceid AS target
    FROM (FROM addresses JOIN networks USING (instanceid)) a
    JOIN (FROM admitted JOIN networks USING (instanceid)) b USING (vpcid)
    WHERE address >> host_bits = network >> host_bits),
reached(id, hops) USING KEY (id) AS (
    SELECT DISTINCT instanceid, 0 FROM doors
    WHERE cidr = '0.0.0.0/0'
        AND instanceid IN (SELECT instanceid FROM ec2_instances WHERE publicipaddress <> '')
    UNION ALL
    SELECT DISTINCT target, hops + 1 FROM reached JOIN steps ON source = id
    WHERE target NOT IN (SELECT id FROM recurring.reached))
SELECT id AS resource_id, hops,
    bool_or((lower(iaminstanceprofile.Arn) LIKE '%admin%') IS TRUE) AS is_admin
FROM reached JOIN ec2_instances ON instanceid = id GROUP BY 1, 2
"""

DATED_SETTING_CHANGES = f"""
SELECT account_id, resource_type, resource_id, file_id, setting, collected_at,
    lag(new_value) OVER history AS old_value, new_value,
    lag(collected_at) OVER history AS previous_at
FROM (
    SELECT *,
        unnest(['public_access', 'port_open', 'iam_role', 'encryption', 'monitoring_enabled'])
            AS setting,
        unnest([public_access::VARCHAR, port_open::VARCHAR, iam_role, encryption::VARCHAR,
            monitoring_enabled::VARCHAR]) AS new_value
    FROM (
        SELECT * FROM ({ingest.NUMBERED_LISTINGS}) WHERE resource_id <> 'unknown'
        QUALIFY place = max(place) OVER (PARTITION BY file_id, resource_type, resource_id)))
WINDOW history AS (
    PARTITION BY account_id, resource_type, resource_id, setting ORDER BY collected_at, file_id)
QUALIFY row_number() OVER history > 1 AND old_value IS DISTINCT FROM new_value
"""

SETTING_CHANGES = f"SELECT * EXCLUDE (previous_at) FROM ({DATED_SETTING_CHANGES})"

ATTRIBUTED_CHANGES = f"""
SELECT c.*, event_time AS changed_at, user_name AS changed_by, action
FROM ({DATED_SETTING_CHANGES}) c LEFT JOIN (
    SELECT * FROM ({ingest.FILE_RECORDS}) WHERE status = 'success'
) l ON l.resource_id = c.resource_id AND event_time > previous_at AND event_time <= collected_at
    AND regexp_full_match(action, CASE resource_type || ' ' || setting
        WHEN 'S3 public_access' THEN 'PutBucketAcl|(Put|Delete)Bucket(Policy|PublicAccessBlock)'
        WHEN 'S3 encryption' THEN '(Put|Delete)BucketEncryption'
        WHEN 'EC2 public_access' THEN '(Associate|Disassociate)Address|(Start|Stop)Instances'
        WHEN 'EC2 port_open' THEN '(Authorize|Revoke)SecurityGroupIngress|ModifyInstanceAttribute'
        WHEN 'EC2 iam_role'
            THEN '(Associate|Disassociate)IamInstanceProfile|ReplaceIamInstanceProfileAssociation'
        WHEN 'EC2 encryption' THEN '(Attach|Detach)Volume|CreateReplaceRootVolumeTask'
        WHEN 'EC2 monitoring_enabled' THEN '(Monitor|Unmonitor)Instances'
        WHEN 'IAM iam_role' THEN '(Attach|Detach|Put|Delete)RolePolicy' END)
QUALIFY row_number() OVER (PARTITION BY c.file_id, resource_type, c.resource_id, setting
    ORDER BY event_time DESC, user_name DESC, action DESC) = 1
"""

CALLS_WHILE_PUBLIC = f"""
SELECT s.resource_id, collected_at, count(*) AS calls, count(DISTINCT user_name) AS users,
    min(event_time) AS first_call, max(event_time) AS last_call
FROM (SELECT * FROM ({ingest.FILE_LOG}) WHERE status = 'success' AND event_time IS NOT NULL) l
ASOF JOIN (
    SELECT resource_id, collected_at, bool_or(public_access) AS is_public
    FROM ({ingest.LISTINGS}) WHERE resource_type = 'S3' AND resource_id <> 'unknown' GROUP BY ALL
) s ON s.resource_id = l.resource_id AND event_time >= collected_at
GROUP BY 1, 2 HAVING bool_or(is_public)
"""
