"""DuckDB reference queries that tests use to verify the final results of the streaming jobs."""

from vigilake.detection.sql import RESOURCE_FINDINGS
from vigilake.ingest import sql as ingest
from vigilake.investigations.sql import BUSY_SESSIONS, SUCCESSFUL_ATTRIBUTED_CALLS
from vigilake.plans.sql import FIRST_DELIVERIES

DISTINCT_FILE_EVENTS = f"""
WITH events AS (SELECT event_id, {ingest.LOG_COLUMNS} FROM ({ingest.FILE_RECORDS}) WHERE kept)
SELECT DISTINCT * FROM events WHERE event_id IS NOT NULL
UNION ALL
SELECT * FROM events WHERE event_id IS NULL
"""

USER_SESSIONS = f"SELECT * EXCLUDE (actions) FROM ({BUSY_SESSIONS})"

ROLE_GRANT_ALERTS = f"""
SELECT DISTINCT user_name, resource_id, c.event_time AS created_at, a.event_time AS attached_at
FROM ({SUCCESSFUL_ATTRIBUTED_CALLS}) c JOIN ({SUCCESSFUL_ATTRIBUTED_CALLS}) a USING (user_name, resource_id)
WHERE c.action = 'CreateRole' AND a.action = 'AttachRolePolicy'
    AND a.event_time > c.event_time AND a.event_time <= c.event_time + INTERVAL 1 HOUR
"""

PUBLIC_BUCKET_ALERTS = """
SELECT * EXCLUDE (status),
    EXISTS (FROM resource_rows r WHERE r.resource_id = l.resource_id AND NOT encryption)
        AS unencrypted
FROM access_logs l
WHERE status = 'success' AND action IN ('GetObject', 'PutObject', 'DeleteObject')
    AND resource_id <> 'unknown' AND resource_id IN (
        SELECT resource_id FROM resource_rows WHERE resource_type = 'S3' AND public_access)
"""

FAILURE_COUNTS = f"""
SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, count(*) AS calls,
    count(*) FILTER (status = 'fail') AS failures,
    count(*) FILTER (status = 'fail' AND action = 'ConsoleLogin') AS failed_logins
FROM ({FIRST_DELIVERIES}) WHERE delivered_at <= event_time + INTERVAL 1 HOUR GROUP BY 1
"""

OPEN_FINDINGS = f"""
WITH listed AS ({ingest.LATEST_LISTINGS})
SELECT s.account_id, s.collected_at, found.*
FROM ({ingest.LATEST_SNAPSHOTS}) s, LATERAL (
    WITH resource_rows AS (SELECT * FROM listed WHERE listed.file_id = s.file_id)
    {RESOURCE_FINDINGS}) found
"""
