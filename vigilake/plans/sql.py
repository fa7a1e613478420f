"""DuckDB reference queries that tests use to verify the results of the end-to-end jobs."""

from vigilake.detection.sql import ALL_FINDINGS
from vigilake.ingest import sql as ingest

FINDINGS_IN_FILES = f"""
WITH access_logs AS ({ingest.FILE_LOG}),
resource_rows AS (
    SELECT * REPLACE (nullif(resource_id, '') AS resource_id) FROM ({ingest.LATEST_LISTINGS}))
{ALL_FINDINGS}
"""

FINDINGS_IN_RAW_TABLES = f"""
WITH access_logs AS ({ingest.ACCESS_LOG}), resource_rows AS ({ingest.INVENTORY})
{ALL_FINDINGS}
"""

INGEST_SUMMARY = f"""
SELECT 'logs' AS dataset, (SELECT count(*) FROM audit_files) AS files_read,
    (SELECT count(*) FROM audit_files
        WHERE CASE WHEN json_valid(body) THEN json_type(body) <> 'OBJECT' ELSE true END)
        AS files_broken,
    count(*) AS items_read, count(*) FILTER (NOT kept) AS items_skipped,
    count(*) FILTER (kept) AS rows_written
FROM ({ingest.FILE_RECORDS})
UNION ALL
SELECT 'resources', (SELECT count(*) FROM resource_files),
    (SELECT count(*) FROM resource_files ANTI JOIN ({ingest.VALID_SNAPSHOTS}) USING (file_id)),
    count(*), 0, count(*)
FROM ({ingest.LISTINGS})
"""

FIRST_DELIVERIES = f"""
SELECT event_id, delivered_at, {ingest.LOG_COLUMNS}
FROM ({ingest.FLAT_RECORDS})
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY delivered_at) = 1 AND kept
"""

CURRENT_INVENTORY = f"""
SELECT * EXCLUDE (file_id, collected_at, place), min(collected_at) OVER resource AS first_seen,
    collected_at AS last_seen,
    file_id IN (SELECT file_id FROM ({ingest.LATEST_SNAPSHOTS})) AS is_present
FROM ({ingest.NUMBERED_LISTINGS}) WHERE resource_id <> 'unknown'
WINDOW resource AS (PARTITION BY account_id, resource_type, resource_id)
QUALIFY row_number() OVER (resource ORDER BY collected_at DESC, file_id DESC, place DESC) = 1
"""

FINDINGS_HISTORY = f"""
WITH scans AS (
    SELECT file_id, row_number() OVER account AS scan, lead(collected_at) OVER account AS next_at
    FROM ({ingest.VALID_SNAPSHOTS})
    WINDOW account AS (PARTITION BY account_id ORDER BY collected_at, file_id)),
verdicts AS (
    SELECT *,
        unnest(['Public Storage', 'Open SSH Port', 'Over-Privileged Role', 'No Encryption',
            'Monitoring Disabled']) AS rule,
        unnest(['HIGH', 'HIGH', 'MEDIUM', 'MEDIUM', 'LOW']) AS severity,
        unnest([resource_type = 'S3' AND public_access,
            resource_type = 'EC2' AND port_open = 22 AND public_access, iam_role = 'admin',
            NOT encryption, resource_type = 'EC2' AND NOT monitoring_enabled]) AS broken
    FROM ({ingest.LISTINGS}) WHERE resource_id <> 'unknown'),
sightings AS (
    SELECT *, lag(scan) OVER (PARTITION BY account_id, rule, resource_id ORDER BY scan) AS before
    FROM (
        SELECT DISTINCT account_id, rule, resource_id, severity, collected_at, scan, next_at
        FROM verdicts JOIN scans USING (file_id) WHERE broken))
SELECT account_id, rule, resource_id, severity, min(collected_at) AS first_seen,
    max(collected_at) AS last_seen,
    count(*) FILTER (before IS DISTINCT FROM scan - 1) AS times_opened,
    arg_max_null(next_at, scan) AS resolved_at
FROM sightings GROUP BY ALL
"""
