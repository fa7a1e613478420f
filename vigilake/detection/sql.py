"""The rules stated in plain DuckDB SQL, which the tests compare the jobs with."""

_RESOURCES_WITH_DEFAULTS = """(
    SELECT *, coalesce(resource_id, 'unknown') AS id, coalesce(resource_type, 'unknown') AS type
    FROM resource_rows)"""

# The report's fixed wording is spelled out again here, so that the tests check it too.
PUBLIC_STORAGE = f"""
SELECT 'HIGH' AS severity, 'Public Storage' AS rule, id AS resource_id,
    'S3 bucket ' || id || ' has public access enabled. '
        || 'Anyone on the internet can read or write its contents.' AS reason
FROM {_RESOURCES_WITH_DEFAULTS} WHERE resource_type = 'S3' AND public_access
"""

OPEN_SSH = f"""
SELECT 'HIGH' AS severity, 'Open SSH Port' AS rule, id AS resource_id,
    'EC2 instance ' || id || ' has port 22 (SSH) open to the public. This allows '
        || 'brute-force and credential-stuffing attacks directly on the server.' AS reason
FROM {_RESOURCES_WITH_DEFAULTS} WHERE resource_type = 'EC2' AND port_open = 22 AND public_access
"""

OVERPRIVILEGED_ROLE = f"""
SELECT 'MEDIUM' AS severity, 'Over-Privileged Role' AS rule, id AS resource_id,
    'Resource ' || id || ' (' || type || ') is assigned the ''admin'' role. '
        || 'Violates least-privilege principle — use scoped roles instead.' AS reason
FROM {_RESOURCES_WITH_DEFAULTS} WHERE iam_role = 'admin'
"""

NO_ENCRYPTION = f"""
SELECT 'MEDIUM' AS severity, 'No Encryption' AS rule, id AS resource_id,
    'Resource ' || id || ' (' || type || ') has encryption disabled. '
        || 'Data at rest is exposed if storage is compromised.' AS reason
FROM {_RESOURCES_WITH_DEFAULTS} WHERE NOT encryption
"""

MONITORING_DISABLED = f"""
SELECT 'LOW' AS severity, 'Monitoring Disabled' AS rule, id AS resource_id,
    'EC2 instance ' || id || ' has CloudWatch detailed monitoring disabled. '
        || 'Reduced metric visibility hampers incident detection and response.' AS reason
FROM {_RESOURCES_WITH_DEFAULTS} WHERE resource_type = 'EC2' AND NOT monitoring_enabled
"""

RESOURCE_FINDINGS = " UNION ALL ".join(
    [PUBLIC_STORAGE, OPEN_SSH, OVERPRIVILEGED_ROLE, NO_ENCRYPTION, MONITORING_DISABLED]
)

FAILURES = "SELECT * FROM access_logs WHERE status = 'fail' AND user_name IS NOT NULL"

LOGINS = """
SELECT * FROM access_logs
WHERE action = 'ConsoleLogin' AND user_name IS NOT NULL AND ip_address IS NOT NULL
    AND event_time IS NOT NULL
"""

FAILURE_WINDOWS = f"""
SELECT s.user_name, s.event_time AS window_start, width, count(*) AS failures,
    max(f.event_time) AS last_failure
FROM (SELECT DISTINCT user_name, event_time, unnest([1, 5, 15]) AS width FROM ({FAILURES})) s
JOIN ({FAILURES}) f ON f.user_name = s.user_name
    AND f.event_time BETWEEN s.event_time AND s.event_time + to_minutes(width)
GROUP BY ALL
"""

LOGIN_WINDOWS = f"""
SELECT s.user_name, s.event_time AS window_start, width,
    count(DISTINCT ip_address) AS addresses,
    string_agg(DISTINCT ip_address, ', ' ORDER BY ip_address) AS address_list
FROM (SELECT DISTINCT user_name, event_time, unnest([10, 30, 60]) AS width FROM ({LOGINS})) s
JOIN ({LOGINS}) l ON l.user_name = s.user_name
    AND l.event_time BETWEEN s.event_time AND s.event_time + to_minutes(width)
GROUP BY ALL
"""

BRUTE_FORCED_USERS = f"""
SELECT user_name, count(*) AS failures, max(event_time) AS last_failure
FROM ({FAILURES})
WHERE user_name IN (SELECT user_name FROM ({FAILURE_WINDOWS}) WHERE width = 5 AND failures >= 5)
GROUP BY user_name
"""

FIRST_SUSPICIOUS_WINDOWS = f"""
SELECT * FROM ({LOGIN_WINDOWS}) WHERE width = 30 AND addresses >= 2
QUALIFY row_number() OVER (PARTITION BY user_name ORDER BY window_start) = 1
"""

ADMIN_CALLS_BY_DATE = """
SELECT event_time::DATE AS event_date, count(*) AS calls
FROM access_logs WHERE lower(user_name) = 'admin' AND event_time IS NOT NULL GROUP BY 1
"""

BRUTE_FORCE = f"""
SELECT 'HIGH' AS severity, 'Brute Force Attempt' AS rule, 'user:' || user_name AS resource_id,
    'User ''' || user_name || ''' had ' || failures || ' failed login attempts, '
        || 'with 5+ failures within a 5-minute window. Possible brute-force attack.' AS reason
FROM ({BRUTE_FORCED_USERS})
"""

SUSPICIOUS_IP = f"""
SELECT 'HIGH' AS severity, 'Suspicious IP Behaviour' AS rule, 'user:' || user_name AS resource_id,
    'User ''' || user_name || ''' logged in from ' || addresses
        || ' distinct IPs within 30 minutes: ' || address_list
        || '. Possible credential compromise or account sharing.' AS reason
FROM ({FIRST_SUSPICIOUS_WINDOWS})
"""

DATED_ADMIN_OVERUSE = f"""
SELECT event_date, calls, 'MEDIUM' AS severity, 'Admin Overuse' AS rule,
    'user:admin' AS resource_id,
    'Admin account performed ' || calls || ' action on ' || event_date || '. High admin '
        || 'activity may indicate privilege misuse or a compromised account.' AS reason
FROM ({ADMIN_CALLS_BY_DATE}) WHERE calls >= 5
"""

ADMIN_OVERUSE = f"SELECT * EXCLUDE (event_date, calls) FROM ({DATED_ADMIN_OVERUSE})"

ALL_FINDINGS = " UNION ALL ".join(
    [RESOURCE_FINDINGS, BRUTE_FORCE, SUSPICIOUS_IP, ADMIN_OVERUSE]
)

THRESHOLD_SWEEP = f"""
SELECT 'Brute Force Attempt' AS rule, threshold, window_minutes,
    (SELECT count(DISTINCT user_name) FROM ({FAILURE_WINDOWS})
        WHERE width = window_minutes AND failures >= threshold) AS findings
FROM (SELECT *, unnest([1, 5, 15]) AS window_minutes FROM unnest([3, 5, 10]) t(threshold))
UNION ALL
SELECT 'Suspicious IP Behaviour', threshold, window_minutes,
    (SELECT count(DISTINCT user_name) FROM ({LOGIN_WINDOWS})
        WHERE width = window_minutes AND addresses >= threshold)
FROM (SELECT *, unnest([10, 30, 60]) AS window_minutes FROM unnest([2, 3, 4]) t(threshold))
UNION ALL
SELECT 'Admin Overuse', threshold, 1440,
    (SELECT count(*) FROM ({ADMIN_CALLS_BY_DATE}) WHERE calls >= threshold)
FROM unnest([5, 50, 500]) t(threshold)
"""
