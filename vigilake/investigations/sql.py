"""DuckDB reference queries used by the tests to validate the investigation jobs."""

from vigilake.detection import sql as rules
from vigilake.ingest import sql as ingest
from vigilake.posture.sql import SENSITIVE_UNENCRYPTED_BUCKETS

SUCCESSFUL_ATTRIBUTED_CALLS = """
SELECT * FROM access_logs
WHERE status = 'success' AND event_time IS NOT NULL AND user_name IS NOT NULL
    AND resource_id <> 'unknown'
"""

FAILURE_EPISODES = f"""
WITH bursts AS (SELECT * FROM ({rules.FAILURE_WINDOWS}) WHERE width = 5 AND failures >= 5),
starts AS (
    SELECT user_name, window_start AS started_at FROM bursts b
    WHERE NOT EXISTS (SELECT 1 FROM bursts o WHERE o.user_name = b.user_name
        AND o.window_start < b.window_start AND o.last_failure >= b.window_start)),
covered AS (
    SELECT * FROM ({rules.FAILURES}) f
    WHERE EXISTS (SELECT 1 FROM bursts b WHERE b.user_name = f.user_name
        AND f.event_time BETWEEN b.window_start AND b.last_failure))
SELECT c.user_name, started_at, max(event_time) AS ended_at, count(*) AS failures,
    count(*) FILTER (action = 'ConsoleLogin') AS failed_logins,
    count(DISTINCT ip_address) AS addresses
FROM covered c ASOF JOIN starts s ON s.user_name = c.user_name AND event_time >= started_at
GROUP BY ALL
"""

BRUTE_FORCE_SUCCESSES = f"""
SELECT *,
    (SELECT count(*) FROM ({rules.FAILURES}) f
        WHERE f.user_name = s.user_name AND f.ip_address = s.ip_address
            AND f.event_time >= s.first_failure AND f.event_time < s.success_time)
        AS failures_before
FROM (
    SELECT f.user_name, f.ip_address, f.event_time::DATE AS event_date,
        min(f.event_time) AS first_failure, min(l.event_time) AS success_time
    FROM ({rules.FAILURES}) f
    JOIN ({rules.LOGINS}) l ON l.user_name = f.user_name AND l.ip_address = f.ip_address
        AND l.event_time::DATE = f.event_time::DATE AND l.event_time > f.event_time
    WHERE l.status = 'success'
        AND f.user_name IN (SELECT user_name FROM ({rules.BRUTE_FORCED_USERS}))
    GROUP BY ALL) s
"""

BRUTE_FORCE_WITHOUT_SUCCESS = f"""
SELECT * FROM ({rules.BRUTE_FORCED_USERS}) ANTI JOIN ({BRUTE_FORCE_SUCCESSES}) USING (user_name)
"""

TAKEOVERS = f"""
WITH inside AS (
    SELECT * FROM ({rules.FIRST_SUSPICIOUS_WINDOWS}) JOIN ({rules.LOGINS}) USING (user_name)
    WHERE event_time BETWEEN window_start AND window_start + INTERVAL 30 MINUTE)
SELECT * FROM (
    SELECT user_name, window_start, addresses, event_time AS success_time,
        ip_address AS success_ip,
        (SELECT count(*) FROM inside f
            WHERE f.user_name = s.user_name AND f.status = 'fail' AND f.event_time < s.event_time)
            AS failures_before
    FROM inside s WHERE status = 'success')
WHERE failures_before > 0
QUALIFY row_number() OVER (PARTITION BY user_name ORDER BY success_time, success_ip) = 1
"""

STUFFING_SOURCES = f"""
WITH attempts AS (SELECT * FROM ({rules.LOGINS}) WHERE status = 'fail'),
windows AS (
    SELECT s.ip_address, s.event_time, count(DISTINCT a.user_name) AS users
    FROM attempts s JOIN attempts a ON a.ip_address = s.ip_address
        AND a.event_time BETWEEN s.event_time AND s.event_time + INTERVAL 30 MINUTE
    GROUP BY ALL)
SELECT *
FROM (
    SELECT ip_address, min(event_time) AS window_start, max(users) AS peak_users
    FROM windows WHERE users >= 5 GROUP BY ip_address)
JOIN (
    SELECT ip_address, count(DISTINCT user_name) AS users_tried, count(*) AS failed_logins
    FROM attempts GROUP BY ip_address) USING (ip_address)
"""

LOGINS_FROM_NEW_ADDRESSES = f"""
WITH successes AS (SELECT * FROM ({rules.LOGINS}) WHERE status = 'success')
SELECT f.user_name, f.ip_address, first_login, count(DISTINCT s.ip_address) AS known_addresses,
    max(s.event_time) AS previous_login
FROM (SELECT user_name, ip_address, min(event_time) AS first_login FROM successes GROUP BY ALL) f
JOIN successes s ON s.user_name = f.user_name AND s.event_time < first_login
GROUP BY 1, 2, 3 HAVING first_login >= min(s.event_time) + INTERVAL 7 DAY
"""

CAMPAIGNS = """
WITH RECURSIVE attempts AS (
    SELECT user_name, ip_address FROM access_logs
    WHERE action = 'ConsoleLogin' AND status = 'fail' AND user_name IS NOT NULL
        AND ip_address IS NOT NULL),
links AS (SELECT DISTINCT * FROM attempts),
reach(user_name, origin) AS (
    SELECT user_name, user_name FROM links
    UNION
    SELECT b.user_name, origin
    FROM reach JOIN links a USING (user_name) JOIN links b USING (ip_address)
    WHERE origin < b.user_name),
members AS (SELECT user_name, min(origin) AS campaign FROM reach GROUP BY user_name)
SELECT * FROM members JOIN (
    SELECT campaign, count(DISTINCT user_name) AS users, count(DISTINCT ip_address) AS addresses,
        count(*) AS failed_logins
    FROM members JOIN attempts USING (user_name) GROUP BY campaign) USING (campaign)
"""

BUSY_SESSIONS = """
SELECT user_name, min(event_time) AS session_start, max(event_time) AS session_end,
    count(*) AS calls, count(*) FILTER (status = 'fail') AS failures,
    coalesce(string_agg(DISTINCT action, ', ' ORDER BY action), '') AS actions
FROM (
    SELECT *, count(*) FILTER (pause >= INTERVAL 900 SECOND)
        OVER (PARTITION BY user_name ORDER BY event_time) AS session
    FROM (
        SELECT * REPLACE (lower(user_name) AS user_name), event_time - lag(event_time)
            OVER (PARTITION BY lower(user_name) ORDER BY event_time) AS pause
        FROM access_logs WHERE user_name IS NOT NULL AND event_time IS NOT NULL))
GROUP BY user_name, session HAVING count(*) >= 5
"""

BUSY_ADMIN_SESSIONS = f"""
SELECT * EXCLUDE (user_name) FROM ({BUSY_SESSIONS}) WHERE user_name = 'admin'
"""

CROSS_USER_KEY_ATTEMPTS = """
SELECT event_time, user_name, ip_address, resource_id AS target_user, status FROM access_logs
WHERE action = 'CreateAccessKey' AND resource_id <> 'unknown'
    AND lower(user_name) <> lower(resource_id)
"""

CREATED_ROLES_WITH_POLICIES = f"""
SELECT user_name, resource_id, created_at, min(event_time) AS attached_at, count(*) AS attachments
FROM (
    SELECT user_name, resource_id, min(event_time) AS created_at
    FROM ({SUCCESSFUL_ATTRIBUTED_CALLS}) WHERE action = 'CreateRole' GROUP BY ALL)
JOIN ({SUCCESSFUL_ATTRIBUTED_CALLS}) USING (user_name, resource_id)
WHERE action = 'AttachRolePolicy' AND event_time > created_at
GROUP BY ALL
"""

BACKDOOR_GRANTS = f"""
WITH access_logs AS (SELECT * FROM ({ingest.FLAT_RECORDS}) WHERE kept)
SELECT user_name, lower(noun) AS kind, resource_id, created_at, event_time AS granted_at, policy_arn
FROM (
    SELECT user_name, action[7:] AS noun, resource_id, min(event_time) AS created_at
    FROM ({SUCCESSFUL_ATTRIBUTED_CALLS}) WHERE action IN ('CreateUser', 'CreateRole') GROUP BY ALL)
JOIN ({SUCCESSFUL_ATTRIBUTED_CALLS}) USING (user_name, resource_id)
WHERE action = 'Attach' || noun || 'Policy' AND event_time > created_at
    AND regexp_full_match(policy_arn, 'arn:aws:iam::aws:policy/(Administrator|PowerUser)Access')
QUALIFY row_number()
    OVER (PARTITION BY user_name, noun, resource_id ORDER BY event_time, policy_arn) = 1
"""

ADMIN_GRANT_LIFETIMES = f"""
WITH changes AS (
    SELECT * FROM ({ingest.FLAT_RECORDS})
    WHERE status = 'success' AND event_time IS NOT NULL AND resource_id <> 'unknown'
        AND policy_arn SIMILAR TO 'arn:aws:iam::aws:policy/(Administrator|PowerUser)Access')
SELECT a.resource_id, a.policy_arn, min(a.event_time) AS granted_at,
    first(a.user_name ORDER BY a.event_time, a.user_name) AS granted_by, revoked_at, revoked_by
FROM (SELECT * FROM changes WHERE action = 'AttachRolePolicy') a
ASOF LEFT JOIN (
    SELECT resource_id, policy_arn, event_time AS revoked_at, min(user_name) AS revoked_by
    FROM changes WHERE action = 'DetachRolePolicy' GROUP BY ALL
) d ON d.resource_id = a.resource_id AND d.policy_arn = a.policy_arn AND a.event_time <= revoked_at
GROUP BY ALL
"""

LINEAGE = f"""
WITH RECURSIVE creations AS (
    SELECT resource_id AS created_user, user_name AS creator, event_time AS created_at
    FROM ({SUCCESSFUL_ATTRIBUTED_CALLS}) WHERE action = 'CreateUser'
    QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY event_time, user_name) = 1),
descent(created_user, root_user, depth) AS (
    SELECT created_user, creator, 1 FROM creations
    WHERE creator NOT IN (SELECT created_user FROM creations)
    UNION ALL
    SELECT c.created_user, root_user, depth + 1
    FROM descent d JOIN creations c ON c.creator = d.created_user)
SELECT * FROM creations LEFT JOIN descent USING (created_user)
"""

ACTIONS_AFTER_TAKEOVER = f"""
SELECT user_name, coalesce(action, 'unknown') AS action, count(*) AS calls,
    count(*) FILTER (status = 'fail') AS failures,
    count(*) FILTER (ip_address = success_ip) AS calls_from_success_ip,
    count(DISTINCT nullif(resource_id, 'unknown')) AS targets,
    min(event_time) AS first_call, max(event_time) AS last_call
FROM access_logs JOIN ({TAKEOVERS}) USING (user_name)
WHERE event_time > success_time GROUP BY 1, 2
"""

COMPROMISED_ACCOUNTS = f"""
WITH RECURSIVE reached(user_name, reached_at, is_source) AS (
    SELECT user_name, success_time, true FROM ({TAKEOVERS})
    UNION
    SELECT resource_id, event_time, false FROM reached JOIN ({SUCCESSFUL_ATTRIBUTED_CALLS}) USING (user_name)
    WHERE action IN ('CreateUser', 'CreateAccessKey') AND event_time > reached_at)
SELECT user_name, min(reached_at) AS reached_at, bool_or(is_source) AS is_source
FROM reached GROUP BY user_name
"""

EXPOSED_READS = f"""
WITH access_logs AS ({ingest.ACCESS_LOG}),
sensitive AS (SELECT resource_id FROM ({SENSITIVE_UNENCRYPTED_BUCKETS})),
escalations AS (
    SELECT user_name, success_time, event_time AS escalated_at, resource_id AS role_id
    FROM ({TAKEOVERS}) JOIN ({SUCCESSFUL_ATTRIBUTED_CALLS}) USING (user_name)
    WHERE action = 'AssumeRole' AND event_time > success_time
        AND resource_id IN (SELECT resource_id FROM ({ingest.ROLE_ROWS}) WHERE iam_role = 'admin')
    QUALIFY row_number() OVER (PARTITION BY user_name ORDER BY event_time, resource_id) = 1)
SELECT user_name, resource_id AS bucket_id, success_time, escalated_at, role_id,
    min(event_time) AS first_read, count(*) AS read_count,
    bool_or(resource_id IN (FROM sensitive)) AS is_sensitive
FROM escalations JOIN ({SUCCESSFUL_ATTRIBUTED_CALLS}) USING (user_name)
WHERE action = 'GetObject' AND event_time > escalated_at AND resource_id IN (
    FROM sensitive UNION
    SELECT resource_id FROM ({ingest.BUCKET_ROWS}) WHERE public_access AND NOT encryption)
GROUP BY 1, 2, 3, 4, 5
"""
