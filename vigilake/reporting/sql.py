"""The reports stated in plain DuckDB SQL, which the tests compare the jobs with."""

from vigilake.detection.sql import ALL_FINDINGS

_SEVERITY_ORDER = "list_position(['HIGH', 'MEDIUM', 'LOW'], severity) - 1"
_ON_CALL_PREDICATE = "severity IN ('HIGH', 'MEDIUM') AND rule <> 'No Encryption'"

REPORT_COUNTS = f"""
SELECT count(*) AS total, count(*) FILTER (severity = 'HIGH') AS high,
    count(*) FILTER (severity = 'MEDIUM') AS medium, count(*) FILTER (severity = 'LOW') AS low,
    count(*) AS stored_findings
FROM ({ALL_FINDINGS})
"""

COUNT_BY_SEVERITY = f"""
SELECT severity, count(rule) AS findings
FROM unnest(['HIGH', 'MEDIUM', 'LOW']) t(severity) LEFT JOIN ({ALL_FINDINGS}) USING (severity)
GROUP BY severity
"""

EXPLAINED_LISTING = f"""
SELECT
    row_number() OVER (ORDER BY {_SEVERITY_ORDER},
        list_position(['Public Storage', 'Open SSH Port', 'Over-Privileged Role', 'No Encryption',
            'Brute Force Attempt', 'Suspicious IP Behaviour', 'Admin Overuse',
            'Monitoring Disabled'], rule),
        resource_id, reason) AS position,
    ['🔴', '🟡', '🔵'][{_SEVERITY_ORDER} + 1] || ' ' || rpad(severity, 6, ' ') AS label,
    severity, rule, resource_id, reason, why_dangerous, real_world_fix
FROM ({ALL_FINDINGS}) LEFT JOIN rule_guide USING (rule)
"""

ON_CALL_PANELS = f"""
WITH found AS ({ALL_FINDINGS})
SELECT 'card' AS panel, label, NULL::VARCHAR AS severity,
    (SELECT count(*) FROM found WHERE label IN ('total', found.severity)) AS findings
FROM unnest(['total', 'HIGH', 'MEDIUM', 'LOW']) t(label)
UNION ALL
SELECT DISTINCT 'rule_option', rule, NULL, NULL FROM found
UNION ALL
SELECT 'by_severity', label, NULL,
    (SELECT count(*) FROM found WHERE severity = label AND {_ON_CALL_PREDICATE})
FROM unnest(['HIGH', 'MEDIUM', 'LOW']) t(label)
UNION ALL
SELECT 'by_rule', rule, severity, count(*) FROM found WHERE {_ON_CALL_PREDICATE} GROUP BY rule, severity
"""

ON_CALL_FINDINGS = f"""
SELECT {_SEVERITY_ORDER} AS severity_order, * FROM ({ALL_FINDINGS}) WHERE {_ON_CALL_PREDICATE}
"""

REMEDIATION_PLAN = f"""
SELECT rule, severity, count(*) AS findings, count(DISTINCT resource_id) AS affected, priority,
    list_position(['Immediate', 'Urgent', 'High', 'Medium'], priority) AS priority_order,
    recommended_fix
FROM ({ALL_FINDINGS}) LEFT JOIN rule_guide USING (rule)
GROUP BY ALL
"""

OVERLAPPING_RULES = f"""
SELECT resource_id, count(DISTINCT rule) AS rule_count,
    string_agg(DISTINCT rule, ', ' ORDER BY rule) AS rules,
    arg_min(severity, {_SEVERITY_ORDER}) AS top_severity
FROM ({ALL_FINDINGS}) WHERE resource_id <> 'unknown'
GROUP BY resource_id HAVING rule_count >= 2
"""

RISK_RANKING = f"""
SELECT *, rank() OVER (ORDER BY high DESC, medium DESC, low DESC, calls DESC) AS risk_rank
FROM (
    SELECT *,
        CASE WHEN starts_with(f.resource_id, 'user:')
            THEN (SELECT count(*) FROM access_logs l WHERE l.user_name = f.resource_id[6:])
            ELSE (SELECT count(*) FROM access_logs l WHERE l.resource_id = f.resource_id)
        END AS calls
    FROM (
        SELECT resource_id, count(DISTINCT rule) FILTER (severity = 'HIGH') AS high,
            count(DISTINCT rule) FILTER (severity = 'MEDIUM') AS medium,
            count(DISTINCT rule) FILTER (severity = 'LOW') AS low
        FROM ({ALL_FINDINGS}) WHERE resource_id <> 'unknown' GROUP BY resource_id) f)
"""
