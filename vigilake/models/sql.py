"""DuckDB reference queries for the exact models, used by the tests to validate job output."""

DAILY_BASELINE = """
WITH daily AS (
    SELECT user_name, event_time::DATE AS event_date, count(*) AS calls FROM access_logs
    WHERE user_name IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL),
judged AS (
    SELECT * FROM daily QUALIFY event_date - min(event_date) OVER (PARTITION BY user_name) >= 7)
SELECT d.user_name, d.event_date, d.calls, avg(coalesce(b.calls, 0)) AS baseline_mean,
    stddev_samp(coalesce(b.calls, 0)) AS baseline_stddev,
    (d.calls - baseline_mean) / nullif(baseline_stddev, 0) AS z_score
FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6, 7]) AS back FROM judged) d
LEFT JOIN daily b ON b.user_name = d.user_name AND b.event_date = d.event_date - back
GROUP BY 1, 2, 3
"""

SIMILAR_USERS = """
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY user_name) AS size
    FROM (
        SELECT DISTINCT user_name, resource_id FROM access_logs
        WHERE status = 'success' AND user_name IS NOT NULL AND resource_id <> 'unknown')
    QUALIFY size >= 5)
SELECT a.user_name AS user_a, b.user_name AS user_b, count(*) AS shared,
    shared / (a.size + b.size - shared) AS similarity
FROM members a JOIN members b ON a.resource_id = b.resource_id AND a.user_name < b.user_name
GROUP BY a.user_name, b.user_name, a.size, b.size HAVING similarity >= 0.5
"""

DAILY_SURPRISAL = """
WITH calls AS (
    SELECT user_name, event_time::DATE AS event_date, action,
        lag(action) OVER (PARTITION BY user_name, event_time::DATE ORDER BY event_time, action)
            AS previous
    FROM access_logs WHERE user_name IS NOT NULL AND action IS NOT NULL AND event_time IS NOT NULL)
SELECT user_name, event_date, count(*) AS transitions, avg(surprise) AS mean_surprise,
    max(surprise) AS max_surprise
FROM (
    SELECT *, -ln((count(*) OVER (PARTITION BY previous, action) + 1)
        / (count(*) OVER (PARTITION BY previous) + (SELECT count(DISTINCT action) FROM calls)))
        AS surprise
    FROM calls WHERE previous IS NOT NULL)
GROUP BY user_name, event_date
"""
