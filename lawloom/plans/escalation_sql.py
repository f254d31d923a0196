"""DuckDB SQL for the escalated alerts."""

ESCALATED_ALERTS = """
WITH attempts AS (
    SELECT 'job' AS origin, job_id AS origin_id, job_type AS component, coalesce(end_time, start_time) AS raised_at,
        status = 'FAILED' AS failed, row_number() OVER (ORDER BY raised_at, job_id) AS place
    FROM batch_jobs WHERE status IN ('SUCCESS', 'FAILED')
    UNION ALL
    SELECT 'api', response_id::VARCHAR, endpoint, fetched_at, error_class IS NOT NULL,
        row_number() OVER (ORDER BY fetched_at, response_id)
    FROM (SELECT DISTINCT * FROM api_responses)
),
stretches AS (
    SELECT *, count(*) FILTER (NOT failed) OVER (PARTITION BY origin, component ORDER BY place) AS successes
    FROM attempts
),
streaks AS (
    SELECT *, count(*) FILTER (failed) OVER (PARTITION BY origin, component, successes ORDER BY place) AS streak
    FROM stretches
)
SELECT origin, origin_id, component, raised_at, streak,
    CASE WHEN NOT failed THEN 'INFO' WHEN streak >= 3 THEN 'CRITICAL'
        WHEN origin = 'job' AND component = 'VALIDATION' THEN 'WARNING' ELSE 'ERROR' END AS level,
    failed AS enabled,
    CASE level WHEN 'INFO' THEN [] WHEN 'WARNING' THEN ['alerts'] ELSE ['alerts', 'critical'] END AS rooms,
    CASE level WHEN 'CRITICAL' THEN ['@channel'] ELSE [] END AS mentions
FROM streaks WHERE failed OR origin = 'job'
"""
