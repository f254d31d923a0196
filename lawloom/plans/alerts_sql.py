"""DuckDB reference queries for the alert jobs, excluding message text."""

from lawloom.shared_sql import NOTIFICATION_TOPIC, build_log_ctes

ERROR_ALERT_FIELDS = """
SELECT *, CASE severity WHEN 'error' THEN '0' ELSE '1' END AS msg_key FROM (
    SELECT DISTINCT 'api' AS origin, response_id::VARCHAR AS origin_id, 'API-' || endpoint AS job_name,
        'error' AS severity, error_message AS detail, fetched_at AS raised_at
    FROM api_responses WHERE error_class IS NOT NULL
    UNION ALL
    SELECT 'store', id::VARCHAR, 'DB-' || action, 'error', error_message, logged_at
    FROM processing_logs WHERE status = 'error'
    UNION ALL
    SELECT 'job', job_id, CASE job_type WHEN 'VALIDATION' THEN 'Data-laws' ELSE job_type END,
        CASE job_type WHEN 'VALIDATION' THEN 'warning' ELSE 'error' END, error_details, coalesce(end_time, start_time)
    FROM batch_jobs WHERE status = 'FAILED'
)
"""

RENDERED_ALERT_FIELDS = f"""
WITH {build_log_ctes(NOTIFICATION_TOPIC)},
calls AS (SELECT DISTINCT *, time_bucket(INTERVAL 30 MINUTE, fetched_at) AS half_hour FROM api_responses)
SELECT 'error_alert' AS template, response_id::VARCHAR AS origin_id, 'ERROR' AS level, fetched_at AS raised_at
FROM calls WHERE error_class IS NOT NULL
UNION ALL
SELECT 'batch_success', job_id, 'INFO', coalesce(end_time, start_time) FROM batch_jobs WHERE status = 'SUCCESS'
UNION ALL
SELECT 'batch_failure', job_id, 'ERROR', coalesce(end_time, start_time) FROM batch_jobs WHERE status = 'FAILED'
UNION ALL
SELECT 'critical_alert', concat_ws(':', topic, partition_no, offset_no), 'CRITICAL', event_time
FROM events WHERE translate(payload->>'severity', 'CRITAL', 'crital') = 'critical'
UNION ALL
SELECT 'api_health_warning', endpoint || '@' || half_hour, 'WARNING', half_hour
FROM calls GROUP BY endpoint, half_hour HAVING count(error_class) > 0.1 * count(*)
"""
