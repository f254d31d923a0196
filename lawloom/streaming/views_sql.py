"""DuckDB SQL for the final tables of the materialized view streams."""

import string

from lawloom.shared_sql import (
    NOTIFICATION_TOPIC,
    STATUS_CHANGES_CTE,
    STATUS_TOPIC,
    build_log_ctes,
)

HOURLY_EVENT_COUNTS = f"""
WITH {build_log_ctes()}
SELECT date_trunc('hour', event_time) AS window_start, event_type, count(*) AS messages,
    sum(strlen(msg_value))::BIGINT AS size_bytes,
    count(*) FILTER (produced_at > event_time + INTERVAL 1 HOUR) AS late_messages
FROM sound GROUP BY ALL
"""

JOB_STATES = f"""
WITH {build_log_ctes(STATUS_TOPIC)}, {STATUS_CHANGES_CTE}
SELECT job_id, state, event_time AS state_time, job_type, processed_count, error_count,
    count(*) FILTER (state = 'RUNNING') OVER job AS starts, count(*) FILTER (state = 'FAILED') OVER job AS failures,
    min(event_time) FILTER (state = 'RUNNING') OVER job AS first_started_at
FROM changes WINDOW job AS (PARTITION BY job_id) QUALIFY log_no = max(log_no) OVER job
"""

LAW_REPLICA = f"""
WITH {build_log_ctes("'legal-cdc-laws'")},
changes AS (
    SELECT *, CASE WHEN msg_value IS NULL OR (defect IS NULL AND event_type = 'LAW_DELETED') THEN 'delete'
        WHEN defect IS NULL AND payload IS NOT NULL THEN 'upsert' END AS change
    FROM decoded WHERE msg_key IS NOT NULL
)
SELECT msg_key AS law_id, payload->>'law_name' AS law_name, payload->>'law_type' AS law_type,
    payload->>'ministry_name' AS ministry_name, payload->>'enforcement_date' AS enforcement_date,
    produced_at AS changed_at
FROM changes WHERE change IS NOT NULL QUALIFY log_no = max(log_no) OVER (PARTITION BY msg_key) AND change = 'upsert'
"""

ALERT_OUTBOX = f"""
WITH {build_log_ctes(NOTIFICATION_TOPIC)},
addressed AS (
    SELECT *, translate(payload->>'severity', '{string.ascii_lowercase}', '{string.ascii_uppercase}') AS severity,
        CASE WHEN severity IN ('WARNING', 'ERROR', 'CRITICAL') THEN severity ELSE 'INFO' END AS level,
        unnest(CASE WHEN json_type(payload->'channels') = 'ARRAY'
            THEN list_distinct(json_extract_string(payload, '$.channels[*]')) ELSE ['slack'] END) AS channel
    FROM events WHERE payload IS NOT NULL
)
SELECT partition_no, offset_no, channel,
    unnest(CASE WHEN channel <> 'slack' THEN [''] WHEN level = 'INFO' THEN ['general']
        WHEN level = 'WARNING' THEN ['alerts'] ELSE ['alerts', 'critical'] END) AS room,
    event_id, level, CASE WHEN channel = 'slack' AND level = 'CRITICAL' THEN '@channel' END AS mention,
    payload->>'title' AS title, payload->>'message' AS message
FROM addressed
"""
