"""DuckDB SQL reference queries for the run metrics and health checks."""

from lawloom.shared_sql import (
    ARTICLE_TOPIC,
    CONTENT_TOPIC,
    DATA_TOPICS,
    LAW_TOPIC,
    SENT_ARTICLES_CTE,
    STATUS_TOPIC,
    labels,
    build_log_ctes,
    seconds,
    standby,
    whole,
)

PRODUCE_STATS = f"""
WITH {build_log_ctes()}
SELECT correlation_id, count(*) FILTER (message_status <> 'FAILED') AS messages_sent,
    count(*) - messages_sent AS messages_failed,
    coalesce(sum(strlen(msg_value)) FILTER (message_status <> 'FAILED'), 0)::BIGINT AS bytes_sent,
    min(produced_at) AS first_at, max(produced_at) AS last_at, {seconds("first_at", "last_at")} AS duration_seconds,
    coalesce(messages_sent / nullif(duration_seconds, 0), 0) AS messages_per_second,
    messages_failed / count(*) AS error_rate, CASE WHEN error_rate > 0.1 THEN 'degraded' ELSE 'healthy' END AS health
FROM sound WHERE correlation_id IS NOT NULL GROUP BY correlation_id
"""

_MISSING_STAGES = labels(
    start="starts = 0",
    laws="law_events = 0",
    contents="content_events = 0",
    articles="article_events = 0",
    end="expected_events IS NULL",
)

RUN_RECONCILIATION = f"""
WITH {build_log_ctes(f"{DATA_TOPICS}, {STATUS_TOPIC}")},
runs AS (
    SELECT correlation_id, count(*) FILTER (topic = {LAW_TOPIC}) AS law_events,
        count(*) FILTER (topic = {CONTENT_TOPIC}) AS content_events,
        count(*) FILTER (topic = {ARTICLE_TOPIC}) AS article_events,
        arg_max(
            coalesce({whole("(payload->>'processed_count')")}, 0) + coalesce({whole("(payload->>'error_count')")}, 0),
            log_no
        ) FILTER (topic = {STATUS_TOPIC} AND event_type IN ('BATCH_COMPLETED', 'BATCH_FAILED')) AS expected_events,
        count(*) FILTER (topic = {STATUS_TOPIC} AND event_type = 'BATCH_STARTED') AS starts
    FROM events WHERE correlation_id IS NOT NULL GROUP BY correlation_id
)
SELECT * EXCLUDE (starts), expected_events - law_events - content_events - article_events AS shortfall,
    CASE WHEN shortfall = 0 THEN 'COMPLETED' WHEN shortfall <> 0 THEN 'FAILED' ELSE 'OPEN' END AS outcome,
    {_MISSING_STAGES} AS missing_stages
FROM runs
"""

RUN_PROBLEM_MESSAGES = f"""
SELECT correlation_id, CASE outcome WHEN 'FAILED' THEN 'ERROR' ELSE 'WARNING' END AS level, concat_ws(
    chr(10),
    'Run ' || correlation_id || ' needs attention',
    'It reported ' || expected_events || ' events, but ' || expected_events - nullif(shortfall, 0) || ' arrived',
    'Missing stages: ' || nullif(array_to_string(missing_stages, ', '), '')
) AS message
FROM ({RUN_RECONCILIATION}) WHERE outcome = 'FAILED' OR len(missing_stages) > 0
"""

RUN_SUMMARY_METRICS = f"""
WITH {build_log_ctes(DATA_TOPICS)}, {SENT_ARTICLES_CTE},
writes AS (
    SELECT correlation_id, 'law' AS kind, row_number() OVER (PARTITION BY law_id ORDER BY event_no) = 1
        AND NOT EXISTS (FROM {standby("law_list")} s WHERE s.law_id = e.law_id) AS is_new
    FROM events e WHERE topic = {LAW_TOPIC} AND law_id <> ''
    UNION ALL
    SELECT correlation_id, 'article',
        row_number() OVER (PARTITION BY law_id, article_no ORDER BY event_no, item_index) = 1 AND NOT EXISTS (
            FROM {standby("law_articles")} s WHERE s.law_key = e.law_id AND s.article_no = e.article_no
                AND paragraph_no IS NULL AND item_no IS NULL AND subitem_no IS NULL
        )
    FROM sent_articles e WHERE law_id <> ''
),
runs AS (
    SELECT correlation_id, {seconds("min(produced_at)", "max(produced_at)")} AS processing_seconds, coalesce((
        list(concat_ws(':', topic, partition_no, offset_no) ORDER BY log_no) FILTER (coalesce(law_id, '') = '')
    )[:5], []) AS warnings
    FROM events WHERE correlation_id IS NOT NULL GROUP BY correlation_id
)
SELECT correlation_id, count(*) FILTER (kind = 'law' AND is_new) AS new_laws,
    count(*) FILTER (kind = 'law' AND NOT is_new) AS updated_laws,
    count(*) FILTER (kind = 'article' AND is_new) AS new_articles,
    count(*) FILTER (kind = 'article' AND NOT is_new) AS updated_articles, processing_seconds, warnings
FROM runs LEFT JOIN writes USING (correlation_id) GROUP BY correlation_id, processing_seconds, warnings
"""


def _health_status(total_col: str, failures_col: str) -> str:
    return f"""CASE WHEN {total_col} IS NULL THEN 'unhealthy' WHEN {failures_col} > 0.1 * {total_col} THEN 'degraded'
        ELSE 'healthy' END"""


SYSTEM_HEALTH_CHECK = f"""
WITH {build_log_ctes()},
api AS (
    SELECT time_bucket(INTERVAL 30 MINUTE, fetched_at) AS window_start, count(*) AS total,
        count(error_class) AS failures, avg(response_ms) AS avg_response_ms
    FROM (SELECT DISTINCT * FROM api_responses) GROUP BY 1
),
producer AS (
    SELECT time_bucket(INTERVAL 30 MINUTE, produced_at) AS window_start, count(*) AS total,
        count(*) FILTER (msg_value IS NOT NULL AND (defect IS NOT NULL OR message_status = 'FAILED')) AS failures
    FROM decoded GROUP BY 1
)
SELECT window_start, coalesce(api.total, 0) AS api_calls, coalesce(api.failures, 0) AS api_failures, avg_response_ms,
    {_health_status("api.total", "api.failures")} AS api_status,
    coalesce(producer.total, 0) AS log_records, coalesce(producer.failures, 0) AS log_failures,
    {_health_status("producer.total", "producer.failures")} AS log_status,
    CASE WHEN api_status = 'healthy' AND log_status = 'healthy' THEN 'healthy' ELSE 'unhealthy' END AS overall_status
FROM api FULL JOIN producer USING (window_start)
"""
