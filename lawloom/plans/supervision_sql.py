"""DuckDB reference SQL for the task outcomes of a supervised run, excluding timings and messages."""

from lawloom.plans.law_writes_sql import ARTICLE_UPSERT, CONTENT_UPSERT, LAW_UPSERT
from lawloom.plans.publishing_sql import TABLE_ROWS
from lawloom.plans.quality_sql import LAW_QUALITY_GATE

TASK_OUTCOMES = f"""
WITH facts AS MATERIALIZED (
    SELECT *, 100 * (law_rows + content_rows + article_rows) >= 95 * active_rows AS is_complete
    FROM (SELECT is_valid, valid_laws FROM ({LAW_QUALITY_GATE})),
        (SELECT count(*) AS law_rows, count(DISTINCT law_id) FILTER (action <> 'kept') AS laws FROM ({LAW_UPSERT})),
        (SELECT count(*) AS content_rows FROM ({CONTENT_UPSERT})),
        (SELECT count(*) AS article_rows, count(*) FILTER (action <> 'kept') AS articles FROM ({ARTICLE_UPSERT})),
        (SELECT sum(active_rows) AS active_rows FROM ({TABLE_ROWS}))
),
tasks(task, succeeds, laws, articles) AS (
    SELECT 'validate', is_valid, valid_laws, 0 FROM facts
    UNION ALL SELECT 'load', CASE WHEN is_valid THEN true END, laws, articles FROM facts
    UNION ALL SELECT 'switch', CASE WHEN is_valid THEN is_complete END, law_rows, article_rows FROM facts
)
SELECT task, CASE succeeds WHEN true THEN 'SUCCESS' WHEN false THEN 'FAILED' ELSE 'SKIPPED' END AS status,
    laws * succeeds::BIGINT AS processed_laws, articles * succeeds::BIGINT AS processed_articles,
    1 - succeeds::BIGINT AS error_count, CASE succeeds WHEN true THEN 'info' WHEN false THEN 'error' END AS severity,
    succeeds::INT::VARCHAR AS msg_key
FROM tasks
"""
