"""DuckDB SQL for the per-date statistics of a full backfill."""

from lawloom.plans.sizing_sql import TIERED_DOCUMENTS
from lawloom.shared_sql import law_date, standby

BACKFILLED_DATES = f"""
WITH dated AS MATERIALIZED (
    SELECT {law_date("published_date")} AS run_date, id, articles,
        CASE WHEN coalesce(id, '') = '' OR tier = 'dropped' THEN 'unsent' WHEN content_type = 'full_text' THEN 'content'
            WHEN content_type = 'articles' THEN 'article' ELSE 'law' END AS kind
    FROM {TIERED_DOCUMENTS} WHERE run_date IS NOT NULL
),
written AS (
    SELECT run_date, kind, id, '' AS article_no FROM dated WHERE kind = 'law'
    UNION
    SELECT run_date, kind, id, coalesce(article.article_no::VARCHAR, '')
    FROM (SELECT *, unnest(articles) AS article FROM dated WHERE kind = 'article')
),
stored AS (
    SELECT 'law' AS kind, law_id AS id, '' AS article_no, true AS is_stored FROM {standby("law_list")}
    UNION
    SELECT 'article', law_key, article_no, true FROM {standby("law_articles")}
    WHERE paragraph_no IS NULL AND item_no IS NULL AND subitem_no IS NULL
),
changes AS (
    SELECT run_date, kind,
        is_stored IS NULL AND run_date = min(run_date) OVER (PARTITION BY kind, id, article_no) AS is_new
    FROM written LEFT JOIN stored USING (kind, id, article_no)
)
SELECT run_date, count(sent) AS documents, count(*) FILTER (sent = 'law') AS law_events,
    count(*) FILTER (sent = 'content') AS content_events, count(*) FILTER (sent = 'article') AS article_events,
    count(*) FILTER (sent = 'unsent') AS unsent,
    count(*) FILTER (kind = 'law' AND is_new) AS new_laws,
    count(*) FILTER (kind = 'law' AND NOT is_new) AS updated_laws,
    count(*) FILTER (kind = 'article' AND is_new) AS new_articles,
    count(*) FILTER (kind = 'article' AND NOT is_new) AS updated_articles
FROM (SELECT run_date, kind AS sent FROM dated UNION ALL BY NAME FROM changes) GROUP BY run_date
"""
