"""DuckDB SQL for the results of the daily pipeline."""

from lawloom.plans.publishing_sql import TABLE_ROWS
from lawloom.plans.sizing_sql import TIERED_DOCUMENTS
from lawloom.shared_sql import ACTIVE_ENV, STANDBY_ENV, hash_key, master_no, standby

_SENT_DOCUMENTS = f"""(
    SELECT *, CASE content_type WHEN 'full_text' THEN 'content' WHEN 'articles' THEN 'article' ELSE 'law' END AS kind
    FROM {TIERED_DOCUMENTS} WHERE id <> '' AND tier <> 'dropped'
)"""

DAILY_PRODUCE_EVENTS = f"""
SELECT feed_seq, 'legal-' || kind || '-events' AS topic, upper(kind) || '_UPDATED' AS event_type,
    md5('["daily_20250630","' || feed_seq || '"]') AS event_id,
    CASE WHEN kind = 'law' THEN {hash_key("id || '_486456'")}
        WHEN kind = 'article'
            THEN {hash_key(master_no("id") + " || '_group_' || floor(coalesce(articles[1].article_no, 0) / 10)::BIGINT")}
        WHEN sent_content <> '' THEN {hash_key("id || '_small'")} ELSE id END AS msg_key,
    id AS law_id, CASE WHEN kind <> 'content' THEN {master_no("id")} END AS law_master_no,
    CASE WHEN kind = 'content' THEN coalesce(length(sent_content), 0) END AS content_size,
    CASE WHEN kind = 'article' THEN coalesce(len(articles), 0) END AS article_count
FROM {_SENT_DOCUMENTS}
"""

DAILY_LOAD_AND_PUBLISH = f"""
WITH sent AS MATERIALIZED (SELECT id, kind, articles FROM {_SENT_DOCUMENTS}),
texts AS (SELECT DISTINCT id AS law_id FROM sent WHERE kind = 'content'),
sent_articles AS (
    SELECT DISTINCT id AS law_key, coalesce(article.article_no::VARCHAR, '') AS article_no
    FROM (SELECT id, unnest(articles) AS article FROM sent WHERE kind = 'article')
),
growth(table_name, added) AS (
    SELECT 'law_list', count(*)
    FROM (SELECT id FROM sent WHERE kind = 'law' EXCEPT SELECT law_id FROM {standby("law_list")})
    UNION ALL
    SELECT 'law_content', (SELECT count(*) FROM texts) - count(*)
    FROM {standby("law_content")} SEMI JOIN texts USING (law_id)
    UNION ALL
    SELECT 'law_articles', (SELECT count(*) FROM sent_articles) - count(*)
    FROM {standby("law_articles")} SEMI JOIN sent_articles USING (law_key, article_no)
    WHERE paragraph_no IS NULL AND item_no IS NULL AND subitem_no IS NULL
),
gated AS (
    SELECT table_name, active_rows, standby_rows AS standby_rows_before, standby_rows + added AS standby_rows_after,
        sum(standby_rows + added) OVER () >= 0.95 * sum(active_rows) OVER () AS gate_passed
    FROM ({TABLE_ROWS}) JOIN growth USING (table_name)
)
SELECT *, CASE WHEN gate_passed THEN {STANDBY_ENV} ELSE {ACTIVE_ENV} END AS serving_env FROM gated
"""
