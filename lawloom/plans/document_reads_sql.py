"""DuckDB SQL for the results of the document store queries."""

import string

from lawloom.shared_sql import iso_time, json_object, select_tags

_DOCUMENTS = f"""(
    SELECT *, {iso_time("published_date")} AS published_at, {select_tags("d.id")} AS tags FROM legal_documents d
)"""
_ORDER_BY_NEWEST = "ORDER BY published_at DESC NULLS LAST, id"
_TEXT_MATCH_CONDITION = " OR ".join(
    f"contains(translate({column}, '{string.ascii_uppercase}', '{string.ascii_lowercase}'), 'qorvanet')"
    for column in ("title", "content")
)

DOCUMENT_ASSEMBLE = f"""
SELECT id, title, content, doc_type, category, source, status, published_at, tags,
    list_sort(list_filter(
        map_entries({json_object("metadata")}::MAP(VARCHAR, VARCHAR)), lambda entry: entry.value IS NOT NULL
    )) AS metadata
FROM {_DOCUMENTS}
"""

DOCUMENT_SEARCH = f"""
WITH searched AS {_DOCUMENTS},
matches AS (
    SELECT 1 AS search_no, 1 AS first_hit, 50 AS last_hit, * FROM searched WHERE {_TEXT_MATCH_CONDITION}
    UNION ALL SELECT 2, 21, 40, * FROM searched WHERE ({_TEXT_MATCH_CONDITION}) AND status = 'active'
    UNION ALL SELECT 3, 1, 50, * FROM searched WHERE doc_type = 'act' AND category = 'harbors'
)
SELECT search_no, id, row_number() OVER (PARTITION BY search_no {_ORDER_BY_NEWEST}) AS hit_no, title, doc_type, category, status,
    published_at, tags
FROM matches QUALIFY hit_no BETWEEN first_hit AND last_hit
"""

DOCUMENT_PAGES = f"""
SELECT id, place // 50 + 1 AS page_no, (place % 50 + 1)::INT AS row_no, published_at, title, tags
FROM (SELECT *, row_number() OVER ({_ORDER_BY_NEWEST}) - 1 AS place FROM {_DOCUMENTS})
"""

RECENT_DOCUMENTS = f"""
SELECT id, row_number() OVER ({_ORDER_BY_NEWEST}) AS rank_no, published_at, title, doc_type, status, tags
FROM {_DOCUMENTS} WHERE published_at >= TIMESTAMP '2025-06-01' QUALIFY rank_no <= 20
"""

PROCESSING_LOG_LATEST = f"""
SELECT id, document_id,
    row_number() OVER (PARTITION BY document_id ORDER BY logged_at DESC NULLS LAST, id DESC) AS rank_no,
    row_number() OVER (ORDER BY logged_at DESC NULLS LAST, id DESC) <= 100 AS in_overall_top,
    action, logged_at, status, error_message, {json_object("details")}->>'title' AS detail_title
FROM processing_logs QUALIFY rank_no <= 100
"""

DOCUMENT_STATS = """
SELECT 'total' AS dimension, 'all' AS label, count(*) AS row_count FROM legal_documents
UNION ALL SELECT 'doc_type', doc_type, count(*) FROM legal_documents GROUP BY doc_type
UNION ALL SELECT 'category', category, count(*) FROM legal_documents WHERE category IS NOT NULL GROUP BY category
UNION ALL SELECT 'status', status, count(*) FROM legal_documents GROUP BY status
UNION ALL
SELECT 'recent_action', action, count(*) FROM processing_logs WHERE logged_at >= TIMESTAMP '2025-06-24' GROUP BY action
"""

SOURCE_SYNC_STATUS = """
SELECT source, max(logged_at) AS last_sync_at, count(l.id) AS total_processed,
    count(*) FILTER (l.status = 'success') AS successful_count, count(*) FILTER (l.status = 'error') AS error_count,
    CASE arg_max(l.status, l.id) WHEN 'success' THEN 'completed' WHEN 'error' THEN 'failed' ELSE 'idle' END AS status
FROM legal_documents d LEFT JOIN processing_logs l ON l.document_id = d.id AND l.status IN ('success', 'error')
GROUP BY source
"""
