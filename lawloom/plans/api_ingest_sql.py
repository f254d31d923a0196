"""DuckDB reference queries for the API ingestion jobs."""

from lawloom.shared_sql import (
    active,
    json_elements,
    json_object,
    labels,
    law_date,
    select_latest_active,
)


def _bodies(endpoint: str) -> str:
    return f"""(
        SELECT response_id, fetched_at, {json_object("body")} AS j
        FROM (SELECT DISTINCT * FROM api_responses) WHERE endpoint = '{endpoint}'
    )"""


def _unnest_items(endpoint: str, path: str) -> str:
    return f"""(
        SELECT response_id, fetched_at, j, unnest(items) AS item, (generate_subscripts(items, 1) - 1)::INT AS item_index
        FROM (SELECT *, {json_elements(f"j->'{path}'")} AS items FROM {_bodies(endpoint)})
    )"""


def _select_latest_per_key(query: str, key: str) -> str:
    return f"""(
        SELECT * FROM ({query}) WHERE law_id <> ''
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY fetched_at DESC, response_id DESC, item_index DESC) = 1
    )"""


API_LIST_PARSE = f"""
SELECT response_id, item_index, fetched_at, item->>'법령ID' AS law_id, item->>'법령일련번호' AS law_serial_no,
    coalesce(item->>'법령명한글', item->>'법령명') AS law_name_korean,
    coalesce(item->>'법령구분명', item->>'법령구분') AS law_type_name,
    coalesce(item->>'소관부처명', item->>'소관부처') AS ministry_name, item->>'소관부처코드' AS ministry_code,
    item->>'제개정구분명' AS revision_type, item->>'공포일자' AS promulgation_date,
    item->>'시행일자' AS enforcement_date, j->>'$.LawSearch.totalCnt' AS total_cnt
FROM {_unnest_items("law_list", "$.LawSearch.law")}
"""

API_CONTENT_PARSE = f"""
SELECT response_id, fetched_at, law->>'법령ID' AS law_id,
    coalesce(law->>'법령명_한글', law->>'법령명') AS law_name_korean,
    coalesce(law->>'조문내용', law->>'법령내용') AS article_content, law->>'법종구분' AS law_type,
    law->>'소관부처' AS ministry_name, law->>'제개정구분' AS revision_type, law->>'공포일자' AS promulgation_date,
    law->>'시행일자' AS enforcement_date
FROM (SELECT *, j->'$.LawContent.law' AS law FROM {_bodies("law_content")}) WHERE json_type(law) = 'OBJECT'
"""

API_ARTICLE_PARSE = f"""
SELECT response_id, item_index, fetched_at, j->>'$.LawArticles.법령ID' AS law_id, item->>'조문번호' AS article_no,
    item->>'조문제목' AS article_title, item->>'조문내용' AS article_content, item->>'항번호' AS paragraph_no,
    item->>'항내용' AS paragraph_content, item->>'호번호' AS item_no, item->>'호내용' AS item_content,
    item->>'목번호' AS subitem_no, item->>'목내용' AS subitem_content
FROM {_unnest_items("law_articles", "$.LawArticles.articles")}
"""

_LATEST_LISTINGS = _select_latest_per_key(API_LIST_PARSE, "law_id")

API_FULL_LOAD = f"""
SELECT law_id, l.response_id IS NOT NULL AS in_list, c.response_id IS NOT NULL AS has_content, l.law_name_korean,
    l.enforcement_date, length(c.article_content) AS content_length, coalesce(a.articles, 0) AS article_rows
FROM {_LATEST_LISTINGS} l
FULL JOIN {_select_latest_per_key(f"SELECT *, 0 AS item_index FROM ({API_CONTENT_PARSE})", "law_id")} c USING (law_id)
FULL JOIN (
    SELECT law_id, count(*) AS articles
    FROM {_select_latest_per_key(API_ARTICLE_PARSE, "law_id, article_no, paragraph_no, item_no, subitem_no")} GROUP BY law_id
) a USING (law_id)
"""

INCREMENTAL_COLLECT_PUBLISH = f"""
WITH dated AS (
    SELECT law_id, law_name_korean AS law_name, {law_date("promulgation_date")} AS promulgated_on, (
        SELECT greatest(coalesce(max(last_sync_date), DATE '2025-06-24'), DATE '2025-06-01')
        FROM batch_jobs WHERE job_type = 'INCREMENTAL_SYNC' AND status = 'SUCCESS'
    ) AS since_date
    FROM {_LATEST_LISTINGS}
)
SELECT law_id, law_name, promulgated_on AS promulgation_date,
    NOT EXISTS (FROM {active("law_list")} known WHERE known.law_id = dated.law_id) AS is_new,
    (row_number() OVER (ORDER BY law_id) - 1) // 50 AS batch_no, since_date
FROM dated WHERE promulgated_on > since_date
"""

_CHANGED_FIELDS = labels(
    **{
        name: f"l.{name} IS DISTINCT FROM s.{name}"
        for name in ("law_name_korean", "law_type_name", "ministry_name")
    },
    **{
        name: f"{law_date(f'l.{name}')} IS DISTINCT FROM {law_date(f's.{name}')}"
        for name in ("promulgation_date", "enforcement_date")
    },
)

LAW_CHANGE_DETECT = f"""
SELECT law_id, CASE WHEN s.id IS NULL THEN 'new' WHEN l.response_id IS NULL THEN 'unlisted'
        WHEN len({_CHANGED_FIELDS}) > 0 THEN 'updated' ELSE 'unchanged' END AS change_kind,
    CASE WHEN change_kind = 'updated' THEN {_CHANGED_FIELDS} ELSE [] END AS changed_columns
FROM {_LATEST_LISTINGS} l FULL JOIN {select_latest_active("law_list")} s USING (law_id)
"""

API_RETRY_SCHEDULE = """
SELECT DISTINCT response_id, endpoint, request_law_id, error_class, greatest(coalesce(attempt, 0), 0) AS attempts,
    attempts < 3 AND error_class IN ('ConnectionError', 'TimeoutError', 'APIError', 'TemporaryFailure') AS should_retry,
    (CASE attempts WHEN 0 THEN 300 WHEN 1 THEN 600 WHEN 2 THEN 1200 ELSE 1800 END)::BIGINT AS delay_seconds,
    CASE WHEN should_retry THEN fetched_at + to_seconds(delay_seconds) END AS retry_at
FROM api_responses WHERE error_class IS NOT NULL
"""

FETCH_BATCH_ASSIGN = f"""
SELECT batch_no, list(law_id ORDER BY law_id) AS law_ids, count(*) AS batch_size, min(law_id) AS first_law_id,
    max(law_id) AS last_law_id
FROM (
    SELECT law_id, (row_number() OVER (ORDER BY law_id) - 1) // 10 AS batch_no
    FROM {active("law_list")} WHERE law_id <> '' GROUP BY law_id
) GROUP BY batch_no
"""
