"""DuckDB SQL for the expected results of the export jobs."""

from lawloom.shared_sql import active, law_date, select_latest_active, standby, whole

API_LIST_EXPORT = """
SELECT id AS law_id, place // 10 * 10 + 1 AS page_start, count(*) OVER (PARTITION BY place // 10) AS page_total,
    (place % 10)::INT AS item_index, title AS law_name, doc_type AS law_type, source AS ministry_name,
    replace(left(published_date, 10), '-', '') AS date_digits,
    CASE status WHEN 'active' THEN '현행' ELSE '폐지' END AS law_status
FROM (SELECT *, row_number() OVER (ORDER BY id) - 1 AS place FROM legal_documents)
"""

API_LAW_EXPORT = f"""
SELECT law_id, law_name_korean AS law_name, length(article_content) AS content_length,
    replace({law_date("promulgation_date")}::VARCHAR, '-', '') AS promulgation_digits,
    replace({law_date("enforcement_date")}::VARCHAR, '-', '') AS enforcement_digits,
    coalesce(len(labels), 0) AS total_cnt, coalesce(labels, []) AS article_labels
FROM {select_latest_active("law_content")} FULL JOIN (
    SELECT law_id, list(
        CASE WHEN {whole("article_no")} IS NULL THEN coalesce(article_no, '') ELSE '제' || article_no || '조' END
        ORDER BY id
    ) AS labels
    FROM {active("law_articles")} WHERE law_id <> '' GROUP BY law_id
) USING (law_id)
"""

DOCUMENT_JSON_ROUNDTRIP = "SELECT * REPLACE (list_sort(map_entries(metadata)) AS metadata) FROM source_documents"

RELATIONAL_STORE_ROUNDTRIP = f"""
SELECT id, env, law_id, law_name_korean, promulgation_date, enforcement_date, ministry_name, updated_at
FROM (FROM {active("law_list")} UNION ALL FROM {standby("law_list")} ANTI JOIN {active("law_list")} USING (id))
"""
