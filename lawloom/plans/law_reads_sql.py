"""DuckDB SQL for the expected results of the law queries."""

import string

from lawloom.shared_sql import active, law_date, select_latest_active

_ARTICLE_NUMBER_COLUMNS = ("article_no", "paragraph_no", "item_no", "subitem_no")
_LEXICOGRAPHIC_ORDER = ", ".join(
    f"{column} NULLS FIRST" for column in _ARTICLE_NUMBER_COLUMNS
)
_NATURAL_ORDER = ", ".join(
    f"TRY_CAST(left(regexp_extract({column}, '[0-9]+'), 12) AS BIGINT) NULLS FIRST, {column} NULLS FIRST"
    for column in _ARTICLE_NUMBER_COLUMNS
)

LAW_LOOKUP = f"""
SELECT law_id, requests, coalesce(matches, 0) AS matches, id IS NOT NULL AS found, id AS stored_id, law_name_korean,
    law_type_name, ministry_name, promulgation_date, enforcement_date
FROM (
    SELECT request_law_id AS law_id, count(DISTINCT response_id) AS requests
    FROM api_responses WHERE request_law_id IS NOT NULL GROUP BY request_law_id
) LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY law_id) AS matches
    FROM {active("law_list")} QUALIFY id = min(id) OVER (PARTITION BY law_id)
) USING (law_id)
"""

LAW_CONTENT_ORDERED = f"""
SELECT id, law_id, row_number() OVER (
        PARTITION BY law_id ORDER BY article_no NULLS FIRST, paragraph_no NULLS FIRST, item_no NULLS FIRST, id
    ) AS seq_no,
    article_no, paragraph_no, item_no, article_title, article_content, paragraph_content, item_content
FROM {active("law_content")} WHERE law_id IS NOT NULL
"""

LAW_ARTICLES_ORDERED = f"""
SELECT id, law_key, article_no, paragraph_no, item_no, subitem_no, article_title,
    row_number() OVER (PARTITION BY law_key ORDER BY {_LEXICOGRAPHIC_ORDER}, id) AS text_seq,
    row_number() OVER (PARTITION BY law_key ORDER BY {_NATURAL_ORDER}, id) AS natural_seq
FROM {active("law_articles")} WHERE law_key IS NOT NULL
"""

LAW_SEARCH = f"""
SELECT id, row_number() OVER (ORDER BY promulgated_on DESC NULLS LAST, id) AS hit_no, (hit_no + 19) // 20 AS page_no,
    count(*) OVER () AS total_hits, law_id, law_name_korean, law_type_name, promulgated_on
FROM (SELECT *, {law_date("promulgation_date")} AS promulgated_on FROM {active("law_list")})
WHERE contains(translate(law_name_korean, '{string.ascii_uppercase}', '{string.ascii_lowercase}'), 'qorvanet')
"""

RECENT_LAWS = f"""
SELECT law_id, row_number() OVER (ORDER BY promulgated_on DESC, law_id) AS rank_no, promulgated_on, law_name_korean,
    law_type_name, ministry_name
FROM (SELECT *, {law_date("promulgation_date")} AS promulgated_on FROM {select_latest_active("law_list")})
WHERE promulgated_on >= DATE '2025-06-01' QUALIFY rank_no <= 50
"""

STORE_STATS = f"""
SELECT *, coalesce(total_articles / nullif(total_laws, 0), 0) AS average_articles_per_law, (
    SELECT max(last_sync_date) FROM batch_jobs WHERE job_type = 'INCREMENTAL_SYNC' AND status = 'SUCCESS'
) AS last_sync_date
FROM (
    SELECT (SELECT count(DISTINCT law_id) FROM {active("law_list")}) AS total_laws,
        (SELECT count(DISTINCT law_id) FROM {active("law_content")}) AS laws_with_content,
        (SELECT count(*) FROM {active("law_articles")}) AS total_articles
)
"""

MINISTRY_LAW_ROLLUP = f"""
WITH published AS (
    SELECT ministry_name, law_type_name, {law_date("enforcement_date")} AS enforced_on,
        (SELECT count(*) FROM {active("law_articles")} a WHERE a.law_id = l.law_id) AS articles
    FROM {select_latest_active("law_list")} l
)
SELECT CASE WHEN grouping(ministry_name) = 1 THEN 'total' WHEN grouping(law_type_name) = 1 THEN 'ministry'
        ELSE 'type' END AS level,
    ministry_name, law_type_name, count(*) AS laws, count(*) FILTER (enforced_on <= DATE '2025-07-01') AS in_force,
    count(*) FILTER (enforced_on > DATE '2025-07-01') AS upcoming, sum(articles)::BIGINT AS article_rows,
    count(*) / (SELECT count(*) FROM published) AS law_share
FROM published GROUP BY ROLLUP (ministry_name, law_type_name) HAVING count(*) > 0
"""

LAW_DATE_NORMALIZE = f"""
SELECT env, id, law_id, {law_date("promulgation_date")} AS promulgated_on,
    {law_date("enforcement_date")} AS enforced_on,
    CASE WHEN promulgated_on IS NOT NULL THEN 'ok' WHEN promulgation_date <> '' THEN 'invalid' ELSE 'missing' END
        AS promulgation_state,
    CASE WHEN enforced_on IS NOT NULL THEN 'ok' WHEN enforcement_date <> '' THEN 'invalid' ELSE 'missing' END
        AS enforcement_state,
    (enforced_on - promulgated_on)::INT AS days_to_enforcement
FROM law_list
"""
