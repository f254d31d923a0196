"""DuckDB SQL for the expected results of the law table upserts."""

from lawloom.shared_sql import (
    ARTICLE_TOPIC,
    CONTENT_TOPIC,
    LAW_TOPIC,
    NOW,
    SENT_ARTICLES_CTE,
    build_log_ctes,
    standby,
)

# The three MERGED_* fragments are appended to the CTEs from build_log_ctes, so they work with any set of topics.
MERGED_LAWS = f"""
changes AS (
    SELECT law_id, arg_max(payload, event_no) AS latest, arg_min(payload, event_no) AS earliest
    FROM events WHERE topic = {LAW_TOPIC} AND law_id <> '' GROUP BY law_id
)
SELECT id AS stored_id, law_id, law_name_korean, law_abbr_name, law_type_name, ministry_name, enforcement_date,
    promulgation_date, updated_at, 'kept' AS action
FROM {standby("law_list")} ANTI JOIN changes USING (law_id)
UNION ALL
SELECT id, law_id, latest->>'law_name', law_abbr_name, latest->>'law_type', latest->>'ministry_name',
    latest->>'enforcement_date', CASE WHEN id IS NULL THEN earliest->>'promulgation_date' ELSE promulgation_date END,
    {NOW}, CASE WHEN id IS NULL THEN 'inserted' ELSE 'updated' END
FROM changes LEFT JOIN {standby("law_list")} USING (law_id)
"""

MERGED_CONTENTS = f"""
changes AS (
    SELECT law_id, arg_max(payload, event_no) AS latest
    FROM events WHERE topic = {CONTENT_TOPIC} AND payload IS NOT NULL GROUP BY law_id
),
former AS {standby("law_content")}
SELECT id AS stored_id, law_id, law_name_korean, article_content, enforcement_date, promulgation_date, updated_at,
    'kept' AS action
FROM former ANTI JOIN changes ON former.law_id IS NOT DISTINCT FROM changes.law_id
UNION ALL
SELECT stored_id, law_id, latest->>'law_name', latest->>'content', latest->>'enforcement_date',
    latest->>'promulgation_date', {NOW}, CASE WHEN stored_id IS NULL THEN 'inserted' ELSE 'updated' END
FROM (
    SELECT *, (SELECT min(id) FROM former WHERE former.law_id IS NOT DISTINCT FROM changes.law_id) AS stored_id
    FROM changes
)
"""

_ARTICLE_JOIN_CONDITION = """
    former.law_key IS NOT DISTINCT FROM changes.law_id AND former.article_no = changes.article_no
    AND former.paragraph_no IS NULL AND former.item_no IS NULL AND former.subitem_no IS NULL
"""

MERGED_ARTICLES = f"""
{SENT_ARTICLES_CTE},
changes AS (
    FROM sent_articles
    QUALIFY row_number() OVER (PARTITION BY law_id, article_no ORDER BY event_no DESC, item_index DESC) = 1
),
former AS {standby("law_articles")}
SELECT id AS stored_id, law_key, article_no, paragraph_no, item_no, subitem_no, law_id, article_title, article_content,
    'kept' AS action
FROM former WHERE NOT EXISTS (FROM changes WHERE {_ARTICLE_JOIN_CONDITION})
UNION ALL
SELECT stored_id, law_id, article_no, NULL, NULL, NULL, law_id, article_title, article_content,
    CASE WHEN stored_id IS NULL THEN 'inserted' ELSE 'updated' END
FROM (SELECT *, (SELECT min(id) FROM former WHERE {_ARTICLE_JOIN_CONDITION}) AS stored_id FROM changes)
"""

LAW_UPSERT = f"WITH {build_log_ctes(LAW_TOPIC)}, {MERGED_LAWS}"

CONTENT_UPSERT = f"WITH {build_log_ctes(CONTENT_TOPIC)}, {MERGED_CONTENTS}"

ARTICLE_UPSERT = f"WITH {build_log_ctes(ARTICLE_TOPIC)}, {MERGED_ARTICLES}"

LAW_ROWS_FROM_EVENTS = f"""
WITH {build_log_ctes(LAW_TOPIC)}
SELECT partition_no, offset_no, law_id, payload->>'law_name' AS law_name_korean, payload->>'law_type' AS law_type_name,
    payload->>'ministry_name' AS ministry_name, payload->>'enforcement_date' AS enforcement_date,
    payload->>'promulgation_date' AS promulgation_date, event_time
FROM events WHERE law_id <> ''
"""

CONTENT_ROWS_FROM_EVENTS = f"""
WITH {build_log_ctes(CONTENT_TOPIC)}
SELECT partition_no, offset_no, law_id, payload->>'law_name' AS law_name_korean, payload->>'content' AS article_content,
    payload->>'enforcement_date' AS enforcement_date, payload->>'promulgation_date' AS promulgation_date, event_time
FROM events WHERE payload IS NOT NULL
"""

ARTICLE_ROWS_FROM_EVENTS = f"""
WITH {build_log_ctes(ARTICLE_TOPIC)}, {SENT_ARTICLES_CTE}
SELECT partition_no, offset_no, item_index, law_id AS law_key, law_id, article_no, article_title, article_content,
    event_time
FROM sent_articles
"""
