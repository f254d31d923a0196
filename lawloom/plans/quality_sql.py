"""DuckDB SQL reference queries for the data quality jobs."""

from lawloom.shared_sql import (
    LAW_TOPIC,
    NOW,
    active,
    labels,
    law_date,
    build_log_ctes,
    seconds,
)

_ISSUES = labels(
    **{
        f"missing_{field}": f"coalesce(payload->>'{field}', '') = ''"
        for field in ("law_id", "law_master_no", "law_name", "enforcement_date")
    },
    bad_enforcement_date=f"enforced <> '' AND {law_date('enforced')} IS NULL",
    name_too_long="length(payload->>'law_name') > 500",
)
_VALIDATION_CTES = f"""
    {build_log_ctes(LAW_TOPIC)},
    checked AS (SELECT *, {_ISSUES} AS issues FROM (SELECT *, payload->>'enforcement_date' AS enforced FROM events))
"""

LAW_QUALITY_ISSUES = f"""
WITH {_VALIDATION_CTES}
SELECT partition_no, offset_no, event_id, law_id, issues, len(issues)::INT AS issue_count
FROM checked WHERE len(issues) > 0
"""

LAW_QUALITY_GATE = f"""
WITH {_VALIDATION_CTES}
SELECT count(*) AS total_laws, count(*) FILTER (len(issues) = 0) AS valid_laws,
    coalesce(valid_laws / nullif(total_laws, 0), 0) AS quality_score, quality_score >= 0.95 AS is_valid,
    coalesce(sum(len(issues)), 0)::BIGINT AS total_issues,
    coalesce(flatten(list(lines ORDER BY log_no))[:10], []) AS first_issues
FROM (
    SELECT *, list_transform(issues, lambda issue: coalesce(law_id, 'unknown') || ': ' || issue) AS lines FROM checked
)
"""

DATA_FRESHNESS = f"""
SELECT *, {seconds("last_update", NOW)} / 3600 AS age_hours,
    CASE WHEN age_hours <= 25 THEN 'fresh' ELSE 'stale' END AS status
FROM (
    SELECT 'ministry' AS source_kind, ministry_name AS source_name, max(updated_at) AS last_update
    FROM {active("law_list")} WHERE ministry_name IS NOT NULL GROUP BY ministry_name
    UNION ALL SELECT 'topic', topic, max(produced_at) FROM topic_log GROUP BY topic
    UNION ALL
    SELECT 'endpoint', endpoint, max(fetched_at) FILTER (error_class IS NULL) FROM api_responses GROUP BY endpoint
)
"""

_FINDINGS = labels(
    no_law_id="law_id = ''",
    orphan="list_rows = 0",
    repeated_law="list_rows > 1",
    no_content="list_rows > 0 AND content_rows = 0",
    no_articles="list_rows > 0 AND article_rows = 0",
    repeated_articles="surplus_article_rows > 0",
)

STORE_INTEGRITY_AUDIT = f"""
WITH counted AS (
    SELECT law_id, coalesce(l.n, 0) AS list_rows, coalesce(c.n, 0) AS content_rows, coalesce(a.n, 0) AS article_rows,
        coalesce(a.n - a.different, 0) AS surplus_article_rows
    FROM (SELECT coalesce(law_id, '') AS law_id, count(*) AS n FROM {active("law_list")} GROUP BY 1) l
    FULL JOIN (
        SELECT coalesce(law_id, '') AS law_id, count(*) AS n FROM {active("law_content")} GROUP BY 1
    ) c USING (law_id)
    FULL JOIN (
        SELECT coalesce(law_id, '') AS law_id, count(*) AS n,
            count(DISTINCT [law_key, article_no, paragraph_no, item_no, subitem_no]) AS different
        FROM {active("law_articles")} GROUP BY 1
    ) a USING (law_id)
)
SELECT *, {_FINDINGS} AS findings FROM counted WHERE len(findings) > 0
"""
