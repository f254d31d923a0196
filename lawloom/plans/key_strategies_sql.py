"""DuckDB SQL for the expected results of the partition key strategy comparison."""

from lawloom.shared_sql import active, hash_key, master_no, md5_mod, whole

_MINISTRY_CODE = f"nullif({whole('ministry_code')}, 0)"

KEY_STRATEGY_COMPARE = f"""
WITH keyed AS (
    SELECT 'law_list' AS table_name, law_id AS legacy,
        coalesce('ministry_' || {_MINISTRY_CODE} % 3, {hash_key("law_id || '_486480'")}) AS optimized
    FROM {active("law_list")} WHERE law_id <> ''
    UNION ALL
    SELECT 'law_content', law_id, {hash_key("law_id || '_' || size_class")}
    FROM (
        SELECT law_id, CASE WHEN length(article_content) > 50000 THEN 'large'
            WHEN length(article_content) > 10000 THEN 'medium' ELSE 'small' END AS size_class
        FROM {active("law_content")} WHERE law_id <> ''
    )
    UNION ALL
    SELECT 'law_articles', master,
        coalesce({hash_key("coalesce('ministry_' || code, master) || '_group_' || number // 10")}, master)
    FROM (
        SELECT {master_no("law_id")} AS master, {_MINISTRY_CODE} AS code, nullif({whole("article_no")}, 0) AS number
        FROM {active("law_articles")} WHERE law_id <> ''
    )
),
layouts(table_name, strategy, partitions) AS (
    VALUES ('law_list', 'legacy', 6), ('law_content', 'legacy', 4), ('law_articles', 'legacy', 8),
        ('law_list', 'optimized', 3), ('law_content', 'optimized', 6), ('law_articles', 'optimized', 12)
),
placed AS (
    SELECT table_name, strategy, true AS is_message,
        {md5_mod("CASE strategy WHEN 'legacy' THEN legacy ELSE optimized END", "partitions")} AS partition_no
    FROM keyed JOIN layouts USING (table_name)
),
loads AS (
    SELECT table_name, strategy, partition_no, count(is_message) AS messages
    FROM (SELECT *, unnest(range(partitions)) AS partition_no FROM layouts)
    LEFT JOIN placed USING (table_name, strategy, partition_no) GROUP BY ALL
)
SELECT table_name, strategy, sum(messages)::BIGINT AS total, list(messages ORDER BY partition_no) AS partition_sizes,
    var_pop(messages) AS variance,
    CASE WHEN total = 0 THEN 100 ELSE 100 - 400 * var_pop(messages) / pow(total, 2) END AS distribution_score
FROM loads GROUP BY table_name, strategy
"""
