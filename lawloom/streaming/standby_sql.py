"""DuckDB SQL for the rows written and offsets committed when loading the standby replica."""

from lawloom.plans.law_writes_sql import MERGED_ARTICLES, MERGED_CONTENTS, MERGED_LAWS
from lawloom.shared_sql import DATA_TOPICS, LAW_TOPIC, STANDBY_ENV, build_log_ctes

WRITTEN_KEYS = f"""
WITH {build_log_ctes(DATA_TOPICS)}
SELECT DISTINCT * FROM (
    SELECT 'law_articles' AS table_name, law_key AS law_id, article_no, article_title AS title,
        article_content AS body, action
    FROM (WITH {MERGED_ARTICLES})
    UNION ALL SELECT 'law_content', law_id, NULL, law_name_korean, article_content, action FROM (WITH {MERGED_CONTENTS})
    UNION ALL SELECT 'law_list', law_id, NULL, law_name_korean, NULL, action FROM (WITH {MERGED_LAWS})
) WHERE action <> 'kept'
"""

CAUGHT_UP_GROUPS = f"""
WITH readers AS (
    SELECT consumer_group, topic, partition_no,
        CASE consumer_group WHEN 'blue' THEN committed_blue ELSE committed_green END AS committed_before
    FROM topic_partitions, (VALUES ('blue'), ('green')) groups(consumer_group) WHERE topic IN ({DATA_TOPICS})
),
backlog AS (
    FROM topic_log JOIN readers USING (topic, partition_no)
    WHERE consumer_group = lower({STANDBY_ENV}) AND coalesce(offset_no >= committed_before, true)
),
{build_log_ctes(log="backlog")},
consumed AS (
    SELECT consumer_group, topic, partition_no, count(*) AS records, max(offset_no) + 1 AS next_offset
    FROM backlog GROUP BY ALL
),
loaded AS (
    SELECT consumer_group, topic, partition_no, count(*) AS usable FROM events
    WHERE payload IS NOT NULL AND (topic <> {LAW_TOPIC} OR law_id <> '') GROUP BY ALL
),
ends AS (SELECT topic, partition_no, min(offset_no) AS low, max(offset_no) + 1 AS high FROM topic_log GROUP BY ALL)
SELECT consumer_group, topic, partition_no, committed_before, coalesce(records, 0) AS records_read,
    coalesce(usable, 0) AS events_loaded, coalesce(next_offset, committed_before) AS committed_after,
    greatest(high - coalesce(committed_before, low), 0) AS lag_before,
    greatest(high - coalesce(committed_after, low), 0) AS lag_after
FROM readers LEFT JOIN consumed USING (consumer_group, topic, partition_no)
    LEFT JOIN loaded USING (consumer_group, topic, partition_no) LEFT JOIN ends USING (topic, partition_no)
"""
