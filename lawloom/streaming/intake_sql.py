"""DuckDB SQL for the final tables of the ingestion streams."""

from lawloom.shared_sql import DATA_TOPICS, LAW_TOPIC, NOW, build_log_ctes

DEAD_LETTERS = f"""
WITH {build_log_ctes(DATA_TOPICS)},
reasons AS (
    SELECT log_no, defect AS error_reason FROM decoded
    UNION ALL
    SELECT log_no, CASE WHEN payload IS NULL THEN 'no_data'
        WHEN topic = {LAW_TOPIC} AND coalesce(law_id, '') = '' THEN 'no_law_id' END
    FROM events
)
SELECT topic AS original_topic, partition_no AS original_partition, offset_no AS original_offset,
    msg_key AS original_key, msg_value AS original_value, error_reason, {NOW} AS error_time,
    'validator' AS consumer_group
FROM parsed JOIN reasons USING (log_no) WHERE error_reason IS NOT NULL
"""

DISTINCT_EVENTS = f"""
WITH {build_log_ctes()} SELECT topic, partition_no, offset_no, msg_key, event_id, event_type, event_time FROM events
"""

ARCHIVE_SUMMARY = """
SELECT topic, produced_at::DATE AS archive_date, count(*) AS records, count(*) - count(msg_value) AS null_values,
    coalesce(sum(strlen(msg_value)), 0)::BIGINT AS size_bytes, min(produced_at) AS first_at, max(produced_at) AS last_at
FROM topic_log GROUP BY ALL
"""
