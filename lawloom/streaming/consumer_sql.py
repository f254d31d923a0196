"""DuckDB SQL implementation of the consumer's counters."""

from lawloom.shared_sql import (
    DATA_TOPICS,
    LAW_TOPIC,
    NOTIFICATION_TOPIC,
    STATUS_TOPIC,
    build_log_ctes,
)

CONSUMER_COUNTERS = f"""
WITH {build_log_ctes()},
outcomes AS (
    SELECT topic, partition_no, offset_no, CASE
        WHEN defect IS NOT NULL THEN 'failed'
        WHEN log_no NOT IN (SELECT log_no FROM events) THEN 'duplicate'
        WHEN topic NOT IN ({DATA_TOPICS}, {STATUS_TOPIC}, {NOTIFICATION_TOPIC}) THEN 'unknown'
        WHEN payload IS NULL AND topic <> {NOTIFICATION_TOPIC} THEN 'failed'
        WHEN topic = {LAW_TOPIC} AND coalesce(law_id, '') = '' THEN 'failed'
        ELSE 'processed'
    END AS outcome FROM decoded
)
SELECT topic, partition_no, count(*) AS records, count(*) FILTER (outcome = 'processed') AS processed_count,
    count(*) FILTER (outcome = 'duplicate') AS duplicate_count, count(*) FILTER (outcome = 'unknown') AS unknown_count,
    count(*) FILTER (outcome = 'failed') AS failed_count, max(offset_no) + 1 AS next_offset
FROM outcomes GROUP BY topic, partition_no
"""
