"""DuckDB reference queries for the log maintenance jobs."""

from lawloom.shared_sql import CONTENT_TOPIC, DATA_TOPICS, LAW_TOPIC, NOW, md5_mod

TOPIC_RETENTION = f"""
SELECT topic, partition_no, count(*) FILTER (NOT expired) AS kept_records, count(*) FILTER (expired) AS expired_records,
    coalesce(sum(strlen(msg_value)) FILTER (expired), 0)::BIGINT AS freed_bytes,
    min(offset_no) FILTER (NOT expired) AS first_kept_offset
FROM (
    SELECT *, coalesce(cleanup_policy = 'delete' AND retention_ms >= 0
        AND epoch_us(produced_at) < epoch_us({NOW}) - retention_ms::HUGEINT * 1000, false) AS expired
    FROM topic_log LEFT JOIN topic_partitions USING (topic, partition_no)
) GROUP BY topic, partition_no
"""

TOPIC_COMPACTION = """
SELECT topic, partition_no, msg_key, offset_no, produced_at, msg_value, count(*) OVER same_key - 1 AS superseded
FROM topic_log JOIN topic_partitions USING (topic, partition_no)
WHERE cleanup_policy = 'compact' AND msg_key IS NOT NULL
WINDOW same_key AS (PARTITION BY topic, partition_no, msg_key)
QUALIFY offset_no = max(offset_no) OVER same_key AND msg_value IS NOT NULL
"""

_NEW_PARTITIONS = (
    f"CASE topic WHEN {LAW_TOPIC} THEN 3 WHEN {CONTENT_TOPIC} THEN 6 ELSE 12 END"
)

TOPIC_MIGRATION = f"""
SELECT topic, partition_no, offset_no, msg_key, topic || '-v2' AS new_topic, new_partition,
    row_number() OVER (PARTITION BY topic, new_partition ORDER BY produced_at, partition_no, offset_no) - 1
        AS new_offset
FROM (SELECT *, {md5_mod("coalesce(msg_key, '')", _NEW_PARTITIONS)} AS new_partition FROM topic_log)
WHERE topic IN ({DATA_TOPICS})
"""
