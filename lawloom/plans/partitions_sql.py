"""DuckDB reference queries for the partition monitoring jobs."""

from lawloom.shared_sql import ARTICLE_TOPIC, DATA_TOPICS, LAW_TOPIC, labels

PARTITION_METRICS = """
SELECT topic, partition_no, bool_or(cleanup_policy IS NOT NULL) AS is_declared, count(offset_no) AS record_count,
    coalesce(sum(strlen(msg_value)), 0)::BIGINT AS size_bytes,
    min(offset_no) AS begin_offset, max(offset_no) + 1 AS end_offset,
    coalesce(end_offset - begin_offset, 0) AS offset_span, offset_span * 1024 AS estimated_bytes,
    max(produced_at) AS last_produced_at
FROM topic_partitions FULL JOIN topic_log USING (topic, partition_no) GROUP BY topic, partition_no
"""

TOPIC_SKEW_ANALYSIS = f"""
WITH sized AS (
    SELECT *, size_bytes / 1048576 AS mb, avg(size_bytes) OVER (PARTITION BY topic) AS mean
    FROM ({PARTITION_METRICS}) WHERE is_declared
)
SELECT topic, count(*) AS total_partitions, sum(record_count)::BIGINT AS total_messages, sum(mb) AS total_size_mb,
    avg(mb) AS avg_size_mb, max(mb) AS max_size_mb, min(mb) AS min_size_mb, var_pop(mb) AS size_variance,
    coalesce(list(partition_no ORDER BY partition_no) FILTER (size_bytes > 1.5 * mean), []) AS hot_partitions,
    coalesce(list(partition_no ORDER BY partition_no) FILTER (size_bytes > 0 AND size_bytes < mean / 2), [])
        AS cold_partitions,
    CASE WHEN total_messages = 0 THEN 100
        ELSE greatest(0, 100 - 400 * var_pop(record_count) / pow(total_messages, 2)) END AS distribution_score
FROM sized GROUP BY topic
"""

_RECOMMENDATIONS = labels(
    high_variance="size_variance > 1000",
    hot_partitions="len(hot_partitions) > 0",
    many_cold="len(cold_partitions) > 0.3 * total_partitions",
    fewer_partitions=f"topic = {LAW_TOPIC} AND total_partitions > 5",
    more_partitions=f"topic = {ARTICLE_TOPIC} AND total_partitions < 10",
)

PARTITION_HEALTH_REPORT = f"""
WITH judged AS (
    SELECT *, {_RECOMMENDATIONS} AS advice,
        CASE WHEN len(hot_partitions) > 0 THEN 3 WHEN size_variance > 500 THEN 2 ELSE 1 END AS severity
    FROM ({TOPIC_SKEW_ANALYSIS}) WHERE topic IN ({DATA_TOPICS})
)
SELECT topic, total_partitions AS partition_count, size_variance,
    CASE WHEN len(advice) = 0 THEN ['ok'] ELSE advice END AS recommendations,
    ['good', 'warning', 'critical'][severity] AS health,
    ['good', 'warning', 'critical'][max(severity) OVER ()] AS overall_health
FROM judged
"""

PARTITION_REBALANCE_PLAN = f"""
SELECT topic, total_partitions AS current_partitions, total_messages,
    least(greatest(total_messages // (60480 * coalesce(rate, 50)), coalesce(fewest, 1)), coalesce(most, 12))
        AS recommended_partitions,
    CASE WHEN size_variance > 1000 THEN 'improved_hash_with_time' ELSE 'current' END AS key_strategy,
    CASE WHEN recommended_partitions <> total_partitions THEN topic || '-v2' END AS new_topic
FROM ({TOPIC_SKEW_ANALYSIS}) LEFT JOIN (
    VALUES ('legal-law-events', 10, 1, 5), ('legal-content-events', 50, 2, 10), ('legal-article-events', 200, 6, 20),
        ('legal-batch-status', 5, 1, 1), ('legal-notifications', 20, 1, 3)
) capacities(topic, rate, fewest, most) USING (topic)
"""

CONSUMER_LAG = """
WITH readers AS (
    SELECT 'blue' AS consumer_group, topic, partition_no, committed_blue AS committed_offset FROM topic_partitions
    UNION ALL SELECT 'green', topic, partition_no, committed_green FROM topic_partitions
)
SELECT consumer_group, topic, partition_no, committed_offset, max(offset_no) + 1 AS end_offset,
    greatest(coalesce(end_offset - coalesce(committed_offset, min(offset_no)), 0), 0) AS offset_lag,
    count(offset_no) FILTER (committed_offset IS NULL OR offset_no >= committed_offset) AS pending_records,
    min(produced_at) FILTER (committed_offset IS NULL OR offset_no >= committed_offset) AS oldest_pending_at
FROM readers LEFT JOIN topic_log USING (topic, partition_no)
GROUP BY consumer_group, topic, partition_no, committed_offset
"""

HOT_KEYS = """
SELECT topic, msg_key, row_number() OVER (PARTITION BY topic ORDER BY count(*) DESC, msg_key) AS rank_no,
    count(*) AS records, coalesce(sum(strlen(msg_value)), 0)::BIGINT AS size_bytes,
    count(DISTINCT partition_no) AS partitions, count(*) / any_value(topic_records) AS topic_share
FROM (SELECT *, count(*) OVER (PARTITION BY topic) AS topic_records FROM topic_log)
WHERE msg_key IS NOT NULL GROUP BY topic, msg_key QUALIFY rank_no <= 10
"""
