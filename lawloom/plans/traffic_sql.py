"""DuckDB reference SQL for the exact values that the traffic estimates must approximate."""

from lawloom.shared_sql import DATA_TOPICS, build_log_ctes

EXACT_DISTINCT_LAWS = f"""
WITH {build_log_ctes(DATA_TOPICS)}
SELECT coalesce(topic, 'all') AS topic, coalesce(day, 'all') AS period, count(*) AS records,
    count(DISTINCT law_id) AS distinct_laws
FROM (SELECT *, produced_at::DATE::VARCHAR AS day FROM sound WHERE law_id <> '')
GROUP BY CUBE (topic, day) HAVING count(*) > 0
"""

EXACT_LAW_RECORDS = f"""
WITH {build_log_ctes(DATA_TOPICS)}
SELECT topic, law_id, count(*) AS records, (sum(count(*)) OVER (PARTITION BY topic))::BIGINT AS topic_records
FROM sound WHERE law_id <> '' GROUP BY topic, law_id
"""

SORTED_MESSAGE_SIZES = """
SELECT topic, list_sort(list(strlen(msg_value))) AS sizes FROM topic_log WHERE msg_value IS NOT NULL GROUP BY topic
"""

ACTUAL_AND_AVERAGE_VOLUMES = f"""
WITH learned AS (
    SELECT topic, count(*) / (DATE '2025-06-24' - min(produced_at)::DATE) AS baseline_messages
    FROM topic_log WHERE topic IN ({DATA_TOPICS}) AND produced_at < TIMESTAMP '2025-06-24' GROUP BY topic
),
ahead AS (SELECT *, DATE '2025-06-24' + unnest(range(7))::INT AS forecast_date FROM learned)
SELECT topic, forecast_date,
    (SELECT count(*) FROM topic_log l WHERE l.topic = ahead.topic AND produced_at::DATE = forecast_date)
        AS actual_messages,
    baseline_messages
FROM ahead
"""
