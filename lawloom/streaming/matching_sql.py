"""DuckDB SQL for the interval join between law events and content events."""

from lawloom.shared_sql import CONTENT_TOPIC, LAW_TOPIC, build_log_ctes, seconds

LAW_CONTENT_MATCHES = f"""
WITH {build_log_ctes(f"{LAW_TOPIC}, {CONTENT_TOPIC}")}
SELECT l.partition_no AS law_partition, l.offset_no AS law_offset, c.partition_no AS content_partition,
    c.offset_no AS content_offset, l.correlation_id, l.law_id, l.event_time AS law_time, c.event_time AS content_time,
    {seconds("l.event_time", "c.event_time")} AS delay_seconds
FROM (FROM events WHERE topic = {LAW_TOPIC} AND correlation_id IS NOT NULL AND law_id <> '') l
LEFT JOIN (FROM events WHERE topic = {CONTENT_TOPIC}) c ON c.correlation_id = l.correlation_id AND c.law_id = l.law_id
    AND c.event_time BETWEEN l.event_time - INTERVAL 1 HOUR AND l.event_time + INTERVAL 1 HOUR
"""
