"""DuckDB reference queries for the message jobs. Queries for outgoing messages omit ``msg_value``."""

from lawloom.shared_sql import (
    NOW,
    active,
    hash_key,
    law_date,
    build_log_ctes,
    master_no,
    whole,
)

ENVELOPE_DECODE = f"""
WITH {build_log_ctes()}
SELECT topic, partition_no, offset_no, event_id, event_type, event_time, j->>'source' AS source,
    coalesce(j->>'version', '1.0') AS version, correlation_id, causation_id, message_status, retry_count, max_retries,
    payload IS NOT NULL AS has_data, law_id
FROM sound
"""

LAW_EVENT_FIELDS = f"""
SELECT *, coalesce(
    'ministry_' || ministry_code % 3, {hash_key("law_id || '_' || floor(epoch_us(event_time) / 3600e6)::BIGINT")}
) AS msg_key
FROM (
    SELECT id, law_id, {master_no("law_id")} AS law_master_no, law_name_korean AS law_name,
        {law_date("enforcement_date")}::VARCHAR AS enforcement_date,
        {law_date("promulgation_date")}::VARCHAR AS promulgation_date,
        nullif({whole("ministry_code")}, 0) AS ministry_code, coalesce(updated_at, {NOW}) AS event_time
    FROM {active("law_list")} WHERE law_id <> ''
)
"""

CONTENT_EVENT_FIELDS = f"""
SELECT *, CASE WHEN content_size = 0 THEN law_id ELSE {hash_key("law_id || '_' || size_class")} END AS msg_key
FROM (
    SELECT id, law_id, coalesce(length(article_content), 0) AS content_size,
        CASE WHEN content_size > 50000 THEN 'large' WHEN content_size > 10000 THEN 'medium' ELSE 'small' END
            AS size_class,
        (SELECT count(*) FROM {active("law_articles")} a WHERE a.law_id = c.law_id) AS article_count
    FROM {active("law_content")} c WHERE law_id <> ''
)
"""


def _article_events(articles: str, group_by: str, part_rows: int = 100) -> str:
    key_expr = "coalesce('ministry_' || ministry_code, law_master_no) || '_group_' || first_article_no // 10"
    bucket_bytes = (943_718 - 4096) // 2
    return f"""
    WITH placed AS (
        SELECT *, row_number() OVER (
            PARTITION BY law_id ORDER BY article_no NULLS FIRST, paragraph_no NULLS FIRST, item_no NULLS FIRST,
                subitem_no NULLS FIRST, id
        ) AS place, (place - 1) // {part_rows} AS part_no,
            strlen(to_json(struct_pack(article_no, article_title, article_content, law_id))::VARCHAR) + 1 AS bytes
        FROM {articles} WHERE law_id <> ''
    ),
    pieces AS (
        SELECT *, dense_rank() OVER (PARTITION BY law_id, part_no ORDER BY before // {bucket_bytes}, bytes > {bucket_bytes}) - 1
            AS piece_no
        FROM (SELECT *, sum(bytes) OVER (PARTITION BY law_id, part_no ORDER BY place) - bytes AS before FROM placed)
    )
    SELECT *, {hash_key(key_expr)} AS msg_key FROM (
        SELECT {group_by}, {master_no("law_id")} AS law_master_no, count(*) AS article_count,
            list(coalesce(article_no, '') ORDER BY place) AS article_nos,
            coalesce(first({whole("article_no")} ORDER BY place), 0) AS first_article_no,
            nullif(first({whole("ministry_code")} ORDER BY place), 0) AS ministry_code
        FROM pieces GROUP BY {group_by}
    )
    """


ARTICLE_EVENT_FIELDS = _article_events(active("law_articles"), "law_id")

ARTICLE_PART_FIELDS = _article_events(
    active("law_articles"), "law_id, part_no, piece_no"
)

LONG_LAW_PART_FIELDS = _article_events(
    "long_law_articles", "law_id, part_no, piece_no", part_rows=1000
)

BATCH_STATUS_FIELDS = f"""
SELECT job_id, 'BATCH_STARTED' AS event_type, job_type, start_time AS event_time, 0 AS processed_count, 0 AS error_count
FROM batch_jobs WHERE status IN ('RUNNING', 'SUCCESS', 'FAILED')
UNION ALL
SELECT job_id, CASE status WHEN 'SUCCESS' THEN 'BATCH_COMPLETED' ELSE 'BATCH_FAILED' END, job_type,
    coalesce(end_time, start_time), coalesce({whole("processed_laws")}, 0),
    coalesce(nullif({whole("error_count")}, 0), (status = 'FAILED')::BIGINT)
FROM batch_jobs WHERE status IN ('SUCCESS', 'FAILED')
"""

MESSAGE_RETRY_TRANSITION = f"""
WITH {build_log_ctes()}
SELECT event_id, topic, retry_count, max_retries, retry_count < max_retries AS retryable,
    CASE WHEN retryable THEN retry_count + 1 ELSE retry_count END AS next_retry_count,
    CASE WHEN retryable AND retry_count + 1 <> max_retries THEN 'RETRY' ELSE 'FAILED' END AS next_status
FROM sound WHERE event_id IS NOT NULL
QUALIFY log_no = max(log_no) OVER (PARTITION BY event_id) AND message_status IN ('RETRY', 'FAILED')
"""
