"""Shared DuckDB SQL fragments for common definitions, such as law dates and events.

The ``_sql`` modules build their reference queries from these fragments. No job runs those queries: they
reimplement each result, without regard to scale, so that the tests can compare job output against them.
"""

DATA_TOPICS = "'legal-law-events', 'legal-content-events', 'legal-article-events'"
LAW_TOPIC = "'legal-law-events'"
CONTENT_TOPIC = "'legal-content-events'"
ARTICLE_TOPIC = "'legal-article-events'"
STATUS_TOPIC = "'legal-batch-status'"
NOTIFICATION_TOPIC = "'legal-notifications'"

NOW = "TIMESTAMP '2025-07-01 00:00:00'"
LOG_ORDER = "produced_at, topic, partition_no, offset_no"

ACTIVE_ENV = """(
    SELECT CASE WHEN upper(coalesce(max(config_value), 'BLUE')) = 'BLUE' THEN 'BLUE' ELSE 'GREEN' END
    FROM blue_green_config WHERE config_key = 'ACTIVE_DATABASE'
)"""
STANDBY_ENV = f"(CASE {ACTIVE_ENV} WHEN 'BLUE' THEN 'GREEN' ELSE 'BLUE' END)"

_ISO_TIME = r"\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?"


def active(table: str) -> str:
    return f"(SELECT * FROM {table} WHERE env = {ACTIVE_ENV})"


def standby(table: str) -> str:
    return f"(SELECT * FROM {table} WHERE env = {STANDBY_ENV})"


def select_latest_active(table: str) -> str:
    """Return SQL selecting the row with the highest id for each law in the active environment."""
    return f"(SELECT * FROM {active(table)} WHERE law_id <> '' QUALIFY id = max(id) OVER (PARTITION BY law_id))"


def union_law_tables(query_template: str) -> str:
    """Return a UNION ALL of the query over all law tables, substituting each table name for ``<table>``."""
    tables = ("law_list", "law_content", "law_articles")
    return " UNION ALL ".join(
        f"({query_template.replace('<table>', table)})" for table in tables
    )


def whole(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{1,12}}') THEN TRY_CAST({expr} AS BIGINT) END)"


def iso_time(expr: str) -> str:
    offset_parts = rf"regexp_extract({expr}, 'T.*([+-])(\d\d):(\d\d)$', ['sign', 'hours', 'minutes'])"
    minutes = f"TRY_CAST({offset_parts}.hours AS INT) * 60 + TRY_CAST({offset_parts}.minutes AS INT)"
    utc_offset = f"TRY_CAST({offset_parts}.sign || '1' AS INT) * ({minutes})"
    local_timestamp = (
        rf"TRY_CAST(regexp_replace({expr}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)"
    )
    return f"""(CASE WHEN regexp_full_match({expr}, '{_ISO_TIME}') AND NOT starts_with({expr}, '0000')
        THEN {local_timestamp} - to_minutes(coalesce({utc_offset}, 0)) END)"""


def law_date(expr: str) -> str:
    return rf"""(CASE WHEN starts_with({expr}, '0000') THEN NULL
        WHEN regexp_full_match({expr}, '\d{{8}}')
            THEN TRY_CAST(regexp_replace({expr}, '(....)(..)(..)', '\1-\2-\3') AS DATE)
        WHEN regexp_full_match({expr}, '{_ISO_TIME}') THEN TRY_CAST(left({expr}, 10) AS DATE) END)"""


def seconds(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def md5_mod(expr: str, modulus: str) -> str:
    high, low = (
        f"('0x' || {half}(md5({expr}), 16))::UBIGINT::UHUGEINT"
        for half in ("left", "right")
    )
    return f"((({high} << 64::UHUGEINT) + {low}) % ({modulus})::UHUGEINT)::BIGINT"


def hash_key(expr: str) -> str:
    return f"{md5_mod(expr, '1000000')}::VARCHAR"


def master_no(law_id: str) -> str:
    return f"('MASTER_' || replace({law_id}, 'LAW-', ''))"


def labels(**conditions: str) -> str:
    """Return SQL for the list of labels whose condition is true."""
    case_exprs = ", ".join(
        f"CASE WHEN {condition} THEN '{label}' END"
        for label, condition in conditions.items()
    )
    return f"list_filter([{case_exprs}], lambda label: label IS NOT NULL)"


def json_object(expr: str) -> str:
    """Return SQL that parses a string as JSON, yielding null unless it is a single object."""
    return f"(CASE WHEN json_type(TRY_CAST({expr} AS JSON)) = 'OBJECT' THEN TRY_CAST({expr} AS JSON) END)"


def json_elements(expr: str) -> str:
    """Return SQL that converts a JSON array to a list, yielding null for any other value."""
    return (
        f"(CASE WHEN json_type({expr}) = 'ARRAY' THEN json_extract({expr}, '$[*]') END)"
    )


def select_tags(document_id: str, table: str = "document_tags") -> str:
    return f"coalesce((SELECT list_sort(list(DISTINCT tag)) FROM {table} t WHERE t.document_id = {document_id}), [])"


def build_log_ctes(topics: str | None = None, log: str = "topic_log") -> str:
    """Build the ``decoded``, ``sound`` (valid) and ``events`` (deduplicated) CTEs for the given topics.

    ``log_no`` numbers the records in log order, and ``event_no`` numbers the events in event-time order.
    """
    return f"""
    parsed AS (
        SELECT *, {json_object("msg_value")} AS j, row_number() OVER (ORDER BY {LOG_ORDER}) AS log_no
        FROM {log} WHERE {f"topic IN ({topics})" if topics else "true"}
    ),
    members AS (
        SELECT *, j->>'event_id' AS event_id, coalesce(j->>'event_type', 'LAW_UPDATED') AS event_type,
            CASE WHEN (j->>'timestamp') IS NULL THEN produced_at ELSE {iso_time("(j->>'timestamp')")} END AS event_time,
            j->>'correlation_id' AS correlation_id, j->>'causation_id' AS causation_id,
            coalesce(j->>'message_status', 'PENDING') AS message_status,
            coalesce({whole("(j->>'retry_count')")}, 0) AS retry_count,
            coalesce({whole("(j->>'max_retries')")}, 3) AS max_retries,
            CASE WHEN json_type(j->'data') = 'OBJECT' THEN j->'data' END AS payload,
            j->>'$.data.law_id' AS law_id
        FROM parsed
    ),
    decoded AS (
        SELECT *, CASE
            WHEN msg_value IS NULL THEN 'null_value'
            WHEN j IS NULL THEN 'not_json_object'
            WHEN NOT regexp_full_match(
                event_type, '(LAW|CONTENT|ARTICLE)_(CREATED|UPDATED|DELETED)|BATCH_(STARTED|COMPLETED|FAILED)'
            ) THEN 'bad_event_type'
            WHEN event_time IS NULL THEN 'bad_timestamp'
            WHEN message_status NOT IN ('PENDING', 'PROCESSING', 'COMPLETED', 'FAILED', 'RETRY')
                THEN 'bad_message_status'
        END AS defect FROM members
    ),
    sound AS (SELECT * FROM decoded WHERE defect IS NULL),
    firsts AS (SELECT * FROM sound QUALIFY event_id IS NULL OR log_no = min(log_no) OVER (PARTITION BY event_id)),
    events AS (SELECT *, row_number() OVER (ORDER BY event_time, log_no) AS event_no FROM firsts)
    """


# One row per article in the article topic's events. Must follow build_log_ctes in the WITH clause.
SENT_ARTICLES_CTE = f"""
    sent_articles AS (
        SELECT * EXCLUDE (item), coalesce(item->>'article_no', '') AS article_no,
            coalesce(item->>'article_title', '') AS article_title,
            coalesce(item->>'article_content', '') AS article_content
        FROM (
            SELECT partition_no, offset_no, event_time, event_no, correlation_id, law_id,
                unnest(items) AS item, (generate_subscripts(items, 1) - 1)::INT AS item_index
            FROM (SELECT *, {json_elements("payload->'articles'")} AS items FROM events WHERE topic = {ARTICLE_TOPIC})
        )
    )
"""

# Status changes of jobs with a non-empty job_id. Must follow build_log_ctes in the WITH clause.
STATUS_CHANGES_CTE = f"""
    changes AS (
        SELECT log_no, event_time, payload->>'job_id' AS job_id, payload->>'job_type' AS job_type,
            CASE event_type WHEN 'BATCH_STARTED' THEN 'RUNNING' WHEN 'BATCH_FAILED' THEN 'FAILED' ELSE 'SUCCESS' END
                AS state,
            {whole("(payload->>'processed_count')")} AS processed_count,
            {whole("(payload->>'error_count')")} AS error_count
        FROM events WHERE starts_with(event_type, 'BATCH_') AND (payload->>'job_id') <> ''
    )
"""

# Pending requests from the processing log, each with its parsed patch and a validity flag.
PATCH_REQUESTS_CTE = f"""
    requests AS (
        SELECT *, coalesce(
            len(json_keys(patch)) > 0
            AND list_has_all(
                ['title', 'content', 'doc_type', 'category', 'source', 'published_date', 'status', 'metadata', 'tags'],
                json_keys(patch)
            )
            AND NOT list_contains(json_type(patch, ['$.title', '$.content', '$.doc_type']), 'NULL'),
            false
        ) AS is_valid
        FROM (
            SELECT id, document_id, action, {json_object("details")} AS patch
            FROM processing_logs WHERE status = 'pending' AND action IN ('UPDATE', 'DELETE')
        )
    )
"""
