"""DuckDB SQL for the expected results of the ledger jobs."""

from lawloom.shared_sql import (
    STATUS_CHANGES_CTE,
    STATUS_TOPIC,
    labels,
    build_log_ctes,
    seconds,
    whole,
)

_JOB_TYPES = "('FULL_SYNC', 'INCREMENTAL_SYNC', 'VALIDATION')"
_COUNTER_COLUMNS = ("processed_laws", "processed_articles", "error_count")

JOB_LEDGER_MERGE = f"""
WITH {build_log_ctes(STATUS_TOPIC)}, {STATUS_CHANGES_CTE},
told AS (
    SELECT *, first_value(job_type) OVER job AS first_type, first_value(event_time) OVER job AS first_time
    FROM changes WINDOW job AS (PARTITION BY job_id ORDER BY log_no) QUALIFY lead(log_no) OVER job IS NULL
)
SELECT job_id, job_type, status, start_time, end_time, {whole("processed_laws")} AS processed_laws,
    {whole("error_count")} AS error_count, 'kept' AS action
FROM batch_jobs ANTI JOIN told USING (job_id)
UNION ALL
SELECT job_id, coalesce(b.job_type, first_type), state, coalesce(start_time, first_time),
    CASE WHEN state <> 'RUNNING' THEN event_time END, coalesce(processed_count, 0), coalesce(told.error_count, 0),
    CASE WHEN status IS NULL THEN 'inserted' ELSE 'updated' END
FROM told LEFT JOIN batch_jobs b USING (job_id) WHERE status IS NOT NULL OR first_type IN {_JOB_TYPES}
"""

SYNC_STATUS_UPSERT = f"""
WITH syncs AS (
    SELECT *, replace(job_type, '_SYNC', '') AS sync_type,
        row_number() OVER (ORDER BY coalesce(end_time, start_time), job_id) AS place
    FROM batch_jobs WHERE job_type IN ('FULL_SYNC', 'INCREMENTAL_SYNC')
)
SELECT sync_type, synced_job_id, last_sync_date, total_laws_count, total_articles_count, latest_job_id, latest_status
FROM (
    SELECT sync_type, arg_max(job_id, place) AS latest_job_id, arg_max(status, place) AS latest_status
    FROM syncs GROUP BY sync_type
) LEFT JOIN (
    SELECT sync_type, job_id AS synced_job_id, last_sync_date,
        coalesce({whole("processed_laws")}, 0) AS total_laws_count,
        coalesce({whole("processed_articles")}, 0) AS total_articles_count
    FROM syncs WHERE status = 'SUCCESS' AND last_sync_date IS NOT NULL
    QUALIFY place = max(place) OVER (PARTITION BY sync_type)
) USING (sync_type)
"""

_ISSUES = labels(
    no_job_id="job_id = ''",
    bad_job_type=f"job_type NOT IN {_JOB_TYPES}",
    bad_status="status NOT IN ('PENDING', 'RUNNING', 'SUCCESS', 'FAILED')",
    bad_counter=" OR ".join(
        f"NOT regexp_full_match(batch_jobs.{name}, '[0-9]{{1,12}}')"
        for name in _COUNTER_COLUMNS
    ),
)

JOB_METRICS = f"""
SELECT job_id, job_type, status, {seconds("start_time", "end_time")} AS duration_seconds,
    status IN ('SUCCESS', 'FAILED') AS is_completed, status = 'SUCCESS' AS is_successful,
    {", ".join(f"{whole(name)} AS {name}" for name in _COUNTER_COLUMNS)}, {_ISSUES} AS issues
FROM batch_jobs
"""

JOB_WATCHLIST = """
SELECT list_name, job_id, row_number() OVER (PARTITION BY list_name ORDER BY start_time DESC, job_id) AS rank_no,
    job_type, status, start_time, end_time, error_details
FROM (
    SELECT 'recent' AS list_name, * FROM batch_jobs
    UNION ALL SELECT 'failed', * FROM batch_jobs WHERE status = 'FAILED' AND start_time >= TIMESTAMP '2025-06-24'
) QUALIFY list_name = 'failed' OR rank_no <= 20
"""
