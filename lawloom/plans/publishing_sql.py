"""DuckDB SQL reference queries for the publishing jobs."""

from lawloom.shared_sql import (
    ACTIVE_ENV,
    NOW,
    STANDBY_ENV,
    active,
    union_law_tables,
    standby,
)

TABLE_ROWS = union_law_tables(f"""
    SELECT '<table>' AS table_name, count(*) FILTER (env = {ACTIVE_ENV}) AS active_rows,
        count(*) FILTER (env = {STANDBY_ENV}) AS standby_rows FROM <table>
    """)

STORE_TABLE_COUNTS = f"""
WITH counts AS ({TABLE_ROWS})
SELECT table_name, {ACTIVE_ENV} AS active_env, active_rows, standby_rows,
    standby_rows / nullif(active_rows, 0) AS completeness, standby_rows >= 0.95 * active_rows AS passes
FROM (FROM counts UNION ALL SELECT 'total', sum(active_rows)::BIGINT, sum(standby_rows)::BIGINT FROM counts)
"""

_RECORD_COUNTS = f"""
SELECT name || '_RECORD_COUNT', count(env)::VARCHAR
FROM (VALUES ('BLUE'), ('GREEN')) copies(name) LEFT JOIN ({union_law_tables("SELECT env FROM <table>")}) ON env = name
GROUP BY name
"""

BLUE_GREEN_SWITCH = f"""
WITH gate AS (SELECT passes FROM ({STORE_TABLE_COUNTS}) WHERE table_name = 'total'),
changed(config_key, config_value) AS (
    SELECT * FROM (
        SELECT 'ACTIVE_DATABASE', {STANDBY_ENV} UNION ALL SELECT 'SWITCH_TIMESTAMP', '2025-07-01T00:00:00'
        UNION ALL {_RECORD_COUNTS}
    ) WHERE (SELECT passes FROM gate)
    UNION ALL SELECT 'SYNC_STATUS', CASE WHEN passes THEN 'COMPLETED' ELSE 'FAILED' END FROM gate
    UNION ALL SELECT 'DATA_VALIDATION_STATUS', CASE WHEN passes THEN 'VALID' ELSE 'INVALID' END FROM gate
)
SELECT *, {NOW} AS updated_at, 'blue_green_switch' AS updated_by FROM changed
UNION ALL
SELECT config_key, config_value, updated_at, updated_by FROM blue_green_config ANTI JOIN changed USING (config_key)
"""

STORE_INIT = f"""
WITH changed(config_key, config_value) AS (
    SELECT * FROM (
        VALUES ('ACTIVE_DATABASE', 'BLUE'), ('SYNC_STATUS', 'IDLE'), ('DATA_VALIDATION_STATUS', 'PENDING'),
            ('MYSQL_INIT_COMPLETED', '2025-07-01 00:00:00')
    )
    UNION ALL SELECT 'SWITCH_TIMESTAMP', '2025-07-01 00:00:00'
    WHERE NOT EXISTS (FROM blue_green_config WHERE config_key = 'SWITCH_TIMESTAMP' AND config_value <> '')
    UNION ALL {_RECORD_COUNTS}
)
SELECT *, 'MYSQL_INIT' AS updated_by FROM changed
UNION ALL SELECT config_key, config_value, updated_by FROM blue_green_config ANTI JOIN changed USING (config_key)
"""

BLUE_GREEN_ROLLBACK = union_law_tables(f"""
    WITH served AS (SELECT law_id FROM {standby("<table>")}), former AS (SELECT law_id FROM {active("<table>")})
    SELECT '<table>' AS table_name, {STANDBY_ENV} AS serving_env, (SELECT count(*) FROM served) AS serving_rows,
        (SELECT count(law_id) FROM (FROM former EXCEPT FROM served)) AS laws_lost,
        (SELECT count(law_id) FROM (FROM served EXCEPT FROM former)) AS laws_regained
    """)

STANDBY_FULL_SYNC = union_law_tables(f"""
    SELECT '<table>' AS table_name, id, {STANDBY_ENV} AS env, law_id, law_name_korean, enforcement_date, updated_at,
        length(to_json(stored_row)->>'article_content') AS content_length
    FROM {active("<table>")} stored_row
    """)

BLUE_GREEN_DIFF = union_law_tables(f"""
    SELECT * FROM (
        SELECT '<table>' AS table_name, id,
            CASE WHEN s.env IS NULL THEN 'only_active' WHEN a.env IS NULL THEN 'only_standby' ELSE 'changed' END
                AS difference,
            CASE WHEN a.env IS NULL THEN s.law_id ELSE a.law_id END AS law_id,
            CASE WHEN a.env IS NULL OR s.env IS NULL THEN [] ELSE list_sort(list_filter(
                json_keys(a.whole),
                lambda name: name NOT IN ('env', 'created_at', 'updated_at')
                    AND json_extract_string(a.whole, name) IS DISTINCT FROM json_extract_string(s.whole, name)
            )) END AS changed_columns
        FROM (SELECT id, env, law_id, to_json(r) AS whole FROM {active("<table>")} r) a
        FULL JOIN (SELECT id, env, law_id, to_json(r) AS whole FROM {standby("<table>")} r) s USING (id)
    ) WHERE difference <> 'changed' OR len(changed_columns) > 0
    """)
