"""DuckDB SQL for the expected results of the lineage queries."""

from lawloom.shared_sql import LAW_TOPIC, active, build_log_ctes, seconds

LAW_VERSION_HISTORY = f"""
WITH {build_log_ctes(LAW_TOPIC)},
states AS (
    SELECT law_id, event_no, event_time,
        json_extract_string(payload, ['law_name', 'law_type', 'ministry_name', 'enforcement_date']) AS state
    FROM events WHERE law_id <> ''
),
marked AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY law_id ORDER BY event_no) AS opens FROM states
),
versions AS (
    SELECT law_id, version_no, any_value(state) AS state, min(event_time) AS valid_from, count(*) AS event_count
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY law_id ORDER BY event_no) AS version_no FROM marked)
    GROUP BY law_id, version_no
)
SELECT law_id, version_no, state[1] AS law_name, state[2] AS law_type, state[3] AS ministry_name,
    state[4] AS enforcement_date, valid_from,
    lead(valid_from) OVER (PARTITION BY law_id ORDER BY version_no) AS valid_to,
    valid_to IS NULL AS is_current, event_count
FROM versions
"""

LAW_ORDER_AUDIT = f"""
WITH {build_log_ctes(LAW_TOPIC)},
arrivals AS (
    SELECT *, max(event_time) OVER (PARTITION BY law_id ORDER BY log_no) AS newest FROM events WHERE law_id <> ''
)
SELECT law_id, count(*) AS event_count, count(DISTINCT partition_no) AS partitions,
    count(*) FILTER (newest > event_time) AS out_of_order,
    max({seconds("event_time", "newest")}) AS max_setback_seconds,
    arg_max(newest > event_time, log_no) AS stale_winner
FROM arrivals GROUP BY law_id
"""

EVENT_CAUSATION_ROOTS = f"""
WITH RECURSIVE {build_log_ctes()},
nodes AS MATERIALIZED (SELECT event_id, topic, causation_id FROM events WHERE event_id IS NOT NULL),
descendants AS (
    SELECT event_id, event_id AS root_event_id, 0::BIGINT AS depth,
        CASE WHEN causation_id IS NULL THEN 'complete' ELSE 'broken' END AS state
    FROM nodes child WHERE NOT EXISTS (FROM nodes parent WHERE parent.event_id = child.causation_id)
    UNION ALL
    SELECT nodes.event_id, root_event_id, depth + 1, state
    FROM descendants JOIN nodes ON nodes.causation_id = descendants.event_id
)
SELECT event_id, topic, root_event_id, depth, coalesce(state, 'cycle') AS chain_state
FROM nodes LEFT JOIN descendants USING (event_id)
"""

LAW_RENAME_FAMILIES = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT previous_law_name AS former, law_name_korean AS later
    FROM {active("law_articles")} WHERE previous_law_name <> '' AND law_name_korean <> ''
),
neighbours(one, other) AS (SELECT former, later FROM links UNION SELECT later, former FROM links),
reached(law_name, kin) AS (
    SELECT one, one FROM neighbours UNION SELECT law_name, other FROM reached JOIN neighbours ON one = kin
)
SELECT law_name, min(kin) AS family_name, count(*) AS family_size,
    law_name NOT IN (SELECT former FROM links WHERE former <> later) AS is_latest
FROM reached GROUP BY law_name
"""

ARTICLE_MOVE_RESOLVE = f"""
WITH RECURSIVE moves AS MATERIALIZED (
    SELECT law_key, article_no, arg_max(article_move_after, id) AS next_article_no FROM {active("law_articles")}
    WHERE law_key <> '' AND article_no <> '' AND article_move_after NOT IN ('', article_no)
    GROUP BY law_key, article_no
),
ending AS (
    SELECT law_key, article_no, next_article_no AS final_article_no, 1::BIGINT AS hops FROM moves m
    WHERE NOT EXISTS (FROM moves n WHERE n.law_key = m.law_key AND n.article_no = m.next_article_no)
    UNION ALL
    SELECT m.law_key, m.article_no, final_article_no, hops + 1
    FROM ending e JOIN moves m ON m.law_key = e.law_key AND m.next_article_no = e.article_no
)
SELECT *, hops IS NULL AS in_cycle FROM moves LEFT JOIN ending USING (law_key, article_no)
"""
