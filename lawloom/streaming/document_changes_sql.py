"""DuckDB SQL for the outcomes of document change requests."""

from lawloom.shared_sql import PATCH_REQUESTS_CTE

REQUEST_OUTCOMES = f"""
WITH {PATCH_REQUESTS_CTE},
judged AS (
    SELECT *, CASE WHEN action = 'UPDATE' AND NOT is_valid THEN 'invalid'
        WHEN document_id NOT IN (SELECT id FROM legal_documents) OR EXISTS (
            FROM requests e WHERE e.document_id = r.document_id AND e.action = 'DELETE' AND e.id < r.id
        ) THEN 'not_found' ELSE 'applied' END AS outcome
    FROM requests r
)
SELECT id AS request_id, document_id, action, outcome,
    CASE WHEN outcome = 'applied' AND action = 'UPDATE' THEN list_sort(list_distinct(json_keys(patch))) ELSE [] END
        AS changed_fields
FROM judged
"""
