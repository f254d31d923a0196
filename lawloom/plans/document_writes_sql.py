"""DuckDB SQL for the results of the document store's batch write jobs."""

from lawloom.plans.sizing_sql import DEDUPLICATED_DOCUMENTS
from lawloom.shared_sql import PATCH_REQUESTS_CTE, json_object, select_tags

DOCUMENT_BULK_LOAD = f"""
WITH accepted AS (
    FROM {DEDUPLICATED_DOCUMENTS} WHERE id IS NOT NULL AND title IS NOT NULL AND content IS NOT NULL AND doc_type IS NOT NULL
),
all_tags AS (
    FROM (SELECT document_id, tag FROM document_tags UNION SELECT id, unnest(tags) FROM accepted) WHERE tag IS NOT NULL
),
loaded AS (
    SELECT id, title, doc_type, category, status, published_date, length(content) AS content_length,
        CASE WHEN id IN (SELECT id FROM legal_documents) THEN 'replaced' ELSE 'inserted' END AS outcome
    FROM accepted QUALIFY feed_seq = max(feed_seq) OVER (PARTITION BY id)
    UNION ALL
    SELECT id, title, doc_type, category, status, published_date, length(content), 'kept'
    FROM legal_documents ANTI JOIN accepted USING (id)
)
SELECT * EXCLUDE (outcome), {select_tags("loaded.id", "all_tags")} AS tags, outcome FROM loaded
"""

_OUTPUT_FIELDS = ("title", "doc_type", "category", "status")
_LAST_PATCHES = ", ".join(
    f"arg_max(patch, id) FILTER (json_exists(patch, '$.{field}')) AS {field}_patch"
    for field in (*_OUTPUT_FIELDS, "content", "metadata", "tags")
)


def _patched_value(field: str) -> str:
    return f"CASE WHEN {field}_patch IS NULL THEN {field} ELSE {field}_patch->>'{field}' END"


DOCUMENT_PATCH = f"""
WITH {PATCH_REQUESTS_CTE},
patches AS (
    SELECT document_id, count(*) AS applied, {_LAST_PATCHES}
    FROM requests WHERE action = 'UPDATE' AND is_valid GROUP BY document_id
)
SELECT id, {", ".join(f"{_patched_value(field)} AS {field}" for field in _OUTPUT_FIELDS)},
    length({_patched_value("content")}) AS content_length,
    CASE WHEN metadata_patch IS NULL THEN {json_object("metadata")}->>'language'
        ELSE metadata_patch->>'$.metadata.language' END AS language,
    CASE WHEN tags_patch IS NULL THEN {select_tags("d.id")}
        ELSE list_sort(list_distinct(json_extract_string(tags_patch, '$.tags[*]'))) END AS tags,
    coalesce(applied, 0) AS patches_applied
FROM legal_documents d LEFT JOIN patches ON id = document_id
"""

DOCUMENT_DELETE = """
WITH listed AS (SELECT document_id AS id FROM processing_logs WHERE action = 'DELETE' AND status = 'pending'),
known AS (
    SELECT id, id IN (FROM listed) AS is_listed, id IN (SELECT id FROM legal_documents) AS was_stored,
        (SELECT count(*) FROM document_tags WHERE document_id = ids.id) AS tags
    FROM (FROM listed UNION SELECT id FROM legal_documents UNION SELECT document_id FROM document_tags) ids
)
SELECT id, CASE WHEN NOT is_listed THEN 'kept' WHEN was_stored THEN 'deleted' ELSE 'not_found' END AS outcome,
    CASE WHEN is_listed THEN tags ELSE 0 END AS tags_removed, was_stored AND NOT is_listed AS in_store,
    tags - tags_removed AS tags_left
FROM known
"""
