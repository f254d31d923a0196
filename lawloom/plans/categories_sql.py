"""DuckDB SQL for the category classifier's train/test split."""

DOCUMENT_SPLITS = """
SELECT id, CASE WHEN category IS NULL THEN 'unlabeled' WHEN md5(id) < '3' THEN 'test' ELSE 'train' END AS split,
    category
FROM legal_documents
"""
