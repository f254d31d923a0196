"""DuckDB SQL reference queries for the message sizing jobs."""

DEDUPLICATED_DOCUMENTS = "(SELECT DISTINCT ON (feed_seq) * FROM source_documents)"


def _truncate_content(limit: int) -> str:
    sentences = "string_split(content, '. ')"
    max_sentences = f"""list_reduce(
        list_transform({sentences}, lambda piece: [length(piece) + 2, 0]),
        lambda sums, piece: [sums[1] + piece[1], sums[2] + (sums[1] + piece[1] <= {limit})::INT],
        [0, 0]::BIGINT[]
    )[2]"""
    truncated = f"rtrim(coalesce(array_to_string({sentences}[:{max_sentences}], '. '), ''), '. ')"
    return f"CASE WHEN length(content) > {limit} THEN {truncated} ELSE content END"


def _message_bytes(content: str, limit: int | None = None) -> str:
    fields = f"""id, title, content := {content}, doc_type, category, source, published_date, status, tags,
        metadata, content_type, articles"""
    base_size = f"strlen(to_json(struct_pack({fields}))::VARCHAR)"
    flagged_fields = f"{fields}, content_truncated := true, original_content_length := length(content)"
    if limit is None:
        return base_size
    return f"CASE WHEN length(content) > {limit} THEN strlen(to_json(struct_pack({flagged_fields}))::VARCHAR) ELSE {base_size} END"


_TRIMMED_DOCUMENTS = f"""(
    SELECT * REPLACE (
        map_from_entries(list_filter(
            map_entries(metadata),
            lambda entry: entry.key IN ('language', 'bill_number', 'case_number', 'notice_number', 'effective_date')
        )) AS metadata,
        tags[:3] AS tags,
        list_transform(articles, lambda article, place: CASE WHEN place <= 5 AND length(article.article_content) > 500
            THEN struct_update(article, article_content := left(article.article_content, 500) || '...')
            ELSE article END) AS articles
    ), {_message_bytes("content")} AS original_bytes
    FROM {DEDUPLICATED_DOCUMENTS}
)"""

CONTENT_SENTENCE_TRUNCATE = f"""
SELECT feed_seq, id, {_truncate_content(5000)} AS content, coalesce(length(content) > 5000, false) AS content_truncated,
    CASE WHEN length(content) > 5000 THEN length(content) END AS original_content_length
FROM {DEDUPLICATED_DOCUMENTS}
"""

DOCUMENT_TRIM = f"SELECT feed_seq, id, list_sort(map_entries(metadata)) AS metadata, tags, articles FROM {_TRIMMED_DOCUMENTS}"

TIERED_DOCUMENTS = f"""(
    SELECT *, CASE WHEN first_pass_bytes <= 943718 THEN 'normal' WHEN second_pass_bytes <= 943718 THEN 'heavy'
            ELSE 'dropped' END AS tier,
        CASE tier WHEN 'normal' THEN first_pass_bytes WHEN 'heavy' THEN second_pass_bytes END AS final_bytes,
        CASE tier WHEN 'normal' THEN first_cut ELSE second_cut END AS sent_content
    FROM (
        SELECT *, {_message_bytes("first_cut", 5000)} AS first_pass_bytes, {_message_bytes("second_cut", 2000)} AS second_pass_bytes
        FROM (SELECT *, {_truncate_content(5000)} AS first_cut, {_truncate_content(2000)} AS second_cut FROM {_TRIMMED_DOCUMENTS})
    )
)"""

MESSAGE_SIZE_TIERS = f"""
SELECT feed_seq, id, original_bytes, original_bytes > 943718 AS was_oversized, first_pass_bytes, tier, final_bytes
FROM {TIERED_DOCUMENTS}
"""

MESSAGE_SIZE_SAVINGS = f"""
SELECT count(*) AS original_count, count(*) FILTER (tier <> 'dropped') AS optimized_count,
    count(*) FILTER (was_oversized) AS oversized_messages,
    coalesce(sum(original_bytes), 0)::BIGINT AS total_size_before,
    coalesce(sum(first_pass_bytes), 0)::BIGINT AS total_size_after,
    total_size_before - total_size_after AS total_size_reduction,
    coalesce(total_size_before // nullif(original_count, 0), 0) AS average_size_before,
    coalesce(total_size_after // nullif(optimized_count, 0), 0) AS average_size_after
FROM ({MESSAGE_SIZE_TIERS})
"""
