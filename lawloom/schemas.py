"""Explicit schemas for the stored tables. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def record(names: str = "", /, **types: DataType) -> StructType:
    """Build a schema from the space-separated ``names``. Fields are strings unless overridden in ``types``.

    Fields that appear only in ``types`` come last.
    """
    fields = dict.fromkeys(names.split(), TEXT) | types
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def merge_schemas(*schemas: StructType) -> StructType:
    """Merge the schemas into one, deduplicating fields by name."""
    return record(
        **{field.name: field.dataType for schema in schemas for field in schema}
    )


def _build_law_table_schema(names: str) -> StructType:
    return record(
        f"id env {names}", id=LONG, created_at=TIMESTAMP, updated_at=TIMESTAMP
    )


TOPIC_LOG = record(
    topic=TEXT,
    partition_no=LONG,
    offset_no=LONG,
    produced_at=TIMESTAMP,
    msg_key=TEXT,
    msg_value=TEXT,
)

TOPIC_PARTITIONS = record(
    topic=TEXT,
    partition_no=LONG,
    cleanup_policy=TEXT,
    retention_ms=LONG,
    committed_blue=LONG,
    committed_green=LONG,
)

SOURCE_DOCUMENTS = record(
    "feed_seq id title content doc_type category source published_date status tags metadata content_type articles",
    feed_seq=LONG,
    tags=ArrayType(TEXT),
    metadata=MapType(TEXT, TEXT),
    articles=ArrayType(
        record("article_no article_title article_content law_id", article_no=INT)
    ),
)

API_RESPONSES = record(
    "response_id endpoint request_law_id fetched_at attempt response_ms error_class error_message body",
    response_id=LONG,
    fetched_at=TIMESTAMP,
    attempt=INT,
    response_ms=INT,
)

LAW_LIST = _build_law_table_schema("""
    target keyword section total_cnt page law_id law_serial_no current_history_code law_name_korean
    law_abbr_name promulgation_date promulgation_no revision_type ministry_name ministry_code law_type_name
    joint_ministry_type joint_promulgation_no enforcement_date self_other_law_yn law_detail_link
    """)

LAW_CONTENT = _build_law_table_schema("""
    law_id promulgation_date promulgation_no language law_type law_type_code law_name_korean law_name_hanja
    law_abbr_name title_change_yn korean_law_yn chapter_section_no ministry_code ministry_name phone_number
    enforcement_date revision_type appendix_edit_yn promulgated_law_yn department_name department_phone
    joint_ministry_type joint_type_code joint_promulgation_no article_no article_sub_no article_yn article_title
    article_enforcement_date article_revision_type article_move_before article_move_after article_change_yn
    article_content paragraph_no paragraph_revision_type paragraph_revision_date_str paragraph_content item_no
    item_content article_reference addendum_promulgation_date addendum_promulgation_no addendum_content
    appendix_no appendix_sub_no appendix_type appendix_title appendix_form_file_link appendix_hwp_filename
    appendix_pdf_file_link appendix_pdf_filename appendix_image_filename appendix_content revision_content
    revision_reason
    """)

LAW_ARTICLES = _build_law_table_schema("""
    law_key law_id promulgation_date promulgation_no language law_name_korean law_name_hanja law_type_code
    law_type_name title_change_yn korean_law_yn chapter_section_no ministry_code ministry_name phone_number
    enforcement_date revision_type proposal_type decision_type previous_law_name article_enforcement_date
    article_enforcement_date_str appendix_enforcement_date_str appendix_edit_yn promulgated_law_yn
    enforcement_date_edit_yn article_no article_yn article_title article_enforcement_date_detail
    article_move_before article_move_after article_change_yn article_content paragraph_no paragraph_content
    item_no item_content subitem_no subitem_content
    """)

LONG_LAW_ARTICLES = record(
    "id law_id ministry_code article_no paragraph_no item_no subitem_no article_title article_content",
    id=LONG,
)

ALERT_TEMPLATES = record("template_key template")

BLUE_GREEN_CONFIG = record(
    "config_key config_value description updated_at updated_by", updated_at=TIMESTAMP
)

BATCH_JOBS = record(
    """
    job_id job_type status start_time end_time last_sync_date processed_laws processed_articles error_count
    error_details created_at
    """,
    start_time=TIMESTAMP,
    end_time=TIMESTAMP,
    last_sync_date=DATE,
    created_at=TIMESTAMP,
)

SYNC_STATUS = record(
    sync_type=TEXT,
    synced_job_id=TEXT,
    synced_at=TIMESTAMP,
    last_sync_date=DATE,
    total_laws_count=LONG,
    total_articles_count=LONG,
    latest_job_id=TEXT,
    latest_at=TIMESTAMP,
    latest_status=TEXT,
)

LEGAL_DOCUMENTS = record(
    "id title content doc_type category source published_date created_at updated_at status metadata",
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
)

DOCUMENT_TAGS = record(id=LONG, document_id=TEXT, tag=TEXT, created_at=TIMESTAMP)

PROCESSING_LOGS = record(
    "id document_id action logged_at details status error_message",
    id=LONG,
    logged_at=TIMESTAMP,
)

TABLES = {
    "topic_log": TOPIC_LOG,
    "topic_partitions": TOPIC_PARTITIONS,
    "source_documents": SOURCE_DOCUMENTS,
    "api_responses": API_RESPONSES,
    "law_list": LAW_LIST,
    "law_content": LAW_CONTENT,
    "law_articles": LAW_ARTICLES,
    "long_law_articles": LONG_LAW_ARTICLES,
    "alert_templates": ALERT_TEMPLATES,
    "blue_green_config": BLUE_GREEN_CONFIG,
    "batch_jobs": BATCH_JOBS,
    "sync_status": SYNC_STATUS,
    "legal_documents": LEGAL_DOCUMENTS,
    "document_tags": DOCUMENT_TAGS,
    "processing_logs": PROCESSING_LOGS,
}

LAW_TABLES = ("law_list", "law_content", "law_articles")
ARTICLE_NUMBERS = ("article_no", "paragraph_no", "item_no", "subitem_no")
ARTICLE_KEY = ("law_key", *ARTICLE_NUMBERS)
