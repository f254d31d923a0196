"""Generate small tables of edge cases: nulls, ties, skewed keys, invalid dates and malformed JSON.

All data here, including the corrupted text, is synthetic.
"""

import json
import random
from datetime import date, datetime, timedelta

from lawloom.schemas import LAW_TABLES, TABLES
from lawloom.topics import (
    DATA_TOPICS,
    LAW_CHANGE_TOPIC,
    NOTIFICATION_TOPIC,
    STATUS_TOPIC,
)

MISSING = object()

LAW_IDS = [
    *["LAW-1"] * 12,
    *(f"LAW-{n}" for n in range(2, 24)),
    "law-1",
    "LAW-1 ",
    "LAW-LAW-2",
    "법-😀",
    "법-ｚ",
    "",
    None,
]
TEXTS = [
    "민법",
    "QORVANET act",
    "Qorva Net",
    "ſlacK",
    'say "hi"\\\n\t\x01',
    "😀é",
    "é",
    " ",
    "",
    None,
]
NUMBERS = [
    "1",
    "2",
    "10",
    "03",
    "3",
    "3의2",
    "제3조",
    "0",
    "301",
    "-1",
    "1.0",
    "٣",
    "7\n",
    "1234567890123",
    "",
    None,
]
DATES = [
    *(
        "20250630",
        "2025-06-30",
        "2025-06-25T23:59:59-09:30",
        "2025-06-01",
        "2025-06-01T08:59:59+09:00",
        "20250701",
    ),
    *(
        "2025-07-02T00:00:00.5Z",
        "00010101",
        "1582-10-10",
        "2025-03-09T02:30:00",
        "20250230",
        "0000-01-01",
        "2025-6-1",
    ),
    *(
        " 20250630",
        "2025-06-30\n",
        "2025-06-30T24:00:00",
        "2025-06-30 10:00:00",
        "2025-06-30Z",
        "",
        None,
    ),
]
TIMES = [
    *(datetime(2025, 6, 30, 12) + timedelta(minutes=20 * step) for step in range(8)),
    datetime(2025, 6, 24),
    datetime(2025, 6, 23, 23, 59, 59, 999999),
    datetime(2025, 6, 29, 23),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 7, 2, 0, 0, 0, 1),
]
EVENT_TIMES = [
    *(
        f"2025-06-30T{time}"
        for time in (
            "10:00:00",
            "11:00:00",
            "11:00:00.000001",
            "20:00:00+09:00",
            "11:59:59Z",
        )
    ),
    *(
        "2025-06-30",
        "2025-03-09T02:30:00",
        "1969-12-31T23:30:00",
        "2025-06-30T00:10:00-23:59",
        None,
        MISSING,
    ),
]
INVALID_JSON_OBJECTS = [
    None,
    "",
    " ",
    "null",
    "7",
    "[]",
    "[{}]",
    '"{}"',
    '{"title": "cut',
    "{} {}",
    '{"a": 1}}',
    "{'a': 1}",
]
WRONG_TYPE_VALUES = [
    None,
    7,
    "text",
    '{"law_id": "LAW-9", "article_no": 9}',
    [],
    [{"law_id": "LAW-9"}],
    {},
    True,
]
TOPICS = [
    *DATA_TOPICS,
    *DATA_TOPICS,
    STATUS_TOPIC,
    NOTIFICATION_TOPIC,
    LAW_CHANGE_TOPIC,
    "stray/topic=1",
]
JOB_IDS = [*(f"job-{n}" for n in range(45)), ""]
JOB_TYPES = ["FULL_SYNC", "INCREMENTAL_SYNC", "VALIDATION", "full_sync"]


class _RandomDataGenerator(random.Random):
    def mostly(
        self, default: object, edge_cases: list, edge_case_rate: float = 0.1
    ) -> object:
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def members(self, **pools: list) -> dict:
        sampled = {
            name: self.mostly(self.choice(pool), [MISSING], 0.05)
            for name, pool in pools.items()
        }
        return {name: value for name, value in sampled.items() if value is not MISSING}

    def row(self, **pools: list) -> dict:
        return {name: self.choice(pool) for name, pool in pools.items()}

    def objects(self, **pools: list) -> object:
        elements = [
            self.mostly(self.members(**pools), WRONG_TYPE_VALUES)
            for _ in range(self.randrange(5))
        ]
        return self.mostly(elements, WRONG_TYPE_VALUES)

    def json(self, value: object) -> object:
        text = json.dumps(
            value, ensure_ascii=self.random() < 0.3, indent=self.choice([None, None, 1])
        )
        return self.mostly(text, INVALID_JSON_OBJECTS, 0.06)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table. The GREEN environment is active for odd seeds."""
    rng = _RandomDataGenerator(seed)
    declared_topics = [*sorted(set(TOPICS[:-1])), "idle"]
    settings = {
        "ACTIVE_DATABASE": "green" if seed % 2 else "bLuE",
        "SWITCH_TIMESTAMP": "",
        "sync_status": "kept",
    }
    return {
        "topic_log": [_record(rng, index) for index in range(900)],
        "topic_partitions": [
            _partition(rng, topic, n) for topic in declared_topics for n in range(4)
        ],
        "source_documents": _with_duplicates(
            rng,
            [
                *(_generate_feed_document(rng, n) for n in range(-2, 90)),
                *_make_oversized_documents(),
            ],
        ),
        "api_responses": _with_duplicates(
            rng, [_generate_response(rng, response_id) for response_id in range(200)]
        ),
        **{
            table: _generate_law_rows(
                rng, table, 260 if table == "law_articles" else 50
            )
            for table in LAW_TABLES
        },
        "blue_green_config": [
            {"config_key": key, "config_value": value}
            for key, value in settings.items()
        ],
        "batch_jobs": [_job(rng, job_id) for job_id in JOB_IDS[10:]],
        "legal_documents": [
            _generate_document(rng, document_id)
            for document_id in [*sorted(set(LAW_IDS[:-5])), *map(str, range(90)), ""]
        ],
        "document_tags": _generate_tags(rng),
        "processing_logs": [
            _generate_audit_log_row(rng, row_id)
            for row_id in rng.sample(range(-5, 900), 450)
        ],
        "long_law_articles": [
            _generate_long_article(rng, row_id) for row_id in range(40)
        ],
    }


def _generate_long_article(rng: _RandomDataGenerator, row_id: int) -> dict:
    return {
        "id": row_id,
        "law_id": rng.choice(["LAW-1", "LAW-1", "LAW-2", "", None]),
        "article_no": rng.choice([None, "1", "3의2", "12"]),
        "article_content": rng.choice([None, "", '"법😀' * 20_000, "x" * 500_000]),
    }


def _with_duplicates(rng: _RandomDataGenerator, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 5)


def _payload(rng: _RandomDataGenerator, topic: str) -> object:
    if topic == STATUS_TOPIC:
        counts = [0, 3, 40, -1, *NUMBERS]
        return rng.members(
            job_id=JOB_IDS[:20] + [""],
            job_type=JOB_TYPES,
            processed_count=counts,
            error_count=counts,
        )
    if topic == NOTIFICATION_TOPIC:
        channels = [
            ["slack"],
            ["slack", "slack", None, "Slack", 7, ""],
            [],
            "slack",
            MISSING,
        ]
        severities = ["info", "Warning", "ERROR", "critical", "crıtıcal", 7]
        return rng.members(
            title=TEXTS, message=TEXTS, severity=severities, channels=channels
        )
    return rng.members(
        law_id=[*LAW_IDS, 7],
        law_master_no=["MASTER_1", " ", ""],
        law_name=["민법"] * 25
        + ["😀" * 500, "가" * 501, {"ko": "법", "en": [1, None]}, *TEXTS],
        law_type=["act"],
        ministry_name=["법무부"],
        enforcement_date=["20250630"] * 40 + DATES,
        promulgation_date=DATES,
        content=TEXTS,
        articles=[
            rng.objects(
                article_no=[1, 2, 3, *NUMBERS],
                article_title=TEXTS,
                article_content=TEXTS,
            )
        ],
    )


def _record(rng: _RandomDataGenerator, index: int) -> dict:
    topic = rng.choice(TOPICS)
    event_types = (
        ["BATCH_STARTED", "BATCH_COMPLETED", "BATCH_FAILED"]
        if topic == STATUS_TOPIC
        else ["CONTENT_CREATED"]
    )
    envelope = rng.members(
        event_id=[f"e{index}"] * 8
        + [f"e{rng.randrange(900)}", f"e{rng.randrange(40)}", "", None],
        event_type=[
            rng.mostly(
                rng.choice([*event_types * 3, "LAW_DELETED", None]),
                ["", "law_updated", 7],
                0.04,
            )
        ],
        timestamp=[
            rng.mostly(rng.choice(EVENT_TIMES), ["", "20250630", *DATES[-10:-2]], 0.04)
        ],
        version=["2", "", 2],
        correlation_id=["run-a", "run-a", "run-b", f"run-{index % 40}", "", None],
        causation_id=[f"e{index - 1}"] * 6
        + [f"e{index}", f"e{index + 1}", "e5", "gone", None],
        message_status=[
            rng.mostly(
                rng.choice(["PENDING"] * 5 + ["RETRY", "FAILED", None]),
                ["", "retry"],
                0.04,
            )
        ],
        retry_count=[0, 1, 2, 3, "2", -1, 1.5, True],
        max_retries=[3, 3, 0, "5", "many"],
        data=[rng.mostly(_payload(rng, topic), WRONG_TYPE_VALUES)],
    )
    return rng.row(
        partition_no=[0, 0, 0, 0, 0, 1, 1, 2, 99], produced_at=TIMES, msg_key=LAW_IDS
    ) | {
        "topic": topic,
        "offset_no": 2**32 + 3 * index,
        "msg_value": rng.json(envelope),
    }


def _partition(rng: _RandomDataGenerator, topic: str, partition_no: int) -> dict:
    committed_offsets = [None, 0, 2**32 + 900, 2**40]
    return {"topic": topic, "partition_no": partition_no} | rng.row(
        cleanup_policy=["delete", "delete", "compact", "Delete"],
        retention_ms=[604_800_000, 604_800_000, 0, -1, 2**63 - 1],
        committed_blue=committed_offsets,
        committed_green=committed_offsets,
    )


def _generate_feed_document(rng: _RandomDataGenerator, feed_seq: int) -> dict:
    long_texts = ["가나. " * 1300, "x" * 5000, "x" * 5001, "a\n . . " + "😀" * 5000]
    long_texts += ["x" * 4998 + ". y", "x" * 4999 + ". y"]
    article_texts = ["😀" * 500, "가" * 501, *TEXTS]

    def generate_article() -> object:
        return rng.mostly(
            rng.row(article_no=[1, 2, 3, 10, -1, None], article_content=article_texts),
            [None],
        )

    return {"feed_seq": feed_seq} | rng.row(
        id=LAW_IDS,
        title=TEXTS,
        content=long_texts + TEXTS,
        doc_type=["act", "rule", "", None],
        category=TEXTS,
        source=TEXTS,
        published_date=DATES,
        status=["active", None],
        tags=[None, [], ["b", None, "b", "a,c", ""], ["😀", "ｚ"]],
        metadata=[
            None,
            [],
            [("language", None), ("Language", "KO"), ("bill_number", '"1"'), ("", "")],
        ],
        content_type=[None, "full_text", "articles", "Articles"],
        articles=[
            None,
            [],
            *([generate_article() for _ in range(size)] for size in (1, 3, 7)),
        ],
    )


def _make_oversized_documents() -> list[dict]:
    """Return one document that fits the size limit only after aggressive truncation, and one that never fits."""
    return [
        {
            "feed_seq": size,
            "id": "LAW-2",
            "content": "word. " * 1000,
            "content_type": "full_text",
            "articles": [None] * 5 + [{"article_content": "x" * size}],
        }
        for size in (940_000, 943_000)
    ]


def _generate_response(rng: _RandomDataGenerator, response_id: int) -> dict:
    common_pools = {
        "법령ID": LAW_IDS,
        "법령명": TEXTS,
        "공포일자": DATES,
        "시행일자": [20250630, *DATES],
        "소관부처": TEXTS,
    }
    law_list = rng.objects(
        **common_pools, 법령명한글=TEXTS, 법령구분=["act"], 소관부처코드=[7, *NUMBERS]
    )
    law_content = rng.mostly(
        rng.members(**common_pools, 법령명_한글=TEXTS, 조문내용=TEXTS, 법령내용=TEXTS),
        WRONG_TYPE_VALUES,
    )
    articles = rng.objects(
        조문번호=NUMBERS, 조문내용=TEXTS, 항번호=[None, "1"], 목번호=[None, ""]
    )
    bodies = {
        "law_list": {
            "LawSearch": {"law": law_list, "totalCnt": rng.choice([3, "3", None])}
        },
        "law_content": {"LawContent": {"law": law_content}},
        "law_articles": {
            "LawArticles": {"articles": articles, "법령ID": rng.choice(LAW_IDS)}
        },
        "unknown": {"error": "busy", "LawSearch": []},
    }
    endpoint = rng.choice(list(bodies))
    return {"response_id": response_id, "endpoint": endpoint} | rng.row(
        body=[rng.json(rng.mostly(bodies[endpoint], list(bodies.values())))],
        request_law_id=LAW_IDS,
        fetched_at=TIMES,
        attempt=[None, -1, 0, 1, 2, 3, 2**31 - 1],
        response_ms=[None, 5, 2**31 - 1],
        error_class=[None] * 12 + ["APIError", "TimeoutError", "apierror", ""],
        error_message=TEXTS,
    )


def _generate_law_rows(rng: _RandomDataGenerator, table: str, count: int) -> list[dict]:
    law_names = [*TEXTS, *(f"qorvanet {n}" for n in range(count // 2))]
    pools = {
        **dict.fromkeys(["law_id", "law_key"], LAW_IDS),
        **dict.fromkeys(["promulgation_date", "enforcement_date"], DATES),
        **dict.fromkeys(["ministry_code", "article_no", "article_move_after"], NUMBERS),
        **dict.fromkeys(
            ["paragraph_no", "item_no", "subitem_no"], [None] * 12 + ["2", "10", ""]
        ),
        **dict.fromkeys(
            ["ministry_name", "law_type_name", "law_abbr_name", "article_title"], TEXTS
        ),
        "law_name_korean": law_names,
        "previous_law_name": law_names + [None] * count,
        "article_content": [
            *TEXTS,
            *("가" * size for size in (10_000, 10_001, 50_001)),
        ],
        "updated_at": [*TIMES, datetime(1969, 12, 31, 23, 30), None],
    }
    pools = {name: pool for name, pool in pools.items() if name in TABLES[table].names}
    rows = []
    for row_id in rng.sample(range(-3, 2 * count), count):
        row = rng.row(**pools) | {"id": row_id}
        for env in rng.mostly(["BLUE", "GREEN"], [["BLUE"], ["GREEN"], ["blue"]], 0.3):
            stale_values = {
                name: rng.choice(pools[name])
                for name in rng.sample(sorted(pools), rng.choice([0, 0, 2]))
            }
            rows.append(row | stale_values | {"env": env})
    return rows


def _job(rng: _RandomDataGenerator, job_id: str) -> dict:
    return {"job_id": job_id} | rng.row(
        job_type=JOB_TYPES,
        status=[
            "PENDING",
            "RUNNING",
            "SUCCESS",
            "SUCCESS",
            "FAILED",
            "FAILED",
            "failed",
        ],
        start_time=TIMES,
        end_time=[*TIMES, None, None],
        last_sync_date=[date(2025, 1, 1), date(2025, 6, 25), None],
        error_details=TEXTS,
        **dict.fromkeys(
            ["processed_laws", "processed_articles", "error_count"], NUMBERS
        ),
    )


def _generate_document(rng: _RandomDataGenerator, document_id: str) -> dict:
    metadata = rng.members(
        language=["ko", 7, None],
        Language=["KO"],
        nested=[{"b": [1], "a": "é"}, MISSING],
    )
    return {
        "id": document_id,
        "metadata": rng.mostly(rng.json(metadata), ["{}"]),
    } | rng.row(
        title=TEXTS[:-1],
        content=["a qorvaNET", "a qorvaNET", "a qorvaNET", "qorvanét", ""],
        doc_type=["act", "act", "Act"],
        category=["harbors", "harbors", "", None],
        source=TEXTS,
        published_date=DATES,
        status=["active", "active", "active", "Active", None],
    )


def _generate_tags(rng: _RandomDataGenerator) -> list[dict]:
    pairs = sorted(
        {
            (rng.choice(LAW_IDS[:-1]), rng.choice(["a,c", "b", "B", *TEXTS[:-1]]))
            for _ in range(80)
        }
    )
    return [
        {"id": row_id, "document_id": document_id, "tag": tag}
        for row_id, (document_id, tag) in enumerate(pairs)
    ]


def _generate_audit_log_row(rng: _RandomDataGenerator, row_id: int) -> dict:
    pools = {
        **dict.fromkeys(["title", "content", "category", "status"], [7, *TEXTS]),
        "metadata": [{"language": "en"}, {}, None, '{"language": "quoted"}'],
        "tags": [["b", None, "a", "b", 7], [], None, "a"],
        "shelf": ["unknown", None],
    }
    patch = {
        name: rng.choice(pools[name])
        for name in rng.sample(sorted(pools), rng.randrange(3))
    }
    return {"id": row_id, "details": rng.json(patch)} | rng.row(
        document_id=[*LAW_IDS[:-1], "1", "2"],
        action=["UPDATE"] * 16 + ["INSERT", "DELETE", "delete"],
        logged_at=[*TIMES, None],
        status=["pending"] * 5 + ["success", "error", None],
        error_message=TEXTS,
    )
