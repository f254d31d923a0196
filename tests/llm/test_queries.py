"""Tests for the LLM operators with production settings on the sample tables."""

import hashlib
import zlib

import duckdb
import pytest

from lawloom.llm import queries, queries_sql
from tests.llm.support import documents
from tests.support import assert_same_rows, collect_rows


@pytest.mark.parametrize(
    ("query", "sql", "unstated"),
    [
        (
            queries.url_verdicts,
            queries_sql.URL_RULE_MATCHES,
            ["verdict", "block_probability"],
        ),
        (
            queries.secret_findings,
            queries_sql.SECRET_PATTERN_COUNTS,
            ["base_sha256", "spans"],
        ),
        (
            queries.secret_findings,
            queries_sql.SECRET_PATTERN_DIGESTS,
            ["n_assign", "n_access", "n_hex", "spans"],
        ),
        (queries.near_copy_classes, queries_sql.NEAR_COPY_CLASSES, []),
    ],
    ids=["urls", "secrets", "secret digests", "near copies"],
)
def test_result_matches_sql(spark, sample_data, query, sql, unstated):
    with duckdb.connect() as conn:
        for name in ("documents", "pages"):
            conn.read_parquet(str(sample_data / f"sf0.01/{name}.parquet")).create_view(
                name
            )
        result = conn.sql(sql)
        expected = [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]
    assert_same_rows(
        collect_rows(query(spark, str(sample_data / "sf0.01"))),
        expected,
        ignoring=unstated,
    )


def test_secret_findings_span_whole_matches(spark, tmp_path):
    # These credentials are synthetic test data.
    cases = [
        (None, "", ""),
        ("PASSWORD = 12345", "", ""),
        ('😀 Api_Key\' : "abc.12"', "assign:2:20", ""),
        (
            f"secret=AKIA{'A' * 16} passwd:abcdef",
            "assign:0:27,access:7:27,assign:28:41",
            "",
        ),
        (
            'token = "9f3b07c1e5d24a68b0c7f19e3d5a8246"',
            "assign:0:41,hex:9:41",
            ",entropy_hex:9:41",
        ),
    ]
    documents(spark, [text for text, _, _ in cases]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        {"doc_id": doc_id}
        | {
            f"n_{kind}": pattern_spans.count(kind)
            for kind in ("assign", "access", "hex")
        }
        | {
            "base_sha256": hashlib.sha256(pattern_spans.encode()).hexdigest(),
            "spans": pattern_spans + entropy_spans,
        }
        for doc_id, (_, pattern_spans, entropy_spans) in enumerate(cases)
    ]
    assert_same_rows(
        collect_rows(queries.secret_findings(spark, str(tmp_path))), expected
    )


def test_toxicity_recall_on_held_out_documents(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    labels_df = queries.read_table(spark, data_dir, "labels")
    rows = collect_rows(
        queries.toxicity_scores(spark, data_dir).join(labels_df, "doc_id")
    )
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in rows
    )
    for label, min_recall in ((0, 0.99), (1, 0.85)):
        is_correct = [
            row["predicted"] == label
            for row in rows
            if row["held_out"] and row["toxic"] == label
        ]
        assert sum(is_correct) >= min_recall * len(is_correct)


def test_flags_documents_containing_benchmark_items(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    benchmark_items, docs = (
        collect_rows(queries.read_table(spark, data_dir, name))
        for name in ("benchmark", "documents")
    )
    contaminated_ids = {
        row["doc_id"]
        for row in docs
        if any(item["text"] in row["text"] for item in benchmark_items)
    }
    flagged_ids = {
        row["doc_id"]
        for row in collect_rows(queries.benchmark_leaks(spark, data_dir))
        if row["contaminated"]
    }
    assert contaminated_ids <= flagged_ids and len(flagged_ids) < 1.2 * len(
        contaminated_ids
    )
