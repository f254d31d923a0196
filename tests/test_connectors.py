"""Tests for reading JSON documents without losing records."""

import json

import pytest
from py4j.protocol import Py4JJavaError
from lawloom.schemas import LONG, TIMESTAMP, record
from lawloom.sources.json_documents import read_documents
from tests.support import collect_sorted_values

NOTES_SCHEMA = record("id note", id=LONG, noted_at=TIMESTAMP)


def test_reads_json_lines_and_arrays_from_same_directory(spark, tmp_path):
    (tmp_path / "lines.json").write_text(
        '{"feed_seq": 1}\n{"feed_seq": 2, "tags": ["x"]}\n'
    )
    (tmp_path / "an array.json").write_text(
        "\n" + json.dumps([{"feed_seq": 3, "tags": []}, {"feed_seq": 4}], indent=2)
    )
    (tmp_path / "flat.json").write_text('[{"feed_seq": 5}]')
    (tmp_path / "none.json").write_text("[]")
    assert collect_sorted_values(read_documents(spark, str(tmp_path)), "feed_seq") == [
        1,
        2,
        3,
        4,
        5,
    ]


def test_malformed_line_raises_in_mixed_format_directory(spark, tmp_path):
    (tmp_path / "lines.json").write_text('{"feed_seq": 1}\n\n{"feed_seq": \n')
    (tmp_path / "array.json").write_text('[{"feed_seq": 5}]')
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_documents(spark, str(tmp_path)).collect()


def test_missing_document_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent"):
        read_documents(spark, str(tmp_path / "absent"))
