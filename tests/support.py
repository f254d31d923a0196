"""Helpers for building small test tables and comparing results."""

import json
import math
import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from lawloom.schemas import TABLES
from lawloom.sources.topic_log import TopicLog

NOON = datetime(2025, 6, 30, 12)


def get_sample_dir() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


def write_tables(data_dir: Path, **rows: Sequence[Mapping]) -> str:
    """Write every table in ``TABLES`` as a Parquet directory. Columns missing from a row are null."""
    for name in TABLES:
        add_file(str(data_dir), name, rows.pop(name, []))
    assert not rows, f"unknown tables {list(rows)}"
    return str(data_dir)


def add_file(data_dir: str, table: str, rows: Sequence[Mapping]) -> None:
    """Append a Parquet file to a table, simulating a producer or crawler."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    assert all(set(row) <= set(TABLES[table].names) for row in rows)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table])),
        table_dir / f"{uuid.uuid4().hex}.parquet",
    )


def log_record(
    topic: str,
    offset: int,
    data: object = None,
    *,
    partition: int = 0,
    key: str | None = "key",
    **envelope: object,
) -> dict:
    """Build a log record timestamped ``offset`` minutes after noon, so offsets determine log order."""
    return {
        "topic": topic,
        "partition_no": partition,
        "offset_no": offset,
        "produced_at": NOON + timedelta(minutes=offset),
        "msg_key": key,
        "msg_value": json.dumps(
            {"event_id": f"event-{offset}", "data": data, **envelope}
        ),
    }


class LossyLog(NamedTuple):
    """Topic log wrapper that simulates partial delivery by sending only the first message of each batch."""

    log: TopicLog

    def send(
        self, messages: DataFrame, now: datetime, topics: Sequence[str] | None = None
    ) -> int:
        return self.log.send(messages.orderBy("send_order").limit(1), now, topics)


@contextmanager
def side_by_side(
    request: pytest.FixtureRequest, run: Callable[..., object]
) -> Iterator[dict[str, Future]]:
    """Call ``run`` concurrently with the parameters of each selected test that uses the requesting fixture.

    Query planning dominates runtime on small tables, so running jobs concurrently is much faster.
    Yields a dict of futures keyed by test name.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    try:
        yield {test.name: pool.submit(run, **test.callspec.params) for test in tests}
    finally:
        pool.shutdown(cancel_futures=True)


def collect_rows(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_sorted_values(df: DataFrame, *columns: str) -> list:
    """Collect multiple columns as sorted tuples, or a single column as sorted values."""
    rows = df.select(*columns).collect()
    return sorted(
        (row[0] if len(columns) == 1 else tuple(row) for row in rows),
        key=_nulls_first_key,
    )


def run_sql(sql: str, data_dir: str) -> list[dict]:
    with duckdb.connect(config={"threads": 2}) as conn:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        result = conn.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def assert_same_rows(
    actual: Iterable[dict], expected: Iterable[dict], ignoring: Sequence[str] = ()
) -> None:
    """Assert that rows, columns and duplicate counts match, ignoring row order and float rounding error."""
    actual = sorted(
        ({k: v for k, v in row.items() if k not in ignoring} for row in actual),
        key=_non_float_sort_key,
    )
    expected = sorted(expected, key=_non_float_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert list(actual_row) == list(expected_row)
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_equal(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"{str(mismatches)[:700]} in {str(actual_row)[:300]}"
    assert len(actual) == len(expected)


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected


def _non_float_sort_key(row: dict) -> str:
    return repr([value for value in row.values() if not isinstance(value, float)])


def _nulls_first_key(value: object) -> object:
    return (
        tuple(map(_nulls_first_key, value))
        if isinstance(value, tuple)
        else (value is not None, value)
    )
