"""Tests that range-partitioned row numbering matches a plain sort and distributes a hot key across tasks."""

import random
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from lawloom.operators.ordering import get_top_rows, with_row_number
from tests.support import collect_sorted_values


def nulls_first_key(*values):
    return [(value is not None, value) for value in values]


@pytest.mark.parametrize("size", [0, 1, 17, 700])
@pytest.mark.parametrize("keys", [[], ["key"]])
def test_computes_row_number_and_max_over_preceding_rows(spark, size, keys):
    rng = random.Random(size)
    timestamps = [
        None,
        *(datetime(2025, 3, 9, 2) + timedelta(microseconds=n) for n in range(5)),
    ]
    key_values = ["hot"] * 5 + ["", "😀", "ｚ", None]
    rows = [
        (
            rng.choice(key_values),
            rng.choice(timestamps),
            n,
            rng.choice([None, rng.randint(0, n)]),
        )
        for n in range(size)
    ]
    df = spark.createDataFrame(
        rows, "key string, time timestamp_ntz, id long, amount long"
    )
    numbered_df = with_row_number(
        df, "row_no", ["time", "id"], keys, {"highest": "amount"}
    )

    def group_key(row):
        return nulls_first_key(*row[: len(keys)])

    expected = []
    for _, group_rows in groupby(
        sorted(rows, key=lambda row: (group_key(row), nulls_first_key(*row[1:3]))),
        group_key,
    ):
        preceding_amounts = []
        for row_no, (_, _, row_id, amount) in enumerate(group_rows, start=1):
            expected.append((row_id, row_no, max(preceding_amounts, default=None)))
            preceding_amounts += [] if amount is None else [amount]
    assert collect_sorted_values(numbered_df, "id", "row_no", "highest") == sorted(
        expected
    )


def test_row_numbering_distributes_hot_key_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = with_row_number(
        session.range(20_000).withColumn("key", F.lit("hot")), "row_no", ["id"], ["key"]
    )
    rows = numbered_df.withColumn("task", F.spark_partition_id()).collect()
    assert all(row.row_no == row.id + 1 for row in rows)
    assert len({row.task for row in rows}) > 2


def test_get_top_rows_includes_offset_in_rank(spark):
    page_df = get_top_rows(spark.range(10), [F.desc("id")], limit=2, offset=3)
    assert collect_sorted_values(page_df, "rank_no", "id") == [(4, 6), (5, 5)]
