"""Tests that warehouse writes commit atomically and never modify existing files."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lawloom.concurrency import map_concurrently
from lawloom.plans.table_upkeep import consolidate_tables
from lawloom.sources import scratch
from lawloom.sources.files import SharedPath
from lawloom.sources.warehouse import (
    ConcurrentCommitError,
    MissingTableError,
    Warehouse,
)
from tests.support import add_file, collect_sorted_values

TAG = {"id": 1, "document_id": "a", "tag": "x"}


def test_failed_write_aborts_entire_transaction(spark, out_dir):
    warehouse = Warehouse(spark, out_dir)
    warehouse.save("numbers", spark.range(2))
    with pytest.raises(
        PySparkException, match="disk full"
    ), warehouse.transaction() as transaction:
        transaction.append_now("numbers", spark.range(2, 4))
        transaction.replace(
            "others",
            spark.range(1).select(F.raise_error("disk full").cast("long").alias("id")),
        )
        transaction.notes["done"] = True

    reopened = Warehouse(spark, out_dir)
    assert collect_sorted_values(reopened.read("numbers"), "id") == [0, 1]
    assert not reopened.has("others") and reopened.note("done") is None


def test_time_travel_reads_earlier_versions(spark, out_dir):
    for row_id in range(6):
        with Warehouse(spark, out_dir).transaction() as transaction:
            transaction.append(
                "numbers", spark.range(row_id, row_id + 1, numPartitions=1)
            )
    warehouse = Warehouse(spark, out_dir)
    assert warehouse.version == 6
    assert collect_sorted_values(warehouse.at(2).read("numbers"), "id") == [0, 1]
    assert not warehouse.at(0).has("numbers")


def test_keyed_rewrite_replaces_only_affected_buckets_and_appended_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("lawloom.sources.buckets.BUCKET_BYTES", 1)
    monkeypatch.setattr("lawloom.sources.buckets.MAX_BUCKETS", 4)
    warehouse_dir = str(tmp_path / "it's 100% 법")
    add_file(
        warehouse_dir, "document_tags", [TAG | {"id": row_id} for row_id in range(40)]
    )

    def append_tag_suffix(df):
        return df.withColumn(
            "tag",
            F.when(F.col("id") == 3, F.concat("tag", F.lit("!"))).otherwise(
                F.col("tag")
            ),
        )

    def rewrite_and_list_dirs():
        with Warehouse(spark, warehouse_dir).transaction() as transaction:
            transaction.rewrite("document_tags", spark.range(3, 4), append_tag_suffix)
        return set(Warehouse(spark, warehouse_dir).folders("document_tags"))

    initial_dirs = rewrite_and_list_dirs()
    updated_dirs = rewrite_and_list_dirs()
    assert (len(initial_dirs), len(updated_dirs), len(updated_dirs - initial_dirs)) == (
        4,
        4,
        1,
    )
    warehouse = Warehouse(spark, warehouse_dir)
    assert 0 < warehouse.read_near("document_tags", spark.range(3, 4)).count() < 20
    with warehouse.transaction() as transaction:
        transaction.append(
            "document_tags", warehouse.at(0).read("document_tags").filter("id < 8")
        )
    rewrite_and_list_dirs()

    tags_df = Warehouse(spark, warehouse_dir).read("document_tags")
    assert collect_sorted_values(tags_df, "id") == sorted([*range(40), *range(8)])
    assert collect_sorted_values(tags_df.filter("tag <> 'x'"), "id", "tag") == [
        (3, "x!"),
        (3, "x!!!"),
    ]


def test_compaction_merges_directories_and_preserves_rows(spark, out_dir):
    for row_id in range(3):
        with Warehouse(spark, out_dir).transaction() as transaction:
            transaction.append(
                "numbers", spark.range(row_id, row_id + 1, numPartitions=1)
            )
            transaction.replace("latest", spark.range(1, numPartitions=1))
    report_df = consolidate_tables(spark, out_dir, max_folders=2)
    assert collect_sorted_values(report_df, "table_name", "former_folders") == [
        ("numbers", 3)
    ]
    warehouse = Warehouse(spark, out_dir)
    assert len(warehouse.folders("numbers")) == 1
    assert collect_sorted_values(warehouse.read("numbers"), "id") == [0, 1, 2]


def test_source_files_added_after_compaction_are_visible(spark, tables, out_dir):
    data_dir = tables(document_tags=[TAG])
    warehouse = Warehouse.for_job(spark, data_dir, out_dir)
    with warehouse.transaction() as transaction:
        transaction.append("document_tags", warehouse.read("document_tags"))
    assert consolidate_tables(spark, out_dir, max_folders=1).isEmpty()
    add_file(data_dir, "document_tags", [TAG])
    assert Warehouse(spark, out_dir).read("document_tags").count() == 3


def test_concurrent_commit_is_rejected(spark, out_dir):
    first_writer = Warehouse(spark, out_dir)
    second_writer = Warehouse(spark, out_dir)
    first_writer.save("numbers", spark.range(1))
    with pytest.raises(ConcurrentCommitError):
        second_writer.save("numbers", spark.range(5))
    assert collect_sorted_values(Warehouse(spark, out_dir).read("numbers"), "id") == [0]


def test_data_dir_is_read_only_fallback(spark, tables, out_dir):
    data_dir = tables(document_tags=[TAG])
    original_files = sorted(Path(data_dir).rglob("*"))
    warehouse = Warehouse.for_job(spark, data_dir, out_dir)
    with warehouse.transaction() as transaction:
        transaction.append(
            "document_tags",
            warehouse.read("document_tags").withColumn("id", F.col("id") + 1),
        )

    assert collect_sorted_values(
        Warehouse(spark, out_dir).read("document_tags"), "id"
    ) == [1, 2]
    assert Warehouse(spark, out_dir).read("law_list").isEmpty()
    assert sorted(Path(data_dir).rglob("*")) == original_files


def test_job_can_use_data_dir_as_output_dir(spark, tables):
    data_dir = tables(document_tags=[TAG])
    warehouse = Warehouse.for_job(spark, data_dir, data_dir)
    warehouse.save(
        "document_tags", warehouse.read("document_tags").withColumn("tag", F.lit("y"))
    )
    assert collect_sorted_values(
        Warehouse(spark, data_dir).read("document_tags"), "tag"
    ) == ["y"]


def test_missing_table_error_includes_table_name(spark, out_dir):
    with pytest.raises(MissingTableError, match="law_list"):
        Warehouse(spark, out_dir).read("law_list")


def test_scratch_tables_are_written_to_shared_dir(spark):
    (file,) = scratch.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert scratch.get_shared_dir(spark).removeprefix("file:") in file


def test_scratch_scope_deletes_only_tables_created_by_its_threads(spark):
    unscoped_df = scratch.materialize(spark.range(1))
    with scratch.scratch_scope():
        (scoped_df,) = map_concurrently(spark, scratch.materialize, [spark.range(1)])
        files = [
            SharedPath(spark, df.inputFiles()[0]) for df in (unscoped_df, scoped_df)
        ]
    assert [file.exists() for file in files] == [True, False]
