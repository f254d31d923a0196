"""Read nested documents from JSON files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lawloom.operators.ordering import with_row_number
from lawloom.schemas import SOURCE_DOCUMENTS
from lawloom.sources.files import SharedPath
from lawloom.sources.scratch import materialize, materialize_counting


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read documents from a folder in which each file is either JSON Lines or a single JSON array.

    JSON Lines files are splittable across tasks; an array file must be read by a single task. Malformed
    JSON fails the job, since skipping it would silently drop documents.
    """
    return _read_with_origin(spark, folder).drop("origin")


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Like :func:`read_documents`, but assign missing ``feed_seq`` values in file order, after the current maximum."""
    documents = materialize(_read_with_origin(spark, folder))
    max_feed_seq = documents.agg(F.max("feed_seq")).first()[0] or 0
    unsequenced = documents.filter(F.col("feed_seq").isNull()).drop("feed_seq")
    numbered = with_row_number(unsequenced, "feed_seq", ["origin"])
    sequenced = numbered.withColumn("feed_seq", F.col("feed_seq") + max_feed_seq)
    return (
        documents.filter(F.col("feed_seq").isNotNull())
        .unionByName(sequenced)
        .drop("origin")
    )


def _read_with_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents with an ``origin`` column that sorts by file path, then by position in the file."""
    if not SharedPath(spark, folder).exists():
        raise FileNotFoundError(f"The document folder {folder} does not exist")

    origin = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )

    def read_json(multi_line: bool) -> DataFrame:
        documents = spark.read.json(
            folder, SOURCE_DOCUMENTS, multiLine=multi_line, mode="FAILFAST"
        )
        return documents.withColumn("origin", origin)

    array_files, array_file_count = materialize_counting(
        _find_json_array_files(spark, folder)
    )
    if not array_file_count:
        return read_json(multi_line=False)

    # In multiLine mode, only the first document of a JSON Lines file is parsed, so the extra read is cheap.
    in_array_file = F.col("origin.file_path") == F.col("array_file")
    array_documents = read_json(multi_line=True).join(
        array_files, in_array_file, "left_semi"
    )
    lines = (
        spark.read.text(folder)
        .filter(F.col("value").rlike(r"\S"))
        .withColumn("origin", origin)
    )
    document = F.from_json("value", SOURCE_DOCUMENTS, {"mode": "FAILFAST"})
    jsonl_documents = lines.join(array_files, in_array_file, "left_anti").select(
        F.inline(F.array(document)), "origin"
    )
    return jsonl_documents.unionByName(array_documents)


def _find_json_array_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the files whose first block has a line starting with ``[``, which no JSON Lines document does."""
    first_blocks = spark.read.text(folder).filter(
        F.col("_metadata.file_block_start") == 0
    )
    array_start_lines = first_blocks.filter(F.col("value").rlike(r"\A\s*\["))
    return array_start_lines.select(
        F.col("_metadata.file_path").alias("array_file")
    ).distinct()
