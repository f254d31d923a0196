"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory, which also contains the
labels and the benchmark. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lawloom.llm import decontamination, jaccard, quality, queries, secret_scan
from lawloom.sources.scratch import materialize


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or are graded as junk by a model trained on the labels in ``sf_dir``."""
    model = queries.build_quality_model(spark, sf_dir)
    return quality.filter_by_quality(
        docs,
        model,
        queries.MIN_QUALITY_GRADE,
        min_probability=queries.MIN_TAIL_PROBABILITY,
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate group. Rows with no words or a null id are kept."""
    return jaccard.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text quotes a benchmark item. Rows with null or empty text are kept."""
    return decontamination.drop_contaminated(
        docs, queries.build_benchmark_index(spark, sf_dir)
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``, keeping every row. Rows with null text are unchanged."""
    return secret_scan.redact_secrets(docs).withColumn(
        "n_chars", F.coalesce(F.length("text"), "n_chars")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token id pieces, packed into sequences. Null or empty text yields only the end token."""
    return queries.build_packed_pieces(docs)


PIPELINE_STAGES = [
    ("quality", drop_junk),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
