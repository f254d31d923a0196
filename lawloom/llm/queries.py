"""Queries that run the operators with their production settings on the tables in a data directory.

The directory contains ``<table>.parquet`` for ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url), ``embeddings`` (vec_id, embedding) and
``conversations`` (conv_id, turn, role, text).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lawloom.functions.columns import alias_columns
from lawloom.llm import (
    chat,
    decontamination,
    embedding_dedup,
    jaccard,
    packing,
    quality,
    secret_scan,
    toxicity,
    urls,
)

JUNK, OFFENSIVE, GOOD = range(3)
MIN_QUALITY_GRADE = OFFENSIVE
MIN_TAIL_PROBABILITY = 0.5
MIN_TOXIC_SCORE = 0.7
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2

URL_RULES = (
    urls.Rule("allow", "com", "/"),
    urls.Rule("block", "example.com", "/en/"),
    urls.Rule("allow", "www.example.com", "/en/"),
    urls.Rule("block", "net", "/es/"),
    urls.Rule("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if it has fewer partitions than the default parallelism."""
    documents = read_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        documents
        if documents.rdd.getNumPartitions() >= parallelism
        else documents.repartition(parallelism, "doc_id")
    )


def build_quality_model(spark: SparkSession, data_dir: str) -> quality.OrdinalModel:
    """Train a model on three grades derived from the ``quality`` and ``toxic`` labels: junk, offensive and good."""
    non_junk_grade = F.when(F.col("toxic") == 1, OFFENSIVE).otherwise(GOOD)
    grade = F.when(F.col("quality") == 0, JUNK).when(
        F.col("quality") > 0, non_junk_grade
    )
    ratings = read_table(spark, data_dir, "labels").select(
        "doc_id", grade.alias("grade")
    )
    return quality.train_quality_model(read_documents(spark, data_dir), ratings)


def build_benchmark_index(
    spark: SparkSession, data_dir: str
) -> decontamination.BenchmarkIndex:
    return decontamination.index_benchmark(read_table(spark, data_dir, "benchmark"))


def build_packed_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return packed pieces with their token IDs and ``ids_crc32``. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return packing.pack_documents(
        documents, tokenizer_file, END_OF_DOCUMENT_ID
    ).withColumn("ids_crc32", F.crc32("ids"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``contaminated`` flag, matching benchmark items, and maximum BM25 score and overlaps."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    max_scores = {
        name: F.array_max(f"leaks.{name}")
        for name in ("bm25", "question_overlap", "answer_overlap")
    }
    return decontamination.with_leaks(
        documents, build_benchmark_index(spark, data_dir)
    ).select(
        "doc_id",
        *alias_columns(
            contaminated=F.size("leaks") > 0, item_ids="leaks.item_id", **max_scores
        ),
    )


def repaired_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation as ChatML with a valid role sequence, along with its repair cost and edit counts."""
    chats = chat.format_chats(read_table(spark, data_dir, "conversations"))
    roles = F.array_join("messages.role", ",").alias("roles")
    return chats.select(
        "conv_id", "part", roles, "cost", "merges", "relabels", "insertions", "text"
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of a grade above ``JUNK``, and ``kept`` flag."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    scored_df = quality.with_quality(
        documents, build_quality_model(spark, data_dir), MIN_QUALITY_GRADE
    ).drop("text")
    return scored_df.withColumn(
        "kept", F.col("tail_probability") >= MIN_TAIL_PROBABILITY
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate count (word 5-gram Jaccard >= 0.8), cluster, and ``kept`` flag."""
    return jaccard.jaccard_join(read_documents(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL. A model trained on the rule-labelled URLs classifies the rest."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    classified_df = urls.with_url_verdicts(
        pages, urls.train_url_model(urls.label_by_rules(pages, URL_RULES)), URL_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. About a third, selected by ID checksum, are ``held_out`` from training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    model = toxicity.train_toxicity_model(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= MIN_TOXIC_SCORE).cast("int")
    scored_df = toxicity.with_toxicity(documents, model)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per pattern, a digest of the full-match spans, and all detected spans.

    Spans are formatted as ``kind:start:end``.
    """
    scanner = secret_scan.SecretScanner(whole_matches=True)
    pattern_kinds = [pattern.kind for pattern in scanner.patterns]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    counts = {
        f"n_{kind}": F.size(filter_spans(kind)).cast("long") for kind in pattern_kinds
    }
    return secret_scan.with_secrets(
        read_documents(spark, data_dir).select("doc_id", "text"), scanner
    ).select(
        "doc_id",
        *alias_columns(
            **counts,
            base_sha256=F.sha2(format_spans(filter_spans(*pattern_kinds)), 256),
            spans=format_spans(F.col("secrets")),
        ),
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbor count (cosine similarity >= 0.95), connected component, and ``kept`` flag."""
    return embedding_dedup.cluster_embeddings(read_table(spark, data_dir, "embeddings"))


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the 4096-token sequences, with a checksum of its token IDs."""
    pieces = build_packed_pieces(read_documents(spark, data_dir), tokenizer_dir)
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
