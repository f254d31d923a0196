"""Text classification job that predicts document categories."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lawloom.functions.columns import alias_columns
from lawloom.operators.frames import union_all
from lawloom.operators.keyed import join_by_key
from lawloom.sources.scratch import materialize, materialize_counting
from lawloom.sources.warehouse import Warehouse

SMOOTHING = 0.3

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Sentinel token added to every document. Its model rows hold each category's prior and word cost.
_PRIOR_TOKEN = ""
# Decimal sums are order-independent, so identical texts get identical scores.
_SCORE_DECIMAL_TYPE = "decimal(18,12)"


def document_category_predict(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Predict every document's category with naive Bayes over the words of its title and content.

    About a fifth of the labelled documents, chosen by a hash of their id, are held out as a test set
    for reporting accuracy. Predictions are written to ``category_predictions``. The model is a table
    of observed (word, category) pairs, and documents are scored by joining against it.
    """
    warehouse = Warehouse.for_job(spark, data_dir, out_dir)
    documents = warehouse.read("legal_documents").select(
        "id", "category", *alias_columns(split=_assign_split(), words=_words())
    )
    columns = ("id", "split", "category", "predicted_category", "confidence")
    predictions = warehouse.save(
        "category_predictions", _with_predictions(documents).select(*columns)
    )

    is_correct = (F.col("predicted_category") == F.col("category")).cast("double")
    test_df = predictions.filter(F.col("split") == "test")
    warehouse.report(
        "category_accuracy",
        test_df.agg(
            *alias_columns(test_documents=F.count("*"), accuracy=F.avg(is_correct))
        ),
    )
    return predictions


def _assign_split() -> Column:
    is_held_out = F.substring(F.md5("id"), 1, 1).isin("0", "1", "2")
    return (
        F.when(F.col("category").isNull(), "unlabeled")
        .when(is_held_out, "test")
        .otherwise("train")
    )


def _words() -> Column:
    """Tokenize the title and content, deduplicating words so that long documents cannot dominate their category."""
    text = F.lower(F.concat_ws(" ", "title", "content"))
    return F.array_distinct(F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0))


def _with_predictions(documents: DataFrame) -> DataFrame:
    tokens = documents.withColumn(
        "word", F.explode(F.array_append("words", _PRIOR_TOKEN))
    )
    model = _train_naive_bayes(
        tokens.filter(F.col("split") == "train").select(
            "word", F.col("category").alias("candidate")
        )
    )
    score_terms = (
        join_by_key(tokens.select("id", "word"), model, ["word"], "inner")
        .groupBy("id", "candidate")
        .agg(
            *alias_columns(
                gain=F.sum("gain"),
                known_words=F.count_if("stands_for_word"),
                word_cost=F.max("word_cost"),
            )
        )
    )
    document_window = Window.partitionBy("id")
    scored_df = score_terms.withColumn(
        "score",
        F.col("gain") - F.sum("known_words").over(document_window) * F.col("word_cost"),
    )
    odds_df = scored_df.withColumn(
        "odds",
        F.exp(F.col("score") - F.max("score").over(document_window)).cast(
            _SCORE_DECIMAL_TYPE
        ),
    )
    top_category = F.max(F.struct("score", "candidate"))["candidate"]
    predictions = odds_df.groupBy("id").agg(
        *alias_columns(
            predicted_category=top_category, confidence=1 / F.sum("odds").cast("double")
        )
    )
    return documents.join(predictions, "id", "left")


def _train_naive_bayes(training_tokens: DataFrame) -> DataFrame:
    """Train a sparse multinomial naive Bayes model that omits unobserved (word, category) pairs.

    Each in-vocabulary word incurs the category's unseen-word penalty, ``word_cost``, which ``gain`` offsets for
    observed pairs. ``stands_for_word`` flags one row per word so that each word is counted only once.
    """
    is_word = F.col("word") != _PRIOR_TOKEN
    is_first = F.row_number().over(Window.partitionBy("word").orderBy("candidate")) == 1
    counts = (
        training_tokens.groupBy("word", "candidate")
        .count()
        .withColumn("stands_for_word", is_word & is_first)
    )
    counts, vocab_size = materialize_counting(counts, F.col("stands_for_word"))

    doc_count, word_count = (
        F.sum(F.when(condition, F.col("count")).otherwise(0))
        for condition in (~is_word, is_word)
    )
    category_weights = counts.groupBy("candidate").agg(
        *alias_columns(
            word=F.lit(_PRIOR_TOKEN),
            gain=F.log(doc_count),
            word_cost=F.log(word_count / SMOOTHING + max(vocab_size, 1)),
        )
    )
    word_weights = (
        counts.filter(is_word)
        .withColumn("gain", F.log1p(F.col("count") / SMOOTHING))
        .drop("count")
    )
    return materialize(
        union_all([word_weights, category_weights]).withColumn(
            "gain", F.col("gain").cast(_SCORE_DECIMAL_TYPE)
        )
    )
