"""Toxicity scoring with a linear classifier on character n-grams, scaled by naive Bayes log-count ratios.

This is the model of Wang and Manning, "Baselines and Bigrams" (2012), with a logistic loss. Each feature is the
square root of an n-gram's frequency in the text, multiplied by its ratio. Spark computes the per-class document
frequency of each n-gram, and scoring is a single pass without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lawloom.functions.columns import alias_columns
from lawloom.llm import arrays
from lawloom.llm.cluster import map_texts, ship_library
from lawloom.llm.fitting import (
    SparseFeatures,
    collect_features,
    fit_logistic,
    sample_labelled_documents,
    sigmoid,
)
from lawloom.sources.scratch import materialize

NGRAM_SIZES = range(4, 8)
_HASH_BITS = 23
_NUM_BUCKETS = 1 << _HASH_BITS
_BUCKETS_PER_BATCH = 1 << 18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Frequencies are normalized to this many characters. Lengths are smoothed to avoid extreme values for short texts.
_LENGTH_NORM_CHARS = 1000
_LENGTH_SMOOTHING_CHARS = 200


@dataclass(frozen=True)
class LogCountRatios:
    """Sorted hash ``buckets`` of the selected n-grams and their toxic-to-harmless log-count ``ratios``."""

    buckets: np.ndarray
    ratios: np.ndarray

    def features(self, texts: pa.Array) -> SparseFeatures:
        rows, buckets, counts = _count_ngrams_per_row(texts, self._wanted)
        columns = np.searchsorted(self.buckets, buckets)
        lengths = (
            np.asarray(pc.utf8_length(texts)) + _LENGTH_SMOOTHING_CHARS
        ) / _LENGTH_NORM_CHARS
        return SparseFeatures(
            len(texts),
            rows,
            columns,
            self.ratios[columns] * np.sqrt(counts / lengths[rows]),
        )

    @cached_property
    def _wanted(self) -> np.ndarray:
        bucket_mask = np.zeros(_NUM_BUCKETS, bool)
        bucket_mask[self.buckets] = True
        return bucket_mask


@dataclass(frozen=True)
class ToxicityModel:
    scaling: LogCountRatios
    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(self.scaling.features(texts).times(self.weights) + self.intercept)
        )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_rows: int = 30_000,
    max_entries: int = 4_000_000,
    min_g_statistic: float = 12.0,
    min_ratio: float = 0.5,
    penalty: float = 2.0,
) -> ToxicityModel:
    """Train a toxicity classifier on document ``labels``, where 0 or false is harmless and anything else is toxic.

    Ratios are computed from at most ``max_rows`` labels, sampled by id hash. A ratio is set to 0 if its magnitude
    is below ``min_ratio`` or it is not significant (G statistic below ``min_g_statistic``). Weights are trained on
    as many sampled rows as fit within ``max_entries`` feature values. Scores assume equal class priors, so a
    threshold does not depend on the class balance of the labels.

    Null labels and labels without a matching document are ignored; duplicates count once per occurrence. With no
    labels every score is 0.5, and with labels of only one class scores are close to that class.
    """
    sample = sample_labelled_documents(
        documents, labels, id_col, text_col, label_col, max_rows
    )
    sample = materialize(sample.withColumn("label", F.col("label").cast("boolean")))
    scaling = _compute_log_count_ratios(sample, min_g_statistic, min_ratio)
    features, toxic = collect_features(sample, scaling.features, max_entries)
    weights, intercept = fit_logistic(
        features, toxic.astype(float), len(scaling.buckets), penalty
    )
    prior_odds = (
        toxic.sum() / (len(toxic) - toxic.sum())
        if 0 < toxic.sum() < len(toxic)
        else 1.0
    )
    return ToxicityModel(scaling, weights, intercept - np.log(prior_odds))


def with_toxicity(
    documents: DataFrame, model: ToxicityModel, *, text_col: str = "text"
) -> DataFrame:
    """Add the toxicity probability as ``score``. Texts with no known n-grams are scored by the intercept alone."""
    return documents.withColumn("score", map_texts(text_col, model.scores, "double"))


def _count_ngrams_per_row(
    texts: pa.Array, bucket_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash the lowercased n-grams of each text and return the distinct (row, bucket) pairs with their counts."""
    code_points = arrays.to_code_points(texts)
    chars = arrays.normalize_code_points(code_points.values) + np.uint32(1)
    hashes, packed_keys = chars * _HASH_MULTIPLIER, []
    for size in range(2, NGRAM_SIZES.stop):
        hashes = (hashes[:-1] ^ chars[size - 1 :]) * _HASH_MULTIPLIER
        if size in NGRAM_SIZES:
            buckets = hashes >> (32 - _HASH_BITS)
            starts = (
                np.arange(len(buckets))
                if bucket_mask is None
                else np.flatnonzero(bucket_mask.take(buckets))
            )
            rows = arrays.Ragged(
                starts, np.searchsorted(starts, code_points.offsets)
            ).row_numbers()
            packed_keys.append(
                (rows << _HASH_BITS | buckets[starts])[
                    starts + size <= code_points.offsets[1:][rows]
                ]
            )
    unique_keys, counts = arrays.value_counts(np.concatenate(packed_keys))
    return unique_keys >> _HASH_BITS, unique_keys & (_NUM_BUCKETS - 1), counts


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the harmless and toxic texts that contain each hashed n-gram within one partition."""
    counts = np.zeros((2, _NUM_BUCKETS), np.int32)
    for batch in batches:
        for is_toxic in (False, True):
            for texts in arrays.iter_chunks(
                batch["text"].filter(np.asarray(batch["label"]) == is_toxic)
            ):
                np.add.at(
                    counts[int(is_toxic)], _count_ngrams_per_row(texts)[1], np.int32(1)
                )
    for start in range(0, _NUM_BUCKETS, _BUCKETS_PER_BATCH):
        buckets = (
            np.flatnonzero(
                counts[:, start : start + _BUCKETS_PER_BATCH].any(axis=0)
            ).astype(np.int32)
            + start
        )
        yield pa.record_batch(
            {
                "bucket": buckets,
                "harmless": counts[0, buckets],
                "toxic": counts[1, buckets],
            }
        )


def _compute_log_count_ratios(
    sample: DataFrame, min_g_statistic: float, min_ratio: float
) -> LogCountRatios:
    """Compute the log-count ratios that meet both thresholds. At most one row per hash bucket is collected."""
    ship_library(sample.sparkSession)
    total_toxic, total_harmless = sample.agg(
        F.count_if("label"), F.count_if(~F.col("label"))
    ).first()
    partial_counts = sample.select("label", "text").mapInArrow(
        _count_document_frequencies, "bucket int, harmless int, toxic int"
    )
    # Counts are already aggregated per partition, so repartition first to skip a redundant map-side aggregation.
    totals = alias_columns(toxic=F.sum("toxic"), harmless=F.sum("harmless"))
    counts = partial_counts.repartition("bucket").groupBy("bucket").agg(*totals)

    toxic = F.col("toxic")
    harmless = F.col("harmless")
    split_loglik = _log_likelihood(toxic, harmless) + _log_likelihood(
        total_toxic - toxic, total_harmless - harmless
    )
    g_statistic = 2 * (
        split_loglik - _log_likelihood(F.lit(total_toxic), F.lit(total_harmless))
    )
    ratio = F.log((toxic + 1) / (total_toxic + 2)) - F.log(
        (harmless + 1) / (total_harmless + 2)
    )
    significant = counts.filter(
        (g_statistic >= min_g_statistic) & (F.abs(ratio) >= min_ratio)
    )
    ratio_table = (
        significant.select("bucket", ratio.cast("float").alias("ratio"))
        .toArrow()
        .sort_by("bucket")
    )
    return LogCountRatios(
        np.asarray(ratio_table["bucket"], np.int64),
        np.asarray(ratio_table["ratio"], np.float32),
    )


def _log_likelihood(toxic: Column, harmless: Column) -> Column:
    """Return the Bernoulli log-likelihood of a group's labels under its observed toxic rate."""
    toxic_term, harmless_term = (
        F.when(n > 0, n * F.log(n / (toxic + harmless))).otherwise(0.0)
        for n in (toxic, harmless)
    )
    return toxic_term + harmless_term
