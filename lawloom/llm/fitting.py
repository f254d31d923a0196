"""Fit linear models on a bounded sample of labelled rows."""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lawloom.functions.columns import alias_columns
from lawloom.llm.arrays import Ragged
from lawloom.llm.cluster import map_texts
from lawloom.sources.scratch import materialize

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


class SparseFeatures(NamedTuple):
    """A sparse matrix in coordinate (COO) format with ``height`` rows and entries sorted by row."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by ``weights``, returning one score per row."""
        return np.bincount(
            self.rows, weights[self.columns] * self.values, self.height
        ).astype(float)

    def gradient(self, score_gradients: np.ndarray, width: int) -> np.ndarray:
        """Compute the gradient with respect to the weights from the gradient with respect to the row scores."""
        return np.bincount(
            self.columns, score_gradients[self.rows] * self.values, width
        ).astype(float)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -values))


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    id_col: str,
    text_col: str,
    label_col: str,
    max_rows: int,
) -> DataFrame:
    """Return ``draw`` (the id hash), ``label`` and ``text`` for the ``max_rows`` labels with the lowest id hashes.

    Labels that are null, have a null id or match no document are dropped.
    """
    valid_labels = (
        labels.select(*alias_columns(id=id_col, label=label_col))
        .dropna()
        .withColumn("draw", F.xxhash64("id"))
    )
    sampled_labels = valid_labels.orderBy("draw", "label").limit(max_rows)
    return (
        documents.select(*alias_columns(id=id_col, text=text_col))
        .join(F.broadcast(sampled_labels), "id")
        .drop("id")
    )


def collect_features(
    sample: DataFrame, featurize: Callable[[pa.Array], SparseFeatures], max_entries: int
) -> tuple[SparseFeatures, np.ndarray]:
    """Collect features and labels to the driver for as many complete rows as fit in ``max_entries`` values."""

    def featurize_batch(texts: pa.Array) -> pa.Array:
        features = featurize(texts)
        lengths = np.bincount(features.rows, minlength=features.height)
        flat_arrays = features.columns.astype(np.int32), features.values.astype(
            np.float32
        )
        list_arrays = [
            Ragged.of_lengths(array, lengths).to_arrow() for array in flat_arrays
        ]
        return pa.StructArray.from_arrays(
            [*list_arrays, pa.array(lengths)], ["columns", "values", "entries"]
        )

    features_col = map_texts(
        "text",
        featurize_batch,
        "struct<columns: array<int>, values: array<float>, entries: bigint>",
    )
    featurized = materialize(
        sample.select("draw", "label", features_col.alias("lists")).select(
            "draw", "label", "lists.*"
        )
    )
    sizes = (
        featurized.groupBy("draw")
        .agg(F.sum(F.col("entries") + 1).alias("size"))
        .toArrow()
        .sort_by("draw")
    )
    excess_hashes = np.asarray(sizes["draw"])[
        np.cumsum(np.asarray(sizes["size"])) > max_entries
    ]
    capped_sample = (
        featurized.filter(F.col("draw") < int(excess_hashes[0]))
        if len(excess_hashes)
        else featurized
    )
    table = capped_sample.toArrow().sort_by(
        [("draw", "ascending"), ("label", "ascending")]
    )
    columns = Ragged.from_arrow(table["columns"])
    values = Ragged.from_arrow(table["values"])
    features = SparseFeatures(
        len(table), columns.row_numbers(), columns.values.astype(np.intp), values.values
    )
    return features, np.asarray(table["label"])


def fit_logistic(
    features: SparseFeatures, labels: np.ndarray, width: int, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit logistic regression on 0/1 labels with an L2 ``penalty`` on the weights. Return ``(weights, intercept)``."""

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1]
        logits = features.times(params) + params[-1]
        residuals = sigmoid(logits) - labels
        loss = (np.logaddexp(0.0, logits) - labels * logits).sum() + penalty / 2 * dot(
            weights, weights
        )
        return loss, np.append(
            features.gradient(residuals, width) + penalty * weights, residuals.sum()
        )

    solution = minimize(objective, np.zeros(width + 1))
    return solution[:-1], float(solution[-1])


def minimize(
    objective: Objective,
    params: np.ndarray,
    max_steps: int = 100,
    tolerance: float = 1e-4,
) -> np.ndarray:
    """Minimize with L-BFGS, stopping once the relative loss reduction over five steps is within ``tolerance``."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=6)
    recent_losses = deque([np.inf], maxlen=5)
    for _ in range(max_steps):
        if recent_losses[0] - loss <= tolerance * max(loss, 1.0) or not gradient.any():
            break
        recent_losses.append(loss)
        step = _lbfgs_direction(gradient, history)
        while not (trial := objective(params + step))[0] <= loss + 1e-4 * dot(
            gradient, step
        ):
            step /= 2
        gradient_delta = trial[1] - gradient
        if dot(step, gradient_delta) > 1e-12:
            history.append((step, gradient_delta))
        params, (loss, gradient) = params + step, trial
    return params


def dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute the dot product without using the BLAS thread pool."""
    return float(np.einsum("i,i", left, right))


def _lbfgs_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return -gradient / np.sqrt(dot(gradient, gradient))
    direction, alphas = -gradient, []
    for step, gradient_delta in reversed(history):
        alphas.append(dot(step, direction) / dot(step, gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= dot(step, gradient_delta) / dot(gradient_delta, gradient_delta)
    for step, gradient_delta in history:
        direction += (
            alphas.pop() - dot(gradient_delta, direction) / dot(step, gradient_delta)
        ) * step
    return direction
