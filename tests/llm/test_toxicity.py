"""Tests that the classifier separates toxic from non-toxic held-out texts. All insults are synthetic."""

import math
import random

import numpy as np
import pytest

from lawloom.llm.toxicity import train_toxicity_model, with_toxicity
from tests.llm.support import documents, random_text, table, with_conflicting_columns
from tests.support import collect_sorted_values

INSULTS = ("blorgwit", "snarfhead", "quüddlump", "zonkface")


def labels(spark, rows):
    return table(spark, rows, "doc_id long, toxic int")


def generate_text(rng, is_toxic):
    insults = rng.choices(INSULTS, k=2) if is_toxic else ["", ""]
    return " ".join(
        f"{random_text(rng, rng.randint(5, 80))} {insult}" for insult in insults
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(9)
    toxic_labels = [int(i % 6 == 0) for i in range(600)]
    labels_df = labels(
        spark,
        [*enumerate(toxic_labels), (0, 1), (1, None), (None, 1), (600, 0), (9999, 1)],
    )
    docs_df = documents(
        spark, [*(generate_text(rng, label) for label in toxic_labels), None]
    )
    return train_toxicity_model(
        with_conflicting_columns(docs_df, "toxic"),
        with_conflicting_columns(labels_df, "text"),
    )


def test_held_out_accuracy(spark, model):
    rng = random.Random(10)
    toxic_labels = np.arange(300) % 3 == 0
    scored_df = with_toxicity(
        documents(spark, [generate_text(rng, label) for label in toxic_labels]), model
    )
    scores = np.array(
        [score for _, score in collect_sorted_values(scored_df, "doc_id", "score")]
    )
    assert ((scores >= 0.7) == toxic_labels).mean() >= 0.99


def test_features_are_scaled_by_log_count_ratios(spark):
    texts = ["xx"] * 30 + ["yy"] * 10
    toxic_labels = [1] * 29 + [0] * 11
    scaling = train_toxicity_model(
        documents(spark, texts), labels(spark, enumerate(toxic_labels))
    ).scaling
    assert sorted(scaling.ratios) == pytest.approx(
        [math.log((1 / 31) / (11 / 13)), math.log((30 / 31) / (2 / 13))]
    )


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(11)
    clean_text = random_text(rng, 100_000)
    inflected_text = "You BLORGWITS, you snarfheaded lot"
    toxic_suffix_text = f"{clean_text} {' '.join(rng.choices(INSULTS, k=2000))}"
    rows = [
        (None, None),
        (1, ""),
        (2, clean_text),
        (3, toxic_suffix_text),
        (4, inflected_text),
        (4, inflected_text),
    ]
    input_df = with_conflicting_columns(
        table(spark, rows, "doc_id long, text string"), "score"
    )
    scored_df = with_toxicity(input_df, model)
    assert scored_df.columns == input_df.columns
    scores = [score for _, score in collect_sorted_values(scored_df, "doc_id", "score")]
    assert [score >= 0.7 for score in scores] == [False, False, False, True, True, True]
    assert 0 < scores[0] == scores[1] and scores[4] == scores[5] <= 1
    assert with_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("labelled", "score"), [([], 0.5), ([(0, 0)], 0.0), ([(0, 1)], 1.0)]
)
def test_handles_empty_or_minimal_training_data(spark, labelled, score):
    docs_df = documents(spark, ["some words"])
    model = train_toxicity_model(docs_df, labels(spark, labelled))
    assert collect_sorted_values(
        with_toxicity(docs_df, model), "score"
    ) == pytest.approx([score], abs=0.01)
