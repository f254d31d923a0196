"""Tests for sketch error bounds and model predictions on held-out data."""

import bisect
import hashlib
import random

import pytest
from lawloom.plans.categories import document_category_predict
from lawloom.sources.warehouse import Warehouse
from lawloom.topics import LAW_TOPIC
from tests.support import (
    add_file,
    log_record,
    collect_rows,
    collect_sorted_values,
    write_tables,
)


@pytest.fixture(scope="module", params=["many laws", "awkward", "empty"])
def log_dir(request, tmp_path_factory, awkward_dir, empty_dir):
    """Return a data directory with a high-cardinality, edge-case or empty topic log.

    The high-cardinality log exceeds sketch capacity and includes laws with frequencies near 1% and 0.5%.
    """
    if request.param != "many laws":
        return {"awkward": awkward_dir, "empty": empty_dir}[request.param]
    rng = random.Random(4)
    law_ids = ["third"] * 13_000 + ["one percent"] * 400 + ["below half"] * 199
    law_ids += [f"LAW-{n}" for n in range(40_000 - len(law_ids))]
    records = [
        log_record(
            LAW_TOPIC,
            n,
            {"law_id": law_id, "law_name": "x" * int(rng.paretovariate(1))},
        )
        for n, law_id in enumerate(law_ids)
    ]
    data_dir = write_tables(tmp_path_factory.mktemp("many"))
    for part in range(5):
        add_file(data_dir, "topic_log", records[part::5])
    return data_dir


def test_reported_holdout_accuracy_is_correct_and_meets_threshold(
    spark, sample_data, out_dir
):
    rows = collect_rows(
        document_category_predict(spark, str(sample_data / "sf0.1"), out_dir=out_dir)
    )
    is_correct = [
        row["predicted_category"] == row["category"]
        for row in rows
        if row["split"] == "test"
    ]
    (reported_accuracy,) = collect_sorted_values(
        Warehouse(spark, out_dir).read("reports/category_accuracy"), "accuracy"
    )
    assert reported_accuracy == pytest.approx(sum(is_correct) / len(is_correct))
    assert reported_accuracy >= 0.65


def test_holdout_labels_do_not_leak_into_training(spark, tables):
    def is_held_out(doc_id):
        return hashlib.md5(doc_id.encode()).hexdigest()[0] in "012"

    documents = [
        {
            "id": str(n),
            "title": "",
            "content": text,
            "category": "secret" if is_held_out(str(n)) else category,
        }
        for n, (text, category) in enumerate(
            [("항만 선박", "harbors"), ("Crop SEED", "farming"), ("", "farming")] * 20
        )
    ]
    documents.append({"id": "new", "title": "선박", "content": "unheard"})
    rows_by_id = {
        row["id"]: row
        for row in collect_rows(
            document_category_predict(spark, tables(legal_documents=documents))
        )
    }

    assert (rows_by_id["new"]["split"], rows_by_id["new"]["predicted_category"]) == (
        "unlabeled",
        "harbors",
    )
    for n in range(60):
        row, same_content_row = rows_by_id[str(n)], rows_by_id[str(n % 3)]
        assert row["split"] == ("test" if is_held_out(str(n)) else "train")
        assert row["predicted_category"] == ("farming" if n % 3 else "harbors")
        assert 0 <= row["confidence"] == same_content_row["confidence"] <= 1


def test_rare_token_determines_category_in_large_vocabulary(spark, tables):
    filler = " ".join(f"w{n}" for n in range(40_000))
    prefix = "z" * 40
    texts = {"harbors": f"{filler} {prefix}a", "farming": f"{filler} {prefix}b"}
    # Both IDs hash into the training split.
    documents = [
        {"id": doc_id, "title": "", "content": texts[category], "category": category}
        for doc_id, category in zip("12", texts)
    ]
    documents += [
        {"id": f"new {suffix}", "title": prefix + suffix, "content": "w1"}
        for suffix in "ab"
    ]
    predictions_df = document_category_predict(
        spark, tables(legal_documents=documents)
    ).filter("split = 'unlabeled'")
    assert collect_sorted_values(predictions_df, "id", "predicted_category") == [
        ("new a", "harbors"),
        ("new b", "farming"),
    ]
    assert collect_sorted_values(predictions_df, "confidence") == pytest.approx(
        [1.3 / 1.6] * 2
    )


@pytest.mark.parametrize(("category", "confidence"), [(None, None), ("only", 1.0)])
def test_prediction_with_zero_or_one_labeled_document(
    spark, tables, category, confidence
):
    data_dir = tables(
        legal_documents=[{"id": "1", "title": "", "content": "", "category": category}]
    )
    predictions_df = document_category_predict(spark, data_dir)
    assert collect_sorted_values(
        predictions_df, "predicted_category", "confidence"
    ) == [(category, confidence)]
