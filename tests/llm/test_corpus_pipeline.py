"""Test that each pipeline stage drops or modifies only the documents it targets."""

import random

import pytest

import corpus_pipeline
from lawloom.sources.scratch import materialize
from tests.llm.support import (
    replace_random_words,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_values

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Fake credential, used only for testing.
SECRET = "password = hunter2hunter2"
BENCHMARK_ITEM = random_text(random.Random(13), 30)


def corpus(spark, id_text_pairs):
    return table(
        spark,
        [(doc_id, text, None, None, len(text or "")) for doc_id, text in id_text_pairs],
        DOCUMENT_SCHEMA,
    )


def corrupt_text(text):
    return text.replace(" ", "### ")


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    rng = random.Random(14)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        random_text(rng, 80) if doc_id % 4 else corrupt_text(random_text(rng, 80))
        for doc_id in range(120)
    ]
    corpus(spark, enumerate(texts)).write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [(doc_id, int(doc_id % 4 > 0), None) for doc_id in range(120)]
    table(spark, labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    table(spark, [(0, BENCHMARK_ITEM)], "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_drops_or_redacts_expected_documents(spark, data_dir):
    rng = random.Random(15)
    clean = random_text(rng, 100)
    duplicate = random_text(rng, 100)
    contaminated, with_secret = (
        f"{random_text(rng, 60)} {passage}" for passage in (BENCHMARK_ITEM, SECRET)
    )
    docs_df = corpus(
        spark,
        enumerate(
            [
                clean,
                corrupt_text(clean),
                duplicate,
                duplicate,
                replace_random_words(rng, duplicate, 1),
                contaminated,
                with_secret,
            ]
        ),
    )
    columns, ids_per_stage = docs_df.columns, []
    for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.columns == columns
        ids_per_stage.append(collect_sorted_values(docs_df, "doc_id"))

    assert ids_per_stage == [[0, 2, 3, 4, 5, 6], [0, 2, 5, 6], [0, 2, 6], [0, 2, 6]]
    redacted = with_secret.replace("hunter2hunter2", "[REDACTED]")
    assert collect_sorted_values(docs_df, "text", "n_chars") == sorted(
        (text, len(text)) for text in (clean, duplicate, redacted)
    )


def test_pipeline_packs_only_clean_documents(spark, data_dir):
    assert collect_sorted_values(corpus_pipeline.run(spark, data_dir), "doc_id") == [
        doc_id for doc_id in range(120) if doc_id % 4
    ]


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality", [None, 3, 3, 4]),
        ("near_duplicates", [None, 1, 2, 3, 4]),
        ("decontamination", [None, 1, 2, 3, 3, 4]),
        ("secrets", [None, 1, 2, 3, 3, 4]),
        ("packing", [None, 1, 2, 3, 3, 4]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, data_dir, name, kept):
    rng = random.Random(16)
    stage = dict(corpus_pipeline.PIPELINE_STAGES)[name]
    rows = [
        (None, random_text(rng, 80)),
        (1, None),
        (2, ""),
        *[(3, random_text(rng, 80))] * 2,
        (4, random_text(rng, 100_000)),
    ]
    result_df = stage(spark, with_conflicting_columns(corpus(spark, rows)), data_dir)
    assert (
        collect_sorted_values(
            result_df.filter("start = 0") if name == "packing" else result_df, "doc_id"
        )
        == kept
    )
    assert stage(spark, corpus(spark, []), data_dir).isEmpty()
