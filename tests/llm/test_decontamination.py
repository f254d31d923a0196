"""Test that block-max WAND matches exhaustive scoring and that only quoted benchmark items are flagged as leaks."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from lawloom.llm import arrays, wand
from lawloom.llm.decontamination import (
    LeakRules,
    drop_contaminated,
    index_benchmark,
    with_leaks,
)
from tests.llm.support import (
    documents,
    replace_random_words,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_rows, collect_sorted_values


def benchmark(spark, rows):
    return table(spark, rows, "item_id long, text string")


def collect_leaked_item_ids(df):
    return [
        [leak["item_id"] for leak in row["leaks"]]
        for row in collect_rows(df.select("leaks"))
    ]


@pytest.mark.parametrize("block_postings", [1, 4, 32])
def test_wand_matches_exhaustive_scoring(monkeypatch, block_postings):
    monkeypatch.setattr(wand, "BLOCK_POSTINGS", block_postings)
    rng = np.random.default_rng(block_postings)
    term_probs = 1 / np.arange(1, 121) ** 0.6
    weights = rng.random((400, 120)) ** 3 * 0.5 * (rng.random((400, 120)) < term_probs)
    query_term_mask = rng.random((150, 120)) < term_probs * rng.random((150, 1))
    hashes = arrays.mix64(np.arange(120, dtype=np.uint64))

    items, terms = np.nonzero(weights)
    index = wand.BlockMaxIndex(hashes[terms], items, weights[items, terms])
    queries, query_terms = np.nonzero(query_term_mask)
    positions, posting_lists = index.look_up(hashes[query_terms])
    actual = [
        ((query, item), score)
        for query, item, score in index.search(queries[positions], posting_lists)
    ]

    scores = query_term_mask @ weights.T
    expected = {
        (query, item): scores[query, item]
        for query, item in np.argwhere(scores >= 1).tolist()
    }
    assert 100 < len(expected) == len(actual) < scores.size / 4
    assert dict(actual) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("term_words", "shard_words"), [(2, 10**6), (2, 900), (1, 10**6)]
)
def test_detects_benchmark_items_at_any_offset(spark, term_words, shard_words):
    rng = random.Random(3)
    items = [random_text(rng, rng.randint(14, 60)) for _ in range(50)] + [
        random_text(rng, 500)
    ]
    expected_by_text = {
        f"{random_text(rng, offset)} {items[offset % 51]} {random_text(rng, 40)}": [
            offset % 51
        ]
        for offset in range(210)
    }
    expected_by_text |= {
        f"{random_text(rng, 150_000)} ({items[1].upper().replace(' ', ', ')})": [1],
        f"{items[3]}\n{items[2]}\n{items[3]}": [2, 3],
        replace_random_words(rng, items[50], 30): [50],
        f"{random_text(rng, 90)} {' '.join(items[50].split()[200:213])} {random_text(rng, 90)}": [
            50
        ],
        " ".join(items[50].split()[200:212]): [],
        " ".join(reversed(items[5].split())): [],
    }
    expected_by_text |= {random_text(rng, 300): [] for _ in range(100)}
    index = index_benchmark(
        benchmark(spark, enumerate(items)),
        LeakRules(term_words),
        shard_words=shard_words,
    )
    assert (index.shard_count > 1) == (shard_words == 900)
    assert collect_leaked_item_ids(
        with_leaks(documents(spark, expected_by_text), index).orderBy("doc_id")
    ) == list(expected_by_text.values())


def test_leak_score_matches_bm25_formula(spark):
    items = ["a b c d e f a", "a b x y z", "q r s t u v w a"]
    index = index_benchmark(benchmark(spark, enumerate(items)), LeakRules(term_words=1))
    ((leak,),) = (
        with_leaks(documents(spark, [f"so {items[0]}"]), index).select("leaks").first()
    )

    def compute_bm25_weight(term, term_freq):
        doc_freq = sum(term in item.split() for item in items)
        idf = math.log(1 + (3 - doc_freq + 0.5) / (doc_freq + 0.5))
        return idf * term_freq * 2.2 / (term_freq + 1.2 * (0.25 + 0.75 * 7 / (20 / 3)))

    assert leak.bm25 == pytest.approx(
        sum(compute_bm25_weight(*entry) for entry in Counter(items[0].split()).items())
    )


def test_short_question_is_flagged_only_with_its_answer(spark):
    # Synthetic benchmark item.
    question = "Which river flows through the old town of Varnholt?"
    benchmark_df = table(
        spark,
        [("geo-1", question, "The Imber")],
        "name string, asked string, answered string",
    )
    index = index_benchmark(
        benchmark_df, id_col="name", question_col="asked", answer_col="answered"
    )
    texts = [
        f"Q: {question} A: the Imber.",
        f"{question} Nobody knows.",
        "The Imber is long.",
    ]
    leaks_per_doc = [
        row["leaks"] for row in collect_rows(with_leaks(documents(spark, texts), index))
    ]
    assert [len(leaks) for leaks in leaks_per_doc] == [1, 0, 0]
    assert (
        leaks_per_doc[0][0].items()
        >= {"item_id": "geo-1", "question_overlap": 1.0, "answer_overlap": 1.0}.items()
    )


def test_handles_edge_case_rows(spark):
    item = "one two three four five six"
    items = [(1, None), (2, ""), (3, "too short"), (4, item), (4, item), (None, item)]
    index = index_benchmark(benchmark(spark, items))
    rows = [
        (1, None),
        (2, ""),
        (3, "too short"),
        (4, item),
        (4, item),
        (4, "clean"),
        (None, item),
    ]
    input_df = with_conflicting_columns(
        table(spark, rows, "doc_id long, text string"), "leaks", "item"
    )
    assert collect_leaked_item_ids(with_leaks(input_df, index)) == [
        [None, 4, 4] if text == item else [] for _, text in rows
    ]
    clean_df = drop_contaminated(input_df, index)
    assert clean_df.columns == input_df.columns and collect_sorted_values(
        clean_df, "doc_id"
    ) == [1, 2, 3, 4]
    assert with_leaks(documents(spark, []), index).isEmpty()


def test_empty_benchmark_yields_no_leaks(spark):
    index = index_benchmark(benchmark(spark, []))
    assert collect_leaked_item_ids(
        with_leaks(documents(spark, ["some words", ""]), index)
    ) == [[], []]
