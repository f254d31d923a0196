"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import random
from itertools import combinations

import numpy as np
import pytest

from lawloom.llm import cluster, jaccard
from lawloom.llm.cliques import is_clique_member
from lawloom.llm.jaccard import Banding, drop_near_duplicates, jaccard_join
from tests.llm.support import (
    find_connected_components,
    documents,
    replace_random_words,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_values

COLUMNS = ("doc_id", "n_links", "class_id", "kept")


def brute_force_components(texts):
    ngram_sets = [
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        for words in map(str.split, texts)
    ]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(ngram_sets[a] & ngram_sets[b])
        >= 4 * len(ngram_sets[a] | ngram_sets[b])
    ]
    return find_connected_components(range(len(texts)), edges)


@pytest.fixture(scope="module")
def corpus():
    """Generate a dense cluster with exact duplicates, a long chain, near-threshold pairs and texts sharing a passage."""
    rng = random.Random(1)
    original = random_text(rng, 150)
    passage = random_text(rng, 60)
    chain = [random_text(rng, 120)]
    for _ in range(40):
        chain.append(replace_random_words(rng, chain[-1], 2))
    dense_cluster = [
        replace_random_words(rng, original, rng.randrange(4)) for _ in range(120)
    ]
    base_texts = [random_text(rng, 100) for _ in range(40)]
    variants = [
        replace_random_words(rng, text, rng.randint(1, 4)) for text in base_texts
    ]
    texts = [
        *chain,
        *dense_cluster,
        *base_texts,
        *variants,
        *(f"{random_text(rng, 15)} {passage}" for _ in range(40)),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("tiny_limits", [False, True])
def test_edge_counts_and_components_match_brute_force(
    spark, corpus, monkeypatch, tiny_limits
):
    if tiny_limits:
        monkeypatch.setattr(jaccard, "SMALL_BLOCK_ROWS", 7)
        monkeypatch.setattr(jaccard, "CROWD_BLOCKS", 4)
        monkeypatch.setattr(cluster, "MAX_BROADCAST_ROWS", 0)
    assert collect_sorted_values(
        jaccard_join(documents(spark, corpus)), *COLUMNS
    ) == brute_force_components(corpus)


def test_counts_dense_cluster_edges_exactly_without_pairing_blocks(spark, monkeypatch):
    rng = random.Random(3)
    visit_dfs = []
    original_visits = jaccard._visits
    original = random_text(rng, 200)
    texts = [
        replace_random_words(rng, original, num_replacements)
        for num_replacements in [1, 2] * 200 + [4]
    ]
    texts += texts[:5]

    def spy_on_visits(blocks):
        visit_dfs.append(original_visits(blocks))
        return visit_dfs[-1]

    monkeypatch.setattr(jaccard, "SMALL_BLOCK_ROWS", 12)
    monkeypatch.setattr(jaccard, "_visits", spy_on_visits)
    assert collect_sorted_values(
        jaccard_join(documents(spark, texts)), *COLUMNS
    ) == brute_force_components(texts)
    assert visit_dfs[0].count() < 2 * len(texts)


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8, 0.9])
@pytest.mark.parametrize("size", [1, 10, 18, 40, 45])
def test_clique_members_meet_threshold_even_with_disjoint_edits(threshold, size):
    center = np.arange(size)
    edits = [
        (missing, extra) for missing in range(size + 1) for extra in range(2 * size)
    ]
    member_edits = [
        (m, e)
        for m, e in edits
        if is_clique_member(np.arange(m, size + e), center, threshold)
    ]
    assert (0, 0) in member_edits
    assert all(
        (size - m1 - m2) / (size + e1 + e2) >= threshold
        for m1, e1 in member_edits
        for m2, e2 in member_edits
    )


def test_handles_empty_blocks_in_small_clusters_of_long_texts(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "MAX_BLOCK_NGRAMS", 60)
    monkeypatch.setattr(jaccard, "CROWD_BLOCKS", 4)
    rng = random.Random(4)
    texts = [
        replace_random_words(rng, original, 1)
        for original in [random_text(rng, 150) for _ in range(12)]
        for _ in range(3)
    ]
    assert collect_sorted_values(
        jaccard_join(documents(spark, texts)), *COLUMNS
    ) == brute_force_components(texts)


def test_handles_edge_case_rows(spark):
    rng = random.Random(2)
    long_text = random_text(rng, 200_000)
    words = random_text(rng, 15).split()
    rows = [
        *enumerate(
            [
                None,
                None,
                "",
                " \n",
                "two words",
                "Two\nWORDS",
                "two other",
                long_text,
                replace_random_words(rng, long_text, 50),
            ]
        ),
        *(
            (10 + index, " ".join(words[:length]))
            for index, length in enumerate((8, 9, 15))
        ),
        *[(20, "sent three times")] * 3,
        *[(None, "two words")] * 2,
    ]
    input_df = with_conflicting_columns(
        table(spark, rows, "doc_id long, text string"), "n_links", "class_id", "kept"
    )
    ids = [*range(9), 10, 11, 12, 20]
    # Documents 10 and 11 share exactly four of five n-grams.
    assert collect_sorted_values(
        jaccard_join(input_df), *COLUMNS
    ) == find_connected_components(ids, [(4, 5), (7, 8), (10, 11)])
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert collect_sorted_values(deduplicated_df, "doc_id") == [
        None,
        None,
        0,
        1,
        2,
        3,
        4,
        6,
        7,
        10,
        12,
        20,
    ]


def test_decodes_invalid_utf8_as_replacement_characters(spark):
    # Synthetic texts that end in different invalid UTF-8 bytes.
    input_df = spark.range(2).selectExpr(
        "id AS doc_id", "string(unhex(concat('61F', id))) AS text"
    )
    assert collect_sorted_values(
        jaccard_join(input_df), *COLUMNS
    ) == find_connected_components([0, 1], [(0, 1)])


def test_handles_empty_input(spark):
    assert collect_sorted_values(jaccard_join(documents(spark, [])), *COLUMNS) == []


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.9999), (0.5, 0.99), (0.95, 0.9), (1.0, 0.99)]
)
def test_selects_strictest_banding_that_meets_target_recall(threshold, recall):
    bands, rows = Banding.for_recall(threshold, recall, max_hashes=128)
    assert bands * rows <= 128
    assert (
        Banding(bands, rows).recall(threshold)
        >= recall
        > Banding(bands - 1, rows).recall(threshold)
    )
    assert Banding(128 // (rows + 1), rows + 1).recall(threshold) < recall


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="hashes"):
        Banding.for_recall(0.01, 0.9999, max_hashes=16)
