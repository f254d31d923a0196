"""Tests that sequence packing preserves all tokens, respects capacity and minimizes unused space."""

import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lawloom.llm.packing import OpenWindows, Piece, assemble_sequences, pack_documents
from lawloom.llm.tokenizing import Encoder
from tests.llm.support import documents, random_text, table, with_conflicting_columns
from tests.support import collect_rows, collect_sorted_values

FRAGMENTS = [*"aZ1'sΣİé\u0301😀.! \n\t\x0b\x1c\u00a0\u2028", "'re", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer_file():
    return str(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = (Path(os.environ["TOKENIZER_DIR"]) / request.param).read_text(
        encoding="utf-8"
    )
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def as_ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        list(map(as_ids, encoder.encode(pa.array(["skipped", *texts])[1:]))) == expected
    )


def test_open_windows_uses_best_fit_and_evicts_fullest_window():
    windows = OpenWindows(capacity=10, limit=2)
    closed_windows = list(
        windows.place(
            Piece(None, 0, length, length, b"") for length in (5, 7, 2, 6, 4, 8)
        )
    )
    assert [[piece.length for piece in window] for window in closed_windows] == [
        [7, 2],
        [6, 4],
    ]
    assert [[piece.length for piece in window] for window in windows.leftovers()] == [
        [8],
        [5],
    ]


def test_packs_each_token_exactly_once(spark, tokenizer_file):
    rng = random.Random(12)
    texts = [
        None,
        "",
        random_text(rng, 30_000),
        *(random_text(rng, int(rng.expovariate(1 / 20))) for _ in range(1200)),
    ]
    input_df = with_conflicting_columns(
        documents(spark, texts), "length", "offset"
    ).repartition(7)
    pieces_df = pack_documents(
        input_df,
        tokenizer_file,
        end_id=2,
        capacity=512,
        open_windows=8,
        merged_windows=30,
    )
    sequences = {
        row["sequence_id"]: as_ids(row["ids"])
        for row in collect_rows(assemble_sequences(pieces_df))
    }

    reconstructed = defaultdict(list)
    for piece in sorted(collect_rows(pieces_df), key=lambda piece: piece["start"]):
        token_ids = reconstructed[piece["doc_id"], piece["doc_tokens"]]
        assert piece["start"] == len(token_ids)
        token_ids += sequences[piece["sequence_id"]][piece["offset"] :][
            : piece["length"]
        ]
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]
    assert reconstructed == {
        (doc_id, len(ids)): ids for doc_id, ids in enumerate(expected)
    }

    lengths = list(map(len, sequences.values()))
    assert max(lengths) <= 512 and sum(lengths) == sum(
        map(len, expected)
    ) > 0.98 * 512 * len(lengths)


def test_merges_partial_windows_across_partitions_regardless_of_doc_id(
    spark, tokenizer_file
):
    input_df = table(
        spark, [(None, "a"), (1, "a"), (1, "a")] * 3, "doc_id long, text string"
    ).repartition(5)
    pieces_df = pack_documents(input_df, tokenizer_file, end_id=2)
    assert (
        collect_sorted_values(pieces_df, "offset") == list(range(0, 18, 2))
        and len(set(collect_sorted_values(pieces_df, "sequence_id"))) == 1
    )
    assert pack_documents(documents(spark, []), tokenizer_file, end_id=2).isEmpty()
