"""Tests for secret patterns, sliding-window entropy and the allow list. All credentials are synthetic."""

import math
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lawloom.llm.secret_scan import (
    SecretScanner,
    redact_secrets,
    window_entropies,
    with_secrets,
)
from tests.llm.support import documents, table, with_conflicting_columns
from tests.support import collect_rows, collect_sorted_values

HEX = "9f3b07c1e5d24a68b0c7f19e3d5a8246"
BASE32 = "K5QW3ZLOMN7XE2TBGH4VRYJ6"
BASE64 = "qZ3+vT8/mK1xRb7NwY5cLh0GdE9sUa2J"
AWS_ACCESS_KEY_ID = "AKIA" + "A" * 16


def found(text, **options):
    return [
        (kind, text[start:end])
        for kind, start, end in SecretScanner(**options).spans(text)
    ]


@settings(deadline=None, database=None)
@given(st.text("abcdefgh", max_size=80), st.integers(1, 24))
def test_incremental_entropy_matches_brute_force(candidate, window_size):
    window_counts = (
        Counter(candidate[start : start + window_size])
        for start in range(len(candidate) - window_size + 1)
    )
    expected = [
        -sum(n / window_size * math.log2(n / window_size) for n in counts.values())
        for counts in window_counts
    ]
    assert list(window_entropies(candidate, window_size)) == pytest.approx(
        expected, abs=1e-9
    )


@pytest.mark.parametrize(
    ("text", "secrets"),
    [
        ('my Api_Key\' : "abc.12" and PASSWD=12345', [("assign", "abc.12")]),
        ("token=token abcdef, secret\n=abcdef, to\u212aen=abcdef", []),
        (
            f"x{AWS_ACCESS_KEY_ID} {AWS_ACCESS_KEY_ID[:-1]}",
            [("access", AWS_ACCESS_KEY_ID)],
        ),
        (f"{'a' * 24} {'a' * 23}", [("hex", "a" * 24)]),
        (f'token = "{HEX}"', [("assign", HEX), ("hex", HEX), ("entropy_hex", HEX)]),
        (f"key {HEX.upper()}.", [("entropy_hex", HEX.upper())]),
        (f"Bearer {BASE64}==", [("entropy_base64", BASE64)]),
        (f"seed {BASE32}", [("entropy_base32", BASE32), ("entropy_base64", BASE32)]),
    ],
)
def test_detects_secret_spans(text, secrets):
    assert found(text) == secrets


def test_sliding_window_detects_key_in_low_entropy_candidate():
    ((kind, secret),) = found("Q" * 500 + BASE64 + "Q" * 500)
    assert (
        kind == "entropy_base64" and BASE64 in secret and len(secret) < len(BASE64) + 12
    )


@pytest.mark.parametrize(
    "text",
    [
        "TheQuickBrownFoxJumpsOverTheLazyDog",
        "docs/quick-brown/fox_jumps/lazy",
        f"{BASE64}EXAMPLE",
    ],
)
def test_allow_list_suppresses_only_entropy_spans(text):
    assert found(text, allow_list=()) and not found(text)
    assert found(f"token: {text}") == [("assign", text)]


def test_handles_edge_case_rows(spark):
    long_prefix = "😀 word " * 200_000
    texts = [
        None,
        "",
        "harmless",
        f'é token="{HEX}" and {BASE64}',
        long_prefix + AWS_ACCESS_KEY_ID,
    ]
    input_df = with_conflicting_columns(
        table(spark, [(None, text) for text in texts * 2], "doc_id long, text string"),
        "secrets",
    )
    actual_spans = [
        [tuple(span.values()) for span in row["secrets"]]
        for row in collect_rows(with_secrets(input_df))
    ]
    mixed_spans = [
        ("assign", 9, 41),
        ("hex", 9, 41),
        ("entropy_hex", 9, 41),
        ("entropy_base64", 47, 79),
    ]
    assert (
        actual_spans
        == [[], [], [], mixed_spans, [("access", 1_400_000, 1_400_020)]] * 2
    )

    redacted_df = redact_secrets(input_df)
    expected = [
        None,
        "",
        "harmless",
        'é token="[REDACTED]" and [REDACTED]',
        f"{long_prefix}[REDACTED]",
    ]
    assert (
        redacted_df.columns == input_df.columns
        and [row["text"] for row in collect_rows(redacted_df)] == expected * 2
    )
    assert collect_sorted_values(with_secrets(redacted_df), "secrets") == [[]] * 10
    assert with_secrets(documents(spark, [])).isEmpty()
