"""Detect and redact credentials using regex patterns and sliding-window entropy.

The patterns match assignments, access keys and long hexadecimal strings. In addition, every long run of a single
character class is scanned with a sliding window, whose Shannon entropy is updated incrementally from its
character counts. Both operators run in a single pass without a shuffle.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lawloom.llm.cluster import map_texts


class Span(NamedTuple):
    """The location of a secret as code point offsets. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


class SecretPattern(NamedTuple):
    """A regex whose single capture group is a secret if it has at least ``min_length`` characters.

    The pattern must be valid in both Python ``re`` and RE2.
    """

    kind: str
    pattern: str
    min_length: int


class CharacterClass(NamedTuple):
    """An entropy rule that flags any ``window`` of ``alphabet`` characters with at least ``min_bits`` per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float

    @property
    def pattern(self) -> str:
        return f"[{self.alphabet}]{{{self.window},}}"


PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    SecretPattern("access", "(AKIA[A-Z0-9]+)", 20),
    SecretPattern("hex", "([0-9a-f]{24,})", 24),
)

# Each threshold is slightly below the mean entropy of a random window from its character class.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9A-Fa-f", 20, 3.0),
    CharacterClass("entropy_base32", "A-Z2-7", 20, 3.6),
    CharacterClass("entropy_base64", "A-Za-z0-9+/_-", 24, 4.1),
)

# Common high-entropy false positives: words and multi-word identifiers, numbers, UUIDs, placeholders
# and alphabet or digit sequences.
ALLOW_LIST = (
    "[a-z/_-]+",
    "[A-Z/_-]+",
    "(?:[A-Za-z][a-z]{2,}+|[0-9]*+[/_-])++[0-9]*",
    "[0-9/_+-]+",
    "(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    "(?i).*(?:example|placeholder|changeme|abcdefgh|0123456789).*",
)

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


@dataclass(frozen=True)
class SecretScanner:
    """A configurable secret detector. Candidates that fully match an ``allow_list`` entry skip the entropy check.

    A pattern's span covers only the captured secret. With ``whole_matches`` it covers the full match, such as an
    assignment from its key to the end of its value.
    """

    patterns: Sequence[SecretPattern] = PATTERNS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST
    whole_matches: bool = False

    def spans(self, text: str) -> list[Span]:
        """Return secret spans sorted by start offset, then rule order. Only spans of different kinds can overlap."""
        findings = [
            Span(kind, *match.span(0 if self.whole_matches else 1))
            for kind, pattern, min_length in self.patterns
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[1]) >= min_length
        ]
        for char_class in self.classes:
            for candidate in re.finditer(char_class.pattern, text):
                if not any(
                    re.fullmatch(allow_pattern, candidate[0])
                    for allow_pattern in self.allow_list
                ):
                    findings += _find_high_entropy_spans(candidate, char_class)
        return sorted(findings, key=lambda span: span.start)

    def suspects(self, texts: pa.Array) -> Iterator[tuple[int, str]]:
        """Return ``(index, text)`` for texts that match any rule, using one combined regex as a fast prefilter."""
        combined_pattern = "|".join(
            rule.pattern for rule in (*self.patterns, *self.classes)
        )
        indices = np.flatnonzero(
            np.asarray(pc.match_substring_regex(texts, combined_pattern))
        )
        return zip(indices.tolist(), texts.take(indices).to_pylist(), strict=True)


DEFAULT_SCANNER = SecretScanner()


def with_secrets(
    documents: DataFrame,
    scanner: SecretScanner = DEFAULT_SCANNER,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Add a ``secrets`` column, an array of ``(kind, start, end)`` structs. The array is empty for null text."""

    def scan_batch(texts: pa.Array) -> pa.Array:
        spans_by_row = {i: scanner.spans(text) for i, text in scanner.suspects(texts)}
        return pa.array(
            [spans_by_row.get(i, []) for i in range(len(texts))], _SPANS_TYPE
        )

    spans = map_texts(
        text_col, scan_batch, "array<struct<kind: string, start: bigint, end: bigint>>"
    )
    return documents.withColumn("secrets", spans)


def redact_secrets(
    documents: DataFrame,
    scanner: SecretScanner = DEFAULT_SCANNER,
    *,
    text_col: str = "text",
    marker: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, with ``marker``. Other text and nulls are unchanged."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted_by_row = {
            i: _redact_spans(text, scanner.spans(text), marker)
            for i, text in scanner.suspects(texts)
        }
        return pa.array(
            [redacted_by_row.get(i) for i in range(len(texts))], pa.string()
        )

    return documents.withColumn(
        text_col, F.coalesce(map_texts(text_col, redact_batch, "string"), text_col)
    )


def window_entropies(candidate: str, window_size: int) -> Iterator[float]:
    """Yield the Shannon entropy of each sliding window, from left to right, in bits per character.

    With character counts ``c``, the entropy is ``log2(window_size) - sum(c * log2(c)) / window_size``. Each step
    changes two counts, so only two terms of the sum need updating.
    """
    terms = [count * math.log2(max(count, 1)) for count in range(window_size + 1)]
    counts: Counter[str] = Counter()
    total = 0.0
    for end, char_in in enumerate(candidate, 1):
        counts[char_in] += 1
        total += terms[counts[char_in]] - terms[counts[char_in] - 1]
        if end >= window_size:
            yield (terms[window_size] - total) / window_size
            char_out = candidate[end - window_size]
            total -= terms[counts[char_out]] - terms[counts[char_out] - 1]
            counts[char_out] -= 1


def _find_high_entropy_spans(
    candidate: re.Match, char_class: CharacterClass
) -> list[Span]:
    """Find windows that meet the entropy threshold, merging overlapping or adjacent ones into spans."""
    spans: list[Span] = []
    for start, entropy in enumerate(
        window_entropies(candidate[0], char_class.window), candidate.start()
    ):
        if entropy >= char_class.min_bits:
            span_start = (
                spans.pop().start if spans and start <= spans[-1].end else start
            )
            spans.append(Span(char_class.kind, span_start, start + char_class.window))
    return spans


def _redact_spans(text: str, spans: Sequence[Span], marker: str) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], marker]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
