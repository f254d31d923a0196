"""URL filtering with host and path rules, falling back to logistic regression when no rule matches.

Parsing, matching, hashing and scoring are column expressions, so they run in one JVM pass without a shuffle.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lawloom.functions.columns import ColumnLike, as_column, alias_columns, or_default
from lawloom.functions.nested import build_struct
from lawloom.functions.text import ascii_lower
from lawloom.llm.fitting import SparseFeatures, fit_logistic

NGRAM_SIZES = (3, 4, 5)
_NUM_BUCKETS = 1 << 14
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """An allow or block rule matching a lowercase ``host``, including its subdomains, and a ``path`` prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression model with one weight per n-gram hash bucket. The number of buckets is fixed."""

    weights: Sequence[float]
    intercept: float

    def block_probability(self, host: Column, path: Column) -> Column:
        weights = F.from_json(F.lit(json.dumps(self.weights)), "array<double>")
        logit = F.aggregate(
            ngram_buckets(host, path),
            build_struct(total=F.lit(0.0), count=F.lit(0)),
            lambda acc, bucket: build_struct(
                total=acc["total"] + F.get(weights, bucket), count=acc["count"] + 1
            ),
            lambda acc: acc["total"] / F.sqrt(F.greatest(acc["count"], F.lit(1)))
            + self.intercept,
        )
        return 1 / (1 + F.exp(-logit))


def extract_host_and_path(url: ColumnLike) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path, without query or fragment, after the first '://'.

    Both are empty if the URL is null or has no '://'. Any port or user name remains part of the host.
    """
    host, path = (
        F.regexp_extract(or_default(url, ""), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return ascii_lower(host), path


def match_longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the longest match's ``rule`` (host and path) and ``verdict``, or null. Rule order breaks ties."""
    matches = (
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            build_struct(
                rule=F.lit(rule.host + rule.path), verdict=F.lit(rule.verdict)
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    )
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def ngram_buckets(host: Column, path: Column) -> Column:
    """Return the hash bucket of every character n-gram in the host and path, using a different salt for each part."""

    def hash_ngrams(part: Column, salt: str) -> Column:
        # A lookahead finds overlapping n-grams in one pass; a substring per position would be quadratic.
        padded = F.concat(F.lit("^"), part, F.lit("$"))
        ngrams = F.concat(
            *(
                F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{n}}}))."))
                for n in NGRAM_SIZES
            )
        )
        return F.transform(
            ngrams,
            lambda ngram: F.pmod(F.hash(F.lit(salt), ngram), F.lit(_NUM_BUCKETS)),
        )

    return F.concat(hash_ngrams(host, "host"), hash_ngrams(path, "path"))


def label_by_rules(
    urls: DataFrame, rules: Sequence[Rule], *, url_col: str = "url"
) -> DataFrame:
    """Build a training set with ``url`` and ``blocked`` columns from the URLs that match a rule."""
    verdict = match_longest_rule(*extract_host_and_path(url_col), rules)["verdict"]
    return urls.select(*alias_columns(url=url_col, blocked=verdict == "block")).filter(
        F.col("blocked").isNotNull()
    )


def train_url_model(
    labelled_urls: DataFrame,
    *,
    url_col: str = "url",
    label_col: str = "blocked",
    max_rows: int = 4_000,
    penalty: float = 0.1,
) -> UrlModel:
    """Fit the model on at most ``max_rows`` distinct labelled URLs, sampled by hash. True or non-zero means block.

    Null labels are ignored. With no labels, every URL gets a probability of 0.5.
    """
    examples = labelled_urls.select(
        *alias_columns(url=url_col, blocked=as_column(label_col).cast("boolean"))
    )
    distinct_examples = examples.filter(F.col("blocked").isNotNull()).distinct()
    sample = distinct_examples.orderBy(F.xxhash64("url"), "url", "blocked").limit(
        max_rows
    )
    collected = sample.select(
        ngram_buckets(*extract_host_and_path("url")).alias("buckets"), "blocked"
    ).collect()

    lengths = np.array([len(row.buckets) for row in collected], np.intp)
    rows = np.repeat(np.arange(len(collected)), lengths)
    columns = np.fromiter(
        (bucket for row in collected for bucket in row.buckets), np.intp
    )
    features = SparseFeatures(len(collected), rows, columns, 1 / np.sqrt(lengths[rows]))
    weights, intercept = fit_logistic(
        features,
        np.array([row.blocked for row in collected], float),
        _NUM_BUCKETS,
        penalty,
    )
    return UrlModel(weights.round(4).tolist(), intercept)


def with_url_verdicts(
    urls: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    *,
    url_col: str = "url",
    block_threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``block_probability``, ``rule`` (null if none matches) and ``verdict`` to every row.

    A matching rule takes precedence. Otherwise the verdict is 'block' if the probability exceeds ``block_threshold``
    and 'allow' if not. A null or malformed URL has no n-grams, so it is scored by the intercept alone.
    """
    parsed = urls.withColumns(
        dict(zip(("host", "path"), extract_host_and_path(url_col), strict=True))
    )
    host, path = F.col("host"), F.col("path")
    scored = parsed.withColumns(
        {
            "block_probability": model.block_probability(host, path),
            "rule": match_longest_rule(host, path, rules),
        }
    )
    model_verdict = F.when(
        F.col("block_probability") > block_threshold, "block"
    ).otherwise("allow")
    return scored.withColumns(
        {
            "rule": F.col("rule.rule"),
            "verdict": F.coalesce("rule.verdict", model_verdict),
        }
    )
