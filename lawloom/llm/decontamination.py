"""Detect benchmark contamination in training data.

Spark computes BM25 term weights for all benchmark items. The inverted index is broadcast, so the corpus is never
shuffled. Each text is split into overlapping passages, and each passage is a query that retrieves all items scoring
above their threshold. A candidate item is leaked if enough of its question and answer appear near that passage.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lawloom.functions.columns import alias_columns
from lawloom.llm import arrays
from lawloom.llm.arrays import Ragged
from lawloom.llm.cluster import map_texts
from lawloom.llm.wand import BlockMaxIndex
from lawloom.operators.keyed import join_by_key
from lawloom.sources.scratch import materialize

_EVIDENCE_FIELDS = [
    ("bm25", float),
    ("question_overlap", float),
    ("answer_overlap", float),
    ("quoted_words", np.int64),
]


class LeakRules(NamedTuple):
    """Retrieval and verification settings. Words are alphanumeric tokens, compared in lowercase."""

    # Words per index term. Bigrams keep posting lists short; 1 gives unigram BM25.
    term_words: int = 2
    k1: float = 1.2
    b: float = 0.75
    # Passages start every passage_stride terms and overlap the next passage by passage_overlap terms.
    passage_stride: int = 96
    passage_overlap: int = 32
    # An item's threshold is its score against itself times min(threshold_share, threshold_terms / term count).
    threshold_share: float = 0.35
    threshold_terms: int = 8
    # A word is quoted if it is in a matching n-gram of this size, or if its entire question or answer matches.
    run_words: int = 4
    # An item is leaked if its question and answer both reach min_overlap, or min_quoted_words are quoted in total.
    min_overlap: float = 0.6
    min_quoted_words: int = 13
    # Shorter items are skipped because they would match by chance.
    min_item_words: int = 5


DEFAULT_RULES = LeakRules()


@dataclass(frozen=True)
class _Shard:
    """A subset of the benchmark items, indexed from 0, with their posting lists."""

    rules: LeakRules
    postings: BlockMaxIndex
    thresholds: np.ndarray
    item_ids: pa.Array
    words: Ragged
    question_words: np.ndarray

    def leaks(self, texts: pa.Array) -> pa.Array:
        words = arrays.words(texts, punctuation=False)
        best_matches: dict[tuple[int, int], tuple[float, float, float, int]] = {}
        for row, start, item, score in self._retrieved(
            arrays.hash_ngrams(words, self.rules.term_words)
        ):
            item_length = len(self.words.row(item))
            passage_length = self.rules.passage_stride + self.rules.passage_overlap
            context = words.row(row)[
                max(start - item_length, 0) : start + passage_length + item_length
            ]
            if overlaps := self._verified(item, context.tolist()):
                match = (score * self.thresholds[item], *overlaps)
                best_matches[row, item] = max(
                    best_matches.get((row, item), match),
                    match,
                    key=lambda leak: (leak[-1], leak),
                )

        keys = sorted(best_matches)
        rows, items = np.array(keys, np.int64).reshape(-1, 2).T
        evidence = np.array([best_matches[key] for key in keys], _EVIDENCE_FIELDS)
        fields = {"item_id": self.item_ids.take(items)} | {
            name: pa.array(evidence[name]) for name, _ in _EVIDENCE_FIELDS
        }
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields.values(), list(fields))
        )

    def _retrieved(self, terms: Ragged) -> Iterator[tuple[int, int, int, float]]:
        """Yield ``(row, passage start, item, score / threshold)`` for each candidate a passage retrieves."""
        positions, term_ids = self.postings.look_up(terms.values)
        text_positions = (
            positions
            - terms.offsets[np.searchsorted(terms.offsets, positions, "right") - 1]
        )
        stride = self.rules.passage_stride
        vocab_size = max(len(self.postings.terms), 1)
        keys = (positions - text_positions % stride) * vocab_size + term_ids
        in_overlap = (text_positions >= stride) & (
            text_positions % stride < self.rules.passage_overlap
        )
        queries = np.divmod(
            arrays.distinct(
                np.concatenate([keys, keys[in_overlap] - stride * vocab_size])
            ),
            vocab_size,
        )
        for start, item, score in self.postings.search(*queries):
            row = int(terms.offsets.searchsorted(start, "right")) - 1
            yield row, start - terms.offsets[row], item, score

    def _verified(
        self, item: int, context: list[int]
    ) -> tuple[float, float, int] | None:
        words = self.words.row(item).tolist()
        split = self.question_words[item]
        parts = words[:split], words[split:]
        counts = [quoted_words(part, context, self.rules.run_words) for part in parts]
        question_overlap, answer_overlap = (
            count / len(part) if part else 1.0
            for count, part in zip(counts, parts, strict=True)
        )
        is_leaked = (
            min(question_overlap, answer_overlap) >= self.rules.min_overlap
            or sum(counts) >= self.rules.min_quoted_words
        )
        return (question_overlap, answer_overlap, sum(counts)) if is_leaked else None


@dataclass(frozen=True)
class BenchmarkIndex:
    """Benchmark items and their BM25 postings as DataFrames, loaded in ``shard_count`` shards of bounded size."""

    rules: LeakRules
    items: DataFrame
    postings: DataFrame
    shard_count: int

    def searches(self, text_col: str) -> Iterator[Column]:
        """Broadcast each shard and yield a column expression that finds leaks of its items."""
        id_type = self.items.schema["item_id"].dataType.simpleString()
        evidence_ddl = "bm25: double, question_overlap: double, answer_overlap: double, quoted_words: bigint"
        for shard_id in range(self.shard_count):
            shard = self.items.sparkSession.sparkContext.broadcast(
                self._shard(shard_id)
            )
            yield map_texts(
                text_col,
                partial(_find_shard_leaks, shard),
                f"array<struct<item_id: {id_type}, {evidence_ddl}>>",
            )

    def _shard(self, shard_id: int) -> _Shard:
        in_shard = F.pmod(F.xxhash64("item"), F.lit(self.shard_count)) == shard_id
        items = self.items.filter(in_shard).drop("terms").toArrow().sort_by("item")
        postings = self.postings.filter(in_shard).toArrow()
        item_indices = np.searchsorted(
            np.asarray(items["item"]), np.asarray(postings["item"])
        )
        thresholds = np.zeros(len(items))
        thresholds[item_indices] = np.asarray(postings["threshold"])
        normalized_weights = np.asarray(postings["weight"]) / thresholds[item_indices]
        index = BlockMaxIndex(
            np.asarray(postings["term"]).view(np.uint64),
            item_indices,
            normalized_weights,
        )
        hashes, offsets = Ragged.from_arrow(items["words"])
        words = Ragged(hashes.view(np.uint64), offsets)
        question_words = np.asarray(items["question_words"])
        return _Shard(
            self.rules,
            index,
            thresholds,
            items["item_id"].combine_chunks(),
            words,
            question_words,
        )


def index_benchmark(
    items: DataFrame,
    rules: LeakRules = DEFAULT_RULES,
    *,
    id_col: str = "item_id",
    question_col: str = "text",
    answer_col: str | None = None,
    shard_words: int = 1_000_000,
) -> BenchmarkIndex:
    """Index benchmark items. Without ``answer_col``, the last third of an item's words is treated as its answer.

    Every row is an item, even if its id is null or duplicated. Null texts are treated as empty, and an empty question
    or answer has an overlap of 1. BM25 statistics cover all items, but only about ``shard_words`` words are
    broadcast at a time; each additional shard costs another pass over the corpus.
    """
    tokenize = partial(_extract_words_and_terms, term_words=rules.term_words)
    tokenize_col = partial(
        map_texts,
        function=tokenize,
        result_type="struct<words: array<bigint>, terms: array<bigint>>",
    )
    full_text = (
        F.concat_ws(" ", question_col, answer_col) if answer_col else question_col
    )
    question_length = (
        F.size(tokenize_col(question_col)["words"]) if answer_col else F.lit(None)
    )
    tokenized = items.select(
        *alias_columns(
            item_id=id_col, tokens=tokenize_col(full_text), given=question_length
        )
    )
    question_words = F.coalesce("given", F.ceil(F.size("tokens.words") * 2 / 3))
    numbered = tokenized.filter(
        F.size("tokens.words") >= max(rules.min_item_words, rules.term_words)
    ).select(
        "item_id",
        "tokens.*",
        *alias_columns(
            item=F.monotonically_increasing_id(), question_words=question_words
        ),
    )
    indexed = materialize(numbered)
    item_count, term_count = indexed.agg(F.count("*"), F.sum(F.size("terms"))).first()
    postings = _bm25_postings(
        indexed, item_count, term_count / item_count if item_count else 1.0, rules
    )
    shard_count = math.ceil((term_count or 1) / shard_words)
    return BenchmarkIndex(
        rules,
        indexed,
        postings if shard_count == 1 else materialize(postings),
        shard_count,
    )


def with_leaks(
    documents: DataFrame, index: BenchmarkIndex, *, text_col: str = "text"
) -> DataFrame:
    """Add a ``leaks`` array of the benchmark items found in each text, sorted by id. Null texts have no leaks.

    Each element holds the ``item_id``, plus ``bm25``, ``question_overlap``, ``answer_overlap`` and
    ``quoted_words`` from the passage that quotes the most words of that item.
    """
    leak_cols = index.searches(text_col)
    result = documents.withColumn("leaks", next(leak_cols))
    for leak_col in leak_cols:
        result = materialize(result).withColumn("leaks", F.concat("leaks", leak_col))
    return result.withColumn("leaks", F.sort_array("leaks"))


def drop_contaminated(
    documents: DataFrame, index: BenchmarkIndex, *, text_col: str = "text"
) -> DataFrame:
    """Drop rows in which :func:`with_leaks` finds a leak, leaving the rest unchanged."""
    for shard_id, leak_col in enumerate(index.searches(text_col)):
        documents = (materialize(documents) if shard_id else documents).filter(
            F.size(leak_col) == 0
        )
    return documents


def quoted_words(words: list[int], context: list[int], ngram_size: int) -> int:
    """Count the ``words`` covered by an n-gram that also occurs in ``context``, with n capped at ``len(words)``."""
    size = min(ngram_size, len(words))
    context_ngrams = set(_iter_ngrams(context, size))
    starts = [
        start
        for start, ngram in enumerate(_iter_ngrams(words, size))
        if ngram in context_ngrams
    ]
    return len({start + offset for start in starts for offset in range(size)})


def _iter_ngrams(words: list[int], size: int) -> Iterator[tuple[int, ...]]:
    return zip(*(words[offset:] for offset in range(size)), strict=False)


def _find_shard_leaks(shard: Broadcast, texts: pa.Array) -> pa.Array:
    return shard.value.leaks(texts)


def _extract_words_and_terms(texts: pa.Array, term_words: int) -> pa.Array:
    words = arrays.words(texts, punctuation=False)
    terms = arrays.hash_ngrams(words, term_words)
    return pa.StructArray.from_arrays(
        [words.to_arrow(), terms.to_arrow()], ["words", "terms"]
    )


def _bm25_postings(
    items: DataFrame, item_count: int, mean_length: float, rules: LeakRules
) -> DataFrame:
    """Compute the BM25 ``weight`` of each ``item`` and ``term`` pair, along with the item's ``threshold``."""
    occurrences = items.select(
        "item", *alias_columns(length=F.size("terms"), term=F.explode("terms"))
    )
    term_frequencies = occurrences.groupBy("item", "length", "term").agg(
        F.count("*").alias("frequency")
    )
    doc_frequencies = term_frequencies.groupBy("term").agg(
        F.count("*").alias("holders")
    )

    tf, length = F.col("frequency"), F.col("length")
    idf = F.log1p((item_count - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    length_norm = rules.k1 * (1 - rules.b + rules.b * length / mean_length)
    weight = idf * tf * (rules.k1 + 1) / (tf + length_norm)
    threshold_ratio = F.least(
        F.lit(rules.threshold_share), rules.threshold_terms / length
    )
    threshold = threshold_ratio * F.sum(weight).over(Window.partitionBy("item"))
    term_stats = join_by_key(term_frequencies, doc_frequencies, ["term"])
    return term_stats.select(
        "item", "term", *alias_columns(weight=weight, threshold=threshold)
    )
