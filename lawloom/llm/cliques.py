"""Detection of near-duplicate cliques without pairwise comparisons.

The *centroid* of a group of texts is the set of n-grams found in most texts of its first block. If two texts lack
``m1`` and ``m2`` of the centroid's ``c`` n-grams and have ``e1`` and ``e2`` extra ones, their intersection has at
least ``c - m1 - m2`` n-grams and their union at most ``c + e1 + e2``. So all texts with
``m + t * e < (1 - t) * c / 2`` have pairwise Jaccard similarity of at least ``t`` and form the group's *clique*.
The bound holds for any centroid; a poor one only yields a smaller clique.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lawloom.functions.columns import alias_columns
from lawloom.llm import arrays
from lawloom.operators.keyed import join_by_key
from lawloom.sources.scratch import materialize

NgramSets = Callable[[pa.ChunkedArray], list[np.ndarray]]


def find_clique_members(
    groups: DataFrame, to_ngram_sets: NgramSets, threshold: float
) -> DataFrame:
    """Return the ``id`` of every clique member, with its group's ``home`` as the ``clique`` id.

    ``groups`` has columns ``id``, ``text``, ``home`` (group key), ``part`` (block index) and ``parts`` (block count).
    """

    def compute_centroid(block: pa.Table) -> pa.Table:
        ngrams, doc_freqs = arrays.value_counts(
            np.concatenate(to_ngram_sets(block["text"]))
        )
        centroid = pa.array([ngrams[2 * doc_freqs > len(block)].tobytes()], pa.binary())
        return block.select(["home", "parts"])[:1].append_column("centre", centroid)

    def filter_members(block: pa.Table, centroid_table: pa.Table) -> pa.Table:
        centroid = np.frombuffer(
            b"".join(centroid_table["centre"].to_pylist()), np.uint64
        )
        is_member = [
            is_clique_member(ngrams, centroid, threshold)
            for ngrams in to_ngram_sets(block["text"])
        ]
        return pa.table({"id": block["id"], "clique": block["home"]}).filter(
            pa.array(is_member, pa.bool_())
        )

    centroids = (
        groups.filter("part = 0")
        .groupBy("home")
        .applyInArrow(compute_centroid, "home long, parts long, centre binary")
    )
    block_index = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    block_centroids = (
        materialize(centroids)
        .select("home", block_index, "centre")
        .groupBy("home", "part")
    )
    return (
        groups.groupBy("home", "part")
        .cogroup(block_centroids)
        .applyInArrow(filter_members, "id long, clique long")
    )


def is_clique_member(
    ngrams: np.ndarray, centroid: np.ndarray, threshold: float
) -> bool:
    """Check whether a set of distinct n-grams is in the clique of ``centroid``, which must be sorted ascending."""
    if not len(centroid):
        return False
    shared = np.count_nonzero(
        centroid.take(np.searchsorted(centroid, ngrams), mode="clip") == ngrams
    )
    missing = len(centroid) - shared
    extra = len(ngrams) - shared
    return bool(missing + threshold * extra < (1 - threshold) * len(centroid) / 2)


def build_clique_links(members: DataFrame) -> DataFrame:
    """Count each ``id``'s links within its non-null ``clique`` from ``copies``, matching a tile's output format."""
    members = members.filter(F.col("clique").isNotNull())
    totals = members.groupBy("clique").agg(
        *alias_columns(total=F.sum("copies"), root=F.min("id"))
    )
    links = alias_columns(links=F.col("total") - F.col("copies"))
    return join_by_key(members, totals, ["clique"]).select("id", *links, "root")
