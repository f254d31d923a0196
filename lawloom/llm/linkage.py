"""Shared helpers for similarity joins: exact deduplication, bounded-size tiles and clustering.

Rows with equal fingerprints are exact duplicates (``copies``), represented by their minimum id. Candidates are
compared in *tiles*, each holding the rows of one or two blocks. Instead of pairs, a tile emits each row's link count
and the minimum id of its connected component within the tile, which keeps the output small for dense groups.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lawloom.functions.columns import alias_columns, or_default
from lawloom.operators.graph import connected_components
from lawloom.operators.keyed import join_by_key
from lawloom.sources.scratch import materialize, materialize_counting

MAX_BLOCK_ROWS = 1024
TILE_LINKS_SCHEMA = "id bigint, links bigint, root bigint"


def select_representatives(members: DataFrame, *shared_cols: str) -> DataFrame:
    """Deduplicate by non-null ``fingerprint``, returning the minimum ``id``, ``copies`` count and ``shared_cols``."""
    grouped = members.filter(F.col("fingerprint").isNotNull()).groupBy("fingerprint")
    return grouped.agg(
        *alias_columns(
            id=F.min("id"),
            copies=F.count("*"),
            **{name: F.first(name) for name in shared_cols}
        )
    )


def tile_key() -> list[Column]:
    """Return the order-independent key columns of the tile that compares ``block`` with ``other_block``."""
    return alias_columns(
        low_block=F.least("block", "other_block"),
        high_block=F.greatest("block", "other_block"),
    )


def split_tile(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks and a mask that selects each pair exactly once."""
    blocks = np.asarray(tile["block"])
    low = tile["low_block"][0].as_py()
    high = tile["high_block"][0].as_py()
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    return (
        left,
        right,
        (
            left[:, None] < right
            if low == high
            else np.ones((len(left), len(right)), bool)
        ),
    )


def summarize_tile_links(tile: pa.Table, src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Aggregate the links between row indices ``src`` and ``dst`` into one row per linked id."""
    ids = np.asarray(tile["id"])
    copies = np.asarray(tile["copies"])
    nodes = np.concatenate([src, dst])
    neighbours = np.concatenate([dst, src])
    link_counts = np.zeros(len(ids), np.int64)
    np.add.at(link_counts, nodes, copies[neighbours])

    parents = np.arange(len(ids))
    while (parents[src] != parents[dst]).any():
        np.minimum.at(parents, parents[nodes], parents[neighbours])
        while (parents[parents] != parents).any():
            parents = parents[parents]
    roots = ids.copy()
    np.minimum.at(roots, parents, ids)
    return pa.table(
        {
            "id": ids[link_counts > 0],
            "links": link_counts[link_counts > 0],
            "root": roots[parents][link_counts > 0],
        }
    )


def assign_clusters(members: DataFrame, found: DataFrame) -> DataFrame:
    """Return ``n_links`` and ``class_id`` (the connected component's minimum id) for each member ``id``.

    ``found`` holds the representatives' link summaries from all tiles. Each pair must be counted in at most one tile.
    """
    found = materialize(found)
    linked = found.groupBy("id").agg(
        *alias_columns(links=F.sum("links"), anchor=F.min("root"))
    )
    conflicting_roots = found.join(linked.select("id", "anchor"), "id").filter(
        F.col("root") != F.col("anchor")
    )
    cross_tile_edges, edge_count = materialize_counting(
        conflicting_roots.select("root", "anchor")
    )
    if edge_count:
        components = connected_components(
            cross_tile_edges, "root", "anchor"
        ).withColumnRenamed("node", "anchor")
        linked = join_by_key(linked, components, ["anchor"]).withColumn(
            "anchor", F.coalesce("component", "anchor")
        )

    clusters = select_representatives(members).join(linked, "id", "left")
    clusters = clusters.select(
        "fingerprint",
        *alias_columns(
            n_links=F.col("copies") - 1 + or_default("links", 0),
            class_id=F.coalesce("anchor", "id"),
        )
    )
    assignments = join_by_key(
        members.select("id", "fingerprint"),
        clusters.filter("n_links > 0"),
        ["fingerprint"],
    )
    return assignments.select(
        "id",
        *alias_columns(
            n_links=or_default("n_links", 0), class_id=F.coalesce("class_id", "id")
        )
    )
