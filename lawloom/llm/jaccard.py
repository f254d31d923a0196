"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH.

1. One pass computes a fingerprint of each text's n-gram set and a hash per band. Exact duplicates become one row.
2. A shuffle on the band hashes finds buckets that contain multiple documents.
3. Colliding documents are placed in the same block where size allows. Each text is then sent once to every block
   it shares a bucket with, rather than once per band or per pair.
4. Candidates are verified on their full n-gram sets, and the resulting links are merged into clusters.

A large group of near-duplicates would replicate every text to each of its many blocks. Its texts are therefore first
compared with the group's centre, and those that provably form a clique are compared only with texts outside it.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lawloom.functions.columns import alias_columns
from lawloom.llm import arrays, cliques, linkage
from lawloom.llm.arrays import Ragged
from lawloom.llm.cluster import sanitize_utf8, broadcast_if_small, map_texts
from lawloom.operators.keyed import join_by_key
from lawloom.sources.scratch import materialize, materialize_counting

# Split a large group into small blocks until it has enough tiles for parallelism, and beyond that into the largest
# blocks that fit in a task.
SMALL_BLOCK_ROWS = 128
SMALL_BLOCKS = 32
MAX_BLOCK_NGRAMS = 500_000
# Clique detection costs two extra passes over the colliding texts, so it only pays off from this many blocks per group.
CROWD_BLOCKS = 32
_COLUMNS_PER_BATCH = 2048


class Banding(NamedTuple):
    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Choose the most rows per band (fewest false positives) that reach ``recall`` within ``max_hashes``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        for rows in range(max_hashes, 0, -1):
            bands = (
                1
                if threshold == 1
                else math.log1p(-recall) / math.log1p(-max(threshold**rows, 1e-300))
            )
            if math.ceil(bands) * rows <= max_hashes:
                return cls(math.ceil(bands), rows)
        raise ValueError(
            f"A recall of {recall} at {threshold} needs more than {max_hashes} hashes"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity collide in at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands


class SimilarityConfig(NamedTuple):
    """Similarity join settings. Pairs at or above ``threshold`` are linked with probability at least ``recall``."""

    ngram_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 128


DEFAULT_SIMILARITY = SimilarityConfig()


def jaccard_join(
    documents: DataFrame,
    config: SimilarityConfig = DEFAULT_SIMILARITY,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``n_links``, ``class_id`` (the connected component's minimum id) and ``kept`` per integer id.

    Texts are lowercased and split on whitespace. A text shorter than an n-gram is treated as a single n-gram,
    and a text with no words has no links. Duplicate ids are reduced to the text with the lowest hash.
    Null ids are dropped.
    """
    sketches = _sketch_documents(documents, id_col, text_col, config)[0]
    clusters = _cluster_documents(documents, sketches, id_col, text_col, config)
    return clusters.withColumn(
        "kept", F.col("id") == F.col("class_id")
    ).withColumnRenamed("id", id_col)


def drop_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = DEFAULT_SIMILARITY,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one minimum-id row per :func:`jaccard_join` cluster, plus all rows with a null id, unchanged."""
    sketches, duplicate_id_count = _sketch_documents(
        documents, id_col, text_col, config
    )
    near_duplicates = _cluster_documents(
        documents, sketches, id_col, text_col, config
    ).filter(F.col("id") != F.col("class_id"))
    retained_docs = _join_on_ids(
        documents, id_col, broadcast_if_small(near_duplicates.select("id")), "left_anti"
    )
    if not duplicate_id_count:
        return retained_docs
    duplicate_ids = broadcast_if_small(sketches.filter("repeated").select("id"))
    duplicate_rows = _join_on_ids(
        retained_docs, id_col, duplicate_ids, "left_semi"
    ).select(F.struct("*").alias("row"))
    deduplicated = duplicate_rows.groupBy(F.col("row")[id_col]).agg(
        F.min_by("row", F.xxhash64(F.col("row")[text_col])).alias("row")
    )
    return _join_on_ids(retained_docs, id_col, duplicate_ids, "left_anti").union(
        deduplicated.select("row.*")
    )


def ngram_sets(texts: pa.Array, ngram_words: int) -> list[np.ndarray]:
    """Return the distinct n-grams of each text as sorted 64-bit hashes."""
    words = arrays.words(texts)
    ngrams = arrays.hash_ngrams(words, ngram_words)
    return [
        (
            np.array([xxhash.xxh3_64_intdigest(words.row(row))], np.uint64)
            if 0 < word_count < ngram_words
            else arrays.distinct(ngrams.row(row))
        )
        for row, word_count in enumerate(words.lengths().tolist())
    ]


def _join_on_ids(
    documents: DataFrame, id_col: str, ids: DataFrame, how: str
) -> DataFrame:
    return documents.join(ids, documents[id_col] == ids["id"], how)


def _select_texts(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    texts = documents.select(
        *alias_columns(id=F.col(id_col).cast("long"), text=sanitize_utf8(text_col))
    )
    return texts.filter(F.col("id").isNotNull())


def _sketch_documents(
    documents: DataFrame, id_col: str, text_col: str, config: SimilarityConfig
) -> tuple[DataFrame, int]:
    """Return one MinHash sketch per id and the number of duplicated ids."""
    banding = Banding.for_recall(config.threshold, config.recall, config.max_hashes)
    sketch = map_texts(
        "text",
        partial(_compute_sketches, ngram_words=config.ngram_words, banding=banding),
        "struct<fingerprint: binary, size: bigint, buckets: array<bigint>>",
    )
    rows = _select_texts(documents, id_col, text_col).select(
        "id", *alias_columns(digest=F.xxhash64("text"), sketch=sketch)
    )
    deduplicated = rows.groupBy("id").agg(
        *alias_columns(sketch=F.min_by("sketch", "digest"), repeated=F.count("*") > 1)
    )
    return materialize_counting(
        deduplicated.select("id", "repeated", "sketch.*"), F.col("repeated")
    )


def _compute_sketches(texts: pa.Array, ngram_words: int, banding: Banding) -> pa.Array:
    sets = ngram_sets(texts, ngram_words)
    sizes = np.array([len(ngrams) for ngrams in sets], np.int64)
    hashes = np.concatenate(sets).astype(np.uint32)
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]

    # The hashes are already uniform, so multiplying by an odd number is a sufficient permutation.
    multipliers = (
        np.random.default_rng(0).integers(
            1 << 32, size=banding.bands * banding.rows, dtype=np.uint32
        )
        | 1
    )
    minhashes = np.stack(
        [np.minimum.reduceat(hashes * multiplier, starts) for multiplier in multipliers]
    )
    buckets = arrays.mix64(np.arange(1, banding.bands + 1, dtype=np.uint64))[:, None]
    for row in minhashes.reshape(banding.rows, banding.bands, len(starts)):
        buckets = arrays.mix64(buckets + row)

    fingerprints = pa.array(
        [xxhash.xxh3_128_digest(ngrams) if len(ngrams) else None for ngrams in sets],
        pa.binary(),
    )
    bucket_lists = Ragged.of_lengths(
        buckets.T.ravel(), np.where(sizes > 0, banding.bands, 0)
    ).to_arrow()
    return pa.StructArray.from_arrays(
        [fingerprints, pa.array(sizes), bucket_lists],
        ["fingerprint", "size", "buckets"],
    )


def _cluster_documents(
    documents: DataFrame,
    sketches: DataFrame,
    id_col: str,
    text_col: str,
    config: SimilarityConfig,
) -> DataFrame:
    groups = _assign_home_groups(
        _find_bucket_collisions(
            linkage.select_representatives(sketches, "size", "buckets")
        )
    )
    in_large_group = F.col("parts") >= CROWD_BLOCKS
    blocks, large_group_doc_count = materialize_counting(
        _blocks(groups.withColumn("clique", F.lit(None).cast("long"))), in_large_group
    )
    candidates = _select_texts(documents, id_col, text_col).join(
        broadcast_if_small(blocks.select("id")), "id", "left_semi"
    )
    texts = candidates.groupBy("id").agg(
        F.min_by("text", F.xxhash64("text")).alias("text")
    )
    if large_group_doc_count:
        texts = materialize(texts)
        large_groups = (
            blocks.filter(in_large_group)
            .select("id", "home", "part", "parts")
            .join(texts, "id")
        )
        to_ngram_sets = partial(_block_ngram_sets, ngram_words=config.ngram_words)
        clique_members = materialize(
            cliques.find_clique_members(large_groups, to_ngram_sets, config.threshold)
        )
        blocks = materialize(_blocks(groups.join(clique_members, "id", "left")))
    tiles = join_by_key(_visits(blocks), texts, ["id"], "inner").select(
        "*", *linkage.tile_key()
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _verified(tile, config)

    tile_links = tiles.groupBy("low_block", "high_block").applyInArrow(
        verify_tile, linkage.TILE_LINKS_SCHEMA
    )
    return linkage.assign_clusters(
        sketches,
        (
            tile_links.unionByName(cliques.build_clique_links(blocks))
            if large_group_doc_count
            else tile_links
        ),
    )


def _find_bucket_collisions(sketches: DataFrame) -> DataFrame:
    """Return one row per document and shared bucket, with the bucket's minimum id as ``least``."""
    banded = sketches.select(
        "id", "copies", "size", F.explode("buckets").alias("bucket")
    )
    buckets = banded.groupBy("bucket").agg(
        *alias_columns(least=F.min("id"), documents=F.count("*"))
    )
    return materialize(
        banded.join(
            broadcast_if_small(buckets.filter("documents > 1").drop("documents")),
            "bucket",
        )
    )


def _assign_home_groups(collisions: DataFrame) -> DataFrame:
    """Assign each colliding document a group id (``home``) and collect its shared ``buckets``.

    Any assignment yields the same candidates. Grouping by the minimum id within two hops co-locates most candidate
    pairs and, unlike connected components, prevents long chains from merging into one group.
    """
    one_hop = collisions.withColumn(
        "home", F.min("least").over(Window.partitionBy("id"))
    )
    two_hop = join_by_key(
        collisions,
        one_hop.groupBy("bucket").agg(F.min("home").alias("home")),
        ["bucket"],
    )
    groups = two_hop.groupBy("id", "copies", "size").agg(
        *alias_columns(home=F.min("home"), buckets=F.collect_list("bucket"))
    )
    return materialize(groups)


def _blocks(groups: DataFrame) -> DataFrame:
    """Salt each group's clique and non-clique documents separately into ``parts``, with one ``block`` per ``part``."""
    group_keys = ["home", "clique"]
    min_blocks = F.least(F.count("*") / SMALL_BLOCK_ROWS, F.lit(SMALL_BLOCKS))
    block_count = F.ceil(
        F.greatest(
            min_blocks,
            F.count("*") / linkage.MAX_BLOCK_ROWS,
            F.sum("size") / MAX_BLOCK_NGRAMS,
        )
    )
    with_block_count = join_by_key(
        groups, groups.groupBy(*group_keys).agg(block_count.alias("parts")), group_keys
    )
    salted = with_block_count.withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    return salted.withColumn("block", F.xxhash64("home", F.isnull("clique"), "part"))


def _visits(blocks: DataFrame) -> DataFrame:
    """Pair each document with every block, including its own, that has a colliding document outside its clique.

    Blocks are paired first, so a hot bucket costs one row per block pair rather than per document and block.
    Before that, blocks are joined to whole cliques, which avoids joining blocks of the same clique to each other.
    """
    exploded = blocks.select("clique", "block", F.explode("buckets").alias("bucket"))
    bucket_counts = exploded.groupBy("bucket", "clique", "block").count()
    other_blocks = bucket_counts.select(
        "bucket", *alias_columns(other_clique="clique", other_block="block")
    )
    block_clique_pairs = bucket_counts.join(
        other_blocks.drop("other_block").distinct(), "bucket"
    )
    cross_clique_pairs = block_clique_pairs.filter(
        "clique IS NULL OR clique IS DISTINCT FROM other_clique"
    )
    block_pairs = join_by_key(
        cross_clique_pairs, other_blocks, ["bucket", "other_clique"], "inner"
    )
    tiles = block_pairs.filter("block != other_block OR count > 1").groupBy(
        "block", "other_block"
    )
    candidates = blocks.join(
        tiles.agg(F.collect_list("bucket").alias("shared")), "block"
    )
    return candidates.filter(F.arrays_overlap("buckets", "shared")).select(
        "id", "copies", "block", "other_block"
    )


def _block_ngram_sets(texts: pa.ChunkedArray, ngram_words: int) -> list[np.ndarray]:
    return [
        ngrams
        for chunk in arrays.iter_chunks(texts.combine_chunks())
        for ngrams in ngram_sets(chunk, ngram_words)
    ]


def _verified(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    sets = _block_ngram_sets(tile["text"], config.ngram_words)
    sizes = np.array([len(ngrams) for ngrams in sets])
    left, right, pair_mask = linkage.split_tile(tile)
    intersections = _intersection_sizes(
        Ragged.of_lengths(np.concatenate(sets), sizes), left, right
    )
    src, dst = np.nonzero(
        pair_mask
        & (
            intersections / (sizes[left, None] + sizes[right] - intersections)
            >= config.threshold
        )
    )
    return linkage.summarize_tile_links(tile, left[src], right[dst])


def _intersection_sizes(
    sets: Ragged, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices with one column per shared n-gram."""
    order = np.argsort(sets.values)
    is_run_start = arrays.run_start_mask(sets.values[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    rows = sets.row_numbers()[order[is_shared]]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    width = int(columns[-1]) + 1 if len(columns) else 0

    intersections = np.zeros((len(left), len(right)))
    for start in range(0, width, _COLUMNS_PER_BATCH):
        batch = slice(*np.searchsorted(columns, [start, start + _COLUMNS_PER_BATCH]))
        incidence = np.zeros(
            (len(sets.offsets) - 1, min(_COLUMNS_PER_BATCH, width - start)), np.float32
        )
        incidence[rows[batch], columns[batch] - start] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections
