"""Cluster near-duplicate embeddings by cosine similarity, using LSH collision counting.

As in query-aware LSH (Huang et al., 2015), unit vectors are mapped through many random projections. In each one, a
vector collides with those inside a window centred on it. Exact cosine similarity is computed only for pairs that
reach a minimum collision count, which is derived from the target recall.

A window holds a fixed fraction of all vectors, so counting over a whole table would be quadratic. Vectors are
therefore partitioned into cells of bounded size by random hyperplane hashing, and collisions are counted per
cell. Enough hash tables (``deals``) are used that similar pairs share a cell often enough to meet the target recall.
"""

import math
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lawloom.functions.columns import alias_columns, or_default
from lawloom.functions.nested import build_struct
from lawloom.llm import arrays, linkage
from lawloom.llm.cluster import broadcast_if_small, ship_library
from lawloom.sources.scratch import materialize, materialize_counting

# Half-width of the collision window, in standard deviations of the projected distance of a pair at the threshold.
_WINDOW_DEVIATIONS = 2.0


@dataclass(frozen=True)
class Calibration:
    """LSH parameters. Candidates share a cell in one of ``deals`` hash tables and reach ``min_collisions``."""

    threshold: float
    projections: int
    half_window: float
    min_collisions: int
    sign_bits: int
    deals: int

    @classmethod
    def for_recall(
        cls, threshold: float, recall: float, projections: int, cell_count: float
    ) -> "Calibration":
        """Split the false negative budget at the threshold evenly between collision counting and partitioning."""
        if not (0 < threshold < 1 and 0 < recall < 1):
            raise ValueError("The threshold and the recall must lie between 0 and 1")
        miss_budget = (1 - recall) / 2
        p_hit = math.erf(_WINDOW_DEVIATIONS / math.sqrt(2))
        pmf = (
            math.comb(projections, k) * p_hit**k * (1 - p_hit) ** (projections - k)
            for k in range(projections)
        )
        min_collisions = sum(cdf <= miss_budget for cdf in accumulate(pmf))

        sign_bits = math.ceil(math.log2(max(cell_count, 1)))
        p_same_cell = (1 - math.acos(threshold) / math.pi) ** sign_bits
        table_count = (
            math.ceil(math.log(miss_budget) / math.log1p(-p_same_cell))
            if sign_bits
            else 1
        )
        half_window = _WINDOW_DEVIATIONS * math.sqrt(2 - 2 * threshold)
        return cls(
            threshold, projections, half_window, min_collisions, sign_bits, table_count
        )


def cluster_embeddings(
    embeddings: DataFrame,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    threshold: float = 0.95,
    recall: float = 0.999,
    projections: int = 32,
    cell_rows: int = 512,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` (the connected component's minimum id) and ``kept`` per integer id.

    Pairs with a double-precision cosine similarity below ``threshold`` are never linked. A pair at the threshold is
    found with probability ``recall``, more similar pairs with higher probability, and identical vectors always.
    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links, and vectors of
    different dimensions never match. Duplicate ids are reduced to their minimum vector. Null ids are dropped.
    """
    ship_library(embeddings.sparkSession)
    members, valid_count = materialize_counting(
        _fingerprint_embeddings(embeddings, id_col, vector_col),
        F.isnotnull("fingerprint"),
    )
    params = Calibration.for_recall(
        threshold, recall, projections, valid_count / cell_rows
    )

    @F.arrow_udf("array<bigint>")
    def assign_cells(vectors: pa.Array) -> pa.Array:
        return _assign_lsh_cells(vectors, params)

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _verified(tile, params)

    representatives = linkage.select_representatives(members, "vector").drop(
        "fingerprint"
    )
    with_cells = materialize(
        representatives.withColumn("cells", assign_cells("vector"))
    )
    tiles = _assign_tiles(
        with_cells.select("*", F.posexplode("cells").alias("deal", "cell"))
    )
    tile_links = tiles.groupBy("deal", "cell", "low_block", "high_block").applyInArrow(
        verify_tile, linkage.TILE_LINKS_SCHEMA
    )
    return linkage.assign_clusters(members, tile_links).select(
        F.col("id").alias(id_col),
        "n_links",
        *alias_columns(component_id="class_id", kept=F.col("id") == F.col("class_id")),
    )


def count_collisions(
    queries: np.ndarray, points: np.ndarray, half_window: float
) -> np.ndarray:
    """Count the projections in which each point falls inside each query's window, for at most 32,767 points.

    Both arrays have one row per projection. A window is a range of ranks in the sorted projection.
    """
    counts = np.zeros(
        (queries.shape[1], points.shape[1]), np.min_scalar_type(len(points))
    )
    ranks = np.empty(points.shape[1], np.uint16)
    for centres, projection in zip(queries, points, strict=True):
        order = np.argsort(projection)
        ranks[order] = np.arange(len(order))
        starts = np.searchsorted(
            projection[order], centres - half_window, "left"
        ).astype(np.uint16)
        ends = np.searchsorted(
            projection[order], centres + half_window, "right"
        ).astype(np.uint16)
        # Unsigned subtraction wraps ranks before the window to large values, so one comparison checks both bounds.
        counts += (ranks - starts[:, None] < (ends - starts)[:, None]).view(np.uint8)
    return counts


def _fingerprint_embeddings(
    embeddings: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    """Deduplicate to one ``vector`` per ``id`` and add a 128-bit ``fingerprint`` for finite, non-zero vectors."""
    rows = embeddings.select(
        *alias_columns(id=F.col(id_col).cast("long"), vector=vector_col)
    ).filter(F.isnotnull("id"))
    has_invalid_value = F.exists(
        "vector", lambda x: x.isNull() | ~(F.abs(x) < math.inf)
    )
    is_valid = ~has_invalid_value & F.exists("vector", lambda x: x != 0)
    fingerprint = build_struct(
        high=F.xxhash64("vector"), low=F.xxhash64(F.size("vector"), "vector")
    )
    deduplicated = rows.groupBy("id").agg(F.min("vector").alias("vector"))
    return deduplicated.withColumn("fingerprint", F.when(is_valid, fingerprint))


def _assign_tiles(assignments: DataFrame) -> DataFrame:
    """Salt oversized cells into blocks and replicate each row to every tile (block pair) that includes its block."""
    block_counts = assignments.groupBy("deal", "cell").agg(
        F.ceil(F.count("*") / linkage.MAX_BLOCK_ROWS).alias("blocks")
    )
    salted = assignments.join(
        broadcast_if_small(block_counts.filter("blocks > 1")), ["deal", "cell"], "left"
    )
    block_count = or_default("blocks", 1)
    block_cols = alias_columns(
        block=F.pmod(F.xxhash64("id"), block_count),
        other_block=F.explode(F.sequence(F.lit(0), block_count - 1)),
    )
    return salted.select(*assignments.columns, *block_cols).select(
        *assignments.columns, "block", *linkage.tile_key()
    )


@lru_cache(maxsize=16)
def _random_projections(count: int, dimensions: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, dimensions]).standard_normal(
        (count, dimensions)
    )


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors, scaling each by a power of two (which is exact) so squaring cannot overflow."""
    matrix = np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _assign_lsh_cells(vectors: pa.Array, params: Calibration) -> pa.Array:
    """Compute each vector's cell per hash table: its dimension followed by that table's projection sign bits."""
    dims = np.asarray(pc.list_value_length(vectors), np.int64)
    cells = np.empty((len(vectors), params.deals), np.int64)
    for dim in arrays.distinct(dims).tolist():
        matrix = _to_scaled_matrix(vectors.filter(dims == dim))
        codes = np.full((len(matrix), params.deals), dim)
        for hyperplanes in _random_projections(
            params.sign_bits * params.deals, dim, seed=1
        ).reshape(params.sign_bits, params.deals, dim):
            codes = codes << 1 | (matrix @ hyperplanes.T > 0)
        cells[dims == dim] = codes
    return arrays.Ragged(
        cells.ravel(), np.arange(len(vectors) + 1) * params.deals
    ).to_arrow()


def _verified(tile: pa.Table, params: Calibration) -> pa.Table:
    vectors = _to_scaled_matrix(tile["vector"])
    norms = np.linalg.norm(vectors, axis=1)
    projected = (
        _random_projections(params.projections, vectors.shape[1], seed=2)
        @ vectors.T
        / norms
    )
    left, right, pair_mask = linkage.split_tile(tile)
    pair_mask &= (
        count_collisions(projected[:, left], projected[:, right], params.half_window)
        >= params.min_collisions
    )
    src, dst = (
        side[indices]
        for side, indices in zip((left, right), np.nonzero(pair_mask), strict=True)
    )

    # Avoid double counting by keeping a pair only in the first hash table where it shares a cell.
    cells = np.asarray(pc.list_flatten(tile["cells"])).reshape(len(tile), -1)
    for earlier_cells in cells.T[: tile["deal"][0].as_py()]:
        in_different_cells = earlier_cells[src] != earlier_cells[dst]
        src = src[in_different_cells]
        dst = dst[in_different_cells]

    dot_products = np.zeros(len(src))
    for component in np.ascontiguousarray(vectors.T) if len(src) else ():
        dot_products += component[src] * component[dst]
    is_similar = dot_products / (norms[src] * norms[dst]) >= params.threshold
    return linkage.summarize_tile_links(tile, src[is_similar], dst[is_similar])
