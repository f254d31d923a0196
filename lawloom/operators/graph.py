"""Graph traversal algorithms whose iteration count is logarithmic in the path length.

Each iteration is materialized to shared storage to truncate the query plan and tolerate executor loss.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lawloom.functions.columns import alias_columns
from lawloom.functions.nested import build_struct
from lawloom.operators.frames import union_all
from lawloom.operators.keyed import join_by_key, bloom_filter_by_key
from lawloom.sources.scratch import materialize, materialize_counting


def resolve_roots(
    nodes: DataFrame, node_col: str, parent_col: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Follow ``parent_col`` from each node to its root, a node whose parent is null or does not exist.

    ``nodes`` has one row per ``scope`` and non-null ``node_col``; edges never cross scopes. Adds
    ``root``, ``root_parent`` (the root's parent reference) and ``depth`` (the number of edges to the root).
    All three are null for nodes that are on a cycle or lead into one.

    Uses pointer jumping: each iteration doubles the distance covered by an unresolved node. The unresolved
    node nearest to a root always resolves, so once an iteration makes no progress, only cycles remain.
    """
    path, next_path = F.col("_walk"), F.col("_ahead")
    initial_path = build_struct(
        root=node_col, root_parent=parent_col, depth=F.lit(0).cast("long")
    )
    jump_updates = {
        "_walk": F.coalesce(
            next_path.withField("depth", path["depth"] + next_path["depth"] + 1), path
        ),
        "_done": F.coalesce("_ahead_done", F.lit(True)),
    }

    initial = nodes.withColumns(
        {"_walk": initial_path, "_done": F.col(parent_col).isNull()}
    )
    current, unresolved_count = materialize_counting(initial, ~F.col("_done"))
    resolved_dfs: list[DataFrame] = []
    while unresolved_count:
        paths = union_all([current, *resolved_dfs]).select(
            *scope, *alias_columns(_next=node_col, _ahead=path, _ahead_done="_done")
        )
        resolved_dfs.append(current.filter("_done"))
        unresolved = current.filter(~F.col("_done")).withColumn(
            "_next", path["root_parent"]
        )
        paths = bloom_filter_by_key(paths, unresolved, [*scope, "_next"])
        advanced = (
            unresolved.join(paths, [*scope, "_next"], "left")
            .withColumns(jump_updates)
            .select(*current.columns)
        )
        current, remaining_count = materialize_counting(advanced, ~F.col("_done"))
        if remaining_count == unresolved_count:
            break
        unresolved_count = remaining_count

    all_nodes = union_all([current, *resolved_dfs]).withColumn(
        "_walk", F.when(F.col("_done"), path)
    )
    return all_nodes.select(*nodes.columns, "_walk.*")


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return one row per ``node`` of an undirected graph, with its component's minimum node as ``component``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star centred on its minimum node.
    """
    canonical_edges = input_edges.select(
        *alias_columns(high=F.greatest(src_col, dst_col), low=F.least(src_col, dst_col))
    )
    distinct_edges = materialize(canonical_edges.distinct())
    edges = distinct_edges.filter(F.col("high") != F.col("low"))
    changed = True
    while changed:
        edges, large_star_changes = materialize_counting(
            _large_star(edges), F.col("moved")
        )
        edges, small_star_changes = materialize_counting(
            _small_star(edges), F.col("moved")
        )
        changed = large_star_changes or small_star_changes

    self_loops = distinct_edges.select(
        F.explode(F.array("high", "low")).alias("high")
    ).withColumn("low", F.col("high"))
    labels = self_loops.unionByName(edges.select("high", "low"))
    return labels.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("component")
    )


def _min_lower_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high", "low").agg(F.max("moved").alias("moved"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour, if that is smaller than the node."""
    joined = join_by_key(
        edges, _min_lower_neighbour(edges).withColumnRenamed("high", "low"), ["low"]
    )
    return joined.select(
        "high",
        *alias_columns(low=F.coalesce("least", "low"), moved=F.col("least").isNotNull())
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    is_changed = F.col("low") != F.col("least")
    joined = join_by_key(edges, _min_lower_neighbour(edges), ["high"])
    return _deduplicate_edges(
        joined.select(
            *alias_columns(
                high=F.when(is_changed, F.col("low")).otherwise(F.col("high")),
                low="least",
                moved=is_changed,
            )
        )
    )
