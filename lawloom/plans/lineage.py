"""Lineage queries: law version history, event causation, law renames and article renumbering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lawloom.functions.columns import alias_columns, or_default
from lawloom.functions.text import is_non_empty
from lawloom.functions.times import seconds_between
from lawloom.operators.envelope import EVENT_ORDER, LAW_ID_SCHEMA, LOG_ORDER, events
from lawloom.operators.frames import union_all
from lawloom.operators.graph import connected_components, resolve_roots
from lawloom.operators.keyed import join_by_key, last_per_key
from lawloom.operators.ordering import with_row_number
from lawloom.schemas import record
from lawloom.sources.law_store import LawStore
from lawloom.sources.scratch import materialize
from lawloom.sources.warehouse import Warehouse
from lawloom.topics import LAW_TOPIC

_VERSION_PAYLOAD = record("law_id law_name law_type ministry_name enforcement_date")


def law_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history for each law, with contiguous, non-overlapping validity intervals.

    Consecutive events with identical attributes are collapsed into one version, which is valid until the
    next one starts.
    """
    state = F.col("data").dropFields("law_id").alias("state")
    log = Warehouse(spark, data_dir).read("topic_log")
    law_events = (
        events(log, [LAW_TOPIC], _VERSION_PAYLOAD, "data.law_id", state)
        .filter(is_non_empty("law_id"))
        .drop("event_id")
    )
    numbered = with_row_number(
        materialize(law_events),
        "event_no",
        EVENT_ORDER,
        ["law_id"],
        {"previous": F.struct(*EVENT_ORDER, "state")},
    )
    is_new_version = ~F.col("state").eqNullSafe(F.col("previous.state"))
    new_state = F.when(is_new_version, F.col("state")).alias("state")
    flagged_events = materialize(
        numbered.select("law_id", "event_no", "event_time", new_state)
    )

    # A boundary is either the first event of a version or a sentinel row after a law's last event.
    # Each boundary ends the version that started at the previous boundary.
    sentinels = flagged_events.groupBy("law_id").agg(
        (F.count("*") + 1).alias("event_no")
    )
    boundaries = union_all(
        [flagged_events.filter(F.col("state").isNotNull()), sentinels]
    )
    intervals = with_row_number(
        boundaries,
        "boundary_no",
        ["event_no"],
        ["law_id"],
        {"opened": F.struct("event_no", "event_time", "state")},
    )
    return intervals.filter(F.col("opened").isNotNull()).select(
        "law_id",
        (F.col("boundary_no") - 1).alias("version_no"),
        "opened.state.*",
        *alias_columns(
            valid_from="opened.event_time",
            valid_to="event_time",
            is_current=F.col("event_time").isNull(),
            event_count=F.col("event_no") - F.col("opened.event_no"),
        ),
    )


def law_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each law's out-of-order events and the partitions spanned by all of its events.

    ``stale_winner`` flags laws for which last-write-wins by arrival order would keep a stale event.
    """
    log = Warehouse(spark, data_dir).read("topic_log")
    law_events = (
        events(log, [LAW_TOPIC], LAW_ID_SCHEMA, "data.law_id")
        .filter(is_non_empty("law_id"))
        .drop("event_id")
    )
    numbered = with_row_number(
        materialize(law_events),
        "arrival_no",
        LOG_ORDER,
        ["law_id"],
        {"newest": "event_time"},
    )
    lateness_seconds = F.greatest(seconds_between("event_time", "newest"), F.lit(0.0))
    return numbered.groupBy("law_id").agg(
        *alias_columns(
            event_count=F.count("*"),
            partitions=F.count_distinct("partition_no"),
            out_of_order=F.count_if(lateness_seconds > 0),
            max_setback_seconds=F.max(lateness_seconds),
            stale_winner=F.max_by(lateness_seconds > 0, "arrival_no"),
        )
    )


def event_causation_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every event through its causation ids to the root event of its chain.

    A chain is 'complete' if its root has no cause, 'broken' if the root's cause is not in the log,
    and a 'cycle' if it has no root.
    """
    log = Warehouse(spark, data_dir).read("topic_log")
    nodes = events(log, None, LAW_ID_SCHEMA, "causation_id").filter(
        F.col("event_id").isNotNull()
    )
    resolved = resolve_roots(
        nodes.select("event_id", "topic", "causation_id"), "event_id", "causation_id"
    )
    chain_state = (
        F.when(F.col("root").isNull(), "cycle")
        .when(F.col("root_parent").isNull(), "complete")
        .otherwise("broken")
    )
    return resolved.select(
        "event_id",
        "topic",
        *alias_columns(root_event_id="root", depth="depth", chain_state=chain_state),
    )


def law_rename_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group law names into connected components of the rename graph, so a law can be found by any former name.

    ``family_name`` is the component's first name in sort order. ``is_latest`` flags names never superseded.
    """
    articles = LawStore.open(spark, data_dir).active("law_articles")
    with_both_names = articles.filter(
        is_non_empty("law_name_korean") & is_non_empty("previous_law_name")
    )
    rename_edges = materialize(
        with_both_names.select(
            *alias_columns(old="previous_law_name", new="law_name_korean")
        ).distinct()
    )
    components = materialize(
        connected_components(rename_edges, "old", "new").toDF("law_name", "family_name")
    )

    family_sizes = components.groupBy("family_name").agg(
        F.count("*").alias("family_size")
    )
    superseded = rename_edges.filter(F.col("old") != F.col("new")).select(
        *alias_columns(law_name="old", is_latest=F.lit(False))
    )
    families = join_by_key(
        components.join(superseded.distinct(), "law_name", "left"),
        family_sizes,
        ["family_name"],
    )
    return families.select(
        "law_name",
        "family_name",
        "family_size",
        or_default("is_latest", True).alias("is_latest"),
    )


def article_move_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each renumbered article to its final article number by following its chain of moves."""
    key_columns = ["law_key", "article_no"]
    articles = LawStore.open(spark, data_dir).active("law_articles")
    is_move = (
        is_non_empty("law_key")
        & is_non_empty("article_no")
        & is_non_empty("article_move_after")
    )
    moves = articles.filter(
        is_move & (F.col("article_no") != F.col("article_move_after"))
    ).select("id", *key_columns, F.col("article_move_after").alias("next_article_no"))
    latest_moves = last_per_key(moves, key_columns, ["id"]).drop("id")
    return resolve_roots(
        latest_moves, "article_no", "next_article_no", scope=["law_key"]
    ).select(
        *latest_moves.columns,
        *alias_columns(
            final_article_no="root_parent",
            hops=F.col("depth") + 1,
            in_cycle=F.col("root").isNull(),
        ),
    )
