"""Queries over the published laws: lookups, ordering, search and statistics."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lawloom.clock import AS_OF
from lawloom.functions.columns import alias_columns, or_default, lookup_value
from lawloom.functions.nested import build_struct
from lawloom.functions.text import contains_text, extract_first_int, is_non_empty
from lawloom.functions.times import parse_law_date, descending_time_key
from lawloom.operators.job_status import get_last_incremental_sync
from lawloom.operators.law_messages import ARTICLE_ORDER
from lawloom.operators.laws import get_latest_law_rows, with_article_count
from lawloom.operators.ordering import page_index, get_top_rows, with_row_number
from lawloom.schemas import ARTICLE_KEY, ARTICLE_NUMBERS
from lawloom.sources.job_ledger import read_ledger
from lawloom.sources.law_store import LawStore
from lawloom.sources.scratch import materialize, materialize_counting

# Search term used when the caller does not provide one.
DEFAULT_SEARCH_TEXT = "qorvanet"


def law_lookup(
    spark: SparkSession, data_dir: str, *, law_ids: Sequence[str] | None = None
) -> DataFrame:
    """Look up ``law_ids`` in the published law list, defaulting to every id requested from the API.

    If a law has duplicate rows, the oldest row is returned.
    """
    store = LawStore.open(spark, data_dir)
    if law_ids is None:
        responses = store.warehouse.read("api_responses")
        requests = responses.select(
            "response_id", F.col("request_law_id").alias("law_id")
        ).distinct()
    else:
        requests = spark.range(1).select(
            F.explode(F.lit(list(law_ids)).cast("array<string>")).alias("law_id")
        )
    request_counts = (
        requests.filter(F.col("law_id").isNotNull())
        .groupBy("law_id")
        .agg(F.count("*").alias("requests"))
    )

    output_columns = (
        "law_name_korean",
        "law_type_name",
        "ministry_name",
        "promulgation_date",
        "enforcement_date",
    )
    oldest_row = F.min_by(
        build_struct(F.col("id").alias("stored_id"), *output_columns), "id"
    )
    laws = _filter_by_keys(store.active("law_list"), "law_id", law_ids)
    stored_laws = laws.groupBy("law_id").agg(
        *alias_columns(matches=F.count("*"), oldest=oldest_row)
    )
    return request_counts.join(stored_laws, "law_id", "left").select(
        "law_id",
        "requests",
        *alias_columns(
            matches=or_default("matches", 0), found=F.col("oldest").isNotNull()
        ),
        "oldest.*",
    )


def law_content_ordered(
    spark: SparkSession, data_dir: str, *, law_ids: Sequence[str] | None = None
) -> DataFrame:
    """Return content rows for the given laws (default: all), numbered lexicographically by article number."""
    number_columns = ("article_no", "paragraph_no", "item_no")
    content = _filter_by_keys(
        LawStore.open(spark, data_dir).active("law_content"), "law_id", law_ids
    )
    return with_row_number(
        content, "seq_no", [*number_columns, "id"], ["law_id"]
    ).select(
        "id",
        "law_id",
        "seq_no",
        *number_columns,
        "article_title",
        "article_content",
        "paragraph_content",
        "item_content",
    )


def law_articles_ordered(
    spark: SparkSession, data_dir: str, *, law_keys: Sequence[str] | None = None
) -> DataFrame:
    """Return articles for the given laws (default: all), numbered in lexicographic and natural sort order.

    ``text_seq`` sorts the numbers as strings, so '10' precedes '2'. ``natural_seq`` sorts them by numeric
    value, so '2' precedes '제3조', which precedes '10'.
    """
    articles = _filter_by_keys(
        LawStore.open(spark, data_dir).active("law_articles"), "law_key", law_keys
    )
    projected = articles.select("id", *ARTICLE_KEY, "article_title")
    text_ranked = with_row_number(projected, "text_seq", ARTICLE_ORDER, ["law_key"])
    numeric_keys = {
        f"{column}_value": extract_first_int(column) for column in ARTICLE_NUMBERS
    }
    natural_order = [
        column
        for pair in zip(numeric_keys, ARTICLE_NUMBERS, strict=True)
        for column in pair
    ]
    with_sort_keys = materialize(text_ranked.withColumns(numeric_keys))
    return with_row_number(
        with_sort_keys, "natural_seq", [*natural_order, "id"], ["law_key"]
    ).drop(*numeric_keys)


def law_search(
    spark: SparkSession,
    data_dir: str,
    *,
    text: str = DEFAULT_SEARCH_TEXT,
    law_type: str | None = None,
    page_size: int = 20,
) -> DataFrame:
    """Return all published laws whose name contains ``text``, paginated by descending promulgation date."""
    laws = (
        LawStore.open(spark, data_dir)
        .active("law_list")
        .filter(contains_text("law_name_korean", text))
    )
    if law_type is not None:
        laws = laws.filter(F.col("law_type_name") == law_type)
    output_columns = ("law_id", "law_name_korean", "law_type_name")
    hits, total_hits = materialize_counting(
        laws.select("id", *output_columns, _promulgated_on())
    )
    return with_row_number(
        hits, "hit_no", [descending_time_key("promulgated_on"), "id"]
    ).select(
        "id",
        "hit_no",
        *alias_columns(
            page_no=page_index("hit_no", page_size) + 1,
            total_hits=F.lit(total_hits).cast("long"),
        ),
        *output_columns,
        "promulgated_on",
    )


def recent_laws(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = 30,
    limit: int = 50,
    now: datetime = AS_OF,
) -> DataFrame:
    """Return up to ``limit`` published laws promulgated in the last ``days`` days, ranked newest first."""
    output_columns = ("law_name_korean", "law_type_name", "ministry_name")
    laws = get_latest_law_rows(
        LawStore.open(spark, data_dir).active("law_list"),
        _promulgated_on(),
        *output_columns,
    )
    recent = laws.filter(F.col("promulgated_on") >= now.date() - timedelta(days))
    ranked = get_top_rows(recent, [F.desc("promulgated_on"), "law_id"], limit)
    return ranked.select("law_id", "rank_no", "promulgated_on", *output_columns)


def store_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with summary statistics for the published store and its last incremental sync date."""
    store = LawStore.open(spark, data_dir)
    totals = spark.range(1).select(
        *alias_columns(
            total_laws=store.active("law_list")
            .agg(F.count_distinct("law_id"))
            .scalar(),
            laws_with_content=store.active("law_content")
            .agg(F.count_distinct("law_id"))
            .scalar(),
            total_articles=store.active("law_articles").agg(F.count("*")).scalar(),
        )
    )
    return totals.withColumns(
        {
            "average_articles_per_law": or_default(
                F.try_divide("total_articles", "total_laws"), 0.0
            ),
            "last_sync_date": get_last_incremental_sync(
                read_ledger(store.warehouse, missing_ok=True)
            ).scalar(),
        }
    )


def ministry_law_rollup(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """Count published laws and their articles per ministry and law type, per ministry, and in total."""
    store = LawStore.open(spark, data_dir)
    group_columns = ("ministry_name", "law_type_name")
    laws = get_latest_law_rows(
        store.active("law_list"),
        *group_columns,
        parse_law_date("enforcement_date").alias("enforced_on"),
    )
    measures = {
        "laws": F.count("*"),
        "in_force": F.count_if(F.col("enforced_on") <= now.date()),
        "upcoming": F.count_if(F.col("enforced_on") > now.date()),
        "article_rows": F.sum("article_count"),
    }
    laws_with_counts = with_article_count(laws, store.active("law_articles"))
    rolled_up = laws_with_counts.rollup(*group_columns).agg(
        *alias_columns(left_out=F.grouping_id(), **measures)
    )
    return rolled_up.filter(F.col("laws") > 0).select(
        lookup_value("left_out", {0b00: "type", 0b01: "ministry", 0b11: "total"}).alias(
            "level"
        ),
        *group_columns,
        *measures,
        (F.col("laws") / laws.agg(F.count("*")).scalar()).alias("law_share"),
    )


def law_date_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date strings of law list rows in all environments, flagging missing and invalid values."""
    parsed_dates = {
        "promulgated_on": parse_law_date("promulgation_date"),
        "enforced_on": parse_law_date("enforcement_date"),
    }

    def get_parse_status(raw_column: str, parsed_column: str) -> Column:
        return (
            F.when(~is_non_empty(raw_column), "missing")
            .when(F.col(parsed_column).isNull(), "invalid")
            .otherwise("ok")
        )

    laws = LawStore.open(spark, data_dir).all_rows("law_list").withColumns(parsed_dates)
    return laws.select(
        "env",
        "id",
        "law_id",
        *parsed_dates,
        *alias_columns(
            promulgation_state=get_parse_status("promulgation_date", "promulgated_on"),
            enforcement_state=get_parse_status("enforcement_date", "enforced_on"),
            days_to_enforcement=F.datediff("enforced_on", "promulgated_on"),
        ),
    )


def _promulgated_on() -> Column:
    return parse_law_date("promulgation_date").alias("promulgated_on")


def _filter_by_keys(
    df: DataFrame, key_column: str, keys: Sequence[str] | None
) -> DataFrame:
    return df.filter(
        F.col(key_column).isNotNull()
        if keys is None
        else F.col(key_column).isin(list(keys))
    )
