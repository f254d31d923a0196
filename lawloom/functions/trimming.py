"""Expressions that truncate document fields to reduce message payload size."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lawloom.functions.columns import ColumnLike, as_column

# Metadata keys to include in message payloads.
ESSENTIAL_METADATA_KEYS = (
    "language",
    "bill_number",
    "case_number",
    "notice_number",
    "effective_date",
)
MAX_TAGS = 3
MAX_TRUNCATED_ARTICLES = 5
MAX_ARTICLE_LENGTH = 500


def truncate_at_sentence(text: ColumnLike, limit: int) -> Column:
    """Truncate text longer than ``limit`` at a sentence boundary, counting each sentence's trailing '. '.

    Truncated text has no trailing periods or spaces, and is '' if the first sentence does not fit.
    """
    text = as_column(text)
    whole_sentences = F.regexp_extract(F.substring(text, 1, limit), r"(?s)\A(.*)\. ", 1)
    return F.when(
        F.length(text) > limit, F.rtrim(whole_sentences, F.lit(". "))
    ).otherwise(text)


def filter_essential_metadata(metadata: ColumnLike) -> Column:
    """Keep only the metadata entries that consumers need."""
    return F.map_filter(metadata, lambda key, _: key.isin(*ESSENTIAL_METADATA_KEYS))


def limit_tags(tags: ColumnLike) -> Column:
    """Return the first ``MAX_TAGS`` tags, preserving order."""
    return F.slice(tags, 1, MAX_TAGS)


def truncate_articles(articles: ColumnLike) -> Column:
    """Return all articles, truncating long content with an ellipsis in the first ``MAX_TRUNCATED_ARTICLES``."""

    def truncate_article(article: Column, index: Column) -> Column:
        text = article["article_content"]
        truncated = article.withField(
            "article_content",
            F.concat(F.substring(text, 1, MAX_ARTICLE_LENGTH), F.lit("...")),
        )
        return F.when(
            (index < MAX_TRUNCATED_ARTICLES) & (F.length(text) > MAX_ARTICLE_LENGTH),
            truncated,
        ).otherwise(article)

    return F.transform(articles, truncate_article)
