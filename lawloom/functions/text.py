"""String parsing, length and templating helpers. Values are never trimmed, and case folding is ASCII-only."""

import re
import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from lawloom.functions.columns import ColumnLike, as_column


def is_non_empty(text: ColumnLike) -> Column:
    """Check that the text is neither null nor ''. Never returns null."""
    return as_column(text).isNotNull() & (as_column(text) != "")


def parse_unsigned_int(text: ColumnLike, default: int | None = None) -> Column:
    """Parse a string of 1 to 12 ASCII digits, returning ``default`` for any other input."""
    text = as_column(text)
    return F.when(text.rlike(r"\A[0-9]{1,12}\z"), text.try_cast("long")).otherwise(
        default
    )


def parse_positive_int(text: ColumnLike) -> Column:
    """Parse a positive integer of up to 12 digits, returning null for any other input."""
    return F.when(
        as_column(text).rlike(r"\A(?!0+\z)[0-9]{1,12}\z"),
        as_column(text).try_cast("long"),
    )


def extract_first_int(text: ColumnLike) -> Column:
    """Extract the first integer, reading at most 12 digits, e.g. 3 from '제3조의2'."""
    return F.regexp_substr(as_column(text), F.lit("[0-9]{1,12}")).cast("long")


def utf8_size(text: ColumnLike) -> Column:
    """Return the size in bytes, or 0 for null input."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def text_length(text: ColumnLike) -> Column:
    """Return the length in code points, or null for null input."""
    return F.length(text).cast("long")


def ascii_upper(text: ColumnLike) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def ascii_lower(text: ColumnLike) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def contains_text(
    text: ColumnLike, search_term: str, wildcards: bool = False
) -> Column:
    """Check whether the text contains ``search_term``, ignoring ASCII case.

    With ``wildcards``, '%' matches any sequence of characters and '_' matches any single character.
    """
    patterns = {char: f"\\{char}" for char in string.punctuation} | (
        {"%": ".*", "_": "."} if wildcards else {}
    )
    return as_column(text).rlike(
        "(?is)" + search_term.translate(str.maketrans(patterns))
    )


def render_template(template: str, values: Mapping[str, ColumnLike]) -> Column:
    """Substitute column values for a template's ``{name}`` placeholders in a single pass. Nulls render as ''.

    All other text is left unchanged, including unknown placeholders and other braces.
    """
    parts = (
        (
            as_column(values[part[1:-1]]).cast("string")
            if index % 2 and part[1:-1] in values
            else F.lit(part)
        )
        for index, part in enumerate(re.split(r"(\{\w+\})", template))
    )
    return F.concat_ws("", *parts)
