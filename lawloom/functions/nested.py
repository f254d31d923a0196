"""Helpers for building structs, JSON strings and sorted map entries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lawloom.functions.columns import ColumnLike, alias_columns


def build_struct(*fields: ColumnLike, **named_fields: ColumnLike) -> Column:
    """Build a struct from ``fields``, which keep their names, followed by ``named_fields``."""
    return F.struct(*fields, *alias_columns(**named_fields))


def to_compact_json(value: ColumnLike) -> Column:
    """Serialize to compact JSON, keeping null fields and leaving non-ASCII characters unescaped."""
    return F.to_json(value, {"ignoreNullFields": "false"})


def to_json_omit_null(fields: Column, field_name: str) -> Column:
    """Serialize a struct with :func:`to_compact_json`, omitting ``field_name`` when it is null."""
    return F.when(
        fields[field_name].isNull(), to_compact_json(fields.dropFields(field_name))
    ).otherwise(to_compact_json(fields))


def append_json_field(json_object: Column, name: str, value_json: Column) -> Column:
    """Append an already serialized value as the last field of a compact, non-empty JSON object."""
    prefix = F.left(json_object, F.length(json_object) - 1)
    return F.concat(
        prefix, F.lit(f',"{name}":'), F.coalesce(value_json, F.lit("null")), F.lit("}")
    )


def sorted_entries(mapping: ColumnLike) -> Column:
    """Return a map's entries sorted by key."""
    return F.sort_array(F.map_entries(mapping))


def normalize_json_entries(mapping: ColumnLike) -> Column:
    """Return a parsed JSON map's sorted entries, keeping the last entry per key and then dropping null values."""
    indexed = F.transform(
        F.map_entries(mapping),
        lambda entry, i: build_struct(key=entry["key"], at=i, entry=entry),
    )
    ordered = F.sort_array(indexed)["entry"]

    def null_if_duplicate(entry: Column, next_entry: Column) -> Column:
        return F.when(~entry["key"].eqNullSafe(next_entry["key"]), entry)

    deduplicated = F.zip_with(
        ordered,
        F.slice(ordered, 2, F.array_size(F.map_keys(mapping))),
        null_if_duplicate,
    )
    return F.filter(deduplicated, lambda entry: entry["value"].isNotNull())
