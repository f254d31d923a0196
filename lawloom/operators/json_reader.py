"""Parsing of untrusted JSON text with an explicit schema.

The same rules apply throughout the library:

* Text that is not exactly one well-formed JSON object yields null, never a partial result.
* A null field is treated as missing, as is an object or array field with a value of the wrong type.
* An array element that should be an object but is not becomes null and keeps its index.
* A non-string value read as a string yields its compact JSON, with characters above U+FFFF escaped.
* For duplicate keys, the last value is used.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from lawloom.functions.columns import ColumnLike, as_column
from lawloom.functions.nested import build_struct
from lawloom.operators.frames import with_column_evaluated_once
from lawloom.schemas import TEXT, merge_schemas, record

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_misfit",
}
ANY_OBJECT_SCHEMA = record("_unread")
# Randomize the field name so that input text cannot predict it.
_WRAPPER_FIELD = f"_{uuid.uuid4().hex[:16]}"


def with_parsed_json(
    df: DataFrame, name: str, text: ColumnLike, schema: StructType | MapType
) -> DataFrame:
    """Parse ``text`` into the column ``name``, using a schema whose leaf fields are all strings.

    Text that matches the schema is parsed once. Only the rest falls back to slower, lenient parsing.
    """
    text = as_column(text)
    parsed = F.col("_parsed")
    lenient_value = _parse_by_level(
        text, F.regexp_replace(text, r"[{\[]", "$0 "), schema
    )
    unwrapped = F.get(parsed[_WRAPPER_FIELD], 0)
    strict_value = (
        unwrapped.dropFields(_WRAPPER_FIELD)
        if isinstance(schema, StructType)
        else unwrapped
    )
    value = F.when(_matches_schema(parsed), strict_value).when(
        _matches_schema(_parse_wrapped(text, ANY_OBJECT_SCHEMA)), lenient_value
    )
    return with_column_evaluated_once(
        df.withColumn("_parsed", _parse_wrapped(text, schema)), name, value
    ).drop("_parsed")


def _parse_wrapped(text: Column, schema: StructType | MapType) -> Column:
    """Parse the text inside a wrapper, because ``from_json`` ignores trailing content after the first value.

    The wrapper holds an array of the text followed by a sentinel. Input that closes the array early can
    neither reopen it nor forge the sentinel, since both require the random field name.
    """
    wrapped = F.concat(
        F.lit(f'{{"{_WRAPPER_FIELD}":['),
        text,
        F.lit(f',{{"{_WRAPPER_FIELD}":"end"}}]}}'),
    )
    element_schema = (
        merge_schemas(schema, record(_WRAPPER_FIELD))
        if isinstance(schema, StructType)
        else schema
    )
    return F.from_json(
        wrapped,
        record(**{_WRAPPER_FIELD: ArrayType(element_schema)}, _misfit=TEXT),
        _STRICT_JSON_OPTIONS,
    )


def _matches_schema(parsed: Column) -> Column:
    return (
        parsed["_misfit"].isNull()
        & F.get(parsed[_WRAPPER_FIELD], 1)[_WRAPPER_FIELD].isNotNull()
    )


def _parse_by_level(text: Column, probe: Column, schema: DataType) -> Column:
    """Parse well-formed JSON one nesting level at a time, so a type mismatch does not affect other fields.

    ``probe`` is the same value taken from a copy of the text with a space after every opening bracket.
    Parsing preserves those spaces only inside strings, which distinguishes stringified JSON from nested JSON.
    """
    if isinstance(schema, MapType):
        return F.from_json(text, schema, _STRICT_JSON_OPTIONS)
    flat_schema = (
        ArrayType(TEXT)
        if isinstance(schema, ArrayType)
        else record(" ".join(schema.names))
    )
    values = F.from_json(text, flat_schema, _STRICT_JSON_OPTIONS)
    probes = F.from_json(probe, flat_schema, _STRICT_JSON_OPTIONS)
    if isinstance(schema, ArrayType):
        return F.zip_with(
            values,
            probes,
            lambda element, element_probe: _parse_part(
                element, element_probe, schema.elementType
            ),
        )

    def parse_fields(fields: Column, field_probes: Column) -> Column:
        return build_struct(
            **{
                f.name: _parse_part(fields[f.name], field_probes[f.name], f.dataType)
                for f in schema
            }
        )

    # Bind both structs as lambda arguments so each is parsed once instead of once per field.
    return F.zip_with(F.array(values), F.array(probes), parse_fields)[0]


def _parse_part(text: Column, probe: Column, schema: DataType) -> Column:
    if schema == TEXT:
        return text
    bracket = "[" if isinstance(schema, ArrayType) else "{"
    return F.when(
        probe.startswith(bracket) & ~probe.startswith(f"{bracket} "),
        _parse_by_level(text, probe, schema),
    )
