"""Strict JSON parsing and typed access to semi-structured JSON values."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}


def parse_json_document(body: Column, fields_ddl: str) -> Column:
    """Parse a JSON body against the schema `fields_ddl`, returning struct(document, closed, unparsed).

    `from_json` stops at the first balanced closing brace. To detect trailing content, the body is
    wrapped in an outer object whose last field, `closed`, is parsed only if there is none.
    """
    wrapped = F.concat(F.lit('{"document":'), body, F.lit(',"closed":true}'))
    return F.from_json(
        wrapped,
        f"document STRUCT<{fields_ddl}>, closed BOOLEAN, unparsed STRING",
        STRICT_JSON,
    )


def is_json_object(parsed: Column) -> Column:
    """Check whether the body parsed by `parse_json_document` is a JSON object, even if it does not match the schema."""
    schemaless = F.try_variant_get(
        F.try_parse_json(parsed["unparsed"]),
        "$",
        "struct<document: map<string,variant>, closed: boolean>",
    )
    typed_valid, schemaless_valid = (
        result["closed"].isNotNull() & result["document"].isNotNull()
        for result in (parsed, schemaless)
    )
    return F.when(parsed["unparsed"].isNull(), typed_valid).otherwise(schemaless_valid)


def object_at(value: Column, path: str) -> Column:
    """Extract the object at `path` in a VARIANT as a map; null if there is no object."""
    return F.try_variant_get(value, path, "map<string,variant>")


def array_at(value: Column, path: str) -> Column:
    """Extract the array at `path` in a VARIANT; null if there is no array."""
    return F.try_variant_get(value, path, "array<variant>")


def unwrap_raw(value: Column) -> Column:
    """Unwrap a VARIANT from a page's data store: `{"raw": x, ...}` gives x, up to three levels deep, and `{}` gives null."""
    inner = F.coalesce(
        *[
            F.try_variant_get(value, "$" + ".raw" * depth, "variant")
            for depth in (3, 2, 1)
        ],
        value,
    )
    return F.when(F.to_json(inner) != "{}", inner)


def _unwrap_recursive(value):
    if isinstance(value, list):
        return [_unwrap_recursive(entry) for entry in value]
    if not isinstance(value, dict):
        return value
    return (
        _unwrap_recursive(value["raw"])
        if "raw" in value
        else {name: _unwrap_recursive(field) for name, field in value.items()} or None
    )


@F.pandas_udf(StringType())
def _unwrap_json_strings(texts: pd.Series) -> pd.Series:
    return texts.map(
        lambda text: json.dumps(_unwrap_recursive(json.loads(text))), na_action="ignore"
    )


def nested_json(value: Column) -> Column:
    """Serialize an array or object to JSON, unwrapping recursively like `unwrap_raw`. Only values with wrappers use the UDF."""
    text = F.when(json_type(value) == "nested", F.to_json(value))
    return F.coalesce(
        F.to_json(
            F.try_parse_json(
                _unwrap_json_strings(F.when(text.rlike(r'"raw":|\{\}'), text))
            )
        ),
        text,
    )


def json_type(value: Column) -> Column:
    """Return 'null', 'string', 'boolean', 'nested' or 'number', based on the first character of a VARIANT's JSON."""
    first_char = F.coalesce(F.left(F.to_json(value), F.lit(1)), F.lit("n"))
    return (
        F.when(first_char == "n", "null")
        .when(first_char == '"', "string")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char.isin("{", "["), "nested")
        .otherwise("number")
    )


def json_number(value: Column) -> Column:
    """Cast a numeric VARIANT to double; null for every other type, including numeric strings."""
    return F.when(json_type(value) == "number", value.try_cast("double"))


def json_text(value: Column) -> Column:
    """Return a VARIANT's decoded string, or 'true' or 'false' for a boolean; null for every other type."""
    return F.when(json_type(value).isin("string", "boolean"), value.try_cast("string"))
