"""Strict JSON Lines parsing: each line must be exactly one object, and values of the wrong type are never coerced."""

from __future__ import annotations

import secrets
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    from_json,
    inline,
    is_variant_null,
    lit,
    struct,
)
from pyspark.sql.types import (
    ArrayType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from millrace.functions.dates import parse_event_time
from millrace.functions.sql import quoted

DOCUMENT = "_document"

# Supported SQL types for declared fields, mapped to the JSON value type that each is read from.
SQL_TO_JSON_TYPE = {
    "bigint": "BIGINT",
    "boolean": "BOOLEAN",
    "string": "STRING",
    "timestamp_ntz": "STRING",
}

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def with_parsed_document(
    df: DataFrame, column: str, schema: StructType | VariantType
) -> DataFrame:
    """Parse ``column`` into ``_document``, which is null unless the line is one JSON object matching ``schema``.

    Spark's parser stops after the first value and would accept ``{} junk``. To detect trailing content, the line is
    wrapped in an array that ends with a random sentinel, and is valid only if the sentinel is the second element.
    """
    sentinel = f"end_{secrets.token_hex(8)}"
    is_struct = isinstance(schema, StructType)
    element_type = (
        StructType([*schema, StructField(sentinel, StringType())])
        if is_struct
        else schema
    )
    wrapper_schema = (
        StructType().add(sentinel, ArrayType(element_type)).add("error", StringType())
    )
    wrapped = concat(
        lit(f'{{"{sentinel}":['), col(column), lit(f',{{"{sentinel}":""}}]}}')
    )
    items = f"{DOCUMENT}.{sentinel}"
    if is_struct:
        is_single_object = f"get({items}, 1).{sentinel} IS NOT NULL"
    else:
        is_object = (
            f"try_cast(get({items}, 0) AS STRUCT<{sentinel}: STRING>) IS NOT NULL"
        )
        is_single_object = f"try_variant_get(get({items}, 1), '$.{sentinel}') IS NOT NULL AND {is_object}"
    is_valid = f"{DOCUMENT}.error IS NULL AND {is_single_object}"
    parsed_df = _with_columns_evaluated_once(
        df, {DOCUMENT: from_json(wrapped, wrapper_schema, STRICT_JSON_OPTIONS)}
    )
    return parsed_df.withColumn(DOCUMENT, expr(f"IF({is_valid}, {items}[0], NULL)"))


def with_json_fields(
    df: DataFrame, column: str, fields: Mapping[str, str]
) -> DataFrame:
    """Add ``_document`` and a column per top-level field. ``fields`` maps case-sensitive names to SQL types.

    A field that is missing or has the wrong JSON type becomes null without affecting the other fields.
    """

    def extract_field(name: str) -> Column:
        raw = f"{DOCUMENT}.{quoted(name)}"
        json_type = SQL_TO_JSON_TYPE[fields[name]]
        return expr(
            f"IF(schema_of_variant({raw}) = '{json_type}', CAST({raw} AS {json_type}), NULL)"
        )

    parsed_df = with_parsed_document(
        df, column, StructType([StructField(name, VariantType()) for name in fields])
    )
    timestamps = {
        name: parse_event_time(col(quoted(name)))
        for name, dtype in fields.items()
        if dtype == "timestamp_ntz"
    }
    return _with_columns_evaluated_once(
        parsed_df, {name: extract_field(name) for name in fields}
    ).withColumns(timestamps)


def has_value(name: str) -> Column:
    """Check that a field declared in ``with_json_fields`` is present and non-null, regardless of its JSON type."""
    raw = col(DOCUMENT)[name]
    return raw.isNotNull() & ~is_variant_null(raw)


def _with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns through a generator. With a plain projection, downstream filters would recompute them."""
    return df.select(
        "*",
        inline(array(struct(*(value.alias(name) for name, value in columns.items())))),
    )
