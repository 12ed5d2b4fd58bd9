"""Schema inference and evolution for JSON documents. Types are inferred from all values and widened as data arrives.

Lines are only ever parsed as variants. Both the inferred types and the typed columns derive from that variant, so
they always agree on whether a line is a JSON object.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, replace
from functools import cached_property
from itertools import groupby
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat,
    count,
    desc,
    expr,
    lit,
    map_filter,
    size,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from millrace.columns import METADATA_COLUMNS, LOAD_NO
from millrace.functions.json import DOCUMENT, with_parsed_document
from millrace.functions.sql import quoted
from millrace.operators import shapes
from millrace.operators.ranking import top_rows_per_key
from millrace.operators.shapes import (
    ANY_MEMBER,
    ARRAY,
    ELEMENT,
    LONG_NUMBER,
    MEMBER,
    OBJECT,
    Shape,
)

# Maximum number of fields that get their own column. Overflow fields are stored as strings in a single map column.
MAX_FIELDS = 1000
OTHER_FIELDS = "other_fields"
RESERVED_NAMES = ("", LOAD_NO, DOCUMENT, OTHER_FIELDS, *METADATA_COLUMNS)
# While a field exceeds this many paths, its widest object is collapsed to a map. Such objects are keyed by IDs.
MAX_PATHS = 500
# Values nested deeper than MAX_DEPTH are stored as JSON strings. The first pass over a batch stops at FIRST_DEPTH.
MAX_DEPTH, FIRST_DEPTH = 32, 4

MEMBERS = "try_cast(value AS MAP<STRING, VARIANT>)"
ELEMENTS = "try_cast(value AS ARRAY<VARIANT>)"
SIGNIFICANT_DIGITS = (
    "length(trim(BOTH '0' FROM translate(CAST(value AS STRING), '-.', '')))"
)
KIND_EXPR = f"""CASE WHEN {MEMBERS} IS NOT NULL THEN '{OBJECT}' WHEN {ELEMENTS} IS NOT NULL THEN '{ARRAY}'
                ELSE nullif(schema_of_variant(value), 'VOID') END AS kind"""
IS_LONG_NUMBER_EXPR = (
    f"(kind = 'BIGINT' OR kind LIKE 'DECIMAL%') AND {SIGNIFICANT_DIGITS} > 15"
)
KINDS_AGG_EXPR = f"array_compact(array_append(collect_set(kind), IF(bool_or(is_long), '{LONG_NUMBER}', NULL))) AS kinds"


@dataclass(frozen=True)
class Field:
    """A top-level field seen with a non-null value. ``column`` equals ``name`` unless that is empty or already in use."""

    name: str
    column: str
    first_load: int
    shape: Shape

    @cached_property
    def data_type(self) -> DataType:
        return shapes.infer_column_type(self.shape)

    @property
    def json_types(self) -> set[str]:
        return shapes.json_types(self.shape[()])

    def to_json(self) -> dict[str, Any]:
        return asdict(self) | {
            "shape": [[path, sorted(kinds)] for path, kinds in self.shape.items()]
        }

    @classmethod
    def from_json(cls, data: Mapping[str, Any]) -> Field:
        return cls(
            **{
                **data,
                "shape": shapes.merged(
                    (tuple(path), kinds) for path, kinds in data["shape"]
                ),
            }
        )


def documents(lines: DataFrame, column: str) -> DataFrame:
    """Return ``load_no`` and ``_document`` for lines holding one JSON object. Duplicate keys keep the last value."""
    return (
        with_parsed_document(lines, column, VariantType())
        .filter(f"{DOCUMENT} IS NOT NULL")
        .select(LOAD_NO, DOCUMENT)
    )


def discover_fields(
    docs: DataFrame, known_fields: Mapping[str, Field]
) -> dict[str, Field]:
    """Return ``known_fields`` plus any new fields in ``docs``, with shapes widened to cover all observed values.

    Driver-side collection is bounded by ``MAX_FIELDS`` names and ``MAX_PATHS`` paths per field, regardless of the input.
    """
    values = docs.selectExpr(
        LOAD_NO, f"explode(CAST({DOCUMENT} AS MAP<STRING, VARIANT>)) AS (name, value)"
    )
    fields, pending = _infer_top_level_fields(
        values.filter("NOT is_variant_null(value)"), known_fields
    )
    depth = FIRST_DEPTH
    while pending:
        inferred = _infer_nested_shapes(
            values, [fields[name] for name in pending], depth
        )
        fields |= {
            name: replace(fields[name], shape=shape) for name, shape in inferred.items()
        }
        collapsed = {
            name: shapes.collapse_widest_object_to_map(shape)
            for name, shape in inferred.items()
            if len(shape) > MAX_PATHS
        }
        collapsed = {
            name: shape for name, shape in collapsed.items() if shape != inferred[name]
        }
        fields |= {
            name: replace(fields[name], shape=shape)
            for name, shape in collapsed.items()
        }
        if not collapsed:
            pending = [
                name
                for name, shape in inferred.items()
                if depth < MAX_DEPTH and _has_deeper_nesting(shape, depth)
            ]
            depth = min(2 * depth, MAX_DEPTH)
    return fields


def to_typed_rows(docs: DataFrame, fields: Mapping[str, Field]) -> DataFrame:
    """Cast documents to the ``table_schema`` columns, keeping the source document. ``fields`` must cover ``docs``."""
    # Field names that differ only in case can only be resolved by position.
    doc_schema = StructType(
        [StructField(name, field.data_type) for name, field in fields.items()]
    )
    typed = docs.select(
        LOAD_NO, col(DOCUMENT).cast(doc_schema).alias("typed"), DOCUMENT
    ).select(LOAD_NO, "typed.*", DOCUMENT)
    typed = typed.toDF(LOAD_NO, *(field.column for field in fields.values()), DOCUMENT)
    if len(fields) < MAX_FIELDS:
        return typed
    string_map = col(DOCUMENT).cast("map<string, string>")
    overflow_fields = map_filter(
        string_map, lambda name, value: value.isNotNull() & ~name.isin(*fields)
    )
    return typed.withColumn(OTHER_FIELDS, overflow_fields)


def conform_to_schema(
    scan: Callable[[StructType], DataFrame],
    write_schema: StructType,
    fields: Mapping[str, Field],
) -> DataFrame:
    """Read ``to_typed_rows`` output written with ``write_schema`` and conform it to the current, wider ``fields``."""
    schema = table_schema(fields)
    fields_by_column = {field.column: field for field in fields.values()}
    retyped = {
        column.name
        for column in write_schema
        if not _is_read_compatible(column.dataType, schema[column.name].dataType)
    }
    compatible_schema = StructType(
        [column for column in schema if column.name not in retyped]
    )
    df = scan(compatible_schema.add(DOCUMENT, VariantType()))

    def extract_field(field: Field) -> Column:
        return (
            col(DOCUMENT)
            .cast(StructType().add(field.name, field.data_type))[field.name]
            .alias(field.column)
        )

    return df.select(
        *(
            extract_field(fields_by_column[name]) if name in retyped else quoted(name)
            for name in schema.names
        )
    )


def table_schema(fields: Mapping[str, Field]) -> StructType:
    """Return the schema exposed to readers of a table with these fields."""
    columns = (StructField(field.column, field.data_type) for field in fields.values())
    schema = StructType([StructField(LOAD_NO, IntegerType()), *columns])
    return (
        schema
        if len(fields) < MAX_FIELDS
        else schema.add(OTHER_FIELDS, MapType(StringType(), StringType()))
    )


def _infer_top_level_fields(
    values: DataFrame, known_fields: Mapping[str, Field]
) -> tuple[dict[str, Field], list[str]]:
    """Return the fields with their top-level types, and the names of those that need nested inference.

    If the new fields would exceed ``MAX_FIELDS``, only the most frequent ones get a column.
    """
    sort_order = ~col("name").isin(list(known_fields)), desc("rows"), "name"
    stats = _aggregate_kinds(values, "name").orderBy(*sort_order).take(MAX_FIELDS)
    selected_names = {
        *known_fields,
        *[row.name for row in stats if row.name not in known_fields][
            : MAX_FIELDS - len(known_fields)
        ],
    }
    used_names = {
        name.lower()
        for name in (
            *RESERVED_NAMES,
            *(field.column for field in known_fields.values()),
        )
    }
    fields, nested_names = dict(known_fields), []
    for row in sorted(
        (row for row in stats if row.name in selected_names),
        key=lambda row: (row.first_load, row.name),
    ):
        field = fields.get(row.name) or Field(
            row.name, _reserve_unique_name(row.name, used_names), row.first_load, {}
        )
        shape = shapes.merged([*field.shape.items(), ((), row.kinds)])
        fields[row.name] = replace(
            field, first_load=min(field.first_load, row.first_load), shape=shape
        )
        if shape[()] in ({OBJECT}, {ARRAY}):
            nested_names.append(row.name)
    return fields, nested_names


def _infer_nested_shapes(
    values: DataFrame, fields: list[Field], depth: int
) -> dict[str, Shape]:
    """Return each field's shape merged with the batch's paths down to ``depth``.

    At most ``MAX_PATHS + 1`` paths are collected per field, which is enough to detect that the limit is exceeded.
    """
    map_paths = lit(
        [
            [field.name, *path]
            for field in fields
            for path in shapes.get_map_paths(field.shape)
        ]
    )
    in_map = array_contains(
        map_paths.cast("array<array<string>>"), concat(array("name"), "path")
    )
    members = f"""transform(map_entries({MEMBERS}),
        entry -> struct(array_append(path, IF(in_map, '{ANY_MEMBER}', '{MEMBER}' || entry.key)), entry.value, true))"""
    elements = f"transform({ELEMENTS}, element -> struct(array_append(path, '{ELEMENT}'), element, true))"
    nodes_type = "ARRAY<STRUCT<path: ARRAY<STRING>, value: VARIANT, is_new: BOOLEAN>>"
    current_node = f"CAST(array(struct(path, value, false)) AS {nodes_type})"
    child_nodes = f"IF(is_new, coalesce(CAST({members} AS {nodes_type}), CAST({elements} AS {nodes_type})), NULL)"
    expand_expr = f"inline(coalesce({current_node} || {child_nodes}, {current_node}))"

    values = values.filter(col("name").isin([field.name for field in fields]))
    values = values.selectExpr(
        "*", "CAST(array() AS ARRAY<STRING>) AS path", "true AS is_new"
    )
    for _ in range(depth):
        values = values.withColumn("in_map", in_map).selectExpr(
            LOAD_NO, "name", expand_expr
        )
    sort_order = [size("path"), col("first_load"), col("path")]
    rows = top_rows_per_key(
        _aggregate_kinds(values, "name", "path"),
        ["name"],
        sort_order,
        MAX_PATHS + 1,
        "place",
    ).collect()
    rows_by_field = groupby(
        sorted(rows, key=lambda row: (row.name, row.place)), key=lambda row: row.name
    )
    known_shapes = {field.name: field.shape.items() for field in fields}
    return {
        name: shapes.merged(
            [*known_shapes[name], *((tuple(row.path), row.kinds) for row in group)]
        )
        for name, group in rows_by_field
    }


def _aggregate_kinds(values: DataFrame, *keys: str) -> DataFrame:
    """Aggregate the observed types (``kinds``), row count (``rows``) and earliest load (``first_load``) per key."""
    by_kind = values.selectExpr("*", KIND_EXPR).groupBy(*keys, "kind")
    stats = by_kind.agg(
        count("*").alias("rows"),
        F.min(LOAD_NO).alias(LOAD_NO),
        expr(f"bool_or({IS_LONG_NUMBER_EXPR}) AS is_long"),
    )
    return stats.groupBy(*keys).agg(
        expr(KINDS_AGG_EXPR),
        F.sum("rows").alias("rows"),
        F.min(LOAD_NO).alias("first_load"),
    )


def _has_deeper_nesting(shape: Shape, depth: int) -> bool:
    return any(
        len(path) == depth and kinds in ({OBJECT}, {ARRAY})
        for path, kinds in shape.items()
    )


def _is_read_compatible(write_type: DataType, read_type: DataType) -> bool:
    """Return whether ``read_type`` matches ``write_type`` or only adds struct fields, which Parquet reads as null."""
    if isinstance(write_type, ArrayType) and isinstance(read_type, ArrayType):
        return _is_read_compatible(write_type.elementType, read_type.elementType)
    if isinstance(write_type, StructType) and isinstance(read_type, StructType):
        return all(
            _is_read_compatible(field.dataType, read_type[field.name].dataType)
            for field in write_type
        )
    return write_type == read_type


def _reserve_unique_name(name: str, used_names: set[str]) -> str:
    """Return ``name``, with the first available numeric suffix on a collision, and record it in ``used_names``."""
    candidates = (
        name if suffix == 1 else f"{name}_{suffix}"
        for suffix in range(1, len(used_names) + 2)
    )
    column = next(
        candidate for candidate in candidates if candidate.lower() not in used_names
    )
    used_names.add(column.lower())
    return column
