"""Infer a column type that losslessly represents every value observed in a JSON field.

A shape maps each path inside the field to the value types observed there. Shapes are merged by set union, so a
field's inferred type is independent of both value order and other fields.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

Path = tuple[str, ...]
Shape = Mapping[Path, frozenset[str]]

# Path segments: a named member (the name follows the dot), any member of a map, and the elements of an array.
MEMBER, ANY_MEMBER, ELEMENT = ".", "*", "[]"

# Value types are Spark type names plus these three. A long number may lose precision as a double.
OBJECT = "OBJECT"
ARRAY = "ARRAY"
LONG_NUMBER = "LONG_NUMBER"
JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    OBJECT: "object",
    ARRAY: "array",
}
BIGINT_DIGITS, MAX_DECIMAL_DIGITS = 19, 38


def merged(entries: Iterable[tuple[Path, Iterable[str]]]) -> Shape:
    """Merge entries into one shape, preserving path order and unioning the value types of each path."""
    shape: dict[Path, frozenset[str]] = defaultdict(frozenset)
    for path, value_types in entries:
        shape[path] |= frozenset(value_types)
    return dict(shape)


def json_types(value_types: Iterable[str]) -> set[str]:
    """Return the JSON types that correspond to the given value types."""
    return {JSON_TYPES.get(value_type, "number") for value_type in value_types}


def get_map_paths(shape: Shape) -> list[Path]:
    """Return the paths of objects that have been collapsed to maps."""
    return [path[:-1] for path in shape if path[-1:] == (ANY_MEMBER,)]


def collapse_widest_object_to_map(shape: Shape) -> Shape:
    """Collapse the object with the most named members to a map. A shape with no named members is unchanged."""
    widths = {
        path: sum(segment.startswith(MEMBER) for segment in segments)
        for path, segments in _steps(shape).items()
    }
    widest = max(widths, key=widths.get, default=())

    def collapse_path(path: Path) -> Path:
        head = path[: len(widest)]
        rest = path[len(widest) :]
        return (
            (*head, ANY_MEMBER, *rest[1:])
            if head == widest and rest and rest[0].startswith(MEMBER)
            else path
        )

    return merged(
        (collapse_path(path), value_types) for path, value_types in shape.items()
    )


def infer_column_type(shape: Shape) -> DataType:
    """Infer the narrowest type for a shape, falling back to string for incompatible or unknown value types.

    Spark requires struct field names to be case-insensitively unique, so objects that violate this become maps.
    """
    child_segments = _steps(shape)

    def infer_type(paths: list[Path]) -> DataType:
        value_types = frozenset().union(*(shape[path] for path in paths))
        children: dict[str, list[Path]] = defaultdict(list)
        for path in paths:
            for segment in child_segments.get(path, ()):
                children[segment].append((*path, segment))
        if value_types == {ARRAY} and children:
            return ArrayType(infer_type(children[ELEMENT]))
        if value_types == {OBJECT} and children:
            if len(
                {segment.lower() for segment in children} - {ANY_MEMBER, MEMBER}
            ) < len(children):
                return MapType(
                    StringType(),
                    infer_type([path for group in children.values() for path in group]),
                )
            return StructType(
                [
                    StructField(segment[1:], infer_type(group))
                    for segment, group in children.items()
                ]
            )
        if json_types(value_types) == {"number"}:
            return _infer_numeric_type(value_types)
        return BooleanType() if value_types == {"BOOLEAN"} else StringType()

    return infer_type([()])


def _steps(shape: Shape) -> dict[Path, list[str]]:
    child_segments: dict[Path, list[str]] = {}
    for path in filter(None, shape):
        child_segments.setdefault(path[:-1], []).append(path[-1])
    return child_segments


def _infer_numeric_type(types: frozenset[str]) -> DataType:
    if "DOUBLE" in types:
        return StringType() if LONG_NUMBER in types else DoubleType()
    decimals = [
        tuple(map(int, re.findall(r"\d+", name)))
        for name in types
        if name.startswith("DECIMAL")
    ]
    if not decimals:
        return LongType()
    scale = max(scale for _, scale in decimals)
    digits = scale + max(
        BIGINT_DIGITS * ("BIGINT" in types),
        *(precision - scale for precision, scale in decimals),
    )
    return (
        DecimalType(digits, scale)
        if digits <= MAX_DECIMAL_DIGITS
        else _infer_numeric_type(types | {"DOUBLE"})
    )
