"""Helpers for building SQL identifiers, literals and aliased expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote ``name`` as an SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def join_identifiers(names: Iterable[str]) -> str:
    """Return the names as a comma-separated list of quoted SQL identifiers."""
    return ", ".join(map(quoted, names))


def text_literal(text: str) -> str:
    """Quote ``text`` as an SQL string literal. ``${...}`` is escaped to prevent Spark's variable substitution."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def all_not_null(names: Iterable[str]) -> str:
    """Build an SQL predicate that requires all the given columns to be non-null."""
    return " AND ".join(f"{quoted(name)} IS NOT NULL" for name in names)


def named(expressions: Mapping[str, str]) -> list[Column]:
    """Build aliased columns from a mapping of names to SQL expressions."""
    return [
        expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]
