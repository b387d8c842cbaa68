"""Quote and escape identifiers and literals for generated Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable


def identifier(name: str) -> str:
    """Quote a column or function name."""
    return "`" + name.replace("`", "``") + "`"


def string(value: str) -> str:
    """Format ``value`` as an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def numeric_literal(value: float) -> str:
    """Format a numeric literal. Floats get a ``D`` suffix, or Spark would parse them as decimal."""
    return f"{value!r}D" if isinstance(value, float) else str(value)


def not_in(column: str, values: Iterable[str]) -> str:
    """Build a ``NOT IN`` predicate on ``column``, which Spark evaluates as a single set lookup."""
    literals = ", ".join(string(value) for value in values)
    return f"{identifier(column)} NOT IN ({literals})" if literals else "true"
