"""Spark SQL string builders for per-column expressions on wide tables.

Every ``Column`` operation is a call into the JVM. Over hundreds of columns those calls take
seconds, whereas one SQL string is parsed in a single call.
"""

from collections.abc import Iterable


def name(column: str) -> str:
    """Quote and escape a column name so that it can contain any character."""
    return "`" + column.replace("`", "``") + "`"


def names(columns: Iterable[str]) -> list[str]:
    """Quote each column name."""
    return [name(column) for column in columns]


def as_double(column: str) -> str:
    """Return SQL that casts a column to double and replaces NaN with null."""
    return f"nanvl(double({name(column)}), NULL)"


def text(column: str) -> str:
    """Return SQL that casts a column to string."""
    return f"string({name(column)})"


def double_literal(value: float) -> str:
    """Return a SQL double literal with no loss of precision."""
    return f"double('{float(value)!r}')"


def text_literal(value: str) -> str:
    """Return a SQL string literal, hex-encoded to avoid escaping and ``${var}`` substitution."""
    return f"string(X'{value.encode().hex()}')"


def array(exprs: Iterable[str], element_type: str) -> str:
    """Return SQL for an array of ``exprs``, cast so that it is typed even when empty."""
    return f"CAST(array({', '.join(exprs)}) AS array<{element_type}>)"
