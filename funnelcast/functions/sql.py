"""Helpers for building Spark SQL expression strings.

Deal tables are about 80 columns wide. Building their projections as strings takes one JVM call,
whereas the Column API takes several per operator and column.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def quote_all(texts: Iterable[str]) -> str:
    """Return comma-separated string literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(quote, texts))


def array_of(items: Iterable[str], element_type: str) -> str:
    """Build an array from the given expressions, cast so that it is typed even when empty."""
    return f"CAST(array({', '.join(items)}) AS ARRAY<{element_type}>)"


def case_by_model(expressions: Mapping[str, str]) -> str:
    """Build a CASE that selects the expression for the row's ``model_name``."""
    when_clauses = " ".join(
        f"WHEN {quote(model)} THEN {expression}"
        for model, expression in expressions.items()
    )
    return f"CASE model_name {when_clauses} END" if when_clauses else "NULL"


def rounded_sort_key(expression: str) -> str:
    """Build a sort key with nine-decimal precision, so that floating-point summation order does not break ties."""
    return f"rint(({expression}) * 1e9)"


def aliased_columns(**expressions: str) -> list[Column]:
    """Build aliased columns from ``name="SQL expression"`` pairs, for ``agg`` and ``select``."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def sums(*names: str) -> list[Column]:
    """Return the sum of each column, aliased to its original name."""
    return aliased_columns(**{name: f"sum({name})" for name in names})
