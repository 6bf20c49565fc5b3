"""Helpers for building Spark SQL expression strings and passing them to the DataFrame API."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def double(value: float) -> str:
    """Return a DOUBLE literal. A bare ``0.2`` would be a DECIMAL, whose arithmetic differs."""
    return f"double('{float(value)!r}')"


def string(value: str) -> str:
    """Return an escaped STRING literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def string_array(values: Iterable[str]) -> str:
    """Return an ARRAY<STRING> literal."""
    return f"array({', '.join(map(string, values))})"


def identifier(name: str) -> str:
    """Quote a column name with backticks so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def all_of(*conditions: str) -> str:
    """Combine the conditions with AND, or return ``true`` if there are none."""
    return " AND ".join(f"({condition})" for condition in conditions) or "true"


def case_when(cases: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE expression that takes the first matching ``(condition, value)`` pair."""
    branches = " ".join(f"WHEN {condition} THEN {value}" for condition, value in cases)
    return f"CASE {branches} ELSE {otherwise} END"


def inline_records(records: Iterable[Mapping[str, object]]) -> str:
    """Generate one row per record, where each record maps column names to expressions."""
    structs = (
        "named_struct("
        + ", ".join(f"{string(k)}, {v}" for k, v in record.items())
        + ")"
        for record in records
    )
    return f"inline(array({', '.join(structs)}))"


def pushdown_barrier(expression: str) -> str:
    """Wrap an expensive expression in a single-row generator to block predicate pushdown.

    Spark pushes a filter below a projection by inlining the projected expression, once per
    reference. It cannot do so with a generator.
    """
    return f"explode(array({expression}))"


def fingerprint(values: Sequence[str]) -> dict[str, str]:
    """Return a null-safe 128-bit hash of the values, as ``hash_a`` and ``hash_b``.

    Spark's hash skips nulls, so a bitmask of the null positions is hashed too.
    """
    null_mask = " + ".join(
        f"if({value} IS NULL, {1 << n}L, 0L)" for n, value in enumerate(values)
    )
    seeds = {"hash_a": 1, "hash_b": 2}
    return {
        name: f"xxhash64({seed}, {null_mask}, {', '.join(values)})"
        for name, seed in seeds.items()
    }


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased columns for ``select``, ``groupBy`` and ``agg``."""
    return [
        F.expr(f"{expr} AS {identifier(name)}") for name, expr in expressions.items()
    ]


def column_map(**expressions: str) -> dict[str, Column]:
    """Convert SQL expressions to a name-to-column mapping for ``withColumns``."""
    return {name: F.expr(expr) for name, expr in expressions.items()}
