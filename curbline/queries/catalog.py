"""Discovery of predefined queries and their reference SQL."""

import importlib
import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "ingest",
    "profiles",
    "audits",
    "steps",
    "cleaning",
    "duplicates",
    "dashboard",
    "traffic",
    "zones",
    "models",
    "streams",
)
_SHARED_SQL = Path(__file__).parent / "shared"


def all_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in topic order."""
    modules = (importlib.import_module(f"curbline.queries.{topic}") for topic in TOPICS)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def load_reference_sql(query: Query) -> str | None:
    """Load a query's DuckDB reference SQL, if any, which reads views named after the input tables.

    Each ``${name}`` placeholder expands to the subquery in ``shared/name.sql``.
    """
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return _expand_sql_template(path) if path.exists() else None


def _expand_sql_template(path: Path) -> str:
    def expand_placeholder(match: re.Match) -> str:
        return f"(\n{_expand_sql_template(_SHARED_SQL / f'{match[1]}.sql')})"

    return re.sub(r"\$\{(\w+)\}", expand_placeholder, path.read_text())
