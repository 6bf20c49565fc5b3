"""Parsing, validation and schema inference for trip data stored as CSV lines.

The input has one row per line: ``line_id``, ``file_name``, ``line_no`` and ``line_text``. Line 1 is
the file's header. Quoting is not supported, and names and fields are trimmed of spaces. Headers are
joined to the distributed lines, so a file is never collected into a single task.
"""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame

from curbline.distributed.lookups import join_lookup
from curbline.distributed.scratch import checkpoint
from curbline.functions.csv_fields import matches_type_format, parse_field
from curbline.functions.sql import (
    all_of,
    column_map,
    pushdown_barrier,
    case_when,
    identifier,
    aliased_columns,
    string,
    string_array,
)
from curbline.schemas import SOURCE_COLUMNS, SOURCE_TYPES

MAX_COLUMNS = 10_000

_IS_HEADER = "line_no = 1"
_IS_DATA = "line_no > 1 AND trim(line_text) <> ''"
_SOURCE_NAMES = string_array(SOURCE_COLUMNS)
# Approximate size of a file name, as an equivalent count of numeric values.
_NAME_WIDTH = 20

# Type categories for a trimmed `field`. The first matching condition applies.
_FIELD_TYPE_CONDITIONS = {
    "n_empty": "field = ''",
    "n_decimal": f"contains(field, '.') AND {matches_type_format('field', 'double')}",
    "n_int": f"{parse_field('field', 'int')} IS NOT NULL",
    "n_timestamp": f"{parse_field('field', 'timestamp_ntz')} IS NOT NULL",
    "n_bigint": f"{parse_field('field', 'bigint')} IS NOT NULL",
    "n_longer": matches_type_format("field", "bigint"),
    "n_other": "true",
}


def year_pattern(year: int) -> str:
    """Return the glob pattern for a year's CSV files."""
    return f"*{year}*.csv"


def file_name_matches(pattern: str) -> str:
    """Build a predicate matching ``file_name`` against a glob with ``*`` and ``?`` wildcards."""
    like = re.sub(r"([\\%_])", r"\\\1", pattern).replace("*", "%").replace("?", "_")
    # The `contains` filters are redundant, but unlike LIKE they let Parquet skip row groups.
    filters = [
        f"contains(file_name, {string(part)})"
        for part in re.findall(r"[^*?]+", pattern)
    ]
    return all_of(*filters, f"file_name LIKE {string(like)}")


def parse_file_headers(lines: DataFrame, pattern: str = "*") -> DataFrame:
    """Return ``file_name`` and lowercase column ``names`` for each matching file with a header."""
    return (
        lines.filter(all_of(_IS_HEADER, file_name_matches(pattern)))
        .groupBy("file_name")
        .agg(*aliased_columns(names=_header_names_expr("max(line_text)")))
    )


def parse_trips(lines: DataFrame, pattern: str = "*") -> DataFrame:
    """Parse matching files that have a header into ``file_name`` and the typed source columns.

    Fields are mapped by each file's header, ignoring case and column order. Missing, empty and
    unparseable fields become null. Unknown and extra fields are ignored.
    """
    values = (
        f"{parse_field(name, dtype)} AS {name}" for name, dtype in SOURCE_TYPES.items()
    )
    return _extract_source_fields(lines, pattern).selectExpr("file_name", *values)


def parse_inferred(lines: DataFrame, pattern: str = "*") -> DataFrame:
    """Parse all columns of the matching files using the types from :func:`infer_schema`.

    No values are dropped: only empty and missing fields become null. ``file_name`` comes first,
    prefixed with underscores if it collides with a header name. Other columns are sorted by name.
    """
    inferred = infer_schema(lines, pattern).select("column_name", "inferred_type")
    types = dict(sorted(inferred.take(MAX_COLUMNS + 1)))
    if len(types) > MAX_COLUMNS:
        raise ValueError(
            f"the files name over {MAX_COLUMNS} columns; do they all have a header?"
        )
    file_column = "file_name"
    while file_column in types:
        file_column = f"_{file_column}"
    fields = {f"field_{i}": name for i, name in enumerate(types)}
    sql_types = {
        name: dtype.replace("timestamp", "timestamp_ntz")
        for name, dtype in types.items()
    }
    values = (
        f"CAST(nullif({field}, '') AS {sql_types[name]}) AS {identifier(name)}"
        for field, name in fields.items()
    )
    return _extract_fields(lines, pattern, fields).selectExpr(
        f"file_name AS {file_column}", *values
    )


def faulty_lines(lines: DataFrame, pattern: str = "*") -> DataFrame:
    """Return lines that :func:`parse_trips` would pad, truncate or partly null, with a reason."""
    unparseable = ", ".join(
        f"if({name} <> '' AND {parse_field(name, dtype)} IS NULL, {string(name)}, NULL)"
        for name, dtype in sorted(SOURCE_TYPES.items())
    )
    bad_columns = pushdown_barrier(f"concat_ws(',', {unparseable})")
    reason = case_when(
        [
            ("n_fields < n_names", "'too_few_fields'"),
            ("n_fields > n_names", "'too_many_fields'"),
            ("bad_columns <> ''", "'unreadable_field'"),
        ]
    )
    return (
        _extract_source_fields(lines, pattern)
        .selectExpr("*", f"{bad_columns} AS bad_columns")
        .withColumns(column_map(reason=reason))
        .filter("reason IS NOT NULL")
        .select(
            "line_id",
            "file_name",
            "line_no",
            "reason",
            "n_fields",
            "bad_columns",
            "line_text",
        )
    )


def check_headers(lines: DataFrame, pattern: str = "*") -> DataFrame:
    """Validate each file's header against the trip schema and flag files matching ``pattern``."""
    # Group by the header text instead of aggregating it, so the full scan uses hash aggregation.
    files = (
        lines.groupBy(
            "file_name", *aliased_columns(header=f"if({_IS_HEADER}, line_text, '')")
        )
        .agg(*aliased_columns(n=f"count_if({_IS_DATA})"))
        .groupBy("file_name")
        .agg(*aliased_columns(header="max(header)", n_data_lines="sum(n)"))
        .withColumns(
            column_map(names=f"array_remove({_header_names_expr('header')}, '')")
        )
    )
    return files.select(
        "file_name",
        *aliased_columns(
            selected=file_name_matches(pattern),
            n_columns="size(names)",
            missing_columns=f"array_join(sort_array(array_except({_SOURCE_NAMES}, names)), ',')",
            unknown_columns=f"array_join(sort_array(array_except(names, {_SOURCE_NAMES})), ',')",
            exact_layout=f"names = {_SOURCE_NAMES}",
        ),
        "n_data_lines",
    )


def infer_schema(lines: DataFrame, pattern: str = "*") -> DataFrame:
    """Infer the narrowest type for each column and count its values by type.

    Scans all values without sampling. ``n_other`` counts those that can only be read as strings.
    """
    headers = checkpoint(parse_file_headers(lines, pattern))
    columns = headers.selectExpr(
        "file_name", "names", "posexplode(names) AS (position, column_name)"
    ).filter("column_name <> '' AND array_position(names, column_name) = position + 1")
    counts = _count_field_types(lines.filter(file_name_matches(pattern)), headers)
    type_counts = {
        name: f"sum(if(kind = {n}, count, 0))"
        for n, name in enumerate(_FIELD_TYPE_CONDITIONS)
    }
    inferred_type = case_when(
        [
            ("n_filled = 0", "'string'"),
            ("n_filled = n_int", "'int'"),
            ("n_filled = n_int + n_bigint", "'bigint'"),
            ("n_filled = n_integer + n_decimal", "'double'"),
            ("n_filled = n_timestamp", "'timestamp'"),
        ],
        "'string'",
    )
    return (
        columns.join(counts, ["file_name", "position"], "left")
        .groupBy("column_name")
        .agg(*aliased_columns(n_files="count(DISTINCT file_name)", **type_counts))
        .withColumns(column_map(n_integer="n_int + n_bigint + n_longer"))
        .withColumns(
            column_map(n_filled="n_integer + n_decimal + n_timestamp + n_other")
        )
        .select(
            "column_name",
            *aliased_columns(inferred_type=inferred_type),
            *("n_files", "n_empty", "n_integer", "n_decimal", "n_timestamp", "n_other"),
        )
    )


def _header_names_expr(header: str) -> str:
    return f"transform(split({header}, ','), name -> lower(trim(name)))"


def _extract_source_fields(lines: DataFrame, pattern: str) -> DataFrame:
    return _extract_fields(lines, pattern, {name: name for name in SOURCE_COLUMNS})


def _extract_fields(
    lines: DataFrame, pattern: str, columns: Mapping[str, str]
) -> DataFrame:
    """Split data lines into string columns, adding ``n_fields`` and the header's ``n_names``.

    Args:
        columns: Mapping from output column name to header name.
    """
    header_names = f"CAST({string_array(columns.values())} AS ARRAY<STRING>)"
    layouts = parse_file_headers(lines, pattern).selectExpr(
        "file_name",
        "size(names) AS n_names",
        f"transform({header_names}, name -> int(array_position(names, name)) - 1) AS positions",
    )
    fields = pushdown_barrier("split(line_text, ',')")
    field_exprs = (
        f"trim(get(fields, positions[{n}])) AS {c}" for n, c in enumerate(columns)
    )
    return (
        lines.filter(all_of(_IS_DATA, file_name_matches(pattern)))
        .transform(
            join_lookup,
            layouts,
            ["file_name"],
            values_per_row=_NAME_WIDTH + len(columns),
        )
        .selectExpr("*", f"{fields} AS fields")
        .selectExpr(*lines.columns, "n_names", "size(fields) AS n_fields", *field_exprs)
    )


def _count_field_types(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Count fields by file, header ``position`` and ``kind``. Missing fields count as empty."""
    widths = headers.selectExpr("file_name", "size(names) AS n_names")
    fields = pushdown_barrier("split(line_text, ',')")
    type_index = case_when(
        (cond, str(n)) for n, cond in enumerate(_FIELD_TYPE_CONDITIONS.values())
    )
    return (
        lines.filter(_IS_DATA)
        .transform(join_lookup, widths, ["file_name"], values_per_row=_NAME_WIDTH)
        .selectExpr("file_name", "n_names", f"{fields} AS fields")
        .selectExpr("*", "explode(sequence(0, n_names - 1)) AS position")
        .withColumns(column_map(field="coalesce(trim(get(fields, position)), '')"))
        .groupBy("file_name", "position", *aliased_columns(kind=type_index))
        .count()
    )
