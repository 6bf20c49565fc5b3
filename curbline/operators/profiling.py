"""Data profiling: table shape, summary statistics, nulls, code usage and frequent values."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import NumericType

from curbline.distributed import quantiles
from curbline.distributed.lookups import broadcast_if_small
from curbline.distributed.scratch import checkpoint
from curbline.functions import clock, conditions, measures
from curbline.functions.sql import (
    inline_records,
    double,
    case_when,
    identifier,
    aliased_columns,
    string,
    string_array,
)
from curbline.operators.combining import fill_missing_keys, union_by_name
from curbline.schemas import ROUTE, SOURCE_COLUMNS
from curbline.settings import Rules
from curbline.sources.codes import CODE_COLUMNS

NUMERIC_STATISTICS = ("mean", "stddev", "min_value", *quantiles.QUARTILES, "max_value")


def preview(
    table: DataFrame, n_rows: int = 20, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``n_rows`` rows. Deterministic only when ordered by a unique key."""
    return (table.orderBy(*order_by) if order_by else table).limit(n_rows)


def table_shape(table: DataFrame) -> DataFrame:
    """Return a single row with ``n_rows`` and ``n_columns``."""
    return table.selectExpr("count(*) AS n_rows", f"{len(table.columns)} AS n_columns")


def schema_report(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Report each stage's column positions, names and types, along with its table shape."""

    def describe_schema(stage: str, table: DataFrame) -> DataFrame:
        columns = inline_records(
            {
                "column_no": position,
                "column_name": string(name),
                "data_type": string(data_type),
            }
            for position, (name, data_type) in enumerate(table.dtypes, start=1)
        )
        return table_shape(table).selectExpr(f"{string(stage)} AS stage", columns, "*")

    return union_by_name(
        [describe_schema(stage, table) for stage, table in stages.items()]
    )


def summary_stats(table: DataFrame, exact: bool = True) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and quartiles per column, ignoring nulls.

    Non-numeric columns get ``min_text`` and ``max_text`` instead of the numeric statistics.
    Exact quartiles are cheaper for low-cardinality columns such as codes, distances and amounts.
    Approximate quartiles (``exact=False``) suit columns in which nearly every value is distinct.
    """
    numeric_cols = [f.name for f in table.schema if isinstance(f.dataType, NumericType)]
    non_numeric_cols = [name for name in table.columns if name not in numeric_cols]
    default_rows = table.sparkSession.range(0, 1, numPartitions=1).selectExpr(
        f"explode({string_array(table.columns)}) AS column_name",
        "0L AS n_values",
        *(f"double(NULL) AS {name}" for name in NUMERIC_STATISTICS),
        *(f"string(NULL) AS {name}" for name in ("min_text", "max_text")),
    )
    summaries = []
    if numeric_cols:
        summaries.append(
            (_exact_summary if exact else _approx_summary)(table, numeric_cols)
        )
    if non_numeric_cols:
        text_aggs = {"min_text": "string(min({}))", "max_text": "string(max({}))"}
        summaries.append(
            _aggregate_per_column(
                table, non_numeric_cols, {"n_values": "count({})", **text_aggs}
            )
        )
    position = expr(f"array_position({string_array(table.columns)}, column_name)")
    return fill_missing_keys(default_rows, summaries, ["column_name"]).orderBy(position)


def stage_summaries(raw: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Summarise the main measures in the raw data and after the passenger and duration rules.

    A single pass counts each value by the last stage its trip reaches. Quartiles are exact
    observed values, without interpolation.
    """
    passed = conditions.cumulative_rule_conditions(raw, rules)
    stages = ("raw", "passengers", "duration")
    amount_cols = ("fare_amount", "total_amount")
    measure_exprs = {
        name: name for name in ("passenger_count", "trip_distance", *amount_cols)
    }
    measure_exprs["trip_dur_minute"] = measures.trip_minutes(raw)

    n_stages = case_when([(passed["duration"], "3"), (passed["passengers"], "2")], "1")
    stage_names = string_array(stages)
    needs_sign_repair = (
        f"stage <> 'raw' AND measure IN ({', '.join(map(string, amount_cols))})"
    )
    counts = (
        raw.selectExpr("*", f"{n_stages} AS n_stages")
        .transform(quantiles.histograms, ["n_stages"], measure_exprs, "measure")
        .selectExpr("*", f"explode(slice({stage_names}, 1, n_stages)) AS stage")
        .groupBy(
            "stage",
            "measure",
            *aliased_columns(value=f"if({needs_sign_repair}, abs(value), value)"),
        )
        .agg(*aliased_columns(n="sum(n)"))
    )
    return _describe_stages(counts, dict.fromkeys(stages, measure_exprs))


def summarise_cleaning_stages(raw: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Summarise every numeric column present at each of the final cleaning stages.

    The stages are ``passengers`` (after the passenger rule), ``features`` (the same trips with
    calendar and duration columns) and ``duration`` (after the duration rule). Negative amounts are
    made positive in all three. Runs in a single pass; quartiles are exact observed values, without
    interpolation.
    """
    passed = conditions.cumulative_rule_conditions(raw, rules)
    calendar = measures.calendar_parts(raw)
    passthrough_cols = (
        "vendorid",
        *ROUTE,
        "passenger_count",
        "trip_distance",
        "trip_type",
        "payment_type",
    )
    base_exprs = {name: name for name in passthrough_cols} | {
        "do_year": calendar["do_year"]
    }
    base_exprs |= {name: f"abs({name})" for name in ("fare_amount", "total_amount")}
    enriched_exprs = (
        base_exprs | calendar | {"trip_dur_minute": measures.trip_minutes(raw)}
    )
    enriched_exprs["trip_dur_second"] = measures.trip_seconds(raw)

    is_base_measure = f"array_contains({string_array(base_exprs)}, measure)"
    stages = f"array(if({is_base_measure}, 'passengers', NULL), 'features', if(lasts, 'duration', NULL))"
    counts = (
        raw.filter(passed["passengers"])
        .selectExpr(
            "*",
            f"({conditions.duration_at_least(raw, rules.min_minutes)}) IS TRUE AS lasts",
        )
        .transform(quantiles.histograms, ["lasts"], enriched_exprs, "measure")
        .selectExpr("*", f"explode(array_compact({stages})) AS stage")
        .groupBy("stage", "measure", "value")
        .agg(*aliased_columns(n="sum(n)"))
    )
    return _describe_stages(
        counts,
        {
            "passengers": base_exprs,
            "features": enriched_exprs,
            "duration": enriched_exprs,
        },
    )


def profile_columns(table: DataFrame, key: str) -> DataFrame:
    """Group by ``key`` and profile every other column: type, row and non-null counts, min and max.

    Numeric columns get ``min_value``, ``max_value`` and ``abs_sum``; others get ``min_text`` and
    ``max_text``. All columns share one aggregation. Used to reconcile a load with its source.
    """
    numeric_aggs = {
        "min_value": "double(min({}))",
        "max_value": "double(max({}))",
        "abs_sum": "sum(abs(double({})))",
    }
    text_aggs = {"min_text": "string(min({}))", "max_text": "string(max({}))"}
    defaults = dict.fromkeys(numeric_aggs, "double(NULL)") | dict.fromkeys(
        text_aggs, "string(NULL)"
    )
    defaults = {
        "column_name": "''",
        "data_type": "''",
        "n_rows": "_rows",
        "n_values": "0L",
    } | defaults

    aggregates, records = {"_rows": "count(*)"}, []
    for i, field in enumerate(field for field in table.schema if field.name != key):
        templates = (
            numeric_aggs if isinstance(field.dataType, NumericType) else text_aggs
        )
        templates = {"n_values": "count({})", **templates}
        aggregates |= {
            f"_{stat}_{i}": templates[stat].format(identifier(field.name))
            for stat in templates
        }
        data_type = field.dataType.simpleString().removesuffix("_ntz")
        metadata = {"column_name": string(field.name), "data_type": string(data_type)}
        records.append(
            defaults | metadata | {stat: f"_{stat}_{i}" for stat in templates}
        )
    aggregated = table.groupBy(key).agg(*aliased_columns(**aggregates))
    return aggregated.selectExpr(key, inline_records(records or [defaults])).filter(
        lit(bool(records))
    )


def null_profile(trips: DataFrame) -> DataFrame:
    """Count nulls per column, overall and in rows with no vendor, and flag all-null columns."""
    return _aggregate_per_column(
        trips,
        trips.columns,
        {
            "n_rows": "count(*)",
            "n_null": "count_if({} IS NULL)",
            "n_null_without_vendor": "count_if({} IS NULL AND vendorid IS NULL)",
        },
    ).selectExpr("*", "n_rows > 0 AND n_null = n_rows AS all_null")


def code_domain_profile(
    trips: DataFrame, code_lists: Mapping[str, DataFrame]
) -> DataFrame:
    """Count rows per code, with its ``label`` and whether it is ``listed`` in the lookup table.

    ``code_lists`` may contain any of ``vendor``, ``rate``, ``payment`` and ``trip``.
    """
    columns = [CODE_COLUMNS[name] for name in code_lists]
    labels = union_by_name(
        [
            codes.selectExpr(
                f"{string(column)} AS column_name", "id AS code", f"{name} AS label"
            )
            for column, (name, codes) in zip(columns, code_lists.items())
        ]
    )
    return (
        trips.groupBy(*columns)
        .count()
        .unpivot("count", columns, "column_name", "code")
        .filter("code IS NOT NULL")
        .groupBy("column_name", "code")
        .agg(*aliased_columns(n_rows="sum(count)"))
        .join(broadcast_if_small(labels), ["column_name", "code"], "left")
        .selectExpr(
            "column_name", "code", "label IS NOT NULL AS listed", "label", "n_rows"
        )
    )


def approx_distinct_profile(
    raw: DataFrame, columns: Sequence[str] = SOURCE_COLUMNS, log2_registers: int = 14
) -> DataFrame:
    """Compute non-null and approximate distinct counts per column, by file month and for ``all``.

    Builds a HyperLogLog sketch per month and column, then merges the sketches to get the overall
    estimate without a second pass. The default sketch size has a standard error of 0.8%.
    """
    hashes = {
        c: f"if({identifier(c)} IS NULL, NULL, xxhash64({identifier(c)}))"
        for c in columns
    }
    # Hash in a generator so it uses codegen; inside the sketch aggregate it would be interpreted.
    hashed = raw.selectExpr(
        inline_records([{"_month": "trunc(file_month, 'MM')", **hashes}])
    )
    templates = {
        "n_values": "count({})",
        "sketch": f"hll_sketch_agg({{}}, {log2_registers:d})",
    }
    monthly_sketches = _aggregate_per_column(
        hashed, columns, templates, keys=["_month"]
    )
    period = clock.month_label("year(_month)", "month(_month)")
    estimate = "least(hll_sketch_estimate(hll_union_agg(sketch)), sum(n_values))"
    return (
        monthly_sketches.selectExpr(f"explode(array({period}, 'all')) AS period", "*")
        .groupBy("period", "column_name")
        .agg(*aliased_columns(n_values="sum(n_values)", approx_distinct=estimate))
    )


def find_frequent_values(
    table: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return value combinations found in at least ``min_share`` of rows with non-null ``columns``.

    The ``n_rows`` counts are exact. Map-side aggregation means that the more values repeat, the
    less data is shuffled.
    """
    non_null_rows = table.filter(
        " AND ".join(f"{identifier(name)} IS NOT NULL" for name in columns)
    )
    counts = checkpoint(
        non_null_rows.groupBy(*columns).agg(*aliased_columns(n_rows="count(*)"))
    )
    return (
        counts.withColumn("_total", counts.selectExpr("sum(n_rows)").scalar())
        .filter(f"n_rows >= {double(min_share)} * _total")
        .drop("_total")
    )


def _describe_stages(
    counts: DataFrame, measures_by_stage: Mapping[str, Iterable[str]]
) -> DataFrame:
    """Summarise histograms into one row per stage and measure, including those with no values."""
    default_rows = inline_records(
        {"stage": string(stage), "measure": string(measure), "n_values": "0L"}
        for stage in measures_by_stage
        for measure in measures_by_stage[stage]
    )
    keys = ["stage", "measure"]
    summaries = quantiles.describe(counts, keys, interpolate=False)
    return fill_missing_keys(
        counts.sparkSession.sql(f"SELECT {default_rows}"), [summaries], keys
    )


def _exact_summary(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    column_exprs = {name: identifier(name) for name in columns}
    counts = quantiles.histograms(table, [], column_exprs, "column_name")
    return quantiles.describe(counts, ["column_name"])


def _approx_summary(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    templates = {
        "n_values": "count({})",
        "mean": "avg(double({}))",
        "stddev": "stddev_samp({})",
        "min_value": "double(min({}))",
        "max_value": "double(max({}))",
        "quartiles": "percentile_approx(double({}), array(0.25, 0.5, 0.75))",
    }
    quartiles = (
        f"quartiles[{i}] AS {name}" for i, name in enumerate(quantiles.QUARTILES)
    )
    return (
        _aggregate_per_column(table, columns, templates)
        .selectExpr("*", *quartiles)
        .drop("quartiles")
    )


def _aggregate_per_column(
    table: DataFrame,
    columns: Sequence[str],
    templates: Mapping[str, str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Apply each aggregate template to each column in one pass, giving one row per column."""
    aggregates = {
        f"{stat}_{i}": template.format(identifier(column))
        for i, column in enumerate(columns)
        for stat, template in templates.items()
    }
    rows = inline_records(
        {"column_name": string(column)} | {stat: f"{stat}_{i}" for stat in templates}
        for i, column in enumerate(columns)
    )
    return (
        table.groupBy(*keys).agg(*aliased_columns(**aggregates)).selectExpr(*keys, rows)
    )
