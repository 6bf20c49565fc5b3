"""Jobs that write the clean table and report on rejected rows."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession

from curbline.distributed.concurrency import map_concurrently
from curbline.functions.sql import inline_records, aliased_columns, string
from curbline.operators import audits, cleaning, csv_lines, duplicates, profiling
from curbline.settings import Rules
from curbline.sources.codes import CodeLists
from curbline.sources.parquet import (
    publish,
    replacing,
    scan_parquet,
    stage_parquet,
    write_clean,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleaningRun:
    """Output tables of a cleaning job. See :func:`run_cleaning_job` for the ``reports`` keys."""

    staged: DataFrame
    clean: DataFrame
    reports: Mapping[str, DataFrame]


def write_clean_trips(
    raw: DataFrame,
    codes: CodeLists,
    output_dir: str,
    rules: Rules = Rules(),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Clean and write the trips, overwriting any existing output."""
    return write_clean(cleaning.clean_trips(raw, codes, rules, keep), output_dir)


def run_cleaning_job(
    lines: DataFrame,
    codes: CodeLists,
    pattern: str,
    year: int,
    staging_dir: str,
    output_dir: str,
    rules: Rules = Rules(),
    preview_size: int = 20,
) -> CleaningRun:
    """Stage one year's CSV files, clean the staged data, and write data quality reports.

    A rerun replaces the clean table and its reports atomically. The reports are written to
    ``_reports`` inside ``output_dir``, which readers of the clean table skip:

    - ``summary``: summary statistics for every staged column.
    - ``stage_summaries``: summary statistics for the numeric columns between cleaning steps.
    - ``audits``: the number of rows flagged by each audit.
    - ``suspects``: the full flagged rows, as staged, with their audit name and source file.
    - ``previews``: up to ``preview_size`` arbitrary flagged rows per audit.
    - ``shapes``: row and column counts before and after cleaning.
    """
    rules, spark = replace(rules, year=year), lines.sparkSession
    staged, n_staged, audit_counts = _stage_and_audit(
        lines, pattern, staging_dir, rules
    )
    trips = staged.drop("file_name")
    clean = cleaning.clean_trips(trips, codes, rules)
    schemas = {}

    def write_report(name: str, df: DataFrame) -> DataFrame:
        schemas[name] = df.schema
        return publish(df, f"{temp_dir}/_reports/{name}")

    def write_clean_and_shapes() -> None:
        observation = Observation()
        clean.observe(observation, *aliased_columns(n_rows="count(*)")).write.mode(
            "append"
        ).parquet(temp_dir)
        shapes = [
            _build_shape_record("staged", n_staged, trips),
            _build_shape_record("clean", observation.get["n_rows"], clean),
        ]
        write_report("shapes", _records_to_df(spark, shapes))

    def write_audit_failures_and_previews() -> None:
        audit_failures = write_report(
            "suspects", audits.explode_audit_failures(staged, rules)
        )
        write_report("previews", audits.preview_suspects(audit_failures, preview_size))

    steps = [
        lambda: write_report(
            "stage_summaries", profiling.summarise_cleaning_stages(trips, rules)
        ),
        lambda: write_report("summary", profiling.summary_stats(trips)),
        lambda: write_report("audits", audit_counts),
        write_clean_and_shapes,
        write_audit_failures_and_previews,
    ]
    with replacing(spark, output_dir) as temp_dir:
        map_concurrently(spark, lambda step: step(), steps)
    reports = {
        name: scan_parquet(spark, f"{output_dir}/_reports/{name}", schemas[name])
        for name in schemas
    }
    return CleaningRun(staged, scan_parquet(spark, output_dir, clean.schema), reports)


def quarantine_rejected_trips(
    raw: DataFrame, codes: CodeLists, quarantine_dir: str, rules: Rules = Rules()
) -> DataFrame:
    """Write rejected trips partitioned by rule, and reconcile row counts against the input."""
    rejected = publish(
        cleaning.get_rejected_trips(raw, codes, rules), quarantine_dir, ["rule_name"]
    )
    n_raw, n_rejected = raw.count(), rejected.count()
    n_clean = cleaning.enrich_valid_trips(raw, codes, rules).count()
    if n_rejected + n_clean != n_raw:
        raise RuntimeError(
            f"{n_rejected} rejected and {n_clean} clean trips do not make {n_raw}"
        )
    return rejected


def write_distinct_trips(raw: DataFrame, output_dir: str) -> DataFrame:
    """Deduplicate trips, keeping the first occurrence, and overwrite any existing output."""
    return publish(duplicates.dedupe_trips(raw), output_dir)


def _stage_and_audit(
    lines: DataFrame, pattern: str, staging_dir: str, rules: Rules
) -> tuple[DataFrame, int, DataFrame]:
    """Stage the trips and return the table, with row and audit counts observed during the write."""
    parsed = csv_lines.parse_trips(lines, pattern)
    observation = Observation()
    conditions = audits.audit_conditions(parsed, rules)
    metrics = aliased_columns(
        n_rows="count(*)",
        **{audit: f"count_if({conditions[audit]})" for audit in conditions},
    )
    staged = stage_parquet(parsed.observe(observation, *metrics), staging_dir)
    counts = observation.get
    audit_records = [{"audit": audit, "n_rows": counts[audit]} for audit in conditions]
    return staged, counts["n_rows"], _records_to_df(lines.sparkSession, audit_records)


def _build_shape_record(stage: str, n_rows: int, df: DataFrame) -> dict[str, str | int]:
    log.info("The %s table has %d rows and %d columns", stage, n_rows, len(df.columns))
    return {"stage": stage, "n_rows": n_rows, "n_columns": len(df.columns)}


def _records_to_df(
    spark: SparkSession, records: Sequence[Mapping[str, str | int]]
) -> DataFrame:
    literals = (
        {
            name: string(v) if isinstance(v, str) else f"{v:d}L"
            for name, v in record.items()
        }
        for record in records
    )
    return spark.sql(f"SELECT {inline_records(literals)}")
