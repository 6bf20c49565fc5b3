"""Multi-year backfill using the single-year cleaning job."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from curbline.distributed.concurrency import map_concurrently
from curbline.functions import money
from curbline.functions.sql import aliased_columns
from curbline.operators import csv_lines
from curbline.plans.cleaning import CleaningRun, run_cleaning_job
from curbline.plans.ledger import StatusStore
from curbline.settings import Rules
from curbline.sources.codes import CodeLists
from curbline.sources.parquet import publish

log = logging.getLogger(__name__)


def backfill_years(
    lines: DataFrame,
    codes: CodeLists,
    years: Sequence[int],
    output_dir: str,
    rules: Rules = Rules(),
    rerun: bool = False,
) -> DataFrame:
    """Write ``<year>/staged`` and ``<year>/clean`` for each year, and return each year's totals.

    Each run reads that year's files, filters to drop-offs in that year and writes all cleaning
    reports. Completed years are skipped unless ``rerun`` is set, so calling this again resumes an
    interrupted backfill.
    """
    if not years:
        raise ValueError("name at least one year")
    spark = lines.sparkSession
    status_store = StatusStore(spark, f"{output_dir}/_ledger")

    def process_year(year: int) -> None:
        pattern = csv_lines.year_pattern(year)
        year_dir = f"{output_dir}/{year}"
        table_dirs = f"{year_dir}/staged", f"{year_dir}/clean"
        with status_store.working_on(str(year)):
            cleaning_run = run_cleaning_job(
                lines, codes, pattern, year, *table_dirs, rules
            )
            file_headers = csv_lines.parse_file_headers(lines, pattern)
            publish(_totals(year, file_headers, cleaning_run), f"{year_dir}/totals")
        log.info("Finished %d", year)

    pending = [
        year
        for year in sorted(set(years))
        if rerun or not status_store.is_finished(str(year))
    ]
    map_concurrently(spark, process_year, pending)
    return spark.read.parquet(*(f"{output_dir}/{year}/totals" for year in set(years)))


def _totals(year: int, file_headers: DataFrame, cleaning_run: CleaningRun) -> DataFrame:
    return (
        cleaning_run.clean.agg(
            *aliased_columns(
                n_clean="count(*)", income=money.sum_dollars("total_amount")
            )
        )
        .withColumns(
            {
                "n_files": _row_count(file_headers),
                "n_staged": _row_count(cleaning_run.staged),
            }
        )
        .selectExpr(f"{year:d} AS run_year", "n_files", "n_staged", "n_clean", "income")
    )


def _row_count(df: DataFrame) -> Column:
    return df.selectExpr("count(*)").scalar()
