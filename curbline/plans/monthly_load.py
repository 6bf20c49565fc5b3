"""Incremental loading of monthly batches into the clean table."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from curbline.distributed.scratch import new_scratch_path
from curbline.functions import clock, money
from curbline.functions.sql import aliased_columns
from curbline.operators.cleaning import clean_trips
from curbline.plans.ledger import StatusStore
from curbline.settings import Rules
from curbline.sources.codes import CodeLists
from curbline.sources.parquet import (
    repartition_for_write,
    new_history_path,
    publish,
    scan_parquet,
    write_partitioned,
)
from curbline.sources.storage import Folder

log = logging.getLogger(__name__)

# Each batch has its own partition within a pickup month, so late-arriving rows can be added to an
# earlier month, and a batch can be overwritten, without rewriting rows from other batches.
PARTITIONS = ("pu_year", "pu_month", "file_month")


class MonthlyLoad:
    """Loads ``raw`` into a partitioned Parquet table, one batch per ``file_month``."""

    def __init__(
        self, raw: DataFrame, codes: CodeLists, table_dir: str, rules: Rules = Rules()
    ) -> None:
        self._raw = raw
        self._clean = clean_trips(raw, codes, rules, keep=["trip_id", "file_month"])
        self._folder = Folder(raw.sparkSession, table_dir)
        self._ledger = StatusStore(raw.sparkSession, f"{table_dir}/_ledger")

    def pending(self) -> list[date]:
        """Return the months whose batches have not been fully loaded, oldest first."""
        months = sorted(
            month for (month,) in self._raw.select("file_month").distinct().collect()
        )
        return [
            month for month in months if not self._ledger.is_finished(month.isoformat())
        ]

    def load(self, month: date) -> None:
        """Load one batch, overwriting any rows previously loaded from it."""
        self._load(month, self._clean)

    def run(self) -> DataFrame:
        """Load pending batches sequentially, each from its own files, and return the table."""
        months = self.pending()
        batches = self._by_delivery(months)
        for month in months:
            self._load(month, batches)
        return self.read()

    def read(self) -> DataFrame:
        """Return the rows loaded so far."""
        if not self._folder.find("pu_year=*"):
            return self._clean.limit(0)
        return scan_parquet(
            self._clean.sparkSession, self._folder.path, self._clean.schema
        )

    def _by_delivery(self, months: list[date]) -> DataFrame:
        """Return the clean trips, partitioning them by ``file_month`` in one pass if needed."""
        first_file = next(iter(self._raw._jdf.inputFiles()), "")
        if len(months) < 2 or "/file_month=" in first_file:
            return self._clean
        pending_trips = self._clean.filter(col("file_month").isin(months))
        return publish(
            pending_trips,
            new_scratch_path(pending_trips.sparkSession, "deliveries"),
            ["file_month"],
        )

    def _load(self, month: date, batches: DataFrame) -> None:
        batch = batches.filter(f"file_month = {clock.date_literal(month)}")
        spark = batch.sparkSession
        table_dir = self._folder.path
        history_dir = new_history_path(f"{table_dir}/{month}")
        with self._ledger.working_on(month.isoformat()):
            batch = repartition_for_write(batch, PARTITIONS)
            write_partitioned(batch, f"{history_dir}-draft", PARTITIONS)
            for src_dir, dst_dir in (
                (table_dir, history_dir),
                (f"{history_dir}-draft", table_dir),
            ):
                for partition in Folder(spark, src_dir).find(
                    f"pu_year=*/pu_month=*/file_month={month}"
                ):
                    Folder(spark, f"{src_dir}/{partition}").move_to(
                        f"{dst_dir}/{partition}"
                    )
        log.info("Loaded the delivery of %s", month)


def describe_partitions(trips: DataFrame) -> DataFrame:
    """Return trip, batch and late-arriving trip counts and income per pickup month."""
    batch_totals = trips.groupBy(*PARTITIONS).agg(
        *aliased_columns(n="count(*)", cents=money.sum_cents("total_amount"))
    )
    is_late = "trunc(file_month, 'MM') > make_date(pu_year, pu_month, 1)"
    return batch_totals.groupBy("pu_year", "pu_month").agg(
        *aliased_columns(
            n_trips="sum(n)",
            n_deliveries="count(*)",
            n_late=f"sum(if({is_late}, n, 0))",
            income=money.cents_to_dollars("sum(cents)"),
        )
    )
