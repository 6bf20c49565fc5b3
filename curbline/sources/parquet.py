"""Read and write Parquet tables: staged deliveries, the clean table and published reports."""

import posixpath
import threading
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from datetime import datetime, timezone
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr
from pyspark.sql.types import StructType

from curbline.distributed.concurrency import map_concurrently
from curbline.functions.sql import fingerprint, identifier, aliased_columns
from curbline.schemas import CLEAN_COLUMNS
from curbline.sources.storage import Folder

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_FILES = 32

_running_writes = Counter()
_running_writes_lock = threading.Lock()


def require_columns(
    df: DataFrame, columns: Iterable[str], description: str
) -> DataFrame:
    """Return the DataFrame unchanged, or raise ``ValueError`` listing all missing columns."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in columns if name.lower() not in present]
    if missing:
        raise ValueError(f"{description} lacks the columns {', '.join(missing)}")
    return df


def scan_parquet(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet table. An explicit schema avoids the job that infers it from a file footer."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def repartition_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Repartition rows to avoid large per-task sorts in :func:`write_partitioned`.

    A few outliers, such as rows with bad timestamps, can exhaust a task's open file limit and force
    it to sort all remaining rows. If a counting pass finds such a task, all but the largest output
    partitions are rebalanced to Spark's advisory partition size. The largest are not shuffled.

    The input is evaluated more than once, so it must be deterministic.
    """
    if not partition_by:
        return df
    max_writers = int(
        df.sparkSession.conf.get(OPEN_FILES_SETTING, None) or MAX_OPEN_FILES
    )
    columns = [*map(identifier, partition_by)]
    partition_hash = fingerprint(columns)["hash_a"]
    layout = df.select(
        *aliased_columns(task="spark_partition_id()", part=partition_hash)
    )
    tasks_at_limit = (
        layout.distinct().groupBy("task").count().filter(f"count >= {max_writers}")
    )
    if not max_writers or tasks_at_limit.isEmpty():
        return df
    largest = (
        layout.groupBy("part")
        .count()
        .orderBy(desc("count"), "part")
        .take(max_writers - 1)
    )
    is_large = expr(partition_hash).isin([row.part for row in largest])
    return df.filter(is_large).union(
        df.filter(~is_large).hint("rebalance", *map(col, columns))
    )


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write a new Parquet directory, using concurrent writers for partitioned output.

    By default, Spark first sorts each task's rows by partition, uncompressed, which spills many
    times their size to disk. Here a task only sorts the rows that remain after it has opened
    ``MAX_OPEN_FILES`` files, or the session's ``OPEN_FILES_SETTING`` limit if one is set.
    :func:`repartition_for_write` keeps that remainder small.
    """
    with _enable_concurrent_writers(df.sparkSession) if partition_by else nullcontext():
        df.write.partitionBy(*partition_by).parquet(path)


def write_bucketed(df: DataFrame, path: str, bucket_by: str) -> DataFrame:
    """Write a new bucketed Parquet table that can be joined on ``bucket_by`` without a shuffle.

    The bucket count equals the number of shuffle partitions. Spark reads bucketing metadata only
    from the catalog, so the table is registered there until the returned DataFrame is resolved.
    """
    spark = df.sparkSession
    name = f"spark_catalog.default.curbline_{uuid.uuid4().hex}"
    writer = df.write.bucketBy(
        int(spark.conf.get("spark.sql.shuffle.partitions")), bucket_by
    )
    with _enable_concurrent_writers(spark):
        # The catalog would resolve a relative path against the warehouse directory.
        writer.saveAsTable(
            name, "parquet", path=Folder(spark, path).address(), compression="zstd"
        )
    try:
        return spark.table(name)
    finally:
        # The table is external, so dropping it does not delete its files.
        spark.sql(f"DROP TABLE {name}")


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a Parquet table, :func:`replacing` any previous version, and read it back."""
    spark = df.sparkSession
    with (
        replacing(spark, path) if Folder(spark, path).exists() else nullcontext(path)
    ) as out_dir:
        write_partitioned(
            repartition_for_write(df, partition_by), out_dir, partition_by
        )
    written_df = scan_parquet(spark, path, df.schema)
    return written_df.select(*df.columns) if partition_by else written_df


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging directory that replaces ``path`` if the block succeeds.

    The existing table is untouched until then, so a failed write loses no data and a table can be
    derived from its previous version. That version is then archived to a :func:`new_history_path`;
    nothing is deleted. Raises ``FileExistsError`` if ``path`` contains anything but a table.
    """
    target = Folder(spark, path)
    if target.exists() and not _is_table_folder(spark, target):
        raise FileExistsError(
            f"{path} holds something other than an earlier copy of a table"
        )
    backup = Folder(spark, new_history_path(target.path))
    staging = Folder(spark, f"{backup.path}-draft")
    yield staging.path

    if target.exists():
        target.move_to(backup.path)
    try:
        staging.move_to(path)
    finally:
        if backup.exists() and not target.exists():
            backup.move_to(path)
    spark.catalog.refreshByPath(path)


def new_history_path(path: str) -> str:
    """Return a unique archive path in a hidden sibling directory: ``.<name>.history/<time>``."""
    parent, name = posixpath.split(path)
    version = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    return posixpath.join(parent, f".{name}.history", version)


def publish_all(tables: Mapping[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    """:func:`publish` several tables concurrently, each to a subdirectory named after it."""
    spark = next(iter(tables.values())).sparkSession
    written_dfs = map_concurrently(
        spark, lambda n: publish(tables[n], f"{out_dir}/{n}"), tables
    )
    return dict(zip(tables, written_dfs))


def stage_parquet(raw: DataFrame, path: str) -> DataFrame:
    """Stage raw trips as Parquet so that downstream steps do not parse the text again."""
    return publish(raw, path)


def write_clean(
    clean: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Publish the clean table after validating that it has the columns that reports require."""
    return publish(
        require_columns(clean, CLEAN_COLUMNS, "the clean table"), path, partition_by
    )


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Set ``OPEN_FILES_SETTING``, if it is unset, until the session's last active write ends."""
    session = spark._jsparkSession
    with _running_writes_lock:
        is_managed = (
            session in _running_writes
            or spark.conf.get(OPEN_FILES_SETTING, None) is None
        )
        if is_managed:
            spark.conf.set(OPEN_FILES_SETTING, MAX_OPEN_FILES)
            _running_writes[session] += 1
    try:
        yield
    finally:
        if is_managed:
            with _running_writes_lock:
                _running_writes[session] -= 1
                if not _running_writes[session]:
                    del _running_writes[session]
                    spark.conf.unset(OPEN_FILES_SETTING)


def _is_table_folder(spark: SparkSession, folder: Folder) -> bool:
    """Check if a directory is empty or has only Spark Parquet files or one column's partitions."""
    if folder.is_file():
        return False
    names = folder.find("[^_.]*")
    if not names:
        return folder.has("_{SUCCESS,temporary}") or not folder.has("*")
    if all(fnmatchcase(name, "part-*.parquet") for name in names):
        return True
    column = names[0].partition("=")[0]
    is_partitioned = all(name.startswith(f"{column}=") for name in names)
    sampled_dirs = (
        Folder(spark, f"{folder.path}/{name}") for name in {names[0], names[-1]}
    )
    return is_partitioned and all(
        _is_table_folder(spark, subdir) for subdir in sampled_dirs
    )
