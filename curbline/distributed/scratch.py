"""Intermediate results, kept on shared storage so that they survive the loss of an executor."""

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession

from curbline.functions.sql import aliased_columns
from curbline.sources.parquet import write_bucketed


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Where none is set, a local session gets a temporary folder. A cluster cannot: its executors
    would each see a different one.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not scratch_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        scratch_dir = tempfile.mkdtemp(prefix="curbline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(table: DataFrame) -> DataFrame:
    """Materialize a table and truncate its lineage, for results that are read several times."""
    get_scratch_dir(table.sparkSession)
    return table.checkpoint()


def measured_checkpoint(table: DataFrame, **aggregates: str) -> tuple[DataFrame, dict]:
    """Run :func:`checkpoint` and collect aggregate metrics in the same pass."""
    observation = Observation()
    return (
        checkpoint(table.observe(observation, *aliased_columns(**aggregates))),
        observation.get,
    )


def spill(table: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but as Parquet, which is much faster to read back when large."""
    path = new_scratch_path(table.sparkSession, "spill")
    table.write.parquet(path, compression="zstd")
    return table.sparkSession.read.schema(table.schema).parquet(path)


class Relay:
    """Spills the successive large tables of an iterative job, retaining only the latest.

    Args:
        bucket_by: The join key used to derive each table from the previous one. The tables are
            bucketed by this column, so that only the other side of the join is shuffled.
    """

    def __init__(self, bucket_by: str | None = None) -> None:
        self._bucket_by = bucket_by
        self._written = None

    def spill(self, table: DataFrame) -> DataFrame:
        """Like :func:`spill`, but deletes the previous call's files, invalidating its result."""
        spark = table.sparkSession
        # Spark cleans up finished shuffle files only after the JVM garbage-collects their plans.
        spark._jvm.System.gc()
        path = new_scratch_path(spark, "relay")
        if self._bucket_by:
            spilled_df = write_bucketed(table, path, self._bucket_by)
        else:
            table.write.parquet(path, compression="zstd")
            spilled_df = spark.read.schema(table.schema).parquet(path)
        previous_path, self._written = (
            self._written,
            spark._jvm.org.apache.hadoop.fs.Path(path),
        )
        if previous_path is not None:
            previous_path.getFileSystem(
                spark._jsparkSession.sessionState().newHadoopConf()
            ).delete(previous_path, True)
        spark._jvm.System.gc()
        return spilled_df
