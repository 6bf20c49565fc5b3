"""Batch and streaming readers for the input tables in a data directory."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from curbline.schemas import TABLE_SCHEMAS
from curbline.sources.codes import CodeLists
from curbline.sources.parquet import scan_parquet
from curbline.sources.storage import Folder

MAX_BYTES_PER_BATCH = 256 * 1024**3


class Tables:
    """Input tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark = spark
        self._data_dir = str(data_dir).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self._data_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return scan_parquet(self._spark, self.path(name), TABLE_SCHEMAS[name])

    def stream(
        self, name: str, max_bytes_per_batch: int = MAX_BYTES_PER_BATCH
    ) -> DataFrame:
        """Stream the existing and new files of a partitioned or unpartitioned table."""
        reader = self._spark.readStream.option(
            "maxBytesPerTrigger", max_bytes_per_batch
        )
        declared = StructType.fromDDL(TABLE_SCHEMAS[name])
        folder = Folder(self._spark, self.path(name))
        if folder.is_file():
            # The streaming file source only accepts a single file if its path is a glob.
            return reader.schema(declared).parquet(
                f"{self._data_dir}/{{{name}}}.parquet"
            )

        # The file source also returns partition columns last, regardless of the schema order. An
        # empty directory may later be populated with file_month partitions.
        partitioned_by = []
        while paths := folder.find("/".join(["[^_.]*=*"] * (len(partitioned_by) + 1))):
            partitioned_by = [level.partition("=")[0] for level in paths[0].split("/")]
        partition_cols = [
            col for col in partitioned_by or ["file_month"] if col in declared.names
        ]
        data_fields = [
            declared[col] for col in declared.names if col not in partition_cols
        ]
        schema = StructType([*data_fields, *(declared[col] for col in partition_cols)])
        return reader.schema(schema).parquet(folder.path).select(*declared.names)

    @cached_property
    def raw(self) -> DataFrame:
        """The raw trips table."""
        return self.read("raw_trips")

    @cached_property
    def codes(self) -> CodeLists:
        """The vendor, payment and trip code lookup tables used in cleaning."""
        return CodeLists(
            *(self.read(f"{name}_codes") for name in ("vendor", "payment", "trip"))
        )
