"""Key-based upserts and deletes on plain Parquet tables."""

import json
import uuid
from bisect import bisect_left
from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from curbline.distributed.lookups import apply_join_hint, null_safe_join_condition
from curbline.functions.sql import column_map, identifier
from curbline.sources.parquet import repartition_for_write, write_partitioned
from curbline.sources.storage import Folder

CHANGE_SETS_PER_SNAPSHOT = 16
_METADATA_FILE = "_table.json"


class KeyedTable:
    """A merge-on-read table in which each partition is a snapshot plus subsequent change sets.

    An upsert writes only the changed rows. :meth:`read` merges them with the snapshots of the
    affected partitions, and each partition is periodically compacted into a new snapshot.

    Each write goes to its own subdirectory and is committed by creating its version's manifest.
    Readers therefore never see partial writes, and an interrupted write is safe to retry.
    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        """Open an existing table."""
        self._spark = spark
        self.path = path
        self._folder = Folder(spark, path)
        if not self._folder.has(_manifest_name(0)):
            raise FileNotFoundError(f"there is no keyed table at {path}")
        metadata = json.loads(self._folder.read_text(_METADATA_FILE))
        self.schema = StructType.fromJson(metadata["schema"])
        self.keys = metadata["keys"]
        self.part_by = metadata["part_by"]
        metadata_fields = (
            StructType().add("_version", "long").add("_deleted", "boolean")
        )
        self._change_schema = StructType([*self.schema, *metadata_fields]).toNullable()

    @classmethod
    def open_or_create(
        cls, path: str, df: DataFrame, keys: Sequence[str], part_by: str = "0"
    ) -> "KeyedTable":
        """Open the table, first creating it from ``df`` as version 0 if it does not exist.

        Args:
            df: The initial data. If streaming, only its schema is used and the table starts empty.
            part_by: A non-null integer partition expression over the keys. Rows that tend to
                change together should share a partition.
        """
        folder = Folder(df.sparkSession, path)
        if not folder.has(_manifest_name(0)):
            metadata = {
                "schema": df.schema.jsonValue(),
                "keys": list(keys),
                "part_by": part_by,
            }
            folder.write_text(_METADATA_FILE, json.dumps(metadata))
            partitions = {}
            if not df.isStreaming:
                partitioned_df = repartition_for_write(
                    _add_partition_column(df, part_by), ["_part"]
                )
                partitions = _write_snapshots(partitioned_df, folder, 0)
            _commit(folder, {"version": 0, "parts": partitions, "last_batch": None})
        table = cls(df.sparkSession, path)
        if (table.schema.names, table.keys, table.part_by) != (
            df.columns,
            list(keys),
            part_by,
        ):
            raise ValueError(
                f"{path} holds a table with other columns or keys, or in other parts"
            )
        return table

    @property
    def version(self) -> int:
        """The latest committed version, found by exponential search to avoid listing manifests."""

        def is_missing(version: int) -> bool:
            return not self._folder.has(_manifest_name(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    @property
    def last_batch(self) -> Mapping | None:
        """The ``batch`` metadata from the latest upsert that provided it."""
        return self._manifest()["last_batch"]

    def parts_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition IDs for ``df``, which must contain the key columns."""
        return [
            partition
            for (partition,) in df.selectExpr(self.part_by).distinct().collect()
        ]

    def read(
        self, partitions: Iterable[int] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the given partitions (default: all) as of ``version`` (default: latest)."""
        selected = self._parts(partitions, version)
        changed = {p: files for p, files in selected.items() if files["changes"]}
        df = self._scan("snapshot", {p: selected[p] for p in selected.keys() - changed})
        if not changed:
            return df

        changes = latest_changes = self._scan("changes", changed)
        if any(len(files["changes"]) > 1 for files in changed.values()):
            key_cols = ", ".join(map(identifier, self.keys))
            max_version_expr = (
                f"max(_version) OVER (PARTITION BY {key_cols}) AS _newest"
            )
            latest_changes = changes.selectExpr("*", max_version_expr).filter(
                "_version = _newest"
            )
        df = df.union(latest_changes.filter("NOT _deleted").select(*self.schema.names))
        if not any(files["snapshot"] for files in changed.values()):
            return df

        n_changes = sum(sum(files["changes"].values()) for files in changed.values())
        changed_keys = apply_join_hint(changes.select(*self.keys), n_changes)
        snapshots = self._scan("snapshot", changed)
        join_condition = null_safe_join_condition(snapshots, changed_keys, self.keys)
        return df.union(snapshots.join(changed_keys, join_condition, "left_anti"))

    def read_inserted(self, partitions: Iterable[int]) -> DataFrame:
        """Read partitions without merging. Only valid if each key is written at most once."""
        selected = self._parts(partitions)
        inserts = self._scan("changes", selected).select(*self.schema.names)
        return self._scan("snapshot", selected).union(inserts)

    def upsert(
        self, df: DataFrame, delete_if: str = "false", batch: Mapping | None = None
    ) -> None:
        """Insert or replace rows by key, and delete the keys of those that match ``delete_if``.

        Args:
            df: The changes to apply, with at most one row per key.
            batch: Metadata identifying the source batch, committed atomically with the rows.
        """
        manifest = self._manifest()
        version = manifest["version"] + 1
        metadata_cols = column_map(
            _version=f"{version:d}L", _deleted=f"({delete_if}) IS TRUE"
        )
        changes = df.withColumns(metadata_cols).to(self._change_schema)
        subdir = _write_data_files(
            self._gathered(changes), self._folder, f"changes-{version}"
        )
        written_df = self._spark.read.schema("_part string").parquet(
            f"{self.path}/{subdir}"
        )

        partitions_to_compact = []
        for partition, n_rows in written_df.groupBy("_part").count().collect():
            files = manifest["parts"].setdefault(
                partition, {"snapshot": [], "changes": {}}
            )
            files["changes"][subdir] = n_rows
            # Stagger thresholds so partitions updated together are not all compacted at once.
            threshold = (
                CHANGE_SETS_PER_SNAPSHOT + int(partition) % CHANGE_SETS_PER_SNAPSHOT
            )
            if len(files["changes"]) >= threshold:
                partitions_to_compact.append(int(partition))
        manifest.update(version=version, last_batch=batch or manifest["last_batch"])
        _commit(self._folder, manifest)
        if partitions_to_compact:
            self.compact(partitions_to_compact)

    def compact(self, partitions: Collection[int] | None = None) -> None:
        """Compact pending changes in the given partitions (default: all) into new snapshots.

        The snapshots are committed as a new version. Old files are retained for active readers.
        """
        manifest = self._manifest()
        if changed := [
            p for p, files in self._parts(partitions).items() if files["changes"]
        ]:
            version = manifest["version"] + 1
            df = self._gathered(self.read(map(int, changed)))
            retained = {
                p: manifest["parts"][p] for p in manifest["parts"].keys() - changed
            }
            compacted = _write_snapshots(df, self._folder, version)
            _commit(
                self._folder,
                {**manifest, "version": version, "parts": retained | compacted},
            )

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Add ``_part`` and rebalance so each partition goes to one task, or several if large."""
        return _add_partition_column(df, self.part_by).hint("rebalance", "_part")

    def _manifest(self, version: int | None = None) -> dict:
        """Load a manifest: each partition's snapshot directory (if any) and rows per change set."""
        name = _manifest_name(self.version if version is None else version)
        return json.loads(self._folder.read_text(name))

    def _parts(
        self, partitions: Iterable[int] | None, version: int | None = None
    ) -> dict[str, dict]:
        entries = self._manifest(version)["parts"]
        return (
            entries
            if partitions is None
            else {p: entries[p] for p in map(str, partitions) if p in entries}
        )

    def _scan(self, kind: str, partitions: Mapping[str, dict]) -> DataFrame:
        paths = (
            f"{self.path}/{subdir}/_part={p}"
            for p in partitions
            for subdir in partitions[p][kind]
        )
        schema = self.schema if kind == "snapshot" else self._change_schema
        return self._spark.read.schema(schema).parquet(*paths)


def _manifest_name(version: int) -> str:
    return f"_versions/{version}.json"


def _add_partition_column(df: DataFrame, part_by: str) -> DataFrame:
    return df.withColumns(column_map(_part=f"bigint({part_by})"))


def _write_data_files(partitioned_df: DataFrame, table_dir: Folder, prefix: str) -> str:
    """Write to a unique subdirectory so retries cannot collide, and return its name."""
    subdir = f"{prefix}-{uuid.uuid4().hex[:8]}"
    write_partitioned(partitioned_df, f"{table_dir.path}/{subdir}", ["_part"])
    return subdir


def _write_snapshots(
    partitioned_df: DataFrame, table_dir: Folder, version: int
) -> dict[str, dict]:
    subdir = _write_data_files(partitioned_df, table_dir, f"snapshot-{version}")
    partitions = (
        path.rpartition("=")[2] for path in table_dir.find(f"{subdir}/_part=*")
    )
    return {
        partition: {"snapshot": [subdir], "changes": {}} for partition in partitions
    }


def _commit(table_dir: Folder, manifest: dict) -> None:
    table_dir.create_text(_manifest_name(manifest["version"]), json.dumps(manifest))
