"""Parquet tables with idempotent writes, so a retried job neither loses nor duplicates rows.

A table is a directory of numbered batches: ``batch=0``, ``batch=1`` and so on. Each batch is
written to a hidden staging directory and committed atomically by rename. Writing a batch ID at
or below the latest committed ID is a no-op. Reading with ``before`` returns the table as it was
before that batch. Tables require a single writer and a file system with atomic rename.

Committed files are immutable. A writer deletes only the superseded batches it wrote itself;
``superseded`` lists those left by earlier runs.
"""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from trendrank.operators.ordered import last_per_key
from trendrank.sources.folders import Folder

_BATCH_COLUMN = "batch"
_WHOLE_TABLE = "_whole_table"
_MERGED_FROM = "_merged_from"


class Table(ABC):
    """A directory of batches with a declared schema. Subclasses define how batches are combined."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str | StructType
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self._inherited: list[int] = []
        self._written: list[int] = []

    def batches(self, before: int | None = None) -> list[int]:
        """Return committed batch IDs in ascending order, cached once this instance has written."""
        if not self._written:
            self._inherited = sorted(map(int, self.folder.values_of(_BATCH_COLUMN)))
        return [
            n for n in self._inherited + self._written if before is None or n < before
        ]

    def superseded(self) -> list[str]:
        """Return the batch paths no longer needed for reads or for a retry of the latest batch."""
        return [self._path(batch_id) for batch_id in self._superseded()]

    @abstractmethod
    def _live_batches(self, before: int | None) -> list[int]:
        """Return the IDs of the batches needed to read the table."""

    def _superseded(self) -> list[int]:
        *older_ids, latest_id = self.batches() or [0]
        return sorted(set(older_ids).difference(self._live_batches(latest_id)))

    def _path(self, batch_id: int) -> str:
        return f"{self.folder.path}/{_BATCH_COLUMN}={batch_id}"

    def _batch(self, batch_id: int) -> Folder:
        return Folder(self.spark, self._path(batch_id))

    def _scan(
        self, paths: Iterable[str], schema: StructType | None = None
    ) -> DataFrame:
        schema = schema or self.schema
        if paths := list(paths):
            reader = self.spark.read.schema(schema).option("basePath", self.folder.path)
            return reader.parquet(*paths).selectExpr(*schema.names)
        null_exprs = (
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in schema
        )
        return self.spark.range(0).limit(0).selectExpr(*null_exprs)

    def _commit(
        self,
        rows: DataFrame,
        batch: int | None,
        partition_by: Sequence[str] = (),
        empty_folders: Iterable[str] = (),
    ) -> None:
        committed_ids = self.batches()
        if batch is None:
            batch = committed_ids[-1] + 1 if committed_ids else 0
        elif committed_ids and batch <= committed_ids[-1]:
            return
        staging_dir = self.folder / f"_staged-{uuid.uuid4().hex}"
        rows.to(self.schema).write.partitionBy(*partition_by).parquet(staging_dir.path)
        for name in empty_folders:
            (staging_dir / name).create()
        staging_dir.rename_to(self._batch(batch))

        self._written.append(batch)
        for batch_id in set(self._superseded()).intersection(self._written):
            self._written.remove(batch_id)
            self._batch(batch_id).remove()


class AppendTable(Table):
    """An append-only table. Any Parquet reader can read its directory directly."""

    def append(self, rows: DataFrame, batch: int | None = None) -> None:
        self._commit(rows, batch)

    def append_once(self, rows: DataFrame, token: str) -> None:
        """Append ``rows`` unless the latest batch has the same idempotency ``token``."""
        marker = f"_{token}"
        if not any(
            (self._batch(latest) / marker).exists() for latest in self.batches()[-1:]
        ):
            self._commit(rows, None, empty_folders=[marker])

    def read(self, before: int | None = None) -> DataFrame:
        return self._scan(map(self._path, self.batches(before)))

    def read_batch(self, batch_id: int) -> DataFrame:
        return self._scan([self._path(batch_id)])

    def _live_batches(self, before: int | None) -> list[int]:
        return self.batches(before)


class OverwriteTable(Table):
    """A table in which each batch fully replaces the previous version."""

    def replace(self, rows: DataFrame, batch: int | None = None) -> None:
        self._commit(rows, batch)

    def read(self, before: int | None = None) -> DataFrame:
        return self._scan(map(self._path, self._live_batches(before)))

    def _live_batches(self, before: int | None) -> list[int]:
        return self.batches(before)[-1:]


class KeyedTable(Table):
    """A merge-on-read table with one row per key. Each batch stores only changed rows.

    Once there are ``compact_after`` live batches, the most recent are compacted into one to limit
    read amplification. An older batch is included only if it is at most twice the combined size
    of the newer ones, so compaction cost scales with the changes rather than the table size.
    """

    compact_after = 10
    always_merged_bytes = 1024 * 1024

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ) -> None:
        super().__init__(spark, path, schema)
        self.keys = list(keys)

    def upsert(
        self, rows: DataFrame, batch: int | None = None, keep: Column | None = None
    ) -> None:
        """Upsert ``rows`` by key. The ``keep`` filter is applied only during a full compaction."""
        live_ids = self._live_batches(batch)
        if len(live_ids) < self.compact_after:
            self._commit(rows, batch)
            return
        updates = rows.to(self.schema).withColumn(
            _BATCH_COLUMN, F.lit(max(live_ids) + 1)
        )
        merge_ids = self._worth_merging(live_ids)
        merged = self._merged(self._versions(merge_ids).unionByName(updates))
        if merge_ids != live_ids:
            self._commit(
                merged,
                batch,
                empty_folders=[f"{_MERGED_FROM}={live_ids[len(merge_ids)] + 1}"],
            )
        else:
            retained = merged if keep is None else merged.filter(keep)
            self._commit(retained, batch, empty_folders=[_WHOLE_TABLE])

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest row per key. Spark pushes key filters and semi joins below the merge."""
        live_ids = self._live_batches(before)
        versions = self._versions(live_ids)
        return (
            self._merged(versions)
            if len(live_ids) > 1
            else versions.drop(_BATCH_COLUMN)
        )

    def _worth_merging(self, live_ids: list[int]) -> list[int]:
        newer_bytes = 0
        for index, batch_id in enumerate(live_ids):
            _, batch_bytes = self._batch(batch_id).files_and_bytes()
            if index and batch_bytes > max(2 * newer_bytes, self.always_merged_bytes):
                return live_ids[:index]
            newer_bytes += batch_bytes
        return live_ids

    def _merged(self, versions: DataFrame) -> DataFrame:
        return last_per_key(versions, self.keys, [_BATCH_COLUMN]).select(
            *self.schema.names
        )

    def _versions(self, batch_ids: list[int]) -> DataFrame:
        schema_with_batch = StructType(
            [*self.schema, StructField(_BATCH_COLUMN, LongType())]
        )
        return self._scan(map(self._path, batch_ids), schema_with_batch)

    def _live_batches(self, before: int | None) -> list[int]:
        """Return the IDs of batches not superseded by compaction, newest first."""
        live_ids, remaining_ids = [], self.batches(before)
        while remaining_ids:
            live_ids.append(batch_id := remaining_ids.pop())
            if (self._batch(batch_id) / _WHOLE_TABLE).exists():
                break
            for merged_from in self._batch(batch_id).values_of(_MERGED_FROM):
                remaining_ids = [n for n in remaining_ids if n < int(merged_from)]
        return live_ids


class PartitionedTable(Table):
    """A table with dynamic partition overwrite: a batch replaces only the partitions it contains.

    Partition values must be safe to use as directory names, such as integers or dates.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_by: str
    ) -> None:
        super().__init__(spark, path, schema)
        self.partition_by = partition_by
        self._contents: dict[int, list[str]] = {}

    def replace_partitions(
        self, rows: DataFrame, batch: int | None = None, emptied: Iterable[object] = ()
    ) -> None:
        """Overwrite the partitions in ``rows``, plus those in ``emptied`` even without new rows.

        Each task writes one file per partition value it holds, so repartition ``rows`` first.
        """
        partition_dirs = [f"{self.partition_by}={value}" for value in emptied]
        self._commit(rows, batch, [self.partition_by], partition_dirs)

    def partitions(self) -> list[str]:
        """Return the values of the non-empty partitions as strings."""
        paths = {
            value: self._partition(n, value) for value, n in self._owners(None).items()
        }
        return sorted(
            value for value, path in paths.items() if Folder(self.spark, path).names()
        )

    def read(
        self, values: Iterable[object] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the current rows of the partitions in ``values``, or of all partitions if None."""
        latest_ids = self._owners(before)
        selected = (
            latest_ids.keys()
            if values is None
            else latest_ids.keys() & map(str, values)
        )
        return self._scan(
            self._partition(latest_ids[value], value) for value in sorted(selected)
        )

    def purge(self) -> list[str]:
        """Delete this writer's superseded partitions; return paths of those from earlier runs."""
        latest_ids, stale_paths = self._owners(None), []
        for batch_id in self.batches():
            stale_values = [
                v for v in self._contents.pop(batch_id) if latest_ids[v] != batch_id
            ]
            for path in (self._partition(batch_id, value) for value in stale_values):
                if batch_id in self._written:
                    Folder(self.spark, path).remove()
                elif Folder(self.spark, path).names():
                    stale_paths.append(path)
        return stale_paths

    def _partition(self, batch_id: int, value: str) -> str:
        return f"{self._path(batch_id)}/{self.partition_by}={value}"

    def _owners(self, before: int | None) -> dict[str, int]:
        """Map each partition value to the ID of the latest batch that contains it."""
        latest_ids = {}
        for batch_id in self.batches(before):
            if batch_id not in self._contents:
                self._contents[batch_id] = self._batch(batch_id).values_of(
                    self.partition_by
                )
            latest_ids.update(dict.fromkeys(self._contents[batch_id], batch_id))
        return latest_ids

    def _live_batches(self, before: int | None) -> list[int]:
        return sorted(set(self._owners(before).values()))


def save(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as a new version of the table at ``path`` and return the stored rows."""
    table = OverwriteTable(rows.sparkSession, path, rows.schema)
    table.replace(rows)
    return table.read()


def load(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of a table written by ``save``."""
    versions = Folder(spark, path).values_of(_BATCH_COLUMN)
    if not versions:
        raise FileNotFoundError(f"no table has been saved at {path}")
    return spark.read.parquet(f"{path}/{_BATCH_COLUMN}={max(versions, key=int)}")
