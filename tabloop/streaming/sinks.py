"""Idempotent sinks: replaying a micro-batch does not change the result.

Rows may arrive weeks late and must still be counted, which rules out watermarks. Processed data is
tracked in the output tables instead, so these sinks need no per-row streaming state.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabloop.operators.frames import collect_bounded, union_all
from tabloop.operators.joins import LookupTable
from tabloop.sources.files import Location
from tabloop.sources.outputs import MAX_PARTS, VersionedTable


class IncrementalAggregateTable:
    """A merge-on-read aggregate table that appends deltas, so the cost of an update is proportional to the new rows.

    ``merge`` reduces any union of deltas and totals to totals. It is applied on read and during
    compaction by ``VersionedTable.fold``, which keeps the number of stored deltas small.
    """

    def __init__(
        self,
        table: VersionedTable,
        merge: Callable[[DataFrame], DataFrame],
        max_parts: int = MAX_PARTS,
    ):
        self.table = table
        self.merge = merge
        self.max_parts = max_parts

    def add(self, delta_df: DataFrame, epoch_id: int) -> None:
        """Append a micro-batch's delta, unless its epoch has already been committed."""
        commit_metadata = self.table.notes()
        if commit_metadata and commit_metadata["epoch"] >= epoch_id:
            return
        self.table.append(delta_df, epoch=epoch_id)
        self.table.fold(self.merge, max_parts=self.max_parts)

    def read(self) -> DataFrame:
        """Return the merged totals. Deltas must be pre-aggregated, because a single part is returned without merging."""
        df = self.table.read()
        return df if len(self.table.parts()) == 1 else self.merge(df)


class DeduplicatingParquetSink:
    """A partitioned Parquet sink that deduplicates rows by ``key``.

    Duplicates of a row land in the same partition, so new rows are checked only against the partitions
    they touch. This also allows recovery from a partial write. Within those partitions, only files that
    overlap the new keys' range are read, which is almost none when keys increase monotonically. The
    values of the ``partition_by`` columns must be dates or strings that need no path escaping.
    """

    def __init__(
        self,
        folder: Location,
        schema: StructType,
        key: str,
        partition_by: Sequence[str],
    ):
        self.folder = folder
        self.schema = schema
        self.key = key
        self.partition_by = partition_by

    def _read(self, folders: Sequence[Location]) -> DataFrame:
        spark = self.folder.spark
        if paths := [folder.path for folder in folders if folder.exists()]:
            return spark.read.schema(self.schema).load(
                paths, "parquet", basePath=self.folder.path
            )
        return spark.createDataFrame([], self.schema).limit(0)

    def keys_near(self, df: DataFrame) -> DataFrame:
        """Return the stored keys that fall within the partitions and key ranges of ``df``."""
        partition_path = F.concat_ws(
            "/",
            *(F.concat_ws("=", F.lit(column), column) for column in self.partition_by),
        )
        key_ranges = collect_bounded(
            df.groupBy(partition_path).agg(F.min(self.key), F.max(self.key)),
            "folders in one micro-batch",
        )
        scans = [
            self._read([self.folder / path]).where(F.col(self.key).between(*bounds))
            for path, *bounds in key_ranges
        ]
        return union_all(scan.select(self.key) for scan in scans or [self._read([])])

    def _already_stored(self, df: DataFrame) -> LookupTable:
        """Return the keys of ``df`` that are already stored. The new keys are the join's build side; stored keys are streamed."""
        return LookupTable.of(
            LookupTable.stored(df.select(self.key)).join(
                self.keys_near(df), [self.key], "left_semi"
            )
        )

    def add(self, df: DataFrame) -> None:
        """Append the rows whose keys are not stored yet. ``df`` should be cached and must not contain duplicate keys."""
        if self.folder.exists():
            df = self._already_stored(df).join(df, [self.key], "left_anti")
        writer = df.hint("rebalance", *self.partition_by).write.mode("append")
        writer.partitionBy(*self.partition_by).parquet(self.folder.path)

    def read(self) -> DataFrame:
        return self._read([self.folder]).select(*self.schema.names)
