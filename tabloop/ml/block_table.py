"""A stored table of serialised data blocks, with multi-key aggregation in a single Spark job."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import chain, groupby
from urllib.parse import unquote, urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloop.functions.columns import literal_array
from tabloop.operators.frames import get_num_partitions, union_all
from tabloop.session import overridden, get_shuffle_partitions
from tabloop.sources.files import temporary_folder

FAN_IN = 16
BLOCK_SCHEMA = "block binary"
ROW_GROUP_BYTES = 128 * 1024 * 1024
BLOCKS_PER_TASK = 64
TASK_BYTES = 1024 * 1024 * 1024
# Up to this size, a table on a mounted filesystem stays in the page cache of every machine that reads it.
MAX_MOUNTED_BYTES = 6 * 1024 * 1024 * 1024
# Shuffling and merging one value of a partial aggregate takes about as long as reading this many bytes of blocks.
BYTES_PER_VALUE = 50
# Up to this many values in total, collecting the last partial aggregates is cheaper than another merge stage.
MAX_COLLECTED_VALUES = 2_000_000
OPEN_COST_CONF = "spark.sql.files.openCostInBytes"
MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
# Rows are megabytes in size, so the Parquet writer must check its buffer size after every row.
_WRITER_OPTIONS = {
    "parquet.block.size": ROW_GROUP_BYTES,
    "parquet.enable.dictionary": False,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}
_PARTIALS_SCHEMA = "key long, task long, part binary"

# Not a ``type`` statement: that would be pickled by name, and executors would need this package installed.
Batches = Iterable[pa.RecordBatch]


class SerialisedFunction:
    """A function that is pickled once, together with its code, and reused by the tasks of many jobs."""

    def __init__(self, function: Callable):
        self._function = function
        self._pickled = cloudpickle.dumps(function)

    def __call__(self, *args):
        return self._function(*args)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def block_row(block: tuple) -> pa.RecordBatch:
    """Serialise a block into a one-row batch. Blocks are plain tuples of arrays, so they unpickle without this package."""
    return pa.record_batch({"block": [pickle.dumps(block)]})


def _read(path: str) -> Batches:
    with pa.OSFile(path) as file:
        yield from pq.ParquetFile(
            file, buffer_size=65_536, pre_buffer=False
        ).iter_batches(1, use_threads=False)


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Deserialise the blocks in a batch, or in the files listed in its ``path`` column."""
    batches = (
        chain.from_iterable(map(_read, batch["path"].to_pylist()))
        if "path" in batch.schema.names
        else [batch]
    )
    return (
        pickle.loads(block.as_buffer())
        for block_batch in batches
        for block in block_batch["block"]
    )


def _list_local_paths(rows: DataFrame) -> list[str]:
    """Return the table's file paths if all are on a local filesystem, otherwise an empty list."""
    files = list(map(urlsplit, sorted(rows.inputFiles())))
    return (
        [unquote(file.path) for file in files]
        if all(file.scheme == "file" for file in files)
        else []
    )


def choose_task_count(spark: SparkSession, n_blocks: int) -> int:
    """Return a task count that fills whole waves of one task per core, as each task emits partial aggregates every pass."""
    cores = spark.sparkContext.defaultParallelism
    return min(n_blocks, cores * math.ceil(n_blocks / cores / BLOCKS_PER_TASK))


class BlockTable:
    """Rows produced by ``block_row``, stored in the shared folder until the table is dropped.

    If that folder is mounted, tasks read the files directly, because transferring blocks from the JVM costs more
    than most passes do. If it is not mounted, or the table is large, Spark reads and caches them.
    """

    def __init__(self, rows: DataFrame, compression: str = "snappy"):
        self.spark = rows.sparkSession
        self._folder = temporary_folder(self.spark, "blocks")
        rows.write.options(**_WRITER_OPTIONS).parquet(
            (self._folder / "rows").path, compression=compression
        )
        self._rows = self.spark.read.schema(BLOCK_SCHEMA).parquet(
            (self._folder / "rows").path
        )
        self._n_bytes = self._folder.size()
        self._paths = (
            _list_local_paths(self._rows) if self._n_bytes <= MAX_MOUNTED_BYTES else []
        )
        self.n_tasks = len(self._paths) or self._cache()
        self._scans: dict[tuple[int, int], DataFrame] = {}

    def _cache(self) -> int:
        """Persist the rows and return their partition count."""
        # Spark would divide a small table's row groups into splits, all but one of them empty. Those would
        # run as tasks in every pass and occupy cores that the key groups need.
        with (
            overridden(self.spark, OPEN_COST_CONF, str(TASK_BYTES)),
            overridden(self.spark, MAX_PARTITION_BYTES_CONF, str(TASK_BYTES)),
        ):
            return max(get_num_partitions(self._rows.persist()), 1)

    def _scan(self, n_groups: int, files_per_task: int = 1) -> DataFrame:
        """Return all blocks, or their file paths, once per key group. The ``team`` column is the group index."""
        if (key := (n_groups, files_per_task)) not in self._scans and self._paths:
            n_reads = n_groups * self.n_tasks
            paths = literal_array(self._paths)
            columns = (
                f"{paths}[int(id % {self.n_tasks})] as path",
                f"id div {self.n_tasks} as team",
            )
            self._scans[key] = self.spark.range(
                n_reads, numPartitions=n_reads // files_per_task
            ).selectExpr(*columns)
        elif key not in self._scans:
            self._scans[key] = union_all(
                self._rows.selectExpr("*", f"{n} as team") for n in range(n_groups)
            )
        return self._scans[key]

    def files_per_task(self, n_numbers: int, max_files: int) -> int:
        """Choose how many files each task reads when the aggregates hold ``n_numbers`` values.

        Assumes the number of key groups grows by the same factor. More groups scan the blocks more often, but
        fewer tasks emit partial aggregates for each key.
        """
        divisors = (
            n
            for n in range(1, min(len(self._paths), max_files) + 1)
            if self.n_tasks % n == 0
        )
        shuffle_cost = self.n_tasks * n_numbers * BYTES_PER_VALUE
        return min(
            divisors,
            key=lambda n: n * self._n_bytes + shuffle_cost / n * (n < self.n_tasks),
            default=1,
        )

    def drop(self) -> None:
        self._rows.unpersist()
        self._folder.remove()

    def rewritten(self, transform_fn: Callable[[tuple], tuple]) -> "BlockTable":
        """Return a new table with ``transform_fn`` applied to each block, and drop this one."""
        return self.rewritten_by_task(partial(map, transform_fn))

    def rewritten_by_task(
        self, transform_fn: Callable[[Iterator[tuple]], Iterable[tuple]]
    ) -> "BlockTable":
        """Like ``rewritten``, but ``transform_fn`` takes an iterator over a task's blocks, so it can merge them."""

        def transform_partition(batches: Batches) -> Batches:
            return map(
                block_row, transform_fn(chain.from_iterable(map(_blocks, batches)))
            )

        new_table = BlockTable(
            self._scan(1).mapInArrow(transform_partition, BLOCK_SCHEMA),
            "none" if self._paths else "snappy",
        )
        self.drop()
        return new_table

    def aggregate(
        self,
        key_groups: Sequence[Sequence[int]],
        map_fn: Callable[[tuple, Sequence[int]], Iterable[tuple]],
        merge_fn: Callable[[int, tuple, tuple], tuple],
        finalise_fn: Callable[[int, tuple], tuple],
    ) -> dict[int, tuple]:
        """Aggregate all blocks per key. Partial aggregates and results are plain tuples.

        Each of the ``key_groups`` scans the blocks with its own tasks. ``map_fn`` yields a block's partial aggregate
        for each key, and ``merge_fn`` combines them in a deterministic order by tree aggregation. The task that holds
        the total applies ``finalise_fn``, so only final results are collected.
        """

        def aggregate_blocks(
            blocks: Iterator[tuple], keys: Sequence[int]
        ) -> Iterable[tuple]:
            totals = {}
            for block in blocks:
                for key, part in zip(keys, map_fn(block, keys)):
                    totals[key] = (
                        merge_fn(key, totals[key], part) if key in totals else part
                    )
            return totals.values()

        return self.aggregate_by_task(
            key_groups, aggregate_blocks, merge_fn, finalise_fn
        )

    def aggregate_by_task(
        self,
        key_groups: Sequence[Sequence[int]],
        map_fn: Callable[[Iterator[tuple], Sequence[int]], Iterable[tuple]],
        merge_fn: Callable[[int, tuple, tuple], tuple],
        finalise_fn: Callable[[int, tuple], tuple],
        files_per_task: int = 1,
        n_numbers: float = math.inf,
    ) -> dict[int, tuple]:
        """Like ``aggregate``, but ``map_fn`` aggregates all of a task's blocks, so it can accumulate in place.

        If ``n_numbers``, the number of values in the aggregates of all keys, is small, the final merge runs on the
        driver, which saves a stage. The merge order stays the same.
        """
        n_tasks = self.n_tasks // files_per_task

        def serialise_partial(
            key: int, task_id: int, total: tuple, is_final: bool
        ) -> pa.RecordBatch:
            part = pickle.dumps(finalise_fn(key, total) if is_final else total)
            return pa.record_batch({"key": [key], "task": [task_id], "part": [part]})

        def compute_partials(batches: Batches) -> Batches:
            task_id = TaskContext.get().partitionId() % n_tasks
            for group_id, group_batches in groupby(
                filter(len, batches), lambda batch: batch["team"][0].as_py()
            ):
                totals = map_fn(
                    chain.from_iterable(map(_blocks, group_batches)),
                    key_groups[group_id],
                )
                yield from (
                    serialise_partial(key, task_id, total, n_tasks == 1)
                    for key, total in zip(key_groups[group_id], totals)
                )

        def merge_partials(is_final: bool, batches: Batches) -> Batches:
            rows = (row for batch in batches for row in zip(*batch.columns))
            for (key, task_id), key_rows in groupby(
                rows, lambda row: (row[0].as_py(), row[1].as_py() // FAN_IN)
            ):
                total = reduce(
                    partial(merge_fn, key),
                    (pickle.loads(part.as_buffer()) for *_, part in key_rows),
                )
                yield serialise_partial(key, task_id, total, is_final)

        partials, n_partials = (
            self._scan(len(key_groups), files_per_task).mapInArrow(
                compute_partials, _PARTIALS_SCHEMA
            ),
            n_tasks,
        )
        while n_partials > 1:
            if n_partials <= FAN_IN and n_partials * n_numbers <= MAX_COLLECTED_VALUES:
                return {
                    key: finalise_fn(
                        key,
                        reduce(
                            partial(merge_fn, key),
                            (pickle.loads(row.part) for row in key_rows),
                        ),
                    )
                    for key, key_rows in groupby(
                        sorted(partials.collect()), lambda row: row.key
                    )
                }
            n_partials = math.ceil(n_partials / FAN_IN)
            n_reducers = min(
                n_partials * sum(map(len, key_groups)),
                get_shuffle_partitions(self.spark),
            )
            shuffled = partials.repartitionById(
                n_reducers, F.expr(f"int(key * {n_partials} + task div {FAN_IN})")
            )
            partials = shuffled.sortWithinPartitions("key", "task").mapInArrow(
                partial(merge_partials, n_partials == 1), _PARTIALS_SCHEMA
            )
        return {key: pickle.loads(result) for key, _, result in partials.collect()}
