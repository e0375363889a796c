"""General DataFrame utilities: column alignment, lineage truncation and size-limited collects."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tabloop.functions.columns import cells, finite_or_null, literal_array, quoted
from tabloop.session import overridden, release_driver_memory, get_shared_dir
from tabloop.sources.files import Location, temporary_folder

MAX_COLLECTED_ROWS = 100_000
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

type Keep = Callable[[DataFrame], DataFrame]


def require_columns(rows: DataFrame, columns: Iterable[str]) -> None:
    """Fail fast with a ``ValueError`` listing all missing columns, if there are any."""
    existing_cols = set(rows.columns)
    if missing_cols := [name for name in columns if name not in existing_cols]:
        raise ValueError(f"required columns are absent: {', '.join(missing_cols)}")


def align_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` in the given order. Extra columns are dropped and missing ones raise an error."""
    require_columns(rows, columns)
    return rows.selectExpr(*map(quoted, columns))


def with_sql_columns(rows: DataFrame, expressions: dict[str, str]) -> DataFrame:
    """Replace existing columns in place and append new ones, like ``withColumns`` for SQL strings."""
    columns = {name: quoted(name) for name in rows.columns} | expressions
    return rows.selectExpr(
        *(f"{sql} as {quoted(name)}" for name, sql in columns.items())
    )


def nullify_non_finite(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast the columns to double, replacing NaN and infinite values with null."""
    return with_sql_columns(rows, {name: finite_or_null(name) for name in columns})


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_with_tag(dfs_by_tag: dict[object, DataFrame], tag_col: str) -> DataFrame:
    """Union the DataFrames by column name, recording each one's dictionary key in ``tag_col``."""
    return union_all(
        df.select(F.lit(tag).alias(tag_col), "*") for tag, df in dfs_by_tag.items()
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint to the shared directory, so that the data survives executor loss.

    A single-partition result is marked as such with ``coalesce(1)``, which lets downstream aggregations
    and windows skip their shuffles. Multiple partitions are never merged for this purpose.
    """
    get_shared_dir(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    return (
        checkpointed_df.coalesce(1)
        if get_num_partitions(checkpointed_df) == 1
        else checkpointed_df
    )


def get_num_partitions(checkpointed_df: DataFrame) -> int:
    """Return a checkpoint's partition count. On other DataFrames this may trigger their shuffles."""
    return checkpointed_df.rdd.getNumPartitions()


def _write_step(rows: DataFrame, folder: Location) -> DataFrame:
    spark = rows.sparkSession
    with overridden(spark, SHUFFLE_CLEANUP_CONF, "true"):
        rows.write.parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path)


def checkpoint_as_table(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing Parquet to the shared directory, where it stays until the application ends.

    Unlike a plain checkpoint, the files are compressed, support column pruning and have accurate size
    statistics; a checkpoint inherits its plan's size estimate, which every join multiplies. Upstream
    shuffle files are cleaned up as soon as the table is written.
    """
    return _write_step(rows, temporary_folder(rows.sparkSession, "step") / "rows")


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Keep]:
    """Yield a function like ``checkpoint_as_table`` whose tables are deleted when the ``with`` block exits.

    It is intended for jobs with many steps, so each call also releases driver memory held by completed steps.
    """
    folder = temporary_folder(spark, "scratch")

    def materialize(rows: DataFrame) -> DataFrame:
        release_driver_memory(spark)
        return _write_step(rows, folder / uuid.uuid4().hex)

    try:
        yield materialize
    finally:
        folder.remove()


def checkpoint_and_coalesce(rows: DataFrame, min_rows_per_task: int) -> DataFrame:
    """Checkpoint the input of a multi-pass job, coalescing small partitions to reduce task overhead."""
    checkpointed_df = checkpoint(rows)
    return checkpointed_df.coalesce(
        max(checkpointed_df.count() // min_rows_per_task, 1)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def collect_bounded(
    rows: DataFrame, description: str, limit: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect a result expected to be small, such as the class labels, and raise if it exceeds ``limit`` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"more than {limit} {description}")
    return collected


def fill_missing_report_rows(
    report_df: DataFrame, column: str, names: Sequence[str], counts: Sequence[str] = ()
) -> DataFrame:
    """Ensure the report has a row for every name. Added rows have 0 in ``counts`` and null elsewhere."""
    names_df = report_df.sparkSession.sql(
        f"select explode(cast({literal_array(names)} as array<string>))"
    ).toDF(column)
    return names_df.join(report_df, column, "left").fillna(0, list(counts))


def unpivot_numeric(
    rows: DataFrame, columns: Sequence[str], groups: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into ``column_name`` and ``value``, replacing non-finite values with null.

    A single aggregate over the result replaces one per column and generates far less code. The
    unpivoted rows are pipelined from the scan into that aggregate without being materialized.
    """
    require_columns(rows, columns)
    return nullify_non_finite(
        rows.select(*groups, cells(columns, "double", "value")), ["value"]
    )


def unpivot_finite(
    rows: DataFrame, columns: Sequence[str], groups: Sequence[str] = ()
) -> DataFrame:
    return unpivot_numeric(rows, columns, groups).where("value is not null")


def aggregate_per_column(
    rows: DataFrame,
    columns: Sequence[str],
    groups: Sequence[str] = (),
    **statistics: str,
) -> DataFrame:
    """Compute named SQL aggregates of ``value`` per group and ``column_name`` in one pass."""
    agg_exprs = (F.expr(sql).alias(name) for name, sql in statistics.items())
    return (
        unpivot_numeric(rows, columns, groups)
        .groupBy(*groups, "column_name")
        .agg(*agg_exprs)
    )
