"""Read and write directories of per-batch Parquet files, the layout produced by a single-node scoring service.

A batch is either the file ``<batch_id>.parquet`` or, when written by Spark, the partition directory
``batch=<batch_id>.parquet``, which lets a large batch span several files.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloop.domain import SMOKE_TEST_ID
from tabloop.operators.frames import nullify_non_finite
from tabloop.session import overridden

LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_TASKS_PER_CORE = 2


def _percent_decode(encoded: Column) -> Column:
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def write_batch_folder(df: DataFrame, base_dir: str) -> None:
    """Append batches to ``base_dir``. ``batch_id`` is stored only in the partition path, URL-encoded as ASCII."""
    output_df = df.withColumn(
        "batch", F.concat(F.url_encode("batch_id"), F.lit(".parquet"))
    ).drop("batch_id")
    output_df.hint("rebalance", "batch").write.mode("append").partitionBy(
        "batch"
    ).parquet(base_dir)


def read_batch_folder(
    spark: SparkSession, base_dir: str, excluded_ids: Sequence[str] = (SMOKE_TEST_ID,)
) -> DataFrame:
    """Read the batches directly under ``base_dir`` with schema merging. Missing and non-finite values become null."""
    # Cap the listing parallelism, or Spark would launch one task per batch just to list its files.
    with overridden(
        spark,
        LISTING_PARALLELISM_KEY,
        str(LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism),
    ):
        raw_df = spark.read.parquet(
            f"{base_dir}/*.parquet", mergeSchema=True, recursiveFileLookup=True
        )
    file_path = _percent_decode(F.col("_metadata.file_path"))
    partition_pattern = r"/batch=([^/]*)\.parquet/[^/]+$"
    batch_id = F.when(
        file_path.rlike(partition_pattern),
        F.url_decode(
            _percent_decode(F.regexp_extract(file_path, partition_pattern, 1))
        ),
    ).otherwise(F.regexp_extract(file_path, r"([^/]*)\.parquet$", 1))
    df = raw_df.select(batch_id.alias("batch_id"), "*").where(
        ~F.col("batch_id").isin(list(excluded_ids))
    )
    return nullify_non_finite(
        df, [name for name, dtype in df.dtypes if dtype == "double"]
    )
