"""Store tokenized corpora as Parquet, with selective reads of documents, token ranges or metadata.

The ``shards`` directory has one file per shard, holding consecutive documents with their token IDs in a list
column. Row groups and pages are kept small and indexed by the sorted ``doc_id`` and token offsets, so predicate
pushdown on those columns skips non-matching pages. The ``manifest`` records each shard's global token offset.
It is written last, so its presence marks the dataset as complete.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabloop.functions.columns import quoted
from tabloop.llm.batches import (
    ROW_OVERHEAD_BYTES,
    lengths_to_offsets,
    limit_arrow_batch_size,
    release_memory,
    text_or_empty,
    iter_text_slices,
)
from tabloop.llm.tokens import ID_BYTES, SLICE_BYTES, EncodeFn, make_task_encoder
from tabloop.llm.word_encoder import pack_ids
from tabloop.operators.frames import collect_bounded
from tabloop.operators.joins import LookupTable
from tabloop.operators.ordering import with_running_totals

ENCODINGS = ("dictionary", "delta")
_TOKEN_FIELDS = "shard int, first long, stop long, ids array<int>"


@dataclass(frozen=True)
class TokenFileLayout:
    """Sharding and Parquet encoding settings. Each shard holds about ``shard_bytes`` of input text.

    The 'dictionary' encoding bit-packs token IDs using as many bits as the distinct IDs require. 'delta' packs the
    differences, so single-page reads need no dictionary. Document IDs and offsets are always delta-encoded.
    """

    encoding: str = "dictionary"
    shard_bytes: int = 48 * 1024 * 1024
    row_group_bytes: int = 8 * 1024 * 1024
    page_bytes: int = 256 * 1024
    page_rows: int = 256

    def __post_init__(self):
        if self.encoding not in ENCODINGS:
            raise ValueError(
                f"encoding must be one of {ENCODINGS}, not {self.encoding!r}"
            )

    def writer_options(self) -> dict[str, object]:
        return {
            "compression": "zstd",
            "maxRecordsPerFile": 0,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.dictionary.page.size": 4 * 1024 * 1024,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


class TokenFiles:
    """Reader for a dataset written by ``write_token_files``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.manifest = spark.read.parquet(f"{folder}/manifest")

    def _placed(self, df: DataFrame) -> DataFrame:
        shard_offsets = LookupTable.stored(self.manifest.select("shard", "start"))
        columns = [
            "doc_id",
            "start + first as start",
            "stop - first as n_tokens",
            "ids",
        ]
        return shard_offsets.join(df, ["shard"], "inner").selectExpr(
            *columns, *{"metadata"} & set(df.columns)
        )

    def _opened(self, shards: list[Row]) -> DataFrame:
        return self.spark.read.parquet(
            *(f"{self.folder}/shards/{shard.file}" for shard in shards)
        )

    def documents(self) -> DataFrame:
        """Return ``doc_id``, the global token offset ``start``, ``n_tokens``, ``ids`` and ``metadata`` if present.

        Token IDs are decoded only when selected, and a filter on ``doc_id`` prunes row groups and pages.
        """
        return self._placed(self.spark.read.parquet(f"{self.folder}/shards"))

    def id_range(self, min_id: int | str, max_id: int | str) -> DataFrame:
        """Return the ``documents`` with IDs between ``min_id`` and ``max_id``, inclusive.

        Shards are pruned using the manifest, whereas a plain filter would read every shard's footer.
        """
        overlapping_df = self.manifest.where(
            (F.col("min_doc_id") <= max_id) & (F.col("max_doc_id") >= min_id)
        )
        if not (shards := collect_bounded(overlapping_df, "shards in one range")):
            return self.documents().limit(0)
        return self._placed(
            self._opened(shards).where(F.col("doc_id").between(min_id, max_id))
        )

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return ``documents`` trimmed to the token range ``[start, stop)``, reading only overlapping shards."""
        overlapping_df = self.manifest.where(
            f"greatest(start, {start}) < least(start + n_tokens, {stop})"
        )
        shards = sorted(
            collect_bounded(overlapping_df, "shards in one range"),
            key=lambda shard: shard.start,
        )
        if not shards:
            return self.documents().limit(0)
        df = self._opened(shards).where(
            f"shard > {shards[0].shard} or stop > {start - shards[0].start}L"
        )
        df = df.where(
            f"shard < {shards[-1].shard} or first < {stop - shards[-1].start}L"
        )
        low = F.expr(f"greatest(start, {start})")
        high = F.expr(f"least(start + n_tokens, {stop})")
        ids = F.slice(
            "ids", (low - F.col("start") + 1).cast("int"), (high - low).cast("int")
        )
        return self._placed(df).withColumns(
            {"start": low, "n_tokens": high - low, "ids": ids}
        )


def _tokenize_shard(
    batches: Iterator[pa.RecordBatch], encode: EncodeFn, end_id: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize a partition into one shard, adding ``ids`` and the shard-relative offsets ``first`` and ``stop``."""
    shard = TaskContext.get().partitionId()
    end_token = pack_ids([end_id])
    n_written = 0
    for batch in filter(len, batches):
        remaining = batch.drop_columns("text")
        for texts in iter_text_slices(batch["text"], SLICE_BYTES):
            ids, lengths = bytearray(), []
            for token_bytes in encode(texts):
                ids += token_bytes + end_token
                lengths.append(len(token_bytes) // ID_BYTES + 1)
            offsets = lengths_to_offsets(lengths)
            token_columns = {
                "shard": np.full(len(texts), shard, np.int32),
                "first": n_written + offsets[:-1],
                "stop": n_written + offsets[1:],
                "ids": pa.ListArray.from_arrays(offsets, np.frombuffer(ids, "<i4")),
            }
            yield pa.record_batch(
                dict(zip(remaining.column_names, remaining[: len(texts)].columns))
                | token_columns
            )
            remaining = remaining[len(texts) :]
            n_written = n_written + offsets[-1]
        release_memory()


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    metadata_cols: Sequence[str] = (),
    layout: TokenFileLayout = TokenFileLayout(),
    by_word: bool = False,
) -> TokenFiles:
    """Write each document's token IDs, followed by ``end_id``, to a new folder in ascending document ID order.

    Texts are range-partitioned in a single shuffle and tokenized in the write tasks. ``metadata_cols`` are nested
    in the ``metadata`` struct, so they can have any name. See ``tokenize_into_pieces`` for ``by_word``.

    Null or empty text yields only ``end_id``, and long texts are never split. Every row is treated as a document:
    null IDs sort last, and rows with duplicate IDs are ordered by text hash. Other columns are ignored. Empty input
    produces a dataset with no documents. The session's Arrow batch size is capped by ``limit_arrow_batch_size``.
    """
    spark = docs.sparkSession
    encode = make_task_encoder(docs.sparkSession, tokenizer_file, by_word)
    limit_arrow_batch_size(spark)
    metadata = (
        [F.struct(*map(quoted, metadata_cols)).alias("metadata")]
        if metadata_cols
        else []
    )
    input_df = docs.select(
        F.col(quoted(id_col)).alias("doc_id"),
        *metadata,
        text_or_empty(text_col).alias("text"),
    )
    [[n_bytes]] = input_df.select(
        F.sum(F.octet_length("text").cast("long") + ROW_OVERHEAD_BYTES)
    ).collect()
    n_shards = math.ceil((n_bytes or 1) / layout.shard_bytes)

    # Use the source partition ID as a tiebreaker so that even exact duplicates can spread across shards.
    sort_keys = [F.asc_nulls_last("doc_id"), "hash", "origin"]
    keyed_df = input_df.withColumns(
        {"hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    sorted_df = (
        keyed_df.repartitionByRange(n_shards, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("hash", "origin")
    )
    schema = StructType(
        [*input_df.drop("text").schema, *StructType.fromDDL(_TOKEN_FIELDS)]
    )
    sorted_df = sorted_df.withColumn("text", F.make_valid_utf8("text"))
    shards = sorted_df.mapInArrow(
        lambda batches: _tokenize_shard(batches, encode, end_id), schema
    )
    shards.write.options(**layout.writer_options()).parquet(f"{folder}/shards")

    by_file = spark.read.parquet(f"{folder}/shards").groupBy(
        "shard", F.col("_metadata.file_name").alias("file")
    )
    agg_exprs = (
        "count(*) as n_docs",
        "min(doc_id) as min_doc_id",
        "max(doc_id) as max_doc_id",
        "max(stop) as n_tokens",
    )
    manifest = with_running_totals(
        by_file.agg(*map(F.expr, agg_exprs)), [], ["shard"], ["n_tokens"]
    ).drop("n_tokens_total")
    manifest.withColumnRenamed("n_tokens_before", "start").write.parquet(
        f"{folder}/manifest"
    )
    return TokenFiles(spark, folder)
