"""Utilities for processing a task's Arrow batches in bounded memory."""

import ctypes
import platform
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from tabloop.functions.columns import quoted

SLICE_BYTES = 2 * 1024 * 1024
ROW_OVERHEAD_BYTES = 256
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 7 * 1024 * 1024


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. Text ``i`` consists of ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    offsets: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(F.col(quoted(name)).cast("string"), F.lit(""))


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``slice_bytes``, without splitting any individual text."""
    end_offsets = lengths_to_offsets(
        pc.binary_length(texts).to_numpy() + ROW_OVERHEAD_BYTES
    )[1:]
    split_indices = np.flatnonzero(np.diff(end_offsets // slice_bytes)) + 1
    for start, stop in pairwise([0, *split_indices.tolist(), len(texts)]):
        yield texts[start:stop]


def split_words(texts: pa.Array) -> EncodedWords:
    """Split on ASCII whitespace and dictionary-encode the words, so each distinct word is processed once."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    return EncodedWords(
        lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()],
        encoded.indices.to_numpy()[is_word],
        encoded.dictionary,
    )


def release_memory() -> None:
    """Release freed memory to the OS. Workers outlive their tasks and would otherwise hold peak memory while idle."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES`` for the rest of the session, unless a limit is already configured."""
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, BATCH_BYTES)


def map_texts(
    func: Callable[[pa.Array], pa.Array | Sequence],
    kind: pa.DataType,
    text_col: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of a text column as an Arrow UDF. ``func`` never receives nulls or invalid UTF-8.

    Also limits Arrow batches to ``BATCH_BYTES`` for the rest of the session, unless a limit is already configured.
    """
    limit_arrow_batch_size(SparkSession.active())

    def map_batch(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [
                pa.array(func(chunk), kind)
                for chunk in iter_text_slices(texts, slice_bytes)
            ]
        )
        release_memory()
        return results

    return F.arrow_udf(map_batch, from_arrow_type(kind))(
        F.make_valid_utf8(text_or_empty(text_col))
    )


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dictionaries, converting one small slice at a time."""
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def map_to_rows(
    frame: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    schema: pa.Schema,
) -> DataFrame:
    """Run ``mapInArrow`` with a ``func`` that yields individual rows, buffering them into size-bounded batches."""
    binary_cols = [field.name for field in schema if field.type == pa.binary()]

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for row in func(batches):
            buffer.append(row)
            buffer_bytes += ROW_OVERHEAD_BYTES + sum(
                len(row.get(name) or b"") for name in binary_cols
            )
            if buffer_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, schema)

    return frame.mapInArrow(map_partition, from_arrow_schema(schema))
