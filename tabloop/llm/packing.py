"""Sequence packing with bounded-space best-fit bin packing (Csirik and Johnson, 2001).

Pieces are hash-partitioned into lanes. Each lane is streamed through a fixed number of open bins, so a
task tracks only the free space of those bins and never buffers the pieces.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabloop.functions.columns import quoted
from tabloop.operators.frames import checkpoint_as_table

LANE_BITS = 32


class OpenBins:
    """Tracks up to ``max_open`` open bins. Bit ``f`` of ``free_sizes`` is set if any bin has ``f`` tokens free."""

    def __init__(self, capacity: int, max_open: int):
        self.capacity = capacity
        self.max_open = max_open
        self.free_sizes = 0
        self.bins_by_free: dict[int, list[int]] = defaultdict(list)
        self.n_open = 0
        self.n_made = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign the next piece to a bin and return its bin ID and offset.

        The piece goes to the fullest bin it fits in. If there is none, a new bin is opened, closing the
        fullest one if needed to stay within ``max_open``. A bin is closed as soon as it is full.
        """
        if self.free_sizes >> length:
            bin_id, free_space = self._take_fullest(length)
        else:
            if self.n_open == self.max_open and length < self.capacity:
                self._take_fullest(0)
            bin_id, free_space = self.n_made, self.capacity
            self.n_made += 1
        if remaining := free_space - length:
            self.bins_by_free[remaining].append(bin_id)
            self.free_sizes |= 1 << remaining
            self.n_open += 1
        return bin_id, self.capacity - free_space

    def _take_fullest(self, min_free: int) -> tuple[int, int]:
        eligible_mask = self.free_sizes >> min_free
        free_space = min_free + (eligible_mask & -eligible_mask).bit_length() - 1
        bin_id = self.bins_by_free[free_space].pop()
        if not self.bins_by_free[free_space]:
            self.free_sizes ^= 1 << free_space
        self.n_open -= 1
        return bin_id, free_space


def _pack_lanes(
    batches: Iterator[pa.RecordBatch], capacity: int, open_bins: int
) -> Iterator[pa.RecordBatch]:
    current_lane, bins = None, None
    for batch in batches:
        lanes, placements = batch["lane"].to_numpy(), []
        for lane, length in zip(lanes.tolist(), batch["length"].to_numpy().tolist()):
            if lane != current_lane:
                current_lane = lane
                bins = OpenBins(capacity, open_bins)
            placements.append(bins.place(length))
        bin_ids, offsets = np.array(placements, np.int64).reshape(-1, 2).T
        yield pa.record_batch(
            {
                "row": batch["row"],
                "sequence_id": (lanes << LANE_BITS) + bin_ids,
                "offset": offsets,
            }
        )


def pack_best_fit(
    pieces_df: DataFrame,
    capacity: int,
    keys: Sequence[str] = ("doc_id", "piece"),
    length_col: str = "length",
    open_bins: int = 4096,
    pieces_per_lane: int = 32_768,
) -> DataFrame:
    """Add each piece's ``sequence_id`` and its ``offset`` in that sequence, contiguous from 0.

    Each lane is processed in runs of about ``open_bins`` pieces, longest first, so short pieces can fill
    the gaps left by long ones while those bins are still open. Lanes and runs depend only on ``keys`` and
    the number of pieces, so the result is deterministic across partitionings and task retries.

    Every row is packed, including duplicates. Ties in length are broken by the keys, which may be null.
    A null length is treated as 0, and a negative length or one above ``capacity`` raises ``ValueError``.
    Other columns are passed through, except that existing ``sequence_id`` and ``offset`` columns are
    overwritten. Empty input returns an empty DataFrame.
    """
    if min(capacity, open_bins, pieces_per_lane) < 1:
        raise ValueError("capacity, open bins and lane size must be positive")
    pieces_df = checkpoint_as_table(pieces_df.drop("sequence_id", "offset"))
    length = F.coalesce(F.col(quoted(length_col)).cast("long"), F.lit(0))
    [[n_pieces, n_invalid]] = pieces_df.select(
        F.count("*"), F.count_if(~length.between(0, capacity))
    ).collect()
    if n_invalid:
        raise ValueError(
            f"{n_invalid} pieces are not between 0 and {capacity} tokens long"
        )

    n_lanes = max(math.ceil(n_pieces / pieces_per_lane), 1)
    runs_per_lane = max(math.ceil(n_pieces / n_lanes / open_bins), 1)
    run_id = F.pmod(F.xxhash64(*map(quoted, keys)), F.lit(n_lanes * runs_per_lane))
    bucketed_df = pieces_df.select(
        F.struct("*").alias("row"),
        (run_id % n_lanes).alias("lane"),
        run_id.alias("run"),
        length.alias("length"),
    )
    sorted_df = bucketed_df.repartition("lane").sortWithinPartitions(
        "lane", "run", F.desc("length"), *(F.col("row")[key] for key in keys)
    )
    schema = (
        StructType([bucketed_df.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    packed_df = sorted_df.mapInArrow(
        lambda batches: _pack_lanes(batches, capacity, open_bins), schema.toNullable()
    )
    return packed_df.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated token ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, x'', (joined, ids) -> concat(joined, ids)) as ids",
            "parts.doc_id as doc_ids",
            "parts.offset as offsets",
        )
    )
