"""Find which of each document's shingles occur elsewhere in the corpus, and which of those are rarest.

Documents are hash-partitioned into blocks. Each block pre-aggregates its shingle counts and sends one packed
request row to each hash range (*lane*). The lane sums the counts across blocks and responds to each block with
the frequencies of its shingles. This avoids skew: a shingle found in a third of the corpus costs only one entry
per block, and no task processes more than one block or lane.

There are as many lanes as blocks, so a direct exchange would shuffle a quadratic number of rows. Fan-out is
therefore capped at ``MAX_FAN_OUT``: in a larger corpus, intermediate *relays* merge the requests from a group of
blocks for a wider hash range and forward them.
"""

import math
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tabloop.llm.batches import ROW_OVERHEAD_BYTES, lengths_to_offsets
from tabloop.llm.shingles import unique_with_counts, shingle_sets

BLOCK_BYTES = 6 * 1024 * 1024
MAX_FAN_OUT = 8_192
LEVELS_PER_DOUBLING = 6
PROFILE_SCHEMA = pa.schema(
    {
        "n_shingles": pa.int64(),
        "fingerprint": pa.binary(),
        "shared": pa.binary(),
        "prefix": pa.list_(pa.int64()),
    }
)
_REQUEST_SCHEMA = "block long, lane long, hashes binary, counts binary"
_RESPONSE_SCHEMA = "block long, lane long, levels binary"


def _build_block_sets(
    block: pa.Table, width: int
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return each document's shingle set, plus the block's distinct shingles and their document frequencies."""
    doc_sets = shingle_sets(block["text"].combine_chunks(), width)
    return doc_sets, *unique_with_counts(np.concatenate(doc_sets))


def _pack_binary(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack consecutive slices of ``values`` into binary rows. Vectorised, since many lanes produce very many rows."""
    offsets = (lengths_to_offsets(lengths) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def _unpack_binary(rows: pa.ChunkedArray, kind: type) -> np.ndarray:
    single_list = pa.ListArray.from_arrays(
        [0, len(rows)], rows.combine_chunks().cast(pa.binary())
    )
    return np.frombuffer(pc.binary_join(single_list, b"")[0].as_py(), kind)


def _build_lane_requests(
    sender: pa.Scalar, hashes: np.ndarray, counts: np.ndarray, lane_counts: list[int]
) -> pa.Table:
    """Partition hashes into ``lane_counts[0]`` lanes by their upper 32 bits, with one request row per lane.

    The last hop sends only the lower 32 bits. Collisions there only overestimate a shingle's frequency, and
    do so consistently for every block.
    """
    lanes, lengths = unique_with_counts(
        (hashes >> np.uint64(32)) * np.uint64(lane_counts[0]) >> np.uint64(32)
    )
    return pa.table(
        {
            "block": pa.repeat(sender, len(lanes)),
            "lane": lanes.astype(np.int64),
            "hashes": _pack_binary(
                hashes if lane_counts[1:] else hashes.astype(np.uint32), lengths
            ),
            "counts": _pack_binary(np.minimum(counts, 255).astype(np.uint8), lengths),
        }
    )


def _relay_requests(asked: pa.Table, lane_counts: list[int]) -> pa.Table:
    hashes, inverse = np.unique(
        _unpack_binary(asked["hashes"], np.uint64), return_inverse=True
    )
    return _build_lane_requests(
        asked["relay"][0],
        hashes,
        np.bincount(inverse, _unpack_binary(asked["counts"], np.uint8)),
        lane_counts,
    )


def _relay_responses(asked: pa.Table, answers: pa.Table) -> pa.Table:
    _, inverse = np.unique(
        _unpack_binary(asked["hashes"], np.uint64), return_inverse=True
    )
    return _build_response_rows(
        asked, _unpack_binary(answers.sort_by("lane")["levels"], np.uint8)[inverse]
    )


def _build_response_rows(asked: pa.Table, levels: np.ndarray) -> pa.Table:
    packed_levels = _pack_binary(levels, pc.binary_length(asked["counts"]).to_numpy())
    return asked.select(["block", "lane"]).append_column("levels", packed_levels)


def _compute_frequency_levels(lane: pa.Table) -> pa.Table:
    """Return a one-byte, log-scaled frequency level for each requested shingle. Level 0 means it occurs once."""
    hashes = _unpack_binary(lane["hashes"], np.uint32)
    counts = _unpack_binary(lane["counts"], np.uint8)
    # Sorting hashes with their indices packed into the low bits is several times faster than argsort.
    sorted_keys = np.sort(
        hashes.astype(np.uint64) << np.uint64(32)
        | np.arange(len(hashes), dtype=np.uint64)
    )
    sort_order = sorted_keys.astype(np.uint32)
    _, lengths = unique_with_counts(hashes)
    totals = np.add.reduceat(
        counts[sort_order].astype(np.int64), lengths_to_offsets(lengths)[:-1]
    )
    levels = np.empty(len(hashes), np.uint8)
    levels[sort_order] = np.repeat(
        np.minimum(LEVELS_PER_DOUBLING * np.log2(totals), 255).astype(np.uint8), lengths
    )
    return _build_response_rows(lane, levels)


def _resolve_requests(
    asked: DataFrame, lane_counts: list[int], fan_out: int
) -> DataFrame:
    """Return a response to each ``_build_lane_requests`` row, with one relay hop per entry in ``lane_counts``."""
    if not lane_counts:
        return asked.groupBy("lane").applyInArrow(
            _compute_frequency_levels, _RESPONSE_SCHEMA
        )
    request_groups = asked.selectExpr("*", f"block div {fan_out} as relay").groupBy(
        "relay", "lane"
    )
    responses_df = _resolve_requests(
        request_groups.applyInArrow(
            lambda rows: _relay_requests(rows, lane_counts), _REQUEST_SCHEMA
        ),
        lane_counts[1:],
        fan_out,
    )
    response_groups = responses_df.selectExpr(
        "*", f"lane div {fan_out} as wide_lane"
    ).groupBy("block", "wide_lane")
    return request_groups.cogroup(response_groups).applyInArrow(
        _relay_responses, _RESPONSE_SCHEMA
    )


def _build_block_profiles(
    block: pa.Table, answers: pa.Table, width: int, share: int, whole: int
) -> pa.Table:
    doc_sets, hashes, _ = _build_block_sets(block, width)
    levels = _unpack_binary(answers.sort_by("lane")["levels"], np.uint8)
    # Append the maximum hash as a sentinel so searchsorted always returns an in-bounds index.
    hashes = np.append(hashes[levels > 0], ~np.uint64(0))
    levels = np.append(levels[levels > 0], np.uint8(255))
    profiles, seen_fingerprints = [], set()
    for shingles in doc_sets:
        profile = {"n_shingles": len(shingles)}
        profiles.append(profile)
        shared_idx = hashes.searchsorted(shingles)
        shared_idx = shared_idx[hashes[shared_idx] == shingles]
        min_overlap = (share * len(shingles) + whole - 1) // whole
        if 0 < min_overlap <= len(shared_idx):
            profile["fingerprint"] = xxhash.xxh3_128_digest(shingles.tobytes())
            if profile["fingerprint"] not in seen_fingerprints:
                seen_fingerprints.add(profile["fingerprint"])
                prefix_idx = shared_idx[
                    np.argsort(levels[shared_idx], kind="stable")[
                        : len(shared_idx) - min_overlap + 1
                    ]
                ]
                profile |= {
                    "shared": hashes[shared_idx].tobytes(),
                    "prefix": hashes[prefix_idx].view(np.int64),
                }
    return pa.Table.from_pylist(profiles, PROFILE_SCHEMA).add_column(
        0, "doc_id", block["doc_id"]
    )


def build_shingle_profiles(
    docs_df: DataFrame, width: int, share: int, whole: int
) -> DataFrame:
    """Return ``doc_id`` and the ``PROFILE_SCHEMA`` columns for each input row of ``doc_id`` and non-null ``text``.

    A set can reach a Jaccard similarity of ``share / whole`` only if at least that fraction of its shingles
    occurs elsewhere. Only those sets get a ``fingerprint``, and at least one row per fingerprint also lists the
    ``shared`` shingles. ``prefix`` holds enough of the rarest shingles for prefix filtering: any two sets that
    meet the threshold have a prefix shingle in common.
    """
    [[total_bytes]] = docs_df.select(
        F.sum(F.octet_length("text") + F.lit(ROW_OVERHEAD_BYTES).cast("long"))
    ).collect()
    n_blocks = max(
        math.ceil((total_bytes or 0) / BLOCK_BYTES),
        docs_df.sparkSession.sparkContext.defaultParallelism,
    )
    blocks = docs_df.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks))
    ).groupBy("block")
    n_hops = next(hops for hops in count(1) if MAX_FAN_OUT**hops >= n_blocks)
    fan_out = math.ceil(n_blocks ** (1 / n_hops))
    lane_counts = [fan_out ** (hop + 1) for hop in range(n_hops)]
    requests_df = blocks.applyInArrow(
        lambda block: _build_lane_requests(
            block["block"][0], *_build_block_sets(block, width)[1:], lane_counts
        ),
        _REQUEST_SCHEMA,
    )
    responses_df = _resolve_requests(requests_df, lane_counts[1:], fan_out)
    return blocks.cogroup(responses_df.groupBy("block")).applyInArrow(
        lambda block, responses: _build_block_profiles(
            block, responses, width, share, whole
        ),
        StructType(
            [docs_df.schema["doc_id"], *from_arrow_schema(PROFILE_SCHEMA)]
        ).toNullable(),
    )
