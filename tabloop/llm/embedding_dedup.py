"""Exact near-duplicate detection for embeddings using tiled int8 matrix products.

Identical vectors are deduplicated first. The distinct vectors are quantised and partitioned into blocks by nearest
pivot, and each pair of blocks forms a tile. A vector is routed only to tiles where an exact angular bound allows
a match. A screening pass multiplies each tile's codes and keeps only the vectors that may have a match there.
Only those are fetched in full precision, and only their candidate pairs are recomputed. Each tile emits one count
and one link per vector, so even a very large group of near-duplicates is never output pair by pair.

There are no false negatives. In exchange, the cost is quadratic in the size of each cluster that the bound cannot
split, and uniformly distributed vectors form one such cluster. For billions of those, pass a coarse key as ``within``.
"""

import logging
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloop.functions.columns import quoted
from tabloop.llm.cells import TILE_KEYS, with_component
from tabloop.llm.quantised import (
    MAX_PRODUCTS_PER_STRIP,
    QuantisedVectors,
    iter_candidate_pairs,
    l2_normalise,
)
from tabloop.llm.sphere_regions import (
    MAX_PIVOTS,
    RoutingTable,
    choose_pivots,
    assign_regions,
)
from tabloop.operators.components import find_roots
from tabloop.operators.frames import Keep, checkpoint_as_table, scratch_tables
from tabloop.operators.joins import LookupTable, with_group_aggregates
from tabloop.session import get_shuffle_partitions

log = logging.getLogger(__name__)

_QUANTISED_SCHEMA = "cell long, node long, region long, angle double, codes binary, scale double, error double"


def _is_valid_vector(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    return is_finite & F.exists(vector, lambda x: x != 0)


def _extract_unit_vectors(table: pa.Table) -> np.ndarray:
    return l2_normalise(
        table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )


def _quantise(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield each vector's quantised codes and region, in size-limited batches of vectors with the same dimension."""
    for batch in batches:
        dimensions = pc.list_value_length(batch["vector"]).to_numpy()
        for dimension in np.unique(dimensions):
            same_dim_batch, strip_rows = batch.filter(dimensions == dimension), max(
                MAX_PRODUCTS_PER_STRIP // dimension, 1
            )
            for strip in (
                same_dim_batch.slice(offset, strip_rows)
                for offset in range(0, len(same_dim_batch), strip_rows)
            ):
                unit_vectors = _extract_unit_vectors(pa.table(strip))
                (codes, scales, errors), (regions, angles) = QuantisedVectors.of(
                    unit_vectors
                ), assign_regions(unit_vectors, pivots)
                yield pa.record_batch(
                    {
                        "cell": strip["cell"],
                        "node": strip["node"],
                        "region": regions,
                        "angle": angles,
                    }
                    | {
                        "codes": [row.tobytes() for row in codes],
                        "scale": scales,
                        "error": errors,
                    }
                )


def _iter_tile_candidates(
    tile: pa.Table, vectors: QuantisedVectors, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a tile's candidate pairs as row indices into the tile."""
    if tile["tile_row"][0] == tile["tile_column"][0]:
        yield from iter_candidate_pairs(vectors, None, threshold)
        return
    is_left = tile["block"].to_numpy() == tile["tile_row"].to_numpy()
    left = np.flatnonzero(is_left)
    right = np.flatnonzero(~is_left)
    for rows, columns in iter_candidate_pairs(
        vectors.take(left), vectors.take(right), threshold
    ):
        yield left[rows], right[columns]


def _screen_tile(tile: pa.Table, threshold: float) -> pa.Table:
    codes = np.frombuffer(b"".join(tile["codes"].to_numpy()), np.int8).reshape(
        len(tile), -1
    )
    vectors = QuantisedVectors(
        codes, tile["scale"].to_numpy(), tile["error"].to_numpy()
    )
    is_candidate = np.zeros(len(tile), bool)
    for pair_indices in _iter_tile_candidates(tile, vectors, threshold):
        is_candidate[np.concatenate(pair_indices)] = True
    return tile.select([*TILE_KEYS, "block", "node"]).filter(is_candidate)


def _union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Merge the components linked by ``src`` and ``dst``, updating the union-find ``roots`` in place."""
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _verify_tile(tile: pa.Table, threshold: float) -> pa.Table:
    tile = tile.sort_by("node")
    unit_vectors = _extract_unit_vectors(tile)
    nodes = tile["node"].to_numpy()
    copy_counts = tile["copies"].to_numpy()
    n_links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    batch_size = max(MAX_PRODUCTS_PER_STRIP // unit_vectors.shape[1], 1)
    for left, right in _iter_tile_candidates(
        tile, QuantisedVectors.of(unit_vectors), threshold
    ):
        for start in range(0, len(left), batch_size):
            src = left[start : start + batch_size]
            dst = right[start : start + batch_size]
            is_link = (
                np.einsum("ij,ij->i", unit_vectors[src], unit_vectors[dst]) >= threshold
            )
            src, dst = src[is_link], dst[is_link]
            np.add.at(n_links, src, copy_counts[dst])
            np.add.at(n_links, dst, copy_counts[src])
            _union_components(roots, src, dst)
    return pa.table({"src": nodes, "dst": nodes[roots], "n_links": n_links}).filter(
        n_links > 0
    )


def _assign_tiles(
    vectors: DataFrame,
    threshold: float,
    block_rows: int,
    max_pivots: int,
    materialize: Keep,
) -> DataFrame:
    """Quantise each vector and replicate its codes to every tile where it may have a match."""
    pivots = choose_pivots(vectors, max_pivots)
    quantised = vectors.select("cell", "node", "vector").mapInArrow(
        lambda batches: _quantise(batches, pivots), _QUANTISED_SCHEMA
    )
    routing_table = RoutingTable(materialize(quantised), pivots, threshold, block_rows)
    log.info(
        "%d pivots spare %.1f%% of the copies of vectors in tiles",
        len(pivots),
        100 * routing_table.pruned_share(),
    )
    return routing_table.tiles()


def _find_links(tiles: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """Return one row per tile and linked node ``src``, with its ``n_links`` in that tile and its local root ``dst``."""
    n_partitions = get_shuffle_partitions(vectors.sparkSession)
    candidates = (
        tiles.repartition(n_partitions, *TILE_KEYS)
        .groupBy(*TILE_KEYS)
        .applyInArrow(
            lambda tile: _screen_tile(tile, threshold),
            "cell long, tile_row long, tile_column long, block long, node long",
        )
    )
    return (
        candidates.join(vectors.select("node", "vector", "copies"), "node")
        .repartition(n_partitions, *TILE_KEYS)
        .groupBy(*TILE_KEYS)
        .applyInArrow(
            lambda tile: _verify_tile(tile, threshold),
            "src long, dst long, n_links long",
        )
    )


def dedup_embeddings(
    df: DataFrame,
    threshold: float = 0.9,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    within: Sequence[str] = (),
    block_rows: int = 8192,
    max_pivots: int = MAX_PIVOTS,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns one row per vector: ``vec_id``, ``n_links``, ``component_id`` (the component's smallest ID) and ``kept``.
    Two rows are linked if their double-precision cosine similarity is at least ``threshold``; identical vectors are
    always linked. Only rows with the same dimension and the same ``within`` values are compared. ``block_rows``
    limits memory per task, and ``max_pivots`` limits the number of separable clusters and the size of the sample
    used to find them. Neither affects the result. The fraction of work pruned by the pivots is logged.

    A vector that is null, empty or all zeros, or has a null or non-finite element, is never linked. Every row is
    included, even with a duplicate or null ID, and is marked ``kept`` if its ID equals its component ID. A component
    whose IDs are all null has a null ID. Other columns are ignored, and empty input returns an empty result.
    """
    if not -1 <= threshold <= 1 or min(block_rows, max_pivots) < 1:
        raise ValueError(
            "the threshold must be a cosine, a block must hold a vector, and there must be a pivot"
        )
    vector = F.col(quoted(vector_col))
    blocking_keys = [
        key
        for name in within
        for key in (F.col(quoted(name)), F.col(quoted(name)).isNull())
    ]
    df = df.select(
        F.col(quoted(id_col)).alias("vec_id"),
        vector.alias("vector"),
        F.xxhash64(F.size(vector), *blocking_keys).alias("cell"),
    )
    content_hash = F.struct(
        F.xxhash64("cell", "vector").alias("high"),
        F.xxhash64("vector", "cell").alias("low"),
    )
    df = df.withColumn("content", content_hash)
    with scratch_tables(df.sparkSession) as materialize:
        duplicate_groups = df.where(_is_valid_vector(F.col("vector"))).groupBy(
            "cell", "content"
        )
        vectors = duplicate_groups.agg(F.first("vector"), F.count("*"), F.min("vec_id"))
        vectors = vectors.toDF(
            "cell", "content", "vector", "copies", "first"
        ).sortWithinPartitions("cell", "content")
        vectors = materialize(
            vectors.withColumn("node", F.monotonically_increasing_id())
        )
        links = materialize(
            _find_links(
                _assign_tiles(vectors, threshold, block_rows, max_pivots, materialize),
                vectors,
                threshold,
            )
        )

        nodes = with_component(
            vectors.select("node", "content", "copies", "first"), find_roots(links)
        )
        degrees = links.groupBy(F.col("src").alias("node")).agg(
            F.sum("n_links").alias("n_others")
        )
        nodes = materialize(nodes.join(degrees, "node", "left"))
        nodes = with_group_aggregates(
            nodes, ["component"], F.min("first").alias("leader")
        )
        component_lookup = LookupTable.of(
            nodes.selectExpr(
                "content", "leader", "copies - 1 + nvl(n_others, 0) as n_links"
            )
        )
        labelled = component_lookup.join(
            df.select("vec_id", "content"), ["content"]
        ).selectExpr(
            "vec_id",
            "nvl(n_links, 0) as n_links",
            "nvl(leader, vec_id) as component_id",
        )
        return checkpoint_as_table(
            labelled.withColumn("kept", F.expr("vec_id <=> component_id"))
        )
