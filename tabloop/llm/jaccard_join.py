"""Exact Jaccard similarity self-join on word shingles using signature trees, returned as connected components.

A single tree over the whole corpus would have every bit set near its root. Shingle sets are therefore deduplicated
and then partitioned into cells by their rarest shingles (prefix filtering), so any two similar sets share a cell.
Each cell is joined by dual-tree traversal. A cell too large for one tile is split into chunks that are joined
independently, after which only sets outside the cell's main component are compared across chunks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabloop.functions.columns import quoted
from tabloop.llm.batches import map_to_rows, text_or_empty
from tabloop.llm.cells import (
    TILE_KEYS,
    build_tile_join_sides,
    find_unresolved_members,
    with_component,
)
from tabloop.llm.shingle_profiles import build_shingle_profiles
from tabloop.llm.signature_tree import SimilarityTraversal, build_tree, make_leaves
from tabloop.llm.thresholds import threshold_to_ratio
from tabloop.operators.arrow import iter_sorted_groups
from tabloop.operators.components import find_roots
from tabloop.operators.frames import Keep, checkpoint_as_table, scratch_tables
from tabloop.operators.joins import LookupTable, with_group_aggregates

# Fixed overhead added to each set's shingle count when sizing tiles. This limits the number of sets per tile.
SET_WEIGHT = 64


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    """Assign a ``node`` ID to each distinct set that may have a match. Spark drops duplicates before the shuffle."""
    rank = F.row_number().over(Window.partitionBy("fingerprint").orderBy("n_shingles"))
    sets = (
        profiles.where("shared is not null")
        .drop("doc_id")
        .withColumn("rank", rank)
        .where("rank = 1")
        .drop("rank")
    )
    return sets.selectExpr(
        "*",
        "monotonically_increasing_id() as node",
        f"length(shared) div 8 + {SET_WEIGHT} as weight",
    )


def _build_cell_members(
    sets: DataFrame, tile_shingles: int, materialize: Keep
) -> DataFrame:
    """Assign sets to cells, returning ``cell``, ``node``, ``weight`` and the cell's ``n_chunks``.

    A shingle's cell is the smallest node ID whose prefix contains it. Near-duplicates share most of their prefixes,
    so each set is assigned to a few cells rather than one per shingle.
    """
    prefix_shingles = sets.selectExpr("node", "weight", "explode(prefix) as shingle")
    cells = (
        prefix_shingles.groupBy("shingle")
        .agg(F.min("node").alias("cell"), F.count("*").alias("n"))
        .where("n > 1")
    )
    members = LookupTable.stored(materialize(cells.drop("n"))).join(
        prefix_shingles, ["shingle"], "inner"
    )
    members = materialize(members.select("cell", "node", "weight").distinct())
    return with_group_aggregates(
        members, ["cell"], F.ceil(F.sum("weight") / tile_shingles).alias("n_chunks")
    )


def _find_tile_links(
    tile: pa.Table, numerator: int, denominator: int
) -> list[tuple[int, int]]:
    token_sets = [
        np.frombuffer(shared, np.uint64) for shared in tile["shared"].to_pylist()
    ]
    leaves = make_leaves(
        token_sets, tile["n_shingles"].to_pylist(), tile["component"].to_pylist()
    )
    sides = tile["side"].to_pylist()
    trees = [
        build_tree(
            [leaf for leaf, leaf_side in zip(leaves, sides) if leaf_side == side]
        )
        for side in set(sides)
    ]
    traversal = SimilarityTraversal(numerator, denominator)
    if len(trees) == 1:
        traversal.within(*trees)
    else:
        traversal.across(*trees)
    return traversal.links()


def _join_tiles(
    tiles: DataFrame, sets: DataFrame, numerator: int, denominator: int
) -> DataFrame:
    """Find links between components by self-joining tiles with one ``side`` and joining across tiles' two sides otherwise."""

    def iter_links(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for tile in iter_sorted_groups(batches, TILE_KEYS):
            yield from (
                {"src": src, "dst": dst}
                for src, dst in _find_tile_links(tile, numerator, denominator)
            )

    tiles = tiles.select(*TILE_KEYS, "side", "node", "component").join(
        sets.select("node", "n_shingles", "shared"), "node"
    )
    sorted_tiles = tiles.repartition(*TILE_KEYS).sortWithinPartitions(*TILE_KEYS)
    return map_to_rows(
        sorted_tiles, iter_links, pa.schema({"src": pa.int64(), "dst": pa.int64()})
    )


def _assign_chunks(members: DataFrame) -> DataFrame:
    """Hash each member to one chunk of its cell. The node whose ID is the cell ID goes to all chunks to connect them."""
    chunk_ids_sql = "if(node = cell, sequence(0, n_chunks - 1), array(pmod(xxhash64(node, cell), n_chunks)))"
    return members.selectExpr(
        "cell",
        f"explode({chunk_ids_sql}) as tile_row",
        "0L as tile_column",
        "0 as side",
        "node",
        "node as component",
    )


def _find_set_roots(
    sets: DataFrame,
    numerator: int,
    denominator: int,
    tile_shingles: int,
    materialize: Keep,
) -> DataFrame:
    members = _build_cell_members(sets, tile_shingles, materialize)
    roots = find_roots(
        _join_tiles(_assign_chunks(members), sets, numerator, denominator)
    )
    unresolved = materialize(
        find_unresolved_members(
            with_component(members.where("n_chunks > 1"), roots), tile_shingles
        )
    )
    if unresolved.isEmpty():
        return roots
    non_main_members, all_members = build_tile_join_sides(unresolved)
    tiles = non_main_members.withColumn("side", F.lit(0)).unionByName(
        all_members.withColumn("side", F.lit(1))
    )
    return find_roots(_join_tiles(tiles, sets, numerator, denominator).union(roots))


def jaccard_components(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    tile_shingles: int = 131_072,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per document: ``doc_id``, ``n_shingles`` and ``component_id`` (the component's smallest ID).
    Two documents are linked if their shingle sets (see ``shingle_sets``) have a Jaccard similarity of at least
    ``threshold``. There are no false negatives; shingles are compared as 64-bit hashes. ``tile_shingles`` limits
    the work per traversal and does not affect the result.

    A text that is null or has no words has no shingles and is never linked. Texts are compared in full, whatever
    their length. Every row is treated as a document, even with a duplicate or null ID. A component whose IDs are
    all null has a null ID. Other columns are ignored, and empty input returns an empty result.
    """
    numerator, denominator = threshold_to_ratio(threshold)
    if min(shingle_words, tile_shingles) < 1:
        raise ValueError("shingles and tiles cannot be empty")
    docs = docs.select(
        F.col(quoted(id_col)).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    with scratch_tables(docs.sparkSession) as materialize:
        profiles = materialize(
            build_shingle_profiles(docs, shingle_words, numerator, denominator)
        )
        sets = materialize(_deduplicate_sets(profiles))
        roots = _find_set_roots(
            sets, numerator, denominator, tile_shingles, materialize
        )
        component_lookup = LookupTable.of(
            with_component(sets.select("fingerprint", "node"), roots).drop("node")
        )
        members = materialize(
            component_lookup.join(
                profiles.select("doc_id", "n_shingles", "fingerprint"), ["fingerprint"]
            )
        )
        labelled = with_group_aggregates(
            members, ["component"], F.min("doc_id").alias("first")
        )
        return checkpoint_as_table(
            labelled.selectExpr(
                "doc_id", "n_shingles", "nvl(first, doc_id) as component_id"
            )
        )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", **options
) -> DataFrame:
    """Keep the rows with the smallest ID in each component from ``jaccard_components``, preserving all columns.

    Rows with the same ID, including null, are kept or dropped together.
    """
    representatives = jaccard_components(docs, id_col=id_col, **options).where(
        "doc_id <=> component_id"
    )
    return docs.join(
        representatives,
        docs[quoted(id_col)].eqNullSafe(representatives["doc_id"]),
        "left_semi",
    )
