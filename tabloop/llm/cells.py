"""Helpers for completing a similarity graph's connected components without all-pairs comparison per cell.

A *cell* is a block of nodes that may share edges. An initial linear pass links most near-duplicates
within a cell. Only pairs still in different components need to be compared, and each such pair has
at least one member outside the cell's largest component.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloop.operators.joins import LookupTable

TILE_KEYS = ["cell", "tile_row", "tile_column"]


def with_component(nodes_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Add the ``component`` of each ``node``, given the materialized result of ``find_roots``."""
    joined_df = LookupTable.stored(roots_df).join(nodes_df, ["node"])
    return joined_df.withColumn("component", F.coalesce("root", "node")).drop("root")


def find_unresolved_members(members_df: DataFrame, capacity: int) -> DataFrame:
    """Return the members (``cell``, ``node``, ``component``, ``weight``) of cells that span multiple components.

    ``is_outsider`` flags members outside the cell's largest component by weight. Each cell is partitioned
    into ``n_rows`` by ``n_columns`` tiles, so that a tile row holds about ``capacity`` of the flagged
    weight and a tile column about ``capacity`` of the total weight.
    """
    component_weights_df = members_df.groupBy("cell", "component").agg(
        F.sum("weight").alias("weight")
    )
    cell_stats_df = component_weights_df.groupBy("cell").agg(
        F.max(F.struct("weight", "component")).alias("main"),
        F.sum("weight").alias("total"),
    )
    grid_sizes_df = cell_stats_df.where("total > main.weight").selectExpr(
        "cell",
        "main.component as main_component",
        f"ceil((total - main.weight) / {capacity}) as n_rows",
        f"ceil(total / {capacity}) as n_columns",
    )
    unresolved_df = LookupTable.of(grid_sizes_df).join(members_df, ["cell"], "inner")
    return unresolved_df.withColumn(
        "is_outsider", F.expr("component != main_component")
    ).drop("main_component")


def build_tile_join_sides(unresolved_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build both sides of a fragment-and-replicate join on ``TILE_KEYS``.

    The left side replicates ``is_outsider`` members across their tile row, and the right side replicates
    all members across their tile column, so each left-right pair in a cell shares exactly one tile.
    """
    outsiders_df = unresolved_df.where("is_outsider").selectExpr(
        "*",
        "pmod(xxhash64(node), n_rows) as tile_row",
        "explode(sequence(0, n_columns - 1)) as tile_column",
    )
    all_members_df = unresolved_df.selectExpr(
        "*",
        "explode(sequence(0, n_rows - 1)) as tile_row",
        "pmod(xxhash64(node), n_columns) as tile_column",
    )
    return outsiders_df.drop("n_rows", "n_columns"), all_members_df.drop(
        "n_rows", "n_columns"
    )
