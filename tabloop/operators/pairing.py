"""Sampling of batch pairs for comparison, at a cost that is linear in the number of batches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabloop.operators.frames import checkpoint
from tabloop.operators.ordering import positions
from tabloop.operators.sampling import SEED, ticket

SAMPLE_SIZE = 30
PARTNERS_PER_BATCH = 3
# Up to this rank, Spark applies a per-partition top-k limit before the window shuffle.
MAX_TOP_K = 1_000


def batch_sampling_hash(groups: Sequence[str], seed: int) -> Column:
    """Return the seeded hash that determines a batch's position in the sampling order."""
    return F.expr(ticket([*groups, "batch_id"], "batches", seed))


def sample_batches(
    df: DataFrame, groups: Sequence[str], sample_size: int | None, seed: int = SEED
) -> DataFrame:
    """Sample up to ``sample_size`` batches per group (all if None), with a random ``position`` and the ``group_size``.

    The batches with the lowest hashes are selected, so an excluded batch stays excluded when more arrive.
    """
    batch_keys = [*groups, "batch_id"]
    order_by = ["_ticket", "batch_id"]
    batches_df = (
        df.select(*batch_keys)
        .distinct()
        .withColumn("_ticket", batch_sampling_hash(groups, seed))
    )
    if sample_size is not None and sample_size <= MAX_TOP_K:
        group_window = Window.partitionBy(*groups)
        top_k_df = batches_df.withColumn(
            "_rank", F.row_number().over(group_window.orderBy(*order_by))
        ).where(F.col("_rank") <= sample_size)
        return top_k_df.select(
            *batch_keys,
            F.expr("_rank - 1L as position"),
            F.count("*").over(group_window).alias("group_size"),
        )
    ranked_df = positions(batches_df, groups, order_by).withColumn(
        "group_size", F.least("group_size", F.lit(sample_size))
    )
    return ranked_df.where("position < group_size").drop("_ticket")


def sample_pairs(
    df: DataFrame,
    groups: Sequence[str],
    sample_size: int | None = SAMPLE_SIZE,
    partners: int = PARTNERS_PER_BATCH,
    seed: int = SEED,
) -> DataFrame:
    """Pair each sampled ``batch_a`` with ``partners`` distinct random ``batch_b``, or with all others if there are fewer.

    Batches are arranged in a random circular order. For each batch, the remaining positions are split into
    one segment per partner and one batch is sampled from each, so partners are distinct without a cross join.
    """
    sampled_df = checkpoint(sample_batches(df, groups, sample_size, seed))
    n_segments_sql = f"least({partners}, group_size - 1)"
    start_sql, end_sql = (
        f"({n} * (group_size - 1) div {n_segments_sql})"
        for n in ("partner_no", "(partner_no + 1)")
    )
    offset_sql = f"1 + {start_sql} + pmod({ticket(['batch_id', 'partner_no'], 'partners', seed)}, {end_sql} - {start_sql})"
    partner_positions_df = (
        sampled_df.where(f"{n_segments_sql} > 0")
        .selectExpr(
            "*", f"explode(sequence(0, int({n_segments_sql}) - 1)) as partner_no"
        )
        .selectExpr(
            *groups,
            "batch_id as batch_a",
            "partner_no",
            f"(position + {offset_sql}) % group_size as position",
        )
    )
    pairs_df = partner_positions_df.join(
        sampled_df.selectExpr(*groups, "position", "batch_id as batch_b"),
        [*groups, "position"],
    )
    return pairs_df.select(*groups, "batch_a", "partner_no", "batch_b")
