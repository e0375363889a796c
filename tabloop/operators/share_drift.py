"""Detect categorical drift from changes in category shares. A category absent from a batch has share 0."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloop.domain import BATCH_KEYS
from tabloop.functions.columns import item_at
from tabloop.operators.dictionary import category_counts
from tabloop.operators.encoders import OTHER_CATEGORY, category_shares
from tabloop.operators.frames import checkpoint, collect_bounded
from tabloop.operators.joins import LookupTable
from tabloop.operators.ordering import positions

MIN_PROFILE_SHARE = 0.01
DRIFT_THRESHOLD = 0.1
DISTANCE_DECIMALS = 9
N_NEIGHBOURS = 5
MAX_LINK_DISTANCE = 0.3


def flag_low_share_batches(
    df: DataFrame, column: str, monitored_value: Column, min_share: Column
) -> DataFrame:
    """Flag each batch in which the share of ``monitored_value`` is below ``min_share``.

    Both expressions may depend on ``prob_id``.
    """
    batches_df = df.groupBy(*BATCH_KEYS).agg(
        monitored_value.alias("watched"),
        F.count("*").alias("n_rows"),
        F.count_if(F.col(column) == monitored_value).alias("n_watched"),
    )
    share = F.col("n_watched") / F.col("n_rows")
    return batches_df.withColumns(
        {"share": share, "drift": (share < min_share).cast("int")}
    )


@dataclass(frozen=True)
class CategoryProfile:
    """Baseline training distribution of each column's frequent categories, optionally per group.

    All remaining values, including null, go into an 'other' bucket, which always exists and has a
    null ``entry``. With a minimum share of 1%, a column has at most 100 entries.
    """

    entries: LookupTable
    columns: tuple[str, ...]
    groups: tuple[str, ...] = ()

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        columns: Sequence[str],
        group_cols: Sequence[str] = (),
        min_share: float = MIN_PROFILE_SHARE,
    ) -> Self:
        shares_df = category_shares(train_df, columns, group_cols)
        entry = F.when(F.col("share") > min_share, F.col("category")).alias("entry")
        bucketed_df = shares_df.select(
            *group_cols, "column_name", "total_rows", entry, "n_rows"
        )
        empty_other_df = bucketed_df.withColumns(
            {"entry": F.lit(None), "n_rows": F.lit(0)}
        )
        entries = bucketed_df.unionByName(empty_other_df).groupBy(
            *group_cols, "column_name", "entry"
        )
        entries = entries.agg(
            F.sum("n_rows").alias("train_rows"),
            F.max("total_rows").alias("train_total"),
        )
        return cls(LookupTable.of(entries), tuple(columns), tuple(group_cols))

    def count(self, df: DataFrame) -> DataFrame:
        """Return ``n_rows`` per batch, column and profile entry."""
        return self.pool(category_counts(df, self.columns, [*BATCH_KEYS, *self.groups]))

    def categories(self) -> dict[str, list[str]]:
        """Return, for each column, the categories that have a profile entry in any group."""
        entries = collect_bounded(
            self.entries.frame.select("column_name", "entry").dropna(),
            "profile entries",
        )
        return {
            name: sorted({entry for column, entry in entries if column == name})
            for name in self.columns
        }

    def running_counts(
        self, df: DataFrame, categories: dict[str, list[str]]
    ) -> DataFrame:
        """Compute the category counts that ``pool`` takes as input.

        Uses a single aggregate per batch, so a streaming update to one count emits all of them.
        """
        category_pairs = [
            (name, category)
            for name, known_categories in categories.items()
            for category in known_categories
        ]
        conditions = [F.col(name) == category for name, category in category_pairs]
        conditions += [
            ~F.col(name).isin(known_categories) | F.col(name).isNull()
            for name, known_categories in categories.items()
        ]
        column_names, category_values = zip(
            *category_pairs, *((name, None) for name in categories)
        )
        totals_df = df.groupBy(*BATCH_KEYS, *self.groups).agg(
            F.array(*map(F.count_if, conditions)).alias("counts")
        )
        counts_df = totals_df.select(
            *BATCH_KEYS, *self.groups, F.posexplode("counts").alias("slot", "n_rows")
        ).where("n_rows > 0")
        index = F.col("slot")
        return counts_df.withColumns(
            {
                "column_name": item_at(index, column_names),
                "category": item_at(index, category_values),
            }
        )

    def pool(self, counts_df: DataFrame) -> DataFrame:
        """Roll up ``n_rows`` per batch, column and ``category`` into ``n_rows`` per profile entry."""
        column_keys = [*self.groups, "column_name"]
        entry_lookup = self.entries.narrowed(
            lambda df: df.selectExpr(*column_keys, "entry as category", "entry")
        )
        counts_df = entry_lookup.join(counts_df, [*column_keys, "category"])
        return counts_df.groupBy(*BATCH_KEYS, *column_keys, "entry").agg(
            F.sum("n_rows").alias("n_rows")
        )

    def distances(
        self, counts_df: DataFrame, threshold: float = DRIFT_THRESHOLD
    ) -> DataFrame:
        """Compute the L1 distance to the training shares per batch and column; flag ``drift`` at or above ``threshold``."""
        join_key = F.struct(*self.groups, "column_name", "entry").alias("_entry")
        baseline_lookup = self.entries.narrowed(
            lambda df: df.select(join_key, "train_rows", "train_total")
        )
        joined_df = baseline_lookup.join(
            counts_df.select("*", join_key), ["_entry"]
        ).fillna(0, ["train_rows"])
        batches_df = joined_df.groupBy(*BATCH_KEYS, "column_name").agg(
            F.sum("n_rows").alias("n_rows"),
            F.max("train_total").alias("train_total"),
            (F.max("train_total") - F.sum("train_rows")).alias("train_absent"),
            F.sort_array(
                F.collect_list(F.struct("entry", "n_rows", "train_rows"))
            ).alias("entries"),
        )
        distance = F.expr(
            "aggregate(entries, train_absent / train_total,"
            " (sum, entry) -> sum + abs(entry.n_rows / n_rows - entry.train_rows / train_total))"
        )
        distances_df = batches_df.select(
            *BATCH_KEYS, "column_name", "n_rows", distance.alias("distance")
        )
        return distances_df.withColumn(
            "drift", F.round("distance", DISTANCE_DECIMALS) >= threshold
        )

    def shares(self) -> DataFrame:
        """Return the training shares as a DataFrame, with the 'other' bucket flagged by ``is_pool``."""
        return self.entries.frame.select(
            *self.groups,
            *_entry_key_columns(),
            F.expr("train_rows / train_total as train_share"),
        )


def _entry_key_columns() -> list[Column]:
    category = F.coalesce("entry", F.lit(OTHER_CATEGORY)).alias("category")
    return [F.col("column_name"), F.col("entry").isNull().alias("is_pool"), category]


def compare_drifted_shares(
    df: DataFrame, profile: CategoryProfile, threshold: float = DRIFT_THRESHOLD
) -> DataFrame:
    """Compare an ungrouped profile's training shares with the mean shares of drifted and normal batches."""
    counts_df = checkpoint(profile.count(df))
    drift_flags_df = checkpoint(
        profile.distances(counts_df, threshold).withColumnRenamed(
            "n_rows", "batch_rows"
        )
    )
    status_conditions = {"drift": F.col("drift"), "normal": ~F.col("drift")}
    batch_counts_df = drift_flags_df.groupBy("column_name").agg(
        *(
            F.count_if(condition).alias(f"{status}_batches")
            for status, condition in status_conditions.items()
        )
    )
    share_sums_df = (
        counts_df.join(drift_flags_df, [*BATCH_KEYS, "column_name"])
        .groupBy(*_entry_key_columns())
        .agg(
            *(
                F.sum(F.when(condition, F.expr("n_rows / batch_rows"))).alias(status)
                for status, condition in status_conditions.items()
            )
        )
    )
    entry_keys = ["column_name", "is_pool", "category"]
    report_df = (
        profile.shares()
        .join(share_sums_df, entry_keys, "left")
        .join(batch_counts_df, "column_name", "left")
        .fillna(0)
    )
    status_exprs = [
        (
            f"{status}_batches",
            f"try_divide({status}, {status}_batches) as {status}_share",
        )
        for status in status_conditions
    ]
    return report_df.selectExpr(
        *entry_keys, "train_share", *(sql for pair in status_exprs for sql in pair)
    )


def link_neighbouring_batches(
    df: DataFrame,
    column: str,
    n_neighbours: int = N_NEIGHBOURS,
    max_distance: float = MAX_LINK_DISTANCE,
) -> tuple[DataFrame, DataFrame]:
    """Return batch vertices and ``src``/``dst`` edges between batches close in time and in ``column`` distribution.

    Each batch is compared with the next ``n_neighbours`` batches of the same problem. The L1 distance
    between shares is ``2 - 2 * overlap``, so only values present in both batches need to be joined.
    """
    counts = df.groupBy(*BATCH_KEYS, F.struct(column).alias("value"))
    counts = checkpoint(
        counts.agg(F.count("*").alias("n"), F.max("captured_at").alias("last_at"))
    )
    batches = counts.groupBy(*BATCH_KEYS).agg(
        F.sum("n").alias("n_rows"), F.max("last_at").alias("last_at")
    )
    batches = LookupTable.of(
        positions(batches, ["prob_id"], ["last_at", "batch_id"]).drop("last_at")
    )
    shares_df = batches.join(counts, BATCH_KEYS, "inner").withColumn(
        "share", F.expr("n / n_rows")
    )
    neighbour_position = F.explode(
        F.sequence(F.col("position") + 1, F.col("position") + n_neighbours)
    ).alias("position")
    src_shares_df = shares_df.select(
        "prob_id",
        neighbour_position,
        "value",
        F.expr("batch_id as src"),
        F.expr("share as src_share"),
    )
    overlaps_df = (
        src_shares_df.join(shares_df, ["prob_id", "position", "value"])
        .groupBy("prob_id", "src", F.col("batch_id").alias("dst"))
        .agg(F.sum(F.least("src_share", "share")).alias("overlap"))
    )
    edges_df = overlaps_df.where(
        F.round(2 - 2 * F.col("overlap"), DISTANCE_DECIMALS) < max_distance
    )
    return batches.frame.select(*BATCH_KEYS), checkpoint(edges_df.drop("overlap"))
