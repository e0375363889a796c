"""Random splits, folds and samples of exact size.

Each row gets a 64-bit hash of the seed, a salt and the row's key. The hashes order a stratum
pseudo-randomly, identically on every run and under any partitioning, and a split is a set of cut
points in that order. Only the boundary hashes at the cut points are looked up; rows are then assigned
by comparison, so the table itself is neither sorted nor shuffled, however large a stratum is.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabloop.functions.columns import index_in, literal, quoted
from tabloop.functions.numbers import to_exact_fraction, portion_ceiled, portion_rounded
from tabloop.operators.frames import (
    checkpoint,
    collect_bounded,
    union_with_tag,
    with_sql_columns,
)
from tabloop.operators.joins import LookupTable
from tabloop.session import get_shuffle_partitions

SEED = 123
VALIDATION_SEED = 42
TEST_SHARE = Fraction(1, 5)
N_FOLDS = 5
TRAIN_ONLY_FOLD = -1


@dataclass(frozen=True)
class CutPoints:
    """Cut points in a hash-ordered stratum: ``at`` maps its size to an array of ``count`` row offsets."""

    count: int
    at: Callable[[Column], Column]


def first(
    quota_fn: Callable[[Column, Fraction], Column], fraction: float | Fraction
) -> CutPoints:
    """Return a single cut point after ``fraction`` of the stratum, rounded by ``quota_fn``."""
    return CutPoints(1, lambda size: F.array(quota_fn(size, fraction)))


def ticket(keys: Sequence[str], salt: str, seed: int) -> str:
    """Return SQL for a row's pseudo-random sort key. Hashes of a single integer key never collide."""
    return f"xxhash64({seed}L, {literal(salt)}, {', '.join(map(quoted, keys))})"


def _find_boundary_hashes(
    hashes_df: DataFrame, strata: Sequence[str], cut_points: CutPoints
) -> DataFrame:
    """Find the last hash before each cut point: count per hash bucket, then rank only the boundary buckets."""
    bucket_bits = (4 * get_shuffle_partitions(hashes_df.sparkSession)).bit_length()
    hashes_df = hashes_df.withColumn(
        "_bucket", F.shiftright("_ticket", 64 - bucket_bits)
    )
    bucket_keys = [*strata, "_draw", "_bucket"]
    stratum_window = Window.partitionBy(*strata, "_draw")
    buckets_df = hashes_df.groupBy(*bucket_keys).agg(F.count("*").alias("_n"))
    buckets_df = buckets_df.select(
        "*",
        (F.sum("_n").over(stratum_window.orderBy("_bucket")) - F.col("_n")).alias(
            "_before"
        ),
        F.sum("_n").over(stratum_window).alias("_size"),
    )
    boundary_buckets_df = (
        buckets_df.select(
            "*", F.posexplode(cut_points.at(F.col("_size"))).alias("_cut", "_at")
        )
        .where("_at > _before and _at <= _before + _n")
        .select(*bucket_keys, "_size", "_cut", F.expr("_at - _before as _wanted"))
    )
    rank = F.row_number().over(
        Window.partitionBy(*strata, "_draw", "_cut").orderBy("_ticket")
    )
    return (
        LookupTable.of(boundary_buckets_df)
        .join(hashes_df, bucket_keys, "inner")
        .withColumn("_rank", rank)
        .where("_rank = _wanted")
    )


def assign_random_parts(
    df: DataFrame,
    keys: Sequence[str],
    strata: Sequence[str],
    cut_points: CutPoints,
    output_cols: Sequence[str],
    seed: int,
    size_col: str | None = None,
) -> DataFrame:
    """Randomly split each stratum into parts 0, 1, ..., independently for each output column.

    Each column in ``output_cols`` holds the row's part, or null if its stratum is null. The column
    name also salts the hash. ``keys`` must be unique within a stratum. The input is read three times.
    """
    has_stratum = " and ".join(
        [f"{quoted(name)} is not null" for name in strata] or ["true"]
    )
    hash_exprs = [ticket(keys, salt, seed) for salt in output_cols]
    hashes_df = df.where(has_stratum).selectExpr(
        *map(quoted, strata),
        f"posexplode(array({', '.join(hash_exprs)})) as (_draw, _ticket)",
    )
    boundaries_sql = ", ".join(
        f"max(if(_draw = {output_index} and _cut = {cut_index}, _ticket, null))"
        for output_index in range(len(output_cols))
        for cut_index in range(cut_points.count)
    )
    size_aggs = [F.max("_size").alias(size_col)] if size_col else []
    boundaries = _find_boundary_hashes(hashes_df, strata, cut_points).groupBy(*strata)
    boundaries = boundaries.agg(
        F.expr(f"array({boundaries_sql}) as _limits"), *size_aggs
    )
    if strata:
        df = LookupTable.of(boundaries).join(df, strata)
    else:
        [boundary_row] = boundaries.collect()
        df = df.withColumns(
            {
                f.name: F.lit(boundary_row[f.name]).cast(f.dataType)
                for f in boundaries.schema
            }
        )

    def build_part_sql(output_index: int) -> str:
        boundary_indices = range(
            output_index * cut_points.count, (output_index + 1) * cut_points.count
        )
        part_index_sql = " + ".join(
            f"if({hash_exprs[output_index]} <= _limits[{index}], 0, 1)"
            for index in boundary_indices
        )
        return f"if({has_stratum}, {part_index_sql}, null)"

    return with_sql_columns(
        df,
        {
            name: build_part_sql(output_index)
            for output_index, name in enumerate(output_cols)
        },
    ).drop("_limits")


def count_rows_per_class(df: DataFrame, label_col: str) -> dict:
    """Return the row count for each non-null label, sorted by label."""
    counts_df = df.where(F.col(label_col).isNotNull()).groupBy(label_col).count()
    return dict(sorted(collect_bounded(counts_df, f"classes in {label_col}")))


def _build_class_cut_points(
    label_col: str, offsets_by_class: dict[object, list[int]], n_cuts: int
) -> CutPoints:
    """Build cut points from precomputed per-class row offsets."""
    offsets_array = F.lit(list(offsets_by_class.values())).cast("array<array<long>>")
    return CutPoints(
        n_cuts,
        lambda _: F.get(
            offsets_array, index_in(F.col(label_col), list(offsets_by_class))
        ),
    )


def allocate_holdout_quotas(
    class_counts: dict, test_fraction: float | Fraction
) -> dict:
    """Allocate ``ceil(test_fraction * n)`` test rows across classes using the largest remainder method."""
    total = sum(class_counts.values())
    n_test = math.ceil(to_exact_fraction(test_fraction) * total)
    exact_quotas = {
        label: Fraction(size * n_test, total) for label, size in class_counts.items()
    }
    n_unallocated = n_test - sum(map(math.floor, exact_quotas.values()))
    rounded_up = set(
        sorted(exact_quotas, key=lambda label: exact_quotas[label] % 1, reverse=True)[
            :n_unallocated
        ]
    )
    return {
        label: math.floor(quota) + (label in rounded_up)
        for label, quota in exact_quotas.items()
    }


def allocate_fold_quotas(class_counts: dict, n_folds: int) -> dict:
    """Return each class's row count per fold, assigning remainders round-robin to balance fold sizes."""
    quotas, offset = {}, 0
    for label, size in class_counts.items():
        base_size, remainder = divmod(size, n_folds)
        quotas[label] = [
            base_size + ((fold - offset) % n_folds < remainder)
            for fold in range(n_folds)
        ]
        offset += remainder
    return quotas


def _with_split_names(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "split", F.expr("case split when 0 then 'test' when 1 then 'train' end")
    )


def stratified_split(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    test_fraction: float | Fraction = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``: 'test' for ``ceil(test_fraction * n)`` labelled rows, stratified by class, else 'train'."""
    quotas = allocate_holdout_quotas(count_rows_per_class(df, label_col), test_fraction)
    cut_points = _build_class_cut_points(
        label_col, {label: [quota] for label, quota in quotas.items()}, 1
    )
    return _with_split_names(
        assign_random_parts(df, keys, [label_col], cut_points, ["split"], seed)
    )


def random_split(
    df: DataFrame,
    keys: Sequence[str],
    test_fraction: float | Fraction = TEST_SHARE,
    seed: int = SEED,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``split``: 'test' for ``ceil(test_fraction * n)`` rows, overall or per ``within`` group."""
    return _with_split_names(
        assign_random_parts(
            df, keys, within, first(portion_ceiled, test_fraction), ["split"], seed
        )
    )


def group_split(
    df: DataFrame,
    group_cols: Sequence[str],
    test_fraction: float | Fraction = TEST_SHARE,
    seed: int = VALIDATION_SEED,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``split``, holding out whole groups so that no group appears in both train and test."""
    keys = [*within, *group_cols]
    group_splits_df = random_split(
        checkpoint(df.select(*keys).distinct()), keys, test_fraction, seed, within
    )
    return LookupTable.of(group_splits_df).join(df, keys)


def stratified_kfold(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    n_folds: int = N_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add ``fold``. Fold sizes differ by at most one, overall and within each class."""
    quotas = allocate_fold_quotas(count_rows_per_class(df, label_col), n_folds)
    offsets_by_class = {
        label: list(accumulate(fold_sizes[:-1])) for label, fold_sizes in quotas.items()
    }
    return assign_random_parts(
        df,
        keys,
        [label_col],
        _build_class_cut_points(label_col, offsets_by_class, n_folds - 1),
        ["fold"],
        seed,
    )


def random_kfold(
    df: DataFrame, keys: Sequence[str], n_folds: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add ``fold`` without stratification, for numeric targets. Fold sizes differ by at most one."""
    cut_fractions = [Fraction(fold, n_folds) for fold in range(1, n_folds)]
    cut_points = CutPoints(
        len(cut_fractions),
        lambda size: F.array(
            *(portion_ceiled(size, fraction) for fraction in cut_fractions)
        ),
    )
    return assign_random_parts(df, keys, [], cut_points, ["fold"], seed)


def with_pseudo_rows(labelled_df: DataFrame, pseudo_df: DataFrame) -> DataFrame:
    """Append pseudo-labelled rows, flagged by ``is_pseudo``, to rows that already have a split or fold.

    A model must never be evaluated on model-generated labels, so these rows are used for training only.
    """
    train_overrides = {"split": F.lit("train"), "fold": F.lit(TRAIN_ONLY_FOLD)}
    pseudo_cols = {
        name: F.col(quoted(name)) for name in pseudo_df.columns
    } | train_overrides
    aligned_cols = [
        pseudo_cols.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
        for f in labelled_df.schema
    ]
    return union_with_tag(
        {False: labelled_df, True: pseudo_df.select(*aligned_cols)}, "is_pseudo"
    )


def sample_rows(
    df: DataFrame, keys: Sequence[str], sample_size: int, seed: int = SEED
) -> DataFrame:
    """Return ``sample_size`` random rows in random order, or all if there are fewer. The input is read twice.

    A plain top-k would send ``sample_size`` rows from every partition to one task. To avoid that, the
    input is prefiltered to the lowest hashes, keeping about twice as many rows as needed.
    """
    prefilter_fraction = min(Fraction(2 * sample_size + 200, max(df.count(), 1)), 1)
    row_hash = F.expr(ticket(keys, "rows", seed))
    return (
        df.where(row_hash <= int(prefilter_fraction * (2**64 - 1)) - 2**63)
        .orderBy(row_hash)
        .limit(sample_size)
    )


def stratified_sample(
    df: DataFrame,
    keys: Sequence[str],
    strata: Sequence[str],
    fraction: float | Fraction,
    seed: int = SEED,
) -> DataFrame:
    """Sample ``fraction`` of each stratum, rounded half to even, and add the stratum size as ``stratum_rows``."""
    assigned_df = assign_random_parts(
        df,
        keys,
        strata,
        first(portion_rounded, fraction),
        ["_sample"],
        seed,
        "stratum_rows",
    )
    return assigned_df.where("_sample = 0").drop("_sample")
