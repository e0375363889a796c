"""Density-based centroid initialisation for k-prototypes (Cao et al., 2009).

Selects frequent category combinations that are far apart. A naive implementation needs one pass per centroid.
Because a combination's score never increases, each pass instead collects a shortlist of the top candidates, and
centroids are selected from it for as long as they outrank every combination outside it.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloop.functions.columns import as_text, literal, quoted
from tabloop.operators.frames import checkpoint
from tabloop.operators.joins import with_group_aggregates

SHORTLIST_SIZE = 2_000


class InitialCentroid(NamedTuple):
    """A category combination with its minimum ``key`` and Hamming distance (``mismatches``) to the nearest earlier centroid."""

    key: object
    texts: list[str | None]
    support: int
    mismatches: int


def aggregate_category_combinations(
    df: DataFrame, categorical_cols: Sequence[str], key_col: str
) -> DataFrame:
    """Return each distinct category combination (``texts``) with its minimum ``key``, ``n_rows`` and ``support``.

    Support is the sum, over all columns, of the number of rows with the same value. Null counts as a value.
    """
    combination = F.expr(f"array({', '.join(map(as_text, categorical_cols))}) as texts")
    combinations_df = checkpoint(
        df.groupBy(combination).agg(
            F.min(quoted(key_col)).alias("key"), F.count("*").alias("n_rows")
        )
    )
    exploded_df = combinations_df.selectExpr(
        "*", "explode(transform(texts, (text, slot) -> struct(slot, text))) as cell"
    )
    frequencies_df = with_group_aggregates(
        exploded_df, ["cell"], F.sum("n_rows").alias("n_sharing")
    )
    return checkpoint(
        frequencies_df.groupBy(*combinations_df.columns).agg(
            F.sum("n_sharing").alias("support")
        )
    )


def _hamming_distances(centroids: Sequence[InitialCentroid]) -> Column:
    """Return an array column with the Hamming distance from ``texts`` to each centroid."""
    distance_exprs = (
        " + ".join(
            f"int(not texts[{slot}] <=> {literal(value)})"
            for slot, value in enumerate(centroid.texts)
        )
        for centroid in centroids
    )
    return F.expr(f"cast(array({', '.join(distance_exprs)}) as array<int>)")


def _rank(centre: InitialCentroid) -> tuple:
    return -centre.support * centre.mismatches, centre.key


def select_density_centroids(
    combinations_df: DataFrame, k: int, shortlist_size: int = SHORTLIST_SIZE
) -> list[InitialCentroid]:
    """Greedily select up to k combinations by highest ``support * mismatches``, breaking ties by lowest key."""
    centroids = []
    while len(centroids) < k:
        min_distance = F.coalesce(
            F.array_min(_hamming_distances(centroids)), F.size("texts")
        ).alias("mismatches")
        scored_df = combinations_df.select("key", "texts", "support", min_distance)
        top_rows = (
            scored_df.orderBy(F.expr("-support * mismatches"), "key")
            .limit(shortlist_size)
            .collect()
        )
        candidates = [InitialCentroid(*row) for row in top_rows if row.mismatches]
        is_exhaustive = len(candidates) < shortlist_size
        cutoff = max(map(_rank, candidates), default=None)
        while (
            candidates
            and len(centroids) < k
            and (_rank(best := min(candidates, key=_rank)) <= cutoff or is_exhaustive)
        ):
            centroids.append(best)
            distances = (
                sum(a != b for a, b in zip(c.texts, best.texts)) for c in candidates
            )
            candidates = [
                c._replace(mismatches=min(c.mismatches, dist))
                for c, dist in zip(candidates, distances)
                if dist
            ]
        if is_exhaustive:
            break
    return centroids


def density_report(
    df: DataFrame, categorical_cols: Sequence[str], key_col: str, k: int
) -> DataFrame:
    """Return the centroids in selection order, with key, categories, ``density``, ``mismatches`` and cluster size."""
    combinations_df = aggregate_category_combinations(df, categorical_cols, key_col)
    centroids = select_density_centroids(combinations_df, k)
    by_centroid = combinations_df.withColumn(
        "gaps", _hamming_distances(centroids)
    ).groupBy(F.expr("array_position(gaps, array_min(gaps))"))
    cluster_sizes = dict(by_centroid.sum("n_rows").collect())
    n_values = len(categorical_cols) * sum(cluster_sizes.values())
    report = [
        (
            i,
            centroid.key,
            *centroid.texts,
            centroid.support / n_values,
            centroid.mismatches if i else None,
            cluster_sizes[i + 1],
        )
        for i, centroid in enumerate(centroids)
    ]
    columns_ddl = ", ".join(
        [
            f"{quoted(key_col)} {dict(df.dtypes)[key_col]}",
            *(f"{quoted(name)} string" for name in categorical_cols),
        ]
    )
    schema = (
        f"centre int, {columns_ddl}, density double, mismatches int, n_nearest long"
    )
    return df.sparkSession.createDataFrame(report, schema)
