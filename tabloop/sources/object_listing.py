"""Queries over an object store listing, which avoid making one API call per object."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloop.operators.joins import LookupTable

# Object key layout for captured data: one prefix per problem, with raw batch files under it.
CAPTURED_ROOT = "data/captured_data"
PROBLEM_FOLDER_PATTERN = rf"(?s)\A{CAPTURED_ROOT}/([^/]+)/([^/]+)/(.*)\z"
RAW_BATCH_PATTERN = r"(?s)\Araw/(.*)\.parquet\z"


@dataclass(frozen=True)
class ObjectFilter:
    """Filters objects by name and version using literal string matching. Untagged objects match no version."""

    prefix: str = ""
    containing: str | None = None
    lacking: str | None = None
    version: str | None = None

    def matches(self) -> Column:
        object_name = F.col("object_name")
        condition = object_name.startswith(self.prefix)
        if self.containing is not None:
            condition &= object_name.contains(self.containing)
        if self.lacking is not None:
            condition &= ~object_name.contains(self.lacking)
        if self.version is not None:
            condition &= F.col("captured_version") == self.version
        return condition


def select_objects(
    listing_df: DataFrame, filters: dict[str, ObjectFilter]
) -> DataFrame:
    """Apply all filters in a single scan, returning one row per match with the filter name in ``selection``."""
    matched_names = F.array(
        *(
            F.when(object_filter.matches(), name)
            for name, object_filter in filters.items()
        )
    )
    return listing_df.select(F.explode(matched_names).alias("selection"), "*").dropna(
        subset="selection"
    )


def _parse_captured_objects(listing_df: DataFrame) -> DataFrame:
    fields = ("phase_id", "prob_id", "rest")
    return listing_df.where(
        F.col("object_name").rlike(PROBLEM_FOLDER_PATTERN)
    ).withColumns(
        {
            name: F.regexp_extract("object_name", PROBLEM_FOLDER_PATTERN, group_idx)
            for group_idx, name in enumerate(fields, 1)
        }
    )


def get_latest_versions(listing_df: DataFrame) -> DataFrame:
    """Return each problem's latest tagged object, with batch counts in total and for that object's version."""
    is_batch = ~F.col("rest").contains("/") & F.col("rest").endswith(".parquet")
    recency_key = F.struct(
        (-F.unix_micros("last_modified")).alias("age"), "object_name", "last_modified"
    )
    versions_df = (
        _parse_captured_objects(listing_df)
        .groupBy("phase_id", "prob_id", "captured_version")
        .agg(
            F.min(recency_key).alias("newest"), F.count_if(is_batch).alias("n_batches")
        )
    )
    tagged_version = F.when(
        F.col("captured_version").isNotNull(),
        F.struct("newest", "captured_version", "n_batches"),
    )
    problems_df = versions_df.groupBy("phase_id", "prob_id").agg(
        F.min(tagged_version).alias("latest"), F.sum("n_batches").alias("n_batches")
    )
    return problems_df.select(
        "phase_id",
        "prob_id",
        "latest.captured_version",
        "latest.newest.object_name",
        "latest.newest.last_modified",
        "n_batches",
        F.coalesce("latest.n_batches", F.lit(0)).alias("n_latest"),
    )


def select_captured_rows(
    captured_df: DataFrame,
    listing_df: DataFrame,
    phase_id: str,
    object_filter: ObjectFilter,
) -> DataFrame:
    """Return a phase's captured rows whose raw batch object matches the filter, adding its ``object_name``."""
    objects_df = _parse_captured_objects(listing_df.where(object_filter.matches()))
    batches_df = objects_df.where(
        (F.col("phase_id") == phase_id) & F.col("rest").rlike(RAW_BATCH_PATTERN)
    ).select(
        "prob_id",
        F.regexp_extract("rest", RAW_BATCH_PATTERN, 1).alias("batch_id"),
        "object_name",
    )
    return LookupTable.of(batches_df).join(
        captured_df, ["prob_id", "batch_id"], "inner"
    )
