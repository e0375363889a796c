"""Streaming jobs that incrementally update tables as captured rows arrive.

The jobs read from the capture store if the data directory has one. There, a batch arrives complete and may
be replaced later, in which case its results are replaced too. Otherwise they read the append-only table
``captured_rows``, where a batch's rows may arrive out of order and across several micro-batches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloop import domain
from tabloop.domain import BATCH_KEYS, FLOW_FEATURES, SMOKE_TEST_ID
from tabloop.functions.columns import has_complete_features
from tabloop.ml.two_sample import MAX_FIT_ROWS
from tabloop.operators.frames import checkpoint, collect_bounded
from tabloop.operators.joins import LookupTable
from tabloop.operators.pairing import PARTNERS_PER_BATCH, SAMPLE_SIZE, sample_batches
from tabloop.operators.sampling import SEED
from tabloop.plans.drift import VERSION_KEYS, build_served_profile
from tabloop.sources.capture_store import ChangeSet, batch_revision_expr
from tabloop.sources.inputs import InputReader
from tabloop.sources.outputs import VersionedTable, Workspace
from tabloop.streaming.pair_scores import PairScoreStore, stream_sample_updates
from tabloop.streaming.runner import (
    POLL_SECONDS,
    STREAM_SCHEMAS,
    TriggerPolicy,
    read_stream,
)
from tabloop.streaming.sinks import IncrementalAggregateTable


def _exclude_smoke_tests(df: DataFrame) -> DataFrame:
    return df.where(F.col("batch_id") != SMOKE_TEST_ID).withColumn(
        "problem", domain.resolve_served_problem()
    )


def _to_vector_observations(df: DataFrame) -> DataFrame:
    return (
        _exclude_smoke_tests(df)
        .where(has_complete_features(FLOW_FEATURES))
        .selectExpr("*", "1L as n_rows", "captured_at as first_seen")
    )


def _aggregate_vector_totals(sightings: DataFrame, *groups: str) -> DataFrame:
    grouped = sightings.groupBy("prob_id", *groups, *FLOW_FEATURES.names)
    return grouped.agg(
        F.sum("n_rows").alias("n_rows"), F.min("first_seen").alias("first_seen")
    )


def stream_distinct_vectors(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    follow: bool = False,
    poll_seconds: int = POLL_SECONDS,
) -> DataFrame:
    """Return the distinct complete feature vectors to pseudo-label, with their row counts and first-seen timestamps."""
    inputs = InputReader(spark, data_dir)
    trigger = TriggerPolicy(follow, poll_seconds)
    folder = Workspace(spark, work_dir).folder / "streams" / "vectors"
    if store := inputs.capture_store():

        def recompute_totals(change: ChangeSet) -> tuple[LookupTable, DataFrame]:
            return change.batches, _aggregate_vector_totals(
                _to_vector_observations(change.rows), "batch_id"
            )

        return _aggregate_vector_totals(
            trigger.mirror(store, folder / "of_store", recompute_totals)
        )

    vectors = IncrementalAggregateTable(
        VersionedTable(folder / "vectors"), _aggregate_vector_totals
    )

    def update_totals(micro_batch_df: DataFrame, epoch_id: int) -> None:
        vectors.add(_aggregate_vector_totals(micro_batch_df), epoch_id)

    trigger.run(
        _to_vector_observations(read_stream(inputs, "captured_rows")),
        folder,
        update_totals,
        fills=vectors.table,
    )
    return vectors.read()


def _get_latest_measurements(measurements: DataFrame) -> DataFrame:
    """Return the latest measurement per batch and column. The source is append-only, so it has the highest row count."""
    latest_exprs = (
        F.max_by(name, "n_rows").alias(name) for name in ("n_rows", "distance", "drift")
    )
    return measurements.groupBy(*BATCH_KEYS, "column_name").agg(*latest_exprs)


def stream_drift_l1(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    follow: bool = False,
    poll_seconds: int = POLL_SECONDS,
) -> DataFrame:
    """Return each batch's L1 distance from the training distribution per categorical column, and its drift flag.

    A batch that spans micro-batches keeps its running counts in one row of streaming state, so no history is reread.
    """
    inputs = InputReader(spark, data_dir)
    trigger = TriggerPolicy(follow, poll_seconds)
    folder = Workspace(spark, work_dir).folder / "streams" / "share_drift"
    profile = build_served_profile(inputs)
    if store := inputs.capture_store():

        def recompute_distances(change: ChangeSet) -> tuple[LookupTable, DataFrame]:
            return change.batches, profile.distances(
                profile.count(_exclude_smoke_tests(change.rows))
            )

        return trigger.mirror(store, folder / "of_store", recompute_distances)

    # The streaming state has one counter per category, so a restarted query must use the same categories.
    categories_file = folder / "categories.json"
    if not categories_file.exists():
        categories_file.write_json(profile.categories())
    distances = IncrementalAggregateTable(
        VersionedTable(folder / "distances"), _get_latest_measurements
    )

    def update_distances(updated_counts_df: DataFrame, epoch_id: int) -> None:
        distances.add(
            profile.distances(profile.pool(checkpoint(updated_counts_df))), epoch_id
        )

    counts_df = profile.running_counts(
        _exclude_smoke_tests(read_stream(inputs, "captured_rows")),
        categories_file.read_json(),
    )
    trigger.run(counts_df, folder, update_distances, fills=distances.table)
    return distances.read()


def stream_drift_monitor(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    sample_size: int = SAMPLE_SIZE,
    partners: int = PARTNERS_PER_BATCH,
    max_fit_rows: int | None = MAX_FIT_ROWS,
    seed: int = SEED,
    follow: bool = False,
    poll_seconds: int = POLL_SECONDS,
) -> DataFrame:
    """Return the drift monitor's pair scores per version, refreshed whenever the version gains or loses rows.

    Only new pairs and pairs with a changed batch are fitted, so a batch outside its version's sample triggers
    no fit. When reading ``captured_rows``, only the rows of sampled batches are read in full and stored.
    """
    inputs = InputReader(spark, data_dir)
    trigger = TriggerPolicy(follow, poll_seconds)
    store = inputs.capture_store()
    join_keys = [*VERSION_KEYS, "batch_id"]
    folder = (
        Workspace(spark, work_dir).folder
        / "streams"
        / "drift_monitor"
        / ("of_store" if store else "of_table")
    )
    scores = PairScoreStore(
        VersionedTable(folder / "scores"), sample_size, partners, seed, max_fit_rows
    )
    if store:
        members = VersionedTable(folder / "members")

        def apply_change(change: ChangeSet) -> None:
            members.swap(
                change.batches,
                change.rows.groupBy(*join_keys).agg(batch_revision_expr()),
            )
            scores.refresh(
                LookupTable.of(change.versions), members.read(), store.rows_of
            )

        trigger.watch(store, folder, apply_change)
        return scores.read().drop("partner_no")

    def filter_sampled_batches(df: DataFrame) -> DataFrame:
        return LookupTable.of(
            sample_batches(df, VERSION_KEYS, sample_size, seed).select(*join_keys)
        ).join(df, join_keys, "left_semi")

    sampled_rows = IncrementalAggregateTable(
        VersionedTable(folder / "sampled"), filter_sampled_batches
    )

    def refresh_scores(samples_df: DataFrame, epoch_id: int) -> None:
        samples_df = checkpoint(samples_df)
        files = [
            name
            for [name] in collect_bounded(
                samples_df.select(F.explode("files")).distinct(), "new files"
            )
        ]
        if files or not scores.table.exists():
            captured_df = spark.read.schema(STREAM_SCHEMAS["captured_rows"]).parquet(
                (inputs.folder / "captured_rows.parquet").path
            )
            members = LookupTable.stored(samples_df.drop("files"))
            sampled_rows.add(
                members.join(
                    captured_df.where(F.col("_metadata.file_path").isin(files)),
                    join_keys,
                    "left_semi",
                ),
                epoch_id,
            )
            versions = members.narrowed(lambda df: df.select(*VERSION_KEYS))
            scores.refresh(versions, samples_df, lambda _: sampled_rows.table.read())

    sample_updates_df = stream_sample_updates(
        read_stream(inputs, "captured_rows"), sample_size, seed
    )
    trigger.run(sample_updates_df, folder, refresh_scores, fills=scores.table)
    return scores.read().drop("partner_no")
