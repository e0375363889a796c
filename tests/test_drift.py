import math
import random
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabloop.ml import batch_comparison
from tabloop.operators import components, share_drift
from tabloop.operators.pairing import sample_batches, sample_pairs
from tabloop.plans import drift
from tabloop.problems import Features
from tabloop.sources.outputs import Workspace
from tests.support import frame, to_pandas, collect_sorted_tuples

SYNTHETIC_FEATURES = Features.of(["noise", "x"], ["c"])


def make_batches_df(spark, counts_by_batch):
    rows = [
        ("p", batch_id, value)
        for batch_id, value_counts in counts_by_batch.items()
        for value in Counter(value_counts).elements()
    ]
    return frame(spark, rows, "prob_id string, batch_id string, c string")


def reference_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


@pytest.fixture(scope="module")
def planted(spark):
    """Two batches from the same distribution and a third with ``x`` scaled by 100."""
    rng = random.Random(1)
    rows = [
        (
            "p",
            batch_id,
            n,
            rng.choice(["u", "v", None]),
            rng.gauss(),
            scale * rng.uniform(1, 3),
        )
        for batch_id, scale in {"a": 1, "b": 1, "shifted": 100}.items()
        for n in range(300)
    ]
    return frame(
        spark,
        rows,
        "prob_id string, batch_id string, row_pos long, c string, noise double, x double",
    )


def test_low_share_flag_uses_strict_threshold_and_treats_absent_value_as_zero(spark):
    df = make_batches_df(
        spark, {"1": {"w": 4, "z": 6}, "2": {"w": 3, None: 7}, "3": {"z": 10}}
    )
    flags_df = share_drift.flag_low_share_batches(df, "c", F.lit("w"), F.lit(0.4))
    assert collect_sorted_tuples(flags_df, "batch_id", "drift") == [
        ("1", 0),
        ("2", 1),
        ("3", 1),
    ]


def test_distances_and_mean_shares_pool_rare_categories(spark):
    profile = share_drift.CategoryProfile.fit(
        make_batches_df(spark, {"train": {"a": 120, "b": 76, "c": 2, "d": 2}}), ["c"]
    )
    df = make_batches_df(
        spark,
        {
            "1": {"a": 58, "b": 40, "c": 2},
            "2": {"a": 30, "b": 50, "e": 20},
            "3": {"a": 100},
        },
    )
    distances_df = profile.distances(profile.count(df))
    assert collect_sorted_tuples(distances_df, F.round("distance", 9), "drift") == [
        (0.04, False),
        (0.6, True),
        (0.8, True),
    ]
    mean_shares_df = share_drift.compare_drifted_shares(df, profile)
    assert collect_sorted_tuples(
        mean_shares_df, "category", F.round("drift_share", 9)
    ) == [("a", 0.65), ("b", 0.25), ("other", 0.1)]


def test_connected_components_handles_long_chains_and_hubs_across_partitions(spark):
    rng = random.Random(2)
    nodes = rng.sample(range(1_000), 150)
    edges = [
        *zip(nodes[:80], nodes[1:81]),
        *((nodes[90], node) for node in nodes[90:140]),
    ]
    edges_df = frame(
        spark,
        [("g", *edge) for edge in edges] + [("h", nodes[0], nodes[-1])],
        "g string, src int, dst int",
    )
    nodes_df = frame(spark, [("g", node) for node in nodes], "g string, id int")
    components_df = components.connected_components(
        nodes_df, edges_df.repartition(4), "g", "id"
    )
    assert dict(
        collect_sorted_tuples(components_df, "id", "component")
    ) == reference_components(nodes, edges)
    # If the size estimate compounds across iterations, query planning soon takes longer than execution.
    assert (
        int(
            str(
                components_df._jdf.queryExecution()
                .optimizedPlan()
                .stats()
                .sizeInBytes()
            )
        )
        < 2**128
    )


@pytest.mark.parametrize("size", [6, 5_000, None])
def test_sample_pairs_assigns_distinct_partners_within_each_group(spark, size):
    group_sizes = {"one": 1, "three": 3, "many": 40}
    batches = [(g, f"{g}{n}") for g, count in group_sizes.items() for n in range(count)]
    df = frame(spark, batches * 2, "g string, batch_id string")
    pairs = to_pandas(sample_pairs(df, ["g"], size, partners=3))
    assert Counter(pairs.g) == {"three": 3 * 2, "many": min(size or 40, 40) * 3}
    assert (
        not pairs.duplicated(["batch_a", "batch_b"]).any()
        and (pairs.batch_a != pairs.batch_b).all()
    )
    assert all(
        set(group.batch_b) <= set(group.batch_a) for _, group in pairs.groupby("g")
    )


def test_classifier_distinguishes_only_shifted_batch(spark, planted):
    pairs_df = frame(
        spark,
        [("p", "a", "b"), ("p", "a", "shifted")],
        "prob_id string, batch_a string, batch_b string",
    )
    scores_df = batch_comparison.pair_accuracies(
        planted, pairs_df, SYNTHETIC_FEATURES, ["prob_id"]
    )
    unshifted, shifted = collect_sorted_tuples(
        scores_df, "batch_b", "n_rows", "n_valid", "majority_share", "accuracy"
    )
    assert unshifted == ("b", 600, 180, 0.5, pytest.approx(0.5, abs=0.1))
    assert shifted == ("shifted", 600, 180, 0.5, pytest.approx(1.0, abs=0.03))


def test_shifted_column_dominates_feature_importance(planted):
    pairs_df = sample_pairs(planted, ["prob_id"], partners=2)
    importance_df = batch_comparison.compute_feature_importance(
        planted, pairs_df, SYNTHETIC_FEATURES, ["prob_id"]
    )
    assert (
        dict(collect_sorted_tuples(importance_df, "column_name", "importance_share"))[
            "x"
        ]
        > 0.8
    )


def test_shifted_batch_has_no_support_overlap_with_training_data(spark, planted):
    train_df = spark.range(3_000).selectExpr(
        "id as row_id", "'u' as c", "randn(1) as noise", "1 + 2 * rand(2) as x"
    )
    batches_df = planted.withColumn("c", F.lit("u"))
    report_df = batch_comparison.estimate_support_overlap(
        train_df,
        batches_df,
        sample_batches(batches_df, ["prob_id"], 3),
        SYNTHETIC_FEATURES,
    )
    by_batch = {row.batch_id: row for row in report_df.collect()}
    assert (by_batch["shifted"].n_overlap, by_batch["shifted"].accuracy) == (0, None)
    assert by_batch["a"].n_overlap > 2_900
    assert by_batch["a"].accuracy == pytest.approx(
        by_batch["a"].majority_share, abs=0.05
    )


def test_accuracy_histogram_uses_fixed_bins_and_bands(spark):
    scores_df = frame(
        spark,
        [("g", value) for value in (0.1, 0.59, 0.6, 0.91, 0.92, 1.0)],
        "g string, accuracy double",
    )
    histogram_df = batch_comparison.accuracy_histogram(scores_df, ["g"])
    expected_bins = [
        (0.0, "alike", 2),
        (0.6, "alike", 1),
        (0.9, "alike", 1),
        (0.92, "drifted", 1),
        (0.98, "drifted", 1),
    ]
    assert (
        histogram_df.count(),
        collect_sorted_tuples(
            histogram_df.where("n_pairs > 0"), "lower_edge", "band", "n_pairs"
        ),
    ) == (21, expected_bins)


def test_monitor_scores_latest_version_and_overwrites_only_its_scores(
    spark, data_dir, duck, work_dir
):
    scores_df = drift.drift_monitor(spark, data_dir, work_dir)
    latest_version_sql = """SELECT prob_id, arg_max(captured_version, (captured_at, captured_version))
        FROM captured_rows WHERE captured_version IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    assert (
        collect_sorted_tuples(scores_df.select(*drift.VERSION_KEYS).distinct())
        == duck.sql(latest_version_sql).fetchall()
    )
    assert all(
        row.n_valid == math.ceil(3 * row.n_rows / 10) for row in scores_df.collect()
    )
    drift.drift_monitor(spark, data_dir, work_dir, prob="prob-1")
    assert collect_sorted_tuples(
        Workspace(spark, work_dir).table("drift_scores").read()
    ) == collect_sorted_tuples(scores_df)


def test_separate_distributions_matches_connected_components_and_isolates_drifted_batches(
    spark, data_dir, duck, work_dir
):
    by_batch = {
        row.batch_id: row
        for row in drift.separate_distributions(spark, data_dir, work_dir).collect()
    }
    pair_scores = [
        (a, b, accuracy)
        for a, row in by_batch.items()
        for b, accuracy in zip(row.partners, row.accuracies, strict=True)
    ]
    assert all(
        len(set(row.partners) - {batch_id}) == 5 for batch_id, row in by_batch.items()
    )
    edges = [(a, b) for a, b, accuracy in pair_scores if accuracy < 0.95]
    assert {
        batch_id: row.component for batch_id, row in by_batch.items()
    } == reference_components(by_batch, edges)

    states = duck.sql(
        "SELECT batch_id, coalesce(feature4, '') AS state FROM captured_rows WHERE prob_id = 'prob-2'"
    ).df()
    shares = pd.crosstab(states.batch_id, states.state, normalize="index")
    large_pairs = [
        pair
        for pair in pair_scores
        if min(by_batch[pair[0]].n_rows, by_batch[pair[1]].n_rows) >= 100
    ]
    drifted_accuracies = [
        accuracy
        for a, b, accuracy in large_pairs
        if (shares.loc[a] - shares.loc[b]).abs().sum() > 1
    ]
    assert drifted_accuracies and min(drifted_accuracies) > 0.9
    main_df = Workspace(spark, work_dir).table("distributions/prob-2/main").read()
    assert {row.batch_id for row in main_df.collect()} == {
        batch_id for batch_id, row in by_batch.items() if row.is_main
    }


def test_row_drift_model_generalizes_to_held_out_batches(spark, data_dir):
    counts = to_pandas(drift.row_drift_model(spark, data_dir)).set_index("name")
    batches = counts[counts.source == "batch"]
    held_out = batches[batches.held_out.astype(bool)]
    assert len(held_out) == math.ceil(len(batches) / 5)
    assert (
        held_out.n_drift_like - held_out.drift * held_out.n_rows
    ).abs().sum() < 0.2 * held_out.n_rows.sum()
    assert counts.n_drift_like["train_multi"] < 0.2 * counts.n_rows["train_multi"]


def test_drift_attribution_identifies_drifted_columns(spark, data_dir):
    importance = to_pandas(drift.drift_attribution(spark, data_dir))
    assert dict(importance.groupby("prob_id").importance_share.sum()) == pytest.approx(
        {"prob-1": 1, "prob-2": 1}
    )
    assert "feature9" in set(importance.nlargest(4, "importance_share").column_name)


def test_support_overlap_reports_every_sampled_batch_regardless_of_size(
    spark, odd_dir, odd_duck
):
    batch_sizes_sql = "SELECT batch_id, count(*) FROM captured_rows WHERE prob_id = 'prob-2' AND batch_id <> '123' GROUP BY ALL"
    report = drift.support_overlap(spark, odd_dir).collect()
    assert {row.batch_id: row.n_rows for row in report} == dict(
        odd_duck.sql(batch_sizes_sql).fetchall()
    )
    assert all((row.accuracy is None) == (row.n_overlap == 0) for row in report)


def test_histogram_counts_every_monitored_pair(spark, odd_dir, work_dir):
    histogram = to_pandas(drift.dissimilarity_histogram(spark, odd_dir, work_dir))
    assert (
        histogram.n_pairs.sum()
        == Workspace(spark, work_dir).table("drift_scores").read().count()
        > 0
    )
