"""Tests for distributed boosting: consistency with direct recomputation and learning of synthetic patterns."""

import subprocess
import sys
from dataclasses import replace

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tabloop.ml import binned_table, block_table
from tabloop.ml.binned_table import BinnedTable
from tabloop.ml.ensemble import Ensemble
from tabloop.ml.registry import ModelRegistry
from tabloop.ml.signature import LABEL_COLUMN, ModelSignature
from tabloop.ml.tree_growth import ModelTrainingState
from tabloop.ml.tree_params import BOOSTED, FOREST, TreeParams, resolve_family_params
from tabloop.ml.trees import (
    fit_models_jointly,
    fit_trees,
    build_fold_views,
    validation_score,
)
from tabloop.operators import metrics
from tabloop.operators.dictionary import CategoryDictionary
from tabloop.problems import Features, Problem
from tabloop.sources.outputs import Workspace
from tests.support import frame, setting

FEATURES = Features.of(["x", "y"], ["c"])
SCHEMA = "fold int, c string, x double, y double, label int"


def make_examples(spark, rows, classes):
    rows = frame(spark, rows, SCHEMA)
    signature = ModelSignature.of(
        FEATURES, "label", classes, CategoryDictionary.fit(rows, ["c"])
    )
    return rows, signature, signature.examples(rows, ["fold"], encoded=False)


@pytest.fixture(scope="module")
def noisy(spark):
    """Three-class data with labels weakly correlated with ``x``, so boosting overfits quickly."""
    samples = np.random.default_rng(0).normal(size=(600, 3))
    rows = [
        (n % 2, "u", x, y, int(np.digitize(x + noise, [-1, 1])))
        for n, (x, y, noise) in enumerate(samples)
    ]
    return make_examples(spark, rows + rows[:2] * 50, (0, 1, 2))


def test_executor_code_unpickles_without_package_installed():
    payload = cloudpickle.dumps(
        [
            binned_table._build_raw_blocks,
            binned_table._select_view_block,
            binned_table.summaries,
            ModelTrainingState,
        ]
    )
    script = "import pickle, sys; sys.modules['tabloop'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run([sys.executable, "-c", script], input=payload, check=True)


def test_folds_early_stop_together_at_minimum_mean_log_loss(noisy, monkeypatch):
    monkeypatch.setattr(binned_table, "ROUNDS_PER_REWRITE", 3)
    _, signature, examples = noisy
    params = TreeParams(patience=4, max_depth=6, max_leaves=7, subsample=0.8)
    [models] = fit_models_jointly(
        examples, signature, [params], build_fold_views([0, 1])
    )
    mean_curve = np.mean([model.trees.curve for model in models], axis=0)
    assert (
        {model.n_trees for model in models}
        == {mean_curve.argmin() + 1}
        == {len(mean_curve) - 4}
    )
    loss = metrics.log_loss(F.col("label"), F.col("probs"), signature.classes)
    for fold, model in enumerate(models):
        validation_df = examples.where(f"fold = {fold}")
        assert model.predict(validation_df).select(loss).first()[0] == pytest.approx(
            model.trees.curve[model.n_trees - 1]
        )
        assert max(len(tree.values) for tree in model.trees.ensemble.trees) == 7


def test_multi_stage_aggregation_matches_single_block_model(noisy, monkeypatch):
    _, signature, examples = noisy
    params = TreeParams(n_trees=2, patience=None, max_depth=2)
    vectors = np.random.default_rng(2).normal(size=(99, 3))
    single_block = fit_trees(examples, signature, params).trees.ensemble
    monkeypatch.setattr(binned_table, "BLOCK_ROWS", 50)
    monkeypatch.setattr(block_table, "FAN_IN", 2)
    multi_block = Ensemble.from_json(
        fit_trees(examples.repartition(3), signature, params).trees.ensemble.to_json()
    )
    assert np.allclose(
        multi_block.predict(vectors), single_block.predict(vectors), atol=1e-5
    )


@pytest.mark.parametrize("family", [BOOSTED, FOREST])
def test_reloaded_model_predicts_label_from_high_cardinality_feature(
    spark, work_dir, family
):
    rng = np.random.default_rng(3)
    labels = rng.integers(2, size=400).tolist()
    rows = [
        (n // 400 % 5, f"title {n % 400}", *rng.normal(size=2), labels[n % 400])
        for n in range(4_000)
    ]
    rows, signature, examples = make_examples(spark, rows, (0, 1))
    params = replace(resolve_family_params(family, n_trees=5), patience=None)
    model = fit_trees(examples.where("fold > 0"), signature, params)
    registered = ModelRegistry(Workspace(spark, work_dir)).register(
        Problem("a", "b", "unused", FEATURES), "titles", model, None
    )
    assert (
        validation_score(registered.model.score(rows.where("fold = 0")), signature)
        > 0.95
    )


def test_learns_rare_category_and_stops_early_on_perfect_fit(spark):
    rows = [
        (n % 2, "rare" if n < 40 else "usual", 1.0, None, int(n < 40))
        for n in range(8_000)
    ]
    _, signature, examples = make_examples(spark, rows, (0, 1))
    params = TreeParams(
        max_leaves=10, max_depth=2, learning_rate=1.0, colsample=1.0, patience=2
    )
    model = fit_trees(
        examples.where("fold = 0"), signature, params, examples.where("fold = 1")
    )
    assert (
        model.predict(examples).where("predicted != label").isEmpty()
        and len(model.trees.curve) < 40
    )


@pytest.mark.parametrize("family", [BOOSTED, FOREST])
def test_reloaded_model_predicts_label_in_tail_of_skewed_feature(
    spark, work_dir, family
):
    df = spark.range(100_000).selectExpr(
        "'u' c", "exp(id / 1e4) x", "rand(1) y", "int(id >= 99500) label"
    )
    signature = ModelSignature.of(
        FEATURES, "label", (0, 1), CategoryDictionary.fit(df, ["c"])
    )
    params = replace(
        resolve_family_params(
            family, n_trees=4, max_depth=2, colsample=1.0, max_bins=16
        ),
        patience=None,
    )
    model = fit_trees(signature.examples(df, encoded=False), signature, params)
    registered = ModelRegistry(Workspace(spark, work_dir)).register(
        Problem("a", "b", "unused", FEATURES), "tail", model, None
    )
    assert registered.model.score(df).where("predicted != label").count() <= 10
    assert model.trees.ensemble.binning.widths.max() <= 16


def test_fold_forest_is_independent_of_partitioning_joint_training_and_holdout_rows(
    noisy, monkeypatch
):
    monkeypatch.setattr(binned_table, "BLOCK_ROWS", 200)
    _, signature, examples = noisy
    forest_params = resolve_family_params(FOREST, n_trees=4, max_depth=3)
    vectors = np.random.default_rng(2).normal(size=(99, 3))
    [[_, joint_model], _] = fit_models_jointly(
        examples,
        signature,
        [forest_params, TreeParams(n_trees=1)],
        build_fold_views([0, 1]),
    )
    standalone_model = fit_trees(
        examples.where("fold = 0").repartition(7, LABEL_COLUMN),
        signature,
        forest_params,
    )
    assert (
        standalone_model.trees.ensemble.predict(vectors)
        == joint_model.trees.ensemble.predict(vectors)
    ).all()
    assert (
        len({str(tree.splits) for tree in standalone_model.trees.ensemble.trees}) == 4
    )


def test_binned_table_rejects_mismatched_max_bins(noisy):
    _, signature, examples = noisy
    with (
        BinnedTable(examples, signature.shape, build_fold_views([0]), 8) as table,
        pytest.raises(ValueError, match="bins"),
    ):
        table.cohort(TreeParams(), [0])


def test_margins_are_materialized_past_cost_threshold_without_changing_model(
    noisy, monkeypatch
):
    _, signature, examples = noisy
    params = TreeParams(n_trees=10, patience=None, noise_margin=0.0)
    store_margins = BinnedTable._store_margins
    calls = []
    monkeypatch.setattr(
        BinnedTable, "_store_margins", lambda *args: calls.append(store_margins(*args))
    )
    baseline = fit_trees(examples, signature, params).trees.ensemble
    assert not calls
    monkeypatch.setattr(binned_table, "REWRITE_COST_PER_TASK", 0)
    assert (
        fit_trees(examples, signature, params).trees.ensemble.to_json()
        == baseline.to_json()
        and len(calls) == 1
    )


def test_task_count_is_capped_at_default_parallelism_regardless_of_partition_config(
    spark, noisy, monkeypatch
):
    monkeypatch.setattr(binned_table, "BLOCK_ROWS", 11)
    _, signature, examples = noisy
    with (
        setting(spark, "spark.sql.shuffle.partitions", "64"),
        setting(spark, "spark.sql.files.maxPartitionBytes", "1000"),
        BinnedTable(examples, signature.shape, build_fold_views([0]), 8) as table,
    ):
        assert table._blocks.n_tasks <= spark.sparkContext.defaultParallelism
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "1000"


def test_training_passes_do_not_repickle_package_classes(noisy, monkeypatch):
    _, signature, examples = noisy
    pickled = []
    original_reducer = cloudpickle.Pickler.reducer_override
    with BinnedTable(examples, signature.shape, build_fold_views([0, 1]), 8) as table:
        monkeypatch.setattr(
            cloudpickle.Pickler,
            "reducer_override",
            lambda *args: pickled.append(args[1]) or original_reducer(*args),
        )
        table.grow(
            [table.cohort(TreeParams(n_trees=2, max_depth=2, max_bins=8), [0, 1])]
        )
    assert pickled and not [
        obj
        for obj in pickled
        if isinstance(obj, type) and obj.__module__.startswith("tabloop")
    ]
