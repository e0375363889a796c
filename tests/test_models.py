import math
import random
from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tabloop.ml import trees
from tabloop.ml.block_table import BlockTable
from tabloop.ml.datasets import PreparedDataset, PreparationConfig, prepare
from tabloop.ml.registry import ModelRegistry
from tabloop.ml.training import Trainer
from tabloop.ml.tree_params import BOOSTED, FOREST, TreeParams
from tabloop.ml.trees import fit_trees
from tabloop.ml.tuning import (
    ParamRange,
    SearchConfig,
    Trial,
    select_best_trial,
    tune_on_folds,
    tune_on_holdout,
)
from tabloop.problems import Features, Problem
from tabloop.sources.outputs import Workspace
from tests.support import frame, count_parquet_rows, collect_sorted_tuples

SCHEMA = "row_id long, c string, noise double, x double, label int, amount double"
PROBLEM = Problem("phase", "planted", "unused", Features.of(["noise", "x"], ["c"]))
REGRESSION_PROBLEM = replace(
    PROBLEM, prob_id="amount", target="amount", is_classification=False
)
SMALL_TREE_PARAMS = TreeParams(n_trees=3, max_depth=3, colsample=1.0)


@pytest.fixture(scope="module")
def raw(spark):
    """Return rows labelled 1 where ``x`` is null or non-finite, or ``c`` is the middle category."""
    rng = random.Random(4)
    rows = []
    for row_id in range(600):
        c = rng.choice(["a", "it's", "z", None])
        x = rng.choice([None, math.nan, math.inf, *range(-5, 5)])
        label = int(c == "it's" or x is None or not math.isfinite(x))
        rows.append((row_id, c, rng.gauss(), x, label, 10.0 * label))
    return frame(spark, rows, SCHEMA)


@pytest.fixture(scope="module")
def workspace(spark, tmp_path_factory):
    return Workspace(spark, str(tmp_path_factory.mktemp("models")))


@pytest.fixture(scope="module")
def prepared(workspace, raw):
    return prepare(workspace, PROBLEM, raw)


def test_reloaded_model_scores_raw_and_encoded_rows_identically(
    workspace, prepared, raw
):
    stored = Trainer(ModelRegistry(workspace), prepared).on_holdout(
        SMALL_TREE_PARAMS, "reloaded"
    )
    assert stored.validation_score == 1.0
    scored_df = stored.model.score(prepared.rows(), encoded=True)
    assert collect_sorted_tuples(
        stored.model.score(raw), "row_id", "score"
    ) == collect_sorted_tuples(scored_df, "row_id", "score")
    assert scored_df.where("predicted != label").count() == 0
    assert collect_sorted_tuples(stored.dictionary.table) == collect_sorted_tuples(
        prepared.dictionary.table
    )
    ranking = collect_sorted_tuples(
        stored.importances(), "gain_rank", "column_name", "gain_share"
    )
    assert ranking[-1] == (3, "noise", pytest.approx(0, abs=1e-6))
    assert sum(share for *_, share in ranking) == pytest.approx(1)
    with pytest.raises(ValueError, match="absent: x"):
        stored.model.score(raw.drop("x"))


def test_registry_versioning_promotion_and_best_model_selection(
    spark, work_dir, prepared
):
    registry = ModelRegistry(Workspace(spark, work_dir))
    model = fit_trees(
        prepared.signature.examples(prepared.train()),
        prepared.signature,
        replace(SMALL_TREE_PARAMS, n_trees=1),
    )
    first, second = (
        registry.register(PROBLEM, f"{PROBLEM.name}_m", model, score)
        for score in (0.9, 0.8)
    )
    assert (first.version, second.version, registry.load(first.name).version) == (
        1,
        2,
        2,
    )
    other_name = f"{PROBLEM.name}_fold0"
    registry.add_version(
        PROBLEM,
        other_name,
        model,
        registry.save(other_name, model),
        0.99,
        scored_on="other rows",
    )
    assert (registry.best(PROBLEM).name, registry.best(PROBLEM).version) == (
        first.name,
        1,
    )
    assert registry.best(replace(PROBLEM, is_classification=False)).version == 2
    assert registry.promoted(PROBLEM) is None
    registry.promote(PROBLEM, second)
    registry.promote(PROBLEM, first)
    assert registry.promoted(PROBLEM).version == 1
    with pytest.raises(ValueError, match="belongs to"):
        registry.load(first.name, problem=REGRESSION_PROBLEM)


def test_models_loaded_together_share_dictionary_only_if_signatures_match(
    spark, work_dir, prepared
):
    registry = ModelRegistry(Workspace(spark, work_dir))
    model = fit_trees(
        prepared.signature.examples(prepared.train()),
        prepared.signature,
        replace(SMALL_TREE_PARAMS, n_trees=1),
    )
    recoded = replace(model, signature=replace(model.signature, levels={"c": [3, 0]}))
    for name, variant in {"first": model, "twin": model, "recoded": recoded}.items():
        registry.register(PROBLEM, name, variant, None)
    first, duplicate, different = (
        loaded.signature
        for loaded in registry.load_together(["first", "twin", "recoded"], PROBLEM)
    )
    assert (
        first.dictionary is duplicate.dictionary
        and first.dictionary is not different.dictionary
    )


@pytest.mark.parametrize("family", [BOOSTED, FOREST])
def test_single_class_model_always_predicts_that_class(prepared, family):
    signature = replace(prepared.signature, classes=(1,))
    model = fit_trees(
        signature.examples(prepared.rows().where("label = 1")),
        signature,
        replace(SMALL_TREE_PARAMS, family=family),
    )
    assert collect_sorted_tuples(
        model.score(prepared.test(), encoded=True)
        .select("predicted", "score")
        .distinct()
    ) == [(1, 1.0)]


def test_training_accepts_two_rows_and_rejects_empty_input(prepared):
    examples_df = prepared.signature.examples(prepared.rows(), ["row_id"])
    model = fit_trees(
        examples_df.where("row_id < 2"),
        prepared.signature,
        SMALL_TREE_PARAMS,
        stop_on=examples_df,
    )
    assert model.predict(examples_df).where("score between 0 and 1").count() == 600
    with pytest.raises(ValueError, match="no rows"):
        fit_trees(
            examples_df.where("row_id < 0"), prepared.signature, SMALL_TREE_PARAMS
        )


def test_regression_is_cross_validated_with_rmse(workspace, raw):
    search = SearchConfig(
        replace(SMALL_TREE_PARAMS, family=FOREST),
        {"max_depth": ParamRange(2, 3)},
        budget_seconds=0,
    )
    tuned = Trainer(
        ModelRegistry(workspace), prepare(workspace, REGRESSION_PROBLEM, raw)
    ).tuned_on_folds(search, folds=2)
    assert (tuned.sizes, tuned.stored.signature.metric) == ({0: 300, 1: 300}, "rmse")
    assert tuned.stored.validation_score < 1


def test_prepare_deletes_old_revisions_unless_pinned(workspace, raw):
    pinned = prepare(workspace, PROBLEM, raw, "again", PreparationConfig(folds=3))
    pinned.pin()
    prepare(workspace, PROBLEM, raw, "again")
    prepare(
        workspace,
        PROBLEM,
        raw.where("row_id < 100"),
        "again",
        PreparationConfig(duplicates="drop_conflicts"),
    )
    n_rows = PreparedDataset(workspace, PROBLEM, "again").rows().count()
    assert (
        n_rows < 100
        and count_parquet_rows(
            workspace.folder.path, f"prepared/{PROBLEM.name}/again/rows"
        )
        == 600 + n_rows
    )
    assert (pinned.train(fold=2).count(), pinned.test(fold=2).count()) == (400, 200)


def test_search_samples_within_ranges_until_time_budget_is_exhausted(spark):
    space = {
        "max_depth": ParamRange(8, 15),
        "learning_rate": ParamRange(0.01, 1.0, log=True),
        "subsample": ParamRange(0.7, 0.7),
    }

    stub_table = SimpleNamespace(
        cohort=lambda params, _: SimpleNamespace(params=params, losses=[1]),
        grow=lambda *_: None,
    )
    assert (
        len(
            SearchConfig(SMALL_TREE_PARAMS, space, budget_seconds=0).run(
                stub_table, [0], id
            )
        )
        == 2
    )
    sampled_params = [
        cohort.params
        for cohort in SearchConfig(SMALL_TREE_PARAMS, space, budget_seconds=0.1).run(
            stub_table, [0], id
        )
    ]
    assert len(set(sampled_params)) == len(sampled_params) > 8
    assert all(
        8 <= params.max_depth <= 15 and 0.01 <= params.learning_rate <= 1
        for params in sampled_params
    )
    assert {params.subsample for params in sampled_params} == {0.7}
    trials = [
        Trial(number, SMALL_TREE_PARAMS, score, 1)
        for number, score in enumerate([None, 0.5, 0.5])
    ]
    assert (
        select_best_trial(trials, True).number
        == select_best_trial(trials, False).number
        == 1
    )


@pytest.fixture(scope="module")
def noisy(workspace, raw):
    """Return two-fold examples and their signature, with 20% of labels flipped so that boosting stops early."""
    flipped_df = raw.withColumn(
        "label", F.expr("if(pmod(xxhash64(row_id), 5) = 0, 1 - label, label)")
    )
    prepared = prepare(
        workspace, PROBLEM, flipped_df, "noisy", PreparationConfig(folds=2)
    )
    return prepared.signature.examples(prepared.rows(), ["fold"]), prepared.signature


HALVING_SEARCH = SearchConfig(
    TreeParams(patience=3, max_depth=2),
    {"colsample": ParamRange(0.1, 1.0)},
    1e-9,
    first_rounds=1,
)


def test_halving_trials_share_data_passes_and_best_runs_until_early_stopping(
    noisy, monkeypatch
):
    aggregate, passes = BlockTable.aggregate, []
    monkeypatch.setattr(
        BlockTable, "aggregate", lambda *args: passes.append(args) or aggregate(*args)
    )
    trials, best, refit = tune_on_folds(noisy[0], [0, 1], noisy[1], HALVING_SEARCH)
    assert sorted(trial.n_rounds for trial in trials) == [
        1,
        1,
        1,
        1,
        2,
        2,
        4,
        best.params.n_trees + 3,
    ]
    assert (
        best is select_best_trial(trials, False)
        and refit.n_trees == best.params.n_trees > 4
    )
    assert len(passes) <= best.n_rounds + 12


def test_tuned_model_matches_standalone_fit_with_same_params(noisy):
    (examples_df, signature), is_held_out = noisy, F.col("fold") == 0
    trials, best, model = tune_on_holdout(
        examples_df, is_held_out, signature, replace(HALVING_SEARCH, at_once=3)
    )
    standalone = fit_trees(
        examples_df.where(~is_held_out),
        signature,
        HALVING_SEARCH.params(best.number),
        examples_df.where(is_held_out),
    )
    assert (
        best.score == max(trial.score for trial in trials)
        and best.n_rounds == model.n_trees + 3
    )
    assert model.trees.ensemble.to_json() == standalone.trees.ensemble.to_json()


def test_candidates_are_binned_once_and_match_standalone_fits(
    spark, prepared, work_dir, monkeypatch
):
    trainer = Trainer(ModelRegistry(Workspace(spark, work_dir)), prepared)
    param_sets = [SMALL_TREE_PARAMS, replace(SMALL_TREE_PARAMS, family=FOREST)]
    standalone_models = list(map(trainer.on_holdout, param_sets))
    binning_calls = []
    binned_table_cls = trees.BinnedTable
    monkeypatch.setattr(
        trees,
        "BinnedTable",
        lambda *args: binning_calls.append(args) or binned_table_cls(*args),
    )
    for candidate, standalone in zip(
        trainer.candidates_on_holdout(param_sets), standalone_models, strict=True
    ):
        assert (candidate.name, candidate.version, candidate.validation_score) == (
            standalone.name,
            2,
            standalone.validation_score,
        )
        assert (
            candidate.model.trees.ensemble.to_json()
            == standalone.model.trees.ensemble.to_json()
        )
    assert len(binning_calls) == 1


@pytest.mark.parametrize("problem", [PROBLEM, REGRESSION_PROBLEM])
def test_predict_by_fold_matches_per_fold_predictions_in_single_scan(
    workspace, raw, problem
):
    dataset = prepare(
        workspace, problem, raw, "three_folds", PreparationConfig(folds=3)
    )
    signature = dataset.signature
    examples_df = signature.examples(dataset.rows(), ["row_id", "fold"])
    models = dict(
        zip(
            [2, 0],
            trees.fit_models_jointly(
                examples_df,
                signature,
                [SMALL_TREE_PARAMS],
                trees.build_fold_views([2, 0]),
            )[0],
        )
    )
    predictions_df = trees.predict_by_fold(models, examples_df, signature)
    expected = [
        row
        for fold, model in models.items()
        for row in collect_sorted_tuples(
            model.predict(examples_df.where(f"fold = {fold}"))
        )
    ]
    assert (
        collect_sorted_tuples(predictions_df) == sorted(expected)
        and len(expected) == 400
    )
    assert (
        predictions_df._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1
    )


@pytest.mark.parametrize("families", [(FOREST, BOOSTED), (BOOSTED, FOREST)])
def test_best_model_tie_is_broken_by_last_candidate(
    spark, prepared, work_dir, families
):
    trainer = Trainer(ModelRegistry(Workspace(spark, work_dir)), prepared)
    first, last = trainer.candidates_on_holdout(
        [replace(SMALL_TREE_PARAMS, family=family) for family in families]
    )
    assert first.validation_score == last.validation_score
    assert trainer.registry.best(PROBLEM, trainer.scored_on()).name == last.name


def test_more_trials_do_not_add_training_data_scans(spark, prepared):
    examples_df = prepared.signature.examples(prepared.rows(), ["split"])
    rows_read = spark.sparkContext.accumulator(0)
    read_counts = []

    def is_test(split):
        rows_read.add(1)
        return split == "test"

    for n_trials in (2, 4):
        rows_read.value, search = 0, SearchConfig(
            replace(SMALL_TREE_PARAMS, n_trees=1),
            {"max_depth": ParamRange(1, 2)},
            1e-9,
            n_trials,
        )
        trials, *_ = tune_on_holdout(
            examples_df, F.udf(is_test, "boolean")("split"), prepared.signature, search
        )
        assert len(trials) == n_trials
        read_counts.append(rows_read.value)
    assert read_counts[0] == read_counts[1]
