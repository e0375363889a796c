"""Compare captured batches with each other and with the training data using classifier two-sample tests."""

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloop.domain import BATCH_KEYS
from tabloop.functions.columns import item_at
from tabloop.functions.numbers import equal_width_bin, portion_ceiled
from tabloop.ml import two_sample
from tabloop.ml.ensemble import Ensemble
from tabloop.ml.signature import LABEL_COLUMN, FEATURES_COLUMN
from tabloop.ml.tree_params import TreeParams
from tabloop.operators.arrow import matrix_to_lists, lists_to_matrix
from tabloop.operators.frames import checkpoint, collect_bounded
from tabloop.operators.joins import LookupTable, with_group_aggregates
from tabloop.operators.ordering import with_running_totals
from tabloop.operators.sampling import SEED, TEST_SHARE, random_split, ticket
from tabloop.problems import Features

OVERLAP_THRESHOLD = 0.98
# Range and bin count of the accuracy histogram, and the accuracy at which batches count as drifted.
HISTOGRAM_LOW = 0.6
HISTOGRAM_HIGH = 1.0
HISTOGRAM_BINS = 20
DRIFT_THRESHOLD = 0.92
# Error margins are this many standard errors, enough to allow for multiple comparisons across dozens of columns.
ERROR_MARGIN_MULTIPLIER = 3.5
_TRAINING_ID = -1


def _assign_test_ids(
    pairs: DataFrame, groups: Sequence[str]
) -> tuple[DataFrame, LookupTable]:
    """Return the pairs with a ``test_id`` each, and a lookup table of each test's two batches and their ``side``.

    The ID is only a join key, and the checkpoint keeps it stable. No random sampling depends on it.
    """
    tests = checkpoint(pairs.withColumn("test_id", F.monotonically_increasing_id()))
    sides = F.posexplode(F.array("batch_a", "batch_b")).alias("side", "batch_id")
    return tests, LookupTable.stored(tests.select("test_id", *groups, sides))


def _build_batch_chunks(
    rows: DataFrame,
    required_batches: LookupTable,
    batch_keys: Sequence[str],
    features: Features,
    seed: int,
) -> DataFrame:
    """Build randomly ordered chunks for at least the ``required_batches``. ``row_pos`` is unique within a batch."""
    if required_batches.is_small:
        # Filter out the other batches before binning their rows, since this needs no shuffle.
        rows = required_batches.matching(rows, batch_keys, prune_by="batch_id")
    chunk_id = F.expr(f"row_pos div {two_sample.CHUNK_ROWS}")
    sort_key = F.expr(ticket(["batch_id", "row_pos"], "holdout", seed))
    return checkpoint(
        two_sample.chunked(rows, features, batch_keys, chunk_id, sort_key)
    )


def _sample_pairs(
    rows: DataFrame,
    pairs: DataFrame,
    features: Features,
    groups: Sequence[str],
    seed: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the tests and their samples. Per-chunk holdout sizes are rounded so that each pair's total is exact."""
    tests, test_batches = _assign_test_ids(pairs, groups)
    batch_keys = [*groups, "batch_id"]
    chunks = _build_batch_chunks(rows, test_batches, batch_keys, features, seed)
    test_chunks = test_batches.join(chunks.drop("cells"), batch_keys, "inner")
    test_chunks = with_running_totals(
        test_chunks, ["test_id"], ["side", "chunk"], ["n_rows"]
    )
    rows_before = F.col("n_rows_before")
    fraction = two_sample.HOLDOUT_SHARE
    n_valid = portion_ceiled(rows_before + F.col("n_rows"), fraction) - portion_ceiled(
        rows_before, fraction
    )
    holdout_sizes = LookupTable.of(
        test_chunks.select(
            *batch_keys, "chunk", "test_id", "side", n_valid.alias("n_valid")
        )
    )
    return tests, two_sample.hold_out(
        holdout_sizes.join(chunks, [*batch_keys, "chunk"], "inner"),
        F.col("n_valid"),
        features,
    )


def pair_accuracies(
    rows: DataFrame,
    pairs: DataFrame,
    features: Features,
    groups: Sequence[str],
    seed: int = SEED,
    trees: TreeParams = two_sample.PAIR_TREES,
    max_fit_rows: int | None = two_sample.MAX_FIT_ROWS,
) -> DataFrame:
    """Add ``n_rows``, ``n_valid``, ``majority_share`` and the classifier's holdout ``accuracy`` to each pair.

    Higher accuracy means less similar batches; similar batches score close to the majority share. All pairs are
    fitted in one query plan, each on at most ``max_fit_rows`` rows per side, or on all rows if that is None.
    """
    tests, samples = _sample_pairs(rows, pairs, features, groups, seed)
    results = two_sample.accuracies(samples, features, trees, max_fit_rows)
    return tests.join(results, "test_id").select(
        *pairs.columns, "n_rows", "n_valid", "majority_share", "accuracy"
    )


def with_partner_lists(batches: DataFrame, scores: DataFrame) -> DataFrame:
    """Add the ``partners`` each batch was compared with and their ``accuracies``, or empty arrays if there are none."""
    tests = F.sort_array(
        F.collect_list(F.struct("partner_no", "batch_b", "accuracy"))
    ).alias("tests")
    joined = batches.join(
        scores.groupBy("prob_id", F.expr("batch_a as batch_id")).agg(tests),
        list(BATCH_KEYS),
        "left",
    )
    return joined.selectExpr(
        *batches.columns,
        "nvl(tests.batch_b, array()) as partners",
        "nvl(tests.accuracy, array()) as accuracies",
    )


def compute_feature_importance(
    rows: DataFrame,
    pairs: DataFrame,
    features: Features,
    groups: Sequence[str],
    seed: int = SEED,
    max_fit_rows: int | None = two_sample.MAX_FIT_ROWS,
) -> DataFrame:
    """Compute the permutation and gain importance of each column in the pairs' classifiers, per group.

    ``permutation_importance`` is the increase in holdout squared error when the column is permuted, averaged
    over the pairs. ``separates`` is true only if it exceeds ``permutation_error``. The other importances are
    based on the per-row training gain of the column's splits, which can be positive even for pure noise.
    """
    tests, samples = _sample_pairs(rows, pairs, features, groups, seed)
    models = LookupTable.of(
        two_sample.fit(samples, features, max_fit_rows=max_fit_rows)
    )
    losses = two_sample.permutation_losses(
        samples, models.narrowed(lambda df: df.drop("gains")), features
    )
    gains = models.frame.select("test_id", F.posexplode("gains").alias("slot", "gain"))
    importances = checkpoint(
        gains.join(losses, ["test_id", "slot"])
        .join(tests, "test_id")
        .groupBy(*groups, item_at(F.col("slot"), features.names).alias("column_name"))
        .agg(
            F.count("*").alias("n_pairs"),
            F.avg("increase").alias("permutation_importance"),
            (ERROR_MARGIN_MULTIPLIER * F.sqrt(F.sum("variance")) / F.count("*")).alias(
                "permutation_error"
            ),
            F.avg("gain").alias("mean_importance"),
            F.max("gain").alias("max_importance"),
        )
    )
    with_totals = with_group_aggregates(
        importances, groups, F.sum("mean_importance").alias("total")
    )
    share_expr = "try_divide(mean_importance, total) as importance_share"
    return with_totals.selectExpr(
        *importances.columns,
        share_expr,
        "permutation_importance > permutation_error as separates",
    )


def _predict_batch_probabilities(models: list[Ensemble]) -> Column:
    """Return an array column with each model's probability that an example belongs to that model's batch."""

    @F.arrow_udf("array<double>")
    def predict_probabilities(vectors: pa.Array) -> pa.Array:
        matrix = np.asfortranarray(
            lists_to_matrix(vectors, len(models[0].binning.edges))
        )
        return matrix_to_lists(
            np.column_stack([model.predict(matrix)[:, 1] for model in models])
        )

    return predict_probabilities(FEATURES_COLUMN)


def _fit_batch_classifiers(
    examples: DataFrame,
    n_tests: int,
    features: Features,
    params: TreeParams,
    max_fit_rows: int | None,
) -> list[Ensemble]:
    """Fit one classifier per test, separating its batch from the training examples flagged for it in ``joins``."""
    filters = [
        (f"test = {_TRAINING_ID} and joins[{test}]", f"test = {test}")
        for test in range(n_tests)
    ]
    examples = examples.where("split = 'train'")
    if max_fit_rows:
        row_counts = iter(
            examples.selectExpr(
                *(f"count_if({predicate})" for pair in filters for predicate in pair)
            ).first()
        )
        filters = [
            [
                f"{predicate} and lot * {next(row_counts)} < {max_fit_rows}"
                for predicate in pair
            ]
            for pair in filters
        ]
    return two_sample.boost_apart(
        examples, [F.expr(" or ".join(pair)) for pair in filters], features, params
    )


def estimate_support_overlap(
    train: DataFrame,
    rows: DataFrame,
    batches: DataFrame,
    features: Features,
    key: str = "row_id",
    overlap_threshold: float = OVERLAP_THRESHOLD,
    seed: int = SEED,
    max_fit_rows: int | None = two_sample.MAX_FIT_ROWS,
) -> DataFrame:
    """Estimate whether each batch lies within the support of the training data.

    ``batches`` is a small sample indexed by ``position``. For each batch, a first classifier selects the
    ``n_overlap`` training rows that are not clearly distinguishable from it. If a second classifier can still
    separate those rows from the batch (``accuracy`` well above ``majority_share``), the batch is outside the
    support. The first uses balanced class weights; otherwise a large training table would never overlap.

    The training data is stored once: all classifiers share their passes over it and are applied in a single pass.
    Each is fitted on at most about ``max_fit_rows`` rows per side, or on all rows if that is None.
    """
    tests = LookupTable.of(
        batches.select("batch_id", F.col("position").cast("int").alias("test"))
    )
    vector = two_sample.row_cells(features).alias(FEATURES_COLUMN)
    n_tests = len(collect_bounded(tests.frame, "batches"))
    batch_examples = tests.join(rows, ["batch_id"], "inner").select(
        "test", F.col("row_pos").alias("row"), vector
    )
    examples = checkpoint(
        batch_examples.union(train.select(F.lit(_TRAINING_ID), F.xxhash64(key), vector))
    )
    row_hash = F.expr(ticket(["test", "row"], "fit", seed))
    examples = random_split(
        examples, ["test", "row"], TEST_SHARE, seed, within=["test"]
    ).withColumns(
        {
            LABEL_COLUMN: (F.col("test") != _TRAINING_ID).cast("double"),
            "lot": row_hash / 2.0**64 + 0.5,
            "stops": row_hash % two_sample.STOPPING_ONE_IN == 0,
            "joins": F.array_repeat(F.lit(True), n_tests),
            "chances": F.array_repeat(F.lit(1.0), n_tests),
        }
    )
    if not examples.where(
        f"test != {_TRAINING_ID} and split = 'train' and not stops"
    ).isEmpty():
        params = two_sample.PAIR_TREES
        overlap_models = _fit_batch_classifiers(
            examples, n_tests, features, replace(params, balanced=True), max_fit_rows
        )
        overlap_flags = F.transform(
            _predict_batch_probabilities(overlap_models),
            lambda prob: prob > 1 - overlap_threshold,
        )
        examples = checkpoint(examples.withColumn("joins", overlap_flags))
        refit_models = _fit_batch_classifiers(
            examples, n_tests, features, params, max_fit_rows
        )
        examples = examples.withColumn(
            "chances", _predict_batch_probabilities(refit_models)
        )

    predictions = examples.selectExpr("*", "posexplode(chances) as (use, chance)")
    metrics = (
        predictions.where(f"test = use or test = {_TRAINING_ID} and joins[use]")
        .groupBy(F.col("use").alias("test"))
        .agg(
            F.expr(f"count_if({LABEL_COLUMN} = 1) as n_rows"),
            F.expr(f"count_if({LABEL_COLUMN} = 0) as n_overlap"),
            F.expr("count_if(split = 'test') as n_valid"),
            F.expr(
                f"greatest(avg({LABEL_COLUMN}), 1 - avg({LABEL_COLUMN})) as majority_share"
            ),
            F.expr(
                f"avg(if(split = 'test', int(int(chance > 0.5) = {LABEL_COLUMN}), null)) as accuracy"
            ),
        )
    )
    refit_metrics = (
        F.when(F.col("n_overlap") > 0, F.col(name)).alias(name)
        for name in metrics.columns[3:]
    )
    return tests.frame.join(metrics, "test").select(
        "batch_id", "n_rows", "n_overlap", *refit_metrics
    )


def accuracy_histogram(scores: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Count pairs per group and accuracy bin, including empty bins. Bin -1 holds all values below the range."""
    low = HISTOGRAM_LOW
    width = (HISTOGRAM_HIGH - HISTOGRAM_LOW) / HISTOGRAM_BINS
    bin_index = F.greatest(
        equal_width_bin(
            F.col("accuracy"), F.lit(low), F.lit(HISTOGRAM_HIGH), HISTOGRAM_BINS
        ),
        F.lit(-1),
    )
    counts = F.array(
        *(F.count_if(F.col("bin") == index) for index in range(-1, HISTOGRAM_BINS))
    )
    bins = (
        scores.withColumn("bin", bin_index).groupBy(*groups).agg(counts.alias("counts"))
    )
    bins = bins.select(*groups, F.posexplode("counts").alias("slot", "n_pairs"))
    lower_edge = F.when(F.col("slot") == 0, 0.0).otherwise(
        F.round(low + (F.col("slot") - 1) * width, 9)
    )
    return bins.select(
        *groups,
        (F.col("slot") - 1).alias("bin"),
        lower_edge.alias("lower_edge"),
        F.round(low + F.col("slot") * width, 9).alias("upper_edge"),
        F.when(lower_edge < DRIFT_THRESHOLD, "alike")
        .otherwise("drifted")
        .alias("band"),
        "n_pairs",
    )
