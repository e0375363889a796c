"""Tests that classifier two-sample comparisons of batches detect clear distribution shifts without false positives."""

import math
import random

import pytest
from tabloop.ml.batch_comparison import pair_accuracies, compute_feature_importance
from tabloop.problems import Features
from tests.support import frame, collect_sorted_tuples

FEATURES = Features.of(["x"], ["c"])
ROWS_SCHEMA = "prob_id string, batch_id string, row_pos long, c string, x double"
PAIRS_SCHEMA = "prob_id string, batch_a string, batch_b string"
BATCH_SIZES = {"huge": 4_500, "usual": 333, "single": 1}


def test_detects_univariate_and_interaction_shifts(spark):
    rng = random.Random(2)
    samplers = {
        "close_constants": lambda side: ("u", (220.0, 254.0)[side]),
        "two_categories": lambda side: (("udg", "hail")[side], rng.random()),
        "sign": lambda side: (
            "u",
            rng.uniform(-646, -215) if side else rng.uniform(1, 3),
        ),
        "scale": lambda side: (
            "u",
            rng.uniform(46_000, 139_000) if side else rng.uniform(1, 3),
        ),
        "interaction": lambda side: (
            (category := rng.choice("uv")),
            float((category == "u") == side) + rng.randint(0, 1) / 4,
        ),
        "alike": lambda side: (str(rng.randrange(100)), rng.gauss()),
    }
    rows = [
        (case, "ab"[side], n, *sampler(side))
        for case, sampler in samplers.items()
        for side in (0, 1)
        for n in range(500)
    ]
    pairs_df = frame(spark, [(case, "a", "b") for case in samplers], PAIRS_SCHEMA)
    accuracies = dict(
        collect_sorted_tuples(
            pair_accuracies(
                frame(spark, rows, ROWS_SCHEMA), pairs_df, FEATURES, ["prob_id"]
            ),
            "prob_id",
            "accuracy",
        )
    )
    assert accuracies.pop("alike") == pytest.approx(0.5, abs=0.08)
    assert accuracies == pytest.approx(dict.fromkeys(accuracies, 1.0), abs=0.05)


def test_holdouts_are_exact_across_chunks_and_independent_of_query_plan(spark, request):
    """The batches have slightly different distributions, non-contiguous row positions and numeric edge cases."""
    rng = random.Random(3)
    numeric_values = [None, math.nan, math.inf, 0.0, -0.0, -7.5, 1e300, 1e-300, 2.0]
    rows = [
        (
            "p",
            batch_id,
            3 * n,
            rng.choice(["u", "", None, "é"]),
            rng.choice(numeric_values[: 9 - 4 * index]),
        )
        for index, (batch_id, size) in enumerate(BATCH_SIZES.items())
        for n in range(size)
    ]
    batch_pairs = [("huge", "usual"), ("single", "huge"), ("usual", "single")]
    captured_df = frame(spark, rows, ROWS_SCHEMA)
    pairs_df = frame(spark, [("p", *pair) for pair in batch_pairs], PAIRS_SCHEMA)
    scores = collect_sorted_tuples(
        pair_accuracies(
            captured_df, pairs_df, FEATURES, ["prob_id"], max_fit_rows=1_000
        )
    )
    pair_sizes = [BATCH_SIZES[a] + BATCH_SIZES[b] for a, b in batch_pairs]
    assert [score[3:5] for score in scores] == [
        (n, math.ceil(3 * n / 10)) for n in pair_sizes
    ]
    request.getfixturevalue("no_broadcasts")
    assert (
        collect_sorted_tuples(
            pair_accuracies(
                captured_df.repartition(7),
                pairs_df,
                FEATURES,
                ["prob_id"],
                max_fit_rows=1_000,
            )
        )
        == scores
    )


def test_permutation_importance_flags_only_shifted_column_despite_gain_from_noise(
    spark,
):
    rng = random.Random(5)
    shifts = {"alike": 0, "planted": 1}
    rows = [
        (
            case,
            batch_id,
            n,
            str(rng.randrange(30)),
            rng.gauss(shift * (batch_id in "bd")),
        )
        for case, shift in shifts.items()
        for batch_id in "abcd"
        for n in range(4_000 if batch_id in "ab" else 200)
    ]
    pairs_df = frame(
        spark,
        [(case, *pair) for case in shifts for pair in ("ab", "cd", "da")],
        PAIRS_SCHEMA,
    )
    importances = compute_feature_importance(
        frame(spark, rows, ROWS_SCHEMA), pairs_df, FEATURES, ["prob_id"]
    ).collect()
    assert [(row.prob_id, row.column_name) for row in importances if row.separates] == [
        ("planted", "x")
    ]
    assert all(
        abs(row.permutation_importance) <= row.permutation_error
        for row in importances
        if not row.separates
    )
    assert any(row.mean_importance > 0 for row in importances if row.prob_id == "alike")
