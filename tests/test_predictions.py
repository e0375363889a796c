import math

import pytest
from pyspark.sql import functions as F

from tabloop.operators import metrics
from tests.support import frame, collect_sorted_tuples


def test_roc_auc_counts_ties_as_half_and_is_null_for_single_class(spark):
    rows = [("m", 0, 0.1), ("m", 0, 0.4), ("m", 1, 0.4), ("m", 1, 0.8), ("n", 1, 0.5)]
    auc_df = metrics.roc_auc(
        frame(spark, rows, "model string, y int, p double"),
        F.col("y") == 1,
        F.col("p"),
        ["model"],
    )
    assert collect_sorted_tuples(auc_df) == [("m", 2, 2, 0.875), ("n", 1, 0, None)]


def test_root_mean_squared_error(spark):
    df = frame(spark, [(1.0, 4.0), (2.0, 1.0)], "y double, p double")
    assert collect_sorted_tuples(df, metrics.rmse(F.col("y"), F.col("p"))) == [
        (math.sqrt(5),)
    ]


def test_unknown_label_gets_maximum_log_loss(spark):
    df = frame(
        spark, [("a", [0.5, 0.5]), ("z", [0.5, 0.5])], "y string, probs array<double>"
    )
    [(loss,)] = collect_sorted_tuples(
        df, metrics.log_loss(F.col("y"), F.col("probs"), "ab")
    )
    assert loss == pytest.approx(-(math.log(0.5) + math.log(1e-15)) / 2)
