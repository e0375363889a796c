import numpy as np
import pytest
from pyspark.sql import functions as F

from tabloop.functions.columns import literal
from tabloop.functions.numbers import denoise_sql, truncated
from tabloop.operators import encoders
from tabloop.operators.dictionary import CategoryDictionary
from tabloop.plans import encoding
from tests.odd_tables import EDGE_CASE_TEXTS
from tests.support import frame, to_pandas, collect_sorted_tuples


def column(spark, values, data_type="string"):
    return frame(spark, enumerate(values), f"n int, x {data_type}")


def collect_column_values(df, name="x"):
    return [value for _, value in collect_sorted_tuples(df, "n", name)]


def test_literals_round_trip_through_sql(spark):
    values = [*EDGE_CASE_TEXTS, "line\nbreak", "\\u0041", "100%_", 1e-320, -0.1, 2**40]
    assert (
        list(spark.sql(f"select {', '.join(map(literal, values))}").first()) == values
    )


def test_codes_follow_code_point_order_and_unknown_values_get_minus_one(spark):
    train_df = column(spark, ["x", None, "B", "a", "\U0001f600", "～"])
    dictionary = CategoryDictionary.fit(train_df, ["x"])
    assert collect_column_values(dictionary.encode(train_df, ["x"])) == [
        2,
        -1,
        0,
        1,
        4,
        3,
    ]
    assert collect_column_values(
        dictionary.encode(column(spark, ["a", "q", None]), ["x"])
    ) == [1, -1, -1]
    assert collect_sorted_tuples(
        dictionary.decode(dictionary.encode(train_df, ["x"]), ["x"])
    ) == collect_sorted_tuples(train_df)


def test_numeric_categories_are_ordered_by_value(spark):
    train_df = column(spark, [10, 9, -1, 2**62 + 1, 2**62], "long")
    assert collect_column_values(
        CategoryDictionary.fit(train_df, ["x"]).encode(train_df, ["x"])
    ) == [2, 1, 0, 4, 3]


def test_encoding_with_no_columns_is_noop(spark):
    df = column(spark, ["a"])
    assert collect_sorted_tuples(CategoryDictionary.fit(df, []).encode(df, [])) == [
        (0, "a")
    ]


def test_target_encoding_leaves_unseen_categories_null(spark):
    train_df = frame(
        spark, [("a", 1), ("a", 0), ("b", 1), ("c", None), (None, 1)], "x string, y int"
    )
    encoded_df = encoders.target_encode(
        column(spark, ["a", "b", "c", "q", None]), train_df, ["x"], "y"
    )
    assert collect_column_values(encoded_df, "x_rate") == [0.5, 1.0, None, None, None]


def test_one_hot_encoding_is_case_sensitive_and_maps_null_to_zeros(spark):
    encoded_df = encoders.one_hot_encode(column(spark, ["a", "A", None]), "x")
    assert collect_sorted_tuples(encoded_df, "n", "x_0", "x_1") == [
        (0, 0.0, 1.0),
        (1, 1.0, 0.0),
        (2, 0.0, 0.0),
    ]
    assert encoded_df.schema["x_0"].metadata == {"category": "A"}


def test_category_at_frequency_threshold_is_not_collapsed(spark):
    df = column(spark, ["a", "a", "b", "null", "null", "null", None, None])
    collapsed_df = encoders.collapse_rare_categories(df, ["x"], 0.25, also=["null"])
    assert collect_column_values(collapsed_df) == [
        "a",
        "a",
        "other",
        "other",
        "other",
        "other",
        None,
        None,
    ]


def test_truncation_rounds_towards_zero(spark):
    df = column(
        spark, [2.9, -2.9, -0.4, 2.0**63, float("nan"), float("-inf"), None], "double"
    )
    assert collect_column_values(df.withColumn("x", truncated(F.col("x")))) == [
        2,
        -2,
        0,
        None,
        None,
        None,
        None,
    ]


def test_denoising_rounds_half_to_even_and_drops_tiny_fractions(spark):
    df = column(
        spark,
        [43.000002, -43.000002, 0.000002, 0.1186240003, 0.0000025, 0.0000035, 2.00001],
        "double",
    )
    expected = [43.0, -43.0, 0.000002, 0.118624, 0.000002, 0.000004, 2.00001]
    assert (
        collect_column_values(df.withColumn("x", F.expr(denoise_sql("x")))) == expected
    )


def test_box_cox_maximizes_log_likelihood(spark, data_dir, duck):
    result = to_pandas(encoding.box_cox(spark, data_dir)).merge(
        duck.sql("SELECT row_id, feature6 FROM train_multi").df()
    )
    x = result.feature6.to_numpy(dtype=np.longdouble) + 1e-6
    valid_mask = np.isfinite(x) & (x > 0)
    [exponent] = set(result.exponent)

    def apply_box_cox(power):
        return (x[valid_mask] ** power - 1) / power

    def log_likelihood(power):
        return (np.longdouble(power) - 1) * np.log(
            x[valid_mask]
        ).sum() - valid_mask.sum() / 2 * np.log(apply_box_cox(power).var())

    assert log_likelihood(exponent) > max(
        log_likelihood(exponent - 1e-6), log_likelihood(exponent + 1e-6)
    )
    y = apply_box_cox(exponent).astype(float)
    assert np.allclose(
        result.transformed[valid_mask], (y - y.mean()) / y.std(), atol=1e-9
    )
    assert result.transformed[~valid_mask].isna().all()
