import numpy as np
import pandas as pd
import pytest

from tabloop.catalog import get_duckdb_sql
from tabloop.operators import distributions, profiles, quantiles
from tabloop.operators.correlation import correlation_matrix, find_redundant_columns
from tabloop.plans import logs, profiling
from tabloop.problems import Features
from tests.support import frame, to_pandas, setting, collect_sorted_tuples


def assert_near_quantile(value, sample, level, tolerance):
    lower_bound = np.quantile(sample, max(level - tolerance, 0), method="lower")
    assert (
        lower_bound
        <= value
        <= np.quantile(sample, min(level + tolerance, 1), method="higher")
    )


@pytest.mark.parametrize(
    "shift", [0.0, -1.0, 1e6], ids=["positive", "signed", "all_in_one_bin"]
)
def test_quartiles_are_exact_for_any_group_size(spark, shift):
    rng = np.random.default_rng(5)
    samples = {
        size: shift + rng.lognormal(size=size).round(size % 4)
        for size in [*range(1, 40), 1_001, 20_003]
    }
    df = frame(
        spark,
        [(size, x) for size, xs in samples.items() for x in xs],
        "size int, x double",
    ).repartition(5)
    for row in quantiles.describe(df, ["x"], ["size"]).collect():
        expected = np.quantile(samples[row.size], [0.25, 0.5, 0.75])
        assert [row.q1, row.median, row.q3] == pytest.approx(expected, rel=1e-12)
        assert row.std == (
            pytest.approx(samples[row.size].std(ddof=1), rel=1e-9)
            if row.size > 1
            else None
        )


def test_column_with_only_missing_values_is_still_reported(spark):
    df = frame(spark, [(float("nan"), 0), (None, 1)], "x double, label int")
    assert collect_sorted_tuples(quantiles.box_stats(df, ["x"])) == [
        ("x", 0, *[None] * 6, 0)
    ]
    assert collect_sorted_tuples(distributions.ks_two_sample(df, ["x"], "label")) == [
        ("x", 0, 0, None, None)
    ]
    assert (
        distributions.histogram(df, ["x"]).count()
        == distributions.density_curve(df, "x").count()
        == 0
    )


def test_histogram_puts_constant_column_in_middle_bin(spark):
    histogram_df = distributions.histogram(
        frame(spark, [(3.0,)] * 4, "x double"), ["x"]
    )
    assert collect_sorted_tuples(histogram_df.where("n_rows > 0")) == [
        ("x", 5, 3.0, pytest.approx(3.1), 4)
    ]


def test_ks_two_sample_handles_tied_values(spark):
    df = frame(
        spark,
        [(x, 0) for x in (1, 2, 3, 4)] + [(x, 1) for x in (3, 4, 5, 6)],
        "x int, label int",
    )
    [result] = distributions.ks_two_sample(df, ["x"], "label").collect()
    assert (result.statistic, result.p_value) == (0.5, pytest.approx(0.6993741991))


def test_correlation_matrix_handles_offsets_outliers_and_partially_constant_columns(
    spark,
):
    rng = np.random.default_rng(3)
    base = rng.normal(size=400)
    pdf = pd.DataFrame({"base": base, "offset": 2.0**32 + np.round(base * 4)})
    pdf["spiky"] = base + rng.normal(size=400)
    pdf["gappy"] = np.where(np.arange(400) % 4 == 0, np.nan, -base)
    pdf["steady"] = np.where(pdf.gappy.isna(), 7.3, 0.1)
    pdf["empty"] = np.nan
    pdf.loc[0, "spiky"] = 1e12
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "50"):
        matrix = correlation_matrix(
            spark.createDataFrame(pdf).coalesce(3), list(pdf)
        ).collect()
    assert len(matrix) == 36
    for a, b, n, r, _ in matrix:
        both_present = pdf[a].notna() & pdf[b].notna()
        x, y = pdf[a][both_present], pdf[b][both_present]
        assert n == both_present.sum()
        has_variance = x.nunique() > 1 and y.nunique() > 1
        assert r == (
            pytest.approx(np.corrcoef(x - x.median(), y - y.median())[0, 1], abs=1e-9)
            if has_variance
            else None
        )


def test_approximate_profile_is_within_error_bounds(spark, data_dir, duck):
    groups = (
        duck.sql("FROM captured_rows").df().fillna({"captured_version": "untagged"})
    )
    groups = dict(list(groups.groupby(["prob_id", "captured_version"])))
    profile = profiling.profile_captured_approx(spark, data_dir).collect()
    assert len(profile) == 38 * len(groups)
    for row in profile:
        sample = groups[row.prob_id, row.captured_version][row.column_name]
        sample = sample[np.isfinite(sample)]
        assert (row.n, row.minimum, row.maximum) == (
            len(sample),
            sample.min(),
            sample.max(),
        )
        assert row.n_distinct == pytest.approx(sample.nunique(), rel=0.05, abs=2)
        for name, level in quantiles.QUARTILES.items():
            assert_near_quantile(row[name], sample, level, 0.01)


def test_latency_percentiles_are_within_error_bounds(spark, data_dir, duck):
    lines = duck.sql(get_duckdb_sql(logs.parse_access_log)).filter("parsed").df()
    groups = lines.groupby(
        [lines.time_local.dt.tz_convert("UTC").dt.date, lines.uri.str.split("?").str[0]]
    )
    summary = to_pandas(logs.access_latency_summary(spark, data_dir))
    assert len(summary) == groups.ngroups
    for row in summary.itertuples():
        group = groups.get_group((row.log_day, row.endpoint))
        assert (row.n_requests, row.n_errors) == (
            len(group),
            (group.response_code >= 500).sum(),
        )
        assert row.mean_seconds == pytest.approx(group.request_time.mean(), nan_ok=True)
        if group.request_time.notna().any():
            for value, level in [(row.p50, 0.5), (row.p95, 0.95), (row.p99, 0.99)]:
                assert_near_quantile(value, group.request_time.dropna(), level, 0.005)


def test_whiskers_end_at_most_extreme_values_within_iqr_fences(spark):
    """The quartiles are 2 and 6, so the 1.5 * IQR fences are at -4 and 12."""
    df = frame(
        spark,
        [(float(x),) for x in (-5, 1, 2, 3, 4, 5, 6, 12, 17)] + [(None,)],
        "x double",
    )
    columns = [
        "n",
        "mean",
        "q1",
        "median",
        "q3",
        "whisker_low",
        "whisker_high",
        "n_outliers",
    ]
    assert collect_sorted_tuples(quantiles.box_stats(df, ["x"]), *columns) == [
        (9, 5, 2, 4, 6, 1, 12, 2)
    ]


def test_contingency_table_includes_empty_cells_and_ranks_by_frequency(spark):
    df = frame(
        spark,
        [("b", 0), ("b", 0), ("b", 0), ("b", 1), ("a", 1), (None, 0), ("a", None)],
        "c string, y int",
    )
    cells = collect_sorted_tuples(
        profiles.contingency_table(df, ["c"], "y"),
        "category_rank",
        "category",
        "y",
        "n_rows",
        "share",
    )
    assert cells == [
        (1, "b", 0, 3, 0.75),
        (1, "b", 1, 1, 0.25),
        (2, "a", 0, None, None),
        (2, "a", 1, 1, 1.0),
    ]


def test_column_health_counts_missing_values_and_unseen_categories(spark):
    train_df = frame(spark, [("a", 1.0), ("b", 1.0)], "c string, x double")
    captured_df = frame(
        spark,
        [("a", 1.0), ("new", np.nan), ("new", np.inf), (None, 2.0)],
        "c string, x double",
    )
    assert collect_sorted_tuples(
        profiles.column_health(train_df, captured_df, Features.of(["x"], ["c"]))
    ) == [
        ("captured", "c", 4, 1, 0.25, 2, 0.75),
        ("captured", "x", 4, 2, 0.5, 2, None),
        ("train", "c", 2, 0, 0.0, 2, 0.0),
        ("train", "x", 2, 0, 0.0, 1, None),
    ]


def test_column_is_redundant_only_if_correlated_with_retained_column(spark):
    pairs = [("b", "a", True), ("c", "b", True), ("c", "a", False)]
    matrix_df = frame(
        spark, pairs, "column_a string, column_b string, is_correlated boolean"
    )
    assert (
        find_redundant_columns(matrix_df, "abc"),
        find_redundant_columns(matrix_df, "abc", ["a"]),
    ) == ({"b": "a"}, {"c": "b"})
