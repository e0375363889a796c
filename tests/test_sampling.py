import math
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabloop.domain import FLOW_FEATURES
from tabloop.operators import missing_values, sampling
from tabloop.plans import sampling as jobs
from tests.support import (
    assert_balanced_folds,
    assert_stratified_holdout,
    frame,
    to_pandas,
    setting,
    collect_sorted_tuples,
)

CLASS_SIZES = st.dictionaries(
    st.text(max_size=2), st.integers(1, 10**13), min_size=1, max_size=8
)


@pytest.fixture
def labelled(spark):
    return spark.range(1_003).selectExpr(
        "id", "if(id < 2, 'rare', if(id % 3 = 0, 'a', 'b')) as label"
    )


@given(CLASS_SIZES)
def test_holdout_quotas_are_proportional_and_sum_to_test_size(sizes):
    quotas = sampling.allocate_holdout_quotas(sizes, 0.2)
    total = sum(sizes.values())
    n_test = math.ceil(Fraction(total, 5))
    assert sum(quotas.values()) == n_test
    assert all(
        abs(quotas[label] - Fraction(size * n_test, total)) < 1
        for label, size in sizes.items()
    )


@given(CLASS_SIZES, st.integers(2, 25))
def test_fold_quotas_are_balanced(sizes, folds):
    quotas = sampling.allocate_fold_quotas(sizes, folds)
    assert {label: sum(quota) for label, quota in quotas.items()} == sizes
    totals = [sum(column) for column in zip(*quotas.values())]
    assert all(max(counts) - min(counts) <= 1 for counts in [totals, *quotas.values()])


def test_stratified_split_holds_out_lowest_hashes_per_class(labelled):
    split_df = sampling.stratified_split(labelled, ["id"], "label")
    pdf = to_pandas(
        split_df.withColumn(
            "ticket", F.expr(sampling.ticket(["id"], "split", sampling.SEED))
        )
    )
    assert_stratified_holdout(pdf)
    for _, group in pdf.sort_values("ticket").groupby("label"):
        assert group.split.is_monotonic_increasing


@pytest.mark.usefixtures("no_broadcasts")
def test_fold_assignment_depends_on_seed_but_not_partitioning(spark, labelled):
    baseline = collect_sorted_tuples(
        sampling.stratified_kfold(labelled, ["id"], "label")
    )
    with setting(spark, "spark.sql.shuffle.partitions", "9"):
        assert (
            collect_sorted_tuples(
                sampling.stratified_kfold(labelled.repartition(7), ["id"], "label")
            )
            == baseline
        )
    assert (
        collect_sorted_tuples(
            sampling.stratified_kfold(labelled, ["id"], "label", seed=1)
        )
        != baseline
    )


def test_stratified_split_avoids_shuffle(labelled):
    plan = (
        sampling.stratified_split(labelled, ["id"], "label")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Exchange hashpartitioning" not in plan and "Window" not in plan


def test_unstratified_splits_have_exact_sizes(labelled):
    assert (
        sampling.random_split(labelled, ["id"], 0.3).where("split = 'test'").count()
        == 301
    )
    assert sorted(
        to_pandas(sampling.random_kfold(labelled, ["id"])).fold.value_counts()
    ) == [200, 200, 201, 201, 201]


def test_stratified_split_handles_empty_input(labelled):
    assert (
        sampling.stratified_split(labelled.where("id < 0"), ["id"], "label").count()
        == 0
    )


def test_sample_sizes_round_half_to_even(spark):
    df = frame(
        spark,
        [(size, n) for size in (1, 3, 5, 7, None) for n in range(size or 4)],
        "size int, n int",
    )
    sample_df = sampling.stratified_sample(df, ["n"], ["size"], 0.5)
    assert Counter(collect_sorted_tuples(sample_df, "size", "stratum_rows")) == {
        (3, 3): 2,
        (5, 5): 2,
        (7, 7): 4,
    }


def test_null_patterns_are_sampled_from_remaining_rows(spark):
    df = spark.range(1_010).selectExpr(
        "id", "if(id < 1000, 'x', null) label", "1 a", "1 b", "1 c"
    )
    masked_pdf = to_pandas(
        missing_values.inject_pattern_nulls(df, ["id"], "label", ["a", "b", "c"])
    )
    patterns = masked_pdf.blanked.map("".join)
    assert Counter(patterns) == {
        "abc": 20,
        "ab": 20,
        "ac": 19,
        "bc": 19,
        "a": 18,
        "b": 18,
        "c": 18,
        "": 878,
    }
    assert all(
        (masked_pdf[name].isna() == patterns.str.contains(name)).all() for name in "abc"
    )
    assert set(patterns[masked_pdf.label.isna()]) == {""}


def test_stratified_sample_job(spark, data_dir, duck):
    sample_counts = Counter(
        collect_sorted_tuples(
            jobs.stratified_sample(spark, data_dir),
            "prob_id",
            "feature4",
            "stratum_rows",
        )
    )
    strata = duck.sql(
        "SELECT prob_id, feature4, count(*) FROM captured_rows"
        " WHERE batch_id <> '123' AND feature4 IS NOT NULL GROUP BY ALL"
    )
    assert sample_counts == Counter(
        {stratum: round(Fraction(stratum[2], 20)) for stratum in strata.fetchall()}
    )


def test_group_split_job_assigns_each_batch_to_one_split(spark, odd_dir, odd_duck):
    pdf = to_pandas(jobs.group_split(spark, odd_dir))
    assert [(len(pdf),)] == odd_duck.sql(
        "SELECT count(*) FROM captured_rows WHERE batch_id <> '123'"
    ).fetchall()
    batches = pdf[["prob_id", "batch_id", "split"]].drop_duplicates()
    assert not batches.duplicated(["prob_id", "batch_id"]).any()
    for _, problem_batches in batches.groupby("prob_id"):
        assert (problem_batches.split == "test").sum() == math.ceil(
            len(problem_batches) / 5
        )


def test_pseudo_labelled_rows_are_excluded_from_validation_and_do_not_affect_folds(
    spark, odd_dir
):
    pdf = to_pandas(jobs.pseudo_aware_kfold(spark, odd_dir))
    assert set(pdf[pdf.is_pseudo].fold) == {-1}
    assert_balanced_folds(pdf[~pdf.is_pseudo])
    rerun_df = jobs.pseudo_aware_kfold(
        spark, odd_dir, pseudo_table="train_multi"
    ).where("not is_pseudo")
    assert (
        dict(collect_sorted_tuples(rerun_df, "row_id", "fold"))
        == pdf[~pdf.is_pseudo].set_index("row_id").fold.to_dict()
    )


def test_missing_patterns_job_reports_nulled_features(spark, data_dir):
    pdf = to_pandas(jobs.inject_missing_patterns(spark, data_dir))
    assert set(pdf.pattern) == {"", "234", "23", "24", "34", "2", "3", "4"}
    assert all(
        pdf[pdf.pattern.str.contains(digit)][f"feature{digit}"].isna().all()
        for digit in "234"
    )


def test_independent_nulls_have_exact_counts_per_class_and_differ_by_column(
    spark, data_dir
):
    pdf = to_pandas(jobs.inject_missing_independent(spark, data_dir))
    expected = {
        label: round(Fraction(9 * n, 1000))
        for label, n in pdf.label.value_counts().items()
    }
    row_id_sets = set()
    for name in FLOW_FEATURES.numeric:
        masked_pdf = pdf[[name in names for names in pdf.blanked]]
        assert Counter(masked_pdf.label) == Counter(expected)
        assert masked_pdf[name].isna().all()
        row_id_sets.add(frozenset(masked_pdf.row_id))
    assert len(row_id_sets) == len(FLOW_FEATURES.numeric)


def test_block_nulls_have_exact_counts_per_class(spark, data_dir):
    pdf = to_pandas(jobs.inject_missing_blocks(spark, data_dir))
    assert pdf[pdf.label.isna()].blanked.map(len).sum() == 0
    assert pdf[pdf.in_block][list(FLOW_FEATURES.categories)].isna().all(axis=None)
    for _, group in pdf.groupby("label"):
        remaining = group[~group.in_block]
        assert group.in_block.sum() == math.ceil(len(group) / 25)
        assert Counter(remaining.blanked.explode().dropna()) == dict.fromkeys(
            FLOW_FEATURES.categories, math.ceil(len(remaining) / 15)
        )
