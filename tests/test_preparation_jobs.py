from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tabloop.domain import FLOW_FEATURES
from tabloop.plans import preparation
from tabloop.sources.outputs import Workspace
from tests.support import (
    assert_balanced_folds,
    assert_stratified_holdout,
    pairwise_auc,
    to_pandas,
)

NUMERIC = list(FLOW_FEATURES.numeric)
NAMES = list(FLOW_FEATURES.names)


def load_labelled_rows(connection, table):
    pdf = connection.sql(f"FROM {table} WHERE label IS NOT NULL").df()
    return pdf.astype(dict.fromkeys(NUMERIC, float)).replace([np.inf, -np.inf], np.nan)


def select_by_vote_rank(pdf, rank):
    """Return, for each feature vector, the first row whose label has the given frequency rank.

    Vectors with a single label use that label. Vectors whose selected label ties with the next one are dropped.
    """
    selected_indices = []
    for _, duplicates in pdf.dropna(subset=NAMES).groupby(NAMES):
        label_counts = [
            *sorted(
                ((n, label) for label, n in duplicates.label.value_counts().items()),
                reverse=True,
            ),
            (0, ""),
        ]
        effective_rank = rank if len(label_counts) > 2 else 0
        if label_counts[effective_rank][0] > label_counts[effective_rank + 1][0]:
            selected_indices.append(
                duplicates.index[duplicates.label == label_counts[effective_rank][1]][0]
            )
    return pdf.loc[selected_indices]


def assert_categories_encoded(prepared, raw):
    prepared, raw = (
        pdf.sort_values("row_id", ignore_index=True) for pdf in (prepared, raw)
    )
    assert prepared[["row_id", *NUMERIC]].equals(raw[["row_id", *NUMERIC]])
    assert list(prepared.label) == list(raw.label)
    for name in FLOW_FEATURES.categories:
        assert list(prepared[name]) == list(pd.Categorical(raw[name]).codes)


def test_holdout_dataset_encodes_and_splits_labelled_rows(spark, odd_dir, odd_duck):
    prepared = to_pandas(preparation.prepare_dataset(spark, odd_dir))
    assert_categories_encoded(prepared, load_labelled_rows(odd_duck, "train_multi"))
    assert list(prepared.label_idx) == list(pd.Categorical(prepared.label).codes)
    assert_stratified_holdout(prepared)


def test_fold_dataset_has_balanced_folds(spark, odd_dir, odd_duck):
    prepared = to_pandas(preparation.prepare_fold_dataset(spark, odd_dir))
    assert_categories_encoded(prepared, load_labelled_rows(odd_duck, "train_binary"))
    assert_balanced_folds(prepared)


def test_label_drift_uses_second_most_frequent_label_and_does_not_write_holdout_dataset(
    spark, odd_dir, odd_duck, work_dir
):
    prepared = to_pandas(
        preparation.prepare_label_drift_dataset(spark, odd_dir, work_dir)
    )
    assert_categories_encoded(
        prepared,
        select_by_vote_rank(
            load_labelled_rows(odd_duck, "train_multi").sort_values("row_id"), rank=1
        ),
    )
    assert_stratified_holdout(prepared)
    assert (
        not Workspace(spark, work_dir)
        .table("prepared/phase-3_prob-2/holdout/rows")
        .exists()
    )


def test_cleaned_dataset_uses_majority_vote_across_sources_and_has_exact_null_counts(
    spark, data_dir, duck, work_dir
):
    sources = {"main": "train_multi", "external": "train_external"}
    raw = [
        load_labelled_rows(duck, table).sort_values("row_id").assign(source=source)
        for source, table in sources.items()
    ]
    expected = (
        select_by_vote_rank(pd.concat(raw, ignore_index=True), rank=0)
        .set_index(["source", "row_id"])
        .sort_index()
    )
    prepared = to_pandas(preparation.prepare_cleaned_dataset(spark, data_dir, work_dir))
    prepared = prepared.set_index(["source", "row_id"]).sort_index()
    assert prepared.label.equals(expected.label)
    assert prepared[NUMERIC].fillna(expected[NUMERIC]).equals(expected[NUMERIC])
    assert_stratified_holdout(prepared)
    for _, group in prepared.groupby("label"):
        assert set(group[NUMERIC].isna().sum()) == {
            round(Fraction(9 * len(group), 1000))
        }
        assert (group[list(FLOW_FEATURES.categories)] == -1).all(axis=1).sum() == round(
            Fraction(len(group), 50)
        )
    dictionary_df = (
        Workspace(spark, work_dir)
        .table("prepared/phase-3_prob-2/cleaned/dictionary")
        .read()
    )
    assert (
        dictionary_df.where("column_name = 'label' and category = 'Misuse'").count()
        == 1
    )


def test_stacked_feature_predicts_attacks(spark, data_dir):
    prepared = to_pandas(preparation.prepare_stacked_dataset(spark, data_dir))
    assert prepared.feature_pred.between(0, 1).all()
    assert pairwise_auc(prepared.label != "Normal", prepared.feature_pred) > 0.8
    assert_stratified_holdout(prepared)


def test_missing_declared_column_fails_job(spark, tiny_dir, tmp_path):
    pq.write_table(
        pq.read_table(f"{tiny_dir}/problem_configs.parquet"),
        tmp_path / "problem_configs.parquet",
    )
    flows = pq.read_table(f"{tiny_dir}/train_multi.parquet")
    pq.write_table(flows.drop(["feature7"]), tmp_path / "train_multi.parquet")
    with pytest.raises(ValueError, match="absent: feature7"):
        preparation.prepare_dataset(spark, str(tmp_path))
