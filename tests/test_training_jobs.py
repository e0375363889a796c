"""End-to-end tests for training jobs. Reported metrics are recomputed from the output rows."""

import shutil

import numpy as np
import pytest
from tabloop.plans.evaluation import prediction_lookup
from tabloop.plans.project import Project
from tests.support import pairwise_auc, collect_sorted_tuples


def assert_reports_auc(predictions, auc_col, score="score", floor=0.8):
    [reported_auc] = set(predictions[auc_col])
    assert reported_auc == pytest.approx(
        pairwise_auc(predictions.label == 1, predictions[score])
    )
    assert reported_auc > floor


def test_default_training_set_is_rebuilt_only_when_source_table_changes(
    spark, tiny_dir, tmp_path, work_dir
):
    shutil.copyfile(
        f"{tiny_dir}/problem_configs.parquet", tmp_path / "problem_configs.parquet"
    )
    payments_df = spark.read.parquet(f"{tiny_dir}/train_payments.parquet").dropna(
        subset="label"
    )
    project = Project(spark, str(tmp_path), work_dir, "phase-1", "prob-1")
    for revision, n_rows in [(1, 20), (2, 30)]:
        payments_df.limit(n_rows).write.mode("overwrite").parquet(
            f"{tmp_path}/train_payments.parquet"
        )
        assert (
            project.training_set().rows().count(),
            project.training_set().revision,
        ) == (n_rows, revision)
