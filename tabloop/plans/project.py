"""Shared context for modelling jobs."""

from pyspark.sql import SparkSession

from tabloop.domain import BINARY_PROBLEM
from tabloop.ml.datasets import PreparedDataset, PreparationConfig, prepare
from tabloop.ml.registry import ModelRegistry
from tabloop.sources.inputs import InputReader
from tabloop.sources.outputs import VersionedTable, Workspace


def default_variant(folds: int | None) -> str:
    return f"{folds}_folds" if folds else "holdout"


class Project:
    """One problem with its input tables, workspace and model registry."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        work_dir: str | None,
        phase: str,
        prob: str,
    ):
        self.inputs = InputReader(spark, data_dir)
        self.workspace = Workspace(spark, work_dir)
        self.registry = ModelRegistry(self.workspace)
        self.problem = self.inputs.problem(phase, prob)

    def _source(self) -> str:
        """Return a fingerprint that changes when the problem's training table or column roles change."""
        return f"{self.inputs.stamp(self.problem.train_table)} {self.problem}"

    def prepare(
        self, variant: str, config: PreparationConfig, external_table: str | None = None
    ) -> PreparedDataset:
        external_df = (
            self.inputs.training(self.problem, external_table)
            if external_table
            else None
        )
        fingerprint = self._source()
        raw_df = self.inputs.training(self.problem)
        return prepare(
            self.workspace,
            self.problem,
            raw_df,
            variant,
            config,
            external_df,
            fingerprint,
        )

    def prepare_plain(self, folds: int | None = None) -> PreparedDataset:
        """Prepare the default variant from the current training table, with encoding and splitting only."""
        allowed_labels = (0, 1) if self.problem.prob_id == BINARY_PROBLEM else None
        return self.prepare(
            default_variant(folds), PreparationConfig(allowed_labels, folds=folds)
        )

    def training_set(
        self, variant: str | None = None, folds: int | None = None
    ) -> PreparedDataset:
        """Return a stored dataset variant. The default variant is rebuilt first if it is missing or stale."""
        dataset = PreparedDataset(
            self.workspace, self.problem, variant or default_variant(folds)
        )
        return (
            dataset
            if variant or dataset.source == self._source()
            else self.prepare_plain(folds)
        )

    def table(self, name: str, file_format: str = "parquet") -> VersionedTable:
        """Return the workspace table ``name``, scoped to this problem."""
        return self.workspace.table(f"{name}/{self.problem.name}", file_format)

    @property
    def pseudo_labels(self) -> VersionedTable:
        """Captured rows with raw features and inferred labels, as written by the latest labelling job."""
        return self.table("pseudo_labels")
