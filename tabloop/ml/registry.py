"""Model registry: versioned models, training run history, and the promoted model for each problem."""

import uuid
from collections.abc import Sequence
from dataclasses import asdict
from datetime import UTC, datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloop.functions.columns import literal_array
from tabloop.ml.signature import ModelSignature
from tabloop.ml.tree_params import TreeParams
from tabloop.ml.tree_tables import split_gains
from tabloop.ml.trees import FittedTrees, TreeModel
from tabloop.operators.dictionary import CategoryDictionary
from tabloop.operators.metrics import select_best_runs
from tabloop.problems import Problem
from tabloop.session import run_concurrently
from tabloop.sources.files import JsonCommitLog, Location
from tabloop.sources.outputs import VersionedTable, Workspace

RUN_SCHEMA = """
    run_id string, experiment string, run_name string, started_at timestamp, params map<string, string>,
    metric string, scored_on string, validation_score double, trial_score double, best_n_trees int, model_version int,
    n_rounds int
"""


class StoredModel:
    """A registered model version. Its trees and dictionaries are loaded lazily."""

    def __init__(self, model_dir: Location, name: str, version: int, card: dict):
        self.name = name
        self.version = version
        self.card = card
        self.folder = model_dir / card["folder"]

    @property
    def validation_score(self) -> float | None:
        return self.card["validation_score"]

    @cached_property
    def signature(self) -> ModelSignature:
        return ModelSignature.from_json(self.card["signature"], self.dictionary)

    @cached_property
    def model(self) -> TreeModel:
        return TreeModel(
            self.signature,
            TreeParams(**self.card["params"]),
            FittedTrees.load(self.folder),
        )

    @cached_property
    def dictionary(self) -> CategoryDictionary:
        return CategoryDictionary.stored(self.table("dictionary").read())

    def table(self, name: str) -> VersionedTable:
        """Return a table stored in the model's artifact folder."""
        return VersionedTable(self.folder / name)

    def importances(self) -> DataFrame:
        """Return each feature's split count, share of the total gain and rank by gain."""
        splits_df = split_gains(self.folder.spark, self.model)
        feature_names = literal_array(self.signature.features.names)
        features_df = self.folder.spark.sql(
            f"select posexplode({feature_names}) as (slot, column_name)"
        )
        totals_df = splits_df.groupBy("slot").agg(
            F.count("*").alias("n_splits"), F.sum("gain").alias("gain")
        )
        entry = F.expr("struct(0 - gain as cost, column_name, n_splits, gain)")
        ranking_df = features_df.join(totals_df, "slot", "left").fillna(0)
        ranking_df = ranking_df.agg(
            F.sort_array(F.collect_list(entry)).alias("entries"),
            F.sum("gain").alias("total"),
        )
        return ranking_df.select(
            "total", F.posexplode("entries").alias("place", "entry")
        ).selectExpr(
            "entry.column_name",
            "entry.n_splits",
            "coalesce(try_divide(entry.gain, total), 0d) as gain_share",
            "place + 1 as gain_rank",
        )


class ModelRegistry:
    """Manages a workspace's models, runs and promotion pointers. Registered versions are immutable."""

    def __init__(self, workspace: Workspace):
        self.spark = workspace.spark
        self.folder = workspace.folder

    def _home(self, name: str) -> Location:
        return self.folder / "models" / name

    def _pointer(self, problem_name: str) -> JsonCommitLog:
        return JsonCommitLog(self.folder / "pointers" / problem_name)

    def register(
        self, problem: Problem, name: str, model: TreeModel, score: float | None
    ) -> StoredModel:
        """Save a model with its dictionaries and signature as the next version of ``name``, and record the run."""
        return self.add_version(problem, name, model, self.save(name, model), score)

    def save(self, name: str, model: TreeModel) -> str:
        """Write a model's artifacts and return their folder name.

        The artifacts are not visible to readers until ``add_version`` commits them.
        """
        folder_name = uuid.uuid4().hex
        folder = self._home(name) / folder_name
        save_dictionary = partial(
            VersionedTable(folder / "dictionary").replace,
            model.signature.dictionary.table,
        )
        run_concurrently(self.spark, save_dictionary, partial(model.trees.save, folder))
        return folder_name

    def add_version(
        self,
        problem: Problem,
        name: str,
        model: TreeModel,
        folder_name: str,
        score: float | None,
        scored_on: str = "",
    ) -> StoredModel:
        """Commit the artifacts written by ``save`` as the next version of ``name``, and record the run.

        ``scored_on`` identifies the validation set. Scores are only comparable on the same validation set.
        """
        card = {
            "folder": folder_name,
            "problem": problem.name,
            "signature": model.signature.to_json(),
            "params": asdict(model.params),
            "validation_score": score,
        }
        version = JsonCommitLog(self._home(name) / "versions").add(card)
        results = {
            "metric": model.signature.metric,
            "scored_on": scored_on,
            "validation_score": score,
        }
        self.record_run(
            problem,
            name,
            name,
            model.params,
            best_n_trees=model.n_trees,
            model_version=version,
            **results,
        )
        return self.load(name, version)

    def load(
        self, name: str, version: int | None = None, problem: Problem | None = None
    ) -> StoredModel:
        """Load a model version, by default the latest. If ``problem`` is given, the model must belong to it."""
        version_log = JsonCommitLog(self._home(name) / "versions")
        version = version or version_log.latest()
        card = version_log.read(version)
        if problem is not None and card["problem"] != problem.name:
            raise ValueError(
                f"model {name} belongs to {card['problem']}, not to {problem.name}"
            )
        return StoredModel(self._home(name), name, version, card)

    def load_together(
        self, names: Sequence[str], problem: Problem | None = None
    ) -> list[TreeModel]:
        """Load the latest version of each model. Models with the first one's signature reuse its dictionary."""
        first, *others = (self.load(name, problem=problem) for name in names)
        for other in others:
            if other.card["signature"] == first.card["signature"]:
                other.dictionary = first.dictionary
        return [stored_model.model for stored_model in (first, *others)]

    def resolve(self, model_ref: str, problem: Problem | None = None) -> StoredModel:
        """Load the model referenced by ``name`` or ``name@version``."""
        name, _, version = model_ref.partition("@")
        return self.load(name, int(version) if version else None, problem)

    def record_run(
        self,
        problem: Problem,
        experiment: str,
        run_name: str,
        params: TreeParams,
        **results,
    ) -> None:
        run_id = uuid.uuid4().hex
        run = {
            "run_id": run_id,
            "experiment": experiment,
            "run_name": run_name,
            "params": asdict(params),
        }
        run["started_at"] = datetime.now(UTC).isoformat()
        (self.folder / "runs" / problem.name / f"{run_id}.json").write_json(
            run | results
        )

    def runs(self, problem: Problem) -> DataFrame:
        """Return all recorded runs for a problem. Tuning trials have a ``trial_score`` and no model."""
        return self.spark.read.schema(RUN_SCHEMA).json(
            (self.folder / "runs" / problem.name).path
        )

    def best(self, problem: Problem, scored_on: str = "") -> StoredModel:
        """Load the model with the best validation score among the runs evaluated on ``scored_on``."""
        runs_df = self.runs(problem).where(F.col("scored_on") == scored_on)
        [result] = select_best_runs(
            runs_df, [problem.name], problem.is_classification
        ).collect()
        if result.best is None:
            raise LookupError(f"{problem.name} has no run with a validation score")
        return self.load(result.best.experiment, result.best.model_version, problem)

    def promote(self, problem: Problem, stored_model: StoredModel) -> None:
        """Make this version the problem's scoring model. Earlier pointers are retained as promotion history."""
        pointer = {"phase_id": problem.phase_id, "prob_id": problem.prob_id}
        self._pointer(problem.name).add(
            pointer
            | {"model_name": stored_model.name, "model_version": stored_model.version}
        )

    def promoted(self, problem: Problem) -> StoredModel | None:
        """Load the problem's currently promoted model, or return None if there is none."""
        pointer_log = self._pointer(problem.name)
        if not pointer_log.latest():
            return None
        pointer = pointer_log.read()
        return self.load(pointer["model_name"], pointer["model_version"], problem)
