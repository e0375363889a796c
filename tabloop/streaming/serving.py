"""A single stream that scores the requests of all configured problems, each with its currently promoted model."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloop.functions.columns import literal, literal_array
from tabloop.ml.registry import ModelRegistry, StoredModel
from tabloop.operators import requests
from tabloop.operators.frames import cached, collect_bounded, union_all
from tabloop.plans.project import Project
from tabloop.plans.serving import answer_rows, model_in_use
from tabloop.problems import Problem
from tabloop.session import map_concurrently
from tabloop.sources.capture_store import RequestRecorder, get_capture_location
from tabloop.sources.inputs import InputReader
from tabloop.sources.outputs import VersionedTable, Workspace
from tabloop.streaming.runner import POLL_SECONDS, TriggerPolicy, read_stream
from tabloop.streaming.sinks import IncrementalAggregateTable

UNKNOWN_PROBLEM = "unknown_problem"
_RESPONSE_SCHEMA = """problem string, request_no long, request_id string, model_name string, model_version int,
    scores array<double>, classes array<string>"""


class ScoringService:
    """Routes requests by ``phase_id`` and ``prob_id`` and scores them. Each of the ``problems`` must have a promoted model.

    Requests are deduplicated by problem and id, or by a hash of the body if there is no usable id. The keys are kept
    in streaming state, so a duplicate request keeps its first response. A micro-batch's responses are committed
    atomically with its epoch id, so replays are idempotent even if another model has been promoted since.
    """

    def __init__(
        self, workspace: Workspace, problems: Sequence[Problem], capture: bool = False
    ):
        self.workspace = workspace
        self.registry = ModelRegistry(workspace)
        self.capture = capture
        self.problems = {problem.name: problem for problem in problems}
        self.folder = workspace.folder / "streams" / "serving"
        tables = VersionedTable(self.folder / "responses"), VersionedTable(
            self.folder / "quarantine"
        )
        self.responses, self.quarantine = (
            IncrementalAggregateTable(table, lambda df: df.hint("rebalance"))
            for table in tables
        )
        self._loaded: dict[str, StoredModel] = {}

    def checked(self, requests_df: DataFrame) -> DataFrame:
        """Route each request to its ``problem``, parse and validate it against that problem's columns, and deduplicate."""
        route_cases = " ".join(
            f"when phase_id = {literal(problem.phase_id)} and prob_id = {literal(problem.prob_id)} "
            f"then struct({literal(name)} as problem, {literal_array(problem.features.names)} as inputs)"
            for name, problem in self.problems.items()
        )
        routed_df = requests_df.selectExpr(
            "*", f"case {route_cases} end as route"
        ).select(*requests_df.columns, "route.*")
        status = F.when(F.col("problem").isNull(), UNKNOWN_PROBLEM).otherwise(
            F.col("status")
        )
        parsed_df = (
            requests.parse_requests_by(routed_df, "inputs")
            .withColumn("status", status)
            .drop("inputs")
        )
        has_usable_id = (F.col("status") == requests.OK) & (F.trim("request_id") != "")
        dedup_key = F.when(
            has_usable_id, F.concat(F.lit("id "), "request_id")
        ).otherwise(F.sha2("body", 256))
        keyed_df = requests.without_accepted_bodies(
            parsed_df.withColumn("key", dedup_key)
        )
        return keyed_df.dropDuplicates(["phase_id", "prob_id", "key"])

    def _model(self, problem: Problem) -> StoredModel:
        """Return the problem's promoted model. It is cached, and reloaded only when a different model is promoted."""
        promoted_model = self.registry.promoted(problem)
        cached_model = self._loaded.get(problem.name)
        if (
            cached_model is None
            or cached_model.folder.path != promoted_model.folder.path
        ):
            self._loaded[problem.name] = promoted_model
        return self._loaded[problem.name]

    def _respond(self, valid_df: DataFrame, problem_name: str) -> DataFrame:
        problem = self.problems[problem_name]
        valid_df = valid_df.where(F.col("problem") == problem_name)
        stored_model = self._model(problem)
        request_cols = ["problem", "key", "request_id"]
        if self.capture:
            encode = partial(
                stored_model.dictionary.encode, columns=problem.features.categories
            )
            RequestRecorder(
                get_capture_location(self.workspace.folder, problem),
                problem.features,
                encode,
            ).record(valid_df)
        predictions_df = answer_rows(
            stored_model.model,
            requests.decode_rows(valid_df, problem.features, request_cols),
            request_cols,
        )
        # Each request arrived as a single record, so its collected predictions also fit in one.
        sorted_predictions = F.sort_array(
            F.collect_list(F.struct("row_pos", "score", "predicted"))
        ).alias("answers")
        return (
            predictions_df.groupBy("request_no", *request_cols)
            .agg(sorted_predictions)
            .selectExpr(
                *["problem", "request_no", "request_id"],
                f"{literal(stored_model.name)} as model_name",
                f"{stored_model.version} as model_version",
                "if(answers[0].score is null, null, answers.score) as scores",
                "if(answers[0].score is null, answers.predicted, null) as classes",
            )
        )

    def answer(self, micro_batch_df: DataFrame, epoch_id: int) -> None:
        """Score a micro-batch of requests from ``checked``, store the responses, and quarantine invalid requests."""
        with cached(micro_batch_df) as parsed_df:
            spark = parsed_df.sparkSession
            valid_df = requests.accepted(parsed_df)
            self.quarantine.add(requests.rejected(parsed_df).drop("key"), epoch_id)
            problem_names = [
                name
                for [name] in collect_bounded(
                    valid_df.select("problem").distinct(), "problems"
                )
            ]
            response_dfs = map_concurrently(
                spark, partial(self._respond, valid_df), problem_names
            )
            self.responses.add(
                union_all(
                    [
                        spark.createDataFrame([], _RESPONSE_SCHEMA).limit(0),
                        *response_dfs,
                    ]
                ),
                epoch_id,
            )

    def answered_rows(self) -> DataFrame:
        """Explode the stored responses into one row per prediction.

        Each row has either a ``score`` (a regression value or the greater label's probability) or a ``predicted`` label.
        """
        exploded_df = self.responses.table.read().selectExpr(
            "*",
            "posexplode(arrays_zip(nvl(scores, array()), nvl(classes, array()))) as (row_pos, answer)",
        )
        prediction_exprs = "answer.`0` as score", "answer.`1` as predicted"
        return exploded_df.selectExpr(
            "problem", "request_id", "row_pos", "model_version", *prediction_exprs
        )


def stream_serve_problems(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    capture: bool = False,
    follow: bool = False,
    poll_seconds: int = POLL_SECONDS,
) -> DataFrame:
    """Score the ``problem_requests`` stream for all configured problems, picking up newly promoted models while running.

    A model is created first for any problem that has none. ``capture`` also writes requests to each problem's capture stores.
    """
    inputs = InputReader(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    problems = inputs.problems()
    projects = (
        Project(
            spark, data_dir, workspace.folder.path, problem.phase_id, problem.prob_id
        )
        for problem in problems
    )
    map_concurrently(spark, model_in_use, projects)
    service = ScoringService(workspace, problems, capture)
    stream_df = service.checked(read_stream(inputs, "problem_requests"))
    TriggerPolicy(follow, poll_seconds).run(
        stream_df, service.folder, service.answer, fills=service.responses.table
    )
    return service.answered_rows()
