"""Batch jobs over stored scoring requests. Redeliveries are deduplicated, and malformed bodies never fail a job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloop.domain import (
    BINARY_PROBLEM,
    FLOW_FEATURES,
    MULTICLASS_PROBLEM,
    SERVED_PHASE,
)
from tabloop.functions.envelopes import fingerprint
from tabloop.ml.registry import StoredModel
from tabloop.ml.serving import RequestScorer, response_body, score_rows
from tabloop.ml.training import Trainer
from tabloop.ml.tree_params import FOREST, resolve_family_params
from tabloop.operators import requests
from tabloop.operators.frames import checkpoint
from tabloop.operators.joins import with_group_aggregates
from tabloop.plans.project import Project
from tabloop.problems import Features
from tabloop.session import map_concurrently
from tabloop.sources.inputs import InputReader
from tabloop.sources.outputs import VersionedTable, Workspace


def _load_parsed_requests(
    spark: SparkSession, data_dir: str, features: Features = FLOW_FEATURES
) -> DataFrame:
    """Load the deduplicated requests with their validation status and parsed envelope."""
    return requests.parse_requests(
        requests.delivered_once(InputReader(spark, data_dir).table("requests")),
        features,
    )


def load_serving_models(
    data_dir: str,
    workspace: Workspace,
    model_names: dict[str, str | None] | None = None,
) -> dict[str, StoredModel]:
    """Load the model for each served problem, using ``model_names`` if set and the promoted model otherwise.

    If a problem needs a promoted model and has none, a baseline random forest is trained and promoted first.
    """

    def load_model(prob_id: str) -> StoredModel:
        project = Project(
            workspace.spark, data_dir, workspace.folder.path, SERVED_PHASE, prob_id
        )
        problem = project.problem
        registry = project.registry
        if model_name := (model_names or {}).get(prob_id):
            return registry.resolve(model_name, problem)
        if registry.promoted(problem) is None:
            registry.promote(
                problem,
                Trainer(registry, project.training_set()).on_holdout(
                    resolve_family_params(FOREST)
                ),
            )
        return registry.promoted(problem)

    prob_ids = (BINARY_PROBLEM, MULTICLASS_PROBLEM)
    return dict(zip(prob_ids, map_concurrently(workspace.spark, load_model, prob_ids)))


def validate_requests(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return each request's validation status and write rejected requests, with their bodies, to ``quarantine``."""
    n_rows = F.when(F.col("status") == requests.OK, F.size("rows"))
    parsed_df = requests.without_accepted_bodies(_load_parsed_requests(spark, data_dir))
    status_df = checkpoint(parsed_df.withColumn("n_rows", n_rows).drop("rows", "slots"))
    Workspace(spark, work_dir).table("quarantine").replace(
        requests.rejected(status_df).drop("n_rows")
    )
    return status_df.select("request_no", "prob_id", "status", "request_id", "n_rows")


def decode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all valid requests into typed feature rows, regardless of each request's column order."""
    return requests.decode_rows(
        requests.accepted(_load_parsed_requests(spark, data_dir)),
        FLOW_FEATURES,
        ["prob_id", "request_id"],
    )


def encode_requests(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    table: str = "train_multi",
    size: int = requests.ROWS_PER_REQUEST,
) -> DataFrame:
    """Serialize a flow table into request bodies, which are also written as JSON Lines."""
    requests_df = checkpoint(
        requests.pack_requests(
            InputReader(spark, data_dir, spread=True).table(table),
            FLOW_FEATURES,
            size=size,
        )
    )
    Workspace(spark, work_dir).table(f"payloads/{table}", "text").replace(
        requests_df.select("body")
    )
    return requests_df


def batch_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid request's content fingerprint, with the count and first request number per fingerprint."""
    valid_df = requests.accepted(_load_parsed_requests(spark, data_dir))
    fingerprints_df = checkpoint(
        valid_df.select("request_no", fingerprint(FLOW_FEATURES).alias("fingerprint"))
    )
    duplicate_aggs = [
        F.count("*").alias("n_same"),
        F.min("request_no").alias("first_request_no"),
    ]
    return with_group_aggregates(fingerprints_df, ["fingerprint"], *duplicate_aggs)


def score_requests(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Score the rows of each valid request with its problem's model and write them to ``predictions``."""
    workspace = Workspace(spark, work_dir)
    models = {
        prob_id: stored_model.model
        for prob_id, stored_model in load_serving_models(data_dir, workspace).items()
    }
    return workspace.table("predictions").store(
        score_rows(decode_requests(spark, data_dir), models)
    )


def score_problem_requests(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    phase: str,
    prob: str,
    model: str | None = None,
) -> DataFrame:
    """Score one problem's requests with the named or promoted model. Supports any feature schema."""
    project = Project(spark, data_dir, work_dir, phase, prob)
    registry = project.registry
    problem = project.problem
    stored_model = (
        registry.resolve(model, problem) if model else registry.promoted(problem)
    )
    if stored_model is None:
        raise LookupError(f"{problem.name} has no model in use; train one first")
    features = stored_model.signature.features
    valid_df = requests.accepted(
        _load_parsed_requests(spark, data_dir, features)
    ).where(F.col("prob_id") == prob)
    scored_df = stored_model.model.score(
        requests.decode_rows(valid_df, features, ["request_id"])
    )
    return project.table("problem_predictions").store(scored_df.drop(*features.names))


def _write_responses(
    data_dir: str, scorer: RequestScorer, output_table: VersionedTable
) -> DataFrame:
    """Return one response per valid request and write the bodies to ``output_table`` as JSON Lines."""
    valid_df = requests.accepted(
        _load_parsed_requests(output_table.folder.spark, data_dir)
    )
    responses_df = checkpoint(scorer.respond(valid_df).drop("received_at"))
    output_table.replace(responses_df.select(response_body().alias("body")))
    return responses_df


def answer_requests(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    binary_model: str | None = None,
    multiclass_model: str | None = None,
    detect_drift: bool = True,
) -> DataFrame:
    """Replay the stored requests, returning predictions in row order and a drift flag for each.

    Responses are also written as JSON Lines. Models are given as ``name`` or ``name@version`` and default
    to the promoted ones, so a candidate can be tested on real requests before it is promoted.
    """
    workspace = Workspace(spark, work_dir)
    stored_models = load_serving_models(
        data_dir,
        workspace,
        {BINARY_PROBLEM: binary_model, MULTICLASS_PROBLEM: multiclass_model},
    )
    scorer = RequestScorer(
        {
            prob_id: stored_model.model
            for prob_id, stored_model in stored_models.items()
        },
        detect_drift,
    )
    return _write_responses(data_dir, scorer, workspace.table("responses", "text"))


def constant_responses(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    detect_drift: bool = True,
) -> DataFrame:
    """Return constant baseline responses that need no model, and write them as JSON Lines."""
    output_table = Workspace(spark, work_dir).table("constant_responses", "text")
    return _write_responses(
        data_dir, RequestScorer(detect_drift=detect_drift), output_table
    )
