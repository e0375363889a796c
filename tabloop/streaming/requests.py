"""Streaming jobs that score and capture incoming requests."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloop.domain import BATCH_KEYS, BINARY_PROBLEM, FLOW_FEATURES, MULTICLASS_PROBLEM
from tabloop.functions.columns import to_utc_date
from tabloop.ml.registry import StoredModel
from tabloop.ml.serving import RequestScorer, with_integer_codes
from tabloop.operators import requests
from tabloop.operators.dictionary import CategoryDictionary
from tabloop.operators.frames import cached, union_with_tag
from tabloop.plans.encoding import encode_served, build_served_dictionary
from tabloop.plans.requests import load_serving_models
from tabloop.sources.capture_store import RequestRecorder
from tabloop.sources.files import Location
from tabloop.sources.inputs import InputReader
from tabloop.sources.outputs import Workspace
from tabloop.streaming.runner import POLL_SECONDS, TriggerPolicy, read_stream
from tabloop.streaming.sinks import DeduplicatingParquetSink


def _build_encoder(
    inputs: InputReader, models: dict[str, StoredModel]
) -> Callable[[DataFrame], DataFrame]:
    """Build a category encoder from the models' saved dictionaries, or from the training tables if there are no models."""
    saved_dfs = {
        prob_id: stored_model.dictionary.table
        for prob_id, stored_model in models.items()
    }
    dictionary = (
        CategoryDictionary.stored(union_with_tag(saved_dfs, "problem"), ["problem"])
        if saved_dfs
        else build_served_dictionary(inputs)
    )
    return partial(encode_served, dictionary=dictionary)


def _parse_unique_requests(requests_df: DataFrame) -> DataFrame:
    return requests.without_accepted_bodies(
        requests.parse_requests(requests.delivered_once(requests_df), FLOW_FEATURES)
    )


def _with_received_date(df: DataFrame) -> DataFrame:
    return df.withColumn("received_on", to_utc_date(F.col("received_at")))


def _create_daily_sink(
    folder: Location, template_df: DataFrame
) -> DeduplicatingParquetSink:
    return DeduplicatingParquetSink(
        folder, _with_received_date(template_df).schema, "request_no", ["received_on"]
    )


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    binary_model: str | None = None,
    multiclass_model: str | None = None,
    constant: bool = False,
    detect_drift: bool = True,
    capture: bool = False,
    encoded: bool = False,
    follow: bool = False,
    poll_seconds: int = POLL_SECONDS,
) -> DataFrame:
    """Store exactly one response per valid request, with predictions in row order and a drift flag.

    Models are given as ``name`` or ``name@version`` and default to the active ones. They are loaded
    before the stream starts; ``constant`` mode needs none. With ``encoded``, categories arrive as
    dictionary codes. Invalid requests are quarantined.
    """
    inputs = InputReader(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    folder = workspace.folder / "streams" / "scoring"
    model_names = {BINARY_PROBLEM: binary_model, MULTICLASS_PROBLEM: multiclass_model}
    models = {} if constant else load_serving_models(data_dir, workspace, model_names)
    scorer = RequestScorer(
        {prob_id: entry.model for prob_id, entry in models.items()} or None,
        detect_drift,
        encoded,
    )
    recorder = None
    if capture:
        recorder = RequestRecorder(
            workspace.folder,
            FLOW_FEATURES,
            with_integer_codes if encoded else _build_encoder(inputs, models),
        )

    stream_df = read_stream(inputs, "requests")
    template_df = _parse_unique_requests(spark.createDataFrame([], stream_df.schema))
    response_sink = _create_daily_sink(
        folder / "responses", RequestScorer().respond(requests.accepted(template_df))
    )
    quarantine_sink = _create_daily_sink(
        folder / "quarantine", requests.rejected(template_df)
    )

    def score_requests(micro_batch_df: DataFrame, epoch_id: int) -> None:
        with cached(_parse_unique_requests(micro_batch_df)) as parsed_df:
            quarantine_sink.add(_with_received_date(requests.rejected(parsed_df)))
            if recorder:
                recorder.record(requests.accepted(parsed_df))
            with cached(
                _with_received_date(scorer.respond(requests.accepted(parsed_df)))
            ) as responses_df:
                response_sink.add(responses_df)

    TriggerPolicy(follow, poll_seconds).run(stream_df, folder, score_requests)
    return response_sink.read().drop("received_at", "received_on")


def stream_capture_requests(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    follow: bool = False,
    poll_seconds: int = POLL_SECONDS,
) -> DataFrame:
    """Capture every valid request in raw and encoded form. The latest request for an id fully replaces earlier ones."""
    inputs = InputReader(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    folder = workspace.folder / "streams" / "capture"
    recorder = RequestRecorder(
        workspace.folder, FLOW_FEATURES, _build_encoder(inputs, {})
    )

    def capture_requests(micro_batch_df: DataFrame, epoch_id: int) -> None:
        recorder.record(requests.accepted(_parse_unique_requests(micro_batch_df)))

    TriggerPolicy(follow, poll_seconds).run(
        read_stream(inputs, "requests"),
        folder,
        capture_requests,
        fills=recorder.encoded.table,
    )
    encoded_df = recorder.encoded.read()
    return encoded_df.selectExpr(
        "request_no",
        "int(row_pos) as row_pos",
        *BATCH_KEYS,
        "captured_version",
        *FLOW_FEATURES.categories,
    )
