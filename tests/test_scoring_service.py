"""Tests for serving multiple problems from one stream. All tables and requests are synthetic."""

import json
from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException

from tabloop.ml.registry import ModelRegistry
from tabloop.ml.signature import ModelSignature
from tabloop.ml.tree_params import TreeParams
from tabloop.ml.trees import fit_trees
from tabloop.operators.dictionary import CategoryDictionary
from tabloop.sources.inputs import CONFIG_COLUMNS, InputReader
from tabloop.sources.outputs import Workspace
from tabloop.streaming.runner import STREAM_SCHEMAS, TriggerPolicy, read_stream
from tabloop.streaming.serving import ScoringService, stream_serve_problems
from tests.support import frame, make_request_body, collect_sorted_tuples

FEATURE_CONFIGS = {
    "price": {
        "numeric_columns": ["x"],
        "category_columns": ["c"],
        "target_column": "y",
        "ml_type": "regression",
    },
    "kind": {
        "numeric_columns": [],
        "category_columns": ["c"],
        "target_column": "k",
        "ml_type": "classification",
    },
}
EXACT_FIT_PARAMS = TreeParams(
    n_trees=1,
    patience=None,
    learning_rate=1.0,
    l2_penalty=0.0,
    colsample=1.0,
    max_depth=2,
)


def test_running_stream_loads_promoted_model_and_scores_each_request_exactly_once(
    spark, tmp_path, work_dir, monkeypatch
):
    configs = [
        (name, "phase", name, "unused", json.dumps(feature_config))
        for name, feature_config in FEATURE_CONFIGS.items()
    ]
    schema = ", ".join(f"{name} string" for name in CONFIG_COLUMNS)
    frame(spark, configs, schema).write.parquet(f"{tmp_path}/problem_configs.parquet")
    inputs = InputReader(spark, str(tmp_path))
    workspace = Workspace(spark, work_dir)
    problems = {problem.name: problem for problem in inputs.problems()}
    registry = ModelRegistry(workspace)

    def train_and_register(name, slope=0.0):
        problem = problems[name]
        classes = ("U", "V", "W") if name == "kind" else None
        train_data = [
            (n % 2 * 1.0, "uvw"[n % 3], slope * (n % 2), "UVW"[n % 3])
            for n in range(60)
        ]
        train_data = frame(spark, train_data, "x double, c string, y double, k string")
        signature = ModelSignature.of(
            problem.features,
            problem.target,
            classes,
            CategoryDictionary.fit(train_data, ["c"]),
        )
        model = fit_trees(
            signature.examples(train_data, encoded=False), signature, EXACT_FIT_PARAMS
        )
        return registry.register(problem, name, model, None)

    def append_requests(*requests):
        received_at = datetime(2025, 4, 1, tzinfo=UTC)
        rows = [
            (n, "phase", name, received_at, "v", body)
            for n, (name, body) in enumerate(requests)
        ]
        requests_df = frame(spark, rows, STREAM_SCHEMAS["problem_requests"]).coalesce(1)
        requests_df.write.mode("append").parquet(f"{tmp_path}/problem_requests.parquet")

    def make_requests(request_id):
        rows = [{"x": 1, "c": "w"}, {"x": 0, "c": "u"}]
        return ("price", make_request_body(request_id, rows, ["x", "c"])), (
            "kind",
            make_request_body(request_id, rows, ["c"]),
        )

    price_v1 = train_and_register("price", 10.0)
    price_v2 = train_and_register("price", 20.0)
    registry.promote(problems["price"], price_v1)
    registry.promote(problems["kind"], train_and_register("kind"))
    missing_column_request = "price", make_request_body("b", [{"c": "u"}], ["c"])
    append_requests(
        *make_requests("a"),
        *make_requests("a"),
        missing_column_request,
        ("unheard", make_requests("a")[0][1]),
        ("kind", None),
    )
    service = ScoringService(workspace, list(problems.values()))
    stream_df = service.checked(read_stream(inputs, "problem_requests"))
    query = TriggerPolicy(follow=True, poll_seconds=1).start(
        stream_df, service.folder, service.answer
    )
    try:
        query.processAllAvailable()
        registry.promote(problems["price"], price_v2)
        append_requests(*make_requests("a"), *make_requests("b"))
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()

    append_requests(*make_requests("b"), make_requests("c")[0])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="division by zero"
    ):
        patch.setattr(
            ScoringService,
            "answer",
            lambda *args, original=ScoringService.answer: original(*args) or 1 / 0,
        )
        stream_serve_problems(spark, str(tmp_path), work_dir, capture=True)
    registry.promote(problems["price"], price_v1)
    predictions_df = stream_serve_problems(spark, str(tmp_path), work_dir)

    expected_kinds = [
        ("kind", request_id, pos, 1, None, "WU"[pos])
        for request_id in "ab"
        for pos in (0, 1)
    ]
    expected_prices = [
        (
            "price",
            request_id,
            pos,
            version,
            pytest.approx(10 * version * (1 - pos), abs=1e-6),
            None,
        )
        for request_id, version in {"a": 1, "b": 2, "c": 2}.items()
        for pos in (0, 1)
    ]
    assert collect_sorted_tuples(predictions_df) == expected_kinds + expected_prices
    assert collect_sorted_tuples(service.quarantine.read(), "status") == [
        ("bad_columns",),
        ("bad_json",),
        ("unknown_problem",),
    ]
    assert collect_sorted_tuples(
        InputReader(spark, work_dir).problem_traffic(problems["price"]), "batch_id", "x"
    ) == [("c", 0), ("c", 1)]
