"""Tests for the request jobs. All request bodies, including the malformed ones, are synthetic."""

import json
import math
import random
from collections import defaultdict

import pytest

from tabloop.catalog import get_duckdb_sql
from tabloop.domain import FLOW_FEATURES
from tabloop.plans import requests as jobs
from tabloop.problems import Features
from tabloop.sources.outputs import Workspace
from tests.support import frame, collect_sorted_tuples

TWO_FEATURES = Features.of(["x"], ["c"])
VALID_BODY = '{"id": "a", "rows": [["t", 1]], "columns": ["c", "x"]}'
BODIES_BY_STATUS = {
    "ok": [
        VALID_BODY,
        f" \n{VALID_BODY}\t",
        '{"columns": ["x", 5, null, "c", "X"], "extra": {"id": 1}, "rows": [[{}, [], null, true, 0]], "id": ""}',
    ],
    "bad_json": [
        *(
            None,
            "",
            "null",
            "7",
            '"text"',
            "id=7",
            f"[{VALID_BODY}]",
            VALID_BODY[:-1],
            VALID_BODY.replace('"', "'"),
        ),
        *(
            VALID_BODY + suffix
            for suffix in (" x", "}", "]", ", {}", VALID_BODY, ', {"_checksum": "0"}]')
        ),
        VALID_BODY.replace("1]", "01]"),
        VALID_BODY.replace("1]", "1,]"),
    ],
    "bad_fields": [
        "{}",
        VALID_BODY.replace('"a"', "123"),
        VALID_BODY.replace('"a"', "null"),
        VALID_BODY.replace('"id"', '"ID"'),
        VALID_BODY.replace('[["t", 1]]', '"[[1, 1]]"'),
        VALID_BODY.replace('["c", "x"]', '{"c": "x"}'),
    ],
    "bad_columns": [
        VALID_BODY.replace('"x"]', '"X"]'),
        VALID_BODY.replace('"x"]', '"x", "x"]'),
        '{"id": "", "rows": [], "columns": []}',
    ],
    "no_rows": [VALID_BODY.replace('[["t", 1]]', "[]")],
    "ragged": [
        VALID_BODY.replace('["t", 1]', rows)
        for rows in ('["t"]', '["t", 1], 5, ["t", 1]', "null", '{"c": 1, "x": 1}')
    ],
}


def make_body_with_rows(rows, columns='["c", "x"]'):
    return f'{{"id": "a", "rows": {rows}, "columns": {columns}}}'


def expected_status(body):
    try:
        payload = json.loads(body)
    except ValueError:
        return "bad_json"
    if not isinstance(payload, dict):
        return "bad_json"
    if [type(payload.get(name)) for name in ("id", "rows", "columns")] != [
        str,
        list,
        list,
    ]:
        return "bad_fields"
    if any(payload["columns"].count(name) != 1 for name in TWO_FEATURES.names):
        return "bad_columns"
    row_validity = [
        isinstance(row, list) and len(row) == len(payload["columns"])
        for row in payload["rows"]
    ]
    return "no_rows" if not row_validity else "ok" if all(row_validity) else "ragged"


def test_optimized_plan_parses_json_body_once(spark, tiny_dir):
    plan = (
        jobs.decode_requests(spark, tiny_dir)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert sum("from_json" in line for line in plan.splitlines()) == 1


def test_fingerprint_job_groups_requests_by_content(spark, data_dir, duck):
    contents = defaultdict(list)
    for row in (
        duck.sql(get_duckdb_sql(jobs.decode_requests))
        .order("request_no, row_pos")
        .fetchall()
    ):
        contents[row[0]].append(row[4:])
    duplicate_groups = {
        request_no: [other for other in contents if contents[other] == rows]
        for request_no, rows in contents.items()
    }
    actual = collect_sorted_tuples(
        jobs.batch_fingerprint(spark, data_dir),
        "request_no",
        "n_same",
        "first_request_no",
    )
    assert actual == [
        (request_no, len(group), min(group))
        for request_no, group in duplicate_groups.items()
    ]


def test_encoded_requests_round_trip_to_source_rows(spark, odd_dir, odd_duck, work_dir):
    source_rows = odd_duck.sql(
        f"SELECT row_id, {', '.join(FLOW_FEATURES.names)} FROM train_multi ORDER BY row_id"
    ).fetchall()
    encoded = collect_sorted_tuples(
        jobs.encode_requests(spark, odd_dir, work_dir, size=70)
    )
    assert len(encoded) == math.ceil(len(source_rows) / 70)
    for index, first_row_id, last_row_id, n_rows, body in encoded:
        batch = source_rows[70 * index : 70 * (index + 1)]
        expected_rows = [
            [
                None if isinstance(x, float) and not math.isfinite(x) else x
                for x in row[1:]
            ]
            for row in batch
        ]
        assert (first_row_id, last_row_id, n_rows) == (
            batch[0][0],
            batch[-1][0],
            len(batch),
        )
        assert json.loads(body) == {
            "id": str(index),
            "rows": expected_rows,
            "columns": list(FLOW_FEATURES.names),
        }
    written_df = Workspace(spark, work_dir).table("payloads/train_multi", "text").read()
    assert {row.body for row in written_df.collect()} == {row[-1] for row in encoded}


def test_rejected_requests_are_quarantined_with_their_bodies(
    spark, odd_dir, odd_duck, work_dir
):
    rejected = collect_sorted_tuples(
        jobs.validate_requests(spark, odd_dir, work_dir).where("status != 'ok'"),
        "request_no",
        "status",
    )
    bodies = dict(odd_duck.sql("SELECT request_no, body FROM requests").fetchall())
    quarantine_df = Workspace(spark, work_dir).table("quarantine").read()
    assert collect_sorted_tuples(quarantine_df, "request_no", "status", "body") == [
        (*row, bodies[row[0]]) for row in rejected
    ]


def test_responses_are_written_as_json_and_drift_detection_can_be_disabled(
    spark, data_dir, work_dir
):
    responses = jobs.constant_responses(
        spark, data_dir, work_dir, detect_drift=False
    ).collect()
    written_rows = (
        Workspace(spark, work_dir).table("constant_responses", "text").read().collect()
    )
    expected = [
        {"id": row.request_id, "predictions": row.scores or row.classes, "drift": 0}
        for row in responses
    ]
    assert sorted((json.loads(row.body) for row in written_rows), key=str) == sorted(
        expected, key=str
    )
