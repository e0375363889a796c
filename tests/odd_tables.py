"""Build a small copy of the tables with synthetic edge cases injected wherever their schemas allow."""

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tabloop.domain import FLOW_FEATURES
from tests.support import make_flow, make_request_body

NON_NULLABLE_COLUMNS = {
    "train_multi": {"row_id"},
    "train_binary": {"row_id"},
    "train_external": {"row_id"},
    "train_payments": {"row_id"},
    "requests": {"request_no", "prob_id", "received_at"},
    "captured_rows": {"batch_id", "prob_id", "row_pos", "captured_at"},
    "store_objects": {"object_name", "last_modified", "size_bytes"},
    "model_scores": {"row_id", "model_name"},
    "model_runs": {"run_id", "experiment", "run_status", "started_at"},
    "log_lines": {"line_id", "log_type", "shipped_at", "message"},
}
TABLES_WITH_DUPLICATES = ("requests", "model_scores", "log_lines")
EDGE_CASE_NUMBERS = (None, float("nan"), float("inf"), float("-inf"), -0.0, -2.9)
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "null",
    "other",
    "it's",
    "back\\slash",
    "${path}",
    "é",
    "～",
    "\U0001f600",
)
EDGE_CASE_IDS = ("a/b", "50% +1", "x=y", "_hidden", "été", "0123")


def _inject_edge_cases(row, schema, non_nullable_cols, rng):
    if rng.random() < 0.25:
        field = rng.choice(
            [field for field in schema if field.name not in non_nullable_cols]
        )
        row[field.name] = (
            rng.choice(EDGE_CASE_NUMBERS) if field.type == pa.float64() else None
        )
    if "feature2" in row and rng.random() < 0.1:
        string_cols = [
            field.name
            for field in schema
            if field.name.startswith("feature") and field.type == pa.string()
        ]
        row[rng.choice(string_cols)] = rng.choice(EDGE_CASE_TEXTS)


def _make_edge_case_bodies():
    valid_body = make_request_body(
        "odd",
        [
            make_flow(feature1="2.5", feature5="n/a", feature2=7),
            make_flow(feature4=None),
        ],
    )
    invalid_overrides = [
        {"id": 7},
        {"id": None},
        {"rows": {}},
        {"rows": []},
        {"rows": [5]},
        {"rows": [None]},
    ]
    bodies = [
        json.dumps(json.loads(valid_body) | override) for override in invalid_overrides
    ]
    return [
        valid_body,
        valid_body + " junk",
        valid_body[:-1],
        f"[{valid_body}]",
        "",
        "null",
        make_request_body(" ", [make_flow()]),
        *bodies,
    ]


def write_edge_case_tables(source_dir: str, target_dir: Path) -> str:
    rng = random.Random(7)
    pq.write_table(
        pq.read_table(f"{source_dir}/problem_configs.parquet"),
        target_dir / "problem_configs.parquet",
    )
    for name, non_nullable_cols in NON_NULLABLE_COLUMNS.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        if "feature41" in table.column_names:
            hot_key = {column: rows[0][column] for column in FLOW_FEATURES.names}
            rows = [
                row | hot_key if index % 3 == 0 else row
                for index, row in enumerate(rows)
            ]
        if len(non_nullable_cols) < table.num_columns:
            for row in rows:
                _inject_edge_cases(row, table.schema, non_nullable_cols, rng)
        if name == "captured_rows":
            for index, row in enumerate(rows[:90]):
                prob_id = ("prob-1", "prob-2", "prob-9")[index // 30]
                rows.append(
                    row
                    | {
                        "batch_id": EDGE_CASE_IDS[index % len(EDGE_CASE_IDS)],
                        "prob_id": prob_id,
                        "row_pos": index,
                    }
                )
        if name == "requests":
            rows += [
                rows[0] | {"request_no": 10_000 + n, "body": body}
                for n, body in enumerate(_make_edge_case_bodies())
            ]
        if name in TABLES_WITH_DUPLICATES:
            rows += rng.sample(rows, len(rows) // 5)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
    return str(target_dir)
