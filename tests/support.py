"""Helpers for building inputs and comparing results."""

import json
import math
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabloop.domain import FLOW_FEATURES
from tabloop.session import build_session


def start_session():
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        ),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def frame(spark, rows, schema):
    """Create a small DataFrame via Arrow so that reading it needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)


def collect_sorted_tuples(df: DataFrame, *columns):
    """Collect the rows as sorted tuples, with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


@contextmanager
def setting(spark, name, value):
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        (
            spark.conf.unset(name)
            if previous_value is None
            else spark.conf.set(name, previous_value)
        )


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def _sort_key(row):
    def normalize(value):
        return value.timestamp() if isinstance(value, datetime) else value

    doubles = [value + 0.0 for value in row if isinstance(value, float)]
    exact_keys = [
        "" if isinstance(value, float | list) else repr(normalize(value))
        for value in row
    ]
    return exact_keys, [f"{value:.6e}" for value in doubles], doubles


def _is_close(left, right):
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def assert_same_rows(actual: pa.Table, expected: pa.Table):
    """Assert equal columns and rows, ignoring row order and comparing doubles to nine significant digits."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    row_iters = [
        zip(*(table[name].to_pylist() for name in actual.column_names))
        for table in (actual, expected)
    ]
    for left, right in zip(*(sorted(rows, key=_sort_key) for rows in row_iters)):
        assert _is_close(left, right), {
            n: (a, b) for n, a, b in zip(actual.column_names, left, right) if a != b
        }


def assert_matches_sql(result_df: DataFrame, connection, sql):
    assert_same_rows(result_df.toArrow(), connection.sql(sql).to_arrow_table())


def pairwise_auc(is_positive, scores):
    """Compute ROC AUC by comparing every positive-negative pair."""
    is_positive = np.asarray(is_positive, dtype=bool)
    scores = np.asarray(scores)
    score_diffs = scores[is_positive][:, None] - scores[~is_positive]
    return ((score_diffs > 0) + (score_diffs == 0) / 2).mean()


def assert_stratified_holdout(pdf: pd.DataFrame):
    """Assert that ``split`` holds out 20% of the rows, rounded up, stratified by label to within one row."""
    is_test = pdf.split == "test"
    assert set(pdf.split) == {"train", "test"}
    assert is_test.sum() == math.ceil(len(pdf) / 5)
    per_label = is_test.groupby(pdf.label)
    assert ((per_label.sum() - per_label.size() * is_test.mean()).abs() < 1).all()


def assert_balanced_folds(pdf: pd.DataFrame, n_folds=5):
    """Assert that ``fold`` sizes differ by at most one, overall and per label."""
    sizes = pd.crosstab(pdf.label, pdf.fold).reindex(
        columns=range(n_folds), fill_value=0
    )
    assert sizes.to_numpy().sum() == len(pdf)
    assert np.ptp(sizes.to_numpy(), axis=1).max() <= 1
    assert np.ptp(sizes.sum().to_numpy()) <= 1


def make_flow(**overrides):
    """Return default flow features with the given overrides applied."""
    return (
        dict.fromkeys(FLOW_FEATURES.names, 1.0)
        | {"feature2": "tlk", "feature3": "-", "feature4": "IDL"}
        | overrides
    )


def make_request_body(request_id, flows, columns=FLOW_FEATURES.names):
    rows = [[flow.get(name) for name in columns] for flow in flows]
    return json.dumps({"id": request_id, "rows": rows, "columns": list(columns)})


def count_parquet_rows(*path_parts):
    """Count the rows in all Parquet files under a directory, including files no table references any more."""
    return sum(
        pq.read_metadata(path).num_rows for path in Path(*path_parts).rglob("*.parquet")
    )
