"""Synthetic text generators and brute-force reference implementations for the corpus operator tests."""

import random
import string
from itertools import combinations

from pyspark.sql import functions as F

from tests.support import frame

DOCS_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "\x00",
    "\U0001f600 ́",
    "İ ß ǅ",
    "a\r\nb\x1cc d e",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """row key node cell component count first last id hash length part rank start stripe version
    positions block lane run best shingles words family odd.name`1""".split()


def make_docs_df(spark, texts):
    return frame(spark, list(enumerate(texts)), DOCS_SCHEMA)


def with_conflicting_columns(df, *extra_columns):
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in (*CONFLICTING_COLUMNS, *extra_columns)
            if name not in df.columns
        }
    )


def assert_extra_columns_preserved(result_df, input_df):
    """Assert that the conflicting columns set to "extra" in ``input_df`` are unchanged in ``result_df``."""
    extra_columns = {
        name for name, value in input_df.first().asDict().items() if value == "extra"
    } & set(CONFLICTING_COLUMNS)
    assert extra_columns and all(
        row[name] == "extra" for row in result_df.collect() for name in extra_columns
    )


def words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        for _ in range(count)
    ]


def apply_random_edits(
    rng: random.Random, original: list[str], n_edits: int
) -> list[str]:
    edited = list(original)
    for index, word in zip(
        rng.sample(range(len(edited)), n_edits), words(rng, n_edits)
    ):
        edited[index] = word
    return edited


def shingles(tokens, width):
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, 1))
        if tokens
    }


def brute_force_components(nodes, has_edge):
    """Map each node to the smallest node in its connected component, testing every pair for an edge."""
    labels = {node: node for node in nodes}
    edges = [pair for pair in combinations(nodes, 2) if has_edge(*pair)]
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
