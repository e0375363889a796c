import pytest

from tabloop.functions.columns import feature_vector_hash
from tabloop.operators import duplicates
from tabloop.problems import Features
from tests.support import frame, collect_sorted_tuples

SINGLE_FEATURE = Features.of(categories=["f"])
LABELS = {"a": "XXX", "b": "XXY", "c": "XY", "d": "XXXYZ", None: "X"}


@pytest.fixture
def rows(spark):
    pairs = [(value, label) for value, labels in LABELS.items() for label in labels] + [
        ("a", None)
    ]
    return frame(
        spark,
        [(n, *pair) for n, pair in enumerate(pairs)],
        "row_id long, f string, label string",
    )


def outcome(df):
    return " ".join(
        f"{value}{label}" for value, label in collect_sorted_tuples(df, "f", "label")
    )


@pytest.mark.parametrize(
    ("keep_rank", "expected"),
    [(-1, "aX"), (0, "aX bX dX"), (1, "aX bY cX"), (2, "aX dY")],
)
def test_dedup_by_vote_keeps_ranked_label_unless_tied_with_next(
    rows, keep_rank, expected
):
    assert (
        outcome(duplicates.dedup_by_vote(rows, SINGLE_FEATURE, keep_rank=keep_rank))
        == expected
    )


def test_dedup_by_vote_gives_same_result_above_pivot_limit(rows, monkeypatch):
    pivoted_result = collect_sorted_tuples(
        duplicates.dedup_by_vote(rows, SINGLE_FEATURE)
    )
    monkeypatch.setattr(duplicates, "MAX_PIVOTED_LABELS", 1)
    assert (
        collect_sorted_tuples(duplicates.dedup_by_vote(rows, SINGLE_FEATURE))
        == pivoted_result
    )


def test_drop_conflicts_keeps_duplicates_with_matching_labels(rows):
    assert outcome(duplicates.drop_conflicts(rows, SINGLE_FEATURE)) == "aX aX aX"


def test_keep_majority_rows_breaks_ties_by_smallest_label(rows):
    assert (
        outcome(duplicates.keep_majority_rows(rows, SINGLE_FEATURE))
        == "aX aX aX bX bX cX dX dX dX"
    )


def test_keep_incomplete_includes_rows_with_null_features(rows):
    assert (
        outcome(duplicates.dedup_by_vote(rows, SINGLE_FEATURE, keep_incomplete=True))
        == "NoneX aX bX dX"
    )
    assert (
        outcome(duplicates.drop_conflicts(rows, SINGLE_FEATURE, keep_incomplete=True))
        == "NoneX aX aX aX"
    )


def test_feature_vector_hashes_match_only_for_equal_vectors(spark):
    def count_distinct_hashes(vectors):
        df = frame(spark, vectors, "s string, t string, x double, y double")
        return (
            df.select(feature_vector_hash(Features.of("xy", "st"))).distinct().count()
        )

    assert (
        count_distinct_hashes([("a", "b", 0.0, None), ("a", "b", -0.0, float("nan"))])
        == 1
    )
    string_pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("A", ""),
        ("a ", ""),
    ]
    assert (
        count_distinct_hashes(
            [
                (*strings, *numbers)
                for strings in string_pairs
                for numbers in [(1.0, None), (None, 1.0)]
            ]
        )
        == 12
    )
