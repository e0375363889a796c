import math
import random
import re
import string
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tabloop.llm import lexical_search
from tabloop.llm.interval_search import RangeMaxTable, IndexSegment
from tabloop.llm.lexical_search import TERM_PATTERN, build_index, search
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_docs_df,
    with_conflicting_columns,
    words,
)
from tests.support import frame, collect_sorted_tuples

ITEMS_SCHEMA = "item_id long, text string"
ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize(text):
    return re.findall(TERM_PATTERN, (text or "").translate(ASCII_LOWERCASE_MAP))


def brute_force_top_k(docs, items, k):
    doc_term_freqs = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in docs if tokenize(text)
    ]
    n_docs = len(doc_term_freqs)
    n_terms = sum(term_freqs.total() for _, term_freqs in doc_term_freqs)
    doc_freqs = Counter(term for _, term_freqs in doc_term_freqs for term in term_freqs)
    for item_id, text in items:
        idf_weights = [
            (term, int(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1))))
            for term in tokenize(text)
        ]
        scores = []
        for doc_id, term_freqs in doc_term_freqs:
            length_norm = 75 + 25 * term_freqs.total() * n_docs // n_terms
            score = sum(
                idf
                * (
                    10**9
                    * term_freqs[term]
                    // (1000 * term_freqs[term] + 12 * length_norm)
                )
                for term, idf in idf_weights
            )
            scores += [(doc_id, score)] * (score > 0)
        scores.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        yield from ((item_id, rank, *hit) for rank, hit in enumerate(scores[:k], 1))


@given(
    st.lists(
        st.lists(st.integers(0, 9), min_size=1, max_size=20), min_size=1, max_size=5
    )
)
def test_range_max_table_returns_maximum_of_every_range_in_each_list(lists):
    lists.sort(key=len, reverse=True)
    values = np.concatenate(lists)
    sizes = np.array(list(map(len, lists)))
    list_ids = np.arange(len(lists)).repeat(sizes)
    ranges = [
        (a, b + 1)
        for b in range(len(values))
        for a in range(b + 1)
        if list_ids[a] == list_ids[b]
    ]
    assert RangeMaxTable(values, sizes).between(*np.array(ranges).T).tolist() == [
        values[a:b].max() for a, b in ranges
    ]


@pytest.mark.parametrize("highest_impact", [1, 10**6])
def test_top_k_prunes_most_documents_even_with_tied_impacts(highest_impact):
    rng = np.random.default_rng(0)
    term_probabilities = np.array([[1.0], [0.3], [0.01]])
    impacts = rng.integers(1, highest_impact + 1, (3, 20_000)) * (
        rng.random((3, 20_000)) < term_probabilities
    )
    segment = IndexSegment(
        np.count_nonzero(impacts, axis=1), impacts.nonzero()[1], impacts[impacts > 0]
    )
    weights = np.array([10, 1200, 4600])
    _, _, doc_indices = segment.top(
        np.zeros(3, int), np.arange(3), weights, np.ones(1, int), 10
    )
    assert sorted(doc_indices) == sorted(
        np.argsort(-weights @ impacts, kind="stable")[:10]
    )
    assert segment.n_scored < 1_000


@pytest.mark.parametrize("is_shuffled", [False, True])
def test_search_on_persisted_index_matches_brute_force(
    spark, request, monkeypatch, tmp_path, is_shuffled
):
    if is_shuffled:
        request.getfixturevalue("no_broadcasts")
        monkeypatch.setattr(lexical_search, "POSTINGS_AT_ONCE", 50)
    rng = random.Random(21)
    vocabulary = words(rng, 400)

    def make_text(length):
        tokens = rng.choices(vocabulary, [1 / (n + 1) for n in range(400)], k=length)
        return rng.choice([" ", ", ", "_"]).join(tokens).title()

    texts = (
        [make_text(rng.randint(1, 80)) for _ in range(800)]
        + [make_text(30)] * 400
        + [make_text(50_000)]
    )
    docs = list(zip(rng.sample(range(5_000), len(texts)), texts))
    items = list(
        enumerate([texts[900], *(make_text(rng.randint(1, 12)) for _ in range(25))])
    )
    build_index(
        frame(spark, docs, DOCS_SCHEMA).repartition(3), segment_bytes=12_000
    ).write.parquet(str(tmp_path / "index"))
    hits_df = search(
        spark.read.parquet(str(tmp_path / "index")),
        frame(spark, items, ITEMS_SCHEMA),
        7,
        queries_per_block=10,
    )
    assert collect_sorted_tuples(hits_df) == list(brute_force_top_k(docs, items, 7))


def test_search_on_incrementally_appended_index_matches_brute_force(spark, tmp_path):
    rng = random.Random(23)
    index_path = str(tmp_path / "index")
    vocabulary = words(rng, 60)
    docs = [(n, " ".join(rng.choices(vocabulary, k=1 + n // 4))) for n in range(200)]
    items = [(n, " ".join(rng.sample(vocabulary, 3))) for n in range(8)]
    for batch in (docs[:120], docs[120:], docs[120:]):
        build_index(frame(spark, batch, DOCS_SCHEMA)).write.mode("append").parquet(
            index_path
        )
    hits_df = search(
        spark.read.parquet(index_path), frame(spark, items, ITEMS_SCHEMA), 5
    )
    assert collect_sorted_tuples(hits_df) == list(
        brute_force_top_k(docs + docs[120:], items, 5)
    )


def test_handles_edge_case_rows(spark):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "X y"),
        (20, "x-Y"),
        (20, "x-Y"),
        (21, "É é"),
    ]
    items = [(None, "x x y"), *enumerate(EDGE_CASE_TEXTS), (30, "É"), (31, "unheard")]
    index_df = build_index(
        with_conflicting_columns(frame(spark, docs, DOCS_SCHEMA), "term", "segment")
    )
    hits_df = search(
        index_df,
        with_conflicting_columns(
            frame(spark, items + items[:1], ITEMS_SCHEMA), "query", "score"
        ),
    )
    assert collect_sorted_tuples(hits_df) == list(brute_force_top_k(docs, items, 20))
    assert [
        doc_id
        for item_id, _, doc_id, _ in collect_sorted_tuples(hits_df)
        if item_id is None
    ] == [20, 20, None, 3]


def test_zero_idf_term_and_empty_inputs_return_no_hits(spark):
    docs_df = make_docs_df(spark, ["common"] * 600)
    items_df = frame(spark, [(0, "common")], ITEMS_SCHEMA)
    for corpus_df, queries_df in [
        (docs_df, items_df),
        (docs_df.limit(0), items_df),
        (docs_df, items_df.limit(0)),
    ]:
        assert search(build_index(corpus_df), queries_df).collect() == []
