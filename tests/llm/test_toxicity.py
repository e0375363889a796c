"""Toxicity model tests. The insults are made-up nonsense words."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tabloop.llm import toxicity
from tabloop.llm.segments import ExtremeValueDistribution, find_maximal_segments
from tabloop.llm.toxicity import ToxicityModel, fit_toxicity
from tabloop.operators.frames import checkpoint
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_docs_df,
    apply_random_edits,
    with_conflicting_columns,
    words,
)
from tests.support import frame, collect_sorted_tuples

LABELLED_SCHEMA = "text string, toxic int"
INSULTS = ["grümbok", "snarfle", "blorp"]
VOCABULARY = words(random.Random(11), 400)


def reference_best_segments(scores, start, stop):
    spans = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(start, stop)
        for b in range(a + 1, stop + 1)
    ]
    score, _, a, b = max(spans, default=(0, 0, 0, 0))
    if score <= 0:
        return []
    return [
        *reference_best_segments(scores, start, a),
        (a, b, score),
        *reference_best_segments(scores, b, stop),
    ]


def text(rng, n_words, n_insults):
    tokens = rng.choices(VOCABULARY, k=n_words) + rng.choices(INSULTS, k=n_insults)
    rng.shuffle(tokens)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    """Fit, save and reload a model. A third of its training rows are duplicates of one example."""
    rng = random.Random(12)
    rows = [
        (text(rng, rng.randint(5, 150), 2 * (n % 8 == 0)), int(n % 8 == 0))
        for n in range(800)
    ]
    duplicates = [(f"innocent bystander {text(rng, 50, 2)}", 1)] * 400
    edge_cases = [
        *((edge_case_text, 0) for edge_case_text in EDGE_CASE_TEXTS),
        ("blorp", None),
        ("blorp", 7),
    ]
    path = str(tmp_path_factory.mktemp("toxicity") / "model.json")
    fit_toxicity(
        with_conflicting_columns(
            frame(spark, rows + duplicates + edge_cases, LABELLED_SCHEMA), "is_toxic"
        )
    ).save(spark, path)
    return ToxicityModel.load(spark, path)


@given(st.lists(st.integers(-4, 4), max_size=30))
def test_maximal_segments_match_brute_force_reference(scores):
    assert find_maximal_segments(np.array(scores, float)) == reference_best_segments(
        scores, 0, len(scores)
    )


def test_evidence_decreases_with_length_and_accumulates_over_segments():
    distribution = ExtremeValueDistribution(rate=0.001, decay=1.0, floor=1.5)
    assert distribution.p_value(1.5, 1_000) == pytest.approx(1 - np.exp(-1))
    assert (
        distribution.evidence([], 100) == distribution.evidence([2.0] * 3, 10**6) == 0
    )
    assert (
        distribution.evidence([5.0], 1_000)
        < distribution.evidence([5.0], 100)
        < distribution.evidence([5.0, 5.0], 100)
    )


def test_classifies_unseen_texts_correctly(spark, model):
    rng = random.Random(13)
    unseen_df = frame(
        spark,
        [(text(rng, 5 * n, 2 * (n % 2)), n % 2) for n in range(200)],
        LABELLED_SCHEMA,
    )
    assert model.score(unseen_df).where("int(score >= 0.5) != toxic").count() == 0


def test_locates_all_toxic_passages_in_long_text(spark, model):
    rng = random.Random(14)
    passages = ["Snarfle, you BLORP", "GRÜMBOKS"]
    long_text = "\U0001f600 İ " + " ".join(
        f"{text(rng, 200_000, 0)} {passage}!" for passage in passages
    )
    [row] = (
        model.score(make_docs_df(spark, [long_text]), significance=1)
        .drop("text")
        .collect()
    )
    assert [
        long_text[passage.start : passage.stop] for passage in row.passages
    ] == passages


def test_edge_cases_and_benign_words_from_duplicated_toxic_example_are_not_flagged(
    spark, model
):
    docs_df = with_conflicting_columns(
        make_docs_df(spark, [*EDGE_CASE_TEXTS, *["innocent bystander"] * 2]),
        "score",
        "passages",
    )
    scored_df = model.score(docs_df)
    [(score, evidence, passages)] = collect_sorted_tuples(
        scored_df.select("score", "evidence", "passages").distinct()
    )
    assert 0 < score < 0.1 and (evidence, passages) == (0, [])
    assert_extra_columns_preserved(scored_df, docs_df)
    assert model.score(docs_df.limit(0)).collect() == []


def test_single_class_training_data_flags_nothing_as_toxic(spark):
    model = fit_toxicity(
        frame(spark, [(f"blorp {n}", 1) for n in range(30)], LABELLED_SCHEMA)
    )
    assert model.score(make_docs_df(spark, ["blorp"])).first().score < 0.5


def test_deduplication_removes_near_duplicates_but_keeps_texts_sharing_a_passage(spark):
    rng = random.Random(16)
    passage = words(rng, 20)
    original = words(rng, 200)
    texts = [passage + words(rng, 150) for _ in range(60)] + [
        apply_random_edits(rng, original, 1) for _ in range(30)
    ]
    examples_df = frame(
        spark,
        [(" ".join(tokens), False) for tokens in texts * 2],
        "text string, is_toxic boolean",
    )
    assert toxicity._deduplicate_examples(examples_df, checkpoint).count() == 61


def test_log_odds_and_scores_match_count_based_reference(spark):
    def get_word_forms(word):
        return {word, *(f"{word[:n]}-" for n in (4, 5, 6) if len(word) >= n)}

    rng = random.Random(17)
    rows = [(text(rng, 40, 2 * (n % 6 == 0)), int(n % 6 == 0)) for n in range(300)]
    model = fit_toxicity(frame(spark, rows, LABELLED_SCHEMA))
    clean_counts, toxic_counts = counts = Counter(), Counter()
    for doc_text, label in rows:
        counts[label].update(set().union(*map(get_word_forms, doc_text.split())))
    toxic_ratio = (toxic_counts.total() + 1) / (
        toxic_counts.total() + clean_counts.total() + 2
    )
    toxic_forms = set().union(*map(get_word_forms, INSULTS))
    log_odds = {
        form: math.log(
            (toxic_counts[form] / toxic_ratio + 2)
            / (clean_counts[form] / (1 - toxic_ratio) + 2)
        )
        for form in toxic_forms
    }
    assert dict(
        zip(model.lexicon.forms.to_pylist(), model.lexicon.log_odds)
    ) == pytest.approx(log_odds)

    for row in model.score(
        make_docs_df(spark, [text(rng, 60, n % 4) for n in range(8)])
    ).collect():
        word_scores = [
            max(log_odds.get(form, -0.2) for form in get_word_forms(word))
            for word in row.text.split()
        ]
        segment_scores = [
            score
            for *_, score in reference_best_segments(word_scores, 0, len(word_scores))
        ]
        margin = (
            model.curve[0]
            * math.log1p(model.law.evidence(segment_scores, len(word_scores)))
            + model.curve[1]
        )
        assert row.score == pytest.approx(1 / (1 + math.exp(-margin)))
    with pytest.raises(ValueError, match="max_forms"):
        fit_toxicity(frame(spark, rows, LABELLED_SCHEMA), max_forms=3)
