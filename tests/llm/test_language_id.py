"""Tests for language identification, using three synthetic languages that differ only in letter order."""

import math
import random

import numpy as np
import pytest

from tabloop.llm import byte_cnn
from tabloop.llm.language_id import LanguageModel
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_docs_df,
    with_conflicting_columns,
)
from tests.support import frame, collect_sorted_tuples

SYLLABLES = {
    "open": ["ka", "ti", "mö"],
    "closed": ["ak", "it", "öm"],
    "doubled": ["kkö", "tta", "mmi"],
}
LABELLED_SCHEMA = "text string, lang string"


def make_sentence(rng, lang, n_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(8)
    langs = rng.choices(list(SYLLABLES), [30, 5, 1], k=600)
    edge_case_rows = [(None, "open"), ("", "open"), ("123", "digits"), ("kati", None)]
    return frame(
        spark,
        [(make_sentence(rng, lang, 60), lang) for lang in langs] + edge_case_rows,
        LABELLED_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(spark, labelled, tmp_path_factory):
    """Return a fitted model after a save/load round trip."""
    path = str(tmp_path_factory.mktemp("language") / "model.json")
    LanguageModel.fit(
        with_conflicting_columns(labelled, "window", "rate"),
        max_windows=500,
        n_steps=60,
    ).save(spark, path)
    return LanguageModel.load(spark, path)


def reference_probabilities(weights, window):
    embedding, filters, filter_bias, output, output_bias = (
        array.tolist() for array in weights
    )
    pooled = []
    for filter_index, bias in enumerate(filter_bias):
        width, activations = (
            byte_cnn.KERNEL_WIDTHS[filter_index // byte_cnn.FILTERS_PER_WIDTH],
            [],
        )
        for start in range(len(window)):
            patch = [
                value
                for byte in window[start : start + width]
                for value in embedding[byte]
            ]
            activations.append(
                sum(value * taps[filter_index] for value, taps in zip(patch, filters))
            )
        pooled.append(max(max(activations) + bias, 0))
    exp_logits = [
        math.exp(bias + sum(x * row[n] for x, row in zip(pooled, output)))
        for n, bias in enumerate(output_bias)
    ]
    return [exp_logit / sum(exp_logits) for exp_logit in exp_logits]


@pytest.mark.parametrize("length", [1, 4, 20])
def test_forward_pass_matches_reference_implementation(length):
    rng = np.random.default_rng(length)
    weights = byte_cnn.train(
        rng.integers(256, size=(60, 20)), np.arange(60) % 3, 3, n_steps=5, seed=0
    )
    windows = rng.integers(256, size=(2 * byte_cnn.WINDOWS_PER_BUFFER + 3, length))
    windows[::3, length // 2 :] = byte_cnn.PADDING_ID
    expected = [reference_probabilities(weights, window) for window in windows.tolist()]
    assert byte_cnn.predict(weights, windows) == pytest.approx(
        np.array(expected), abs=1e-5
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = byte_cnn.Weights(
        *(array.astype(float) for array in byte_cnn.init_weights(3, rng))
    )
    windows = rng.integers(0, 9, size=(6, 12))
    classes = np.arange(6) % 3

    def loss(name, step):
        perturbed = weights._replace(**{name: getattr(weights, name) + step})
        return -np.log(
            byte_cnn.predict(perturbed, windows)[np.arange(6), classes]
        ).mean()

    for name, gradient in (
        byte_cnn.compute_gradients(weights, windows, classes)._asdict().items()
    ):
        step = 1e-7 * rng.normal(size=gradient.shape) * (gradient != 0)
        assert (loss(name, step) - loss(name, -step)) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4, abs=0
        )


def test_identifies_common_and_rare_languages_in_unseen_texts(spark, model):
    rng = random.Random(9)
    unseen_df = frame(
        spark,
        [
            (make_sentence(rng, lang, n), lang)
            for lang in SYLLABLES
            for n in range(3, 60)
        ],
        LABELLED_SCHEMA,
    )
    assert model.languages == ("closed", "doubled", "open")
    assert (
        model.predict(unseen_df)
        .where("lang != lang_pred or score not between 0.5 and 1")
        .count()
        <= 2
    )


def test_fit_is_independent_of_partitioning(labelled, model):
    refitted_model = LanguageModel.fit(
        labelled.repartition(5), max_windows=500, n_steps=60
    )
    assert all(map(np.array_equal, refitted_model.weights, model.weights))


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, model
):
    rng = random.Random(10)
    long_text = (
        f"{make_sentence(rng, 'open', 150_000)} {make_sentence(rng, 'closed', 300_000)}"
    )
    docs_df = with_conflicting_columns(
        make_docs_df(spark, [None, "", " 12 ?! \U0001f600", long_text, long_text]),
        "score",
        "lang_pred",
    )
    result_df = model.predict(docs_df)
    predictions = [
        row[1:]
        for row in collect_sorted_tuples(result_df, "doc_id", "lang_pred", "score")
    ]
    assert (
        predictions
        == [("und", 0.0)] * 3 + [("closed", pytest.approx(2 / 3, abs=0.05))] * 2
    )
    assert_extra_columns_preserved(result_df.drop("text"), docs_df)
    assert model.predict(docs_df.limit(0)).collect() == []


def test_model_fitted_on_empty_input_predicts_undetermined(spark, labelled):
    model = LanguageModel.fit(labelled.limit(0))
    assert collect_sorted_tuples(
        model.predict(make_docs_df(spark, ["kati"])), "lang_pred", "score"
    ) == [("und", 0.0)]
