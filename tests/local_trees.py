"""Helpers that train trees on a single block without Spark, to test the tree-growing logic in isolation."""

import numpy as np

from tabloop.ml.ensemble import Binning, Ensemble
from tabloop.ml.summaries import choose_bin_edges, summarise
from tabloop.ml.tree_growth import TrainingGroup, ModelTrainingState, grow
from tabloop.ml.tree_pass import BinnedBlock


def make_binning(features, categories=()):
    ones = np.ones(len(features))
    summaries = enumerate(
        summarise(column, np.zeros(len(features), int), ones, 1, None)
        for column in features.T
    )
    edges = [
        summary.low if feature_idx in categories else choose_bin_edges(summary, 255)[0]
        for feature_idx, summary in summaries
    ]
    return Binning(edges, frozenset(categories))


def train_local_ensemble(
    features, labels, params, n_classes=0, categories=()
) -> tuple[Ensemble, int]:
    """Train an ensemble and return it with the number of passes over the data."""
    class_counts = (
        np.bincount(labels.astype(int), minlength=n_classes)
        if n_classes
        else np.zeros(0)
    )
    state = ModelTrainingState(
        make_binning(features, categories), class_counts, labels.mean(), params
    )
    ones = np.ones(len(labels), int)
    block = BinnedBlock(
        0, state.model.binning.apply(features), labels, ones.cumsum(), ones, 0 * ones
    )
    margins_by_pass = []

    def run_pass(plans):
        margins_by_pass.append(state.model.margins(block.bins))
        return {
            state: [
                plan.finish(plan.sums(block, margins_by_pass[-1]))
                for plan in plans[state]
            ]
        }

    grow([TrainingGroup([state])], run_pass)
    return state.model, len(margins_by_pass)
