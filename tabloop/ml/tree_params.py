"""Hyperparameters for tree models."""

from dataclasses import dataclass

from tabloop.operators.sampling import SEED

BOOSTED = "boosted"
FOREST = "forest"
MAX_ROUNDS = 10_000
EARLY_STOPPING_ROUNDS = 20
MAX_BINS = 255


@dataclass(frozen=True)
class TreeParams:
    """Tree model hyperparameters. ``n_trees`` is the forest size, or the maximum number of boosting rounds.

    Trees split the leaf with the highest gain first, subject to ``max_depth`` and ``max_leaves``; at most one of
    these may be None. A split must reach ``noise_margin`` times the gain expected from random labels; 0 accepts
    any gain. Numeric features have up to ``max_bins`` bins. ``colsample`` is the fraction of features sampled,
    per tree for boosting and per split for a forest.

    ``patience`` and ``rounds_at_once`` apply to boosting only. Training stops early after ``patience`` rounds
    without an improvement in validation loss, and the model is truncated to the best round; without ``patience``
    it runs exactly ``n_trees`` rounds. Up to ``rounds_at_once`` rounds grow concurrently, by default as many as
    are needed to finish one round per pass over the data. With 1, every split uses gradients that reflect all
    earlier trees, at the cost of one pass per tree level.
    """

    family: str = BOOSTED
    n_trees: int = MAX_ROUNDS
    patience: int | None = EARLY_STOPPING_ROUNDS
    max_depth: int | None = 4
    learning_rate: float = 0.3
    subsample: float = 1.0
    colsample: float = 0.6
    min_leaf_rows: int = 5
    max_leaves: int | None = None
    l2_penalty: float = 1.0
    noise_margin: float = 1.0
    max_bins: int = MAX_BINS
    rounds_at_once: int | None = None
    balanced: bool = False
    seed: int = SEED

    def __post_init__(self):
        if self.family not in (BOOSTED, FOREST):
            raise ValueError(
                f"family must be {BOOSTED!r} or {FOREST!r}, not {self.family!r}"
            )
        if self.max_depth is None and self.max_leaves is None:
            raise ValueError("a tree needs a limit on its depth or on its leaves")
        if self.n_trees < 1 or self.max_bins < 4:
            raise ValueError("a model needs at least one tree and four bins")


def resolve_family_params(family: str, **overrides) -> TreeParams:
    """Return a family's defaults with non-None overrides applied. ``max_leaves`` removes the default depth limit."""
    defaults = (
        {"n_trees": 20, "patience": None, "max_depth": 8, "colsample": 0.3}
        if family == FOREST
        else {}
    )
    if overrides.get("max_leaves"):
        defaults["max_depth"] = None
    return TreeParams(
        family,
        **defaults
        | {name: value for name, value in overrides.items() if value is not None},
    )
