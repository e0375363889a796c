"""ML problem definitions: the training table and its column roles."""

import json
import re
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self


def _natural_sort_key(name: str) -> list[int | str]:
    return [
        int(token) if token.isdecimal() else token for token in re.split(r"(\d+)", name)
    ]


@dataclass(frozen=True)
class Features:
    """The ordered feature columns of a table. Their values form a row's feature vector."""

    names: tuple[str, ...]
    categories: tuple[str, ...] = ()

    @classmethod
    def of(cls, numeric: Iterable[str] = (), categories: Iterable[str] = ()) -> Self:
        """Build a feature set in natural sort order, e.g. ``feature2`` before ``feature10``."""
        categories = tuple(sorted(categories, key=_natural_sort_key))
        return cls(
            tuple(sorted({*numeric, *categories}, key=_natural_sort_key)), categories
        )

    @property
    def numeric(self) -> tuple[str, ...]:
        return tuple(name for name in self.names if name not in self.categories)


@dataclass(frozen=True)
class Problem:
    """A prediction task. ``key`` is the table's primary key; ``declared`` lists the features in config order."""

    phase_id: str
    prob_id: str
    train_table: str
    features: Features
    target: str = "label"
    is_classification: bool = True
    key: str = "row_id"
    configured_name: str | None = None
    declared: tuple[str, ...] = ()

    @classmethod
    def from_config(
        cls,
        problem: str,
        phase_id: str,
        prob_id: str,
        train_table: str,
        features_config: str,
    ) -> Self:
        """Build a problem from its row of the configuration table, which declares column roles as JSON."""
        config = json.loads(features_config)
        if config["ml_type"] not in ("classification", "regression"):
            raise ValueError(f"{problem} has the unknown ml_type {config['ml_type']!r}")
        target = config["target_column"]
        numeric, categories = (
            [name for name in config.get(role) or () if name != target]
            for role in ("numeric_columns", "category_columns")
        )
        features = Features.of(numeric, categories)
        is_classification = config["ml_type"] == "classification"
        extra_fields = {
            "configured_name": problem,
            "declared": tuple(dict.fromkeys(numeric + categories)),
        }
        return cls(
            phase_id,
            prob_id,
            train_table,
            features,
            target,
            is_classification,
            **extra_fields,
        )

    @property
    def name(self) -> str:
        return self.configured_name or f"{self.phase_id}_{self.prob_id}"

    @property
    def label_columns(self) -> tuple[str, ...]:
        """The columns to label-encode and stratify by: the target for classification, none for regression."""
        return (self.target,) if self.is_classification else ()
