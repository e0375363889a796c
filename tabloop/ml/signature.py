"""Model signatures and feature vector assembly for tree models."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloop.functions.columns import finite_or_null, index_in, literal, quoted
from tabloop.ml.ensemble import MISSING_SENTINEL, DatasetSpec
from tabloop.operators.dictionary import CategoryDictionary
from tabloop.operators.frames import checkpoint, require_columns
from tabloop.problems import Features

FEATURES_COLUMN = "_features"
LABEL_COLUMN = "_label"
_CODE_SUFFIX = "_as_code"


@dataclass(frozen=True)
class ModelSignature:
    """A model's ordered input columns, its classes (None for regression) and its category dictionary.

    Each category in the dictionary maps to a distinct level, its code plus one. Null and unseen values map to
    level 0. ``levels`` holds each column's cardinality and a checksum of its category codes.
    """

    features: Features
    target: str
    classes: tuple | None
    levels: dict[str, list[int]]
    dictionary: CategoryDictionary = field(compare=False, repr=False)

    @classmethod
    def of(
        cls,
        features: Features,
        target: str,
        classes: Sequence | None,
        dictionary: CategoryDictionary,
    ) -> Self:
        stats_df = dictionary.table.groupBy("column_name").agg(
            F.count("*"), F.bit_xor(F.xxhash64("category", "code"))
        )
        stats_by_column = {name: stats for name, *stats in stats_df.collect()}
        levels = {
            name: stats_by_column.get(name, [0, 0]) for name in features.categories
        }
        return cls(
            features,
            target,
            None if classes is None else tuple(classes),
            levels,
            dictionary,
        )

    def to_json(self) -> dict:
        columns = {"features": asdict(self.features), "target": self.target}
        return columns | {"classes": self.classes, "levels": self.levels}

    @classmethod
    def from_json(cls, document: dict, dictionary: CategoryDictionary) -> Self:
        features = Features(
            **{role: tuple(names) for role, names in document["features"].items()}
        )
        classes = None if document["classes"] is None else tuple(document["classes"])
        return cls(
            features, document["target"], classes, document["levels"], dictionary
        )

    @property
    def is_binary(self) -> bool:
        return self.classes is not None and set(self.classes) <= {0, 1}

    @property
    def metric(self) -> str:
        """The name of the model's validation metric."""
        return (
            "rmse" if self.classes is None else "auc" if self.is_binary else "accuracy"
        )

    @property
    def shape(self) -> DatasetSpec:
        names = self.features.names
        return DatasetSpec(
            len(names),
            frozenset(map(names.index, self.levels)),
            len(self.classes or ()),
        )

    def with_vector(self, df: DataFrame, encoded: bool) -> DataFrame:
        """Add the feature vector column, dictionary-encoding the categories unless they are already ``encoded``."""
        require_columns(df, self.features.names)
        suffix = "" if encoded else _CODE_SUFFIX
        encoded_df = (
            df
            if encoded
            else self.dictionary.encode(df, self.features.categories, suffix)
        )

        def build_feature_expr(name: str) -> str:
            if name not in self.levels:
                return f"coalesce({finite_or_null(name)}, {literal(MISSING_SENTINEL)})"
            code = quoted(name + suffix)
            return f"double(if({code} between 0 and {self.levels[name][0] - 1}, {code} + 1, 0))"

        vector_expr = f"array({', '.join(map(build_feature_expr, self.features.names))}) as {FEATURES_COLUMN}"
        return encoded_df.selectExpr(*map(quoted, df.columns), vector_expr)

    def _label(self) -> Column:
        label = (
            F.col(self.target)
            if self.classes is None
            else index_in(F.col(self.target), self.classes)
        )
        return label.cast("double").alias(LABEL_COLUMN)

    def examples(
        self, df: DataFrame, passthrough_cols: Sequence[str] = (), encoded: bool = True
    ) -> DataFrame:
        """Assemble the training examples and checkpoint them so that downstream steps do not recompute them."""
        require_columns(df, [self.target])
        return checkpoint(
            self.with_vector(df, encoded).select(
                FEATURES_COLUMN, self._label(), self.target, *passthrough_cols
            )
        )
