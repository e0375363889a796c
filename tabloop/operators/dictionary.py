"""Dictionary encoding of categories and labels as stable integer codes."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tabloop.functions.columns import as_text, cells, quoted
from tabloop.operators.frames import collect_bounded, require_columns
from tabloop.operators.joins import LookupTable
from tabloop.operators.ordering import positions

UNKNOWN_CODE = -1


def category_counts(
    df: DataFrame, columns: Sequence[str], groups: Sequence[str] = ()
) -> DataFrame:
    """Count ``n_rows`` per group, ``column_name`` and ``category`` (as a string, including null) in one pass."""
    require_columns(df, columns)
    unpivoted_df = df.select(*groups, cells(columns, "string", "category"))
    return unpivoted_df.groupBy(*groups, "column_name", "category").agg(
        F.count("*").alias("n_rows")
    )


def dictionary_entries(
    df: DataFrame, columns: Sequence[str], groups: Sequence[str] = ()
) -> DataFrame:
    """Return the non-null category counts used to build a dictionary, flagging those that sort numerically."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    is_number = F.col("column_name").isin(
        [name for name in columns if name in numeric_cols]
    )
    return (
        category_counts(df, columns, groups)
        .dropna(subset="category")
        .withColumn("is_number", is_number)
    )


@dataclass(frozen=True)
class CategoryDictionary:
    """A mapping table of ``column_name``, ``category``, ``code`` and ``n_rows``, optionally per group.

    Codes start at 0 and follow ascending order: numbers by value, strings by code point. Values are not
    trimmed or case-folded. The table stays distributed, so there is no limit on a column's cardinality.
    """

    lookup: LookupTable
    groups: tuple[str, ...] = ()

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], groups: Sequence[str] = ()
    ) -> Self:
        return cls.from_entries(dictionary_entries(df, columns, groups), groups)

    @classmethod
    def from_entries(cls, entries_df: DataFrame, groups: Sequence[str] = ()) -> Self:
        """Assign codes to the output of ``dictionary_entries``, which may be a union over several tables."""
        numeric_category = F.when(F.col("is_number"), F.col("category"))
        order_by = [
            numeric_category.try_cast("double"),
            numeric_category.try_cast("long"),
            F.col("category"),
        ]
        indexed_df = positions(entries_df, [*groups, "column_name"], order_by)
        mapping_df = indexed_df.selectExpr(
            *groups, "column_name", "category", "int(position) as code", "n_rows"
        )
        return cls(LookupTable.of(mapping_df), tuple(groups))

    @classmethod
    def stored(cls, mapping_df: DataFrame, groups: Sequence[str] = ()) -> Self:
        """Create a dictionary from a mapping table loaded from storage."""
        return cls(LookupTable.stored(mapping_df), tuple(groups))

    @property
    def table(self) -> DataFrame:
        return self.lookup.frame

    def _join(self, df: DataFrame, column: str, join_key: str) -> DataFrame:
        column_lookup = self.lookup.narrowed(
            lambda mapping_df: mapping_df.where(
                F.col("column_name") == column
            ).selectExpr(*self.groups, "category as _category", "code as _code")
        )
        return column_lookup.join(df, [*self.groups, join_key])

    def encode(
        self, df: DataFrame, columns: Sequence[str], suffix: str = ""
    ) -> DataFrame:
        """Encode values in place, or into ``<column><suffix>``. Null and unseen values map to -1."""
        for column in columns:
            joined_df = self._join(
                df.withColumn("_category", F.expr(as_text(column))), column, "_category"
            )
            code = F.coalesce("_code", F.lit(UNKNOWN_CODE))
            df = joined_df.withColumn(column + suffix, code).drop("_category", "_code")
        return df

    def decode(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Replace codes with their category strings. Code -1 maps to null."""
        for column in columns:
            joined_df = self._join(
                df.withColumn("_code", F.col(quoted(column))), column, "_code"
            )
            df = joined_df.withColumn(column, F.col("_category")).drop(
                "_category", "_code"
            )
        return df

    def commonest(
        self, columns: Sequence[str], top_k: int
    ) -> dict[str, dict[str, int]]:
        """Return a category-to-code mapping for up to ``top_k`` of each column's most frequent categories."""
        frequency_window = Window.partitionBy("column_name").orderBy(
            F.desc("n_rows"), "code"
        )
        ranked_df = self.table.where(F.col("column_name").isin(list(columns)))
        ranked_df = ranked_df.withColumn(
            "rank", F.row_number().over(frequency_window)
        ).where(F.col("rank") <= top_k)
        codes_by_column = {column: {} for column in columns}
        for row in sorted(
            collect_bounded(ranked_df, "categories"), key=lambda row: row.rank
        ):
            codes_by_column[row.column_name][row.category] = row.code
        return codes_by_column
