"""Expressions that operate on many feature columns at once.

They are built as SQL strings because a string takes a single JVM call, whereas composing forty
columns through the Column API takes thousands.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabloop.problems import Features


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | float | None) -> str:
    """Render a Python value as a SQL literal that evaluates to exactly that value."""
    if value is None:
        return "null"
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    return f"double('{value!r}')" if isinstance(value, float) else str(value)


def literal_array(values: Iterable[str | int | float]) -> str:
    return f"array({', '.join(map(literal, values))})"


def item_at(index: Column, items: Sequence) -> Column:
    """Return the item at a 0-based index, or null if the index is out of bounds."""
    return F.get(F.expr(literal_array(items)), index)


def index_in(value: Column, items: Sequence) -> Column:
    """Return the 0-based index of ``value`` in ``items``, or -1 if it is not found."""
    return (F.array_position(F.expr(literal_array(items)), value) - 1).cast("int")


def as_text(name: str) -> str:
    return f"string({quoted(name)})"


def is_finite(name: str) -> str:
    """Return a SQL predicate for finite values. Spark orders NaN above infinity, so one comparison is enough."""
    return f"abs(double({quoted(name)})) < double('inf')"


def finite_or_null(name: str) -> str:
    """Return SQL that casts the column to double and replaces NaN and infinities with null."""
    return f"if({is_finite(name)}, double({quoted(name)}), null)"


def cleaned(features: Features) -> list[str]:
    """Return SQL for each feature, in order: categoricals unchanged, numerics as finite doubles or null."""
    return [
        quoted(name) if name in features.categories else finite_or_null(name)
        for name in features.names
    ]


def has_complete_features(features: Features) -> Column:
    """Return true for rows in which no feature is null or non-finite."""
    conditions = [f"{quoted(name)} is not null" for name in features.categories]
    conditions += [is_finite(name) for name in features.numeric]
    return F.expr(f"({' and '.join(conditions)}) is true")


def feature_vector_hash(features: Features) -> Column:
    """Return a 128-bit hash of the feature vector, for shuffles that need a key but not the values.

    The probability of any collision among a trillion distinct vectors is about 1e-15. Spark's
    hash skips nulls, so a missing value is hashed as a sentinel to preserve its position.
    """
    categorical_exprs = [
        f"isnull({quoted(name)}), {quoted(name)}" for name in features.categories
    ]
    numeric_exprs = [
        f"coalesce(double({quoted(name)}), double('nan'))" for name in features.numeric
    ]
    hash_args = ", ".join(categorical_exprs + numeric_exprs)
    return F.expr(
        f"named_struct('high', xxhash64(1, {hash_args}), 'low', xxhash64(2, {hash_args}))"
    )


def cells(columns: Sequence[str], data_type: str, name: str) -> Column:
    """Unpivot ``columns`` in a ``select``: one row each, with ``column_name`` and ``name`` cast to ``data_type``."""
    if not columns:
        return F.inline(
            F.array().cast(f"array<struct<column_name: string, {name}: {data_type}>>")
        )
    structs = ", ".join(
        f"struct({literal(column)} as column_name, cast({quoted(column)} as {data_type}) as {name})"
        for column in columns
    )
    return F.expr(f"inline(array({structs}))")


def matching_condition_names(conditions: dict[str, str]) -> Column:
    """Return an array of the names whose SQL condition is true, in input order; empty if none match."""
    name_exprs = ", ".join(
        f"if({condition}, {literal(name)}, null)"
        for name, condition in conditions.items()
    )
    return F.expr(f"array_compact(array({name_exprs}))")


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )
