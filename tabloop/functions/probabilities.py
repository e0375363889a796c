"""Expressions over arrays of class probabilities."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabloop.functions.columns import index_in


def is_finite_array(probs: Column, size: int) -> Column:
    """Return true if the array contains exactly ``size`` elements, all finite."""
    is_valid = F.size(probs) == size
    for index in range(size):
        is_valid &= F.abs(F.get(probs, index)) < float("inf")
    return is_valid


def argmax_index(probs: Column) -> Column:
    """Return the 0-based index of the highest probability. Ties resolve to the lowest index."""
    return (F.array_position(probs, F.array_max(probs)) - 1).cast("int")


def argmax_with_tolerance(probs: Column, size: int, tolerance: float) -> Column:
    """Return the first index within ``tolerance`` of the maximum, so rounding error cannot decide ties."""
    threshold = F.array_max(probs) - tolerance
    return F.coalesce(
        *(F.when(F.get(probs, index) >= threshold, index) for index in range(size))
    )


def label_probability(probs: Column, label: Column, classes: Sequence) -> Column:
    """Return the probability of ``label``, or 0 if it is not in ``classes``."""
    return F.coalesce(F.get(probs, index_in(label, classes)), F.lit(0.0))


def argsort_descending(probs: Column) -> Column:
    """Return the indices sorted by descending probability, with ties in class order."""
    entries = F.transform(
        probs, lambda p, index: F.struct((-p).alias("cost"), index.alias("index"))
    )
    return F.sort_array(entries)["index"]


def mean_probabilities(probs: Column, size: int) -> Column:
    """Return an aggregate expression for the unweighted mean probability of each class."""
    return F.array(*(F.avg(F.get(probs, index)) for index in range(size)))
