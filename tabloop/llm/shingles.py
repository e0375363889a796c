"""Compute word shingles for a batch of texts as 64-bit hashes."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tabloop.llm.batches import split_words, iter_text_slices


def unique_with_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order, and their counts."""
    sorted_values = np.sort(values)
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_boundary[1:-1])
    boundaries = is_boundary.nonzero()[0]
    return sorted_values[boundaries[:-1]], boundaries[1:] - boundaries[:-1]


def _shingle_slice(texts: pa.Array, width: int) -> list[np.ndarray]:
    offsets, codes, vocabulary = split_words(pc.ascii_lower(texts))
    vocab_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )[codes]
    weights = np.array(
        [xxhash.xxh3_64_intdigest(b"", seed=position) | 1 for position in range(width)],
        np.uint64,
    )
    shingles = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for position, weight in enumerate(weights):
        shingles += word_hashes[position : position + len(shingles)] * weight

    sets = []
    for start, stop in pairwise(offsets.tolist()):
        if stop - start >= width:
            sets.append(unique_with_counts(shingles[start : stop - width + 1])[0])
        else:
            sets.append(
                np.cumsum(word_hashes[start:stop] * weights[: stop - start])[-1:]
            )
    return sets


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    Texts are split on ASCII whitespace, and only A to Z are lower-cased. A text with fewer than ``width``
    words produces a single shingle, and a text with no words produces none.
    """
    return [
        hashes
        for text_slice in iter_text_slices(texts)
        for hashes in _shingle_slice(text_slice, width)
    ]
