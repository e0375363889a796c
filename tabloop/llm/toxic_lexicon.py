"""Estimate token log-odds in toxic versus clean text, using Dirichlet priors (Monroe et al., 2008)."""

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloop.llm.batches import (
    EncodedWords,
    lengths_to_offsets,
    split_words,
    iter_text_slices,
)
from tabloop.llm.shingles import unique_with_counts

# Tokens are also matched by prefix, so unseen inflections of a known word still get a score.
STEM_LENGTHS = (4, 5, 6)
MIN_LOG_ODDS = 1.5
# Multiple-testing correction: with n forms, significance requires a likelihood ratio of at least
# BASE_RATIO + n / EXPECTED_CHANCE_FORMS, keeping expected false positives below EXPECTED_CHANCE_FORMS for any n.
BASE_RATIO = 20
EXPECTED_CHANCE_FORMS = 300


class Tokens(NamedTuple):
    """The ``words`` in a batch of texts, with each word's character offsets (``starts``, ``stops``) in its text."""

    words: EncodedWords
    starts: np.ndarray
    stops: np.ndarray


def build_case_folding_table() -> np.ndarray:
    """Map each code point in the Unicode planes with letters to its lowercase, or to a space if not a word character."""
    characters = map(chr, range(4 * 2**16))
    return np.array(
        [
            ord(c.lower()[0] if unicodedata.category(c)[0] in "LMN" else " ")
            for c in characters
        ],
        "<u4",
    )


def tokenize(texts: pa.Array, folding_table: np.ndarray) -> Tokens:
    """Split texts into lowercased runs of letters, marks and digits."""
    strings = texts.to_pylist()
    code_points = folding_table.take(
        np.frombuffer(" ".join([*strings, ""]).encode("utf-32-le"), "<u4"), mode="clip"
    )
    starts, stops = (
        np.flatnonzero(np.diff(code_points != ord(" "), prepend=False)).reshape(-1, 2).T
    )
    _, codes, vocabulary = split_words(
        pa.array([code_points.tobytes().decode("utf-32-le")])
    )
    text_starts = lengths_to_offsets([len(string) + 1 for string in strings])
    offsets = starts.searchsorted(text_starts)
    base_offsets = np.repeat(text_starts[:-1], np.diff(offsets))
    return Tokens(
        EncodedWords(offsets, codes, vocabulary),
        starts - base_offsets,
        stops - base_offsets,
    )


def _extract_forms(vocabulary: pa.Array) -> list[pa.Array]:
    """Return the words, then their hyphen-suffixed stems for each stem length (null if the word is too short)."""
    lengths = pc.utf8_length(vocabulary)
    forms = [vocabulary]
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(vocabulary, 0, length), "", "-"
        )
        forms.append(pc.if_else(pc.greater_equal(lengths, length), stems, None))
    return forms


@dataclass(frozen=True)
class Lexicon:
    """Words and stems that indicate toxicity. Tokens with no match score ``-gap_cost``."""

    forms: pa.Array
    log_odds: np.ndarray
    gap_cost: float
    folding: np.ndarray

    def token_scores(self, texts: pa.Array) -> tuple[Tokens, np.ndarray]:
        """Return the tokens and each token's maximum log-odds across its forms."""
        tokens = tokenize(texts, self.folding)
        scores = np.append(self.log_odds, -self.gap_cost)
        form_indices = (
            pc.index_in(forms, self.forms).fill_null(-1).to_numpy()
            for forms in _extract_forms(tokens.words.vocabulary)
        )
        return (
            tokens,
            np.max([scores[indices] for indices in form_indices], axis=0)[
                tokens.words.codes
            ],
        )


def _count_slice_forms(
    texts: pa.Array, is_toxic: np.ndarray, folding_table: np.ndarray
) -> pa.RecordBatch:
    offsets, codes, vocabulary = tokenize(texts, folding_table).words
    token_text_idx = np.repeat(np.arange(len(texts)), np.diff(offsets))
    batches = []
    for forms in _extract_forms(vocabulary):
        encoded = forms.dictionary_encode(null_encoding="encode")
        n_forms = len(encoded.dictionary)
        text_idx, form_idx = np.divmod(
            unique_with_counts(
                token_text_idx * n_forms + encoded.indices.to_numpy()[codes]
            )[0],
            max(n_forms, 1),
        )
        n_toxic, n_all = (
            np.bincount(indices, minlength=n_forms)
            for indices in (form_idx[is_toxic[text_idx]], form_idx)
        )
        batches.append(
            pa.record_batch(
                {
                    "form": encoded.dictionary,
                    "n_toxic": n_toxic,
                    "n_clean": n_all - n_toxic,
                }
            )
        )
    return pa.concat_batches(batches).drop_null()


def count_forms(examples: DataFrame, folding_table: np.ndarray) -> DataFrame:
    """Return partial document frequencies of each word and stem (``form``) in ``text``, split by ``is_toxic``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            is_toxic = batch["is_toxic"].to_numpy(zero_copy_only=False)
            offset = 0
            for texts in iter_text_slices(batch["text"]):
                yield _count_slice_forms(
                    texts, is_toxic[offset : offset + len(texts)], folding_table
                )
                offset += len(texts)

    return examples.select("text", "is_toxic").mapInArrow(
        count_partition, "form string, n_toxic long, n_clean long"
    )


def select_toxic_forms(
    counts: DataFrame, prior: float, max_forms: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the forms that pass the effect size and significance thresholds, with their log-odds.

    The Dirichlet priors add ``prior`` pseudo-counts per form, split in proportion to each class's total count, so
    a rare form's log-odds shrink to 0 regardless of class imbalance. Raises if more than ``max_forms`` qualify.
    """
    totals = counts.selectExpr(
        "count(*)", "nvl(sum(n_toxic), 0) + 1", "nvl(sum(n_clean), 0) + 1"
    )
    [[n_forms, total_toxic, total_clean]] = totals.collect()
    toxic_share = total_toxic / (total_toxic + total_clean)
    min_ratio = BASE_RATIO + n_forms / EXPECTED_CHANCE_FORMS
    toxic, clean = F.col("n_toxic"), F.col("n_clean")
    log_odds = F.log(
        (toxic / toxic_share + prior) / (clean / (1 - toxic_share) + prior)
    )
    log_likelihood_ratio = sum(
        F.when(n > 0, n * F.log(n / ((toxic + clean) * expected_share))).otherwise(0.0)
        for n, expected_share in ((toxic, toxic_share), (clean, 1 - toxic_share))
    )
    significant_df = counts.where(
        (log_odds >= MIN_LOG_ODDS) & (log_likelihood_ratio >= math.log(min_ratio))
    )
    selected = (
        significant_df.select("form", log_odds.alias("odds"))
        .limit(max_forms + 1)
        .toArrow()
        .sort_by("form")
    )
    if len(selected) > max_forms:
        raise ValueError(
            f"over {max_forms} forms are toxic; raise max_forms if every task has room for them"
        )
    return selected["form"].combine_chunks(), selected["odds"].to_numpy()
