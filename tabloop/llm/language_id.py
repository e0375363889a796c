"""Training and inference for language identification with a byte-level convolutional network.

Spark draws a bounded sample of windows from the labelled texts, and the network's few thousand weights
are fitted on it in a single process. Prediction needs no shuffle: tasks classify every window of every text.
ASCII letters are lower-cased, so upper-case text needs no separate training examples.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloop.functions.columns import quoted
from tabloop.llm.batches import lengths_to_offsets, map_texts, text_or_empty
from tabloop.llm.byte_cnn import PADDING_ID, Weights, predict, train
from tabloop.operators.frames import collect_bounded
from tabloop.sources.files import Location

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
MAX_LANGUAGES = 2_000
PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})


def _split_into_windows(
    texts: Sequence[bytes], window_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the padded windows (at least one per text), their unpadded lengths and each text's first window index."""
    text_lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    window_counts = np.maximum((text_lengths + window_bytes - 1) // window_bytes, 1)
    offsets = lengths_to_offsets(window_counts)
    window_lengths = np.full(offsets[-1], window_bytes)
    window_lengths[offsets[1:] - 1] = text_lengths - (window_counts - 1) * window_bytes
    padded = b"".join(
        text.ljust(count * window_bytes)
        for text, count in zip(texts, window_counts.tolist())
    )
    windows = (
        np.frombuffer(padded.lower(), np.uint8)
        .reshape(-1, window_bytes)
        .astype(np.int16)
    )
    windows[np.arange(window_bytes) >= window_lengths[:, None]] = PADDING_ID
    return windows, window_lengths, offsets[:-1]


def _sample_windows(
    labelled: DataFrame, window_bytes: int, max_windows: int, seed: int
) -> pa.Table:
    """Sample at most ``max_windows`` distinct windows from anywhere in the texts, with their ``lang``.

    Each language is sampled in proportion to the square root of its share of the text, so that low-resource
    languages are also learned.
    """
    labelled = labelled.withColumn(
        "n_windows", F.ceil(F.octet_length("text") / window_bytes)
    )
    windows_per_lang = dict(
        collect_bounded(
            labelled.groupBy("lang").agg(F.sum("n_windows")), "languages", MAX_LANGUAGES
        )
    )
    if not windows_per_lang:
        return pa.table({"lang": [], "window": []})
    scale = max_windows / math.fsum(map(math.sqrt, windows_per_lang.values()))
    rates = F.create_map(
        *(
            F.lit(item)
            for lang, n in windows_per_lang.items()
            for item in (lang, scale / math.sqrt(n))
        )
    )
    with_rates = labelled.withColumns(
        {"rate": rates[F.col("lang")], "text_hash": F.xxhash64("text", F.lit(seed))}
    )
    sampled = (
        with_rates.selectExpr("*", "explode(sequence(0, n_windows - 1)) as number")
        .where(f"pmod(xxhash64(text_hash, number), {2**52}) < rate * {2**52}")
        .selectExpr(
            "lang",
            f"substring(binary(text), int(1 + number * {window_bytes}), {window_bytes}) as window",
        )
    )
    return (
        sampled.distinct()
        .orderBy(F.xxhash64("window"), "lang")
        .limit(max_windows)
        .toArrow()
    )


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    weights: Weights | None
    window_bytes: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text_col: str = "text",
        lang_col: str = "lang",
        max_windows: int = 60_000,
        window_bytes: int = 128,
        n_steps: int = 600,
        seed: int = 0,
    ) -> Self:
        """Train on a deterministic sample of at most ``max_windows`` windows, collecting only that sample.

        Rows with no language or no letters are ignored, and duplicate windows count once. If no rows
        remain, the model has no languages and always predicts ``und``.
        """
        labelled = docs.select(
            text_or_empty(text_col).alias("text"),
            F.col(quoted(lang_col)).cast("string").alias("lang"),
        )
        labelled = labelled.where(
            F.col("lang").isNotNull() & F.col("text").rlike(LETTER_PATTERN)
        )
        sample = _sample_windows(labelled, window_bytes, max_windows, seed)
        if not len(sample):
            return cls((), None, window_bytes)
        languages, class_ids = np.unique(sample["lang"].to_numpy(), return_inverse=True)
        windows, _, _ = _split_into_windows(sample["window"].to_pylist(), window_bytes)
        return cls(
            tuple(languages),
            train(windows, class_ids, len(languages), n_steps, seed),
            window_bytes,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file on any file system that Spark can access."""
        weights = self.weights and [array.tolist() for array in self.weights]
        Location(spark, path).write_json(vars(self) | {"weights": weights})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        model_json = Location(spark, path).read_json()
        weights = model_json["weights"] and Weights(
            *(np.array(array, np.float32) for array in model_json["weights"])
        )
        return cls(tuple(model_json["languages"]), weights, model_json["window_bytes"])

    def _verdicts(self, texts: pa.Array) -> pa.Array:
        windows, window_lengths, offsets = _split_into_windows(
            texts.cast(pa.binary()).to_pylist(), self.window_bytes
        )
        weighted_probs = np.add.reduceat(
            predict(self.weights, windows) * window_lengths[:, None], offsets
        )
        has_letter = pc.match_substring_regex(texts, LETTER_PATTERN)
        predicted_langs = pc.if_else(
            has_letter,
            pa.array(self.languages).take(weighted_probs.argmax(axis=1)),
            UNDETERMINED,
        )
        scores = pc.if_else(
            has_letter,
            weighted_probs.max(axis=1) / np.maximum(weighted_probs.sum(axis=1), 1e-9),
            0.0,
        )
        return pa.StructArray.from_arrays(
            [predicted_langs, scores], fields=list(PREDICTION_TYPE)
        )

    def predict(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``lang_pred`` and its ``score``, the mean probability over all windows weighted by byte length.

        Ties are broken alphabetically by language. A text that is null or has no letters gets ``und`` with
        score 0. All rows are returned, and identical texts get identical predictions. Existing ``lang_pred``
        and ``score`` columns are replaced; other columns are preserved. Empty input gives an empty result.
        """
        if not self.languages:
            return docs.withColumns(
                {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
            )
        prediction = map_texts(self._verdicts, PREDICTION_TYPE, text_col)
        return docs.withColumns(
            {name: prediction[name] for name in PREDICTION_TYPE.names}
        )
