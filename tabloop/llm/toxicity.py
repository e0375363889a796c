"""Detect toxic passages as maximal scoring segments, and score documents with extreme-value calibration.

Each token is scored by its toxicity log-odds. A linear scan finds all maximal segments in a text, so a
short insult is not diluted by a long document. Segments from clean texts are used to fit a null distribution
for any text length. A text's segments are measured against it and combined into an evidence score, which
Platt scaling converts to a probability.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabloop.functions.columns import quoted
from tabloop.llm.batches import map_texts, text_or_empty
from tabloop.llm.segments import (
    ExtremeValueDistribution,
    Segment,
    find_maximal_segments,
)
from tabloop.llm.shingles import shingle_sets
from tabloop.llm.toxic_lexicon import (
    MIN_LOG_ODDS,
    Lexicon,
    count_forms,
    build_case_folding_table,
    select_toxic_forms,
)
from tabloop.operators.frames import Keep, scratch_tables, union_with_tag, union_all
from tabloop.operators.joins import LookupTable
from tabloop.operators.sampling import sample_rows
from tabloop.sources.files import Location

SKETCH_SHINGLE_WORDS = 4
SKETCH_SIZE = 15
CALIBRATION_FOLDS = 4
# Under the prior alone, the score crosses 0.5 at a p-value of 0.001.
PRIOR_SLOPE = 4.0
PRIOR_PLATT_PARAMS = (PRIOR_SLOPE, -PRIOR_SLOPE * math.log1p(math.log(1000)))
PRIOR_WEIGHT = 0.05

PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "stop": pa.int64(),
        "log_odds": pa.float64(),
        "p_value": pa.float64(),
    }
)
PREDICTION_TYPE = pa.struct(
    {
        "score": pa.float64(),
        "evidence": pa.float64(),
        "passages": pa.list_(PASSAGE_TYPE),
    }
)


def _scan_texts(
    texts: pa.Array, lexicon: Lexicon
) -> Iterator[tuple[int, list[Segment]]]:
    """Yield each text's token count and its maximal segments, with character offsets."""
    tokens, scores = lexicon.token_scores(texts)
    for token_start, token_stop in pairwise(tokens.words.offsets.tolist()):
        starts, stops = (
            tokens.starts[token_start:token_stop],
            tokens.stops[token_start:token_stop],
        )
        segments = find_maximal_segments(scores[token_start:token_stop])
        yield token_stop - token_start, [
            Segment(int(starts[start]), int(stops[stop - 1]), score)
            for start, stop, score in segments
        ]


def _calibrated_probability(
    evidence: np.ndarray, platt_params: tuple[float, float]
) -> np.ndarray:
    return np.exp(
        -np.logaddexp(0, -platt_params[0] * np.log1p(evidence) - platt_params[1])
    )


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    law: ExtremeValueDistribution
    curve: tuple[float, float] = PRIOR_PLATT_PARAMS

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file on any file system that Spark can access."""
        log_odds = dict(
            zip(self.lexicon.forms.to_pylist(), self.lexicon.log_odds.tolist())
        )
        model_data = {
            "log_odds": log_odds,
            "gap_cost": self.lexicon.gap_cost,
            "law": self.law,
            "curve": self.curve,
        }
        Location(spark, path).write_json(model_data)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        model_data = Location(spark, path).read_json()
        forms = pa.array(list(model_data["log_odds"]), pa.string())
        log_odds = list(model_data["log_odds"].values())
        lexicon = Lexicon(
            forms,
            np.array(log_odds),
            model_data["gap_cost"],
            build_case_folding_table(),
        )
        return cls(
            lexicon,
            ExtremeValueDistribution(*model_data["law"]),
            tuple(model_data["curve"]),
        )

    def _verdicts(self, texts: pa.Array, significance: float) -> pa.Array:
        evidence, passages = [], []
        for length, segments in _scan_texts(texts, self.lexicon):
            evidence.append(
                self.law.evidence([segment.score for segment in segments], length)
            )
            candidates = (
                (*segment, self.law.p_value(segment.score, length))
                for segment in segments
            )
            passages.append(
                [passage for passage in candidates if passage[-1] <= significance]
            )
        columns = [
            _calibrated_probability(np.array(evidence), self.curve),
            evidence,
            passages,
        ]
        arrays = [
            pa.array(column, field.type)
            for column, field in zip(columns, PREDICTION_TYPE)
        ]
        return pa.StructArray.from_arrays(arrays, fields=list(PREDICTION_TYPE))

    def verdict(self, text_col: str = "text", significance: float = 0.05) -> Column:
        """Return the columns added by ``score`` as a single struct column."""
        return map_texts(
            lambda texts: self._verdicts(texts, significance), PREDICTION_TYPE, text_col
        )

    def score(
        self, docs: DataFrame, text_col: str = "text", significance: float = 0.05
    ) -> DataFrame:
        """Add the toxicity probability ``score``, its ``evidence``, and the significant ``passages``.

        A passage is the 0-based character range ``[start, stop)``. Its ``p_value`` is the probability that a clean
        text of the same length has a passage scoring at least as high. Texts are scanned in full, with no shuffle.

        Null or empty text has no evidence and gets the minimum score. All rows are returned, and identical texts
        get identical scores. Existing columns with those three names are overwritten and all others are preserved.
        Empty input returns an empty DataFrame.
        """
        prediction = self.verdict(text_col, significance)
        return docs.withColumns(
            {name: prediction[name] for name in PREDICTION_TYPE.names}
        )


def _deduplicate_examples(examples: DataFrame, materialize: Keep) -> DataFrame:
    """Add a ``key`` and drop exact and near duplicates, so words in a heavily duplicated text do not appear toxic.

    An example is a near duplicate if more than half of its smallest shingle hashes map to the same earlier
    example (by key) with the same label. Sharing a single line or passage is not enough.
    """

    def compute_sketches(texts: pa.Array) -> list[np.ndarray]:
        return [
            shingles[:SKETCH_SIZE].astype(np.int64)
            for shingles in shingle_sets(texts, SKETCH_SHINGLE_WORDS)
        ]

    examples = examples.withColumn("key", F.xxhash64("text", "is_toxic"))
    sketches = examples.select(
        "key",
        "is_toxic",
        map_texts(compute_sketches, pa.list_(pa.int64()), "text").alias("sketch"),
    )
    hashes = materialize(sketches.distinct()).selectExpr(
        "key", "is_toxic", "size(sketch) as size", "explode(sketch) as hash"
    )
    hash_stats = hashes.groupBy("is_toxic", "hash").agg(
        F.min("key").alias("earliest"), F.count("*").alias("n")
    )
    shared_hashes = LookupTable.of(hash_stats.where("n > 1").drop("n")).join(
        hashes, ["is_toxic", "hash"], "inner"
    )
    near_duplicates = (
        shared_hashes.where("earliest < key")
        .groupBy("key", "earliest", "size")
        .count()
        .where("2 * count > size")
    )
    originals = LookupTable.of(near_duplicates.select("key")).join(
        examples, ["key"], "left_anti"
    )
    rank = F.row_number().over(Window.partitionBy("key").orderBy("is_toxic"))
    return originals.withColumn("rank", rank).where("rank = 1").drop("rank")


def _scans(examples: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return each example's ``length`` in tokens and the ``scores`` of its maximal segments."""

    def scan_batch(texts: pa.Array) -> list[tuple]:
        return [
            (length, [segment.score for segment in segments])
            for length, segments in _scan_texts(texts, lexicon)
        ]

    scan_type = pa.struct({"length": pa.int64(), "scores": pa.list_(pa.float64())})
    return examples.withColumn("scan", map_texts(scan_batch, scan_type, "text")).select(
        "key", "is_toxic", "scan.*"
    )


def _fit_null_distribution(clean_scans: DataFrame) -> ExtremeValueDistribution:
    """Fit by maximum likelihood on scans of clean texts, with add-one smoothing in case there are no segments."""
    stat_exprs = (
        "length",
        "size(scores)",
        f"aggregate(scores, 0D, (total, score) -> total + score - {MIN_LOG_ODDS})",
    )
    sum_exprs = (
        f"double(coalesce(sum(cast({expr} as decimal(28, 6))), 0)) + 1"
        for expr in stat_exprs
    )
    [[n_tokens, n_segments, excess]] = clean_scans.selectExpr(*sum_exprs).collect()
    return ExtremeValueDistribution(
        n_segments / n_tokens, n_segments / excess, MIN_LOG_ODDS
    )


def _compute_evidence(null_distribution: ExtremeValueDistribution) -> Column:
    @F.arrow_udf("double")
    def evidence(scores: pa.Array, lengths: pa.Array) -> pa.Array:
        return pa.array(
            map(null_distribution.evidence, scores.to_pylist(), lengths.to_pylist()),
            pa.float64(),
        )

    return evidence("scores", "length")


def _fit_platt_scaling(
    evidence: np.ndarray, is_toxic: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling with damped Newton steps, regularized towards ``PRIOR_PLATT_PARAMS``.

    Falls back to the prior if the fitted slope is not positive.
    """
    features = np.column_stack([np.log1p(evidence), np.ones(len(evidence))])
    params = np.zeros(2)
    for _ in range(100):
        probs = _calibrated_probability(evidence, params)
        gradient = features.T @ (probs - is_toxic) + PRIOR_WEIGHT * (
            params - PRIOR_PLATT_PARAMS
        )
        step = np.linalg.solve(
            (features.T * probs * (1 - probs)) @ features + PRIOR_WEIGHT * np.eye(2),
            gradient,
        )
        params -= step / max(np.abs(step).max(), 1)
    return tuple(params.tolist()) if params[0] > 0 else PRIOR_PLATT_PARAMS


def fit_toxicity(
    labelled_df: DataFrame,
    text_col: str = "text",
    label_col: str = "toxic",
    prior: float = 2.0,
    gap_cost: float = 0.2,
    max_forms: int = 2_000_000,
    max_calibration_rows: int = 100_000,
) -> ToxicityModel:
    """Fit a toxicity model on all rows labelled 1 or 0 (or true or false), ignoring any other label.

    Tokens are counted over all examples after dropping exact and near duplicates. All significant forms are kept.
    Each task must hold them in memory, so exceeding ``max_forms`` raises an error. The null distribution and Platt
    scaling are fitted on out-of-fold scores from 4-fold cross-validation; at most ``max_calibration_rows``
    of those scores are collected to the driver. A text with both labels counts once per label.
    Null text is treated as empty. If either class has no examples, nothing is classified as toxic.
    """
    label = F.col(quoted(label_col)).try_cast("double")
    folding_table = build_case_folding_table()
    examples = labelled_df.where(label.isin(0, 1)).select(
        F.make_valid_utf8(text_or_empty(text_col)).alias("text"),
        (label == 1).alias("is_toxic"),
    )
    with scratch_tables(labelled_df.sparkSession) as materialize:
        examples = materialize(_deduplicate_examples(examples, materialize))
        folds = [
            examples.where(f"pmod(key, {CALIBRATION_FOLDS}) = {n}")
            for n in range(CALIBRATION_FOLDS)
        ]
        fold_counts = union_with_tag(
            {n: count_forms(fold, folding_table) for n, fold in enumerate(folds)},
            "part",
        )
        # The last index matches no fold, so holding it out gives the counts over all examples.
        holdout_ids = range(len(folds) + 1)
        count_cols = ("n_toxic", "n_clean")
        sum_exprs = (
            F.expr(f"sum(if(part = {n}, 0, {col})) as {col}_without_{n}")
            for n in holdout_ids
            for col in count_cols
        )
        counts = materialize(fold_counts.groupBy("form").agg(*sum_exprs))

        def fit_lexicon(holdout_id: int) -> Lexicon:
            train_counts = counts.selectExpr(
                "form", *(f"{col}_without_{holdout_id} as {col}" for col in count_cols)
            )
            return Lexicon(
                *select_toxic_forms(
                    train_counts.where("n_toxic + n_clean > 0"), prior, max_forms
                ),
                gap_cost,
                folding_table,
            )

        *fold_lexicons, lexicon = map(fit_lexicon, holdout_ids)
        scans = materialize(union_all(map(_scans, folds, fold_lexicons)))
        null_distribution = _fit_null_distribution(scans.where("not is_toxic"))
        if not any(len(fold_lexicon.forms) for fold_lexicon in fold_lexicons):
            return ToxicityModel(lexicon, null_distribution)
        scored_df = materialize(
            scans.select(
                "key",
                "is_toxic",
                _compute_evidence(null_distribution).alias("evidence"),
            )
        )
        sample = sample_rows(scored_df, ["key"], max_calibration_rows).toArrow()
    return ToxicityModel(
        lexicon,
        null_distribution,
        _fit_platt_scaling(
            sample["evidence"].to_numpy(), sample["is_toxic"].to_numpy()
        ),
    )
