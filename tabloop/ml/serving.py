"""Batch scoring of accepted prediction requests."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloop import domain
from tabloop.domain import BINARY_PROBLEM, FLOW_FEATURES
from tabloop.ml.trees import TreeModel
from tabloop.operators.dictionary import UNKNOWN_CODE
from tabloop.operators.frames import union_all
from tabloop.operators.requests import decode_rows, share_of_rows


def with_integer_codes(rows: DataFrame) -> DataFrame:
    """Cast pre-encoded categorical columns to integer codes. Null or unparsable values become ``UNKNOWN_CODE``."""
    codes = {
        name: F.col(name).try_cast("double").try_cast("int")
        for name in FLOW_FEATURES.categories
    }
    return rows.withColumns(codes).fillna(UNKNOWN_CODE, list(codes))


def score_rows(
    rows: DataFrame, models: dict[str, TreeModel], encoded: bool = False
) -> DataFrame:
    """Replace the feature columns with ``score`` for the binary problem, or ``predicted`` otherwise."""
    rows = with_integer_codes(rows) if encoded else rows
    passthrough_cols = [
        name for name in rows.columns if name not in FLOW_FEATURES.names
    ]

    def score_problem(prob_id: str, model: TreeModel) -> DataFrame:
        output_exprs = (
            ["score", "string(null) as predicted"]
            if prob_id == BINARY_PROBLEM
            else ["double(null) as score", "predicted"]
        )
        return model.score(
            rows.where(domain.resolve_served_problem() == prob_id), encoded
        ).selectExpr(*passthrough_cols, *output_exprs)

    return union_all(score_problem(prob_id, model) for prob_id, model in models.items())


@dataclass(frozen=True)
class RequestScorer:
    """Computes each request's predictions, in row order, and its drift flag.

    Without ``models`` it runs in constant mode, predicting no attack or a fixed class. Set
    ``encoded`` when clients send categorical values as dictionary codes.
    """

    models: dict[str, TreeModel] | None = None
    detect_drift: bool = True
    encoded: bool = False

    def _drift(self) -> Column:
        idle_state = domain.IDLE_STATE_CODE if self.encoded else domain.IDLE_STATE
        is_below_threshold = share_of_rows(
            FLOW_FEATURES, domain.STATE_FEATURE, idle_state
        ) < domain.lookup_by_problem(domain.IDLE_MIN_THRESHOLDS)
        return is_below_threshold.cast("int") if self.detect_drift else F.lit(0)

    def respond(self, requests_df: DataFrame) -> DataFrame:
        """Return one row per accepted request, with ``scores`` (binary problem) or ``classes``, and ``drift``."""
        requests_df = requests_df.withColumn("drift", self._drift())
        metadata_cols = ["prob_id", "request_id", "received_at"]
        if self.models is None:
            scores, classes = (
                F.array_repeat(F.lit(value), F.size("rows"))
                for value in (0.0, domain.CONSTANT_CLASS)
            )
        else:
            # Each request arrived as a single record, so its predictions are safe to collect into one too.
            scored_df = score_rows(
                decode_rows(requests_df, FLOW_FEATURES, [*metadata_cols, "drift"]),
                self.models,
                self.encoded,
            )
            sorted_predictions = F.sort_array(
                F.collect_list(F.struct("row_pos", "score", "predicted"))
            )
            requests_df = scored_df.groupBy("request_no", *metadata_cols, "drift").agg(
                sorted_predictions.alias("answers")
            )
            scores = F.col("answers.score")
            classes = F.col("answers.predicted")
        is_binary = F.col("prob_id") == BINARY_PROBLEM
        prediction_cols = [
            F.when(is_binary, scores).alias("scores"),
            F.when(~is_binary, classes).alias("classes"),
        ]
        return requests_df.select(
            "request_no", *metadata_cols, *prediction_cols, "drift"
        )


def response_body() -> Column:
    """Serialise a response to the JSON that clients expect: ``id``, ``predictions`` and ``drift``."""

    def build_json(predictions_col: str) -> Column:
        return F.to_json(
            F.struct(
                F.col("request_id").alias("id"),
                F.col(predictions_col).alias("predictions"),
                "drift",
            )
        )

    return F.when(F.col("scores").isNotNull(), build_json("scores")).otherwise(
        build_json("classes")
    )
