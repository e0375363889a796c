"""Jobs that post-process and evaluate stored class probabilities from earlier models, and rank tracked experiment runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloop.domain import (
    CLASSES,
    FALLBACK_ATTACK,
    FLOW_FEATURES,
    BENIGN_CLASS,
    MULTICLASS_PROBLEM,
)
from tabloop.ml.registry import ModelRegistry
from tabloop.operators import metrics, predictions
from tabloop.operators.frames import union_all
from tabloop.sources.inputs import InputReader
from tabloop.sources.outputs import Workspace

GATE_MODEL = "phase-2_prob-1_boost_cv"
SCORED_TABLE = "train_external"


def _load_class_scores(inputs: InputReader) -> DataFrame:
    return predictions.usable_scores(inputs.table("model_scores"), len(CLASSES))


def _load_attack_scores(inputs: InputReader) -> DataFrame:
    scores = predictions.usable_scores(inputs.table("model_scores"), 2)
    return scores.select("row_id", "model_name", F.col("probs")[1].alias("attack_prob"))


def _load_labelled_predictions(inputs: InputReader) -> DataFrame:
    """Load the multiclass predictions joined to their true labels."""
    predictions_df = predictions.with_prediction(_load_class_scores(inputs), CLASSES)
    return metrics.attach_labels(predictions_df, inputs.table(SCORED_TABLE))


def soft_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one prediction per row by averaging the probabilities of all models that scored it."""
    ensemble_df = predictions.soft_vote(
        _load_class_scores(InputReader(spark, data_dir)), ["row_id"], CLASSES
    )
    return ensemble_df.selectExpr(
        "row_id", "int(n_scores) as n_models", "probs", "predicted", "confidence"
    )


def top_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two classes and the three highest probabilities for each prediction."""
    return predictions.with_top_classes(
        _load_class_scores(InputReader(spark, data_dir)), CLASSES
    ).drop("probs")


def confidence_override(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = predictions.MAX_UNSURE_CONFIDENCE
) -> DataFrame:
    """Override low-confidence benign predictions with an attack class, since false negatives cost more."""
    original = predictions.with_prediction(
        _load_class_scores(InputReader(spark, data_dir)), CLASSES, "original"
    ).drop("probs")
    final_prediction = predictions.override_unsure(
        F.col("original"), F.col("confidence"), BENIGN_CLASS, FALLBACK_ATTACK, threshold
    )
    return original.withColumns(
        {
            "predicted": final_prediction,
            "overridden": final_prediction != F.col("original"),
        }
    )


def gated_prediction(
    spark: SparkSession, data_dir: str, *, gate_model: str = GATE_MODEL
) -> DataFrame:
    """Override multiclass predictions with the benign class wherever the binary model predicts no attack."""
    inputs = InputReader(spark, data_dir)
    gate_scores = (
        _load_attack_scores(inputs)
        .where(F.col("model_name") == gate_model)
        .drop("model_name")
    )
    final_prediction = predictions.gate(
        F.col("original"), F.col("attack_prob"), BENIGN_CLASS
    ).alias("predicted")
    original = predictions.with_prediction(
        _load_class_scores(inputs), CLASSES, "original"
    )
    return original.join(gate_scores, "row_id", "left").select(
        "row_id", "model_name", "original", "attack_prob", final_prediction
    )


def prediction_lookup(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    model: str | None = None
) -> DataFrame:
    """Store one prediction per previously scored feature vector and look up captured rows in that table.

    Unmatched rows get no prediction unless ``model`` names a registered model to score them.
    """
    inputs = InputReader(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    row_keys = ["batch_id", "row_pos"]
    lookup_df = predictions.build_answers(
        inputs.table(SCORED_TABLE), _load_class_scores(inputs), FLOW_FEATURES, CLASSES
    )
    lookup_df = workspace.table("prediction_lookup").store(lookup_df)
    captured = inputs.captured(MULTICLASS_PROBLEM)
    if model is None:
        return predictions.look_up_answers(captured, lookup_df, FLOW_FEATURES, row_keys)
    joined_df = predictions.look_up_answers(
        captured, lookup_df, FLOW_FEATURES, [*row_keys, *FLOW_FEATURES.names]
    )
    fallback_df = (
        ModelRegistry(workspace)
        .resolve(model)
        .model.score(joined_df.where("n_scores = 0"))
    )
    return union_all(
        df.select(*row_keys, "predicted", "n_scores")
        for df in (joined_df.where("n_scores > 0"), fallback_df)
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each binary model, treating every non-benign class as positive."""
    inputs = InputReader(spark, data_dir)
    labelled_df = metrics.attach_labels(
        _load_attack_scores(inputs), inputs.table(SCORED_TABLE)
    )
    return metrics.roc_auc(
        labelled_df,
        F.col("actual") != BENIGN_CLASS,
        F.col("attack_prob"),
        ["model_name"],
    )


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and log loss for each multiclass model, along with a constant-class baseline accuracy."""
    return metrics.classification_report(
        _load_labelled_predictions(InputReader(spark, data_dir)),
        CLASSES,
        ["model_name"],
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of each multiclass model."""
    return metrics.confusion_matrix(
        _load_labelled_predictions(InputReader(spark, data_dir)), ["model_name"]
    )


def error_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slice predictions into missed attacks, other errors, and correct but low-confidence predictions."""
    slices_df = metrics.error_slices(
        _load_labelled_predictions(InputReader(spark, data_dir)).drop("probs"),
        BENIGN_CLASS,
        ["model_name"],
    )
    return slices_df.select(
        "row_id",
        "model_name",
        "slice_name",
        "actual",
        "predicted",
        "confidence",
        "n_alike",
    )


def best_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracked run with the highest validation score for each configured problem."""
    inputs = InputReader(spark, data_dir)
    best_runs = metrics.select_best_runs(
        inputs.table("model_runs"), [problem.name for problem in inputs.problems()]
    )
    return best_runs.select(
        "problem",
        "n_candidates",
        "best.run_id",
        "best.experiment",
        "best.validation_score",
        "best.params.max_depth",
    )
