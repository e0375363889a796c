"""Model evaluation metrics. Every metric is exact and can be computed per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabloop.functions.columns import is_finite
from tabloop.functions.probabilities import label_probability
from tabloop.operators.frames import checkpoint, fill_missing_report_rows
from tabloop.operators.joins import LookupTable, with_group_aggregates
from tabloop.operators.ordering import with_running_totals

MIN_PROBABILITY = 1e-15
LOW_CONFIDENCE_THRESHOLD = 0.5


def attach_labels(
    df: DataFrame, labels_df: DataFrame, label: str = "label", key: str = "row_id"
) -> DataFrame:
    """Join separately stored labels onto ``df`` as ``actual``. Rows without a label are dropped."""
    return df.join(
        labels_df.select(key, F.col(label).alias("actual")).dropna(subset="actual"), key
    )


def roc_auc(
    df: DataFrame, is_positive: Column, score: Column, groups: Sequence[str] = ()
) -> DataFrame:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as one half."""
    score_counts_df = df.groupBy(*groups, score.alias("_score")).agg(
        F.count_if(is_positive).alias("positives"),
        F.count_if(~is_positive).alias("negatives"),
    )
    concordant_pairs = F.expr("sum(positives * (negatives_before + negatives / 2))")
    return (
        with_running_totals(score_counts_df, groups, ["_score"], ["negatives"])
        .groupBy(*groups)
        .agg(
            F.sum("positives").alias("n_positive"),
            F.sum("negatives").alias("n_negative"),
            F.try_divide(
                concordant_pairs, F.sum("positives").cast("double") * F.sum("negatives")
            ).alias("auc"),
        )
    )


def accuracy(actual: Column, predicted: Column) -> Column:
    """Return an aggregate expression for the fraction of correct predictions."""
    return F.avg(actual.eqNullSafe(predicted).cast("double"))


def rmse(actual: Column, predicted: Column) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    return F.sqrt(F.avg((actual - predicted) ** 2))


def row_log_loss(actual: Column, probs: Column, classes: Sequence) -> Column:
    """Return the negative log probability of the true class."""
    return -F.log(
        F.greatest(label_probability(probs, actual, classes), F.lit(MIN_PROBABILITY))
    )


def log_loss(actual: Column, probs: Column, classes: Sequence) -> Column:
    """Return an aggregate expression for the mean of ``row_log_loss``."""
    return F.avg(row_log_loss(actual, probs, classes))


def classification_report(
    df: DataFrame, classes: Sequence, groups: Sequence[str] = ()
) -> DataFrame:
    """Compute accuracy and log loss from ``predicted`` and ``probs``, plus the majority class share of ``actual``."""
    per_class_df = df.groupBy(*groups, "actual").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("actual") == F.col("predicted")).alias("hits"),
        log_loss(F.col("actual"), F.col("probs"), classes).alias("loss"),
    )
    return per_class_df.groupBy(*groups).agg(
        F.expr("sum(n) as n_rows"),
        F.expr("sum(hits) / sum(n) as accuracy"),
        F.expr("sum(loss * n) / sum(n) as log_loss"),
        F.expr("max(n) / sum(n) as majority_share"),
    )


def confusion_matrix(df: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Count rows per ``actual`` and ``predicted`` class, including zeros, with ``rate`` normalized by actual class."""
    cell_keys = [*groups, "actual", "predicted"]
    counts_df = checkpoint(df.groupBy(*cell_keys).agg(F.count("*").alias("n_rows")))
    classes = counts_df.select(
        *groups, F.explode(F.array("actual", "predicted")).alias("actual")
    )
    classes = LookupTable.of(
        classes.distinct().withColumn("_group", F.struct(F.lit(0), *groups))
    )
    predicted_classes = classes.narrowed(
        lambda classes_df: classes_df.selectExpr("_group", "actual as predicted")
    )
    class_pairs_df = predicted_classes.join(classes.frame, ["_group"], "inner").drop(
        "_group"
    )
    class_total = F.sum("n_rows").over(Window.partitionBy(*groups, "actual"))
    return (
        class_pairs_df.join(counts_df, cell_keys, "left")
        .fillna(0, ["n_rows"])
        .withColumn("rate", F.try_divide("n_rows", class_total))
    )


def error_slices(
    df: DataFrame,
    benign_label: str,
    groups: Sequence[str] = (),
    confidence_threshold: float = LOW_CONFIDENCE_THRESHOLD,
) -> DataFrame:
    """Return wrong or low-confidence predictions with their ``slice_name`` and a count per slice and actual class."""
    is_misclassified = F.col("predicted") != F.col("actual")
    slice_name = (
        F.when(is_misclassified & (F.col("predicted") == benign_label), "missed_attack")
        .when(is_misclassified, "wrong")
        .when(F.col("confidence") < confidence_threshold, "unsure")
    )
    slices_df = checkpoint(
        df.withColumn("slice_name", slice_name).dropna(subset="slice_name")
    )
    return with_group_aggregates(
        slices_df, [*groups, "slice_name", "actual"], F.count("*").alias("n_alike")
    )


def select_best_runs(
    runs_df: DataFrame, problems: Sequence[str], higher_is_better: bool = True
) -> DataFrame:
    """Return the ``best`` run and ``n_candidates`` per ``problem``, among scored runs whose experiment starts with its name.

    Ties are broken by the latest start time, then by the smallest ``run_id``.
    """
    prefixes = F.array(
        *(
            F.substring("experiment", 1, length)
            for length in {len(name) for name in problems}
        )
    )
    scored_df = runs_df.where(F.expr(is_finite("validation_score")))
    candidates_df = scored_df.select(
        F.struct("*").alias("run"),
        F.explode(F.array_distinct(prefixes)).alias("problem"),
    )
    cost = F.col("run.validation_score") * (-1 if higher_is_better else 1)
    best_run = F.min_by(
        "run", F.struct(cost, -F.unix_micros("run.started_at"), "run.run_id")
    )
    best_runs_df = (
        candidates_df.where(F.col("problem").isin(list(problems)))
        .groupBy("problem")
        .agg(F.count("*").alias("n_candidates"), best_run.alias("best"))
    )
    return fill_missing_report_rows(
        best_runs_df, "problem", problems, counts=["n_candidates"]
    )
