"""Feature encoding jobs that transform raw columns into model inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloop import domain
from tabloop.domain import BATCH_KEYS, BINARY_PROBLEM, FLOW_FEATURES, MULTICLASS_PROBLEM
from tabloop.functions.numbers import truncated
from tabloop.operators import batches, encoders, predictions, scaling
from tabloop.operators.correlation import indicator_correlations
from tabloop.operators.dictionary import CategoryDictionary, dictionary_entries
from tabloop.operators.frames import nullify_non_finite, union_with_tag
from tabloop.operators.joins import LookupTable
from tabloop.operators.profiles import NULL_TEXT
from tabloop.sources.inputs import InputReader
from tabloop.sources.outputs import Workspace

# Common values of the numeric flow features that are effectively categorical.
COMMON_VALUES = {
    "feature9": (0, 31, 62, 254),
    "feature10": (0, 29, 252),
    "feature19": (0, 255),
    "feature22": (0, 255),
}
# Numeric flow features to average, and the grouping keys (service and protocol).
GROUP_MEAN_COLUMNS = (
    "feature1",
    "feature5",
    "feature6",
    "feature7",
    "feature8",
    "feature35",
    "feature40",
)
GROUP_MEAN_KEYS = ("feature3", "feature2")


def _load_train_and_traffic(
    inputs: InputReader, columns: tuple[str, ...]
) -> tuple[DataFrame, DataFrame]:
    """Load the multiclass training data and traffic with a common schema, keyed by ``batch_id`` and ``row_no``."""
    train = inputs.table("train_multi").selectExpr(
        "'' as batch_id", "row_id as row_no", *columns
    )
    return train, inputs.traffic(MULTICLASS_PROBLEM).selectExpr(
        "batch_id", "row_pos as row_no", *columns
    )


def build_served_dictionary(inputs: InputReader) -> CategoryDictionary:
    """Fit category dictionaries on all training rows of both served problems."""
    return CategoryDictionary.fit(
        inputs.served_training(FLOW_FEATURES.categories),
        FLOW_FEATURES.categories,
        ["problem"],
    )


def encode_served(rows: DataFrame, dictionary: CategoryDictionary) -> DataFrame:
    """Encode flows of either served problem with the dictionary from ``build_served_dictionary``."""
    return dictionary.encode(
        rows.withColumn("problem", domain.resolve_served_problem()),
        FLOW_FEATURES.categories,
    ).drop("problem")


def fit_category_index(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit and store the category and label dictionaries of every configured problem."""
    inputs = InputReader(spark, data_dir)
    problems = inputs.problems()
    entries = {
        problem.name: dictionary_entries(
            inputs.training(problem),
            [*problem.features.categories, *problem.label_columns],
        ).withColumn("is_label", F.col("column_name") == problem.target)
        for problem in problems
    }
    dictionary = CategoryDictionary.from_entries(
        union_with_tag(entries, "problem"), ["problem", "is_label"]
    )
    dictionary_df = dictionary.table.select(
        "problem", "column_name", "category", "code", "is_label", "n_rows"
    )
    return Workspace(spark, work_dir).table("dictionaries").store(dictionary_df)


def apply_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the categorical features of each captured row with its problem's training dictionaries."""
    inputs = InputReader(spark, data_dir)
    return encode_served(
        inputs.captured().select(*BATCH_KEYS, "row_pos", *FLOW_FEATURES.categories),
        build_served_dictionary(inputs),
    )


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories that appear in a problem's traffic but not in its training table."""
    inputs = InputReader(spark, data_dir)
    traffic = inputs.traffic().withColumn("problem", domain.resolve_served_problem())
    return batches.find_unseen_categories(
        traffic,
        inputs.served_training(FLOW_FEATURES.categories),
        FLOW_FEATURES.categories,
        ["problem"],
    )


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode the binary problem's captured rows with each category's attack rate in training."""
    inputs = InputReader(spark, data_dir)
    captured = inputs.captured(BINARY_PROBLEM).select(
        "batch_id", "row_pos", *FLOW_FEATURES.categories
    )
    encoded = encoders.target_encode(
        captured, inputs.table("train_binary"), FLOW_FEATURES.categories, "label"
    )
    return encoded.drop(*FLOW_FEATURES.categories)


def group_target_rate(
    spark: SparkSession, data_dir: str, *, column: str = "feature1"
) -> DataFrame:
    """Join each payment to the fraud rate of its job title, with a flag for the highest rate."""
    payments = InputReader(spark, data_dir).table("train_payments")
    rates = LookupTable.of(encoders.category_rates(payments, column, "label"))
    return rates.join(payments.select("row_id", column), [column]).fillna(
        False, ["is_top_rate"]
    )


def top_rate_categories(
    spark: SparkSession, data_dir: str, *, column: str = "feature1"
) -> DataFrame:
    """Return the job titles tied for the highest fraud rate, with their payment counts."""
    payments = InputReader(spark, data_dir).table("train_payments")
    return (
        encoders.category_rates(payments, column, "label")
        .where("is_top_rate")
        .drop("is_top_rate")
    )


def one_hot_correlation(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    column: str = "feature2",
) -> DataFrame:
    """One-hot encode the merchant category, write the indicators, and correlate them with each other and the fraud label."""
    payments = InputReader(spark, data_dir).table("train_payments")
    indicators = encoders.one_hot_encode(
        payments.select("row_id", column), column
    ).drop(column)
    Workspace(spark, work_dir).table(f"indicators/{column}").replace(indicators)
    return indicator_correlations(payments, column, "label")


def discretize_features(
    spark: SparkSession, data_dir: str, *, table: str = "train_multi"
) -> DataFrame:
    """Truncate near-discrete features to integers and add ``<column>_kept`` string columns that keep only common values."""
    integer_columns = (
        truncated(F.col(name)).alias(name) for name in domain.NEAR_DISCRETE_FEATURES
    )
    common_value_columns = (
        encoders.replace_unlisted_values(truncated(F.col(name)), values).alias(
            f"{name}_kept"
        )
        for name, values in COMMON_VALUES.items()
    )
    return (
        InputReader(spark, data_dir)
        .table(table)
        .select("row_id", *integer_columns, *common_value_columns)
    )


def collapse_rare(
    spark: SparkSession,
    data_dir: str,
    *,
    min_share: float = encoders.RARE_SHARE_THRESHOLD,
) -> DataFrame:
    """Replace rare categories with 'other', separately for training data and traffic."""
    train, traffic = _load_train_and_traffic(
        InputReader(spark, data_dir), FLOW_FEATURES.categories
    )
    sources = {
        "train": encoders.collapse_rare_categories(
            train, FLOW_FEATURES.categories, min_share
        ),
        "captured": encoders.collapse_rare_categories(
            traffic, FLOW_FEATURES.categories, min_share, also=[NULL_TEXT]
        ),
    }
    return union_with_tag(sources, "source")


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise numeric features in training data and traffic to z-scores, using the training statistics."""
    train, traffic = _load_train_and_traffic(
        InputReader(spark, data_dir), FLOW_FEATURES.numeric
    )
    return scaling.Scaler.fit(train, FLOW_FEATURES.numeric).transform(
        union_with_tag({"train": train, "captured": traffic}, "source")
    )


def box_cox(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "train_multi",
    column: str = "feature6",
) -> DataFrame:
    """Apply a Box-Cox transform to make a skewed feature approximately standard normal."""
    return scaling.box_cox(
        InputReader(spark, data_dir).table(table).select("row_id", column), column
    ).drop(column)


def normalize_floats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove serialisation noise from captured numeric features so they can be compared for exact equality."""
    captured = (
        InputReader(spark, data_dir)
        .captured()
        .select(*BATCH_KEYS, "row_pos", *FLOW_FEATURES.numeric)
    )
    return predictions.normalize_floats(
        nullify_non_finite(captured, FLOW_FEATURES.numeric), FLOW_FEATURES.numeric
    )


def group_mean_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich external flows with the training means of selected features, per service and per protocol."""
    inputs = InputReader(spark, data_dir)
    external = inputs.table("train_external").select("row_id", *sorted(GROUP_MEAN_KEYS))
    return encoders.add_group_mean_features(
        external, inputs.table("train_multi"), GROUP_MEAN_COLUMNS, GROUP_MEAN_KEYS
    )
