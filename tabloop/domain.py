"""Domain constants and helpers for the two supported datasets: network flows and card payments."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabloop.problems import Features

FLOW_FEATURES = Features.of(
    (f"feature{n}" for n in range(1, 42)), ("feature2", "feature3", "feature4")
)
PAYMENT_FEATURES = Features.of(
    (f"feature{n}" for n in range(1, 17)), ("feature1", "feature2")
)

# Flow features that are integer-valued apart from noise.
NEAR_DISCRETE_FEATURES = ("feature9", "feature10", "feature31", "feature41")

# Flow class labels, in the order used by every probability vector.
CLASSES = (
    "Denial of Service",
    "Exploits",
    "Information Gathering",
    "Malware",
    "Normal",
    "Other",
)
BENIGN_CLASS = "Normal"
FALLBACK_ATTACK = "Denial of Service"
CONSTANT_CLASS = "Other"

# Requests are served for two problems: binary attack detection and multiclass flow classification.
SERVED_PHASE = "phase-3"
BINARY_PROBLEM = "prob-1"
MULTICLASS_PROBLEM = "prob-2"
TRAIN_TABLES = {BINARY_PROBLEM: "train_binary", MULTICLASS_PROBLEM: "train_multi"}

# Each captured batch is one request. Health checks use the smoke-test id and are not real traffic.
BATCH_KEYS = ("prob_id", "batch_id")
SMOKE_TEST_ID = "123"

# A batch is flagged as drifted when its fraction of idle flows falls below the threshold for its problem.
STATE_FEATURE = "feature4"
IDLE_STATE = "IDL"
IDLE_STATE_CODE = 4
IDLE_MIN_THRESHOLDS = {BINARY_PROBLEM: 0.4, MULTICLASS_PROBLEM: 0.3}


def lookup_by_problem(values: dict[str, object]) -> Column:
    """Look up each row's ``prob_id`` in ``values``. Any id other than the binary problem is treated as multiclass."""
    return F.when(F.col("prob_id") == BINARY_PROBLEM, values[BINARY_PROBLEM]).otherwise(
        values[MULTICLASS_PROBLEM]
    )


def resolve_served_problem() -> Column:
    """Return the id of the problem whose model and dictionaries apply to each row."""
    return lookup_by_problem(
        {BINARY_PROBLEM: BINARY_PROBLEM, MULTICLASS_PROBLEM: MULTICLASS_PROBLEM}
    )
