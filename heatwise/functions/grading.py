"""Alert grading: the prediction label and the severity grade of an anomaly score."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Severity cut-offs on the offset anomaly score: below HIGH_BELOW is HIGH, below
# MEDIUM_BELOW is MEDIUM, any other flagged row is LOW, and unflagged rows are OK.
HIGH_BELOW = -0.2
MEDIUM_BELOW = -0.05
GRADES = ["HIGH", "MEDIUM", "LOW"]
DETECTION_METHOD = "IsolationForest"


def prediction(score: Column | str = "anomaly_score") -> Column:
    """-1 for an anomaly (score strictly below 0), else 1."""
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s < 0, F.lit(-1)).otherwise(F.lit(1)).cast("bigint")


def severity(score: Column | str = "anomaly_score", flagged: Column | str = "is_ml_anomaly",
             high: float = HIGH_BELOW, medium: float = MEDIUM_BELOW) -> Column:
    """First match wins: HIGH below ``high``, MEDIUM below ``medium``, LOW when flagged, OK."""
    s = F.col(score) if isinstance(score, str) else score
    f = F.col(flagged) if isinstance(flagged, str) else flagged
    return (
        F.when(s < F.lit(high), F.lit("HIGH"))
        .when(s < F.lit(medium), F.lit("MEDIUM"))
        .when(f, F.lit("LOW"))
        .otherwise(F.lit("OK"))
    )
