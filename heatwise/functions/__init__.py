"""Column expressions shared by the operators. All are built-in Spark expressions."""

from heatwise.functions.grading import prediction, severity
from heatwise.functions.timeparse import parse_event_time
from heatwise.functions.validity import invalid_reason, is_valid_temperature

__all__ = [
    "parse_event_time",
    "is_valid_temperature",
    "invalid_reason",
    "severity",
    "prediction",
]
