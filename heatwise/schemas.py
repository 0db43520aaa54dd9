"""Declared schemas and column lists shared by the readers, writers and operators."""

from pyspark.sql import types as T

# The five model features, in the order the detector's scaler and forest use them.
FEATURES = [
    "temperature",
    "temp_change",
    "moving_avg_temp",
    "max_recent_temp",
    "min_recent_temp",
]

# Lower and upper validity bounds for temperatures, both exclusive.
VALID_LOW = 0.0
VALID_HIGH = 400.0

# Raw topic records, in the shape a message-stream source delivers them.
MESSAGES = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# Decoded message stream rows.
DECODED_MESSAGES = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("append_time", T.TimestampType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
    ]
)

# The feature table as the feature job writes it for readings.
FEATURE_TABLE = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("prev_temp", T.DoubleType()),
        T.StructField("temp_change", T.DoubleType()),
        T.StructField("moving_avg_temp", T.DoubleType()),
        T.StructField("max_recent_temp", T.DoubleType()),
        T.StructField("min_recent_temp", T.DoubleType()),
    ]
)

# The feature table of the CSV exports, keyed by file and line.
EXPORT_FEATURE_TABLE = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("prev_temp", T.DoubleType()),
        T.StructField("temp_change", T.DoubleType()),
        T.StructField("moving_avg_temp", T.DoubleType()),
        T.StructField("max_recent_temp", T.DoubleType()),
        T.StructField("min_recent_temp", T.DoubleType()),
    ]
)

# Alerts as the store lists them for all runs: readings have a record id, messages a place in the log.
ALERT_LIST = T.StructType(
    [
        T.StructField("run", T.StringType()),
        T.StructField("record_id", T.LongType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("anomaly_score", T.DoubleType()),
        T.StructField("severity", T.StringType()),
        T.StructField("detection_method", T.StringType()),
        T.StructField("alert_timestamp", T.TimestampType()),
    ]
)
