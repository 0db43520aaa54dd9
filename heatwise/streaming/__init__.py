"""Structured Streaming jobs over the readings topic.

Sources are either the Kafka topic (:func:`heatwise.sources.messages.kafka_stream`) or a
folder of Parquet files holding topic records (:func:`file_stream`), which replays a
captured log. Every job checkpoints its progress, and its sinks are exactly-once file
sinks, so a stop and restart neither loses nor repeats rows.
"""

from heatwise.streaming.ingest import file_stream, run_to_end

__all__ = ["file_stream", "run_to_end"]
