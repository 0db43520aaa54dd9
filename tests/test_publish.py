"""Messages as they are sent: the digits of numbers, and the way out and back through the stream jobs."""

import json
import random
import struct

from pyspark.sql import functions as F

from heatwise.functions.encoding import json_number
from heatwise.plans import jobs


def test_numbers_have_the_fewest_digits(spark):
    draw = random.Random(5)
    values = [struct.unpack("d", draw.randbytes(8))[0] for _ in range(2000)] + [draw.uniform(0, 400) for _ in range(2000)]
    values += [2e23, 1e23, 8.41e21, 2e-3, 5e-324, 2.2250738585072014e-308, 0.0, -0.0, 1e7, 12345678.9, 1e16, 1e-4, 1e-5, float("inf"), -float("inf")]
    values = [v for v in values if v == v]
    rows = spark.createDataFrame([(v,) for v in values], "x double").select("x", json_number(F.col("x")).alias("text")).collect()
    assert [r["text"] for r in rows] == [json.dumps(r["x"]) for r in rows]


def test_published_messages_come_back_through_a_stream(spark, sf0001, tmp):
    sent = jobs.message_publish_job(spark, sf0001, outbox=f"{tmp}/outbox")
    assert sent.count() == jobs.readings(spark, sf0001).count()
    # A broker adds partition, offset and time; here the test does.
    stamped = sent.select("key", "value", "topic", F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"))
    stamped.write.parquet(f"{tmp}/topic")
    stream = spark.readStream.schema(stamped.schema).parquet(f"{tmp}/topic")
    got = jobs.stream_ingest_job(spark, "no such folder", records=stream).select("sensor_id", F.col("temperature").cast("string"), "timestamp")
    expected = jobs.readings(spark, sf0001).select("sensor_id", F.col("temperature").cast("string"), "timestamp")
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()
