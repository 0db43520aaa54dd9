"""Packing of the archive's batch files."""

import datetime as dt
import os

import pytest

from heatwise.operators.packing import PackedArchive, packed_lines, record_texts
from heatwise.sources.archive import json_archive_scan

AT = dt.datetime(2025, 9, 1)
# Batch files made up for these tests, some deliberately broken.
FILES = {
    "/a/1.json": '[\r\n {"record_id": 1, "temperature": NaN, "extra": {"a": [1, {"b": "]}"}]}},\n {"record_id": 2, "temperature": "ERR", "sensor_id": "\\"{é"}]\n',
    "/a/2.json": '{"record_id": 1, "temperature_celsius": 1.50}\r\n\n {"record_id": 1, "record_id": 7, "temperature": 2e1}',
    "/a/}3.json": '[{"location": "Halle \\u00e9"}, {}]',
    "/a/4.json": '[{"record_id": 1}, {"rec',
    "/a/5.json": "",
    "/a/6.json": "[]",
}


def listing(spark, files):
    rows = [(path, AT, len(text.encode()), bytearray(text.encode())) for path, text in files.items()]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")


def rows(df):
    return sorted(str(tuple(r)) for r in df.drop("packed_file", "packed_bytes").collect())


def packs(df):
    return {r["packed_file"]: r["packed_bytes"] for r in df.collect()}


def test_records_keep_their_spelling(spark):
    assert record_texts('[ {"a" : 1.50,\n"b":"[\\\\"} , {}]') == ['{"a" : 1.50, "b":"[\\\\"}', "{}"]
    assert record_texts("[]") == []
    lines = {(r["path"], r["position"]): r["line"] for r in packed_lines(listing(spark, FILES)).collect()}
    assert len(lines) == 6
    assert '"extra": {"a": [1, {"b": "]}"}]}' in lines["/a/1.json", 1] and '"ERR"' in lines["/a/1.json", 2]


def test_packed_archive_has_the_same_records(spark, tmp, monkeypatch):
    files = listing(spark, FILES)
    archive = PackedArchive(spark, f"{tmp}/packed", file_bytes=400)
    assert rows(archive.read(files)) == rows(json_archive_scan(files))
    with monkeypatch.context() as patch:  # stopped between writing and committing
        patch.setattr("heatwise.sources.commits.CommitLog.commit", lambda *_, **__: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            archive.pack(files)
    assert rows(archive.read(files)) == rows(json_archive_scan(files))
    archive.pack(files)
    first = archive.read(files)
    found = packs(first)
    assert rows(first) == rows(json_archive_scan(files)) and None not in found
    archive.pack(files)
    assert packs(archive.read(files)) == found
    more = listing(spark, FILES | {"/b/1.json": '[{"record_id": 9}]'})
    assert rows(archive.read(more)) == rows(json_archive_scan(more))
    archive.pack(more)
    assert rows(archive.read(more)) == rows(json_archive_scan(more)) and None not in packs(archive.read(more))


def test_packs_are_at_least_half_full(spark, tmp, sf0001):
    files = spark.read.parquet(os.path.join(sf0001, "archive_files.parquet"))
    archive = PackedArchive(spark, f"{tmp}/packed", file_bytes=5000)
    archive.pack(files)
    found = packs(archive.read(files))
    assert rows(archive.read(files)) == rows(json_archive_scan(files))
    assert len(found) > 2 and max(found.values()) <= 5000 and len(found) <= 1 + 2 * sum(found.values()) / 5000


def test_empty_listing(spark, tmp):
    archive = PackedArchive(spark, f"{tmp}/packed")
    archive.pack(listing(spark, {"/a": ""}))
    assert archive.read(listing(spark, {"/a": ""})).count() == 0
