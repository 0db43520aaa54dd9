"""The jobs: each takes a session and the folder holding the Parquet tables
(``sensor_readings``, ``sensor_messages``, ``archive_files``, ``export_files``) and returns
a DataFrame. Jobs that write (feature folders, archives, alert stores, models) take output
paths as arguments and default to fresh folders under the session's checkpoint root.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatwise.functions.grading import DETECTION_METHOD, severity
from heatwise.operators import archive as arch
from heatwise.operators.alerts import alert_causes
from heatwise.operators.alerts import alerts as flagged
from heatwise.operators.alerts import anomaly_rate as rate
from heatwise.operators.alerts import run_time, severity_counts, stamp
from heatwise.operators.alerts import top_alerts as lowest_alerts
from heatwise.operators.backtest import backtest
from heatwise.operators.episodes import alert_episodes as episodes
from heatwise.operators.episodes import sensor_silence, stuck_sensors
from heatwise.operators.feature_table import FEATURES as FEATURE_COLUMNS
from heatwise.operators.feature_table import FeatureTable
from heatwise.operators.features import feature_matrix as to_matrix
from heatwise.operators.features import rolling_features as rolling
from heatwise.operators.features import sensor_state_snapshot as snapshot
from heatwise.operators.forest import IsolationForestModel, fit_forest, with_raw_scores
from heatwise.operators.latest import with_latest
from heatwise.operators.messages import late_message_report as late_report
from heatwise.operators.messages import redelivered_messages as redelivered
from heatwise.operators.quantile import approx_quantile, exact_quantile
from heatwise.operators.packing import PACKED_BYTES, PackedArchive
from heatwise.operators.percentiles import daily_sketches, trailing_percentiles
from heatwise.operators.readings import invalid_reading_report as invalid_report
from heatwise.operators.readings import invalid_readings, valid_readings as keep_valid, with_event_time
from heatwise.operators.scaling import (
    EmptyTrainingData, feature_drift, fit_scaler, scaler_aggregates, scaler_from_row, scaler_table, standardize,
)
from heatwise.operators.summaries import daily_sensor_summary as daily
from heatwise.operators.summaries import stage_counts as counts_by_stage
from heatwise.operators.summaries import temperature_summary as summarize
from heatwise.schemas import ALERT_LIST, EXPORT_FEATURE_TABLE, FEATURE_TABLE, FEATURES
from heatwise.session import read_table, spread, table_path, work_path
from heatwise.sources import archive as archive_src
from heatwise.sources import exports
from heatwise.sources import messages as msg
from heatwise.sources.alert_store import read_alerts, write_alerts
from heatwise.sources.csv_io import read_features, write_features

log = logging.getLogger("heatwise")

READING_IDS = ["record_id", "sensor_id", "event_time"]
EXPORT_IDS = ["path", "line_number", "sensor_id", "event_time"]
ARCHIVE_IDS = ["path", "position", "sensor_id", "event_time"]
MESSAGE_IDS = ["partition", "offset", "sensor_id", "event_time"]
ALERT_TAIL = ["ml_prediction", "anomaly_score", "is_ml_anomaly", "severity", "detection_method", "alert_timestamp"]


# ---- inputs -------------------------------------------------------------------------

def readings(spark: SparkSession, folder: str, spread_out: bool = True) -> DataFrame:
    return read_table(spark, folder, "sensor_readings", spread_out)


def materialize(df: DataFrame, name: str, observe: list | None = None):
    """Writes ``df`` once as Parquet under the checkpoint root and reads it back, so jobs
    that pass over it several times (fitting, thresholds, writing) neither recompute its
    lineage nor depend on executor-local cache, and the lineage is cut.

    With ``observe`` (aggregate expressions) the aggregates are computed during the same
    write and returned as a second value."""
    spark = df.sparkSession
    path = work_path(spark, name)
    if observe:
        seen = Observation(name)
        df.observe(seen, *observe).write.parquet(path, compression="zstd")
        return spread(spark.read.parquet(path)), seen.get
    df.write.parquet(path, compression="zstd")
    return spread(spark.read.parquet(path))


# ---- readings: parsing, validity, summaries -----------------------------------------

def event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading's timestamp text and the UTC instant it spells (null when invalid)."""
    return with_event_time(readings(spark, folder)).select("record_id", "timestamp", "event_time")


def valid_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with a real temperature strictly between 0 and 400, plus event_time."""
    return with_event_time(keep_valid(readings(spark, folder)))


def quarantine_invalid_readings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every reading the validity filter drops, with its reason, written to a quarantine
    table (Parquet) and returned as read back."""
    dropped = invalid_readings(readings(spark, folder)).select(
        "record_id", "sensor_id", "temperature", "timestamp", "reason"
    )
    out = out or work_path(spark, "quarantine-readings")
    dropped.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def invalid_reading_report(spark: SparkSession, folder: str) -> DataFrame:
    """Readings and sensors per validity problem, plus unparsed times; zeros included."""
    return invalid_report(readings(spark, folder))


def temperature_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, maximum and minimum of all recorded temperatures, unfiltered."""
    return summarize(readings(spark, folder))


def temperature_summary_by_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """The same per sensor id as exact text (null is one group)."""
    return summarize(readings(spark, folder), by=["sensor_id"])


def daily_sensor_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and UTC day: statistics of valid temperatures, first and last time."""
    return daily(valid_readings(spark, folder))


def temperature_percentile_job(spark: SparkSession, folder: str, summaries: str | None = None) -> DataFrame:
    """Per sensor and UTC day, median and 95th percentile of the week that ends with that day, from
    stored daily summaries (in ``summaries``, replaced by each run)."""
    summaries = summaries or work_path(spark, "daily-sketches")
    daily_sketches(valid_readings(spark, folder)).write.mode("overwrite").parquet(summaries)
    return trailing_percentiles(spark.read.parquet(summaries), {"median_temperature": 0.5, "p95_temperature": 0.95})


def hourly_sensor_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and UTC hour: statistics of valid temperatures, for dashboards and
    long-range trends."""
    from heatwise.operators.summaries import hourly_sensor_summary as hourly

    return hourly(valid_readings(spark, folder))


def sensor_id_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor ids written several ways (case, surrounding spaces), per spelling with its
    reading count: they form separate feature groups, so they are worth fixing upstream."""
    from heatwise.operators.summaries import sensor_id_variants as variants

    return variants(readings(spark, folder))


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows loaded, with a parsed time, valid, and with complete features."""
    return counts_by_stage(readings(spark, folder))


# ---- readings: features --------------------------------------------------------------

def rolling_features(spark: SparkSession, folder: str) -> DataFrame:
    """Previous temperature, change, and three-reading mean, maximum and minimum for each
    valid reading, per sensor in (event_time nulls first, record_id, temperature) order."""
    feats = rolling(valid_readings(spark, folder), order=("record_id", "temperature"))
    return feats.select(*FEATURE_TABLE.fieldNames())


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows with all five model features, reduced to ids and features."""
    return to_matrix(rolling_features(spark, folder), ids=READING_IDS)


def sensor_state_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor group: valid readings, the last one and the temperature before it."""
    return snapshot(rolling_features(spark, folder))


def feature_table_roundtrip(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Writes the feature table as compressed CSV with a header (replacing the folder) and reads
    it back with the declared schema."""
    out = out or work_path(spark, "features-csv")
    write_features(rolling_features(spark, folder), out, compression="gzip")
    return read_features(spark, out, FEATURE_TABLE)


# ---- detector -----------------------------------------------------------------------

@dataclass
class Detection:
    """The outcome of one detector run."""

    model: IsolationForestModel
    scored: DataFrame
    alerts: DataFrame
    counts: dict


def detect(matrix: DataFrame, ids: list[str], at: dt.datetime | None = None, store: str | None = None,
           model_path: str | None = None, n_trees: int = 100, max_samples: int = 256,
           contamination: float = 0.05, seed: int = 42, columns: Sequence[str] = FEATURES) -> Detection:
    """Fits one isolation forest on all rows of ``matrix``, scores the same rows and grades
    the flagged ones. With ``store`` the alerts are appended there (partitioned by
    severity, nothing written when there are none) and returned as read back; with
    ``model_path`` the model info and the whole model are saved. Scored rows and alerts have the
    ``columns`` of ``matrix`` besides ``ids``.
    """
    spark = matrix.sparkSession
    # The scaler statistics are observed while the matrix is written: no separate pass.
    matrix, stats = materialize(matrix.select(*dict.fromkeys([*ids, *FEATURES, *columns])), "feature-matrix", observe=scaler_aggregates())
    model = fit_forest(matrix, ids=ids, n_trees=n_trees, max_samples=max_samples,
                       contamination=contamination, seed=seed, fit_offset=False,
                       scaler=scaler_from_row(stats))
    # Score every training row once; the threshold passes and the alerts read the result.
    raw = materialize(with_raw_scores(model, matrix).select(*ids, *columns, "raw_score"), "raw-scores")
    model.offset = exact_quantile(raw, "raw_score", contamination, n=model.training_rows)
    if model_path:
        model.save(spark, model_path)
    at = at or run_time()
    scored = stamp(model.grade_raw(raw).drop("raw_score"), at)
    found = flagged(scored).select(*ids, *columns, *ALERT_TAIL)
    if store:
        found, seen = materialize(found, "alerts", observe=[F.count(F.lit(1)).alias("alerts")])
        n_alerts = seen["alerts"]
        write_alerts(found, store, rows=n_alerts)
    else:
        n_alerts = found.count()
    counts = {"training_rows": model.training_rows, "alerts": n_alerts, "offset": model.offset}
    log.info("detector: %s", counts)
    return Detection(model=model, scored=scored, alerts=found, counts=counts)


def _reading_detection(spark: SparkSession, folder: str, **kw) -> Detection:
    return detect(feature_matrix(spark, folder), READING_IDS, **kw)


def readings_to_alerts_job(spark: SparkSession, folder: str, store: str | None = None,
                           model_path: str | None = None) -> DataFrame:
    """Readings to features, one isolation forest over all sensors and graded alerts,
    appended to the alert store, with the model saved beside it."""
    store = store or work_path(spark, "alert-store")
    model_path = model_path or work_path(spark, "model")
    result = _reading_detection(spark, folder, store=store, model_path=model_path)
    log.info("rows loaded: %d", readings(spark, folder, spread_out=False).count())
    return result.alerts


def scaler_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and population deviation (1 when 0) of the five model features."""
    return scaler_table(spark, fit_scaler(feature_matrix(spark, folder)))


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """The feature matrix with each model feature centred and scaled."""
    matrix, stats = materialize(feature_matrix(spark, folder), "feature-matrix", observe=scaler_aggregates())
    return standardize(matrix, scaler_from_row(stats), keep=READING_IDS)


def forest_fit(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 isolation trees grown on the standardized feature matrix, as node rows:
    tree_id, node_id, depth, feature (null at leaves), threshold, n_samples."""
    model = fit_forest(materialize(feature_matrix(spark, folder), "feature-matrix"), fit_offset=False)
    return model.node_frame(spark)


def forest_raw_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The raw isolation score of every feature row, -2^(-mean path length / c(psi))."""
    matrix = materialize(feature_matrix(spark, folder), "feature-matrix")
    model = fit_forest(matrix, fit_offset=False)
    return with_raw_scores(model, matrix).select(*READING_IDS, "raw_score")


def approx_score_threshold(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """The offset as an approximate 5th percentile of training raw scores, one pass with a
    bounded sketch per task, beside the exact one for comparison."""
    matrix = materialize(feature_matrix(spark, folder), "feature-matrix")
    model = fit_forest(matrix, fit_offset=False)
    raw = materialize(with_raw_scores(model, matrix.select(*FEATURES)).select("raw_score"), "raw-scores")
    approx = approx_quantile(raw, "raw_score", model.contamination, accuracy)
    exact = exact_quantile(raw, "raw_score", model.contamination, n=model.training_rows)
    return spark.createDataFrame(
        [(model.training_rows, model.contamination, accuracy, approx, exact)],
        "training_rows bigint, contamination double, accuracy int, approx_offset double, exact_offset double",
    )


def forest_train_job(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Fits scaler, trees and offset on all feature rows and saves the whole model; returns
    the saved model info as read back."""
    model_path = model_path or work_path(spark, "model")
    train(spark, folder, model_path)
    info = IsolationForestModel.load(spark, model_path)
    return info.info_frame(spark)


def train(spark: SparkSession, folder: str, model_path: str) -> DataFrame:
    """Fits the detector on all feature rows and saves it; returns these rows as stored."""
    matrix = materialize(feature_matrix(spark, folder), "feature-matrix")
    fit_forest(matrix).save(spark, model_path)
    return matrix


def forest_score_job(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Scores every feature row with a saved model (trained first when no path is given),
    grading each row by severity."""
    if model_path is None:
        model_path = work_path(spark, "model")
        matrix = train(spark, folder, model_path)
    else:
        matrix = feature_matrix(spark, folder)
    model = IsolationForestModel.load(spark, model_path)
    scored = stamp(model.transform(matrix))
    return scored.select(*READING_IDS, "anomaly_score", "ml_prediction", "is_ml_anomaly", "severity")


def anomaly_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged rows, scored rows and their percentage, which is null without rows."""
    try:
        scored = _reading_detection(spark, folder).scored
    except EmptyTrainingData:
        if not feature_matrix(spark, folder).isEmpty():
            raise
        return spark.range(1).selectExpr("0L AS anomalies", "0L AS total", "CAST(NULL AS DOUBLE) AS anomaly_percent")
    return rate(scored).select("anomalies", "total", "anomaly_percent")


def anomaly_rate_by_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """The same per sensor, for one detector over all sensors."""
    return rate(_reading_detection(spark, folder).scored, by=["sensor_id"]).select(
        "sensor_id", "anomalies", "total", "anomaly_percent"
    )


def top_alerts(spark: SparkSession, folder: str, k: int = 50) -> DataFrame:
    """The ``k`` lowest-scoring alerts, ties by record_id."""
    return lowest_alerts(_reading_detection(spark, folder).alerts, k=k)


def alert_severity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts and affected sensors per severity grade."""
    return severity_counts(_reading_detection(spark, folder).alerts)


def alert_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive alerts of a sensor merged into incidents. Rows keep their place from the feature
    step, so they are neither sorted again nor, but for alerts, moved again."""
    feats = rolling(valid_readings(spark, folder), order=("record_id", "temperature"), place="place")
    matrix = to_matrix(feats, ids=[*READING_IDS, "place"])
    return episodes(detect(matrix, READING_IDS, columns=["place"]).scored, place="place")


def alert_location_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each alert with the location and device status that the archive has for its sensor at that
    time. Letter case and spaces around a sensor id don't matter."""
    def sensor(rows: DataFrame) -> DataFrame:
        return rows.withColumn("sensor", F.translate(F.trim("sensor_id"), ascii_lowercase, ascii_uppercase))

    found = readings_to_alerts_job(spark, folder)
    records = with_event_time(json_archive_scan(spark, folder).where("location is not null"))
    records = sensor(records).select("sensor", "event_time", "path", "position", "location", "device_status", F.col("event_time").alias("located_at"))
    records = materialize(records, "locations")  # the time lines are read several times
    alerts = sensor(found.select(*READING_IDS, "temperature", "anomaly_score", "severity"))
    take = ["location", "device_status", "located_at"]
    return with_latest(alerts, records, "sensor", "event_time", ["path", "position"], take).drop("sensor")


def alert_cause_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each alert with the model feature that contributes most to it, its value and its usual value."""
    result = _reading_detection(spark, folder)
    causes = alert_causes(result.alerts, result.model)
    return causes.select(*READING_IDS, "anomaly_score", "severity", "cause", "cause_value", "usual_value", "score_without_cause")


def detector_backtest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per week, what a detector fitted on all earlier weeks flags in it."""
    return backtest(materialize(feature_matrix(spark, folder), "feature-matrix"))


# ---- CSV exports --------------------------------------------------------------------

def export_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "export_files")


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings, one per well-formed line of every CSV export file."""
    return exports.csv_scan(export_files(spark, folder))


def export_line_quarantine(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Export lines that cannot be read as readings, with the reason, written to a
    quarantine table and returned as read back."""
    out = out or work_path(spark, "quarantine-export-lines")
    exports.export_line_quarantine(export_files(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def export_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file: lines, rows, rejected, valid, sensors and time range."""
    return exports.export_file_summary(export_files(spark, folder))


def export_features(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling features of the valid export readings, ordered by (event_time nulls first,
    temperature, path, line_number)."""
    rows = with_event_time(keep_valid(csv_scan(spark, folder)))
    feats = rolling(rows, order=("temperature", "path", "line_number"))
    return feats.select(*EXPORT_FEATURE_TABLE.fieldNames())


def sensor_feature_job(spark: SparkSession, folder: str, out: str | None = None,
                       quarantine: str | None = None) -> DataFrame:
    """CSV exports to the feature table: malformed lines go to a quarantine, the features
    are written as CSV with a header (replacing the folder) and read back with the
    declared schema."""
    out = out or work_path(spark, "export-features")
    export_line_quarantine(spark, folder, quarantine)
    write_features(export_features(spark, folder), out)
    return read_features(spark, out, EXPORT_FEATURE_TABLE)


def anomaly_detection_job(spark: SparkSession, folder: str, features_path: str | None = None,
                          store: str | None = None, model_path: str | None = None) -> DataFrame:
    """The feature folder of the CSV exports to graded alerts: one isolation forest,
    alerts appended to the store, model info and the whole model saved, the stage counts
    and the 50 lowest-scoring alerts reported."""
    features_path = features_path or work_path(spark, "export-features")
    sensor_feature_job(spark, folder, features_path)
    feats = read_features(spark, features_path, EXPORT_FEATURE_TABLE)
    store = store or work_path(spark, "alert-store")
    model_path = model_path or work_path(spark, "model")
    result = detect(to_matrix(feats, ids=EXPORT_IDS), EXPORT_IDS, store=store, model_path=model_path)
    log.info("rows loaded: %d, training rows: %d, alerts: %d", feats.count(),
             result.counts["training_rows"], result.counts["alerts"])
    for row in lowest_alerts(result.alerts, tiebreak=("path", "line_number"),
                             columns=("sensor_id", "path", "line_number", "temperature", "anomaly_score",
                                      "severity", "alert_timestamp")).collect():
        log.info("alert: %s", row.asDict())
    return result.alerts


# ---- JSON archive -------------------------------------------------------------------

def archive_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "archive_files")


def json_archive_scan(spark: SparkSession, folder: str) -> DataFrame:
    """One canonical record per archived reading, arrays and JSON Lines alike."""
    return archive_src.json_archive_scan(archive_files(spark, folder))


def archive_corrupt_files(spark: SparkSession, folder: str) -> DataFrame:
    """Archive files that are empty or do not parse."""
    return archive_src.archive_corrupt_files(archive_files(spark, folder))


def archive_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Each archive file with its name, size and modification time."""
    return archive_src.archive_listing(archive_files(spark, folder))


def archive_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Total size, file count and last update of the archive."""
    return arch.archive_usage(archive_files(spark, folder))


def archive_batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per archived file: records, readings and their statistics, and sensors."""
    return arch.archive_batch_summary(json_archive_scan(spark, folder))


def archive_sensor_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: archived records, readings and their statistics, and files."""
    return arch.archive_sensor_summary(json_archive_scan(spark, folder))


def archive_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive totals and the unfiltered statistics of archived temperatures."""
    files = archive_files(spark, folder)
    return arch.archive_report(files, archive_src.json_archive_scan(files))


def features_from_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling features of valid archived records, ordered by (event_time nulls first,
    path, position)."""
    rows = with_event_time(keep_valid(json_archive_scan(spark, folder)))
    feats = rolling(rows, order=("path", "position"))
    return feats.select("path", "position", "sensor_id", "event_time", "temperature", "prev_temp",
                        "temp_change", "moving_avg_temp", "max_recent_temp", "min_recent_temp")


def archive_to_alerts_job(spark: SparkSession, folder: str, store: str | None = None,
                          model_path: str | None = None) -> DataFrame:
    """Archived readings to features, one isolation forest and graded alerts appended to
    the alert store, with the model saved."""
    store = store or work_path(spark, "alert-store")
    model_path = model_path or work_path(spark, "model")
    matrix = to_matrix(features_from_archive(spark, folder), ids=ARCHIVE_IDS)
    return detect(matrix, ARCHIVE_IDS, store=store, model_path=model_path).alerts


def reading_archive_job(spark: SparkSession, folder: str, archive: str | None = None,
                        batch_time: dt.datetime | None = None, listing: str | None = None) -> DataFrame:
    """Archives all readings as one named JSON batch (replacing a batch of that name), writes the
    list of the archive's files with size and time to the table ``listing``, reports their total
    size, and returns the batch as read back."""
    archive, listing = archive or work_path(spark, "archive"), listing or work_path(spark, "archive-listing")
    name = arch.write_batch(readings(spark, folder), archive, batch_time)
    archive_src.archive_listing(archive_src.read_archive_folder(spark, archive)).write.mode("overwrite").parquet(listing)
    usage = arch.archive_usage(spark.read.parquet(listing)).first()
    log.info("archive %s: %s", archive, usage.asDict() if usage else None)
    stored = arch.read_stored(spark, archive).filter(F.col("batch") == name)
    return stored.select("batch", "record_id", "sensor_id", "temperature_celsius", "humidity_percent", "timestamp")


def archive_batch_upsert(spark: SparkSession, folder: str, archive: str | None = None,
                         batch_time: dt.datetime | None = None) -> DataFrame:
    """Writes all readings as batch B of an archive folder, replacing only an earlier batch of
    that name, and returns the archive as read back. A folder without records is first filled
    from the archive files, one batch per name; the files of other batches stay as they are."""
    archive = archive or work_path(spark, "archive")
    if not arch.holds_records(spark, archive):
        existing = json_archive_scan(spark, folder).select(
            "record_id", "sensor_id", F.col("temperature").alias("temperature_celsius"),
            F.col("humidity").alias("humidity_percent"), "pressure_hpa", "timestamp", "location",
            "device_status", archive_src_batch().alias("batch"),
        )
        arch.write_records_by_batch(existing, archive)
    arch.write_batch(readings(spark, folder), archive, batch_time)
    return arch.read_stored(spark, archive).select(
        "batch", "record_id", "sensor_id", F.col("temperature_celsius").alias("temperature"), "timestamp"
    )


def archive_compaction_job(spark: SparkSession, folder: str, packed: str | None = None, file_bytes: int = PACKED_BYTES) -> DataFrame:
    """Packs the archive's batch files into files of at most ``file_bytes`` in the folder ``packed`` and
    returns the records of the packed archive. Running it again packs only files that are new."""
    files = archive_files(spark, folder)
    archive = PackedArchive(spark, packed or work_path(spark, "packed-archive"), file_bytes)
    archive.pack(files)
    return archive.read(files)


def archive_src_batch():
    return arch.batch_of_path("path")


# ---- messages -----------------------------------------------------------------------

def sensor_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_messages")


def message_decode_errors(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Messages whose value is not a readable JSON object, written to a quarantine table
    and returned as read back."""
    out = out or work_path(spark, "quarantine-messages")
    msg.message_decode_errors(sensor_messages(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def decoded_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The whole message log decoded in one batch."""
    return msg.decode_messages(sensor_messages(spark, folder))


def redelivered_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of messages delivered more than once with identical key and value."""
    return redelivered(sensor_messages(spark, folder))


def late_message_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: messages, late arrivals and the largest lateness in seconds. The decoded
    log is written once, as the bucket check and the window both read it."""
    cols = ["partition", "offset", "append_time", "sensor_id", "event_time"]
    return late_report(materialize(decoded_messages(spark, folder).select(*cols), "decoded-messages"))


def features_from_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling features over the whole decoded message log, ordered by (event_time nulls
    first, partition, offset)."""
    cols = ["partition", "offset", "sensor_id", "event_time", "temperature"]
    rows = materialize(keep_valid(decoded_messages(spark, folder)).select(*cols), "decoded-messages")
    feats = rolling(rows, order=("partition", "offset"))
    return feats.select("partition", "offset", "sensor_id", "event_time", "temperature", "prev_temp",
                        "temp_change", "moving_avg_temp", "max_recent_temp", "min_recent_temp")


def feature_table_refresh_job(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Keeps a stored feature table current: the messages of each day on which they arrived are a
    batch of their own, and late ones also correct the stored rows that follow them. With a ``table``
    folder of an earlier run, only days that it lacks are applied."""
    columns = ["partition", "offset", "sensor_id", "event_time", "temperature"]
    added = F.date_from_unix_date(F.floor(F.unix_micros("append_time") / 86_400_000_000).cast("int")).alias("added")
    log = work_path(spark, "messages-by-day")
    keep_valid(decoded_messages(spark, folder)).select(*columns, added, added.alias("day")).write.partitionBy("day").parquet(log)
    messages = spark.read.parquet(log)
    features = FeatureTable(spark, table or work_path(spark, "feature-table"))
    for row in messages.select("day").distinct().orderBy("day").collect():
        features.apply(messages.where(F.col("day") == F.lit(row["day"])), str(row["day"]))
    return features.read().select(*columns, *FEATURE_COLUMNS, "changed_on")


def feature_drift_report(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """How far the features of the message log have moved from those a saved detector was
    trained on (trained on the readings first when no path is given), to tell when to refit."""
    if model_path is None:
        model_path = work_path(spark, "model")
        forest_train_job(spark, folder, model_path)
    model = IsolationForestModel.load(spark, model_path)
    scaler = {"features": model.features, "mean": model.scaler_mean, "scale": model.scaler_scale}
    return feature_drift(to_matrix(features_from_messages(spark, folder), ids=MESSAGE_IDS), scaler)


def message_publish_job(spark: SparkSession, folder: str, servers: str | None = None, outbox: str | None = None) -> DataFrame:
    """Sends every reading as a UTF-8 JSON message keyed by sensor to the topic temp-data of the brokers
    ``servers``. Without brokers the messages go to the folder ``outbox``, for a later transfer."""
    out = msg.to_messages(readings(spark, folder))
    if servers:
        msg.publish(out, servers)
        return out
    outbox = outbox or work_path(spark, "outbox")
    out.write.mode("append").parquet(outbox)
    return spark.read.schema(out.schema).parquet(outbox)


# ---- all sources --------------------------------------------------------------------

def normalize_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of all four sources in one shape, tagged with their source."""
    from heatwise.operators.normalize import normalize

    return normalize(
        readings=readings(spark, folder),
        messages=decoded_messages(spark, folder),
        archive=json_archive_scan(spark, folder),
        exports=csv_scan(spark, folder),
    )


def reading_history_job(spark: SparkSession, folder: str, out: str | None = None, quarantine: str | None = None) -> DataFrame:
    """The readings of all four sources as one history without duplicates, stored by UTC day;
    rows without a valid temperature or time go to ``quarantine`` with the reason. Running it
    again replaces both."""
    from heatwise.operators.normalize import merged_readings, unusable_readings

    out = out or work_path(spark, "reading-history")
    rows = materialize(normalize_readings(spark, folder), "normalized-readings")
    unusable_readings(rows).write.mode("overwrite").parquet(quarantine or work_path(spark, "unusable-readings"))
    history = merged_readings(rows)
    by_day = history.repartitionByRange("day", "sensor_id", "event_time")  # few files a day, busy days split
    by_day.write.mode("overwrite").partitionBy("day").parquet(out)
    return spark.read.schema(history.schema).parquet(out).select(history.columns)


def sensor_silence_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, the time since its last reading by any source and its longest gap."""
    rows = normalize_readings(spark, folder).select("sensor_id", "event_time")
    return sensor_silence(materialize(rows, "reading-times"))


def stuck_sensor_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, its longest series of readings with exactly the same temperature, by any source."""
    rows = keep_valid(normalize_readings(spark, folder)).select("sensor_id", "event_time", "temperature")
    return stuck_sensors(rows)


def fault_prediction_job(spark: SparkSession, folder: str, model_path: str | None = None, refit: bool = True) -> DataFrame:
    """Per sensor and UTC day with a valid reading, whether its device reports a fault within the next
    seven days and the risk of that by a model fitted on all days whose outcome is known. The model is
    saved to the new folder ``model_path``; without ``refit`` the one stored there is used."""
    from pyspark.ml import PipelineModel

    from heatwise.operators.fault_risk import device_days, fit_fault_model, with_fault_risk, with_known_outcome

    records = with_event_time(json_archive_scan(spark, folder).select("sensor_id", "timestamp", "device_status"))
    days = with_known_outcome(materialize(device_days(valid_readings(spark, folder), records), "device-days"))
    if refit:
        model = fit_fault_model(days)
        if model is not None:
            model.save(model_path or work_path(spark, "fault-model"))
    else:
        model = PipelineModel.load(model_path)
    return with_fault_risk(days, model).select("sensor", "day", "fault_ahead", "fault_risk")


# ---- streams ------------------------------------------------------------------------

def _message_stream(spark: SparkSession, folder: str, records: DataFrame | None = None) -> DataFrame:
    """The stream a job reads: ``records``, such as ``sources.messages.kafka_stream`` gives, or else the
    messages stored in ``folder``."""
    from heatwise.streaming.ingest import file_stream

    if records is not None:
        return records

    table = table_path(folder, "sensor_messages")
    files = spark.read.parquet(table).inputFiles()
    if files and files[0].endswith("/sensor_messages.parquet"):  # the table is one file of the folder
        return file_stream(spark, folder, glob="sensor_messages.parquet")
    return file_stream(spark, table)


def stream_ingest_job(spark: SparkSession, folder: str, out: str | None = None,
                      quarantine: str | None = None, checkpoint: str | None = None,
                      records: DataFrame | None = None) -> DataFrame:
    """Consumes the message log as a stream from the start, decoding each message into a
    canonical reading and setting undecodable ones aside; returns the decoded rows."""
    from heatwise.streaming.ingest import ingest, read_epochs

    out = out or work_path(spark, "stream-decoded")
    quarantine = quarantine or work_path(spark, "stream-decode-errors")
    checkpoint = checkpoint or work_path(spark, "stream-checkpoint")
    ingest(_message_stream(spark, folder, records), out, quarantine, checkpoint)
    return read_epochs(spark, out)


def stream_archive_job(spark: SparkSession, folder: str, out: str | None = None,
                       quarantine: str | None = None, checkpoint: str | None = None,
                       records: DataFrame | None = None) -> DataFrame:
    """Persists the decoded message stream as an archive folder of JSON files."""
    from heatwise.streaming.ingest import archive, read_json_archive

    out = out or work_path(spark, "stream-archive")
    quarantine = quarantine or work_path(spark, "stream-decode-errors")
    checkpoint = checkpoint or work_path(spark, "stream-checkpoint")
    archive(_message_stream(spark, folder, records), out, quarantine, checkpoint)
    return read_json_archive(spark, out)


def stream_valid_readings(spark: SparkSession, folder: str, out: str | None = None,
                          quarantine: str | None = None, checkpoint: str | None = None,
                          records: DataFrame | None = None) -> DataFrame:
    """Valid decoded readings of the stream; invalid ones go to a quarantine with reason."""
    from heatwise.streaming.ingest import read_epochs, split_valid

    out = out or work_path(spark, "stream-valid")
    quarantine = quarantine or work_path(spark, "stream-invalid")
    checkpoint = checkpoint or work_path(spark, "stream-checkpoint")
    split_valid(_message_stream(spark, folder, records), out, quarantine, checkpoint)
    return read_epochs(spark, out)


def stream_temperature_summary(spark: SparkSession, folder: str, out: str | None = None,
                               checkpoint: str | None = None,
                               records: DataFrame | None = None) -> DataFrame:
    """Running per-sensor message count and temperature statistics of the stream."""
    from heatwise.streaming.ingest import read_summary, running_summary

    out = out or work_path(spark, "stream-summary")
    checkpoint = checkpoint or work_path(spark, "stream-checkpoint")
    running_summary(_message_stream(spark, folder, records), out, checkpoint)
    return read_summary(spark, out)


def stream_feature_job(spark: SparkSession, folder: str, out: str | None = None,
                       checkpoint: str | None = None,
                       records: DataFrame | None = None, delay_seconds: float | None = None) -> DataFrame:
    """Rolling features per sensor over the stream, with state carried across micro-batches and
    late readings flagged. With ``delay_seconds`` readings wait for late ones, and the last ones of the
    stream for the next run."""
    from heatwise.streaming.features import FEATURE_STREAM, stream_features
    from heatwise.streaming.ingest import read_epochs

    out = out or work_path(spark, "stream-features")
    checkpoint = checkpoint or work_path(spark, "stream-checkpoint")
    stream_features(_message_stream(spark, folder, records), out, checkpoint, delay_seconds=delay_seconds)
    return read_epochs(spark, out, FEATURE_STREAM)


def stream_alert_job(spark: SparkSession, folder: str, model_path: str | None = None,
                     store: str | None = None, checkpoint: str | None = None,
                     records: DataFrame | None = None) -> DataFrame:
    """Scores streamed feature rows with a saved model (trained on the readings table when
    no path is given) and adds graded alerts to the alert store, which batch jobs may share."""
    from heatwise.streaming.features import FEATURE_STREAM, complete_rows, stream_features

    if model_path is None:
        model_path = work_path(spark, "model")
        forest_train_job(spark, folder, model_path)
    model = IsolationForestModel.load(spark, model_path)
    store = store or work_path(spark, "stream-alert-store")
    checkpoint = checkpoint or work_path(spark, "stream-checkpoint")

    def graded(features: DataFrame) -> DataFrame:
        # Each micro-batch is one detector run, so its alerts share the batch's time.
        return flagged(model.transform(complete_rows(features))).withColumns(
            {
                "severity": severity("anomaly_score", "is_ml_anomaly"),
                "detection_method": F.lit(DETECTION_METHOD),
                "alert_timestamp": F.current_timestamp(),
            }
        ).select(*MESSAGE_IDS, *FEATURES, *ALERT_TAIL)

    def append(features: DataFrame, epoch: int) -> None:
        # Named by its checkpoint, so a replayed micro-batch replaces itself and no other stream's.
        write_alerts(graded(features), store, run="stream", batch=f"{checkpoint}/{epoch}")

    stream_features(_message_stream(spark, folder, records), work_path(spark, "stream-features"), checkpoint, append)
    schema = graded(spark.createDataFrame([], FEATURE_STREAM)).schema
    stored = read_alerts(spark, store, T.StructType([*schema, T.StructField("run", T.StringType())]))
    return stored.where("run = 'stream'").select(*MESSAGE_IDS, *FEATURES, *ALERT_TAIL)


def alert_store_job(spark: SparkSession, folder: str, store: str | None = None, model_path: str | None = None,
                    checkpoint: str | None = None,
                    records: DataFrame | None = None) -> DataFrame:
    """The alerts of the readings table and of the message stream in one store, both graded by one
    saved model. Running it again on the same paths leaves each alert stored once."""
    store, checkpoint = store or work_path(spark, "alert-store"), checkpoint or work_path(spark, "stream-checkpoint")
    if model_path is None:
        model_path = work_path(spark, "model")
        matrix = train(spark, folder, model_path)
    else:
        matrix = feature_matrix(spark, folder)
    scored = IsolationForestModel.load(spark, model_path).transform(matrix)
    found = materialize(flagged(stamp(scored)), "alerts")  # scored once, for the check for alerts and the write
    write_alerts(found, store, run="batch", batch="readings")
    stream_alert_job(spark, folder, model_path, store, checkpoint, records)
    return read_alerts(spark, store, ALERT_LIST)


def stream_silence_alarm_job(spark: SparkSession, folder: str, out: str | None = None, checkpoint: str | None = None,
                             hours: float = 24,
                             records: DataFrame | None = None) -> DataFrame:
    """One alarm per silence of a sensor of more than ``hours`` in the message stream, raised while it
    lasts and closed by the sensor's next message."""
    from heatwise.streaming.silence import read_alarms, silence_alarms

    out = out or work_path(spark, "silence-alarms")
    silence_alarms(_message_stream(spark, folder, records), out, checkpoint or work_path(spark, "stream-checkpoint"), hours)
    return read_alarms(spark, out, hours)
