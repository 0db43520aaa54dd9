"""Rolling per-sensor features over row frames.

For each reading, in its sensor's order: the previous temperature, the change from it, and
the mean, maximum and minimum of this reading and up to ``size - 1`` readings before it.

The frame counts rows, not time, so each reading depends on the rows just before it in
its sensor's order. A plain window partitioned by sensor would sort a sensor's whole
history in one task, and one sensor may carry a large share of all readings. When a sensor
is dense enough for that to matter, its history is cut into consecutive parts: the window
runs per (sensor, part), and the ``size - 1`` rows each part needs from before its start
are carried over from the tails of the earlier parts. The tails are a small table, two rows
per part, so they add little to the one shuffle of the readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatwise.operators.history import PART, PART_ROWS, place_in_history, split_history
from heatwise.schemas import FEATURES


def _order_columns(time: str | None, order: Sequence[str]) -> list[Column]:
    cols = []
    if time is not None:
        cols.append(F.col(time).asc_nulls_first())
    cols.extend(F.col(c).asc_nulls_first() for c in order)
    return cols


def rolling_features(
    df: DataFrame,
    key: str = "sensor_id",
    time: str | None = "event_time",
    order: Sequence[str] = ("record_id", "temperature"),
    value: str = "temperature",
    size: int = 3,
    part_rows: int | None = PART_ROWS,
    place: str | None = None,
) -> DataFrame:
    """Adds ``prev_temp``, ``temp_change``, ``moving_avg_temp``, ``max_recent_temp`` and
    ``min_recent_temp`` to every row.

    Rows are grouped by ``key`` as exact values (null is one group) and ordered by ``time``
    with nulls first, then by ``order``. The input should already be filtered to valid
    readings: an invalid reading must leave no gap.

    When a sensor has more than ``part_rows`` rows, histories are cut into parts of about that
    size; None never cuts. The features don't depend on it.

    ``place`` names a further column with each row's place in its sensor's history, see
    :func:`heatwise.operators.history.place_in_history`.
    """
    if size < 2:
        raise ValueError("size must be at least 2")
    k = size - 1
    by = [c for c in (time, *order) if c is not None]
    parts = split_history(df, key, by, part_rows) if part_rows else None
    if parts is not None:
        prevs, base = _lags_of_parts(parts, df.columns, key, time, order, value, k, place)
    else:
        w = Window.partitionBy(key).orderBy(*_order_columns(time, order))
        places = [place_in_history(F.lit(0), F.row_number().over(w)).alias(place)] if place else []
        base = df.select("*", *places, *[F.lag(value, j).over(w).alias(f"_prev{j}") for j in range(1, k + 1)])
        prevs = [F.col(f"_prev{j}") for j in range(1, k + 1)]
    return _with_features(base, value, prevs).drop(*[f"_prev{j}" for j in range(1, k + 1)])


def _with_features(df: DataFrame, value: str, prevs: list[Column]) -> DataFrame:
    v = F.col(value)
    # Sum in frame order, oldest first, as a window average over the same frame would.
    total = None
    for p in reversed(prevs):
        total = F.coalesce(p, F.lit(0.0)) if total is None else total + F.coalesce(p, F.lit(0.0))
    total = v if total is None else total + v
    count = F.lit(1)
    for p in prevs:
        count = count + F.when(p.isNotNull(), 1).otherwise(0)
    return df.withColumns(
        {
            "prev_temp": prevs[0],
            "temp_change": v - prevs[0],
            "moving_avg_temp": total / count,
            "max_recent_temp": F.greatest(v, *prevs),
            "min_recent_temp": F.least(v, *prevs),
        }
    )


def _lags_of_parts(df: DataFrame, columns: Sequence[str], key: str, time: str | None, order: Sequence[str],
                   value: str, k: int, place: str | None):
    """Lags 1..k computed per (sensor, part), with the rows before each part carried over from
    the tails of earlier parts."""
    w = Window.partitionBy(key, PART).orderBy(*_order_columns(time, order))
    x = df.select("*", F.row_number().over(w).alias("_rn"), *[F.lag(value, j).over(w).alias(f"_lag{j}") for j in range(1, k + 1)])
    # The last k rows of every part, then for each part the k rows before its start.
    last = Window.partitionBy(key, PART).orderBy(*[F.col(c).desc_nulls_last() for c in (time, *order) if c is not None])
    tails = df.where(F.col(PART) > 0).select(F.col(key).alias("_of"), F.col(PART).alias("_at"), F.col(value).alias("_value"),
                                             F.row_number().over(last).alias("_back")).where(F.col("_back") <= k)
    tw = Window.partitionBy("_of").orderBy("_at", F.desc("_back"))
    carry = tails.select("_of", "_at", F.lag("_at").over(tw).alias("_before"),
                         *[F.lag("_value", j).over(tw).alias(f"_carry{j}") for j in range(1, k + 1)])
    carry = carry.where("_before < _at").drop("_before")
    joined = x.join(F.broadcast(carry), F.col(key).eqNullSafe(F.col("_of")) & (F.col(PART) == F.col("_at")), "left")
    prevs = []
    rn = F.col("_rn")
    for j in range(1, k + 1):
        expr = F.when(rn > j, F.col(f"_lag{j}"))
        for r in range(1, j + 1):
            # Row r of a part takes its lag j from carried row j - r + 1.
            expr = expr.when(rn == r, F.col(f"_carry{j - r + 1}"))
        prevs.append(expr.alias(f"_prev{j}"))
    places = [place_in_history(F.col(PART), rn).alias(place)] if place else []
    base = joined.select(*columns, *places, *prevs)
    return [F.col(f"_prev{j}") for j in range(1, k + 1)], base


def feature_matrix(features: DataFrame, ids: Sequence[str] = ("record_id", "sensor_id", "event_time"),
                   feature_cols: Sequence[str] = FEATURES) -> DataFrame:
    """The model input: rows with all model features present, reduced to ids and features."""
    cond = None
    for c in feature_cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return features.filter(cond).select(*ids, *feature_cols)


def sensor_state_snapshot(features: DataFrame, key: str = "sensor_id", time: str = "event_time",
                          order: Sequence[str] = ("record_id", "temperature"),
                          rid: str = "record_id") -> DataFrame:
    """Per sensor group: the number of valid readings, the last one in the group's order and
    the temperature before it, which is what a stream needs to continue the features.

    One hash aggregation with ``max_by`` over the ordering key; partial aggregation keeps a
    hot sensor from landing in one task. Struct ordering puts nulls first, as the window does.
    """
    # Exact repeats tie on the ordering key; of tied copies, the later one in window order
    # has the earlier copy, with the same temperature, as its previous row.
    repeat = F.coalesce(F.col("prev_temp") == F.col("temperature"), F.lit(False))
    ordering = F.struct(*[F.col(c) for c in [time, *order]], repeat)
    last = F.max_by(F.struct(F.col(rid).alias("rid"), F.col(time).alias("t"),
                             F.col("temperature").alias("temp"), F.col("prev_temp").alias("prev")),
                    ordering)
    return features.groupBy(key).agg(F.count(F.lit(1)).alias("valid_readings"), last.alias("_last")).select(
        key,
        "valid_readings",
        F.col("_last.rid").alias("last_record_id"),
        F.col("_last.t").alias("last_event_time"),
        F.col("_last.temp").alias("last_temperature"),
        F.col("_last.prev").alias("previous_temperature"),
    )
