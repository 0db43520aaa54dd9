"""Feature scaling: mean and population standard deviation per feature, and the
standardized columns. MLlib's StandardScaler divides by the sample deviation, so the
statistics are computed directly with one aggregation."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwise.schemas import FEATURES


class EmptyTrainingData(ValueError):
    """Raised when a model is fitted on no rows or on non-finite values."""


def scaler_aggregates(features: Sequence[str] = FEATURES) -> list:
    """The aggregate expressions whose values :func:`scaler_from_row` turns into a scaler;
    usable in ``agg`` or in ``DataFrame.observe`` while the rows are written elsewhere."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(features):
        aggs += [F.avg(c).alias(f"m{i}"), F.stddev_pop(c).alias(f"s{i}")]
    return aggs


def scaler_from_row(row, features: Sequence[str] = FEATURES) -> dict:
    """Means and scales from the aggregates; raises :class:`EmptyTrainingData` on no rows or
    a non-finite statistic."""
    n = row["_n"] if row is not None else 0
    if not n:
        raise EmptyTrainingData("no training rows: the feature matrix is empty")
    means, scales = [], []
    for i, c in enumerate(features):
        m, s = row[f"m{i}"], row[f"s{i}"]
        if m is None or s is None or not math.isfinite(m) or not math.isfinite(s):
            raise EmptyTrainingData(f"feature {c} has non-finite values")
        means.append(float(m))
        scales.append(float(s) if s != 0 else 1.0)
    return {"features": list(features), "mean": means, "scale": scales, "rows": int(n)}


def fit_scaler(df: DataFrame, features: Sequence[str] = FEATURES) -> dict:
    """Means and scales (population deviation, 1 where it is 0) of the features.

    Runs one global aggregation job; only the statistics reach the driver. Raises
    :class:`EmptyTrainingData` on no rows or a non-finite statistic.
    """
    return scaler_from_row(df.agg(*scaler_aggregates(features)).first(), features)


def scaler_table(spark, scaler: dict) -> DataFrame:
    """The scaler statistics as rows: feature, position (1-based), mean, scale."""
    rows = [(f, i + 1, m, s) for i, (f, m, s) in enumerate(zip(scaler["features"], scaler["mean"], scaler["scale"]))]
    return spark.createDataFrame(rows, "feature string, position int, mean double, scale double")


def feature_drift(df: DataFrame, scaler: dict) -> DataFrame:
    """New rows against a fitted scaler, one row per feature: feature, position (1-based),
    saved_mean, saved_scale, new_rows, new_mean, new_deviation (population), mean_shift (in
    saved scales) and deviation_ratio. Without new rows the last four are null.

    One aggregation over the new rows; values near 0 and 1 mean that the detector still fits.
    """
    features = scaler["features"]
    per_feature = F.array(*[
        F.struct(
            F.lit(name).alias("feature"), F.lit(i + 1).alias("position"),
            F.lit(mean).alias("saved_mean"), F.lit(scale).alias("saved_scale"), F.col("_n").alias("new_rows"),
            F.col(f"m{i}").alias("new_mean"), F.col(f"s{i}").alias("new_deviation"),
        )
        for i, (name, mean, scale) in enumerate(zip(features, scaler["mean"], scaler["scale"]))
    ])
    return df.agg(*scaler_aggregates(features)).select(F.inline(per_feature)).select(
        "*",
        ((F.col("new_mean") - F.col("saved_mean")) / F.col("saved_scale")).alias("mean_shift"),
        (F.col("new_deviation") / F.col("saved_scale")).alias("deviation_ratio"),
    )


def standardize(df: DataFrame, scaler: dict, prefix: str = "z_", keep: Sequence[str] | None = None) -> DataFrame:
    """Adds ``prefix + feature`` = (value - mean) / scale for every scaler feature; with
    ``keep`` given, returns those columns followed by the standardized ones."""
    cols = {
        prefix + f: (F.col(f) - F.lit(m)) / F.lit(s)
        for f, m, s in zip(scaler["features"], scaler["mean"], scaler["scale"])
    }
    if keep is None:
        return df.withColumns(cols)
    return df.select(*keep, *[v.alias(k) for k, v in cols.items()])
