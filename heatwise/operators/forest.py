"""Isolation forest (Liu, Ting and Zhou, 2008) trained and applied on Spark.

Fitting never gathers the training rows. Its steps:

1. Scaler statistics come from one aggregation (see :mod:`heatwise.operators.scaling`).
2. Each tree draws its own ``psi`` rows from all rows, without replacement and by one rule at
   every size: those with the lowest hashes of content and tree, so the draw does not depend on
   partitioning. Copies of a row, ids included, are drawn only once all other rows are. Rows that
   are surely too high for every tree are left out where they are read, and copies are counted
   before the shuffle, so only about ``3 * psi`` rows per tree leave their tasks.
3. Trees grow in parallel, one group of about ``3 * psi`` rows each, and come back as a node
   table of at most ``n_trees * (2 ** (depth + 1) - 1)`` rows.
4. Scoring walks all trees for a whole Arrow batch at once with NumPy inside a pandas UDF;
   the node arrays travel as a broadcast variable.
5. The offset is the exact, linearly interpolated ``contamination`` quantile of the
   training raw scores (:mod:`heatwise.operators.quantile`).

Nodes are numbered as in a heap: the root is 1 and node k has children 2k and 2k + 1.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatwise.operators.quantile import exact_quantile
from heatwise.operators.scaling import fit_scaler
from heatwise.schemas import FEATURES
from heatwise.session import stored

EULER_GAMMA = 0.5772156649
# A feature whose range in a node is at most this is treated as constant there.
CONSTANT_RANGE = 1e-7

NODE_SCHEMA = T.StructType(
    [
        T.StructField("tree_id", T.IntegerType()),
        T.StructField("node_id", T.LongType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("feature", T.IntegerType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("n_samples", T.IntegerType()),
    ]
)

INFO_SCHEMA = T.StructType(
    [
        T.StructField("model_type", T.StringType()),
        T.StructField("n_estimators", T.IntegerType()),
        T.StructField("contamination", T.DoubleType()),
        T.StructField("random_state", T.IntegerType()),
        T.StructField("max_samples", T.IntegerType()),
        T.StructField("training_rows", T.LongType()),
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("scaler_mean", T.ArrayType(T.DoubleType())),
        T.StructField("scaler_scale", T.ArrayType(T.DoubleType())),
        T.StructField("offset", T.DoubleType()),
    ]
)


def average_path_length(m) -> np.ndarray:
    """c(m): the mean path length of an unsuccessful search in a binary search tree of m
    points; c(1) = 0 and c(2) = 1."""
    m = np.asarray(m, dtype=np.float64)
    out = np.zeros_like(m)
    two = m == 2
    big = m > 2
    out[two] = 1.0
    mb = m[big]
    out[big] = 2.0 * (np.log(mb - 1.0) + EULER_GAMMA) - 2.0 * (mb - 1.0) / mb
    return out


def grow_tree(x: np.ndarray, tree_id: int, seed: int, max_depth: int) -> list[tuple]:
    """Grows one isolation tree on the sample ``x`` (rows in a fixed order) and returns its
    nodes as (tree_id, node_id, depth, feature, threshold, n_samples) tuples.

    A split picks a random feature among those not constant in the node and a threshold
    uniform between that feature's minimum and maximum there; values at or below it go
    left. Growth stops at one row, at rows that are all alike, or at ``max_depth``. Nodes
    are expanded in node-id order, so the draws are repeatable.
    """
    rng = np.random.default_rng([seed, tree_id])
    nodes = []
    frontier = [(1, 0, np.arange(len(x)))]
    while frontier:
        nxt = []
        for node_id, depth, idx in frontier:
            n = len(idx)
            if n <= 1 or depth >= max_depth:
                nodes.append((tree_id, node_id, depth, None, None, n))
                continue
            xs = x[idx]
            lo, hi = xs.min(axis=0), xs.max(axis=0)
            candidates = np.flatnonzero(hi - lo > CONSTANT_RANGE)
            if candidates.size == 0:
                nodes.append((tree_id, node_id, depth, None, None, n))
                continue
            f = int(candidates[rng.integers(candidates.size)])
            thr = float(rng.uniform(lo[f], hi[f]))
            go_left = xs[:, f] <= thr
            nodes.append((tree_id, node_id, depth, f, thr, n))
            nxt.append((2 * node_id, depth + 1, idx[go_left]))
            nxt.append((2 * node_id + 1, depth + 1, idx[~go_left]))
        frontier = sorted(nxt, key=lambda t: t[0])
    return nodes


@dataclass
class IsolationForestModel:
    """A fitted detector: scaler statistics, tree nodes and the score offset."""

    features: list[str]
    scaler_mean: list[float]
    scaler_scale: list[float]
    nodes: pd.DataFrame
    n_estimators: int
    max_samples: int
    training_rows: int
    offset: float | None = None
    contamination: float = 0.05
    random_state: int = 42
    _arrays: tuple | None = field(default=None, repr=False)

    # ---- description -------------------------------------------------------------
    def info(self) -> dict:
        return {
            "model_type": "IsolationForest",
            "n_estimators": int(self.n_estimators),
            "contamination": float(self.contamination),
            "random_state": int(self.random_state),
            "max_samples": int(self.max_samples),
            "training_rows": int(self.training_rows),
            "features": list(self.features),
            "scaler_mean": [float(v) for v in self.scaler_mean],
            "scaler_scale": [float(v) for v in self.scaler_scale],
            "offset": None if self.offset is None else float(self.offset),
        }

    def info_frame(self, spark: SparkSession) -> DataFrame:
        i = self.info()
        return spark.createDataFrame([tuple(i[f.name] for f in INFO_SCHEMA.fields)], INFO_SCHEMA)

    def node_frame(self, spark: SparkSession) -> DataFrame:
        """The node table as a DataFrame; leaves have null feature and threshold."""
        rows = [
            (int(t), int(k), int(d), None if pd.isna(f) else int(f), None if pd.isna(th) else float(th), int(n))
            for t, k, d, f, th, n in self.nodes[[f.name for f in NODE_SCHEMA.fields]].itertuples(index=False)
        ]
        return spark.createDataFrame(rows, NODE_SCHEMA)

    # ---- persistence -------------------------------------------------------------
    def save(self, spark: SparkSession, path: str) -> None:
        """Writes ``path/info`` (one JSON row) and ``path/nodes`` (Parquet), replacing an
        earlier model at the same path."""
        self.info_frame(spark).coalesce(1).write.mode("overwrite").json(f"{path}/info")
        self.node_frame(spark).coalesce(1).write.mode("overwrite").parquet(f"{path}/nodes")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "IsolationForestModel":
        info = spark.read.schema(INFO_SCHEMA).json(f"{path}/info").first()
        if info is None:
            raise FileNotFoundError(f"no model info under {path}")
        nodes = spark.read.schema(NODE_SCHEMA).parquet(f"{path}/nodes").toPandas()
        return cls(
            features=list(info["features"]),
            scaler_mean=list(info["scaler_mean"]),
            scaler_scale=list(info["scaler_scale"]),
            nodes=nodes,
            n_estimators=info["n_estimators"],
            max_samples=info["max_samples"],
            training_rows=info["training_rows"],
            offset=info["offset"],
            contamination=info["contamination"],
            random_state=info["random_state"],
        )

    # ---- scoring -----------------------------------------------------------------
    def arrays(self):
        """Dense per-tree node arrays: feature (-1 at leaves), threshold and leaf path
        length (depth + c(rows in leaf))."""
        if self._arrays is None:
            nodes = self.nodes
            n_trees = self.n_estimators
            max_depth = int(nodes["depth"].max()) if len(nodes) else 0
            width = 2 ** (max_depth + 1)
            feat = np.full((n_trees, width), -1, dtype=np.int64)
            thr = np.zeros((n_trees, width), dtype=np.float64)
            leaf = np.zeros((n_trees, width), dtype=np.float64)
            t = nodes["tree_id"].to_numpy(dtype=np.int64)
            k = nodes["node_id"].to_numpy(dtype=np.int64)
            f = nodes["feature"].to_numpy(dtype=np.float64, na_value=np.nan)
            internal = ~np.isnan(f)
            feat[t[internal], k[internal]] = f[internal].astype(np.int64)
            thr[t[internal], k[internal]] = nodes["threshold"].to_numpy(dtype=np.float64, na_value=np.nan)[internal]
            ls = ~internal
            leaf[t[ls], k[ls]] = nodes["depth"].to_numpy(dtype=np.float64)[ls] + average_path_length(
                nodes["n_samples"].to_numpy(dtype=np.float64)[ls]
            )
            self._arrays = (feat, thr, leaf, max_depth)
        return self._arrays

    def raw_score_column(self, spark: SparkSession, cols: Sequence[Column | str] | None = None) -> Column:
        """A column with the raw score -2^(-mean path length / c(psi)) of each row.

        The scaler is applied inside, so ``cols`` are the unscaled features. The node arrays
        (bounded by the tree count and depth, not by the data) are broadcast once.
        """
        cols = [F.col(c) if isinstance(c, str) else c for c in (cols or self.features)]
        feat, thr, leaf, max_depth = self.arrays()
        mean = np.asarray(self.scaler_mean, dtype=np.float64)
        scale = np.asarray(self.scaler_scale, dtype=np.float64)
        norm = float(average_path_length([self.max_samples])[0])
        bc = spark.sparkContext.broadcast((feat, thr, leaf, max_depth, mean, scale, norm))

        @F.pandas_udf(T.DoubleType())
        def raw_score(batch: pd.DataFrame) -> pd.Series:
            feat_, thr_, leaf_, depth_, mean_, scale_, norm_ = bc.value
            x = (batch.to_numpy(dtype=np.float64) - mean_) / scale_
            return pd.Series(score_matrix(x, feat_, thr_, leaf_, depth_, norm_))

        return raw_score(F.struct(*[c.alias(f"f{i}") for i, c in enumerate(cols)]))

    def transform(self, df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
        """Adds anomaly_score (raw - offset), ml_prediction (-1 or 1) and is_ml_anomaly."""
        if self.offset is None:
            raise ValueError("the model has no offset; fit it first")
        return self.grade_raw(df.withColumn("raw_score", self.raw_score_column(df.sparkSession, cols))).drop(
            "raw_score"
        )

    def grade_raw(self, df: DataFrame, raw: str = "raw_score") -> DataFrame:
        """Adds the offset score and the prediction to rows that already carry raw scores."""
        scored = df.withColumn("anomaly_score", F.col(raw) - F.lit(self.offset))
        return scored.withColumns(
            {
                "ml_prediction": F.when(F.col("anomaly_score") < 0, F.lit(-1)).otherwise(F.lit(1)).cast("bigint"),
                "is_ml_anomaly": F.col("anomaly_score") < 0,
            }
        )


def score_matrix(x: np.ndarray, feat, thr, leaf, max_depth: int, norm: float) -> np.ndarray:
    """Raw scores of the rows of ``x`` (already scaled).

    Trees are walked one at a time, all rows together: two levels by comparing whole columns, the
    others with flat ``take`` lookups into the tree's small node arrays, in buffers that all trees
    share. Path lengths are summed in tree order. Leaves are first carried down to the full depth,
    so every row takes the same number of steps.
    """
    n = x.shape[0]
    if n == 0:
        return np.zeros(0)
    n_trees = feat.shape[0]
    leaf = leaf.copy()
    for depth in range(max_depth):
        nodes = np.arange(2**depth, 2 ** (depth + 1))
        ends = feat[:, nodes] < 0
        for child in (2 * nodes, 2 * nodes + 1):
            leaf[:, child] = np.where(ends, leaf[:, nodes], leaf[:, child])
    thr, feat = np.where(feat < 0, np.inf, thr), np.maximum(feat, 0)
    columns = np.ascontiguousarray(x.T, dtype=np.float64)
    flat, starts, rows = columns.ravel(), feat * n, np.arange(n, dtype=np.int64)
    at, value, limit, right = np.empty(n, np.int64), np.empty(n), np.empty(n), np.empty(n, bool)
    total = np.zeros(n)
    for t in range(n_trees):
        f, start, tt = feat[t], starts[t], thr[t]
        if max_depth < 2:
            idx, left = np.ones(n, dtype=np.int64), max_depth
        else:
            idx, left = np.where(columns[f[1]] > tt[1], 6 + (columns[f[3]] > tt[3]), 4 + (columns[f[2]] > tt[2])), max_depth - 2
        for _ in range(left):
            # All places are in range; "clip" only spares a copy of the buffer.
            start.take(idx, out=at, mode="clip")
            at += rows
            flat.take(at, out=value, mode="clip")
            tt.take(idx, out=limit, mode="clip")
            np.greater(value, limit, out=right)
            idx += idx
            idx += right
        total += leaf[t].take(idx)
    if norm == 0:
        return np.full(n, -0.5)
    return -np.power(2.0, -(total / n_trees) / norm)


def tree_samples(matrix: DataFrame, features: Sequence[str], ids: Sequence[str], n_trees: int, psi: int, seed: int) -> DataFrame:
    """Rows that each tree may draw, as (tree_id, place, f0..fk, copies): at least its ``psi``
    different rows with the lowest places, or all rows where there are fewer."""
    names = [f"f{i}" for i in range(len(features))]
    rows = matrix.select(*ids, *[F.col(c).cast("double").alias(name) for name, c in zip(names, features)])
    hashed = rows.select(F.xxhash64(F.lit(seed), *rows.columns).alias("h"), *names)
    different = hashed.agg(F.approx_count_distinct("h", 0.02)).first()[0]
    # Far more than psi, so that neither chance nor the error of the estimate leaves a tree short.
    share = (3 * psi + 50) / max(different, 1)
    limit = int((2 * share - 1) * 2**63) if share < 1 else 2**63 - 1
    trees = F.filter(F.sequence(F.lit(0), F.lit(n_trees - 1)), lambda t: F.xxhash64("h", t) <= F.lit(limit))
    drawn = hashed.withColumn("tree_id", F.explode(trees)).withColumn("place", F.xxhash64("h", "tree_id"))
    return drawn.groupBy("tree_id", "place", *names).agg(F.count("*").alias("copies"))


def draw(rows: pd.DataFrame, psi: int) -> pd.DataFrame:
    """A tree's sample from :func:`tree_samples`: the lowest places first, further copies last."""
    rows = rows.sort_values([c for c in rows.columns if c != "copies"]).head(psi)
    copies = np.minimum(rows["copies"].to_numpy(), psi)
    turn = np.concatenate([np.arange(n) for n in copies])
    return rows.iloc[np.repeat(np.arange(len(rows)), copies)[np.argsort(turn, kind="stable")][:psi]]


def fit_forest(
    matrix: DataFrame,
    features: Sequence[str] = FEATURES,
    ids: Sequence[str] = ("record_id", "sensor_id", "event_time"),
    n_trees: int = 100,
    max_samples: int = 256,
    contamination: float = 0.05,
    seed: int = 42,
    scaler: dict | None = None,
    fit_offset: bool = True,
    samples: DataFrame | None = None,
) -> IsolationForestModel:
    """Fits scaler, trees and offset on the rows of ``matrix``.

    Runs a few jobs: the scaler aggregation, the draw and growth of the trees, and the
    threshold passes. Columns of ``ids`` that ``matrix`` lacks are ignored; they only help to
    tell rows apart. ``samples``, from :func:`tree_samples` with the same settings, spares the draw; the
    samples of several parts of ``matrix`` together will do, as long as no row is in two parts.
    Raises :class:`EmptyTrainingData` on no rows or non-finite values.
    """
    features = list(features)
    ids = [c for c in ids if c in matrix.columns]
    if scaler is None:
        scaler = fit_scaler(matrix, features)
    n = scaler["rows"]
    psi = min(max_samples, n)
    max_depth = int(math.ceil(math.log2(max(psi, 2))))
    mean = np.asarray(scaler["mean"])
    scale = np.asarray(scaler["scale"])

    def grow(rows: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(rows["tree_id"].iloc[0])
        x = (draw(rows, psi).iloc[:, 2:-1].to_numpy(dtype=np.float64) - mean) / scale
        return pd.DataFrame(grow_tree(x, tree_id, seed, max_depth), columns=[f.name for f in NODE_SCHEMA.fields])

    if samples is None:
        samples = tree_samples(matrix, features, ids, n_trees, psi, seed)
    nodes = samples.groupBy("tree_id").applyInPandas(grow, NODE_SCHEMA).toPandas()
    nodes = nodes.sort_values(["tree_id", "node_id"]).reset_index(drop=True)
    model = IsolationForestModel(
        features=features,
        scaler_mean=scaler["mean"],
        scaler_scale=scaler["scale"],
        nodes=nodes,
        n_estimators=n_trees,
        max_samples=psi,
        training_rows=n,
        contamination=contamination,
        random_state=seed,
    )
    if fit_offset:
        model.offset = score_offset(model, matrix)
    return model


def with_raw_scores(model: IsolationForestModel, df: DataFrame, name: str = "raw_score") -> DataFrame:
    return df.withColumn(name, model.raw_score_column(df.sparkSession))


def score_offset(model: IsolationForestModel, matrix: DataFrame) -> float:
    """The ``contamination`` quantile of the training raw scores, linearly interpolated. The scores
    are written once to the shared work folder, as the quantile reads them several times."""
    raw = with_raw_scores(model, matrix.select(*model.features)).select("raw_score")
    return exact_quantile(stored(raw, "raw-scores"), "raw_score", model.contamination)
