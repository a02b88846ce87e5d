"""Isolation-forest anomaly scores for transactions.

Training follows the published method (Liu, Ting and Zhou, 2008): each tree
is grown on its own random subsample of ``sample_size`` rows, splitting on a
random feature at a random value until a row is isolated or the height limit
log2(sample_size) is reached. Scoring gives each row 2^(-E[h(x)] / c(sample_size)), where h is the
path length in a tree; values near 1 are anomalies, values well below 0.5 are
normal.

On Spark:

* one Bernoulli sample of about ``2 * trees * sample_size`` rows is drawn and
  each sampled row is dealt to a random tree; a window keeps at most
  ``sample_size`` rows per tree, so every training group has a proven size bound;
* trees are grown in parallel with ``applyInPandas`` (one group per tree) and
  come back as a node table of at most ``trees * (2 * sample_size - 1)`` rows;
* that node table, bounded by the parameters and not by the data, is broadcast
  and a vectorised pandas UDF scores the feature columns batch by batch.
"""

from __future__ import annotations

import math
from typing import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_FEATURES = ("amount", "hour")
EULER_GAMMA = 0.5772156649015329

NODE_SCHEMA = T.StructType(
    [
        T.StructField("tree", T.IntegerType()),
        T.StructField("node", T.IntegerType()),
        T.StructField("feature", T.IntegerType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("left", T.IntegerType()),
        T.StructField("right", T.IntegerType()),
        T.StructField("size", T.IntegerType()),
        T.StructField("depth", T.IntegerType()),
    ]
)


def average_path(n: float) -> float:
    """Mean path length of an unsuccessful search in a binary search tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + EULER_GAMMA) - 2.0 * (n - 1) / n


def _features(df: DataFrame, features: Sequence[str]) -> list:
    """Feature columns as doubles, with NaN treated as missing."""
    out = []
    for i, c in enumerate(features):
        v = F.col(c).cast("double")
        out.append(F.when(~F.isnan(v), v).alias(f"_f{i}"))
    return out


def _grow(rows: pd.DataFrame, n_features: int, height_limit: int, seed: int) -> pd.DataFrame:
    tree = int(rows["_tree"].iloc[0])
    rng = np.random.default_rng(seed * 1_000_003 + tree)
    x = rows[[f"_f{i}" for i in range(n_features)]].to_numpy(dtype=float)
    nodes = []

    def build(idx: np.ndarray, depth: int) -> int:
        node_id = len(nodes)
        nodes.append(None)
        sub = x[idx]
        candidates = []
        if depth < height_limit and len(idx) > 1:
            for f in range(n_features):
                col = sub[:, f]
                col = col[~np.isnan(col)]
                if len(col) and col.min() < col.max():
                    candidates.append((f, col.min(), col.max()))
        if not candidates:
            nodes[node_id] = (tree, node_id, -1, 0.0, -1, -1, len(idx), depth)
            return node_id
        f, lo, hi = candidates[rng.integers(len(candidates))]
        split = rng.uniform(lo, hi)
        col = sub[:, f]
        # Missing values go left; comparisons with NaN are false.
        go_left = ~(col >= split)
        left = build(idx[go_left], depth + 1)
        right = build(idx[~go_left], depth + 1)
        nodes[node_id] = (tree, node_id, f, float(split), left, right, len(idx), depth)
        return node_id

    build(np.arange(len(x)), 0)
    return pd.DataFrame(nodes, columns=[f.name for f in NODE_SCHEMA.fields])


def fit_isolation_forest(
    df: DataFrame,
    features: Sequence[str] = DEFAULT_FEATURES,
    trees: int = 100,
    sample_size: int = 256,
    seed: int = 17,
) -> DataFrame:
    """Grow the forest; returns its node table (tree, node, feature, threshold,
    left, right, size, depth)."""
    n = df.count()
    if n == 0:
        return df.sparkSession.createDataFrame([], NODE_SCHEMA)
    wanted = 2.0 * trees * sample_size
    fraction = min(1.0, wanted / n)
    # A small table cannot fill every tree from one draw: each row then goes to
    # several random trees, so each tree still sees up to sample_size rows.
    copies = max(1, math.ceil(wanted / n))
    deal = F.array(*[F.floor(F.rand(seed + 1 + c) * trees).cast("int") for c in range(copies)])
    sampled = (
        df.select(*_features(df, features))
        .sample(fraction=fraction, seed=seed)
        .withColumn("_tree", F.explode(F.array_distinct(deal)))
        .withColumn("_r", F.rand(seed + 1000))
    )
    per_tree = Window.partitionBy("_tree").orderBy("_r")
    training = sampled.withColumn("_k", F.row_number().over(per_tree)).filter(F.col("_k") <= sample_size)
    height = int(math.ceil(math.log2(max(sample_size, 2))))
    k = len(features)
    return training.drop("_r", "_k").groupBy("_tree").applyInPandas(
        lambda g: _grow(g, k, height, seed), NODE_SCHEMA
    )


def score_isolation_forest(
    df: DataFrame,
    forest: DataFrame,
    features: Sequence[str] = DEFAULT_FEATURES,
    sample_size: int = 256,
    threshold: float = 0.6,
) -> DataFrame:
    """Add ``anomaly_score`` and ``is_anomaly`` (score at or above ``threshold``)."""
    spark = df.sparkSession
    nodes = forest.orderBy("tree", "node").toPandas()
    trees = []
    for _, t in nodes.groupby("tree"):
        t = t.sort_values("node")
        adj = np.array([average_path(s) for s in t["size"]], dtype=float)
        trees.append(
            (
                t["feature"].to_numpy(),
                t["threshold"].to_numpy(),
                t["left"].to_numpy(),
                t["right"].to_numpy(),
                t["depth"].to_numpy(dtype=float) + adj,
            )
        )
    shared = spark.sparkContext.broadcast(trees)
    # A small table gives trees fewer rows than asked for; their leaves tell how many.
    held = nodes.loc[nodes["feature"] < 0].groupby("tree")["size"].sum().mean() if len(nodes) else sample_size
    norm = average_path(held) or 1.0

    # Only the feature columns travel to Python (Arrow batches); every other
    # column stays in the JVM and the score comes back as one new column.
    @F.pandas_udf("double")
    def forest_score(features: pd.DataFrame) -> pd.Series:
        forest_arrays = shared.value
        x = features.to_numpy(dtype=float)
        rows = np.arange(len(x))
        total = np.zeros(len(x))
        for feat, thr, left, right, path in forest_arrays:
            at = np.zeros(len(x), dtype=int)
            while True:
                inner = feat[at] >= 0
                if not inner.any():
                    break
                v = x[rows, np.where(inner, feat[at], 0)]
                go_left = ~(v >= thr[at])
                at = np.where(inner, np.where(go_left, left[at], right[at]), at)
            total += path[at]
        mean = total / max(len(forest_arrays), 1)
        return pd.Series(np.power(2.0, -mean / norm) if norm > 0 else np.full(len(x), 0.5))

    score = forest_score(F.struct(*_features(df, features)))
    return df.withColumn("anomaly_score", score).withColumn(
        "is_anomaly", F.col("anomaly_score") >= F.lit(threshold)
    )


def isolation_forest_anomalies(
    df: DataFrame,
    features: Sequence[str] = DEFAULT_FEATURES,
    trees: int = 100,
    sample_size: int = 256,
    seed: int = 17,
    threshold: float = 0.6,
) -> DataFrame:
    """Fit a forest on ``df`` and score every row of it."""
    forest = fit_isolation_forest(df, features, trees, sample_size, seed)
    return score_isolation_forest(df, forest, features, sample_size, threshold)
