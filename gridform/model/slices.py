"""One points-projection forest per group (a slice by default), trained and
applied with Spark.

Every group trains in its own ``applyInPandas`` task with the numpy forest of
:mod:`gridform.model.forest`, whatever its size.  A group with more than
``max_training_rows`` rows is fitted on a sample of about that many, chosen by a
hash of player and week, so no task's memory grows with the data.  Scoring has
no such bound to need: a large group's rows are dealt to several tasks, each
with the group's trees.

The fitted trees are a table (one row per tree, its nodes as arrays), so scoring
never refits; :meth:`SliceForests.save` keeps them for later runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridform import SLICE
from gridform.model.forest import Forest, ForestParams, fit_forest, gains
from gridform.session import scratch_path, work_dir

FEATURES = (
    "fp_prev1", "fp_roll3", "fp_roll5", "fp_season_avg", "week",
    "def_fp_prev1", "def_fp_roll3", "def_fp_roll5",
)
"""The model's eight features, in order."""
LABEL = "target_fp"
PREDICTION = "predicted_fantasy_points"

MAX_TRAINING_ROWS = 100_000
"""Rows a forest is fitted on at most (about); larger groups are sampled."""
ROWS_PER_FIT_TASK = 250
"""Training rows per task, if groups are small: 400 trees on so many take about a second."""
ROWS_PER_SHARED_TASK, TASKS_PER_CORE = 25_000, 16
"""Training rows per task once there are this many tasks for each core."""
ROWS_PER_SCORE_TASK = 50_000
"""Rows of one group that a single task scores at most (about)."""

TREE_FIELDS = [
    T.StructField("tree", T.IntegerType()),
    T.StructField("feature", T.ArrayType(T.ByteType())),
    T.StructField("threshold", T.ArrayType(T.DoubleType())),
    T.StructField("value", T.ArrayType(T.DoubleType())),
    T.StructField("gain", T.ArrayType(T.DoubleType())),
]
"""A tree: the feature of each node in breadth-first order (-1 at leaves), the
thresholds of the inner nodes and the values of the leaves in the same order, and the
gain of each feature.  The order gives every node's place, so none is stored."""


def _matrix(pdf: pd.DataFrame, features: Sequence[str]) -> np.ndarray:
    return pdf[list(features)].to_numpy(dtype=np.float64)


def _fitter(params: ForestParams, features: Sequence[str], label: str, keys: Sequence[str], keep_trees: bool):
    def fit(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        # A fixed row order makes the bootstrap draws repeatable.
        pdf = pdf.sort_values(["player_id", "week"], kind="mergesort")
        forest = fit_forest(_matrix(pdf, features), pdf[label].to_numpy(dtype=np.float64), params)
        out = pd.DataFrame({"tree": np.arange(params.num_trees, dtype=np.int32)})
        out["feature"] = out["threshold"] = out["value"] = None
        if keep_trees:
            tree, node = np.nonzero(forest.weight > 0)
            feature = forest.feature[tree, node]
            inner = feature >= 0
            by_tree = lambda values, trees: np.split(values, np.searchsorted(trees, np.arange(1, params.num_trees)))
            out["feature"] = by_tree(feature.astype(np.int8), tree)
            out["threshold"] = by_tree(forest.threshold[tree, node][inner], tree[inner])
            out["value"] = by_tree(forest.value[tree, node][~inner], tree[~inner])
        out["gain"] = list(gains(forest, len(features)))
        for name, value in reversed(list(zip(keys, key))):
            out.insert(0, name, value)
        return out
    return fit


def _forest_from_trees(trees: pd.DataFrame, params: ForestParams) -> Forest:
    shape = (params.num_trees, params.max_nodes)
    forest = Forest(np.full(shape, -1, dtype=np.int64), np.zeros(shape), np.zeros(shape),
                    np.zeros(shape), np.zeros(shape))
    sizes = trees["feature"].map(len).to_numpy()
    tree = np.repeat(trees["tree"].to_numpy(), sizes)
    feature = np.concatenate(trees["feature"].to_list())
    inner = np.flatnonzero(feature >= 0)
    # The children of a tree's k-th inner node are its nodes 2k + 1 and 2k + 2.
    start = np.repeat(np.cumsum(sizes) - sizes, sizes)[inner]
    left = start + 2 * (np.arange(len(inner)) - np.searchsorted(inner, start)) + 1
    node = np.zeros(len(feature), dtype=np.int64)
    for _ in range(params.max_depth):
        node[left] = 2 * node[inner] + 1
        node[left + 1] = 2 * node[inner] + 2
    forest.feature[tree, node] = feature
    forest.threshold[tree[inner], node[inner]] = np.concatenate(trees["threshold"].to_list())
    leaves = feature < 0
    forest.value[tree[leaves], node[leaves]] = np.concatenate(trees["value"].to_list())
    return forest


def _scorer(params: ForestParams, features: Sequence[str], output: str):
    def score(rows: pd.DataFrame, trees: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop(columns="_share")
        if rows.empty or trees.empty:
            return rows.iloc[0:0].assign(**{output: pd.Series(dtype="float64")})
        forest = _forest_from_trees(trees, params)
        return rows.assign(**{output: forest.predict(_matrix(rows, features), params.max_depth)})
    return score


def complete_rows(rows: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Rows whose features are all known (neither null nor not-a-number)."""
    cond = F.lit(True)
    for f in features:
        cond = cond & F.col(f).isNotNull() & ~F.isnan(F.col(f).cast("double"))
    return rows.where(cond)


def model_tasks(groups: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS) -> int:
    """Partitions for work on whole groups.  An explicit count keeps adaptive
    execution from packing small but slow groups into one task; many groups share
    tasks, so that starting these stays a small part of the work."""
    size = groups.agg(F.count(F.lit(1)).alias("groups"),
                      F.sum(F.least("training_rows", F.lit(max_training_rows))).alias("rows")).first()
    rows, cores = size["rows"] or 0, groups.sparkSession.sparkContext.defaultParallelism
    shared = max(rows // ROWS_PER_SHARED_TASK, TASKS_PER_CORE * cores)
    return max(1, min(size["groups"], rows // ROWS_PER_FIT_TASK, shared))


@dataclass
class SliceForests:
    """Fitted forests of many groups: ``trees`` has one row per tree with its
    nodes as arrays (see ``TREE_FIELDS``), ``groups`` one row per group with its training rows and
    cutoff week (the last week it was trained on)."""

    trees: DataFrame
    groups: DataFrame
    keys: tuple[str, ...] = SLICE
    params: ForestParams = ForestParams()
    features: tuple[str, ...] = FEATURES
    label: str = LABEL
    tasks: int = 1

    @classmethod
    def fit(cls, train: DataFrame, params: ForestParams = ForestParams(), by: Sequence[str] = SLICE,
            features: Sequence[str] = FEATURES, label: str = LABEL,
            max_training_rows: int = MAX_TRAINING_ROWS, path: str | None = None,
            keep_trees: bool = True) -> SliceForests:
        """Fit one forest per group of ``by`` on the rows of ``train``.

        The models are kept at ``path`` (a new folder under the work folder by default),
        where :meth:`load` finds them.  Without ``keep_trees`` only the gains of each
        tree are, which is all that :meth:`importances` needs."""
        work_dir(train.sparkSession)
        keys = list(by)
        rows = train.select(*dict.fromkeys([*keys, "player_id", "week", *features, label]))
        groups = rows.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("training_rows"), F.max("week").cast("int").alias("cutoff_week")).checkpoint()
        tasks = model_tasks(groups, max_training_rows)
        draw = F.pmod(F.xxhash64("player_id", "week"), F.lit(1_000_000))
        sampled = rows.join(groups.select(*keys, "training_rows"), keys).where(
            draw * F.col("training_rows") < F.lit(1_000_000 * max_training_rows)).drop("training_rows")
        schema = T.StructType([rows.schema[k] for k in keys] + TREE_FIELDS)
        path = path or scratch_path(train.sparkSession, "forests")
        trees = sampled.repartition(tasks, *keys).groupBy(*keys).applyInPandas(
            _fitter(params, features, label, keys, keep_trees), schema)
        trees.write.parquet(f"{path}/trees")
        trees = train.sparkSession.read.schema(schema).parquet(f"{path}/trees")
        models = cls(trees, groups, tuple(keys), params, tuple(features), label, tasks)
        if keep_trees:
            models.describe().write.parquet(f"{path}/models")
        return models

    def describe(self) -> DataFrame:
        """One row per group: training rows, cutoff week, settings, features and label."""
        return self.groups.select(
            *self.keys, "training_rows", "cutoff_week",
            F.lit(self.params.num_trees).cast("int").alias("num_trees"),
            F.lit(self.params.max_depth).cast("int").alias("max_depth"),
            F.lit(self.params.seed).cast("long").alias("seed"),
            F.array(*[F.lit(f) for f in self.features]).alias("features"),
            F.lit(self.label).alias("label"),
        )

    def save(self, path: str) -> None:
        """Keep the models as two tables under ``path``: ``trees`` and, written
        last, ``models`` (:meth:`describe`)."""
        self.trees.write.parquet(f"{path}/trees")
        self.describe().write.parquet(f"{path}/models")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SliceForests:
        """The models that :meth:`save` wrote to ``path``."""
        models, trees = spark.read.parquet(f"{path}/models"), spark.read.parquet(f"{path}/trees")
        keys = tuple(models.columns[:models.columns.index("training_rows")])
        groups = models.select(*keys, "training_rows", "cutoff_week")
        one = models.first()
        if one is None:
            return cls(trees, groups, keys)
        params = ForestParams(num_trees=one["num_trees"], max_depth=one["max_depth"], seed=one["seed"])
        return cls(trees, groups, keys, params, tuple(one["features"]), one["label"], model_tasks(groups))

    def predict(self, rows: DataFrame, output: str = PREDICTION) -> DataFrame:
        """Rows of fitted groups whose features are all known, plus ``output``;
        other rows are left out."""
        keys = list(self.keys)
        complete = complete_rows(rows, self.features)
        schema = T.StructType(complete.schema.fields + [T.StructField(output, T.DoubleType())])
        shares = complete.groupBy(*keys).agg(
            F.ceil(F.count(F.lit(1)) / ROWS_PER_SCORE_TASK).cast("int").alias("_shares"))
        share = F.pmod(F.xxhash64("player_id", "week"), F.col("_shares")).cast("int")
        dealt = complete.join(shares, keys).withColumn("_share", share).drop("_shares")
        dealt = dealt.repartition(self.tasks, *keys, "_share")
        trees = self.trees.select(*keys, "tree", "feature", "threshold", "value").join(shares, keys)
        trees = trees.withColumn("_share", F.explode(F.sequence(F.lit(0), F.col("_shares") - 1))).drop("_shares")
        return dealt.groupBy(*keys, "_share").cogroup(trees.groupBy(*keys, "_share")).applyInPandas(
            _scorer(self.params, self.features, output), schema)

    def importances(self) -> DataFrame:
        """Per group and feature: impurity-based importance (each tree's gains
        normalised, averaged over trees, normalised again to sum 1).  A forest
        without any split gives every feature the same share."""
        keys = list(self.keys)
        total = F.aggregate("gain", F.lit(0.0), lambda a, b: a + b)
        per_tree = self.trees.select(*keys, total.alias("_tree_total"), F.posexplode("gain").alias("feature", "gain"))
        shares = per_tree.where(F.col("_tree_total") > 0).groupBy(*keys, "feature").agg(
            F.sum(F.col("gain") / F.col("_tree_total")).alias("_sum"))
        names = F.array(*[F.lit(f) for f in self.features])
        grid = self.groups.select(*keys, F.posexplode(names).alias("feature", "feature_name"))
        summed = grid.join(shares, [*keys, "feature"], "left").withColumn("_sum", F.coalesce("_sum", F.lit(0.0)))
        summed = summed.withColumn("_total", F.sum("_sum").over(Window.partitionBy(*keys)))
        return summed.select(
            *keys, F.col("feature_name").alias("feature"), (F.col("feature") + 1).cast("int").alias("feature_order"),
            F.when(F.col("_total") > 0, F.col("_sum") / F.col("_total"))
            .otherwise(F.lit(1.0 / len(self.features))).alias("importance"),
        )


def mean_abs_error(scored: DataFrame, prediction: str = PREDICTION, label: str = LABEL,
                   by: Sequence[str] = SLICE) -> DataFrame:
    """Per group: number of rows and mean absolute error of the predictions."""
    return scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(F.col(label) - F.col(prediction))).alias("mae"),
    )
