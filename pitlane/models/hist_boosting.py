"""Regularized gradient boosting over a distributed table, with missing values as a case of their own.

Following Chen and Guestrin (2016): squared-error loss started at the label mean, features cut
into quantile bins once, and for every tree level one grouped sum of gradients per node, feature
and bin. Missing values have a bin of their own, and each split sends them to the side that fits
training better. Rows that fall into the same bins are one row with a count and a label sum, so
the table shrinks before the first tree. Only gradient sums (at most ``2^level x features x
bins`` rows) reach the Spark driver, which picks the splits. Sums over a few thousand such rows
take less time than a Spark job needs to start, so up to ``CELLS_AT_HAND`` of them are summed where
the splits are picked; beyond that, every level is a job over the stored table.

:class:`BoostedTrees` and :class:`BoostedTreesModel` are Spark ML stages: they fit into a
``Pipeline``, and a saved model gives the same predictions when it is loaded again.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlane.runtime import checkpoint_root, ship_library

TREES_PER_STEP = 10
CELLS_AT_HAND = 100_000  # some 10 MB


def _leaf_values(tree: list[list], x: np.ndarray) -> np.ndarray:
    """What a written tree adds to each row of feature values."""
    node = np.zeros(len(x), np.int64)
    for i, (feature, cut, missing_left, left, right, _) in enumerate(tree):  # children follow their parents
        if feature is not None:
            own, value = node == i, x[:, feature]
            low = np.ones(len(x), bool) if cut is None else value <= cut
            node[own] = np.where(np.where(np.isnan(value), missing_left, low), left, right)[own]
    return np.array([n[5] for n in tree])[node]


class _Columns(Params):
    featureCols = Param(Params._dummy(), "featureCols", "numeric columns; null and NaN are missing", TypeConverters.toListString)
    predictionCol = Param(Params._dummy(), "predictionCol", "column for the prediction", TypeConverters.toString)


class BoostedTreesModel(Model, _Columns, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted trees. A node is ``[feature, cut, missing goes left, left, right, value]``; a leaf has no feature."""

    forest = Param(Params._dummy(), "forest", "base value and trees as JSON", TypeConverters.toString)

    def prediction(self) -> Column:
        """The model's value for a row's feature columns; null if there were no training rows."""
        content = json.loads(self.getOrDefault("forest"))
        if content["base"] is None:
            return F.lit(None).cast("double")
        @F.pandas_udf("double")
        def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
            for rows in batches:
                x = rows.to_numpy(dtype=float, na_value=np.nan)
                yield pd.Series(np.full(len(x), content["base"]) + sum(_leaf_values(tree, x) for tree in content["trees"]))

        return score(F.struct(*[F.col(c).cast("double") for c in self.getOrDefault("featureCols")]))

    @property
    def importance(self) -> list[float]:
        """Each feature's share of the training gain."""
        return json.loads(self.getOrDefault("forest"))["importance"]

    def first_trees(self, count: int) -> BoostedTreesModel:
        """The model as it was after ``count`` trees."""
        content = json.loads(self.getOrDefault("forest"))
        return self.copy({self.forest: json.dumps({**content, "trees": content["trees"][:count]})})

    def _transform(self, dataset: DataFrame) -> DataFrame:
        ship_library(dataset.sparkSession)
        return dataset.withColumn(self.getOrDefault("predictionCol"), self.prediction())


class BoostedTrees(Estimator, _Columns, DefaultParamsReadable, DefaultParamsWritable):
    """Learner of :class:`BoostedTreesModel`; rows without a label take no part."""

    labelCol = Param(Params._dummy(), "labelCol", "column with the label", TypeConverters.toString)
    trees = Param(Params._dummy(), "trees", "number of trees", TypeConverters.toInt)
    rate = Param(Params._dummy(), "rate", "share of each tree that counts", TypeConverters.toFloat)
    depth = Param(Params._dummy(), "depth", "levels of splits", TypeConverters.toInt)
    l2 = Param(Params._dummy(), "l2", "weight that draws leaf values to zero", TypeConverters.toFloat)
    bins = Param(Params._dummy(), "bins", "quantile bins of a feature", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, featureCols=None, labelCol="label", predictionCol="prediction", trees=100, rate=0.05, depth=3, l2=1.0, bins=32):
        super().__init__()
        self._setDefault(labelCol="label", predictionCol="prediction", trees=100, rate=0.05, depth=3, l2=1.0, bins=32)
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, dataset: DataFrame) -> BoostedTreesModel:
        features, depth, l2, rate, bins = (self.getOrDefault(n) for n in ("featureCols", "depth", "l2", "rate", "bins"))
        ship_library(dataset.sparkSession)
        checkpoint_root(dataset.sparkSession)
        label = F.col(self.getOrDefault("labelCol")).cast("double")
        rows = dataset.where(label.isNotNull()).select(label.alias("_y"), *[
            F.nanvl(F.col(c).cast("double"), F.lit(None)).alias(f"_x{i}") for i, c in enumerate(features)])
        cuts = rows.approxQuantile([f"_x{i}" for i in range(len(features))], [i / bins for i in range(1, bins)], 1 / (4 * bins))
        cuts = [sorted(set(c)) for c in cuts]
        base = rows.agg(F.avg("_y")).first()[0]
        forest, gains = [], np.zeros(len(features))
        if base is not None:
            last, recent = [len(c) + 1 for c in cuts], []
            cells = _cells(rows, cuts).withColumn("p", F.lit(base)).checkpoint().cache()
            if cells.count() <= CELLS_AT_HAND:
                stored, cells = cells, cells.toPandas()
                stored.unpersist()
            for _ in range(self.getOrDefault("trees")):
                tree = _grow(cells, recent, cuts, depth, l2, rate, gains)
                forest.append(tree)
                recent.append(tree)
                if isinstance(cells, pd.DataFrame):
                    cells, recent = next(_stepped(recent, last)([cells])), []
                elif len(recent) == TREES_PER_STEP:
                    stepped = cells.mapInPandas(_stepped(recent, last), cells.schema).checkpoint().cache()
                    cells.unpersist()
                    cells, recent = stepped, []
            if isinstance(cells, DataFrame):
                cells.unpersist()
        written = [[[f, None if f is None or b == len(cuts[f]) else cuts[f][b], m, left, right, v] for f, b, m, left, right, v in tree]
                   for tree in forest]
        total = float(gains.sum())
        content = {"base": base, "trees": written, "importance": [float(g) / total if total else 0.0 for g in gains]}
        return BoostedTreesModel()._set(featureCols=features, predictionCol=self.getOrDefault("predictionCol"), forest=json.dumps(content))


def _cells(rows: DataFrame, cuts: list[list[float]]) -> DataFrame:
    """Rows summed by their bins: ``bins``, ``n`` and ``y``. A missing value is in the bin after the last."""
    def place(i: int) -> Column:
        x, below = F.col(f"_x{i}"), F.lit(0)
        for cut in cuts[i]:
            below = below + (x > F.lit(cut)).cast("int")
        return F.when(x.isNull(), len(cuts[i]) + 1).otherwise(below)

    return rows.groupBy(F.array(*map(place, range(len(cuts)))).alias("bins")).agg(F.count("*").cast("double").alias("n"), F.sum("_y").alias("y"))


def _nodes(tree: list, bins: np.ndarray, last: list[int]) -> np.ndarray:
    """The leaf that each cell falls into."""
    node = np.zeros(len(bins), np.int64)
    for i, (feature, cut, missing_left, left, right, _) in enumerate(tree):  # children follow their parents
        if feature is not None:
            own = node == i
            value = bins[:, feature]
            node[own] = np.where(np.where(value == last[feature], missing_left, value <= cut), left, right)[own]
    return node


def _after(rows: pd.DataFrame, bins: np.ndarray, trees: list[list], last: list[int]) -> np.ndarray:
    """Predictions with ``trees`` added."""
    p = rows["p"].to_numpy(dtype=float, copy=True)
    for tree in trees:
        p += np.array([node[5] for node in tree])[_nodes(tree, bins, last)]
    return p


def _stepped(trees: list[list], last: list[int]):
    def step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                yield rows.assign(p=_after(rows, np.stack(rows["bins"].to_numpy()), trees, last))
    return step


def _gradient_sums(cells: DataFrame | pd.DataFrame, recent: list[list], tree: list, frontier: list[int], last: list[int]) -> np.ndarray:
    """Sums ``[node, feature, bin, (gradient, rows)]`` of the nodes in ``frontier``."""
    width = max(last) + 1
    shape = (len(frontier), len(last), width, 2)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((2, len(frontier) * len(last) * width))
        for rows in batches:
            if len(rows):
                bins = np.stack(rows["bins"].to_numpy())
                n = rows["n"].to_numpy()
                g = n * _after(rows, bins, recent, last) - rows["y"].to_numpy()
                place = np.searchsorted(frontier, node := _nodes(tree, bins, last))
                own = np.isin(node, frontier)
                for f in range(len(last)):
                    at = ((place * len(last) + f) * width + bins[:, f])[own]
                    for k, weight in enumerate((g, n)):
                        sums[k] += np.bincount(at, weight[own], sums.shape[1])
        at = np.flatnonzero(sums[1])
        yield pd.DataFrame({"at": at, "g": sums[0, at], "n": sums[1, at]})

    found = np.zeros((math.prod(shape[:3]), 2))
    if isinstance(cells, pd.DataFrame):
        sums = next(add(iter([cells])))
    else:
        sums = cells.mapInPandas(add, "at long, g double, n double").groupBy("at").agg(F.sum("g").alias("g"), F.sum("n").alias("n")).toPandas()
    found[sums["at"].to_numpy(dtype=np.int64)] = sums[["g", "n"]].to_numpy()
    return found.reshape(shape)


def _grow(cells: DataFrame | pd.DataFrame, recent: list[list], cuts: list[list[float]], depth: int, l2: float, rate: float, gains: np.ndarray) -> list:
    """One tree, level by level; ``gains`` collects what each feature's splits gained."""
    last = [len(c) + 1 for c in cuts]
    tree, frontier = [[None, None, None, None, None, 0.0]], [0]
    for _ in range(depth):
        sums, deeper = _gradient_sums(cells, recent, tree, frontier, last), []
        for node, own in zip(frontier, sums, strict=True):
            total = own[0].sum(0)
            worth = lambda s: s[..., 0] ** 2 / (s[..., 1] + l2)
            tree[node][5] = -rate * total[0] / (total[1] + l2)
            best = (1e-12, None)
            for f, by_bin in enumerate(own):
                missing, low = by_bin[last[f]], np.cumsum(by_bin[:last[f]], axis=0)
                for missing_left in (True, False):
                    left = low + missing if missing_left else low
                    right = total - left
                    gain = np.where((left[:, 1] > 0.5) & (right[:, 1] > 0.5), worth(left) + worth(right) - worth(total), 0.0)
                    b = int(gain.argmax())
                    if gain[b] > best[0]:
                        best = (gain[b], (f, b, missing_left, left[b], right[b]))
            if best[1]:
                f, b, missing_left, left, right = best[1]
                gains[f] += best[0]
                tree[node][:5] = [f, b, missing_left, len(tree), len(tree) + 1]
                deeper += [len(tree), len(tree) + 1]
                tree += [[None, None, None, None, None, float(-rate * s[0] / (s[1] + l2))] for s in (left, right)]
        frontier = deeper
        if not frontier:
            break
    return tree


def fit_hist_boost(train: DataFrame, features: list[str], label: str, trees: int = 100, rate: float = 0.05, depth: int = 3,
                   l2: float = 1.0) -> BoostedTreesModel:
    """Fit :class:`BoostedTrees` with these settings."""
    return BoostedTrees(featureCols=features, labelCol=label, trees=trees, rate=rate, depth=depth, l2=l2).fit(train)
