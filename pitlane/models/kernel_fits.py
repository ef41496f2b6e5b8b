"""Exact RBF support-vector regression for many groups of rows at once, with proof of how good each fit is.

For one group, ``f(x) = b + sum a_i K(x_i, x)`` with ``K(x, z) = exp(-gamma |x - z|^2)`` is sought that
minimizes ``0.5 a'Ka + C sum max(0, |y - f(x)| - eps)``. A group's rows lie in blocks of about ``BLOCK_ROWS``
on all executors. Each pass sums one Newton step over the blocks and solves it once for each group, so
one group may be as large as all others together. A group of a single block has nothing to add up: the
task that holds it makes all its passes, and its sums, which are much larger than its rows, stay there.

*Features.* Some rows of a group serve as pivots (pivoted Cholesky). The kernel between pivots and a row
gives the row's features; what these miss of ``K(x, x)`` is its remainder. The first pivots come from one
block, and every pass adds rows of other blocks whose remainder is still large.

*Stopping rule.* Slopes of the loss, scaled to sum to zero, are a feasible point of the dual problem, whose
value is a lower bound of the minimum. The remainders enter it at their worst, which keeps the bound valid
for the full kernel. A fit is done when its loss is within ``gap`` of the best bound; a fit that doesn't get
there in ``passes`` stops the job with an error.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.runtime import materialize, parallelism, ship_library

BLOCK_ROWS = 4096
FAN_IN = 32  # sums that are added up in one go
FAR_ROWS = 16  # rows that a pass may add to a group's pivots
REMAINDER = 1e-8  # a row with a larger one becomes a pivot
DAMPING = 0.4  # curvature first lent to the straight parts of the loss; it grows when a step overshoots, and with 1 none does
C, GAMMA, EPS = 100.0, 0.1, 0.1

SUMS = "sums binary, far binary"
STATE = "done boolean, alone boolean, training_rows long, loss double, lower_bound double, mae double, state binary"


class NotConverged(RuntimeError):
    """Some fits are further from their lower bound than allowed."""


def kernel(x: np.ndarray, z: np.ndarray, gamma: float = GAMMA) -> np.ndarray:
    apart = (x * x).sum(1)[:, None] + (z * z).sum(1) - 2 * x @ z.T
    return np.exp(-gamma * np.maximum(apart, 0))


def choose_pivots(x: np.ndarray) -> np.ndarray:
    """Rows of ``x`` from which the kernel of all others follows, but for ``REMAINDER``."""
    left, found, chosen = np.ones(len(x)), np.zeros((len(x), len(x))), []
    while len(chosen) < len(x) and left.max() > REMAINDER:
        k, i = len(chosen), int(left.argmax())
        found[:, k] = (kernel(x, x[i:i + 1])[:, 0] - found[:, :k] @ found[i, :k]) / np.sqrt(left[i])
        left = np.maximum(left - found[:, k] ** 2, 0)
        left[i] = 0
        chosen.append(i)
    return x[chosen]


def features_from(pivots: np.ndarray) -> np.ndarray:
    """Matrix that turns the kernel between rows and pivots into the rows' features."""
    return np.linalg.inv(np.linalg.cholesky(kernel(pivots, pivots) + 1e-12 * np.eye(len(pivots)))).T


def first_state(x: np.ndarray, y: np.ndarray, alone: bool = False) -> dict:
    pivots, middle = choose_pivots(x), np.median(y)
    theta = np.append(np.zeros(len(pivots)), middle)
    return {"pivots": pivots, "theta": theta, "before": theta, "value": np.inf, "drop": 0.0,
            "width": max(2 * np.abs(y - middle).mean(), 1e-3), "damping": DAMPING, "rows": 0, "loss": np.inf, "mae": np.nan, "bound": 0.0, "done": False, "alone": alone}


def add_pivots(state: dict, far: np.ndarray) -> dict:
    """Take rows that are far from all pivots among them; the fit itself stays as it is."""
    pivots, size = state["pivots"], len(state["pivots"])
    for row in far:
        known = kernel(row[None], pivots) @ features_from(pivots)
        if 1 - (known ** 2).sum() > REMAINDER:
            pivots = np.vstack([pivots, row])
    wider = {k: np.insert(state[k], size, np.zeros(len(pivots) - size)) for k in ("theta", "before")}
    return state | wider | {"pivots": pivots, "value": np.inf}


def block_sums(state: dict, to_features: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What a step needs from some rows, to be added up over blocks, and the rows furthest from all pivots.

    Within ``width`` beyond ``EPS`` the loss is rounded off, so that it has a second derivative.
    """
    features = kernel(x, state["pivots"]) @ to_features
    rest = np.sqrt(np.maximum(1 - (features ** 2).sum(1), 0))
    u, width = np.column_stack([features, np.ones(len(x))]), state["width"]
    error = y - u @ state["theta"]
    over = np.maximum(np.abs(error) - EPS, 0)
    slope = C * np.minimum(over / width, 1)
    curve = np.where(over < width, 1 / width, state["damping"] / np.maximum(over, width)) * (over > 0)
    rounded = np.where(over < width, over ** 2 / (2 * width), over - width / 2)
    sides = [np.concatenate([[s @ y, s @ rest, s @ s], s @ u]) for s in (slope * (error > 0), slope * (error < 0))]
    far = np.argsort(-rest)[:FAR_ROWS]
    far = far[rest[far] ** 2 > 2 * REMAINDER]
    sums = np.concatenate([[len(y), np.abs(error).sum(), over.sum(), rounded.sum(), (rest ** 2).sum()], *sides, ((u * curve[:, None]).T @ u).ravel()])
    return sums, np.column_stack([rest[far], x[far]])


def lower_bound(up: np.ndarray, down: np.ndarray, rest: float) -> float:
    """Value of the dual problem at the slopes of rows above and below the fit."""
    total = min(up[-1], down[-1])
    if total <= 0:
        return 0.0
    squares = up[2] * (total / up[-1]) ** 2 + down[2] * (total / down[-1]) ** 2
    up, down = up * (total / up[-1]), down * (total / down[-1])
    linear = up[0] - down[0] - 2 * EPS * total
    square = ((up[3:-1] - down[3:-1]) ** 2).sum() + min((up[1] + down[1]) ** 2, squares * rest)
    part = min(1.0, max(linear, 0) / square) if square > 0 else 1.0
    return part * linear - part ** 2 * square / 2


def improve(state: dict, sums: np.ndarray, gap: float) -> dict:
    """The state after one Newton step, or after shortening the last one if it made things worse."""
    theta, size = state["theta"], len(state["theta"])
    rows, absolute, over, rounded, rest = sums[:5]
    up, down = sums[5:8 + size], sums[8 + size:11 + 2 * size]
    norm = theta[:-1] @ theta[:-1] / 2
    loss, value = norm + C * over, norm + C * rounded
    new = dict(state, rows=int(rows), bound=max(state["bound"], lower_bound(up, down, rest)))
    if loss < state["loss"]:
        new |= {"loss": loss, "mae": absolute / rows}
    if new["loss"] <= (1 + gap) * new["bound"] or new["loss"] < 1e-4:
        return new | {"done": True}
    # never so narrow that rounding off is not the smaller part of the gap: narrow bends are hard to follow
    narrower = {"width": max(state["width"] / 4, min(state["width"], gap * over / (2 * rows))), "value": np.inf}
    if value > state["value"]:
        rise = value - state["value"] + state["drop"]
        part = min(max(state["drop"] / (2 * rise), 0.1), 0.6)  # where a parabola through both values is lowest
        new |= {"theta": state["before"] + part * (theta - state["before"]), "drop": part * state["drop"],
                "damping": min(2 * state["damping"], 1.0)}
        return new if new["drop"] > 1e-6 * value else new | narrower
    slope = np.append(theta[:-1], 0) - up[3:] + down[3:]
    curve = C * sums[11 + 2 * size:].reshape(size, size) + np.diag(np.append(np.ones(size - 1), 1e-6 * rows))
    step = np.linalg.solve(curve, -slope)
    new |= {"theta": theta + step, "before": theta, "value": value, "drop": -slope @ step,
            "damping": max(0.7 * state["damping"], DAMPING / 4)}
    if new["drop"] < 0.005 * gap * value:  # nearly the best for this width
        new |= narrower
    return new


def next_state(state: dict, sums: np.ndarray, far: np.ndarray, gap: float) -> dict:
    """The state after a pass with these sums and far rows over all of the group's blocks."""
    state = improve(state, sums, gap)
    return state if state["done"] or not len(far) else add_pivots(state, far[:, 1:])


def fit_block(x: np.ndarray, y: np.ndarray, gap: float, passes: int) -> dict:
    """All passes of a group whose rows are in one block."""
    state = first_state(x, y, alone=True)
    for _ in range(passes):
        if state["done"]:
            break
        state = next_state(state, *block_sums(state, features_from(state["pivots"]), x, y), gap)
    return state


def _row(key: tuple, state: dict) -> pd.DataFrame:
    return pd.DataFrame([(*key, state["done"], state["alone"], state["rows"], state["loss"], state["bound"], state["mae"], pickle.dumps(state))],
                        columns=["group", "done", "alone", "training_rows", "loss", "lower_bound", "mae", "state"])


def _xy(block: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    rows = np.asarray(block, dtype=float).reshape(-1, width)
    return rows[:, :-1], rows[:, -1]


def _added(parts: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    far = np.vstack([pickle.loads(f) for f in parts["far"]])
    return sum(np.frombuffer(s) for s in parts["sums"]), far[np.argsort(-far[:, 0])[:FAR_ROWS]]


def fit_groups(rows: DataFrame, group: str, features: list[str], label: str, gap: float = 0.008, passes: int = 300) -> DataFrame:
    """One fit for each value of ``group``: ``training_rows``, ``loss``, ``lower_bound`` and mean absolute error ``mae``.

    Features are scaled to mean 0 and deviation 1 within their group; a constant one becomes 0. Rows
    without a group, a feature or a label take no part. Each fit's loss is at most ``1 + gap`` times its
    lower bound, or below 0.0001; otherwise :class:`NotConverged` is raised.
    """
    spark, width = rows.sparkSession, len(features) + 1
    ship_library(spark)
    known = materialize(rows.select(F.col(group).alias("group"), *features, label).dropna(), "kernel-rows")
    scales = known.groupBy("group").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"), *[
        f(c).alias(f"{name}_{c}") for c in features for name, f in (("mean", F.avg), ("deviation", F.stddev_pop))])
    scaled = [F.coalesce(F.try_divide(F.col(c) - F.col(f"mean_{c}"), F.col(f"deviation_{c}")), F.lit(0.0)) for c in features]
    blocks = materialize(
        known.withColumn("row", F.monotonically_increasing_id()).join(scales, "group")
        .groupBy("group", F.expr("row % blocks").alias("block")).agg(F.flatten(F.collect_list(F.array(*scaled, F.col(label)))).alias("xy"),
                                                                   F.first("blocks").alias("blocks"))
        .repartition(parallelism(spark), "group", "block").sortWithinPartitions("group"), "kernel-blocks")

    def start(batches):
        for batch in batches:
            for one in batch.itertuples(index=False):
                xy = _xy(one.xy, width)
                yield _row((one.group,), fit_block(*xy, gap, passes) if one.blocks == 1 else first_state(*xy))

    def sums(batches):
        last, state, total, far = None, None, 0.0, []
        for batch in batches:
            for one in batch.itertuples(index=False):
                if one.group != last:
                    if last is not None:
                        yield pd.DataFrame({"group": [last], "sums": [total.tobytes()], "far": [pickle.dumps(far)]})
                    last, state, total, far = one.group, pickle.loads(one.state), 0.0, np.empty((0, width))
                    to_features = features_from(state["pivots"])
                own, away = block_sums(state, to_features, *_xy(one.xy, width))
                total, far = total + own, np.vstack([far, away])
                far = far[np.argsort(-far[:, 0])[:FAR_ROWS]]
        if last is not None:
            yield pd.DataFrame({"group": [last], "sums": [total.tobytes()], "far": [pickle.dumps(far)]})

    def add(key, parts):
        total, far = _added(parts)
        return pd.DataFrame({"group": [key[0]], "sums": [total.tobytes()], "far": [pickle.dumps(far)]})

    def step(key, states, parts):
        if parts.empty:  # this fit is done
            return states
        total, far = _added(parts)
        return _row(key, next_state(pickle.loads(states["state"].iloc[0]), total, far, gap))

    fits = materialize(blocks.where("block = 0").select("group", "blocks", "xy").mapInPandas(start, f"group string, {STATE}"), "kernel-fits")
    for _ in range(passes):
        going = fits.where("NOT done AND NOT alone").select("group", "state")
        if going.isEmpty():
            break
        parts = (blocks.join(going, "group").mapInPandas(sums, f"group string, {SUMS}")
                 .withColumn("part", F.floor(F.spark_partition_id() / FAN_IN))
                 .groupBy("group", "part").applyInPandas(add, f"group string, {SUMS}"))
        fits = materialize(fits.groupBy("group").cogroup(parts.groupBy("group")).applyInPandas(step, f"group string, {STATE}"), "kernel-fits")
    if fits.where("NOT done").isEmpty():
        return fits.select(F.col("group").alias(group), "training_rows", "loss", "lower_bound", "mae")
    raise NotConverged(f"{fits.where('NOT done').count()} fits are not within {gap} of their lower bound after {passes} passes")
