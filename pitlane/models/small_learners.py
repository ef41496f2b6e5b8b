"""Learners for one race's entrants (tens of rows), used inside grouped pandas functions.

Spark distributes the races; each fits on its own entrants with NumPy:

* ridge regression with an unpenalized intercept (closed form);
* gradient-boosted regression trees on squared error, started at the label mean,
  with exact greedy splits; ``l2 > 0`` shrinks leaf values to ``-G / (H + l2)`` and
  scores splits by ``G_L^2/(H_L+l2) + G_R^2/(H_R+l2) - G^2/(H+l2)`` (Chen and Guestrin, 2016);
  ``l2 = 0`` is plain boosting (Friedman, 2001);
* epsilon-insensitive support-vector regression with an RBF kernel, solved in the dual
  by pairwise coordinate steps that keep ``sum(beta) = 0`` and ``|beta| <= C``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


# ---------------------------------------------------------------- ridge

def ridge_fit(X: np.ndarray, y: np.ndarray, alpha: float = 1.0) -> tuple[float, np.ndarray]:
    """Minimize ``sum (y - b - X w)^2 + alpha |w|^2``; returns ``(b, w)``."""
    xm, ym = X.mean(axis=0), y.mean()
    Xc, yc = X - xm, y - ym
    A = Xc.T @ Xc + alpha * np.eye(X.shape[1])
    w = np.linalg.lstsq(A, Xc.T @ yc, rcond=None)[0]
    return float(ym - xm @ w), w


# ---------------------------------------------------------------- boosted trees

@dataclass
class Boosted:
    """Boosted trees of one race. Node ``i`` of a tree (a row of each array) has the children ``2i + 1`` and ``2i + 2``."""
    base: float
    rate: float
    feature: np.ndarray  # -1 at a leaf
    threshold: np.ndarray
    value: np.ndarray
    gains: np.ndarray
    splits: np.ndarray

    @property
    def importance(self) -> np.ndarray:
        """Each feature's share of all split gains (zeros without a split)."""
        total = self.gains.sum()
        return self.gains / total if total > 0 else self.gains

    def predict(self, X: np.ndarray) -> np.ndarray:
        trees, nodes = self.feature.shape
        columns = np.arange(len(X)) * X.shape[1]
        first = np.arange(trees)[:, None] * nodes  # of each tree, with all arrays laid flat
        feature, threshold, cells = self.feature.ravel(), self.threshold.ravel(), X.ravel()
        node = np.zeros((trees, len(X)), dtype=int)
        while True:
            f = feature.take(first + node)
            inner = f >= 0
            if not inner.any():
                return self.base + self.rate * self.value.ravel().take(first + node).sum(axis=0)
            right = cells.take(columns + np.maximum(f, 0)) > threshold.take(first + node)
            node = np.where(inner, 2 * node + 1 + right, node)


def _best_splits(xs, order, g, slot, slots, G, H, l2):
    """Best gain, feature and threshold of every race's nodes; feature -1 where no split gains.

    ``xs`` and ``order`` hold each feature's sorted values and their rows, ``slot`` each row's
    node. The winner is the first feature, in column order, whose best gain beats the ones before it.
    """
    races, features, n = xs.shape
    race = np.arange(races)[:, None, None]
    own = slot[race, order][:, None] == np.arange(slots)[:, None, None]
    gl, hl = np.cumsum(np.where(own, g[race, order][:, None], 0.0), axis=-1), np.cumsum(own, axis=-1)
    # the next value of the same node
    later = np.minimum.accumulate(np.where(own, xs[:, None], np.inf)[..., ::-1], axis=-1)[..., ::-1]
    after = np.concatenate([later[..., 1:], np.full((races, slots, features, 1), np.inf)], axis=-1)
    valid = own & (after < np.inf) & (after != xs[:, None])
    G, H = G[..., None, None], H[..., None, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        parent = np.where(H + l2 > 0, G * G / (H + l2), 0.0)
        gain = np.where(valid, gl * gl / (hl + l2) + (G - gl) ** 2 / (H - hl + l2) - parent, -np.inf)
    k = np.argmax(gain, axis=-1)[..., None]
    top = np.take_along_axis(gain, k, axis=-1)[..., 0]
    with np.errstate(invalid="ignore"):
        cut = (np.take_along_axis(np.broadcast_to(xs[:, None], gain.shape), k, axis=-1)
               + np.take_along_axis(after, k, axis=-1))[..., 0] / 2
    best, feature, threshold = np.zeros((races, slots)), np.full((races, slots), -1), np.zeros((races, slots))
    for f in range(features):
        better = top[..., f] > best + 1e-12
        best, threshold = np.where(better, top[..., f], best), np.where(better, cut[..., f], threshold)
        feature = np.where(better, f, feature)
    return best, feature, threshold


def boost_fit_many(data: list[tuple[np.ndarray, np.ndarray]], trees: int = 100, rate: float = 0.05, depth: int = 3,
                   l2: float = 0.0) -> list[Boosted]:
    """Squared-error boosting from the label mean, for the ``(X, y)`` of each of several races.

    The races don't share anything. Their trees grow side by side, level by level, so that one
    array operation serves them all; shorter races are padded with rows that belong to no node.
    """
    races, n, features = len(data), max(len(y) for _, y in data), data[0][0].shape[1]
    X, y, real = np.full((races, n, features), np.inf), np.zeros((races, n)), np.zeros((races, n), dtype=bool)
    for i, (Xi, yi) in enumerate(data):
        X[i, :len(yi)], y[i, :len(yi)], real[i, :len(yi)] = Xi, yi, True
    base = np.array([float(yi.mean()) for _, yi in data])
    columns = X.transpose(0, 2, 1)
    order = np.argsort(columns, axis=-1, kind="stable")
    xs = np.take_along_axis(columns, order, axis=-1)
    nodes = 2 ** (depth + 1) - 1
    feature, threshold = np.full((races, trees, nodes), -1), np.zeros((races, trees, nodes))
    value = np.zeros((races, trees, nodes))
    gains, splits = np.zeros((races, features)), np.zeros((races, features), dtype=int)
    pred, each, rows = np.repeat(base[:, None], n, axis=1), np.arange(races), np.arange(n)
    for t in range(trees):
        g = np.where(real, pred - y, 0.0)
        slot, leaf = np.where(real, 0, -1), np.zeros((races, n))
        for level in range(depth + 1):
            slots, first = 2 ** level, 2 ** level - 1
            own = slot[:, None] == np.arange(slots)[:, None]
            G, H = np.where(own, g[:, None], 0.0).sum(axis=-1), own.sum(axis=-1)
            v = np.where(H > 0, -G / np.maximum(H + l2, 1), 0.0)
            value[:, t, first:first + slots] = v
            active = slot >= 0
            leaf = np.where(active, v[each[:, None], slot], leaf)
            if level == depth:
                break
            gain, f, cut = _best_splits(xs, order, g, slot, slots, G, H, l2)
            feature[:, t, first:first + slots], threshold[:, t, first:first + slots] = f, cut
            for s in range(slots):
                split = np.flatnonzero(f[:, s] >= 0)
                gains[split, f[split, s]] += gain[split, s]
                splits[split, f[split, s]] += 1
            by = f[each[:, None], slot]
            right = X[each[:, None], rows, np.maximum(by, 0)] > cut[each[:, None], slot]
            slot = np.where(active & (by >= 0), 2 * slot + right, -1)
        pred = pred + rate * leaf
    return [Boosted(float(base[i]), rate, feature[i], threshold[i], value[i], gains[i], splits[i]) for i in range(races)]


def boost_fit(X: np.ndarray, y: np.ndarray, trees: int = 100, rate: float = 0.05, depth: int = 3,
              l2: float = 0.0) -> Boosted:
    """Squared-error boosting from the label mean."""
    return boost_fit_many([(X, y)], trees, rate, depth, l2)[0]


# ---------------------------------------------------------------- support-vector regression

def rbf(A: np.ndarray, B: np.ndarray, gamma: float) -> np.ndarray:
    d = (A * A).sum(1)[:, None] + (B * B).sum(1)[None, :] - 2 * A @ B.T
    return np.exp(-gamma * np.maximum(d, 0.0))


@dataclass
class SVR:
    X: np.ndarray
    beta: np.ndarray
    b: float
    gamma: float

    def predict(self, X: np.ndarray) -> np.ndarray:
        return rbf(X, self.X, self.gamma) @ self.beta + self.b


def _pair_step(bi, bj, gi, gj, eta, C, eps):
    """The step ``t`` that lowers the loss most when ``bi`` grows by it and ``bj`` shrinks by it; 0 if none does."""
    lo, hi = max(-C - bi, bj - C), min(C - bi, bj + C)
    if hi <= lo:
        return 0.0
    slope = gi - gj
    # the loss is convex, and its slope jumps by 2 eps where either coefficient changes sign
    first, last = (-bi, bj) if -bi < bj else (bj, -bi)
    if eta > 1e-12:
        t = (2 * eps - slope) / eta
        if t >= first:
            t = max(-slope / eta, first)
            if t >= last:
                t = max((-2 * eps - slope) / eta, last)
    elif slope > 2 * eps:
        t = lo
    elif slope < -2 * eps:
        t = hi
    else:
        t = first if slope > 0 else last if slope < 0 else min(max(0.0, first), last)
    t = min(max(t, lo), hi)
    gain = 0.5 * eta * t * t + slope * t + eps * (abs(bi + t) + abs(bj - t) - abs(bi) - abs(bj))
    return t if gain < -1e-12 else 0.0


def svr_fit(X: np.ndarray, y: np.ndarray, C: float = 100.0, gamma: float = 0.1, eps: float = 0.1,
            sweeps: int = 500) -> SVR:
    """Minimize ``0.5 b'Kb - y'b + eps |b|_1`` subject to ``sum(b) = 0``, ``|b| <= C``."""
    n = len(y)
    K = rbf(X, X, gamma)
    # steps look at single numbers, which plain lists hand out many times faster than arrays do
    k, columns = K.tolist(), K.T.tolist()
    beta, grad = [0.0] * n, (-y.astype(float)).tolist()  # grad: K beta - y
    for _ in range(sweeps):
        moved = False
        for i in range(n):
            for j in range(i + 1, n):
                eta = k[i][i] + k[j][j] - 2 * k[i][j]
                t = _pair_step(beta[i], beta[j], grad[i], grad[j], eta, C, eps)
                if t != 0.0:
                    beta[i] += t
                    beta[j] -= t
                    grad = [g + t * (a - b) for g, a, b in zip(grad, columns[i], columns[j])]
                    moved = True
        if not moved:
            break
    beta = np.array(beta)
    r = y - K @ beta
    free = (np.abs(beta) > 1e-9) & (np.abs(beta) < C - 1e-9)
    if free.any():
        b = float(np.mean(r[free] - eps * np.sign(beta[free])))
    else:
        lower = np.concatenate([r[beta <= -C + 1e-9] + eps, r[np.abs(beta) <= 1e-9] - eps])
        upper = np.concatenate([r[beta >= C - 1e-9] - eps, r[np.abs(beta) <= 1e-9] + eps])
        lo = lower.max() if len(lower) else -np.inf
        hi = upper.min() if len(upper) else np.inf
        b = float((lo + hi) / 2) if np.isfinite(lo) and np.isfinite(hi) else float(np.mean(r))
    return SVR(X.copy(), beta, b, gamma)


# ---------------------------------------------------------------- evaluation helpers

def r2_score(y: np.ndarray, p: np.ndarray) -> float | None:
    var = np.var(y)
    if len(y) == 0 or var == 0:
        return None
    return float(1 - np.mean((y - p) ** 2) / var)


def standardize_from(train: np.ndarray, X: np.ndarray) -> np.ndarray:
    """Z-scores of ``X`` with training means and population deviations; constant columns become 0."""
    mu, sd = train.mean(axis=0), train.std(axis=0)
    safe = np.where(sd > 0, sd, 1.0)
    return np.where(sd > 0, (X - mu) / safe, 0.0)
