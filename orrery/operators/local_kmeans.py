"""Small NumPy parts of k-means: starting centres from a weighted sample, and Lloyd steps taken ahead.

The sample of a group has about the same size whatever the size of the group;
Lloyd steps over the full data in Spark then refine the chosen centres.
"""

from __future__ import annotations

import numpy as np

#: Distances that differ by less than this share are ties, which go to the lower label.
TIE_TOLERANCE = 1e-9


def nearest(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label and squared distance of the nearest centre; ``x`` has a row per feature."""
    return nearest_and_margin(x, centres)[:2]


def nearest_and_margin(x: np.ndarray, centres: np.ndarray, margin: bool = False) -> tuple:
    """As :func:`nearest`, and how much farther the second nearest centre is, if asked for."""
    d2 = np.zeros((len(centres), x.shape[1]))
    for own, centre in zip(d2, centres):
        for values, at in zip(x, centre):
            gap = values - at
            own += gap * gap
    label = (d2 <= d2.min(0) * (1.0 + TIE_TOLERANCE)).argmax(0)
    own = d2[label, np.arange(x.shape[1])]
    if not margin:
        return label, own, None
    d2[label, np.arange(x.shape[1])] = np.inf
    return label, own, np.sqrt(d2.min(0)) - np.sqrt(own)


def _sq_dists(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    x2 = np.einsum("ij,ij->i", x, x)[:, None]
    c2 = np.einsum("ij,ij->i", centres, centres)[None, :]
    return np.maximum(x2 - 2.0 * x @ centres.T + c2, 0.0)


def _exact_sq_dists(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    diff = x[:, None, :] - centres[None, :, :]
    return np.einsum("ijk,ijk->ij", diff, diff)


def plus_plus(x: np.ndarray, w: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Greedy weighted k-means++ seeding; stops early when all points are centres."""
    n = len(x)
    trials = 2 + int(np.log(max(k, 2)))
    first = rng.choice(n, p=w / w.sum())
    centres = [x[first]]
    closest = _sq_dists(x, x[first][None, :])[:, 0]
    for _ in range(1, k):
        mass = w * closest
        total = mass.sum()
        if total <= 0:
            break
        cand = rng.choice(n, size=trials, p=mass / total)
        d_cand = _sq_dists(x, x[cand])
        pots = (w[:, None] * np.minimum(closest[:, None], d_cand)).sum(axis=0)
        best = int(np.argmin(pots))
        centres.append(x[cand[best]])
        closest = np.minimum(closest, d_cand[:, best])
    return np.array(centres)


def lloyd(x: np.ndarray, w: np.ndarray, centres: np.ndarray,
          ) -> tuple[np.ndarray, float]:
    """Weighted Lloyd steps to a fixed point; empty clusters take the farthest point."""
    centres = centres.copy()
    labels = None
    while True:
        d2 = _sq_dists(x, centres)
        new_labels = d2.argmin(axis=1)
        if labels is not None and np.array_equal(new_labels, labels):
            break
        labels = new_labels
        kk = len(centres)
        wx = w[:, None] * x
        sums = np.stack([np.bincount(labels, weights=wx[:, t], minlength=kk)
                         for t in range(x.shape[1])], axis=1)
        mass = np.bincount(labels, weights=w, minlength=kk)
        own = d2[np.arange(len(x)), labels]
        keep = np.ones(kk, dtype=bool)
        for j in range(kk):
            if mass[j] > 0:
                centres[j] = sums[j] / mass[j]
            elif own.max() > 0:
                far = int(np.argmax(own))
                centres[j] = x[far]
                own[far] = -1.0
            else:
                keep[j] = False
        if not keep.all():
            centres = centres[keep]
            labels = None
    d2 = _exact_sq_dists(x, centres)
    return centres, float((w * d2.min(axis=1)).sum())


def best_start(x: np.ndarray, w: np.ndarray, k: int, seed: int, runs: int = 16) -> tuple[np.ndarray, float]:
    """The cheapest of ``runs`` weighted k-means fits, each from its own k-means++ start."""
    rng = np.random.default_rng(seed)
    return min((lloyd(x, w, plus_plus(x, w, k, rng)) for _ in range(runs)), key=lambda fit: fit[1])


def cluster_masses(x: np.ndarray, w: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The weight nearest to each centre, at least that of one row."""
    return np.maximum(np.bincount(_sq_dists(x, centres).argmin(1), w, len(centres)), w.min())


def look_ahead(sums: np.ndarray, x: np.ndarray, w: np.ndarray, label: np.ndarray, most: int = 1_000) -> np.ndarray:
    """Centres where Lloyd steps end if only the rows of ``x`` can change their cluster.

    ``sums`` has the weight and the weighted sum of all members of each cluster; the rows, one
    per feature, stand for ``w`` of these points each and are in cluster ``label`` now.
    """
    def part(label: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(label, v, len(sums)) for v in (w, *(w * f for f in x))], axis=1)

    others, now, centres = sums - part(label), label, sums[:, 1:] / sums[:, :1]
    for _ in range(most):
        after, _ = nearest(x, centres)
        if np.array_equal(after, now):
            break
        whole = others + part(after)
        if whole[:, 0].min() <= 0:
            break
        now, centres = after, whole[:, 1:] / whole[:, :1]
    return centres


class Path:
    """The last step of one fit, to which it returns if looking ahead made it worse.

    ``full`` marks a fit that has a centre on each of its distinct points.
    """

    def __init__(self, full: bool = False):
        self.full, self.cost, self.means, self.ahead = full, np.inf, None, False

    def worse(self, emptied: bool, cost: float) -> bool:
        return self.ahead and (emptied or cost > self.cost * (1 + 1e-12))

    def back(self) -> np.ndarray:
        self.ahead = False
        return self.means

    def next(self, means: np.ndarray, cost: float, ahead: np.ndarray) -> np.ndarray:
        """The centres to try after a step with these means and cost."""
        self.cost, self.means, self.ahead = min(self.cost, cost), means, not np.array_equal(means, ahead)
        return ahead
