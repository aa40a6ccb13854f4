"""Pairing of clusters and the adjusted Rand index against plain counts over all choices."""

from __future__ import annotations

import datetime as dt
from itertools import combinations, permutations

import numpy as np
import pytest

from orrery.operators.agreement import adjusted_rand_index, best_pairs, matched_labels


@pytest.mark.parametrize("shape", [(1, 1), (2, 5), (5, 2), (4, 4), (5, 6), (6, 6)])
def test_best_pairs_equal_the_best_of_all_pairings(shape):
    rng = np.random.default_rng(sum(shape))
    for top in (2, 5, 1000):
        for _ in range(12):
            counts = rng.integers(0, top, shape)
            pairs = best_pairs(counts)
            wide = counts if shape[0] <= shape[1] else counts.T
            best = max(sum(wide[i, j] for i, j in enumerate(p)) for p in permutations(range(wide.shape[1]), wide.shape[0]))
            assert sum(counts[i, j] for i, j in pairs) == best
            assert len({i for i, _ in pairs}) == len({j for _, j in pairs}) == len(pairs)


def test_matched_labels(spark):
    may, june = dt.date(2026, 5, 1), dt.date(2026, 6, 1)
    rows = [(1, may, 0, 2, 8), (1, may, 1, 2, 9), (1, may, 1, 0, 5), (1, june, 0, 0, 3), (2, may, 0, 1, 1), (2, may, 1, 1, 4)]
    pairs = spark.createDataFrame(rows, "dataset_id long, month date, cluster int, prev_cluster int, n_points long")
    got = {tuple(r) for r in matched_labels(pairs, ["dataset_id", "month"], "cluster", "prev_cluster").collect()}
    assert got == {(1, may, 0, 2, 9 / 22), (1, may, 1, 0, 9 / 22), (1, june, 0, 0, 0.0), (2, may, 0, None, 0.2), (2, may, 1, 1, 0.2)}


def plain_index(a: list[int], b: list[int]) -> float:
    """Adjusted Rand index from every pair of points."""
    pairs = list(combinations(range(len(a)), 2))
    same_a, same_b = ({p for p in pairs if x[p[0]] == x[p[1]]} for x in (a, b))
    chance = len(same_a) * len(same_b) / max(len(pairs), 1)
    top, bottom = len(same_a & same_b) - chance, (len(same_a) + len(same_b)) / 2 - chance
    return top / bottom if bottom else 1.0


def test_index_equals_a_count_over_all_pairs(spark):
    rng = np.random.default_rng(4)
    cases = {i: (rng.integers(0, 4, 30).tolist(), rng.integers(0, 3, 30).tolist()) for i in range(5)}
    cases |= {10: ([1, 1, 2, 2], [5, 5, 3, 3]), 11: ([1] * 6, [2] * 6), 12: ([1, 2, 3], [7, 8, 9]), 13: ([1], [1]),
              14: ([1, 1, 2, 2], [1, 2, 1, 2]), 15: ([1] * 4, [1, 2, 3, 4])}
    rows = [(g, x, y) for g, (a, b) in cases.items() for x, y in zip(a, b)]
    pairs = spark.createDataFrame(rows, "g long, a int, b int").groupBy("g", "a", "b").count().withColumnRenamed("count", "n_points")
    got = adjusted_rand_index(pairs, ["g"], "a", "b").collect()
    assert len(got) == pairs.count()
    for r in got:
        assert r["agreement"] == pytest.approx(plain_index(*cases[r["g"]]), abs=1e-12)
