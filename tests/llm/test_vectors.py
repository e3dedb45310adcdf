"""Linked vectors against the cosines of all pairs."""

import numpy as np
import pytest

from homeledger.llm import vectors


def test_links_equal_all_pairs(spark, monkeypatch):
    """Made-up clusters, copies and unusable vectors; small blocks, so buckets are split."""
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(4)
    rows = []
    for members in [1] * 150 + [2] * 40 + [90, 30]:
        centre = rng.normal(size=48)
        rows += [(centre + rng.normal(size=48) * 0.12).tolist() for _ in range(members)]
    rows += [rows[-1]] * 25
    order = rng.permutation(len(rows))
    table = [(int(i) + 5, rows[k]) for i, k in enumerate(order)]
    odd = [(1, None), (2, []), (3, [0.0] * 48), (4, [float("nan")] + [1.0] * 47), (9001, [1.0, None]), (9002, [1e200] * 48), (9003, [3e199] * 48), (9004, [1.0, 0.0]), (None, rows[0])]
    out = vectors.link_vectors(spark.createDataFrame(table + odd, "vec_id long, embedding array<double>")).collect()
    got = {r.vec_id: r for r in out}
    assert len(out) == len(table) + len(odd)
    x = np.array([v for _, v in table])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.9
    np.fill_diagonal(near, False)
    degree, found = near.sum(1), np.array([got[i].n_links for i, _ in table])
    assert (found <= degree).all() and found.sum() > 0.98 * degree.sum()
    label = np.array([i for i, _ in table])
    for _ in range(50):
        label = np.minimum(label, np.where(near, label, 10**9).min(1))
    assert np.mean([got[i].component_id == c for (i, _), c in zip(table, label)]) > 0.99
    assert [(got[i].n_links, got[i].component_id, got[i].kept) for i in (1, 2, 3, 4, 9001, 9004)] == [(0, i, True) for i in (1, 2, 3, 4, 9001, 9004)]
    assert got[9003].component_id == 9002 and got[None].component_id is None and not got[None].kept
    assert vectors.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


@pytest.mark.parametrize("size", [64, 384, 768, 1024])
def test_pairs_at_the_threshold_meet_at_every_width(size):
    """Random pairs with a cosine of exactly 0.9."""
    rng = np.random.default_rng(size)
    a, b = rng.normal(size=(2, 600, size))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b = 0.9 * a + np.sqrt(1 - 0.81) * b / np.linalg.norm(b, axis=1, keepdims=True)
    x, y = (vectors.bucket_keys(v) for v in (a, b))
    met = np.mean([len(np.intersect1d(p, q)) > 0 for p, q in zip(x, y)])
    assert met >= 0.95
