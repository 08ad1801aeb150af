"""Hard negatives against all scores, on small made-up vectors with odd rows among them."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tenderlake.llm import hyperplane_tree
from tenderlake.llm.hyperplane_tree import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, leaf string, anchor string"


@pytest.fixture(scope="module")
def vectors():
    """Whole numbers around a few centres, with one very common vector, ties, and rows that take no part."""
    rng = np.random.default_rng(3)
    centres = rng.integers(-60, 60, (6, 5))
    rows = [(k, int(rng.integers(4)), (centres[k % 6] + rng.integers(-9, 9, 5)).astype(float).tolist()) for k in range(900)]
    rows += [(k, k % 4, [40.0, 40.0, 0.0, 0.0, -5.0]) for k in range(900, 1300)]
    rows += [(1300, 1, None), (1310, None, [1.0] * 5), (1320, 1, [1.0, None, 1.0, 1.0, 1.0]), (1330, 1, [float("nan")] * 5), (1340, 2, [float("inf")] * 5),
             (1350, 2, []), (1360, 3, [50.0]), (1370, 9, [30.0] * 5), (None, 1, [1.0] * 5), rows[10], rows[10], rows[950]]
    return [(*row, "x", "y") for row in rows]


def plain(rows, step):
    rows = {(k, label, tuple(v)) for k, label, v, *_ in rows if None not in (k, label, v) and all(x is not None and np.isfinite(x) for x in v)}
    ids, labels, vectors = zip(*sorted(rows))
    ids, labels, padded = np.array(ids), np.array(labels), np.array([[*v, *[0.0] * (5 - len(v))] for v in vectors])
    out = []
    for a in np.flatnonzero(ids % step == 0):
        scores = padded @ padded[a]
        order = np.lexsort((ids, -scores))
        for p in [k for k in order if labels[k] == labels[a] and k != a][:5]:
            fits = [k for k in order if labels[k] != labels[a] and 80 * scores[p] <= 100 * scores[k] <= 100 * scores[p]][:5]
            out += [(ids[a], ids[p], rank, ids[k], scores[p], scores[k]) for rank, k in enumerate(fits, 1)]
    return sorted(tuple(map(int, r)) for r in out)


@pytest.mark.parametrize("block_rows", [4096, 60])
def test_negatives_equal_all_scores(spark, vectors, monkeypatch, block_rows):
    monkeypatch.setattr(hyperplane_tree, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hyperplane_tree, "LEAF_SAMPLE", 50)
    found = hard_negatives(spark.createDataFrame(vectors, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(tuple(map(int, r)) for r in found.collect()) == plain(vectors, 10) != []


def test_annuli_pass_over_leaves_but_miss_no_row(spark, vectors, monkeypatch):
    monkeypatch.setattr(hyperplane_tree, "LEAF_SAMPLE", 50)
    tree, placed = hyperplane_tree.plant(hyperplane_tree.usable(spark.createDataFrame(vectors, SCHEMA)))
    rows = placed.toPandas()
    points = np.array([np.frombuffer(v) for v in rows.vector])
    far = hyperplane_tree.distances(np.column_stack((points[:40], np.zeros(40))), tree.lifted(points))
    near_edge, far_edge = np.quantile(far, 0.02, axis=1)[:, None], np.quantile(far, 0.05, axis=1)[:, None]
    visited = np.zeros((40, tree.leaves), bool)
    for leaf, members in tree.visits(points[:40], near_edge, far_edge):
        visited[members, leaf] = True
    inside = (far >= near_edge) & (far <= far_edge)
    assert visited[np.nonzero(inside)[0], rows.leaf.to_numpy()[np.nonzero(inside)[1]]].all()
    assert visited.mean() < 0.8


def test_tables_without_usable_rows(spark):
    for rows in ([], [(1, None, [1.0], "x", "y")], [(100, 1, [1.0], "x", "y")]):
        assert hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
