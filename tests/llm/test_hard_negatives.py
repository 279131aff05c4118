"""Hard negatives against scores of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylake.llm import hard_negatives as mining
from staylake.llm.storage import prepare


def all_pairs(rows: list, anchors: set) -> set:
    """(anchor, positive, rank, negative, scores), by scoring every pair."""
    able = [(i, label, [int(np.floor(256 * float(x))) for x in v]) for i, v, label in rows if label is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    out = set()
    for at, (anchor, label, vector) in enumerate(able):
        if anchor not in anchors:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, of) for n, (i, of, v) in enumerate(able) if n != at)
        for best, positive, _ in [s for s in scored if s[2] == label][:5]:
            hard = [(i, -s) for s, i, of in scored if of != label and -80 * best <= -100 * s <= -100 * best][:5]
            out |= {(anchor, positive, rank, i, -best, s) for rank, (i, s) in enumerate(hard, 1)}
    return out


def made_vectors(kind: str) -> list:
    random = np.random.default_rng(8)
    if kind == "clusters":  # tight groups, each under several labels
        centres = random.standard_normal((12, 16))
        vectors = centres[np.arange(900) % 12] + 0.2 * random.standard_normal((900, 16))
    elif kind == "ties":  # many equal scores, zero vectors among them
        vectors = random.integers(-1, 2, (900, 3)).astype(float)
    else:  # long ones, whose products take more digits than a float has
        vectors = random.standard_normal((900, 4)) * 10.0 ** random.integers(-2, 6, (900, 1))
    return [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(vectors, random.integers(0, 4, 900)))]


@pytest.mark.parametrize("kind", ["clusters", "ties", "long"])
def test_equals_all_pairs(spark, monkeypatch, kind):
    prepare(spark)
    monkeypatch.setattr(mining, "BLOCK_ROWS", 300)
    monkeypatch.setattr(mining, "BLOCK_NUMBERS", 200)
    rows = made_vectors(kind)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = mining.hard_negatives(table, F.col("vec_id") % 30 == 0).collect()
    expected = all_pairs(rows, {*range(0, 900, 30)})
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_odd_rows(spark):
    prepare(spark)
    rows = [
        (0, [1.0, 0.5], 1), (1, [1.0, 0.5], 1), (1, [1.0, 0.5], 1), (2, [0.9, 0.5], 2), (3, [0.9], 2), (4, None, 2), (5, [], 2),
        (6, [float("nan"), 1.0], 2), (7, [None, 1.0], 2), (8, [1.0, 0.5], None), (9, [1e300, 1.0], 2), (None, [1.0, 0.5], 2),
    ]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, score string")
    got = sorted(map(tuple, mining.hard_negatives(table, F.col("vec_id") == 0).collect()))
    # 256² + 128² against 230·256 + 128² and, filled up with a zero, 230·256.
    assert got == [(0, 1, 1, 2, 81920, 75264)] * 2
    assert mining.hard_negatives(table.limit(0), F.lit(True)).collect() == []


def test_bounds_hold_and_skip_other_clusters():
    random = np.random.default_rng(2)
    centres = 256 * random.standard_normal((6, 16))
    near = [np.floor(c + 20 * random.standard_normal((200, 16))) for c in centres]
    references = centres / np.linalg.norm(centres, axis=1, keepdims=True)
    a = near[0]
    known = {"angles": mining.angles(a, references), "norm": np.linalg.norm(a, axis=1)}
    best = mining.exact_scores(a, a).min()
    skipped = 0
    for x in near:
        theirs, norms = mining.angles(x, references), np.linalg.norm(x, axis=1)
        lower, upper = mining.score_bounds(known, theirs.min(axis=0), theirs.max(axis=0), norms.min(), norms.max())
        scores = mining.exact_scores(a, x)
        assert (scores >= lower[:, None]).all() and (scores <= upper[:, None]).all()
        skipped += (upper < best).all()
    assert skipped >= 3
