import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hindcast.llm import hard_negatives


@pytest.mark.parametrize("size", [3, 200, 40_000, 2**29])
def test_packed_scores_are_exact(size):
    rng = np.random.default_rng(size)
    rows, anchors = rng.integers(-size, size, (37, 8)), rng.integers(-size // 2, size, (11, 8))
    packed = hard_negatives.PackedRows(rows, anchors)
    assert (packed.scores(anchors) == anchors @ rows.T).all()
    assert packed.fields == {3: 6, 200: 2, 40_000: 1, 2**29: 0}[size]


def plain(rows, is_anchor, positives=5, negatives=5):
    """Every anchor against every row, one pair at a time."""
    usable = {}
    complete = [r for r in rows if None not in r and r[1] and all(c is not None and math.isfinite(c) for c in r[1])]
    for i, v, label in sorted(complete, key=lambda r: (r[2], r[1])):
        usable.setdefault(i, ([math.floor(256 * c) for c in v], label))
    out = set()
    for a, (x, label) in usable.items():
        if not is_anchor(a):
            continue
        scored = [(-sum(p * q for p, q in zip(x, y)), i, other) for i, (y, other) in usable.items() if i != a and len(y) == len(x)]
        scored.sort()
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            hard = [(s, i) for s, i, other in scored if other != label and -80 * p <= -100 * s <= -100 * p]
            out |= {(a, positive, k + 1, i, -p, -s) for k, (s, i) in enumerate(hard[:negatives])}
    return out


@pytest.mark.parametrize("blocks", [(1 << 15, 1 << 15, 256, 8192), (50, 7, 3, 20)])
def test_negatives_equal_a_comparison_of_all_pairs(spark, monkeypatch, blocks):
    for name, size in zip(("BLOCK_ROWS", "BLOCK_ANCHORS", "TILE_ANCHORS", "TILE_ROWS"), blocks):
        monkeypatch.setattr(hard_negatives, name, size)
    rng = random.Random(4)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = [(i, [c + rng.gauss(0, 0.5) for c in centres[i % 4]], rng.randrange(3)) for i in range(300)]
    # A third of the rows hold one vector, under several labels.
    rows += [(1000 + i, rows[10][1], i % 3) for i in range(150)]
    rows += [(5, rows[9][1], 1), (5, rows[9][1], 1), rows[20], (None, rows[1][1], 1), (2000, None, 1), (2010, rows[1][1], None)]
    rows += [(2020, [math.nan] * 6, 1), (2030, [None] * 6, 1), (2040, [], 1), (2050, [1.0], 1), (2060, [0.5], 1), (2061, [0.5], 2)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, label int, rank int")
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain(rows, lambda i: i % 10 == 0)
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
