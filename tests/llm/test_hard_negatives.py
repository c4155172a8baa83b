"""Hard negatives equal those of scoring all pairs, on small made-up vectors."""

from __future__ import annotations

import math
import random

from venuetrace.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, rank string"


def expected(rows):
    sound = [
        (i, label, [math.floor(256 * x) for x in v])
        for i, label, v, _ in rows
        if i is not None and label is not None and v and all(x is not None and math.isfinite(x) and abs(x) < 2**19 for x in v)
    ]
    out = set()
    for anchor, label, v in sound:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i, other == label) for i, other, w in sound if i != anchor and len(w) == len(v))
        for p, positive, _ in [s for s in scored if s[2]][:5]:
            fits = [(n, i) for n, i, same in scored if not same and 80 * -p <= 100 * -n <= 100 * -p][:5]
            out |= {(anchor, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fits, 1)}
    return out


def test_hard_negatives_of_all_pairs(spark):
    draw = random.Random(3)
    centres = [[draw.gauss(0, 1) for _ in range(8)] for _ in range(6)]
    near = lambda c, size: [float(round(size * (x + draw.gauss(0, 0.4)), 3)) for x in c]
    rows = [(i, draw.randrange(4), near(draw.choice(centres), draw.choice([0.05, 0.3, 1, 20])), "x") for i in range(600)]
    rows += [(1000 + i, i % 3, rows[7][2], "equal") for i in range(30)]
    rows += [(2000 + i, i % 2, [float(i)], "short") for i in range(-3, 12)]
    odd = [None, [], [0.0] * 8, [math.nan] * 8, [math.inf] * 8, [None] * 8, [1e30] * 8]
    rows += [(3000 + 10 * i, 1, v, None) for i, v in enumerate(odd)] + [(None, 1, rows[0][2], None), (4000, None, rows[0][2], None)]
    frame = spark.createDataFrame(rows, SCHEMA)
    float32 = [tuple(r) for r in frame.collect()]
    found = [tuple(r) for r in hard_negatives(frame.union(frame.limit(9)), "vec_id % 10 = 0").collect()]
    assert len(found) == len(set(found)) > 500
    assert set(found) == expected(float32)


def test_no_vectors(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), "vec_id % 10 = 0").count() == 0
