"""Hard negatives against a search of all pairs."""

import math
import random

from helpers import folder_with

from lexiforge.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, anchor_id int"


def brute_force(rows):
    kept = {}
    for i, v, label, _ in rows:
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            row = ((label + 1) % 10 if i % 7 == 0 else label, [math.floor(256 * x) for x in v])
            kept[i] = min(kept.get(i, row), row)
    out = set()
    for a, (label, v) in kept.items():
        if a % 50:
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in kept.items() if i != a)
        for ps, p, _ in [s for s in scores if s[2] == label][:5]:
            fits = [(-s, i) for s, i, other in scores if other != label and 50 * -ps <= 100 * -s <= 95 * -ps]
            out |= {(a, p, rank, i, -ps, s) for rank, (s, i) in enumerate(fits[:3], 1)}
    return out


def mined(spark, rows):
    folder = folder_with(embeddings=spark.createDataFrame(rows, SCHEMA))
    return [tuple(r) for r in hard_negatives.mine_hard_negatives(spark, folder).collect()]


def test_matches_a_search_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "STEP", 16)
    monkeypatch.setattr(hard_negatives, "BLOCK", 8)
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(6)]
    rows = [(i, [x + rng.gauss(0, 0.3) for x in centres[i % 6]], rng.randrange(3), 0) for i in range(900)]
    rows += [(i, centres[0], i % 3, 0) for i in range(900, 1000)]  # equal vectors tie
    rows += [(1000, None, 1, 0), (1050, [None] * 8, 1, 0), (1100, [math.nan] * 8, 1, 0), (1150, [math.inf] * 8, 1, 0),
             (1200, [0.5] * 8, None, 0), (1250, [0.0] * 8, 1, 0), (1300, [0.5] * 3, 1, 0), (1301, [], 1, 0), (50, [9.0] * 8, 2, 0), (None, [1.0] * 8, 1, 0)]
    got = mined(spark, rows)
    assert len(got) == len(set(got)) and set(got) == brute_force(rows)


def test_walks_stop_before_the_end(spark, monkeypatch):
    """Anchors that point the same way leave the other half of the rows unscored."""
    import numpy as np
    import pyarrow as pa

    monkeypatch.setattr(hard_negatives, "STEP", 10)
    anchors = np.array([[100.0, 1.0], [100.0, -1.0]])
    groups, centres = hard_negatives.group_anchors(anchors)
    wanted = hard_negatives.Search(np.array([-1, -2]), np.array([0, 0]), anchors, groups, centres, np.arange(2),
                                   np.full(2, -np.inf), np.full(2, np.inf), True, 3)
    scored = []
    monkeypatch.setattr(hard_negatives, "best_of", lambda *a, f=hard_negatives.best_of: scored.append(len(a[0])) or f(*a))
    rows = [[100, i] for i in range(50)] + [[-100, i] for i in range(50)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(100)), pa.array([0] * 100), pa.array(rows)], ["vec_id", "label", "vector"])
    slot, score, row_id = wanted.run(iter([batch]))
    assert [list(row_id[slot == s]) for s in (0, 1)] == [[49, 48, 47], [0, 1, 2]]
    assert sum(scored) < 150


def test_tables_without_pairs(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(50, [1.0, 2.0], 1, 0)]) == []
