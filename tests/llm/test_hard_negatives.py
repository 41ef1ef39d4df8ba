"""Hard negatives, compared with a plain ranking of all rows."""

import math
import random

import pytest
from pyspark.sql import functions as F

from crible.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def _plain(rows, anchors, positives=5, negatives=5, lowest_percent=80):
    rows = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows}
    found = set()
    for anchor in anchors:
        vector, label = rows[anchor]
        ranked = sorted((-sum(a * b for a, b in zip(vector, v)), i, own) for i, (v, own) in rows.items()
                        if i != anchor and len(v) == len(vector))
        for score, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            window = [r for r in ranked if r[2] != label and -score * lowest_percent <= -100 * r[0] <= -100 * score]
            found |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(window[:negatives], 1)}
    return found


def _mined(spark, rows, **options):
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = [tuple(r) for r in hard_negatives.mine(table, F.col("vec_id") % 10 == 0, **options).collect()]
    assert len(got) == len(set(got))
    return set(got)


@pytest.mark.parametrize("tile_anchors, steps", [(hard_negatives.TILE_ANCHORS, hard_negatives.STEP_SCORES), (7, 100)])
def test_negatives_equal_a_plain_ranking(spark, monkeypatch, tile_anchors, steps):
    monkeypatch.setattr(hard_negatives, "TILE_ANCHORS", tile_anchors)
    monkeypatch.setattr(hard_negatives, "STEP_SCORES", steps)
    rng = random.Random(2)
    # Few different components, so that many scores tie; one label holds most rows.
    rows = [(i, [rng.choice([0.1, 0.2, 0.21, -0.05]) for _ in range(4)], rng.choice([1, 1, 1, 2, 3])) for i in range(400)]
    anchors = [i for i, *_ in rows if i % 10 == 0]
    assert _mined(spark, rows) == _plain(rows, anchors)
    assert _mined(spark, rows, positives=2, negatives=9, lowest_percent=50) == _plain(rows, anchors, 2, 9, 50)


def test_odd_embeddings(spark):
    usable = [(0, [1.0, 1.0], 1), (1, [1.0, 0.5], 1), (2, [1.0, 0.4], 2), (10, [-1.0, -1.0], 1), (20, [1.0], 1),
              (21, [1.0], 1), (22, [0.9], 2), (30, [1e8, 1.0], 3), (31, [1e5, 0.5], 3), (32, [9e4, 0.5], 1), (40, [], 1)]
    broken = [(3, None, 2), (4, [1.0, None], 2), (5, [1.0, math.nan], 2), (6, [math.inf, 1.0], 2), (7, [1.0, 0.45], None),
              (None, [1.0, 0.45], 2), (2, [1.0, 0.4], 2), (1, [1.0, 0.5], 9)]
    want = _plain([(i, [float(x) for x in v], label) for i, v, label in usable], [0, 10, 20, 30, 40])
    assert len(want) >= 3 and _mined(spark, usable + broken) == want
    assert _mined(spark, []) == set() == _mined(spark, [(0, [1.0], 1)])
    clash = spark.createDataFrame(usable, SCHEMA)
    for name in ("score", "tile", "slot", "anchor_id", "vector"):
        clash = clash.withColumn(name, F.lit("clash"))
    assert {tuple(r) for r in hard_negatives.mine(clash, F.col("vec_id") % 10 == 0).collect()} == want
