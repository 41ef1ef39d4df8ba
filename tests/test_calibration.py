"""Calibrated scores, compared with a plain isotonic regression."""

import hashlib

import numpy as np
import pytest

from crible.plans import calibration
from tests import brute


def _isotonic(pairs):
    """Pool neighbours that fall: ``(probabilities, values)`` of the best non-decreasing fit."""
    at = sorted({p for p, _ in pairs})
    blocks = [[sum(y for q, y in pairs if q == p), sum(q == p for q, _ in pairs), 1] for p in at]
    done = []
    for block in blocks:
        done.append(block)
        while len(done) > 1 and done[-2][0] / done[-2][1] >= done[-1][0] / done[-1][1]:
            last = done.pop()
            done[-1] = [a + b for a, b in zip(done[-1], last)]
    return at, [total / n for total, n, size in done for _ in range(size)]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_scores_follow_a_plain_isotonic_regression(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    rows = calibration.calibrated_scores(spark, tables_dir).collect()
    corpus = {r["doc_id"]: r for r in brute.rows(tables_dir, "corpus")}
    assert sorted(r["doc_id"] for r in rows) == sorted(i for i, s in brute.split(list(corpus.values())).items() if s == "test")
    for r in rows:
        last = hashlib.md5(f"42:{r['doc_id']}".encode()).hexdigest()[-1]
        assert r["part"] == ("fit" if last in "01234567" else "judge") and r["label"] == corpus[r["doc_id"]]["label"]
        if not (corpus[r["doc_id"]]["text"] or "").strip():
            assert r["probability"] == 0.5
    at, values = _isotonic([(r["probability"], r["label"] == "verified") for r in rows if r["part"] == "fit"])
    for r in rows:
        assert r["calibrated"] == pytest.approx(np.interp(r["probability"], at, values), abs=1e-6)


def test_error_falls_and_nothing_to_fit_changes_nothing(spark, tmp_path):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(4000):
        p = float(rng.random())
        label = "verified" if rng.random() < p ** 3 else "fake"  # probabilities that promise too much
        rows.append((i, "fit" if i % 2 else "judge", label, p))
    table = spark.createDataFrame(rows, "doc_id long, part string, label string, probability double")
    got = calibration.calibrate(table, f"{tmp_path}/c").where("part = 'judge'")
    before, after = (calibration.calibration_error(got, c).first()[0] for c in ("probability", "calibrated"))
    assert after < 0.05 < 0.2 < before
    alone = calibration.calibrate(table.where("part = 'judge'"), f"{tmp_path}/none")
    assert alone.where("calibrated != probability").count() == 0
