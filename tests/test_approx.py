"""Approximate aggregates stay within their stated error bounds."""

from collections import Counter

from crible.plans import training
from tests import brute


def test_top_terms_within_bounds(spark, sf001):
    totals = Counter()
    for r in brute.rows(sf001, "corpus"):
        totals.update(brute.ngrams(r["text"]))
    n = sum(totals.values())
    got = {r["term"]: r["est_total"] for r in training.approx_top_terms(spark, sf001).collect()}
    assert len(got) == min(100, len(totals))
    for term, est in got.items():
        assert abs(est - totals[term]) <= 0.001 * n
    hundredth = sorted(totals.values(), reverse=True)[99]
    must = [t for t, c in totals.items() if c > hundredth + 0.002 * n]
    assert all(t in got for t in must)


def test_top_terms_of_few_rows(spark):
    from crible.operators import sketches
    grams = spark.createDataFrame([("a", 3), ("b", 2), ("a", 4), ("c", 1)], "term string, tf long")
    got = {r["term"]: r["est_total"] for r in sketches.top_terms(grams, 2).collect()}
    assert got == {"a": 7.0, "b": 2.0}
    assert sketches.top_terms(grams.limit(0)).count() == 0
