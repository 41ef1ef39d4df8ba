"""Differences of table versions, and reports with all subtotals."""

import datetime as dt
from itertools import product

import pytest

from crible import schemas, tables
from crible.operators import reports, table
from crible.plans import reports as report_jobs


def _sorted(df):
    return sorted((tuple(r[c] for c in schemas.NEWS_COLUMNS) for r in df.collect()), key=repr)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_every_subtotal_equals_its_own_count(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    rows = [(r["source"], r["publication_date"] and dt.date(*r["publication_date"].timetuple()[:2], 1), r["verification_status"],
             r["confidence_score"]) for r in reports.clean(reports.dedup(tables.news(spark, tables_dir))).collect()]
    groups = {}
    for *values, score in rows:
        for flags in product((False, True), repeat=3):
            groups.setdefault((*flags, *(None if f else v for f, v in zip(flags, values))), []).append(score)
    got = report_jobs.verdict_cube(spark, tables_dir).collect()
    assert {tuple(r[:6]): r["count"] for r in got} == {k: len(own) for k, own in groups.items()} and len(got) == len(groups)
    for r in got:
        known = [s for s in groups[tuple(r[:6])] if s is not None]
        mean = sum(known) / len(known) if known and not r["all_sources"] else None
        assert r["avg_confidence"] == (mean if mean is None else pytest.approx(mean, abs=5.01e-4))


def test_total_of_an_empty_table(spark):
    empty = reports.clean(reports.dedup(spark.createDataFrame([], schemas.NEWS)))
    assert [tuple(r) for r in reports.verdict_cube(empty).collect()] == [(True, True, True, None, None, None, 0, None)]
