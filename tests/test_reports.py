"""Report jobs against their reference SQL run in DuckDB."""

import math

import duckdb
import pytest

from crible.plans import reports


def _duck(tables_dir, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW news AS SELECT * FROM read_parquet('{tables_dir}/news.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    return v


CASES = [
    ("news_total", reports.news_total, reports.NEWS_TOTAL_SQL, False),
    ("news_dedup", reports.news_dedup, reports.NEWS_DEDUP_SQL, False),
    ("news_clean", reports.news_clean, reports.NEWS_CLEAN_SQL, False),
    ("stats_source", reports.stats_source, reports.STATS_SOURCE_SQL, True),
    ("stats_daily", reports.stats_daily, reports.STATS_DAILY_SQL, True),
    ("status_counts", reports.status_counts, reports.STATUS_COUNTS_SQL, False),
    ("recent_status_counts", reports.recent_status_counts, reports.RECENT_STATUS_COUNTS_SQL, True),
    ("latest_news", reports.latest_news, reports.LATEST_NEWS_SQL, True),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, request, which, name, job, sql, ordered):
    tables_dir = request.getfixturevalue(which)
    cols, want = _duck(tables_dir, sql)
    df = job(spark, tables_dir)
    assert df.columns == cols
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    want = [tuple(_norm(v) for v in r) for r in want]
    if not ordered:
        got, want = sorted(got, key=repr), sorted(want, key=repr)
    assert got == want


def test_score_quantiles_are_within_rank_tolerance(spark, sf001):
    cols, rows = _duck(sf001, "SELECT source, verification_status, list(confidence_score ORDER BY confidence_score) "
                              "FROM news WHERE confidence_score IS NOT NULL GROUP BY 1, 2")
    groups = {(r[0], r[1]): r[2] for r in rows}
    for r in reports.approx_score_quantiles(spark, sf001).collect():
        vals = groups[(r["source"], r["verification_status"])]
        assert r["scores"] == len(vals)
        for q, got in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            target = math.ceil(q * len(vals))
            tol = max(1, math.ceil(0.01 * len(vals)))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert any(abs(k - target) <= tol for k in ranks)


def test_csv_export_round_trips(spark, sf001):
    back = reports.csv_export(spark, sf001)
    clean = reports.news_clean(spark, sf001)
    from pyspark.sql import functions as F
    norm = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
            for c, t in clean.dtypes]
    a, b = back.select(*norm), clean.select(*norm)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_parquet_export_partitions_by_day(spark, sf001):
    rows = {r["day"]: r["rows"] for r in reports.parquet_export(spark, sf001).collect()}
    clean = reports.news_clean(spark, sf001)
    assert sum(rows.values()) == clean.count()


def test_batch_report_counts(spark, sf001):
    got = {r["dataset"]: r["rows"] for r in reports.batch_report(spark, sf001).collect()}
    assert got["news"] == reports.news_total(spark, sf001).first()["total"]
    assert got["news_clean"] == reports.news_clean(spark, sf001).count()
    assert got["stats_source"] == reports.stats_source(spark, sf001).count()
    assert got["stats_daily"] == reports.stats_daily(spark, sf001).count()
