"""Reports kept current by corrections, compared with a recount of the table after every part of the log."""

import pytest
from pyspark.sql import functions as F

from crible import tables
from crible.operators import reports
from crible.sources.log import ArticleLog
from crible.streaming.consumer import Consumer
from crible.streaming.jobs import save_stand_in_model
from crible.streaming.reports import ReportKeeper


def _recount(table):
    cleaned = reports.clean(reports.dedup(table))
    rows = {("source", r[0], None, r[1]): tuple(r[2:]) for r in reports.stats_source(cleaned).collect()}
    return rows | {("daily", None, r[0], r[1]): (r[2], None) for r in reports.stats_daily(cleaned).collect()}


def _same(got, want):
    got = {tuple(r[:4]): tuple(r[4:]) for r in got}
    assert set(got) == set(want)
    for key, (count, mean) in want.items():
        assert got[key][0] == count and got[key][1] == pytest.approx(mean, abs=1.001e-3), key
    return sum(got[k][1] != w[1] for k, w in want.items())


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_reports_equal_a_recount_after_every_part(spark, request, which, tmp_path):
    tables_dir = request.getfixturevalue(which)
    root = str(tmp_path)
    model = save_stand_in_model(spark, tables_dir, f"{root}/model")
    raw = tables.read_table(spark, tables_dir, "message_log")
    cuts = raw.agg(F.expr("percentile(seq, array(0.0, 0.1, 0.6, 1.0))")).first()[0]
    for part in (2, 0, 1):  # the last third comes first, so later parts change what articles began with
        rows = raw.where(F.col("seq").between(*cuts[part:part + 2]))
        rows.coalesce(1).write.parquet(f"{root}/log/segment={part}{which}")
        # Everything is built anew, as after a stop.
        c = Consumer(spark, ArticleLog(spark, f"{root}/log"), tables.news(spark, tables_dir), f"{root}/c", model_path=model)
        c.run()
        keeper = ReportKeeper(spark, c, tables.table_path(tables_dir, "news"), f"{root}/r")
        keeper.update()
        off = _same(keeper.reports().collect(), _recount(c.table()))
        assert off <= 1  # a mean halfway between two thousandths
    keeper.update()
    _same(keeper.reports().collect(), _recount(c.table()))


def test_articles_do_not_pass_through_python_one_by_one(spark, sf001, tmp_path, monkeypatch):
    plans = []
    take_in = ReportKeeper._take_in

    def watched(self, batch, batch_id):
        plans.append(batch._jdf.queryExecution().toString())
        take_in(self, batch, batch_id)

    monkeypatch.setattr(ReportKeeper, "_take_in", watched)
    log = ArticleLog(spark, f"{tmp_path}/log", tables.table_path(sf001, "message_log"))
    c = Consumer(spark, log, tables.news(spark, sf001), f"{tmp_path}/c")
    c.run()
    keeper = ReportKeeper(spark, c, tables.table_path(sf001, "news"), f"{tmp_path}/r")
    keeper.update()
    assert plans and not any("InPandas" in p for p in plans)
    _same(keeper.reports().collect(), _recount(c.table()))
