"""Bursts of the streamed log, compared with a plain walk through it in log order."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from crible import schemas, tables
from crible.sources.log import ArticleLog
from crible.streaming import bursts
from crible.streaming.bursts import BurstFinder
from tests import brute

GAP = dt.timedelta(hours=7)


def _plain_bursts(records):
    """``(bursts, late seqs)`` of ``seq, ingest_ts, news_uid or None`` rows."""
    newest, times, late = None, {}, []
    for seq, ts, uid in sorted({r[0]: r for r in records}.values()):
        if uid is not None:
            if newest is not None and ts < newest - GAP:
                late.append(seq)
            else:
                times.setdefault(uid, []).append(ts)
        newest = ts if newest is None else max(newest, ts)
    found = set()
    for uid, own in times.items():
        own.sort()
        start = 0
        for i in range(1, len(own) + 1):
            if i == len(own) or own[i] - own[i - 1] > GAP:
                found.add((uid, own[start], own[i - 1], i - start))
                start = i
    return found, late


def _check(finder, want, late):
    got = [tuple(r) for r in finder.bursts().select("news_uid", "burst_start", "burst_end", "messages").collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert sorted(r["seq"] for r in finder.late_records().collect()) == late


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_bursts_of_the_stored_log_in_any_split(spark, request, which, tmp_path, monkeypatch):
    tables_dir = request.getfixturevalue(which)
    monkeypatch.setattr(bursts, "BLOCK_POSITIONS", 700)
    want, late = _plain_bursts([(r["seq"], r["ingest_ts"], None if r["reject_reason"] else r["news_uid"])
                                for r in brute.decoded_log(tables_dir)])
    whole = BurstFinder(spark, ArticleLog(spark, f"{tmp_path}/none", tables.table_path(tables_dir, "message_log")), f"{tmp_path}/a")
    whole.run()
    _check(whole, want, late)

    raw = tables.read_table(spark, tables_dir, "message_log")
    cuts = raw.agg(F.expr("percentile(seq, array(0.0, 0.3, 0.31, 1.0))")).first()[0]
    for part in range(3):
        rows = raw.where(F.col("seq").between(cuts[part], cuts[part + 1]))  # the ends are stored in both parts
        rows.repartition(3).write.parquet(f"{tmp_path}/log/segment={part}")
        BurstFinder(spark, ArticleLog(spark, f"{tmp_path}/log"), f"{tmp_path}/b").run()
    _check(BurstFinder(spark, ArticleLog(spark, f"{tmp_path}/log"), f"{tmp_path}/b"), want, late)


def test_gaps_lateness_and_finished_bursts(spark, tmp_path):
    # Records made up for the test: hours of arrival, in log order.
    start = dt.datetime(2024, 3, 1)
    parts = [[("a", 0), ("a", 7), ("b", 7), ("a", 14.01), (None, 15)],
             [("a", 8), ("a", 7.99), ("b", 14), ("b", 40), ("a", 33), ("a", 32.9)],
             [("b", 47), ("a", 40), ("b", 33), ("b", 100)]]
    rows, seq = [], 0
    for part, own in enumerate(parts):
        staged = []
        for uid, hours in own:
            # A record without title is rejected, but its time counts.
            value = json.dumps({"title": uid and "t", "news_uid": uid})
            staged.append((seq, start + dt.timedelta(hours=hours), "k", value))
            rows.append((seq, staged[-1][1], uid))
            seq += 1
        spark.createDataFrame(staged, schemas.MESSAGE_LOG).repartition(2).write.parquet(f"{tmp_path}/log/segment={part}")
        finder = BurstFinder(spark, ArticleLog(spark, f"{tmp_path}/log"), f"{tmp_path}/b")
        finder.run()
        _check(finder, *_plain_bursts(rows))
    still_open = spark.read.parquet(finder.ledger.path("open", finder.ledger.batches()[-1]))
    assert [r["news_uid"] for r in still_open.collect()] == ["b"]
