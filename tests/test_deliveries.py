"""Delivery of collected articles to the log, compared with a plain search through all records."""

import datetime as dt
import json

from crible import schemas, tables
from crible.operators import feeds
from crible.plans import feeds as feed_plans
from crible.sources.log import ArticleLog
from crible.streaming.deliveries import DeliveryCheck

HOURS = [(0,), (5.9999,), (6,), (), (-0.001, 2.5), (3, 1, 1), (6.5, -2)]


def _articles(spark, tables_dir):
    fetched = feeds.fallback_choice(feeds.parsed_snapshots(tables.snapshots(spark, tables_dir))).select(
        "source_key", "poll_id", "fetched_at")
    rows = (feed_plans.collect_feeds(spark, tables_dir).select("poll_id", "source_key", "news_uid").distinct()
            .join(fetched, ["source_key", "poll_id"]).select("poll_id", "source_key", "news_uid", "fetched_at"))
    return sorted(tuple(r) for r in rows.collect())


def _write_log(spark, articles, path):
    """Records made up for the test, some hours from each article's fetch, latest first and in two segments."""
    sent = [(uid, fetched + dt.timedelta(hours=h)) for i, (_, _, uid, fetched) in enumerate(articles)
            for h in HOURS[i % len(HOURS)]]
    rows = [(i, at, "k", json.dumps({"title": "t", "news_uid": uid})) for i, (uid, at) in enumerate(sent)]
    # A record without title is rejected and delivers nothing.
    rows += [(len(rows) + i, fetched, "k", json.dumps({"news_uid": uid})) for i, (_, _, uid, fetched) in enumerate(articles)]
    for part in range(2):
        yield lambda part=part: (spark.createDataFrame(rows[::-1][part::2], schemas.MESSAGE_LOG)
                                 .write.parquet(f"{path}/segment={part}"))
    yield sent


def test_lags_equal_a_plain_search_after_a_restart(spark, data_root, tmp_path):
    tables_dir = f"{data_root}/sf0.001"
    articles = _articles(spark, tables_dir)
    first, second, sent = _write_log(spark, articles, f"{tmp_path}/log")
    by_uid = {}
    for uid, at in sent:
        by_uid.setdefault(uid, []).append(at)
    want = []
    for poll, source, uid, fetched in articles:
        times = [t for t in by_uid.get(uid, []) if fetched <= t < fetched + dt.timedelta(hours=6)]
        at = min(times, default=None)
        want.append((poll, source, uid, fetched, at, at and (at - fetched).total_seconds()))
    assert {w[4] is None for w in want} == {True, False}

    def check(max_delay="1000 days"):
        return DeliveryCheck(spark, tables_dir, ArticleLog(spark, f"{tmp_path}/log"), f"{tmp_path}/check", max_delay)

    first()
    check().run()
    second()
    check().run(last=True)
    assert sorted((tuple(r) for r in check().lags().collect()), key=lambda r: r[:3]) == want

    # Without delay, only the end of the streams is still waited for.
    query = (check("0 seconds")._matches().writeStream.format("noop").option("checkpointLocation", f"{tmp_path}/again")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    state = [p["stateOperators"][0] for p in query.recentProgress]
    assert 0 <= state[-1]["numRowsTotal"] < max(s["numRowsUpdated"] for s in state)
    assert sum(s["numRowsRemoved"] for s in state) > 0
