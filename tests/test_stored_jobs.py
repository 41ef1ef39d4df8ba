"""Jobs over the stored tables that combine tested steps, each against plain Python."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from crible import session, tables
from crible.operators import reports
from crible.plans import feeds, ingest, training
from crible.sources import fs
from tests import brute


@pytest.fixture(scope="module", params=["sf001", "odd"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def _rows(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.fixture(scope="module")
def snapshots(tables_dir):
    """Distinct responses with ``reason`` and ``items``."""
    found = brute.distinct_by(brute.rows(tables_dir, "feed_snapshots"), "snapshot_id")
    return [dict(s, **dict(zip(("reason", "items"), brute.parse_feed(s)))) for s in found]


def test_feed_head_and_priors(spark, tables_dir, snapshots):
    sources = {s["source_key"]: s for s in brute.rows(tables_dir, "sources")}
    items = [(s, pos, item) for s in snapshots for pos, item in enumerate(s["items"] or [], 1) if s["source_key"] in sources]
    assert _rows(feeds.feed_head(spark, tables_dir)) == {
        (s["snapshot_id"], s["source_key"], s["poll_id"], s["url_rank"], pos, *item) for s, pos, item in items
        if pos <= sources[s["source_key"]]["max_items"]}
    assert _rows(feeds.source_priors(spark, tables_dir)) == {
        (s["snapshot_id"], pos, *(sources[s["source_key"]][c] for c in ("source", "prior_status", "prior_score")))
        for s, pos, _ in items}


def test_feed_health(spark, tables_dir, snapshots):
    kept = Counter(r["source_key"] for r in brute.collect_feeds(tables_dir))
    want = set()
    for key in {s["source_key"] for s in snapshots}:
        own = [s for s in snapshots if s["source_key"] == key]
        chosen = {}
        for s in own:
            if s["items"]:
                chosen[s["poll_id"]] = min(s["url_rank"], chosen.get(s["poll_id"], s["url_rank"]))
        polls = {s["poll_id"] for s in own}
        reasons = Counter(s["reason"] for s in own)
        want.add((key, len(polls), len(own), reasons["no_response"], reasons["http_error"], reasons["malformed"],
                  sum(s["reason"] is None and not s["items"] for s in own), sum(rank > 1 for rank in chosen.values()),
                  len(polls - set(chosen)), kept[key]))
    assert _rows(feeds.feed_health(spark, tables_dir)) == want


def test_published_log(spark, tables_dir):
    stored = Counter(tuple(r.values()) for r in brute.rows(tables_dir, "message_log"))
    log = [tuple(r) for r in feeds.topic_publish(spark, tables_dir).collect()]
    new = sorted((Counter(log) - stored).elements())
    assert not stored - Counter(log)
    top = max(r[0] for r in stored)
    assert len({r[0] for r in new}) == len(new) and all(r[0] > top for r in new)
    want = sorted(brute.collect_feeds(tables_dir), key=lambda r: (r["poll_id"], r["source_rank"], r["item_pos"]))
    assert [(r[2], json.loads(r[3])["news_uid"], json.loads(r[3])["title"]) for r in new] == [
        (r["source_key"], r["news_uid"], r["title"]) for r in want]


def test_trained_model_on_test_rows_and_backlog(spark, tables_dir):
    corpus = brute.rows(tables_dir, "corpus")
    splits = brute.split(corpus)
    vocab = brute.vocabulary(corpus, splits)
    coef = {r["term"]: r["coef"] for r in training.train_classifier(spark, tables_dir).collect()}
    intercept = coef.pop(None)
    test = [(r["label"], brute.predict(r["text"], vocab, coef, intercept)[0]) for r in corpus if splits[r["doc_id"]] == "test"]
    report = {r["class"]: r for r in training.model_holdout_eval(spark, tables_dir).collect()}
    assert report["accuracy"]["f1"] == pytest.approx(sum(a == b for a, b in test) / len(test), abs=0.01)
    got = {r["id"]: tuple(r[1:]) for r in training.score_backlog_trained(spark, tables_dir).collect()}
    unscored = [r for r in brute.rows(tables_dir, "news") if r["confidence_score"] is None]
    assert set(got) == {r["id"] for r in unscored}
    for r in unscored:
        text = f"{r['title']} {r['summary'] or ''}".strip()
        label, score = brute.predict(text, vocab, coef, intercept) if text else ("pending", 0.5)
        status, found = got[r["id"]]
        assert found == pytest.approx(score, abs=1e-3)
        assert abs(score - 0.65) < 1e-3 or abs(score - 0.5) < 1e-3 or status == ("pending" if score < 0.65 else label)


def test_one_ingest_cycle(spark, tables_dir):
    now = max(s["fetched_at"] for s in brute.rows(tables_dir, "feed_snapshots"))
    recent = {s["snapshot_id"] for s in brute.rows(tables_dir, "feed_snapshots") if (now - s["fetched_at"]).total_seconds() < 21600}
    snaps = tables.snapshots(spark, tables_dir).where(F.col("snapshot_id").isin(*recent))
    produced = feeds.feeds.collect(feeds.feeds.parsed_snapshots(snaps), tables.sources(spark, tables_dir))
    accepted = [r["news_uid"] for r in brute.decoded_log(tables_dir) if r["reject_reason"] is None]
    uids = [r["news_uid"] for r in produced.collect()]
    touched = set(accepted + uids) - {None}
    [row] = ingest.ingest_cycle(spark, tables_dir).collect()
    assert tuple(row) == (len(uids), len(accepted) + len(uids), len(touched) + accepted.count(None))


def test_passing_tables_leave_nothing(spark):
    folder = f"{session.checkpoint_root(spark)}/crible"
    kept = session.materialize(spark.range(3))
    before = set(fs.list_names(spark, folder))
    with session.passing_tables(spark):
        assert session.materialize(spark.range(5)).count() == 5
        assert set(fs.list_names(spark, folder)) != before
    assert set(fs.list_names(spark, folder)) == before and kept.count() == 3
