"""Overlaps from stored summaries, compared with exact sets."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crible.plans import overlap
from tests import brute


def _month(time):
    return None if time is None else dt.date(time.year, time.month, 1)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_recycled_articles_of_the_stored_log(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    sent = {}
    for r in brute.decoded_log(tables_dir):
        if r["reject_reason"] is None and r["news_uid"] is not None:
            sent.setdefault((r["msg_key"], _month(r["ingest_ts"])), set()).add(r["news_uid"])
    want = {(k, m): (len(own), len(own & set().union(*(o for (k2, m2), o in sent.items() if k2 == k and m2 < m))))
            for (k, m), own in sent.items()}
    got = {tuple(r[:2]): tuple(r[2:]) for r in overlap.recycled_articles(spark, tables_dir).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_shared_stories_of_the_stored_table(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    titles = {}
    for r in brute.rows(tables_dir, "news"):
        if r["source"] is not None and len(r["title"] or "") >= 6:
            story = " ".join(w for w in r["title"].strip().replace("\t", " ").replace("\n", " ").split(" ") if w).lower()
            if story != "sans titre":
                titles.setdefault(r["source"], set()).add(story)
    want = {(a, b, len(titles[a]), len(titles[b]), len(titles[a] & titles[b])) for a in titles for b in titles
            if a < b and titles[a] & titles[b]}
    assert {tuple(r) for r in overlap.shared_articles(spark, tables_dir).collect()} == want


def test_large_overlaps_within_the_stated_error(spark, tmp_path):
    # Two publishers that share a third of 300,000 made-up articles, stored in parts, over two months.
    rows = spark.range(300_000).select(
        F.explode(F.when(F.col("id") % 3 == 0, F.array(F.lit("A"), F.lit("B"))).when(F.col("id") % 3 == 1, F.array(F.lit("A")))
                  .otherwise(F.array(F.lit("B")))).alias("source"), "id",
        F.when(F.col("id") < 200_000, F.lit(dt.datetime(2024, 1, 5))).otherwise(F.lit(dt.datetime(2024, 2, 5))).alias("at"))
    for part in range(2):
        kept = overlap.stored(overlap.summaries(rows.where(F.col("id") % 2 == part), "source", "at", F.col("id")), f"{tmp_path}/s")
    [found] = overlap.shared(kept, "source").collect()
    assert found["shared_est"] == pytest.approx(100_000, abs=6_000) and found["a_est"] == pytest.approx(200_000, rel=0.03)
    [january] = overlap.shared(kept, "source", last=dt.date(2024, 1, 1)).collect()
    assert january["shared_est"] == pytest.approx(66_667, abs=4_000)
    again = {(r["source"], r["month"].month): r["recycled_est"] for r in overlap.recycled(kept, "source").collect()}
    assert again["A", 1] == 0 and again["A", 2] <= 0.05 * 200_000
    assert overlap.shared(kept.limit(0), "source").count() == overlap.recycled(kept.limit(0), "source").count() == 0
