"""Feed parsing and collection against the standard-library oracle."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crible.functions import dates
from crible.plans import feeds as plans
from tests import brute


def _key(r, cols):
    return tuple(r[c] for c in cols)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_collect_feeds_matches_oracle(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = {(r["poll_id"], r["source_key"], r["item_pos"]): r.asDict()
           for r in plans.collect_feeds(spark, tables_dir).collect()}
    want = {(r["poll_id"], r["source_key"], r["item_pos"]): r for r in brute.collect_feeds(tables_dir)}
    assert set(got) == set(want)
    for k, w in want.items():
        assert got[k] == w, k


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_failures_and_items_match_oracle(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    snaps = brute.distinct_by(brute.rows(tables_dir, "feed_snapshots"), "snapshot_id")
    want_fail, want_items = {}, {}
    for s in snaps:
        reason, items = brute.parse_feed(s)
        if reason:
            want_fail[s["snapshot_id"]] = reason
        else:
            for pos, (t, d, p) in enumerate(items, start=1):
                want_items[(s["snapshot_id"], pos)] = (t, d, p)
    got_fail = {r["snapshot_id"]: r["reason"] for r in plans.feed_failures(spark, tables_dir).collect()}
    assert got_fail == want_fail
    got_items = {(r["snapshot_id"], r["item_pos"]): (r["title"], r["description"], r["pub_date"])
                 for r in plans.feed_items(spark, tables_dir).collect()}
    assert got_items == want_items


def test_feed_union_positions(spark, sf001):
    rows = plans.feed_union(spark, sf001).orderBy("position").collect()
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    srcs = {s["source_key"]: s["source_rank"] for s in brute.rows(sf001, "sources")}
    keys = [(r["poll_id"], srcs[r["source_key"]], r["item_pos"]) for r in rows]
    assert keys == sorted(keys)


def test_rfc2822_edge_cases(spark):
    cases = {
        "Tue, 05 Mar 2024 00:30:00 +0200": dt.datetime(2024, 3, 5, 0, 30),
        "5 Mar 24 00:30 GMT": dt.datetime(2024, 3, 5, 0, 30),
        "05 March 2024 00:30:00 -0000": dt.datetime(2024, 3, 5, 0, 30),
        "  Wed, 6 mar 2024 23:59:59 EST  ": dt.datetime(2024, 3, 6, 23, 59, 59),
        "01 Jan 69 10:00": dt.datetime(1969, 1, 1, 10, 0),
        "01 Jan 68 10:00": dt.datetime(2068, 1, 1, 10, 0),
        "": None,
        "2024-03-05T00:30:00+02:00": None,
        "05 mars 2024 00:30": None,
        "31 Feb 2024 10:00": None,
        "05 Mar 2024 24:00": None,
        "05 Mar 2024 10:00:60": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "t string")
    got = {r["t"]: r["d"] for r in df.select("t", dates.parse_rfc2822(F.col("t")).alias("d")).collect()}
    for k, v in cases.items():
        assert got[k] == v, k
        assert brute.parse_rfc2822(k) == v, k
    assert got[None] is None


def test_rss_edge_cases(spark):
    from crible.operators import feeds
    body_ok = ('<rss xmlns:media="m"><channel><item><title>A &amp; <![CDATA[B]]></title><title>second</title>'
               '<media:description>x</media:description><pubDate>Tue, 05 Mar 2024 00:30:00 +0200</pubDate></item>'
               '<item><title/><description>  d  </description></item><item></item></channel></rss>')
    rows = [(1, "k", 1, 1, "u", dt.datetime(2024, 1, 1), 200, None, body_ok),
            (2, "k", 1, 2, "u", dt.datetime(2024, 1, 1), 200, None, "<rss><channel><item><title>a & b</title>"),
            (3, "k", 1, 3, "u", dt.datetime(2024, 1, 1), None, None, None),
            (4, "k", 1, 4, "u", dt.datetime(2024, 1, 1), 404, None, "<html/>"),
            (5, "k", 1, 5, "u", dt.datetime(2024, 1, 1), 200, None, "")]
    from crible import schemas
    df = spark.createDataFrame(rows, schemas.FEED_SNAPSHOTS)
    parsed = feeds.parsed_snapshots(df)
    reasons = {r["snapshot_id"]: r["reason"] for r in parsed.collect()}
    assert reasons == {1: None, 2: "malformed", 3: "no_response", 4: "http_error", 5: "malformed"}
    items = feeds.explode_items(parsed).orderBy("item_pos").collect()
    assert [(r["title"], r["description"]) for r in items] == [("A & B", None), ("", "  d  "),
                                                                  (None, None)]


def test_well_formedness_matches_the_standard_parser(spark):
    import datetime as dt
    import xml.etree.ElementTree as ET
    from crible import schemas
    from crible.operators import feeds
    docs = [
        '<?xml version="1.0"?>\n<rss>\n  <channel>\n    <item>\n      <title>A</title>\n    </item>\n'
        '  </channel>\n</rss>\n',
        '<rss><channel><item><title>x</title></item></channel></rss>trailing',
        '<rss><channel><item><title>x</title></item></channel></rss><rss/>',
        '<rss><channel><item><title>x</title></item></channel></rss>\n<!-- done -->\n',
        '<rss><channel><item><title>&eacute;</title></item></channel></rss>',
        '<!-- c --><rss/>',
        '   ',
    ]
    rows = [(i, "k", 1, 1, "u", dt.datetime(2024, 1, 1), 200, None, d) for i, d in enumerate(docs)]
    parsed = feeds.parsed_snapshots(spark.createDataFrame(rows, schemas.FEED_SNAPSHOTS))
    got = {r["snapshot_id"]: r["reason"] for r in parsed.collect()}
    for i, d in enumerate(docs):
        try:
            ET.fromstring(d)
            want = None
        except ET.ParseError:
            want = "malformed"
        assert got[i] == want, d


def test_marks_and_blanks_around_a_feed(spark):
    from crible.operators import feeds
    feed = "<?xml version='1.0'?><rss><channel><item><title>A</title></item></channel></rss>"
    bodies = [(1, feed), (2, "\ufeff" + feed), (3, feed + "\n" * 100_000), (4, feed + "<!-- " + "x" * 50_000 + " -->\n"),
              (5, feed + "junk"), (6, feed[:-3])]
    rows = spark.createDataFrame([(i, "k", 1, 1, 200, b) for i, b in bodies],
                                 "snapshot_id long, source_key string, poll_id long, url_rank int, http_status int, body string")
    parsed = feeds.parsed_snapshots(rows)
    assert {r["snapshot_id"]: r["reason"] for r in parsed.select("snapshot_id", "reason").collect()} == {
        1: None, 2: None, 3: None, 4: None, 5: "malformed", 6: "malformed"}
    plan = feeds.explode_items(parsed)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_xml") + plan.count("xmltostructs") <= 1


def test_long_runs_of_blanks_take_linear_time(spark):
    import time

    from pyspark.sql import functions as F

    from crible.functions.text import unicode_strip
    from crible.operators.feeds import item_fields
    from crible.operators.scoring import message_text
    blanks = " \u00a0\t" * 350_000
    rows = [(f"{blanks}a{blanks}b{blanks}", "a" + blanks + "b"), (blanks, ""), ("\u2003a b\n", "a b"), ("", ""), (None, None)]
    df = spark.createDataFrame(rows, "t string, want string").coalesce(1)
    df.select(unicode_strip(F.col("t"))).tail(1)
    start = time.time()
    assert df.where(~unicode_strip(F.col("t")).eqNullSafe(F.col("want"))).count() == 0
    title, summary = item_fields(F.col("t"), F.col("t"))
    assert df.select(title.alias("a"), summary.alias("b"), message_text(F.col("t"), F.col("t")).alias("c")).where(
        "a = b AND c = ''").count() == 2
    assert time.time() - start < 5
