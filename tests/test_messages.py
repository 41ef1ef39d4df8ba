"""Decoding, validation and the keyed merges against the Python oracle."""

import pytest
from pyspark.sql import functions as F

from crible import schemas, tables
from crible.operators import messages, table
from tests import brute

DECODED = ["news_uid", "title", "summary", "source", "publication_date", "event_date", "verification_status",
           "confidence_score", "bad_fields", "present_keys"]


def _accepted_records(tables_dir):
    return [r for r in brute.decoded_log(tables_dir) if r["reject_reason"] is None]


def _as_set(rows):
    return sorted((tuple(r[c] for c in brute.NEWS) for r in rows), key=repr)


def test_seed_insert_is_idempotent(spark, sf001):
    once = table.insert_if_absent(tables.news(spark, sf001), table.SAMPLE_ARTICLE, table.SAMPLE_SEEN)
    twice = table.insert_if_absent(once, table.SAMPLE_ARTICLE, table.SAMPLE_SEEN)
    assert _as_set(r.asDict() for r in once.collect()) == _as_set(r.asDict() for r in twice.collect())
    assert once.filter(F.col("news_uid") == "sample-0001").count() == 1


def test_decode_edge_cases(spark):
    # Messages made up for the test.
    vals = [
        (1, '{"title": "t", "confidence_score": " 0.5 ", "publication_date": "2024-03-05 10:00"}'),
        (2, '{"title": "t", "confidence_score": "n/a"}'),
        (3, '{"title": null}'),
        (4, '[1, 2]'),
        (5, "{'title': 'x'}"),
        (6, None),
        (7, '{"title": 12, "summary": null, "lang": "fr"}'),
        (8, '{"title": "t", "publication_date": "31/02/2024 10:00"}'),
        (9, '{"title": "t", "verification_status": "' + "x" * 21 + '"}'),
        (10, '{"title": "t", "confidence_score": 0, "event_date": "2024-03-05T10:00:00.25+01:00"}'),
    ]
    import datetime as dt
    df = spark.createDataFrame([(s, dt.datetime(2024, 1, 1), "k", v) for s, v in vals], schemas.MESSAGE_LOG)
    got = {r["seq"]: r for r in messages.decode(df).collect()}
    assert got[1]["confidence_score"] == 0.5 and got[1]["reject_reason"] is None
    assert got[1]["publication_date"] == dt.datetime(2024, 3, 5, 10, 0)
    assert got[2]["reject_reason"] == "bad_score"
    assert got[3]["reject_reason"] == "null_title"
    assert got[4]["reject_reason"] == "not_object"
    assert got[5]["reject_reason"] == "invalid_json"
    assert got[6]["reject_reason"] == "null_value"
    assert got[7]["title"] == "12" and got[7]["summary_present"] and got[7]["summary"] is None
    assert got[7]["present_keys"] == ["summary", "title"]
    assert got[8]["reject_reason"] == "bad_date"
    assert got[9]["reject_reason"] == "status_too_long"
    assert got[10]["confidence_score"] == 0.0
    assert got[10]["event_date"] == dt.datetime(2024, 3, 5, 10, 0, 0, 250000)


def test_encode_round_trips_through_decode(spark, sf001):
    from crible.plans import feeds
    articles = feeds.collect_feeds(spark, sf001)
    enc = messages.encode(articles).withColumn("seq", F.monotonically_increasing_id()) \
        .withColumn("ingest_ts", F.col("publication_date")).withColumn("msg_key", F.col("source_key"))
    dec = messages.decode(enc.select("seq", "ingest_ts", "msg_key", "value"))
    back = dec.select("seq", *schemas.ARTICLE_COLUMNS)
    orig = enc.select("seq", *schemas.ARTICLE_COLUMNS)
    assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0
    assert enc.filter(F.col("value").contains("\\u00")).count() == 0


def test_texts_around_one_json_value(spark):
    cases = [('{"title":"x"} trailing', "invalid_json"), ('{"title":"x"}{"title":"y"}', "invalid_json"),
             ('{"title":"x"},{"title":"y"}', "invalid_json"), ('{"title":"x"}]', "invalid_json"), ("[1] x", "invalid_json"),
             ('{"title":"x"}, "end of record"] junk', "invalid_json"), ('{"title":"x"}, "', "invalid_json"),
             ("", "invalid_json"), ("[1]", "not_object"), ("null", "not_object"), ('"{}"', "not_object"),
             ('\n\t{"title":"x"}\n', None), ('{"title":"w","title":"x"}', None), (None, "null_value"),
             ('{"title":"x","event_date":"2024-01-02T03:04\\n"}', "bad_date"),
             ('{"title":"x","event_date":"2024-01-02T03:04"}', None)]
    rows = [(i, None, "k", v) for i, (v, _) in enumerate(cases)]
    log = spark.createDataFrame(rows, "seq long, ingest_ts timestamp_ntz, msg_key string, value string")
    got = {r["seq"]: r for r in messages.decode(log).collect()}
    assert [got[i]["reject_reason"] for i in range(len(cases))] == [reason for _, reason in cases]
    assert all(got[i]["title"] == "x" for i, (_, reason) in enumerate(cases) if reason is None)


def test_values_that_are_no_strings_keep_their_json_text(spark):
    kept = ['{"b":1,"a":2}', "1.50", "1e3", "-0.0", "12345678901234567890123456789012345678901234567890", "true", "[]",
            '[1.10,"a 2.50 \\"3.0\\" é",{"z9":null,"a":[-7E+2]}]']
    rows = [(i, None, "k", f'{{"summary":"7.0 \\"","source":8.10,"title":0,"title":{v},"lang":5}}') for i, v in enumerate(kept)]
    log = spark.createDataFrame(rows, "seq long, ingest_ts timestamp_ntz, msg_key string, value string")
    got = {r["seq"]: r for r in messages.decode(log).collect()}
    assert [got[i]["title"] for i in range(len(kept))] == kept
    assert {(r["summary"], r["source"], r["reject_reason"]) for r in got.values()} == {('7.0 "', "8.10", None)}


def test_filters_on_decoded_columns_do_not_decode_twice(spark):
    from crible import schemas
    from crible.operators import messages
    decoded = messages.decode(spark.createDataFrame([], schemas.MESSAGE_LOG))

    def reads(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("variant_get(")

    assert reads(messages.accepted(decoded).where("title != ''")) <= reads(decoded)


def test_only_whole_json_objects_are_objects(spark):
    # Made-up texts.
    texts = {' \t\r\n{"title": "a"} ': True, '{}': True, '[{"title": "a"}]': False, '"{"': False, "1": False,
             '{"title": "a"} {': False, "{": False, "": False, None: False}
    log = spark.createDataFrame([(i, v) for i, v in enumerate(texts)], "seq long, value string")
    got = {r["value"]: r["is_object"] for r in messages.decode(log).select("value", "is_object").collect()}
    assert got == texts
