"""Streaming jobs: micro-batch splits, restarts and retries change nothing."""

from pyspark.sql import functions as F

from crible import tables
from crible.operators import consumer, messages
from crible.plans import training
from crible.sources import model_store
from crible.sources.log import ArticleLog
from crible.streaming.consumer import Consumer
from crible.streaming.jobs import Collector, save_stand_in_model
from tests.test_messages import _as_set


def _batch_result(spark, tables_dir):
    terms, meta = training.stand_in(training.prepare(spark, tables_dir))
    log = tables.read_table(spark, tables_dir, "message_log")
    return consumer.merge(tables.news(spark, tables_dir), consumer.decode_slice(log), terms, meta)


def _stage_segments(spark, tables_dir, log_dir, cuts):
    raw = tables.read_table(spark, tables_dir, "message_log")
    bounds = [None] + cuts + [None]
    for i in range(len(bounds) - 1):
        part = raw
        if bounds[i] is not None:
            part = part.filter(F.col("seq") > bounds[i])
        if bounds[i + 1] is not None:
            part = part.filter(F.col("seq") <= bounds[i + 1])
        part.coalesce(1).write.parquet(f"{log_dir}/segment={i:04d}")


def test_multi_batch_stream_with_restart_equals_batch_merge(spark, sf001, tmp_path):
    root = str(tmp_path)
    model = save_stand_in_model(spark, sf001, f"{root}/model")
    want = _as_set(r.asDict() for r in _batch_result(spark, sf001).collect())

    def consumer_at():
        return Consumer(spark, ArticleLog(spark, f"{root}/log"), tables.news(spark, sf001), f"{root}/c",
                        model_path=model)

    _stage_segments(spark, sf001, f"{root}/log", [1500, 30000])
    first = consumer_at()
    first.run(max_files_per_trigger=1)
    assert len(first.ledger.batches()) >= 2
    second = consumer_at()
    second.run(max_files_per_trigger=1)
    assert _as_set(r.asDict() for r in second.table().collect()) == want

    dead = {r["seq"]: r["reject_reason"] for r in second.dead_letters().collect()}
    decoded = messages.decode(tables.message_log(spark, sf001))
    want_dead = {r["seq"]: r["reject_reason"] for r in messages.rejected(decoded).collect()}
    assert dead == want_dead


def test_stop_and_resume_applies_each_record_once(spark, sf001, tmp_path):
    root = str(tmp_path)
    model = save_stand_in_model(spark, sf001, f"{root}/model")
    want = _as_set(r.asDict() for r in _batch_result(spark, sf001).collect())
    raw = tables.read_table(spark, sf001, "message_log")
    median = raw.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY seq)")).first()[0]

    def consumer_at():
        return Consumer(spark, ArticleLog(spark, f"{root}/log"), tables.news(spark, sf001), f"{root}/c",
                        model_path=model)

    raw.filter(F.col("seq") <= median).write.parquet(f"{root}/log/segment=0001")
    consumer_at().run()
    raw.filter(F.col("seq") > median).write.parquet(f"{root}/log/segment=0002")
    resumed = consumer_at()
    resumed.run()
    assert _as_set(r.asDict() for r in resumed.table().collect()) == want
    # A retried batch id is skipped: re-processing the last batch changes nothing.
    last = resumed.ledger.batches()[-1]
    resumed.process(raw, last)
    assert _as_set(r.asDict() for r in resumed.table().collect()) == want


def test_model_store_round_trip_and_missing_model(spark, sf001, tmp_path):
    terms, meta = training.stand_in(training.prepare(spark, sf001))
    model_store.save(terms, meta, str(tmp_path / "m"))
    loaded, _ = model_store.load(spark, str(tmp_path / "m"))
    assert loaded.exceptAll(terms).count() == 0 and terms.exceptAll(loaded).count() == 0
    try:
        model_store.load(spark, str(tmp_path / "nothing"))
    except model_store.ModelNotFound:
        pass
    else:
        raise AssertionError("a missing model must not load")


def test_stream_collector_publishes_each_poll_once(spark, sf001, tmp_path):
    from crible.plans import feeds
    root = str(tmp_path)
    log = ArticleLog(spark, f"{root}/log", tables.table_path(sf001, "message_log"))
    c = Collector(spark, sf001, f"{root}/collector", log)
    c.run()
    c.run()
    c.finish()
    got = c.appended()
    want = feeds.collect_feeds(spark, sf001)
    assert got.count() == want.count()
    keys = got.select("poll_id", "source_key", "item_pos")
    assert keys.distinct().count() == keys.count()
    top = tables.read_table(spark, sf001, "message_log").agg(F.max("seq")).first()[0]
    assert got.filter(F.col("seq") <= top).count() == 0


def test_records_out_of_order_over_many_files(spark, sf001, tmp_path):
    """A log stored as a folder whose files mix positions gives what one merge gives."""
    from crible.streaming import consumer as streaming_consumer
    root = str(tmp_path)
    raw = tables.read_table(spark, sf001, "message_log")
    raw.repartition(5, F.xxhash64("seq", F.rand(1))).write.parquet(f"{root}/stored.parquet")
    model = save_stand_in_model(spark, sf001, f"{root}/model")

    def consumer_at():
        return Consumer(spark, ArticleLog(spark, f"{root}/log", f"{root}/stored.parquet"), tables.news(spark, sf001),
                        f"{root}/c", model_path=model)

    fold, streaming_consumer.FOLD_EVERY = streaming_consumer.FOLD_EVERY, 3
    try:
        consumer_at().run(max_files_per_trigger=1)
    finally:
        streaming_consumer.FOLD_EVERY = fold
    done = consumer_at()
    assert len(done.ledger.batches()) >= 5
    assert _as_set(r.asDict() for r in done.table().collect()) == _as_set(
        r.asDict() for r in _batch_result(spark, sf001).collect())
    rejected = [r["seq"] for r in done.dead_letters().collect()]
    want = messages.rejected(messages.decode(tables.message_log(spark, sf001)))
    assert sorted(rejected) == sorted(r["seq"] for r in want.collect())


def test_collector_over_a_folder_in_any_order(spark, sf001, tmp_path):
    from crible.plans import feeds
    root = str(tmp_path)
    (tables.read_table(spark, sf001, "feed_snapshots").repartition(4, "snapshot_id")
     .write.parquet(f"{root}/t/feed_snapshots.parquet"))
    tables.sources(spark, sf001).write.parquet(f"{root}/t/sources.parquet")
    log = ArticleLog(spark, f"{root}/log", tables.table_path(sf001, "message_log"))

    def collector():
        return Collector(spark, f"{root}/t", f"{root}/collector", log)

    collector().run(max_files_per_trigger=1)
    collector().run()
    collector().finish()
    key = ["poll_id", "source_key", "item_pos"]
    got = collector().appended()
    want = feeds.collect_and_publish(spark, sf001)
    assert sorted(map(tuple, got.select(*key, "value").collect())) == sorted(map(tuple, want.select(*key, "value").collect()))
    assert got.select("seq").distinct().count() == got.count()
