"""Streaming jobs over the stored tables.

Each job streams its input with ``trigger(availableNow=True)`` into
idempotent per-batch outputs under a fresh run folder, then returns the
final result read back from those outputs.  Running the same query again
with the same folder resumes from the checkpoint instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crible import schemas, session, tables
from crible.operators import consumer, feeds, messages
from crible.plans import feeds as feed_plans
from crible.plans import training
from crible.sources import fs, model_store
from crible.sources.log import ArticleLog
from crible.streaming.bursts import BurstFinder
from crible.streaming.consumer import Consumer
from crible.streaming.ledger import Ledger
from crible.streaming.reports import ReportKeeper

#: Length of a list of trending stories, and the collection cycle that it covers.
TRENDING_ROWS = 10
TRENDING_WINDOW = "6 hours"
#: What identifies a publisher's poll, and what is kept of its responses.
POLL = ["source_key", "poll_id"]
RESPONSE = ["snapshot_id", *POLL, "url_rank", "fetched_at", "reason", "items"]


def save_stand_in_model(spark: SparkSession, tables_dir: str, path: str) -> str:
    """Build the stand-in model from the corpus and store it at ``path``."""
    terms, meta = training.stand_in(training.prepare(spark, tables_dir))
    model_store.save(terms, meta, path)
    return path


def retained_log(spark: SparkSession, tables_dir: str, root: str) -> ArticleLog:
    return ArticleLog(spark, f"{root}/log", tables.table_path(tables_dir, "message_log"))


def score_upsert_consumer(spark: SparkSession, tables_dir: str, root: str) -> Consumer:
    model = save_stand_in_model(spark, tables_dir, f"{root}/model")
    return Consumer(spark, retained_log(spark, tables_dir, root), tables.news(spark, tables_dir),
                    f"{root}/consumer", model_path=model)


def stream_score_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the whole log into the stored table; the resulting table."""
    c = score_upsert_consumer(spark, tables_dir, session.run_folder(spark, "stream"))
    c.run()
    return c.table()


def stream_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the whole log; every record the consumer rejected, with its reason."""
    root = session.run_folder(spark, "stream")
    c = Consumer(spark, retained_log(spark, tables_dir, root), tables.news(spark, tables_dir), f"{root}/consumer",
                 merges=False)
    c.run()
    return c.dead_letters()


def source_verdict_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    from crible.operators import reports
    table = stream_score_upsert(spark, tables_dir)
    return reports.stats_source(reports.clean(reports.dedup(table)))


def incremental_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reports by publisher and by day, corrected for what the streamed log changed."""
    root = session.run_folder(spark, "reports")
    c = score_upsert_consumer(spark, tables_dir, root)
    c.run()
    keeper = ReportKeeper(spark, c, tables.table_path(tables_dir, "news"), f"{root}/reports")
    keeper.update()
    return keeper.reports()


# ------------------------------------------------------------ topic stream

def topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log delivered through a stream to a sink, each seq exactly once."""
    root = session.run_folder(spark, "topic")
    ledger = Ledger(spark, root)
    log = retained_log(spark, tables_dir, root)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        if ledger.is_committed(batch_id):
            return
        # A key's records follow each other by position, over one file or several.
        (batch.dropDuplicates(["seq"]).repartitionByRange("msg_key", "seq").sortWithinPartitions("msg_key", "seq")
         .write.mode("overwrite").parquet(ledger.path("records", batch_id)))
        ledger.commit(batch_id)

    (log.stream().writeStream.foreachBatch(deliver)
     .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start()
     .awaitTermination())
    paths = ledger.committed_paths("records")
    if not paths:
        return spark.createDataFrame([], schemas.MESSAGE_LOG)
    # A record and its copy can come in different batches.
    return spark.read.schema(schemas.MESSAGE_LOG).parquet(*paths).dropDuplicates(["seq"])


# ------------------------------------------------------------ running counts

VERDICTS = "seq long, ingest_ts timestamp_ntz, news_uid string, title string, verification_status string"


def _stream_verdicts(spark: SparkSession, tables_dir: str, root: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the log through validation and scoring; the accepted records' verdicts, one row per seq."""
    model = save_stand_in_model(spark, tables_dir, f"{root}/model")
    ledger = Ledger(spark, root)
    log = retained_log(spark, tables_dir, root)

    def judge(batch: DataFrame, batch_id: int) -> None:
        if ledger.is_committed(batch_id):
            return
        terms, meta = model_store.load(spark, model)
        with session.passing_tables(spark):
            (consumer.scored_records(consumer.decode_slice(batch), terms, meta)
             .select("seq", "ingest_ts", "news_uid", "title", "verification_status")
             .write.mode("overwrite").parquet(ledger.path("verdicts", batch_id)))
        ledger.commit(batch_id)

    (log.stream(max_files_per_trigger).writeStream.foreachBatch(judge)
     .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start()
     .awaitTermination())
    paths = ledger.committed_paths("verdicts")
    if not paths:
        return spark.createDataFrame([], VERDICTS)
    # A record and its copy can come in different batches and count once.
    return spark.read.schema(VERDICTS).parquet(*paths).dropDuplicates(["seq"])


def stream_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of accepted records by final verdict, updated per micro-batch."""
    verdicts = _stream_verdicts(spark, tables_dir, session.run_folder(spark, "counts"))
    return verdicts.groupBy("verification_status").agg(F.count(F.lit(1)).alias("records"))


def trending_stories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The articles sent most often in each six hours, with their latest verdict in that time.

    Windows go by each record's own time and lists are made from all records
    streamed so far, so a late record corrects the list of its window.
    """
    verdicts = _stream_verdicts(spark, tables_dir, session.run_folder(spark, "trending"))
    sent = (verdicts.where("news_uid IS NOT NULL")
            .groupBy(F.window("ingest_ts", TRENDING_WINDOW)["start"].alias("window_start"), "news_uid")
            .agg(F.max_by(F.struct("title", "verification_status"), "seq").alias("last"),
                 F.count(F.lit(1)).alias("messages")))
    rank = F.row_number().over(Window.partitionBy("window_start").orderBy(F.col("messages").desc(), "news_uid"))
    return (sent.withColumn("rank", rank).where(F.col("rank") <= TRENDING_ROWS)
            .select("window_start", "rank", "news_uid", "last.*", "messages"))


def story_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bursts in which each article was sent, over the whole streamed log."""
    root = session.run_folder(spark, "bursts")
    finder = BurstFinder(spark, retained_log(spark, tables_dir, root), f"{root}/bursts")
    finder.run()
    return finder.bursts()


# ------------------------------------------------------------ stop and restart

def stream_resume_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table after the consumer is stopped at half of the log and restarted from its checkpoint."""
    root = session.run_folder(spark, "resume")
    raw = tables.read_table(spark, tables_dir, "message_log")
    median = raw.select("seq").distinct().agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY seq)")).first()[0]
    model = save_stand_in_model(spark, tables_dir, f"{root}/model")

    def restarted() -> Consumer:
        return Consumer(spark, ArticleLog(spark, f"{root}/log"), tables.news(spark, tables_dir),
                        f"{root}/consumer", model_path=model)

    raw.filter(F.col("seq") <= median).write.parquet(f"{root}/log/segment=0001")
    restarted().run()
    raw.filter(F.col("seq") > median).write.parquet(f"{root}/log/segment=0002")
    second = restarted()
    second.run()
    return second.table()


# ------------------------------------------------------------ feed collector

class Collector:
    """Streams fetched responses and publishes each poll's articles once settled.

    A publisher's poll is settled when a response with items has arrived and all
    its earlier URLs have as well.  Responses of open polls are carried from
    batch to batch; the keys of published polls are kept apart, so that a late
    response publishes nothing twice.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, root: str, log: ArticleLog):
        self.spark = spark
        self.tables_dir = tables_dir
        self.root = root.rstrip("/")
        self.ledger = Ledger(spark, self.root)
        self.log = log

    def _publish(self, responses: DataFrame, name: str) -> None:
        """Append the articles of settled responses as one segment of the log."""
        articles = session.materialize(feeds.collect(responses, tables.sources(self.spark, self.tables_dir)))
        if not articles.isEmpty():
            encoded = messages.encode(articles).select(
                *feed_plans.ARTICLE_KEY, "source_key", F.col("source_key").alias("msg_key"), "value")
            self.log.append(encoded, feed_plans.ARTICLE_KEY, feed_plans._default_now(self.spark), segment=name)

    def _open(self, responses: DataFrame | None) -> DataFrame | None:
        """Carried and new responses of polls that are not published yet."""
        batches = self.ledger.batches()
        if batches:
            carried = self.spark.read.parquet(self.ledger.path("open", batches[-1]))
            responses = carried if responses is None else responses.unionByName(carried)
            done = self.spark.read.parquet(*self.ledger.committed_paths("published")).distinct()
            responses = responses.join(done, POLL, "left_anti")
        return responses

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if not self.ledger.is_committed(batch_id):
            with session.passing_tables(self.spark):
                self._take_in(batch, batch_id)

    def _take_in(self, batch: DataFrame, batch_id: int) -> None:
        parsed = feeds.parsed_snapshots(batch).select(*RESPONSE)
        responses = session.materialize(self._open(parsed).dropDuplicates(["snapshot_id"]))
        first = F.min(F.when(F.col("reason").isNull() & (F.size("items") > 0), F.col("url_rank")))
        settled = session.materialize(
            responses.groupBy(*POLL).agg(first.alias("first"), F.collect_set("url_rank").alias("ranks"))
            .where(F.size(F.filter("ranks", lambda r: r < F.col("first"))) == F.col("first") - 1).select(*POLL))
        self._publish(responses.join(settled, POLL, "left_semi"), f"batch{batch_id:012d}")
        settled.write.mode("overwrite").parquet(self.ledger.path("published", batch_id))
        responses.join(settled, POLL, "left_anti").write.mode("overwrite").parquet(self.ledger.path("open", batch_id))
        self.ledger.commit(batch_id)

    def run(self, max_files_per_trigger: int | None = None) -> None:
        """Take in everything available now; polls that are still open wait for the next run."""
        stream = fs.stream_parquet(self.spark, tables.table_path(self.tables_dir, "feed_snapshots"),
                                   schemas.FEED_SNAPSHOTS, max_files_per_trigger)
        (stream.writeStream.foreachBatch(self.process)
         .option("checkpointLocation", f"{self.root}/_checkpoint").trigger(availableNow=True).start()
         .awaitTermination())

    def finish(self) -> None:
        """Publish what is still open: no further response will come."""
        responses = self._open(None)
        if responses is not None:
            self._publish(responses, "end")

    def appended(self) -> DataFrame:
        segs = self.log._segments()
        if not segs:
            return self.spark.createDataFrame(
                [], "poll_id long, source_key string, item_pos int, seq long, msg_key string, value string")
        return (self.spark.read.parquet(*segs)
                .select("poll_id", "source_key", "item_pos", "seq", "msg_key", "value"))


def stream_collect_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the stored responses and publish every poll's articles; the appended records."""
    root = session.run_folder(spark, "collector")
    c = Collector(spark, tables_dir, f"{root}/collector", retained_log(spark, tables_dir, root))
    c.run()
    c.finish()
    return c.appended()
