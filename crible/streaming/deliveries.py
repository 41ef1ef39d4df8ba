"""Whether collected articles reached the log before the next collection, and how fast.

Fetched responses and the log are both read as streams.  Articles wait for their
log record in the state of a stream join, which drops whatever can no longer match.
What a run finds waiting may be in any order; of later runs' rows, those more than
``max_delay`` behind the newest row of the slower stream match nothing any more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crible import tables
from crible.operators import feeds, messages
from crible.sources.log import ArticleLog
from crible.streaming.jobs import POLL, Collector

#: Hours from one collection to the next, in which an article must reach the log.
CYCLE_HOURS = 6

ARTICLE = ["poll_id", "source_key", "news_uid"]
ARTICLES = "poll_id long, source_key string, news_uid string, fetched_at timestamp_ntz"


class _ArticleCollector(Collector):
    """Writes the articles of settled polls, with their fetch time, and publishes nothing."""

    def _publish(self, responses: DataFrame, name: str) -> None:
        fetched = feeds.fallback_choice(responses).select(*POLL, "fetched_at")
        articles = feeds.collect(responses, tables.sources(self.spark, self.tables_dir))
        (articles.select(*ARTICLE).distinct().join(fetched, POLL).select(*ARTICLE, "fetched_at")
         .write.mode("overwrite").parquet(f"{self.root}/articles/part={name}"))


def _hour(time: Column) -> Column:
    """The hour of ``time``, counted from 1970."""
    return F.unix_date(F.to_date(time)) * 24 + F.hour(time)


def _clock(time: str) -> Column:
    """``time`` as the type that watermarks need, the same in every time zone."""
    return F.expr(f"timestamp_seconds(CAST(CAST({time} - TIMESTAMP_NTZ '1970-01-01' AS INTERVAL SECOND) AS DECIMAL(18, 6)))")


class DeliveryCheck:
    """Matches the articles of fetched responses with ``log``, rooted at ``root``; a new one goes on where the last stopped."""

    def __init__(self, spark: SparkSession, tables_dir: str, log: ArticleLog, root: str, max_delay: str = "7 days"):
        self.spark = spark
        self.log = log
        self.max_delay = max_delay
        self.root = root.rstrip("/")
        self.collector = _ArticleCollector(spark, tables_dir, f"{self.root}/collector", log)

    def _matches(self) -> DataFrame:
        # Hours as a second key part the records of an article that is sent all the time.
        articles = (self.spark.readStream.schema(ARTICLES).parquet(f"{self.collector.root}/articles/*")
                    .where("fetched_at IS NOT NULL").withColumn("fetched", _clock("fetched_at")).withWatermark("fetched", self.max_delay)
                    .select(*ARTICLE, "fetched", F.explode(F.sequence(
                        _hour(F.col("fetched_at")), _hour(F.col("fetched_at")) + CYCLE_HOURS)).alias("hour")))
        records = (messages.accepted(messages.decode(self.log.stream())).where("news_uid IS NOT NULL AND ingest_ts IS NOT NULL")
                   .withColumn("sent", _clock("ingest_ts")).withWatermark("sent", self.max_delay)
                   .select(F.col("news_uid").alias("sent_uid"), F.col("ingest_ts").alias("sent_at"), "sent",
                           _hour(F.col("ingest_ts")).alias("sent_hour")))
        in_time = F.expr(f"sent >= fetched AND sent < fetched + INTERVAL {CYCLE_HOURS} HOURS")
        return (articles.join(records, (F.col("news_uid") == F.col("sent_uid")) & (F.col("hour") == F.col("sent_hour")) & in_time)
                .select(*ARTICLE, "sent_at"))

    def run(self, last: bool = False) -> None:
        """Take in everything available now; ``last`` tells that no poll will get further responses."""
        self.collector.run()
        if last:
            self.collector.finish()
        (self._matches().writeStream.format("parquet").option("path", f"{self.root}/sent")
         .option("checkpointLocation", f"{self.root}/_checkpoint").trigger(availableNow=True).start().awaitTermination())

    def lags(self) -> DataFrame:
        """One row per collected article: when it was first sent and after how long, NULL if it was not sent in time."""
        articles = self.spark.read.schema(ARTICLES).parquet(f"{self.collector.root}/articles/*")
        sent = (self.spark.read.schema("poll_id long, source_key string, news_uid string, sent_at timestamp_ntz")
                .parquet(f"{self.root}/sent").groupBy(*ARTICLE).agg(F.min("sent_at").alias("sent_at")))
        seconds = F.expr("CAST(CAST(sent_at - fetched_at AS INTERVAL SECOND) AS DECIMAL(18, 6))").cast("double")
        return articles.join(sent, ARTICLE, "left").select(*ARTICLE, "fetched_at", "sent_at", seconds.alias("lag_seconds"))
