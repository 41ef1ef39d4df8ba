"""Feed collection jobs: from fetched responses to article rows and log records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crible import session, tables
from crible.operators import feeds, messages
from crible.sources.log import ArticleLog

ARTICLE_KEY = ["poll_id", "source_rank", "item_pos"]


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.parsed_snapshots(tables.snapshots(spark, tables_dir))


def feed_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.explode_items(_parsed(spark, tables_dir))


def feed_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.failures(_parsed(spark, tables_dir))


def feed_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.head(feed_items(spark, tables_dir), tables.sources(spark, tables_dir))


def feed_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (feeds.fallback_choice(_parsed(spark, tables_dir))
            .select("source_key", "poll_id", "url_rank", "snapshot_id", F.col("items_count").alias("items")))


def _items_with_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.explode_items(_parsed(spark, tables_dir), extra=["fetched_at"])


def article_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    items = feed_items(spark, tables_dir)
    title, summary = feeds.item_fields(F.col("title"), F.col("description"))
    return items.select("snapshot_id", "item_pos", title.alias("title"), summary.alias("summary"))


def article_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    items = _items_with_fetch(spark, tables_dir)
    pub = feeds.item_date(F.col("pub_date"), F.col("fetched_at"))
    return items.select("snapshot_id", "item_pos", pub.alias("publication_date"), pub.alias("event_date"))


def article_uid(spark: SparkSession, tables_dir: str) -> DataFrame:
    from crible.functions import text
    items = feed_items(spark, tables_dir)
    title, _ = feeds.item_fields(F.col("title"), F.col("description"))
    return items.select("snapshot_id", "item_pos", "source_key",
                        text.uid(F.col("source_key"), title).alias("news_uid"))


def source_priors(spark: SparkSession, tables_dir: str) -> DataFrame:
    from crible.operators.broadcast import broadcast_if_small
    priors = broadcast_if_small(tables.sources(spark, tables_dir).select(
        "source_key", "source", F.col("prior_status").alias("verification_status"),
        F.col("prior_score").alias("confidence_score")))
    return (feed_items(spark, tables_dir).join(priors, "source_key")
            .select("snapshot_id", "item_pos", "source", "verification_status", "confidence_score"))


def collect_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.collect(_parsed(spark, tables_dir), tables.sources(spark, tables_dir))


def feed_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.union_positions(collect_feeds(spark, tables_dir))


def message_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.encode(collect_feeds(spark, tables_dir)).select("poll_id", "source_key", "item_pos", "value")


def feed_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Three counts read the parsed responses; parsing is most of the work.
    parsed = session.materialize(_parsed(spark, tables_dir).select(*feeds.FEED_KEY, "fetched_at", "reason", "items"))
    srcs = tables.sources(spark, tables_dir)
    return feeds.health(parsed, feeds.fallback_choice(parsed), feeds.collect(parsed, srcs))


# ------------------------------------------------------------ publishing

def publish(spark: SparkSession, articles: DataFrame, log: ArticleLog, ingest_ts: dt.datetime) -> DataFrame:
    """Append collected articles to ``log``; returns the appended records."""
    encoded = messages.encode(articles).select(*ARTICLE_KEY, "source_key", F.col("source_key").alias("msg_key"),
                                               "value")
    path = log.append(encoded, ARTICLE_KEY, ingest_ts)
    return log.segment(path)


def _default_now(spark: SparkSession) -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def collect_and_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collect all fetched feeds and append the articles to a log over the stored one."""
    log = ArticleLog(spark, session.run_folder(spark, "log"), tables.table_path(tables_dir, "message_log"))
    appended = publish(spark, collect_feeds(spark, tables_dir), log, _default_now(spark))
    return appended.select("poll_id", "source_key", "item_pos", "seq", "msg_key", "value")


def topic_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log after appending the collected articles: stored records, then new ones."""
    log = ArticleLog(spark, session.run_folder(spark, "log"), tables.table_path(tables_dir, "message_log"))
    publish(spark, collect_feeds(spark, tables_dir), log, _default_now(spark))
    stored = tables.read_table(spark, tables_dir, "message_log")
    new = spark.read.parquet(*log._segments()).select("seq", "ingest_ts", "msg_key", "value")
    return stored.unionByName(new)
