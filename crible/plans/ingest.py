"""Bounded ingest runs: replaying the log into the table, and the full cycle."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crible import session, tables
from crible.operators import consumer, feeds, reports
from crible.plans import feeds as feed_plans
from crible.plans import training
from crible.sources.log import ArticleLog

CYCLE_HOURS = 6


def replay_with_records(table: DataFrame, log: DataFrame, terms: DataFrame, meta: DataFrame,
                        now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Merge the whole log into ``table`` at ``now``; the table and the accepted records."""
    return consumer.merge_with_records(table, consumer.decode_slice(log, dedupe=False), terms, meta, now=now)


def replay(table: DataFrame, log: DataFrame, terms: DataFrame, meta: DataFrame, now: dt.datetime) -> DataFrame:
    """Merge the whole log into ``table`` with every record processed at ``now``."""
    return replay_with_records(table, log, terms, meta, now)[0]


def replay_consume(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Replay the retained log from its start; ``now`` defaults to one second after its last record."""
    log = tables.raw_log(spark, tables_dir)
    if now is None:
        now = log.agg(F.max("ingest_ts")).first()[0] + dt.timedelta(seconds=1)
    terms, meta = training.stand_in(training.prepare(spark, tables_dir))
    return replay(tables.news(spark, tables_dir), log, terms, meta, now)


def ingest_cycle(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Collect the last six hours of feeds, publish, replay the log, check recent rows."""
    snaps = tables.snapshots(spark, tables_dir)
    if now is None:
        now = snaps.agg(F.max("fetched_at")).first()[0] + dt.timedelta(seconds=1)
    lo = now - dt.timedelta(hours=CYCLE_HOURS)
    window = snaps.filter((F.col("fetched_at") >= F.lit(lo)) & (F.col("fetched_at") < F.lit(now)))
    articles = feeds.collect(feeds.parsed_snapshots(window), tables.sources(spark, tables_dir))

    root = session.run_folder(spark, "cycle")
    log = ArticleLog(spark, f"{root}/log", tables.table_path(tables_dir, "message_log"))
    appended = feed_plans.publish(spark, articles, log, now)
    extended = log.read()

    terms, meta = training.stand_in(training.prepare(spark, tables_dir))
    table, records = replay_with_records(tables.news(spark, tables_dir), extended, terms, meta, now)
    table.write.mode("overwrite").parquet(f"{root}/table")
    stored = spark.read.parquet(f"{root}/table")

    produced = appended.agg(F.count(F.lit(1)).alias("produced"))
    # The replay's accepted records, already decoded and written once.
    processed = records.agg(F.count_distinct("seq").alias("processed"))
    recent = (reports.recent_status_counts(stored, now).filter(F.col("scope") == "total")
              .select(F.col("count").alias("recent_total")))
    return produced.crossJoin(processed).crossJoin(recent)
