"""Reports over the stored article table.

Deduplication keeps the lowest id per uid (all NULL uids form one group) and
is an aggregation, not a window, so a hot uid is reduced map-side.  Cleaning
comes after deduplication: swapping the two changes which rows survive.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crible import schemas
from crible.functions import text

MIN_TITLE_CHARS = 6
RECENT_WINDOW_HOURS = 7
LATEST_ROWS = 20


def total(news: DataFrame) -> DataFrame:
    return news.agg(F.count(F.lit(1)).alias("total"))


def dedup(news: DataFrame) -> DataFrame:
    """One row per uid (NULLs together): the row with the lowest id, unchanged."""
    others = [c for c in schemas.NEWS_COLUMNS if c != "news_uid"]
    return (news.groupBy("news_uid")
            .agg(F.min_by(F.struct(*others), "id").alias("_r"))
            .select(*[F.col(f"_r.{c}").alias(c) if c != "news_uid" else F.col(c) for c in schemas.NEWS_COLUMNS]))


def clean(deduped: DataFrame) -> DataFrame:
    """Rows with a title of at least six characters, plus ``title_clean``."""
    return (deduped.filter(F.col("title").isNotNull() & (F.length("title") >= MIN_TITLE_CHARS))
            .withColumn("title_clean", text.collapse_ascii_spaces(F.col("title"))))


def stats_source(cleaned: DataFrame) -> DataFrame:
    """Count and mean score (3 places) per (source, verdict), sorted by both."""
    return (cleaned.groupBy("source", "verification_status")
            .agg(F.count(F.lit(1)).alias("count"),
                 F.round(F.avg("confidence_score"), 3).alias("avg_confidence"))
            .orderBy("source", "verification_status"))


def stats_daily(cleaned: DataFrame) -> DataFrame:
    """Count per publication day (wall clock) and verdict, sorted by day then verdict."""
    return (cleaned.filter(F.col("publication_date").isNotNull())
            .groupBy(F.to_date("publication_date").alias("day"), "verification_status")
            .agg(F.count(F.lit(1)).alias("count"))
            .orderBy("day", "verification_status"))


def verdict_cube(cleaned: DataFrame) -> DataFrame:
    """Counts and mean scores by publisher, month and verdict, with every subtotal and the total.

    A column that is summed over is NULL and has its ``all_`` flag set, which tells it
    from a NULL in the data.  Scores of different publishers are never averaged.  The
    total is there even without articles.
    """
    rows = cleaned.select("source", F.trunc(F.to_date("publication_date"), "month").alias("month"),
                          "verification_status", "confidence_score")
    flags = {"all_sources": "source", "all_months": "month", "all_statuses": "verification_status"}
    levels = rows.cube("source", "month", "verification_status").agg(
        *((F.grouping(column) == 1).alias(flag) for flag, column in flags.items()),
        F.count(F.lit(1)).alias("count"), F.round(F.avg("confidence_score"), 3).alias("mean"))
    keys = [*flags, "source", "month", "verification_status"]
    # Cubing nothing gives nothing, so a total of none joins the real one.
    nothing = rows.sparkSession.range(1).select(
        *(F.lit(True).alias(flag) for flag in flags), *(F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in flags.values()),
        F.lit(0).cast("long").alias("count"), F.lit(None).cast("double").alias("mean"))
    return (levels.select(*keys, "count", "mean").unionByName(nothing).groupBy(*keys)
            .agg(F.sum("count").alias("count"), F.max(F.when(~F.col("all_sources"), F.col("mean"))).alias("avg_confidence")))


def status_counts(news: DataFrame) -> DataFrame:
    return news.groupBy("verification_status").agg(F.count(F.lit(1)).alias("count"))


def recent_status_counts(news: DataFrame, now: dt.datetime | Column) -> DataFrame:
    """Rows processed in the last seven hours by verdict, then a total row.

    The total row exists even when nothing qualifies.  Status rows sort with
    NULL last, as the relational check it mirrors does.
    """
    now_col = now if isinstance(now, Column) else F.lit(now).cast("timestamp_ntz")
    recent = news.filter(F.col("processing_date") >= now_col - F.expr(f"INTERVAL {RECENT_WINDOW_HOURS} HOURS"))
    by_status = recent.groupBy("verification_status").agg(F.count(F.lit(1)).alias("count"))
    overall = recent.agg(F.count(F.lit(1)).alias("count"))
    rows = (by_status.select(F.lit("status").alias("scope"), "verification_status", "count", F.lit(0).alias("_o"))
            .unionByName(overall.select(F.lit("total").alias("scope"),
                                        F.lit(None).cast("string").alias("verification_status"),
                                        "count", F.lit(1).alias("_o"))))
    return rows.orderBy("_o", F.col("verification_status").asc_nulls_last()).drop("_o")


def latest(news: DataFrame, rows: int = LATEST_ROWS) -> DataFrame:
    return (news.select("id", "title", "source", "verification_status", "confidence_score")
            .orderBy(F.col("id").desc()).limit(rows))


def score_quantiles(news: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of the score per (source, verdict) over scored rows."""
    q = F.percentile_approx("confidence_score", [0.25, 0.5, 0.75], accuracy)
    return (news.filter(F.col("confidence_score").isNotNull())
            .groupBy("source", "verification_status")
            .agg(F.count(F.lit(1)).alias("scores"), q.alias("_q"))
            .select("source", "verification_status", "scores",
                    F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75")))
