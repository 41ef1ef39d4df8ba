"""Overlaps between publishers and months, answered from small stored summaries.

A summary is a theta sketch of the articles that one publisher sent in one month.
Summaries can be merged and intersected later, so questions about any publishers and
months need neither the log nor the table again.  Counts are exact up to ``EXACT``
different articles and off by about one percent of them beyond.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crible import schemas, session, tables
from crible.functions import text
from crible.operators import messages, reports
from crible.plans.review import DEFAULT_TITLE

#: Binary logarithm of a summary's entries; it takes up to 128 KB.
ENTRIES_LOG2 = 14
EXACT = 1 << ENTRIES_LOG2


def summaries(rows: DataFrame, group: str, time: str, article: Column) -> DataFrame:
    """``group, month, summary`` of the distinct ``article`` values of each group and month."""
    return (rows.groupBy(F.col(group), F.trunc(F.to_date(time), "month").alias("month"))
            .agg(F.theta_sketch_agg(article, ENTRIES_LOG2).alias("summary")))


def stored(found: DataFrame, path: str) -> DataFrame:
    """Add summaries to those at ``path``; several of one group and month are simply merged later."""
    found.write.mode("append").parquet(path)
    return found.sparkSession.read.schema(found.schema).parquet(path)


def merged(found: DataFrame, *by: str) -> DataFrame:
    """One summary for each value of ``by``."""
    return found.groupBy(*by).agg(F.theta_union_agg("summary", ENTRIES_LOG2).alias("summary"))


def _estimate(summary: Column) -> Column:
    return F.theta_sketch_estimate(summary).cast("double")


def recycled(found: DataFrame, group: str) -> DataFrame:
    """``group, month, articles_est, recycled_est``: how many of a month's articles the group sent before."""
    months = merged(found, group, "month")
    before = months.select(F.col(group).alias("_group"), F.col("month").alias("_month"), F.col("summary").alias("_earlier"))
    earlier = (months.select(group, "month").join(before, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_month") < F.col("month")))
               .groupBy(group, "month").agg(F.theta_union_agg("_earlier", ENTRIES_LOG2).alias("earlier"))
               .withColumnsRenamed({group: "_group", "month": "_month"}))
    return (months.join(earlier, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_month") == F.col("month")), "left")
            .select(group, "month", _estimate(F.col("summary")).alias("articles_est"),
                    F.coalesce(_estimate(F.theta_intersection("summary", "earlier")), F.lit(0.0)).alias("recycled_est")))


def shared(found: DataFrame, group: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """``a, b, a_est, b_est, shared_est`` of every two groups with an article in common, over the months from ``first`` to ``last``.

    There are as many summaries as groups, so comparing all of them is small work.
    """
    for bound, inside in ((first, F.col("month") >= F.lit(first)), (last, F.col("month") <= F.lit(last))):
        found = found if bound is None else found.where(inside)
    whole = session.materialize(merged(found.where(F.col(group).isNotNull()), group).withColumn("n", _estimate(F.col("summary"))))
    a, b = (whole.select(F.col(group).alias(side), F.col("n").alias(f"{side}_est"), F.col("summary").alias(f"{side}_summary"))
            for side in "ab")
    return (a.join(b, F.col("a") < F.col("b"))
            .select("a", "b", "a_est", "b_est", _estimate(F.theta_intersection("a_summary", "b_summary")).alias("shared_est"))
            .where("shared_est > 0"))


def recycled_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each producer's monthly output is news that it sent in earlier months."""
    sent = messages.accepted(messages.decode(tables.raw_log(spark, tables_dir))).where("news_uid IS NOT NULL")
    kept = stored(summaries(sent, "msg_key", "ingest_ts", F.col("news_uid")), session.run_folder(spark, "sent") + "/summaries")
    return recycled(kept, "msg_key")


def shared_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many stories each two publishers have in common, by title in lower case without extra blanks.

    The default title of untitled articles tells no story.
    """
    news = tables.news(spark, tables_dir).select(*schemas.NEWS_COLUMNS).where(F.length("title") >= reports.MIN_TITLE_CHARS)
    title = F.lower(text.collapse_ascii_spaces(text.unicode_strip(F.col("title"))))
    news = news.where(title != DEFAULT_TITLE)
    kept = stored(summaries(news, "source", "first_seen", title), session.run_folder(spark, "stories") + "/summaries")
    return shared(kept, "source")
