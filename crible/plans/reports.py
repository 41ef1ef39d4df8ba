"""Report jobs over the stored article table, and their exports."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crible import schemas, session, tables
from crible.operators import reports
from crible.sources import exports

NEWS_CLEAN = T.StructType(list(schemas.NEWS.fields) + [T.StructField("title_clean", T.StringType())])
STATS_SOURCE = T.StructType([
    T.StructField("source", T.StringType()), T.StructField("verification_status", T.StringType()),
    T.StructField("count", T.LongType()), T.StructField("avg_confidence", T.DoubleType())])
STATS_DAILY = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("verification_status", T.StringType()),
    T.StructField("count", T.LongType())])

# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what each report returns; the tests compare the Spark jobs with them.
NEWS_TOTAL_SQL = "SELECT count(*)::BIGINT AS total FROM news"

NEWS_DEDUP_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY news_uid ORDER BY id) AS rn FROM news
) WHERE rn = 1
"""

NEWS_CLEAN_SQL = f"""
SELECT *, trim(regexp_replace(title, '[ \t\n\x0B\f\r]+', ' ', 'g'), ' ') AS title_clean
FROM ({NEWS_DEDUP_SQL}) WHERE title IS NOT NULL AND length(title) > 5
"""

STATS_SOURCE_SQL = f"""
SELECT source, verification_status, count(*)::BIGINT AS count, round(avg(confidence_score), 3) AS avg_confidence
FROM ({NEWS_CLEAN_SQL}) GROUP BY source, verification_status
ORDER BY source NULLS FIRST, verification_status NULLS FIRST
"""

STATS_DAILY_SQL = f"""
SELECT CAST(publication_date AS DATE) AS day, verification_status, count(*)::BIGINT AS count
FROM ({NEWS_CLEAN_SQL}) WHERE publication_date IS NOT NULL
GROUP BY 1, 2 ORDER BY day NULLS FIRST, verification_status NULLS FIRST
"""

STATUS_COUNTS_SQL = "SELECT verification_status, count(*)::BIGINT AS count FROM news GROUP BY 1"

RECENT_STATUS_COUNTS_SQL = """
WITH recent AS (
  SELECT n.* FROM news n, (SELECT max(processing_date) AS t FROM news) m
  WHERE n.processing_date >= m.t - INTERVAL 7 HOUR
)
SELECT scope, verification_status, count FROM (
  SELECT 'status' AS scope, verification_status, count(*)::BIGINT AS count, 0 AS o FROM recent GROUP BY 2
  UNION ALL
  SELECT 'total', NULL, count(*)::BIGINT, 1 FROM recent
) ORDER BY o, verification_status NULLS LAST
"""

LATEST_NEWS_SQL = """
SELECT id, title, source, verification_status, confidence_score FROM news ORDER BY id DESC LIMIT 20
"""


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.clean(reports.dedup(tables.news(spark, tables_dir)))


def news_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.total(tables.news(spark, tables_dir))


def news_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.dedup(tables.news(spark, tables_dir))


def news_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean(spark, tables_dir)


def stats_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.stats_source(_clean(spark, tables_dir))


def stats_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.stats_daily(_clean(spark, tables_dir))


def verdict_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles by publisher, publication month and verdict, with every total and subtotal."""
    return reports.verdict_cube(reports.clean(reports.dedup(tables.news(spark, tables_dir))))


def status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.status_counts(tables.news(spark, tables_dir))


def latest_news(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.latest(tables.news(spark, tables_dir))


def approx_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.score_quantiles(tables.news(spark, tables_dir))


def recent_status_counts(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Recent rows by verdict; ``now`` defaults to the latest processing time stored."""
    news = tables.news(spark, tables_dir)
    if now is not None:
        return reports.recent_status_counts(news, now)
    latest = news.agg(F.max("processing_date").alias("_now"))
    with_now = news.crossJoin(F.broadcast(latest))
    return reports.recent_status_counts(with_now, F.col("_now"))


def export_csv(cleaned: DataFrame, root: str) -> dict[str, DataFrame]:
    """Write the three report datasets as CSV folders under ``root``; returns them."""
    outputs = {
        "news_clean": cleaned,
        "stats_source": reports.stats_source(cleaned),
        "stats_daily": reports.stats_daily(cleaned),
    }
    for name, df in outputs.items():
        exports.write_csv(df, f"{root}/{name}")
    return outputs


def csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the reports as CSV and read the clean table back with its schema."""
    root = session.run_folder(spark, "csv")
    cleaned = _clean(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    export_csv(cleaned, root)
    cleaned.unpersist()
    return exports.read_csv(spark, f"{root}/news_clean", NEWS_CLEAN)


def batch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan, count, clean once, export three CSV datasets; one row count per dataset."""
    root = session.run_folder(spark, "report")
    news = tables.news(spark, tables_dir)
    cleaned = reports.clean(reports.dedup(news)).persist(StorageLevel.MEMORY_AND_DISK)
    outputs = export_csv(cleaned, root)
    counts = [("news", news.count())]
    counts += [(name, spark.read.schema(schema).options(**exports.CSV_READ_OPTIONS).csv(f"{root}/{name}").count())
               for name, schema in (("news_clean", NEWS_CLEAN), ("stats_source", STATS_SOURCE),
                                    ("stats_daily", STATS_DAILY))]
    cleaned.unpersist()
    del outputs
    return spark.createDataFrame(counts, "dataset string, rows long")


def parquet_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean table partitioned by publication day; rows per partition."""
    root = session.run_folder(spark, "parquet")
    exports.write_parquet_by_day(_clean(spark, tables_dir), f"{root}/news_clean")
    back = exports.read_parquet_by_day(spark, f"{root}/news_clean", NEWS_CLEAN)
    return back.groupBy("day").agg(F.count(F.lit(1)).alias("rows"))


