"""Verdict reports that follow the article stream.

The reports count every article under its publisher, day and verdict.  Recounting
the table after each batch would cost more and more, so the entries that decide an
article's place in the reports are kept: its stored row or first record, and its last
record.  When a batch changes that place, the old one is taken off the stored reports
and the new one added; articles that a batch does not touch are left alone.

The stream is made of the consumer's changes (see ``Consumer``) and, as its first
input, the table from which the consumer starts.  What is kept goes by log position, so
neither order nor repeats of records matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crible import schemas, session
from crible.operators import reports
from crible.sources import fs
from crible.streaming.consumer import FOLD_EVERY, Consumer
from crible.streaming.ledger import Ledger

VERDICT = ["verification_status", "confidence_score"]
ENTRY = ["stored", "at", "counts", "source", "day", *VERDICT]
REPORTS = "report string, source string, day date, verification_status string, articles long, scores long, total decimal(38,12)"


def _entries(rows: DataFrame, stored: bool, position: Column) -> DataFrame:
    """What the reports need of stored rows or records, in one shape."""
    return rows.select(
        "news_uid", F.lit(stored).alias("stored"), position.alias("at"),
        F.coalesce(F.length("title") >= reports.MIN_TITLE_CHARS, F.lit(False)).alias("counts"),
        "source", F.to_date("publication_date").alias("day"), *VERDICT)


def _deciding(entries: DataFrame) -> DataFrame:
    """Per article, the entries that decide its place, with and without those that are ``new``.

    ``first`` (before: ``old_first``) gives the content: the stored row, else the first
    record.  ``last`` (``old_last``) is the last record.  All articles without a uid
    count as one.
    """
    entry, known = F.struct(*ENTRY), ~F.col("new")
    order, record = F.struct(~F.col("stored"), "at"), F.when(~F.col("stored"), F.col("at"))
    return entries.groupBy("news_uid").agg(
        F.min_by(entry, order).alias("first"), F.max_by(entry, record).alias("last"),
        F.min_by(entry, F.when(known, order)).alias("old_first"), F.max_by(entry, F.when(known, record)).alias("old_last"))


def _place(first: str, last: str, sign: int) -> Column:
    """Where an article counts.  Without a uid, verdict and content come together."""
    verdict = F.when(F.col("news_uid").isNotNull(), F.col(last))
    return F.struct(F.coalesce(F.col(f"{first}.counts"), F.lit(False)).alias("counts"), f"{first}.source", f"{first}.day",
                    *(F.when(verdict.isNotNull(), F.col(f"{last}.{c}")).otherwise(F.col(f"{first}.{c}")).alias(c)
                      for c in VERDICT), F.lit(sign).alias("sign"))


def _corrections(articles: DataFrame) -> DataFrame:
    """The old places of articles with a minus, the new ones with a plus."""
    places = F.array(_place("old_first", "old_last", -1), _place("first", "last", 1))
    return articles.select(F.explode(places).alias("p")).select("p.*").where("counts")


def _by_report(corrections: DataFrame) -> DataFrame:
    """Sum corrections up for the report by publisher and the one by day.

    Scores are summed as decimals, so what is taken back leaves nothing behind.
    """
    score = F.col("confidence_score").cast("decimal(26,12)")
    both = corrections.select("sign", score.alias("score"), "verification_status", F.explode(F.array(
        F.struct(F.lit("source").alias("report"), "source", F.lit(None).cast("date").alias("day")),
        F.struct(F.lit("daily").alias("report"), F.lit(None).cast("string").alias("source"), "day"))).alias("r"))
    return _totals(both.where("r.report = 'source' OR r.day IS NOT NULL").select(
        "r.*", "verification_status", F.col("sign").alias("articles"),
        F.when(F.col("score").isNotNull(), F.col("sign")).otherwise(0).alias("scores"),
        F.coalesce(F.col("score") * F.col("sign"), F.lit(0)).alias("total")))


def _totals(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("report", "source", "day", "verification_status")
            .agg(F.sum("articles").alias("articles"), F.sum("scores").alias("scores"),
                 F.sum("total").cast("decimal(38,12)").alias("total")))


class ReportKeeper:
    """Keeps the reports on ``consumer``'s table current, rooted at ``root``.

    ``news_path`` is the stored table that the consumer started from.  ``update``
    takes in what the consumer has committed since the last time.
    """

    def __init__(self, spark: SparkSession, consumer: Consumer, news_path: str, root: str):
        self.spark = spark
        self.consumer = consumer
        self.news_path = news_path
        self.root = root.rstrip("/")
        self.ledger = Ledger(spark, self.root)

    def _stored_reports(self) -> DataFrame | None:
        batches = self.ledger.batches()
        return self.spark.read.schema(REPORTS).parquet(self.ledger.path("reports", batches[-1])) if batches else None

    def _kept(self) -> DataFrame | None:
        """The deciding entries of all articles so far; later ones may repeat or replace earlier ones."""
        paths = self.ledger.paths_since_fold("entries")
        return self.spark.read.parquet(*paths) if paths else None

    def _correct(self, batch: DataFrame, batch_id: int) -> None:
        if not self.ledger.is_committed(batch_id):
            with session.passing_tables(self.spark):
                self._take_in(batch, batch_id)

    def _take_in(self, batch: DataFrame, batch_id: int) -> None:
        kept, fold = self._kept(), batch_id % FOLD_EVERY == FOLD_EVERY - 1
        entries = batch.withColumn("new", F.lit(True))
        if kept is not None:
            if not fold:
                touched = batch.select(F.col("news_uid").alias("_uid")).distinct()
                kept = kept.join(touched, F.col("news_uid").eqNullSafe(F.col("_uid")), "left_semi")
            entries = entries.unionByName(kept.withColumn("new", F.lit(False)))
        articles = session.materialize(_deciding(entries))
        (articles.select("news_uid", F.explode(F.array_distinct(F.array_compact(F.array("first", "last")))).alias("e"))
         .select("news_uid", "e.*").write.mode("overwrite").parquet(self.ledger.path("entries", batch_id)))
        changed, stored = _by_report(_corrections(articles)), self._stored_reports()
        new = changed if stored is None else _totals(stored.unionByName(changed))
        new.where("articles != 0").select(*T.StructType.fromDDL(REPORTS).names).write.mode("overwrite").parquet(self.ledger.path("reports", batch_id))
        self.ledger.commit(batch_id, fold=fold)

    def update(self) -> None:
        changes = self.spark.readStream.schema(self.consumer.changes_schema()).parquet(f"{self.consumer.root}/changes/*")
        stored = fs.stream_parquet(self.spark, self.news_path, schemas.NEWS)
        entries = _entries(stored, True, F.col("id")).unionByName(_entries(changes, False, F.col("seq")))
        (entries.writeStream.foreachBatch(self._correct)
         .option("checkpointLocation", f"{self.root}/_checkpoint").trigger(availableNow=True).start().awaitTermination())

    def reports(self) -> DataFrame:
        """``report, source, day, verification_status, count, avg_confidence`` as of the last update."""
        stored = self._stored_reports()
        rows = self.spark.createDataFrame([], REPORTS) if stored is None else stored
        mean = F.when((F.col("report") == "source") & (F.col("scores") > 0), F.round(F.col("total") / F.col("scores"), 3))
        return rows.select("report", "source", "day", "verification_status", F.col("articles").alias("count"),
                           mean.cast("double").alias("avg_confidence"))
