"""Bursts in which articles are sent, found while the log streams in.

A burst is a run of an article's records at most seven hours apart.  Records that
come more than seven hours behind the newest one before them are late: they change no
burst and are reported instead.  So a burst that ended long enough ago is finished,
and only the others are kept for the next batch.

Whether a record is late depends on its place in the log alone, not on how the log
is cut into batches.  Segments must follow one another in log order; inside a batch
records may come in any order, and what repeats an earlier position is a copy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crible import session
from crible.operators import messages
from crible.operators.broadcast import broadcast_if_small
from crible.operators.reports import RECENT_WINDOW_HOURS
from crible.sources.log import ArticleLog
from crible.streaming.ledger import Ledger

#: The collection cycle and some slack, as for the recent reports.
GAP = dt.timedelta(hours=RECENT_WINDOW_HOURS)
#: Log positions in which one task looks for the newest time so far.
BLOCK_POSITIONS = 100_000

BURSTS = "news_uid string, burst_start timestamp_ntz, burst_end timestamp_ntz, messages long"
LATE = "seq long, ingest_ts timestamp_ntz, msg_key string, news_uid string"


def with_newest_before(records: DataFrame, newest: dt.datetime | None) -> DataFrame:
    """Add ``newest``: the latest ``ingest_ts`` of all records at lower positions, and of earlier batches.

    Blocks of positions are reduced to their latest time first, so the running
    maximum over the whole batch is taken over one row per block.
    """
    rows = records.withColumn("block", F.floor(F.col("seq") / BLOCK_POSITIONS))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (rows.groupBy("block").agg(F.max("ingest_ts").alias("top"))
              .select("block", F.max("top").over(before).alias("blocks_before")))
    inside = Window.partitionBy("block").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("inside", F.max("ingest_ts").over(inside)).join(broadcast_if_small(blocks), "block")
            .withColumn("newest", F.greatest("inside", "blocks_before", F.lit(newest).cast("timestamp_ntz")))
            .drop("block", "inside", "blocks_before"))


def join_bursts(pieces: DataFrame) -> DataFrame:
    """Join pieces of bursts (``BURSTS`` columns) that are at most ``GAP`` apart."""
    ordered = Window.partitionBy("news_uid").orderBy("burst_start", "burst_end")
    reached = F.max("burst_end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("burst_start") > reached + F.lit(GAP), F.lit(False)).cast("long")
    return (pieces.withColumn("starts", starts)
            .withColumn("burst", F.sum("starts").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("news_uid", "burst").agg(F.min("burst_start").alias("burst_start"), F.max("burst_end").alias("burst_end"),
                                              F.sum("messages").alias("messages")).drop("burst"))


def _pieces(records: DataFrame) -> DataFrame:
    """Records summed up by article and stretches of ``GAP``, inside which no burst can end.

    An article sent all the time thus has a few rows a day, however often it is sent.
    """
    stretch: Column = F.window("ingest_ts", f"{RECENT_WINDOW_HOURS} hours")
    return (records.groupBy("news_uid", stretch.alias("stretch"))
            .agg(F.min("ingest_ts").alias("burst_start"), F.max("ingest_ts").alias("burst_end"),
                 F.count(F.lit(1)).alias("messages")).drop("stretch"))


class BurstFinder:
    """Streams ``log`` into bursts and late records, rooted at ``root``; a new one goes on where the last stopped."""

    def __init__(self, spark: SparkSession, log: ArticleLog, root: str):
        self.spark = spark
        self.log = log
        self.root = root.rstrip("/")
        self.ledger = Ledger(spark, self.root)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if not self.ledger.is_committed(batch_id):
            with session.passing_tables(self.spark):
                self._take_in(batch, batch_id)

    def _take_in(self, batch: DataFrame, batch_id: int) -> None:
        done = self.ledger.batches()
        last = self.ledger.read(done[-1]) if done else {"seq": None, "newest": None}
        newest = last["newest"] and dt.datetime.fromisoformat(last["newest"])
        fresh = batch if last["seq"] is None else batch.where(F.col("seq") > last["seq"])
        checked = messages.decode(fresh.dropDuplicates(["seq"])).select(
            "seq", "ingest_ts", "msg_key", "news_uid",
            (F.col("reject_reason").isNull() & F.col("news_uid").isNotNull()).alias("counts"))
        records = session.materialize(with_newest_before(checked, newest).withColumn(
            "late", F.coalesce(F.col("ingest_ts") < F.col("newest") - F.lit(GAP), F.lit(False))))
        top = records.agg(F.max("seq").alias("seq"), F.max("ingest_ts").alias("newest")).first()
        newest = max((t for t in (newest, top["newest"]) if t), default=None)

        (records.where("late AND counts").select("seq", "ingest_ts", "msg_key", "news_uid")
         .write.mode("overwrite").parquet(self.ledger.path("late", batch_id)))
        pieces = _pieces(records.where("NOT late AND counts AND ingest_ts IS NOT NULL"))
        if done:
            pieces = pieces.unionByName(self._read("open", done[-1:]))
        bursts = session.materialize(join_bursts(pieces))
        # The oldest record still accepted can lie GAP behind the newest, and GAP after the end of a burst.
        grows = F.col("burst_end") >= F.lit(newest).cast("timestamp_ntz") - F.lit(2 * GAP)
        bursts.where(grows).write.mode("overwrite").parquet(self.ledger.path("open", batch_id))
        bursts.where(~grows).write.mode("overwrite").parquet(self.ledger.path("finished", batch_id))
        self.ledger.commit(batch_id, seq=last["seq"] if top["seq"] is None else top["seq"],
                           newest=newest and newest.isoformat())

    def run(self, max_files_per_trigger: int | None = None) -> None:
        (self.log.stream(max_files_per_trigger).writeStream.foreachBatch(self.process)
         .option("checkpointLocation", f"{self.root}/_checkpoint").trigger(availableNow=True).start().awaitTermination())

    def _read(self, name: str, batches: list[int], schema: str = BURSTS) -> DataFrame:
        paths = [self.ledger.path(name, b) for b in batches]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def bursts(self) -> DataFrame:
        """Finished bursts and those that can still grow."""
        done = self.ledger.batches()
        return self._read("finished", done).unionByName(self._read("open", done[-1:]))

    def late_records(self) -> DataFrame:
        """Every accepted record that came too late for its burst, once."""
        return self._read("late", self.ledger.batches(), LATE)
