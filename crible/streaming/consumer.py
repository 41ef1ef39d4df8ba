"""The article consumer as a Structured Streaming query.

The log is read as a stream; each micro-batch goes through ``foreachBatch``:
rejected records are written to the dead-letter output, accepted ones are scored
when they arrive without a score and reduced to those that can decide a merge,
per article the first and the last.  That is all a batch writes.  The table is
the starting table merged with the changes of all committed batches; a merge
goes by log position, so batches may arrive in any order and repeat records.
Now and then the changes are folded into one set.  The commit marker (see
``Ledger``) is written last, so a batch replayed after a failure either finds
its marker and does nothing or rewrites its own outputs.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crible import schemas
from crible.operators import consumer
from crible.operators import table as article_table
from crible.session import passing_tables
from crible.sources import model_store
from crible.sources.log import ArticleLog
from crible.streaming.ledger import Ledger

#: Batches after which their changes are folded into one set.
FOLD_EVERY = 32


class Consumer:
    """Streams ``log`` into changes to a table, rooted at ``root``.

    ``initial`` is the table before the first batch; ``model_path`` a saved
    model (or ``None`` to store records without scoring).  With ``merges`` off
    only dead letters are kept.
    """

    def __init__(self, spark: SparkSession, log: ArticleLog, initial: DataFrame, root: str,
                 model_path: str | None = None, now: dt.datetime | None = None, merges: bool = True):
        self.spark = spark
        self.log = log
        self.initial = initial
        self.root = root.rstrip("/")
        self.ledger = Ledger(spark, self.root)
        self.model_path = model_path
        self.now = now
        self.merges = merges

    # -- state -------------------------------------------------------------
    def changes(self) -> DataFrame | None:
        """Records of all committed batches that can decide a merge."""
        paths = self.ledger.paths_since_fold("changes")
        return self.spark.read.parquet(*paths) if paths else None

    @staticmethod
    def changes_schema() -> T.StructType:
        """The columns of a batch's changes: a record's position and time, and its article."""
        return T.StructType([schemas.MESSAGE_LOG["seq"], schemas.MESSAGE_LOG["ingest_ts"], *schemas.ARTICLE_FIELDS])

    def table(self) -> DataFrame:
        changes = self.changes()
        return self.initial if changes is None else article_table.upsert(self.initial, changes, now=self.now)

    def dead_letters(self) -> DataFrame:
        paths = self.ledger.committed_paths("dead_letters")
        if not paths:
            return self.spark.createDataFrame(
                [], "seq long, ingest_ts timestamp_ntz, msg_key string, value string, reject_reason string")
        return self.spark.read.parquet(*paths).dropDuplicates(["seq"])

    # -- one micro-batch -----------------------------------------------------
    def process(self, batch: DataFrame, batch_id: int) -> None:
        if not self.ledger.is_committed(batch_id):
            with passing_tables(self.spark):
                self._take_in(batch, batch_id)

    def _take_in(self, batch: DataFrame, batch_id: int) -> None:
        decoded = consumer.decode_slice(batch.select(*schemas.MESSAGE_LOG.fieldNames()), dedupe=False)
        # Accepted records live on in their columns; only rejected ones are kept as they were sent.
        decoded = (decoded.withColumn("value", F.when(F.col("reject_reason").isNotNull(), F.col("value")))
                   .drop("is_object", "bad_fields", "present_keys").persist(StorageLevel.MEMORY_AND_DISK))
        consumer.dead_letters(decoded).write.mode("overwrite").parquet(self.ledger.path("dead_letters", batch_id))
        if self.merges:
            terms = meta = None
            if self.model_path:
                terms, meta = model_store.load(self.spark, self.model_path)
            changes = consumer.first_and_last(consumer.scored_records(decoded, terms, meta))
            fold = batch_id % FOLD_EVERY == FOLD_EVERY - 1
            if fold and (earlier := self.changes()) is not None:
                changes = consumer.first_and_last(earlier.unionByName(changes))
            changes.write.mode("overwrite").parquet(self.ledger.path("changes", batch_id))
            self.ledger.commit(batch_id, fold=fold)
        else:
            self.ledger.commit(batch_id)
        decoded.unpersist()

    # -- running ---------------------------------------------------------------
    def run(self, max_files_per_trigger: int | None = None, checkpoint: str | None = None) -> None:
        """Process everything available now, then stop (resumable from the checkpoint)."""
        stream = self.log.stream(max_files_per_trigger)
        query = (stream.writeStream
                 .foreachBatch(self.process)
                 .option("checkpointLocation", checkpoint or f"{self.root}/_checkpoint")
                 .trigger(availableNow=True)
                 .start())
        query.awaitTermination()
