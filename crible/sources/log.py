"""The article log: an append-only sequence of JSON messages.

Each record has ``seq`` (its position; it orders the log), ``ingest_ts``
(time of appending), ``msg_key`` (the producing publisher) and ``value``
(the JSON text, NULL for a tombstone).  A log is a retained base table plus
segment folders appended by publishers; each append is one Spark write of a
new segment, so a run's records appear together or not at all.  The same
log can be read as a bounded batch (a replay from the start) or as a stream
that resumes after its last committed record.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crible import schemas
from crible.operators.ordering import with_position
from crible.sources import fs

LOG_COLUMNS = schemas.MESSAGE_LOG.fieldNames()


class ArticleLog:
    """A retained log table plus appended segments under ``segments_dir``."""

    def __init__(self, spark: SparkSession, segments_dir: str, retained: str | None = None):
        self.spark = spark
        self.segments_dir = segments_dir.rstrip("/")
        self.retained = retained

    # -- reading ---------------------------------------------------------
    def _segments(self) -> list[str]:
        return [f"{self.segments_dir}/{n}" for n in sorted(fs.list_names(self.spark, self.segments_dir))
                if n.startswith("segment=")]

    def read(self) -> DataFrame:
        """The whole log as a bounded batch, one row per seq."""
        parts = []
        if self.retained:
            parts.append(self.spark.read.schema(schemas.MESSAGE_LOG).parquet(self.retained))
        segs = self._segments()
        if segs:
            parts.append(self.spark.read.schema(schemas.MESSAGE_LOG).parquet(*segs).select(*LOG_COLUMNS))
        if not parts:
            return self.spark.createDataFrame([], schemas.MESSAGE_LOG)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.dropDuplicates(["seq"])

    def stream(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """The log as an unbounded stream from its earliest record."""
        parts = []
        if self.retained:
            parts.append(fs.stream_parquet(self.spark, self.retained, schemas.MESSAGE_LOG, max_files_per_trigger))
        reader = self.spark.readStream.schema(schemas.MESSAGE_LOG)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        parts.append(reader.parquet(f"{self.segments_dir}/*").select(*LOG_COLUMNS))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    # -- appending -------------------------------------------------------
    def append(self, records: DataFrame, order_cols: list[str], ingest_ts: dt.datetime,
               segment: str | None = None) -> str:
        """Append ``records`` (``msg_key, value`` plus ``order_cols``) as one segment.

        New ``seq`` values continue after the largest seq in the log and follow
        ``order_cols``.  Returns the segment path.  Re-running with the same
        ``segment`` name replaces that segment, so a retried append is harmless.
        """
        name = segment or uuid.uuid4().hex[:12]
        path = f"{self.segments_dir}/segment={name}"
        stored = [*([self.retained] if self.retained else []), *(p for p in self._segments() if p != path)]
        seqs = [self.spark.read.schema(schemas.MESSAGE_LOG).parquet(p).select("seq") for p in stored]
        top = (reduce(DataFrame.union, seqs, self.spark.createDataFrame([], "seq long"))
               .agg(F.coalesce(F.max("seq"), F.lit(-1)).alias("_top")))
        numbered = with_position(records, order_cols, name="_pos")
        out = (numbered.crossJoin(F.broadcast(top))
               .withColumn("seq", F.col("_top") + F.col("_pos"))
               .withColumn("ingest_ts", F.lit(ingest_ts).cast("timestamp_ntz"))
               .drop("_top", "_pos"))
        out.write.mode("overwrite").parquet(path)
        return path

    def segment(self, path: str) -> DataFrame:
        return self.spark.read.parquet(path)
