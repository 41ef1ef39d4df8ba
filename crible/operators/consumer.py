"""The consumer step shared by the streaming, replay and batched merges.

Given a slice of the log and the current table: decode and validate every
record, send rejected ones to the dead-letter output, score accepted records
that arrive without a score, and upsert them.  A merge depends on the log
positions of its records only, neither on the order in which slices arrive nor
on copies, so slices can be reduced on their own and merged together later.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crible.operators import messages, scoring, table
from crible.session import materialize

RECORD_COLUMNS = ["seq", "ingest_ts", "news_uid", "title", "summary", "source",
                  "publication_date", "event_date", "verification_status", "confidence_score"]


def decode_slice(log_slice: DataFrame, dedupe: bool = True) -> DataFrame:
    """Decoded records of a log slice.

    With ``dedupe=False`` exact copies of a record (same seq) are kept.  The
    merge tolerates them: per uid, copies carry the same seq and so the same
    first and last record, and uid-less records and dead letters are
    deduplicated on their own, much smaller, subsets.  That saves shuffling
    the whole log by seq before it is shuffled by uid.
    """
    return messages.decode(log_slice.dropDuplicates(["seq"]) if dedupe else log_slice)


def scored_records(decoded: DataFrame, terms: DataFrame | None, meta: DataFrame | None,
                   extra: tuple[str, ...] = ("msg_key", "cycle")) -> DataFrame:
    """Accepted records with their final verdict and score (see ``scoring.score_missing``)."""
    acc = messages.accepted(decoded).withColumn(
        "text", scoring.message_text(F.col("title"), F.col("summary"), F.col("summary_present")))
    if terms is None:
        return acc.withColumn("scored", F.lit(False))
    return scoring.score_missing(acc.select(*RECORD_COLUMNS, "text", *(c for c in extra if c in acc.columns)),
                                 terms, meta)


def first_and_last(records: DataFrame) -> DataFrame:
    """The records that decide a merge: per uid the first and the last, and all without uid."""
    key = F.when(F.col("news_uid").isNull(), F.col("seq"))
    record = F.struct(*RECORD_COLUMNS)
    return (records.groupBy("news_uid", key.alias("_loose"))
            .agg(F.min_by(record, "seq").alias("first"), F.max_by(record, "seq").alias("last"))
            .select(F.explode(F.array_distinct(F.array("first", "last"))).alias("r")).select("r.*"))


def dead_letters(decoded: DataFrame) -> DataFrame:
    return (messages.rejected(decoded).select("seq", "ingest_ts", "msg_key", "value", "reject_reason")
            .dropDuplicates(["seq"]))


def merge_with_records(current: DataFrame, decoded: DataFrame, terms: DataFrame | None,
                       meta: DataFrame | None, now: dt.datetime | None = None,
                       base: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The merged table and the final accepted records that went into it.

    The merge reads the records in several branches, so they are written once
    before it.  Callers that also count or audit the records read the same copy
    instead of decoding the log again.
    """
    records = materialize(scored_records(decoded, terms, meta).select(*RECORD_COLUMNS))
    return table.upsert(current, records, now=now, base=base), records


def merge(current: DataFrame, decoded: DataFrame, terms: DataFrame | None, meta: DataFrame | None,
          now: dt.datetime | None = None, base: DataFrame | None = None) -> DataFrame:
    """The table after merging the accepted records of ``decoded`` into ``current``."""
    return merge_with_records(current, decoded, terms, meta, now, base)[0]
