"""Keyed merges into the stored article table.

The upsert rule per article uid: the first record (lowest log position)
fixes the content, the last record fixes verdict and score, and audit
timestamps follow the records' processing times.  A stored row keeps its id
and content.  Records without a uid never conflict: each one inserts its own
row (see ``_loose_key``).

All merges are set-based.  Records are reduced to one row per uid with
``min_by``/``max_by`` (partial aggregation absorbs a hot uid on the map side),
then joined to the table with a full outer join on the uid, so each side has
at most one row per key and no join key is skewed.  New ids are
``base + seq + 1`` where ``base`` is the table's largest id before the merge:
unique, above every stored id and increasing with first arrival, with gaps,
and computed without a global window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crible import schemas

CONTENT = ["title", "summary", "source", "publication_date", "event_date"]
VERDICT = ["verification_status", "confidence_score"]
#: What ``reduce_records`` returns.
REDUCED = T.StructType([
    T.StructField("news_uid", T.StringType()), T.StructField("_loose", T.LongType()),
    *(T.StructField(name, T.StructType([T.StructField("seq", T.LongType()), T.StructField(time, T.TimestampNTZType()),
                                        *(schemas.NEWS[c] for c in columns)]))
      for name, time, columns in (("_first", "_first_ts", CONTENT), ("_last", "_ts", VERDICT)))])


def empty_table(spark) -> DataFrame:
    """A table that does not exist yet reads as an empty table with the 12 columns."""
    return spark.createDataFrame([], schemas.NEWS)


def id_base(table: DataFrame) -> DataFrame:
    """One row, column ``_base``: the largest stored id, or 0 for an empty table."""
    return table.agg(F.coalesce(F.max("id"), F.lit(0)).cast("long").alias("_base"))


def _loose_key() -> Column:
    """Second grouping key: NULL for records with a uid, the seq for those without.

    Grouping on ``(news_uid, _loose)`` puts all records of a uid together and
    gives every uid-less record (with its exact copies) a group of its own,
    so one aggregation serves both kinds and the log is read once.  A NULL
    uid never matches a stored row in the equi-joins that follow.
    """
    return F.when(F.col("news_uid").isNull(), F.col("seq")).alias("_loose")


def _new_keys(groups: DataFrame, stored: DataFrame) -> DataFrame:
    """Groups whose uid is not stored; uid-less groups skip the anti join (NULL-key skew)."""
    keyed = groups.filter(F.col("news_uid").isNotNull()).join(stored, "news_uid", "left_anti")
    return keyed.unionByName(groups.filter(F.col("news_uid").isNull()))


def _processing_time(now: dt.datetime | None) -> Column:
    return F.col("ingest_ts") if now is None else F.lit(now).cast("timestamp_ntz")


def new_ids(table: DataFrame, records: DataFrame, base: DataFrame | None = None) -> DataFrame:
    """Ids for rows new to the table: ``first_seq, news_uid, id``.

    ``records`` are accepted records (``seq, news_uid, ...``), one per seq.
    """
    base = id_base(table) if base is None else base
    stored = table.filter(F.col("news_uid").isNotNull()).select("news_uid")
    firsts = records.groupBy("news_uid", _loose_key()).agg(F.min("seq").alias("first_seq"))
    rows = _new_keys(firsts, stored).select("first_seq", "news_uid")
    return (rows.crossJoin(F.broadcast(base))
            .select("first_seq", "news_uid", (F.col("_base") + F.col("first_seq") + 1).alias("id")))


def upsert(table: DataFrame, records: DataFrame, now: dt.datetime | None = None,
           base: DataFrame | None = None, first_seen_col: str | None = None) -> DataFrame:
    """Merge accepted records into ``table`` and return the whole resulting table.

    ``records``: ``seq, ingest_ts`` and the eight article columns (verdict
    and score already final); exact copies of a record may repeat.  ``now`` replaces every
    record's processing time when given.  ``base`` (one row, ``_base``)
    overrides the id base, so that successive batches number new rows as one
    merge of everything would.  ``first_seen_col`` names a record column that
    gives a new row's ``first_seen`` instead of its processing time.
    """
    return merge_reduced(table, reduce_records(records, now, first_seen_col), base)


def reduce_records(records: DataFrame, now: dt.datetime | None = None, first_seen_col: str | None = None,
                   by: tuple[str, ...] = ()) -> DataFrame:
    """``news_uid, _loose, *by, _first, _last``: the first and the last record of each uid (and of each ``by``)."""
    recs = records.withColumn("_ts", _processing_time(now))
    recs = recs.withColumn("_first_ts", F.col(first_seen_col) if first_seen_col else F.col("_ts"))
    return recs.groupBy("news_uid", _loose_key(), *by).agg(
        F.min_by(F.struct("seq", "_first_ts", *CONTENT), "seq").alias("_first"),
        F.max_by(F.struct("seq", "_ts", *VERDICT), "seq").alias("_last"))


def carry_forward(reduced: DataFrame, by: str) -> DataFrame:
    """What a merge of each uid's batches one after another holds once each of them is merged.

    ``reduced`` has one row per uid and batch (column ``by``).  A later batch keeps the
    first record that earlier ones brought and replaces the last one.  Records without a
    uid meet no other, so they stay as they are.
    """
    so_far = Window.partitionBy("news_uid").orderBy(by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    keyed = reduced.where("news_uid IS NOT NULL").withColumn("_first", F.min_by("_first", "_first.seq").over(so_far))
    return (keyed.withColumn("_last", F.max_by("_last", "_last.seq").over(so_far))
            .unionByName(reduced.where("news_uid IS NULL")))


def merge_reduced(table: DataFrame, reduced: DataFrame, base: DataFrame | None = None) -> DataFrame:
    """The whole table after a merge of what ``reduce_records`` left of the records."""
    base = id_base(table) if base is None else base
    agg = reduced.select("news_uid", "_first", "_last")
    stored_keyed = table.filter(F.col("news_uid").isNotNull()).withColumn("_stored", F.lit(True))
    stored_loose = table.filter(F.col("news_uid").isNull())

    # Uid-less groups bypass the join: NULL keys would all land in one
    # partition of the join.  Both branches reuse the same aggregation exchange.
    keyed_agg = agg.filter(F.col("news_uid").isNotNull())
    loose_agg = (agg.filter(F.col("news_uid").isNull())
                 .select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in stored_keyed.schema.fields
                           if f.name != "news_uid"], "news_uid", "_first", "_last"))
    joined = (stored_keyed.join(keyed_agg, "news_uid", "full_outer")
              .unionByName(loose_agg)
              .crossJoin(F.broadcast(base)))
    is_stored = F.col("_stored").isNotNull()
    has_records = F.col("_last").isNotNull()

    def pick(col: str) -> Column:
        return F.when(is_stored, F.col(col)).otherwise(F.col(f"_first.{col}")).alias(col)

    def verdict(col: str) -> Column:
        return F.when(has_records, F.col(f"_last.{col}")).otherwise(F.col(col)).alias(col)

    merged = joined.select(
        F.when(is_stored, F.col("id")).otherwise(F.col("_base") + F.col("_first.seq") + 1).alias("id"),
        "news_uid",
        *[pick(c) for c in CONTENT],
        *[verdict(c) for c in VERDICT],
        F.when(is_stored, F.col("first_seen")).otherwise(F.col("_first._first_ts")).alias("first_seen"),
        F.when(has_records, F.col("_last._ts")).otherwise(F.col("last_seen")).alias("last_seen"),
        F.when(has_records, F.col("_last._ts")).otherwise(F.col("processing_date")).alias("processing_date"),
    )
    return (merged.unionByName(stored_loose.select(*schemas.NEWS_COLUMNS))
            .select(*schemas.NEWS_COLUMNS))


def insert_new(table: DataFrame, records: DataFrame, base: DataFrame | None = None) -> DataFrame:
    """Insert rows for uids not stored yet (and every NULL-uid record); keep stored rows."""
    base = id_base(table) if base is None else base
    stored = table.filter(F.col("news_uid").isNotNull()).select("news_uid")
    firsts = _new_keys(records.groupBy("news_uid", _loose_key())
                       .agg(F.min_by(F.struct("seq", "ingest_ts", *CONTENT, *VERDICT), "seq").alias("r")),
                       stored).select("news_uid", "r.*")
    new_rows = (firsts.crossJoin(F.broadcast(base))
                .select((F.col("_base") + F.col("seq") + 1).alias("id"), "news_uid", *CONTENT, *VERDICT,
                        F.col("ingest_ts").alias("first_seen"), F.col("ingest_ts").alias("last_seen"),
                        F.lit(None).cast("timestamp_ntz").alias("processing_date")))
    return table.select(*schemas.NEWS_COLUMNS).unionByName(new_rows)


def changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """What turns the table ``old`` into ``new``: one row per id that differs.

    ``change`` is ``insert``, ``delete`` or ``update``, ``changed_columns`` names an
    update's columns that differ, and the table's columns hold the new values (of a
    deleted row, the old ones).  NULL equals NULL only.
    """
    others = [c for c in schemas.NEWS_COLUMNS if c != "id"]
    sides = [df.select("id", F.struct(*others).alias(name)) for df, name in ((old, "old"), (new, "new"))]
    both = sides[0].join(sides[1], "id", "full_outer")
    differing = F.array_compact(F.array(*(F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c))
                                          for c in sorted(others))))
    change = (F.when(F.col("old").isNull(), F.lit("insert")).when(F.col("new").isNull(), F.lit("delete"))
              .when(F.size(differing) > 0, F.lit("update")))
    none = F.array().cast("array<string>")
    return (both.select(change.alias("change"), differing.alias("changed_columns"), "id", F.coalesce("new", "old").alias("row"))
            .where("change IS NOT NULL")
            .select("change", F.when(F.col("change") == "update", F.col("changed_columns")).otherwise(none).alias("changed_columns"),
                    "id", *(F.col(f"row.{c}").alias(c) for c in others)))


def apply_changes(old: DataFrame, changed: DataFrame) -> DataFrame:
    """The table that ``changes`` compared with ``old``."""
    return (old.join(changed.select("id"), "id", "left_anti").select(*schemas.NEWS_COLUMNS)
            .unionByName(changed.where("change != 'delete'").select(*schemas.NEWS_COLUMNS)))


# A fixed sample article that operators insert to check a fresh table.
SAMPLE_ARTICLE = {
    "news_uid": "sample-0001",
    "title": "Un atelier de réparation ouvre à Lomisel",
    "summary": "Ouverture prévue au printemps.",
    "source": "Registre Public",
    "publication_date": dt.datetime(2024, 7, 1),
    "event_date": dt.datetime(2024, 7, 1),
    "verification_status": "verified",
    "confidence_score": 0.98,
}
SAMPLE_SEEN = dt.datetime(2024, 7, 1)


def insert_if_absent(table: DataFrame, row: dict, seen: dt.datetime) -> DataFrame:
    """Insert ``row`` unless its uid is stored; running it again changes nothing."""
    spark = table.sparkSession
    one = spark.createDataFrame([tuple(row[c] for c in schemas.ARTICLE_COLUMNS)],
                                T.StructType(schemas.ARTICLE_FIELDS))
    stored = table.filter(F.col("news_uid").isNotNull()).select("news_uid")
    new_row = (one.join(stored, "news_uid", "left_anti").crossJoin(F.broadcast(id_base(table)))
               .select((F.col("_base") + 1).alias("id"), *schemas.ARTICLE_COLUMNS,
                       F.lit(seen).cast("timestamp_ntz").alias("first_seen"),
                       F.lit(seen).cast("timestamp_ntz").alias("last_seen"),
                       F.lit(None).cast("timestamp_ntz").alias("processing_date")))
    return table.select(*schemas.NEWS_COLUMNS).unionByName(new_row)
