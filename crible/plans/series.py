"""The ingest cycle run once per collector poll, computed in one pass.

Cycle k runs at ``now_k`` (one second after the poll's last response): it
collects responses fetched in ``[now_k - 6h, now_k)``, appends them to the
log, replays the whole log with processing time ``now_k`` and counts rows
processed in the last seven hours.  Because every cycle replays the entire
log, the cycles need not be run one after another:

* a response lies in the windows of consecutive cycles, so it is parsed, and its
  articles are encoded, decoded and scored once for all of them;
* appended records get log positions in (cycle, poll, rank, item) order;
* the log is decoded and scored once; a row touched by cycle k is any uid
  first seen at or before cycle k (plus NULL-uid records up to k), so counts
  are cumulative sums over first appearances;
* stored rows no cycle touches stay counted while ``now_k - 7h`` has not
  passed their processing time.

The final table equals the one left by the last cycle: content from first
records, verdict from last records, ``first_seen`` the time of the cycle that
first saw the uid, ``last_seen`` and ``processing_date`` the last cycle's time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crible import schemas, session, tables
from crible.operators import consumer, feeds, messages, table
from crible.operators.broadcast import broadcast_if_small
from crible.operators.ordering import with_position
from crible.plans import training

CYCLE_HOURS = 6
RECENT_HOURS = 7
POLL = ["source_key", "poll_id"]


def _hours(n: int):
    return F.expr(f"INTERVAL {n} HOURS")


def cycles(snapshots: DataFrame) -> DataFrame:
    """One row per poll: ``cycle`` (1-based, in time order), ``poll_id``, ``now``."""
    per_poll = snapshots.groupBy("poll_id").agg(
        (F.max("fetched_at") + F.expr("INTERVAL 1 SECOND")).alias("now"))
    return with_position(per_poll, ["now", "poll_id"], name="cycle")


def _cycles_until(times: DataFrame, cyc: DataFrame, key: list[str]) -> DataFrame:
    """Add ``until``: the number of cycles with ``now <= t``, for rows ``*key, t`` (``key`` is unique).

    It is the row's global position among cycles and rows ordered by time (cycles
    first on ties) minus its position among rows alone, so no pairs of rows and
    cycles are formed.
    """
    points = (cyc.select(F.col("now").alias("t"), F.lit(0).alias("kind"))
              .unionByName(times.select("t", F.lit(1).alias("kind"), *key), allowMissingColumns=True))
    overall = with_position(points, ["t", "kind", *key], name="_all").filter(F.col("kind") == 1).select(*key, "_all")
    among_rows = with_position(times, ["t", *key], name="_rows")
    return among_rows.join(overall, key).withColumn("until", F.col("_all") - F.col("_rows")).drop("_all", "_rows", "t")


def choices(responses: DataFrame, cyc: DataFrame) -> DataFrame:
    """``begin, end, poll_id, source_key, snapshot_id, n``: the cycles in which a poll yields a response's ``n`` items.

    A cycle sees the responses with ``now - 6h <= fetched_at < now``, so each response
    is seen by consecutive cycles.  Between the cycles where one of a poll's responses
    comes or goes the choice among its URLs stays the same and is made once.
    """
    slim = (responses.filter(F.col("reason").isNull() & (F.size("items") > 0))
            .select("snapshot_id", *POLL, "url_rank", "fetched_at", "reason",
                    F.sequence(F.lit(1), F.size("items")).alias("items")))
    ends = slim.select("snapshot_id", F.explode(F.array(F.lit(0), F.lit(CYCLE_HOURS))).alias("h"), "fetched_at").select(
        "snapshot_id", "h", (F.col("fetched_at") + F.make_interval(hours="h")).alias("t"))
    seen = _cycles_until(ends, cyc, ["snapshot_id", "h"]).groupBy("snapshot_id").agg(
        (F.min("until") + 1).alias("first"), F.max("until").alias("last"))
    slim = session.materialize(slim.join(seen.filter("first <= last"), "snapshot_id"))
    starts = slim.select(*POLL, F.explode(F.array("first", F.col("last") + 1)).alias("begin")).distinct()
    following = F.lead("begin").over(Window.partitionBy(*POLL).orderBy("begin"))
    stretches = starts.withColumn("end", following - 1)
    keyed = slim.join(stretches, POLL).filter("begin BETWEEN first AND last")
    chosen = feeds.fallback_choice(keyed.withColumn("poll_id", F.struct("begin", "end", "poll_id")))
    return chosen.select("poll_id.*", "source_key", "snapshot_id", F.col("items_count").alias("n"))


def _still_recent(rows: DataFrame, cyc: DataFrame) -> DataFrame:
    """Per cycle, the change in stored rows still counted as recent (a difference array).

    ``rows``: ``id, c, t`` where ``t`` is processing time + 7 h and ``c`` the
    first cycle touching the row.  A row counts for cycles ``k < c`` with
    ``now_k <= t``; as ``now`` grows with ``k`` those are cycles 1..K with
    ``K = min(c - 1, #cycles with now <= t)``.
    """
    k = _cycles_until(rows, cyc, ["id"]).select(F.least(F.col("c") - 1, F.col("until")).alias("k"))
    return _changes(k.filter(F.col("k") >= 1).select(F.lit(1).alias("begin"), F.col("k").alias("end"), F.lit(1).alias("n")),
                    recent="n")


def _changes(stretches: DataFrame, **counts: str) -> DataFrame:
    """Per cycle, how much the sums of ``counts`` over all stretches ``begin..end`` change."""
    edges = F.array(F.struct(F.col("begin").cast("long").alias("cycle"), F.lit(1).alias("sign")),
                    F.struct((F.col("end") + 1).cast("long").alias("cycle"), F.lit(-1).alias("sign")))
    return (stretches.withColumn("_e", F.explode(edges)).groupBy("_e.cycle")
            .agg(*(F.sum(F.col(c) * F.col("_e.sign")).alias(name) for name, c in counts.items())))


def _positions(chosen: DataFrame, srcs: DataFrame, produced: DataFrame) -> DataFrame:
    """Per response, its first and last cycle and how many appended records come before its own there.

    Records are appended in (cycle, poll, rank, item) order.  Pairs of responses and
    cycles hold a few numbers each and no items.
    """
    ranks = broadcast_if_small(srcs.select("source_key", "source_rank"))
    spans = Window.partitionBy("snapshot_id")
    pairs = (chosen.withColumns({"opens": F.min("begin").over(spans), "closes": F.max("end").over(spans)})
             .join(ranks, "source_key")
             .select("snapshot_id", "poll_id", "source_rank", "n", "opens", "closes",
                     F.explode(F.sequence("begin", "end")).alias("cycle")))
    earlier = (Window.partitionBy("cycle").orderBy("poll_id", "source_rank")
               .rowsBetween(Window.unboundedPreceding, -1))
    placed = (pairs.withColumn("inside", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
              .filter("cycle IN (opens, closes)").join(produced, "cycle"))
    before = F.col("before") + F.col("inside")
    return placed.groupBy("snapshot_id").agg(F.min("cycle").alias("cycle"), F.min("now").alias("first_ts"),
                                             F.min(before).alias("first"), F.max(before).alias("last"))


def poll_cycle_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cycle: ``cycle, poll_id, now, produced, processed, recent_total``."""
    root = session.run_folder(spark, "series")
    snaps = tables.snapshots(spark, tables_dir)
    cyc = session.materialize(cycles(snaps))
    srcs = tables.sources(spark, tables_dir)

    # Responses are parsed and their articles shaped once, however many cycles append them.
    responses = session.materialize(feeds.parsed_snapshots(snaps).select(
        "snapshot_id", *POLL, "url_rank", "fetched_at", "reason", "items"))
    caps = broadcast_if_small(srcs.select("source_key", "max_items"))
    chosen = session.materialize(choices(responses, cyc).join(caps, "source_key").withColumn(
        "n", F.least("n", F.greatest("max_items", F.lit(0)))).drop("max_items"))
    items = (responses.join(chosen.select("snapshot_id").distinct(), "snapshot_id").join(caps, "source_key")
             .select("snapshot_id", *POLL, "fetched_at",
                     F.posexplode(F.slice("items", 1, F.greatest(F.col("max_items"), F.lit(0)))).alias("_p", "_i"))
             .select("snapshot_id", *POLL, "fetched_at", (F.col("_p") + 1).alias("item_pos"),
                     F.col("_i.title").alias("title"), F.col("_i.description").alias("description"),
                     F.col("_i.pub_date").alias("pub_date")))
    encoded = messages.encode(feeds.shape_articles(items, srcs, extra=("snapshot_id",))).select(
        F.lit(None).cast("long").alias("seq"), F.lit(None).cast("timestamp_ntz").alias("ingest_ts"),
        F.col("source_key").alias("msg_key"), "value", "snapshot_id", "item_pos")

    terms, meta = training.stand_in(training.prepare(spark, tables_dir))

    def accepted(log: DataFrame, *extra: str) -> DataFrame:
        records = consumer.scored_records(consumer.decode_slice(log, dedupe=False), terms, meta, extra=extra)
        return session.materialize(records.select(*consumer.RECORD_COLUMNS, *extra))

    log = tables.message_log(spark, tables_dir)
    retained = accepted(log)
    articles = accepted(encoded, "snapshot_id", "item_pos")

    # Counts per cycle.  The windows run over the small table with one row per poll.
    upto = Window.orderBy("cycle").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    valid = articles.groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("valid"))
    appended = _changes(chosen.join(valid, "snapshot_id", "left").na.fill(0, ["valid"]), d_produced="n", d_valid="valid")
    per_cycle = (cyc.join(appended, "cycle", "left").na.fill(0, ["d_produced", "d_valid"])
                 .withColumns({"produced": F.sum("d_produced").over(upto), "valid": F.sum("d_valid").over(upto)}))
    per_cycle = session.materialize(per_cycle.withColumn("before", F.sum("produced").over(upto) - F.col("produced"))
                                    .drop("d_produced", "d_valid"))

    positions = session.materialize(_positions(chosen, srcs, per_cycle.select("cycle", "now", "before")))
    placed = articles.join(positions, "snapshot_id")
    # Appended articles always have a uid; records of the retained log count from the first cycle on.
    first_cycle = session.materialize(
        retained.filter(F.col("news_uid").isNotNull()).select("news_uid", F.lit(0).cast("long").alias("cycle"))
        .unionByName(placed.select("news_uid", "cycle")).groupBy("news_uid").agg(F.min("cycle").alias("c")))
    new_keys = first_cycle.groupBy(F.col("c").alias("cycle")).agg(F.count(F.lit(1)).alias("keys"))

    stored = tables.news(spark, tables_dir)
    untouched = (stored.join(first_cycle, "news_uid", "left")
                 .select("id", F.coalesce(F.col("c"), F.lit(1 << 62)).alias("c"),
                         (F.col("processing_date") + _hours(RECENT_HOURS)).alias("t"))
                 .filter(F.col("t").isNotNull()))
    series = (per_cycle.join(new_keys, "cycle", "left").join(_still_recent(untouched, cyc), "cycle", "left")
              .na.fill(0, ["keys", "recent"]).withColumn("recent", F.sum("recent").over(upto)))
    base_keys = first_cycle.filter(F.col("c") == 0).agg(F.count(F.lit(1)).alias("k0"))
    base = retained.agg(F.count(F.lit(1)).alias("r0"), F.count_if(F.col("news_uid").isNull()).alias("l0"))
    out = (series.crossJoin(base_keys).crossJoin(base)
           .select("cycle", "poll_id", "now", F.col("produced").cast("long").alias("produced"),
                   (F.col("r0") + F.sum("valid").over(upto)).cast("long").alias("processed"),
                   (F.col("k0") + F.col("l0") + F.sum("keys").over(upto) + F.col("recent")).cast("long")
                   .alias("recent_total")))

    first_now, last_now = cyc.agg(F.min("now"), F.max("now")).first()
    if last_now is not None:
        # Records already in the log are first replayed by the first cycle.  Of an article's
        # appended copies the first and the last decide.
        top = log.agg(F.coalesce(F.max("seq"), F.lit(-1)).alias("_top"))
        copies = (placed.crossJoin(F.broadcast(top)).withColumn("_before", F.explode(F.array("first", "last")))
                  .withColumn("seq", F.col("_top") + F.col("_before") + F.col("item_pos")))
        recs = (retained.withColumn("first_ts", F.lit(first_now).cast("timestamp_ntz"))
                .unionByName(copies.select(*consumer.RECORD_COLUMNS, "first_ts")))
        final = table.upsert(stored, recs, now=last_now, first_seen_col="first_ts")
        final.select(*schemas.NEWS_COLUMNS).write.mode("overwrite").parquet(f"{root}/table")
    return out.orderBy("cycle")
