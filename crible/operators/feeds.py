"""Feed shaping: from parsed responses to article rows.

The pipeline per poll and publisher is: parse every response once, pick the
first URL (in fallback order) whose document has at least one item, keep that
document's first ``max_items`` items by position, then shape title, summary,
dates, identity hash and the publisher's prior verdict.

Choosing the URL is an aggregation (``min_by`` over ``(url_rank,
snapshot_id)``) that carries the parsed items along, so documents are parsed
once and the choice needs one shuffle on ``(source_key, poll_id)`` with
map-side partial aggregation.  Items are sliced before they are exploded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crible.functions import dates, text
from crible.operators.broadcast import broadcast_if_small
from crible.operators.ordering import with_position
from crible.sources import rss

DEFAULT_TITLE = "Sans titre"
SUMMARY_MAX_CHARS = 500

FEED_KEY = ["snapshot_id", "source_key", "poll_id", "url_rank"]


def parsed_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per response with ``reason`` and parsed ``items`` (see ``rss``)."""
    return rss.parse_snapshots(snapshots)


def failures(parsed: DataFrame) -> DataFrame:
    """Responses that cannot yield items, with the first reason that applies."""
    return (parsed.filter(F.col("reason").isNotNull())
            .select("snapshot_id", "source_key", "poll_id", "url_rank", "http_status", "reason"))


def explode_items(parsed: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per item of working responses; ``item_pos`` counts from 1."""
    cols = FEED_KEY + (extra or [])
    return (parsed.filter(F.col("reason").isNull())
            .select(*cols, F.posexplode("items").alias("_pos", "_item"))
            .select(*cols, (F.col("_pos") + 1).alias("item_pos"),
                    F.col("_item.title").alias("title"),
                    F.col("_item.description").alias("description"),
                    F.col("_item.pub_date").alias("pub_date")))


def head(items: DataFrame, sources: DataFrame) -> DataFrame:
    """Items whose position is within their publisher's item cap."""
    caps = broadcast_if_small(sources.select("source_key", "max_items"))
    return (items.join(caps, "source_key")
            .filter(F.col("item_pos") <= F.col("max_items"))
            .select(items.columns))


def fallback_choice(parsed: DataFrame) -> DataFrame:
    """Per (source_key, poll_id), the first URL whose document has items.

    The chosen response's items ride along in ``items`` so that callers do not
    parse it again.
    """
    candidates = (parsed.filter(F.col("reason").isNull() & (F.size("items") > 0))
                  .select("source_key", "poll_id", "url_rank", "snapshot_id", "fetched_at", "items"))
    chosen = (candidates.groupBy("source_key", "poll_id")
              .agg(F.min_by(F.struct("url_rank", "snapshot_id", "fetched_at", "items"),
                            F.struct("url_rank", "snapshot_id")).alias("c")))
    return chosen.select("source_key", "poll_id", "c.url_rank", "c.snapshot_id", "c.fetched_at",
                         F.size("c.items").cast("long").alias("items_count"), "c.items")


def item_fields(title, description):
    """Article title and summary from raw item text (see module docs)."""
    title_out = F.coalesce(text.unicode_strip(title), F.lit(DEFAULT_TITLE))
    summary = F.substring(text.unicode_strip(F.coalesce(description, F.lit(""))), 1, SUMMARY_MAX_CHARS)
    return title_out, summary


def item_date(pub_date, fetched_at):
    """Publication time from the RFC 2822 text, or the fetch time when unreadable."""
    return F.coalesce(dates.parse_rfc2822(pub_date), fetched_at)


def shape_articles(items: DataFrame, sources: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Article columns for item rows carrying ``fetched_at``; adds priors and rank, keeps ``extra``."""
    title, summary = item_fields(F.col("title"), F.col("description"))
    pub = item_date(F.col("pub_date"), F.col("fetched_at"))
    priors = broadcast_if_small(sources.select(
        "source_key", "source_rank", F.col("source").alias("_source"),
        F.col("prior_status").alias("_status"), F.col("prior_score").alias("_score")))
    shaped = items.withColumn("title", title).withColumn("summary", summary).withColumn("publication_date", pub)
    return (shaped.join(priors, "source_key")
            .select(*extra, "poll_id", "source_key", "source_rank", "item_pos",
                    text.uid(F.col("source_key"), F.col("title")).alias("news_uid"),
                    "title", "summary", F.col("_source").alias("source"),
                    "publication_date", F.col("publication_date").alias("event_date"),
                    F.col("_status").alias("verification_status"),
                    F.col("_score").alias("confidence_score")))


def collect(parsed: DataFrame, sources: DataFrame) -> DataFrame:
    """Article rows of each poll: first working URL, capped items, shaped fields."""
    caps = broadcast_if_small(sources.select("source_key", "max_items"))
    chosen = fallback_choice(parsed).join(caps, "source_key")
    items = (chosen
             .select("source_key", "poll_id", "fetched_at",
                     F.posexplode(F.slice("items", 1, F.greatest(F.col("max_items"), F.lit(0))))
                     .alias("_pos", "_item"))
             .select("source_key", "poll_id", "fetched_at", (F.col("_pos") + 1).alias("item_pos"),
                     F.col("_item.title").alias("title"),
                     F.col("_item.description").alias("description"),
                     F.col("_item.pub_date").alias("pub_date")))
    return shape_articles(items, sources)


def union_positions(articles: DataFrame) -> DataFrame:
    """Number every article of every poll in (poll_id, source_rank, item_pos) order."""
    slim = articles.select("poll_id", "source_rank", "item_pos", "source_key", "news_uid")
    numbered = with_position(slim, ["poll_id", "source_rank", "item_pos"])
    return numbered.select("position", "poll_id", "source_key", "item_pos", "news_uid")


def health(parsed: DataFrame, choice: DataFrame, articles: DataFrame) -> DataFrame:
    """Per publisher: polls, failures by kind, empty feeds, fallbacks and kept items."""
    per_snapshot = parsed.groupBy("source_key").agg(
        F.countDistinct("poll_id").alias("polls"),
        F.count("*").alias("snapshots"),
        F.sum(F.when(F.col("reason") == rss.NO_RESPONSE, 1).otherwise(0)).alias("no_response"),
        F.sum(F.when(F.col("reason") == rss.HTTP_ERROR, 1).otherwise(0)).alias("http_error"),
        F.sum(F.when(F.col("reason") == rss.MALFORMED, 1).otherwise(0)).alias("malformed"),
        F.sum(F.when(F.col("reason").isNull() & (F.size("items") == 0), 1).otherwise(0)).alias("empty"),
    )
    per_choice = choice.groupBy("source_key").agg(
        F.count("*").alias("chosen_polls"),
        F.sum(F.when(F.col("url_rank") > 1, 1).otherwise(0)).alias("fallback_polls"))
    kept = articles.groupBy("source_key").agg(F.count("*").alias("items_kept"))
    out = per_snapshot.join(per_choice, "source_key", "left").join(kept, "source_key", "left")
    return out.select(
        "source_key", "polls", "snapshots",
        *[F.col(c).cast("long").alias(c) for c in ["no_response", "http_error", "malformed", "empty"]],
        F.coalesce(F.col("fallback_polls"), F.lit(0)).cast("long").alias("fallback_polls"),
        (F.col("polls") - F.coalesce(F.col("chosen_polls"), F.lit(0))).cast("long").alias("failed_polls"),
        F.coalesce(F.col("items_kept"), F.lit(0)).cast("long").alias("items_kept"))
