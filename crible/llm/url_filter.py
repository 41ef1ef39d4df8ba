"""URL filter lists applied as they stood when a page was fetched.

List entries carry dates: a site is blocked one day, cleared on another.  The
entries of a pattern become validity intervals, and every capture is joined as
of its fetch time with the intervals of all patterns that cover its URL: the
host's domains and the path's leading folders.  The longest pattern decides.
Everything here is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crible.operators.broadcast import broadcast_if_small

BLOCK, ALLOW, REMOVE = "block", "allow", "remove"


def normal_url(url: Column) -> Column:
    """Host and path in the form of a pattern: lower-case host, no scheme, user, port, query or end slash."""
    bare = F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://|^//", "")
    bare = F.regexp_replace(F.regexp_extract(bare, r"^[^?#]*", 0), r"^[^/@]*@", "")
    host = F.lower(F.regexp_extract(bare, r"^[^/:]*", 0))
    path = F.regexp_replace(F.regexp_extract(bare, r"/.*$", 0), r"/+$", "")
    return F.concat(F.regexp_replace(host, r"\.+$", ""), path)


def covering_patterns(place: Column) -> Column:
    """All patterns that cover a normal URL: its domains, then its host with each leading folder."""
    parts = F.split(place, "/")
    labels = F.split(parts[0], r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    folders = F.when(F.size(parts) > 1, F.transform(F.sequence(F.lit(2), F.size(parts)),
                                                    lambda i: F.array_join(F.slice(parts, 1, i), "/")))
    return F.array_distinct(F.concat(domains, F.coalesce(folders, F.array().cast("array<string>"))))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``pattern, action, valid_from, valid_to``: each entry holds until the pattern's next one.

    Of several entries for one pattern and time, blocking wins over allowing
    and allowing over removal.  Removals only end what was valid.
    """
    weight = F.when(F.col("action") == BLOCK, 2).when(F.col("action") == ALLOW, 1).otherwise(0)
    dated = (entries.select(normal_url(F.col("pattern")).alias("pattern"), "listed_at", "action")
             .where("pattern != '' and listed_at is not null and action is not null")
             .groupBy("pattern", "listed_at").agg(F.max_by("action", weight).alias("action")))
    following = F.lead("listed_at").over(Window.partitionBy("pattern").orderBy("listed_at"))
    return (dated.select("pattern", "action", F.col("listed_at").alias("valid_from"), following.alias("valid_to"))
            .where(F.col("action").isin(BLOCK, ALLOW)))


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Decide for every capture whether the lists of its day block it.

    ``captures`` has ``page_id, url, fetched_at`` and ``entries`` has ``pattern,
    listed_at, action`` (``block``, ``allow`` or ``remove``).  Returns ``page_id,
    url, fetched_at, pattern, listed_at, blocked`` with one row per capture:
    the deciding entry, if any, and the verdict.  A capture without URL or time
    meets no entry and is not blocked; incomplete entries are passed over;
    repeated captures each get their row; an empty table gives no rows.
    """
    places = captures.select("url", "fetched_at").where("url is not null and fetched_at is not null").distinct()
    asked = places.withColumn("pattern", F.explode(covering_patterns(normal_url(F.col("url")))))
    valid = broadcast_if_small(validity_intervals(entries)).alias("v")
    active = asked.alias("a").join(valid, (F.col("a.pattern") == F.col("v.pattern"))
                                   & (F.col("a.fetched_at") >= F.col("v.valid_from"))
                                   & (F.col("v.valid_to").isNull() | (F.col("a.fetched_at") < F.col("v.valid_to"))))
    decided = (active.groupBy("a.url", "a.fetched_at")
               .agg(F.max(F.struct(F.length("v.pattern").alias("size"), F.col("v.pattern").alias("pattern"),
                                   F.col("v.valid_from").alias("listed_at"), F.col("v.action").alias("action"))).alias("entry"))
               .select(F.col("url").alias("decided_url"), F.col("fetched_at").alias("decided_at"), "entry"))
    rows = captures.select("page_id", "url", "fetched_at")
    return (rows.join(decided, (F.col("url") == F.col("decided_url")) & (F.col("fetched_at") == F.col("decided_at")), "left")
            .select("page_id", "url", "fetched_at", "entry.pattern", "entry.listed_at",
                    F.coalesce(F.col("entry.action") == BLOCK, F.lit(False)).alias("blocked")))
