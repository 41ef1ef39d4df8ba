"""Near-duplicate documents: an exact Jaccard join on word shingles.

Two shingle sets that are similar enough differ in few elements.  If the hash
universe is cut into more segments than that, some segments hold the same
elements in both sets (pigeonhole), so documents meet under the hash of a
segment.  How many segments there are follows from the size band of the sets.
For small sets a cost estimate picks between plain segments, subsets of
segments, and one-deletion neighbourhoods, where a segment also meets under
each hash that lacks one of its elements.

More segments are cut than needed, so similar sets must share several keys.
Each set may therefore ignore its most common ones: a passage that many
documents quote does not bring them all together.  Documents that meet form
families, and inside a family similarity is computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from crible.llm.batches import documents, map_batches, steps, texts_of
from crible.llm.components import connected_components
from crible.operators.broadcast import broadcast_if_small
from crible.session import materialize

SHINGLE_WORDS, SIMILAR_PERCENT = 5, 80
#: Smallest sizes of the bands.
BANDS = [5]
while BANDS[-1] < 1 << 40:
    BANDS.append(BANDS[-1] * 3 // 2)
#: From this many documents on, a key counts as common without a further count.
COMMON = 4096
#: Shingles of one family, or of many small ones, that one task compares.
BLOCK_SHINGLES = 2_000_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_ASCII_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def shingles(text: str) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles; a shorter text is one shingle."""
    words = text.encode("utf-8").translate(_ASCII_LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    found = codes[:n].copy()
    for i in range(1, min(SHINGLE_WORDS, len(words))):
        found = (found ^ (found >> np.uint64(31))) * _MIX + codes[i:n + i]
    found = (found ^ (found >> np.uint64(29))) * _MIX
    return np.unique(found ^ (found >> np.uint64(32)))


class Plan(NamedTuple):
    """How sets of one size band are cut: the keys are subsets of ``taken`` of the segments."""

    segments: int
    taken: int
    deletions: bool
    shared: int  # keys that similar sets have in common at least


@lru_cache(maxsize=None)
def plan(band: int) -> Plan:
    """The cheapest cut that brings all similar sets of the band together."""
    smallest, largest = BANDS[band], BANDS[band + 1] - 1
    apart = 2 * largest * (100 - SIMILAR_PERCENT) // (100 + SIMILAR_PERCENT)
    if apart > 5:
        segments = apart + max(2, apart * 3 // 10)
        return Plan(segments, 1, False, segments - apart)
    plans = []
    for segments in range(1, apart + 4):
        for taken in range(1, segments + 1):
            differing = apart * taken // segments  # in the best of the subsets
            if differing > 1:
                continue
            held = smallest * taken / segments
            keys = comb(segments, taken) * (1 + differing * held)
            plans.append((keys * (1 + 1000 * 0.1 ** (held - differing)),
                          Plan(segments, taken, differing == 1,
                               1 if differing else max(1, comb(max(0, segments - apart), taken)))))
    return min(plans)[1]


def bands_of(size: int) -> list[int]:
    """Bands in which a set can meet a similar one that is at least as large."""
    largest = size * 100 // SIMILAR_PERCENT
    first = int(np.searchsorted(BANDS, size, "right")) - 1
    last = int(np.searchsorted(BANDS, largest, "right")) - 1
    return list(range(max(0, first), last + 1))


def keys_of(found: np.ndarray, band: int) -> tuple[np.ndarray, int]:
    """Index keys of a set in a band, and how many of its most common keys it may ignore."""
    cut = plan(band)
    mixed = found * (_MIX + np.uint64(2 * band))
    mixed ^= mixed >> np.uint64(32)
    segment = ((found >> np.uint64(32)) * np.uint64(cut.segments) >> np.uint64(32)).astype(np.int64)
    if cut.taken == 1 and not cut.deletions:
        starts = np.flatnonzero(np.diff(segment, prepend=-1))
        used, sums = segment[starts], np.add.reduceat(mixed, starts)
        empty = cut.segments - len(used)
        if empty >= cut.shared:
            full = np.zeros(cut.segments, np.uint64)
            full[used] = sums
            used, sums = np.arange(cut.segments), full
    else:
        rows = []
        for subset in combinations(range(cut.segments), cut.taken):
            held = mixed[np.isin(segment, subset)]
            label, total = sum(1 << s for s in subset), held.sum(dtype=np.uint64)
            rows.append((label, total, len(held) == 0))
            if cut.deletions:
                rows += [(label, h, False) for h in total - held]
        empty = sum(e for *_, e in rows)
        rows = [r for r in rows if empty >= cut.shared or not r[2]]
        used, sums = np.array([r[0] for r in rows], np.int64), np.array([r[1] for r in rows], np.uint64)
    out = (sums ^ (used.astype(np.uint64) + np.uint64(band << 48)) * _MIX) * (_MIX << np.uint64(1) | np.uint64(1))
    return out ^ (out >> np.uint64(31)), max(0, cut.shared - 1 - empty)


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, high, low``: size and 128-bit digest of each document's set."""
    def start():
        def work(batch: pa.RecordBatch):
            found = [shingles(t) for t in texts_of(batch)]
            digests = np.frombuffer(b"".join(xxh3_128_digest(f.tobytes()) for f in found), np.int64).reshape(-1, 2)
            return [batch.column("doc_id"), pa.array([len(f) for f in found], pa.int64()), digests[:, 0], digests[:, 1]]
        return work

    return map_batches(documents(docs), "doc_id long, n_shingles long, high long, low long", start)


def index_keys(docs: DataFrame) -> DataFrame:
    """``key, set, band, ignore``: all index keys of every set; a task gives copies only once."""
    def start():
        seen: set[bytes] = set()

        def work(batch: pa.RecordBatch):
            columns = [[], [], [], []]
            for text in texts_of(batch):
                found = shingles(text)
                digest = xxh3_128_digest(found.tobytes())
                if digest in seen or not len(found):
                    continue
                seen.add(digest)
                own = np.frombuffer(digest, np.int64)[1]
                for band in bands_of(len(found)):
                    made, ignore = keys_of(found, band)
                    for column, value in zip(columns, (made.view(np.int64), own, band, ignore)):
                        column.append(np.broadcast_to(value, len(made)))
            return [np.concatenate(c).astype(kind) if c else np.zeros(0, kind)
                    for c, kind in zip(columns, (np.int64, np.int64, np.int32, np.int32))]
        return work

    return map_batches(docs.select("text"), "key long, set long, band int, ignore int", start)


def shared_keys(keys: DataFrame) -> DataFrame:
    """The rows whose key several sets have, with ``common``, the number of those sets up to a limit."""
    names = ["key", "set", "band", "ignore", "common"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last key of a batch may go on in the next; its rows wait, unless it is known to be common.
        held, sent = np.zeros((4, 0), np.int64), False
        for batch in batches:
            rows = np.concatenate([held, np.stack([batch.column(n).to_numpy().astype(np.int64) for n in names[:4]])], 1)
            if not rows.shape[1]:
                continue
            fresh = (np.diff(rows[0], prepend=0) != 0) | (np.diff(rows[1], prepend=0) != 0)
            fresh[0] = True
            rows = rows[:, fresh]
            starts = np.flatnonzero(np.concatenate([[True], rows[0, 1:] != rows[0, :-1]]))
            sizes = np.diff(np.append(starts, rows.shape[1]))
            counts = sizes.copy()
            if sent:
                counts[0] = COMMON
            counts = np.repeat(np.minimum(counts, COMMON), sizes)
            first, last = int(sent), starts[-1]
            sent = bool(counts[-1] == COMMON)
            end = rows.shape[1] if sent else last
            yield _shared(rows[:, first:end], counts[first:end], names)
            held = rows[:, -1:] if sent else rows[:, last:]
        if held.shape[1] and not sent:
            yield _shared(held, np.full(held.shape[1], held.shape[1]), names)

    return (keys.repartition("key").sortWithinPartitions("key", "set")
            .mapInArrow(run, "key long, set long, band int, ignore int, common int"))


def _shared(rows: np.ndarray, counts: np.ndarray, names: list[str]) -> pa.RecordBatch:
    chosen = counts > 1
    columns = [*rows[:, chosen], counts[chosen]]
    kinds = (np.int64, np.int64, np.int32, np.int32, np.int32)
    return pa.RecordBatch.from_arrays([pa.array(c.astype(k)) for c, k in zip(columns, kinds)], names)


def families(docs: DataFrame) -> DataFrame:
    """``node, component`` over set digests: sets in different components cannot be similar."""
    shared = shared_keys(index_keys(docs))
    rank = F.row_number().over(Window.partitionBy("set", "band").orderBy(F.desc("common"), "key"))
    used = materialize(shared.withColumn("rank", rank).where("rank > ignore").select("key", "set"))
    first = used.groupBy("key").agg(F.min("set").alias("first"), F.max("set").alias("last")).where("first != last")
    return connected_components(used.join(first.select("key", "first"), "key")
                                .select(F.col("set").alias("a"), F.col("first").alias("b")).distinct())


def link(sets: list[np.ndarray], hubs: np.ndarray | None = None) -> np.ndarray:
    """Component of each set under the links among ``sets``, as the index of a member.

    A set that serves as hub is compared with all others through an inverted
    index.  Once all sets outside the largest component have been hubs, no pair
    from two components is left uncompared.  With ``hubs`` only those serve.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, owner = (joined := np.concatenate(sets))[order := np.argsort(joined, kind="stable")], owner[order]
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    tokens, ends = values[starts], np.append(starts[1:], len(values))
    label = np.arange(len(sets))
    waiting = np.ones(len(sets), bool) if hubs is None else hubs.copy()
    while True:
        members = np.bincount(label, minlength=len(sets))
        left = np.flatnonzero(waiting & (label != members.argmax()) if hubs is None else waiting)
        if not len(left):
            return label
        hub = left[0]
        waiting[hub] = False
        at = np.searchsorted(tokens, sets[hub])
        both = np.bincount(np.concatenate([owner[a:b] for a, b in zip(starts[at], ends[at])]), minlength=len(sets))
        near = np.unique(label[100 * both >= SIMILAR_PERCENT * (sizes + sizes[hub] - both)])
        if len(near) > 1:
            label[np.isin(label, near)] = near[0]


def _links(texts: DataFrame) -> DataFrame:
    """``a, b``: links that join each component inside a block of ``block, family, node, text, hub``."""
    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("family", "ascending"), ("node", "ascending")])
        family, node = table.column("family").to_numpy(), table.column("node").to_numpy()
        hub, texts = table.column("hub").to_numpy(), table.column("text").to_pylist()
        starts = np.flatnonzero(np.concatenate([[True], family[1:] != family[:-1]]))
        a, b = [], []
        for begin, end in zip(starts, np.append(starts[1:], len(family))):
            if end - begin > 1:
                label = link([shingles(t) for t in texts[begin:end]], None if hub[begin:end].all() else hub[begin:end])
                a.append(node[begin:end])
                b.append(node[begin:end][label])
        return pa.table({"a": np.concatenate(a) if a else np.zeros(0, np.int64),
                         "b": np.concatenate(b) if b else np.zeros(0, np.int64)})

    return texts.groupBy("block").applyInArrow(compare, "a long, b long").where("a != b").distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of 0.8 or more.

    Returns ``doc_id, n_shingles, component_id`` with one row per input row;
    ``component_id`` is the smallest id that links lead to, the document's own
    without any.  Words are parted by ASCII white space and compared without
    regard to the case of A-Z.  A NULL or empty text has no shingle and links
    with nothing.  Copies link, whatever their number.  Rows that share an id
    count as one document; without an id a row has no component.  An empty
    table gives no rows.
    """
    sets = materialize(shingle_sets(docs))
    classes = materialize(sets.where("n_shingles > 0 and doc_id is not null").groupBy("high", "low")
                          .agg(F.min("doc_id").alias("node"), F.max("n_shingles").alias("size")))
    members = materialize(classes.join(families(docs).select(F.col("node").alias("low"), F.col("component").alias("family")),
                                       "low").select("node", "size", "family"))
    shares = members.groupBy("family").agg(
        F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("blocks"), F.min("node").alias("chief"))
    total = members.agg(F.sum("size")).first()[0] or 0
    bins = -(-total // BLOCK_SHINGLES) + 1
    placed = materialize(members.join(shares, "family").withColumn("part", F.pmod(F.xxhash64("node"), "blocks")))
    texts = documents(docs).withColumnRenamed("doc_id", "node").where("node is not null")

    def with_texts(rows: DataFrame) -> DataFrame:
        return texts.join(broadcast_if_small(rows), "node")

    # Small families share a block; a large one has several, and its first document is in each.
    alone = F.when(F.col("blocks") == 1, F.array(F.pmod(F.xxhash64("family"), F.lit(bins)))).otherwise(
        F.transform(F.when(F.col("node") == F.col("chief"), F.sequence(F.lit(0), F.col("blocks") - 1))
                    .otherwise(F.array("part")), lambda part: F.xxhash64("family", part)))
    links = materialize(_links(with_texts(placed.select("node", "family", F.explode(alone).alias("block"),
                                                        F.lit(True).alias("hub")))))
    if not placed.where("blocks > 1").isEmpty():
        links = links.union(_links(with_texts(_across_blocks(placed, links))))
    reached = connected_components(links.union(members.select("node", "node")))
    named = classes.join(reached, "node", "left").select("high", "low", F.coalesce("component", "node").alias("component_id"))
    same = named.select(F.col("high").alias("h"), F.col("low").alias("l"), "component_id")
    return (sets.join(same, (sets["high"] == same["h"]) & (sets["low"] == same["l"]) & sets["doc_id"].isNotNull()
                      & (sets["n_shingles"] > 0), "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def _across_blocks(placed: DataFrame, links: DataFrame) -> DataFrame:
    """Rows that compare, in families of several blocks, what the first pass left outside the main group with all."""
    large = placed.where("blocks > 1")
    labels = (large.join(connected_components(links), "node", "left")
              .select("node", "size", "family", "blocks", "part", F.coalesce("component", "node").alias("component")))
    counts = labels.groupBy("family", "component").agg(F.count("*").alias("n"))
    main = counts.groupBy("family").agg(F.max_by("component", F.struct("n", "component")).alias("main"))
    labels = materialize(labels.join(main, "family").withColumn("outside", F.col("component") != F.col("main")))
    outside = labels.where("outside")
    rounds = outside.groupBy("family").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("rounds"))
    every = labels.join(rounds, "family")
    compared = every.select("node", "family", F.explode(F.sequence(F.lit(0), F.col("rounds") - 1)).alias("round"), "part",
                            F.lit(False).alias("hub"))
    asking = every.where("outside").select("node", "family", F.pmod(F.xxhash64("node"), "rounds").alias("round"),
                                           F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("part"),
                                           F.lit(True).alias("hub"))
    return (compared.union(asking).groupBy("node", "family", F.xxhash64("family", "round", "part").alias("block"))
            .agg(F.max("hub").alias("hub")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs``, all columns, for each group of near duplicates: the one with the smallest id.

    Every text counts by itself here, whether its row has an id of its own,
    shares one or has none; rows without id stay only where no row with an id
    is similar.  Rows that repeat an id and its text become one.  Rows with
    neither id nor words cannot be told apart, and all stay.
    """
    row_key = F.xxhash64("doc_id", "text").alias("row_key")
    groups = near_duplicates(docs.select(row_key.alias("doc_id"), "text")).withColumnRenamed("doc_id", "row_key")
    rows = materialize(groups.groupBy("row_key", "component_id").agg(F.count("*").alias("n"), F.max("n_shingles").alias("size"))
                       .join(docs.select(row_key, docs["doc_id"].alias("id")).distinct(), "row_key"))
    kept = (rows.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", "row_key")).alias("kept"))
            .select("component_id", F.col("kept.row_key").alias("kept")))
    surplus = F.col("row_key") != F.col("kept")
    repeated = (F.col("n") > 1) & (F.col("id").isNotNull() | (F.col("size") > 0))
    changed = materialize(rows.join(kept, "component_id").where(surplus | repeated).select("row_key", surplus.alias("surplus")))
    # Whole rows travel as one column, so that no column of theirs can clash.
    whole = docs.select(row_key, F.struct("*").alias("document"))
    single = whole.join(broadcast_if_small(changed), "row_key", "left_anti")
    reduced = (whole.join(broadcast_if_small(changed.where("not surplus")), "row_key", "left_semi")
               .groupBy("row_key").agg(F.first("document").alias("document")))
    return single.union(reduced).select("document.*")
