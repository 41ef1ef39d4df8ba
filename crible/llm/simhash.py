"""Near duplicates by SimHash fingerprints that differ in a few bits.

The 64 bits are cut into parts.  If two fingerprints differ in at most R bits, then
for any thresholds that add up to ``R - parts + 1`` some part differs in no more
bits than its threshold (-1: the part is not looked at).  So every fingerprint looks
up the values within the threshold of its own in each part, and whoever is found
is verified.

How many others share a part's value varies a lot, as bits of real texts go
together.  Correlated bits are therefore put into one part, where they do the
least harm, and each fingerprint chooses the thresholds that promise it the fewest
candidates, by dynamic programming over counts of every value of every part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from crible.llm.batches import documents, map_batches, texts_of
from crible.llm.components import connected_components
from crible.operators.broadcast import broadcast_if_small
from crible.session import materialize

SHINGLE_WORDS, SEED, BITS = 3, 42, 64
MAX_BITS_APART = 3
PARTS = 4
#: Highest threshold of a part: it asks for all values within that many bits.
MAX_THRESHOLD = 2
#: What looking up one value costs, in candidates verified.
LOOKUP_COST = 20.0
#: Rows that one task compares, about, and those of one value that it takes in at most.
BLOCK_ROWS, CHUNK_ROWS = 500_000, 50_000
#: Pairs compared in one step, and pairs of one value from which on its dense groups are walked through.
STEP_PAIRS, MANY_PAIRS = 1 << 21, 1 << 14

_MIX = np.uint64(0x9E3779B97F4A7C15)
_ASCII_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: str) -> int:
    """The bits that are set in over half of the hashes of a text's shingles, repeats included."""
    words = text.encode("utf-8").translate(_ASCII_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    taken = min(SHINGLE_WORDS, len(words))
    shingles = map(joined.__getitem__, map(slice, starts.tolist(), (ends[taken - 1:] - 1).tolist()))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 15):
        own = hashes[at:at + (1 << 15), None].view(np.uint8)
        counts += np.unpackbits(own, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, code``: the fingerprint of every document as a signed number."""
    def start():
        return lambda batch: [batch.column("doc_id"), np.array(
            [fingerprint(t) for t in texts_of(batch)], np.uint64).view(np.int64)]

    return map_batches(documents(docs), "doc_id long, code long", start)


# ------------------------------------------------------------------ parts and thresholds

def _bits(codes: np.ndarray) -> np.ndarray:
    return np.unpackbits(codes.astype("<i8")[:, None].view(np.uint8), axis=1, bitorder="little")


def bit_pairs(codes: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many have both of any two bits set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, both = 0, np.zeros((BITS, BITS))
        for batch in batches:
            bits = _bits(batch.column("code").to_numpy()).astype(np.float32)
            total, both = total + len(bits), both + bits.T @ bits
        yield pa.RecordBatch.from_pydict({"pair": np.arange(BITS * BITS + 1), "n": np.append(both.ravel(), total)})

    found = codes.select("code").mapInArrow(run, "pair long, n double").groupBy("pair").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(BITS * BITS + 1)
    for pair, n in found:
        counts[pair] = n
    return int(counts[-1]), counts[:-1].reshape(BITS, BITS)


def grouped_bits(total: int, both: np.ndarray, parts: int = PARTS) -> list[list[int]]:
    """Cut the bits into parts of about one size, each grown around the bits that go together most."""
    share = both / max(total, 1)
    single = np.diag(share)
    spread = np.sqrt(np.outer(single * (1 - single), single * (1 - single)))
    tied = np.abs(share - np.outer(single, single)) / np.where(spread > 0, spread, np.inf)
    tied[np.diag_indices(BITS)] = 0
    left, found = list(range(BITS)), []
    for part in range(parts):
        size = -(-len(left) // (parts - part))
        own = [max(left, key=lambda b: (tied[b][left].max(), -b))]
        left.remove(own[0])
        while len(own) < size:
            own.append(max(left, key=lambda b: (tied[b][own].sum(), -b)))
            left.remove(own[-1])
        found.append(sorted(own))
    return found


def part_values(codes: np.ndarray, parts: list[list[int]]) -> np.ndarray:
    """The value of every part (rows) in every fingerprint (columns)."""
    bits = _bits(codes)
    return np.stack([bits[:, own].astype(np.int64) @ (1 << np.arange(len(own))) for own in parts])


def place_counts(codes: DataFrame, parts: list[list[int]], places: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """How often ``places`` names each value of each part (``[part, value]``) over all fingerprints.

    There are as many numbers as parts have values, whatever the size of the input.
    """
    width = 1 << max(map(len, parts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(parts) * width, np.int64)
        for batch in batches:
            counts += np.bincount(places(batch.column("code").to_numpy()), minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"at": seen, "n": counts[seen]})

    found = codes.select("code").mapInArrow(run, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(parts) * width, np.int64)
    counts[found.column("at").to_numpy()] = found.column("n").to_numpy()
    return counts.reshape(len(parts), width)


def _changes(width: int, bits: int) -> np.ndarray:
    """What to XOR to a part's value to reach all values that differ in exactly ``bits`` bits."""
    return np.array([sum(1 << b for b in chosen) for chosen in combinations(range(width), bits)], np.int64)


def candidate_costs(counts: np.ndarray, parts: list[list[int]]) -> np.ndarray:
    """``[part, threshold + 1, value]``: the candidates that a threshold brings, and what looking them up costs."""
    values = np.arange(counts.shape[1])
    costs = np.zeros((len(parts), MAX_THRESHOLD + 2, counts.shape[1]))
    for part, own in enumerate(parts):
        for threshold in range(MAX_THRESHOLD + 1):
            changes = _changes(len(own), threshold)
            found = sum(counts[part][(values ^ change) % counts.shape[1]] for change in changes)
            costs[part, threshold + 1] = costs[part, threshold] + found + LOOKUP_COST * len(changes)
    return costs


def thresholds(values: np.ndarray, costs: np.ndarray, apart: int = MAX_BITS_APART) -> np.ndarray:
    """The cheapest thresholds of every fingerprint (columns), by part, that add up to ``apart - parts + 1``.

    Counted from -1, they add up to ``apart + 1``; ``best[s]`` is the least cost at
    which the parts so far use up ``s`` of it.
    """
    goal, (parts, n) = apart + 1, values.shape
    best = np.full((goal + 1, n), np.inf)
    best[0] = 0
    chosen = np.zeros((parts, goal + 1, n), np.int8)
    for part in range(parts):
        after = np.full_like(best, np.inf)
        for step in range(min(goal, costs.shape[1] - 1) + 1):
            total = best[:goal + 1 - step] + costs[part, step, values[part]]
            better = total < after[step:]
            after[step:][better] = total[better]
            chosen[part, step:][better] = step
        best = after
    at, columns = np.full(n, goal), np.arange(n)
    out = np.zeros((parts, n), np.int8)
    for part in reversed(range(parts)):
        out[part] = chosen[part, at, columns]
        at -= out[part]
    return out - 1


# ------------------------------------------------------------------ lookup and verification

def _asked(codes: np.ndarray, parts: list[list[int]], costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places that fingerprints look up, and the index of the one that asks."""
    values = part_values(codes, parts)
    places, who = [], []
    for part, allowed in enumerate(thresholds(values, costs)):
        for bits in range(MAX_THRESHOLD + 1):
            asking, changes = np.flatnonzero(allowed >= bits), _changes(len(parts[part]), bits)
            places.append((values[part, asking, None] ^ changes).ravel() + part * costs.shape[2])
            who.append(np.repeat(asking, len(changes)))
    return np.concatenate(places), np.concatenate(who)


def index_rows(codes: DataFrame, parts: list[list[int]]) -> DataFrame:
    """``key, code, asks``: every fingerprint under its own values, and as a question under those it looks up.

    Where very many share a value, its entries and its questions are both dealt to
    chunks, and each chunk of the one meets each of the other under a key of its own.
    """
    width = 1 << max(map(len, parts))
    first = (np.arange(len(parts)) * width)[:, None]

    def own(codes: np.ndarray) -> np.ndarray:
        return (part_values(codes, parts) + first).ravel()

    entries = place_counts(codes, parts, own)
    costs = candidate_costs(entries, parts)
    questions = place_counts(codes, parts, lambda codes: _asked(codes, parts, costs)[0])
    chunks = [np.maximum(1, -(-n.ravel() // CHUNK_ROWS)) for n in (entries, questions)]

    def rows(places: np.ndarray, codes: np.ndarray, asks: bool) -> pa.RecordBatch:
        mine, others = chunks[asks][places], chunks[not asks][places]
        at = np.repeat(np.arange(len(places)), others)
        other = np.arange(len(at)) - np.repeat(np.cumsum(others) - others, others)
        dealt = ((codes.view(np.uint64) * _MIX >> np.uint64(33)).astype(np.int64) % mine)[at]
        tile = other * mine[at] + dealt if asks else dealt * others[at] + other
        return pa.RecordBatch.from_pydict({"key": tile * entries.size + places[at], "code": codes[at],
                                           "asks": np.full(len(at), asks)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch.column("code").to_numpy()
            yield rows(own(codes), np.tile(codes, len(parts)), False)
            places, who = _asked(codes, parts, costs)
            yield rows(places, codes[who], True)

    return codes.select("code").mapInArrow(run, "key long, code long, asks boolean")


def _near(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    return np.bitwise_count(a ^ b) <= MAX_BITS_APART


def joining_links(questions: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Links that connect all questions and entries which any links connect.

    Whoever is reached asks the other side for those that nobody reached before, so a
    dense group costs about its size, not its square.
    """
    sides, found = [entries, questions], []
    while len(sides[1]):
        waiting = [(sides[1][0], 0)]
        sides[1] = sides[1][1:]
        while waiting:
            code, side = waiting.pop()
            near = _near(sides[side], code)
            if near.any():
                reached, sides[side] = sides[side][near], sides[side][~near]
                found.append(np.stack([np.full_like(reached, code), reached]))
                waiting += [(other, 1 - side) for other in reached]
    return np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.uint64)


def compared(rows: pa.Table) -> pa.Table:
    """``a, b``: links between the questions and entries of each key."""
    key, code, asks = (rows.column(c).to_numpy() for c in ("key", "code", "asks"))
    order = np.lexsort((asks, key))
    key, code, asks = key[order], code[order].view(np.uint64), asks[order]
    starts = np.flatnonzero(np.diff(key, prepend=key[0] - 1))
    ends = np.append(starts[1:], len(key))
    middles = ends - np.add.reduceat(asks.astype(np.int64), starts)
    pairs = (middles - starts) * (ends - middles)
    found = [joining_links(code[middle:end], code[start:middle])
             for start, middle, end in zip(*(x[pairs > MANY_PAIRS] for x in (starts, middles, ends)))]

    small = (pairs > 0) & (pairs <= MANY_PAIRS)
    starts, middles, ends, steps = starts[small], middles[small], ends[small], np.cumsum(pairs[small]) // STEP_PAIRS
    for step in np.unique(steps):
        chosen = steps == step
        start, middle, end = starts[chosen], middles[chosen], ends[chosen]
        sizes, questions = middle - start, end - middle
        group = np.repeat(np.arange(len(start)), questions)
        question = np.arange(len(group)) + (middle - np.cumsum(questions) + questions)[group]
        width = sizes[group]
        a = np.repeat(question, width)
        b = np.arange(len(a)) + np.repeat(start[group] - np.cumsum(width) + width, width)
        near = _near(code[a], code[b])
        found.append(np.stack([code[a[near]], code[b[near]]]))
    links = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.uint64)
    links = np.unique(np.sort(links[:, links[0] != links[1]].view(np.int64), axis=0), axis=1)
    return pa.table({"a": links[0], "b": links[1]})


def similar_documents(docs: DataFrame) -> DataFrame:
    """Group documents whose fingerprints differ in three bits or fewer.

    Returns ``doc_id, fingerprint, component_id`` with one row per input row:
    the fingerprint as 16 hexadecimal digits, and the smallest id that links lead to,
    the document's own without any.  Words are parted by ASCII white space and
    compared without regard to the case of A-Z; shingles are of three words, a
    shorter text is one.  A NULL or empty text has the fingerprint zero and links
    like any other.  Copies link, whatever their number.  A row without id has a
    fingerprint but no component, and links nobody; rows that repeat an id each go
    by their own text.  An empty table gives no rows.
    """
    found = materialize(fingerprints(docs))
    classes = materialize(found.where("doc_id is not null").groupBy("code").agg(F.min("doc_id").alias("first")))
    total, both = bit_pairs(classes)
    rows = index_rows(classes, grouped_bits(total, both))
    blocks = classes.sparkSession.sparkContext.defaultParallelism + 2 * PARTS * total // BLOCK_ROWS
    links = (rows.groupBy(F.pmod(F.xxhash64("key"), F.lit(blocks)).alias("block"))
             .applyInArrow(compared, "a long, b long"))
    reached = classes.join(connected_components(links).withColumnRenamed("node", "code"), "code")
    smallest = reached.groupBy("component").agg(F.min("first").alias("component_id"))
    linked = reached.join(broadcast_if_small(smallest), "component").select("code", "component_id")
    named = classes.join(linked, "code", "left").select("code", F.coalesce("component_id", "first").alias("component_id"))
    return found.join(named, "code", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
