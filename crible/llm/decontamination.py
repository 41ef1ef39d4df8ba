"""Benchmark passages in documents, found by edit distance.

The CGK embedding walks over a word sequence and, at each step, writes down the
current word and stays or moves on as a random bit of that word says.  Two
sequences a few edits apart fall back into step, so their edit distance turns
into a Hamming distance.  Sampling a few positions of the embedding therefore
gives equal keys for near passages; several samples, taken from windows all
along each benchmark item, reach the wanted recall.  Keys are taken from walks
of several lengths, and an item uses only those that its words suffice for: what
follows the passage in a document never counts.  Every start in every document
is embedded, and what shares a key with an item is verified by edit distance.

Walks are too coarse for items of a few words.  Those are cut into one piece more
than they may have edits, so that some piece is intact in every passage to be found.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crible.llm.batches import documents, keep_rows, map_batches, texts_of

#: Steps of the random walk, positions per key, and keys per window and length of walk.
STEPS, SAMPLED, REPEATS = 24, 4, 6
#: Words between the windows of an item, and the fewest words that a window has.
STRIDE, WINDOW_WORDS = 4, 8
#: Lengths of walk that keys sample; the shortest cannot leave a window.
LENGTHS = (STEPS, 12, WINDOW_WORDS)
#: Items of up to so many words are found by their pieces.
SHORT_WORDS = 11
#: Fewest words of an item that speak against a document; fewer stand in texts that never saw the benchmark.
TELLING_WORDS = 8
#: Bits of the first look-up table for keys.
TABLE_BITS = 20
#: Items handled in one pass over the documents.
ITEMS_PER_PASS = 20_000

_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
_rng = np.random.default_rng(20)
#: One position from each stretch of the walk: neighbours often hold the same word.
POSITIONS = [positions for steps in LENGTHS for positions in
             (np.arange(SAMPLED) * steps // SAMPLED + _rng.integers(0, steps // SAMPLED, (REPEATS, SAMPLED))).tolist()]
FACTORS = _rng.integers(1, 1 << 63, (len(POSITIONS), SAMPLED), dtype=np.uint64) | np.uint64(1)
#: Walks made at once, few enough to stay in a core's cache.
WALKS = 1 << 14


def word_codes(text: str) -> np.ndarray:
    """64-bit codes of a text's words, whatever their case and punctuation.

    They are Python's own hashes, which agree within a process; Spark gives all
    workers of an application the same hash seed.
    """
    words = text.encode("utf-8").translate(_PLAIN).split()
    return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)


def walk(codes: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
    """The word under each walker, step by step.

    ``codes`` must go on for ``STEPS`` words after the last start.
    """
    at = starts.copy()
    for step in range(STEPS):
        here = codes.take(at)
        yield here
        at += ((here >> np.uint64(step)) & np.uint64(1)).view(np.int64)


def keys(codes: np.ndarray, starts: np.ndarray, samples: list[int]) -> np.ndarray:
    """One row of keys per sample, given as an index of ``POSITIONS``; one column per start of a walk."""
    out = np.zeros((len(samples), len(starts)), np.uint64)
    for begin in range(0, len(starts), WALKS):
        found = out[:, begin:begin + WALKS]
        for step, here in enumerate(walk(codes, starts[begin:begin + WALKS])):
            for row, sample in enumerate(samples):
                if step in POSITIONS[sample]:
                    found[row] += here * FACTORS[sample, POSITIONS[sample].index(step)]
    return out


def edits_inside(item: np.ndarray, codes: np.ndarray) -> tuple[int, int]:
    """Fewest word edits between ``item`` and any stretch of ``codes``, and where the best one ends."""
    masks: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        masks[word] = masks.get(word, 0) | 1 << i
    size = len(item)
    full, last = (1 << size) - 1, 1 << size - 1
    # Bit-parallel columns: where the distance rises or falls from one item word to the next.
    rises, falls, edits = full, 0, size
    best, end = size, 0
    for i, word in enumerate(codes.tolist(), 1):
        same = masks.get(word, 0)
        equal = (((same & rises) + rises) ^ rises) | same
        more, less = falls | ~(equal | rises) & full, rises & equal
        edits += bool(more & last) - bool(less & last)
        more, less, same = more << 1 & full, less << 1 & full, same | falls
        rises, falls = less | ~(same | more) & full, more & same
        if edits < best:
            best, end = edits, i
    return best, end


def run_keys(codes: np.ndarray, words: int) -> np.ndarray:
    """A key for every run of ``words`` words."""
    found = np.zeros(max(0, len(codes) - words + 1), np.uint64)
    for i in range(words):
        found = (found ^ found >> np.uint64(29)) * FACTORS[0, 0] + codes[i:i + len(found)]
    return found * FACTORS[0, 1]


class ItemIndex:
    """Keys of the windows of long benchmark items, and of the pieces of short ones."""

    def __init__(self, items: list[tuple[int, str]], max_edits: float, min_words: int):
        self.max_edits = max_edits
        self.items = [(i, c) for i, c in ((i, word_codes(t)) for i, t in items) if len(c) >= max(1, min_words)]
        #: By length of piece: key to items and where the piece stands in them.
        self.pieces: dict[int, dict[int, list[tuple[int, int]]]] = {}
        for n, (_, c) in enumerate(self.items):
            if len(c) <= SHORT_WORDS:
                cuts = np.linspace(0, len(c), int(max_edits * len(c)) + 2).astype(int).tolist()
                for a, b in zip(cuts, cuts[1:]):
                    self.pieces.setdefault(b - a, {}).setdefault(int(run_keys(c[a:b], b - a)[0]), []).append((n, a))
        starts = [(n, s) for n, (_, c) in enumerate(self.items) if len(c) > SHORT_WORDS
                  for s in range(0, len(c) - WINDOW_WORDS + 1, STRIDE)]
        padded = [np.concatenate([c, np.zeros(STEPS, np.uint64)]) for _, c in self.items]
        begin = np.cumsum([0] + [len(c) for c in padded])
        where = np.array([begin[n] + s for n, s in starts], np.int64)
        if not starts:
            padded, where = [np.zeros(STEPS + 1, np.uint64)], np.zeros(0, np.int64)
        found = keys(np.concatenate(padded), where, list(range(len(POSITIONS))))
        steps = np.stack(list(walk(np.concatenate(padded), where)))
        # A key of one or two different words meets half the corpus; only an item without better ones keeps it.
        # A walk that has left the item reads zeros from then on, and such a key tells nothing.
        different = np.array([[len(set(words)) if words[-1] else 0 for words in steps[positions].T.tolist()]
                              for positions in POSITIONS])
        most = np.zeros(len(self.items), np.int64)
        for column, (item, _) in enumerate(starts):
            most[item] = max(most[item], different[:, column].max())
        windows: list[dict[int, list[tuple[int, int]]]] = [{} for _ in POSITIONS]
        for sample, own in enumerate(windows):
            for key, window, words in zip(found[sample].tolist(), starts, different[sample]):
                if words >= min(3, most[window[0]]):
                    own.setdefault(key, []).append(window)
        self.samples = [sample for sample, own in enumerate(windows) if own]
        self.windows = [windows[sample] for sample in self.samples]
        self.table = np.zeros((len(self.samples), 1 << TABLE_BITS), bool)
        for row, own in enumerate(self.windows):
            self.table[row, [key >> 64 - TABLE_BITS for key in own]] = True

    def matches(self, texts: list[str]) -> list[list[tuple[int, int, int, int]]]:
        """Per text ``(item, first word, end word, edits)`` of every benchmark passage in it."""
        codes = [word_codes(t) for t in texts]
        out: list[list[tuple[int, int, int, int]]] = [[] for _ in texts]
        if not self.items or not sum(map(len, codes)):
            return out
        begin = np.cumsum([0] + [len(c) for c in codes])
        joined = np.concatenate([*codes, np.zeros(STEPS, np.uint64)])
        found = keys(joined, np.arange(begin[-1], dtype=np.int64), self.samples)
        places = set()
        for own, table, row in zip(self.windows, self.table, found):
            near = table[(row >> np.uint64(64 - TABLE_BITS)).astype(np.int64)]
            for at in np.flatnonzero(near).tolist():
                for item, offset in own.get(int(row[at]), ()):
                    places.add((at, item, offset))
        for words, own in self.pieces.items():
            row = run_keys(joined[:begin[-1]], words)
            for at in np.flatnonzero(np.isin(row, np.array(list(own), np.uint64))).tolist():
                places.update((at, item, offset) for item, offset in own[int(row[at])])
        done: dict[tuple[int, int], int] = {}
        tried: dict[tuple[int, int], int] = {}
        for at, item, offset in sorted(places):
            number, wanted = self.items[item]
            doc = int(np.searchsorted(begin, at, "right")) - 1
            if at < done.get((doc, item), 0):
                continue
            slack = int(self.max_edits * len(wanted)) + 1
            if abs(at - offset - tried.get((doc, item), -slack - 1)) <= slack:
                continue  # that stretch was inside the last one
            tried[doc, item] = at - offset
            low = max(int(begin[doc]), at - offset - 2 * slack, done.get((doc, item), 0))
            high = min(int(begin[doc + 1]), at - offset + len(wanted) + 2 * slack)
            edits, end = edits_inside(wanted, joined[low:high])
            if edits <= self.max_edits * len(wanted):
                _, length = edits_inside(wanted[::-1], joined[low:low + end][::-1])
                done[doc, item] = low + end
                out[doc].append((number, low + end - length - int(begin[doc]), low + end - int(begin[doc]), edits))
        return out


@lru_cache(maxsize=2)
def item_index(items: tuple[tuple[int, str], ...], max_edits: float, min_words: int) -> ItemIndex:
    """One index per worker process, since word codes hold within a process only."""
    return ItemIndex(list(items), max_edits, min_words)


def _blocks(items: DataFrame) -> list[tuple[tuple[int, str], ...]]:
    """The items in blocks of bounded size, each for one pass over the documents."""
    known = items.where("item_id is not null and text is not null").select(items["item_id"].cast("long"), "text").distinct()
    blocks = -(-known.count() // ITEMS_PER_PASS)
    return [tuple(sorted(map(tuple, known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).collect())))
            for b in range(blocks)] or [()]


def find_leaks(docs: DataFrame, items: DataFrame, max_edits: float = 0.2, min_words: int = 1) -> DataFrame:
    """Benchmark passages in every whole text.

    Returns ``doc_id, item_id, first_word, end_word, edits``: one row per
    passage within ``max_edits`` word edits per word of the item.  Words are
    runs of letters and digits, in any case.  Passages of items of up to
    ``SHORT_WORDS`` words are all found, of longer ones at least nine in ten.  NULL or
    empty texts and items match nothing, and items below ``min_words`` words are passed
    over; repeated documents are each reported; empty tables give no rows.
    """
    def passages(block):
        index = item_index(block, max_edits, min_words)

        def work(batch: pa.RecordBatch):
            rows = [(doc, *m) for doc, found in zip(batch.column("doc_id").to_pylist(), index.matches(texts_of(batch)))
                    for m in found]
            return [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 5)]
        return work

    found = [map_batches(documents(docs), "doc_id long, item_id long, first_word long, end_word long, edits long",
                         partial(passages, block)) for block in _blocks(items)]
    return reduce(DataFrame.union, found)


def drop_leaks(docs: DataFrame, items: DataFrame, max_edits: float = 0.2, min_words: int = TELLING_WORDS) -> DataFrame:
    """The rows of ``docs``, all columns, without a benchmark passage."""
    def clean(block):
        index = item_index(block, max_edits, min_words)
        return lambda batch: [not found for found in index.matches(texts_of(batch))]

    return reduce(lambda kept, block: keep_rows(kept, partial(clean, block)), _blocks(items), docs)
