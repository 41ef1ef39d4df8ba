"""Exact token counts at every prefix of a text.

A byte-pair encoding of a text has one valid last token at every position: the
vocabulary piece that ends there and that the merges leave apart from the last
token before it.  Walking a text once and keeping that token gives the count at
each prefix from the count where the token starts, so "how many tokens", "where
must this text be cut to fit" and "what does this span cost" need no second
encoding.  No piece continues over a following blank or line break, so the count
at the end of a chunk (a word with the blanks before it) is the count at its
start plus the chunk's own tokens.  Chunks repeat, so each is walked once and the
count at its end is kept.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from crible.llm.batches import documents, map_batches, texts_of

#: Chunk counts kept per worker process; the cache starts anew beyond it.
CACHED_CHUNKS = 800_000
#: Texts counted at once: words that they share are looked up once.
STEP_ROWS = 4096
_BLANK = "▁"
_CHUNK = re.compile(r" +[^ \n]*|\n[^ \n]*")


class PrefixCounter:
    """Token counts of prefixes under a sentence-piece byte-pair model."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=model_file)
        ids = range(self.model.get_piece_size())
        self.pieces = {self.model.id_to_piece(i) for i in ids
                       if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i))}
        #: For the last three (or two) characters of a prefix, the lengths of the pieces that may end there.
        self.endings: dict[str, list[int]] = {}
        for tail in {p[-n:] for p in self.pieces for n in (2, 3)}:
            self.endings[tail] = [n for n in (2, 1) if n <= len(tail)]
        for piece in self.pieces:
            if len(piece) > 2:
                self.endings[piece[-3:]].append(len(piece))
        self.endings = {tail: sorted(set(lengths), reverse=True) for tail, lengths in self.endings.items()}
        self.totals: dict[str, int] = {}
        self.apart: dict[tuple[str, str], bool] = {}

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether the merges leave ``left`` and ``right`` as two tokens."""
        key = (left, right)
        found = self.apart.get(key)
        if found is None:
            if len(self.apart) > 4 * CACHED_CHUNKS:
                self.apart.clear()
            # The leading line break keeps the model's own first blank away from the pair.
            pieces = self.model.encode("\n" + left + right, out_type=str)[2:]
            found = self.apart[key] = pieces == [p for p in key if p]
        return found

    def _walk(self, chunk: str) -> array:
        """Token count at each prefix of a chunk, its own first blank included."""
        text = (chunk if chunk[:1] == "\n" else " " + chunk).replace(" ", _BLANK)
        counts, last = array("i", [0]), [""]
        pieces, endings, apart = self.pieces, self.endings, self.apart
        for end in range(1, len(text) + 1):
            for length in endings.get(text[max(0, end - 3):end]) or endings.get(text[max(0, end - 2):end]) or (1,):
                piece = text[end - length:end]
                if length > end or piece not in pieces:
                    continue
                valid = apart.get((last[end - length], piece))
                if valid if valid is not None else self._stay_apart(last[end - length], piece):
                    counts.append(counts[end - length] + 1)
                    last.append(piece)
                    break
            else:  # a character outside the vocabulary: one token per byte, merged with nothing
                counts.append(counts[end - 1] + len(text[end - 1].encode("utf-8")))
                last.append("")
        return counts

    def _totals_of(self, chunks: list[str]) -> list[int]:
        """Tokens of each chunk: the count at its last prefix.  Each distinct chunk is walked once."""
        if len(self.totals) > CACHED_CHUNKS:
            self.totals.clear()
        for chunk in chunks:
            if chunk not in self.totals:
                self.totals[chunk] = self._walk(chunk)[-1]
        return list(map(self.totals.__getitem__, chunks))

    @staticmethod
    def _evenly_spaced(text: str) -> bool:
        return not ("  " in text or " \n" in text or text[:1] == " " or text[-1:] == " ")

    @classmethod
    def chunks(cls, text: str) -> list[str]:
        """Independent chunks; one blank before each is implied unless it starts with a line break."""
        if not text:
            return []
        text = text.replace(_BLANK, " ")  # to the model this mark is a blank
        if cls._evenly_spaced(text):
            return text.replace("\n", " \n").split(" ")
        return [c[1:] if c[0] == " " else c for c in _CHUNK.findall(" " + text)]

    def counts(self, texts: list[str]) -> list[int]:
        """Tokens of each whole text: the count at its last chunk's end."""
        out = np.zeros(len(texts), np.int64)
        texts = [t.replace(_BLANK, " ") for t in texts]
        even = [i for i, t in enumerate(texts) if t and self._evenly_spaced(t)]
        if even:
            split = pc.split_pattern(pa.array([texts[i].replace("\n", " \n") for i in even], pa.large_string()), " ")
            chunks = split.flatten().dictionary_encode()
            tokens = np.array(self._totals_of(chunks.dictionary.to_pylist()), np.int64)[chunks.indices.to_numpy()]
            out[even] = np.add.reduceat(tokens, split.offsets.to_numpy()[:-1])
        for i in set(range(len(texts))).difference(even):
            out[i] = sum(self._totals_of(self.chunks(texts[i])))
        return out.tolist()

    def prefix_counts(self, text: str) -> list[int]:
        """Tokens of ``text[:n]`` for n from 0 to its length."""
        out, base, chunks = [0], 0, self.chunks(text)
        for i, chunk in enumerate(chunks):
            table = self._walk(chunk)
            # The model adds the first blank itself: it is no character of the text.
            out += [base + n for n in (table[1:] if i or chunk[:1] == "\n" else table[2:])]
            base += table[-1]
        return out

    def fitting(self, text: str, budget: int) -> int:
        """Length of the longest prefix of at most ``budget`` tokens."""
        chunks = self.chunks(text)
        totals = self._totals_of(chunks)
        at = 0
        for i, (chunk, total) in enumerate(zip(chunks, accumulate(totals))):
            added = int(i > 0 and chunk[:1] != "\n")
            if total > budget:
                table = self._walk(chunk)
                base, skip = total - table[-1], 1 - added if chunk[:1] != "\n" else 0
                return at + max([n - skip for n in range(skip, len(table)) if base + table[n] <= budget], default=0)
            at += added + len(chunk)
        return at


@lru_cache(maxsize=2)
def prefix_counter(model_file: str) -> PrefixCounter:
    """One counter per worker process and model, so tasks share its chunk counts."""
    return PrefixCounter(model_file)


def count_tokens(docs: DataFrame, model_file: str, budget: int = 4096) -> DataFrame:
    """Size of every document in bytes and tokens, and where it must be cut to fit ``budget``.

    Returns ``doc_id, n_bytes, n_tokens, over_limit, fitting_chars`` with one
    row per input row: ``over_limit`` marks texts above the budget and
    ``fitting_chars`` is the longest prefix (code points) within it.  A NULL or
    empty text has no bytes, no tokens and fits; repeated rows, NULL ids and
    further columns of ``docs`` change nothing.
    """
    def start():
        counter = prefix_counter(model_file)

        def work(batch: pa.RecordBatch):
            texts = texts_of(batch)
            tokens = counter.counts(texts)
            return [batch.column("doc_id"), pa.array([len(t.encode("utf-8")) for t in texts], pa.int64()),
                    pa.array(tokens, pa.int64()), pa.array([n > budget for n in tokens], pa.bool_()),
                    pa.array([len(t) if n <= budget else counter.fitting(t, budget)
                              for t, n in zip(texts, tokens)], pa.int64())]
        return work

    return map_batches(documents(docs),
                       "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fitting_chars long", start,
                       rows=STEP_ROWS)


def prefix_tables(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, prefix_counts``: tokens of every prefix of each text, from length 0 on."""
    def start():
        counter = prefix_counter(model_file)
        return lambda batch: [batch.column("doc_id"),
                              pa.array([counter.prefix_counts(t) for t in texts_of(batch)], pa.list_(pa.int32()))]

    return map_batches(documents(docs),
                       "doc_id long, prefix_counts array<int>", start)
