"""Packing of documents into fixed-length training sequences by lexical retrieval.

A sequence reads better when its documents are about the same thing.  Documents
whose rarest shared term is the same go to one shard, as far as the shards' size
allows, so that they meet in corpora of any size; each shard builds a BM25 inverted index
over token ids (inverse document frequencies come from the whole corpus).  The
document that opens a sequence asks the index for its closest unused neighbours,
again and again until they fill the sequence or none is left that shares a
telling term; the last one is cut and opens the next, so
only the final sequence of a shard is padded.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crible.llm.batches import documents, map_batches, steps, texts_of
from crible.session import materialize

#: Word encodings kept per worker process; the cache starts anew beyond it.
CACHED_WORDS = 900_000
#: BM25's term saturation and length normalisation.
SATURATION, LENGTH_SHARE = 1.2, 0.75
#: A document is looked up by its most telling terms; this many find its neighbours.
QUERY_TERMS = 12
#: Neighbours that one look-up returns.
NEIGHBOURS = 8


class WordIds(dict):
    """Packed token ids by word, encoded when first asked for.

    The tokenizer lower-cases, drops white space and lets no token cross it, so
    a text's ids are those of its blank-separated words in a row.  It also parts
    letters from punctuation: a word is encoded once for all its capitals and
    closing marks, and one of letters only goes straight to the model.
    """

    def __init__(self, tokenizer_file: str, dtype: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.pack = "<%dH" if dtype == "<u2" else "<%dI"

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(b".,").lower()
        text = stem.decode("utf-8")
        if not stem.isascii():
            text = self.tokenizer.normalizer.normalize_str(text)
        if not text.isalpha():
            ids = self.tokenizer.encode(word.decode("utf-8"), add_special_tokens=False).ids
            found = struct.pack(self.pack % len(ids), *ids)
        elif stem == word:
            if not stem.isascii():
                [(text, _)] = self.bytes.pre_tokenize_str(text)
            ids = [token.id for token in self.model.tokenize(text)]
            found = struct.pack(self.pack % len(ids), *ids)
        else:
            found = self[stem] + (self[word[len(stem):]] if len(stem) < len(word) else b"")
        self[word] = found
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian integers."""
        if len(self) > CACHED_WORDS:
            self.clear()
        return [b"".join(map(self.__getitem__, text.encode("utf-8").split())) for text in texts]


@lru_cache(maxsize=1)
def word_ids(tokenizer_file: str, dtype: str) -> WordIds:
    """One table per worker process, so that tasks share its words."""
    return WordIds(tokenizer_file, dtype)


def encode_documents(docs: DataFrame, tokenizer_file: str, dtype: str, end_id: int) -> DataFrame:
    """``doc_id, ids``: every text's token ids and the closing id; a NULL text is empty."""
    def start():
        encoder, end = word_ids(tokenizer_file, dtype), np.array([end_id], dtype).tobytes()
        return lambda batch: [batch.column("doc_id"),
                              pa.array([ids + end for ids in encoder.encode(texts_of(batch))], pa.binary())]

    return map_batches(documents(docs), "doc_id long, ids binary", start)


def term_statistics(encoded: DataFrame, dtype: str) -> tuple[dict[int, int], int, int]:
    """Documents per term, documents and tokens in the whole corpus.

    The counts have one entry per vocabulary id, however large the corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs = tokens = 0
        found = np.zeros(0, np.int64)
        for batch in steps(batches):
            ids = [np.frombuffer(b, dtype) for b in batch.column("ids").to_pylist()]
            docs, tokens = docs + len(ids), tokens + sum(map(len, ids))
            more = np.bincount(np.concatenate([np.unique(i) for i in ids]))
            if len(more) < len(found):
                found, more = more, found
            more = more.astype(np.int64)
            more[:len(found)] += found
            found = more
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, [-1, -2]), pa.int64()),
                                          pa.array(np.append(found[used], [docs, tokens]), pa.int64())], ["term", "n"])

    rows = (encoded.select("ids").mapInArrow(count, "term long, n long")
            .groupBy("term").agg(F.sum("n").alias("n")).collect())
    counts = {r["term"]: r["n"] for r in rows}
    return counts, counts.pop(-1, 0), counts.pop(-2, 0)


class ShardIndex:
    """BM25 postings of one shard's documents, with each document's query terms."""

    def __init__(self, docs: list[np.ndarray], idf: np.ndarray):
        self.size = len(docs)
        lengths = np.array([len(d) for d in docs])
        # Term and document of every token in one number, sorted in place: a shard has millions.
        pair = np.concatenate(docs).astype(np.int64)
        pair *= self.size
        pair += np.repeat(np.arange(self.size), lengths)
        pair.sort()
        first = np.flatnonzero(np.diff(pair, prepend=-1))
        tf = np.diff(np.append(first, len(pair)))
        pair = pair[first]
        term, self.doc = pair // self.size, pair % self.size
        norm = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * lengths / lengths.mean())
        self.weight = idf[term] * tf * (SATURATION + 1) / (tf + norm[self.doc])
        starts = np.flatnonzero(np.diff(term, prepend=-1))
        ends = np.append(starts[1:], len(term))
        posting = np.repeat(np.arange(len(starts)), ends - starts)
        # A term that only this document has finds no neighbour.
        telling = np.where((ends - starts)[posting] > 1, self.weight, 0)
        order = np.lexsort((-telling, self.doc))
        begin = np.searchsorted(self.doc[order], np.arange(self.size + 1))
        self.queries = [[(starts[p], ends[p]) for p in posting[order[a:min(b, a + QUERY_TERMS)]]]
                        for a, b in zip(begin, begin[1:])]

    def neighbours(self, seed: int, used: np.ndarray) -> list[int]:
        """Unused documents closest to ``seed``, best first."""
        spans = self.queries[seed]
        score = np.bincount(np.concatenate([self.doc[a:b] for a, b in spans]),
                            np.concatenate([self.weight[a:b] for a, b in spans]), self.size)
        score[used] = 0
        best = np.argpartition(-score, min(NEIGHBOURS, self.size - 1))[:NEIGHBOURS]
        return [int(d) for d in best[np.argsort(-score[best], kind="stable")] if score[d] > 0]


def fill_sequences(docs: list[np.ndarray], idf: np.ndarray, length: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Place every document: yields ``(document, start, tokens, sequence, offset)``."""
    index, used = ShardIndex(docs, idf), np.zeros(len(docs), bool)
    sequence = offset = 0
    # ``more`` tells whether the seed may have neighbours beyond those in ``close``.
    seed, close, more, unused = 0, [], False, 0
    while True:
        if not close and more:
            close = index.neighbours(seed, used)
            more = bool(close)
        if close:
            doc = close.pop(0)
        else:
            while unused < len(docs) and used[unused]:
                unused += 1
            if unused == len(docs):
                return
            doc = unused
        used[doc] = True
        if offset == 0:
            seed, close, more = doc, [], True
        start = 0
        while start < len(docs[doc]):
            n = min(length - offset, len(docs[doc]) - start)
            yield doc, start, n, sequence, offset
            start, offset = start + n, offset + n
            if offset == length:
                sequence, offset = sequence + 1, 0
                seed, close, more = doc, [], True


def pack(docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 1,
         shard_tokens: int = 1 << 21) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens.

    Returns one row per piece: ``doc_id, start, length, ids, doc_tokens,
    sequence_id, offset``.  ``ids`` holds the piece's token ids as unsigned
    little-endian 32-bit integers; each token of a document, its closing id
    included, lies in exactly one piece, and the pieces of a sequence follow
    each other from offset 0.  Documents are
    taken in order of id and text, so ties always fall alike.  A NULL or empty text is its closing id alone.
    Repeated rows and NULL ids are packed like any other row; an empty table
    gives no rows.
    """
    from tokenizers import Tokenizer

    vocabulary = max(Tokenizer.from_file(tokenizer_file).get_vocab_size(), end_id + 1)
    dtype = "<u2" if vocabulary <= 1 << 16 else "<u4"
    encoded = materialize(encode_documents(docs, tokenizer_file, dtype, end_id))
    counts, n_docs, tokens = term_statistics(encoded, dtype)
    found = np.zeros(vocabulary)
    found[list(counts)] = list(counts.values())
    idf = np.log1p((n_docs - found + 0.5) / (found + 0.5))
    shards = -(-tokens // shard_tokens) or 1
    # A term that one document has brings nobody together; ties go to the first id.
    rarity = np.where(found > 1, found, np.inf)
    parts = np.maximum(1, np.ceil(found * tokens / max(n_docs, 1) / shard_tokens)).astype(np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            ids = [np.frombuffer(b, dtype) for b in batch.column("ids").to_pylist()]
            terms = [int(i[rarity[i].argmin()]) for i in ids]
            yield batch.append_column("term", pa.array(terms, pa.int64())).append_column("parts", pa.array(parts[terms]))

    def pack_shard(table: pa.Table) -> pa.Table:
        # All texts are encoded by now; worker processes live on and would keep their words.
        word_ids.cache_clear()
        # In one order whatever the shuffle delivers, so that a repeated task packs alike.
        docs = sorted(zip(table.column("doc_id").to_pylist(), table.column("ids").to_pylist()),
                      key=lambda d: (d[0] is None, d[0] or 0, d[1]))
        ids, texts = [i for i, _ in docs], [np.frombuffer(b, dtype) for _, b in docs]
        shard = table.column("shard")[0].as_py()
        rows = [(ids[d], start, n, texts[d][start:start + n].astype("<u4").tobytes(), len(texts[d]),
                 (shard << 32) + sequence, offset)
                for d, start, n, sequence, offset in fill_sequences(texts, idf, length)]
        kinds = {"doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary(),
                 "doc_tokens": pa.int64(), "sequence_id": pa.int64(), "offset": pa.int64()}
        return pa.table([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds.values())], list(kinds))

    part = F.pmod(F.xxhash64("doc_id", "ids"), "parts")
    return (encoded.mapInArrow(deal, "doc_id long, ids binary, term long, parts long")
            .select("doc_id", "ids", F.pmod(F.xxhash64("term", part), F.lit(shards)).alias("shard"))
            .groupBy("shard").applyInArrow(pack_shard, "doc_id long, start long, length long, ids binary, "
                                                       "doc_tokens long, sequence_id long, offset long"))
