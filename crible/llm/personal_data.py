"""Personal data: direct identifiers, and the words that give them away.

E-mail and IP addresses, card and phone numbers are found by their form.  A
word that goes with such an entity can reveal it as well when the corpus hardly
ever uses the word elsewhere.  Co-occurrence tells how much: with documents as
events, and once more with the passages around the entity, the pointwise mutual
information of word and entity is compared with the entity's own information
content.  A word that carries at least the ``generalise`` share of it is
replaced by a general term, one that carries the ``remove`` share is taken out,
wherever it stands in a document that holds the entity.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from crible.llm.batches import documents, map_batches, steps, texts_of
from crible.llm.spans import Span, overlap_test, span_list
from crible.operators.broadcast import broadcast_if_small
from crible.session import materialize

KINDS = ("email", "ip", "card", "phone")
#: Words on each side of an entity that count as its passage.
CONTEXT_WORDS = 8
#: Characters on each side by which copies of one passage are told.
PASSAGE_CHARS = 60
#: Different passages that must hold both a word and an entity.  One is enough: a name that stands once in
#: the corpus, beside an address that stands once, gives the address away.
MIN_PASSAGES = 1
#: Different documents that must hold both, for words that stand elsewhere in the document.
MIN_DOCUMENTS = 3
#: Distinct words a task counts before it hands them on.
COUNTED_WORDS = 500_000

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile("[0-9]")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[^\W\d_]{3,}")


def _emails(text: str) -> Iterator[Span]:
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield "email", start, free
        at = text.find("@", max(free, at + 1))


def _luhn(digits: str) -> bool:
    double = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in double)) % 10 == 0


def find_entities(text: str) -> list[Span]:
    """Direct identifiers by kind, then start; matches of a kind never overlap."""
    spans = list(_emails(text)) if "@" in text else []
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            parts = [p.lstrip("0") for p in m[0].split(".")]
            if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
                spans.append(("ip", m.start(), m.end()))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _luhn(digits):
                spans.append(("card", m.start(), m.end()))
        if "+" in text:
            spans += [("phone", m.start(), m.end()) for m in _PHONE.finditer(text)
                      if 9 <= len(_DIGIT.findall(m[0])) <= 15]
    return spans


def _words_outside(text: str, spans: list[Span]) -> list[tuple[str, int, int]]:
    """``(word, start, end)`` of every word that is no part of an entity."""
    overlaps = overlap_test(spans)
    return [(m[0].lower(), m.start(), m.end()) for m in _WORD.finditer(text) if not overlaps(m.start(), m.end())]


def _contexts(text: str, spans: list[Span]) -> tuple[list[dict], list[dict], list[str]]:
    """Words in the passage of each entity, the entities, and all different words of the text.

    A document's evidence for an entity is the least of its passages' hashes, so
    that documents that copy one passage count once.
    """
    if not spans:
        return [], [], []
    words = _words_outside(text, spans)
    near, least, starts = [], {}, [w[1] for w in words]
    for kind, start, end in spans:
        value = text[start:end].lower() if kind == "email" else "".join(_DIGIT.findall(text[start:end]))
        entity, i = f"{kind}:{value}", bisect(starts, start)
        around = text[max(0, start - PASSAGE_CHARS):end + PASSAGE_CHARS]
        evidence = xxh3_64_intdigest(around.encode("utf-8")) - (1 << 63)
        least[entity] = min(evidence, least.get(entity, evidence))
        near += [{"entity": entity, "word": w, "evidence": evidence}
                 for w in {w for w, _, _ in words[max(0, i - CONTEXT_WORDS):i + CONTEXT_WORDS]}]
    return near, [{"entity": e, "evidence": n} for e, n in least.items()], sorted({w for w, _, _ in words})


def _word_counts(docs: DataFrame) -> DataFrame:
    """``word, documents`` over the whole corpus; each task adds up its own first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()),
                                              pa.array(list(counts.values()), pa.int64())], ["word", "n"])
            counts.clear()
            return out

        for batch in steps(batches):
            for text in texts_of(batch):
                counts.update({w.lower() for w in set(_WORD.findall(text))})
            if len(counts) > COUNTED_WORDS:
                yield flush()
        yield flush()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("documents"))


def disclosing_words(found: DataFrame, docs: DataFrame, generalise: float, remove: float) -> DataFrame:
    """``entity, word, removed``: words that reveal an entity beyond a threshold."""
    def mentions(context: DataFrame, least: int) -> DataFrame:
        return (context.select("entity", "evidence").distinct().groupBy("entity").agg(F.count("*").alias("mentions"))
                .where(F.col("mentions") >= least))

    def pairs(context: DataFrame, entities: DataFrame, least: int) -> DataFrame:
        # Copies of one passage are one piece of evidence.
        return (context.select("entity", "word", "evidence").distinct().groupBy("entity", "word")
                .agg(F.count("*").alias("together")).where(F.col("together") >= least).join(entities, "entity"))

    passages = found.select(F.explode("contexts").alias("c")).select("c.*")
    held = found.select(F.explode("held").alias("h"), "vocabulary").select("h.*", "vocabulary")
    # An entity without enough documents has no evidence, so their words need no comparison.
    frequent = broadcast_if_small(materialize(mentions(held, MIN_DOCUMENTS)))
    whole = held.join(frequent.select("entity"), "entity").select("entity", "evidence", F.explode("vocabulary").alias("word"))
    total = F.lit(float(max(2, docs.count())))
    mutual = F.log(F.col("together") * total / (F.col("mentions") * F.greatest("documents", "together")))
    share = mutual / F.log(total / F.col("mentions"))
    return (pairs(passages, mentions(passages, MIN_PASSAGES), MIN_PASSAGES)
            .union(pairs(whole, frequent, MIN_DOCUMENTS)).join(_word_counts(docs), "word")
            .where(F.col("mentions") < total / 2).withColumn("share", share)
            .where(F.col("share") >= generalise)
            .groupBy("entity", "word").agg(F.max(F.col("share") >= remove).alias("removed")))


def _mark_words(keyed: DataFrame, wanted: DataFrame) -> DataFrame:
    """``row_key, words``: every place of the ``wanted`` words of each document."""
    def start():
        def work(batch: pa.RecordBatch):
            places = []
            for text, wanted in zip(texts_of(batch), batch.column("wanted").to_pylist()):
                removed = {w["word"]: w["removed"] for w in wanted}
                places.append([{"start": a, "end": b, "removed": removed[w]}
                               for w, a, b in _words_outside(text, find_entities(text)) if w in removed])
            place = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("removed", pa.bool_())])
            return [batch.column("row_key"), pa.array(places, pa.list_(place))]
        return work

    return map_batches(keyed.join(broadcast_if_small(wanted), "row_key").select("row_key", "text", "wanted"),
                       "row_key long, words array<struct<start:long,end:long,removed:boolean>>",
                       start).where(F.size("words") > 0).distinct()


def find_personal_data(docs: DataFrame, generalise: float = 0.8, remove: float = 0.95) -> DataFrame:
    """Spans of personal data in every whole text.

    Returns ``row_key, doc_id, n_email, n_ip, n_card, n_phone, entities,
    words``: ``entities`` lists the direct identifiers as ``kind:start:end``
    and ``words`` every place of the words that reveal one of them, as structs
    ``(start, end, removed)`` by start.  ``row_key`` identifies a document by id and text.  A NULL or empty
    text has no spans; repeated rows and NULL ids get a row each; an empty
    table gives no rows.
    """
    keyed = documents(docs.withColumn("row_key", F.xxhash64("doc_id", "text")), "row_key")

    def start():
        def work(batch: pa.RecordBatch):
            texts = texts_of(batch)
            spans = [find_entities(t) for t in texts]
            kinds = [Counter(k for k, _, _ in s) for s in spans]
            context = [_contexts(t, s) for t, s in zip(texts, spans)]
            entity, evidence = ("entity", pa.string()), ("evidence", pa.int64())
            return [batch.column("row_key"), batch.column("doc_id"),
                    *(pa.array([n[k] for n in kinds], pa.int64()) for k in KINDS),
                    pa.array(map(span_list, spans), pa.string()),
                    pa.array([near for near, _, _ in context],
                             pa.list_(pa.struct([entity, ("word", pa.string()), evidence]))),
                    pa.array([held for _, held, _ in context], pa.list_(pa.struct([entity, evidence]))),
                    pa.array([words for _, _, words in context], pa.list_(pa.string()))]
        return work

    found = materialize(map_batches(
        keyed, "row_key long, doc_id long, n_email long, n_ip long, n_card long, n_phone long, entities string, "
               "contexts array<struct<entity:string,word:string,evidence:long>>, "
               "held array<struct<entity:string,evidence:long>>, vocabulary array<string>",
        start))
    revealing = broadcast_if_small(materialize(disclosing_words(found, docs, generalise, remove)))
    wanted = materialize(found.select("row_key", F.explode("held.entity").alias("entity")).join(revealing, "entity")
                         .groupBy("row_key", "word").agg(F.max("removed").alias("removed"))
                         .groupBy("row_key").agg(F.collect_list(F.struct("word", "removed")).alias("wanted")))
    return found.drop("contexts", "held", "vocabulary").join(_mark_words(keyed, wanted), "row_key", "left")


def sanitise(docs: DataFrame, generalise: float = 0.8, remove: float = 0.95) -> DataFrame:
    """``docs`` with personal data taken out of ``text``; all columns and rows stay.

    An identifier becomes its kind in brackets, a revealing word ``[word]`` or
    nothing.  A column ``n_chars`` follows the new text.  NULL texts stay NULL.
    """
    found = find_personal_data(docs, generalise, remove)
    words = broadcast_if_small(found.where("words is not null").select("row_key", "words").distinct())
    # Whole rows travel as one column, so that no column of theirs can clash.
    joined = (docs.select(F.xxhash64("doc_id", "text").alias("row_key"), F.struct("*").alias("document"))
              .join(words, "row_key", "left").select("document", "words"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            rows = pa.RecordBatch.from_struct_array(batch.column("document"))
            texts = []
            for text, words in zip(rows.column("text").to_pylist(), batch.column("words").to_pylist()):
                if text:
                    spans = [(a, b, f"[{kind}]") for kind, a, b in find_entities(text)]
                    spans += [(w["start"], w["end"], "" if w["removed"] else "[word]") for w in words or ()]
                    text = replace_spans(text, spans)
                texts.append(text)
            columns = dict(zip(rows.schema.names, rows.columns))
            columns["text"] = pa.array(texts, pa.string())
            if "n_chars" in columns:
                columns["n_chars"] = pa.array([None if t is None else len(t) for t in texts], columns["n_chars"].type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return joined.mapInArrow(run, docs.schema)


def replace_spans(text: str, spans: list[tuple[int, int, str]]) -> str:
    """Replace spans from left to right; of overlapping ones the first and longest names the whole stretch."""
    out, at = [], 0
    for start, end, label in sorted(spans, key=lambda s: (s[0], -s[1])):
        if start >= at:
            out += [text[at:start], label]
        at = max(at, end)
    return "".join([*out, text[at:]])
