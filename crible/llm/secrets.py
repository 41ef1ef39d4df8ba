"""Secrets in texts: credentials by their form, and strings that look random.

Assignments to password-like names, access key ids and long hexadecimal strings
are found by pattern.  Other long tokens are judged by two character Markov
models, one of random strings and one of ordinary identifiers: the logarithm of
their likelihood ratio over a token tells which of the two wrote it.  Both are
trained on labelled samples.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crible.llm.batches import documents, map_batches, texts_of
from crible.llm.spans import Span, overlap_test
from crible.session import materialize

KINDS = ("assign", "access", "hex")
RANDOM = "random"
_NAMES = ("passw", "secret", "token", "api")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Tokens long enough to be keys, and words plain enough not to be.
_LONG = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_PLAIN = re.compile(r"[A-Z]?(?:[a-z]+|[A-Z]+)")
_IDENTIFIER = re.compile(r"[A-Za-z_]{8,}")
#: Weight of a character's own frequency beside that of the pairs it ends, in observations.
BACKED_OFF = 10
#: Symbols of the character models; anything else is one further symbol.
SYMBOLS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"


def find_credentials(text: str) -> list[tuple[Span, str]]:
    """Credentials by pattern with their secret part, by start, then kind; one kind never overlaps itself."""
    found = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        found += [(("assign", *m.span()), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(("access", *m.span()), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(("hex", *m.span()), m[0]) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda f: (f[0][1], KINDS.index(f[0][0])))


def _suspects(text: str, known: list[Span]) -> list[tuple[str, int, int]]:
    """Long tokens outside the known spans that are no plain words."""
    overlaps = overlap_test(known)
    return [(m[0], *m.span()) for m in _LONG.finditer(text) if not _PLAIN.fullmatch(m[0]) and not overlaps(*m.span())]


def _identifier(text: str) -> str | None:
    """The text's first ordinary identifier, a sample for the character models."""
    found = _IDENTIFIER.search(text)
    return found[0] if found else None


class RandomnessModel:
    """Log-likelihood ratio of random strings over identifiers, from character pairs."""

    def __init__(self, samples: list[tuple[str, int]]):
        size = len(SYMBOLS) + 1
        pairs, single = np.zeros((2, size, size)), np.full((2, 1, size), 0.5)
        for value, label in samples:
            codes = self.codes(value)
            np.add.at(pairs[label], (codes[:-1], codes[1:]), 1)
            np.add.at(single[label, 0], codes, 1)
        # What rarely follows a character is judged by how often it occurs at all.
        prior = BACKED_OFF * single / single.sum(axis=2, keepdims=True)
        chances = np.log((pairs + prior) / (pairs.sum(axis=2, keepdims=True) + BACKED_OFF))
        self.ratio = chances[1] - chances[0]

    @staticmethod
    def codes(value: str) -> np.ndarray:
        return np.array([SYMBOLS.find(c) for c in value], np.int64)

    def score(self, value: str) -> float:
        """Mean log-likelihood ratio of a character pair; above 0 speaks for a random string."""
        codes = self.codes(value)
        return float(self.ratio[codes[:-1], codes[1:]].mean()) if len(codes) > 1 else 0.0


def train(samples: DataFrame, per_label: int = 20_000) -> RandomnessModel:
    """Fit on at most ``per_label`` rows ``value, label`` of each label (1: random string)."""
    rows = [r for label in (0, 1) for r in
            samples.where((F.col("label") == label) & F.col("value").isNotNull()).distinct()
            .orderBy(F.xxhash64("value"), "value").limit(per_label).collect()]
    return RandomnessModel([(r["value"], r["label"]) for r in rows])


def find_secrets(docs: DataFrame, samples: DataFrame | None = None, threshold: float = 0.5) -> DataFrame:
    """Secrets in every whole text.

    Returns ``doc_id, credentials, random``: arrays of structs ``(kind, start,
    end)`` by start, found by pattern and by the character models.  Without
    ``samples`` (``value, label``) the models learn from the corpus: the
    credentials found by pattern against one ordinary identifier per document.
    A NULL or empty text has no secrets; repeated rows and NULL ids get a row
    each; an empty table gives no rows.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    suspect = pa.struct([("value", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def start():
        def work(batch: pa.RecordBatch):
            texts = texts_of(batch)
            found = [find_credentials(t) for t in texts]
            suspects = [_suspects(t, [s for s, _ in f]) for t, f in zip(texts, found)]
            return [batch.column("doc_id"),
                    pa.array([[dict(zip(("kind", "start", "end"), s)) for s, _ in f] for f in found], pa.list_(span)),
                    pa.array([[v for _, v in f] for f in found], pa.list_(pa.string())),
                    pa.array([[dict(zip(("value", "start", "end"), s)) for s in ss] for ss in suspects],
                             pa.list_(suspect)),
                    pa.array(map(_identifier, texts), pa.string())]
        return work

    found = materialize(map_batches(
        documents(docs), "doc_id long, credentials array<struct<kind:string,start:long,end:long>>, "
        "secrets array<string>, suspects array<struct<value:string,start:long,end:long>>, identifier string",
        start))
    if samples is None:
        samples = (found.select(F.explode("secrets").alias("value"), F.lit(1).alias("label"))
                   .union(found.select("identifier", F.lit(0))))
    model = train(samples)

    def judge():
        def work(batch: pa.RecordBatch):
            random = [[{"kind": RANDOM, "start": s["start"], "end": s["end"]} for s in suspects or ()
                       if model.score(s["value"]) > threshold] for suspects in batch.column("suspects").to_pylist()]
            return [batch.column("doc_id"), batch.column("credentials"), pa.array(random, pa.list_(span))]
        return work

    kind = "array<struct<kind:string,start:long,end:long>>"
    return map_batches(found.select("doc_id", "credentials", "suspects"),
                       f"doc_id long, credentials {kind}, random {kind}", judge)
