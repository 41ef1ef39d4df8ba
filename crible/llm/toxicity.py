"""Toxic documents and the sentences that make them so.

Only documents carry labels, but it takes one bad sentence to spoil a text.
Each sentence gets a probability from its words, and a document is toxic unless
all of its sentences are harmless (noisy-or).  Fitting the word weights to
document labels through that formula makes them tell which sentences offend.
The small chance that any sentence has is counted once a text, not once a sentence.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crible.llm.batches import bounded_sample, documents, map_batches, texts_of

_BREAK = re.compile(r"[.!?\n]+")
_MARKS = ".,;:!?()[]{}\"'«»*#$%&|<>-_"
#: Texts above this length are scored like all others but not trained on.
TRAINED_CHARS = 100_000
#: Letters that stand for a word's stem.
STEM = 4
REMEMBERED_WORDS = 500_000


def sentences(text: str) -> list[str]:
    """Stretches between sentence marks or line breaks that hold something."""
    return [s for s in _BREAK.split(text) if s and not s.isspace()]


def features_of(sentence: str) -> list[str]:
    """The words of a sentence and, for longer ones, how they begin (``ab..``): insults get inflected."""
    words = [w.strip(_MARKS) for w in sentence.lower().split()]
    return [w for w in words if w] + [w[:STEM] + ".." for w in words if len(w) > STEM]


class SentenceModel:
    """Feature weights and a bias; a sentence's probability is logistic in their sum."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias
        self.harmless: set[str] = set()

    def _sums(self, text: str) -> list[float]:
        return [self.bias + sum(self.weights.get(f, 0.0) for f in features_of(s)) for s in sentences(text)]

    def sentence_scores(self, text: str) -> list[float]:
        return (1 / (1 + np.exp(-np.array(self._sums(text))))).tolist()

    def _all_harmless(self, text: str) -> bool:
        """Whether no word of the text has a weight; words once seen to have none are remembered."""
        words = set(text.split())
        if words <= self.harmless:
            return True
        if len(self.harmless) > REMEMBERED_WORDS:
            self.harmless.clear()
        new = words - self.harmless
        known = {w for w in new if not any(f in self.weights for s in _BREAK.split(w) for f in features_of(s))}
        self.harmless |= known
        return len(known) == len(new)

    def score(self, text: str) -> float:
        """Probability that at least one sentence is toxic.

        What a sentence without telling words adds counts once for the whole text, so
        no text turns toxic by its length.
        """
        if self._all_harmless(text):
            return float(1 / (1 + np.exp(-self.bias))) if sentences(text) else 0.0
        base = np.logaddexp(0, self.bias)
        return float(-np.expm1(-base - np.maximum(np.logaddexp(0, self._sums(text)) - base, 0).sum()))


def _telling(docs: list[list[list[str]]], labels: list[int]) -> list[str]:
    """Features that toxic documents have too often for chance, given how many features there are."""
    found: dict[str, list[int]] = {}
    for doc, label in zip(docs, labels):
        for feature in {f for s in doc for f in s}:
            found.setdefault(feature, [0, 0])[label] += 1
    base = (sum(labels) + 0.5) / (len(labels) + 1)

    def surprise(clean: int, toxic: int) -> float:
        n = clean + toxic
        if toxic <= base * n:
            return 0.0
        return toxic * np.log(toxic / (n * base)) + (clean and clean * np.log(clean / (n * (1 - base))))

    return sorted(f for f, counts in found.items() if surprise(*counts) > np.log(len(found)))


def fit(texts: list[str], labels: list[int], weight: list[float], rounds: int = 200, rate: float = 0.1,
        penalty: float = 1e-4) -> SentenceModel:
    """Fit the noisy-or of sentence probabilities to document labels by gradient ascent."""
    docs = [[features_of(s) for s in sentences(t)] for t in texts]
    chosen = _telling(docs, labels)
    index = {f: i for i, f in enumerate(chosen)}
    owner, sentence, feature, at = [], [], [], 0
    for d, doc in enumerate(docs):
        for features in doc:
            owner.append(d)
            ids = [index[f] for f in features if f in index]
            feature += ids
            sentence += [at] * len(ids)
            at += 1
    owner, sentence, feature = (np.array(v, np.int64) for v in (owner, sentence, feature))
    y, share = np.array(labels, np.int64), np.array(weight) / max(sum(weight), 1e-9)
    theta = np.append(np.zeros(len(index)), -5.0)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, rounds + 1):
        z = np.bincount(sentence, theta[:-1][feature], at) + theta[-1]
        base, chance = np.logaddexp(0, theta[-1]), 1 / (1 + np.exp(-theta[-1]))
        telling = z >= theta[-1]
        clean = -base - np.bincount(owner, telling * (np.logaddexp(0, z) - base), len(y))
        toxic = np.maximum(-np.expm1(clean), 1e-9)
        slope = np.where(y == 1, np.exp(clean) / toxic, -1.0) * share
        push = slope[owner] * telling / (1 + np.exp(-z))
        gradient = np.append(np.bincount(feature, push[sentence], len(index)),
                             push.sum() + chance * (slope.sum() - (slope[owner] * telling).sum()))
        gradient[:-1] -= penalty * theta[:-1]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        theta += rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
    return SentenceModel({f: float(theta[i]) for f, i in index.items()}, float(theta[-1]))


def train(docs: DataFrame, labels: DataFrame, per_label: int = 3000) -> SentenceModel:
    """Fit on at most ``per_label`` documents of each ``labels.toxic`` value.

    Documents are weighted so that both labels count as often as they occur.
    """
    known = labels.where("toxic in (0, 1)").select("doc_id", "toxic")
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    sample = (bounded_sample(known.where("toxic = 0"), "doc_id", per_label)
              .union(bounded_sample(known.where("toxic = 1"), "doc_id", per_label)).distinct())
    rows = (documents(docs).join(F.broadcast(sample), "doc_id")
            .where(F.length("text") <= TRAINED_CHARS).select("text", "toxic").collect())
    rows = sorted((r["text"], r["toxic"]) for r in rows)
    taken = [max(1, sum(y == label for _, y in rows)) for label in (0, 1)]
    return fit([t for t, _ in rows], [y for _, y in rows], [counts[y] / taken[y] for _, y in rows])


def score_documents(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """``doc_id, score, predicted``: chance that a text is toxic, and whether it is at least one half.

    A NULL or empty text has no sentence and scores 0; repeated rows and NULL
    ids get a row each; an empty table gives no rows.
    """
    def start():
        def work(batch: pa.RecordBatch):
            scores = [model.score(t) for t in texts_of(batch)]
            return [batch.column("doc_id"), pa.array(scores, pa.float64()),
                    pa.array([int(s >= 0.5) for s in scores], pa.int32())]
        return work

    return map_batches(documents(docs), "doc_id long, score double, predicted int", start)


def offending_sentences(docs: DataFrame, model: SentenceModel, threshold: float = 0.5) -> DataFrame:
    """``doc_id, sentence, score``: every sentence that is toxic by itself."""
    def start():
        def work(batch: pa.RecordBatch):
            found = [(d, s, p) for d, t in zip(batch.column("doc_id").to_pylist(), texts_of(batch))
                     for s, p in zip(sentences(t), model.sentence_scores(t)) if p >= threshold]
            ids, parts, scores = zip(*found) if found else ((), (), ())
            return [pa.array(ids, pa.int64()), pa.array(parts, pa.string()), pa.array(scores, pa.float64())]
        return work

    return map_batches(documents(docs), "doc_id long, sentence string, score double", start)
