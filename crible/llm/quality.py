"""Document quality by labelling lines as content or boilerplate.

Whether a line is content shows in its own shape and in its neighbours: menus,
slogans and garbage come in runs.  A linear-chain conditional random field with
two labels scores both, Viterbi decoding finds the best labelling of a
document's lines, and the share of its words in content lines decides whether
the document is kept.  Plain counts (very short or self-repeating texts) reject
first.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crible.llm.batches import bounded_sample, documents, keep_rows, map_batches, texts_of

MIN_WORDS, MAX_REPEATED_PERCENT = 20, 30
#: Words per window when looking for repeated passages inside a text.
WINDOW = 8
SYMBOLS = b"#*$%&|<>"
_UPPER, _DIGITS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789"
_SPACE = b" \t\n\r\x0b\x0c"
FEATURES = 9
#: Longest run of lines that training handles as one sequence; longer texts are split.
TRAINED_LINES = 64


class Measures(NamedTuple):
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int

    @property
    def failed(self) -> bool:
        return self.n_words < MIN_WORDS or 100 * self.n_repeat_words > MAX_REPEATED_PERCENT * self.n_words


def _repeated_words(words: list[bytes]) -> int:
    """Words inside windows that the text has twice or more (windows compare by 64-bit hash)."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = codes[:n].copy()
    for i in range(1, WINDOW):
        windows *= np.uint64(0x9E3779B97F4A7C15)
        windows += codes[i:n + i]
    order = np.argsort(windows)
    same = windows[order][1:] == windows[order][:-1]
    if not same.any():
        return 0
    repeated = np.zeros(n, bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    covered = np.zeros(len(words) + 1, np.int64)
    covered[:n] += repeated
    covered[WINDOW:WINDOW + n] -= repeated
    return int((np.cumsum(covered) > 0).sum())


def measure(text: str) -> tuple[Measures, list[tuple[float, ...]], list[int]]:
    """Counts over a whole text, then features and word count of each line that has a word."""
    raw = text.encode("utf-8")
    seen, features, sizes, repeats = set(), [], [], 0
    for line in raw.split(b"\n"):
        n = len(line.split())
        if not n:
            continue
        repeats += (again := line in seen)
        seen.add(line)
        size = len(line)
        upper, digits = size - len(line.translate(None, _UPPER)), size - len(line.translate(None, _DIGITS))
        symbols = size - len(line.translate(None, SYMBOLS))
        marks = line.count(b"!")
        features.append((1.0, min(n, 30) / 30, float(n <= 3), min(1.0, 8 * symbols / size), min(1.0, 2 * upper / size),
                         min(1.0, 4 * digits / size), min(1.0, 4 * marks / size), float(again),
                         float(line.rstrip()[-1:] in b".?!:;")))
        sizes.append(n)
    words = raw.split()
    blanks = len(raw) - len(raw.translate(None, _SPACE))
    return (Measures(len(words), len(text) - blanks, len(raw) - len(raw.translate(None, SYMBOLS)), repeats,
                     _repeated_words(words)), features, sizes)


class LineModel:
    """A conditional random field over lines: label 1 is content, label 0 boilerplate."""

    def __init__(self, weights: np.ndarray, moves: np.ndarray):
        self.weights, self.moves = weights, moves

    def decode(self, features: list[tuple[float, ...]]) -> list[int]:
        """The most likely labels of a document's lines (Viterbi)."""
        (stay0, up), (down, stay1) = self.moves.tolist()
        scores = (np.array(features) @ self.weights).tolist()
        best0, best1, back = 0.0, scores[0], []
        for score in scores[1:]:
            from0, from1 = best1 + down > best0 + stay0, best1 + stay1 > best0 + up
            back.append((from0, from1))
            best0, best1 = ((best1 + down if from0 else best0 + stay0),
                            (best1 + stay1 if from1 else best0 + up) + score)
        label = int(best1 > best0)
        labels = [label]
        for step in reversed(back):
            labels.append(label := int(step[label]))
        return labels[::-1]

    def content_share(self, features: list[tuple[float, ...]], sizes: list[int]) -> float:
        """Share of the words that stand in content lines; 0 for a text without words."""
        if not sizes:
            return 0.0
        return sum(n for n, label in zip(sizes, self.decode(features)) if label) / sum(sizes)


def fit(sequences: list[np.ndarray], labels: list[int], rounds: int = 80, rate: float = 0.15) -> LineModel:
    """Maximise the likelihood of sequences whose lines all carry the document's label.

    Without sequences of both labels there is nothing to tell apart, and every line is content.
    """
    if len(set(labels)) < 2:
        return LineModel(np.eye(1, FEATURES)[0], np.zeros((2, 2)))
    parts = [(s[i:i + TRAINED_LINES], y) for s, y in zip(sequences, labels) for i in range(0, len(s), TRAINED_LINES)]
    longest = max((len(p) for p, _ in parts), default=1)
    x = np.zeros((len(parts), longest, FEATURES))
    for i, (p, _) in enumerate(parts):
        x[i, :len(p)] = p
    y = np.array([label for _, label in parts])
    there = x[:, :, 0] > 0
    theta = np.zeros(FEATURES + 4)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, rounds + 1):
        gradient = _gradient(x, there, y, theta[:FEATURES], theta[FEATURES:].reshape(2, 2)) - 0.01 * theta
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        theta += rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return LineModel(theta[:FEATURES], theta[FEATURES:].reshape(2, 2))


def _gradient(x: np.ndarray, there: np.ndarray, y: np.ndarray, weights: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Observed minus expected features per line, by the forward-backward recursion."""
    emit = np.stack([np.zeros(there.shape), x @ weights], axis=2)
    steps = there.shape[1]
    ahead, behind = emit.copy(), np.zeros_like(emit)
    for t in range(1, steps):
        reached = np.logaddexp.reduce(ahead[:, t - 1, :, None] + moves, axis=1) + emit[:, t]
        ahead[:, t] = np.where(there[:, t, None], reached, ahead[:, t - 1])
    total = np.logaddexp.reduce(ahead[:, -1], axis=1)
    for t in range(steps - 2, -1, -1):
        left = np.logaddexp.reduce(moves + (emit[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
        behind[:, t] = np.where(there[:, t + 1, None], left, 0)
    content = np.exp(ahead[:, :, 1] + behind[:, :, 1] - total[:, None]) * there
    seen = np.einsum("bt,btf->f", y[:, None] * there - content, x)
    pair = np.zeros((2, 2))
    for t in range(1, steps):
        chance = np.exp(ahead[:, t - 1, :, None] + moves + (emit[:, t] + behind[:, t])[:, None, :] - total[:, None, None])
        pair -= (chance * there[:, t, None, None]).sum(axis=0)
    inner = there[:, 1:].sum(axis=1)
    pair[0, 0] += inner[y == 0].sum()
    pair[1, 1] += inner[y == 1].sum()
    return np.concatenate([seen, pair.ravel()]) / there.sum()


def train(docs: DataFrame, labels: DataFrame, per_label: int = 1000) -> LineModel:
    """Fit on at most ``per_label`` documents of each ``labels.quality`` value.

    Lines take the label of their document; what good and bad documents share
    ends up near the middle, and the run of the lines decides.  Without documents of both
    labels the model takes all lines for content, so the plain counts decide alone.
    """
    sample = None
    for quality in (0, 1):
        part = bounded_sample(labels.where(F.col("quality") == quality).select("doc_id", "quality"), "doc_id", per_label)
        sample = part if sample is None else sample.union(part)
    chosen = documents(docs).join(F.broadcast(sample.distinct()), "doc_id")

    def start():
        def work(batch: pa.RecordBatch):
            lines = [np.array(measure(t)[1], np.float32).tobytes() for t in texts_of(batch)]
            return [pa.array(lines, pa.binary()), batch.column("quality")]
        return work

    rows = map_batches(chosen.select("text", "quality"), "lines binary, quality int", start).collect()
    rows = sorted((bytes(r["lines"]), r["quality"]) for r in rows if r["lines"])
    return fit([np.frombuffer(b, np.float32).reshape(-1, FEATURES) for b, _ in rows], [q for _, q in rows])


def judge(docs: DataFrame, model: LineModel, min_content: float = 0.5) -> DataFrame:
    """Counts and verdict for every whole text.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, content_share, kept``.  A document is kept
    when the plain counts pass and at least ``min_content`` of its words stand
    in content lines.  A NULL or empty text has no words and fails; repeated
    rows and NULL ids get a row each; an empty table gives no rows.
    """
    def start():
        def work(batch: pa.RecordBatch):
            measured = [measure(t) for t in texts_of(batch)]
            shares = [model.content_share(f, s) for _, f, s in measured]
            counts = [m for m, _, _ in measured]
            return [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in zip(*counts)),
                    pa.array([m.failed for m in counts], pa.bool_()), pa.array(shares, pa.float64()),
                    pa.array([not m.failed and s >= min_content for m, s in zip(counts, shares)], pa.bool_())]
        return work

    return map_batches(documents(docs), "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                                        "n_repeat_words long, base_failed boolean, content_share double, kept boolean",
                       start)


def keep_good(docs: DataFrame, model: LineModel, min_content: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns, that :func:`judge` keeps."""
    def verdicts(batch: pa.RecordBatch) -> Iterator[bool]:
        for text in texts_of(batch):
            measures, features, sizes = measure(text)
            yield not measures.failed and model.content_share(features, sizes) >= min_content

    return keep_rows(docs, lambda: lambda batch: list(verdicts(batch)))
