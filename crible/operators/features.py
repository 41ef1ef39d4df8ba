"""Text features: reproducible stratified split, n-grams, vocabulary, TF-IDF.

The split ranks rows inside each label by ``md5('42:' || doc_id)``, which
does not depend on partitioning.  Ranks come from a hash-prefix histogram
rather than a window over the label, which would put each label in a single
task.

Term weights follow the usual sublinear TF-IDF: ``(1 + ln tf) * idf`` with
``idf = ln((1 + n) / (1 + df)) + 1``, L2-normalised over the document's
vocabulary terms.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crible.functions import text

TEST_SHARE = 0.2
SPLIT_SEED = 42
VOCABULARY_SIZE = 5000


def split_quotas(label_counts: dict[str, int], test_share: float = TEST_SHARE) -> dict[str, int]:
    """Training rows per label: floor of the proportional share, leftovers to the largest remainders."""
    n = sum(label_counts.values())
    if n == 0:
        return {}
    t = math.ceil(Fraction(str(test_share)) * n)
    n_train = n - t
    quotas = {c: (n_train * k) // n for c, k in label_counts.items()}
    left = n_train - sum(quotas.values())
    order = sorted(label_counts, key=lambda c: (-((n_train * label_counts[c]) % n), c))
    for c in order[:left]:
        quotas[c] += 1
    return quotas


def split_plan(corpus: DataFrame, seed: int = SPLIT_SEED, test_share: float = TEST_SHARE,
               prefix_chars: int = 3) -> tuple[DataFrame, dict[str, int], dict[str, int]]:
    """The split of every corpus row plus the label counts and training quotas.

    Rows rank inside their label by ``md5('<seed>:' || doc_id)``.  The hash is
    uniform, so its first ``prefix_chars`` hex digits cut each label into
    evenly sized buckets.  One aggregation gives the (label, bucket)
    histogram, at most ``16**prefix_chars`` rows per label: the driver turns
    it into label counts, quotas and each bucket's starting rank, and rows
    are ranked inside their bucket by a window over (label, bucket).  No
    task ever holds a whole label.  Returns ``(split, counts, quotas)``
    where ``split`` has ``doc_id, label, split`` and ``quotas`` gives the
    training rows per label.
    """
    keyed = corpus.select("doc_id", "label",
                          F.md5(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string"))).alias("_h"))
    keyed = keyed.withColumn("_b", F.substring("_h", 1, prefix_chars))
    hist = sorted((r["label"], r["_b"], r["_n"])
                  for r in keyed.groupBy("label", "_b").agg(F.count(F.lit(1)).alias("_n")).collect())
    counts: dict[str, int] = {}
    marks = []
    for label, bucket, n in hist:
        start = counts.get(label, 0)
        marks.append((label, bucket, start))
        counts[label] = start + n
    quotas = split_quotas(counts, test_share)
    marks_df = keyed.sparkSession.createDataFrame(
        [(label, bucket, start, counts[label] - quotas[label]) for label, bucket, start in marks],
        "label string, _b string, _start long, _tests long")
    rank = F.row_number().over(Window.partitionBy("label", "_b").orderBy("_h", "doc_id")) - 1
    ranked = keyed.withColumn("_r", rank).join(F.broadcast(marks_df), ["label", "_b"])
    split = ranked.select("doc_id", "label",
                          F.when(F.col("_start") + F.col("_r") < F.col("_tests"), F.lit("test"))
                          .otherwise(F.lit("train")).alias("split"))
    return split, counts, quotas


def stratified_split(corpus: DataFrame, seed: int = SPLIT_SEED, test_share: float = TEST_SHARE,
                     prefix_chars: int = 3) -> DataFrame:
    """``doc_id, label, split`` with split ``train`` or ``test`` for every corpus row (see ``split_plan``)."""
    return split_plan(corpus, seed, test_share, prefix_chars)[0]


def ngrams(docs: DataFrame, key: str = "doc_id", text_col: str = "text",
           carry: tuple[str, ...] = ()) -> DataFrame:
    """``key, *carry, term, tf``: unigram and bigram counts per document.

    Documents are hash-partitioned by ``key`` first: tokenising then runs in
    parallel, and the grouping on ``(key, term)`` (and any later per-document
    window) is satisfied by that partitioning without another shuffle.
    ``carry`` names per-document columns (such as the label) kept on every row.
    """
    toks = text.with_tokens(docs.repartition(key), text_col, "_toks")
    terms = text.explode_terms(toks, [key, *carry], "_toks")
    return terms.groupBy(key, *carry, "term").agg(F.count(F.lit(1)).alias("tf"))


def vocabulary(train_ngrams: DataFrame, n_train: int, size: int = VOCABULARY_SIZE,
               class_col: str | None = None, classes: tuple[str, ...] = ()) -> DataFrame:
    """Top ``size`` terms by total count (ties by term) with df and idf.

    ``n_train`` is the number of training documents, including those without
    terms.  With ``class_col``, one more column ``df_<class>`` per entry of
    ``classes`` counts the training documents of that class containing the
    term, from the same aggregation.
    """
    per_class = [F.sum(F.when(F.col(class_col) == c, 1).otherwise(0)).cast("long").alias(f"df_{c}")
                 for c in classes] if class_col else []
    totals = train_ngrams.groupBy("term").agg(F.sum("tf").alias("total"), F.count(F.lit(1)).alias("df"),
                                              *per_class)
    top = totals.orderBy(F.col("total").desc(), F.col("term").asc()).limit(size)
    # At most ``size`` rows remain, so numbering them in one partition is bounded.
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("total").desc(), F.col("term").asc())))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "term", F.col("total").cast("long").alias("total"),
                         F.col("df").cast("long").alias("df"),
                         (F.log(F.lit(float(n_train + 1)) / (F.col("df") + 1)) + 1).alias("idf"),
                         *[f"df_{c}" for c in (classes if class_col else ())])


VOCABULARY_COLUMNS = ["rank", "term", "total", "df", "idf"]


def tfidf(doc_ngrams: DataFrame, vocab: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key, term, weight``: normalised sublinear TF-IDF over vocabulary terms.

    The vocabulary is capped at a few thousand rows, so it is broadcast.
    """
    raw = (doc_ngrams.join(F.broadcast(vocab.select("term", "idf")), "term")
           .withColumn("_raw", (F.log(F.col("tf")) + 1) * F.col("idf")))
    norm = F.sqrt(F.sum(F.col("_raw") * F.col("_raw")).over(Window.partitionBy(key)))
    return raw.select(key, "term", (F.col("_raw") / norm).alias("weight"))
