"""Frequent terms with bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_terms(ngrams: DataFrame, k: int = 100, tracked: int = 10_000) -> DataFrame:
    """``term, est_total``: the ``k`` heaviest terms of ``term, tf`` rows, estimated.

    The sketch keeps ``tracked`` terms, whatever the size of the corpus; with
    the default its estimates are off by well under 0.1% of all occurrences.
    """
    occurrences = ngrams.select(F.explode(F.array_repeat("term", F.col("tf").cast("int"))).alias("term"))
    top = occurrences.agg(F.expr(f"approx_top_k(term, {int(k)}, {int(tracked)})").alias("top"))
    return (top.select(F.explode("top").alias("t"))
            .select(F.col("t.item").alias("term"), F.col("t.count").cast("double").alias("est_total")))
