"""Scoring article text with a model, and abstaining when unsure.

Text is tokenised as for training, its terms are looked up in the model
(bounded by the vocabulary size), weighted with sublinear TF-IDF normalised
over the text's known terms, and reduced to ``z = intercept + sum(w * coef)``.
Texts with no known term keep ``z = intercept``.  The
rounded winning probability below 0.65 turns the verdict into ``pending``.

A text is scored where it is: the model goes to the tasks, and each Arrow batch
of token lists becomes a column of scores.  So texts never grow into term rows,
and scores need no join back to their records.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crible.functions import text
from crible.operators import model as mdl

ABSTAIN_BELOW = 0.65
BLANK_STATUS = "pending"
BLANK_SCORE = 0.5
SCORE_DIGITS = 4


def message_text(title: Column, summary: Column, summary_present: Column | None = None) -> Column:
    """``title + ' ' + summary``, outer Unicode whitespace stripped.

    A summary key sent as JSON null is written as ``None``, as the upstream
    scorer formats it; an absent summary (or NULL column) adds nothing.
    """
    if summary_present is None:
        summ = F.coalesce(summary, F.lit(""))
    else:
        summ = (F.when(summary.isNotNull(), summary)
                .when(summary_present, F.lit("None")).otherwise(F.lit("")))
    return text.unicode_strip(F.concat(F.coalesce(title, F.lit("")), F.lit(" "), summ))


def _weigher(terms: list[str], idf: np.ndarray, coef: np.ndarray) -> Callable[[pa.Array], pa.Array]:
    """A function from token lists to each text's ``sum(w * coef)``, 0 without known terms."""
    def places(found: pa.Array) -> np.ndarray:
        return pc.fill_null(pc.index_in(found, value_set=pa.array(terms, pa.string())), -1).to_numpy(zero_copy_only=False)

    def weigh(texts: pa.Array) -> pa.Array:
        n = len(texts)
        toks = texts.flatten()
        row = np.repeat(np.arange(n), pc.fill_null(pc.list_value_length(texts), 0).to_numpy(zero_copy_only=False))
        pairs = pc.binary_join_element_wise(toks[:-1], toks[1:], " ")
        place = np.concatenate([places(toks), np.where(row[:-1] == row[1:], places(pairs), -1)])
        row = np.concatenate([row, row[:-1]])
        known = place >= 0
        entries, tf = np.unique(row[known] * len(terms) + place[known], return_counts=True)
        row, place = np.divmod(entries, max(len(terms), 1))
        raw = (np.log(tf) + 1) * idf[place]
        dot = np.bincount(row, raw * coef[place], minlength=n)
        norm = np.sqrt(np.bincount(row, raw * raw, minlength=n))
        return pa.array(np.divide(dot, norm, out=np.zeros(n), where=norm > 0))

    return weigh


def probability(text_col: Column, terms: DataFrame, meta: DataFrame) -> Column:
    """The probability of the positive class for a text column."""
    model = terms.select("term", "idf", "coef").toArrow()
    weigh = _weigher(model["term"].to_pylist(), model["idf"].to_numpy(), model["coef"].to_numpy())

    @F.arrow_udf("double")
    def dot(toks: pa.Array) -> pa.Array:
        return weigh(toks)

    z = F.lit(meta.first()["intercept"]) + dot(text.tokens(text_col))
    return 1.0 / (1.0 + F.exp(-z))


def probabilities(texts: DataFrame, terms: DataFrame, meta: DataFrame, key: str = "seq",
                  text_col: str = "text") -> DataFrame:
    """``key, p``: probability of the positive class for each text row."""
    # A small table can be one file split; by key its texts spread over the cluster.
    return texts.repartition(key).select(key, probability(F.col(text_col), terms, meta).alias("p"))


def _label_and_score(p: Column) -> tuple[Column, Column]:
    """The likelier class and its probability to 4 places."""
    return (F.when(p > 0.5, F.lit(mdl.POSITIVE)).otherwise(F.lit(mdl.NEGATIVE)),
            F.round(F.greatest(p, 1 - p), SCORE_DIGITS))


def _verdict(label: Column, score: Column, threshold: float = ABSTAIN_BELOW) -> Column:
    return F.when(score < threshold, F.lit(BLANK_STATUS)).otherwise(label)


def predict(texts: DataFrame, terms: DataFrame, meta: DataFrame, key: str = "seq",
            text_col: str = "text") -> DataFrame:
    """``key, label, score``: the likelier class and its probability to 4 places."""
    label, score = _label_and_score(F.col("p"))
    return probabilities(texts, terms, meta, key, text_col).select(key, label.alias("label"), score.alias("score"))


def abstain(predictions: DataFrame, key: str = "seq", threshold: float = ABSTAIN_BELOW) -> DataFrame:
    """``key, verification_status, confidence_score`` with ``pending`` below the threshold."""
    return predictions.select(key, _verdict(F.col("label"), F.col("score"), threshold).alias("verification_status"),
                              F.col("score").alias("confidence_score"))


def score_missing(records: DataFrame, terms: DataFrame, meta: DataFrame) -> DataFrame:
    """Replace verdict and score of records whose score is NULL; others keep theirs.

    ``records`` carry ``text`` and the decoded ``verification_status``
    and ``confidence_score``.  Adds ``scored``.  Blank text gets
    (``pending``, 0.5).  A score of 0 is a known score.
    """
    missing = F.col("confidence_score").isNull()
    to_model = missing & (F.col("text") != "")
    # Texts that need no score go to the model without tokens.
    judged = records.withColumn("_p", probability(F.when(to_model, F.col("text")), terms, meta))
    label, score = _label_and_score(F.col("_p"))
    return judged.withColumns({
        "scored": missing,
        "verification_status": F.when(to_model, _verdict(label, score)).when(missing, F.lit(BLANK_STATUS))
                                .otherwise(F.col("verification_status")),
        "confidence_score": F.when(to_model, score).when(missing, F.lit(BLANK_SCORE))
                             .otherwise(F.col("confidence_score")),
    }).drop("_p")
