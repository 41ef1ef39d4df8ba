"""Retraining the classifier on the stored articles, and changing over to the better model.

Publishers with a known verdict label their own articles, so the article table is
training data that grows by itself.  A model trained on it has to prove itself on
the held-out corpus rows before the scorers get it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crible import session, tables
from crible.operators import features, model as mdl
from crible.operators.broadcast import broadcast_if_small
from crible.plans import training
from crible.sources import model_store

CURRENT, RETRAINED = "current", "retrained"


def labelled_articles(news: DataFrame, sources: DataFrame) -> DataFrame:
    """``doc_id, label, text`` of stored articles whose publisher has a known verdict.

    Articles carry the publisher's display name; a name that publishers of
    different verdicts share tells nothing.
    """
    known = (sources.groupBy("source").agg(F.min("prior_status").alias("label"), F.max("prior_status").alias("_other"))
             .where((F.col("label") == F.col("_other")) & F.col("label").isin(mdl.NEGATIVE, mdl.POSITIVE)))
    return (news.join(broadcast_if_small(known.select("source", "label")), "source")
            .select(F.concat(F.lit("article "), F.col("id").cast("string")).alias("doc_id"), "label",
                    F.concat_ws(" ", "title", "summary").alias("text")))


def fit_documents(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The classifier ``(terms, meta)`` of labelled texts, with vocabulary and weights of their own."""
    rows = docs.count()
    grams = session.materialize(features.ngrams(docs, carry=("label",)))
    vocab = session.materialize(features.vocabulary(grams, rows))
    terms, intercept = mdl.fit(features.tfidf(grams, vocab), vocab, docs.select("doc_id", "label"), n_rows=rows)
    return terms, mdl.meta_frame(docs.sparkSession, intercept, rows)


def compare_and_adopt(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    """Train both models into ``folder``, judge them as stored, and adopt the better one.

    The retrained model replaces the current one only if more held-out rows are right.
    """
    prep = training.prepare(spark, tables_dir)
    own = prep.corpus.join(prep.train_labels.select("doc_id"), "doc_id").select(
        F.concat(F.lit("corpus "), F.col("doc_id").cast("string")).alias("doc_id"), "label", "text")
    articles = labelled_articles(tables.news(spark, tables_dir), tables.sources(spark, tables_dir))
    model_store.save(*training.trained(prep), f"{folder}/{CURRENT}")
    model_store.save(*fit_documents(session.materialize(own.unionByName(articles))), f"{folder}/{RETRAINED}")

    rows = []
    for name in (CURRENT, RETRAINED):
        terms, meta = model_store.load(spark, f"{folder}/{name}")
        report = {r["class"]: r["f1"] for r in mdl.classification_report(training.predictions(prep, terms, meta)).collect()}
        rows.append((name, meta.first()["n_train"], report["accuracy"], report["macro avg"]))
    better = RETRAINED if rows[1][2] > rows[0][2] else CURRENT
    model_store.adopt(spark, folder, better)
    return spark.createDataFrame([(*row, row[0] == better) for row in rows],
                                 "model string, training_rows long, accuracy double, macro_f1 double, adopted boolean")


def retrain_on_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out quality of the current and the retrained model, and which one the scorers now use."""
    return compare_and_adopt(spark, tables_dir, session.run_folder(spark, "models"))
