"""Training and evaluation jobs over the labelled corpus."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crible import session, tables
from crible.functions import french, text
from crible.operators import features, model as mdl, scoring, sketches
from crible.sources import model_store


# Reference SQL (DuckDB dialect, ``corpus`` as a view) for the split and the
# n-gram counts; the tests compare the Spark jobs with them.
STRATIFIED_SPLIT_SQL = """
WITH c AS (SELECT doc_id, label, md5('42:' || CAST(doc_id AS VARCHAR)) AS h FROM corpus),
tot AS (SELECT count(*) AS n, (count(*) + 4) // 5 AS t FROM corpus),
per AS (SELECT label, count(*) AS k FROM c GROUP BY label),
q AS (SELECT per.label, per.k, ((tot.n - tot.t) * per.k) // tot.n AS base,
             ((tot.n - tot.t) * per.k) % tot.n AS rem, tot.n, tot.t FROM per, tot),
lf AS (SELECT (max(n) - max(t)) - sum(base) AS leftover FROM q),
r AS (SELECT q.*, row_number() OVER (ORDER BY rem DESC, label) AS pos FROM q),
quota AS (SELECT label, k, base + CASE WHEN pos <= (SELECT leftover FROM lf) THEN 1 ELSE 0 END AS train FROM r),
ranked AS (SELECT c.doc_id, c.label, row_number() OVER (PARTITION BY c.label ORDER BY c.h, c.doc_id) AS rk FROM c)
SELECT ranked.doc_id, ranked.label,
       CASE WHEN ranked.rk <= quota.k - quota.train THEN 'test' ELSE 'train' END AS split
FROM ranked JOIN quota USING (label)
"""

TEXT_NGRAMS_SQL = """
WITH t AS (
  SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[\\p{L}\\p{N}_]{2,}') AS toks FROM corpus
),
terms AS (
  SELECT doc_id, unnest(toks) AS term FROM t
  UNION ALL
  SELECT doc_id, unnest(list_transform(range(1, len(toks)), lambda i: toks[i] || ' ' || toks[i + 1])) FROM t
)
SELECT doc_id, term, count(*)::BIGINT AS tf FROM terms GROUP BY doc_id, term
"""


@dataclass
class Prepared:
    """The split corpus and the training-side features every model job needs.

    ``train_ngrams`` (``doc_id, label, term, tf`` of training documents) and
    ``vocab_stats`` (the vocabulary plus per-class document frequencies) are
    written once; the vocabulary, the stand-in model and the fitted model
    all read those copies.  ``class_rows`` and ``n_train`` come from the
    split's label histogram, so they cost no further job.
    """
    corpus: DataFrame
    split: DataFrame
    train_labels: DataFrame
    train_ngrams: DataFrame
    class_rows: dict[str, int]
    n_train: int
    vocab_stats: DataFrame

    @property
    def vocab(self) -> DataFrame:
        return self.vocab_stats.select(*features.VOCABULARY_COLUMNS)


def prepare(spark: SparkSession, tables_dir: str) -> Prepared:
    return prepare_corpus(tables.corpus(spark, tables_dir))


def prepare_corpus(corpus: DataFrame) -> Prepared:
    split, _, quotas = features.split_plan(corpus)
    train_labels = split.filter(F.col("split") == "train").select("doc_id", "label")
    train_docs = corpus.select("doc_id", "text").join(train_labels, "doc_id")
    train_ngrams = session.materialize(features.ngrams(train_docs, carry=("label",)))
    n_train = sum(quotas.values())
    vocab_stats = session.materialize(features.vocabulary(
        train_ngrams, n_train, class_col="label", classes=(mdl.NEGATIVE, mdl.POSITIVE)))
    return Prepared(corpus, split, train_labels, train_ngrams, quotas, n_train, vocab_stats)


def stand_in(prep: Prepared) -> tuple[DataFrame, DataFrame]:
    """The closed-form stand-in model ``(terms, meta)`` built from the training rows."""
    terms = mdl.stand_in_terms(prep.vocab_stats, prep.class_rows)
    meta = mdl.meta_frame(prep.corpus.sparkSession, 0.0, prep.n_train)
    return terms, meta


def trained(prep: Prepared) -> tuple[DataFrame, DataFrame]:
    """The fitted logistic regression ``(terms, meta)``."""
    vocab = prep.vocab
    weights = features.tfidf(prep.train_ngrams, vocab)
    terms, intercept = mdl.fit(weights, vocab, prep.train_labels, n_rows=prep.n_train)
    return (session.materialize(terms),
            mdl.meta_frame(prep.corpus.sparkSession, intercept, prep.n_train))


def test_texts(prep: Prepared) -> DataFrame:
    return (prep.corpus.join(prep.split.filter(F.col("split") == "test").select("doc_id"), "doc_id")
            .select("doc_id", "label", F.coalesce(F.col("text"), F.lit("")).alias("text")))


def predictions(prep: Prepared, terms: DataFrame, meta: DataFrame) -> DataFrame:
    """Plain argmax predictions for the test rows (blank text predicts the negative class)."""
    texts = test_texts(prep)
    p = scoring.predict(texts.select("doc_id", "text"), terms, meta, key="doc_id")
    return (texts.join(p.withColumnRenamed("label", "predicted"), "doc_id")
            .select("doc_id", "label", "predicted"))


# ------------------------------------------------------------------ jobs

def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.stratified_split(tables.corpus(spark, tables_dir))


def text_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.ngrams(tables.corpus(spark, tables_dir))


def vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare(spark, tables_dir).vocab


def tfidf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    prep = prepare(spark, tables_dir)
    return features.tfidf(prep.train_ngrams, prep.vocab)


def train_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    terms, meta = trained(prepare(spark, tables_dir))
    return mdl.terms_with_intercept(terms, meta)


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    prep = prepare(spark, tables_dir)
    terms, meta = stand_in(prep)
    return mdl.classification_report(predictions(prep, terms, meta))


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    prep = prepare(spark, tables_dir)
    terms, meta = stand_in(prep)
    path = session.run_folder(spark, "model")
    model_store.save(terms, meta, path)
    loaded, _ = model_store.load(spark, path)
    return loaded


def model_holdout_eval(spark: SparkSession, tables_dir: str) -> DataFrame:
    prep = prepare(spark, tables_dir)
    terms, meta = trained(prep)
    return mdl.classification_report(predictions(prep, terms, meta))


def train_model(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Split, fit, save the model, and report held-out metrics from the saved model."""
    prep = prepare(spark, tables_dir)
    terms, meta = trained(prep)
    path = model_path or session.run_folder(spark, "model")
    model_store.save(terms, meta, path)
    saved_terms, saved_meta = model_store.load(spark, path)
    return mdl.classification_report(predictions(prep, saved_terms, saved_meta))


def stemmed_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out quality of the classifier on plain words, and on French stems without stop words."""
    corpus = tables.corpus(spark, tables_dir)
    stemmed = corpus.withColumn("text", F.array_join(french.stems(text.tokens(F.col("text"))), " "))
    rows = []
    for name, docs in (("words", corpus), ("stems", stemmed)):
        prep = prepare_corpus(docs)
        report = {r["class"]: r["f1"] for r in mdl.classification_report(predictions(prep, *trained(prep))).collect()}
        rows.append((name, prep.vocab_stats.count(), report["accuracy"], report["macro avg"]))
    return spark.createDataFrame(rows, "features string, terms long, accuracy double, macro_f1 double")


def score_backlog_trained(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts from the trained model for stored articles without a score."""
    prep = prepare(spark, tables_dir)
    terms, meta = trained(prep)
    news = tables.news(spark, tables_dir).filter(F.col("confidence_score").isNull())
    texts = news.select("id", scoring.message_text(F.col("title"), F.col("summary")).alias("text"))
    to_model = texts.filter(F.col("text") != "")
    verdicts = scoring.abstain(scoring.predict(to_model, terms, meta, key="id"), key="id")
    return (texts.join(verdicts, "id", "left")
            .select("id",
                    F.coalesce(F.col("verification_status"), F.lit(scoring.BLANK_STATUS)).alias("verification_status"),
                    F.coalesce(F.col("confidence_score"), F.lit(scoring.BLANK_SCORE)).alias("confidence_score")))


def approx_top_terms(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    grams = features.ngrams(tables.corpus(spark, tables_dir))
    return sketches.top_terms(grams, k)

