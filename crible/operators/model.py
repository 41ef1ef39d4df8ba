"""The credibility classifier: binary logistic regression on TF-IDF features.

A model is two small tables: ``terms (term, idf, coef)`` (at most the
vocabulary size, so it is always safe to broadcast) and one metadata row
``(intercept, negative_label, positive_label, n_train)``.  Classes sort by
name: ``fake`` is the negative class and ``verified`` the positive one.

Training minimises ``0.5 * |w|^2 + C * sum(logloss)`` with an unpenalised
intercept.  MLlib's objective is ``mean(logloss) + 0.5 * reg * |w|^2``, the
same problem scaled by ``1 / (C n)``, so ``regParam = 1 / (C n)`` without
standardisation reaches the same minimiser.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crible.session import materialize

NEGATIVE = "fake"
POSITIVE = "verified"
DEFAULT_C = 1.0
MAX_ITER = 500
TOLERANCE = 1e-12
ROWS_PER_PARTITION = 50_000


def stand_in_terms(vocab_stats: DataFrame, class_rows: dict[str, int]) -> DataFrame:
    """Smoothed log-ratio coefficients: a closed-form model with intercept 0.

    ``coef = ln((v+1)/(V+2)) - ln((f+1)/(F+2))`` where v, f count training
    documents of each class containing the term (``df_verified``,
    ``df_fake`` of ``vocab_stats``) and V, F all training rows of each class.
    """
    pos_rows = class_rows.get(POSITIVE, 0)
    neg_rows = class_rows.get(NEGATIVE, 0)
    coef = (F.log((F.col(f"df_{POSITIVE}") + 1) / F.lit(float(pos_rows + 2)))
            - F.log((F.col(f"df_{NEGATIVE}") + 1) / F.lit(float(neg_rows + 2))))
    return vocab_stats.select("term", "idf", coef.alias("coef"))


def meta_frame(spark, intercept: float | DataFrame, n_train: int | DataFrame) -> DataFrame:
    """One metadata row from an intercept and the training row count.

    Plain values give a local one-row frame that needs no Spark job.
    """
    if not isinstance(intercept, DataFrame) and not isinstance(n_train, DataFrame):
        return spark.createDataFrame(
            [(float(intercept), NEGATIVE, POSITIVE, int(n_train))],
            "intercept double, negative_label string, positive_label string, n_train long")
    icpt = (intercept if isinstance(intercept, DataFrame)
            else spark.createDataFrame([(float(intercept),)], "intercept double"))
    n = n_train if isinstance(n_train, DataFrame) else spark.createDataFrame([(int(n_train),)], "n long")
    return (icpt.crossJoin(n)
            .select("intercept", F.lit(NEGATIVE).alias("negative_label"),
                    F.lit(POSITIVE).alias("positive_label"), F.col("n").cast("long").alias("n_train")))


def _sparse_vectors(rows: DataFrame, size: int) -> DataFrame:
    """``features, y`` of rows with ``entries`` (``array<struct<index, weight>>``) and ``y``.

    No built-in function makes MLlib's vectors from sparse entries, but Parquet files
    hold them as plain fields.  So the fields are written and read back as vectors, and
    no row passes through Python.
    """
    entries = F.array_sort(F.coalesce("entries", F.array().cast("array<struct<index:int,weight:double>>")))
    plain = rows.select(entries.alias("e"), "y").select(
        F.struct(F.lit(0).cast("byte").alias("type"), F.lit(size).alias("size"),
                 F.col("e.index").alias("indices"), F.col("e.weight").alias("values")).alias("features"), "y")
    return materialize(plain, T.StructType([T.StructField("features", VectorUDT()), T.StructField("y", T.DoubleType())]))


def fit(weights: DataFrame, vocab: DataFrame, labels: DataFrame, c: float = DEFAULT_C,
        max_iter: int = MAX_ITER, tol: float = TOLERANCE, n_rows: int | None = None,
        ) -> tuple[DataFrame, float]:
    """Fit on training features; returns ``(terms, intercept_frame)``.

    ``weights``: ``doc_id, term, weight`` of training rows; ``labels``: all
    training rows ``doc_id, label`` (rows without vocabulary terms take part
    with a zero vector); ``n_rows`` is their number when already known.
    Only the vocabulary-sized coefficient vector comes back to the driver.
    Returns the terms and the fitted intercept.
    """
    spark = weights.sparkSession
    size = vocab.count()
    indexed = weights.join(F.broadcast(vocab.select("term", (F.col("rank") - 1).alias("index"))), "term")
    rows = indexed.groupBy("doc_id").agg(F.collect_list(F.struct("index", "weight")).alias("entries"))
    data = (labels.join(rows, "doc_id", "left")
            .select("entries", F.when(F.col("label") == POSITIVE, 1.0).otherwise(0.0).alias("y")))
    # Each optimiser iteration is one Spark job over the training rows, which MLlib keeps
    # in blocks; size the partitions by row count so small training sets do not pay per-task
    # overhead on every iteration while large ones still spread out.
    n = labels.count() if n_rows is None else n_rows
    parts = max(1, min(spark.sparkContext.defaultParallelism * 4, math.ceil(n / ROWS_PER_PARTITION)))
    data = _sparse_vectors(data.repartition(parts), size)
    lr = LogisticRegression(featuresCol="features", labelCol="y", maxIter=max_iter, tol=tol,
                            regParam=1.0 / (c * n), elasticNetParam=0.0, standardization=False,
                            fitIntercept=True, family="binomial")
    model = lr.fit(data)
    coefs = model.coefficients.toArray().tolist()
    coef_frame = spark.createDataFrame(list(enumerate(coefs)), "index long, coef double")
    terms = (vocab.select((F.col("rank") - 1).cast("long").alias("index"), "term", "idf")
             .join(coef_frame, "index").select("term", "idf", "coef"))
    return terms, float(model.intercept)


def terms_with_intercept(terms: DataFrame, meta: DataFrame) -> DataFrame:
    """Term rows plus one row with term and idf NULL carrying the intercept."""
    return terms.select("term", "idf", "coef").unionByName(
        meta.select(F.lit(None).cast("string").alias("term"), F.lit(None).cast("double").alias("idf"),
                    F.col("intercept").alias("coef")))


def classification_report(predictions: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, then accuracy and averages.

    ``predictions``: ``label, predicted``.  A zero denominator gives 0.
    """
    def is_(col, val):
        return F.when(F.col(col) == val, 1).otherwise(0)

    agg = predictions.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(is_("label", c)).alias(f"sup_{c}") for c in (NEGATIVE, POSITIVE)],
        *[F.sum(is_("predicted", c)).alias(f"pred_{c}") for c in (NEGATIVE, POSITIVE)],
        *[F.sum(F.when((F.col("label") == c) & (F.col("predicted") == c), 1).otherwise(0)).alias(f"ok_{c}")
          for c in (NEGATIVE, POSITIVE)],
    )

    def ratio(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    per = []
    for c in (NEGATIVE, POSITIVE):
        p = ratio(F.col(f"ok_{c}"), F.col(f"pred_{c}"))
        r = ratio(F.col(f"ok_{c}"), F.col(f"sup_{c}"))
        per.append((c, p, r, ratio(2 * p * r, p + r), F.col(f"sup_{c}")))
    rows = agg.select(
        *[x.alias(f"{c}_{k}") for c, p, r, f1, s in per for k, x in (("p", p), ("r", r), ("f", f1), ("s", s))],
        "n", (F.col(f"ok_{NEGATIVE}") + F.col(f"ok_{POSITIVE}")).alias("ok"))
    acc = ratio(F.col("ok"), F.col("n"))

    def macro(k):
        return (F.col(f"{NEGATIVE}_{k}") + F.col(f"{POSITIVE}_{k}")) / 2

    def weighted(k):
        return ratio(F.col(f"{NEGATIVE}_{k}") * F.col(f"{NEGATIVE}_s") + F.col(f"{POSITIVE}_{k}") * F.col(f"{POSITIVE}_s"),
                     F.col("n"))

    structs = [F.struct(F.lit(c).alias("class"), F.col(f"{c}_p").alias("precision"), F.col(f"{c}_r").alias("recall"),
                        F.col(f"{c}_f").alias("f1"), F.col(f"{c}_s").cast("long").alias("support"),
                        F.lit(i).alias("_o"))
               for i, c in enumerate((NEGATIVE, POSITIVE))]
    structs.append(F.struct(F.lit("accuracy").alias("class"), acc.alias("precision"), acc.alias("recall"),
                            acc.alias("f1"), F.col("n").cast("long").alias("support"), F.lit(2).alias("_o")))
    structs.append(F.struct(F.lit("macro avg").alias("class"), macro("p").alias("precision"),
                            macro("r").alias("recall"), macro("f").alias("f1"),
                            F.col("n").cast("long").alias("support"), F.lit(3).alias("_o")))
    structs.append(F.struct(F.lit("weighted avg").alias("class"), weighted("p").alias("precision"),
                            weighted("r").alias("recall"), weighted("f").alias("f1"),
                            F.col("n").cast("long").alias("support"), F.lit(4).alias("_o")))
    return (rows.select(F.explode(F.array(*structs)).alias("r")).select("r.*")
            .orderBy("_o").drop("_o"))
