"""Calibrated scores: of the articles scored 0.65, about 65% should be right.

A classifier orders articles well but its probabilities are off.  Isotonic
regression replaces them by the share of verified articles among rows it was not
trained on, without changing their order.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crible import session
from crible.functions.text import unicode_strip
from crible.operators import features, model as mdl, scoring
from crible.plans import training

FIT, JUDGE = "fit", "judge"
#: Probability ranges in which the promised and the true share are compared.
RANGES = 10


def held_out_probabilities(prep: training.Prepared, terms: DataFrame, meta: DataFrame) -> DataFrame:
    """``doc_id, part, label, probability`` of the test rows; half of them fit the correction, half judge it."""
    texts = training.test_texts(prep)
    blank = unicode_strip(F.col("text")) == ""
    scored = scoring.probabilities(texts, terms, meta, key="doc_id")
    place = F.right(F.md5(F.concat(F.lit(f"{features.SPLIT_SEED}:"), F.col("doc_id").cast("string"))), F.lit(1))
    return texts.join(scored, "doc_id").select(
        "doc_id", F.when(place < "8", F.lit(FIT)).otherwise(F.lit(JUDGE)).alias("part"), "label",
        F.when(blank, F.lit(scoring.BLANK_SCORE)).otherwise(F.col("p")).alias("probability"))


def calibrate(rows: DataFrame, path: str) -> DataFrame:
    """Fit the correction on the ``fit`` rows, store it at ``path``, and add ``calibrated`` to all rows.

    Without such rows there is nothing to correct by, and probabilities stay.
    """
    known = rows.where(F.col("part") == FIT).select(
        "probability", F.when(F.col("label") == mdl.POSITIVE, 1.0).otherwise(0.0).alias("share"))
    if known.isEmpty():
        return rows.withColumn("calibrated", F.col("probability"))
    IsotonicRegression(featuresCol="probability", labelCol="share").fit(known).write().overwrite().save(path)
    return corrected(rows, path)


def corrected(rows: DataFrame, path: str) -> DataFrame:
    """Add ``calibrated``, the stored correction of ``probability``, as the scorers do."""
    return IsotonicRegressionModel.load(path).setFeaturesCol("probability").setPredictionCol("calibrated").transform(rows)


def calibration_error(rows: DataFrame, column: str) -> DataFrame:
    """``error``: how far the mean of ``column`` is from the verified share, by ranges of it and on average."""
    gap = F.abs(F.avg(column) - F.avg(F.when(F.col("label") == mdl.POSITIVE, 1.0).otherwise(0.0)))
    return (rows.groupBy(F.least(F.floor(F.col(column) * RANGES), F.lit(RANGES - 1)).alias("range"))
            .agg(gap.alias("gap"), F.count(F.lit(1)).alias("n")).agg((F.sum(F.col("gap") * F.col("n")) / F.sum("n")).alias("error")))


def calibrated_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out probabilities before and after the correction.

    The correction is stored for the scorers, with its effect on the judging rows beside it.
    """
    root = session.run_folder(spark, "calibration")
    prep = training.prepare(spark, tables_dir)
    rows = session.materialize(calibrate(held_out_probabilities(prep, *training.trained(prep)), f"{root}/correction"))
    judged = rows.where(F.col("part") == JUDGE)
    (calibration_error(judged, "probability").select(F.lit("before").alias("scores"), "error")
     .union(calibration_error(judged, "calibrated").select(F.lit("after"), "error")).write.parquet(f"{root}/errors"))
    return rows
