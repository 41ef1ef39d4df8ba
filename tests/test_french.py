"""French stems, compared with a plain version, and their effect on the classifier."""

from pyspark.sql import functions as F

from crible.functions import french, text
from crible.plans import training
from tests import brute


def _plain_stems(words):
    out = []
    for word in words:
        if word not in french.STOP_WORDS:
            endings = [e for e in french.ENDINGS if word.endswith(e) and len(word) - len(e) >= 3]
            out.append(word[:len(word) - len(max(endings, key=len, default=""))])
    return out


def test_stems_equal_a_plain_version(spark, sf001):
    texts = [r["text"] for r in brute.rows(sf001, "corpus")] + [
        None, "", "les", "Nationale nationales NATIONAUX", "l'été des étés", "x" * 300 + "tion", "amie ami es est"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    got = {r["i"]: r["s"] for r in df.select("i", french.stems(text.tokens(F.col("t"))).alias("s")).collect()}
    assert got == {i: _plain_stems(brute.tokens(t)) for i, t in enumerate(texts)}
    assert len(set(got[len(texts) - 4])) == 1


def test_both_classifiers_are_reported(spark, sf001):
    rows = {r["features"]: r for r in training.stemmed_features(spark, sf001).collect()}
    report = {r["class"]: r["f1"] for r in training.model_holdout_eval(spark, sf001).collect()}
    assert rows["words"]["accuracy"] == report["accuracy"] and rows["stems"]["accuracy"] > 0.6
