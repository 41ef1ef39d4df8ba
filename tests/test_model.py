"""Split, features, the stand-in model and the fitted classifier."""

import math

import numpy as np
import pytest

from crible.plans import training
from tests import brute


@pytest.fixture(scope="module")
def corpus_oracle(sf001):
    corpus = brute.rows(sf001, "corpus")
    splits = brute.split(corpus)
    vocab = brute.vocabulary(corpus, splits)
    return corpus, splits, vocab


def test_split_matches_oracle(spark, sf001, corpus_oracle):
    _, splits, _ = corpus_oracle
    got = {r["doc_id"]: r["split"] for r in training.stratified_split(spark, sf001).collect()}
    assert got == splits


def test_ngrams_match_oracle(spark, sf001):
    corpus = brute.rows(sf001, "corpus")
    want = {(r["doc_id"], t): tf for r in corpus for t, tf in brute.ngrams(r["text"]).items()}
    got = {(r["doc_id"], r["term"]): r["tf"] for r in training.text_ngrams(spark, sf001).collect()}
    assert got == want


def test_tokens_keep_accents(spark):
    from pyspark.sql import functions as F
    from crible.functions import text
    df = spark.createDataFrame([("l'été à 4,7% b737",)], "t string")
    got = df.select(text.unigrams_and_bigrams(text.tokens(F.col("t"))).alias("g")).first()["g"]
    assert got == ["été", "b737", "été b737"]


def test_vocabulary_and_weights_match_oracle(spark, sf001, corpus_oracle):
    corpus, splits, vocab = corpus_oracle
    got = {r["term"]: r.asDict() for r in training.vocabulary(spark, sf001).collect()}
    assert set(got) == set(vocab)
    for t, w in vocab.items():
        assert got[t]["rank"] == w["rank"] and got[t]["total"] == w["total"] and got[t]["df"] == w["df"]
        assert math.isclose(got[t]["idf"], w["idf"], rel_tol=1e-12)
    weights = {}
    for r in training.tfidf_weights(spark, sf001).collect():
        weights.setdefault(r["doc_id"], {})[r["term"]] = r["weight"]
    for r in corpus:
        if splits[r["doc_id"]] != "train":
            continue
        want = brute.weights(r["text"], vocab)
        got_w = weights.get(r["doc_id"], {})
        assert set(got_w) == set(want)
        for t in want:
            assert math.isclose(got_w[t], want[t], rel_tol=1e-9)


def test_classification_report_matches_oracle(spark, sf001, corpus_oracle):
    corpus, splits, vocab = corpus_oracle
    coef = brute.stand_in(corpus, splits, vocab)
    pairs = [(r["label"], brute.predict(r["text"] or "", vocab, coef)[0]) for r in corpus
             if splits[r["doc_id"]] == "test"]
    got = {r["class"]: r for r in training.classification_report(spark, sf001).collect()}
    for c in ("fake", "verified"):
        tp = sum(1 for y, p in pairs if y == c and p == c)
        pred = sum(1 for _, p in pairs if p == c)
        sup = sum(1 for y, _ in pairs if y == c)
        assert got[c]["support"] == sup
        assert math.isclose(got[c]["precision"], tp / pred if pred else 0.0)
        assert math.isclose(got[c]["recall"], tp / sup if sup else 0.0)
    acc = sum(1 for y, p in pairs if y == p) / len(pairs)
    assert math.isclose(got["accuracy"]["f1"], acc)


def _newton_logreg(X, y, c=1.0, iters=50):
    n, d = X.shape
    Xb = np.hstack([X, np.ones((n, 1))])
    w = np.zeros(d + 1)
    reg = np.ones(d + 1)
    reg[-1] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-Xb @ w))
        grad = reg * w + c * Xb.T @ (p - y)
        hess = np.diag(reg) + c * (Xb.T * (p * (1 - p))) @ Xb
        w -= np.linalg.solve(hess, grad)
    return w


def test_fitted_classifier_matches_newton_solution(spark, data_root):
    tables_dir = f"{data_root}/sf0.001"
    corpus = brute.rows(tables_dir, "corpus")
    splits = brute.split(corpus)
    vocab = brute.vocabulary(corpus, splits)
    terms = sorted(vocab, key=lambda t: vocab[t]["rank"])
    index = {t: i for i, t in enumerate(terms)}
    train = [r for r in corpus if splits[r["doc_id"]] == "train"]
    X = np.zeros((len(train), len(terms)))
    for i, r in enumerate(train):
        for t, w in brute.weights(r["text"], vocab).items():
            X[i, index[t]] = w
    y = np.array([1.0 if r["label"] == "verified" else 0.0 for r in train])
    w = _newton_logreg(X, y)
    got = {r["term"]: r["coef"] for r in training.train_classifier(spark, tables_dir).collect()}
    want = dict(zip(terms, w[:-1]))
    want[None] = w[-1]
    assert set(got) == set(want)
    for t, v in want.items():
        assert abs(got[t] - v) <= max(1e-4, 1e-3 * abs(v)), t


def _duck_corpus(tables_dir, sql):
    import duckdb
    con = duckdb.connect()
    con.execute(f"CREATE VIEW corpus AS SELECT * FROM read_parquet('{tables_dir}/corpus.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_split_and_ngrams_match_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    want = sorted(_duck_corpus(tables_dir, training.STRATIFIED_SPLIT_SQL))
    got = sorted(tuple(r) for r in training.stratified_split(spark, tables_dir).collect())
    assert got == want
    want = sorted(_duck_corpus(tables_dir, training.TEXT_NGRAMS_SQL))
    got = sorted(tuple(r) for r in training.text_ngrams(spark, tables_dir).collect())
    assert got == want


def test_explode_terms_edge_cases(spark):
    from collections import Counter

    from pyspark.sql import functions as F
    from crible.functions import text
    rows = [(1, None), (2, ""), (3, "a b c"), (4, "solo"), (5, "x aa y bb aa"), (6, "l'été à 4,7% b737")]
    df = text.with_tokens(spark.createDataFrame(rows, "k int, t string"), "t", "_toks")
    got = Counter((r["k"], r["term"]) for r in text.explode_terms(df, ["k"], "_toks").collect())
    want = Counter((k, term) for k, t in rows for term, n in brute.ngrams(t).items() for _ in range(n))
    assert got == want
    outer = text.explode_terms(df, ["k"], "_toks", outer=True).groupBy("k").agg(
        F.count(F.col("term")).alias("terms"), F.count(F.lit(1)).alias("rows")).collect()
    by_key = {r["k"]: (r["terms"], r["rows"]) for r in outer}
    assert set(by_key) == {k for k, _ in rows}
    for k, t in rows:
        assert by_key[k][0] == sum(brute.ngrams(t).values())


def test_training_vectors_are_made_without_python(spark):
    from crible.operators import model
    rows = spark.createDataFrame([([(4, 0.5), (1, 2.0)], 1.0), (None, 0.0)],
                                 "entries array<struct<index:int,weight:double>>, y double")
    vectors = model._sparse_vectors(rows, 6)
    got = {r["y"]: r["features"] for r in vectors.collect()}
    assert got[1.0].toArray().tolist() == [0, 2.0, 0, 0, 0.5, 0] and got[0.0].toArray().tolist() == [0] * 6
    assert "Python" not in vectors._jdf.queryExecution().toString()


def test_texts_are_scored_without_growing_into_terms(spark):
    from pyspark.sql import functions as F
    from crible.operators import scoring
    model = {"aa": (1.5, 2.0), "bb": (1.2, -1.0), "aa bb": (2.0, 0.5)}
    terms = spark.createDataFrame([(t, *v) for t, v in model.items()], "term string, idf double, coef double")
    meta = spark.createDataFrame([(0.25,)], "intercept double")
    texts = {1: "aa bb aa", 2: "cc", 3: "", 4: "bb", 5: "aa"}  # 4 ends with bb and 5 starts with aa: no pair
    got = scoring.probabilities(spark.createDataFrame(list(texts.items()), "seq long, text string").coalesce(1), terms, meta)
    for r in got.collect():
        raw = {t: (1 + math.log(n)) * model[t][0] for t, n in brute.ngrams(texts[r["seq"]]).items() if t in model}
        norm = math.sqrt(sum(w * w for w in raw.values())) or 1.0
        z = 0.25 + sum(w * model[t][1] for t, w in raw.items()) / norm
        assert math.isclose(r["p"], 1 / (1 + math.exp(-z)), rel_tol=1e-12)
    assert "Generate" not in got._jdf.queryExecution().toString()
