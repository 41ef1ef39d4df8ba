"""Packing, token counts, personal data, secrets, quality and toxicity of documents."""

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from crible.llm import packing, personal_data, quality, secrets, token_counts, toxicity

ODD_ROWS = 10


def _words(rng, n, size=400):
    return " ".join(f"{'abcdefghij'[rng.randrange(10)]}w{rng.randrange(size)}" for _ in range(n))


def _model_file(tokenizer_dir):
    return os.path.join(tokenizer_dir, "piece_bpe_32k.model")


def test_prefix_counts_equal_encoding_every_prefix(tokenizer_dir):
    counter = token_counts.PrefixCounter(_model_file(tokenizer_dir))
    rng = random.Random(4)
    texts = ["", " ", "a  b", " a", "a ", "\n\n a", "a \n b", "▁a b▁ c", "漢字 🤖 <s> ﬁ①\t\x00x", "aaaaaaaaaaaaaaaaaaaa  ",
             "The internationalization of  prefixes,\nline by line."]
    texts += ["".join(rng.choice(" \nabeht▁é漢.-<s>1") for _ in range(rng.randint(1, 50))) for _ in range(300)]
    for text in texts:
        want = [len(counter.model.encode(text[:n])) for n in range(len(text) + 1)]
        assert counter.prefix_counts(text) == want
        for budget in (1, 6, 20):
            assert counter.fitting(text, budget) == max(n for n, tokens in enumerate(want) if tokens <= budget)


def test_counts_come_from_the_walk_over_prefixes(tokenizer_dir, monkeypatch):
    counter = token_counts.PrefixCounter(_model_file(tokenizer_dir))
    walked, walk = [], counter._walk
    monkeypatch.setattr(counter, "_walk", lambda chunk: walked.append(chunk) or walk(chunk))
    texts = ["prefix by prefix\nby  prefix", "by prefix"]
    assert counter.counts(texts) == [len(counter.model.encode(t)) for t in texts]
    assert sorted(walked) == sorted({c for t in texts for c in counter.chunks(t)})


def test_token_counts_of_odd_rows(odd_docs, tokenizer_dir):
    import sentencepiece
    rows = token_counts.count_tokens(odd_docs, _model_file(tokenizer_dir), budget=5).collect()
    assert len(rows) == ODD_ROWS
    model = sentencepiece.SentencePieceProcessor(model_file=_model_file(tokenizer_dir))
    by_size = {r["n_bytes"]: r for r in rows}
    for text in ("", "twice told", "é ü 漢字 🤖 <|endoftext|>"):
        row = by_size[len(text.encode())]
        assert row["n_tokens"] == len(model.encode(text)) and row["over_limit"] == (row["n_tokens"] > 5)
    assert len(token_counts.prefix_tables(odd_docs, _model_file(tokenizer_dir)).collect()) == ODD_ROWS


def test_packing_places_every_token_once(make_docs, odd_docs, tokenizer_dir):
    from tokenizers import Tokenizer
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rng = random.Random(1)
    texts = {i: _words(rng, rng.choice([0, 3, 40, 900])) for i in range(60)}
    texts[61] = "İstanbul İ. aİb DİYARBAKIR ǅ ﬁne Straße"
    texts[60] = "It's THE end., <|endoftext|> É…, naïve (x) 12,5 don't"
    pieces = packing.pack(make_docs(texts.items()), path, length=256, shard_tokens=6000).collect()
    found, sequences = defaultdict(dict), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p["ids"], "<u4")
        assert len(ids) == p["length"] > 0
        found[p["doc_id"]][p["start"]] = ids
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    for doc, text in texts.items():
        want = tokenizer.encode(text, add_special_tokens=False).ids + [1]
        assert np.concatenate([found[doc][s] for s in sorted(found[doc])]).tolist() == want
        assert sum(map(len, found[doc].values())) == len(want)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    tokens = sum(p["length"] for p in pieces)
    assert len(sequences) * 256 < tokens * 1.15
    rows = sorted(texts.items(), key=lambda r: r[1])
    assert sorted(packing.pack(make_docs(rows).coalesce(1), path, length=256, shard_tokens=6000).collect()) == sorted(pieces)
    odd = packing.pack(odd_docs, path).collect()
    assert sum(p["start"] == 0 for p in odd) == ODD_ROWS


def test_related_documents_meet_across_shards(make_docs, tokenizer_dir):
    from tokenizers import Tokenizer
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    telling = [t for t in Tokenizer.from_file(path).get_vocab() if t.isalpha() and t.islower() and len(t) > 6]
    rng = random.Random(9)
    docs = [(i, " ".join([sorted(telling)[i % 100], *rng.choices(["one", "two", "three", "four", "five"], k=60)])) for i in range(500)]
    together = defaultdict(set)
    for p in packing.pack(make_docs(docs), path, length=310, shard_tokens=2000).collect():
        together[p["doc_id"]].add(p["sequence_id"])
    met = [bool(together[i] & together[i + 100]) for i in range(400)]
    assert len({s >> 32 for own in together.values() for s in own}) > 8 and np.mean(met) > 0.4


def test_packing_prefers_related_documents():
    rng = np.random.default_rng(0)
    docs = [rng.integers(t * 100, t * 100 + 100, 50) for t in (0, 1, 2, 3) * 10]
    found = np.bincount(np.concatenate([np.unique(d) for d in docs]), minlength=400)
    idf = np.log1p((len(docs) - found + 0.5) / (found + 0.5))
    together = defaultdict(list)
    for doc, _, _, sequence, _ in packing.fill_sequences(docs, idf, 250):
        together[sequence].append(doc % 4)
    assert sum(len(set(t)) == 1 for t in together.values()) >= len(together) - 4


def test_packing_fills_long_sequences_with_related_documents():
    rng = np.random.default_rng(1)
    docs = [rng.integers(t * 30, t * 30 + 30, 20) for t in (0, 1, 2, 3) * 40]
    found = np.bincount(np.concatenate([np.unique(d) for d in docs]), minlength=120)
    idf = np.log1p((len(docs) - found + 0.5) / (found + 0.5))
    together = defaultdict(list)
    for doc, _, _, sequence, _ in packing.fill_sequences(docs, idf, 400):
        together[sequence].append(doc % 4)
    assert len(together) == 8 and sum(len(set(t)) == 1 for t in together.values()) >= 5


# The identifiers below are made up for these tests.
PRIVATE = ["mail ann@example.org or a@b.c_d@e.fg now", "@x a@b @@ q@w.e.", "from 10.0.0.1 to 1.2.3.4.5.6.7.8 and 999.1.1.1 007.0.0.255",
           "card 4111 1111 1111 1111 or 4111-1111-1111-1112, 12345", "call +1 (743) 555-3824 or +12 34 or +123456789", "1" * 5000 + ".2.3",
           "x" * 3000 + "@" + "y" * 3000 + ".z"]


def _plain_entities(text):
    """The same rules by unanchored patterns, one after the other."""
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        d = [int(c) for c in m[0] if c.isdigit()][::-1]
        if 13 <= len(d) <= 19 and sum(x if i % 2 == 0 else x * 2 // 10 + x * 2 % 10 for i, x in enumerate(d)) % 10 == 0:
            found.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return found


def test_entities_equal_plain_patterns():
    rng = random.Random(3)
    noise = ["".join(rng.choice("ab1@.+- _%(2") for _ in range(60)) for _ in range(3000)]
    for text in PRIVATE[:5] + noise:
        assert personal_data.find_entities(text) == _plain_entities(text)
    assert personal_data.find_entities(PRIVATE[5]) == []
    assert len(personal_data.find_entities(PRIVATE[6])) == 1


def test_revealing_words_are_found_and_taken_out(make_docs, odd_docs):
    rng = random.Random(5)
    rows = [(i, _words(rng, 60)) for i in range(300)]
    for i in range(5):  # one word stands only beside this address
        rows.append((1000 + i, f"{_words(rng, 12)} write to Zorblatt kate@example.org {_words(rng, 12)}"))
    docs = make_docs(rows)
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(docs).collect()}
    assert len(found) == len(rows) and found[0]["words"] is None
    text = dict(rows)[1000]
    assert [text[w["start"]:w["end"]] for w in found[1000]["words"] if w["removed"]].count("Zorblatt") == 1
    clean = {r["doc_id"]: r for r in personal_data.sanitise(docs).collect()}
    assert "[email]" in clean[1000]["text"] and "Zorblatt" not in clean[1000]["text"]
    assert clean[0]["text"] == dict(rows)[0] and clean[1000]["n_chars"] == len(clean[1000]["text"])
    odd = personal_data.sanitise(odd_docs)
    assert odd.count() == ODD_ROWS and odd.columns == odd_docs.columns
    assert personal_data.find_personal_data(odd_docs).count() == ODD_ROWS


def test_revealing_words_are_found_whatever_touches_them(make_docs):
    rng = random.Random(6)
    rows = [(i, _words(rng, 60)) for i in range(300)]
    # Made-up names and addresses.
    names = ["Tolland-Marwick", "d'Annavel", "<b>Zorblatt</b>", "name=Quibbley"]
    rows += [(1000 + 10 * n + i, f"{_words(rng, 12)} {name} kate{n}@example.org {_words(rng, 12)}")
             for n, name in enumerate(names) for i in range(5)]
    clean = {r["doc_id"]: r["text"] for r in personal_data.sanitise(make_docs(rows)).collect()}
    for i, text in clean.items():
        assert not re.search("Tolland|Marwick|Annavel|Zorblatt|Quibbley", text), i


def test_revealing_words_are_taken_out_of_the_whole_document(make_docs):
    rng = random.Random(7)
    rows = [(i, _words(rng, 60)) for i in range(300)]
    # Made-up names and address; Quibbley never stands near the address.
    rows += [(1000 + i, f"ZORBLATT and Quibbley {_words(rng, 40)} Zorblatt kate@example.org {_words(rng, 40)} zorblatt")
             for i in range(5)]
    docs = make_docs(rows + rows[-1:])
    clean = [(r["doc_id"], r["text"]) for r in personal_data.sanitise(docs).collect()]
    assert len(clean) == len(rows) + 1 and dict(clean)[0] == rows[0][1]
    assert not [i for i, text in clean if re.search("zorblatt|quibbley", text, re.IGNORECASE)]
    assert personal_data.find_personal_data(docs).count() == len(rows) + 1


def test_secrets_by_pattern_and_by_randomness(make_docs, odd_docs):
    # Made-up credentials.
    text = 'Secret_key API_KEY = "abc-123456" password: short token=xſecret=abcdefgh AKIA' + "Q" * 18 + " " + "0f" * 13
    assert [s for s, _ in secrets.find_credentials(text)] == [
        ("assign", text.index("API_KEY"), text.index('" password')), ("access", text.index("AKIA"), text.index("AKIA") + 22),
        ("hex", text.index("0f0f"), len(text))]
    rng = random.Random(7)
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"

    def key():
        return "".join(rng.choice(alphabet) for _ in range(28))

    syllables = ["get", "user", "name", "Set", "list", "of", "_id", "Item", "count", "max", "page", "_to", "Index"]
    samples = [(key(), 1) for _ in range(300)] + [("".join(rng.sample(syllables, 5)), 0) for _ in range(300)]
    session = odd_docs.sparkSession
    planted = [(i, f"use {key()} here") for i in range(40)]
    plain = [(100 + i, f"call {''.join(rng.sample(syllables, 6))}_2 here") for i in range(40)]
    labelled = session.createDataFrame(samples + [(None, 1)], "value string, label int")
    found = {r["doc_id"]: r["random"] for r in secrets.find_secrets(make_docs(planted + plain), labelled).collect()}
    assert sum(bool(found[i]) for i, _ in planted) >= 38 and sum(bool(found[i]) for i, _ in plain) <= 2
    assert secrets.find_secrets(odd_docs).count() == ODD_ROWS


def _plain_quality(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, repeated = defaultdict(list), set()
    for i in range(len(words) - 7):
        seen[tuple(words[i:i + 8])].append(i)
    for places in seen.values():
        if len(places) > 1:
            repeated |= {p + k for p in places for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_quality_counts_equal_plain_counts():
    rng = random.Random(2)
    for _ in range(300):
        text = "".join(rng.choice(["a", "b", "é ", " ", "\n", "a b ", "|", "\x1c", " ", "\r"]) for _ in range(rng.randint(0, 200)))
        assert tuple(quality.measure(text)[0]) == _plain_quality(text)


def test_viterbi_finds_the_best_labelling():
    rng = np.random.default_rng(0)
    for _ in range(50):
        model = quality.LineModel(rng.normal(size=quality.FEATURES), rng.normal(size=(2, 2)))
        lines = rng.normal(size=(7, quality.FEATURES))

        def score(labels):
            return ((lines @ model.weights) * labels).sum() + sum(model.moves[a, b] for a, b in zip(labels, labels[1:]))

        best = max(score([n >> i & 1 for i in range(7)]) for n in range(128))
        assert score(model.decode([tuple(x) for x in lines])) == pytest.approx(best)


def test_quality_on_held_out_documents(spark, sf001, odd_docs):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    even = labels.where("doc_id % 2 = 0")
    model = quality.train(docs, even)
    rows = quality.judge(docs, model).join(labels.where("doc_id % 2 = 1"), "doc_id").where("not base_failed").collect()
    assert np.mean([r["kept"] == bool(r["quality"]) for r in rows]) > 0.97
    judged = quality.judge(odd_docs, model)
    assert judged.count() == ODD_ROWS and judged.where("n_words = 0 and kept").count() == 0
    kept = quality.keep_good(odd_docs, model)
    assert kept.columns == odd_docs.columns and kept.count() == judged.where("kept").count()
    assert quality.judge(docs.limit(0), quality.train(docs.limit(0), labels)).count() == 0
    # Without labels of both kinds the plain counts decide.
    for usable in (labels.limit(0), labels.where("quality = 0"), labels.where("quality = 1"), labels.where("doc_id < 0")):
        plain = quality.judge(docs, quality.train(docs, usable))
        assert plain.where("kept = base_failed").count() == 0 < plain.where("kept").count()


def test_toxicity_on_held_out_documents(spark, make_docs, odd_docs):
    rng = random.Random(6)
    insults = ["grumbok", "snarvel", "plidder", "dromkin"]  # made-up insults

    def text(toxic):
        parts = [_words(rng, 8) + "." for _ in range(rng.randint(1, 12))]
        if toxic:
            parts.insert(rng.randrange(len(parts) + 1), f"{_words(rng, 3)} {rng.choice(insults)} {_words(rng, 2)}.")
        return " ".join(parts)

    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(1200)]
    docs = make_docs([r[:2] for r in rows])
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 800] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    scored = {r["doc_id"]: r["predicted"] for r in toxicity.score_documents(docs, model).collect()}
    assert np.mean([scored[i] == y for i, _, y in rows if i >= 800]) > 0.97
    found = toxicity.offending_sentences(docs, model).collect()
    assert found and np.mean([any(w in r["sentence"] for w in insults) for r in found]) > 0.97
    odd = toxicity.score_documents(odd_docs, model)
    assert odd.count() == ODD_ROWS and odd.where("not score between 0 and 1").count() == 0
    assert toxicity.train(docs.limit(0), labels).score("anything at all.") < 0.5
    # Harmless sentences never add up; mixed ones score as a plain noisy-or over what exceeds a harmless one.
    clean = ". ".join(_words(rng, 5) for _ in range(5000))
    assert model.score(clean) < 0.5 < model.score(f"{clean}. you {insults[0]}. {clean}")
    for _, mixed, _ in rows[:50]:
        quiet, base = 1.0, model.sentence_scores("zz")[0]
        for p in model.sentence_scores(mixed):
            quiet *= min(1.0, (1 - p) / (1 - base))
        assert model.score(mixed) == pytest.approx(1 - (1 - base) * quiet, abs=1e-9)


def test_many_spans_in_one_text_take_linear_time():
    import time

    from crible.llm.spans import overlap_test
    start = time.time()
    text = " ".join(f"name{i} user{i}@example.org 0123456789abcdef0123456789abc{i:05d} keyWithoutSpan{i}abcdef" for i in range(50_000))
    assert len(personal_data._contexts(text, personal_data.find_entities(text))[1]) == 50_000
    assert len(secrets._suspects(text, [s for s, _ in secrets.find_credentials(text)])) == 50_000
    assert time.time() - start < 20
    rng = random.Random(4)
    spans = [("x", a, a + rng.randint(1, 9)) for a in rng.sample(range(500), 60)]
    test = overlap_test(spans)
    for a in range(510):
        for b in (a + 1, a + 7):
            assert test(a, b) == any(s < b and a < e for _, s, e in spans)


def test_spans_digest(spark, sf001):
    from crible.llm import jobs
    docs = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    for row in jobs.personal_data_spans(spark, sf001).collect():
        base = _plain_entities(docs[row["doc_id"]])
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in base)
        assert row["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert row["spans"].startswith(listed) and row["n_email"] == sum(k == "email" for k, _, _ in base)
