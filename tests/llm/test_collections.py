"""Near duplicates, benchmark leaks, page texts and URL lists."""

import random
from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest

from crible.llm import decontamination, main_text, near_duplicates, url_filter
from crible.llm.components import connected_components


def _text(rng, n, size=3000):
    return [f"w{rng.randrange(size)}" for _ in range(n)]


def _edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at:at + rng.randrange(2)] = [f"x{rng.randrange(10**6)}"] * rng.randrange(2)
    return words


def _plain_groups(rows):
    """Smallest id by links, over all pairs."""
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.fixture(scope="module")
def copies():
    rng = random.Random(11)
    texts = [None, "", "  "]
    passage = _text(rng, 40)
    for size in (1, 2, 4, 5, 6, 8, 9, 10, 13, 18, 25, 40, 60, 90, 150, 400):
        base = _text(rng, size)
        texts += [" ".join(base)] * 2 + [" ".join(base[1:])]
        texts += [" ".join(_edited(rng, base, rng.randint(0, max(1, size // 40)))) for _ in range(9)]
        texts += [" ".join(_text(rng, size) + passage) for _ in range(4)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_near_duplicates_equal_all_pairs(make_docs, copies, monkeypatch):
    want = _plain_groups(copies)
    assert len({g for n, g in want.values() if n}) < len(copies) - 60
    for block in (near_duplicates.BLOCK_SHINGLES, 400):  # the second splits families into blocks
        monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
        rows = near_duplicates.near_duplicates(make_docs(copies)).collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == want
        assert len(rows) == len(copies)


def test_similar_sets_share_a_used_key():
    rng = np.random.default_rng(5)
    for _ in range(1500):
        n = int(rng.choice([4, 5, 6, 8, 9, 10, 12, 14, 21, 22, 33, 49, 100, 400]))
        lost = int(rng.integers(0, n // 5 + 1))
        gained = int(rng.integers(0, max(1, (100 * (n - lost) - 80 * n) // 80 + 1)))
        a = np.unique(rng.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2))
        b = np.unique(np.concatenate([a[rng.permutation(n)[lost:]], rng.integers(0, 1 << 63, gained, dtype=np.uint64)]))
        if 100 * (n - lost) < 80 * (n + gained) or np.array_equal(a, b):
            continue
        met = False
        for band in set(near_duplicates.bands_of(len(a))) & set(near_duplicates.bands_of(len(b))):
            made = [near_duplicates.keys_of(s, band) for s in (a, b)]
            common = {k: rng.random() for keys, _ in made for k in keys.tolist()}
            used = [set(sorted(keys.tolist(), key=common.get)[ignore:]) for keys, ignore in made]
            met |= bool(used[0] & used[1])
        assert met


def test_shared_keys_across_batches(spark, monkeypatch):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        rng = random.Random(0)
        rows = [(rng.randrange(40) if i % 3 else 5, rng.randrange(60), 0, 0) for i in range(900)]
        keys = spark.createDataFrame(rows, "key long, set long, band int, ignore int")
        sets = defaultdict(set)
        for key, own, _, _ in rows:
            sets[key].add(own)
        found = near_duplicates.shared_keys(keys).collect()
        assert sorted((r["key"], r["set"], r["common"]) for r in found) == sorted(
            (k, s, len(g)) for k, g in sets.items() if len(g) > 1 for s in g)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_one_document_of_each_group_stays(make_docs, odd_docs, copies):
    kept = {r["doc_id"] for r in near_duplicates.drop_near_duplicates(make_docs(copies)).collect()}
    assert kept == {i for i, (_, g) in _plain_groups(copies).items() if i == g}
    groups = near_duplicates.near_duplicates(odd_docs).collect()
    assert len(groups) == odd_docs.count()
    assert all(r["component_id"] is None for r in groups if r["doc_id"] is None)
    assert near_duplicates.drop_near_duplicates(odd_docs).columns == odd_docs.columns
    assert near_duplicates.near_duplicates(odd_docs.limit(0)).count() == 0


def test_repeated_rows_become_one(make_docs):
    rng = random.Random(12)
    first, second, third, other = (" ".join(_text(rng, 60)) for _ in range(4))
    rows = [(1, first)] * 5 + [(None, first), (2, first)] + [(None, second)] * 4 + [(None, second + " more")]
    rows += [(3, third), (3, third + " more"), (3, other), (4, None), (4, None), (None, None), (None, None)]
    kept = [(r["doc_id"], (r["text"] or "").removesuffix(" more")) for r in near_duplicates.drop_near_duplicates(make_docs(rows)).collect()]
    assert sorted(kept, key=str) == sorted(
        [(1, first), (None, second), (3, third), (3, other), (4, ""), (None, ""), (None, "")], key=str)


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, j) for j in range(101, 140)] + [(7, 7), (None, 3)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 140)}


def test_edits_equal_full_table():
    rng = random.Random(1)
    for _ in range(400):
        item, text = ([rng.randrange(5) for _ in range(rng.randint(a, 14))] for a in (1, 0))
        row = [0] * (len(text) + 1)
        for i, word in enumerate(item, 1):
            before, row = row, [i]
            for j, other in enumerate(text, 1):
                row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (word != other)))
        assert decontamination.edits_inside(np.array(item, np.uint64), np.array(text, np.uint64))[0] == min(row)


def test_leaks_are_found_despite_edits(spark, make_docs, odd_docs):
    rng = random.Random(8)
    items = [(i, " ".join(_text(rng, rng.randint(12, 60)))) for i in range(60)]
    table = spark.createDataFrame(items + [(None, "x"), (99, None), (98, "too short")], "item_id long, text string")
    rows, want = [], {}
    for i in range(300):
        words = _text(rng, rng.randint(0, 200))
        if i % 2:
            item, text = items[i % 60]
            at = rng.randrange(len(words) + 1)
            words[at:at] = _edited(rng, text.split(), len(text.split()) // 10)
            want[i] = item
        rows.append((i, " ".join(words).upper() if i % 3 else ", ".join(words)))
    docs = make_docs(rows)
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(docs, table).collect()}
    assert found <= set(want.items()) and len(found) >= 0.97 * len(want)
    kept = {r["doc_id"] for r in decontamination.drop_leaks(docs, table).collect()}
    assert kept == {i for i, _ in rows} - {d for d, _ in found}
    assert decontamination.drop_leaks(odd_docs, table).count() == odd_docs.count()
    assert decontamination.find_leaks(docs, table.limit(0)).count() == 0


def test_short_items_are_found_inside_long_documents(spark, make_docs):
    rng = random.Random(21)
    items = [(i, _text(rng, 8 + i % 8)) for i in range(240)]
    table = spark.createDataFrame([(i, " ".join(words)) for i, words in items], "item_id long, text string")
    docs = make_docs([(i, " ".join(_text(rng, 50) + words + _text(rng, 50))) for i, words in items])
    found = {(r["doc_id"], r["item_id"], r["first_word"], r["end_word"], r["edits"])
             for r in decontamination.find_leaks(docs, table).collect()}
    assert found == {(i, i, 50, 50 + len(words), 0) for i, words in items}


def _most_edits(rng, words):
    """As many edits as are allowed, at different places."""
    out = [[w] for w in words]
    for at in rng.sample(range(len(words)), len(words) // 5):
        new = f"x{rng.randrange(10**9)}"
        out[at] = rng.choice([[], [new], [out[at][0], new], [new, out[at][0]]])
    return [w for own in out for w in own]


def test_recall_at_the_allowed_edits_for_every_length(spark, make_docs):
    rng = random.Random(4)
    items, rows = [], []
    for size in [*range(1, 25), 40]:
        for _ in range(100 if size > decontamination.SHORT_WORDS else 20):
            words = [f"i{len(items)}w{k}" for k in range(size)]
            items.append((len(items), " ".join(words)))
            rows.append((len(rows), " ".join(_text(rng, 30) + _most_edits(rng, words) + _text(rng, 30))))
    table = spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(make_docs(rows), table).collect()}
    assert {d for d, _ in found} >= {i for i, text in items if len(text.split()) <= decontamination.SHORT_WORDS}
    assert all(d == i for d, i in found)
    by_length = defaultdict(list)
    for i, text in items:
        by_length[len(text.split())].append((i, i) in found)
    assert min(map(np.mean, by_length.values())) >= 0.9, {n: np.mean(v) for n, v in by_length.items()}
    # A few words speak against no document.
    kept = {r["doc_id"] for r in decontamination.drop_leaks(make_docs(rows), table).collect()}
    assert kept >= {i for i, text in items if len(text.split()) < decontamination.TELLING_WORDS}


# A made-up page with the frames that surround articles.
PAGE = """<!DOCTYPE html><html><head><title>T</title><script>if (a < b) { x = "</p>"; }</script></head><body>
<header class="top"><a href="/">Home</a></header><nav><ul><li><a href="/a">A</a></li></ul></nav>
<div class="cookie-notice">We use cookies on this site</div>{open}<header><h1>Big &amp; <i>small</i></h1></header>
<p>First   paragraph\n of text &lt;here&gt;.<br>Next line.<div class="ad">Buy now</div><p>Second one, with more words in it.
<form><input name="q"><button>Go</button></form><!-- hidden <p>words</p> --></p>{close}
<section id="comments"><p>Nice article, thanks a lot!</p></section><aside>Other things to read</aside>
<footer>&copy; all of us</footer></body></html>"""
TEXT = "Big & small\nFirst paragraph of text <here>. Next line.\nSecond one, with more words in it."


def test_main_text_of_framed_pages(spark):
    marked, plain = PAGE.replace("{open}", "<article>").replace("{close}", "</article>"), PAGE.replace("{open}", "").replace("{close}", "")
    pages = spark.createDataFrame(
        [(1, "u", marked), (2, "u", None), (3, None, ""), (None, "u", marked), (4, "u", "<" * 5000 + '<a "' * 5000), (4, "u", "bare words")],
        "page_id long, url string, html string")
    weights = main_text.train(pages)
    rows = [(r["page_id"], r["text"]) for r in main_text.extract_main_text(pages, weights).collect()]
    assert len(rows) == 6 and rows.count((1, TEXT)) == 1 and (None, TEXT) in rows
    assert (2, "") in rows and (3, "") in rows and (4, "bare words") in rows
    text = main_text.main_text(plain.replace("<header><h1>", "<h1>").replace("</h1></header>", "</h1>"), weights)
    assert text == TEXT
    assert main_text.train(pages.limit(0)) == {"word": 1.0}


@pytest.mark.parametrize("page", [
    '<div class="content has-sidebar"><article><p>{}</p></article></div>',
    '<div class="content has-sidebar"><p>{}</p></div>',
    '<main><div class="sidebar-right"><article><p>{}</p></article><div class="related"><article>x</article></div></div></main>',
    '<form id="page"><main><p>{}</p></main></form>',
    '<p class="notice">x<p>{}</p>',
    '<p class="notice">x<div>{}</div>',
    '<ul><li class="menu">x<li>{}</ul>',
    '<ul><li class="menu">x<ul><li>x</li></ul>x</ul><p>{}</p>',
    '<table><tr><td class="menu">x<td>{}</table>',
    '<dl><dt class="ad">x<dd>{}</dl>',
    '<div><span class="ad">x</div><p>{}</p>',
    '<svg/><p>{}</p><svg><text>x</text></svg>',
    '<object data="a/b" /><p>{}</p>',
    '<iframe src=http://a.example/>x</iframe><p>{}</p>',
])
def test_articles_survive_the_markup_around_them(page):
    text = "several words of the article"
    assert main_text.main_text(page.format(text), {"word": 1.0}) == text


def test_best_region_is_the_maximum(spark):
    rng = random.Random(3)
    weights = {"word": 1.0, "p": -1.5}
    for _ in range(200):
        page = "".join(rng.choice(["<p>", "a ", "b ", "c "]) for _ in range(12))
        scores = [-1.5 if t == "<p>" else 1.0 for t in page.replace("<p>", "|<p>|").replace(" ", " |").split("|") if t]
        best = max((sum(scores[i:j]) for i in range(13) for j in range(i, 13)), default=0)
        text = main_text.main_text(page, weights)
        assert len(text.split()) - 1.5 * text.count("\n") >= best - 1e-9


def test_url_lists_as_of_fetch_time(spark):
    day = [datetime(2024, 1, d) for d in range(1, 29)]
    entries = [("example.com", day[4], "block"), ("example.com", day[9], "remove"), ("example.com", day[9], "remove"),
               ("http://Safe.example.com/", day[2], "allow"), ("example.com/bad", day[11], "block"), ("tie.test", day[3], "allow"),
               ("tie.test", day[3], "block"), (None, day[1], "block"), ("example.com", None, "block"), ("x.test", day[1], None)]
    hosts = ["example.com", "www.example.com", "safe.example.com", "notexample.com", "tie.test"]
    captures = [(i, f"https://user@{h.upper()}:80{p}?q#f", day[d]) for i, (h, p, d) in enumerate(
        (h, p, d) for h in hosts for p in ("", "/", "/bad/page.html", "/badly") for d in (0, 4, 8, 9, 12))]
    captures += [(900, None, day[5]), (901, "https://example.com/", None), (None, "https://example.com/", day[5]),
                 (902, "https://example.com/", day[5]), (902, "https://example.com/", day[5]), (903, "", day[5])]

    def blocked(url, at):
        if url is None or at is None:
            return False
        place = url.lower().removeprefix("https://").removeprefix("user@").split("?")[0].replace(":80", "").rstrip("/")
        host, best = place.split("/")[0], None
        for pattern in {"example.com", "safe.example.com", "example.com/bad", "tie.test"}:
            covers = (place + "/").startswith(pattern + "/") if "/" in pattern else ("." + host).endswith("." + pattern)
            dated = [(t, {"block": 2, "allow": 1, "remove": 0}[a], a) for p, t, a in entries
                     if p and t and a and p.lower().removeprefix("http://").rstrip("/") == pattern and t <= at]
            if covers and dated and max(dated)[2] != "remove":
                best = max(best or (0, ""), (len(pattern), max(dated)[2]))
        return best is not None and best[1] == "block"

    rows = url_filter.filter_captures(spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
                                      spark.createDataFrame(entries, "pattern string, listed_at timestamp, action string")).collect()
    assert sorted((str(r["page_id"]), r["blocked"]) for r in rows) == sorted((str(i), blocked(u, t)) for i, u, t in captures)
    assert any(r["blocked"] for r in rows)
