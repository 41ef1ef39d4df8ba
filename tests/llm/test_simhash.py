"""Fingerprint groups, compared with all pairs, and their parts."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from crible.llm import simhash


def _plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    hashes = [xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _plain_groups(codes):
    """Smallest id by links, over all pairs of ``{id: code}``."""
    group = {i: i for i in codes}
    for a in sorted(codes):
        for b in codes:
            if a < b and (codes[a] ^ codes[b]).bit_count() <= 3 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def _variants(rng, code, bits, n):
    out = []
    for _ in range(n):
        for b in rng.sample(range(64), rng.randint(0, bits)):
            code ^= 1 << b
        out.append(code)
    return out


def test_documents_equal_all_pairs(make_docs):
    rng = random.Random(3)
    texts = [None, "", " \n", "A", "a", "b c", "B C d"]
    for size in (3, 20, 200, 2000):
        for _ in range(8):
            words = [f"w{rng.randrange(500)}" for _ in range(size)]
            texts += [" ".join(words), " ".join(words).upper(), "\t".join(words[1:]), " ".join(words + ["more"])]
    codes = {i: _plain_fingerprint(t) for i, t in enumerate(texts)}
    want = {i: (f"{codes[i]:016x}", g) for i, g in _plain_groups(codes).items()}
    assert len(set(want.values())) < len(texts) - 30
    got = {r[0]: tuple(r[1:]) for r in simhash.similar_documents(make_docs(list(enumerate(texts)))).collect()}
    assert got == want


@pytest.mark.parametrize("chunk_rows, many_pairs", [(simhash.CHUNK_ROWS, simhash.MANY_PAIRS), (40, 500)])
def test_links_of_dense_and_hot_groups_equal_all_pairs(spark, monkeypatch, chunk_rows, many_pairs):
    # Codes that share one part, chains of near ones, and unrelated ones; the second run cuts hot values into chunks.
    from crible.llm.components import connected_components
    monkeypatch.setattr(simhash, "CHUNK_ROWS", chunk_rows)
    monkeypatch.setattr(simhash, "MANY_PAIRS", many_pairs)
    rng = random.Random(8)
    codes = {rng.getrandbits(64) for _ in range(300)} | {rng.getrandbits(48) << 16 | 77 for _ in range(300)}
    codes |= {c for _ in range(12) for c in _variants(rng, rng.getrandbits(64), 3, 12)}
    codes |= {1 << b | 1 << c for b in range(64) for c in range(6)}
    signed = np.array(sorted(codes), np.uint64).view(np.int64).tolist()
    table = spark.createDataFrame([(c,) for c in signed], "code long").repartition(3)
    total, both = simhash.bit_pairs(table)
    assert total == len(codes) and both[0, 0] == sum(c & 1 for c in codes)
    rows = simhash.index_rows(table, simhash.grouped_bits(total, both))
    links = rows.groupBy("key").applyInArrow(simhash.compared, "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    groups = _plain_groups({c: c % 2**64 for c in signed})
    assert {c: got.get(c, c) for c in signed} == groups and len(set(groups.values())) < len(codes) - 300


def test_thresholds_cover_the_distance_at_least_cost():
    rng = np.random.default_rng(1)
    parts = [list(range(p, 64, 4)) for p in range(4)]
    codes = rng.integers(0, 1 << 62, 1500) & ~np.where(np.arange(1500) < 900, 0x1111111111111111, 0)
    values = simhash.part_values(codes, parts)
    counts = np.stack([np.bincount(v, minlength=1 << 16) for v in values])
    costs = simhash.candidate_costs(counts, parts)
    chosen = simhash.thresholds(values, costs)
    assert (chosen.sum(axis=0) == 3 - 4 + 1).all() and (chosen[0, :900] == -1).all()
    every = [t for t in np.ndindex(4, 4, 4, 4) if sum(t) == 4]
    for i in range(0, 1500, 100):
        cost = [sum(costs[p, t[p], values[p, i]] for p in range(4)) for t in every]
        assert min(cost) == pytest.approx(sum(costs[p, chosen[p, i] + 1, values[p, i]] for p in range(4)))


def test_odd_documents(odd_docs, make_docs):
    rows = simhash.similar_documents(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    by_id = {r["doc_id"]: r for r in rows}
    assert by_id[1]["fingerprint"] == "0" * 16 and by_id[2]["component_id"] == by_id[3]["component_id"] == 1
    assert by_id[None]["component_id"] is None and len(by_id[None]["fingerprint"]) == 16
    assert simhash.similar_documents(make_docs([])).collect() == []
