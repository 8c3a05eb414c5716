"""Fingerprints bit by bit, and groups against a comparison of all pairs."""

import random
import re

import pytest
import xxhash

from gasgrid.llm import simhash
from gasgrid.llm.components import connect


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_roots(values, max_bits):
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for v in values:
        for w in values:
            if v < w and ((v ^ w) & (2 ** 64 - 1)).bit_count() <= max_bits:
                a, b = sorted((find(v), find(w)))
                root[b] = a
    return {v: find(v) for v in values}


def test_fingerprints_and_groups_of_texts(documents, odd_rows):
    words = [f"w{i}" for i in range(400)]
    near = [(200 + i, " ".join([*words, *["END"] * (i % 2)])) for i in range(6)]
    rows = [*odd_rows, *near]
    found = simhash.near_duplicate_groups(documents(rows)).collect()
    assert len(found) == len(rows)
    wanted = {i: plain_fingerprint(t) for i, t in rows}
    assert all(r.fingerprint & (2 ** 64 - 1) == wanted[r.doc_id] for r in found)
    roots = plain_roots(set(wanted.values()), 4)
    for r in found:
        ids = [i for i, v in wanted.items() if i is not None and roots[v] == roots[wanted[r.doc_id]]]
        assert r.component_id == min(ids, default=None)


@pytest.mark.parametrize("max_bits", [3, 4])
@pytest.mark.parametrize("crowded", [1, 256])
def test_links_connect_what_all_pairs_connect(spark, monkeypatch, max_bits, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    dice, values = random.Random(3), set()
    for _ in range(30):
        v = dice.getrandbits(64)
        for _ in range(8):
            values.add(v - (v >> 63 << 64))
            for _ in range(dice.randint(1, 6)):
                v ^= 1 << dice.randrange(64)
    frame = spark.createDataFrame([(v,) for v in values], "v long")
    found = {r.node: r.root for r in connect(simhash.links(frame, max_bits)).collect()}
    assert {v: found.get(v, v) for v in values} == plain_roots(values, max_bits)


def test_one_of_each_group_stays(documents, odd_rows):
    docs = documents([*odd_rows, (None, "no id at all")])
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 5, 6, 7, 8]
    # Without an id, a copy of a document that has one goes too.
    more = documents([*odd_rows, (None, "one word"), (None, "two words"), (None, "TWO  words"), (9, "two words more")])
    assert sorted((r.doc_id or 0, r.text) for r in simhash.one_of_each_group(more).collect() if r.doc_id in (None, 4, 9)) in [
        [(0, "no id at all"), (0, t), (4, "one word"), (9, "two words more")] for t in ("two words", "TWO  words")]
    assert simhash.one_of_each_group(documents([])).count() == 0
