"""Fingerprints of shifted, contained and unrelated texts."""

import random

from pyspark.sql import functions as F

from gasgrid.llm.chunks import LEAST, MOST, chunk_ends, contained, containment, fingerprint, fingerprint_text


def prose(seed, n):
    dice = random.Random(seed)
    return " ".join("".join(dice.choices("abcdefghij", k=dice.randint(2, 9))) for _ in range(n))


def test_boundaries_depend_on_nearby_text_only():
    text = prose(8, 300_000).encode()                    # longer than one hashed block
    ends = chunk_ends(text)
    assert ends[-1] == len(text)
    assert all(LEAST <= b - a <= MOST for a, b in zip([0, *ends[:-2]], ends[:-1]))
    moved = {e - 7 for e in chunk_ends(b"7 bytes" + text)}
    assert len(moved & set(ends)) > 0.999 * len(ends)


def test_containment():
    a, b = prose(9, 2000), prose(10, 2000)
    assert contained(fingerprint_text(a), fingerprint_text(a)) == 1
    assert contained(fingerprint_text(a), fingerprint_text(b)) < 0.05
    assert contained(fingerprint_text(a), fingerprint_text(b + a[3000:6000] + b)) > 0.2
    assert contained(fingerprint_text(a[:2000]), fingerprint_text("x" + a)) > 0.9


def test_short_texts_share_what_is_equal():
    texts = [prose(seed, 30)[:n] for n in range(20, 101) for seed in (n, 1000 + n)]
    near = [contained(fingerprint_text(t), fingerprint_text(t[:len(t) - len(t) // 3] + prose(
        5000 + i, 30)[:len(t) // 3])) for i, t in enumerate(texts)]
    apart = [contained(fingerprint_text(t), fingerprint_text(u)) for t, u in zip(texts, texts[1:])]
    assert sum(n > 0 for n in near) > 0.9 * len(near) and 0.45 < sum(near) / len(near) < 0.7
    assert sum(apart) / len(apart) < 0.02


def test_odd_rows(documents, odd_rows):
    docs = documents(odd_rows)
    found = docs.select("doc_id", fingerprint("text").alias("f")).select(
        "doc_id", "f", containment("f", F.lit("")).alias("to_empty"), containment("f", "f").alias("own"))
    rows = found.collect()
    assert len(rows) == len(odd_rows) and {r.own for r in rows} == {1.0}
    assert {r.doc_id for r in rows if r.to_empty} == {1, 2}
    assert len({r.f for r in rows if r.doc_id == 4}) == 1
