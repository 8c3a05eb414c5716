"""Spans against a plain search with Python's patterns; account numbers and masking by example."""

import random
import re

from pyspark.sql import functions as F

from gasgrid.llm.personal_data import BASE, find_spans, redacted
from gasgrid.llm.tables import texts

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def luhn(number):
    total = 0
    for i, c in enumerate(reversed(number)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def plain_spans(text):
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            number = re.sub("[^0-9]", "", m.group())
            if {"email": True, "ip": kind != "ip" or all(int(p) < 256 for p in m.group().split(".")),
                "card": 16 <= len(number) <= 19 and luhn(number),
                "phone": 8 <= len(number) <= 15}[kind]:
                yield kind, m.start(), m.end()


def test_base_spans_equal_a_plain_search(documents, odd_rows):
    dice = random.Random(1)
    # Made up: fragments that look like personal data, glued together at random.
    parts = ["4111 1111 1111 1111", "4111-1111-1111-1112", "a.b@c-d.example", "x@y", "@", ".", "+", "-",
             " ", "10.0.0.1", "300.1.2.3", "1.2.3.4.5.6.7.8", "+49 (0)30 1234567", "😀", "007", "_", "é",
             "5555555555554444", "\n", "+1", "%a@b.c", "6011 0009 9013 9424 000"]
    rows = odd_rows + [(100 + i, "".join(dice.choices(parts, k=12))) for i in range(1500)]
    found = find_spans(texts(documents(rows))).collect()
    assert len(found) == len(rows)
    seen = {(r.doc_id, r.text): [(s.kind, s.start, s.end) for s in r.spans if s.kind in BASE]
            for r in found}
    for i, text in rows:
        assert seen[i, text or ""] == list(plain_spans(text)), text


def test_account_numbers_need_their_check_digits(documents):
    # Made-up documents around a well-known specimen account number.
    rows = [(1, "IBAN DE89 3704 0044 0532 0130 00 thanks"), (2, "IBAN DE88 3704 0044 0532 0130 00"),
            (3, "social security 123-45-6789"), (4, "part 123-45-6789")]
    found = {r.doc_id: [s.kind for s in r.spans] for r in find_spans(texts(documents(rows))).collect()}
    assert "iban" in found[1] and "iban" not in found[2]
    assert found[3] == ["ssn"] and found[4] == []


def test_context_is_shared_and_may_follow(documents):
    # Made-up numbers, and a specimen account number before a bank code.
    many = [f"{n}-45-6789" for n in range(123, 163)]
    rows = [(1, "SSN: 123-45-6789, 234-56-7890"), (2, "SSN: " + ", ".join(many)),
            (3, "123-45-6789 is a social security number"), (4, "; ".join(many) + " (SSN)"),
            (5, "IBAN DE89 3704 0044 0532 0130 00 BIC COBADEFF"), (6, ", ".join(many)),
            (7, "SSN 123-45-6789. " + "Then follows another text. " * 3 + "Part 234-56-7890")]
    found = {r.doc_id: [(s.kind, r.text[s.start:s.end]) for s in r.spans if s.kind in ("ssn", "iban")]
             for r in find_spans(texts(documents(rows))).collect()}
    every = [("ssn", m) for m in many]
    assert found == {1: [every[0], ("ssn", "234-56-7890")], 2: every, 3: every[:1], 4: every,
                     5: [("iban", "DE89 3704 0044 0532 0130 00")], 6: [], 7: every[:1]}
    clean = {r.doc_id: r.text for r in redacted(documents(rows)).collect()}
    assert clean[1] == "SSN: <ssn>, <ssn>" and clean[5] == "IBAN <iban> BIC COBADEFF"


def test_masking_keeps_all_else(documents, odd_rows):
    # Made-up addresses.
    rows = [*odd_rows, (50, "Ask a@b.example or 10.0.0.1!"), (51, "é😀 c@d.example")]
    docs = documents(rows)
    clean = redacted(docs)
    assert clean.columns == [*docs.columns, "n_chars"]
    by_id = {r.doc_id: r for r in clean.filter(F.col("doc_id") != 4).collect()}
    assert by_id[50].text == "Ask <email> or <ip>!" and by_id[50].n_chars == 20
    assert by_id[51].text == "é😀 <email>"
    assert all(by_id[i].text == t for i, t in odd_rows if i in (1, 2, 3, 5, 6, 7, 8))
    assert redacted(documents([])).count() == 0


def test_many_spans_in_one_text(documents):
    # Made up: more addresses than one slice of the search holds, in a text that takes seconds if they are cheap.
    n = 30_000
    text = "".join(f"é user{i}@mail.example, 10.0.{i % 250}.7 " for i in range(n))
    (r,) = find_spans(texts(documents([(1, text)]))).collect()
    assert sorted((s.kind, s.start, s.end) for s in r.spans) == sorted(plain_spans(text))
    (r,) = redacted(documents([(1, text)])).collect()
    assert r.text == "é <email>, <ip> " * n
