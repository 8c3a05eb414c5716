"""Every token lies in exactly one place, and sequences are full but for a small rest."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from gasgrid.llm import bpe, packing
from gasgrid.llm.packing import pack_documents, packing_patterns
from gasgrid.llm.tables import tokenizer_spec
from gasgrid.llm.tokens import WORD_TOKENIZER


def test_patterns_use_every_length():
    dice = random.Random(6)
    histogram = Counter(dice.choices(range(1, 65), k=5000))
    patterns = packing_patterns(histogram, 64)
    used = Counter()
    for count, pattern in patterns:
        assert sum(pattern) <= 64 and count > 0
        for length in pattern:
            used[length] += count
    assert used == histogram
    total = sum(n * length for length, n in histogram.items())
    assert sum(c for c, _ in patterns) * 64 < 1.02 * total
    assert packing_patterns({}, 64) == []


def test_frequent_lengths_fill_packs():
    for histogram, most in (({2100: 1000, 500: 3000}, 1000), ({3000: 10, 100: 5000, 7: 50}, 133)):
        patterns = packing_patterns(histogram, 4096)
        used = Counter()
        for count, pattern in patterns:
            assert sum(pattern) <= 4096
            for length in pattern:
                used[length] += count
        assert used == histogram
        assert sum(count for count, _ in patterns) <= most


@pytest.mark.parametrize("together", [3, 100_000])
def test_pieces_cover_documents_and_sequences(documents, odd_rows, monkeypatch, together):
    monkeypatch.setattr(packing, "RANKED_TOGETHER", together)
    dice = random.Random(7)
    words = "pipeline storage weather forecast cold".split()
    rows = [r for r in odd_rows if r[0] != 4] + [
        (100 + i, " ".join(dice.choices(words, k=dice.randint(0, 90)))) for i in range(400)]
    found = pack_documents(documents(rows), tokenizer_spec(WORD_TOKENIZER), room=256).collect()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == {i for i, _ in rows}
    for i, text in rows:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    assert pack_documents(documents([]), tokenizer_spec(WORD_TOKENIZER)).count() == 0


def test_repeated_rows_are_packed_each(documents):
    found = pack_documents(documents([(4, "one word")] * 9), tokenizer_spec(WORD_TOKENIZER)).collect()
    assert sorted((r.sequence_id, r.offset) for r in found) == [(0, 3 * i) for i in range(9)]


def test_worker_remembers_as_many_pieces_as_it_is_told():
    spec = tokenizer_spec(WORD_TOKENIZER)
    library = Tokenizer.from_str(spec)
    # Made-up words, ten to a text, each text twice.
    texts = [" ".join(f"w{chr(97 + i % 26)}{i * 10 + k}x," for k in range(10)) for i in range(100)] * 2
    with bpe.coder_of(spec, remembered=50) as coder:
        for text in texts:
            ids = np.frombuffer(bpe.encode(coder, text), "<u4").tolist()
            assert ids == library.encode(text, add_special_tokens=False).ids
            assert len(coder.memory) <= 60
    assert len(coder.memory) <= 25 and len(coder.memory.words) <= 25
