"""Ids, decoded texts and counts against the tokenizers library on whole and random texts."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from gasgrid.llm.tables import tokenizer_spec
from gasgrid.llm.tokens import BYTE_TOKENIZER, WORD_TOKENIZER, count_tokens, encode_texts


def random_texts(n):
    dice = random.Random(2)
    # Made up: scripts, marks, contractions, special strings and all kinds of white space.
    parts = ["the", "The", "ing", "s", "'s", "'LL", "12", "3456", " ", "  ", "\n", "\r\n", "\t", "é", "é",
             "ß", "Σ", "ας", "ΟΔΟΣ", "中文", "日本", "😀", "👩‍👩‍👧", "<|endoftext|>", "<|startoftext|>", "\x1c",
             "\x85", "\xa0", " ", "　", "_", "--", "...", "!?", "İ", "ﬁ", "א", "\x00", "½", "²"]
    return ["".join(dice.choices(parts, k=dice.randint(1, 30))) for _ in range(n)]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_ids_decoded_texts_and_counts_equal_the_library(documents, odd_rows, name):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    rows = odd_rows + [(100 + i, t) for i, t in enumerate(random_texts(3000))]
    docs, spec = documents(rows), tokenizer_spec(name)
    wanted = Counter()
    for i, text in rows:
        ids = plain.encode(text or "", add_special_tokens=False).ids
        wanted[i, len((text or "").encode()), tuple(ids)] += 1
    encoded = encode_texts(docs, spec, decode=True).collect()
    counted = count_tokens(docs, spec).collect()
    assert Counter((r.doc_id, tuple(r.token_ids)) for r in encoded) == Counter(
        {(i, ids): n for (i, _, ids), n in wanted.items()})
    assert Counter(map(tuple, counted)) == Counter(
        {(i, size, len(ids)): n for (i, size, ids), n in wanted.items()})
    if name == BYTE_TOKENIZER:
        assert all(r.decoded == plain.decode(r.token_ids, skip_special_tokens=False) for r in encoded)


def test_empty_table(documents):
    assert np.size(encode_texts(documents([]), tokenizer_spec(BYTE_TOKENIZER)).collect()) == 0
    assert np.size(count_tokens(documents([]), tokenizer_spec(WORD_TOKENIZER)).collect()) == 0
