"""Byte-pair encoding of whole texts, token by token exactly as a tokenizer file defines it.

Every prefix of a pre-token has exactly one encoding, and that encoding has exactly one last
token. So a pre-token is encoded by one left-to-right pass: an automaton over the vocabulary
reports every token that is a suffix of the prefix read so far, and the one whose pairing with
the last token of the shorter prefix survives the merge rules is stored. Following the stored
tokens back from the end gives the ids. The pass is linear in the pre-token's length, so one
unbroken run of a million letters costs no more per letter than ordinary words.

Texts are cut before white space, where a pre-token always ends, and the ids of each distinct
piece are remembered up to a bounded number of pieces.
"""

from __future__ import annotations

import contextlib
import functools
import json
import re
import unicodedata
from array import array
from collections.abc import Iterator
from itertools import islice

#: White space as the tokenizer files' patterns understand it (``str.split`` also cuts at
#: U+001C to U+001F, which are not white space there).
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
SEPARATORS = re.compile("[\x1c-\x1f]").search
#: The pre-token pattern of byte-level files whose ``ByteLevel`` step splits by itself.
BYTE_LEVEL_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+"
                      r"|\s+(?![^\s])|\s+")
#: Distinct pieces remembered by each worker before it starts afresh, unless it is told another number.
#: Half of them it still remembers when its next task begins.
REMEMBERED = 600_000
NEVER = 1 << 60


@functools.cache
def characters(kind: str) -> str:
    """Ranges of all characters whose Unicode category begins with ``kind``, for a pattern."""
    marks = "".join(unicodedata.category(chr(c))[0] for c in range(0x110000))
    return "".join(f"{chr(m.start())}-{chr(m.end() - 1)}" for m in re.finditer(f"{kind}+", marks))


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = (256 + i for i in range(256))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class State(dict):
    """What the vocabulary automaton knows after some symbols: the longest read suffix that
    still begins a token, its successors (found on first use) and the tokens that end here."""

    def __init__(self, coder: BytePairCoder, suffix: str):
        super().__init__()
        self.coder, self.suffix = coder, suffix
        self.tokens = [(n, coder.token_of[suffix[-n:]], coder.fits[coder.token_of[suffix[-n:]]])
                       for n in range(len(suffix), 0, -1) if suffix[-n:] in coder.token_of]

    def __missing__(self, symbol: str) -> State:
        suffix, states = self.suffix + symbol, self.coder.states
        while suffix not in self.coder.beginnings:
            suffix = suffix[1:]
        state = states.get(suffix)
        if state is None:
            state = states[suffix] = State(self.coder, suffix)
        self[symbol] = state
        return state


class Fits(dict):
    """Whether one token may follow each other token, found on first use."""

    def __init__(self, coder: BytePairCoder, token: int):
        super().__init__()
        self.coder, self.token = coder, token

    def __missing__(self, previous: int) -> bool:
        found = previous < 0 or self.coder.stay_apart(previous, self.token)
        self[previous] = found
        return found


class BytePairCoder:
    """Encoder and decoder for one tokenizer file (its JSON text)."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("byte_fallback") or model.get("ignore_merges"):
            raise ValueError("only plain byte-level BPE files are supported")
        self.end = model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.folded = spec.get("normalizer") is not None
        if self.folded:
            steps = [s["type"] for s in spec["normalizer"]["normalizers"]]
            if steps != ["NFC", "Replace", "Lowercase"]:
                raise ValueError(f"unknown normalizer steps {steps}")
            pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        else:
            pattern = BYTE_LEVEL_PATTERN
        pattern = re.sub(r"(?<!\[)(?<!\[\^)\\s", lambda _: f"[{SPACE}]", pattern)
        pattern = pattern.replace("\\s", SPACE)
        for kind in "LN":
            pattern = pattern.replace(f"\\p{{{kind}}}", characters(kind))
        self.pretokens = re.compile(pattern).findall
        self.cut = re.compile(f"[^{SPACE}]+" if self.folded
                              else f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+").findall
        self.specials = re.compile("(" + "|".join(map(re.escape, sorted(
            self.special, key=len, reverse=True))) + ")")
        self.byte_of = {c: chr(b) for b, c in enumerate(byte_symbols())}
        self.vocab: dict[str, int] = {self.symbols(t): i for t, i in model["vocab"].items()}
        self.learn([m.split(" ") if isinstance(m, str) else m for m in model["merges"]])
        self.spelled = {i: bytes(ord(c) % 256 for c in s) + b" " * (ord(s[-1]) > 255)
                        for s, i in self.vocab.items()}
        self.spelled |= {i: s.encode() for s, i in self.special.items()}
        self.memory = Pieces(self)

    def symbols(self, token: str) -> str:
        """A vocabulary string as one character per byte; a byte that ends a word is another
        character than the same byte elsewhere."""
        ends = bool(self.end) and token.endswith(self.end)
        s = "".join(map(self.byte_of.__getitem__, token[:-len(self.end)] if ends else token))
        return self.ended(s) if ends else s

    @staticmethod
    def ended(symbols: str) -> str:
        return symbols[:-1] + chr(ord(symbols[-1]) + 256)

    def learn(self, merges: list) -> None:
        """Merge ranks, and the last merge that makes each token that merging can reach."""
        size = max(self.vocab.values()) + 1
        self.made_at = [-1] * size                       # -1: a single symbol
        self.left, self.right = list(range(size)), list(range(size))
        self.merge_rank: dict[tuple[int, int], int] = {}
        self.token_of = {s: i for s, i in self.vocab.items() if len(s) == 1}
        for rank, (a, b) in enumerate(merges):
            a, b = self.symbols(a), self.symbols(b)
            if a not in self.token_of or b not in self.token_of:
                continue
            x, y, whole = self.vocab[a], self.vocab[b], self.vocab[a + b]
            if a + b not in self.token_of and self.stay_apart(x, y, rank):
                self.token_of[a + b] = whole
                self.made_at[whole], self.left[whole], self.right[whole] = rank, x, y
            self.merge_rank[x, y] = rank
        self.beginnings = {s[:n] for s in self.token_of for n in range(len(s) + 1)}
        self.width = {i: len(s) for s, i in self.token_of.items()}
        self.forget()

    def forget(self) -> None:
        """Start the automaton and the pair tests afresh."""
        self.fits = {i: Fits(self, i) for i in self.token_of.values()}
        self.states: dict[str, State] = {}
        self.start = self.states[""] = State(self, "")

    def stay_apart(self, a: int, b: int, until: int = NEVER) -> bool:
        """Whether neighbours ``a`` and ``b`` are left apart by the merges before ``until``.

        Merges are undone from the latest back. Two parts at the boundary exist together until
        either is taken up by its own token; a merge of the two that comes earlier than that
        (or at the same rank, but further left) would have crossed the boundary.
        """
        a_until = b_until = until
        while True:
            rank = self.merge_rank.get((a, b))
            if rank is not None and rank < a_until and rank <= b_until:
                return False
            made_a, made_b = self.made_at[a], self.made_at[b]
            if made_a < 0 and made_b < 0:
                return True
            if made_a > made_b:
                a_until, a = made_a, self.right[a]
            else:
                b_until, b = made_b, self.left[b]

    def encode_pretoken(self, pretoken: str) -> list[int]:
        """Ids of one pre-token by the pass over its prefixes."""
        text = pretoken.encode().decode("latin-1")
        if self.end:
            text = self.ended(text)
        state, last, at = self.start, [-1], 0            # last[n]: last token of the first n
        for symbol in text:
            at += 1
            state = state[symbol]
            for length, token, fits in state.tokens:
                if fits[last[at - length]]:
                    last.append(token)
                    break
        ids, width = [], self.width
        while at:
            token = last[at]
            ids.append(token)
            at -= width[token]
        ids.reverse()
        return ids

    def fold(self, piece: str) -> str:
        """The file's normalizer on text without white space, character by character."""
        if not self.folded:
            return piece
        if not piece.isascii():
            piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ")
        return piece.lower()

    def pieces(self, text: str) -> list[str]:
        """Text cut where pre-tokens end for certain, without white space the file drops."""
        return text.split() if self.folded and not SEPARATORS(text) else self.cut(text)

    def segments(self, text: str) -> list[str]:
        """Text cut at special strings, which stand at the odd places."""
        return self.specials.split(text) if any(s in text for s in self.special) else [text]


class Pieces(dict):
    """Little-endian 32-bit ids of each piece of text met so far."""

    def __init__(self, coder: BytePairCoder):
        super().__init__()
        self.coder, self.most = coder, REMEMBERED
        self.words: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        coder, words, found = self.coder, self.words, b""
        for word in coder.pretokens(coder.fold(piece)):
            ids = words.get(word)
            if ids is None:
                ids = array("I", coder.encode_pretoken(word)).tobytes()
                if len(word) < 64:
                    words[word] = ids
            found = found + ids if found else ids
        if len(piece) < 64:
            self[piece] = found
        return found

    def keep(self, most: int) -> None:
        """Forget all but the pieces met first, which are the frequent ones."""
        for known in (self, self.words):
            first = dict(islice(known.items(), most))
            known.clear()
            known.update(first)

    def trim(self) -> None:
        if len(self) > self.most:
            self.clear()
        if len(self.words) > self.most:
            self.words.clear()
        if len(self.coder.states) > REMEMBERED:
            self.coder.forget()


def encode(coder: BytePairCoder, text: str | None) -> bytes:
    """Ids of a whole text as little-endian 32-bit numbers (null text: none)."""
    if not text:
        return b""
    memory, parts = coder.memory, []
    memory.trim()
    for i, segment in enumerate(coder.segments(text)):
        if i % 2:
            parts.append(coder.special[segment].to_bytes(4, "little"))
        else:
            parts.extend(map(memory.__getitem__, coder.pieces(segment)))
    return b"".join(parts)


def decode(coder: BytePairCoder, ids: bytes) -> str:
    """Text of little-endian 32-bit ids, special tokens included."""
    return b"".join(map(coder.spelled.__getitem__, memoryview(ids).cast("I"))).decode(
        "utf-8", "replace")


def whole_tokens(coder: BytePairCoder) -> frozenset[str]:
    """The words that encode alone as one token, found by encoding each vocabulary string."""
    found = set()
    for symbols in coder.vocab:
        if coder.end and ord(symbols[-1]) < 256:
            continue                                     # never ends a word
        spelled = bytes(ord(c) % 256 for c in symbols)
        word = spelled.decode("utf-8", "ignore")
        if word.encode() == spelled and len(coder.encode_pretoken(word)) == 1:
            found.add(word)
    return frozenset(found)


class Counts(dict):
    """Number of tokens of each piece of text met so far."""

    def __init__(self, coder: BytePairCoder, whole: frozenset[str]):
        super().__init__()
        self.coder, self.whole = coder, whole

    def __missing__(self, piece: str) -> int:
        coder, n = self.coder, 0
        for word in coder.pretokens(coder.fold(piece)):
            n += 1 if word in self.whole else len(coder.encode_pretoken(word))
        if len(piece) < 64:
            self[piece] = n
        return n

    def of(self, text: str) -> int:
        """Tokens of a whole text; a special string inside it is one token."""
        if len(self) > 2 * REMEMBERED:
            self.clear()
        if len(self.coder.states) > REMEMBERED:
            self.coder.forget()
        segments = self.coder.segments(text)
        return len(segments) // 2 + sum(
            sum(map(self.__getitem__, self.coder.pieces(s))) for s in segments[::2])


@contextlib.contextmanager
def coder_of(spec: str, remembered: int = REMEMBERED) -> Iterator[BytePairCoder]:
    """The coder of a tokenizer file's text for one task, in which it remembers so many pieces.

    The worker keeps the coder for its next task, but few of the pieces met: later stages need the memory.
    """
    coder = load(spec)
    coder.memory.most = remembered
    try:
        yield coder
    finally:
        coder.memory.keep(remembered // 2)
        coder.memory.most = REMEMBERED


@functools.lru_cache(maxsize=2)
def load(spec: str) -> BytePairCoder:
    """The coder of a tokenizer file's text, built once in each worker."""
    return BytePairCoder(spec)
