"""Document fingerprints from content-defined chunks.

A rolling gear hash over the text's UTF-8 bytes decides where chunks end, so an insertion or a cut
moves only the chunks it touches. Boundaries are normalised: up to the usual size a stricter mask
applies, beyond it a looser one, which keeps sizes close together. Chunks are about as long as two
words, so that short texts have several too. A fingerprint is the set of chunk
digests with their lengths; containment is the length of the shared chunks over that of the shorter
side's.

Defined results: a null text counts as empty; an empty text has an empty fingerprint, which is fully
contained in another empty one and not at all in any other. Equal texts have equal fingerprints.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

LEAST, USUAL, MOST = 4, 12, 64
STRICT, LOOSE = 0x1F << 3, 0x3 << 3
#: One random number for each byte value, by rule.
GEAR = bytes(xxhash.xxh32_intdigest(bytes([b])) & 0xFF for b in range(256))
#: What a hash says about the byte it ends at: S and L may end a chunk, S before the usual size too.
MARKS = bytes(b"-"[0] if h & LOOSE else b"L"[0] if h & STRICT else b"S"[0] for h in range(256))
#: One chunk in a text's marks: up to an early S, else to the first mark from the usual size on.
CHUNK = re.compile(b".{%d,%d}?S|.{%d}-{0,%d}.|.+" % (LEAST - 1, USUAL - 2, USUAL - 1, MOST - USUAL))
SIZES = [f":{n:02}" for n in range(MOST + 1)]


def gear_hashes(data: bytes) -> np.ndarray:
    """For every byte, the gear hash of the 8 bytes that end there: each step doubles the window."""
    h = np.frombuffer(bytearray(data.translate(GEAR)), np.uint8)
    for width in (1, 2, 4):
        h[width:] += h[:-width] << np.uint8(width)
    return h


def chunk_ends(data: bytes) -> list[int]:
    """Where the chunks of ``data`` end."""
    return [m.end() for m in CHUNK.finditer(gear_hashes(data).tobytes().translate(MARKS))]


def fingerprint_text(text: str | None) -> str:
    """Sorted ``digest:length`` of the text's different chunks, joined by spaces."""
    data = (text or "").encode()
    ends = chunk_ends(data)
    digest = xxhash.xxh3_64_hexdigest
    return " ".join(sorted([digest(c) + SIZES[len(c)] for c in {
        data[a:b] for a, b in zip([0, *ends], ends, strict=False)}]))


def length_of(chunks: str) -> int:
    """Sum of the lengths in a fingerprint, whose entries are all 20 characters apart."""
    tens, ones = chunks[17::20].encode(), chunks[18::20].encode()
    return 10 * sum(tens) + sum(ones) - 11 * ord("0") * len(ones)


def contained(a: str, b: str) -> float:
    """Share of the shorter fingerprint's text that the other one has too, 0 to 1."""
    least = min(length_of(a), length_of(b))
    if not least:
        return float(a == b)
    return length_of(" ".join(set(a.split()).intersection(b.split()))) / least


def fingerprint(text: Column | str) -> Column:
    """Fingerprint column of a text column."""
    def run(text: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_text(t) for t in text], dtype=object)

    return F.pandas_udf(run, "string")(text)


def containment(a: Column | str, b: Column | str) -> Column:
    """Likeness of two fingerprint columns."""
    def run(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([contained(x, y) for x, y in zip(a, b, strict=True)], dtype=float)

    return F.pandas_udf(run, "double")(a, b)
