"""Licence notices in documents, found by conditional compression.

Candidate blocks are the surroundings of words that licences use; where these follow each other closely, as
in a whole licence text, they make one block. A block is compressed once by itself and once with each known
wording as a raw zstandard dictionary. The wordings are ranked by what they save, and the best are confirmed
by their exact differences from the block: few words may be missing or added, and none that tells licences
apart, such as a name or a version. What lies before and after a confirmed notice is searched again, so
every notice of a block is found.

Defined results: one row per confirmed notice and place; texts without a notice give no row; null text
counts as empty; repeated rows give repeated results; columns other than ``doc_id`` and ``text`` are not
read.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gasgrid.llm.tables import read, rows, texts

PUBLISHED = "as published by the Free Software Foundation"
#: Usual wordings of licence notices, by SPDX identifier.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "to You under the Apache License, Version 2.0",
                   "under either of Apache License, Version 2.0",
                   "or the Apache License, Version 2.0"],
    "MIT": ["Released under the MIT License",
            "Licensed under the MIT License",
            "or the MIT License",
            "or MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files"],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License",
                     "Redistribution and use in source and binary forms, with or without "
                     "modification, are permitted provided that the following conditions are met"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or "
            "without fee is hereby granted"],
    "GPL-2.0": ["licensed under the GNU General Public License, version 2",
                "under the terms of the GNU General Public License version 2",
                f"the GNU General Public License {PUBLISHED}, version 2",
                f"the GNU General Public License {PUBLISHED}, either version 2 of the License"],
    "GPL-3.0": ["licensed under the GNU General Public License, version 3",
                "under the terms of the GNU General Public License version 3",
                f"the GNU General Public License {PUBLISHED}, version 3",
                f"the GNU General Public License {PUBLISHED}, either version 3 of the License"],
    "LGPL-2.0": [f"the GNU Library General Public License {PUBLISHED}, either version 2 of the License"],
    "LGPL-2.1": [f"the GNU Lesser General Public License {PUBLISHED}, either version 2.1 of the License"],
    "LGPL-3.0": ["licensed under the GNU Lesser General Public License, version 3",
                 f"the GNU Lesser General Public License {PUBLISHED}, either version 3 of the License"],
    "AGPL-3.0": ["licensed under the GNU Affero General Public License, version 3",
                 f"the GNU Affero General Public License {PUBLISHED}, either version 3 of the License"],
    "MPL-2.0": ["subject to the terms of the Mozilla Public License, v. 2.0"],
    "CC0-1.0": ["released under CC0 1.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0"],
    "CC-BY-NC-SA-4.0": ["Licensed under CC BY-NC-SA 4.0"],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0"],
}
HINT = r"(?i)licen[cs]|permission|redistribut|public domain|\bCC0?\b|\bA?L?GPL"
WORD = re.compile(r"[\w+]+(?:[.-][\w+]+)*")
#: Short forms; the identifiers themselves are added below.
SHORT = {"MIT": ["The MIT License"], "Apache-2.0": ["Apache License 2.0"],
         "GPL-2.0": ["under the GNU GPL v2", "licensed under the GPLv2"],
         "GPL-3.0": ["under the GNU GPL v3", "licensed under the GPLv3"], "LGPL-2.1": ["under the GNU LGPL v2.1"],
         "LGPL-3.0": ["under the GNU LGPL v3"], "AGPL-3.0": ["under the GNU AGPL v3"]}
#: Words that tell licences apart, beside all that hold a digit.
NAMES = frozenset("apache mit bsd isc gnu gpl lgpl agpl lesser library affero mozilla mpl cc by by-sa by-nc by-nc-sa "
                  "by-nd".split())
#: Words around a hint that belong to its block, and words that a block has at most.
AROUND, LONGEST = 26, 300
#: Wordings that are compared word by word, those that save most first.
COMPARED = 24
#: Shares of a wording's words that may be missing from the text or added to it (three may always be added).
MISSING, ADDED = 0.2, 0.4


def words_of(text: str) -> list[str]:
    """Words in lower case, versions as bare numbers and identifiers without what follows the version."""
    return [re.sub(r"^((?:[al]?gpl)?)-?v?(\d+(?:\.[1-9]\d*)?)(?:\.0)?(?:\+|-only|-or-later)?$", r"\1\2", w)
            for w in WORD.findall(text.lower())]


def tells_apart(word: str) -> bool:
    return word in NAMES or any(map(str.isdigit, word))


def difference(wording: list[str], said: list[str]) -> tuple[int, int] | None:
    """Where the wording stands among the words of a block, or None if it isn't there closely enough."""
    same = [m for m in SequenceMatcher(None, said, wording, autojunk=False).get_matching_blocks() if m.size]
    if not same:
        return None
    first, last = same[0].a, same[-1].a + same[-1].size
    kept = {i for m in same for i in range(m.b, m.b + m.size)}
    missing = [w for i, w in enumerate(wording) if i not in kept]
    there = {i for m in same for i in range(m.a, m.a + m.size)}
    added = [said[i] for i in range(first, last) if i not in there]
    few = len(missing) <= MISSING * len(wording) and len(added) <= max(3, ADDED * len(wording))
    return (first, last) if few and not any(map(tells_apart, missing + added)) else None


class Notices:
    """The notices as compressors, with their wording."""

    def __init__(self):
        self.alone = zstandard.ZstdCompressor(level=19)
        every = [(name, text) for known in (NOTICES, SHORT) for name, notices in known.items() for text in notices]
        every += [(name, f"SPDX-License-Identifier: {name}") for name in NOTICES]
        self.known = [
            (name, words_of(text), zstandard.ZstdCompressor(
                level=19, dict_data=zstandard.ZstdCompressionDict(
                    text.encode() * 2, dict_type=zstandard.DICT_TYPE_RAWCONTENT)))
            for name, text in every]
        self.hints = re.compile(HINT).finditer
        self.explain = lru_cache(1024)(self.explain)     # for texts that repeat themselves

    def explain(self, block: str) -> list[tuple[int, str, float]]:
        """(word, licence, share of the compressed size saved) of the confirmed notices in a block."""
        spans, said = [m.span() for m in WORD.finditer(block)], words_of(block)
        if not said or not re.search(HINT, block):
            return []
        data = block.encode()
        alone = len(self.alone.compress(data))
        ranked = sorted(((1 - len(known.compress(data)) / alone, len(wording), i)
                         for i, (_, wording, known) in enumerate(self.known)), reverse=True)
        for saved, _, i in ranked[:COMPARED]:
            name, wording, _ = self.known[i]
            place = difference(wording, said) if saved > 0 else None
            if place:
                first, last = place
                before = self.explain(block[:spans[first][0]])
                after = self.explain(block[spans[last - 1][1]:])
                return [*before, (first, name, saved), *((last + word, *rest) for word, *rest in after)]
        return []

    def blocks(self, text: str) -> Iterator[list[tuple[int, int]]]:
        """Places of the words of each candidate block."""
        spans = [m.span() for m in WORD.finditer(text)]
        ends, found = [end for _, end in spans], []
        for hint in self.hints(text):
            word = bisect_right(ends, hint.start())
            first, last = max(0, word - AROUND), min(len(spans), word + AROUND + 1)
            if found and first <= found[-1][1] and last - found[-1][0] <= LONGEST:
                found[-1][1] = last
            else:
                found.append([max(first, found[-1][1] if found else 0), last])
        return (spans[first:last] for first, last in found if first < last)

    def find(self, text: str) -> list[tuple[int, int, str, float]]:
        """(line, offset, licence, saved) of all notices of a text, in order."""
        found, line, counted = [], 1, 0
        for block in self.blocks(text):
            for word, name, saved in self.explain(text[block[0][0]:block[-1][1]]):
                at = block[word][0]
                line += text.count("\n", counted, at)
                counted = at
                found.append((line, at, name, saved))
        return found


def find_notices(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``line`` (from 1), ``start`` (characters before it), ``licence`` and ``saved`` of
    every confirmed notice."""
    def run(batches):
        notices = Notices()
        for ids, batch in rows(batches):
            found = [(i, *notice) for i, text in zip(ids.to_pylist(), batch, strict=True)
                     for notice in notices.find(text)]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("doc_id", "line", "start", "licence", "saved"), f, strict=True)) for f in found],
                pa.schema([("doc_id", pa.int64()), ("line", pa.int64()), ("start", pa.int64()),
                           ("licence", pa.string()), ("saved", pa.float64())]))

    return texts(docs).filter(F.col("text").rlike(HINT)).mapInArrow(
        run, "doc_id long, line long, start long, licence string, saved double")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents, with its line and how much of it the wording explains."""
    return find_notices(read(spark, folder, "documents"))
