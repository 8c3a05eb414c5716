"""Notices are told apart by their exact wording; odd texts have none."""

import random

from gasgrid.llm import licences
from gasgrid.llm.licences import NOTICES, Notices, find_notices


def test_each_notice_is_found_in_prose(documents, odd_rows):
    wanted, rows = {}, list(odd_rows)
    for n, (name, text) in enumerate((n, t) for n, ts in NOTICES.items() for t in ts):
        rows.append((100 + n, f"First line.\nCopyright 2020 A. Nonymous. {text}. See the file for more."))
        wanted[100 + n, 2] = name
    found = find_notices(documents(rows)).collect()
    assert {(r.doc_id, r.line): r.licence for r in found} == wanted
    assert all(0 < r.saved < 1 for r in found)


def test_wrapped_and_neighbouring_notices(documents):
    # Made-up files with the standard texts, wrapped as they usually are.
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\n"
           "of this software and associated documentation files (the \"Software\"), to deal")
    bsd = ("# Redistribution and use in source and binary forms, with or without\n"
           "# modification, are permitted provided that the following conditions are met:")
    gpl = (" * it under the terms of the GNU General Public License as published by\n"
           " * the Free Software Foundation, either version 3 of the License, or\n * any later version.")
    dual = "Licensed under the Apache License, Version 2.0 or the MIT license, at your option."
    every = "\n\n".join(["filler " * 37 + t for t in (mit, bsd, gpl, dual)])
    rows = [(1, mit), (2, bsd), (3, gpl), (4, dual), (5, every), (6, every.replace("\n", " "))]
    found = {}
    for r in find_notices(documents(rows)).orderBy("doc_id", "start").collect():
        found.setdefault(r.doc_id, []).append((r.licence, r.line, r.start))
    names = {i: [f[0] for f in fs] for i, fs in found.items()}
    wanted = ["MIT", "BSD-3-Clause", "GPL-3.0", "Apache-2.0", "MIT"]
    assert names == {1: wanted[:1], 2: wanted[1:2], 3: wanted[2:3], 4: wanted[3:], 5: wanted, 6: wanted}
    assert [line for _, line, _ in found[5]] == [1, 4, 7, 11, 11]
    assert found[5][0][2] == every.index("Permission") and found[5][4][2] == every.index("or the MIT")


def test_like_wording_is_not_enough(documents):
    # Made up: close to known notices, but not them.
    rows = [(1, "Licensed under the Apache License, Version 1.1"), (2, "You need a licence to drive."),
            (3, "the GNU General Public License is a license"), (4, "permission " * 50_000)]
    assert find_notices(documents(rows)).count() == 0
    assert find_notices(documents([])).count() == 0


def test_short_and_reworded_notices(documents):
    # Made-up lines as they stand in real files.
    lines = {"# SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0", "The MIT License (MIT)": "MIT",
             "/* SPDX-License-Identifier: BSD-3-Clause */": "BSD-3-Clause", "This is free software under the GNU GPL v2.": "GPL-2.0",
             "This project is licensed under the terms of the MIT license.": "MIT",
             "The code has been licensed under the Apache License (Version 2.0), see below": "Apache-2.0",
             "Permission is hereby granted, free of charge, to all persons obtaining a copy of this software and "
             "its associated documentation files": "MIT"}
    found = {r.doc_id: r.licence for r in find_notices(documents(list(enumerate(lines)))).collect()}
    assert found == dict(enumerate(lines.values()))


def test_ranking_loses_nothing(monkeypatch):
    """The wordings ranked by compression against a comparison with all of them, word by word."""
    dice = random.Random(4)
    every, prose = [t for ts in NOTICES.values() for t in ts], "one a file see copyright and some this more".split()

    def reworded(text):
        words = text.split()
        words.insert(dice.randrange(1, len(words)), dice.choice(prose))
        return " ".join(words)

    texts = ["\n".join(" ".join(dice.choices(prose, k=40)) + "\n" + reworded(t) for t in dice.sample(every, 3))
             for _ in range(60)]
    names = lambda: [[(line, name) for line, _, name, _ in Notices().find(t)] for t in texts]
    ranked = names()
    monkeypatch.setattr(licences, "COMPARED", 10_000)
    assert ranked == names() and sum(map(len, ranked)) > 120
