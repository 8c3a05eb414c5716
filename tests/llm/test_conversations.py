"""Reply trees by example, and an exact round trip of texts that imitate the template."""

from gasgrid.llm.conversations import (branch_paths, conversation_digests, format_branches,
                                       masked_text, read_turns)

TREE = "tree long, node long, parent long, role string, text string, score double"


def test_branches_are_ranked_and_enumerated(spark):
    # Made up: 1 -> (2 -> 4, 3), a lost parent (5) and a cycle (6, 7).
    rows = [(1, 1, None, "user", "q", 1.0), (1, 2, 1, "assistant", "a", 0.0),
            (1, 3, 1, "assistant", "b", 1.0), (1, 4, 2, "user", "c", 0.5),
            (1, 5, 99, None, None, None), (1, 6, 7, "user", "x", 9.0), (1, 7, 6, "user", "y", 9.0)]
    messages = spark.createDataFrame(rows, TREE)
    paths = {}
    for r in branch_paths(messages).orderBy("back").collect():
        paths.setdefault((r.branch, r.leaf), []).append(r.node)
    assert paths == {(1, 3): [3, 1], (2, 4): [4, 2, 1], (3, 5): [5]}
    best = format_branches(messages, branches=1).collect()
    assert [r.formatted for r in best] == ["### user: q</turn>\n### assistant: b</turn>\n"]


def test_texts_can_be_read_back(spark):
    # Made up: control strings, backslashes and line ends in texts and roles.
    odd = [r"\### Assistant: </turn> ok", "", "</turn>\n### user: x", "\\", "\\\\n", "😀\n\n", "### ", "</turn",
           "##\\# ", "</turn\\>", ": "]
    roles = ["assistant", "user", "a: b", "### x", ""]
    rows = [(9, n, n - 1, roles[n % 5], t, 0.0) for n, t in enumerate(odd * 5)]
    found = format_branches(spark.createDataFrame(rows, TREE))
    r = found.select(read_turns(found.formatted).alias("turns"),
                     masked_text("formatted", "mask").alias("learnt")).first()
    assert [tuple(t) for t in r.turns] == [(row[3], row[4]) for row in rows]
    assert r.learnt == "".join(row[4] for row in rows if row[3] == "assistant")


def test_every_conversation_has_one_row(spark):
    rows = [(1, 0, "user", None), (1, 1, "assistant", "a"), (2, 0, "assistant", "b"), (2, 0, "assistant", "b"),
            (3, None, None, "c"), (None, 0, "user", "d")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: (r.n_turns, r.loss_chars) for r in conversation_digests(frame).collect()}
    assert found == {1: (2, 1), 2: (2, 2), 3: (1, 0), None: (1, 0)}
    assert conversation_digests(frame.limit(0)).count() == 0
