import pytest

#: Names that operators use inside or return; none may clash with a column of the input.
EXTRA = ("label", "part", "place", "spans", "fingerprint", "score", "key", "v", "root", "length",
         "toxic", "n", "start", "token_ids", "sequence_id", "component_id", "__spans", "kind")


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text) rows, with extra columns of clashing names."""
    def build(rows):
        names = ("doc_id", "text", *EXTRA)
        return spark.createDataFrame([(*r, *("x",) * len(EXTRA)) for r in rows],
                                     ", ".join(f"`{n}` {'long' if n == 'doc_id' else 'string'}"
                                               for n in names))
    return build


#: Made up: null, empty, white space, repeated, astral, very long and unbroken texts.
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one word"), (4, "one word"), (None, "no id at all"),
       (5, "😀 naïve ΣΑΣ Ünïcode \x1f sep 　 wide"), (6, "a" * 50_000),
       (7, "word and number 12 " * 20_000), (8, "\\ ### user: </turn>\n")]


@pytest.fixture(scope="session")
def odd_rows():
    return list(ODD)
