"""All stages over a made-up corpus: what must go goes, what must stay stays."""

import random

import corpus_pipeline


def test_stages(spark, tmp_path):
    dice = random.Random(11)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "ne", "ru") for b in ("dan", "sel", "tor", "vik", "zum")]
    # Made up: calm texts, insults, copies and an address.
    text = lambda: " ".join(dice.choices(words, k=60))
    rows = [(i, text() + (" you stupid idiot" if i % 5 == 0 else "")) for i in range(1, 601)]
    rows += [(1000, rows[0][1]), (1001, None), (1002, ""), (1003, "write to a@b.example")]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(1, 601)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        new = stage(spark, docs, str(tmp_path))
        assert new.schema.simpleString() == docs.schema.simpleString()
        docs = corpus_pipeline.stored(new, "test")
        seen[name] = {r.doc_id: r.text for r in docs.collect()}
    calm = {i for i in range(1, 601) if i % 5}
    assert calm <= set(seen["toxicity"]) and len(seen["toxicity"]) < 500
    assert calm <= set(seen["near duplicates"]) and not {1000, 1002} & set(seen["near duplicates"])
    assert seen["personal data"][1003] == "write to <email>"
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(seen["personal data"])
