"""All stages of the corpus pipeline in turn.  Insults and texts are made up for the test."""

import random

import corpus_pipeline


def test_stages_in_turn(spark, documents, tmp_root):
    r = random.Random(5)
    say = lambda n: " ".join(f"w{r.randrange(5000)}" for _ in range(n))
    passage, leak, text = say(60), say(14), say(300)
    rows = [(i, say(40), f"src{i % 2}") for i in range(200)]
    rows += [(i, f"you worthless idiot {say(20)}", "src0") for i in range(200, 240)]
    rows += [(300, text, "src0"), (301, text, "src1"), (302, text + " end", "src1")]
    rows += [(400, f"{say(50)} {passage} {say(50)}", "src0"), (401, f"{say(50)} {passage} tail", "src1"), (500, f"{say(9)} {leak} {say(9)}", "src1"), (None, None, None)]
    documents(rows).write.parquet(f"{tmp_root}/documents.parquet")
    spark.createDataFrame([(i, 1, int(200 <= i < 240)) for i in range(240)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_root}/labels.parquet")
    spark.createDataFrame([("q", leak)], "item_id string, text string").write.parquet(f"{tmp_root}/benchmark.parquet")

    docs, left = spark.read.parquet(f"{tmp_root}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        out = f"{tmp_root}/{name.replace(' ', '-')}"
        stage(spark, docs, tmp_root).write.parquet(out)
        docs = spark.read.parquet(out)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left[name] = {x.doc_id: x for x in docs.collect()}
    every = {k for k, *_ in rows}
    assert set(left["toxicity"]) == every - set(range(200, 240))
    assert set(left["near duplicates"]) == set(left["toxicity"]) - {301, 302}
    cut = left["repeated passages"]
    assert set(cut) == set(left["near duplicates"]) and passage in cut[400].text and passage not in cut[401].text
    assert cut[401].text.endswith("tail") and cut[401].n_chars == len(cut[401].text)
    assert set(left["benchmark passages"]) == set(cut) - {500}
    assert set(left["source mix"]) <= set(left["benchmark passages"]) - {None}
    assert corpus_pipeline.run(spark, tmp_root).count() == docs.count()
