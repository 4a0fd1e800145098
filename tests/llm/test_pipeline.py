"""The corpus pipeline from labelled documents to packed sequences."""

import random

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(1)
    insults = ["zorgface", "plunkhead"]  # made up for this test

    def text(n, toxic=False):
        words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(n)]
        return " ".join(words + (rng.choices(insults, k=5) if toxic else []))

    texts = [text(60, i % 4 == 0) for i in range(300)]
    passage = text(80)
    texts += [text(20) + " " + passage + " " + text(30) for _ in range(3)]  # 300 to 302
    texts += [texts[1], texts[2].replace(" ", "  "), "start " + texts[3], None, "", "short"]  # 303 to 308
    rows = [(i, t, "en", "s", len(t or ""), "extra") for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, digest string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int") \
        .write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
        if number < 4:
            assert docs.columns == [c.split()[0] for c in schema.split(", ")]
    clean = {i for i in range(309) if i >= 300 or i % 4}
    assert kept[0] == clean
    assert kept[1] == clean - {303, 2, 307}
    assert len(kept[2]) == len(kept[1]) - 1
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tmp_path}/3").collect()}
    assert [passage in texts[i] for i in (300, 301, 302)] == [True, False, False]
    assert kept[4] == kept[3] == kept[2]
