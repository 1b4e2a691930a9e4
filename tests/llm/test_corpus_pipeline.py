"""The stages of the corpus pipeline on a small folder with odd rows and clashing columns."""

import random

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, source string, id int, copies int, score string, predicted int, times int, document int, mixed_id int"


def test_stages_keep_columns_and_clean_documents(spark, scratch):
    draw = random.Random(6)
    words = [f"word{i}" for i in range(500)]
    texts = {i: " ".join(draw.choices(words, k=60)) for i in range(40)}
    item = " ".join(f"exam{i}" for i in range(12))
    texts |= {50: texts[3], 51: texts[4] + f" {item} " + texts[5], 52: None, 53: "", 54: " \n"}
    rows = [(i, t, ["a", "b", None][i % 3], i, -1, "x", 7, 8, 9, 10) for i, t in texts.items()]
    rows.append(rows[7])  # a repeated row
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, 0), (2, 0), (None, 1)], "doc_id bigint, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        kept[name] = [tuple(r) for r in docs.collect()]
        assert set(kept[name]) <= set(rows)
    ids = {name: {r[0] for r in found} for name, found in kept.items()}
    assert ids["toxicity"] == set(texts)
    assert ids["near duplicates"] == set(texts) - {50, 53, 54}
    assert ids["benchmark decontamination"] == set(texts) - {50, 51, 53, 54}
    assert ids["source mix"] <= set(range(40)) and len(kept["source mix"]) > 40

    written = corpus_pipeline.STAGES[-1][1](spark, docs, scratch).collect()
    assert sorted(r.doc_id for r in written) == sorted(r[0] for r in kept["source mix"])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.filter("false"), scratch).isEmpty()
