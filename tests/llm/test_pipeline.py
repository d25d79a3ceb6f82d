"""The corpus pipeline on small made-up documents."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_clean_documents_and_act_on_the_others(spark, tmp_path):
    clean = " ".join(f"word{i}" for i in range(80))
    passage = " ".join(f"quiz{i}" for i in range(15))
    texts = [clean, clean, "you are an idiot", f"before {passage} after", "write to a.b@c.de now", None, ""]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:1], SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    left = {r.doc_id: r.text for r in docs.collect()}
    assert left == {0: clean, 3: "before  after", 4: "write to [email] now", 5: None}
    assert docs.count() == 4
    assert all(r.exact for r in corpus_pipeline.run(spark, str(tmp_path)).collect())
    assert all(stage(spark, spark.createDataFrame([], SCHEMA), str(tmp_path)).count() == 0
               for _, stage in corpus_pipeline.STAGES)


def test_a_unique_text_stays_though_its_id_is_taken(spark, tmp_path):
    copy, unique = (" ".join(f"{w}{i}" for i in range(80)) for w in ("one", "two"))
    rows = [(1, copy, "en", "s", 0), (2, copy, "en", "s", 0), (2, unique, "en", "s", 0)]
    left = corpus_pipeline.keep_one_of_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    assert sorted((r.doc_id, r.text) for r in left.collect()) == [(1, copy), (2, unique)]
