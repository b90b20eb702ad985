import os

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, data_root):
    base = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    kept = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, base)
        assert docs.columns == corpus_pipeline.COLUMNS
        docs = docs.checkpoint()
        kept.append(docs.count())
    assert kept == sorted(kept, reverse=True) and kept[-1] > 0.5 * kept[0]
    assert kept[1] >= 0.95 * (kept[0] - spark.read.parquet(f"{base}/documents.parquet").filter("coalesce(text, '') = ''").count())
    assert {r.doc_id for r in docs.select("doc_id").collect()} == {r.doc_id for r in corpus_pipeline.run(spark, base).collect()}


def test_stages_take_odd_rows(spark):
    rows = [(None, None, None, None, None, 1), (1, "", None, None, 0, 2), (2, "a b\nc d", "en", "s", 7, 3), (2, "a b\nc d", "en", "s", 7, 3)]
    odd = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, id int")
    benchmark = spark.createDataFrame([(1, None)], "item_id long, text string")
    from rivulet.session import new_run_dir
    base = new_run_dir(spark, "odd-rows")
    benchmark.write.parquet(f"{base}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        stage(spark, odd, base).collect()
        assert stage(spark, odd.limit(0), base).collect() == []
