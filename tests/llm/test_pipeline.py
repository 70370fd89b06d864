import corpus_pipeline


def test_stages_keep_clean_documents_and_drop_copies(spark, documents, scratch):
    # Documents made up for the test, with odd rows among them and a column named like one that a stage adds.
    docs = documents.withColumnRenamed("score", "kept")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    stages = dict(corpus_pipeline.STAGES)
    clean = stages["quality rules"](spark, docs, scratch)
    assert clean.columns == docs.columns
    ids = [r["doc_id"] for r in clean.collect()]
    assert {1, 2, 3, 7, None} <= set(ids) and not {4, 5, 6, 10} & set(ids)
    # Without labels the classifier drops nothing.
    good = stages["quality classifier"](spark, clean, scratch)
    assert good.columns == docs.columns and good.count() == len(ids)
    single = stages["exact dedup"](spark, good, scratch)
    texts = [r["text"] for r in single.collect()]
    assert single.columns == docs.columns and sorted(texts) == sorted({r["text"] for r in good.collect()})
    apart = stages["near-duplicates"](spark, single, scratch)
    assert apart.columns == docs.columns and 0 < apart.count() <= len(texts)

    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {r["doc_id"] for r in packed} == {r["doc_id"] for r in apart.collect()}
    empty = docs.filter("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, scratch).count() == 0
