import corpus_pipeline


def test_stages_keep_clean_documents(spark, documents):
    docs = documents.drop("score").selectExpr("*", "length(text) AS n_chars")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        after = stage(spark, docs, "")
        assert after.columns == docs.columns
        docs = spark.createDataFrame(after.collect(), docs.schema)
        kept[name] = {r.doc_id for r in docs.collect()}
    assert kept["language"] == kept["lines"] == {1, 2, 3, 6, 7, 8, 9, 10, 12}
    assert kept["near duplicates"] == {1, 6, 8, 9, 12}  # 9 and 10 share 56 of 68 shingles
    tokens = corpus_pipeline.encode_texts(spark, docs, "").collect()
    assert len(tokens) == docs.count() and all(r.n_tokens > 0 for r in tokens)
