import corpus_pipeline


def test_each_stage_keeps_the_columns_and_drops_copies(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    documents = docs = spark.read.parquet(f"{tables}/documents.parquet")
    docs = docs.unionByName(docs.limit(5))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables)
        assert docs.columns == documents.columns
    ids = [r.doc_id for r in docs.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) and 0 < len(ids) < documents.count()
    encoded = corpus_pipeline.encode_subwords(spark, docs, tables)
    assert encoded.where("restored AND size(token_ids) = n_tokens").count() == len(ids)


def test_contaminated_documents_go_even_without_an_id(spark, tmp_path):
    passage = " ".join(f"word{i}" for i in range(20))
    spark.createDataFrame([("a", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, passage, "x"), (None, "clean text", "x"), (1, passage, "x"), (1, "other text", "x"), (2, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string")
    left = corpus_pipeline.drop_contaminated(spark, docs.withColumnRenamed("row", "source"), str(tmp_path))
    assert sorted(map(str, left.collect())) == sorted(map(str, docs.withColumnRenamed("row", "source").where(
        "text IS NULL OR text NOT LIKE 'word%'").collect()))
