import corpus_pipeline


def test_every_stage_keeps_the_columns_and_clean_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, sf001).toPandas(), docs.schema)
        counts.append(docs.count())
        assert counts[-1] > 0.8 * counts[-2], name
    last = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert last.where("taken <= 0 or taken > 3 * size").count() == 0 < last.count()


def test_lightly_edited_copies_go(spark):
    words = [f"w{i}" for i in range(100)]
    edited = ["changed" if i in (30, 60) else w for i, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited)), (3, "another text")],
                                 "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_copies(spark, docs, "").collect()} == {1, 3}


def test_run_gives_the_mix(spark, sf001):
    assert {"doc_id", "text", "taken"} <= set(corpus_pipeline.run(spark, sf001).columns)
