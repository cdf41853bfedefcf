"""The whole corpus pipeline on the smallest tables."""

import corpus_pipeline


def test_every_stage_takes_effect(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    result = corpus_pipeline.run(spark, tiny).collect()
    assert 0 < len(result) < docs.count()
    assert all(r["decodes"] for r in result)
    assert {r["doc_id"] for r in result} <= {r["doc_id"] for r in docs.select("doc_id").collect()}


def test_stages_keep_the_columns_and_take_empty_tables(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, tiny).columns == docs.columns
        assert stage(spark, docs, tiny).count() == 0


def test_one_row_of_every_group_of_near_duplicates_stays(spark):
    one, two, three = (" ".join(f"{name}{i}" for i in range(300)) for name in ("a", "b", "c"))
    rows = [(1, one), (1, one), (1, two), (0, two), (2, one), (None, three), (None, three)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r["text"], r["doc_id"]) for r in kept) == [(one, 1), (two, 0), (three, None)]
