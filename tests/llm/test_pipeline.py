"""The stages on a small table with odd rows. All texts are made up."""

import os

import corpus_pipeline


def test_stages_keep_clean_documents(spark, sf001, tmp_path):
    clean = spark.read.parquet(os.path.join(sf001, "documents.parquet")).limit(150)
    odd = spark.createDataFrame([(10_001, None, "en", None, None), (10_002, "", None, "s", 0), (10_003, "12 34", "en", "s", 5), (None, "words without an id", "en", "s", 19)], clean.schema)
    clean.union(odd).write.parquet(str(tmp_path / "documents.parquet"))
    spark.read.parquet(os.path.join(sf001, "benchmark.parquet")).write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == clean.columns
        kept.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
    assert docs.count() > 100 and docs.where("doc_id > 10000").count() == 0 and docs.where("doc_id IS NULL").count() == 1
    assert all(r.exact for r in corpus_pipeline.tokenised(spark, docs, str(tmp_path)).collect())


def test_documents_without_language_labels_are_kept(spark):
    rows = [(1, "some words", None), (2, "ein Satz", None), (3, None, None), (4, "12 34", None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [1, 2]
