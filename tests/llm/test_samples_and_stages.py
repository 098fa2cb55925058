"""Bounded samples, and the pipeline's near-duplicate stage on rows that are alike."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from lumenfold.llm.samples import first_by_hash


def test_sample_takes_the_smallest_hashes_of_each_group(spark):
    rows = spark.range(3000).select(F.col("id").alias("k"), F.when(F.col("id") % 10 == 0, "b").otherwise("a").alias("g"))
    hashed = [(r.g, r.h, r.k) for r in rows.withColumn("h", F.xxhash64("k")).collect()]
    expected = {(g, k) for name in "ab" for g, _, k in sorted(x for x in hashed if x[0] == name)[:40]}
    assert {(r.g, r.k) for r in first_by_hash(rows.repartition(7), "g", "k", 40).collect()} == expected


def test_one_row_stays_of_each_group_of_alike_documents(spark):
    # made-up documents: a row stored twice, its copy under another id and under none, and others
    text, other = "a row that is stored twice over", "words of quite another kind in here"
    rows = [(5, text), (5, text), (3, text.upper()), (None, text), (None, other), (8, None), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(kept.collect(), key=str) == sorted([(3, text.upper()), (None, other), (8, None)], key=str)
    assert corpus_pipeline.one_of_near_duplicates(spark, docs.limit(0), "").count() == 0


def test_whole_pipeline_keeps_columns_of_any_name(spark, sf0001, tmp_path):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    # names that the stages use themselves, each holding the document's id
    names = ["kept", "n_bytes", "spans", "language", "quality", "row", "key", "_row", "_language", "_quality", "document"]
    docs.select("*", *[F.col("doc_id").alias(name) for name in names]).write.parquet(str(tmp_path / "documents.parquet"))
    spark.read.parquet(f"{sf0001}/labels.parquet").write.parquet(str(tmp_path / "labels.parquet"))
    stage_docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    columns, count = stage_docs.columns, stage_docs.count()
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, stage_docs, str(tmp_path)).write.parquet(str(tmp_path / f"stage{i}"))
        stage_docs = spark.read.parquet(str(tmp_path / f"stage{i}"))
        assert stage_docs.columns == columns, name
        assert 0 < stage_docs.count() <= count, name
        count = stage_docs.count()
        assert stage_docs.filter(" AND ".join(f"`{n}` = doc_id" for n in names)).count() == count, name
    assert stage_docs.filter("n_chars <> length(text)").count() == 0
    placed = corpus_pipeline.run(spark, str(tmp_path))
    assert placed.select("doc_id").distinct().count() == stage_docs.select("doc_id").distinct().count()
