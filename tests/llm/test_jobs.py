"""The jobs and the corpus pipeline over whole small tables, regular and odd ones."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablegate.llm import jobs
from tests.conftest import data_root

PER_DOCUMENT = [jobs.near_duplicate_documents, jobs.repeated_strings, jobs.secret_spans, jobs.repeated_passages, jobs.stored_tokens, jobs.quality_scores, jobs.boilerplate_lines, jobs.repetition_report, jobs.piece_ids, jobs.tokenizer_alignment]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", PER_DOCUMENT, ids=lambda j: j.__name__)
def test_one_row_per_document(spark, job, name):
    folder = os.path.join(data_root(), name)
    ids = sorted((r[0] is None, r[0]) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect())
    assert sorted((r[0] is None, r[0]) for r in job(spark, folder).select("doc_id").collect()) == ids


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_leaks_are_verbatim_questions(spark, name):
    folder = os.path.join(data_root(), name)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    items = spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", F.col("text").alias("question"))
    whole = docs.join(items, F.contains("text", "question")).where("length(question) > 100").select("doc_id", "item_id").distinct()
    found = {tuple(r) for r in jobs.benchmark_leaks(spark, folder).select("doc_id", "item_id").collect()}
    assert {tuple(r) for r in whole.collect()} <= found
    assert len(found) < 0.1 * docs.count()


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_pipeline_keeps_and_packs(spark, name):
    folder = os.path.join(data_root(), name)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
    packed = corpus_pipeline.run(spark, folder)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").count() == 0
    assert 0 < packed.select("doc_id").distinct().count() < docs.count()
