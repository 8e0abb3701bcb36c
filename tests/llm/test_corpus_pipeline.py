from __future__ import annotations

import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline
from walletlake.llm.ngram_join import similar_documents
from walletlake.session import materialize


def test_each_stage_takes_effect(spark, data_root):
    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    columns, n = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, folder), name)
        assert docs.columns == columns
        if name == "quality":
            assert docs.join(labels.where("quality = 0"), "doc_id").count() == 0
            assert docs.join(labels.where("quality = 1"), "doc_id").count() == labels.where("quality = 1").count()
        if name == "line_dedup":
            assert docs.count() == n and docs.where("n_chars != length(text)").count() == 0
        if name == "near_duplicates":
            assert similar_documents(docs).where("doc_id != component_id").count() == 0
        n = docs.count()
        assert n > 500


def test_run_survives_an_empty_table(spark, make_docs):
    for _, stage in corpus_pipeline.STAGES[1:3] + corpus_pipeline.STAGES[4:]:
        assert stage(spark, make_docs([]), "").count() == 0
