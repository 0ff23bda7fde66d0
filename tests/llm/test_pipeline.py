"""The corpus pipeline, stage by stage, over the smallest sample tables."""

from __future__ import annotations

import corpus_pipeline
from lendflow.session import new_run_dir


def test_each_stage_keeps_columns_and_no_row_appears(spark, data_root):
    folder, store = f"{data_root}/sf0.001", new_run_dir(spark, "stages")
    docs = given = spark.read.parquet(f"{folder}/documents.parquet")
    ids = {x.doc_id for x in given.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{store}/{name}")
        docs = spark.read.parquet(f"{store}/{name}")
        left = [x.doc_id for x in docs.select("doc_id").collect()]
        assert docs.dtypes == given.dtypes and len(left) == len(set(left)) and set(left) <= ids
        assert len(left) > 0.7 * len(ids) and (name != "secrets" or set(left) == ids)
        ids = set(left)
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert {x.doc_id for x in pieces} == ids
    assert all(sum(x.length for x in pieces if x.doc_id == i) == next(x.doc_tokens for x in pieces if x.doc_id == i) for i in ids)


def test_masking_keeps_columns_of_any_name(spark):
    """Made-up credentials in the text; the input has columns named like the results of the search."""
    rows = [(1, "x token=abcdef123 y", 19, "mine", 2), (2, None, None, None, None), (3, "plain", 5, "mine", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, secrets string, given int")
    got = {x.doc_id: tuple(x)[1:] for x in corpus_pipeline.mask_secrets(spark, docs, "").collect()}
    assert got == {1: ("x [SECRET] y", 12, "mine", 2), 2: (None, None, None, None), 3: ("plain", 5, "mine", 2)}
    assert corpus_pipeline.mask_secrets(spark, docs.limit(0), "").dtypes == docs.dtypes
