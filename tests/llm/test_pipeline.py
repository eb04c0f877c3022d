"""The corpus pipeline on the smallest documents table."""

from __future__ import annotations

import os

import corpus_pipeline
from gridpulse.llm.common import read_documents, stored


def test_stages_narrow_down_whole_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = first = read_documents(spark, folder)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stored(stage(spark, docs, folder), "pipeline-test")
        assert after.columns == first.columns
        assert after.exceptAll(docs).count() == 0 or name == "source mix"
        docs = after
    assert docs.distinct().exceptAll(first).count() == 0


def test_run_encodes_what_is_left(spark):
    rows = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert rows.columns == ["doc_id", "ids", "decoded"]
    assert rows.where("length(decoded) = 0").count() == 0 < rows.count()


def test_encoding_and_decoding_run_in_tasks_of_their_own(spark):
    docs = read_documents(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    plan = corpus_pipeline.encode(spark, docs, "")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1


def test_stages_take_odd_tables(spark):
    # Made-up rows: missing values in every column, repeated rows, and names that need quoting.
    long = " ".join(f"word{i} is here." for i in range(40))
    rows = [(1, long, "a", 1, "x"), (1, long, "a", 1, "x"), (None, long + " more", None, None, None), (2, None, "a", 1, "y"), (3, "", "b", 2, "y"), (4, "w" * 300000, "b", 2, "z"), (5, long.upper(), "b", 2, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, `a.b` int, `key` string")
    for table in (docs, docs.limit(0)):
        left = table
        for name, stage in corpus_pipeline.STAGES:
            left = stored(stage(spark, left, ""), "pipeline-odd")
            assert name == "encoding" or left.columns == docs.columns
        assert (left.count() > 0) == (table is docs)
