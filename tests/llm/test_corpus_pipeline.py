"""The pipeline's stages hand on whole documents, and their decisions take effect."""

from __future__ import annotations

import os

import corpus_pipeline
from flowmart.llm.inputs import table


def test_stages(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = table(spark, folder, "documents")
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns
        ids = docs.select("doc_id").distinct().count()
        assert ids == left if name.startswith("mixing") else 0 < ids < left
        left = ids
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [*columns, "token_ids"]
    assert result.count() == docs.count()


def test_one_row_of_each_group_whatever_the_ids(spark):
    text = lambda name: " ".join(f"{name}{n}" for n in range(40))
    rows = [(1, "a"), (1, "a"), (None, "b"), (None, "b"), (2, "c"), (3, "c"), (3, "d"), (None, "e"), (9, "e"), (4, "f"), (4, "g"), (None, None), (None, None)]
    docs = spark.createDataFrame([(i, name and text(name)) for i, name in rows], "doc_id long, text string")
    left = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    got = sorted(((r.doc_id, r.text and r.text[0]) for r in left), key=str)
    want = [(1, "a"), (None, "b"), (2, "c"), (3, "d"), (9, "e"), (4, "f"), (4, "g"), (None, None), (None, None)]
    assert got == sorted(want, key=str)


def test_columns_named_like_those_of_the_mixture(spark):
    rows = [(1, "one two", "a", "mine", 5), (2, None, None, None, None), (2, "", "a", "yours", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, block string, epoch int")
    assert sorted(map(tuple, corpus_pipeline.mix_sources(spark, docs, "").collect()), key=str) == sorted(rows, key=str)
    assert corpus_pipeline.mix_sources(spark, docs.limit(0), "").columns == docs.columns
    assert corpus_pipeline.keep_one_of_each_group(spark, docs.limit(0), "").count() == 0
