"""Quality and toxicity: held-out accuracy on the labelled documents, and odd texts."""

from __future__ import annotations

import pytest

from tillscope.llm import quality, queries, toxicity
from tillscope.sources.tables import read_table


@pytest.mark.parametrize(("query", "label", "least"), [(queries.quality_scores, "quality", 0.97), (queries.toxicity_scores, "toxic", 0.97)])
def test_held_out_accuracy(spark, tables_root, query, label, least):
    data = f"{tables_root}/sf0.1"
    got = query(spark, data)
    assert got.count() == read_table(spark, data, "documents").count()
    held_out = got.where("held_out").join(read_table(spark, data, "labels"), "doc_id").select("predicted", label).collect()
    assert sum(r.predicted == r[label] for r in held_out) >= least * len(held_out) > 100


@pytest.mark.parametrize("method", [quality, toxicity])
def test_odd_rows(spark, method):
    # Made-up texts; the columns are named like the results.
    rows = [(1, "good words here", 1), (1, "good words here", 1), (2, None, 0), (3, "", 0), (None, "x " * 400_000, None), (4, "y" * 1_200_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    labels = docs.selectExpr("doc_id", "score as quality", "score as toxic")
    for model in (method.train(docs, labels), method.train(docs, labels.limit(0))):
        got = method.score(docs, model).collect()
        assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
        assert len({r.score for r in got if r.doc_id in (2, 3)}) == 1
    assert method.score(docs.limit(0), model).count() == 0


def test_filter_keeps_all_columns(spark):
    docs = spark.createDataFrame([("x", 1, "fine text"), (None, 2, None)], "score string, doc_id long, text string")
    model = quality.fit(quality.pa.array([], quality.pa.string()), [])
    assert quality.keep_good(docs, model, 0.5).collect() == docs.collect() and quality.keep_good(docs, model, 0.6).count() == 0


@pytest.mark.parametrize("method", [quality, toxicity])
def test_long_texts_are_learnt_from(spark, method):
    # Made-up texts: one class has only texts of 60,000 characters.
    rows = [(k, ("vile grubs " * 5000 if k % 2 else "kind words ") + str(k), k % 2) for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    found = method.score(docs, method.train(docs, docs.selectExpr("doc_id", "score as quality", "score as toxic"))).collect()
    assert all((r.score > 0.5) == (r.doc_id % 2 == 1) for r in found)
