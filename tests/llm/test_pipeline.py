"""The stages of the pipeline on documents whose other columns have the names of new ones."""

from __future__ import annotations

import pytest

import corpus_pipeline

CLASHING = ["score", "has text", "has_text", "others", "row", "n_hit", "clean_text", "n_words", "item_ids", "n_tokens", "token_ids", "decoded", "document", "component_id", "a.b"]


@pytest.fixture(scope="module")
def documents(spark, data_root):
    found = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    return found.selectExpr("*", *(f"concat(doc_id, ' {c}') AS `{c}`" for c in CLASHING))


def test_every_stage_keeps_all_columns(spark, data_root, documents):
    root, docs = f"{data_root}/sf0.001", documents
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, root)
        added = ["n_tokens_", "token_ids_"] if name == "tokens" else []
        assert docs.columns == [*documents.columns, *added]
        rows = docs.toPandas()
        assert 0 < len(rows) <= before.count()
        for c in CLASHING:
            assert (rows[c] == rows["doc_id"].astype(str) + f" {c}").all()
        docs = docs if name == "tokens" else spark.createDataFrame(rows, docs.schema)
    assert (rows["token_ids_"].map(len) == 4 * rows["n_tokens_"]).all()


def test_stages_act_on_documents(spark, data_root):
    """Made-up documents: an exact copy, a near copy and a benchmark passage."""
    root = f"{data_root}/sf0.001"
    item = spark.read.parquet(f"{root}/benchmark.parquet").where("length(text) > 100").orderBy("item_id").first().text
    long = " ".join(f"word{k}" for k in range(100))
    docs = spark.createDataFrame([(1, long), (2, long), (3, f"{long} more"), (4, f"Before. {item} After."), (5, "")], "doc_id long, text string")
    stages = dict(corpus_pipeline.STAGES)
    distinct = stages["exact copies"](spark, docs, root)
    assert {r.doc_id for r in distinct.collect()} == {2, 3, 4, 5}
    apart = stages["near copies"](spark, distinct, root)
    assert {r.doc_id for r in apart.collect()} == {2, 4, 5}
    texts = {r.doc_id: r.text for r in stages["benchmark passages"](spark, apart, root).collect()}
    assert texts[2] == long and item not in texts[4] and texts[4].startswith("Before. ")
