"""Classifiers by held-out accuracy, passages by brute force, and the ordering of tool calls."""

from __future__ import annotations

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import quality, toxicity
from marketlens.llm.labelled import held_out
from marketlens.llm.tool_calls import chat_lines, schema_problem


def _all_passages(gain: np.ndarray, first: int, end: int) -> list[tuple[int, int, float]]:
    """The best run, and the passages on both sides of it."""
    runs = [(gain[a:b].sum(), -a, b) for a in range(first, end) for b in range(a + 1, end + 1)]
    score, a, b = max(runs, default=(0, 0, 0))
    return [] if score <= 0 else [*_all_passages(gain, first, -a), (-a, b - 1, round(float(score), 6)), *_all_passages(gain, b, end)]


def test_passages_are_all_maximal_runs():
    draw = np.random.default_rng(0)
    for _ in range(60):
        scores = draw.normal(-0.2, 1, draw.integers(1, 12)).round(3)
        found = toxicity.passages(scores, np.zeros(len(scores), int), 1)[0]
        assert [(a, b, round(s, 6)) for a, b, s in found] == _all_passages(scores - toxicity.COST, 0, len(scores))


def _held_out_accuracy(scored, labels, label: str, least: float) -> float:
    right = (F.col("score") >= least).cast("int") == F.col(label)
    return scored.join(labels, "doc_id").where(held_out()).agg(F.avg(right.cast("int"))).first()[0]


def test_quality_and_toxicity_of_held_out_documents(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    scored = quality.score_quality(documents, quality.fit(documents, labels))
    assert _held_out_accuracy(scored, labels, "quality", 0.3) > 0.98
    scored = toxicity.score_toxicity(documents, toxicity.fit(documents, labels), ["doc_id"])
    assert _held_out_accuracy(scored, labels, "toxic", 0.5) > 0.95
    known = scored.join(labels, "doc_id").where(held_out() & F.col("toxic").isNotNull()).select("toxic", (F.col("score") >= 0.5).alias("found")).toPandas()
    toxic = known["toxic"] == 1
    assert known["found"][toxic].mean() >= 0.9 and toxic[known["found"]].mean() >= 0.8


def test_classifiers_without_labels_or_texts(spark):
    documents = spark.createDataFrame([(1, None), (2, ""), (None, "some text")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None, None)], "doc_id long, quality int, toxic int")
    scores = quality.score_quality(documents, quality.fit(documents, labels)).collect()
    assert [r.score for r in scores] == [0.5] * 3
    assert [r.score for r in toxicity.score_toxicity(documents, toxicity.fit(documents, labels), ["doc_id"]).collect()] == [0.0] * 3


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # Made-up chat turns.
    messages = spark.createDataFrame([(1, 0, "user", "hé"), (1, 1, None, None)], "conv_id long, turn long, role string, text string")
    schemas = {"add": {"type": "object", "required": ["x"], "properties": {"x": {"type": "integer"}}}}
    later = {"x": {"$result": "a"}}
    calls = [(1, 1, "b", "add", json.dumps(later)), (1, 1, "a", "add", '{"y": 1, "x": 2}'), (1, 1, "c", "add", '{"x": true}'), (1, 1, "d", "add", "{"), (1, 1, "e", "add", '{"x": {"$result": "e"}}')]
    results = [(1, c, "3") for c in "abcdez"] + [(1, "a", "4"), (1, None, "5")]
    found = chat_lines(
        messages,
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, tool string, arguments string"),
        spark.createDataFrame(results, "conv_id long, call_id string, text string"),
        schemas,
    ).collect()
    by_place = {(r.call_id, r.part): r for r in found if r.part}
    assert [by_place[c, 1].level for c in "abcde"] == [0, 1, 0, 0, None]
    assert [by_place[c, 1].problem for c in "abcde"] == [None, None, "arguments.x: not of type integer", "arguments: no JSON", "waits for a call that never ends"]
    assert by_place["z", 2].problem == "no call"
    assert by_place["a", 1].line == '{"role":"assistant","tool_call":{"arguments":{"x":2,"y":1},"id":"a","name":"add"}}'
    assert sorted(r.line for r in found if not r.part) == ['{"content":"","role":"user"}', '{"content":"hé","role":"user"}']


@pytest.mark.parametrize("value, problem", [([1, "a"], "arguments[1]: not of type number"), (3, "arguments: not of type array"), ([], None)])
def test_schema_problems(value, problem):
    assert schema_problem(value, {"type": "array", "items": {"type": "number"}}) == problem


def test_any_call_becomes_a_line(spark):
    """Made-up chat turns with arguments that can't be read or written, and a call that comes too early."""
    schemas = {"add": {"type": ["object", "null"], "properties": {"x": {"type": ["integer", "string"]}}}}
    arguments = {"half": r'{"x": "\ud800"}', "deep": "[" * 100_000, "nan": '{"x": NaN}', "inf": '{"x": 1e999}', "null": "null", "list": '{"x": "a"}', "none": None}
    calls = [(1, 1, name, "add", text) for name, text in arguments.items()]
    calls += [(1, 1, "early", "add", '{"x": {"$result": "later"}}'), (1, 5, "later", "add", '{"x": 1}'), (1, 2, "lost", None, "{}")]
    found = chat_lines(
        spark.createDataFrame([], "conv_id long, turn long, role string, text string"),
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, tool string, arguments string"),
        spark.createDataFrame([(1, c[2], "done") for c in calls], "conv_id long, call_id string, text string"),
        schemas,
    ).where("part = 1").collect()
    no_json = "arguments: no JSON"
    assert {r.call_id: r.problem for r in found} == {
        "half": no_json, "deep": no_json, "nan": no_json, "inf": no_json, "none": no_json, "null": None, "list": None,
        "early": "uses the result of a later turn", "later": None, "lost": "unknown tool",
    }
    assert all(json.loads(r.line)["tool_call"]["id"] == r.call_id for r in found)
