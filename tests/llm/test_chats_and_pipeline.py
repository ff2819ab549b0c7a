"""Linked tool calls, and the stages of the corpus pipeline; the chats are made up for these tests."""

import json

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from edumart.llm.tool_calls import link_tool_calls

TOOLS = [("add", json.dumps({"type": "object", "required": ["a"], "properties": {"a": {"type": "integer"}, "b": {}}}))]


@pytest.fixture(scope="module")
def linked(spark):
    calls = [
        (1, 1, "x", "add", '{"b": {"$result": "y"}, "a": 1}'),  # waits for a later call
        (1, 5, "y", "add", '{"a": "one", "c": [1.50, null]}'),
        (1, 6, "y", "add", '{"a": 2}'),
        (1, 7, "p", "add", '{"a": 1, "b": {"$result": "q"}}'),
        (1, 8, "q", "add", '{"a": 1, "b": {"$result": "p"}}'),
        (2, 1, "x", "none", "not \"JSON\""),
        (2, 2, None, "add", None),
    ]
    results = [(1, 2, "x", "three"), (1, 9, "lost", None), (2, 3, None, "?")]
    out = link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string"),
        spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string"),
        spark.createDataFrame(TOOLS, "name string, parameters string"))
    return {(r.conv_id, r.kind, r.turn): r for r in out.collect()}


def test_results_are_linked_and_follow_their_calls(linked):
    assert len(linked) == 10
    place = lambda *key: (linked[key].at_turn, linked[key].depth)
    assert place(1, "call", 5) == (5, 0) and place(1, "call", 1) == (5, 1) and place(1, "result", 2) == (5, 1)
    assert [linked[k].linked for k in ((1, "call", 1), (1, "call", 5), (1, "result", 2), (1, "result", 9))] == [True, False, True, False]


def test_arguments_are_checked(linked):
    errors = {k: list(r.errors) for k, r in linked.items()}
    assert errors[1, "call", 1] == []
    assert errors[1, "call", 5] == ["a is no integer", "unknown c"]
    assert errors[1, "call", 6] == ["repeated call id"]
    assert errors[1, "call", 7] == errors[1, "call", 8] == ["waits for itself"]
    assert errors[2, "call", 1] == ["unknown tool"]
    assert errors[2, "call", 2] == ["arguments are no object", "no call id"]
    assert errors[1, "result", 9] == ["no such call"]


def test_json_is_canonical(linked):
    assert linked[1, "call", 1].json == '{"arguments":{"a":1,"b":{"$result":"y"}},"id":"x","name":"add"}'
    assert json.loads(linked[2, "call", 1].json)["arguments"] == 'not "JSON"'
    assert all(json.loads(r.json) for r in linked.values())


def test_every_stage_returns_the_columns_of_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small)
        assert docs.columns == columns, name
        assert 0.5 * before < docs.count() <= before, name
    texts = [r.text for r in docs.select("text").collect()]
    assert not any("token = \"" in t for t in texts) and any("[secret]" in t for t in texts)


def test_the_pipeline_packs_what_is_left(spark, small):
    packed = corpus_pipeline.run(spark, small)
    assert packed.count() > 0 and {"doc_id", "length", "ids"} <= set(packed.columns)
    bucket = F.regexp_extract(F.input_file_name(), "/length=([0-9]+)/", 1)
    buckets = packed.groupBy(bucket.alias("bucket")).agg(F.collect_set(F.octet_length("ids") / 4).alias("lengths")).collect()
    assert len(buckets) > 1 and all(r.lengths == [float(r.bucket or 0)] for r in buckets)
