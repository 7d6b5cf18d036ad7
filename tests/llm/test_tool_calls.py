"""Linking of tool calls; all conversations, tools and arguments are made up for the tests."""

import json

from mapextract.llm.tool_calls import canonical, fault, link_tool_calls

SCHEMAS = {"add": {"type": "object", "required": ["x"], "properties": {"x": {"type": "number"}, "of": {"type": "array", "items": {"type": "integer"}}, "after": {"type": "object"}}}}


def needs(*ids):
    return json.dumps({"x": 1, "after": {"all": [{"$result": i} for i in ids]}})


def test_calls_are_linked_in_an_order_that_works(spark):
    calls = [
        (1, 9, "a", "add", '{"x": 2, "of": [1, 2]}'), (1, 1, "b", "add", needs("a")), (1, 2, "c", "add", needs("a", "b")),
        (1, 3, "d", "add", needs("e")), (1, 4, "e", "add", needs("d")), (1, 5, "f", "add", needs("gone")), (1, 6, "g", "add", "{"),
        (1, 7, "h", "add", '{"of": []}'), (1, 8, "i", "sub", "{}"), (1, 9, "j", "add", '{"x": 1}'), (1, 10, "a", "add", '{"x": 3}'),
        (2, 1, "b", "add", '{"x": true}'), (None, 1, "a", "add", '{"x": 1}'), (2, None, None, None, None),
    ]
    results = [(1, i, f"r{i}") for i in "abcdefghi"] + [(1, "a", "z"), (3, "a", "lost"), (None, "a", "x")]
    rows = link_tool_calls(
        spark.createDataFrame(calls, "conv_id LONG, turn LONG, call_id STRING, name STRING, arguments STRING"),
        spark.createDataFrame(results, "conv_id LONG, call_id STRING, content STRING"), SCHEMAS,
    ).collect()
    assert len(rows) == len(calls) + 2
    own = {r.call_id: r for r in rows if r.conv_id == 1 and r.status != "repeated call"}
    assert [own[c].step for c in "abc"] == [0, 1, 2]
    assert {c: r.status for c, r in own.items()} == {
        "a": "ok", "b": "ok", "c": "ok", "d": "circular", "e": "circular", "f": "needs an unknown call",
        "g": "arguments are not JSON", "h": "$.x is missing", "i": "unknown tool", "j": "no result",
    }
    assert own["a"].record == '{"arguments":{"of":[1,2],"x":2},"id":"a","name":"add","result":"ra"}'
    assert sorted(r.status for r in rows if r.conv_id != 1) == ["$.x is not of type number", "no call", "no call", "no id", "no id"]


def test_empty_tables(spark):
    calls = spark.createDataFrame([], "conv_id LONG, turn LONG, call_id STRING, name STRING, arguments STRING")
    assert link_tool_calls(calls, spark.createDataFrame([], "conv_id LONG, call_id STRING, content STRING"), {}).count() == 0


def test_odd_arguments_and_deep_chains(spark):
    """Made-up calls: half a character pair, a chain of six steps, and a cycle that another call needs."""
    calls = [(1, 1, "half", "add", '{"x": 1, "s": "\\ud800"}'), (1, 2, "whole", "add", '{"x": 1, "s": "\\ud83d\\ude00"}')]
    calls += [(2, i, f"c{i}", "add", needs(f"c{i - 1}") if i else '{"x": 1}') for i in range(6)]
    calls += [(3, 1, "a", "add", needs("c")), (3, 2, "b", "add", needs("a")), (3, 3, "c", "add", needs("b")), (3, 4, "d", "add", needs("c"))]
    rows = link_tool_calls(
        spark.createDataFrame(calls, "conv_id LONG, turn LONG, call_id STRING, name STRING, arguments STRING"),
        spark.createDataFrame([(c[0], c[2], "r") for c in calls], "conv_id LONG, call_id STRING, content STRING"), SCHEMAS,
    ).collect()
    found = {r.call_id: (r.status, r.step) for r in rows}
    assert found["half"][0] == "arguments hold half a character" and found["whole"] == ("ok", 0)
    assert [found[f"c{i}"] for i in range(6)] == [("ok", i) for i in range(6)]
    assert {found[c][0] for c in "abcd"} == {"circular"}


def test_types_and_equal_values():
    optional = {"type": ["string", "null"]}
    assert fault(None, optional) is None and fault("x", optional) is None
    assert fault(1, optional) == "$ is not of type string or null"
    assert fault(1.0, {"type": "integer"}) is None and fault(1.5, {"type": "integer"}) is not None
    assert fault(True, {"enum": [1]}) is not None and fault(1.0, {"enum": [1]}) is None
    assert fault([{"a": True}], {"enum": [[{"a": 1}]]}) is not None


def test_faults_and_canonical_text():
    assert fault({"x": 1, "of": [1, "2"]}, SCHEMAS["add"]) == "$.of[1] is not of type integer"
    assert canonical({"b": "é", "a": [1.5, None]}) == '{"a":[1.5,null],"b":"é"}'
