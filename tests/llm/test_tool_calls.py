import json

from aerolake.llm.tool_calls import argument_problem, canonical, linked_tool_calls

CALLS = "conv_id long, turn long, call_id string, name string, arguments string, place long"
SEARCH = json.dumps({"properties": {"q": {"type": "string"}, "n": {"type": "integer"}}, "required": ["q"]})


def test_arguments_are_checked():
    cases = {'{"q":"a"}': None, '{"q":"a","n":2}': None, '{"n":2}': "missing q", '{"q":1}': "q is not string",
             '{"q":"a","n":true}': "n is not integer", '{"q":"a","x":1}': "unexpected x", "[1]": "not a JSON object",
             "{": "not a JSON object", None: "not a JSON object", '{"q":{"$result":"c1"}}': None}
    assert {x: argument_problem(x, SEARCH) for x in cases} == cases
    assert argument_problem("{}", None) == "unknown tool"
    assert canonical('{"b": 1, "a": [1.0, "é"]}') == '{"a":[1.0,"é"],"b":1}'


def test_schemas_are_checked_to_full_depth():
    schema = json.dumps({"properties": {
        "a": {"type": ["string", "null"]}, "b": {"enum": ["x", 1]}, "free": {"type": "object"},
        "c": {"type": "object", "required": ["d"], "properties": {"d": {"type": "array", "items": {"type": "integer"}}}}}})
    cases = {'{"a":null,"b":1,"free":{"y":[{}]}}': None, '{"a":2}': "a is not string or null", '{"b":true}': "b is not among its values",
             '{"c":{}}': "missing c.d", '{"c":{"d":[1,"2"]}}': "c.d[1] is not integer", '{"c":{"d":[],"e":1}}': "unexpected c.e",
             '{"c":{"d":[{"$result":"c1"}]}}': None, '{"a":' + "[" * 100_000 + "]" * 100_000 + "}": "not a JSON object"}
    assert {x: argument_problem(x, schema) for x in cases} == cases
    assert [argument_problem("{}", x) for x in ("[]", "{", '{"required":3,"properties":[]}')] == ["unreadable schema"] * 2 + [None]


def test_odd_json_reaches_the_result(spark):
    # Invented arguments: half a surrogate pair, and lists too deep for one reader or another.
    texts = ['{"q":"\\ud800"}', '{"q":' + "[" * 990 + "]" * 990 + "}", '{"q":' + "[" * 50_000 + "]" * 50_000 + "}"]
    calls = spark.createDataFrame([(1, at, f"c{at}", "search", text, 9) for at, text in enumerate(texts)], CALLS)
    found = linked_tool_calls(calls, spark.createDataFrame([], "conv_id long, call_id string, content string"),
                              spark.createDataFrame([("search", SEARCH)], "name string, schema string")).orderBy("place").collect()
    assert [x.place for x in found] == [1, 2, 3] and found[0].problem is None and found[1].problem and found[2].problem
    assert json.loads(found[0].message)["arguments"] == {"q": "\ud800"}


def test_calls_are_linked_and_ordered(spark):
    def use(*ids):
        return json.dumps({"q": [{"$result": x} for x in ids]})

    # Invented calls: a chain against the order of turns, a circle, repeats, and rows without identifiers.
    calls = [(1, 1, "c3", "search", use("c1", "c2"), 9), (1, 2, "c2", "search", use("c1"), 9), (1, 3, "c1", "search", '{"q":"x"}', 9),
             (1, 3, "c1", "search", '{"q":"x"}', 9), (1, 4, "c4", "other", None, 9), (1, 5, "c5", "search", use("gone"), 9),
             (2, 1, "a", "search", use("b"), 9), (2, 2, "b", "search", use("a"), 9), (2, 3, "d", "search", use("a"), 9),
             (None, 1, "x", "search", "{}", 9), (3, 1, None, "search", "{}", 9)]
    results = [(1, "c1", "found"), (1, "c1", "found"), (9, "zz", "lost"), (1, "c2", None)]
    tables = (spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, "conv_id long, call_id string, content string"),
              spark.createDataFrame([("search", SEARCH)], "name string, schema string"))
    found = {(x.conv_id, x.call_id): x for x in linked_tool_calls(*tables).collect()}
    assert {x: row.place for x, row in found.items()} == {
        (1, "c1"): 1, (1, "c4"): 2, (1, "c5"): 3, (1, "c2"): 4, (1, "c3"): 5, (2, "a"): None, (2, "b"): None, (2, "d"): None}
    assert found[1, "c1"].message == '{"arguments":{"q":"x"},"id":"c1","name":"search","result":"found"}'
    assert json.loads(found[1, "c4"].message)["result"] is None and found[1, "c4"].problem == "unknown tool"
    assert linked_tool_calls(*(x.limit(0) for x in tables)).count() == 0


def test_one_long_conversation_keeps_the_order_of_turns(spark):
    # Invented calls: each uses the result of the call before it, without a round per link.
    calls = [(1, turn, f"c{turn}", "search", json.dumps({"q": {"$result": f"c{turn - 1}"}}), 9) for turn in range(400)]
    tables = (spark.createDataFrame(calls[::-1], CALLS), spark.createDataFrame([], "conv_id long, call_id string, content string"),
              spark.createDataFrame([("search", SEARCH)], "name string, schema string"))
    assert {x.call_id: x.place for x in linked_tool_calls(*tables).collect()} == {f"c{i}": i + 1 for i in range(400)}
