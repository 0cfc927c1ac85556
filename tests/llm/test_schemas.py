"""Arguments of tool calls against JSON schemas; tools and values are made up for the test."""

import pytest

from riskloom.llm.toolchat import fault

TREE = {"$ref": "#/$defs/node", "$defs": {"node": {
    "type": "object", "properties": {"size": {"type": "integer"}, "next": {"anyOf": [{"$ref": "#/$defs/node"}, {"type": "null"}]}}}}}


@pytest.mark.parametrize("schema, right, wrong", [
    ({"type": ["string", "null"]}, ["a", None], [1, True, []]),
    ({"type": "integer"}, [3, 2.0], [2.5, True, "3"]),
    ({"minimum": 1, "exclusiveMaximum": 5}, [1, 4.9, "text"], [0, 5]),
    ({"minLength": 2, "maxLength": 3, "pattern": "^a"}, ["ab", "abc", 7], ["a", "abcd", "ba"]),
    ({"const": 1}, [1, 1.0], [True, 2]),
    ({"enum": ["a", None]}, ["a", None], ["b", 0]),
    ({"oneOf": [{"type": "integer"}, {"minimum": 3}]}, [1, 3.5, "a"], [4]),
    ({"allOf": [{"minimum": 1}, {"maximum": 2}]}, [1, 2], [0, 3]),
    ({"items": {"type": "string"}, "maxItems": 2}, [[], ["a", "b"]], [[1], ["a", "b", "c"]]),
    ({"properties": {"a": True}, "additionalProperties": {"type": "string"}}, [{"a": 1, "b": "c"}], [{"b": 1}]),
    ({"required": ["a"], "additionalProperties": False, "properties": {"a": {"type": "number"}}}, [{"a": 1}], [{}, {"a": 1, "b": 2}]),
    (TREE, [{"size": 1, "next": {"size": 2, "next": None}}], [{"next": {"size": "2"}}, {"next": 1}]),
    ({"$ref": "#/nowhere"}, [], [1]),
    ({"uniqueItems": True}, [], [[1, 2]]),
    ({"type": "integer", "description": "a number"}, [1, {"$result": "call"}], [None]),
])
def test_values_fit_or_break_a_schema(schema, right, wrong):
    assert [fault(v, schema) for v in right] == [None] * len(right)
    assert all(fault(v, schema) for v in wrong)
