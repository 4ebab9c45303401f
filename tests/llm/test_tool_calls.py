"""Tests for linking, ordering and validating tool calls. All chat turns are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from tillhouse.llm.json_schema import find_violations
from tillhouse.llm.tool_calls import link_tool_calls, build_transcripts
from tillhouse.session import create_literal_df

SCHEMA = "conv_id long, turn long, role string, text string, tool_calls string, tool_call_id string"
TRIP_SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": "string", "minLength": 2, "pattern": "^[A-Z]"},
        "days": {"type": ["integer", "null"], "minimum": 1},
        "stops": {"maxItems": 2, "items": {"properties": {"by": {"enum": ["bus"]}}}},
    },
}
TOOLS = {"plan": TRIP_SCHEMA, "any": {"type": "object"}}


def call(call_id, *depends_on, name="any", arguments=None):
    return {
        "name": name,
        "id": call_id,
        "depends_on": depends_on,
        "arguments": arguments,
    }


def make_tool_call_turn(conv_id, turn, *calls):
    return (conv_id, turn, "assistant", None, json.dumps(calls), None)


def answers(conv_id, turn, call_id, text="done"):
    return (conv_id, turn, "tool", text, None, call_id)


@pytest.fixture(scope="module")
def linked(spark):
    messages = [
        (1, 0, "user", 'Plan "it"\n', None, None),
        make_tool_call_turn(
            1,
            1,
            call(
                "a", arguments='{"z": 1.50, "b": {"y": null, "é": [2], "x": "\\u0041"}}'
            ),
        ),
        answers(1, 2, "a", '{ "ok": true, "at": 3 }'),
        answers(1, 2, "a", '{ "ok": true, "at": 3 }'),
        make_tool_call_turn(
            2, 0, call("d", "b", "c"), call("c", "a"), call("b", "a"), call("a")
        ),
        *(answers(2, turn, call_id) for turn, call_id in enumerate("dbac", 1)),
        make_tool_call_turn(2, 9, call("e", "d")),
        make_tool_call_turn(
            3,
            0,
            call("x", "y"),
            call("y", "x"),
            call("z", "later"),
            call(None, "nothing"),
        ),
        make_tool_call_turn(
            3,
            1,
            call("later", name="other"),
            call("z", name="plan", arguments={"days": 2}),
        ),
        make_tool_call_turn(3, 2, call("w", arguments="{cut off")),
        *[
            answers(3, 3, "z"),
            answers(3, 4, "z"),
            answers(3, 5, "a"),
            answers(3, 6, None),
        ],
        (3, 7, "assistant", "sorry", "[{", None),
        (None, None, None, None, None, None),
        (None, 0, "assistant", "x" * 300_000, None, None),
        (None, 0, "user", "", None, None),
    ]
    conflicting_columns = dict.fromkeys(
        ["position", "origin", "json", "call_id", "kind"], F.lit(1)
    )
    return link_tool_calls(
        create_literal_df(spark, messages, SCHEMA).withColumns(conflicting_columns),
        TOOLS,
    )


def summarize_conversation(linked_df, conv_id):
    rows = (
        linked_df.filter(F.col("conv_id").eqNullSafe(conv_id))
        .orderBy("position")
        .collect()
    )
    assert [row.position for row in rows] == list(range(len(rows)))
    entries = [json.loads(row.json) for row in rows]
    labels = [
        entry.get("id") or entry.get("tool_call_id") or entry.get("role")
        for entry in entries
    ]
    return [(row.kind, label, *row.faults) for row, label in zip(rows, labels)]


def test_transcripts_use_canonical_json_and_respect_part_size(linked):
    parts = (
        build_transcripts(linked.filter("conv_id = 1"), part_entries=3)
        .orderBy("part")
        .collect()
    )
    assert [part.json for part in parts] == [
        '[{"content":"Plan \\"it\\"\\n","role":"user"},{"content":"","role":"assistant"},'
        '{"arguments":{"b":{"x":"A","y":null,"é":[2]},"z":1.5},"id":"a","name":"any",'
        '"role":"tool_call"}]',
        '[{"content":{"at":3,"ok":true},"role":"tool","tool_call_id":"a"}]',
    ]


def test_calls_and_results_are_topologically_sorted(linked):
    pairs = [(kind, call_id) for call_id in "acbd" for kind in ("call", "result")]
    assistant_message = ("message", "assistant")
    assert summarize_conversation(linked, 2) == [
        assistant_message,
        *pairs,
        assistant_message,
        ("call", "e", "no_result"),
    ]


def test_reports_validation_errors_without_dropping_entries(linked):
    assert summarize_conversation(linked, 3) == [
        ("message", "assistant"),
        ("call", "z", "unmet_dependency"),
        ("result", "z"),
        ("result", "z", "repeated_result"),
        ("call", "tool_call", "missing_id", "unmet_dependency"),
        ("call", "x", "cycle", "no_result"),
        ("call", "y", "cycle", "no_result"),
        ("message", "assistant"),
        ("call", "later", "unknown_tool", "no_result"),
        ("call", "z", "$.city: required", "repeated_id"),
        ("message", "assistant"),
        ("call", "w", "malformed_arguments", "no_result"),
        ("result", "a", "no_call"),
        ("result", "tool", "no_call"),
        ("message", "assistant", "malformed_calls"),
    ]


def test_null_and_tied_turns_are_ordered_deterministically(linked):
    assert summarize_conversation(linked, None) == [
        ("message", role) for role in ("user", "assistant", None)
    ]


@pytest.mark.parametrize("turns", [0, 3000])
def test_assigns_positions_to_conversation_without_tool_calls(
    spark, assert_built_in, turns
):
    chat_df = spark.range(turns).selectExpr(
        "7 conv_id", "id turn", "'user' role", "'hi' text"
    )
    result_df = link_tool_calls(chat_df, {})
    assert result_df.filter("position = turn").count() == turns
    assert_built_in(result_df)


def test_json_schema_validation_applies_at_every_nesting_level(spark):
    cases = {
        '{"city": "Rome", "days": 2.0, "stops": [{"by": "bus", "at": 1}, 4]}': [],
        '{"city": "Rome", "days": null}': [],
        '{"city": 12, "days": "3"}': ["$.city: type", "$.days: type"],
        '{"city": "r", "x": 1}': [
            "$.city: pattern",
            "$.city: minLength",
            "$.x: unexpected",
        ],
        '{"days": 0.5}': ["$.city: required", "$.days: type", "$.days: minimum"],
        '{"city": "Ys", "stops": [1, {"by": 2}, 3]}': [
            "$.stops: maxItems",
            "$.stops[1].by: enum",
        ],
        '{"city": null}': ["$.city: type"],
        "[]": ["$: type"],
    }
    texts_df = create_literal_df(spark, zip(cases), "text string")
    assert (
        dict(
            texts_df.select(
                "text", find_violations(F.parse_json("text"), TRIP_SCHEMA)
            ).collect()
        )
        == cases
    )
    with pytest.raises(ValueError, match="anyOf"):
        find_violations(F.parse_json("text"), {"items": {"anyOf": []}})
