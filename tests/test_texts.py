"""Tests for parsing text exports and JSON records. The malformed inputs are synthetic."""

import json

import pytest

from lapcast.schemas import LAP_EXPORTS, SESSION_INFO
from lapcast.sources.session_info import parse_session_info, with_leaf_columns
from tests.made_up import EXPORT_BODIES
from tests.support import assert_rows_equal, make_df


@pytest.fixture(scope="module")
def exports(spark):
    return make_df(
        spark,
        LAP_EXPORTS,
        ({"export_id": n, "body": body} for n, body in enumerate(EXPORT_BODIES)),
        session="Race",
    )


def test_json_flattening_preserves_literals_and_flags_invalid_payloads(spark):
    deeply_nested_json = '{"k":' * 300 + "1" + "}" * 300
    expected_by_payload = {
        '{"A": {"Length (m)": 1.50, "B": {"c": 1e3, "d": {}}}}': {
            "alength_m": "1.50",
            "abc": "1e3",
        },
        '{"a": [ "x y", {"b" : null}, 2.0 ]}': {"a": '["x y",{"b":null},2.0]'},
        '{"a": -0, "b": true, "c": null}': {"a": "-0", "b": "true", "c": None},
        json.dumps({"text": 'São "Vale"\n', "inner": '{"a": 1}'}): {
            "text": 'São "Vale"\n',
            "inner": '{"a": 1}',
        },
        json.dumps({"half": chr(0xD800)}): {"half": "\N{REPLACEMENT CHARACTER}"},
        deeply_nested_json: {"k" * 300: "1"},
        "{}": {},
        '{"a": 1, "a": 2}': "colliding_names",
        '{"a": {"b": 1}, "A.B": 2}': "colliding_names",
        '{"a": NaN}': "not_a_json_object",
        '{"a": 1} x': "not_a_json_object",
        '{"a": ': "not_a_json_object",
        "null": "not_a_json_object",
        "": "not_a_json_object",
    }
    rows = [
        {"session": payload, "payload": payload}
        for payload in [*expected_by_payload, *expected_by_payload, None]
    ]
    records = parse_session_info(make_df(spark, SESSION_INFO, rows)).collect()
    assert len(records) == len(expected_by_payload)
    assert {
        record.session: record.problem or record.leaves for record in records
    } == expected_by_payload


def test_every_leaf_field_becomes_a_column(spark):
    payloads = {
        "A": '{"Wet": true, "Air": {"C": 21}, "Session": "x", "?": 1}',
        "B": '{"Wet": null, "Rare": 2}',
        "C": "{}",
    }
    parsed_df = parse_session_info(
        make_df(
            spark,
            SESSION_INFO,
            [{"session": key, "payload": payloads[key]} for key in payloads],
        )
    )
    wide_df = with_leaf_columns(parsed_df).drop("seasonyear", "eventname")
    assert wide_df.columns == [
        "session",
        "leaf:",
        "airc",
        "rare",
        "leaf:session",
        "wet",
    ]
    assert_rows_equal(
        wide_df,
        [("A", "1", "21", None, "x", "true"), ("B", None, None, "2", None, None)],
    )
    assert with_leaf_columns(parsed_df, ["wet"]).columns[3:] == ["wet"]


def test_flattening_supports_over_1000_leaf_columns(spark):
    leaves = {f"k{n:04d}": n for n in range(1100)}
    wide_df = with_leaf_columns(
        parse_session_info(
            make_df(spark, SESSION_INFO, [{"payload": json.dumps(leaves)}])
        )
    )
    assert wide_df.columns[3:] == list(leaves)
    assert_rows_equal(wide_df.select("k1099"), [("1099",)])
