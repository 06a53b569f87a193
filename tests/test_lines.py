"""Tests for JSON line validation and parsing. The malformed lines are synthetic."""

import json
import random

import pytest

from hourlake.session import create_local_df
from hourlake.sources.lines import BLANK, VALID, NOT_AN_OBJECT, WRONG_TYPE, parse_lines
from tests.support import event_line, parse_utc_timestamp, collect_dicts

LINES_BY_VERDICT = {
    BLANK: ["", " ", "\t \t"],
    VALID: [
        "{}",
        ' \t{"id":"1"} ',
        '{"id":null,"actor":null,"public":null,"created_at":null}',
        '{"id":17,"type":["a"],"actor":{"login":false}}',
        '{"actor":{"id":-9223372036854775808},"repo":{"id":9223372036854775807}}',
        '{"ACTOR":"x","Public":"x","failed":"x","values":1,"actor":{"ID":"x"}}',
        '{"payload":1}',
    ],
    NOT_AN_OBJECT: [
        '{"id":"1"',
        '{"id":"1"} junk',
        '{"id":"1"}{"id":"2"}',
        '{"id":"1"},{"id":"2"}',
        '{"id":"1"},{"id":"2"}]}',
        '{"id":"1"}]}',
        '{"id":"1",}',
        "{'id':'1'}",
        "{id:1}",
        '{"id":01}',
        '{"payload":NaN}',
        '{"payload":"a\tb"}',
        '{"extra":"\\q"}',
        '{"actor":"wrong and cut off',
        '{"id":"1"} // comment',
        '[{"id":"1"}]',
        "[]",
        '"text"',
        "17",
        "null",
        "\u00a0",
        "\f",
    ],
    WRONG_TYPE: [
        '{"actor":"someone"}',
        '{"actor":""}',
        '{"org":[]}',
        '{"org":{"id":"1"}}',
        '{"org":{"id":""}}',
        '{"repo":{"id":1.0}}',
        '{"repo":{"id":1e2}}',
        '{"repo":{"id":9223372036854775808}}',
        '{"public":"true"}',
        '{"public":1}',
        '{"created_at":1772323200}',
        '{"created_at":""}',
        '{"created_at":"epoch"}',
        '{"created_at":"2026-03-01"}',
        '{"created_at":"2026-03-01T00:00:00"}',
        '{"created_at":"2026-03-01 00:00:00Z"}',
        '{"created_at":"2026-02-30T00:00:00Z"}',
        '{"created_at":"2026-03-01T25:00:00Z"}',
        '{"created_at":"2026-03-01T00:00:00Z\\n"}',
    ],
}


def parse_and_collect(spark, lines, **options):
    return collect_dicts(
        parse_lines(
            create_local_df(spark, [(line,) for line in lines], "line string"),
            **options
        )
    )


@pytest.mark.parametrize("with_payload", [True, False])
def test_assigns_expected_verdict_to_each_line(spark, with_payload):
    expected = {
        line: verdict for verdict, lines in LINES_BY_VERDICT.items() for line in lines
    }
    rows = parse_and_collect(spark, expected, with_payload=with_payload)
    assert {row["line"]: row["verdict"] for row in rows} == expected


def test_type_mismatch_is_detected_in_unselected_field(spark):
    lines_df = create_local_df(
        spark, [(event_line(org={"id": "x"}),), (event_line(),)], "line string"
    ).repartition(2)
    assert parse_lines(lines_df).filter("verdict = 'good'").select("id").count() == 1


def test_fields_outside_schema_are_dropped_except_in_payload(spark):
    line = event_line(
        id=17,
        trace=1,
        actor={"login": "ada", "kind": "person"},
        payload={"kind": {"deep": [1, None]}},
    )
    [row] = parse_and_collect(spark, [line])
    assert row["id"] == "17"
    assert "trace" not in row and "kind" not in row["actor"]
    assert row["repo"] is None and row["actor"]["id"] is None
    assert json.loads(row["payload"]) == {"kind": {"deep": [1, None]}}


def test_payload_value_and_type_are_preserved(spark):
    payloads = ["text", "", "0", '{"a":1}', "null", 0, 1.0, 2**80, True]
    payloads += [[], {"payload": "inner"}, {"a": "\u2028\U0001f680"}]
    lines = [event_line(payload=payload) for payload in payloads]
    values = [json.loads(row["payload"]) for row in parse_and_collect(spark, lines)]
    assert [(type(value), value) for value in values] == [
        (type(payload), payload) for payload in payloads
    ]
    assert [
        row["payload"]
        for row in parse_and_collect(
            spark, ['{"p\\u0061yload" : "0"}', '{"payload":null}']
        )
    ] == ['"0"', None]


def test_timestamps_are_normalized_to_utc(spark):
    timestamps = [
        "2026-01-06T23:30:00-02:00",
        "2026-01-07T01:30Z",
        "2026-01-07T07:00:00.000+0530",
        "2026-01-07T01:30:00,0Z",
    ]
    rows = parse_and_collect(
        spark, [event_line(at=timestamp) for timestamp in timestamps]
    )
    assert {row["created_at"] for row in rows} == {
        parse_utc_timestamp("2026-01-07T01:30:00")
    }


def _is_strict_object(text: str) -> bool:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(text, parse_constant=reject_constant), dict)
    except ValueError:
        return False


def test_validation_of_fuzzed_lines_matches_strict_json_parser(spark):
    rng = random.Random(5)
    valid_line = '{"k":{"a":[1,-2.5e3,true,null],"b":"x\\"\\u00e9"},"payload":{"long_name":[{}]},"other":"}]"}'
    lines = set()
    while len(lines) < 3000:
        start = rng.randrange(len(valid_line) + 1)
        inserted = "".join(rng.choices('{}[],:"\\ 0e.', k=rng.randint(0, 2)))
        lines.add(
            valid_line[:start] + inserted + valid_line[start + rng.randint(0, 3) :]
        )
    for row in parse_and_collect(spark, sorted(lines)):
        assert row["verdict"] == (
            VALID if _is_strict_object(row["line"]) else NOT_AN_OBJECT
        ), row["line"]
