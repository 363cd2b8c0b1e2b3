"""Tests for JSON Lines decoding. The malformed records are synthetic."""

import json
import random
from datetime import datetime

import pytest

from marketgraph.functions.json_events import event_to_json
from marketgraph.schema import EVENT_FIELDS
from marketgraph.sources.landing import decode_events, decode_files
from tests.support import by_hand
from tests.support.marketplace import EDGE_CASE_TEXTS, as_json, at, make_event, make_df
from tests.support.plans import get_query_plan
from tests.support.tables import assert_same_rows, rows_of


def decoded(spark, lines):
    files = [(n, "a.json", at(0), line) for n, line in enumerate(lines)]
    return sorted(
        rows_of(decode_events(make_df(spark, files, "event_files"), "content"))
    )


def test_only_single_complete_json_object_is_valid(spark):
    valid = [
        "{}",
        ' {"a": [1, {"b": null}]}\r',
        '{\n"price": 1\n}',
        '{"error": "x", "seal": 1}',
    ]
    malformed = [
        *(
            "null",
            "12",
            '"text"',
            "[{}]",
            "{} {}",
            "{},{}",
            "{} x",
            "{",
            '{"a": 1,}',
            "{'a': 1}",
        ),
        *(
            "{a: 1}",
            '{"price": NaN}',
            '{"price": 01}',
            '{"a": "\t"}',
            '{}],"seal":0}',
            "",
            None,
        ),
    ]
    rows = decoded(spark, valid + malformed)
    assert [row.malformed for row in rows] == [False] * len(valid) + [True] * len(
        malformed
    )
    assert all(row[-8:] == (None,) * 8 for row in rows if row.malformed)


def test_oversized_keys_numbers_and_nesting_do_not_affect_validity(spark):
    nested = "[" * 30_000 + "]" * 30_000
    extras = [f'"{"k" * 60_000}": 1', f'"n": {"9" * 5_000}', f'"deep": {nested}']
    valid = [
        f'{as_json(make_event(user_id=42, user_city="é"))[:-1]}, {extra}}}'
        for extra in extras
    ]
    malformed = [line + suffix for line in valid for suffix in ("}", " x", "{}")]
    malformed += [
        valid[0][:-1],
        f"[{valid[0]}]",
        *(valid[2].replace("[]", x) for x in ("[}", "[1 2]")),
    ]
    rows = decoded(spark, valid + malformed)
    assert [row.malformed for row in rows] == [False] * len(valid) + [True] * len(
        malformed
    )
    expected = (at(0), "42", "é", "prod_1", "Mode", "sel_1", "VUES", 20.0)
    assert [row[-8:] for row in rows[: len(valid)]] == [expected] * len(valid)


def test_oversized_price_does_not_corrupt_or_truncate_other_fields(spark):
    city = 'a \\"key\\": [' * 5_000
    prices = ["[" * 50_000 + "]" * 50_000, "2." + "0" * 5_000]
    rows = decoded(
        spark, [f'{{"pric\\u0065": {p}, "user_city": "{city}"}}' for p in prices]
    )
    expected = [(price, json.loads(f'"{city}"')) for price in (None, 2.0)]
    assert [(row.price, row.user_city) for row in rows] == expected


def test_timestamps_parse_as_iso_8601_and_default_to_utc(spark):
    noon = datetime(2026, 3, 16, 12)
    cases = {
        "2026-03-16T12:00:00": noon,
        "2026-03-16T12:00": noon,
        "2026-03-16T12:00:00.000250Z": noon.replace(microsecond=250),
        "2026-03-16T12:00:00,5": noon.replace(microsecond=500_000),
        "2026-03-16T13:30:00+01:30": noon,
        "2026-03-16T07:00:00-0500": noon,
        **dict.fromkeys(
            ["2026-02-30T12:00:00", "2026-03-16", "2026", "now", "", 1_773_662_400]
        ),
    }
    rows = decoded(
        spark, [json.dumps({"timestamp": text, "price": 2}) for text in cases]
    )
    assert [(row.event_time, row.price) for row in rows] == [
        (t, 2.0) for t in cases.values()
    ]


def test_invalid_value_nulls_only_its_own_field(spark):
    prices = ["12.5", {"amount": 1}, [1], True, None]
    lines = [
        json.dumps({"price": price, "user_id": 42, "SELLER_ID": "x"})
        for price in prices
    ]
    for row in decoded(spark, lines):
        assert (row.malformed, row.price, row.user_id, row.seller_id) == (
            False,
            None,
            "42",
            None,
        )


@pytest.mark.parametrize(
    "extra", ["", f', "{"k" * 120}": 1' + ', "a\\"b": [{"c": {}}]' * 50]
)
def test_malformed_flag_matches_python_parser_on_fuzzed_lines(spark, extra):
    rng = random.Random(0)
    valid_line = as_json(make_event(user_city='é"\\', price=12.5))[:-1] + extra + "}"

    def make_fuzzed_line():
        start = rng.randrange(len(valid_line))
        replacement = rng.choice(['"', *",:{}[]\\ 0", ""])
        return valid_line[:start] + replacement + valid_line[start + rng.randrange(3) :]

    for row in decoded(spark, [make_fuzzed_line() for _ in range(2_000)]):
        assert row.malformed == (by_hand.decode(row.content) is None), row.content


def test_events_round_trip_through_json(spark):
    events = [
        make_event(0.000001, user_city=text, price=0.1 + 0.2)
        for text in (*EDGE_CASE_TEXTS, None)
    ]
    events = make_df(spark, [*events, make_event(None, None, price=None)]).select(
        *EVENT_FIELDS
    )
    actual = decode_events(events.select(event_to_json().alias("line")), "line").select(
        *EVENT_FIELDS
    )
    assert_same_rows(rows_of(actual), rows_of(events))


def test_decode_files_preserves_line_numbers_and_parses_once(spark):
    files = make_df(spark, [(1, "a.json", at(0), "\n{}\r\n \r\njunk\n")], "event_files")
    lines = decode_files(files)
    assert [(row.line_no, row.malformed) for row in rows_of(lines)] == [
        (2, False),
        (4, True),
    ]
    assert (
        get_query_plan(lines.filter("price > 1 AND user_id = 'u'"), "simple").count(
            "from_json"
        )
        == 1
    )
