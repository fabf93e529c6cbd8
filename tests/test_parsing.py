"""Tests for CSV line and payload parsing, using Python's parsers and round trips as references.

All lines and payloads are synthetic, and many are intentionally malformed.
"""

import csv
import json
import random
from datetime import datetime, timedelta

from pyspark.sql.functions import array, col

from beatbook.functions.csv_text import get_field_text, split_fields
from beatbook.functions.payloads import is_header_message, unwrap
from beatbook.functions.quoted_text import list_items
from beatbook.functions.times import format_clock_time, parse_clock_time, parse_iso_time
from beatbook.functions.values import cast_flag, cast_number
from beatbook.operators.messages import (
    decode_payloads,
    fan_out_topics,
    filter_topics,
    extract_payload_records,
)
from beatbook.operators.records import parse_records
from beatbook.schema import LINE_SCHEMA, RECORD_TOPIC
from beatbook.sources.tables import read_export
from tests.support import assert_rows_equal, make_df, make_line_rows, collect_sorted


def assert_parses(spark, parser, cases: dict) -> None:
    input_df = make_df(spark, [(text,) for text in cases], "text string")
    assert dict(input_df.select("text", parser(col("text"))).collect()) == cases


def generate_random_texts(alphabet: str, count: int, max_length: int) -> list[str]:
    rng = random.Random(1)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
        for _ in range(count)
    ]


def test_split_fields_matches_python_csv_reader(spark):
    cases = {}
    for line in generate_random_texts('""",,,a \\#\t\0\u2028é', 6_000, 10):
        try:
            next(csv.reader([line], strict=True), None)
        except csv.Error as error:
            if "expected after" in str(error):
                continue
        fields = next(csv.reader([line]), []) + [""] * 4
        cases[line] = [field or None for field in fields[:4]]

    def parse_first_four_fields(line):
        return array(
            *(get_field_text(split_fields(line, 4), position) for position in range(4))
        )

    assert len(cases) > 3_000
    assert_parses(spark, parse_first_four_fields, cases)


def test_text_after_closing_quote_does_not_shift_later_fields(spark):
    assert_parses(
        spark, lambda line: get_field_text(split_fields(line, 2), 1), {'"a"b"c,d': "d"}
    )


def test_long_fields_are_not_truncated(spark):
    text = "a,\"b' \\" * 100_000
    line = '1,"' + text.replace('"', '""') + '",x'
    assert_parses(
        spark, lambda line: get_field_text(split_fields(line, 3), 1), {line: text}
    )
    assert_parses(spark, list_items, {repr([text, "\xa0"]): [text, "\xa0"]})


def test_parse_records_keeps_malformed_lines_and_skips_headers_and_blanks(spark):
    lines = ["BR,Case", "BREAK", "", "  ", "9,HX9", "\t", "br,x", "7" + ",x" * 30]
    lines_df = make_df(spark, make_line_rows(lines), LINE_SCHEMA)
    records = parse_records(lines_df, ["id", "case_number", "block"])
    assert_rows_equal(
        records,
        [(9, "HX9", None), (None, None, None), (None, "x", None), (7, "x", "x")],
    )


def test_cast_number_accepts_only_plain_64_bit_integers(spark):
    valid = {
        "7": 7,
        "+7": 7,
        "-007": -7,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid = [
        "",
        " 7",
        "7 ",
        "7\n",
        "7.0",
        "1e3",
        "0x1",
        "1_0",
        "-",
        "٣",
        str(2**63),
        None,
    ]
    assert_parses(spark, cast_number, valid | dict.fromkeys(invalid))


def test_cast_flag_accepts_only_true_or_false(spark):
    invalid = ["", "t", "yes", "1", " true", "true\n", "false?", "falſe", None]
    assert_parses(
        spark, cast_flag, {"TRUE": True, "fAlse": False} | dict.fromkeys(invalid)
    )


def test_parse_clock_time_requires_valid_timestamp_in_exact_format(spark):
    valid = {
        "02/29/2016 12:00:00 AM": datetime(2016, 2, 29),
        "02/29/2016 12:30:00 pm": datetime(2016, 2, 29, 12, 30),
        "03/11/2018 02:30:00 AM": datetime(2018, 3, 11, 2, 30),
        "10/10/1582 11:59:59 pM": datetime(1582, 10, 10, 23, 59, 59),
    }
    invalid = [
        "02/29/2018 01:00:00 AM",
        "01/05/2018 00:30:00 AM",
        "01/05/2018 13:00:00 PM",
        "01/05/2018 01:00:60 AM",
        "01/05/0000 01:00:00 AM",
        "1/5/2018 01:00:00 AM",
        "01/05/18 01:00:00 AM",
        "01/05/2018 01:00:00 AM ",
        "01/05/2018",
    ]
    assert_parses(spark, parse_clock_time, valid | dict.fromkeys(invalid))


def test_parse_iso_time_requires_valid_timestamp_in_exact_format(spark):
    invalid = [
        "2018-02-30T01:00:00",
        "2018-01-05 13:30:00",
        "2018-01-05T24:00:00",
        "2018",
    ]
    valid = {"2018-03-11T02:30:00": datetime(2018, 3, 11, 2, 30)}
    assert_parses(spark, parse_iso_time, valid | dict.fromkeys(invalid))


def test_clock_time_round_trips_for_every_hour_of_year(spark):
    timestamps = (
        datetime(2018, 1, 1, 0, 30) + timedelta(hours=hour) for hour in range(365 * 24)
    )
    texts = [timestamp.strftime("%m/%d/%Y %I:%M:%S %p") for timestamp in timestamps]
    cases = {text: text for text in texts}
    assert_parses(spark, lambda text: format_clock_time(parse_clock_time(text)), cases)


def test_list_items_parses_python_list_repr(spark):
    alphabet = "''\"\\\\, ][xuU0a\t\n\r\0\x7f\xa0\u200b\ufeff\U000e0001\U0001f6b2"
    texts = generate_random_texts(alphabet, 6_000, 8)
    lists = [texts[start : start + start % 4] for start in range(0, len(texts), 3)]
    assert_parses(spark, list_items, {repr(items): items for items in lists})


def test_list_items_preserves_invalid_escape_sequences(spark):
    assert_parses(
        spark, list_items, {r"['a\q', '\xZ', '\u12']": ["a\\q", "\\xZ", "\\u12"]}
    )


def test_decode_payloads_accepts_only_complete_lists_and_objects(spark):
    list_text = repr(["1", "a']", "x"])
    json_text = json.dumps({"id": 1, "note": {"a": [1, "}"]}, "block": "}"})
    cases = {
        text[:end]: "unreadable"
        for text in (list_text, json_text)
        for end in range(len(text))
    }
    invalid = [None, "null", "7", '"x"', "[1]", "[null]", "{'id': 1}"]
    invalid += [json_text * 2, json_text + "}", list_text + "]"]
    invalid += [
        '{"id":1,"block":"A"},"x":1',
        '{"id":1,"block":"A"},"body":{"id":2,"block":"B"}',
    ]
    invalid += [
        f"{json_text},{json_text}",
        json_text + "]",
        json_text + ',{"_seal":0}]',
        f"[{json_text}]",
    ]
    cases |= dict.fromkeys(invalid, "unreadable")
    cases |= {
        list_text: "list",
        "[]": "list",
        json_text: "json",
        f" {json_text} ": "json",
        "{}": "json",
    }
    messages = make_df(spark, [(value,) for value in cases], "msg_value string")
    decoded = decode_payloads(messages, ["id"], keep=["msg_value"]).collect()
    assert {row["msg_value"]: row["form"] for row in decoded} == cases
    assert all(row["id"] is None for row in decoded if row["form"] == "unreadable")


def test_json_type_mismatch_nulls_only_the_affected_field(spark):
    cases = {
        '{"a":1}': None,
        '{"a":1,"a":2}': None,
        "[1,2]": None,
        "7": None,
        "true": None,
    }
    cases |= {"null": None, '""': None, '"[1,2]"': "[1,2]", '"7"': "7"}
    rows = [(block, f'{{"x_coord":[1],"block":{block},"id":5}}') for block in cases]
    messages = make_df(spark, rows, "written string, msg_value string")
    decoded = decode_payloads(messages, ["id", "block", "x_coord"], keep=["written"])
    assert_rows_equal(
        decoded, [(raw, "json", 5, expected, None) for raw, expected in cases.items()]
    )


def test_records_round_trip_through_publish_and_decode(spark, awkward_dir):
    records = parse_records(read_export(spark, awkward_dir))
    decoded = extract_payload_records(
        filter_topics(fan_out_topics(records), RECORD_TOPIC)
    )
    assert collect_sorted(decoded) == collect_sorted(records)


def test_unwrap_strips_only_leading_and_trailing_delimiters(spark):
    texts = ["['BR'", ' "O\'B, [X] Y"]', " ''", "BRAWL", None]
    keys = make_df(spark, [(text,) for text in texts], "msg_key string")
    assert_rows_equal(
        keys.select(unwrap("msg_key"), is_header_message()),
        [
            ("BR", True),
            ("O'B, [X] Y", False),
            (None, False),
            ("BRAWL", False),
            (None, False),
        ],
    )
