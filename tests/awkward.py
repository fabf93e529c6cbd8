"""Generate a small edge-case dataset with ties, boundary values and deliberately malformed text.

All data is synthetic. Values are sampled from short lists so that keys collide and thresholds such
as 200 metres, 60 seconds and 24 hours are hit exactly.
"""

import json
import random
from datetime import datetime, timedelta

from beatbook.schema import (
    DATE_TOPIC,
    FLAG_TOPIC,
    RECORD_FIELDS,
    RECORD_TOPIC,
    TYPE_TOPIC,
)
from tests.support import make_message

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "None",
    "null",
    "a,b",
    'say "hi"',
    '"',
    "it's",
    "'both' \"kinds\"",
    "back\\slash",
    "ends\\",
    "\\x41\\t",
    "tab\tbed",
    " padded ",
    "[boxed]",
    "#hash",
    "u', 7)",
    "no\xa0break",
    "zero\u200bwidth",
    "line\u2028break",
    "tag\U000e0001",
    "\uff61",
    "\U0001f6b2",
    "e\u0301",
    "\xe9",
]
STREETS = ["A ST", "O'B AVE", "É RD"]
BLOCKS = [f"{number:03d}XX {street}" for number in (1, 2, 3) for street in STREETS]
BLOCKS += ["001xx a st", "001XX  A ST", "001XX\xa0A ST ", "XX A ST", "001XX ", "1XX 5"]
TYPES = ["THEFT"] * 3 + ["FRAUD"] * 2 + ["theft", "THEFT ", "DUMPING, ILLEGAL", "ARSON"]
CODES = [
    {"iucr": "0110", "primary_type": "THEFT", "description": "MINOR", "serious": False},
    {"iucr": "011A", "primary_type": "FRAUD", "description": "GRAVE", "serious": True},
]
BAD_FIELDS = [
    "yes",
    " true",
    "false?",
    "TRUE",
    "False",
    "1",
    "+7",
    "-0",
    " 7",
    "7.0",
    "٣",
    "18",
]
BAD_FIELDS += [
    "9223372036854775808",
    "2018",
    "02/30/2018 01:00:00 AM",
    "01/05/2018 13:00:00 PM",
]
BAD_FIELDS += [
    "1/5/2018 01:00:00 AM",
    "01/05/2018 12:00:00 am",
    "01/05/2018 00:30:00 AM",
]

# The first two fall in the daylight saving time gap and overlap of the test session's time zone.
_EDGE_CASE_TIMESTAMPS = [
    datetime(2018, 3, 11, 2, 30),
    datetime(2018, 11, 4, 1, 30),
    datetime(2017, 12, 31, 23, 59, 59),
    datetime(2018, 1, 1),
    datetime(2016, 2, 29, 12),
    datetime(1969, 12, 31, 23, 59, 58),
]
_COORDINATES = [
    0,
    0,
    1,
    -1,
    120,
    160,
    199,
    200,
    201,
    -200,
    -201,
    400,
    799,
    800,
    999,
    1000,
    5000,
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Return the rows of all five tables, keyed by table name."""
    rng = random.Random(seed)
    return {
        "incidents": _history(rng),
        "incident_lines": _generate_lines(rng, 900),
        "feed_lines": _generate_lines(rng, 700),
        "topic_messages": _generate_messages(rng),
        "offense_codes": CODES,
    }


def _generate_record(rng: random.Random, max_id: int) -> dict:
    def sample_text(common_values: list[str]) -> str | None:
        return rng.choice(common_values if rng.random() < 0.8 else EDGE_CASE_TEXTS)

    occurred_at = rng.choice(_EDGE_CASE_TIMESTAMPS)
    occurred_at += timedelta(days=rng.choice([0, 0, 1, 2, 7, 8, 30, 31]))
    if rng.random() < 0.3:
        occurred_at = datetime(
            rng.choice(range(1985, 2021, 2)), rng.randint(1, 12), 5, 17
        )
    return {
        "id": rng.randint(-3, max_id),
        "case_number": rng.choice([None, "", f"C{rng.randint(1, 300)}"]),
        "occurred_at": occurred_at if rng.random() < 0.95 else None,
        "block": sample_text(BLOCKS),
        "iucr": sample_text(["0110", "011A", "011a", "110"]),
        "primary_type": sample_text(TYPES),
        "description": sample_text(
            ["MINOR", 'long, "very" ' * 2_000 if rng.random() < 0.01 else "X"]
        ),
        "location_description": sample_text(["FLAT", "DEPOT, RAIL"]),
        "arrest": rng.choice([True, False, None]),
        "domestic": rng.choice([True, True, False, None]),
        "district": rng.choice(["0001", "0001", "1", "", None]),
        "x_coord": rng.choice([*_COORDINATES, None, 2**63 - 1]),
        "y_coord": rng.choice([*_COORDINATES, None, -(2**63)]),
        "updated_at": datetime(2018, 3, 11, 2)
        + timedelta(minutes=30 * rng.randint(0, 3)),
    }


def _history(rng: random.Random) -> list[dict]:
    versions = {}
    for _ in range(1_500):
        row = _generate_record(rng, 700)
        if row["occurred_at"] and rng.random() < 0.1:
            row["occurred_at"] += timedelta(microseconds=rng.choice([1, 999_999]))
        if rng.random() < 0.02:
            row["block"] = rng.choice(["002XX two\nlines", "carriage\rreturn"])
        versions[row["id"], row["updated_at"]] = row
    rows = list(versions.values())
    return rows + rng.choices(rows, k=80)


def _generate_field_texts(rng: random.Random, record: dict) -> list[str]:
    def format_field(value) -> str:
        if rng.random() < 0.03:
            return rng.choice(BAD_FIELDS)
        if isinstance(value, datetime):
            return value.strftime("%m/%d/%Y %I:%M:%S %p")
        if isinstance(value, bool):
            return str(value).lower()
        return "" if value is None else str(value)

    fields = [format_field(record[name]) for name in RECORD_FIELDS] + [
        "extra",
        "more, still",
    ]
    return fields[: rng.choice([14] * 16 + [0, 3, 9, 10, 16])]


def _generate_lines(rng: random.Random, count: int) -> list[dict]:
    def quote_field(text: str) -> str:
        needs_quotes = "," in text or text.startswith('"') or rng.random() < 0.03
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    def generate_line() -> str:
        if rng.random() < 0.05:
            return rng.choice(
                ["", "   ", "\t", "BR,Case", "BREAK", " BR,x", "br,x", ",", '"']
            )
        line = ",".join(
            map(quote_field, _generate_field_texts(rng, _generate_record(rng, 900)))
        )
        return line[: rng.randint(0, len(line))] if rng.random() < 0.08 else line

    file_names = ["a.csv", "b.csv", "B.csv", ""]
    return [
        {
            "line_id": 3 * i - 10,
            "file_name": rng.choice(file_names),
            "line": generate_line(),
        }
        for i in range(count)
    ]


def _generate_messages(rng: random.Random) -> list[dict]:
    rows, offsets = [], {}
    for _ in range(1_200):
        record = _generate_record(rng, rng.choice([5, 900, 900]))
        fields = _generate_field_texts(rng, record)
        fields_by_name = dict(zip(RECORD_FIELDS, fields))
        values = {
            FLAG_TOPIC: fields_by_name.get("domestic"),
            TYPE_TOPIC: fields_by_name.get("primary_type"),
            DATE_TOPIC: fields_by_name.get("occurred_at"),
        }
        if rng.random() < 0.5:
            key = f"['{record['id']}'"
            values = {topic: f" {value or ''!r}" for topic, value in values.items()}
            payload = repr(fields)
        else:
            key = str(record["id"])
            ensure_ascii = rng.random() < 0.5
            payload = json.dumps(
                record, default=datetime.isoformat, ensure_ascii=ensure_ascii
            )
        if rng.random() < 0.08:
            truncated = payload[: rng.randrange(len(payload))]
            malformed = [
                truncated,
                truncated,
                None,
                "7",
                "[1, 2]",
                "{}",
                payload + "x",
                payload * 2,
            ]
            payload = rng.choice(malformed)
        if rng.random() < 0.08:
            key = rng.choice([None, "", "BR", "['BR'", "br", "007", "n/a"])
        sent_at = rng.choice(_EDGE_CASE_TIMESTAMPS) + timedelta(
            days=rng.choice([0, 1, 7])
        )
        for topic, value in (values | {RECORD_TOPIC: payload, "other": "true"}).items():
            topic_partition = (topic, rng.randint(0, 1))
            offsets[topic_partition] = offsets.get(topic_partition, -5) + rng.choice(
                [1] * 30 + [2, 3, 70_000]
            )
            lag = timedelta(
                seconds=rng.choice([0, 0, 0, 3.999, 4, 60, 60.001, 120, -60])
            )
            if rng.random() < 0.95:
                metadata = {
                    "topic_partition": topic_partition[1],
                    "sent_at": sent_at + lag,
                }
                rows.append(
                    make_message(
                        topic, offsets[topic_partition], key, value, **metadata
                    )
                )
    rows += rng.choices(rows, k=200)
    rng.shuffle(rows)
    return rows
