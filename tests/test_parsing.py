"""Test CSV, number and message parsing. All malformed lines and messages are synthetic."""

import csv
import io
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from auscult.functions.parsing import split_csv_line, parse_number
from auscult.functions.sql import double, quote, string
from auscult.operators.messages import decode_messages, encode_messages
from auscult.operators.relational import create_small_df
from auscult.schema import FEATURES, FIELDS
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.datasets import SAMPLE_EXAM, make_message

NUMERIC_EDGE_CASES = [
    *(
        "7",
        " 7 ",
        "+7",
        "07",
        "-0",
        "",
        " ",
        None,
        "7.0",
        "7.",
        ".5",
        ".",
        "+",
        "- 7",
        "1e3",
        "1e",
    ),
    *(
        "1,5",
        "7\n",
        "\t7",
        "٧",
        "0x7",
        "1d",
        "1f",
        "NaN",
        "nan",
        "+NaN",
        "inf",
        "-Infinity",
    ),
    *(
        "+Infinity",
        "1e999",
        "1e-999",
        "0" * 40 + "7",
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
    ),
]

EDGE_CASE_MESSAGES = [
    *(
        None,
        b"",
        b"{}",
        b"null",
        b"7",
        b'""',
        b"[]",
        b'[{"age": "1"}]',
        b"\xef\xbb\xbf{}",
    ),
    *(
        b'{"age": "1"} x',
        b'{"age": "1"}{"age": "2"}',
        b'{"age": "1"},{"age": "2"}',
        b"{}]}",
    ),
    *(
        b'{}],"items":[{}',
        b'{},{"end_of_message":""}]}',
        b'{"end_of_message": "", "unparsed": 1}',
    ),
    *(
        b'{"age": "1", "age": "2"}',
        b'{"age": "1", "age": null}',
        b'{"AGE": "1", "a\\u0067e": "3"}',
    ),
    *(
        b'{"age": 7, "sex": true, "cp": [1], "chol": {"age": "9"}, "oldpeak": 1e2, "fbs": 1.0}',
    ),
    *(
        b'{"age": NaN}',
        b'{"age": 07}',
        b'{"age": "1",}',
        b"{'age': '1'}",
        b'{"age": "\\q}',
    ),
    *(
        b'{"age": "x\t}',
        b'{"note": "\xff"}',
        b'{"note": "\xed\xa0\x80"}',
        b'{"age": "1" /**/}',
    ),
    *(
        b'{"age": ' + b"9" * 2000 + b', "sex": "1"}',
        make_message(note="long " * 200_000),
    ),
    *(
        b'{"oldpeak": 1e999}',
        b'{"a":"x","b":":1e9,\\"", "oldpeak" : -1E+999 ,"age":5}',
        b"{1e9:1}",
    ),
    *(
        b'{"oldpeak": ' + b"9" * 400 + b".5}",
        b'{"oldpeak": 01e999}',
        b'{"oldpeak": 1e999 1}',
    ),
    b'{"note": ' + b"[" * 1200 + b"]" * 1200 + b', "sex": "1"}',
]


def test_numbers_are_parsed_strictly(spark):
    df = create_small_df(spark, zip(NUMERIC_EDGE_CASES), "text STRING")
    parsed_df = df.select(
        "text", parse_number("text", "BIGINT"), parse_number("text", "DOUBLE")
    )
    expected = [
        (t, brute_force.number("age", t), brute_force.number("oldpeak", t))
        for t in NUMERIC_EDGE_CASES
    ]

    assert_same_rows(parsed_df.collect(), expected, tolerance=0)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.lists(st.text('ab ,"\\é😀;'), min_size=1), min_size=20))
def test_split_csv_line_unquotes_fields(spark, rows):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(rows)
    lines_df = create_small_df(
        spark, zip(buffer.getvalue().split("\n")[:-1]), "line STRING"
    )

    assert [row[0] for row in lines_df.select(split_csv_line("line")).collect()] == rows


def test_split_csv_line_preserves_long_quoted_field(spark):
    note = 'he said "so", ' * 100_000
    line_df = create_small_df(
        spark, [('1,"' + note.replace('"', '""') + '",2',)], "line STRING"
    )

    assert line_df.select(split_csv_line("line")).first()[0] == ["1", note, "2"]


def generate_corrupted_messages(count):
    rng = random.Random(5)
    for _ in range(count):
        payload = bytearray(
            make_message(**{rng.choice(FIELDS): rng.choice(NUMERIC_EDGE_CASES)})
        )
        for _ in range(rng.randrange(3)):
            offset = rng.randrange(len(payload))
            payload[offset : offset + rng.randrange(3)] = rng.choices(
                b'"{}[],: \\\t07.e\xc3', k=rng.randrange(2)
            )
        yield bytes(payload)


def test_decoding_matches_strict_json_parser(spark):
    payloads = [*EDGE_CASE_MESSAGES, *generate_corrupted_messages(5000)]
    expected = []
    for index, payload in enumerate(payloads):
        raw_fields = brute_force.members(payload)
        numbers = (
            brute_force.number(name, (raw_fields or {}).get(name)) for name in FIELDS
        )
        expected.append((index, raw_fields is None, *numbers))
    decoded_df = decode_messages(
        create_small_df(spark, enumerate(payloads), "place INT, value BINARY")
    )

    assert_same_rows(
        decoded_df.select("place", "malformed", *FEATURES, "label").collect(),
        expected,
        0,
    )


def test_decoding_ignores_json_whitespace(spark):
    message = make_message()
    variants = [
        message,
        message.replace(b" ", b""),
        message.replace(b", ", b","),
        message + b"\n",
    ]
    decoded_df = decode_messages(create_small_df(spark, zip(variants), "value BINARY"))

    assert (
        decoded_df.select(*FEATURES, "label").collect()
        == [tuple(SAMPLE_EXAM.values())] * 4
    )


def test_encode_decode_round_trips_arbitrary_fields(spark):
    types = {"heart rate": "BIGINT", "st.depression": "DOUBLE"}
    rows = [
        (1, -(2**63), 5e-324),
        (2, None, float("-inf")),
        (3, 0, 0.1 + 0.2),
        (4, 9, 1e22),
    ]
    df = create_small_df(
        spark, rows, "id INT, `heart rate` BIGINT, `st.depression` DOUBLE"
    )
    decoded_df = decode_messages(encode_messages(df, ["id"], list(types)), types)

    assert_same_rows(
        decoded_df.select("id", *map(quote, types)).collect(), rows, tolerance=0
    )


def test_sql_literals_preserve_values(spark):
    strings = ["it's", "back\\slash", "${env:HOME}", "new\nline", "é😀", None]
    numbers = [0.1 + 0.2, -1e-300, float("inf"), None]
    row = (
        spark.range(1).selectExpr(*map(string, strings), *map(double, numbers)).first()
    )

    assert list(row) == [*strings, *numbers]
