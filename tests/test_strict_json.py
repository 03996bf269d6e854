"""Tests comparing the strict JSON functions with Python's json module. The malformed documents are synthetic."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from ticklake.functions.strict_json import (
    json_field_types,
    parse_json_object,
    parse_json_object_array,
    decode_utf8,
)
from ticklake.schemas import FLAG, NUMBER, TEXT, schema

FIELDS = schema(name=TEXT, price=NUMBER, end=FLAG)
JSON_TYPE_NAMES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    dict: "object",
    list: "array",
    type(None): "null",
}

EDGE_CASE_JSON = [
    # Empty or malformed documents, trailing content, and non-object values.
    *[
        "",
        " ",
        "null",
        "17",
        '"text"',
        "{}",
        "[]",
        " {\n} ",
        '{"price": 1,}',
        "{'price': 1}",
        '{"price": NaN}',
    ],
    *[
        '{"price": 01}',
        '{"price": 1} x',
        '{"price": 1}{"price": 2}',
        '{"price": 1},{"end": 1}]',
        "[1] x",
    ],
    *[
        '[1],["end"]]',
        '{"price": 1}]',
        '{"price": 1}]}',
        '{"name": "a\tb"}',
        '{"name": "\\x"}',
    ],
    # Type mismatches, and correctly typed values that resemble another type.
    *[
        '{"price": "1"}',
        '{"price": "NaN"}',
        '{"price": true}',
        '{"name": 42}',
        '{"name": "42"}',
        '{"end": "true"}',
    ],
    *[
        '{"name": {"a": 1}}',
        '{"name": "true", "price": -0.0}',
        '{"name": "[x]"}',
        '{"price": 1e400}',
    ],
    '{"name": 1e400, "price": -1e400}',
    # Duplicate keys, and keys that could be mistaken for other fields.
    *[
        '{"price": 1, "price": 2}',
        '{"price": 1, "price": "2"}',
        '{"name": "a", "name": 1}',
        '{"name": 1, "name": "a"}',
    ],
    *[
        '{"x": {"k": 1, "k": 2}, "name": "b"}',
        '{"Name": "a", "sname": "b"}',
        '{"flaw": "x", "is_whole": false}',
    ],
    # Escape sequences and a very long string.
    *['{"name": "$1 \\\\ \\" \\u00e9 😀"}', '{"name": "' + "long \\n" * 20_000 + '"}'],
    # Arrays with null, non-object, mistyped or truncated elements.
    *[
        '[null, 1, "{\\"price\\": 1}", [{"price": 1}], {"price": 2, "name": ""}]',
        '[{"price": 1}, {"price": ',
    ],
    *['[""]', '[{"name": 7}]', '[{"price": 1}, null]', '[[{"price": 1}]]'],
]

names = st.sampled_from([*FIELDS.names, "other"])
numbers = st.integers(-(10**20), 10**20) | st.floats(
    allow_nan=False, allow_infinity=False
)
values = st.recursive(
    st.none() | st.booleans() | numbers | st.text(max_size=5),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(names, children, max_size=4),
    max_leaves=8,
)


@st.composite
def documents(draw) -> str:
    text = json.dumps(
        draw(values),
        ensure_ascii=draw(st.booleans()),
        indent=draw(st.sampled_from([None, 1])),
    )
    offset = draw(st.integers(0, len(text)))
    return draw(
        st.sampled_from(
            [
                text,
                text,
                text[:offset],
                text[:offset] + text[offset + 1 :].replace("\\u", "u"),
                text + text[offset:],
            ]
        )
    )


def parse_reference_json(text: str) -> object:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None


def extract_typed_fields(value: object) -> tuple:
    members = value if isinstance(value, dict) else {}
    name, price, end = (members.get(field) for field in FIELDS.names)
    return (
        name if type(name) is str else None,
        float(price) if type(price) in (int, float) else None,
        end if type(end) is bool else None,
    )


def assert_matches_reference_parser(spark, texts: list[str]) -> None:
    # Skip unpaired surrogates, which are legal in JSON but are not valid Unicode text.
    texts = [
        text
        for text in texts
        if not any(
            0xD800 <= ord(char) < 0xE000
            for char in json.dumps(parse_reference_json(text), ensure_ascii=False)
        )
    ]
    text_col = col("text")
    parsed_df = spark.createDataFrame(
        [(text,) for text in texts], "text string"
    ).select(
        text_col,
        parse_json_object(text_col, FIELDS).alias("fields"),
        parse_json_object_array(text_col, FIELDS).alias("elements"),
        json_field_types(text_col).alias("types"),
    )
    for row in parsed_df.collect():
        value = parse_reference_json(row.text)
        is_object = isinstance(value, dict)
        assert row.fields == (
            extract_typed_fields(value) if is_object else None
        ), row.text
        assert row.elements == (
            [extract_typed_fields(element) for element in value]
            if isinstance(value, list)
            else None
        ), row.text
        types = None if row.types is None else sorted(row.types)
        assert types == (
            sorted(
                (name, JSON_TYPE_NAMES[type(member)]) for name, member in value.items()
            )
            if is_object
            else None
        ), row.text


def test_edge_case_documents_match_reference_parser(spark):
    assert_matches_reference_parser(spark, EDGE_CASE_JSON)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(documents(), min_size=40, max_size=40))
def test_random_documents_match_reference_parser(spark, texts):
    assert_matches_reference_parser(spark, texts)


def test_decode_utf8_returns_null_for_invalid_bytes(spark):
    df = spark.createDataFrame(
        [("é".encode(),), (b"\xff\xfe",), (b"\xc3",), (None,)], "value binary"
    )
    assert [row[0] for row in df.select(decode_utf8("value")).collect()] == [
        "é",
        None,
        None,
        None,
    ]
