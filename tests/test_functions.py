import json
import random
import re
from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from assayline.functions.dates import matches_date_format, is_common_date, iso_time
from assayline.functions.expressions import built_once
from assayline.functions.json_schema import text_matches_schema
from assayline.functions.json_text import (
    to_compact_json,
    is_json,
    sanitize_json,
    parse_strict_variant,
)
from assayline.functions.patterns import contains_pattern
from assayline.functions.text import parse_from_text, format_as_text, values_equivalent
from assayline.session import settings
from tests import brute_force
from tests.support import apply

TEXT_FORMS = {
    "boolean": {True: "True", False: "False"},
    "bigint": {-5: "-5"},
    "decimal(6,2)": {Decimal("1.5"): "1.50"},
    "double": {
        1.0: "1.0",
        1e7: "10000000.0",
        -1.5e-4: "-0.00015",
        float("-inf"): "-inf",
        12345678.9: "12345678.9",
    },
    "date": {date(2024, 1, 2): "2024-01-02"},
    "timestamp_ntz": {
        datetime(2024, 3, 10, 2, 30): "2024-03-10 02:30:00",
        datetime(2024, 1, 2, 3, 4, 5, 120000): "2024-01-02 03:04:05.120000",
    },
    "timestamp": {datetime(2024, 11, 3, 6, 30, tzinfo=UTC): "2024-11-03 06:30:00"},
    "binary": {b"\x01\xab": "01ab"},
    "array<double>": {(1e7, None): "[10000000.0,null]"},
}


@pytest.mark.parametrize("type_name", TEXT_FORMS)
def test_text_formatting_round_trips_in_any_time_zone(spark, type_name):
    data_type = DataType.fromDDL(type_name)
    text_by_value = TEXT_FORMS[type_name]

    def round_trip(value):
        text = format_as_text(value, data_type)
        return F.struct(text, parse_from_text(text, data_type).eqNullSafe(value))

    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        actual = apply(spark, round_trip, [*text_by_value, None], type_name)
    assert actual == [(text, True) for text in [*text_by_value.values(), "None"]]


def test_doubles_use_shortest_decimal_representation(spark):
    rng = random.Random(1)
    numbers = [
        float(f"{10 ** rng.uniform(-3.9, 15.9):.{rng.randint(1, 17)}g}")
        for _ in range(5000)
    ]
    actual = apply(
        spark,
        lambda value: format_as_text(value, DataType.fromDDL("double")),
        numbers,
        "double",
    )
    assert actual == list(map(repr, numbers))


@pytest.mark.parametrize(
    ("type_name", "text"),
    [("int", "1.0"), ("double", "25"), ("boolean", "TRUE"), ("decimal(6,2)", "1.5")],
)
def test_non_canonical_text_parses_as_null(spark, type_name, text):
    assert apply(
        spark, lambda value: parse_from_text(value, DataType.fromDDL(type_name)), [text]
    ) == [None]


def test_equivalence_ignores_only_case_surrounding_whitespace_and_null_format(spark):
    texts = ["Abc", " abc\t", "　ABC\x1f", "a bc", "É", "é", "é"]
    texts += ["", " ", "None", "NaN", "NULL", "NaT", "0", "1", "1.0"]
    pairs = list(product(texts, repeat=2))
    actual = apply(
        spark, lambda pair: values_equivalent(pair[0], pair[1]), pairs, "array<string>"
    )
    assert actual == [
        brute_force.classify_agreement(*pair) != "different" for pair in pairs
    ]


def test_json_validation_requires_exactly_one_value(spark):
    # Synthetic valid JSON, plus fuzzed copies with characters intentionally deleted, inserted or replaced.
    valid = [
        "17",
        "null",
        ' "a\\n" ',
        '{"a":1,"a":[true,-0.5e3,{"b":"\\u00e9"}]}',
        "[]\n",
    ]
    texts = [
        *valid,
        "",
        " ",
        "01",
        "1,2",
        "{'a':1}",
        '"a\tb"',
        '1,"seal":1}',
        '1,"x":2',
        '{},"value":{}',
        "NaN",
        "1 2",
    ]
    rng = random.Random(2)
    for text in rng.choices(valid, k=3000):
        index = rng.randrange(len(text) + 1)
        texts.append(
            text[:index]
            + rng.choice(["", *'{}[],:"\\ x1.'])
            + text[index + rng.randrange(2) :]
        )
    actual = apply(
        spark,
        lambda text: F.array(
            is_json(text), parse_strict_variant(sanitize_json(text)).isNotNull()
        ),
        texts,
    )
    assert dict(zip(texts, actual, strict=True)) == {
        text: [bool(brute_force.parse_json(text))] * 2 for text in texts
    }


def test_expressions_are_cached_per_argument(spark):
    calls = []

    @built_once
    def multiply_id(factor: int):
        calls.append(factor)
        return F.col("id") * factor

    assert [
        spark.range(5, 6).select(multiply_id(factor)).first()[0] for factor in (2, 3, 2)
    ] == [10, 15, 10]
    assert calls == [2, 3]


def test_compact_json_is_canonical(spark):
    expected_by_input = {
        '{ "b": 1.50, "a": {"z": 5.0, "y": "\\u00e9"} }': '{"a":{"y":"é","z":5},"b":1.5}',
        '[1e7, -1.25e-7, 1e21, "1.0E7"]': '[10000000,-0.000000125,1000000000000000000000,"1.0E7"]',
        '{"a":1,"a":2}': '{"a":2}',
        "{": "null",
    }
    actual = apply(
        spark,
        lambda text: to_compact_json(parse_strict_variant(sanitize_json(text))),
        expected_by_input,
    )
    assert actual == list(expected_by_input.values())


@pytest.mark.parametrize(
    ("schema", "accepted", "refused"),
    [
        ({"type": ["integer", "null"]}, [7, 7.0, 1e20, None], [1.5, "7", True, []]),
        (
            {"enum": ["a", 1, None, [1], True]},
            ["a", 1.0, None, [1], True],
            ["1", False, "null", {}],
        ),
        (
            {"required": ["a b", "A"]},
            [{"a b": None, "A": 1}, 5],
            [{"a b": 1, "a": 1}, {}],
        ),
        ({"minimum": 1, "exclusiveMaximum": 3}, [1, 2.9, "0"], [0.9, 3]),
        ({"pattern": "^a", "maxLength": 2}, ["aé", 17], ["ba", "abc"]),
        ({"items": {"type": "string"}, "minItems": 1}, [["a"], {}], [[], ["a", None]]),
        (
            {"properties": {"a": {"const": 1}}, "additionalProperties": False},
            [{}, {"a": 1}],
            [{"a": None}, {"b": 1}],
        ),
        ({"oneOf": [{"type": "number"}, {"type": "integer"}]}, [1.5], [1, "a"]),
        (
            {"anyOf": [{"type": "string"}, {"not": {"allOf": [{"maximum": 0}]}}]},
            ["a", 1],
            [0],
        ),
    ],
    ids=str,
)
def test_json_schema_keywords(spark, schema, accepted, refused):
    texts = [*map(json.dumps, accepted + refused), "{"]
    actual = apply(spark, lambda text: text_matches_schema(text, schema), texts)
    assert actual == [True] * len(accepted) + [False] * (len(refused) + 1)


def test_patterns_follow_python_regex_semantics(spark):
    patterns = [
        *r"^\w+$ \W \d ^\S+$ [\s] [^\W\d] a$ a\Z ^.$ \bé e\b (?i)É (?a)^\w+$ (?s)a.b (?m)^b".split(),
        *r"(?P<first_half>a)(?P=first_half) ^a{,2}$ a{x []a] [a&&b] [\b] \0 \141 a(?#note)a \v".split(),
        r"\N{DIGIT ONE}",
        "(?x) a [ ] b  # spaced",
    ]
    texts = ["", "a", "aa", "aaa", "a\n", "a\r", "a\nb", "a b", "1", "&", "]", "a{x"]
    texts += ["é", "é", "٣", "½", "\x1c", "\xa0", "\b", "\0"]
    actual = apply(
        spark,
        lambda text: F.array(
            *(contains_pattern(text, pattern) for pattern in patterns)
        ),
        texts,
    )
    for text, matches in zip(texts, actual, strict=True):
        assert dict(zip(patterns, matches, strict=True)) == {
            p: bool(re.search(p, text)) for p in patterns
        }, repr(text)


def test_date_format_matching_validates_calendar_dates(spark):
    years = ["0000", "0001", "0004", "1900", "2000", "2023", "2024", "24"]
    texts = [
        f"{year}-{month}-{day:0{month % 2 + 1}}"
        for year in years
        for month in range(14)
        for day in range(33)
    ]
    texts += ["", "2024-01-02 ", "2024-01-02\n", "٢٠٢٤-01-02", "2024-001-02"]
    actual = apply(spark, lambda text: matches_date_format(text, "%Y-%m-%d"), texts)
    assert actual == [brute_force.fits_format(text, "%Y-%m-%d") for text in texts]


@pytest.mark.parametrize(
    ("date_format", "accepted", "refused"),
    [
        ("%d %B %y", "29 february 24", "29 February 23"),
        ("%H:%M:%S.%f%z", "23:59:59.5+01:00", "24:00:00.5Z"),
        ("%Y.%j", "2024.366", "2023.366"),
        ("%I%p 100%%", "12AM 100%", "13AM 100%"),
    ],
)
def test_additional_strftime_directives(spark, date_format, accepted, refused):
    assert apply(
        spark, lambda text: matches_date_format(text, date_format), [accepted, refused]
    ) == [True, False]


def test_common_dates(spark):
    valid = [
        " 2024-1-2 ",
        "2024/2/29",
        "12/31/1999",
        "31/12/1999",
        "20240229",
        "1 sEp 1991",
        "2024-01-02T23:59:59",
    ]
    invalid = [
        "",
        "\t2024-01-02",
        "13/13/1999",
        "2024112",
        "20230229",
        "31 Sep 1991",
        "2024-01-02 1:00:00",
        "2024",
    ]
    assert apply(spark, is_common_date, valid + invalid) == [True] * len(valid) + [
        False
    ] * len(invalid)


def test_iso_timestamps_parse_as_utc_in_any_time_zone(spark):
    expected_by_input = {
        "2024-03-09T23:30:00-03:00": datetime(2024, 3, 10, 2, 30),
        "2024-03-10T02:30:00.25Z": datetime(2024, 3, 10, 2, 30, 0, 250000),
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-03-10T08:00+0530": datetime(2024, 3, 10, 2, 30),
        "2024-03-10T02:30Z": datetime(2024, 3, 10, 2, 30),
        "2024-02-30T00:00:00Z": None,
        "2024": None,
    }
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert apply(spark, iso_time, expected_by_input) == list(
            expected_by_input.values()
        )
