import json
import random
from datetime import datetime

from assayline import schemas
from assayline.operators.documents import (
    extract_document_fields,
    profile_document_fields,
    explode_shallow_fields,
)
from assayline.operators.mappings import ColumnMapping
from assayline.plans.cleaning import load_documents
from assayline.sources.exports import read_connector, read_json_lines
from tests import brute_force
from tests.support import assert_rows, lines, table

# Synthetic values of every JSON type, plus strings that intentionally resemble each of them.
VALUES = [
    *'null true false 5 -0.0 5.0 1.50 1e7 2.5E-4 -1e999 123456789012345678901234567890 "" [] {}'.split(),
    '" Ab\\u00e9\\n"',
    '{"$oid": "65a000000000000000000001"}',
    '{"$oid": "a", "b": "c"}',
    '{"$oid": "a", "b": 1}',
    '{"$date": "2024-01-02T03:04:05.120Z"}',
    '{"$date": "2024-01-02T03:04:05+02:00"}',
    '{"$date": "soon"}',
    '[1.0, 1e7, "1.0E7", null, {"z": 1, "a": "\\u00e9"}]',
    '{"\U0001f39f": ["\\ud83c\\udf9f", "\\\\uD83C"]}',
    '{"inner": true, "a": null}',
    '[{"z": "red", "z": "blue", "a": {"n": 1, "n": 1.50}}, {"z": true}]',
]
VALUES += [
    json.dumps(value)
    for value in [*VALUES, "1.0E7", '"Infinity"', '{"$oid":"65a000000000000000000001"}']
]
VALUES += ['"tru\\u0065"', '"\\u007b\\"inner\\":1}"']

# Synthetic lines that are intentionally not valid JSON objects.
MALFORMED_DOCUMENTS = [
    '{"_id": 1, "a": "cu',
    '{"_id": 1} x',
    '[{"_id": 1}]',
    "null",
    "",
    "{'_id': 1}",
    '{"_id": 1, "a": [1,]}',
]


def test_extracted_fields_match_python_reference(spark):
    rng = random.Random(4)
    template = '{{"_id": {}, "a": {}, "A": {}, "o": {}, "p": {{"inner": {}}}, "a": {}, "odd `name": {}}}'
    documents = [template.format(*rng.choices(VALUES, k=7)) for _ in range(400)]
    documents += [f'{{"a": {value}, "o": {value}}}' for value in VALUES]
    fields = [
        "a",
        "A",
        "o",
        "o.inner",
        "p.inner",
        "p.inner.inner",
        "absent",
        "odd `name",
    ]
    actual = extract_document_fields(
        lines(spark, documents + MALFORMED_DOCUMENTS), fields
    )

    def extract_texts(document: str, paths: list[str]) -> list[str]:
        return [
            brute_force.to_text(brute_force.field(json.loads(document), path))
            for path in paths
        ]

    expected = [
        (line, *extract_texts(line, ["_id"]), extract_texts(line, fields))
        for line in documents
    ]
    assert_rows(actual, expected + [(line, None, None) for line in MALFORMED_DOCUMENTS])


def test_only_date_wrapper_objects_parse_as_timestamps(spark):
    wrapper = '{"$date":"2024-01-02T03:04:05Z"}'
    documents = [
        f'{{"_id":{n},"at":{value}}}'
        for n, value in enumerate([wrapper, json.dumps(wrapper), "null", "5"])
    ]
    actual = extract_document_fields(
        lines(spark, documents), [], time_field="at"
    ).select("object_id", "texts", "time")
    assert_rows(
        actual,
        [
            ("0", [], datetime(2024, 1, 2, 3, 4, 5)),
            ("1", [], None),
            ("2", [], None),
            ("3", [], None),
        ],
    )


def test_shallow_fields_stop_at_wrappers_and_depth_two(spark):
    document = '{"_id":1,"a":0,"a":{"b":{"c":1.50}},"t":{"$oid":"ab"},"l":[{"x":1}]}'
    text_by_path = {
        "a": '{"b":{"c":1.5}}',
        "a.b": '{"c":1.5}',
        "t": "ab",
        "l": '[{"x":1}]',
    }
    expected = [
        (None, "None"),
        *((path.split("."), text) for path, text in text_by_path.items()),
    ]
    assert_rows(
        explode_shallow_fields(lines(spark, [document, *MALFORMED_DOCUMENTS])).select(
            "names", "text"
        ),
        expected,
    )


def test_field_profile_counts_each_path_and_type_once_per_document(spark):
    documents = [
        '{"a":{"b":{"c":{"d":5.0}}},"a.b":{},"n":"x","n":12345678901234567890123}',
        '{"n":12345678901234567890123.0,"t":{"$date":5},"l":[{"x":1}],"N":null}',
        "{}",
        "{}",
    ]
    export = table(
        spark, schemas.EXPORT, [("c", line) for line in documents + MALFORMED_DOCUMENTS]
    )
    mappings = table(
        spark,
        schemas.MAPPINGS,
        [("c", "n", "N"), ("c", "n", "N"), ("c", "t", None), ("C", "l", "L")],
    )
    type_by_path = dict.fromkeys(["a", "a.b", "a.b.c"], "object")
    type_by_path |= {"a.b.c.d": "double", "t": "date", "l": "array", "N": "null"}
    expected = [*type_by_path.items(), ("n", "integer"), ("n", "double")]
    assert_rows(
        profile_document_fields(export, mappings),
        [("c", path, dtype, 1, 0.25, path == "n") for path, dtype in expected],
    )


def test_load_quarantines_malformed_lines_unchanged(spark, tmp_path):
    export_path = tmp_path / "export.jsonl"
    export_path.write_text(
        "\n".join(['{"_id":"k","qty":2}'] * 2 + MALFORMED_DOCUMENTS) + "\n"
    )
    mapping = ColumnMapping("c", ("qty",), ("quantity",))
    for _ in range(2):
        loaded = load_documents(
            read_json_lines(spark, str(export_path)), mapping, str(tmp_path / "landed")
        )
        assert_rows(loaded.accepted, [("k", "2")] * 2)
        assert_rows(loaded.quarantined, [(line,) for line in MALFORMED_DOCUMENTS])


def test_reads_documents_from_generic_data_source(spark, tmp_path):
    table(spark, "_id int, o struct<x: double>", [(0, {"x": 1.5})]).write.orc(
        str(tmp_path / "c")
    )
    documents = read_connector(spark, "orc", path=str(tmp_path / "c"))
    assert_rows(
        extract_document_fields(documents, ["o.x"]).drop("document"), [("0", ["1.5"])]
    )
