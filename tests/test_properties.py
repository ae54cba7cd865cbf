"""Property-based tests for invariants that must hold for any input."""

import json

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from assayline.functions.json_text import to_compact_json, parse_strict_variant
from assayline.operators.compare import Comparison
from assayline.operators.documents import extract_document_fields
from assayline.operators.mappings import ColumnMapping
from tests import brute_force
from tests.support import apply, assert_rows, lines, table

# Each example starts Spark jobs, so there are few examples with many rows each.
property_test_settings = settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)

texts = st.text(
    st.characters(codec="utf-8", min_codepoint=32), max_size=6
) | st.sampled_from(["true", "{}", "1.0E7"])
doubles = st.floats(1e-4, 1e15) | st.floats(-1e15, -1e-4)
names = st.sampled_from(["a", "A", "b"])
values = st.recursive(
    st.none() | st.booleans() | st.integers(-(10**30), 10**30) | doubles | texts,
    lambda children: st.lists(children, max_size=3) | st.dictionaries(names, children),
    max_leaves=5,
)


@property_test_settings
@given(
    st.lists(st.dictionaries(names, values), min_size=30, max_size=30), st.booleans()
)
def test_field_extraction_matches_python_reference(spark, documents, ensure_ascii):
    paths = ["a", "A", "a.b", "b.A.a"]
    actual_df = extract_document_fields(
        lines(spark, (json.dumps(doc, ensure_ascii=ensure_ascii) for doc in documents)),
        paths,
    )
    expected = [
        ([brute_force.to_text(brute_force.field(doc, path)) for path in paths],)
        for doc in documents
    ]
    assert_rows(actual_df.select("texts"), expected)


@property_test_settings
@given(st.lists(values, min_size=30, max_size=30))
def test_compact_json_round_trips(spark, originals):
    serialized = apply(
        spark,
        lambda text: to_compact_json(parse_strict_variant(text)),
        [json.dumps(v, indent=1) for v in originals],
    )
    assert [json.loads(text) for text in serialized] == originals


@property_test_settings
@given(
    st.lists(
        st.tuples(
            st.none() | st.text(max_size=6),
            st.floats(-1e15, 1e15),
            st.lists(st.none() | doubles, max_size=2),
        ),
        min_size=30,
        max_size=30,
    )
)
def test_table_matches_its_own_export(spark, row_values):
    rows = [(str(key), *row) for key, row in enumerate(row_values)]
    export_df = lines(
        spark,
        (
            json.dumps(dict(zip(["_id", "s", "x", "xs"], row, strict=True)))
            for row in rows
        ),
    )
    target_df = table(
        spark, "object_id string, s string, x double, xs array<double>", rows
    )
    comparison = Comparison.of(
        export_df, target_df, ColumnMapping("c", ("s", "x", "xs"), ("s", "x", "xs"))
    )
    assert comparison.differences().isEmpty()
    assert comparison.differing_columns().count() == len(rows)
