import json

import pytest

from dayloom.functions.json_text import extract_simple_leaves
from dayloom.operators.flatten import flatten_json_paths_fast, flatten_json_paths
from tests.support import evaluate, collect_sorted_rows


@pytest.mark.parametrize("given", ["text", "parse_json(text)"])
def test_flattens_json_strings_and_variants_to_any_depth(spark, given):
    document, fields, rows, expected = {}, [], [], []
    for depth in range(9):
        document = {"a": "{", "b/": document, "c": None, "d": [{"e": depth}]}
        nested_fields = ((f"/b~1{path}", value) for path, value in fields)
        fields = [("/a", "{"), *nested_fields, ("/d", f'[{{"e":{depth}}}]')]
        rows.append((depth, json.dumps(document)))
        expected.append((depth, fields))
    df = spark.createDataFrame([*rows, (9, None)], "depth int, text string")
    flattened_df = flatten_json_paths(
        df.selectExpr("depth", f"{given} AS body"), "body"
    )
    assert collect_sorted_rows(flattened_df, "depth", "fields") == [
        *expected,
        (9, None),
    ]


def test_fast_path_applies_to_simple_objects_and_matches_general_flattening(spark):
    simple_documents = [
        "{}",
        r'{"b": {"~/": "é\n🙂", "": "", "B": {}}, "a": null, "c": true, "d": false}',
        '{"a": [1], "a": -0, "b": 9223372036854775807, "c": "1"}',
        '{"a": ' * 20 + "1" + "}" * 20,
    ]
    fallback_values = [
        "1.50",
        "1e3",
        '[{"b": 1}]',
        "[]",
        "9" * 19,
        "9" * 40,
        r'"\ud83d"',
        '{"\xe9": 1}',
    ]
    documents = [
        *simple_documents,
        *(f'{{"z": 1, "a": {value}}}' for value in fallback_values),
        None,
    ]
    uses_fast_path = evaluate(
        spark, lambda column: extract_simple_leaves(column).isNotNull(), documents
    )
    assert uses_fast_path == [document in simple_documents for document in documents]
    df = spark.createDataFrame(list(enumerate(documents)), "place int, body string")
    assert collect_sorted_rows(
        flatten_json_paths_fast(df, "body")
    ) == collect_sorted_rows(flatten_json_paths(df, "body"))
