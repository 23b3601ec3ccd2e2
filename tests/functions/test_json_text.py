import json

from hypothesis import given, settings
from hypothesis import strategies as st

from dayloom.functions import json_text
from tests.support import evaluate

SPECIAL_CHAR_TEXT = st.text(alphabet='ab:n{}[]"\\, \n\xe9', max_size=6)
VALUES = st.recursive(
    st.none() | st.booleans() | st.integers(-5, 5) | SPECIAL_CHAR_TEXT,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(SPECIAL_CHAR_TEXT, children, max_size=3),
    max_leaves=12,
)
OBJECTS = st.dictionaries(SPECIAL_CHAR_TEXT, VALUES, max_size=4)


def count_leaves(value) -> int:
    return (
        sum(map(count_leaves, value.values()))
        if isinstance(value, dict)
        else value is not None
    )


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(OBJECTS, min_size=10, max_size=20), st.sampled_from([None, 1]))
def test_leaf_count_matches_recursive_count(spark, documents, indent):
    texts = [json.dumps(document, indent=indent) for document in documents]
    assert evaluate(spark, json_text.leaf_count, texts) == list(
        map(count_leaves, documents)
    )


def test_leaf_count_handles_large_document(spark):
    document = {"note": 'a\\"' * 300_000, **{f"field{n}": [n] for n in range(5000)}}
    assert evaluate(spark, json_text.leaf_count, [json.dumps(document)]) == [5001]


def test_parse_json_object_accepts_only_well_formed_objects(spark):
    def is_object(text):
        return json_text.parse_json_object(text).isNotNull()

    assert all(evaluate(spark, is_object, ["{}", ' {"a": 1}\n', '{"a": 1, "a": 2}']))
    invalid = [
        '{"a": 1',
        '{"a": 1}}',
        '{"a": 1} x',
        "{}{}",
        "{},{}",
        "{'a': 1}",
        "[]",
        "",
        None,
    ]
    injections = [
        '{"a": 1},"x":1',
        '{"a": 1}}] junk',
        '{"a": 1}] junk',
        '{"a": 1},"x"]',
        '{"a": "',
    ]
    assert not any(evaluate(spark, is_object, invalid + injections))


def test_array_elements_not_matching_schema_are_null(spark):
    texts = ['[{"id": 1}, 7, null, {}]', "[]", "{}", "[1]]"]
    ids = evaluate(
        spark,
        lambda text: json_text.parse_json_array(text, "struct<id: string>").id,
        texts,
    )
    assert ids == [["1", None, None, None], [], None, None]


def test_object_depth_ignores_braces_in_strings(spark):
    texts = ['{"a": "{{{"}', '{"a": {"b": {}}, "c": {}}']
    assert evaluate(spark, json_text.object_depth, texts) == [1, 3]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(OBJECTS, min_size=10, max_size=20),
    st.sampled_from([None, 1]),
    st.integers(1, 4),
)
def test_has_min_leaves_matches_full_count(spark, documents, indent, min_leaves):
    texts = [json.dumps(document, indent=indent) for document in documents]
    actual = evaluate(
        spark, lambda text: json_text.has_min_leaves(text, min_leaves), texts
    )
    assert actual == [count_leaves(document) >= min_leaves for document in documents]
