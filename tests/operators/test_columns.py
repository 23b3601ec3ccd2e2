import pytest

from dayloom.operators import columns
from dayloom.operators.flatten import pivot_fields, flatten_json_fields
from tests.support import collect_sorted_rows


def test_structs_flatten_to_normalized_dotted_names(spark):
    nested = spark.sql(
        "SELECT 1 AS rowId, named_struct('videoId', 'v', 'tags', array(1)) AS item"
    )
    flat = columns.normalize_columns(columns.flatten_structs(nested))
    assert flat.columns == ["row_id", "item.video_id", "item.tags"]
    assert collect_sorted_rows(columns.drop_sparse_rows(flat, flat.columns, 3)) == [
        (1, "v", [1])
    ]


def test_column_name_collision_raises(spark):
    with pytest.raises(ValueError, match="note_title"):
        columns.normalize_columns(spark.sql("SELECT 1 AS noteTitle, 2 AS `Note Title`"))


def test_empty_string_and_nan_become_null(spark):
    df = spark.sql("SELECT '' AS a, ' ' AS b, double('NaN') AS c, '' AS untouched")
    assert collect_sorted_rows(columns.blanks_to_null(df, ["a", "b", "c"])) == [
        (None, " ", None, "")
    ]


def test_json_documents_flatten_at_any_depth(spark):
    deep = '{"a":' * 300 + '{"speedKph": 1.5}' + "}" * 300
    shallow = '{" Lap Times": [1, {"x": 2}], "none": null, "empty": {}, "text": ""}'
    documents = spark.createDataFrame([(1, deep), (2, shallow)], "id int, body string")
    wide = pivot_fields(flatten_json_fields(documents, "body"))
    assert wide.columns == ["id", "a." * 300 + "speed_kph", "lap_times", "text"]
    assert collect_sorted_rows(wide) == [
        (1, "1.5", None, None),
        (2, None, '[1,{"x":2}]', ""),
    ]


def test_flattened_field_name_collision_raises(spark):
    documents = spark.createDataFrame([('{"a": {"b": 1}, "a.b": 2}',)], "body string")
    with pytest.raises(Exception, match="flatten to one name"):
        flatten_json_fields(documents, "body").collect()
