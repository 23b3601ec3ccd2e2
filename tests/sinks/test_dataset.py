import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dayloom.sinks.formats import FORMAT_OPTIONS
from tests.support import at, collect_sorted_rows, override_settings

# Synthetic strings that the file formats are known to corrupt with their default options.
EDGE_CASE_STRINGS = [
    " padded ",
    "\n",
    "a\r\nb\rc",
    'say "hi", \\',
    "<&amp;>]]>",
    "\ufeff#e\u0301\U0001f642",
    "\x00\x01\x1f\ufffe",
    "_x0041_ _x005F_x0001_ _x0041\x01",
    "null",
    None,
]


@pytest.mark.parametrize("file_format", FORMAT_OPTIONS)
def test_edge_case_strings_round_trip(spark, lake, file_format):
    rows = [
        (n, text, at("2024-06-01 10:00:00.000123"))
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    df = spark.createDataFrame(rows, "id int, text string, time timestamp")
    assert collect_sorted_rows(lake.clean("texts", file_format).overwrite(df)) == rows


def test_failed_overwrite_preserves_existing_rows(spark, lake):
    dataset = lake.raw("numbers")
    dataset.overwrite(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        dataset.overwrite(
            spark.range(99).selectExpr("IF(id < 98, id, raise_error('stopped')) id")
        )
    assert dataset.read().count() == 3


def test_dataset_can_be_overwritten_from_itself_without_deleting_old_files(spark, lake):
    dataset = lake.raw("numbers")
    original_df = dataset.overwrite(spark.range(2))
    old_folders = dataset.folders()
    assert collect_sorted_rows(
        dataset.overwrite(original_df.selectExpr("id + 5 AS id"))
    ) == [(5,), (6,)]
    assert collect_sorted_rows(original_df) == [(0,), (1,)]
    assert dataset.superseded_folders() == old_folders


def test_partitions_are_replaced_and_read_independently(spark, lake):
    def make_df(*rows):
        return spark.createDataFrame(rows, "part string, value int")

    dataset = lake.raw("parts")
    dataset.overwrite(make_df(("a/b: c", 1), ("b", 2), ("c", 3)), F.col("part"))
    dataset.replace_partitions(make_df(("b", 4)), F.col("part"), emptied=["c"])
    assert collect_sorted_rows(dataset.read()) == [("a/b: c", 1), ("b", 4)]
    assert collect_sorted_rows(dataset.read(["a/b: c"])) == [("a/b: c", 1)]
    assert len(dataset.read(["b"]).inputFiles()) == 1


def test_append_merges_schemas(spark, lake):
    dataset = lake.raw("growing")
    dataset.append(spark.sql("SELECT 1 AS a, 2 AS b"))
    dataset.append(spark.sql("SELECT 3 AS `c.d`, 4 AS a"))
    assert collect_sorted_rows(dataset.read(), "a", "b", "c.d") == [
        (1, 2, None),
        (4, None, 3),
    ]


def test_dropped_dataset_is_treated_as_missing(spark, lake):
    dataset = lake.archive("video_likes")
    assert dataset.path == f"{lake.root}/archive/video/video_likes"
    dataset.overwrite(spark.range(1))
    dataset.drop()
    assert dataset.read(schema="id bigint").isEmpty()
    with pytest.raises(FileNotFoundError):
        dataset.read()


def test_listing_and_reading_many_folders_uses_few_tasks(spark, lake):
    sc, dataset = spark.sparkContext, lake.raw("wide")
    num_cores = sc.defaultParallelism
    num_folders = max(8 * num_cores, 40)
    dataset.overwrite(spark.range(num_folders), F.col("id"))
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    try:
        df = dataset.read()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    with override_settings(spark, {"spark.sql.files.maxPartitionBytes": "16m"}):
        assert df.rdd.getNumPartitions() <= num_folders // 8
    assert df.count() == num_folders

    tracker = sc.statusTracker()
    (job_id,) = tracker.getJobIdsForGroup("listing")
    (stage_id,) = tracker.getJobInfo(job_id).stageIds
    assert tracker.getStageInfo(stage_id).numTasks <= num_cores


def test_dictionary_encoding_is_disabled_for_selected_columns(spark, lake):
    df = spark.range(0, 100, numPartitions=1).selectExpr("'x' AS a", "'y' AS b")
    stored_df = lake.raw("plain").without_dictionaries(["a"]).overwrite(df, df.a)
    (file,) = stored_df.inputFiles()
    row_group = pq.read_metadata(file).row_group(0)
    assert [row_group.column(n).has_dictionary_page for n in range(2)] == [False, True]
    assert collect_sorted_rows(stored_df) == [("x", "y")] * 100
