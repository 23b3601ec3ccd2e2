import random
import zlib

from dayloom.llm import reports
from dayloom.llm.sharding import assign_shards, text_size, write_shards
from tests.llm.corpus import documents, sql_result
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    diff_results,
    collect_sorted_rows,
    sample_dir,
    sample_rows,
    override_settings,
)


def test_shard_plan_matches_sql_across_many_partitions(spark):
    with override_settings(spark, CLUSTER_LIKE_SETTINGS):
        plan = reports.shard_plan(spark, sample_dir("sf0.01")).toArrow()
    expected = sql_result(reports.SHARD_PLAN_SQL, "sf0.01")
    assert not diff_results(plan.select(expected.column_names), expected)
    docs = sample_rows("sf0.01", "documents")
    checksums = sorted(
        (doc["doc_id"], zlib.crc32(doc["text"].encode())) for doc in docs
    )
    assert collect_sorted_rows(plan, "doc_id", "text_crc32") == checksums


def test_shards_match_sequential_assignment(spark):
    rng = random.Random(1)
    texts = ["é" * int(rng.expovariate(0.01)) for _ in range(500)]
    sizes = [len(text.encode()) + 1 for text in texts]
    shards = [
        int((sum(sizes[:n]) + size / 2) * 7 / sum(sizes))
        for n, size in enumerate(sizes)
    ]
    with override_settings(spark, CLUSTER_LIKE_SETTINGS):
        sharded = assign_shards(documents(spark, enumerate(texts)), 7, text_size())
        actual = collect_sorted_rows(sharded, "doc_id", "shard", "slot")
    assert actual == [
        (n, shard, shards[:n].count(shard)) for n, shard in enumerate(shards)
    ]


def test_nulls_sort_first_and_oversized_text_leaves_empty_shards(spark):
    rows = [(None, "é"), (1, None), (2, "x" * 3_000_000), (3, "")]
    sharded = assign_shards(documents(spark, rows), 5, text_size())
    assert collect_sorted_rows(sharded, "doc_id", "size", "shard", "slot", "row") == [
        (None, 3, 0, 0, "extra"),
        (1, 1, 0, 1, "extra"),
        (2, 3_000_001, 2, 0, "extra"),
        (3, 1, 4, 0, "extra"),
    ]


def test_duplicate_rows_are_written_evenly_across_shards(spark, tmp_path):
    output_dir = str(tmp_path / "shards")
    with override_settings(spark, CLUSTER_LIKE_SETTINGS):
        write_shards(documents(spark, [(7, "same")] * 120), output_dir, 4)
    written = collect_sorted_rows(
        spark.read.parquet(output_dir), "shard", "slot", "text"
    )
    assert written == [
        (shard, slot, "same") for shard in range(4) for slot in range(30)
    ]


def test_empty_table_has_no_shards(spark):
    assert assign_shards(documents(spark, []), 16, text_size()).isEmpty()
