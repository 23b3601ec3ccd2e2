import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.corpus import random_text, table, with_conflicting_columns
from tests.support import collect_sorted_rows, sample_dir, sample_rows

COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
    "n_chars": pa.int64(),
}
LONG_TEXT = random_text(1, 100_000)


@pytest.fixture(scope="module")
def docs(spark):
    benchmark_text = sample_rows("sf0.001", "benchmark")[0]["text"]
    texts = [
        (None, random_text(2, 40)),
        (1, None),
        (2, ""),
        (3, "123 456 789 !!!"),
        *[(4, random_text(3, 40) + "\nshared closing line")] * 2,
        (5, random_text(4, 40) + "\nshared closing lines"),
        (6, "shared closing line"),
        (7, LONG_TEXT),
        (8, LONG_TEXT.upper()),
        (9, f"{random_text(5, 40)} {benchmark_text}"),
    ]
    rows = [
        (doc_id, text, "en" if doc_id != 5 else None, None, None)
        for doc_id, text in texts
    ]
    return with_conflicting_columns(table(spark, rows, **COLUMNS))


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [None, 4, 4, 5, 6, 7, 8, 9]),
        ("line_dedup", [None, 1, 2, 3, 4, 4, 5, 7, 8, 9]),
        ("simhash_near_dedup", [None, 1, 3, 4, 5, 6, 7, 9]),
        ("decontamination", [None, 1, 2, 3, 4, 4, 5, 6, 7, 8]),
        ("sentencepiece", [None, 1, 2, 3, 4, 4, 5, 6, 7, 8, 9]),
    ],
)
def test_stage_filters_edge_case_rows_and_preserves_columns(spark, docs, name, kept):
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, sample_dir("sf0.001"))
    rows = result.toArrow()
    assert [doc_id for (doc_id,) in collect_sorted_rows(rows, "doc_id")] == kept
    assert result.dtypes == docs.dtypes or name == "sentencepiece"
    if name == "line_dedup":
        assert (5, random_text(4, 40), len(random_text(4, 40))) in collect_sorted_rows(
            rows, "doc_id", "text", "n_chars"
        )
    elif name != "sentencepiece":
        assert set(collect_sorted_rows(rows)) <= set(collect_sorted_rows(docs))


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_returns_no_rows_for_empty_table(spark, docs, name, stage):
    assert collect_sorted_rows(stage(spark, docs.limit(0), sample_dir("sf0.001"))) == []


def test_each_stage_consumes_previous_stage_output(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark = spark.read.parquet(f"{sample_dir('sf0.001')}/benchmark.parquet")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert collect_sorted_rows(encoded, "doc_id", "lossless") == [
        (doc_id, True) for doc_id in (None, 4, 5, 7)
    ]
