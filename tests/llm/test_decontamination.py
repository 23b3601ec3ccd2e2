import random

import pyarrow as pa
import pytest

from dayloom.llm import reports
from dayloom.llm.decontamination import find_benchmark_overlaps
from dayloom.operators.keyed import lookup
from tests.llm.corpus import documents, random_text, sql_result, table
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    diff_results,
    collect_sorted_rows,
    sample_dir,
    override_settings,
)


def benchmark(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def brute_force(words, items, window):
    matched_positions, matched_item_ids = set(), set()
    for item_id, item in items:
        width = min(window, len(item))
        item_ngrams = {
            tuple(item[start : start + width]) for start in range(len(item) - width + 1)
        }
        for start in range(len(words) - width + 1):
            if tuple(words[start : start + width]) in item_ngrams:
                matched_positions.update(range(start, start + width))
                matched_item_ids.add(item_id)
    return len(words), len(matched_positions), sorted(matched_item_ids)


def test_report_matches_reference_sql(spark):
    report = reports.contamination(spark, sample_dir("sf0.01")).toArrow()
    assert True in report["contaminated"].to_pylist()
    assert not diff_results(report, sql_result(reports.CONTAMINATION_SQL, "sf0.01"))


@pytest.mark.parametrize(("window", "gram"), [(10, 5), (6, 2)])
def test_finds_all_overlaps_despite_hash_ties(spark, window, gram):
    rng = random.Random(window)
    vocabulary = ["a"] * 12 + ["b"] * 9 + ["c", "d", "e"]
    texts = [rng.choices(vocabulary, k=rng.randint(0, 60)) for _ in range(300)]
    lengths = [5, 7, 9, 10, 11, 25, 40, 40]
    items = [
        ["e"],
        ["c", "d"],
        ["d", "a", "c"],
        *(rng.choices("aab", k=n) for n in lengths),
    ]
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    with override_settings(spark, CLUSTER_LIKE_SETTINGS):
        benchmark_df = benchmark(spark, enumerate(map(" ".join, items)))
        overlaps_df = find_benchmark_overlaps(docs_df, benchmark_df, window, gram)
        assert collect_sorted_rows(
            overlaps_df, "doc_id", "n_words", "n_hit", "item_ids"
        ) == [
            (n, *brute_force(words, enumerate(items), window))
            for n, words in enumerate(texts)
        ]


def test_items_with_common_prefix_do_not_cause_join_fanout(spark, monkeypatch):
    def lookup_spy(*args):
        joined_df = lookup(*args)
        join_row_counts.append(joined_df.count())
        return joined_df

    prefix, join_row_counts = random_text(1, 8), []
    monkeypatch.setattr("dayloom.llm.decontamination.lookup", lookup_spy)
    docs_df = documents(
        spark,
        [
            (n, f"{random_text(-n, 9)} {prefix} {random_text(n, 9)}")
            for n in range(100, 200)
        ],
    )
    benchmark_df = benchmark(
        spark, [(n, f"{prefix} {random_text(n, 6)}") for n in range(1000, 2000)]
    )
    assert (
        collect_sorted_rows(
            find_benchmark_overlaps(docs_df, benchmark_df).filter("n_hit > 0")
        )
        == []
    )
    assert 0 < max(join_row_counts) <= 4 * 100


def test_handles_edge_case_rows_and_overlap_at_end_of_long_text(spark):
    passage = random_text(1, 12)
    items = [(5, passage), (5, passage), (6, None), (7, "?!"), (None, "Ça va")]
    rows = [
        (None, "ça va, Ça VA"),
        (1, None),
        (2, ""),
        (3, random_text(2, 200_000) + ": " + passage.upper().replace(" ", "--")),
        *[(4, passage)] * 2,
        (5, " ".join(passage.split()[:9])),
    ]
    overlaps_df = find_benchmark_overlaps(
        documents(spark, rows), benchmark(spark, items)
    )
    columns = ["doc_id", "n_words", "n_hit", "spans.first", "spans.last", "item_ids"]
    assert collect_sorted_rows(overlaps_df.select(columns)) == [
        (None, 4, 2, [2], [3], []),
        (1, 0, 0, [], [], []),
        (2, 0, 0, [], [], []),
        (3, 200_012, 12, [200_000], [200_011], [5]),
        *[(4, 12, 12, [0], [11], [5])] * 2,
        (5, 9, 0, [], [], []),
    ]


def test_empty_inputs_have_no_overlap(spark):
    docs_df = documents(spark, [(1, "a b")])
    benchmark_df = benchmark(spark, [(1, "a b")])
    assert find_benchmark_overlaps(docs_df.limit(0), benchmark_df).isEmpty()
    assert collect_sorted_rows(
        find_benchmark_overlaps(docs_df, benchmark_df.limit(0)), "n_words", "n_hit"
    ) == [(2, 0)]
