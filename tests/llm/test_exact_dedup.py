import random

from dayloom.llm import reports
from dayloom.llm.exact_dedup import find_exact_duplicates
from tests.llm.corpus import documents, random_text, sql_result
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    diff_results,
    collect_sorted_rows,
    sample_dir,
    override_settings,
)


def test_report_matches_reference_sql(spark):
    report_df = reports.exact_copies(spark, sample_dir("sf0.01"))
    assert not diff_results(report_df, sql_result(reports.EXACT_COPIES_SQL, "sf0.01"))


def test_each_refinement_stage_separates_distinct_texts(spark):
    long_text = random_text(1, 200_000)
    texts = [
        long_text + "a",
        long_text + "b",
        long_text + "A",
        long_text,
        "x" + long_text,
        "École",
        "école",
        "ÉCOLE",
    ]
    with override_settings(spark, CLUSTER_LIKE_SETTINGS):
        result_df = find_exact_duplicates(
            documents(spark, enumerate(texts)), ignore_case=True
        )
        assert [row[1] for row in collect_sorted_rows(result_df)] == [
            2,
            1,
            2,
            3,
            4,
            7,
            6,
            7,
        ]


def test_duplicate_groups_match_pairwise_comparison(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("aAbéÉ", k=rng.randint(0, 5))) for _ in range(400)]
    lowercased = [text.encode().lower() for text in texts]
    groups = (
        [n for n, other in enumerate(lowercased) if other == text]
        for text in lowercased
    )
    result_df = find_exact_duplicates(
        documents(spark, enumerate(texts)), ignore_case=True, prefix_chars=2
    )
    assert collect_sorted_rows(result_df) == [
        (n, max(g), len(g), n == max(g)) for n, g in enumerate(groups)
    ]


def test_keeps_one_row_per_text_with_nulls_and_duplicate_rows(spark):
    rows = [(1, None), (2, ""), (None, "a"), (3, "a"), (3, "a"), (None, "A")]
    assert collect_sorted_rows(find_exact_duplicates(documents(spark, rows))) == [
        (None, None, 1, True),
        (None, 3, 3, False),
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 3, False),
        (3, 3, 3, True),
    ]


def test_empty_input_returns_no_duplicates(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
