import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from dayloom.llm.line_dedup import dedup_lines, within_edit_distance
from tests.llm.corpus import documents, random_text
from tests.support import CLUSTER_LIKE_SETTINGS, collect_sorted_rows, override_settings


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j + 1] + 1, row[j] + 1, prev_row[j] + (char_a != char_b))
            )
    return row[-1]


def brute_force(texts, max_edits):
    seen_lines = set()
    for text in texts:
        retained_lines = []
        for line in text.split("\n"):
            if not line or all(
                edit_distance(line, other) > max_edits for other in seen_lines - {""}
            ):
                retained_lines.append(line)
            seen_lines.add(line)
        yield "\n".join(retained_lines)


@given(st.text("ab", max_size=7), st.text("ab", max_size=7), st.integers(0, 3))
def test_within_edit_distance_matches_full_edit_distance(a, b, max_edits):
    assert within_edit_distance(a, b, max_edits) == (edit_distance(a, b) <= max_edits)


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_near_duplicate_line_removal_matches_brute_force(spark, max_edits):
    rng = random.Random(max_edits)
    lines = ["".join(rng.choices("aaé😀", k=rng.randint(0, 13))) for _ in range(400)]
    texts = ["\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)]
    with override_settings(spark, CLUSTER_LIKE_SETTINGS):
        deduplicated_df = dedup_lines(documents(spark, enumerate(texts)), max_edits)
        actual = collect_sorted_rows(deduplicated_df.select("doc.doc_id", "text"))
    assert actual == list(enumerate(brute_force(texts, max_edits)))


def test_handles_edge_case_rows_and_edit_in_middle_of_long_line(spark):
    long_line = random_text(1, 30_000)
    rows = [
        (None, "the first line\nnameless"),
        (1, None),
        (2, ""),
        *[(3, "the first line\n\n \nthe first line")] * 2,
        (4, f"{long_line}\n\nthe frist line"),
        (5, f"{long_line[:100_000]}?{long_line[100_000:]}"),
    ]
    deduplicated_df = dedup_lines(documents(spark, rows))
    assert collect_sorted_rows(
        deduplicated_df.select("doc.doc_id", "n_lines", "removed", "text")
    ) == [
        (None, 2, [0], "nameless"),
        (1, 0, [], None),
        (2, 1, [], ""),
        *[(3, 4, [3], "the first line\n\n ")] * 2,
        (4, 3, [], rows[5][1]),
        (5, 1, [0], ""),
    ]


def test_empty_input_returns_no_lines(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()
