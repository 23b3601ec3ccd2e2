import hashlib
import random
import re
from fractions import Fraction

import numpy as np
import pytest

from dayloom.llm.periodic_runs import (
    collapse_runs,
    remove_periodic_repeats,
    find_frequent_segments,
)
from dayloom.llm.reports import periodic_run_report
from tests.llm.corpus import documents, sort_rows, random_text, split_words
from tests.support import collect_sorted_rows


def naive_runs(words, min_words=24, min_repeats=3):
    """Return (start, length, smallest period) for each periodic run, found by brute force."""
    periods, (_, tokens) = {}, np.unique(words, return_inverse=True)
    for lag in range(1, len(words) // min_repeats + 1):
        match_mask = (tokens[:-lag] == tokens[lag:]).tobytes()
        min_match = b"\1" * (max(min_words, min_repeats * lag) - lag)
        for match in re.finditer(b"\1+", match_mask) if min_match in match_mask else ():
            if min_match in match[0]:
                periods.setdefault((match.start(), len(match[0]) + lag), lag)
    return sorted(
        ((*span, lag) for span, lag in periods.items()), key=lambda run: run[::2]
    )


def collapsed(words, runs):
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return " ".join(word for pos, word in enumerate(words) if pos not in dropped)


def expected_report(words):
    runs = naive_runs(words)
    top_run = max(runs, key=lambda run: Fraction(*run[1:]), default=None)
    texts = "".join("{},{},{}\n".format(*run) for run in runs), collapsed(words, runs)
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    return (
        len(runs),
        *top_run_stats,
        *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
    )


def repetitive_texts(seed, count):
    """Yield texts of nested repeats over a small vocabulary, with random truncation and noise."""
    rng = random.Random(seed)

    def build_segment(depth):
        if not depth:
            return rng.choices(
                "ab" if rng.random() < 0.5 else "abcdeé", k=rng.randint(1, 9)
            )
        unit = [
            word for _ in range(rng.randint(1, 2)) for word in build_segment(depth - 1)
        ]
        return (unit * 9)[
            : min(rng.randint(len(unit), 5 * len(unit)), 170)
        ] + build_segment(0)

    for _ in range(count):
        words = build_segment(rng.randint(1, 3)) + build_segment(rng.randint(0, 2))
        yield "".join(word + rng.choice([" "] * 9 + ["\n", " \t\v"]) for word in words)


def edge_case_texts():
    fibonacci = ["a", "ab"]
    thue_morse = [bin(n).count("1") % 2 for n in range(2048)]
    while len(fibonacci[-1]) < 600:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    cascading_splits = [n + step for n in range(400) for step in range(3)]
    cascading_splits[600:600] = [200, 201] * 15
    boundaries = [
        "a" * 23,
        "a" * 24,
        "abcdefgh" * 3,
        ("abcdefghi" * 3)[:-1],
        "abcdefghi" * 3,
    ]
    ties = ["a" * 24 + "b" * 24, "a" * 24 + "bc" * 24, "ab" * 12 + "x\xa0" * 30]
    return [
        " ".join(map(str, tokens))
        for tokens in (fibonacci[-1], thue_morse, cascading_splits, *boundaries, *ties)
    ]


@pytest.mark.parametrize(("min_words", "min_repeats"), [(24, 3), (1, 3), (10, 4)])
def test_runs_and_collapsed_texts_match_naive_search(spark, min_words, min_repeats):
    texts = [*repetitive_texts(min_words, 300), *edge_case_texts()]
    result = collapse_runs(documents(spark, enumerate(texts)), min_words, min_repeats)
    for (_, word_count, runs, text), words in zip(
        collect_sorted_rows(result), map(split_words, texts), strict=True
    ):
        expected = naive_runs(words, min_words, min_repeats)
        assert [tuple(run.values()) for run in runs] == expected
        assert (word_count, text) == (len(words), collapsed(words, expected))


def test_report_selects_first_most_repeated_run_and_handles_edge_cases(spark):
    rows = [
        *enumerate([*repetitive_texts(0, 50), *edge_case_texts(), None, "", " \n"]),
        (None, "a " * 30),
    ]
    rows += rows[:3]
    expected = ((doc_id, *expected_report(split_words(text))) for doc_id, text in rows)
    assert collect_sorted_rows(
        periodic_run_report(documents(spark, rows))
    ) == sort_rows(expected)


def test_repeat_removal_matches_naive_search(spark):
    texts = [*repetitive_texts(5, 200), *edge_case_texts()]
    actual = collect_sorted_rows(
        remove_periodic_repeats(documents(spark, enumerate(texts))), "doc_id", "text"
    )
    for (_, text), words in zip(actual, map(split_words, texts), strict=True):
        assert " ".join(split_words(text)) == collapsed(words, naive_runs(words))


def test_repeat_removal_preserves_whitespace_schema_and_edge_case_rows(spark):
    plain_text = random_text(3, 200_000).replace(" a", "\n\ta")
    unchanged = [(1, None), (2, ""), (3, " \n"), (4, plain_text), (5, "a  " * 23)]
    periodic_text = " Tïtle\n\n" + "buy\tit now\n" * 9 + "\nThe  end. \n"
    docs = documents(
        spark,
        [*unchanged, *[(None, periodic_text)] * 2, (6, plain_text + " #" * 300_000)],
    )
    result = remove_periodic_repeats(docs.coalesce(1))
    assert result.schema == docs.schema
    cleaned = [
        *[(None, " Tïtle\n\nbuy\tit now\n\nThe  end. \n")] * 2,
        (6, plain_text + " #"),
    ]
    assert collect_sorted_rows(result, "doc_id", "text") == sort_rows(
        unchanged + cleaned
    )
    assert remove_periodic_repeats(documents(spark, [])).isEmpty()


def test_segments_are_split_until_all_tokens_are_frequent():
    # Splitting at the 9 leaves too few 3s in either segment.
    tokens = np.array([3, 1, 2, 1, 2, 1, 2, 3, 9, 3, 4, 4, 4, 4, 4, 4, 4])
    starts, lengths = find_frequent_segments(tokens, np.array([0, 14, 17]), 4, 3)
    assert sorted(zip(starts, lengths)) == [(1, 6), (10, 4)]


def test_very_long_texts_are_searched_in_full(spark):
    plain_text = random_text(1, 200_000)
    unit = random_text(2, 70_001)
    texts = [f"{plain_text} {'# ' * 24}", "a " * 500_000, " ".join([unit] * 3)]
    result = collapse_runs(documents(spark, enumerate(texts)))
    assert collect_sorted_rows(result.selectExpr("doc_id", "inline(runs)", "text")) == [
        (0, 200_000, 24, 1, f"{plain_text} #"),
        (1, 0, 500_000, 1, "a"),
        (2, 0, 210_003, 70_001, unit),
    ]


def test_empty_table_has_no_runs_and_min_repeats_below_three_raises(spark):
    assert periodic_run_report(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="three times"):
        collapse_runs(documents(spark, []), min_repeats=2)
