import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from dayloom.llm import reports, substring_dedup
from dayloom.llm.substring_dedup import remove_repeated_substrings
from dayloom.llm.suffixes import prefix_doubling_sort, equal_prefixes, two_stage_sort
from tests.llm.corpus import documents, sort_rows, random_text
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    collect_sorted_rows,
    sample_dir,
    sample_rows,
    override_settings,
)

SYMBOLS = st.lists(st.sampled_from([0, 1, 2, 255]), min_size=1, max_size=60).map(bytes)


def brute_force(rows, width):
    """Yield (doc_id, size in bytes, removed span count, remaining bytes) for each row."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        hash(t[pos : pos + width])
        for _, t in texts
        for pos in range(len(t) - width + 1)
    )
    for doc_id, text in texts:
        removed_mask = np.zeros(len(text), bool)
        for pos in range(len(text) - width + 1):
            if window_counts[hash(text[pos : pos + width])] > 1:
                removed_mask[pos : pos + width] = True
        span_count = int((np.diff(removed_mask, prepend=0) == 1).sum())
        yield doc_id, len(text), span_count, np.frombuffer(text, np.uint8)[
            ~removed_mask
        ].tobytes()


def outcome(spark, rows, width, **options):
    result = remove_repeated_substrings(documents(spark, rows), width, **options)
    return collect_sorted_rows(
        result.selectExpr("doc_id", "n_bytes", "size(spans)", "kept")
    )


@given(SYMBOLS)
def test_two_stage_sort_returns_suffix_array(text):
    order = two_stage_sort(np.frombuffer(text + b"\1", np.uint8), 64)
    assert order.tolist() == sorted(
        range(len(text) + 1), key=lambda pos: text[pos:] + b"\1"
    )


@given(SYMBOLS, st.integers(1, 7))
def test_depth_limited_sort_orders_suffixes_by_prefix(text, depth):
    symbols = np.frombuffer(text, np.uint8)
    windows = [text[pos : pos + depth] for pos in range(len(text) - depth + 1)]
    for order in (
        two_stage_sort(symbols, depth),
        prefix_doubling_sort(symbols, depth)[0],
    ):
        assert [windows[pos] for pos in order if pos < len(windows)] == sorted(windows)


def test_report_matches_brute_force(spark):
    rows = [(doc["doc_id"], doc["text"]) for doc in sample_rows("sf0.01", "documents")]
    assert collect_sorted_rows(
        reports.repeated_substrings(spark, sample_dir("sf0.01"))
    ) == sorted(
        (
            doc_id,
            size,
            size - len(remaining),
            span_count,
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, span_count, remaining in brute_force(rows, 200)
    )


@pytest.mark.parametrize(("width", "crowd"), [(40, 3), (12, 1000), (12, 2)])
def test_frequent_overlapping_and_periodic_repeats_match_brute_force(
    spark, width, crowd
):
    rng = random.Random(width)
    passage = random_text(1, 30, "abé")
    noise = ["".join(rng.choices("ab", k=rng.randint(0, 50))) for _ in range(120)]
    texts = [
        prefix + passage[rng.randint(0, 90) :] + suffix
        for prefix, suffix in zip(noise[:40], noise[40:])
    ]
    texts += [
        *noise[80:],
        "x" * width,
        "y" * (width + 1),
        "z" * 900,
        "12345" * 30 + "!",
    ]
    with override_settings(spark, CLUSTER_LIKE_SETTINGS):
        actual = outcome(spark, enumerate(texts), width, crowd=crowd)
    assert actual == list(brute_force(enumerate(texts), width))


def test_handles_edge_case_rows_and_respects_document_boundaries(spark):
    long_text = random_text(1, 250_000)
    split_text = random_text(2, 50)
    rows = [(None, long_text[-700_000:-699_000]), (1, None), (2, ""), (3, long_text)]
    rows += [
        (4, split_text[:150]),
        (4, split_text[150:]),
        (5, split_text),
        *[(6, random_text(3, 60)), (7, "short")] * 2,
    ]
    assert outcome(spark, rows, 200) == sort_rows(brute_force(rows, 200))


def test_empty_table_has_no_repeats(spark):
    assert outcome(spark, [], 200) == []


@given(SYMBOLS, st.integers(1, 17))
def test_equal_prefixes_compares_every_prefix_byte_of_adjacent_suffixes(text, depth):
    text += text[:3] + b"\7" + text[4:] + text
    order = sorted(
        range(len(text) - depth + 1), key=lambda pos: text[pos : pos + depth][::-1]
    )
    windows = [text[pos : pos + depth] for pos in order]
    if order:
        actual = equal_prefixes(np.frombuffer(text, np.uint8), np.array(order), depth)
        assert actual.tolist() == [a == b for a, b in zip(windows, windows[1:])]


def test_duplicate_excerpts_are_sorted_once_and_still_match_others(monkeypatch):
    def spy_on_sort(text, depth):
        input_sizes.append(len(text))
        return two_stage_sort(text, depth)

    passage = random.Random(1).randbytes(1000)
    input_sizes = []
    texts = [passage] * 50 + [bytes([passage[299] ^ 1]) + passage[300:600]]
    ids = list(range(len(texts)))
    monkeypatch.setattr(substring_dedup, "two_stage_sort", spy_on_sort)
    bucket = pa.table({"id_hash": ids, "text_hash": ids, "start": ids, "data": texts})
    actual = collect_sorted_rows(
        substring_dedup._find_repeats_in_bucket(bucket, 200), "id_hash", "start", "end"
    )
    assert actual == [*((n, n, n + 801) for n in range(50)), (50, 51, 152)]
    assert input_sizes == [1301]


def test_periodic_text_is_covered_by_far_fewer_segments_than_repeats():
    batch = pa.record_batch(
        {"id_hash": [1], "text_hash": [1], "data": [b"on and " * 10_000]}
    )
    segments = substring_dedup._stretches(batch, 200, 150).to_pydict()
    assert [0, *segments["end"]] == [*segments["start"], 70_000 - 199]
    assert 1 < len(segments["start"]) < 1500
