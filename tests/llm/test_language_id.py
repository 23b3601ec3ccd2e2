import math
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from dayloom.llm import reports
from dayloom.llm.language_id import (
    filter_identified_language,
    predict_language,
    train_language_model,
)
from tests.llm.corpus import documents, random_text, table
from tests.support import collect_sorted_rows, sample_dir, sample_rows


def predict_languages(spark, training_rows, rows):
    model = train_language_model(
        table(spark, training_rows, lang=pa.string(), text=pa.string())
    )
    prediction = predict_language(spark, model).alias("guess")
    return collect_sorted_rows(
        documents(spark, rows).select("doc_id", prediction).select("doc_id", "guess.*")
    )


def test_predicts_language_of_held_out_documents(spark):
    labels = {doc["doc_id"]: doc["lang"] for doc in sample_rows("sf0.01", "documents")}
    rows = collect_sorted_rows(reports.languages(spark, sample_dir("sf0.01")))
    assert [row[:2] for row in rows] == [
        (n, zlib.crc32(b"%d" % n) % 5 == 0) for n in sorted(labels)
    ]
    is_correct = [
        prediction == labels[doc_id]
        for doc_id, held_out, prediction, _ in rows
        if held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
    assert all(0 <= score <= 1 for *_, score in rows)


def test_score_matches_naive_bayes_posterior(spark):
    def extract_ngrams(text):
        padded = f" {text} "
        return [
            padded[start : start + n]
            for n in range(1, 5)
            for start in range(len(padded) - n + 1)
        ]

    def compute_joint_likelihood(texts):
        counts = Counter(ngram for text in texts for ngram in extract_ngrams(text))
        total = counts.total() + 0.1 * 2**18
        return len(texts) * math.prod(
            (counts[ngram] + 0.1) / total for ngram in extract_ngrams("ab é")
        )

    x = compute_joint_likelihood(["abc ab", "cab"])
    y = compute_joint_likelihood(["é ba"])
    training_rows = [
        ("x", "abc ab"),
        ("x", "cab"),
        ("y", "é ba"),
        (None, "ab é"),
        ("y", None),
    ]
    expected = (1, "x" if x > y else "y", pytest.approx(max(x, y) / (x + y), rel=1e-4))
    assert predict_languages(spark, training_rows, [(1, "AB, 42 É!")]) == [expected]


def test_handles_edge_case_rows_and_ties_and_scores_long_text_in_full(spark):
    training_rows = [("x", "abab"), ("y", "cdcd")]
    long_text = random_text(1, 50_000, "ab") + " " + random_text(2, 200_000, "cd")
    rows = [
        (None, "cd"),
        (1, None),
        (2, ""),
        (3, "12 ?! 😀"),
        *[(4, "語")] * 2,
        (5, long_text),
    ]
    assert predict_languages(spark, training_rows, rows) == [
        (None, "y", pytest.approx(1, abs=0.01)),
        *((doc_id, "und", 0) for doc_id in (1, 2, 3)),
        *[(4, "x", pytest.approx(0.5))] * 2,
        (5, "y", 1),
    ]


def test_filter_keeps_known_languages_and_drops_gibberish_and_unknown_languages(spark):
    # The languages and the gibberish are synthetic test data.
    training_rows = [
        ("x", random_text(1, 3000, "aeinrst")),
        ("y", random_text(2, 3000, "aouklmn")),
    ]
    model = train_language_model(
        table(spark, training_rows, lang=pa.string(), text=pa.string())
    )
    known_lang_texts = [
        random_text(3, 40, "aeinrst"),
        random_text(4, 2, "aouklmn"),
        random_text(5, 40, "aeinrst") + " Zyx",
    ]
    unknown_lang_texts = [
        random_text(6, 40),
        random_text(7, 40, "aeibdgz"),
        random_text(8, 5000),
    ]
    filtered_df = filter_identified_language(
        documents(spark, enumerate(known_lang_texts + unknown_lang_texts)), model
    )
    assert collect_sorted_rows(filtered_df, "doc_id") == [(0,), (1,), (2,)]


def test_handles_empty_training_set_and_empty_input(spark):
    assert predict_languages(spark, [], [(1, "words")]) == [(1, "und", 0)]
    assert predict_languages(spark, [("x", "words")], []) == []
