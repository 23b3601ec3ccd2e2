"""Secret scanner tests. All keys, tokens and passwords in this module are fake."""

import random
import string
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from dayloom.llm.secret_scan import (
    build_word_dictionary,
    find_candidates,
    scan_secrets,
    train_secret_filter,
    with_features,
)
from tests.llm.corpus import documents, random_text
from tests.support import collect_sorted_rows

WORDS = random_text(1, 60).split()


def snippets(seed, count):
    """Yield (doc_id, text) rows with one candidate each; only even IDs contain a secret."""
    rng = random.Random(seed)
    for doc_id in range(count):
        hexadecimal = f"{rng.getrandbits(160):040x}"
        alphanumeric = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))
        )
        letters = "".join(rng.choices(string.ascii_lowercase, k=24))
        joined_words = "".join(rng.choices(WORDS, k=12))[:24]
        secrets = [
            f'token = "{hexadecimal}"',
            f"api_key={alphanumeric}",
            f"password: {letters}",
        ]
        false_positives = [
            f"commit {hexadecimal}",
            f"password: {joined_words}",
            "api_key=" + "x" * len(alphanumeric),
        ]
        finding = rng.choice(false_positives if doc_id % 2 else secrets)
        yield doc_id, " ".join(
            [*rng.choices(WORDS, k=5), finding, *rng.choices(WORDS, k=3)]
        )


def with_path(spark, rows, path=None):
    return documents(spark, rows).withColumn("path", F.lit(path).cast("string"))


@pytest.fixture(scope="module")
def model(spark):
    docs = with_path(spark, snippets(1, 600), "src/app.py")
    fixture_docs = with_path(spark, snippets(2, 300), "tests/fixture.py")
    is_secret = F.expr("doc_id % 2 = 0 AND path = 'src/app.py'")
    labelled = find_candidates(docs.union(fixture_docs)).withColumn(
        "is_secret", is_secret
    )
    return train_secret_filter(labelled, build_word_dictionary(docs))


def test_separates_secrets_from_false_positives_on_held_out_data(spark, model):
    findings = scan_secrets(with_path(spark, snippets(3, 300), "src/app.py"), model)
    predictions = collect_sorted_rows(findings, "doc_id", "is_secret")
    assert [doc_id for doc_id, _ in predictions] == list(range(300))
    assert (
        sum(is_secret == (doc_id % 2 == 0) for doc_id, is_secret in predictions) >= 294
    )


def test_path_alone_can_mark_finding_as_false_positive(spark, model):
    findings = scan_secrets(
        with_path(spark, snippets(3, 50), "tests/fixture.py"), model
    )
    assert collect_sorted_rows(findings, "is_secret") == [(False,)] * 50


def test_candidates_have_character_offsets_and_key_name_in_context(spark):
    text = "😀 SERVICE_ACCESS_KEY=abc123, pwd: 'p@ss w' dGhpcyBpcyBtYWRlIHVwIQ== short=abcdefg"
    candidates = find_candidates(with_path(spark, [(1, text)]))
    assert collect_sorted_rows(candidates, "start", "candidate", "before") == [
        (2, "SERVICE_ACCESS_KEY", text[:2]),
        (21, "abc123", text[:21]),
        (35, "p@ss w", text[20:35]),
        (43, "dGhpcyBpcyBtYWRlIHVwIQ==", text[27:43]),
    ]


def test_quoted_and_short_values_are_extracted_in_full(spark):
    rng, texts, expected = random.Random(1), [], []
    quoted = [
        "correct horse battery",
        "my pass 12",
        "a,b;c",
        "=x",
        r"say \"hi\"",
        "x " * 50_000,
    ]
    values = [*(f'"{value}"' for value in quoted), "'it \"is\"'", "abc", "7"]
    for doc_id in range(30):
        text = ""
        for value in rng.sample(values, 3):
            text += f"{random_text(doc_id, 3)} {rng.choice(['PWD', 'key'])}{rng.choice([': ', '='])}"
            is_quoted = value[0] in "\"'"
            expected.append(
                (doc_id, len(text) + is_quoted, value[1:-1] if is_quoted else value)
            )
            text += value + rng.choice([", ", "\n", "; "])
        texts.append(text)
    candidates = find_candidates(with_path(spark, enumerate(texts)))
    assert collect_sorted_rows(candidates, "doc_id", "start", "candidate") == expected


def test_features_match_naive_counts(spark, model):
    def classify_char(char):
        char_classes = {
            "lower": str.islower,
            "upper": str.isupper,
            "digit": str.isdigit,
        }
        return next(
            (name for name in char_classes if char_classes[name](char)), "other"
        )

    vocabulary = {word for (word,) in collect_sorted_rows(model.dictionary)}
    candidates = find_candidates(with_path(spark, snippets(5, 60)))
    for row in with_features(candidates, model.dictionary).toArrow().to_pylist():
        text, length = row["candidate"], len(row["candidate"])
        spans = [
            (a, b)
            for a, b in combinations(range(length + 1), 2)
            if text[a:b].lower() in vocabulary
        ]
        assert (
            row["coverage"]
            == len({pos for span in spans for pos in range(*span)}) / length
        )
        transitions = Counter(
            f"{classify_char(a)}_to_{classify_char(b)}" for a, b in pairwise(text)
        )
        rates = {name: rate for name, rate in row.items() if "_to_" in name and rate}
        assert (row["length"], rates) == (
            length,
            {name: n / length for name, n in transitions.items()},
        )


def test_threshold_is_inclusive_and_scan_works_after_observed_query(spark, model):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    docs = with_path(spark, snippets(3, 1), "src/app.py")
    ((score,),) = collect_sorted_rows(scan_secrets(docs, model), "score")
    assert collect_sorted_rows(
        scan_secrets(docs, model, threshold=score), "is_secret"
    ) == [(True,)]


def test_finds_short_passwords_in_assignments_and_urls(spark):
    # The password is fake test data.
    templates = [
        "password    = {}",
        "password:\t{}",
        'secret := "{}"',
        "'pwd' => '{}',",
        "pwd=>{}",
        "token" + " " * 5000 + "=" + " " * 5000 + "{}",
        "see postgres://app:{}@db.example:5432/main",
        "redis://:{}@cache",
        "smtp://ann@mail.example:{}@relay",
    ]
    negative_cases = [
        "https://a.example:8080/b@c",
        "mailto:ann@a.example",
        "password\n= Zq7!xw2",
    ]
    texts = [template.format("Zq7!xw2") for template in templates] + negative_cases
    candidates = find_candidates(with_path(spark, enumerate(texts)))
    rows = collect_sorted_rows(candidates, "doc_id", "start", "candidate", "before")
    assert [row[:3] for row in rows] == [
        (n, template.index("{"), "Zq7!xw2") for n, template in enumerate(templates)
    ]
    assert [row[3] for row in rows[5:7]] == ["token = ", "see postgres://app:"]


def test_finds_key_in_url_username_along_with_password(spark):
    # The key and password are fake test data.
    text = "https://ci.0f1e2d3c4b5a69788796.bot:p@ss@a.example"
    candidates = find_candidates(with_path(spark, [(1, text)]))
    assert collect_sorted_rows(candidates, "start", "candidate") == [
        (11, "0f1e2d3c4b5a69788796"),
        (36, "p@ss"),
    ]


def test_handles_edge_case_rows_and_long_texts_and_candidates(spark, model):
    secret = 'token = "0f1e2d3c4b5a69788796a5b4c3d2e1f001234567"'
    long_text = random_text(2, 200_000) + " "
    rows = [
        (None, secret),
        (1, None),
        (2, ""),
        *[(3, secret)] * 2,
        (4, long_text + secret),
    ]
    findings = scan_secrets(with_path(spark, [*rows, (5, "x" * 100_000)]), model)
    assert collect_sorted_rows(findings, "doc_id", "start", "is_secret") == [
        (None, 9, True),
        *[(3, 9, True)] * 2,
        (4, len(long_text) + 9, True),
        (5, 0, False),
    ]


def test_empty_table_has_no_findings_and_untrained_model_flags_all_candidates(
    spark, model
):
    empty_docs = with_path(spark, [])
    assert scan_secrets(empty_docs, model).isEmpty()
    empty_training_set = find_candidates(empty_docs).withColumn(
        "is_secret", F.lit(True)
    )
    untrained_model = train_secret_filter(
        empty_training_set, build_word_dictionary(empty_docs)
    )
    findings = scan_secrets(with_path(spark, snippets(1, 2)), untrained_model)
    assert collect_sorted_rows(findings, "score", "is_secret") == [(1, True)] * 2
