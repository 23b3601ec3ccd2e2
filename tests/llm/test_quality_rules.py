import random
import re
from collections import Counter

from pyspark.sql import functions as F

from dayloom.llm import reports
from dayloom.llm.quality_rules import (
    CascadeStep,
    cascade_funnel,
    first_rejection,
    filter_by_quality,
    plan_cascade,
    standard_rules,
    text_metrics,
)
from tests.llm.corpus import documents, sort_rows, random_text, sql_result, split_words
from tests.support import (
    diff_results,
    executed_plan,
    collect_sorted_rows,
    sample_dir,
    sample_rows,
)


def naive_measures(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        pos + n
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def lines(seeds, template="{}"):
    return "\n".join(template.format(random_text(seed, 12)) for seed in seeds)


# For each rule, one text that just passes its threshold and one that just fails it.
BOUNDARY_CASES = {
    "too_short": (random_text(1, 50), random_text(1, 49)),
    "repeated_phrases": tuple(
        f"{random_text(1, 15)} {random_text(2, n)} {random_text(1, 15)}"
        for n in (30, 29)
    ),
    "repeated_lines": tuple(lines(range(n)) + "\nsame" * 4 for n in (6, 5)),
    "symbols": tuple(random_text(1, 50) + "#" * n for n in (5, 6)),
    "word_length": tuple(
        " ".join(f"abcdefg{n:03}" for n in range(50)) + suffix for suffix in ("", "x")
    ),
    "few_letters": tuple(
        " ".join([random_text(1, 48), *map(str, range(n))]) for n in (12, 13)
    ),
    "shouting": tuple(
        f"{random_text(1, 30)} {random_text(2, n).upper()}" for n in (30, 31)
    ),
    "bullet_lines": tuple(f"{lines([99])}\n{lines(range(n), '- {}')}" for n in (9, 10)),
    "trailing_off": tuple(
        f"{lines(range(n))}\n{lines([97, 98, 99], '{}...')}" for n in (7, 6)
    ),
    "placeholder": tuple(f"{random_text(1, 50)} Lorem{sep}ipsum" for sep in ("", "\n")),
}


def test_metrics_match_naive_counts_on_edge_cases_and_long_texts(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "c",
        "😀",
        "#|",
        "\xa0",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r\n",
        "\t",
        "\v\f",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 150))) for _ in range(400)]
    texts += [
        None,
        "",
        "a a a",
        "a a a a",
        "a b a b a",
        "a " * 200_000,
        random_text(1, 200_000, "abc"),
    ]
    rows = [*enumerate(texts), (None, "a b c a b c"), *[(0, texts[0])] * 2]
    metrics = documents(spark, rows).select("doc_id", text_metrics().alias("measures"))
    actual = collect_sorted_rows(metrics.select("doc_id", "measures.*"))
    assert actual == sort_rows((doc_id, *naive_measures(text)) for doc_id, text in rows)


def test_each_rule_accepts_at_threshold_and_rejects_beyond_it(spark):
    rules = standard_rules()
    docs = documents(
        spark, enumerate(text for pair in BOUNDARY_CASES.values() for text in pair)
    )
    failed_rules = F.concat_ws(
        ",", *(F.when(rule, name) for name, rule in rules.items())
    )
    actual = [
        names
        for _, names in collect_sorted_rows(
            docs.select("doc_id", failed_rules.alias("broken"))
        )
    ]
    assert actual == [label for name in rules for label in ("", name)]


def test_cascade_keeps_full_rows_that_pass_all_rules(spark):
    rows = [*enumerate(text for pair in BOUNDARY_CASES.values() for text in pair)]
    valid_rows = [*rows[::2], *[(None, random_text(1, 50_000))] * 2]
    docs = documents(spark, [*valid_rows, *rows[1::2], (90, None), (91, "")])
    result = filter_by_quality(docs)
    assert result.columns == docs.columns
    assert collect_sorted_rows(result, "doc_id", "text") == sort_rows(valid_rows)
    assert "Python" not in executed_plan(result)


def test_rules_are_ordered_by_marginal_rejections_per_cost(spark):
    def add_hashing_cost(repeats, predicate):
        return (F.length(F.sha2(F.repeat("text", repeats), 512)) > 0) & predicate

    doc_id = F.col("doc_id")
    rules = {
        "costly": add_hashing_cost(4000, doc_id >= 10),
        "covered": add_hashing_cost(1000, doc_id < 15),
        "cheap": doc_id < 20,
    }
    cascade = plan_cascade(
        documents(spark, [(n, random_text(n, 200)) for n in range(40)]), rules
    )
    rejection_rates = [(step.name, step.rejected_share) for step in cascade]
    assert rejection_rates == [("cheap", 0.5), ("costly", 1), ("covered", 0)]


def test_cascade_short_circuits_on_first_rejection(spark):
    def raise_if_even(doc_id):
        return F.when(doc_id % 2 == 0, F.raise_error("ran too late")).otherwise(
            doc_id == 1
        )

    doc_id = F.col("doc_id")
    rules = {
        "unknown": F.when(doc_id < 0, True),
        "even": doc_id % 2 == 0,
        "one": raise_if_even(doc_id),
    }
    rejected_by = first_rejection(
        [CascadeStep(name, rule, 1, 0) for name, rule in rules.items()]
    )
    result = documents(spark, [(n, "") for n in range(4)]).select(
        "doc_id", rejected_by.alias("rule")
    )
    assert collect_sorted_rows(result) == [
        (0, "even"),
        (1, "one"),
        (2, "even"),
        (3, None),
    ]


def test_funnel_attributes_each_document_to_first_rejecting_rule(spark):
    doc_id = F.col("doc_id")
    rules = {
        "even": doc_id % 2 == 0,
        "small": doc_id < 4,
        "rest": F.lit(True),
        "late": doc_id > 0,
    }
    cascade = [CascadeStep(name, rule, 7, 0.5) for name, rule in rules.items()]
    docs = documents(spark, [(n, None) for n in (*range(8), 1, None)])
    assert collect_sorted_rows(
        cascade_funnel(docs.withColumn("verdict", F.lit("late")), cascade)
    ) == [
        (0, "even", 10, 4, 0.4, 0.5, 7),
        (1, "small", 6, 3, 0.5, 0.5, 7),
        (2, "rest", 3, 3, 1, 0.5, 7),
        (3, "late", 0, 0, None, 0.5, 7),
    ]
    empty_funnel = cascade_funnel(documents(spark, []), cascade[:1])
    assert collect_sorted_rows(empty_funnel) == [(0, "even", 0, 0, None, 0.5, 7)]
    assert cascade_funnel(docs, []).isEmpty()


def test_funnel_includes_documents_outside_planning_sample(spark):
    rules = standard_rules()
    docs = documents(
        spark, enumerate(text for pair in BOUNDARY_CASES.values() for text in pair)
    )
    funnel = cascade_funnel(docs, plan_cascade(docs, rules, sample_rows=3))
    assert dict(collect_sorted_rows(funnel, "rule", "rejected")) == dict.fromkeys(
        rules, 1
    )
    assert "Python" not in executed_plan(funnel)


def test_empty_table_preserves_rule_order(spark):
    empty_docs = documents(spark, [])
    rules = standard_rules()
    assert [step.name for step in plan_cascade(empty_docs, rules)] == list(rules)
    assert filter_by_quality(empty_docs).isEmpty()
    assert filter_by_quality(documents(spark, [(1, None)]), {}).count() == 1


def test_sample_metrics_match_sql_and_verdicts_match_labels(spark):
    actual = reports.quality_verdicts(spark, sample_dir("sf0.01")).toArrow()
    expected = sql_result(reports.QUALITY_MEASURES_SQL, "sf0.01")
    assert not diff_results(actual.drop_columns("kept"), expected)
    assert (True, True) not in collect_sorted_rows(actual, "base_failed", "kept")

    labels = {
        row["doc_id"]: bool(row["quality"]) for row in sample_rows("sf0.01", "labels")
    }
    verdicts = collect_sorted_rows(actual, "doc_id", "base_failed", "kept")
    correct = [
        kept == labels[doc_id]
        for doc_id, base_failed, kept in verdicts
        if doc_id in labels and not base_failed
    ]
    assert sum(correct) > 0.95 * len(correct)
