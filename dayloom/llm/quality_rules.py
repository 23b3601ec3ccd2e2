"""Document quality rules, evaluated as a cascade that short-circuits on the first rejection.

A rule is any boolean column. Each rule's cost and selectivity are profiled on a sample, and the
rules are ordered by rejections per unit of cost (Hellerstein and Stonebraker, 1993), counting only
documents that passed the preceding rules. The order affects performance only, never which
documents are kept. Everything runs in the JVM.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayloom.llm.expressions import SPACE_PATTERN, WORD_PATTERN, null_to_empty

Rules = Mapping[str, Column]

# The subset of :func:`standard_rules` that any usable text passes, regardless of type or language.
BASE_RULES = ("too_short", "repeated_phrases")

_PHRASE_WORDS = 3
_SYMBOL = r"[#*$%&|<>]"
_FUNNEL_SCHEMA = (
    "struct<place: int, rule: string, reached: long, rejected: long,"
    " rejected_share: double, planned_share: double, nanoseconds: double>"
)


class CascadeStep(NamedTuple):
    """A rule in the cascade, with its mean runtime and rejection rate on the remaining rows."""

    name: str
    rejects: Column
    nanoseconds: float
    rejected_share: float


def text_metrics() -> Column:
    """Return a struct of the metrics shared by the standard rules, for callers that report them.

    ``n_words`` and ``word_chars`` count the words delimited by ASCII whitespace and their
    characters. ``n_symbols`` counts markup characters, ``n_dup_lines`` counts non-blank lines that
    duplicate an earlier line, and ``n_repeat_words`` counts words covered by a repeated trigram.
    Null text has no words.
    """

    def build_metrics_struct(words: Column) -> Column:
        return F.struct(
            *(metric.alias(name) for name, metric in _metric_columns(words).items())
        )

    return _evaluate_once(_words(), build_metrics_struct)


def standard_rules(precomputed_metrics: Column | None = None) -> Rules:
    """Return quality rules for prose in space-delimited languages, based on Rae et al. (2021).

    Each rule computes only what it needs from ``text``, unless the result of :func:`text_metrics`
    is passed as ``precomputed_metrics``. A value exactly at a threshold passes.
    """
    metrics = (
        _metric_columns(_words())
        if precomputed_metrics is None
        else precomputed_metrics
    )
    text = null_to_empty("text")
    n_words = metrics["n_words"]
    n_lines = F.size(_lines()).cast("long")

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)).cast("long")

    return {
        "too_short": n_words < 50,
        "repeated_phrases": 100 * metrics["n_repeat_words"] > 50 * n_words,
        "repeated_lines": 100 * metrics["n_dup_lines"] > 30 * n_lines,
        "symbols": 100 * metrics["n_symbols"] > 10 * n_words,
        "word_length": ~F.try_divide(metrics["word_chars"], n_words).between(3, 10),
        "few_letters": 100 * count_matches(r"(?<!\S)[^\s\p{L}]++(?!\S)") > 20 * n_words,
        "shouting": 100 * count_matches(r"(?<!\S)\p{Lu}{2}[^\s\p{Ll}]*+(?!\S)")
        > 50 * n_words,
        "bullet_lines": 100 * count_matches(r"(?dm)^\h*+[-*•‣◦]\h") > 90 * n_lines,
        "trailing_off": 100 * count_matches(r"(?m)(?:\.\.\.|…)\h*+$") > 30 * n_lines,
        "placeholder": text.rlike(rf"(?i)lorem{SPACE_PATTERN}++ipsum"),
    }


def plan_cascade(
    docs: DataFrame, rules: Rules, sample_rows: int = 1_000
) -> list[CascadeStep]:
    """Order the rules by profiling them on a hash sample of at most ``sample_rows`` documents.

    Ties, such as between rules that reject nothing, go to the cheaper rule. If there are no
    documents, the original order is preserved.
    """
    outcome_counts, mean_ns = _profile_rules(
        _sample(docs, sample_rows), list(rules.values())
    )
    names = list(rules)
    remaining = list(range(len(rules)))
    steps = []
    while remaining:
        rejected = {
            i: sum(count for mask, count in outcome_counts.items() if mask[i])
            for i in remaining
        }
        best = max(remaining, key=lambda i: (rejected[i] / mean_ns[i], -mean_ns[i]))
        rejection_rate = rejected[best] / max(outcome_counts.total(), 1)
        steps.append(
            CascadeStep(names[best], rules[names[best]], mean_ns[best], rejection_rate)
        )
        outcome_counts = Counter(
            {mask: count for mask, count in outcome_counts.items() if not mask[best]}
        )
        remaining.remove(best)
    return steps


def first_rejection(cascade: Sequence[CascadeStep]) -> Column:
    """Return the name of the first rule that rejects a row, or null. Later rules are skipped.

    A rule that evaluates to null does not reject the row.
    """
    rejection_reason = F.when(F.lit(False), "")
    for step in cascade:
        rejection_reason = rejection_reason.when(step.rejects, step.name)
    return rejection_reason


def filter_by_quality(docs: DataFrame, rules: Rules | None = None) -> DataFrame:
    """Return the rows that pass all ``rules`` (the standard rules by default), with all columns.

    Null and empty texts count as too short, and duplicate rows are all kept or all dropped. Texts
    of any length are evaluated in full, in near-linear time. Empty input gives empty output.
    """
    cascade = plan_cascade(docs, standard_rules() if rules is None else rules)
    return docs.filter(first_rejection(cascade).isNull())


def cascade_funnel(docs: DataFrame, cascade: Sequence[CascadeStep]) -> DataFrame:
    """Count the documents that ``reached`` and were ``rejected`` by each step, in a single pass.

    The sample estimates ``planned_share`` and ``nanoseconds`` are reported alongside the actual
    ``rejected_share``, which is null for a step that no document reached, as with empty input.
    Duplicate rows are counted separately. Null and long texts are handled as in
    :func:`filter_by_quality`.
    """
    verdict_counts = docs.groupBy(first_rejection(cascade).alias("verdict")).count()
    reached = F.coalesce(F.sum("count"), F.lit(0))
    steps = []
    for index, step in enumerate(cascade):
        step_count = F.when(F.col("verdict") == step.name, F.col("count"))
        rejected = F.coalesce(F.sum(step_count), F.lit(0))
        actual = reached, rejected, F.try_divide(rejected, reached)
        planned = F.lit(step.rejected_share), F.lit(step.nanoseconds)
        steps.append(
            F.struct(F.lit(index), F.lit(step.name), *actual, *planned).cast(
                _FUNNEL_SCHEMA
            )
        )
        reached -= rejected
    steps_array = F.array(*steps).cast(f"array<{_FUNNEL_SCHEMA}>")
    return verdict_counts.agg(steps_array.alias("steps")).select(F.inline("steps"))


def _sample(docs: DataFrame, max_rows: int) -> DataFrame:
    num_buckets = max(math.ceil(docs.count() / max_rows), 1)
    return docs.filter(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_buckets)) == 0
    ).limit(max_rows)


def _profile_rules(
    sample: DataFrame, rules: Sequence[Column]
) -> tuple[Counter, list[float]]:
    """Return row counts per combination of rejecting rules, and each rule's mean runtime in ns."""
    # Array elements are evaluated in order, and subexpressions are not shared inside a lambda.
    clock = F.reflect(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")
    timed_exprs = [expr for rule in rules for expr in (rule.cast("long"), clock)]
    profile_df = sample.select(
        _evaluate_once(F.lit(0), lambda _: F.array(clock, *timed_exprs)).alias("read")
    )
    profile = F.col("read")
    result_indices = range(1, 2 * len(rules), 2)
    groups = (
        profile_df.groupBy(
            F.array(*(profile[i].eqNullSafe(1) for i in result_indices)).alias(
                "rejected_by"
            )
        )
        .agg(
            F.count("*"),
            *(F.sum(profile[i + 1] - profile[i - 1]) for i in result_indices),
        )
        .collect()
    )
    outcome_counts = Counter(
        {tuple(rejected_by): count for rejected_by, count, *_ in groups}
    )
    totals_ns = (sum(group[2 + i] for group in groups) for i in range(len(rules)))
    return outcome_counts, [
        max(total / max(outcome_counts.total(), 1), 1.0) for total in totals_ns
    ]


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once wherever the optimizer moves it."""
    return F.transform(F.array(value), func)[0]


def _words() -> Column:
    return F.regexp_extract_all(null_to_empty("text"), F.lit(WORD_PATTERN), 0)


def _lines() -> Column:
    return F.filter(
        F.split(null_to_empty("text"), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )


def _metric_columns(words: Column) -> dict[str, Column]:
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(null_to_empty("text"), F.lit(_SYMBOL)),
        "n_dup_lines": _evaluate_once(
            _lines(), lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
        ),
        "n_repeat_words": _evaluate_once(words, _count_repeated_words),
    }
    return {name: count.cast("long") for name, count in counts.items()}


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams: sort by hash, then verify the few candidates by text."""

    def ngram_at(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(_PHRASE_WORDS)]

    def to_hash_entry(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*ngram_at(start)), 32) + start

    def to_text_entry(entry: Column) -> Column:
        start = entry.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *ngram_at(start)).alias("said"), start.alias("start")
        )

    def word_positions(entry: Column) -> Column:
        return F.sequence(entry.start, entry.start + (_PHRASE_WORDS - 1))

    last_start = F.size(words) - _PHRASE_WORDS
    entries = F.transform(F.sequence(F.lit(0), last_start), to_hash_entry)
    candidates = _filter_duplicate_entries(
        entries, lambda entry: F.shiftright(entry, 32)
    )
    duplicates = _filter_duplicate_entries(
        F.transform(candidates, to_text_entry), lambda entry: entry.said
    )
    n_covered = F.size(
        F.array_distinct(F.flatten(F.transform(duplicates, word_positions)))
    )
    return F.when(last_start > 0, n_covered).otherwise(0)


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries with a non-unique ``key``. Sorting the entries must order them by key."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        def matches_adjacent_key(entry: Column, i: Column) -> Column:
            return key(entry).isin(
                key(F.get(sorted_entries, i - 1)), key(F.get(sorted_entries, i + 1))
            )

        return F.filter(sorted_entries, matches_adjacent_key)

    return _evaluate_once(F.sort_array(entries), keep_duplicates)
