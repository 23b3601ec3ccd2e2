"""Detect benchmark contamination in training documents using winnowing.

In each run of consecutive word k-grams, only the one with the minimum hash is kept as a fingerprint
(Schleimer, Wilkerson and Aiken, "Winnowing", 2003). A run spans exactly one window, so two texts
that share a window also share its fingerprint. Distinct fingerprints are joined, and each match is
extended to its surrounding windows, which are verified against the benchmark items' windows. This
makes the result exact and avoids join fan-out from items that only share a common stem.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayloom.llm.bloom import flag_possible_matches
from dayloom.llm.corpus import IDENTITY_COLUMNS, identity, join_findings
from dayloom.llm.expressions import lower_words, runs
from dayloom.operators.keyed import lookup
from dayloom.session import materialize

# Matches runs of anything except ASCII control characters, spaces, punctuation and uppercase letters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_POSITION_MASK = 2**31 - 1


def find_benchmark_overlaps(
    docs: DataFrame, items: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Find where documents share ``window`` consecutive words with an item ``(item_id, text)``.

    A shorter item is treated as a single window, and an item without words never matches. ``gram``
    only affects performance. Returns one row per input document, including duplicates, with:

    - ``doc_id`` and the identity columns;
    - ``n_words`` (0 for null text) and ``n_hit``, the number of words inside a matching window;
    - ``spans``, the 0-based ``first`` and ``last`` word index of each run of matched words;
    - ``item_ids``, sorted and deduplicated. An item with a null id can match but is not listed.

    Texts are never truncated. Empty ``docs`` produces no rows, and empty ``items`` no matches.
    """
    if not 1 <= gram <= window:
        raise ValueError("gram must be between 1 and window")
    seeds = materialize(_build_item_seeds(items, window, gram))
    guarantees = sorted(
        row[0] for row in seeds.select("guarantee").distinct().collect()
    )

    tokenized = docs.select(
        F.monotonically_increasing_id().alias("serial"),
        "doc_id",
        *identity(),
        lower_words("text", WORD_PATTERN).alias("words"),
    )
    fingerprints = _winnow_fingerprints(tokenized, guarantees or [window], gram)
    # In a single scan, keep one representative row per document plus the candidate fingerprints.
    scanned = materialize(
        flag_possible_matches(fingerprints, seeds, ["fingerprint"])
        .filter("leads OR possible")
        .withColumns(
            {"n_words": F.size("words").cast("long"), **_context_columns(window, gram)}
        )
        .drop("words", "guarantee")
    )
    candidate_windows = _extend_seed_matches(scanned.filter("possible"), seeds, gram)
    matches = lookup(
        candidate_windows, _build_item_windows(items, window), ["run"], "inner"
    )
    matches_by_doc = matches.groupBy("serial").agg(*map(_merged, ("hit", "item_ids")))
    return (
        scanned.filter("leads")
        .join(matches_by_doc, "serial", "left")
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("hit", "item_ids")}
        )
        .select(
            "doc_id",
            *IDENTITY_COLUMNS,
            "n_words",
            F.size("hit").cast("long").alias("n_hit"),
            runs("hit", lambda a, b: b == a + 1).alias("spans"),
            "item_ids",
        )
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Drop documents matched by :func:`find_benchmark_overlaps`, leaving the rest unchanged."""
    overlaps = find_benchmark_overlaps(docs, items, window, gram=(window + 1) // 2)
    contaminated = materialize(
        overlaps.filter("n_hit > 0").select(*IDENTITY_COLUMNS).distinct()
    )
    return join_findings(docs, contaminated, "left_anti").select("doc.*")


def _build_item_seeds(items: DataFrame, window: int, gram: int) -> DataFrame:
    """Return distinct item fingerprints, with the required match length in words as ``needs``.

    Items too short to winnow are indexed by every k-gram, or by all their words if fewer than k.
    """
    match_length = F.least(F.size("words"), F.lit(window))
    item_guarantee = F.when(match_length == window, window).otherwise(
        F.least(match_length, F.lit(gram))
    )
    tokenized = items.select(lower_words("text", WORD_PATTERN).alias("words"))
    fingerprints = _winnow_fingerprints(
        tokenized, sorted({*range(1, gram + 1), window}), gram
    )
    return (
        fingerprints.filter(F.col("guarantee") == item_guarantee)
        .select("guarantee", "fingerprint", match_length.alias("needs"))
        .distinct()
    )


def _winnow_fingerprints(
    tokenized: DataFrame, guarantees: Sequence[int], gram: int
) -> DataFrame:
    """For each guarantee threshold, select a fingerprint in every window of that many ``words``.

    ``at`` is the fingerprint's starting word index. Every text, even one without words, has one
    representative row flagged by ``leads``.
    """
    words = F.col("words")

    def hash_gram(word: Column, index: Column) -> Column:
        # Pack the position into the low bits so that the minimum also gives the argmin.
        gram_hash = F.xxhash64(
            word, *(F.get(words, index + step) for step in range(1, gram))
        )
        return gram_hash.bitwiseAND(~_POSITION_MASK).bitwiseOR(index)

    def select_grams(guarantee: int) -> Column:
        starts = F.sequence(F.lit(0), F.size(words) - guarantee)
        if guarantee > gram:
            offsets = range(guarantee - gram + 1)
            min_hashes = F.transform(
                starts,
                lambda start: F.least(*(F.get("grams", start + n) for n in offsets)),
            )
            starts = F.array_distinct(min_hashes)
        selected = F.when(F.size(words) >= guarantee, starts.cast("array<long>"))
        return F.struct(F.lit(guarantee).alias("guarantee"), selected.alias("picks"))

    position = F.col("pick").bitwiseAND(_POSITION_MASK).cast("int")
    gram_words = F.slice(words, position + 1, F.least("guarantee", F.lit(gram)))
    is_first_row = (F.col("guarantee") == guarantees[0]) & (
        F.coalesce("nth", F.lit(0)) == 0
    )
    return (
        tokenized.withColumn("grams", F.transform(words, hash_gram))
        .select(*tokenized.columns, F.inline(F.array(*map(select_grams, guarantees))))
        .select("*", F.posexplode_outer("picks").alias("nth", "pick"))
        .select(
            *tokenized.columns,
            "guarantee",
            position.alias("at"),
            F.xxhash64("guarantee", gram_words).alias("fingerprint"),
            is_first_row.alias("leads"),
        )
    )


def _context_columns(window: int, gram: int) -> dict[str, Column]:
    """Build ``around``, the words sharing a window with a k-gram, and their start index ``first``."""
    context_start = F.greatest(F.col("at") - (window - gram), F.lit(0))
    return {
        "first": context_start,
        "around": F.slice(
            "words", context_start + 1, F.col("at") - context_start + window
        ),
    }


def _extend_seed_matches(
    fingerprints: DataFrame, seeds: DataFrame, gram: int
) -> DataFrame:
    """Extend fingerprint matches to candidate windows (``run``) and their word indices (``hit``)."""
    start = F.col("start")
    match_length = F.col("needs")
    min_start = F.greatest(
        "first", F.col("at") - F.greatest(match_length - gram, F.lit(0))
    )
    window_words = F.slice("around", start - F.col("first") + 1, match_length)
    return (
        lookup(fingerprints, seeds, ["fingerprint"], "inner")
        .withColumn("start", F.explode(F.sequence(min_start, "at")))
        .filter(F.size(window_words) == match_length)
        .select(
            "serial",
            _join_words(window_words),
            F.sequence(start, start + match_length - 1).alias("hit"),
        )
    )


def _build_item_windows(items: DataFrame, window: int) -> DataFrame:
    """Return one row per distinct word window (``run``), with the ``item_ids`` that contain it."""
    width = F.least(F.size("words"), F.lit(window))
    return (
        items.select("item_id", lower_words("text", WORD_PATTERN).alias("words"))
        .filter("size(words) > 0")
        .withColumn(
            "start", F.explode(F.sequence(F.lit(1), F.size("words") - width + 1))
        )
        .groupBy(_join_words(F.slice("words", "start", width)))
        .agg(F.collect_set("item_id").alias("item_ids"))
    )


def _join_words(words: Column) -> Column:
    return F.array_join(words, " ").alias("run")


def _merged(lists: str) -> Column:
    return F.array_sort(F.array_distinct(F.flatten(F.collect_set(lists)))).alias(lists)
