"""Reports that run each operator on a corpus directory and return one row per document or page.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang, source), ``pages``
(page_id, url, html) and ``benchmark`` (item_id, text). The SQL constants are DuckDB reference
queries for some of the results.
"""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from dayloom.llm.conversation_repair import FAULTS, plan_repairs, non_delete_edits
from dayloom.llm.corpus import read_table
from dayloom.llm.decontamination import find_benchmark_overlaps
from dayloom.llm.exact_dedup import find_exact_duplicates
from dayloom.llm.expressions import lower_ascii, null_to_empty
from dayloom.llm.html_extraction import extract_main_text
from dayloom.llm.language_id import predict_language, train_language_model
from dayloom.llm.line_dedup import dedup_lines
from dayloom.llm.periodic_runs import RUN_FIELDS, collapse_runs
from dayloom.llm.pieces import PieceModel, encode
from dayloom.llm.quality_rules import (
    BASE_RULES,
    first_rejection,
    plan_cascade,
    standard_rules,
    text_metrics,
)
from dayloom.llm.sharding import assign_shards, text_size
from dayloom.llm.simhash import find_near_duplicates
from dayloom.llm.substring_dedup import remove_repeated_substrings

PIECE_MODEL = "piece_bpe_32k.model"

_LOWER_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = (
    rf"regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

CONTAMINATION_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS width FROM benchmark),
windows AS (
    SELECT item_id, width, words[start : start + width - 1] AS run
    FROM items, unnest(range(1, len(words) - width + 2)) AS starts(start) WHERE width > 0
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM docs),
runs AS (
    SELECT doc_id, start, ahead[:width] AS run
    FROM (SELECT DISTINCT width FROM windows), (
        SELECT *, list(word) OVER (
            PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
        ) AS ahead
        FROM placed
    )
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS position
    FROM runs JOIN windows USING (run)
),
found AS (
    SELECT doc_id, count(DISTINCT position) AS hit, count(DISTINCT item) AS items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN found USING (doc_id)
"""

EXACT_COPIES_SQL = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = keep_id AS kept, sha256({_LOWER_TEXT_SQL}) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY {_LOWER_TEXT_SQL})
"""

SHARD_PLAN_SQL = """
WITH sized AS (SELECT doc_id, coalesce(strlen(text), 0) + 1 AS size FROM documents)
SELECT doc_id, size, shard, row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot
FROM (
    SELECT *, ((2 * sum(size) OVER (ORDER BY doc_id) - size) * 8 // sum(size) OVER ())::INT AS shard
    FROM sized
)
"""

QUALITY_MEASURES_SQL = r"""
WITH docs AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^ \t-\r]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^ \t-\r]')] AS lines
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM docs),
phrases AS (
    SELECT doc_id, start,
        word || ' ' || lead(word) OVER own || ' ' || lead(word, 2) OVER own AS said
    FROM placed WINDOW own AS (PARTITION BY doc_id ORDER BY start)
),
repeated AS (
    SELECT doc_id, count(DISTINCT start + step) AS covered
    FROM range(3) AS steps(step), (
        FROM phrases WHERE said IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, said) > 1
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[ \t-\r]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
    n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed
FROM docs LEFT JOIN repeated USING (doc_id)
"""


def default_piece_model() -> PieceModel:
    """Return the SentencePiece model in the directory set by the ``TOKENIZER_DIR`` env variable."""
    return PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report how many words of each document are in a benchmark 10-gram, and which items match."""
    docs, items = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.array_sort(F.col("item_ids").cast("array<string>")), ","
    )
    return find_benchmark_overlaps(docs, items, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def exact_copies(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report which of each document's exact duplicates is kept, ignoring ASCII case."""
    docs = read_table(spark, corpus_dir, "documents")
    checksum = F.sha2(lower_ascii(null_to_empty("text")), 256)
    groups = find_exact_duplicates(docs, ignore_case=True, carry=checksum)
    return groups.withColumnRenamed("carried", "text_sha256")


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read_table(spark, corpus_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts.select("page_id", "url", "text", n_chars, "n_repeated")


def repeated_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document after removing lines within edit distance 1 of an earlier line."""
    deduplicated = dedup_lines(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc.doc_id", "n_lines", F.size("removed").alias("n_removed"), "text"
    )


def repeated_substrings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report the result of removing duplicated 200-byte substrings from each document."""
    n_removed = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return remove_repeated_substrings(
        read_table(spark, corpus_dir, "documents"), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def shard_plan(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign documents, in ID order, to 16 shards of roughly equal byte size."""
    doc_sizes = read_table(spark, corpus_dir, "documents").select(
        "doc_id",
        text_size().alias("size"),
        F.crc32(null_to_empty("text")).alias("text_crc32"),
    )
    return assign_shards(doc_sizes, 16, F.col("size")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_copies(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's SimHash and near-duplicate cluster (Hamming distance at most 3)."""
    docs = read_table(spark, corpus_dir, "documents")
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias(
        "fingerprint"
    )
    clusters = find_near_duplicates(docs, shingle_words=3, max_distance=3)
    return clusters.select("doc_id", fingerprint_hex, "component_id")


def token_ids(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's SentencePiece token IDs and whether the text round-trips."""
    return encode(read_table(spark, corpus_dir, "documents"), default_piece_model())


def languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
    prediction = predict_language(spark, train_language_model(docs.where(~held_out)))
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    ).select(
        "doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score"
    )


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's text metrics and whether it passes the quality rules."""
    docs = read_table(spark, corpus_dir, "documents")
    metrics_df = docs.select("doc_id", "text", text_metrics().alias("measures"))
    rules = standard_rules(F.col("measures"))
    return metrics_df.select(
        "doc_id",
        "measures.*",
        F.greatest(*(rules[name] for name in BASE_RULES)).alias("base_failed"),
        first_rejection(plan_cascade(metrics_df, rules)).isNull().alias("kept"),
    )


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Report each document's periodic run count, the run with the most repeats, and two checksums.

    Ties go to the first run. The checksums cover the list of runs and the collapsed text.
    """

    def max_by_repeats(best: Column, run: Column) -> Column:
        return F.when(
            run.length * best.period > best.length * run.period, run
        ).otherwise(best)

    def format_run(run: Column) -> Column:
        return F.concat(
            F.concat_ws(",", *(run[name] for name in RUN_FIELDS)), F.lit("\n")
        )

    collapsed = collapse_runs(docs, min_words=24, min_repeats=3)
    return collapsed.withColumn(
        "top", F.aggregate("runs", F.get("runs", 0), max_by_repeats)
    ).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.*",
        F.expr("1000 * top.length div top.period AS exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", format_run), ""), 256).alias(
            "runs_sha256"
        ),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )


def repair_report(turns: DataFrame, segment_bytes: int = 2**22) -> DataFrame:
    """Report each conversation's faults, repair ``cost`` and ``audit``, and post-repair checksum.

    The checksum must be computed sequentially, so a conversation's segments are streamed through a
    single task, which holds one segment at a time.
    """

    def sum_edits(get_value: Callable[[Column], Column]) -> Column:
        return F.aggregate(
            "edits", F.lit(0).cast("long"), lambda acc, edit: acc + get_value(edit)
        )

    def count_rows_where(predicate: Callable[[Column], Column]) -> Column:
        return sum_edits(lambda edit: F.when(predicate(edit), edit.times).otherwise(0))

    def count_faults(name: str) -> Column:
        return count_rows_where(lambda edit: edit.fault == name)

    counts = {
        "gaps": sum_edits(lambda edit: edit.gap),
        **{name: count_faults(name) for name in FAULTS},
        "illegal": count_rows_where(lambda edit: edit.illegal),
        "cost": sum_edits(lambda edit: edit.cost),
    }
    letters = F.transform(
        "edits", lambda edit: F.repeat(edit.letter, edit.times.cast("int"))
    )
    lines = F.transform(
        non_delete_edits("edits"), lambda edit: F.concat_ws(":", edit.role, edit.text)
    )
    segments = plan_repairs(turns, segment_bytes=segment_bytes).select(
        "conv_id",
        "segment",
        *(count.alias(name) for name, count in counts.items()),
        F.array_join(letters, "").alias("audit"),
        F.array_join(lines, "\n").cast("binary").alias("repaired"),
    )
    output_schema = segments.selectExpr(
        "* EXCEPT (segment, repaired)", "'' AS repaired_sha256"
    ).schema
    arrow_schema = to_arrow_schema(output_schema)
    count_cols = list(counts)

    def aggregate_conversations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        conversations = groupby(rows, lambda row: row["conv_id"])
        summaries = (
            {"conv_id": key, **_aggregate_segments(group, count_cols)}
            for key, group in conversations
        )
        while chunk := list(islice(summaries, 1_000)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    sorted_segments = segments.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    return sorted_segments.mapInArrow(aggregate_conversations, output_schema)


def _aggregate_segments(segments: Iterable[dict], count_cols: list[str]) -> dict:
    totals = Counter()
    audit = []
    checksum = hashlib.sha256()
    separator = b""
    for segment in segments:
        totals.update({name: segment[name] for name in count_cols})
        audit.append(segment["audit"])
        if segment["repaired"]:
            checksum.update(separator + segment["repaired"])
            separator = b"\n"
    return {**totals, "audit": "".join(audit), "repaired_sha256": checksum.hexdigest()}
