"""Convert raw documents to token ids: filter by language, deduplicate, decontaminate and tokenize.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory.
Each consumes the full output of the previous stage, and all but the last preserve the input
columns, whatever their names. Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.llm.corpus import configure_for_texts, read_table
from dayloom.llm.decontamination import drop_contaminated
from dayloom.llm.language_id import filter_identified_language, train_language_model
from dayloom.llm.line_dedup import drop_repeated_lines
from dayloom.llm.pieces import encode
from dayloom.llm.reports import default_piece_model
from dayloom.llm.simhash import drop_near_duplicates
from dayloom.session import build_session, materialize_step


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on rows with a ``lang`` and drop texts it cannot identify.

    Drops texts that are null or empty, contain no letters, are ambiguous, or score poorly even for
    the most likely language. Nulls in other columns are allowed, and duplicate rows are kept or
    dropped together.
    """
    configure_for_texts(spark)
    return filter_identified_language(docs, train_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and drop documents left empty.

    Recomputes ``n_chars``. Null and blank texts pass through unchanged, null ids sort last, and
    duplicate rows get the same result.
    """
    configure_for_texts(spark)
    cleaned = drop_repeated_lines(docs, max_edits=1)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row in each cluster of SimHashes linked by Hamming distance <= 3.

    Null ids sort last. Duplicate rows are reduced to one row, as are all texts without words.
    """
    configure_for_texts(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item.

    Null and empty texts are kept, ids are ignored, and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def encode_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids, verified by decoding. Null or empty text has no ids."""
    configure_for_texts(spark)
    return encode(docs, default_piece_model())


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", encode_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_step(stage, spark, docs, sf_dir)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
