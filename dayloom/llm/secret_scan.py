"""Secret detection: high-recall regexes find candidates, and a random forest classifies them.

The forest is trained on labelled findings. Its features are a candidate's length, character class
transitions, dictionary word coverage, document path and surrounding words. Everything runs in the
JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayloom.filesystem import ManagedDirectory
from dayloom.llm.expressions import null_to_empty
from dayloom.operators.keyed import lookup
from dayloom.session import materialize, get_shared_folder

# Match a value assigned to a secret-like name, a password in a URL, or any long run of characters
# used in keys. The prefix before a value has unbounded length, so a lookbehind cannot match it.
# Instead it is captured as a group and excluded from the candidate. A quoted value extends to its
# closing quote on the same line.
_QUOTED_PATTERN = r"""(?<=")(?:[^"\\\n]++|\\.)++(?=")|(?<=')[^'\n]++(?=')"""
_ASSIGNMENT_PATTERN = (
    r"""(?<=[a-zA-Z])(?=["']?\h*+[=:])(?<=(?i:key|passw(?:or)?d|pwd|secret|token))"""
    rf"""(["']?\h*+(?>:=|=>|[=:])\h*+["']?)(?:{_QUOTED_PATTERN}|(?![=:])[^\s"',;]++)"""
)
# A long token in a username is a separate candidate; matching of the username resumes after it.
_URL_USER_PATTERN = r"""(?:(?![\w+/-]{16})[^\s/:"'])*+:"""
_URL_PASSWORD_PATTERN = rf"""((?<=://){_URL_USER_PATTERN}|\G(?<=\S){_URL_USER_PATTERN}(?=[^\s/:@]++@))[^\s/"']+(?=@)"""
_OPAQUE_TOKEN_PATTERN = (
    r"(?<![\w+/-])[\w+/-]{16,}+(?:\.[\w-]{8,}+)*+(?:={1,2}(?![\w\"']))?"
)
CANDIDATE_PATTERN = (
    f"{_ASSIGNMENT_PATTERN}|{_URL_PASSWORD_PATTERN}|{_OPAQUE_TOKEN_PATTERN}"
)

# Character classes, and key prefixes used by public services.
_CHAR_CLASSES = {
    "lower": "[a-z]",
    "upper": "[A-Z]",
    "digit": "[0-9]",
    "other": "[^a-zA-Z0-9]",
}
_KEY_PREFIX = "^(?:AIza|AKIA|ASIA|eyJ|gh[opsu]_|glpat-|sk[-_]|xox[abp]-)"
# Preceding keywords that make a secret more or less likely, and paths that suggest sample data.
_SECRET_WORDS = "auth|bearer|credential|key|passw|pwd|secret|token"
_HARMLESS_WORDS = "checksum|commit|digest|etag|example|hash|md5|sha[0-9]|uuid|version"
_SAMPLE_PATHS = "doc|example|fixture|mock|readme|sample|spec|test"

_CONTEXT_CHARS = 48
_SHORTEST_WORD, _LONGEST_WORD = 3, 8
_FINDING_COLUMNS = ("candidate", "before", "after", "path")


@dataclass(frozen=True)
class SecretFilter:
    """A trained random forest and the ``word`` table used to compute its coverage feature."""

    forest: PipelineModel | None
    dictionary: DataFrame


def find_candidates(docs: DataFrame, path_col: str = "path") -> DataFrame:
    """Return every match of :data:`CANDIDATE_PATTERN`, ready for labelling or classification.

    Each finding has ``doc_id``, ``path``, the 0-based character offset ``start``, ``candidate``,
    and the context ``before`` and ``after`` it. Alignment whitespace is collapsed to one space in
    ``before``, so the value's name stays within the context. Null and empty texts have no findings,
    a null path is treated as empty, and duplicate rows produce duplicate findings.
    """
    matches = F.regexp_extract_all("text", F.lit(CANDIDATE_PATTERN), 0)
    with_matches = docs.select(
        F.xxhash64("doc_id", "text").alias("route"),
        F.monotonically_increasing_id().alias("serial"),
        "doc_id",
        null_to_empty(path_col).alias("path"),
        "text",
        matches.alias("matches"),
    ).filter("size(matches) > 0")

    prefixes = F.zip_with(
        *(
            F.regexp_extract_all("text", F.lit(CANDIDATE_PATTERN), group)
            for group in (1, 2)
        ),
        lambda assignment, user: F.concat(assignment, user),
    )

    def build_finding(match: Column, index: Column) -> Column:
        gap = F.get("gaps", index)
        prefix = F.get("leads", index)
        collapsed_prefix = F.regexp_replace(prefix, r"\h+", " ")
        preceding = (
            F.get("gaps", index - 1),
            F.get("matches", index - 1),
            gap,
            collapsed_prefix,
        )
        following = (F.get("gaps", index + 1), F.get("leads", index + 1))
        return F.struct(
            index.alias("nth"),
            F.substr(match, F.length(prefix) + 1).alias("candidate"),
            (F.length(gap) + F.length(match)).alias("advance"),
            F.right(F.concat_ws("", *preceding), F.lit(_CONTEXT_CHARS)).alias("before"),
            F.left(F.concat_ws("", *following), F.lit(_CONTEXT_CHARS)).alias("after"),
        )

    # Generated row IDs can change when a task is retried, so they must not be the shuffle key.
    end_offset = F.sum("advance").over(
        Window.partitionBy("route", "serial").orderBy("nth")
    )
    return (
        with_matches.withColumns(
            {"gaps": F.split("text", CANDIDATE_PATTERN), "leads": prefixes}
        )
        .select(
            "route",
            "serial",
            "doc_id",
            "path",
            F.inline(F.transform("matches", build_finding)),
        )
        .repartition("route")
        .select(
            "doc_id",
            (end_offset - F.length("candidate")).alias("start"),
            *_FINDING_COLUMNS,
        )
    )


def build_word_dictionary(docs: DataFrame, min_frequency: float = 1e-5) -> DataFrame:
    """Build a dictionary of short words with a relative frequency of at least ``min_frequency``.

    Frequency is relative to all short words, so the result has at most ``1 / min_frequency`` rows.
    """
    word_pattern = (
        rf"(?<![a-zA-Z])[a-zA-Z]{{{_SHORTEST_WORD},{_LONGEST_WORD}}}+(?![\w])"
    )
    words = docs.select(
        F.explode(F.regexp_extract_all("text", F.lit(word_pattern), 0)).alias("word")
    )
    counts = materialize(words.groupBy(F.lower("word").alias("word")).count())
    total = counts.agg(F.sum("count")).first()[0] or 0
    return materialize(
        counts.filter(F.col("count") >= max(total * min_frequency, 2)).select("word")
    )


def train_secret_filter(
    labelled: DataFrame,
    dictionary: DataFrame,
    max_rows: int = 20_000,
    num_trees: int = 40,
) -> SecretFilter:
    """Fit the random forest on findings labelled with an ``is_secret`` column.

    Uses a hash sample of at most ``max_rows`` distinct findings, excluding those without a label or
    candidate. Unless both classes are present, no forest is trained and every candidate is treated
    as a secret.
    """
    valid_df = labelled.filter("is_secret IS NOT NULL AND candidate <> ''").select(
        *(null_to_empty(name).alias(name) for name in _FINDING_COLUMNS),
        F.col("is_secret").cast("double").alias("label"),
    )
    sample = materialize(
        valid_df.distinct().orderBy(F.xxhash64(*valid_df.columns)).limit(max_rows)
    )
    if sample.select("label").distinct().count() < 2:
        return SecretFilter(None, dictionary)
    # Sort the sample so that training is deterministic on any cluster.
    training_df = (
        with_features(sample, dictionary)
        .repartition(1)
        .sortWithinPartitions(sample.columns)
    )
    stages = [
        HashingTF(
            inputCol="path_words", outputCol="path_counts", numFeatures=16, binary=True
        ),
        HashingTF(
            inputCol="near_words", outputCol="near_counts", numFeatures=64, binary=True
        ),
        VectorAssembler(
            inputCols=[*_feature_columns(), "path_counts", "near_counts"],
            outputCol="features",
        ),
        RandomForestClassifier(
            numTrees=num_trees, maxDepth=10, featureSubsetStrategy="onethird", seed=1
        ),
    ]
    *encoders, forest = Pipeline(stages=stages).fit(materialize(training_df)).stages
    stages = [*encoders, _strip_training_summary(forest, labelled.sparkSession)]
    return SecretFilter(PipelineModel(stages), dictionary)


def scan_secrets(
    docs: DataFrame, model: SecretFilter, path_col: str = "path", threshold: float = 0.5
) -> DataFrame:
    """Return the findings of :func:`find_candidates` with ``score`` and ``is_secret`` columns.

    The score is the predicted probability of a secret, and ``threshold`` is inclusive. Texts and
    candidates are never truncated, and empty input produces no findings.
    """
    findings = materialize(find_candidates(docs, path_col))
    predictions, score = findings, F.lit(1.0)
    if model.forest is not None:
        predictions = model.forest.transform(with_features(findings, model.dictionary))
        score = vector_to_array(F.col("probability"))[1]
    is_secret = (score >= threshold).alias("is_secret")
    return predictions.select(*findings.columns, score.alias("score"), is_secret)


def with_features(findings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the classifier's feature columns to each finding."""

    def tokenize(col_name: str) -> Column:
        return F.regexp_extract_all(F.lower(col_name), F.lit("[a-z]+"), 0)

    preceding = F.slice(F.reverse(tokenize("before")), 1, 3)
    following = F.transform(F.slice(tokenize("after"), 1, 2), F.upper)
    keyed = findings.withColumn("key", F.xxhash64("candidate"))
    return lookup(
        keyed, _compute_dictionary_coverage(keyed, dictionary), ["key"]
    ).withColumns(
        {
            **_feature_columns(),
            "path_words": tokenize("path"),
            "near_words": F.concat(preceding, following),
        }
    )


def _strip_training_summary(
    forest: RandomForestClassificationModel, spark: SparkSession
) -> RandomForestClassificationModel:
    """Drop the training summary, whose session reference can break task serialization."""
    model_dir = ManagedDirectory(spark, get_shared_folder(spark), "forest")
    forest.save(model_dir.path)
    model_dir.remove_at_exit()
    return RandomForestClassificationModel.load(model_dir.path)


def _feature_columns() -> dict[str, Column]:
    length = F.length("candidate")

    def match_rate(pattern: str) -> Column:
        return F.regexp_count("candidate", F.lit(pattern)) / length

    transitions = {
        f"{name}_to_{next_name}": match_rate(f"{char_class}(?={next_char_class})")
        for name, char_class in _CHAR_CLASSES.items()
        for next_name, next_char_class in _CHAR_CLASSES.items()
    }
    before = F.lower("before")
    return {
        "length": length,
        **transitions,
        "stutter": match_rate(r"(.)(?=\1)"),
        "vowels": match_rate("[aeiouAEIOU]"),
        "hex_digits": match_rate("[0-9a-fA-F]"),
        "coverage": F.coalesce("covered", F.lit(0)) / length,
        "key_prefix": F.col("candidate").rlike(_KEY_PREFIX),
        "assigned": before.rlike(r"""(?:[=:]|=>)\s*["']?$"""),
        "secret_word": before.rlike(rf"(?:{_SECRET_WORDS})\w*\W+$"),
        "harmless_word": before.rlike(rf"(?:{_HARMLESS_WORDS})\w*\W+(?:\w+\W+)?$"),
        "sample_path": F.lower("path").rlike(_SAMPLE_PATHS),
    }


def _compute_dictionary_coverage(
    findings: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Count the characters covered by a dictionary word in each distinct candidate."""
    lookahead_pattern = F.lit(f"(?=([a-z]{{0,{_LONGEST_WORD}}}))")
    letter_windows = F.posexplode(
        F.regexp_extract_all(F.lower("candidate"), lookahead_pattern, 1)
    )
    substrings = (
        findings.select("key", "candidate")
        .distinct()
        .select("key", letter_windows.alias("at", "letters"))
        .filter(F.length("letters") >= _SHORTEST_WORD)
        .withColumn(
            "size", F.explode(F.sequence(F.lit(_SHORTEST_WORD), F.length("letters")))
        )
        .withColumn("word", F.left("letters", "size"))
    )
    position = F.explode(F.sequence("at", F.col("at") + F.col("size") - 1)).alias(
        "position"
    )
    covered = lookup(substrings, dictionary, ["word"], "left_semi").select(
        "key", position
    )
    return covered.groupBy("key").agg(F.count_distinct("position").alias("covered"))
