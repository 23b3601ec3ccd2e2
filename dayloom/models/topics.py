"""Topic clustering for free-text journal notes."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, CountVectorizer, Normalizer, StopWordsRemover
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayloom.models import training
from dayloom.operators.keyed import lookup
from dayloom.plans.journal.entries import ENTRY_KEY, landed_entries
from dayloom.session import materialize
from dayloom.sinks.lake import Lake
from dayloom.sources.landing import Landing

MODEL_NAME = "journal_note_topics"

NUM_TOPICS = 10
NUM_LABEL_WORDS = 4

_NUM_HASH_FEATURES = 2**16


def _tokenize_notes(entries: DataFrame) -> DataFrame:
    text = F.lower(F.concat_ws(" ", "note_title", "note"))
    notes = entries.dropna(how="all", subset=["note_title", "note"]).select(
        *ENTRY_KEY,
        F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}]{3,}"), 0).alias("written"),
    )
    remover = StopWordsRemover(inputCol="written", outputCol="words", locale="en_GB")
    hashed_tokens = F.transform(
        "words", lambda word: training.hash_token(word, _NUM_HASH_FEATURES)
    )
    return remover.transform(notes).drop("written").withColumn("slots", hashed_tokens)


def _top_words_per_topic(notes: DataFrame) -> DataFrame:
    """Return the words with the highest TF-IDF weight for each ``topic``."""
    words = notes.select("topic", F.explode(F.array_distinct("words")).alias("word"))
    # Window partitions stay small because a word has at most one row per topic.
    idf = F.log(notes.count() / F.sum("count").over(Window.partitionBy("word")))
    weighted = (
        words.groupBy("topic", "word")
        .count()
        .withColumn("weight", F.col("count") * idf)
    )
    rank_window = Window.partitionBy("topic").orderBy(F.desc("weight"), "word")
    return (
        weighted.filter("weight > 0")
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= NUM_LABEL_WORDS)
        .groupBy("topic")
        .agg(
            F.expr(
                "array_join(sort_array(collect_list((rank, word))).word, ', ') AS topic_words"
            )
        )
    )


def assign_note_topics(
    entries: DataFrame, lake: Lake, topics: int = NUM_TOPICS
) -> DataFrame:
    """Assign a ``topic`` and its descriptive ``topic_words`` to each entry that has a note.

    Notes are short and usually cover one topic, so each is assigned to a single cluster by k-means
    on normalised TF-IDF vectors. Feature hashing avoids dropping words to a vocabulary limit.
    Notes with no tokens get a null topic.
    """
    notes = materialize(_tokenize_notes(entries))
    train_df = notes.filter("size(words) > 0")
    if train_df.isEmpty():
        return notes.selectExpr(
            *ENTRY_KEY, "int(NULL) AS topic", "string(NULL) AS topic_words"
        )

    stages = [
        CountVectorizer(
            inputCol="slots",
            outputCol="counts",
            vocabSize=_NUM_HASH_FEATURES,
            binary=True,
        ),
        IDF(inputCol="counts", outputCol="weights"),
        Normalizer(inputCol="weights", outputCol="features"),
        KMeans(k=topics, initSteps=4, seed=training.SEED, solver="row"),
    ]
    model = training.fit_and_save(lake, MODEL_NAME, stages, train_df)
    topic = F.when(F.size("words") > 0, F.col("prediction")).alias("topic")
    clustered_notes = materialize(
        model.transform(notes).select(*ENTRY_KEY, topic, "words")
    )
    labels = _top_words_per_topic(clustered_notes.filter("topic IS NOT NULL"))
    labelled = lookup(clustered_notes, labels, ["topic"]).select(
        *ENTRY_KEY, "topic", "topic_words"
    )
    metrics = ["count(*) AS entries", "count(DISTINCT subject_id) AS subjects"]
    return training.publish(
        lake, MODEL_NAME, labelled, metrics, by=["topic", "topic_words"]
    )


def journal_note_topics(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Cluster journal notes into topics and label each entry with its main topic."""
    return assign_note_topics(
        landed_entries(Landing(spark, data_dir)), Lake(spark, lake_dir)
    )
