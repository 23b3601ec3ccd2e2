import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from dayloom.jobs import sql_for
from dayloom.models import calories, categories, channels, mood, steps, topics
from tests.builders import (
    entry,
    with_sequential_ids,
    response,
    spend_line,
    workout_body,
)
from tests.support import expected_rows, land, collect_sorted_rows, sample_dir

NOTES_SCHEMA = "entry_id long, subject_id long, note_title string, note string"


def read_scores(lake, name):
    return lake.report(f"{name}_scores").read().first()


def test_mood_model_beats_mean_baseline(spark, lake):
    predictions = collect_sorted_rows(
        mood.mood_model(spark, sample_dir("sf0.01"), lake.root), "predicted_score"
    )
    report = read_scores(lake, mood.NAME)
    assert len(predictions) == report.held_out >= 300
    assert 1 <= predictions[0][0] and predictions[-1][0] <= 5
    assert report.rmse <= 0.9 * report.baseline_rmse


def test_held_out_scores_do_not_leak_into_predictions(spark, landing, tmp_path):
    def predict(held_out_score):
        entries = [
            entry(
                f"2024-06-{day:02}",
                "1:00 pm",
                f"{score}-x",
                "walk" if day % 2 else None,
            )
            for day, score in enumerate([4, 2] * 4 + [held_out_score] * 2, 1)
        ]
        data_dir = tmp_path / str(held_out_score)
        land(data_dir, "journal_entries", with_sequential_ids("entry_id", entries))
        for name in ("health_records", "metric_catalogue", "source_ranks"):
            land(data_dir, name, [])
        return [
            row[-1]
            for row in collect_sorted_rows(mood.mood_model(spark, str(data_dir)))
        ]

    assert predict(1) == pytest.approx(predict(5))


def test_calorie_model_beats_mean_baseline(spark, lake):
    data_dir = sample_dir("sf0.01")
    predictions = calories.workout_calorie_model(spark, data_dir, lake.root)
    report = read_scores(lake, calories.MODEL_NAME)
    assert report.held_out >= 50 and report.mae <= 0.6 * report.baseline_mae
    missing_count = expected_rows(sql_for("workout_clean"), data_dir)[
        "calories"
    ].null_count
    assert (
        predictions.filter("role = 'missing' AND predicted_calories > 0").count()
        == missing_count
    )


@pytest.mark.parametrize("known", [[], [300]])
def test_calories_are_imputed_with_little_or_no_training_data(spark, landing, known):
    responses = [
        response(n, workout_body(calories=value))
        for n, value in enumerate([None, *known])
    ]
    land(landing, "workout_responses", with_sequential_ids("response_id", responses))
    ((role, prediction),) = collect_sorted_rows(
        calories.workout_calorie_model(spark, str(landing)),
        "role",
        "predicted_calories",
    )
    assert (role, prediction) == ("missing", pytest.approx(sum(known)))


def test_category_model_meets_accuracy_threshold(spark):
    predictions = collect_sorted_rows(
        categories.spend_category_model(spark, sample_dir("sf0.01"))
    )
    assert len(predictions) >= 300
    assert (
        np.mean([label == prediction for *_, label, prediction in predictions]) >= 0.75
    )


def test_unseen_outlet_gets_category_from_training_set(spark, landing):
    unseen = spend_line(5, None, category_a="New", outlet="Elsewhere", description=None)
    land(
        landing,
        "spend_rows",
        with_sequential_ids("row_id", [*map(spend_line, range(1, 5)), unseen]),
    )
    assert collect_sorted_rows(
        categories.spend_category_model(spark, str(landing))
    ) == [(1, 5, "New", "Food")]


def test_steps_forecast_beats_last_day_baseline(spark, lake):
    steps.steps_forecast(spark, sample_dir("sf0.1"), lake.root)
    report = read_scores(lake, "steps_forecast")
    assert report.held_out >= 500 and report.mae <= 0.9 * report.baseline_mae


def test_forecast_requires_three_weeks_and_holds_out_last_week(spark):
    daily_steps = spark.range(41).selectExpr(
        "id div 21 AS subject_id",
        "date_add('2024-06-01', int(id % 21)) AS date",
        "IF(id % 21 < 14, 100, 99999) AS steps",
    )
    assert (
        collect_sorted_rows(
            steps.forecast_steps(daily_steps), "subject_id", "predicted_steps"
        )
        == [(0, 100.0)] * 7
    )


def test_recommendations_beat_popularity_baseline(spark, lake):
    recommendations = channels.channel_recommendations(
        spark, sample_dir("sf0.1"), lake.root
    )
    report = read_scores(lake, channels.NAME)
    assert report.hits > report.baseline_hits > 0
    channel_counts = recommendations.groupBy("subject_id").agg(
        F.count_distinct("channel_id").alias("channels")
    )
    assert set(collect_sorted_rows(channel_counts, "channels")) == {(10,)}


def test_recommends_only_channels_followed_by_others_in_training_set(spark, lake):
    follows = {1: "abcde", 2: "aefgz", 3: "a", 4: "hijklmnopqrstuv"}
    events = spark.createDataFrame(
        [
            (subject_id, channel, n)
            for subject_id, followed in follows.items()
            for n, channel in enumerate(followed)
        ],
        "subject_id long, channel_id string, n long",
    ).selectExpr(
        "*", "timestamp_seconds(n) AS published_at", "'Liked' AS activity_type"
    )
    recommendations = defaultdict(str)
    for subject_id, _, channel, hit in collect_sorted_rows(
        channels.recommend_channels(events, lake)
    ):
        recommendations[subject_id] += channel.upper() if hit else channel
    assert recommendations == {
        1: "Efghijklmn",
        2: "bcdhijklmn",
        3: "bcdefghijk",
        4: "abcdefg",
    }


def test_notes_with_same_theme_share_topic(spark, lake):
    # The notes are synthetic test data.
    themes = [
        "river hill",
        "desk inbox",
        "soup oven",
        "film sofa",
        "train ticket",
        "song choir",
    ]
    notes = [(n, 1, None, f"Today the {themes[n % 6]}.") for n in range(60)] + [
        (60, 1, "?", None)
    ]
    entries = spark.createDataFrame(notes, NOTES_SCHEMA)
    labelled = collect_sorted_rows(
        topics.assign_note_topics(entries, lake, topics=6), "entry_id", "topic_words"
    )
    assert labelled.pop() == (60, None)
    assert all(
        set(words.split(", ")) == set(themes[n % 6].split()) for n, words in labelled
    )


def test_frequent_themes_label_every_note(spark, lake):
    # The notes are synthetic test data.
    themes = ["river hill", "desk inbox", "soup oven", "film sofa"]
    notes = [(n, 1, None, themes[n % 4]) for n in range(80)]
    entries = spark.createDataFrame(notes, NOTES_SCHEMA)
    labelled = collect_sorted_rows(
        topics.assign_note_topics(entries, lake), "entry_id", "topic_words"
    )
    assert [set(words.split(", ")) for _, words in labelled] == [
        set(note[3].split()) for note in notes
    ]


def test_category_model_handles_high_cardinality_labels(spark, landing):
    lines = [
        spend_line(n, category_a=f"c{n % 200}", outlet=f"o{n % 200}")
        for n in range(2000)
    ]
    land(landing, "spend_rows", with_sequential_ids("row_id", lines))
    predictions = collect_sorted_rows(
        categories.spend_category_model(spark, str(landing))
    )
    assert [label == prediction for *_, label, prediction in predictions] == [
        True
    ] * 400


def test_category_ranked_second_on_every_feature_can_score_highest(spark, landing):
    cake_row = ("Treats", "Bakery", "cake")
    train_rows = (
        [("Food", "Bakery", "loaf")] * 6
        + [("Gifts", "Market", "cake")] * 6
        + [cake_row] * 4
    )
    lines = [
        spend_line(n, category_a=category, outlet=outlet, description=description)
        for n, (category, outlet, description) in enumerate(train_rows + [cake_row] * 4)
    ]
    land(landing, "spend_rows", with_sequential_ids("row_id", lines))
    predictions = categories.spend_category_model(spark, str(landing))
    assert collect_sorted_rows(predictions, "predicted_category") == [("Treats",)] * 4


def test_candidate_pruning_matches_exhaustive_scoring(spark):
    rng = random.Random(1)

    def sample_features():
        words = rng.sample(range(900), rng.randint(1, 6))
        return [f"amount{rng.randrange(4)}", *map(str, words)]

    train_rows = [
        (f"c{int(300 * rng.random() ** 2)}", sample_features()) for _ in range(900)
    ]
    cases = [sample_features() for _ in range(100)] + [
        ["amount9", "new"],
        ["amount1", "new"],
    ]
    label_counts = Counter(label for label, _ in train_rows)
    feature_totals = Counter(label for label, features in train_rows for _ in features)
    pair_counts = Counter(
        (label, feature) for label, features in train_rows for feature in features
    )
    vocab_size = len({feature for _, feature in pair_counts})

    def score(label, case):
        likelihoods = [
            (pair_counts[label, feature] + 0.05)
            / (feature_totals[label] + 0.05 * vocab_size)
            for feature in case
        ]
        return round(np.log([label_counts[label], *likelihoods]).sum(), 9), label

    model = categories.count_features(
        spark.createDataFrame(train_rows, ["category_a", "clues"])
    )
    candidates = collect_sorted_rows(
        categories.score_candidate_categories(
            model, spark.createDataFrame(zip(cases), ["clues"])
        )
    )
    assert len(candidates) < len(cases) * len(label_counts) / 10
    assert {tuple(case): label for case, _, label in candidates} == {
        tuple(case): max(score(label, case) for label in label_counts)[1]
        for case in cases
    }


def test_calorie_predictions_are_uncapped_and_robust_to_outliers(spark, landing):
    bodies = [
        workout_body(moving_time=6000 * n, calories=1000 * n) for n in range(1, 101)
    ]
    bodies[3] = workout_body(moving_time=1e40, calories=1e300)
    responses = [response(n, body) for n, body in enumerate(bodies)]
    land(landing, "workout_responses", with_sequential_ids("response_id", responses))
    result = calories.workout_calorie_model(spark, str(landing))
    labels, predictions = zip(
        *collect_sorted_rows(result, "calories", "predicted_calories")
    )
    assert predictions == pytest.approx(labels, rel=0.05)
