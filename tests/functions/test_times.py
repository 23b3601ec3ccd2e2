from datetime import date

from pyspark.sql import functions as F

from dayloom.functions import times
from tests.support import at, evaluate

VALID_TIMESTAMPS = {
    "2024-06-01T15:04:46Z": (1, "2024-06-01 15:04:46"),
    "2024-06-01T15:04:46 +01:00": (1, "2024-06-01 14:04:46"),
    "2024-06-01 3:04pm BST": (2, "2024-06-01 14:04:00"),
    "JAN 5, 2024,\xa0 12:00:01\u202fAM GMT": (3, "2024-01-05 00:00:01"),
    " 2024-06-01 22:00:00-0330\n": (4, "2024-06-02 01:30:00"),
    "2024-06-01 00:10:00 -0030": (4, "2024-06-01 00:40:00"),
    "2024-06-02 12:00:00": (4, "2024-06-02 12:00:00"),
    "2024-06-01T15:04:46.987654Z": (5, "2024-06-01 15:04:46"),
    "1969-12-31T23:59:59.9UTC": (5, "1969-12-31 23:59:59"),
}
INVALID_TIMESTAMPS = [
    "yesterday",
    "",
    None,
    "2024-02-30T10:00:00Z",
    "2024-06-01 24:00:00",
    "2024-06-01 13:04PM",
    "Jun 1, 2024, 3:04:46 PM CET",
    "2024-06-01T15:04:46.1234567",
    "2024-06-01 10:00:00 +0175",
    "0000-01-01 00:00:00",
]


def test_parses_all_supported_formats_and_time_zones(spark):
    formats, timestamps = zip(*VALID_TIMESTAMPS.values())
    assert evaluate(spark, times.parse_timestamp, VALID_TIMESTAMPS) == list(
        map(at, timestamps)
    )
    assert evaluate(spark, times.detect_timestamp_format, VALID_TIMESTAMPS) == list(
        formats
    )


def test_invalid_timestamps_parse_to_null(spark):
    assert set(evaluate(spark, times.parse_timestamp, INVALID_TIMESTAMPS)) == {None}


def test_wall_clock_keeps_local_date_and_offset_timestamp_converts_to_utc(spark):
    texts = [
        "2024-06-02 00:30:00 +0530",
        "2024-06-02 00:30:00",
        "2024-02-30 00:30:00 +0000",
    ]
    assert evaluate(spark, times.parse_wall_clock, texts) == [
        at("2024-06-02 00:30"),
        None,
        None,
    ]
    assert evaluate(spark, times.parse_offset_timestamp, texts) == [
        at("2024-06-01 19:00"),
        None,
        None,
    ]


def test_london_time_parsing_handles_mojibake_and_dst_transitions(spark):
    # The mis-encoded space is synthetic test data.
    cases = {
        "2024-06-01/3:04\xe2\u20ac\xafp.m.": at("2024-06-01 14:04"),
        "2024-01-01/12:00am": at("2024-01-01 00:00"),
        "2024-03-31/1:30 am": at("2024-03-31 01:30"),
        "2024-10-27/1:30 am": at("2024-10-27 00:30"),
        "2024-06-01/15:04": None,
        "2024-06-01/0:30 am": None,
        "1/6/24/3:04 pm": None,
    }

    def parse_date_and_time(text):
        return times.parse_twelve_hour_timestamp(
            *(F.substring_index(text, "/", count) for count in (1, -1))
        )

    assert evaluate(spark, parse_date_and_time, cases) == list(cases.values())


def test_parse_calendar_date_accepts_optional_time(spark):
    texts = [
        " 2024-06-01 ",
        "2024-06-01T23:30:00",
        "2024-06-01 25:00:00",
        "2024-6-1",
        "2024-02-30",
    ]
    assert (
        evaluate(spark, times.parse_calendar_date, texts)
        == [date(2024, 6, 1)] * 2 + [None] * 3
    )


def test_utc_fast_path_skips_normalization_and_is_equally_strict(spark, monkeypatch):
    days = [
        "2024-02-29",
        "2023-02-29",
        "2024-13-01",
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
    ]
    times_of_day = ["23:59:59", "24:00:00", "10:60:00", "23:59:60"]
    texts = [f"{day}T{time_of_day}Z" for day in days for time_of_day in times_of_day]
    slow_path_results = evaluate(
        spark, times.parse_timestamp, [f" {text}" for text in texts]
    )
    monkeypatch.setattr(times, "_with_zone_apart", lambda text, parse: None)
    assert evaluate(spark, times.parse_timestamp, texts) == slow_path_results
    assert sum(timestamp is not None for timestamp in slow_path_results) == 3
