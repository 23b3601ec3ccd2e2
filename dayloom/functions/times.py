"""Date and timestamp parsing for all sources. Invalid input returns null and never raises.

These expressions assume a UTC session time zone, which :func:`dayloom.session.configure` sets.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from dayloom.functions.text import strip

HOME_ZONE = "Europe/London"

MINUTE = 60
HOUR = 3600
DAY = 86400

# These only check the format; the subsequent cast or parse rejects invalid values more cheaply.
_DATE = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_TIME = r"\d\d:\d\d:\d\d"
_OFFSET_HOURS = r"[+-][01]\d"

# Offsets for the time zone names in the exports. Spark would interpret BST as a Pacific zone.
ZONE_OFFSETS = {"Z": 0, "GMT": 0, "UTC": 0, "BST": HOUR}
_ZONE = rf" ?({'|'.join(ZONE_OFFSETS)}|{_OFFSET_HOURS}:?[0-5]\d)\z"

# Supported timestamp formats without the zone, as (regex, Spark pattern) pairs numbered from 1.
TIMESTAMP_FORMATS = (
    (rf"{_DATE}T{_TIME}", "yyyy-MM-dd'T'HH:mm:ss"),
    (rf"{_DATE} \d\d?:\d\d(?i:[AP]M)", "yyyy-MM-dd h:mma"),
    (
        r"[A-Za-z]{3} \d\d?, (?!0000)\d{4}, \d\d?:\d\d:\d\d (?i:[AP]M)",
        "MMM d, yyyy, h:mm:ss a",
    ),
    (rf"{_DATE} {_TIME}", "yyyy-MM-dd HH:mm:ss"),
    (rf"{_DATE}T{_TIME}\.\d{{1,6}}", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"),
)


def _fits(text: Column, shape: str) -> Column:
    return text.rlike(rf"^{shape}\z")


def _offset_seconds(hhmm: Column) -> Column:
    digits = hhmm.try_cast("int")
    minutes = digits % 100
    return (digits - minutes) * (HOUR // 100) + minutes * MINUTE


def _with_zone_apart(
    text: Column | str, parse: Callable[[Column, Column], Column]
) -> Column:
    """Split a timestamp string into local time and zone, then apply ``parse(local, zone)``.

    The parts are bound to a lambda variable over a single-element array, because Spark would
    otherwise recompute them in every branch that uses them.
    """

    def split_zone(value: Column) -> Column:
        return F.array(
            F.regexp_replace(value, _ZONE, ""), F.regexp_extract(value, _ZONE, 1)
        )

    normalized = F.array(F.trim(F.regexp_replace(text, r"(?U)\s+", " ")))
    return F.transform(
        F.transform(normalized, split_zone), lambda parts: parse(parts[0], parts[1])
    )[0]


def parse_timestamp(text: Column | str) -> Column:
    """Parse a timestamp in any of :data:`TIMESTAMP_FORMATS`, truncated to whole seconds.

    The string may end in a zone name from :data:`ZONE_OFFSETS` or an offset; the default is UTC.
    """
    offset_map = F.create_map(
        *(F.lit(part) for entry in ZONE_OFFSETS.items() for part in entry)
    )

    def parse_to_utc(local: Column, zone: Column) -> Column:
        local_ts = F.coalesce(
            *(
                F.when(_fits(local, regex), F.try_to_timestamp(local, F.lit(pattern)))
                for regex, pattern in TIMESTAMP_FORMATS
            )
        )
        numeric_offset = _offset_seconds(F.translate(zone, ":", ""))
        offset = F.coalesce(
            F.try_element_at(offset_map, zone), numeric_offset, F.lit(0)
        )
        return F.timestamp_seconds(F.unix_seconds(local_ts) - offset)

    # Most services send ISO 8601 UTC, which needs no cleanup and is far faster to cast than parse.
    raw = F.col(text) if isinstance(text, str) else text
    fast_path = F.when(_fits(raw, f"{_DATE}T{_TIME}Z"), raw.try_cast("timestamp"))
    return fast_path.otherwise(_with_zone_apart(text, parse_to_utc))


def detect_timestamp_format(text: Column | str) -> Column:
    """Return the 1-based index of the matching timestamp format, even if the date is invalid."""

    def match_format(local: Column, zone: Column) -> Column:
        return F.coalesce(
            *(
                F.when(_fits(local, regex), index)
                for index, (regex, _) in enumerate(TIMESTAMP_FORMATS, 1)
            )
        )

    return _with_zone_apart(text, match_format)


def parse_wall_clock(text: Column) -> Column:
    """Parse a sensor timestamp like ``2024-06-01 10:05:00 +0530`` as UTC, ignoring its offset."""
    regex = rf"{_DATE} {_TIME} {_OFFSET_HOURS}[0-5]\d"
    return F.when(_fits(text, regex), F.substring(text, 1, 19).try_cast("timestamp"))


def parse_offset_timestamp(text: Column) -> Column:
    """Parse a sensor timestamp like ``2024-06-01 10:05:00 +0530``, applying its offset."""
    offset = _offset_seconds(F.substring(text, 21, 5))
    return F.timestamp_seconds(F.unix_seconds(parse_wall_clock(text)) - offset)


def parse_twelve_hour_timestamp(
    date_text: Column, time_text: Column, zone: str = HOME_ZONE
) -> Column:
    """Convert a local date and a time like ``3:04 pm`` to UTC, tolerating a garbled space.

    A time in the spring DST gap is treated as standard time, and an ambiguous time in the autumn
    overlap resolves to its first occurrence.
    """
    text = F.concat(
        date_text, F.lit(" "), F.regexp_replace(F.upper(time_text), "[^A-Z0-9:-]", "")
    )
    regex, pattern = TIMESTAMP_FORMATS[1]
    local_ts = F.when(_fits(text, regex), F.try_to_timestamp(text, F.lit(pattern)))
    return F.to_utc_timestamp(local_ts, zone)


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format."""
    return F.when(_fits(text, _DATE), text.try_cast("date"))


def parse_calendar_date(text: Column | str) -> Column:
    """Parse a date with optional padding and trailing time, without time zone conversion."""
    trimmed = strip(text)
    parsed_date = F.to_date(trimmed.try_cast("timestamp_ntz"))
    return F.when(_fits(trimmed, f"{_DATE}(?:[ T]{_TIME})?"), parsed_date)


def local_date(timestamp: Column | str, zone: str = HOME_ZONE) -> Column:
    """Return the calendar date of a timestamp in ``zone``."""
    return F.to_date(F.from_utc_timestamp(timestamp, zone))


def format_month(date_or_timestamp: Column | str) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return F.date_format(date_or_timestamp, "yyyy-MM")


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO 8601, like ``2024-03-29T15:04:46Z``."""
    return F.date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss'Z'")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in whole seconds; negative if ``end`` is earlier."""
    return F.call_function(
        "div", F.unix_micros(end) - F.unix_micros(start), F.lit(1_000_000)
    )
