"""Build a fuzzed landing zone by replacing free-form values with synthetic adversarial ones."""

from __future__ import annotations

import json
import random
from pathlib import Path
from typing import Any

from dayloom.sources.landing import SCHEMAS
from tests.support import LOOKUPS, land, sample_rows

TEXTS = [
    "",
    " ",
    "\x00\x01",
    "NaN",
    "1e999",
    "-1e300",
    "9" * 40,
    "-",
    " | | ",
    "'\"`\\,\r\n$1%s",
    "\U0001f642" * 300,
    "1000-01-01",
    "1500-01-01 00:00:00 +1900",
    "2100-12-31 23:59:59 -1200",
    "2024-13-45 99:99:99 +9999",
]
NUMBERS = {
    "amount": [None, float("inf"), float("nan"), -1e300, 1e-300, -0.0],
    "transaction_id": [None, 0, -(2**63), 2**63 - 1],
}
JSON_VALUES = [
    *TEXTS,
    "~" * 400 + "??",
    None,
    True,
    -1,
    1e308,
    10**30,
    [{}],
    {},
    {"": {"A `b": 1}},
]
JSON_KEYS = ["", "part", "fields", "subject_id", "A,b;{c}=\n"]

_PRESERVED_COLUMNS = ("feed", "file_name")
_CORRUPTION_RATE = 0.08


def land_fuzzed_zone(folder: Path) -> None:
    rng = random.Random(11)

    def fuzz_json(value: Any) -> Any:
        if rng.random() < _CORRUPTION_RATE / 2:
            return rng.choice(JSON_VALUES)
        if isinstance(value, dict):
            extra_fields = (
                {rng.choice(JSON_KEYS): 1} if rng.random() < _CORRUPTION_RATE else {}
            )
            return {
                key: fuzz_json(child) for key, child in value.items()
            } | extra_fields
        return (
            [fuzz_json(child) for child in value] if isinstance(value, list) else value
        )

    def fuzz_value(column: str, value: Any) -> Any:
        if column == "body" and value:
            try:
                return json.dumps(fuzz_json(json.loads(value)))
            except ValueError:
                return value
        if column in ("xml_text", "html_text", "file_bytes"):
            offset = rng.randrange(len(value))
            return (
                value[:offset] + value[offset + 40 :] if rng.random() < 0.4 else value
            )
        if column in _PRESERVED_COLUMNS or rng.random() > _CORRUPTION_RATE:
            return value
        return rng.choice(
            TEXTS if isinstance(value, str) else NUMBERS.get(column, [value])
        )

    for table_name in SCHEMAS:
        rows = sample_rows("sf0.001", table_name)
        if table_name not in LOOKUPS:
            rows = [
                {column: fuzz_value(column, row[column]) for column in row}
                for row in rows
            ]
            rows = [
                row | {"subject_id": (row["subject_id"] - 2) * 10**15} for row in rows
            ]
        land(folder, table_name, rows)
