"""Persistent job logs for load counts, completed stages and model scores."""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession

from dayloom.filesystem import FileSystem


class Log:
    """An append-only log with one JSON file per entry, also readable with ``spark.read.json``."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._files = FileSystem(spark, path)

    def add(self, **entry: Any) -> None:
        line = json.dumps(
            {"logged_at": datetime.now(UTC).isoformat(), **entry}, default=str
        )
        name = f"{time.time_ns()}-{uuid.uuid4().hex}.json"
        self._files.create_text(self.path, name, line + "\n")

    def entries(self) -> list[dict[str, Any]]:
        """Return all entries, oldest first."""
        return list(self.newest_first())[::-1]

    def newest_first(self) -> Iterator[dict[str, Any]]:
        """Read entries lazily, newest first."""
        for name in reversed(self._files.names(self.path)):
            yield json.loads(self._files.read_text(f"{self.path}/{name}"))
