"""Gaps-and-islands labelling, and range joins implemented as equi-joins on time buckets."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_FINEST_LEVEL = 12
_MAX_DURATION_SECONDS = float(2**50)


def label_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    continues_run: Callable[[Callable[[str], Column]], Column],
) -> DataFrame:
    """Add ``run``, a 1-based ID for each run of consecutive rows within a group.

    ``continues_run(previous)`` returns whether a row extends the previous row's run, where
    ``previous(name)`` is the lagged column. Each group is processed by a single task, so
    ``order_by`` should have naturally bounded cardinality, such as distinct dates.
    """
    window = Window.partitionBy(*keys).orderBy(order_by)
    is_run_start = F.when(
        continues_run(lambda name: F.lag(name).over(window)), 0
    ).otherwise(1)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn("run", is_run_start).withColumn(
        "run", F.sum("run").over(running_window)
    )


def _level(duration_col: str) -> Column:
    """Return the smallest n such that the duration, rounded up, is less than 2^n seconds."""
    return F.length(
        F.bin(F.ceil(F.least(F.col(duration_col), F.lit(_MAX_DURATION_SECONDS))))
    )


def range_join_points(
    intervals: DataFrame, points: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each interval to the points that share its keys and fall within it.

    Intervals are half-open, with a ``start`` in epoch seconds and a positive duration ``seconds``.
    Points have a timestamp ``at`` in epoch seconds. Each interval uses buckets wider than its
    duration, so it spans at most two, and an outlier lasting years explodes into no more rows than
    a short interval. Bucket widths grow by a factor of 16, so each key needs only a few levels.
    """
    level = F.greatest(F.ceil(_level("seconds") / 4) * 4, F.lit(_FINEST_LEVEL)).cast(
        "int"
    )
    with_level = intervals.withColumn("_level", level)
    end_sql = f"start + cast(least(seconds, {_MAX_DURATION_SECONDS}) AS bigint)"
    buckets_sql = f"sequence(shiftright(start, _level), shiftright({end_sql}, _level))"
    levels = with_level.select(*keys, "_level").distinct()
    bucketed_points = points.join(levels, list(keys)).withColumn(
        "_slot", F.expr("shiftright(at, _level)")
    )
    return (
        with_level.withColumn("_slot", F.explode(F.expr(buckets_sql)))
        .join(bucketed_points, [*keys, "_level", "_slot"])
        .filter("at >= start AND at - start < seconds")
        .drop("_level", "_slot")
    )


def find_overlapping_pairs(
    intervals: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Find pairs of intervals with the same keys that overlap by at least half of the longer one.

    Intervals are defined as in :func:`range_join_points`. Returns the keys, both rows as the
    structs ``longer`` and ``shorter``, and their ``overlap`` in seconds. In such a pair, durations
    differ by at most a factor of two and start times by at most half the longer duration, so the
    self-join only compares intervals in the same or adjacent duration levels and time buckets.
    """
    packed = intervals.select(
        *keys, F.struct("*").alias("row"), _level("seconds").alias("_level")
    )
    bucket = "shiftright(row.start, _level - 1)"
    longer = packed.selectExpr(*keys, "_level", f"{bucket} AS _slot", "row AS longer")
    shorter = packed.withColumn(
        "_level", F.expr("explode(array(_level, _level + 1))")
    ).selectExpr(
        *keys,
        "_level",
        f"explode(sequence({bucket} - 1, {bucket} + 1)) AS _slot",
        "row AS shorter",
    )
    overlap = F.expr(
        "least(longer.start + longer.seconds, shorter.start + shorter.seconds)"
        " - greatest(longer.start, shorter.start)"
    )
    return (
        longer.join(shorter, [*keys, "_level", "_slot"])
        .filter(
            f"(shorter.seconds, shorter.{id_col}) < (longer.seconds, longer.{id_col})"
        )
        .select(*keys, "longer", "shorter", overlap.alias("overlap"))
        .filter("2 * overlap >= longer.seconds")
    )
