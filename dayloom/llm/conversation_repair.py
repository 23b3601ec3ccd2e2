"""Repair conversations into well-formed dialogues using minimum-cost edits.

A well-formed dialogue is an optional system turn followed by user/assistant pairs. Faults are
detected in the JVM, and only one compact symbol per turn is sent to the block tables in Python.

Long conversations are split into segments. Each segment is summarised by how it transforms every
cost vector, the summaries are chained, and each segment's edits are then traced in a separate task.
The result is identical to repairing the unsplit conversation.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dayloom.llm.expressions import SPACE_PATTERN, WORD_PATTERN
from dayloom.llm.repair_tables import (
    ROLE_INITIALS,
    START,
    TRUNCATED,
    UNUSABLE,
    BlockTables,
    EditCosts,
)
from dayloom.operators.keyed import lookup
from dayloom.operators.ordered import sum_before
from dayloom.session import materialize

FAULTS = ("blank", "duplicate", "truncated")

# Allowed role transitions, as pairs of role initials.
_VALID_TRANSITIONS = ("su", "ua", "au")

_SEGMENT_KEYS = ["conversation", "segment"]
_TURN_COLUMNS = ["turn", "role", "text"]
# Estimated size of a turn within a segment, including per-row overhead.
_TURN_BYTES_SQL = "octet_length(role) + octet_length(text) + 256L"

_EDIT_TYPE = pa.struct(
    {
        "letter": pa.string(),
        "source": pa.int32(),
        "role": pa.string(),
        "cost": pa.int64(),
    }
)
_CONTEXT_TYPE = pa.struct({"vector": pa.int32(), "state": pa.int32()})


def plan_repairs(
    turns: DataFrame, costs: EditCosts = EditCosts(), segment_bytes: int = 2**22
) -> DataFrame:
    """Plan the ``edits`` for ``(conv_id, turn, role, text)`` rows, per ``conv_id`` and ``segment``.

    An edit is ``K``eep, ``R``erole, ``D``elete or ``I``nsert. It holds the resulting ``turn``,
    ``role`` and ``text``, its ``cost``, and diagnostics for the source row: the first matching
    ``fault`` in :data:`FAULTS`, the preceding ``gap`` in turn numbers, and whether the role
    transition was ``illegal``. Blank and duplicate rows are always deleted; extra copies of a row
    share one edit, with their count in ``times``. Cost ties are broken by the lexicographic order
    of the edit letters. Roles are identified by their first character.

    Rows are ordered by turn (nulls first), then role and text. A null role or text becomes a single
    space, and rows with a null ``conv_id`` form one conversation. Other columns are ignored, texts
    are never truncated, and empty input returns no rows. ``segment_bytes`` limits how much of one
    conversation a task holds and does not affect the edits.
    """
    tables = BlockTables(costs)
    normalized = turns.select(
        # Wrap the id in a struct to make the join key null-safe.
        F.struct("conv_id").alias("conversation"),
        F.col("turn").cast("long").alias("turn"),
        *(F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")),
    )
    sizes = normalized.groupBy("conversation").agg(
        F.expr(f"sum({_TURN_BYTES_SQL}) AS bytes")
    )
    long_convs = materialize(sizes.filter(F.col("bytes") > segment_bytes))

    has_long_convs = not long_convs.isEmpty()
    short_conv_turns = (
        lookup(normalized, long_convs, ["conversation"], "left_anti")
        if has_long_convs
        else normalized
    )
    unsegmented = short_conv_turns.selectExpr(
        "*", "0L AS segment", "1L AS copies", "false AS seen"
    )
    segments = _collect_segment_turns(
        unsegmented.repartition("conversation")
    ).withColumns(
        {
            "vector": F.lit(None).cast("int"),
            "state": F.lit(START),
            "previous": F.lit(None).cast("struct<turn: long, role: string>"),
        }
    )
    if has_long_convs:
        segmented = _assign_segments(
            lookup(normalized, long_convs, ["conversation"], "left_semi"), segment_bytes
        )
        long_conv_segments = materialize(
            _collect_segment_turns(segmented.repartition(*_SEGMENT_KEYS))
        )
        segments = segments.unionByName(
            long_conv_segments.join(
                _compute_segment_contexts(long_conv_segments, tables), _SEGMENT_KEYS
            )
        )
    return _trace_edits(segments, tables)


def apply_repairs(repairs: DataFrame) -> DataFrame:
    """Apply :func:`plan_repairs` edits, returning ``(conv_id, turn, role, text)`` with 0-based turns."""
    retained = repairs.select(
        F.struct("conv_id").alias("conversation"),
        "segment",
        non_delete_edits("edits").alias("kept"),
    )
    with_offsets = sum_before(retained, ["conversation"], ["segment"], F.size("kept"))
    return with_offsets.select(
        "conversation.conv_id", "sum_before", F.posexplode("kept")
    ).selectExpr("conv_id", "sum_before + pos AS turn", "col.role", "col.text")


def non_delete_edits(edits_col: str) -> Column:
    """Filter deletions out of an array column of edits."""
    return F.filter(edits_col, lambda edit: edit.letter != "D")


def _assign_segments(turns: DataFrame, segment_bytes: int) -> DataFrame:
    """Deduplicate turns, count their ``copies`` and assign each to a ``segment``.

    ``seen`` flags turns whose role and text also occur in an earlier segment.
    """
    deduplicated = turns.groupBy("conversation", *_TURN_COLUMNS).agg(
        F.count("*").alias("copies")
    )
    segmented = materialize(
        sum_before(
            deduplicated, ["conversation"], _TURN_COLUMNS, F.expr(_TURN_BYTES_SQL)
        ).selectExpr(
            *deduplicated.columns,
            f"sum_before div {segment_bytes} AS segment",
            "unhex(sha2(text, 256)) AS digest",
        )
    )
    message_keys = ["conversation", "role", "digest"]
    segment_bounds = F.min("segment").alias("first"), F.max("segment").alias("last")
    recurring = (
        segmented.groupBy(*message_keys).agg(*segment_bounds).filter("first < last")
    )
    return lookup(segmented, recurring, message_keys).withColumn(
        "seen", F.expr("segment > first IS TRUE")
    )


def _collect_segment_turns(turns: DataFrame) -> DataFrame:
    """Collect each segment's ordered ``turns`` with their faults, and encode them as ``symbols``.

    No additional shuffle occurs if each segment's rows are already in the same partition.
    """
    duplicate_window = Window.partitionBy(*_SEGMENT_KEYS, "role", "text").orderBy(
        "turn", "again"
    )
    fault = (
        F.when(~F.col("text").rlike(WORD_PATTERN), "blank")
        .when(F.col("seen") | (F.row_number().over(duplicate_window) > 1), "duplicate")
        .when(~F.col("text").rlike(rf"[.!?]{SPACE_PATTERN}*+\z"), "truncated")
    )
    copy_counts = F.expr("IF(copies > 1, array(1L, copies - 1), array(1L))")

    def encode_turn(turn: Column) -> Column:
        role_code = F.array_position(
            F.array(*map(F.lit, ROLE_INITIALS)), _role_initial(turn)
        )
        symbol = F.when(turn.fault.isNull(), role_code)
        return symbol.when(turn.fault == "truncated", role_code + TRUNCATED).otherwise(
            UNUSABLE
        )

    return (
        turns.groupBy(*_SEGMENT_KEYS, *_TURN_COLUMNS, "seen")
        .agg(F.sum("copies").alias("copies"))
        .select("*", F.posexplode(copy_counts).alias("again", "times"))
        .select(
            *_SEGMENT_KEYS,
            F.struct(*_TURN_COLUMNS, "again", "times", fault.alias("fault")).alias(
                "row"
            ),
        )
        .groupBy(*_SEGMENT_KEYS)
        .agg(F.sort_array(F.collect_list("row")).alias("turns"))
        .withColumn("symbols", F.transform("turns", encode_turn).cast("array<tinyint>"))
    )


def _compute_segment_contexts(segments: DataFrame, tables: BlockTables) -> DataFrame:
    """Compute each segment's boundary context: cost ``vector``, ``state`` and ``previous`` turn."""

    @F.arrow_udf("binary")
    def summarise(symbols: pa.Array) -> pa.Array:
        return pa.array(map(tables.summarise, symbols.to_pylist()), pa.binary())

    @F.arrow_udf("array<struct<vector: int, state: int>>")
    def chain(summaries: pa.Array) -> pa.Array:
        return pa.array(
            map(tables.chain, summaries.to_pylist()), pa.list_(_CONTEXT_TYPE)
        )

    last_turn = F.element_at("turns", -1)
    summary = F.struct(
        "segment",
        summarise("symbols").alias("table"),
        F.struct(
            last_turn.turn.alias("turn"), _role_initial(last_turn).alias("role")
        ).alias("last"),
    )

    def enrich_context(context: Column, index: Column) -> Column:
        return F.struct(
            F.get("summaries", index).segment.alias("segment"),
            context.vector.alias("vector"),
            context.state.alias("state"),
            F.get("summaries", index - 1)["last"].alias("previous"),
        )

    return (
        segments.select("conversation", summary.alias("summary"))
        .groupBy("conversation")
        .agg(F.sort_array(F.collect_list("summary")).alias("summaries"))
        .withColumn("contexts", chain("summaries.table"))
        .select("conversation", F.inline(F.transform("contexts", enrich_context)))
    )


def _trace_edits(segments: DataFrame, tables: BlockTables) -> DataFrame:
    @F.arrow_udf("array<struct<letter: string, source: int, role: string, cost: long>>")
    def trace(symbols: pa.Array, vectors: pa.Array, states: pa.Array) -> pa.Array:
        columns = (column.to_pylist() for column in (symbols, vectors, states))
        return pa.array(map(tables.trace, *columns), pa.list_(_EDIT_TYPE))

    def enrich_edit(edit: Column) -> Column:
        current = F.get("turns", edit.source)
        previous_in_segment = F.get("turns", edit.source - 1)
        previous = F.when(edit.source == 0, F.col("previous")).otherwise(
            F.struct(
                previous_in_segment.turn.alias("turn"),
                previous_in_segment.role.alias("role"),
            )
        )
        transition = F.concat(_role_initial(previous), _role_initial(current))
        times = F.coalesce(current.times, F.lit(1))
        return F.struct(
            edit.letter.alias("letter"),
            times.alias("times"),
            current.turn.alias("turn"),
            F.coalesce(edit.role, current.role).alias("role"),
            F.coalesce(current.text, F.lit("")).alias("text"),
            (edit.cost * times).alias("cost"),
            current.fault.alias("fault"),
            F.greatest(F.try_subtract(current.turn, previous.turn) - 1, F.lit(0)).alias(
                "gap"
            ),
            F.coalesce(~transition.isin(*_VALID_TRANSITIONS), F.lit(False)).alias(
                "illegal"
            ),
        )

    traced = segments.withColumn("traced", trace("symbols", "vector", "state"))
    edits = F.transform("traced", enrich_edit).alias("edits")
    return traced.select("conversation.conv_id", "segment", edits)


def _role_initial(turn: Column) -> Column:
    return F.substring(turn.role, 1, 1)
