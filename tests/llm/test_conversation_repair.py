"""Tests for conversation repair. All conversations are synthetic."""

import hashlib
import itertools
import random
import re
from functools import cache

import pyarrow as pa
import pytest

from dayloom.llm.conversation_repair import plan_repairs, apply_repairs
from dayloom.llm.repair_tables import START, TRUNCATED, UNUSABLE, BlockTables, EditCosts
from dayloom.llm.reports import repair_report
from tests.llm.corpus import sort_rows, random_text, table, with_conflicting_columns
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    collect_sorted_rows,
    sample_dir,
    override_settings,
)

DIALOGUE = re.compile("(s?(ua)+)?")
OPENING = re.compile("s?(ua)*u?")


def conversations(spark, rows):
    column_types = {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
    return with_conflicting_columns(table(spark, rows, **column_types))


def brute_force_repair(turns, costs=EditCosts()):
    """Return the cheapest repair's cost, audit and turns, trying all edits that leave a valid prefix."""

    @cache
    def repair_suffix(index, role_prefix, consecutive_inserts):
        if not OPENING.fullmatch(role_prefix):
            return None
        role_prefix = re.sub("(ua)+", "ua", role_prefix)
        candidates = []

        def try_edit(cost, edit_code, output_turns, *next_state):
            if suffix := repair_suffix(*next_state):
                candidates.append(
                    (cost + suffix[0], edit_code + suffix[1], output_turns + suffix[2])
                )

        for role in ("user", "assistant") if consecutive_inserts < 3 else ():
            try_edit(
                costs.insert,
                "I",
                ((role, ""),),
                index,
                role_prefix + role[0],
                consecutive_inserts + 1,
            )
        if index == len(turns):
            return min(
                candidates + [(0, "", ())] * bool(DIALOGUE.fullmatch(role_prefix)),
                default=None,
            )
        role, text, fault = turns[index]
        try_edit(costs.delete, "D", (), index + 1, role_prefix, 0)
        if fault in (None, "truncated"):
            penalty = costs.truncated * bool(fault)
            try_edit(
                penalty,
                "K",
                ((role, text),),
                index + 1,
                role_prefix + (role[:1] or "?"),
                0,
            )
            for new_role in ("user", "assistant"):
                try_edit(
                    costs.rerole + penalty,
                    "R",
                    ((new_role, text),),
                    index + 1,
                    role_prefix + new_role[0],
                    0,
                )
        return min(candidates, default=None)

    return repair_suffix(0, "", 0)


def classify_turns(rows):
    """Return one conversation's turns in order as ``(role, text, fault)`` tuples."""
    filled_rows = [
        (turn, *(" " if value is None else value for value in message))
        for turn, *message in rows
    ]
    seen, turns = set(), []
    for _, role, text in sort_rows(filled_rows):
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        is_duplicate = (role, text) in seen
        faults = {
            "blank": not last_char,
            "duplicate": is_duplicate,
            "truncated": last_char not in ".!?",
        }
        turns.append((role, text, next(filter(faults.get, faults), None)))
        seen.add((role, text))
    return turns


def expected_report(rows):
    turns = classify_turns(rows)
    turn_numbers = {turn for turn, _, _ in rows} - {None}
    faults = [fault for _, _, fault in turns]
    role_pairs = [a[0][:1] + b[0][:1] for a, b in itertools.pairwise(turns)]
    cost, audit, repaired = brute_force_repair(turns)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(pair not in ("su", "ua", "au") for pair in role_pairs),
        cost,
        audit,
        hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
    )


def group_by_conversation(rows):
    grouped = {}
    for conv_id, *turn in rows:
        grouped.setdefault(conv_id, []).append(turn)
    return grouped


def messy_rows(seed):
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "User", "agent", "", None]
    rows = []
    for conv_id, n_turns in [
        (None, 6),
        (-1, 90),
        *((n, rng.randint(1, 12)) for n in range(150)),
    ]:
        for turn in range(n_turns):
            texts = [f"{turn}."] * 6 + [f"{turn}?\n\v", f"{turn}"]
            texts += ["é!\xa0", "Again.", " \t", "", None]
            turn_number = rng.choice([turn] * 8 + [turn + 1, 3 * turn, None])
            rows += [
                (conv_id, turn_number, rng.choice(roles), rng.choice(texts))
            ] * rng.choice([1] * 8 + [2, 3])
    return rows


def as_turns(symbols):
    roles = ("tool", "system", "user", "assistant")
    faults = (None, "truncated", "blank")
    return [
        (roles[symbol % TRUNCATED], "", faults[symbol // TRUNCATED])
        for symbol in symbols
    ]


def cost_and_audit(edits):
    return sum(edit.cost for edit in edits), "".join(edit.letter for edit in edits)


def test_block_tables_match_brute_force_on_all_short_conversations():
    tables = BlockTables()
    for n_turns in range(5):
        for symbols in itertools.product(range(UNUSABLE + 1), repeat=n_turns):
            edits = tables.trace(symbols, None, START)
            assert cost_and_audit(edits) == brute_force_repair(as_turns(symbols))[:2]


@pytest.mark.parametrize("block", [1, 2, 4])
@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(3, 4, 1, 2), EditCosts(1, 1, 1, 1)]
)
def test_repair_is_optimal_for_any_block_size_costs_and_segmentation(costs, block):
    tables = BlockTables(costs, block)
    rng = random.Random(block)
    for _ in range(60):
        segments = [
            rng.choices(range(UNUSABLE + 1), k=rng.randint(1, 9)) for _ in range(4)
        ]
        contexts = tables.chain([tables.summarise(segment) for segment in segments])
        edits = [
            e
            for segment, context in zip(segments, contexts)
            for e in tables.trace(segment, *context)
        ]
        assert (
            cost_and_audit(edits)
            == brute_force_repair(as_turns(sum(segments, [])), costs)[:2]
        )


def test_repairs_match_hand_computed_edits(spark):
    cases = {
        "KKK": [("system", "Be brief."), ("user", "Hi?"), ("assistant", "Hello.")],
        "KR": [("user", "Hi?"), ("user", "Hello.")],
        "DKK": [("user", "One."), ("user", "Two."), ("assistant", "Three.")],
        "DD": [("user", "Hi?"), ("assistant", "Hel")],
        "KKDI": [("system", "Be brief."), ("user", "Hi?"), ("assistant", " ")],
    }
    indexed_cases = enumerate(cases.values())
    rows = [
        (n, turn, *message)
        for n, case in indexed_cases
        for turn, message in enumerate(case)
    ]
    repairs_df = plan_repairs(conversations(spark, rows), EditCosts(rerole=3, insert=3))
    result_df = repairs_df.select("conv_id", "edits.letter")
    assert [
        "".join(edit_codes) for _, edit_codes in collect_sorted_rows(result_df)
    ] == list(cases)


@pytest.mark.parametrize("segment_bytes", [2**22, 1500, 1])
def test_repair_of_malformed_rows_is_independent_of_segment_size(spark, segment_bytes):
    rows = messy_rows(segment_bytes)
    with override_settings(spark, CLUSTER_LIKE_SETTINGS):
        actual = collect_sorted_rows(
            repair_report(conversations(spark, rows), segment_bytes)
        )
    expected = (
        (conv_id, *expected_report(turns))
        for conv_id, turns in group_by_conversation(rows).items()
    )
    assert actual == sort_rows(expected)


def test_apply_repairs_returns_valid_dialogues_with_renumbered_turns(spark):
    rows = messy_rows(0)
    costs = EditCosts(rerole=3, delete=4, insert=1)
    repaired_df = apply_repairs(
        plan_repairs(conversations(spark, rows), costs, segment_bytes=2000)
    )
    assert collect_sorted_rows(repaired_df) == sort_rows(
        (conv_id, turn, *message)
        for conv_id, turns in group_by_conversation(rows).items()
        for turn, message in enumerate(
            brute_force_repair(classify_turns(turns), costs)[2]
        )
    )


def test_large_conversation_is_segmented_and_duplicates_are_counted(spark):
    rows = [(1, n, ("user", "assistant")[n % 2], f"{n}.") for n in range(20_000)]
    rows += [(1, 7, "assistant", "7.")] * 20_000 + [
        (2, 0, "user", random_text(1, 200_000))
    ]
    repairs_df = plan_repairs(conversations(spark, rows), segment_bytes=2**18)
    assert max(collect_sorted_rows(repairs_df.selectExpr("size(edits)"))) < (1100,)
    report_df = repair_report(conversations(spark, rows), segment_bytes=2**18)
    assert collect_sorted_rows(report_df, "duplicate", "cost", "audit") == [
        (0, 2, "D"),
        (20_000, 40_000, "K" * 8 + "D" * 20_000 + "K" * 19_992),
    ]


def test_sample_conversation_repairs_match_brute_force(spark):
    turns_df = spark.read.parquet(f"{sample_dir('sf0.1')}/conversations.parquet")
    grouped = group_by_conversation(collect_sorted_rows(turns_df))
    expected = (
        (conv_id, *expected_report(turns)) for conv_id, turns in grouped.items()
    )
    assert collect_sorted_rows(repair_report(turns_df)) == sort_rows(expected)


def test_empty_input_returns_no_repairs(spark):
    assert repair_report(conversations(spark, [])).isEmpty()
    assert apply_repairs(plan_repairs(conversations(spark, []))).isEmpty()
