"""Test conversation repair against a brute-force edit search. All chat turns are synthetic."""

import heapq
import random
import re
from itertools import groupby, pairwise, product
from operator import itemgetter

import pytest

from batchbook.llm.edit_paths import START, cheapest_repair
from batchbook.llm.repair import DEFECT_COUNT_COLUMNS, repair_conversations
from tests.llm.corpus import get_executed_plan, table, with_clashing_columns
from tests.support import collect_records

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force_repair(
    rows: list[tuple[str, str, str | None]],
) -> tuple[int, str, list[tuple[str, str]]]:
    """Return the first valid repair of (role, text, defect) rows in (cost, audit) order."""
    queue, seen = [(0, "", 0, [])], set()
    while True:
        cost, audit, position, turns = heapq.heappop(queue)
        role_initials = "".join(role[:1] or "?" for role, _ in turns)
        if (position, role_initials) in seen or not re.fullmatch(
            "s?(ua)*u?", role_initials
        ):
            continue
        seen.add((position, role_initials))
        if position == len(rows) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, audit, turns
        edits = [(2, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        for role, text, defect in rows[position : position + 1]:
            edits.append((3, "D", 1, []))
            if defect in (None, "truncated"):
                edits.append((bool(defect), "K", 1, [(role, text)]))
                edits += [
                    (2 + bool(defect), "R", 1, [(new_role, text)])
                    for new_role in ("user", "assistant")
                ]
        for edit_cost, edit_code, n_consumed, new_turns in edits:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + edit_code,
                    position + n_consumed,
                    turns + new_turns,
                ),
            )


def reference_repair(rows: list[tuple]) -> tuple:
    """Return defect counts, cost, audit and turns for one conversation's (turn, role, text) rows."""
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    classified_rows, seen = [], set()
    for _, role, text in rows:
        stripped = text.strip(" \t\n\v\f\r")
        defects = {
            "blank": not stripped,
            "duplicate": (role, text) in seen,
            "truncated": not stripped.endswith(tuple(".!?")),
        }
        classified_rows.append(
            (role, text, next((name for name in defects if defects[name]), None))
        )
        seen.add((role, text))
    turn_numbers = {turn for turn, _, _ in rows if turn is not None}
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *[
            [defect for _, _, defect in classified_rows].count(name)
            for name in DEFECT_COUNT_COLUMNS[1:4]
        ],
        sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)),
        *brute_force_repair(classified_rows),
    )


def merge_results(parts) -> dict:
    results = {}
    for conv_id, rows in groupby(
        collect_records(parts.orderBy("conv_id", "part")), itemgetter("conv_id")
    ):
        rows = list(rows)
        assert [(row["part"], row["n_parts"]) for row in rows] == [
            (part, len(rows)) for part in range(len(rows))
        ]
        results[conv_id] = (
            *[
                sum(row[name] for row in rows)
                for name in (*DEFECT_COUNT_COLUMNS, "cost")
            ],
            "".join(row["audit"] for row in rows),
            [(turn["role"], turn["text"]) for row in rows for turn in row["turns"]],
        )
    return results


@pytest.fixture(scope="module")
def conversations() -> dict:
    rng = random.Random(0)
    roles = [
        *["user", "assistant"] * 4,
        "system",
        "system",
        "tool",
        "admin",
        "User",
        "",
        None,
    ]
    texts = ["Hi.", "Hi.", "Why?\n\v", "cut", "é😀!", "a. ", " \t", "", None]

    def make_row(position: int) -> tuple:
        turn = rng.choice(
            [position, position, position, position - 1, 3 * position, -position, None]
        )
        return turn, rng.choice(roles), rng.choice([f"{position}.", rng.choice(texts)])

    lengths = {conv_id: rng.randint(1, 12) for conv_id in range(300)} | {
        None: 7,
        -1: 70,
    }
    return {
        conv_id: [make_row(position) for position in range(length)]
        for conv_id, length in lengths.items()
    }


def test_cost_and_audit_match_brute_force_for_all_short_conversations():
    def make_row(kind: str) -> tuple:
        return (
            kind.lower(),
            "",
            "blank" if kind == "-" else "truncated" if kind.isupper() else None,
        )

    for kinds in (
        kinds for length in range(5) for kinds in product("suaxSUA-", repeat=length)
    ):
        expected = brute_force_repair([make_row(kind) for kind in kinds])
        assert cheapest_repair("".join(kinds) + "$", START, START)[:2] == expected[:2]


def test_repairs_example_conversation_with_one_shuffle(spark):
    messages = [
        ("assistant", "Hello."),
        ("user", "Two"),
        ("user", "Two"),
        ("user", "Four."),
    ]
    turns = table(
        spark, [(1, 2 * i, *row) for i, row in enumerate(messages)], TURNS_SCHEMA
    )
    repaired = repair_conversations(turns)
    assert get_executed_plan(repaired).count("Exchange") == 1
    (row,) = collect_records(repaired)
    assert [row[name] for name in (*DEFECT_COUNT_COLUMNS, "cost", "audit")] == [
        3,
        0,
        1,
        1,
        2,
        8,
        "IKKDR",
    ]
    assert [tuple(turn.values()) for turn in row["turns"]] == [
        ("user", "", None),
        ("assistant", "Hello.", 0),
        ("user", "Two", 2),
        ("assistant", "Four.", 6),
    ]


@pytest.mark.parametrize("rows_per_part", [256, 4])
def test_edge_case_rows_match_reference_across_part_sizes(
    spark, conversations, rows_per_part
):
    rows = [(conv_id, *row) for conv_id, rows in conversations.items() for row in rows]
    turns = with_clashing_columns(table(spark, rows, TURNS_SCHEMA)).selectExpr(
        "*", "1 part", "2 place"
    )
    expected = {
        conv_id: reference_repair(rows) for conv_id, rows in conversations.items()
    }
    assert merge_results(repair_conversations(turns, rows_per_part)) == expected


def test_splits_large_conversations_with_duplicates_and_long_texts(spark, as_if_large):
    long_text = "word " * 200_000 + "."
    rows = [
        (1, turn, ["user", "assistant"][turn % 2], f"{turn}.")
        for turn in range(1, 3_000)
    ]
    rows += [(1, 7, "assistant", "7.")] * 2_000 + [(2, 0, "user", long_text)]
    parts = repair_conversations(table(spark, rows, TURNS_SCHEMA), 100)
    results = merge_results(parts)
    expected_audit = "I" + "K" * 7 + "D" * 2_000 + "K" * 2_992
    assert results[1][:7] == (0, 0, 2_000, 0, 2_000, 6_002, expected_audit)
    assert results[2] == (
        0,
        0,
        0,
        0,
        0,
        2,
        "KI",
        [("user", long_text), ("assistant", "")],
    )


def test_empty_table(spark):
    assert repair_conversations(table(spark, [], TURNS_SCHEMA)).collect() == []
