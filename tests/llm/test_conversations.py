"""All conversation turns in these tests are synthetic."""

import random
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from tallyloom.llm import queries, turn_edits
from tallyloom.llm.conversations import (
    repair_conversations,
    build_repair_report,
    explode_repaired_turns,
)
from tallyloom.llm.turn_edits import CLOSED, OPENING, EditCosts, find_min_cost_edits
from tallyloom.plans.staging import stage
from tests.llm.corpus import read_stored_rows, with_conflicting_columns
from tests.llm.plain_repair import find_best_repair, enumerate_repairs, build_report
from tests.support import assert_same_rows, make_df, collect_sorted

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def expected_reports(rows):
    conversations = defaultdict(list)
    for conv_id, *row in rows:
        conversations[conv_id].append(row)
    return {conv_id: build_report(turns) for conv_id, turns in conversations.items()}


def turns_of(reports):
    return [
        (conv_id, index, *turn)
        for conv_id, report in reports.items()
        for index, turn in enumerate(report[-1])
    ]


def make_noisy_turns(conv_id, length, rng):
    roles = ["user", "assistant"] * 4 + ["system", "tool", "User", "agent", "", None]
    texts = [None, "", " \t", "Hello.", "Hello.", "Why? \n", "cut of", "Yes! ", "да!"]
    return [
        (
            conv_id,
            rng.choice([None, *[turn + rng.randrange(3)] * 20]),
            rng.choice(roles),
            text,
        )
        for turn in range(length)
        for text in [
            rng.choice(
                [rng.choice(texts), f"Turn {turn}.", f"Turn {rng.randrange(length)}."]
            )
        ]
    ]


def test_search_finds_minimum_cost_repair():
    shapes = [
        "".join(symbols)
        for length in range(4)
        for symbols in product("suaxUA-", repeat=length)
    ]
    shapes += [
        "".join(random.Random(seed).choices("suuaaxSUA-", k=7)) for seed in range(60)
    ]
    for shape in shapes:
        texts = (
            "" if symbol == "-" else f"{n}" if symbol.isupper() else f"{n}."
            for n, symbol in enumerate(shape)
        )
        rows = list(zip(range(len(shape)), shape.lower(), texts))
        assert find_best_repair(rows) == min(enumerate_repairs(rows))
        assert (
            find_min_cost_edits(f"{shape}$", OPENING, CLOSED, EditCosts())
            == find_best_repair(rows)[:2]
        )


@pytest.mark.parametrize(
    ("shape", "costs", "edits"),
    [
        ("suaua", EditCosts(), (0, "KKKKK")),
        ("uu", EditCosts(), (1, "KR")),
        ("uua", EditCosts(), (2, "DKK")),
        ("uA", EditCosts(), (4, "DD")),
        ("uA", EditCosts(truncated=3), (3, "KK")),
        ("sau", EditCosts(rerole=9, delete=9, insert=1), (2, "KIKKI")),
    ],
)
def test_edits_minimize_cost_with_audit_string_as_tiebreaker(shape, costs, edits):
    assert find_min_cost_edits(f"{shape}$", OPENING, CLOSED, costs) == edits


def test_segmented_search_matches_single_search():
    rng = random.Random(5)
    for _ in range(300):
        costs, segment_size = EditCosts(
            *(rng.randint(1, 3) for _ in range(4))
        ), rng.randint(1, 4)
        shapes = [
            "".join(rng.choices("suuaaxUA-", k=segment_size))
            for _ in range(rng.randint(1, 5))
        ]
        shapes[-1] += "$"
        segment_transitions = [
            turn_edits.compute_segment_transitions(shape, costs) for shape in shapes
        ]
        selected = turn_edits.select_min_cost_transitions(
            segment_transitions, OPENING, CLOSED
        )
        audits = (
            find_min_cost_edits(shape, *transition[:2], costs).audit
            for shape, transition in zip(shapes, selected)
        )
        assert (
            "".join(audits)
            == find_min_cost_edits("".join(shapes), OPENING, CLOSED, costs).audit
        )


@pytest.mark.parametrize("segment_rows", [1024, 5])
def test_malformed_and_long_conversations_match_reference_repair(spark, segment_rows):
    rng = random.Random(7)
    rows = [
        row
        for conv_id in range(150)
        for row in make_noisy_turns(conv_id, rng.randint(1, 11), rng)
    ]
    rows += make_noisy_turns(None, 400, rng) + [(-1, None, None, None)] * 7
    rows += [
        (-2, -(2**61), "user", "long " * 200_000 + "?"),
        (-2, 2**61, "assistant", "Yes."),
    ]
    repairs = stage(
        repair_conversations(
            with_conflicting_columns(make_df(spark, TURNS_SCHEMA, rows)),
            segment_rows=segment_rows,
        )
    )
    reports = expected_reports(rows)
    assert_same_rows(
        build_repair_report(repairs),
        [(conv_id, *report[:-1]) for conv_id, report in reports.items()],
    )
    assert_same_rows(
        explode_repaired_turns(repairs).drop("source_turn"), turns_of(reports)
    )
    assert repairs.agg(F.max(F.length("audit"))).first()[0] <= segment_rows


def test_inserted_turns_have_empty_text_and_null_source_turn(spark):
    turns_df = make_df(
        spark,
        TURNS_SCHEMA,
        [
            (1, 4, "system", "Be brief."),
            (1, 5, "assistant", "Hi."),
            (1, 9, "user", "Bye."),
        ],
    )
    assert collect_sorted(
        explode_repaired_turns(repair_conversations(turns_df, EditCosts(9, 9, 1))).drop(
            "conv_id"
        )
    ) == [
        (0, "system", "Be brief.", 4),
        (1, "user", "", None),
        (2, "assistant", "Hi.", 5),
        (3, "user", "Bye.", 9),
        (4, "assistant", "", None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert build_repair_report(
        repair_conversations(make_df(spark, TURNS_SCHEMA, []))
    ).isEmpty()


def test_query_repairs_sample_conversations(spark, data_dir):
    reports = expected_reports(
        read_stored_rows(data_dir, "conversations", "conv_id", "turn", "role", "text")
    )
    assert_same_rows(
        queries.repaired_conversations(spark, data_dir).drop("source_turn"),
        turns_of(reports),
    )
