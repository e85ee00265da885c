"""Tests for conversation repair, using synthetic chat turns."""

import random
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from furrowcast.llm.branch_and_bound import Transition, best_route, suffix_bounds
from furrowcast.llm.conversation_repair import EditCosts, repair_conversations
from furrowcast.sources.tables import create_local_df
from tests.llm.repair_by_hand import repair_all_conversations
from tests.support import collect_sorted_rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
CONFLICTING_COLUMNS = (
    "conv position piece copies digest label cost target symbol audit".split()
)


def make_turns_df(spark, rows):
    extra_columns = {name: lit("mine") for name in CONFLICTING_COLUMNS}
    return (
        create_local_df(spark, rows, TURN_SCHEMA)
        .repartition(3)
        .withColumns(extra_columns)
    )


def collect_repair_results(repair) -> dict:
    digests = {row[0]: tuple(row[1:]) for row in repair.digests().collect()}
    return {row[0]: (*row[1:], *digests[row[0]]) for row in repair.report().collect()}


def random_rows(conv_id, n_rows: int) -> list[tuple]:
    rng = random.Random(f"{conv_id} {n_rows}")
    roles = ["user", "assistant"] * 4 + ["system", "tool", "usher", None]
    rows = []
    for i in range(n_rows):
        turn = rng.choice([i] * 6 + [i // 2, 3 * i, None])
        text = rng.choice([f"Line {i}."] * 4 + [f"Cut {i}", "Again! \n", " \t", None])
        rows += [(conv_id, turn, rng.choice(roles), text)] * rng.choice(
            [1] * 8 + [2, 5]
        )
    return rows


def test_repairs_conversation_with_multiple_faults(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Is it dry?"),
        (1, 2, "user", "Yes."),
        (1, 2, "user", "Yes."),
        (1, 5, "assistant", " "),
        (1, 6, "user", "And the north fie"),
    ]
    repair = repair_conversations(make_turns_df(spark, rows))
    # KKRDDD has the same cost but loses the lexicographic tie-break.
    assert collect_repair_results(repair)[1][:-1] == (2, 1, 1, 1, 2, 11, "KKIKDDR")
    assert [
        row[1:] for row in collect_sorted_rows(repair.messages().drop("conv_id"))
    ] == [
        (0, "system", "Be brief.", "K"),
        (1, "user", "Is it dry?", "K"),
        (None, "assistant", "", "I"),
        (2, "user", "Yes.", "K"),
        (6, "assistant", "And the north fie", "R"),
    ]


def test_inserts_empty_assistant_turn_after_unanswered_question(spark):
    repair = repair_conversations(make_turns_df(spark, [(1, 0, "user", "Is it dry?")]))
    assert collect_sorted_rows(
        repair.messages(), "seq", "turn", "role", "text", "edit"
    ) == [
        (0, 0, "user", "Is it dry?", "K"),
        (3, None, "assistant", "", "I"),
    ]


def test_all_short_conversations_get_min_cost_edits(spark):
    turn_types = [
        *product(["system", "user", "assistant", "tool"], [".", ""]),
        ("user", None),
    ]
    patterns = [
        pattern
        for length in range(1, 5)
        for pattern in product(turn_types, repeat=length)
    ]
    rows = [
        (conv_id, turn, role, None if suffix is None else f"Line {turn}{suffix}")
        for conv_id, pattern in enumerate(patterns)
        for turn, (role, suffix) in enumerate(pattern)
    ]
    assert collect_repair_results(
        repair_conversations(make_turns_df(spark, rows))
    ) == repair_all_conversations(rows)


@pytest.mark.parametrize(
    ("costs", "piece_steps"),
    [(EditCosts(), 64), (EditCosts(), 5), (EditCosts(3, 7, 1, 2), 8)],
)
def test_edge_cases_and_long_conversations_match_reference_across_chunk_sizes(
    spark, tiny_blocks, costs, piece_steps
):
    lengths = {
        None: 9,
        -1: 300,
        1000: 64,
        **{conv_id: conv_id for conv_id in range(1, 25)},
    }
    rows = [
        row
        for conv_id, n_rows in lengths.items()
        for row in random_rows(conv_id, n_rows)
    ]
    rows += [(2000, None, "user", "Same.")] * 500 + [(2001, 0, "system", "Alone.")]
    rows += [(2002, 0, "user", "long " * 200_000), (2002, 1, "assistant", "雨。 ")]
    rows += [
        (2003, turn, ["user", "assistant"][turn % 2], f"{turn}.") for turn in range(320)
    ]
    repair = repair_conversations(make_turns_df(spark, rows), costs, piece_steps)
    assert collect_repair_results(repair) == repair_all_conversations(rows, costs)


def test_repaired_conversations_have_no_illegal_role_transitions(spark):
    rows = [row for conv_id in range(30) for row in random_rows(conv_id, 12)]
    messages_df = repair_conversations(make_turns_df(spark, rows)).messages()
    report_df = repair_conversations(
        messages_df.withColumn("turn", col("seq"))
    ).report()
    assert {row.illegal for row in report_df.collect()} == {0}


def test_empty_input_returns_no_rows(spark):
    repair = repair_conversations(make_turns_df(spark, []))
    assert collect_repair_results(repair) == {} and repair.messages().isEmpty()


def test_rejects_invalid_settings(spark):
    with pytest.raises(ValueError, match="insert"):
        EditCosts(insert=0)
    with pytest.raises(ValueError, match="two steps"):
        repair_conversations(make_turns_df(spark, []), piece_steps=1)


@pytest.mark.parametrize("seed", range(40))
def test_search_matches_brute_force_and_lower_bound_holds(seed):
    rng = random.Random(seed)

    def generate_transitions() -> list[Transition]:
        labels = rng.sample("abc", rng.randint(1, 3))
        return [
            Transition(label, rng.randint(0, 2), rng.randrange(3)) for label in labels
        ]

    steps = [
        {state: generate_transitions() for state in range(3)}
        for _ in range(rng.randint(1, 7))
    ]
    routes = [(0, (), 0)]
    for step in steps:
        routes = [
            (cost + t.cost, (*path, t), t.target)
            for cost, path, state in routes
            for t in step[state]
        ]
    bounds = suffix_bounds(steps)
    assert bounds[0] <= min(routes)[0]
    for target in range(3):
        expected = min(
            (route[:2] for route in routes if route[2] == target), default=None
        )
        assert best_route(steps, bounds, 0, target) == expected
