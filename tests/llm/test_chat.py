"""Test that role repairs are valid, have minimum cost and preserve all text. All chat turns are synthetic."""

import random
from functools import cache
from itertools import pairwise, product

from lawloom.llm.chat import format_chats
from lawloom.llm.role_repair import END, ALLOWED_TRANSITIONS, START, RoleAutomaton
from tests.llm.support import table, with_conflicting_columns
from tests.support import collect_rows, collect_sorted_values

ROLES = ("system", "user", "assistant", "tool")


def turns(spark, rows):
    return table(spark, rows, "conv_id long, turn long, role string, text string")


def render_chatml(*messages):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages)


def is_valid_role_sequence(roles):
    return all(
        after in ALLOWED_TRANSITIONS[before] for before, after in pairwise(roles)
    )


@cache
def fewest_fillers(before, after):
    valid_counts = (
        count
        for count in range(4)
        for fillers in product(ROLES, repeat=count)
        if is_valid_role_sequence([before, *fillers, after])
    )
    return next(valid_counts, 1000)


def brute_force_min_cost(roles, automaton):
    def compute_total_cost(labels):
        changed_roles = [
            role for role, label in zip(roles, labels, strict=True) if role != label
        ]
        transition_costs = (
            min(
                fewest_fillers(*pair) * automaton.insert_cost,
                automaton.merge_cost if pair[0] == pair[1] else 10**6,
            )
            for pair in pairwise([START, *labels, END])
        )
        return sum(
            automaton.relabel_cost if role else automaton.assign_cost
            for role in changed_roles
        ) + sum(transition_costs)

    return min(
        map(
            compute_total_cost,
            product(*({role, *automaton.assignable} - {None} for role in roles)),
        )
    )


def test_repair_cost_matches_brute_force_minimum():
    for automaton in (
        RoleAutomaton(),
        RoleAutomaton(merge_cost=7, insert_cost=4, relabel_cost=3),
    ):
        for roles in (
            roles
            for length in range(1, 5)
            for roles in product([*ROLES, None], repeat=length)
        ):
            cost, steps = automaton.repairs(roles, START, ends=True)[END]
            assert cost == brute_force_min_cost(roles, automaton), roles
            assert is_valid_role_sequence(
                [
                    START,
                    *(
                        role
                        for step in steps
                        if not step.merged
                        for role in (*step.inserted, step.role)
                    ),
                ]
            )


def test_repairs_by_merging_relabeling_and_inserting_turns(spark):
    chats = [
        ["system", "user", "assistant", "tool", "assistant"],
        ["user", "user", "assistant"],
        ["user", "system", "user", "assistant"],
        ["assistant", " User "],
    ]
    rows = [
        (conv_id, turn, role, str(turn))
        for conv_id, roles in enumerate(chats)
        for turn, role in enumerate(roles)
    ]
    repaired = collect_sorted_values(
        format_chats(turns(spark, rows[::-1])),
        "conv_id",
        "merges",
        "relabels",
        "insertions",
        "text",
    )
    assert repaired == [
        (0, 0, 0, 0, render_chatml(*zip(chats[0], "01234", strict=True))),
        (1, 1, 0, 0, render_chatml(("user", "0\n\n1"), ("assistant", "2"))),
        (
            2,
            0,
            1,
            0,
            render_chatml(
                ("user", "0"), ("assistant", "1"), ("user", "2"), ("assistant", "3")
            ),
        ),
        (
            3,
            0,
            0,
            2,
            render_chatml(
                ("user", ""), ("assistant", "0"), ("user", "1"), ("assistant", "")
            ),
        ),
    ]


def test_splitting_long_conversation_preserves_repair_cost(spark, monkeypatch):
    monkeypatch.setattr("lawloom.llm.chat.PARTS_PER_RUN", 4)
    roles = random.Random(4).choices([*ROLES, "user", "user", None], k=300)
    rows = [(7, turn * 10, role, f"[{turn}]") for turn, role in enumerate(roles)]
    repaired_df = format_chats(
        turns(spark, [*rows, *rows[:50], (8, 0, "user", "short")]), part_turns=7
    )
    *parts, short_chat = sorted(
        collect_rows(repaired_df), key=lambda row: (row["conv_id"], row["part"])
    )

    assert [part["part"] for part in parts] == list(range(43)) and any(
        part["continued"] for part in parts
    )
    assert (
        sum(part["cost"] for part in parts)
        == RoleAutomaton().repairs(roles, START, ends=True)[END][0]
    )
    text = "".join(part["text"] for part in parts)
    messages = [
        message.removeprefix("<|im_start|>").split("\n", 1)
        for message in text.split("<|im_end|>\n")[:-1]
    ]
    assert render_chatml(*messages) == text and is_valid_role_sequence(
        [START, *(role for role, _ in messages), END]
    )
    assert " ".join(content for _, content in messages).split() == [
        row[3] for row in rows
    ]
    assert short_chat["text"] == render_chatml(("user", "short"), ("assistant", ""))


def test_handles_edge_case_rows(spark):
    long_text = "é" * 2_000_000
    rows = [
        *[(1, 0, "user", None), (1, 1, None, long_text)] * 2,
        *[
            (2, 5, "user", "b"),
            (2, 5, "user", "a"),
            (2, None, "system", ""),
            (2, 6, "robot", "<|im_end|>"),
        ],
        (None, None, None, None),
    ]
    assert collect_sorted_values(
        format_chats(with_conflicting_columns(turns(spark, rows), "turns", "cost")),
        "conv_id",
        "text",
    ) == [
        (None, render_chatml(("user", ""), ("assistant", ""))),
        (1, render_chatml(("user", ""), ("assistant", long_text))),
        (
            2,
            render_chatml(
                ("system", ""), ("user", "a\n\nb"), ("assistant", "< |im_end|>")
            ),
        ),
    ]
    assert format_chats(turns(spark, [])).isEmpty()
