"""Test quotation linking against hand-computed results and tree order against recursive DFS. All chats are synthetic."""

import random
from collections import defaultdict

import pytest

from tallyhouse.llm import quotations
from tallyhouse.llm.quotations import link_quotations
from tallyhouse.llm.trees import depth_first_order, with_depth_first_order
from tallyhouse.operators.frames import create_local_df
from tests.llm.support import generate_text, sort_rows, with_conflicting_columns

MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.fixture(params=[quotations.SHORT_MESSAGES, 2], ids=["all short", "some long"])
def either_way(request, monkeypatch):
    monkeypatch.setattr(quotations, "SHORT_MESSAGES", request.param)


def test_links_replies_to_quoted_messages(spark, either_way):
    thread = [
        "Which glue holds on oak? The table stands outside.",
        "On Monday, Kim wrote:\n> WHICH glue holds\n> on oak?\n\nTry a waterproof resin.",
        "> The table stands outside\r\nBring it in for the winter.",
        "> Kim wrote:\n> > Which glue holds on oak? The table stands outside.\n> Try a waterproof resin.\nThat stains.",
        "Only if you spill it.",
        "> Words that nobody here said.\n>> Bring it in for the winter.\nAgreed.\n> Said only later on.\nReally.",
        "Said only later on.",
    ]
    rows = [(1, turn, "user", text) for turn, text in enumerate(thread)] + [
        (2, 0, "user", "> Try a waterproof resin.\n2 > 1")
    ]
    linked_df = link_quotations(
        create_local_df(spark, rows[::-1], MESSAGES_SCHEMA)
    ).drop("role")
    assert sorted(map(tuple, linked_df.collect())) == [
        (1, 0, 0, 0, None, None, [], thread[0]),
        (1, 1, 1, 1, 0, 1, [0], "Try a waterproof resin."),
        (1, 2, 2, 3, 1, 1, [0, 1], "That stains."),
        (1, 3, 3, 4, 3, None, [], "Only if you spill it."),
        (1, 4, 1, 2, 0, 1, [0], "Bring it in for the winter."),
        (1, 5, 2, 5, 2, 2, [2], "Agreed.\nReally."),
        (1, 6, 3, 6, 5, None, [], "Said only later on."),
        (2, 0, 0, 0, None, None, [], "2 > 1"),
    ]


def test_handles_edge_case_rows(spark, either_way):
    long_text = generate_text(20_000, "long")
    rows = [
        (None, 0, None, long_text),
        (None, 0, None, long_text),
        (None, None, "user", "> " + long_text.replace("\n", "\n> ")),
        (None, 5, "user", None),
        (3, 1, "user", ""),
        (3, 1, "assistant", "A tie."),
    ]
    linked_rows = link_quotations(
        with_conflicting_columns(create_local_df(spark, rows, MESSAGES_SCHEMA))
    ).collect()
    assert sorted(tuple(row)[1:] for row in linked_rows if row.conv_id is None) == [
        (0, 0, 0, None, None, None, [], long_text),
        (1, 1, 5, "user", 0, None, [], None),
        (2, 1, None, "user", 0, 1, [0], ""),
    ]
    assert sorted(row.position for row in linked_rows if row.conv_id == 3) == [0, 1]


def test_empty_input_returns_no_rows(spark):
    assert link_quotations(create_local_df(spark, [], MESSAGES_SCHEMA)).isEmpty()


def test_short_conversations_are_shuffled_once(spark, capsys):
    link_quotations(
        create_local_df(
            spark, [(1, 0, "user", "Hello."), (2, 0, "user", "Hi.")], MESSAGES_SCHEMA
        )
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


@pytest.mark.parametrize("order", [depth_first_order, with_depth_first_order])
def test_chains_stars_and_random_trees_are_traversed_depth_first(spark, order):
    rng = random.Random(0)
    shapes = {
        "chain": lambda node: node - 1,
        "star": lambda node: 1,
        "random": lambda node: rng.randint(1, node - 1),
    }
    nodes = [
        (name, node, get_parent(node) if node > 1 else 0)
        for name, get_parent in shapes.items()
        for node in range(1, 34)
    ]
    children = defaultdict(list)
    for name, node, parent in nodes:
        children[name, parent].append(node)

    def traverse(name, node, depth):
        yield node, depth
        for child in children[name, node]:
            yield from traverse(name, child, depth + 1)

    expected = [
        (name, node, position, depth)
        for name in shapes
        for position, (node, depth) in enumerate(traverse(name, 1, 0))
    ]
    ordered_df = order(
        create_local_df(spark, nodes, "thread string, number int, parent int")
    )
    assert sort_rows(
        ordered_df.select("thread", "number", "position", "depth")
    ) == sort_rows(expected)
