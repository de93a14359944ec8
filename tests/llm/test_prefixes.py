"""The tree of conversations' beginnings, against one built from all prefixes."""

import hashlib
import random

import pytest

from finlytics.llm.prefixes import DoubleArray, conversation_prefixes

SCHEMA = "conv_id long, turn long, role string, text string, key string, size int"


def expected(conversations):
    """Nodes of the tree from lists of (role, text), by writing out every beginning."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    nodes = {}
    for node, convs in members.items():
        below = [other for other in members if other[:len(node)] == node]
        childless = [o for o in below if not any(len(p) == len(o) + 1 and p[:len(o)] == o for p in below)]
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        nodes[min(convs), len(node)] = (
            min(members[node[:-1]]) if node else None, len(convs),
            sum(len(o) == len(node) + 1 for o in below), len(childless),
            sum((len(members[o]) - 1) * len(o[-1][1]) for o in below if o), hashlib.sha256(ends.encode()).hexdigest())
    return nodes


def found(nodes):
    rows = nodes.collect()
    result = {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in rows}
    assert len(result) == len(rows)
    return result


@pytest.fixture(scope="module")
def chats():
    """Made-up chat turns: common openings and replies, copies, and one long conversation."""
    pick, chats = random.Random(3), {}
    for conv in range(240):
        turns = [("system", "Be brief.")] * (conv % 3 > 0) + [("user", pick.choice(["Hi", "Hello ü", ""]))]
        turns += [(pick.choice(["user", "assistant"]), pick.choice(["yes", "no", f"text {conv}"]))
                  for _ in range(pick.randrange(7))]
        chats[conv * 7 % 5003] = turns
    chats |= {9000 + i: [("user", "a common question"), ("assistant", "its answer")] for i in range(90)}
    chats[20000] = [("user", f"turn {i}") for i in range(500)]
    chats[20001] = chats[20000][:300] + [("user", "other")]
    return chats


def table(spark, chats):
    rows = [(conv, turn, role, text, "extra", 1) for conv, turns in chats.items()
            for turn, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("shard_turns", [1 << 17, 60])
def test_nodes_equal_all_beginnings(spark, chats, shard_turns):
    chats = chats | {1: [], 30000: []}
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    assert found(conversation_prefixes(table(spark, chats), ids, shard_turns)) == expected(chats)


def test_odd_rows(spark):
    rows = [(1, None, "user", "first", "", 1), (1, 0, None, "x", "", 1), (1, 1, "user", None, "", 1),
            (2, 0, "user", "first", "", 1), (2, 5, "", "x", "", 1), (2, 6, "user", "", "", 1),
            (None, 0, "user", "lost", "", 1), (3, 0, "user", "twice", "", 1), (3, 0, "user", "twice", "", 1)]
    same = [("user", "first"), ("", "x"), ("user", "")]
    turns = spark.createDataFrame(rows, SCHEMA)
    assert found(conversation_prefixes(turns)) == expected({1: same, 2: same, 3: [("user", "twice")] * 2})
    assert found(conversation_prefixes(turns.limit(0))) == {}


def test_cells_of_the_double_array_lead_to_their_own_children():
    pick, tree, waiting, known = random.Random(8), DoubleArray(), [0], {}
    while waiting and len(known) < 3000:
        cell = waiting.pop(0)
        turns = pick.sample(range(5000), pick.choice([1, 1, 1, 2, 5, 60]))
        for turn, child in zip(turns, tree.add(cell, turns)):
            known[cell, turn] = child
            waiting.append(child)
    assert len(set(known.values())) == len(known)
    assert all(tree.child(cell, turn) == child for (cell, turn), child in known.items())
    assert all(tree.child(cell, turn) == known.get((cell, turn)) for cell in range(200) for turn in range(300))
