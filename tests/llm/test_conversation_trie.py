"""The conversation tree against one built turn by turn. All conversations are made up."""

import hashlib
import random
from collections import defaultdict

from spendcast.llm.conversation_trie import conversation_trie, conversation_turns

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, depth string"


def tree_by_hand(conversations: list[tuple[int, list[tuple[str, str]]]]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations:
        turns = [(role or "", text or "") for role, text in turns or []]
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
        ends[tuple(turns)].append(conv_id)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, ids in members.items():
        size = len(node[-1][1].encode()) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(ids) - 1) * size
    return {(min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), children[node],
             leaves[node], saved[node],
             hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())
            for node, ids in members.items()}


def made_up(count: int) -> list[tuple[int, list[tuple[str, str]]]]:
    draw = random.Random(4)
    texts = ["hello", "é", "", None, "how much?", "a longer answer " * 5]
    found = [(k, [(draw.choice(["user", "assistant", None]), draw.choice(texts[:draw.randrange(2, 7)]))
                  for _ in range(draw.choice([0, 1, 2, 3, 5, 9]))]) for k in range(count)]
    found += [(count + k, [("user", "the same")] * 3) for k in range(count // 3)]
    found += [(5000 + k, [("user", "on and on")] * length) for k, length in
              enumerate([30, 31, 32, 33, 64, 65, 150])]
    return found + [(9000, None), (3, [("user", "an id used twice")])]


def test_tree_equals_one_built_turn_by_turn(spark):
    conversations = made_up(300)
    rows = [(k, turns, "x") for k, turns in conversations]
    for shard_turns in (10 ** 6, 400, 40):
        found = conversation_trie(spark.createDataFrame(rows, SCHEMA), shard_turns).collect()
        assert len(found) == len(set(found))
        assert set(map(tuple, found)) == tree_by_hand(conversations)


def test_small_tables(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    one = [(7, [], "x")]
    assert set(map(tuple, conversation_trie(spark.createDataFrame(one, SCHEMA)).collect())) \
        == tree_by_hand([(7, [])])


def test_messages_are_put_in_order(spark):
    rows = [(1, 2, "user", "c"), (1, None, None, "a"), (1, 1, "user", None), (1, 1, "user", None),
            (2, None, None, None)]
    found = conversation_turns(spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string")).collect()
    assert {x.conv_id: [tuple(t) for t in x.turns] for x in found} == {
        1: [("", "a"), ("user", ""), ("user", ""), ("user", "c")], 2: [("", "")]}
