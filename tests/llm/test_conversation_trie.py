"""The prefix trie against one built in plain Python. All conversations are made up for the test."""

import collections
import hashlib
import random
import re

from bronzelake.llm.conversation_trie import MessageQueue, prefix_trie

# White space is that of ASCII; other blanks are part of a word.
WORD = re.compile(r"[^ \t-\r]+")
SCHEMA = "conv_id long, position long, role string, text string, depth string"


def plain(conversations):
    members = collections.defaultdict(list)
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
    out = set()
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        childless = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(WORD.findall(n[-1][1])) for n in below if n)
        ends = ",".join(map(str, sorted(i for i in ids if len(conversations[i]) == len(node))))
        out.add((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
            sum(n[:-1] == node for n in members if n), len(childless), saved, hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return out


def test_nodes_and_subtree_totals(spark):
    rng = random.Random(3)
    said = [("user", "hello there"), ("user", ""), ("assistant", "hello there"), ("assistant", "one two  three"), ("user", "é　x")]
    conversations = {i: [rng.choice(said[: 2 + i % 4]) for _ in range(rng.choice((0, 1, 2, 3, 4, 9)))] for i in range(60)}
    rows = [(i, d, role, text or None, "x") for i, turns in conversations.items() for d, (role, text) in enumerate(turns, 1)]
    rows += [(i, None, None, None, "x") for i, turns in conversations.items() if not turns]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    want = plain(conversations)
    for limit in (1, 5, 10_000):
        got = [tuple(r) for r in prefix_trie(turns, limit).collect()]
        assert len(got) == len(want) and set(got) == want


def test_no_conversations_and_only_empty_ones(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    only = prefix_trie(spark.createDataFrame([(5, None, None, None, "x")], SCHEMA)).collect()
    assert [tuple(r)[:7] for r in only] == [(5, 0, None, 1, 0, 1, 0)]


def test_queue_spills_and_keeps_order():
    rng = random.Random(1)
    queue, held, out = MessageQueue(room=10), [], []
    for _ in range(2_000):
        if held and rng.random() < 0.4:
            out.append(queue.first() == min(held))
            held.remove(queue.pop())
        else:
            held.append(message := (rng.randrange(50), rng.randrange(5)))
            queue.push(message)
    assert all(out) and [queue.pop() for _ in held] == sorted(held) and queue.first() is None
