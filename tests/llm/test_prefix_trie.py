"""The conversation trie against a plain version over all prefixes."""

import hashlib
import random
import re

import pytest

from marketpulse.llm import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, node string, head string"


def plain_version(convs):
    """Every prefix with its members, without a trie."""
    members = {}
    for conv_id, turns in convs:
        turns = tuple(((t or (None, None))[0] or "", (t or (None, None))[1] or "") for t in turns or [])
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append((conv_id, len(turns) == d))
    rows = []
    for prefix, ids in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        children = [p for p in below if len(p) == len(prefix) + 1]
        leaves = sum(not any(q[:len(p)] == p and len(q) > len(p) for q in below) for p in below)
        saved = sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p)
        ends = ",".join(str(i) for i in sorted(i for i, end in ids if end))
        parent = min(i for i, _ in members[prefix[:-1]]) if prefix else None
        rows.append((min(i for i, _ in ids), len(prefix), parent, len(ids), len(children), leaves, saved,
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def convs():
    """Made-up turns: a very common first turn, copies, chats without turns, nulls and a repeated row."""
    rng = random.Random(6)
    out = []
    for i in range(160):
        turns = [(rng.choice(["user", "assistant"]), rng.choice(["a", "b c", " ", "", "d\te\nf", "same"])) for _ in range(rng.randint(0, 5))]
        out.append((i * 7919 - 100_000, ([("user", "hello you")] if i % 3 else []) + turns))
    out += [(5_000_000 + i, out[1][1]) for i in range(40)]
    return out + [(-1, None), (-2, []), (-3, [(None, None), None, ("user", None)]), out[4], (9, [("user", "x y")] * 60)]


@pytest.mark.parametrize("capacity", [1, 6, 1000])
def test_trie_equals_all_prefixes(spark, convs, capacity):
    frame = spark.createDataFrame([(*c, "n", "h") for c in [*convs, (None, [("user", "no id")])]], SCHEMA)
    got = sorted((tuple(r) for r in prefix_trie.trie_digest(frame, capacity).collect()), key=str)
    assert got == plain_version(convs)


def test_no_conversations_have_no_nodes(spark):
    assert prefix_trie.trie_digest(spark.createDataFrame([], SCHEMA)).count() == 0
