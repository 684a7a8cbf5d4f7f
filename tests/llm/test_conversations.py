import random
import re
from collections import defaultdict
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from tessera.llm.conversations import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def expected(rows, rule):
    """The same tree from whole conversations, held in memory."""
    own = defaultdict(list)
    for conv_id, turn, role, text in rows:
        own[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(own):
        head, n = rule(c)
        turns = own.get(head, [])[:n] + own[c][n:]
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(c)
    out = set()
    for node, convs in members.items():
        below = [m for m in members if m[: len(node)] == node]
        children = [m for m in below if len(m) == len(node) + 1]
        leaves = [m for m in below if not any(x[: len(m)] == m and len(x) == len(m) + 1 for x in below)]
        saved = sum((len(members[m]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", m[-1][1])) for m in below if m)
        digest = sha256(",".join(map(str, ends[node])).encode()).hexdigest()
        parent = members[node[:-1]][0] if node else None
        out.add((convs[0], len(node), parent, len(convs), len(children), len(leaves), saved, digest))
    return out


def made_up(seed, n_convs, longest=8):
    """Invented chat turns from few texts, so that many beginnings are shared."""
    rng = random.Random(seed)
    texts = ["hi", "hello there", "", None, "a  b\tc", "fine, thanks", "é ü"]
    return [
        (c, rng.choice([t, t, t, None]) if rng.random() < 0.1 else t, rng.choice(["user", "assistant", None]) if rng.random() < 0.2 else "user", rng.choice(texts[: 2 + t]))
        for c in rng.sample(range(n_convs * 2), n_convs)
        for t in range(rng.randint(1, longest))
    ]


def distinct_numbers(rows):
    """Turns with equal numbers have no order of their own, so only equal ones may share theirs."""
    seen = {}
    return [r for r in rows if seen.setdefault(r[:2], r) == r]


@pytest.mark.parametrize("seed", [1, 2])
def test_tree_equals_the_one_of_rebuilt_conversations(spark, seed):
    rows = distinct_numbers(made_up(seed, 120))
    rows += rows[:9]  # repeated rows are turns of their own
    table = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    conv_id = F.col("conv_id")
    turns = F.crc32(conv_id.cast("string").cast("binary")) % 4
    got = prefix_tree(table, conv_id - conv_id % 20, turns)
    assert {tuple(r) for r in got.collect()} == expected(rows, lambda c: (c - c % 20, crc32(str(c).encode()) % 4))
    assert {tuple(r) for r in prefix_tree(table).collect()} == expected(rows, lambda c: (c, 0))


def test_a_conversation_longer_than_a_task(spark):
    rows = [(7, t, "user", f"w{t % 3}") for t in range(400)] + [(8, t, "user", f"w{t % 3}") for t in range(390)] + [(9, 0, "user", "w0")]
    got = {(r["conv_id"], r["depth"]): r for r in prefix_tree(spark.createDataFrame([(*r, "") for r in rows], SCHEMA)).collect()}
    assert len(got) == 401 and got[7, 0]["n_convs"] == 3 and got[7, 390]["n_convs"] == 2 and got[7, 391]["n_convs"] == 1
    assert got[7, 0]["saved_tokens"] == 2 + 389 and got[7, 0]["n_leaves"] == 1
    assert got[7, 390]["ends_sha256"] == sha256(b"8").hexdigest()


def test_no_conversation(spark):
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).collect() == []
    assert prefix_tree(spark.createDataFrame([(None, 1, "user", "x", "")], SCHEMA)).collect() == []


def test_a_conversation_without_turns_is_the_root(spark):
    table = spark.createDataFrame([(21, 0, "user", "x", "")], SCHEMA)
    got = prefix_tree(table, F.lit(20), F.lit(3)).collect()
    assert [tuple(r) for r in got] == [(21, 0, None, 1, 0, 1, 0, sha256(b"21").hexdigest())]
