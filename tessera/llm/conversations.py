"""The tree of shared beginnings of conversations, from fingerprints that can be combined.

A sequence of turns is fingerprinted by ``p -> p * base + turn`` modulo a prime. Such steps form
a monoid: two stretches combine from their fingerprints and lengths alone. So a long
conversation may be scanned in pieces, and one that is put together from the head of another and
the rest of its own gets the fingerprints of all its beginnings without being built.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import store, text_or_empty
from tessera.operators.lookup import broadcast_small

# Products of two numbers below these primes fit a long.
_PRIMES = (2_147_483_647, 2_147_483_629)
# A base is given up for the next one if two different conversations share a fingerprint under it.
_BASES = (1_000_003, 1_500_007, 715_827_883, 998_244_353)
_STEP = "task long, conv_id long, place long, turn_hash long, words long, before long, " + ", ".join(
    f"power{j} long, inverse{j} long, print{j} long" for j in (0, 1)
)
_NODE = ["depth", "print0", "print1", "turn_hash"]
_EMPTY_DIGEST = sha256(b"").hexdigest()


def hashed_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role``, a hash of role and text, and the number of words of every turn.

    Equal hashes are proven to mean equal turns: the least and the greatest text of each hash are
    compared, and if any differ, another seed is tried. Texts are combined within tasks first.
    """
    turns = conversations.where("conv_id is not null").select("conv_id", "turn", text_or_empty("role").alias("role"), text_or_empty().alias("text"))
    seed = 0
    while True:
        hashed = turns.withColumn("turn_hash", F.xxhash64(F.lit(seed), "role", "text"))
        whole = F.struct("role", "text")
        spread = hashed.groupBy("turn_hash").agg(F.min(whole).alias("least"), F.max(whole).alias("greatest"))
        if spread.where("least <> greatest").isEmpty():
            return hashed.select("conv_id", "turn", "role", "turn_hash", F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
        seed += 1


def _scan(base: int):
    """Number the turns of each conversation's stretch in a task, and fingerprint its beginnings."""
    (m0, m1), (i0, i1) = _PRIMES, [pow(base, -1, m) for m in _PRIMES]
    names = [f.split()[0] for f in _STEP.split(", ")]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, current = TaskContext.get().partitionId(), None
        for batch in batches:
            rows = []
            for conv_id, turn_hash, words in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if conv_id != current:
                    current, place, before = conv_id, 0, 0
                    power0 = power1 = inverse0 = inverse1 = 1
                    print0 = print1 = 0
                place += 1
                power0, power1 = power0 * base % m0, power1 * base % m1
                inverse0, inverse1 = inverse0 * i0 % m0, inverse1 * i1 % m1
                print0, print1 = (print0 * base + turn_hash) % m0, (print1 * base + turn_hash) % m1
                rows.append((task, conv_id, place, turn_hash, words, before, power0, inverse0, print0, power1, inverse1, print1))
                before = turn_hash
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    return scan


def _joined(first: dict | None, second: dict) -> dict:
    """The product of two neighbouring stretches of one conversation."""
    if first is None or first["conv_id"] != second["conv_id"]:
        return second
    out = second | {"place": first["place"] + second["place"]}
    for j, m in enumerate(_PRIMES):
        out[f"print{j}"] = (first[f"print{j}"] * second[f"power{j}"] + second[f"print{j}"]) % m
        out[f"power{j}"] = first[f"power{j}"] * second[f"power{j}"] % m
        out[f"inverse{j}"] = first[f"inverse{j}"] * second[f"inverse{j}"] % m
    return out


def fingerprinted_turns(hashed: DataFrame, base: int = _BASES[0]) -> DataFrame:
    """Each turn's ``place`` in its conversation (from 1) and the fingerprint of the turns up to it.

    Turns are ordered by ``turn``, null first; those with the same number by role and hash. The rows
    are cut into ranges, so that a conversation of any length is spread over tasks; what one
    range hands to the next is a single product.
    """
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "turn_hash"]
    tasks = int(hashed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = hashed.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
    steps = store(ranged.select("conv_id", "turn_hash", "words").mapInArrow(_scan(base), _STEP), "turn-stretches")

    # One row for each range reaches the driver.
    last = steps.groupBy("task").agg(F.max_by(F.struct("*"), F.struct("conv_id", "place")).alias("last")).select("last.*").collect()
    handed, carried = [], None
    for row in sorted((r.asDict() for r in last), key=lambda r: r["task"]):
        if carried:
            handed.append(carried | {"task": row["task"]})
        carried = _joined(carried, row)
    if not handed:
        return steps.drop("task")
    fields = ["place", "turn_hash", *(f"{c}{j}" for j in (0, 1) for c in ("power", "inverse", "print"))]
    rows = [(h["task"], h["conv_id"], *(h[f] for f in fields)) for h in handed]
    first = hashed.sparkSession.createDataFrame(rows, "task long, conv_id long, " + ", ".join(f"first_{f} long" for f in fields))
    both = steps.join(broadcast_small(first, row_bound=len(rows)), ["task", "conv_id"], "left")
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    columns = {
        "place": F.col("place") + F.coalesce("first_place", zero),
        "before": F.when(F.col("place") == 1, F.coalesce("first_turn_hash", zero)).otherwise(F.col("before")),
    }
    for j, m in enumerate(_PRIMES):
        columns[f"print{j}"] = (F.coalesce(f"first_print{j}", zero) * F.col(f"power{j}") + F.col(f"print{j}")) % m
        for c in ("power", "inverse"):
            columns[f"{c}{j}"] = F.coalesce(f"first_{c}{j}", one) * F.col(f"{c}{j}") % m
    return both.select("conv_id", "turn_hash", "words", *[c.alias(k) for k, c in columns.items()])


def rebuilt_beginnings(turns: DataFrame, heads: DataFrame) -> DataFrame:
    """All beginnings of conversations whose first turns are replaced by those of others.

    ``turns`` comes from ``fingerprinted_turns``. ``heads`` has, once for each ``conv_id``, the ``head_id`` it
    takes its first ``head_turns`` turns from; its own turns after as many follow. Heads shorter
    than that are taken whole, absent ones give none. Returns a row for each beginning, the
    empty one included: ``conv_id``, ``depth``, its fingerprint, hash and words of its last turn,
    the hash ``before`` that, and whether it ``ends`` the conversation.
    """
    lengths = store(turns.groupBy("conv_id").agg(F.max("place").alias("turns")), "conversation-lengths")
    heads = heads.join(lengths, "conv_id").join(lengths.select(F.col("conv_id").alias("head_id"), F.col("turns").alias("available")), "head_id", "left")
    heads = heads.withColumn("taken", F.least("head_turns", F.coalesce("available", F.lit(0).cast("long"))))

    # Fingerprints at the cut: of the head up to it, and of the conversation's own turns that are left out.
    cut = turns.select("conv_id", "place", "turn_hash", "inverse0", "inverse1", "print0", "print1")
    of_head = cut.select(F.col("conv_id").alias("head_id"), F.col("place").alias("taken"), F.col("turn_hash").alias("joint"), F.col("print0").alias("head0"), F.col("print1").alias("head1"))
    of_own = cut.select("conv_id", F.col("place").alias("head_turns"), *[F.col(f"{c}{j}").alias(f"own_{c}{j}") for j in (0, 1) for c in ("inverse", "print")])
    heads = heads.join(of_head, ["head_id", "taken"], "left").join(of_own, ["conv_id", "head_turns"], "left")
    zero = F.lit(0).cast("long")
    shift = [
        F.pmod(F.coalesce(f"head{j}", zero) - F.coalesce(f"own_print{j}", zero), F.lit(m)) * F.coalesce(f"own_inverse{j}", zero + 1) % m
        for j, m in enumerate(_PRIMES)
    ]
    length = F.col("taken") + F.greatest(F.col("turns") - F.col("head_turns"), zero)
    heads = heads.select("conv_id", "head_id", "head_turns", "taken", F.coalesce("joint", zero).alias("joint"), length.alias("length"), *[s.alias(f"shift{j}") for j, s in enumerate(shift)])
    heads = store(heads, "conversation-heads")

    columns = ["conv_id", "depth", "print0", "print1", "turn_hash", "words", "before"]
    empty = heads.select("conv_id", *[zero.alias(c) for c in columns[1:]], (F.col("length") == 0).alias("ends"))
    borrowed = heads.select("conv_id", "head_id", "taken", "length").where("taken > 0")
    borrowed = borrowed.join(turns.withColumnRenamed("conv_id", "head_id"), "head_id").where("place <= taken")
    borrowed = borrowed.withColumn("depth", F.col("place")).select(*columns, (F.col("place") == F.col("length")).alias("ends"))
    own = turns.join(heads.drop("head_id"), "conv_id").where("place > head_turns")
    depth = F.col("taken") + F.col("place") - F.col("head_turns")
    own = own.select(
        "conv_id",
        depth.alias("depth"),
        *[((F.col(f"print{j}") + F.col(f"power{j}") * F.col(f"shift{j}")) % m).alias(f"print{j}") for j, m in enumerate(_PRIMES)],
        "turn_hash",
        "words",
        F.when(F.col("place") == F.col("head_turns") + 1, F.col("joint")).otherwise(F.col("before")).alias("before"),
        (depth == F.col("length")).alias("ends"),
    )
    return empty.unionByName(borrowed).unionByName(own)


def _digests(rows: DataFrame) -> DataFrame:
    """For each node the SHA-256 of the ids that end there, in order, joined by commas.

    Ids stream through one hash after the other, so a node where very many end needs no more memory.
    """
    schema = pa.schema([(c, pa.int64()) for c in _NODE] + [("ends_sha256", pa.string())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            done = []
            for *node, conv_id in zip(*(c.to_pylist() for c in batch.columns)):
                if node == current:
                    running.update(b",%d" % conv_id)
                    continue
                if current:
                    done.append((*current, running.hexdigest()))
                current, running = node, sha256(b"%d" % conv_id)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), schema.types)], schema=schema)
        if current:
            yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip((*current, running.hexdigest()), schema.types)], schema=schema)

    ends = rows.where("ends").select(*_NODE, "conv_id")
    return ends.repartition(*_NODE).sortWithinPartitions(*_NODE, "conv_id").mapInArrow(digest, ", ".join(f"{c} long" for c in _NODE) + ", ends_sha256 string")


def _sum_below(nodes: DataFrame, deepest: int) -> DataFrame:
    """Add ``leaves`` and ``saved`` of all nodes below to those of each node.

    Sums reach twice as far in each round: a node hands what it has gathered to the ancestor just
    beyond its reach. So the rounds grow with the logarithm of the depth.
    """
    reach = 1
    nodes = nodes.withColumn("up", F.col("parent"))
    while reach <= deepest:
        given = nodes.where(F.col("depth") >= reach).groupBy(F.col("up").alias("conv_id"), (F.col("depth") - reach).alias("depth"))
        given = given.agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        further = nodes.select(F.col("conv_id").alias("up"), (F.col("depth") + reach).alias("depth"), F.col("up").alias("next_up"))
        low = nodes.where(F.col("depth") >= 2 * reach).join(further, ["up", "depth"]).drop("up").withColumnRenamed("next_up", "up")
        high = nodes.where(F.col("depth") < 2 * reach).withColumn("up", F.lit(None).cast("long"))
        nodes = low.unionByName(high).join(given, ["conv_id", "depth"], "left")
        for c in ("leaves", "saved"):
            nodes = nodes.withColumn(c, F.col(c) + F.coalesce(f"more_{c}", F.lit(0).cast("long"))).drop(f"more_{c}")
        nodes = store(nodes, "tree-sums")
        reach *= 2
    return nodes.drop("up")


def _beginnings(hashed: DataFrame, base: int, head_id: Column | None, head_turns: Column | None) -> tuple[DataFrame, DataFrame]:
    """All beginnings of all conversations, and one row for each that differs by its fingerprint."""
    turns = store(fingerprinted_turns(hashed, base), "fingerprinted-turns")
    heads = turns.select("conv_id").distinct().select(
        "conv_id",
        (F.col("conv_id") if head_id is None else head_id).cast("long").alias("head_id"),
        (F.lit(0) if head_turns is None else head_turns).cast("long").alias("head_turns"),
    )
    rows = store(rebuilt_beginnings(turns, heads), "beginnings")
    found = rows.groupBy(*_NODE).agg(
        F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs"),
        F.max("words").alias("words"),
        F.min("before").alias("before"),
        F.max("before").alias("before_too"),
    )
    return rows, store(found, "tree-nodes")


def prefix_tree(conversations: DataFrame, head_id: Column | None = None, head_turns: Column | None = None) -> DataFrame:
    """One row for each different beginning of the conversations, as a tree with its root.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. With ``head_id`` and ``head_turns``, both
    from ``conv_id``, each conversation first gets its first turns from another (see ``rebuilt_beginnings``).
    Returns ``conv_id`` (the smallest conversation that begins so) and ``depth``, which name the node,
    ``parent_conv_id`` (null for the root), ``n_convs`` (conversations that begin so), ``n_children``,
    ``n_leaves`` and ``saved_tokens`` (the childless nodes and the words that need no second
    encoding, in the node's subtree), and ``ends_sha256`` (digest of the conversations that end there).

    Conversations fall together by fingerprint and last turn. That each such group also agrees
    in the turn before proves, from the root down, that its members are equal throughout; if one
    doesn't, all are fingerprinted anew on another base. Null roles and texts are empty, rows without
    ``conv_id`` are left out, repeated rows are turns like any other, other columns are ignored.
    An empty table gives an empty result.
    """
    hashed = store(hashed_turns(conversations), "hashed-turns")
    for base in _BASES:
        rows, found = _beginnings(hashed, base, head_id, head_turns)
        if found.where("before <> before_too").isEmpty():
            break
    else:
        raise ArithmeticError("different conversations share a fingerprint on every base")
    found = found.join(_digests(rows), _NODE, "left")

    # The parent's fingerprint is this one without its last turn.
    above = [F.pmod(F.col(f"print{j}") - F.pmod("turn_hash", F.lit(m)), F.lit(m)) * pow(base, -1, m) % m for j, m in enumerate(_PRIMES)]
    linked = found.where("depth > 0").select(
        "conv_id", (F.col("depth") - 1).alias("depth"), *[p.alias(f"print{j}") for j, p in enumerate(above)], F.col("before").alias("turn_hash"),
        "n_convs", "words", "ends_sha256",
    )
    parents = found.select(*_NODE, F.col("conv_id").alias("parent"))
    linked = linked.join(parents, _NODE).withColumn("depth", F.col("depth") + 1).drop("print0", "print1", "turn_hash")
    root = found.where("depth = 0").select("conv_id", "depth", "n_convs", "words", "ends_sha256", F.lit(None).cast("long").alias("parent"))
    linked = store(linked.unionByName(root), "linked-nodes")
    children = linked.where("depth > 0").groupBy(F.col("parent").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = linked.join(children, ["conv_id", "depth"], "left").fillna(0, ["n_children"]).fillna(_EMPTY_DIGEST, ["ends_sha256"])
    nodes = nodes.withColumn("leaves", (F.col("n_children") == 0).cast("long")).withColumn("saved", (F.col("n_convs") - 1) * F.col("words"))
    deepest = linked.agg(F.max("depth")).first()[0] or 0
    return _sum_below(nodes, deepest).select(
        "conv_id", "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children",
        F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"), "ends_sha256",
    )
