"""Remove long passages that occur more than once, by sorting suffixes across the cluster.

A byte goes if a string of ``length`` bytes that covers it also starts anywhere else. Sorting
every suffix would move each byte hundreds of times, so one suffix stands for a
stretch of neighbouring ones:

1. Each string of ``length`` bytes has an *anchor*: the place in its first half with the
   least hash of the eight bytes there. Equal strings have their anchors at equal distances,
   so strings can only be equal if what follows their anchors is equal.
2. Anchors whose following bytes occur once, by their hash, are out.
3. The suffixes at the others are sorted in runs where the texts lie, exchanged by key range
   with shared prefixes left out, and merged by loser trees that pass on the known prefixes.
4. Neighbours in that order that share enough are compared by what precedes their anchors,
   which decides for every string whether it occurs again.

Where one passage is so frequent that its anchors would fill a key range alone, each copy still brings
its own text at the passage's two edges. These *crowded* anchors are not sorted: each task notes every
different string of theirs once, and the notes are compared in tasks chosen by the string's digest.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import store, task_count, text_or_empty
from tessera.llm.frontcoding import decode_run, encode_run, merge_runs

REPEAT_BYTES = 400
_GRAM = 8
# Starts handled at a time, so that a long text takes no more memory than this needs.
_BLOCK = 1 << 20
# Suffixes in a sorted run before it is sent off.
_RUN = 50_000
# Anchors with equal bytes behind them that a key range always has room for.
_ROOM = 1_000
# Strings of crowded anchors that are compared at a time, for each suffix of a run.
_STRINGS = 20
# Groups that strings are dealt into, for each task of a shuffle.
_STRING_GROUPS = 4
_MIX = np.uint64(0x9E3779B97F4A7C15)
_HIGH = np.uint64(0xFFFFFFFF00000000)
_LOW = np.uint64(0xFFFFFFFF)


def anchors(data: bytes, length: int = REPEAT_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of all strings of ``length`` bytes in ``data``.

    Returns each anchor's place and the first and last start of the strings that have it.
    """
    window = length // 2
    n_starts = len(data) - length + 1
    places, firsts = [], []
    for at in range(0, max(n_starts, 0), _BLOCK):
        n = min(_BLOCK, n_starts - at)
        size = n + window - 1
        grams = np.ndarray((size,), "<u8", buffer=data, offset=at, strides=(1,))
        keys = (grams * _MIX) & _HIGH | np.arange(size, dtype=np.uint64)
        padded = np.full(-(-size // window) * window, np.iinfo(np.uint64).max)
        padded[:size] = keys
        blocks = padded.reshape(-1, window)
        to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        from_start = np.minimum.accumulate(blocks, axis=1).ravel()
        least = np.minimum(to_end[:n], from_start[window - 1 : window - 1 + n])
        place = (least & _LOW).astype(np.int64) + at
        change = np.flatnonzero(np.diff(place, prepend=places[-1][-1] if places else -1))
        if len(change):
            places.append(place[change])
            firsts.append(change + at)
    if not places:
        none = np.zeros(0, np.int64)
        return none, none, none
    first = np.concatenate(firsts)
    return np.concatenate(places), first, np.append(first[1:] - 1, n_starts - 1)


def _anchor_table(docs: DataFrame, length: int) -> DataFrame:
    """One row per anchor: the hash of the bytes that follow it, the first of them as a number, and
    how far before it the farthest and the nearest of its strings start."""
    follow = length - length // 2 + 1

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                columns = defaultdict(list)
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1)):
                    data = text.as_buffer().to_pybytes() if len(text.as_buffer()) >= length else b""
                    place, first, last = anchors(data, length)
                    if not len(place):
                        continue
                    hashes = [xxhash.xxh3_64_intdigest(data[p : p + follow]) for p in place.tolist()]
                    columns["hash"].append(np.array(hashes, np.uint64).view(np.int64))
                    head = np.ndarray((len(data) - _GRAM + 1,), ">u8", buffer=data, strides=(1,))[place]
                    columns["head"].append((head >> np.uint64(1)).astype(np.int64))
                    columns["doc_id"].append(np.full(len(place), doc_id, np.int64))
                    columns["place"].append(place)
                    columns["farthest"].append((place - first).astype(np.int32))
                    columns["nearest"].append((place - last).astype(np.int32))
                if columns:
                    yield pa.RecordBatch.from_pydict({k: np.concatenate(v) for k, v in columns.items()})

    return docs.where("doc_id is not null").mapInArrow(find, "hash long, head long, doc_id long, place long, farthest int, nearest int")


_RUN_SCHEMA = (
    "part long, shared binary, lengths binary, tails binary, before binary, before_lengths binary, "
    "doc_ids binary, firsts binary, lasts binary, copied binary"
)
_RUN_ARROW = pa.schema([(f.split()[0], pa.int64() if f.endswith("long") else pa.binary()) for f in _RUN_SCHEMA.split(", ")])


def _pack(part: int, items: list) -> dict:
    """A run's row; items are (after, before, doc_id, first, last, copied) in order."""
    shared, lengths, tails = encode_run([x[0] for x in items])
    return {
        "part": part,
        "shared": shared,
        "lengths": lengths,
        "tails": tails,
        "before": b"".join(x[1] for x in items),
        "before_lengths": np.array([len(x[1]) for x in items], "<u4").tobytes(),
        "doc_ids": np.array([x[2] for x in items], "<i8").tobytes(),
        "firsts": np.array([x[3] for x in items], "<i8").tobytes(),
        "lasts": np.array([x[4] for x in items], "<i8").tobytes(),
        "copied": np.array([x[5] for x in items], "u1").tobytes(),
    }


def _note_strings(crowded: dict, length: int, first_part: int, groups: int) -> tuple[list[dict], list]:
    """Every different string of the crowded anchors once, as rows dealt out by its digest.

    ``crowded`` maps the bytes that an anchor's strings cover to the places where they lie. A string
    found at one place is noted with it, one found at several with -1. What the latter cover is settled
    and comes second, as items for ``_pack``.
    """
    digests = b"".join(xxhash.xxh3_128_digest(covered[i : i + length]) for covered in crowded for i in range(len(covered) - length + 1))
    digests = np.frombuffer(digests, "S16")
    sizes = np.array([len(covered) - length + 1 for covered in crowded])
    ends = np.cumsum(sizes)
    doc_ids = np.repeat(np.array([at[0][0] for at in crowded.values()], np.int64), sizes)
    starts = np.arange(len(digests)) + np.repeat(np.array([at[0][1] for at in crowded.values()], np.int64) - ends + sizes, sizes)
    copied = np.repeat(np.array([len(at) > 1 for at in crowded.values()]), sizes)
    _, one, which = np.unique(digests, return_index=True, return_inverse=True)
    again = (np.bincount(which, weights=1 + copied) > 1)[which]

    settled = []
    for at, low, high in zip(crowded.values(), (ends - sizes).tolist(), ends.tolist()):
        found = np.flatnonzero(again[low:high])
        if len(found):
            settled += [(b"", b"", doc_id, first + int(found[0]), first + int(found[-1]), True) for doc_id, first in at]

    digests, doc_ids, starts = digests[one], doc_ids[one], np.where(again, -1, starts)[one]
    group = np.frombuffer(digests.tobytes(), "<u4")[::4] % groups
    order = np.argsort(group, kind="stable")
    rows = []
    for part in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
        values = {"tails": digests[part], "doc_ids": doc_ids[part], "firsts": starts[part]}
        rows.append({"part": first_part + int(group[part[0]])} | {k: v.tobytes() for k, v in values.items()})
    return rows, settled


def _sort_runs(length: int, splits: np.ndarray, groups: int):
    """Sort the suffixes at the anchors of a task's texts into front-coded runs, one per key range.

    Anchors with the same bytes around them stand in a run once, marked as copied. Where the
    others lie is then settled; they travel in rows of their own, dealt over all tasks. Strings
    of crowded anchors are noted instead, in ``groups`` parts that follow the key ranges.
    """

    def send(found: dict, settled: int) -> pa.RecordBatch:
        by_part, copies = defaultdict(list), []
        heads = np.array([int.from_bytes(after[:_GRAM], "big") >> 1 for after, _ in found], np.int64)
        for (context, at), part in zip(found.items(), np.searchsorted(splits, heads, "right").tolist()):
            by_part[part].append((*context, *at[0], len(at) > 1))
            copies += [(b"", b"", *x, True) for x in at[1:]]
        rows = [_pack(part, sorted(items)) for part, items in by_part.items()]
        if copies:
            rows.append(_pack(settled, copies))
        return pa.RecordBatch.from_pylist(rows, schema=_RUN_ARROW)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        settled, size, strings = -1 - (TaskContext.get().partitionId() << 20), 0, 0
        found, crowded = defaultdict(list), defaultdict(list)

        def send_strings() -> pa.RecordBatch:
            rows, copies = _note_strings(crowded, length, len(splits) + 1, groups)
            return pa.RecordBatch.from_pylist(rows + [_pack(settled, copies)] * bool(copies), schema=_RUN_ARROW)

        for batch in batches:
            for doc_id, text, stretches in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                if not stretches.is_valid:
                    continue
                data = text.as_buffer().to_pybytes()
                place, farthest, nearest = (stretches.values.field(i).to_numpy() for i in range(3))
                is_crowded = stretches.values.field(3).to_pylist()
                for place, first, last, many in zip(place.tolist(), (place - farthest).tolist(), (place - nearest).tolist(), is_crowded):
                    if many:
                        at = crowded[data[first : last + length]]
                        strings += 1 if at else last - first + 1
                        at.append((doc_id, first))
                        if strings >= _STRINGS * _RUN:
                            yield send_strings()
                            settled, strings = settled - 1, 0
                            crowded.clear()
                    else:
                        found[data[place : last + length], data[first:place]].append((doc_id, first, last))
                        size += 1
                if size >= _RUN:
                    yield send(found, settled)
                    settled, size = settled - 1, 0
                    found.clear()
        if found:
            yield send(found, settled)
            settled -= 1
        if crowded:
            yield send_strings()

    return sort


def repeated_starts(shared: np.ndarray, before: list[bytes], lows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest and farthest distance before each anchor at which a string starts that occurs again.

    The anchors differ from each other and are in the order of what follows them;
    ``shared[i]`` is the prefix that ``i`` has in common with ``i - 1``. Strings that start ``d``
    before their anchors are equal if these agree in ``length - d`` bytes after and ``d``
    bytes before; ``lows`` is each anchor's least ``d``. -1 stands for none.
    """
    n = len(before)
    near, far = np.full(n, -1), np.full(n, -1)
    highs = np.array([len(b) for b in before], np.int64)
    reach = int(highs.max(initial=0))
    backwards = np.zeros((n, reach), np.uint8)
    for i, b in enumerate(before):
        backwards[i, : len(b)] = np.frombuffer(b, np.uint8)[::-1]
    same_before = np.zeros(n, np.int64)
    for d in range(reach + 1):
        if d:
            same_before = np.unique(same_before * 256 + backwards[:, d - 1], return_inverse=True)[1]
        live = np.flatnonzero((lows <= d) & (d <= highs))
        group = np.cumsum(shared < length - d)[live] * n + same_before[live]
        _, where, count = np.unique(group, return_inverse=True, return_counts=True)
        again = live[count[where] > 1]
        far[again] = d
        near[again[near[again] < 0]] = d
    return near, far


def _merge_runs(length: int, ranges: int):
    """Merge the runs of one key range and give the stretches of bytes that occur again.

    Parts from ``ranges`` on hold notes of strings, and those below 0 what is settled.
    """
    follow = length - length // 2 + 1

    def merge(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        column = lambda name, kind: np.concatenate([np.frombuffer(r[name], kind) for r in rows])
        doc_ids, firsts = column("doc_ids", "<i8"), column("firsts", "<i8")
        if rows[0]["part"] >= ranges:
            which = np.unique(column("tails", "S16"), return_inverse=True)[1]
            keep = (np.bincount(which) > 1)[which] & (firsts >= 0)
            return pa.table({"doc_id": doc_ids[keep], "start": firsts[keep], "end": firsts[keep] + length})
        lasts = column("lasts", "<i8")
        if rows[0]["part"] < 0:
            return pa.table({"doc_id": doc_ids, "start": firsts, "end": lasts + length})

        runs = [decode_run(r["shared"], r["lengths"], r["tails"]) for r in rows]
        ends = np.cumsum(column("before_lengths", "<u4").astype(np.int64))
        all_before = b"".join(r["before"] for r in rows)
        offsets = np.cumsum([0] + [len(strings) for strings, _ in runs]).tolist()
        starts, stops = [0, *ends[:-1].tolist()], ends.tolist()

        # Contexts in order; each item points to its own.
        context_of, context = np.zeros(len(ends), np.int64), {}
        shared, before, lows, item_of = [], [], [], []
        after, group = b"", -1
        for run, place, known in merge_runs(runs):
            item, string = offsets[run] + place, runs[run][0][place]
            if known < len(string) or known < len(after) or group < 0:
                after, group = string, group + 1
            own = all_before[starts[item] : stops[item]]
            at = context.setdefault((group, own), len(context))
            if at == len(shared):
                shared.append(known)
                before.append(own)
                lows.append(length - len(string))
                item_of.append(item)
            context_of[item] = at
        shared, lows = np.array(shared), np.array(lows)
        highs = np.array([len(b) for b in before])
        settled = np.bincount(context_of, weights=1 + column("copied", "u1"), minlength=len(before)) > 1
        near, far = np.where(settled, lows, -1), np.where(settled, highs, -1)

        # What is left may share a part of its strings with neighbours.
        cluster = np.cumsum(shared < follow) - 1
        members, open_ = np.bincount(cluster), np.bincount(cluster, weights=~settled)
        chosen = np.flatnonzero(((members > 1) & (open_ > 0))[cluster])
        cuts = np.flatnonzero(np.diff(cluster[chosen], prepend=-1))
        cuts = [*cuts[np.flatnonzero(np.diff(cuts // _RUN, prepend=-1))].tolist(), len(chosen)]
        for low, high in zip(cuts, cuts[1:]):
            part = chosen[low:high]
            n, f = repeated_starts(shared[part], [before[i] for i in part], lows[part], length)
            found = ~settled[part]
            near[part[found]], far[part[found]] = n[found], f[found]

        near, far, place = near[context_of], far[context_of], firsts + highs[context_of]
        keep = far >= 0
        return pa.table({"doc_id": doc_ids[keep], "start": (place - far)[keep], "end": (place - near + length)[keep]})

    return merge


def _exchanged_runs(docs: DataFrame, length: int) -> tuple[DataFrame, int]:
    """The rows that tasks exchange, to be grouped by ``part``, and the number of key ranges."""
    found = store(_anchor_table(docs, length), "anchors")
    repeated = store(found.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "repeated-hashes")
    parts = task_count(docs.sparkSession)
    range_size = (repeated.agg(F.sum("n")).first()[0] or 0) / parts
    repeated = repeated.select("hash", (F.col("n") > max(range_size, _ROOM)).alias("crowded"))
    candidates = store(found.join(repeated, "hash").drop("hash"), "repeated-anchors")
    sorted_ones = candidates.where("not crowded")
    splits = sorted_ones.approxQuantile("head", [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else []
    splits = np.unique(np.array(splits or [], np.int64))
    stretches = candidates.groupBy("doc_id").agg(F.collect_list(F.struct("place", "farthest", "nearest", "crowded")).alias("stretches"))
    # An outer join, so that Spark deals out the texts once for this and for cutting them.
    dealt = docs.join(stretches, "doc_id", "left")
    return dealt.mapInArrow(_sort_runs(length, splits, _STRING_GROUPS * parts), _RUN_SCHEMA), len(splits) + 1


def repeated_spans(docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """Every stretch of bytes that strings of ``length`` bytes occurring elsewhere cover.

    ``docs`` has ``doc_id`` and the text's bytes ``data``. Returns ``doc_id``, ``start`` and ``end`` ; stretches of one document may overlap
    or touch.
    """
    runs, ranges = _exchanged_runs(docs, length)
    return runs.groupBy("part").applyInArrow(_merge_runs(length, ranges), "doc_id long, start long, end long")


def remove_repeats(docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that also starts anywhere else.

    Strings are judged on the input, never span two documents, and may repeat within one or
    overlap themselves. Returns ``doc_id``, ``n_bytes``, ``spans`` (the cut stretches in order,
    neither overlapping nor touching) and ``kept`` (the other bytes, joined; a cut may
    fall inside a character).

    Null texts are empty, shorter ones come back whole. Different texts need different ids;
    a row repeated with its id is a repeat like any other. A row without id keeps its
    text. An empty table gives an empty result.
    """
    texts = docs.select("doc_id", text_or_empty().cast("binary").alias("data"))
    spans = repeated_spans(texts, length).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("found"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, merged, sizes = [], [], []
            for text, found in zip(batch.column(1), batch.column(2).to_pylist()):
                data = text.as_buffer().to_pybytes()
                spans = []
                for span in found or ():
                    if spans and span["start"] <= spans[-1]["end"]:
                        spans[-1]["end"] = max(spans[-1]["end"], span["end"])
                    else:
                        spans.append(span)
                if spans:
                    edges = [0, *(x for s in spans for x in (s["start"], s["end"])), len(data)]
                    data_kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                else:
                    data_kept = data
                sizes.append(len(data))
                merged.append(spans)
                kept.append(data_kept)
            span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(merged, span_type), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "spans", "kept"],
            )

    return texts.join(spans, "doc_id", "left").mapInArrow(cut, "doc_id long, n_bytes long, spans array<struct<start long, end long>>, kept binary")
