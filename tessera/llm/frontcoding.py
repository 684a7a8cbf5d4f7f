"""Sorted runs of byte strings: front coding, and merging that never re-compares a known prefix."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_STEPS = (256, 128, 64, 32, 16, 8, 4, 2, 1)


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """How many leading bytes ``a`` and ``b`` share, given that the first ``known`` are equal."""
    end = min(len(a), len(b))
    for step in _STEPS:
        while known < end and a[known : known + step] == b[known : known + step]:
            known += step
    return min(known, end)


def encode_run(strings: list[bytes]) -> tuple[bytes, bytes, bytes]:
    """A sorted run as shared prefix lengths, remaining lengths (both uint32) and remaining bytes."""
    shared = np.zeros(len(strings), "<u4")
    for i in range(1, len(strings)):
        shared[i] = common_prefix(strings[i - 1], strings[i])
    tails = [s[n:] for s, n in zip(strings, shared.tolist())]
    return shared.tobytes(), np.array([len(t) for t in tails], "<u4").tobytes(), b"".join(tails)


def decode_run(shared: bytes, lengths: bytes, tails: bytes) -> tuple[list[bytes], list[int]]:
    """The strings of an encoded run, and each one's prefix shared with the one before it."""
    strings, last, at = [], b"", 0
    prefixes = np.frombuffer(shared, "<u4").tolist()
    for n, size in zip(prefixes, np.frombuffer(lengths, "<u4").tolist()):
        last = last[:n] + tails[at : at + size]
        at += size
        strings.append(last)
    return strings, prefixes


def merge_runs(runs: list[tuple[list[bytes], list[int]]]) -> Iterator[tuple[int, int, int]]:
    """Merge sorted runs with a loser tree.

    Yields ``(run, place, shared)`` in order, ``shared`` being the prefix that the string
    has in common with the one before it. Each player carries the length of the prefix it
    shares with the string that last beat it. Of two players the one with the longer such
    prefix is smaller, with no byte looked at; on a tie the comparison begins behind it.
    """
    k = len(runs)
    place, known = [0] * k, [0 if strings else -1 for strings, _ in runs]
    loser = [-1] * k

    def play(a: int, b: int) -> tuple[int, int]:
        """The winner and the loser; an exhausted run (-1) loses."""
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        if known[a] < 0:
            return a, b
        x, y = runs[a][0][place[a]], runs[b][0][place[b]]
        n = common_prefix(x, y, known[a])
        if x[n : n + 1] <= y[n : n + 1]:
            known[b] = n
            return a, b
        known[a] = n
        return b, a

    winners = [-1] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        winners[node], loser[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if k > 1 else 0
    while k and known[best] >= 0:
        yield best, place[best], known[best]
        place[best] += 1
        strings, shared = runs[best]
        known[best] = shared[place[best]] if place[best] < len(strings) else -1
        node = (best + k) // 2
        while node:
            best, loser[node] = play(best, loser[node])
            node //= 2
