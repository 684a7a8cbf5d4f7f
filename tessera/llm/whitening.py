"""Whiten embeddings along their leading components, found by filtered subspace iteration.

The covariance matrix is only ever applied, in passes over the stored vectors: each task multiplies its
centred rows with a narrow block and back, and the products are summed in two steps. A Chebyshev
polynomial of such passes damps the unwanted part of the spectrum.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import store

COMPONENTS = 32
GRID = 64
ORIGIN = 1_000_000
# Directions that are iterated beside the wanted ones; they hold the edge of the spectrum.
SPARE = 16
DEGREE = 10
# A component is certified when this share of the greatest variance, at most, leaves its direction.
RESIDUAL = 1e-13
_ENOUGH = 1e-10
_CYCLES = 200
_BLOCK_BYTES = 4 << 20
_SUMS = 32


def gridded(embeddings: DataFrame, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``vec_id`` and the whole-number vector ``x`` = floor(64 * entry) + 1000000 of every usable row.

    Left out are null and empty vectors, those with a null, NaN or infinite entry, and those
    whose length is not the most frequent one (of equally frequent ones, the greatest).
    """
    entries = F.col(vector)
    finite = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = embeddings.where(entries.isNotNull() & (F.size(entries) > 0) & finite)
    sizes = usable.groupBy(F.size(entries).alias("size")).agg(F.count(F.lit(1)).alias("n"))
    size = sizes.agg(F.max(F.struct("n", "size")).alias("most")).first()["most"]
    x = F.transform(entries, lambda c: F.floor(c.cast("double") * GRID).cast("long") + ORIGIN)
    return usable.where(F.size(entries) == (size["size"] if size else 0)).select(F.col(id_column).alias("vec_id"), x.alias("x"))


def _rows(column: pa.Array) -> np.ndarray:
    """The lists of an Arrow column, all of one length, as a matrix."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)


def _blocks(vectors: DataFrame) -> DataFrame:
    """The vectors as blocks of bounded size, for passes that need no ids."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _rows(batch.column(0)).astype("<i8")
            step = max(1, _BLOCK_BYTES // max(1, 8 * x.shape[1]))
            parts = [x[i : i + step] for i in range(0, len(x), step)]
            if parts:
                yield pa.RecordBatch.from_pydict({"n": [len(p) for p in parts], "data": [p.tobytes() for p in parts]})

    return vectors.select("x").mapInArrow(pack, "n long, data binary")


def _total(blocks: DataFrame, of_block: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray | None:
    """The sum of ``of_block`` over all blocks: within tasks, then within a few groups of tasks."""
    schema = pa.schema([("part", pa.int64()), ("data", pa.binary())])

    def within_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        total = None
        for batch in batches:
            for n, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = of_block(np.frombuffer(data.as_buffer(), "<i8").reshape(n, -1))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId() % _SUMS], "data": [total.astype(kind).tobytes()]}, schema)

    def within_group(table: pa.Table) -> pa.Table:
        parts = sorted(table.column(1).to_pylist())
        return pa.table({"part": table.column(0)[:1], "data": [sum(np.frombuffer(p, kind) for p in parts).tobytes()]}, schema)

    sums = blocks.mapInArrow(within_task, "part long, data binary").groupBy("part").applyInArrow(within_group, "part long, data binary").collect()
    return sum(np.frombuffer(r["data"], kind) for r in sorted(sums, key=lambda r: r["part"])) if sums else None


@dataclass
class Whitening:
    """``axes`` has one column per component; ``variances`` fall; ``total`` is the sum of all variances."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` minus the mean: the whole part is taken off first, without rounding."""
        whole = self.sums // self.n
        return (x - whole) - (self.sums - whole * self.n) / self.n

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.axes / np.sqrt(self.variances))


def chebyshev(apply: Callable[[np.ndarray], np.ndarray], block: np.ndarray, applied: np.ndarray, low: float, high: float, top: float, degree: int) -> np.ndarray:
    """A polynomial of the matrix, times ``block``, that is small on [``low``, ``high``] and grows fast above.

    ``applied`` is the matrix times ``block``. The terms are scaled so that those near ``top`` stay near one.
    """
    centre, half = (high + low) / 2, max((high - low) / 2, 1e-300)
    first = scale = half / (top - centre)
    before, now = block, (applied - centre * block) * (scale / half)
    for _ in range(degree - 1):
        following = 1 / (2 / first - scale)
        before, now = now, (apply(now) - centre * now) * (2 * following / half) - before * (scale * following)
        scale = following
    return now


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS, degree: int = DEGREE) -> Whitening | None:
    """The leading components of ``x`` over all vectors, or None without any vector.

    Each cycle filters a block of directions, makes it orthonormal (QR), and takes the best
    directions within it (Rayleigh-Ritz). It ends when what the matrix moves out of every wanted
    direction is within rounding. Directions without variance are no components, so
    there may be fewer than asked for.
    """
    blocks = store(_blocks(vectors), "vector-blocks")
    counted = _total(blocks, lambda x: np.append(x.sum(0), len(x)), "<i8")
    if counted is None:
        return None
    n, sums = int(counted[-1]), counted[:-1]
    model = Whitening(n, sums, np.zeros((len(sums), 0)), np.zeros(0), 0.0)

    def apply(q: np.ndarray) -> np.ndarray:
        def product(x: np.ndarray) -> np.ndarray:
            y = model.centred(x)
            return y.T @ (y @ q)

        return _total(blocks, lambda x: product(x).ravel(), "<f8").reshape(q.shape) / n

    total = float(_total(blocks, lambda x: np.square(model.centred(x)).sum(0), "<f8").sum()) / n
    size = len(sums)
    width = min(size, components + SPARE)
    q = np.linalg.qr(np.random.default_rng(7).standard_normal((size, width)))[0]
    best = np.inf
    for _ in range(_CYCLES):
        applied = apply(q)
        inner = q.T @ applied
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, applied = q @ turn, applied @ turn
        wanted = min(components, int(np.count_nonzero(values > max(values[0], 0) * 1e-13)))
        left = np.linalg.norm(applied - q * values, axis=0)[:wanted].max(initial=0) / max(values[0], 1e-300)
        if width == size or left <= RESIDUAL or (left <= _ENOUGH and left > best / 2):
            break
        best = min(best, left)
        # The rest of the spectrum ends at the least value found, and lies around its known mean.
        high = values[-1]
        low = min(max(0.0, 2 * (total - values.sum()) / (size - width) - high), high * (1 - 1e-6))
        q = np.linalg.qr(chebyshev(apply, q, applied, low, high, values[0], degree))[0]
    else:
        raise ArithmeticError("the components did not converge")
    model = Whitening(n, sums, q[:, :wanted], values[:wanted], total)
    if wanted:

        def moments(x: np.ndarray) -> np.ndarray:
            z = model.whitened(x)
            return np.append((z.T @ z).ravel(), z.sum(0))

        found = _total(blocks, moments, "<f8") / n
        mean = found[-wanted:]
        model.identity_error = float(np.abs(found[:-wanted].reshape(wanted, wanted) - np.outer(mean, mean) - np.eye(wanted)).max())
    return model


def squared_deviation(x: np.ndarray, n: int, sums: np.ndarray) -> list[int]:
    """For each row the exact sum of (n * x - sums) squared."""
    apart = x * n - sums
    if float(np.abs(apart).max(initial=0)) ** 2 * max(1, x.shape[1]) < 2**62:
        return np.square(apart).sum(1).tolist()
    return [sum(v * v for v in row) for row in apart.tolist()]


def whiten_embeddings(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every usable vector's place along each component, scaled to variance one.

    ``embeddings`` has ``vec_id`` and ``embedding``; see ``gridded`` for the rows that are left out. Returns for
    each row and component: ``vec_id``, ``component`` (from 1, by falling variance), ``n`` vectors,
    ``deviation`` (the exact squared distance from the mean, times n squared; null beyond a long),
    ``whitened``, ``explained`` (the component's share of all variance) and ``identity_error`` (how far the
    covariance of the result is from the identity, at most).

    Repeated rows count as often as they occur. If all vectors are equal, or there are none, there is
    no component and the result is empty.
    """
    vectors = store(gridded(embeddings), "gridded-vectors")
    model = fit_whitening(vectors, components)
    schema = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None or not len(model.variances):
        return embeddings.sparkSession.createDataFrame([], schema)
    k = len(model.variances)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 2000) for i in range(0, whole.num_rows, 2000)):
                x = _rows(batch.column(1))
                rows = len(x)
                apart = [d if d < 2**63 else None for d in squared_deviation(x, model.n, model.sums)]
                each = pa.array(np.repeat(np.arange(rows), k))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(each),
                        pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)),
                        pa.array(np.full(rows * k, model.n)),
                        pa.array(apart, pa.int64()).take(each),
                        pa.array(model.whitened(x).ravel()),
                        pa.array(np.tile(model.variances / model.total, rows)),
                        pa.array(np.full(rows * k, model.identity_error)),
                    ],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return vectors.mapInArrow(whiten, schema)
