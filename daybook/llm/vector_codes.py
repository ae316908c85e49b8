"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

Components become whole numbers, ``floor(1024 * x)``, so all sums and distances are exact
and no result depends on how rows are dealt to tasks. The codebooks start from the vectors
with the smallest ids and are refined by rounds of assignment and rounded-down means.

Most assignments are settled without looking at the whole codebook. For each part the
operator keeps a lower bound on the distance to every entry but the assigned one, and the
round in which that bound was measured. All earlier codebooks are kept, so the bound falls
only by the largest *net* way that another entry has moved since that round; what entries
moved back and forth in between costs nothing. A part is compared with all entries again
only if its own entry is not provably nearer than the lowered bound.

The assignments of each round are written to the shared work folder together with their
vectors. Only codebooks and their sums, whose size is fixed by ``entries`` and the vectors'
length, reach the driver.

Odd input: vectors that are null or hold null, NaN or infinite components are left out.
Shorter vectors, and lengths that the parts don't divide, are treated as followed by
zeros. Null ids come last in the choice of first entries, equal ids in order of their
components; repeated rows count as often as they occur. With fewer vectors than entries
the codebooks are smaller; without vectors they are empty, and so is the result. Squared
distances must fit 64 bits, which holds for 64 components up to 180,000.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.storage import saved

SCALE = 1024
MARGIN = 1e-6  # share by which rounded square roots are mistrusted
STATE = "entry binary, bound binary, since binary, error long"


@dataclass(frozen=True)
class Codes:
    """``rows`` (vec_id, label, entry, error), and ``codebooks`` by part, entry and component."""

    rows: DataFrame
    codebooks: np.ndarray


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return vector.isNotNull() & finite


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of all points to all entries."""
    reach = max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0))
    if 4 * points.shape[1] * int(reach) ** 2 < 2 ** 53:  # floating point is exact, and faster
        points, entries = points.astype(float), entries.astype(float)
    lengths = (points * points).sum(axis=1)[:, None] + (entries * entries).sum(axis=1)
    return lengths - 2 * (points @ entries.T)


def _scan(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point, the lower one on ties, and the distance to the next best."""
    apart = squared_distances(points, entries)
    nearest = apart.argmin(axis=1)
    if len(entries) == 1:
        return nearest, np.full(len(points), np.inf, np.float32)
    second = np.sqrt(np.partition(apart, 1, axis=1)[:, 1].astype(float))
    return nearest, np.nextafter(second.astype(np.float32), np.float32(0))


def _moved(then: np.ndarray, now: np.ndarray) -> np.ndarray:
    """For each entry, how far any *other* entry lies from where it was."""
    way = np.sqrt(((now - then) ** 2).sum(axis=1).astype(float))
    if len(way) == 1:
        return np.zeros(1)
    order = way.argsort()
    others = np.full(len(way), way[order[-1]])
    others[order[-1]] = way[order[-2]]
    return others


def reassigned(points: np.ndarray, history: list[np.ndarray], entry: np.ndarray, bound: np.ndarray,
               since: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Entries, bounds, their rounds and squared errors under the latest codebook of ``history``."""
    now = history[-1]
    own = ((points - now[entry]) ** 2).sum(axis=1)
    moved = np.stack([_moved(then, now) for then in history[:-1]])[since, entry]
    open_ = np.flatnonzero(np.sqrt(own.astype(float)) * (1 + MARGIN) >= bound - moved * (1 + MARGIN))
    entry, bound, since = entry.copy(), bound.copy(), since.copy()
    if len(open_):
        entry[open_], bound[open_] = _scan(points[open_], now)
        since[open_] = len(history) - 1
        own[open_] = ((points[open_] - now[entry[open_]]) ** 2).sum(axis=1)
    return entry, bound, since, own


def _matrix(column: pa.Array, parts: int, width: int) -> np.ndarray:
    """Lists of numbers as an array by row, part and component, zeros after the last."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy()
    out = np.zeros((len(column), parts * width), np.int64)
    rows = np.repeat(np.arange(len(column)), lengths)
    out[rows, np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    return out.reshape(len(column), parts, width)


def _bytes(column: pa.Array, kind: type, parts: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, parts)


def _packed(values: list[np.ndarray], kind: type) -> pa.Array:
    rows = np.ascontiguousarray(np.stack(values, axis=1).astype(kind))
    return pa.array([row.tobytes() for row in rows], pa.binary())


def _assigner(history: list[np.ndarray], parts: int, width: int) -> Callable:
    """A pass that assigns every part anew; ``history`` holds all codebooks so far."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            points = _matrix(batch["parts"], parts, width)
            if len(history) == 1:
                found = []
                for p in range(parts):
                    entry, bound = _scan(points[:, p], history[0][p])
                    own = ((points[:, p] - history[0][p][entry]) ** 2).sum(axis=1)
                    found.append((entry, bound, np.zeros(len(entry), int), own))
            else:
                entry, bound, since = (_bytes(batch[name], kind, parts) for name, kind in
                                       (("entry", np.uint8), ("bound", np.float32), ("since", np.uint8)))
                found = [reassigned(points[:, p], [books[p] for books in history], entry[:, p], bound[:, p], since[:, p])
                         for p in range(parts)]
            entries, bounds, rounds, errors = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], batch["parts"], _packed(entries, np.uint8),
                 _packed(bounds, np.float32), _packed(rounds, np.uint8), pa.array(np.sum(errors, axis=0))],
                names=["vec_id", "label", "parts", "entry", "bound", "since", "error"])
    return assign


def _summer(parts: int, size: int, width: int) -> Callable:
    """A pass that adds up, once per task, the number and components of each entry's parts."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, size, width + 1), np.int64)
        for batch in batches:
            points = _matrix(batch["parts"], parts, width)
            entry = _bytes(batch["entry"], np.uint8, parts)
            for p in range(parts):
                np.add.at(total[p, :, 1:], entry[:, p], points[:, p])
                total[p, :, 0] += np.bincount(entry[:, p], minlength=size)
        used = np.flatnonzero(total[:, :, 0].reshape(-1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(total.reshape(-1, width + 1)[used].tolist(), pa.list_(pa.int64()))],
            names=["cell", "sums"])
    return add


def _means(assigned: DataFrame, books: np.ndarray) -> np.ndarray:
    """Every entry moved to the rounded-down mean of its parts; entries without parts stay."""
    parts, size, width = books.shape
    sums = (assigned.select("parts", "entry").mapInArrow(_summer(parts, size, width), "cell long, sums array<long>")
            .groupBy("cell").agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(width + 1)]).alias("sums")))
    moved = books.reshape(-1, width).copy()
    for cell, total in sums.collect():  # one row per used codebook entry
        moved[cell] = np.array(total[1:]) // total[0]
    return moved.reshape(books.shape)


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> Codes:
    """Codes for all usable rows of ``vectors`` (vec_id, embedding, label); at most 256 entries."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    points = saved(vectors.where(_usable(F.col("embedding"))).select("vec_id", "label", whole.alias("parts")), "vectors")
    first = [r[0] for r in points.orderBy(F.col("vec_id").asc_nulls_last(), "parts").select("parts").limit(entries).collect()]
    width = -(-(points.agg(F.max(F.size("parts"))).first()[0] or 0) // parts)
    books = _matrix(pa.array(first, pa.list_(pa.int64())), parts, width).transpose(1, 0, 2)
    if not first:
        return Codes(points.select("vec_id", "label", F.lit(b"").alias("entry"), F.lit(0).cast("long").alias("error")), books)
    history, assigned = [books], points
    schema = ", ".join([f"vec_id {points.schema['vec_id'].dataType.simpleString()}",
                        f"label {points.schema['label'].dataType.simpleString()}", "parts array<long>", STATE])
    for _ in range(rounds):
        assigned = saved(assigned.mapInArrow(_assigner(history, parts, width), schema), "vector-entries")
        history.append(_means(assigned, history[-1]))
    last = saved(assigned.mapInArrow(_assigner(history, parts, width), schema)
                 .select("vec_id", "label", "entry", "error"), "vector-codes")
    return Codes(last, history[-1])


def with_label_errors(codes: DataFrame) -> DataFrame:
    """Add ``label_error``, the error summed over all rows of the same label (nulls are one label)."""
    sums = saved(codes.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    same = codes["label"].eqNullSafe(sums["label"])
    return codes.join(sums, same).select(*[codes[c] for c in codes.columns], "label_error")
