"""Near-duplicate detection with SimHash fingerprints and meeting balls.

Two fingerprints within distance 2r share a value within distance r of both.
So every distinct fingerprint stands for all values that differ from it in at
most r bits, and fingerprints that meet on a value are linked. Only the first
``PREFIX`` bits of those values are shuffled: a fingerprint goes to each prefix
that r changes can reach, and the remaining changes are made inside the task.
A prefix with more values than a task takes in one pass is made longer by the
next ``PREFIX`` bits, so many near copies of one template spread over many tasks.
Fingerprints that meet on a value all lie within 2r of each other, so linking
each to the smallest of them loses no group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.components import components, looked_up
from daybook.llm.storage import chosen_rows, content_keys, saved

PREFIX = 10
_BLOCK = 4_000_000
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """64-bit SimHash of the word shingles of a whole text, ASCII letters lower-cased."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    hashed = xxhash.xxh64_intdigest
    if len(words) <= shingle:
        return hashed(b" ".join(words), 42)
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-shingle]]).tolist()
    hashes = np.array([hashed(line[a:b], 42) for a, b in zip(starts, (ends[shingle - 1:] - 1).tolist())],
                      np.uint64)
    return _majority(hashes)


def _majority(hashes: np.ndarray) -> int:
    """The bits that are set in over half of the hashes."""
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "_k1", "_k2")), pa.array(prints.view(np.int64))],
                ["doc_id", "_k1", "_k2", "print"])
    return run


@lru_cache(maxsize=64)
def _masks(bits: range, most: int) -> np.ndarray:
    """All values with at most ``most`` of these bits set."""
    return np.array([sum(1 << b for b in chosen) for k in range(most + 1)
                     for chosen in combinations(bits, k)], np.uint64)


def _longer(prefix: np.ndarray, left: np.ndarray, prints: np.ndarray, depth: int) -> tuple[np.ndarray, ...]:
    """All ways to go on by ``PREFIX`` bits with the changes that are left."""
    own = (prints >> np.uint64(64 - PREFIX * (depth + 1))).astype(np.int64) & (1 << PREFIX) - 1
    parts = []
    for m in _masks(range(PREFIX), int(left.max())).tolist():
        can = left >= m.bit_count()
        parts.append((prefix[can] << PREFIX | own[can] ^ m, left[can] - np.int8(m.bit_count()), prints[can]))
    return tuple(map(np.concatenate, zip(*parts)))


def _reach(radius: int, crowded: list[np.ndarray]):
    """Each fingerprint with every prefix it can reach and the changes that are left.

    A prefix begins with an extra one, which tells its length. ``crowded`` has, by
    length, the prefixes that are replaced by longer ones.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            every = batch["print"].to_numpy().view(np.uint64)
            for at in range(0, len(every), 20_000):
                prints = every[at:at + 20_000]
                prefix, left = np.ones(len(prints), np.int64), np.full(len(prints), radius, np.int8)
                for depth, split in enumerate([*crowded, np.empty(0, np.int64)]):
                    if not len(prints):
                        break
                    prefix, left, prints = _longer(prefix, left, prints, depth)
                    again = np.isin(prefix, split)
                    yield pd.DataFrame({"prefix": prefix[~again], "left": left[~again],
                                        "print": prints[~again].view(np.int64)})
                    prefix, left, prints = prefix[again], left[again], prints[again]
    return run


def reached_prefixes(prints: DataFrame, radius: int, most: int = _BLOCK) -> DataFrame:
    """``prints`` → prefix, left, print, with at most ``most`` values to try per prefix.

    Only the crowded prefixes are collected; there is at most one for every ``most`` values.
    """
    crowded: list[np.ndarray] = []
    while True:
        reached = prints.select("print").mapInPandas(_reach(radius, crowded), "prefix long, left byte, print long")
        bits = PREFIX * (len(crowded) + 1)
        if bits + PREFIX >= 64:
            return reached
        tries = F.array(*[F.lit(len(_masks(range(64 - bits), k))) for k in range(radius + 1)])
        full = (reached.where(F.col("prefix") >= 1 << bits).groupBy("prefix")
                .agg(F.sum(F.get(tries, F.col("left").cast("int"))).alias("n")).where(F.col("n") > most).collect())
        if not full:
            return reached
        crowded.append(np.array([r["prefix"] for r in full], np.int64))


def _meetings(radius: int):
    """Links between the fingerprints of one prefix that meet on a value."""
    def values(rest: np.ndarray, left: np.ndarray,
               masks: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for k in range(radius + 1):
            who = np.flatnonzero(left == k)
            step = max(1, _BLOCK // len(masks[k]))
            for at in range(0, len(who), step):
                some = who[at:at + step]
                yield some, (rest[some][:, None] ^ masks[k]).ravel()

    def run(group: pd.DataFrame) -> pd.DataFrame:
        free = 65 - int(group["prefix"].iloc[0]).bit_length()
        masks = [_masks(range(free), k) for k in range(radius + 1)]
        prints = group["print"].to_numpy().view(np.uint64)
        left, rest = group["left"].to_numpy(), prints & np.uint64((1 << free) - 1)
        total = sum(int((left == k).sum()) * len(masks[k]) for k in range(radius + 1))
        slices = max(1, -(-total // _BLOCK))
        found = []
        for turn in range(slices):  # each pass looks at its own share of the values
            seen = []
            for _, v in values(rest, left, masks):
                seen.append(v if slices == 1 else v[v % np.uint64(slices) == turn])
            seen = np.sort(np.concatenate(seen))
            shared = np.unique(seen[1:][seen[1:] == seen[:-1]])
            if len(shared):
                found.append(_links(shared, values(rest, left, masks), prints))
        out = np.unique(np.concatenate(found), axis=0) if found else np.empty((0, 2), np.uint64)
        return pd.DataFrame({"a": out[:, 0].view(np.int64), "b": out[:, 1].view(np.int64)})
    return run


def _links(shared, pairs, prints) -> np.ndarray:
    value, owner = [], []
    for some, v in pairs:
        at = np.searchsorted(shared, v)
        at[at == len(shared)] = 0
        hit = np.flatnonzero(shared[at] == v)
        value.append(v[hit])
        owner.append(prints[some[hit // (len(v) // len(some))]])
    value, owner = np.concatenate(value), np.concatenate(owner)
    order = np.lexsort((owner, value))
    value, owner = value[order], owner[order]
    first = np.flatnonzero(np.r_[True, value[1:] != value[:-1]])
    lowest = np.repeat(owner[first], np.diff(np.r_[first, len(value)]))
    pairs = np.stack([lowest, owner], axis=1)
    return np.unique(pairs[lowest != owner], axis=0)


def near_links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """``prints`` (distinct long fingerprints) → links (a, b) that join all within ``distance``."""
    radius = (distance + 1) // 2
    met = reached_prefixes(prints, radius).groupBy("prefix").applyInPandas(_meetings(radius), "a long, b long").distinct()
    return met.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)


def fingerprint_groups(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint, component_id, kept, _k1, _k2.

    Documents whose fingerprints differ in at most ``distance`` (even) bits are
    linked; ``component_id`` is the smallest doc_id that links reach, and that
    row alone is kept. Texts without words, null ones too, have fingerprint zero
    and are linked like others. Null doc_ids come last: a component with no other
    has a null id. Equal rows are kept or dropped together. ``_k1`` and ``_k2`` are the
    row's content keys.
    """
    if distance % 2:
        raise ValueError("balls of half the distance meet only where the distance is even")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *content_keys(docs), "text")
    held = saved(rows.mapInArrow(_fingerprints(shingle), "doc_id long, _k1 long, _k2 long, print long"),
                 "fingerprints")
    first = F.min(F.struct(F.isnull("doc_id"), "doc_id", "_k1", "_k2"))
    prints = saved(held.groupBy("print").agg(first.alias("low")), "prints")
    roots = components(near_links(prints, distance))
    member = saved(prints.join(roots, prints["print"] == roots["node"], "left").select(
        "print", "low", F.coalesce("root", "print").alias("root")), "members")
    lows = member.groupBy("root").agg(F.min("low").alias("least"))
    owners = saved(looked_up(member, "root", lows, "print").select("print", "least"), "owners")
    return held.join(owners, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("least.doc_id").alias("component_id"),
        (F.col("doc_id").eqNullSafe(F.col("least.doc_id")) & (F.col("_k1") == F.col("least._k1"))
         & (F.col("_k2") == F.col("least._k2"))).alias("kept"), "_k1", "_k2")


def drop_near_copies(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """The rows of ``docs`` that :func:`fingerprint_groups` keeps, equal ones once."""
    kept = fingerprint_groups(docs, shingle, distance).where("kept").select("_k1", "_k2").distinct()
    return chosen_rows(docs, kept.withColumn("copies", F.lit(1)))
