"""Removal of long strings that occur more than once anywhere in a collection.

Any window of ``length`` bytes contains a leftmost smallest hash of its short
grams, its anchor, so equal windows have equal anchors at equal places. Runs of
windows with one anchor form a segment. Only segments whose anchor occurs
again can hold repeats; equal segments are counted as one; and the different
segments of one anchor go through a column-wise Burrows-Wheeler construction
(:mod:`.aligned_bwt`), whose common prefixes show the windows they share.
An anchor with very many segments is split: a window that two of them share
reaches far to one side of the anchor at least, so they are grouped once by the
bytes before it and once by those after it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.aligned_bwt import AnchoredStrings
from daybook.llm.storage import saved, slices

GRAM = 32
HOT = 10_000  # different segments of an anchor, above which it is split
_BUFFER = 4 << 20
_PLACE = np.uint64((1 << 24) - 1)
_BYTE = np.random.default_rng(7).integers(1, 1 << 62, 256, dtype=np.uint64) * 2 + 1
_SEGMENTS = "text_key long, anchor long, content long, place long"
_WIDTH = 512  # a segment spans fewer windows, and its anchor lies fewer bytes behind its start


def _gram_hashes(raw: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` bytes from each position on."""
    out, span, base = _BYTE[raw], 1, 0x9E3779B97F4A7C15
    while span < GRAM:
        out = out[:-span] * np.uint64(base) + out[span:]
        span, base = 2 * span, base * base & (1 << 64) - 1
    out = (out ^ out >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return out ^ out >> np.uint64(29)


def segments(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(text, anchor, content, start, stop, at) arrays for all windows of the texts.

    A segment's windows start from ``start`` up to ``stop``; its anchor stands at ``at``.
    """
    pieces, size = [], 0
    for i, text in enumerate(texts):
        for begin in range(0, max(len(text) - length + 1, 0), _BUFFER):
            piece = text[begin:begin + _BUFFER + length - 1]
            pieces.append((i, begin, piece))
            size += len(piece)
            if size >= _BUFFER:
                yield _segments_of(pieces, length)
                pieces, size = [], 0
    if pieces:
        yield _segments_of(pieces, length)


def _segments_of(pieces: list[tuple[int, int, bytes]], length: int) -> tuple[np.ndarray, ...]:
    buffer = b"".join(p for _, _, p in pieces)
    sizes = np.array([len(p) for _, _, p in pieces])
    begins = np.cumsum(sizes) - sizes
    hashes = _gram_hashes(np.frombuffer(buffer, np.uint8))
    least = hashes & ~_PLACE | np.arange(len(hashes), dtype=np.uint64)
    span, width = 1, length - GRAM + 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:len(least) - width + span], least[width - span:])
    piece = np.repeat(np.arange(len(pieces)), sizes - length + 1)
    window = np.arange(len(piece)) + piece * (length - 1)
    at = (least[window] & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (piece[1:] != piece[:-1])])
    last = np.r_[first[1:], len(at)] - 1
    start, stop, at, piece = window[first], window[last] + 1, at[first], piece[first]
    content = np.fromiter((xxhash.xxh3_64_intdigest(buffer[a:b]) for a, b in
                           zip(start.tolist(), (stop + length - 1).tolist())), np.uint64, len(start))
    shift = np.array([b for _, b, _ in pieces])[piece] - begins[piece]
    return (np.array([i for i, _, _ in pieces])[piece], hashes[at].view(np.int64), content.view(np.int64),
            start + shift, stop + shift, at + shift)


def _anchored(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("text_key").to_numpy()
            for text, *columns in segments(batch.column("raw").to_pylist(), length):
                anchor, content, start, stop, at = columns
                place = (start * _WIDTH + stop - start) * _WIDTH + at - start
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (keys[text], anchor, content, place)],
                                                 ["text_key", "anchor", "content", "place"])
    return run


def _groups(anchor: int, hot: bool, piece: bytes, back: int, length: int) -> list[int]:
    """The groups in which a segment meets all others that share a window with it."""
    if not hot:
        return [anchor]
    side = (length - GRAM + 1) // 2
    sides = [piece[back - side:back + GRAM]] if back >= side else []
    if len(piece) >= back + GRAM + side:
        sides.append(piece[back:back + GRAM + side])
    return [xxhash.xxh3_64_intdigest(s) - (1 << 63) for s in sides]


def _cut_out(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for raw, parts in zip(batch.column("raw").to_pylist(), batch.column("parts").to_pylist()):
                for p in parts:
                    rest, back = divmod(p["place"], _WIDTH)
                    start, windows = divmod(rest, _WIDTH)
                    piece = raw[start:start + windows + length - 1]
                    rows += [(g, p["anchor"], p["content"], -back, piece)
                             for g in _groups(p["anchor"], p["hot"], piece, back, length)]
            columns = zip(*rows) if rows else [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)],
                                             ["meet", "anchor", "content", "before", "piece"])
    return run


def _shared_windows(length: int):
    left = length - GRAM  # an anchor lies at most this far into its window

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        strings, anchors, contents, firsts = AnchoredStrings(left + length), [], [], []
        for b in batches:
            first = b["before"].to_numpy(np.int64) + left
            strings.add(b["meet"].to_numpy(), b["piece"].tolist(), first)
            anchors.append(b["anchor"].to_numpy())
            contents.append(b["content"].to_numpy())
            firsts.append(first)
        if not contents:
            return
        anchor, content, first = map(np.concatenate, (anchors, contents, firsts))
        for who, begin, end in strings.repeats(length):
            yield pd.DataFrame({"anchor": anchor[who], "content": content[who],
                                "low": (begin - first[who]).astype(np.int32),
                                "high": (end - first[who]).astype(np.int32)})
    return run


def repeated_windows(texts: DataFrame, length: int = 200) -> DataFrame:
    """``texts`` (text_key, raw) → text_key, starts, stops of its repeated windows.

    Every window that starts from a start up to its stop occurs at least twice in
    the whole collection; equal texts share one text_key. ``length`` is from
    64 to 500.
    """
    if not 64 <= length <= 500:
        raise ValueError("the length of repeated strings must be from 64 to 500 bytes")
    every = saved(texts.mapInArrow(_anchored(length), _SEGMENTS), "segments")
    # Saved, so that the join with it can split an anchor that fills many rows.
    again = saved(every.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"),
                  "repeated-anchors")
    shared = saved(every.join(again, "anchor"), "shared-segments")
    kinds = saved(shared.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("text_key", "place")).alias("one")), "kinds")
    mixed = (kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
             .select("anchor", (F.col("kinds") > HOT).alias("hot")))
    wanted = (kinds.join(mixed, "anchor").groupBy("one.text_key").agg(F.collect_list(F.struct(
        "anchor", "content", "one.place", "hot")).alias("parts")))
    pieces = (texts.dropDuplicates(["text_key"]).join(wanted, "text_key").select("raw", "parts")
              .mapInArrow(_cut_out(length), "meet long, anchor long, content long, before int, piece binary"))
    found = pieces.repartition("meet").mapInPandas(
        _shared_windows(length), "anchor long, content long, low int, high int")
    copies = kinds.where("n > 1").select("anchor", "content", F.lit(0).alias("low"),
                                         _windows(F.col("one.place")).cast("int").alias("high"))
    return (shared.withColumn("start", (F.shiftright("place", 18)).cast("int"))
            .join(found.union(copies), ["anchor", "content"])
            .groupBy("text_key").agg(F.collect_set(F.struct(
                (F.col("start") + F.col("low")).alias("start"), (F.col("start") + F.col("high")).alias("stop")))
                .alias("runs")).select("text_key", "runs.start", "runs.stop"))


def _windows(place: Column) -> Column:
    return F.shiftright(place, 9).bitwiseAND(F.lit(_WIDTH - 1))


def _without(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [remove_runs(raw, a, b, length) for raw, a, b in zip(*(
                batch.column(c).to_pylist() for c in ("raw", "start", "stop")))]
            kept, removed, spans = zip(*rows) if rows else ([], [], [])
            sizes = [len(k) + r for k, r in zip(kept, removed)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(c, pa.int64()) for c in (sizes, removed, spans)],
                 pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
    return run


def remove_runs(raw: bytes, starts: list[int] | None, stops: list[int] | None,
                length: int) -> tuple[bytes, int, int]:
    """(what is left, bytes removed, maximal removed runs)."""
    kept, at, removed, spans = [], 0, 0, 0
    covered = -1
    for start, stop in sorted(zip(starts or [], stops or [])):
        end = stop + length - 1
        if start > covered:
            kept.append(raw[at:start])
            spans += 1
            removed += end - start
        elif end > covered:
            removed += end - covered
        covered = max(covered, end)
        at = covered
    return b"".join([*kept, raw[at:]]), removed, spans


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes, n_removed, n_spans and kept (UTF-8 bytes).

    Every byte goes that is covered by a string of ``length`` bytes which starts
    anywhere else too, in the same text or another; matches never cross texts
    and are judged on the input. So of repeated rows, if long enough, nothing
    stays. Null texts are empty, and a null or repeated doc_id does no harm.
    Texts, anchors and segments are told apart by 64-bit hashes.
    """
    raw = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("raw"))
    keyed = raw.withColumn("text_key", F.xxhash64("raw"))
    runs = repeated_windows(keyed.where(F.length("raw") >= length).select("text_key", "raw"), length)
    return (keyed.join(runs, "text_key", "left").select("doc_id", "raw", "start", "stop")
            .mapInArrow(_without(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
