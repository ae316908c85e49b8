"""Packing documents into training sequences along a space-filling curve.

Each document becomes token ids and an end id. Its ids, hashed to random
signs, are averaged into a point in a few dimensions, whose place on a Hilbert
curve orders the documents: range partitions of that order hold stretches of
the curve, so documents with like vocabulary share sequences. Each partition
fills its sequences without gaps, cutting a document where a sequence is full;
what is left at its end is cut into sequences whose lengths are powers of two,
so no sequence needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.hilbert import hilbert_key
from daybook.llm.storage import saved, slices
from daybook.llm.tokens import encoder, vocabulary

DIMS, BITS = 3, 16
PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
                    ("offset", pa.int64())])
_PIECES_DDL = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
               "sequence_id long, offset long")


def _signs(n_ids: int, seed: int = 11) -> np.ndarray:
    return np.random.default_rng(seed).choice(np.float32([-1, 1]), size=(n_ids, DIMS))


def curve_places(ids: list[np.ndarray], signs: np.ndarray) -> np.ndarray:
    """Hilbert key of each array of token ids."""
    means = np.array([signs[x].mean(axis=0) for x in ids]).reshape(-1, DIMS)
    cells = (0.5 + 0.5 * np.tanh(3 * means)) * (2 ** BITS - 1)
    return hilbert_key(cells.astype(np.int64), BITS)


def _tokenised(ranks: bytes, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks)
        signs = _signs(max(encode.n_vocab, end_id + 1))
        end = np.array([end_id], np.uint32)
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            ids = [np.concatenate([encode.encode_to_numpy(t or "", allowed_special="all"), end])
                   for t in texts]
            stored = [x.astype(_stored(encode.n_vocab)).tobytes() for x in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(curve_places(ids, signs), pa.int64()),
                 pa.array(stored, pa.binary())], ["doc_id", "place", "ids"])
    return run


def _stored(n_vocab: int) -> str:
    """How ids are kept between the steps: two bytes where the vocabulary allows it."""
    return "<u2" if n_vocab <= 1 << 16 else "<u4"


def _pieces(length: int, kind: str):
    """Fill sequences of ``length`` ids; the last part becomes powers of two."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_rows: list[tuple] = []  # pieces of the sequence that is not full yet
        sequence, filled = TaskContext.get().partitionId() << 33, 0
        for batch in slices(batches):
            done: list[tuple] = []
            for doc_id, raw in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist()):
                ids, at = np.frombuffer(raw, kind).astype("<u4"), 0
                while at < len(ids):
                    take = min(length - filled, len(ids) - at)
                    open_rows.append((doc_id, at, take, ids[at:at + take].tobytes(), len(ids),
                                      sequence, filled))
                    at, filled = at + take, filled + take
                    if filled == length:
                        done += open_rows
                        open_rows, sequence, filled = [], sequence + 1, 0
            yield _batch(done)
        yield _batch(_powers_of_two(open_rows, filled))
    return run


def _powers_of_two(rows: list[tuple], filled: int) -> list[tuple]:
    """Cut one unfinished sequence again into sequences of falling powers of two."""
    out, room, offset = [], 0, 0
    sequence = rows[0][5] - 1 if rows else 0
    for doc_id, start, take, raw, total, _, _ in rows:
        at = 0
        while at < take:
            if room == offset:
                room, offset, sequence = 1 << (filled.bit_length() - 1), 0, sequence + 1
                filled -= room
            n = min(room - offset, take - at)
            out.append((doc_id, start + at, n, raw[4 * at:4 * (at + n)], total, sequence, offset))
            at, offset = at + n, offset + n
    return out


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(PIECES)
    return pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, PIECES)],
                                      schema=PIECES)


def pack_documents(docs: DataFrame, ranks_file: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    ``ids`` holds little-endian unsigned 32-bit token ids; a sequence is its
    pieces in order of ``offset``. A null or empty text is its end id alone, a
    document that occurs twice is packed twice, a null doc_id stays null, and an
    empty table gives no pieces. Columns other than doc_id and text are ignored.
    """
    ranks = vocabulary(ranks_file)
    kind = _stored(encoder(ranks).n_vocab)
    # Written once: placing the range boundaries reads the keys before the sort does.
    held = saved(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _tokenised(ranks, end_id), "doc_id long, place long, ids binary"), "packed-ids")
    # Equal documents share a place; a hash of the identifier spreads them.
    order = [F.col("place"), F.xxhash64("doc_id"), F.col("doc_id")]
    return (held.repartitionByRange(*order).sortWithinPartitions(*order)
            .select("doc_id", "ids").mapInArrow(_pieces(length, kind), _PIECES_DDL))
