"""Exact deduplication of whole texts with tries over full byte strings.

Texts are equal when they are identical after every run of ASCII white space
becomes one space. Each Arrow batch first groups its own copies, so a text
that fills a third of the table travels once per batch, not once per row. The
distinct texts are then partitioned by length and content hash, and each
partition inserts them into a compressed radix trie (:mod:`.patricia`) whose
terminals hold the smallest identifier. Owners return to the documents by
batch group, which a batch bounds, so no join key is hot.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from itertools import islice

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.llm.patricia import PatriciaTrie
from daybook.llm.storage import ROW, saved, with_row_ids

_TO_SPACE = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")


def normalised(text: str | None) -> bytes:
    """UTF-8 of the text with each run of white space as one space; null is empty."""
    raw = (text or "").encode("utf-8", "surrogatepass").translate(_TO_SPACE)
    while b"  " in raw:
        raw = raw.replace(b"  ", b" ")
    return raw


def _batch_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        first: dict[bytes, int] = {}
        texts, lead, digests = [], [], []
        for i, text in enumerate(batch["text"]):
            raw = normalised(text)
            digest = hashlib.sha256(raw).digest()
            at = first.setdefault(digest, i)
            texts.append(raw if at == i else None)
            lead.append(at)
            digests.append(digest.hex())
        rows = batch[ROW].to_numpy()
        out = batch[["id", "missing", ROW]].assign(grp=rows[lead], text_sha256=digests, body=texts)
        best = out.sort_values(["missing", "id", ROW]).groupby("grp", sort=False).agg(
            low_missing=("missing", "first"), low_id=("id", "first"), low_row=(ROW, "first"),
            n=(ROW, "size"))
        yield out.join(best, on="grp")


def _owners(limit: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie = PatriciaTrie(limit)
        for b in batches:
            owners = zip(b["low_missing"], b["low_id"], b["low_row"])
            for body, owner, n, grp in zip(b["body"], owners, b["n"], b["grp"]):
                trie.insert(bytes(body), owner, n, [grp])
        rows: list[tuple] = []
        for (missing, low_id, low_row), n, groups in trie.groups():
            rows += [(g, missing, low_id, low_row, n) for g in groups]
            if len(rows) >= 10_000:
                yield _owner_frame(rows)
                rows = []
        yield _owner_frame(rows)
    return run


def _owner_frame(rows: list[tuple]) -> pd.DataFrame:
    out = pd.DataFrame(rows, columns=["grp", "keep_missing", "keep_id", "keep_row", "group_size"])
    return out.astype({"keep_missing": "bool"}).astype(
        {c: "int64" for c in ("grp", "keep_id", "keep_row", "group_size")})


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     trie_bytes: int = 128 << 20) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the smallest identifier is kept; identifiers
    that are null come last, and of rows that repeat an identifier one is kept.
    Null texts equal empty ones; an empty table gives an empty result. Other
    columns are ignored, whatever their names.
    """
    grouped = _grouped(with_row_ids(docs.select(F.col(id_col).cast("long").alias("id"),
                                                F.col(text_col).alias("text"))))
    return _with_owners(grouped, trie_bytes).select(
        _unless("missing", "id").alias(id_col), _unless("keep_missing", "keep_id").alias("keep_id"),
        "group_size", "kept", "text_sha256")


def _unless(missing: str, value: str) -> Column:
    return F.when(~F.col(missing), F.col(value))


def _grouped(rows: DataFrame) -> DataFrame:
    filled = rows.select(F.coalesce("id", F.lit(0)).alias("id"), F.isnull("id").alias("missing"),
                         ROW, "text")
    return saved(filled.mapInPandas(
        _batch_groups, f"id long, missing boolean, {ROW} long, grp long, text_sha256 string, "
                       "body binary, low_missing boolean, low_id long, low_row long, n long"),
        "exact-texts")


def _with_owners(grouped: DataFrame, trie_bytes: int) -> DataFrame:
    texts = (grouped.where(F.col("body").isNotNull())
             .select("body", "low_missing", "low_id", "low_row", "n", "grp")
             .repartition(F.length("body"), F.xxhash64("body")))
    owners = texts.mapInPandas(_owners(trie_bytes),
                               "grp long, keep_missing boolean, keep_id long, "
                               "keep_row long, group_size long")
    return (grouped.select("id", "missing", ROW, "grp", "text_sha256").join(owners, "grp")
            .withColumn("kept", F.col(ROW) == F.col("keep_row")))


def _batch_firsts(id_col: str, text_col: str):
    """Of equal texts in a batch the row with the smallest identifier, and where it belongs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column("doc")
            ids, texts = docs.field(id_col).to_pylist(), docs.field(text_col).to_pylist()
            first: dict[tuple[int, bytes], int] = {}
            for i, text in enumerate(texts):
                raw = normalised(text)
                key = len(raw), hashlib.sha256(raw).digest()
                if _rank(ids[i]) < _rank(ids[first.setdefault(key, i)]):
                    first[key] = i
            yield pa.RecordBatch.from_arrays(
                [pa.array([n for n, _ in first], pa.int64()), pa.array([d for _, d in first], pa.binary()),
                 docs.take(pa.array(first.values(), pa.int64()))], ["length", "digest", "doc"])
    return run


def _rank(identifier: int | None) -> tuple[bool, int]:
    return identifier is None, identifier or 0


def _trie_firsts(id_col: str, text_col: str, limit: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, kind = PatriciaTrie(limit), None
        for batch in batches:
            kind = batch.column("doc").type
            for doc in batch.column("doc").to_pylist():
                trie.insert(normalised(doc[text_col]), (*_rank(doc[id_col]), pickle.dumps(doc)), 1, [])
        groups = trie.groups()
        while rows := [pickle.loads(owner[-1]) for owner, _, _ in islice(groups, 1000)]:
            yield pa.RecordBatch.from_arrays([pa.array(rows, kind)], ["doc"])
    return run


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      trie_bytes: int = 64 << 20) -> DataFrame:
    """Of each group of equal texts the row with the smallest identifier, with all its columns.

    The rows travel once to the partition whose trie holds their text; the trie's
    terminals carry the smallest row itself, so nothing is joined or stored.
    """
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    kind = whole.schema["doc"].dataType
    keyed = T.StructType().add("length", "long").add("digest", "binary").add("doc", kind)
    firsts = whole.mapInArrow(_batch_firsts(id_col, text_col), keyed).repartition("length", "digest")
    return firsts.select("doc").mapInArrow(_trie_firsts(id_col, text_col, trie_bytes),
                                           T.StructType().add("doc", kind)).select("doc.*")
