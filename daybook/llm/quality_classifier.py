"""A quality classifier that compares how well two dictionaries compress a text.

One zstandard dictionary holds passages of labelled good texts, the other as
much of labelled bad ones. A text is compressed in short chunks with each; the difference of the
sizes over the larger one tells which kind it resembles. A logistic curve over
that difference and the compressed share, fitted on labelled texts the
dictionaries had not seen, turns it into a probability.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.storage import saved

CHUNK = 1000
DICT_BYTES = 110_000


@lru_cache(maxsize=8)
def _compressor(sample: bytes) -> Callable[[bytes], bytes]:
    held = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    shape = zstandard.ZstdCompressionParameters.from_level(3, write_content_size=False)
    return zstandard.ZstdCompressor(dict_data=held, compression_params=shape).compress


def compressed_sizes(text: str | None, good: bytes, bad: bytes) -> tuple[float, float]:
    """(bad size − good size) / larger, and smaller / length; (0, 1) for an empty text."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    if not raw:
        return 0.0, 1.0
    with_good, with_bad = _compressor(good), _compressor(bad)
    chunks = [raw[i:i + CHUNK] for i in range(0, len(raw), CHUNK)]
    g, b = sum(len(with_good(c)) for c in chunks), sum(len(with_bad(c)) for c in chunks)
    return (b - g) / max(b, g), min(b, g) / len(raw)


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the calibration of their size difference."""

    good: bytes
    bad: bytes
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability of the good class for each text."""
        sizes = np.array([compressed_sizes(t, self.good, self.bad) for t in texts]).reshape(-1, 2)
        return _logistic(_curve((sizes - self.mean) / self.spread) @ self.weights)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _curve(x: np.ndarray) -> np.ndarray:
    x = np.clip(x, -4, 4)
    return np.column_stack([np.ones(len(x)), x, x ** 2, x[:, 0] * x[:, 1]])


def passage(text: str, size: int) -> bytes:
    """``size`` bytes from a place in the whole text that its checksum picks."""
    raw = text.encode("utf-8", "surrogatepass")
    at = zlib.crc32(raw) % max(len(raw) - size + 1, 1)
    return raw[at:at + size]


def _passage_sizes(texts: dict[tuple[int, int], int]) -> dict[tuple[int, int], int]:
    """Bytes a text of each class and half gives, so that all of them fill a dictionary."""
    return {part: -(-DICT_BYTES // n) for part, n in texts.items()}


def _dictionary(passages: list[bytes], size: int) -> bytes:
    """``size`` bytes in all, shared evenly between the passages; short ones leave room to others."""
    out = []
    for k, p in enumerate(sorted(passages, key=lambda p: (len(p), p))):
        out.append(p[:size // (len(passages) - k)])
        size -= len(out[-1])
    return b"".join(out) or b"\n" * 8


def _dictionaries(passages: list[tuple[int, int, bytes]]) -> list[tuple[bytes, bytes]]:
    """(good, bad) of the first half, of the second and of both, from (quality, half, passage)."""
    parts = defaultdict(list)
    for quality, half, p in passages:
        parts[quality, half].append(p)
    size = min(sum(map(len, parts[q, h])) for q in (0, 1) for h in (0, 1))
    halves = [(_dictionary(parts[1, h], size), _dictionary(parts[0, h], size)) for h in (0, 1)]
    both = tuple(_dictionary(parts[q, 0] + parts[q, 1], size) for q in (1, 0))
    return [*halves, both]


def _fit_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Ridge-regularised logistic regression by damped Newton steps."""
    def loss(w: np.ndarray) -> float:
        z = np.clip(x @ w, -30, 30)
        return float(weight @ (np.log1p(np.exp(z)) - y * z) + 0.5 * w @ w)

    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = _logistic(x @ w)
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + np.eye(len(w)),
                               x.T @ (weight * (y - p)) - w)
        rate = 1.0
        while loss(w + rate * step) > loss(w) and rate > 1e-6:
            rate /= 2
        w = w + rate * step
        if np.abs(rate * step).max() < 1e-8:
            break
    return w


def _calibrated(good: bytes, bad: bytes, measured: list[tuple[int, float, float]],
                good_share: float) -> QualityModel:
    """The model of two dictionaries, from (quality, *compressed sizes) of labelled texts."""
    y = np.array([m[0] for m in measured], float)
    if not 0 < y.sum() < len(y):
        prior = np.log(good_share / (1 - good_share))
        return QualityModel(good, bad, np.zeros(2), np.ones(2), np.array([prior, 0, 0, 0, 0, 0]))
    sizes = np.array([m[1:] for m in measured])
    mean, spread = sizes.mean(axis=0), sizes.std(axis=0) + 1e-9
    weight = np.where(y == 1, good_share / y.mean(), (1 - good_share) / (1 - y.mean()))
    return QualityModel(good, bad, mean, spread, _fit_curve(_curve((sizes - mean) / spread), y, weight))


def fit_quality(good: list[str], bad: list[str], good_share: float = 0.5) -> QualityModel:
    """Train on labelled texts; ``good_share`` is the good class's share in use.

    Each half of the texts is measured with dictionaries from the other half.
    Without texts of both classes every score is ``good_share``.
    """
    texts = [(q, i % 2, t) for q, part in ((1, good), (0, bad)) for i, t in enumerate(part)]
    room = _passage_sizes(Counter((q, h) for q, h, _ in texts))
    *halves, both = _dictionaries([(q, h, passage(t, room[q, h])) for q, h, t in texts])
    return _calibrated(*both, [(q, *compressed_sizes(t, *halves[1 - h])) for q, h, t in texts], good_share)


def train_quality(docs: DataFrame, labels: DataFrame, held_out: Column, per_class: int = 2000) -> QualityModel:
    """:func:`fit_quality` on at most ``per_class`` labelled documents of each class.

    ``labels`` has doc_id and quality (1 good, 0 bad); rows where ``held_out``, an
    expression over doc_id, is true are never read. Every chosen text gives a
    passage to the dictionaries and is measured as a whole where it is stored;
    only passages and sizes are collected.
    """
    usable = labels.where(~held_out & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    n = {r["quality"]: r["count"] for r in usable.groupBy("quality").count().collect()}
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    good, bad = (usable.where(F.col("quality") == q).orderBy(*order).limit(per_class) for q in (1, 0))
    half = F.dense_rank().over(Window.partitionBy("quality").orderBy(*order)) % 2
    # At most 2 * per_class identifiers are broadcast.
    texts = saved(docs.select("doc_id", "text").where("text != ''")
                  .join(F.broadcast(good.union(bad).withColumn("half", half)), "doc_id")
                  .select("quality", "half", "text"), "quality-texts")
    room = _passage_sizes({(r["quality"], r["half"]): r["count"]
                           for r in texts.groupBy("quality", "half").count().collect()})

    def passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [passage(t, room[q, h]) for q, h, t in zip(b["quality"], b["half"], b["text"])]
            yield b[["quality", "half"]].assign(passage=found)

    rows = texts.mapInPandas(passages, "quality int, half int, passage binary").collect()
    *halves, both = _dictionaries([(q, h, bytes(p)) for q, h, p in rows])

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            sizes = [compressed_sizes(t, *halves[1 - h]) for h, t in zip(b["half"], b["text"])]
            yield pd.DataFrame([(q, *s) for q, s in zip(b["quality"], sizes)], columns=["quality", "gap", "share"])

    rows = sorted(map(tuple, texts.mapInPandas(measured, "quality int, gap double, share double").collect()))
    share = n.get(1, 0) / max(sum(n.values()), 1)
    return _calibrated(*both, rows, min(max(share, 0.01), 0.99))


def score_quality(docs: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """``docs`` with the probability of good quality of each whole text.

    Null and empty texts get one common score. Nothing but the text counts, so
    repeated rows score alike. An empty table gives an empty result.
    """
    @F.pandas_udf("double")
    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(model.score(batch.tolist()))

    return docs.withColumn(name, scored(F.col("text")))
