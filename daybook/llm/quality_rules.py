"""Quality rules: counts of each text, and how far it is from trusted text.

Every text is cut into overlapping four-byte grams, hashed to a fixed number of
bins. Over all documents and over trusted ones the bins give two multinomials;
a text's score is the mean log-likelihood ratio of its grams. It is kept unless
its grams are on average clearly rarer in trusted text than in the corpus.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 1 << 15
GRAM = 4
_BLOCK = 1 << 20
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_SPACE = np.isin(np.arange(256), np.frombuffer(b" \t\n\x0b\x0c\r", np.uint8))


def gram_bins(raw: bytes) -> Iterator[np.ndarray]:
    """Bins of all four-byte grams of a text, in blocks; a shorter text is one gram."""
    raw = raw.ljust(GRAM, b"\0") if raw else raw
    for at in range(0, len(raw) - GRAM + 1, _BLOCK):
        b = np.frombuffer(raw[at:at + _BLOCK + GRAM - 1], np.uint8).astype(np.uint32)
        gram = b[:-3] | b[1:-2] << 8 | b[2:-1] << 16 | b[3:] << 24
        yield (gram * np.uint32(2654435761)) >> np.uint32(32 - 15)


def _utf8(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros(BINS, np.int64)
    for batch in batches:
        for text in batch["text"]:
            for bins in gram_bins(_utf8(text)):
                total += np.bincount(bins, minlength=BINS)
    at = np.flatnonzero(total)
    yield pd.DataFrame({"bin": at.astype(np.int32), "n": total[at]})


def gram_counts(docs: DataFrame) -> np.ndarray:
    """Grams per bin over all texts; each task sends one row per bin at most."""
    rows = (docs.select("text").mapInPandas(_counted, "bin int, n long")
            .groupBy("bin").agg(F.sum("n").alias("n")).toPandas())
    out = np.zeros(BINS)
    out[rows["bin"].to_numpy(np.int64)] = rows["n"]
    return out


def log_ratios(trusted: np.ndarray, corpus: np.ndarray, smoothing: float = 1e-6) -> np.ndarray:
    """Log of trusted over corpus probability per bin; unseen bins count as rare."""
    if not trusted.sum():
        return np.zeros(len(corpus))

    def share(n: np.ndarray) -> np.ndarray:
        return (n + smoothing * max(n.sum(), 1)) / (max(n.sum(), 1) * (1 + smoothing * BINS))
    return np.log(share(trusted)) - np.log(share(corpus))


def likeness(text: str | None, ratios: np.ndarray) -> float:
    """Mean log-likelihood ratio of a text's grams; 0 for an empty text."""
    total, n = 0.0, 0
    for bins in gram_bins(_utf8(text)):
        total, n = total + float(ratios[bins].sum()), n + len(bins)
    return total / n if n else 0.0


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice, the first included."""
    if len(words) < 4:
        return 0
    known: defaultdict[bytes, int] = defaultdict()
    known.default_factory = known.__len__
    code = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
    pairs = code[:-1] * len(known) + code[1:]
    if len(known) >= 1 << 20:  # keeps three codes within 63 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * len(known) + code[2:]
    ordered = np.sort(windows)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return 0
    hit = np.zeros(len(words), bool)
    again = np.isin(windows, twice)
    for k in range(3):
        hit[k:len(words) - 2 + k] |= again
    return int(hit.sum())


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words of a whole text."""
    raw = _utf8(text)
    words = raw.split()
    if not words:
        return 0, 0, 0, 0, 0
    kinds = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    chars = len(raw) - kinds[0x80:0xC0].sum() - kinds[_SPACE].sum()  # continuation bytes start none
    lines = [x for x in raw.split(b"\n") if x and not x.isspace()]
    return (len(words), int(chars), int(kinds[_SYMBOL].sum()), len(lines) - len(set(lines)),
            repeated_words(words))


def rate_texts(docs: DataFrame, trusted: DataFrame, least: float = -0.3) -> DataFrame:
    """Per row of ``docs``: doc_id, the five counts, base_failed, likeness and kept.

    ``trusted`` has the texts to resemble; the corpus is all of ``docs``. A text
    fails the base rules with under 50 words or with over half of its words in
    repeated windows. Others are kept from a likeness of ``least`` up. Null texts
    have no words. With an empty ``trusted`` no text differs from the corpus, so
    every text that passes the base rules is kept. Repeated rows count each, and
    an empty ``docs`` gives an empty result.
    """
    ratios = log_ratios(gram_counts(trusted), gram_counts(docs))

    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    @F.pandas_udf(", ".join(f"{n} long" for n in names) + ", likeness double")
    def rated(texts: pd.Series) -> pd.DataFrame:
        rows = [(*text_counts(t), likeness(t, ratios)) for t in texts]
        return pd.DataFrame(rows, columns=[*names, "likeness"]).astype({n: "int64" for n in names})

    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (docs.select("doc_id", rated("text").alias("r")).select("doc_id", "r.*")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("likeness") >= F.lit(least))))
