"""Mixing sources to target shares by systematic sampling.

Each source gets a target number of words from its weight; a document's
expected copies are its source's target over its size. Documents of a source
stand in order of length, their expected copies are summed along that order
from one random offset, and a document is taken once for each whole number its
step crosses. Neighbours in that order are about equally long, so the words
taken stay within about one long document of the target.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.storage import ROW, chosen_rows, content_keys, saved
from daybook.operators.numbering import number_rows

_STEPS = 1 << 20
_SALTS = 64


def words_in(text: str | None) -> int:
    """Runs of characters other than ASCII white space; null has none."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    blank = np.concatenate([[True], (raw == 32) | ((raw >= 9) & (raw <= 13))])
    return int(np.count_nonzero(blank[:-1] & ~blank[1:]))


def word_count(text: Column) -> Column:
    """Words in each whole text of a column."""
    @F.pandas_udf("long")
    def counted(texts: pd.Series) -> pd.Series:
        return texts.map(words_in).astype("int64")

    return counted(text)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Per source: source, source_size, target.

    ``sizes`` has source and size per document. Sources in code-point order,
    null last, take ``weights`` in turn and split ``share`` times all words.
    None exceeds ``most`` times its own words: what is above goes to the others
    by weight until none is above. One small aggregate runs per such round.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    placed = number_rows(totals, [F.col("source").asc_nulls_last()], name="place")
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                        (F.col("place") % len(weights) + 1).cast("int"))
    placed = saved(placed.withColumn("weight", turn)
                   .withColumn("cap", F.col("source_size") * most), "mix-sources")
    total = placed.agg(F.sum("source_size")).first()[0] or 0
    level, capped = 0.0, -1
    while True:
        above = F.col("cap") < F.col("weight") * level
        used, free, n = placed.agg(
            F.sum(F.when(above, F.col("cap"))), F.sum(F.when(~above, F.col("weight"))),
            F.count_if(above)).first()
        if n == capped or not free:
            break
        capped, level = n, (share * total - (used or 0.0)) / free
    return placed.select("source", "source_size",
                         F.least("cap", F.col("weight") * level).alias("target"))


def sampled_copies(sizes: DataFrame, seed: int = 17, **shares) -> DataFrame:
    """``sizes`` (source, size and a unique ``_row``) with source_size, target and copies.

    ``shares`` are those of :func:`source_targets`. The same rows, seed and
    shares give the same copies, however the rows are partitioned, as long as
    the other columns tell rows of one source and length apart.
    """
    targets = source_targets(sizes, **shares)
    others = [F.col(c) for c in sizes.columns if c not in (ROW, "source", "size")]
    numbered = number_rows(sizes, [F.col("source").asc_nulls_last(), F.col("size"), *others,
                                   F.col(ROW)], name="position")
    firsts = numbered.groupBy("source").agg(F.min("position").alias("first"))
    plan = (targets.join(firsts.withColumnRenamed("source", "s"),
                         F.col("source").eqNullSafe(F.col("s")))
            .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target")
                                       / F.col("source_size")).otherwise(0.0))
            .withColumn("start", F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(_STEPS)))
            .select("s", "first", "source_size", "target", "rate", "start"))
    # Each source's plan is repeated per salt, so a source with a third of all rows is split.
    salted = numbered.withColumn("salt", F.col("position") % _SALTS)
    return _planned(salted, plan).select(*sizes.columns, "source_size", "target", _crossed().alias("copies"))


def _planned(rows: DataFrame, plan: DataFrame) -> DataFrame:
    return rows.join(plan.select("*", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias("p")),
                     F.col("source").eqNullSafe(F.col("s")) & (F.col("salt") == F.col("p")))


def _crossed() -> Column:
    """Whole numbers between a document's sums before and after it.

    The offset is a multiple of 2^-20 below one, so sums near whole numbers stay exact.
    """
    offset = F.col("start") / _STEPS
    rank = F.col("position") - F.col("first")
    return (F.floor((rank + 1) * F.col("rate") + offset) - F.floor(rank * F.col("rate") + offset))


def document_shares(docs: DataFrame, seed: int = 17, **shares) -> DataFrame:
    """Per row of ``docs`` (doc_id, text, source): doc_id, size, source_size, target, copies.

    A null text has no words, and documents without words may be taken or not:
    they add nothing. A null source is a source of its own, the last. Repeated
    rows count as documents of their own; an empty table gives an empty result.
    """
    sizes = saved(docs.select(F.monotonically_increasing_id().alias(ROW), "doc_id", "source",
                              word_count(F.col("text")).alias("size")), "mix-sizes")
    return sampled_copies(sizes, seed, **shares).select(
        "doc_id", "size", "source_size", "target", "copies")


def mix_documents(docs: DataFrame, seed: int = 17, **shares) -> DataFrame:
    """The rows of ``docs``, each repeated as often as the mix takes it."""
    sizes = saved(docs.select(F.monotonically_increasing_id().alias(ROW), *content_keys(docs), "doc_id",
                              "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    taken = (sampled_copies(sizes, seed, **shares).groupBy("_k1", "_k2")
             .agg(F.sum("copies").alias("copies")).where("copies > 0"))
    return chosen_rows(docs, taken)
