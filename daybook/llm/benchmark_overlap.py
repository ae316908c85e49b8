"""Benchmark passages in documents, found by a prefix-filtered join of word shingles.

Words are runs of letters, digits and characters beyond ASCII; A-Z count as a-z. Each
benchmark item is cut into windows of ten consecutive words; a shorter item is one
window. A document holds a window if the same words stand in it in the same order.

* Documents and windows are compared by shingles of five words (all words of a shorter
  window). Only document shingles that some window has go any further.
* Shingles are ordered by how often the documents hold them. A full match needs every
  shingle of the window, so it is enough to look for the rarest one; a window with a
  shingle that no document holds is out.
* The place of the rarest shingle says where the window would begin and end. Windows
  that would stick out of the text are dropped.
* The first and the last shingle of a window cover all its words. A candidate counts if
  both stand at their places, compared as text.

Equal texts are searched once: results belong to the text, not to the row.

Odd input: null texts have no words; null item ids read as empty text; repeated rows
are all returned, each with its text's result; rows of an item id that occurs more than
once are one item; an empty benchmark leaves every document clean, and empty documents
give an empty result. Other columns are ignored.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.storage import saved

SHINGLE = 5
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
TEXT = ["_k1", "_k2"]


def words(text: Column) -> Column:
    """The words of a text, in order; none for a null text."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def _text_key() -> list[Column]:
    """Two 64-bit hashes that stand for a whole text."""
    return [F.xxhash64(F.lit(n), "text").alias(name) for n, name in enumerate(TEXT)]


def _shingles(rows: DataFrame, widths: list[int]) -> DataFrame:
    """One row (…, pos, shingle) per place in ``words`` and width for which enough words follow."""
    kept = [c for c in rows.columns if c != "words"]
    following = [F.slice("words", i + 1, F.size("words")).alias(f"w{i}") for i in range(max(widths))]
    placed = (rows.select(*kept, *following)
              .select(*kept, F.posexplode(F.arrays_zip(*[f"w{i}" for i in range(max(widths))])).alias("pos", "at")))

    def joined(width: int) -> Column:
        text = F.concat_ws(" ", *[F.col(f"at.w{i}") for i in range(width)])
        return F.when(F.col(f"at.w{width - 1}").isNotNull(), text)

    each = F.explode(F.array(*[joined(w) for w in widths])).alias("shingle")
    return placed.select(*kept, "pos", each).where(F.col("shingle").isNotNull())


def _windows(benchmark: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """Different windows (window, words) and the items that have them (window, item)."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                             words(F.col("text")).alias("all")).where(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - size + 1, F.lit(1)))
    cut = saved(items.select("item", F.explode(F.transform(starts, lambda i: F.slice("all", i, size)))
                             .alias("words")).distinct(), "item-windows")
    windows = saved(cut.select("words").distinct().withColumn("window", F.monotonically_increasing_id()), "windows")
    return windows, saved(cut.join(windows, "words").select("window", "item"), "window-items")


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """One row (doc_id, n_words, n_hit, items) per document.

    ``n_hit`` counts the document's words that lie in any benchmark window of ``size``
    words; ``items`` lists the ids of the items with such windows, sorted as text.
    """
    windows, owners = _windows(benchmark, size)
    lengths = [r[0] for r in windows.select(F.size("words")).distinct().collect()]  # at most ``size`` numbers
    clean = docs.select("doc_id", *_text_key(), F.size(words(F.col("text"))).cast("long").alias("n_words"))
    if not lengths:
        return clean.select("doc_id", "n_words", F.lit(0).cast("long").alias("n_hit"),
                            F.array().cast("array<string>").alias("items"))

    widths = sorted({min(SHINGLE, n) for n in lengths})
    parts = _shingles(windows.withColumn("size", F.size("words")), widths)
    parts = parts.where(F.size(F.split("shingle", " ")) == F.least("size", F.lit(SHINGLE)))
    index = saved(parts.select("shingle").distinct().withColumn("id", F.monotonically_increasing_id()), "shingles")
    parts = saved(parts.join(index, "shingle").select("window", "size", "pos", "id"), "window-shingles")

    texts = docs.select(*_text_key(), words(F.col("text")).alias("words")).withColumn("n_words", F.size("words"))
    hits = saved(_shingles(texts, widths).join(index, "shingle").select(*TEXT, "n_words", "pos", "id").distinct(),
                 "shingle-hits")
    found = _verified(_candidates(hits, parts), hits)
    return (clean.join(_per_text(found, owners), TEXT, "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def _candidates(hits: DataFrame, parts: DataFrame) -> DataFrame:
    """Places (text, start, size, window, first, last) at which a window's rarest shingle allows the window."""
    rarity = hits.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    probes = (parts.join(rarity, "id", "left").groupBy("window", "size")
              .agg(F.min(F.struct("n", "id", "pos")).alias("rare"), F.count(F.when(F.col("n").isNull(), 1)).alias("absent"),
                   F.min_by("id", "pos").alias("first"), F.max_by("id", "pos").alias("last"))
              .where("absent = 0")
              .select("window", "size", "first", "last", F.col("rare.id").alias("id"), F.col("rare.pos").alias("shift")))
    start = F.col("pos") - F.col("shift")
    return (hits.join(probes, "id").where((start >= 0) & (start + F.col("size") <= F.col("n_words")))
            .select(*TEXT, start.alias("start"), "size", "window", "first", "last"))


def _verified(candidates: DataFrame, hits: DataFrame) -> DataFrame:
    """The candidates whose first and last shingle stand where the window needs them."""
    first = hits.select(*TEXT, F.col("pos").alias("start"), F.col("id").alias("first"))
    last = hits.select(*TEXT, F.col("pos").alias("tail"), F.col("id").alias("last"))
    tail = F.col("start") + F.greatest(F.col("size") - SHINGLE, F.lit(0))
    return (candidates.join(first, [*TEXT, "start", "first"], "left_semi").withColumn("tail", tail)
            .join(last, [*TEXT, "tail", "last"], "left_semi").select(*TEXT, "start", "size", "window"))


def _per_text(found: DataFrame, owners: DataFrame) -> DataFrame:
    """Covered words and item ids of each text with windows; a text's windows overlap, its words count once."""
    found = saved(found, "window-places")
    stop = F.col("start") + F.col("size")
    earlier = Window.partitionBy(*TEXT).orderBy("start", "size", "window").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.greatest("start", F.coalesce(F.max(stop).over(earlier), F.lit(0)))
    covered = (found.select(*TEXT, F.greatest(stop - begin, F.lit(0)).alias("new"))
               .groupBy(*TEXT).agg(F.sum("new").alias("n_hit")))
    items = (found.select(*TEXT, "window").distinct().join(owners, "window").select(*TEXT, "item").distinct()
             .groupBy(*TEXT).agg(F.array_sort(F.collect_list("item")).alias("items")))
    return covered.join(items, TEXT)
