"""How much the sources of a language differ in the terms they use, and by which terms.

Terms are runs of letters and characters beyond ASCII; A-Z count as a-z. A language keeps
the terms that enough of its documents hold. Each source gives every kept term a smoothed
share of a billion, in whole numbers, and two shares ``p`` and ``q`` lie
``(p - q)² / (p + q)`` apart.

* The kept terms are sorted and built into minimal acyclic transducers, which turn a term
  into its place in that order. A transducer holds a bounded number of bytes of terms, so
  it can be sent to every task; a larger vocabulary takes several, and a pass over the
  texts for each.
* All texts are streamed through them to count each source's terms by place.
* Places stand for terms from then on: ties are broken by them, and blocks of neighbouring
  places are compared between all sources of a language at once.

Odd input: null texts, languages and sources read as empty text; repeated rows count as
often as they occur; a source whose documents hold no kept term still has its rows; an
empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.storage import saved, slices
from daybook.llm.transducer import TERM_BYTES, Transducer, build_transducer
from daybook.operators.numbering import number_rows

SHARES = 1_000_000_000
BLOCK = 1024  # neighbouring terms that are compared together
HELD = 1_000_000  # counts that a task keeps before it passes them on
GROUP = ["lang", "source"]


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents each language has each term, added up for as long as memory allows."""
    held: dict[str, Counter] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for lang, counts in held.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(counts), pa.string()), pa.array(counts, pa.binary()),
                                              pa.array(counts.values(), pa.int64())], names=["lang", "term", "n"])
        held.clear()

    for batch in slices(batches):
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            held.setdefault(lang, Counter()).update(set(text.encode().translate(TERM_BYTES).split()))
        if sum(map(len, held.values())) > HELD:
            yield from rows()
    yield from rows()


def _builder(most_bytes: int) -> Callable:
    """Transducers of sorted terms: one for each block, more if a block exceeds ``most_bytes``."""
    def packed(first: int, terms: list[bytes]) -> pa.RecordBatch:
        t = build_transducer(terms)
        return pa.RecordBatch.from_arrays(
            [pa.array([first]), *[pa.array([c.tobytes()], pa.binary()) for c in (t.keys, t.targets, t.before, t.final)],
             pa.array([t.root]), pa.array([t.n_terms])],
            names=["first", "keys", "targets", "before", "final", "root", "n_terms"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, size, first, current = [], 0, 0, None
        for batch in batches:
            for term, place, block in zip(*[batch[name].to_pylist() for name in ("term", "place", "block")]):
                if terms and (block != current or size + len(term) > most_bytes):
                    yield packed(first, terms)
                    terms, size = [], 0
                if not terms:
                    first, current = place, block
                terms.append(term)
                size += len(term)
        if terms:
            yield packed(first, terms)
    return build


def _transducers(terms: DataFrame, most_bytes: int) -> Iterator[tuple[int, Transducer]]:
    """One transducer after the other for the numbered ``terms``, each with its first term's place.

    Terms are dealt by their places, so there are as many transducers as the size of the
    vocabulary asks for, however many partitions the session uses.
    """
    size, n = terms.agg(F.sum(F.length("term")), F.count(F.lit(1))).first()
    if not n:
        return
    each = n // (size // most_bytes + 1) + 1
    schema = "first long, keys binary, targets binary, before binary, final binary, root long, n_terms long"
    built = saved(terms.withColumn("block", F.call_function("div", "place", F.lit(each))).repartition("block")
                  .sortWithinPartitions("place").mapInArrow(_builder(most_bytes), schema), "transducers")
    for (first,) in built.select("first").collect():
        row = built.where(F.col("first") == first).first()
        columns = [np.frombuffer(row[name], np.int64) for name in ("keys", "targets", "before")]
        yield first, Transducer(*columns, np.frombuffer(row["final"], bool), row["root"], row["n_terms"])


def _counter(transducer, offset: int) -> Callable:
    """A pass that streams texts through a broadcast transducer and counts places by language and source."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine, groups, held = transducer.value, {}, [np.zeros((2, 0), np.int64)]

        def merged() -> np.ndarray:
            cells, n = np.concatenate(held, axis=1)
            cells, back = np.unique(cells, return_inverse=True)
            return np.stack([cells, np.bincount(back, n, len(cells)).astype(np.int64)])

        def rows(cells: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            names = list(groups)
            group, place = np.divmod(cells, machine.n_terms)
            return pa.RecordBatch.from_arrays(
                [*[pa.array([name[i] for name in names], pa.string()).take(pa.array(group)) for i in (0, 1)],
                 pa.array(place + offset), pa.array(n)], names=[*GROUP, "place", "n"])

        for batch in slices(batches):
            texts = [text.encode() for text in batch["text"].to_pylist()]
            group = np.array([groups.setdefault(key, len(groups)) for key in
                              zip(batch["lang"].to_pylist(), batch["source"].to_pylist())], np.int64)
            ends = np.cumsum([len(text) + 1 for text in texts])
            starts, place = machine.places(np.frombuffer((b" ".join(texts) + b" ").translate(TERM_BYTES), np.uint8))
            cells = group[np.searchsorted(ends, starts, "right")] * machine.n_terms + place
            held.append(np.stack(np.unique(cells, return_counts=True)))
            if sum(part.shape[1] for part in held) > 2 * HELD:
                held = [merged()]
                if held[0].shape[1] > HELD:
                    yield rows(*held.pop())
                    held.append(np.zeros((2, 0), np.int64))
        yield rows(*merged())
    return count


def _share(count: Column, n: Column, terms: Column) -> Column:
    """The smoothed share of a term that occurs ``count`` times among ``n``, of a billion; exact."""
    wide = "decimal(28,0)"
    return F.lit(1) + F.call_function("div", (count + 2).cast(wide) * F.lit(SHARES).cast("decimal(10,0)"),
                                      (n + 2 * terms).cast(wide))


def _apart(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Summed differences between all sources of a language over blocks of terms, one sum per task."""
    sums: dict[str, np.ndarray] = {}
    for batch in slices(batches, 1):
        lang, absent = batch["lang"][0].as_py(), batch["absent"].flatten().to_numpy()
        cells = batch["cells"].flatten()
        places, column = np.unique(cells.field("place").to_numpy(), return_inverse=True)
        shares = np.repeat(absent[:, None], len(places), axis=1)
        shares[cells.field("nr").to_numpy(), column] = cells.field("p").to_numpy()
        total = sums.setdefault(lang, np.zeros((len(absent), len(absent)), np.int64))
        for a, own in enumerate(shares):
            others = shares[a + 1:]
            total[a, a + 1:] += ((own - others) ** 2 // (own + others)).sum(axis=1)
    for lang, total in sums.items():
        low, high = np.triu_indices(len(total), 1)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(low), pa.string()), pa.array(low), pa.array(high),
                                          pa.array(total[low, high])], names=["lang", "low", "high", "value"])


def source_divergence(docs: DataFrame, least_docs: int = 10, top: int = 10, most_bytes: int = 64 << 20) -> DataFrame:
    """Rows (lang, source, part, item, value, rank) for every language and source that occurs.

    Part ``pair`` ranks the language's other sources by their difference over all kept
    terms; part ``term`` the ``top`` terms that the source uses more than its language does.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in (*GROUP, "text")])
    kept = saved(docs.select("lang", "text").mapInArrow(_document_counts, "lang string, term binary, n long")
                 .groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= least_docs)
                 .select("lang", "term"), "kept-terms")
    places = number_rows(kept.select("term").distinct(), [F.col("term").asc()], name="place")
    terms = saved(kept.join(places, "term"), "term-places")
    counts = docs.sparkSession.createDataFrame([], "lang string, source string, place long, n long")
    for offset, transducer in _transducers(terms.select("term", "place").distinct(), most_bytes):
        sent = docs.sparkSession.sparkContext.broadcast(transducer)  # at most ``most_bytes`` of terms
        passed = docs.mapInArrow(_counter(sent, offset), counts.schema)
        counts = counts.union(saved(passed.groupBy(*GROUP, "place").agg(F.sum("n").alias("n")), "term-counts"))
    # The transducers hold the terms of all languages; each language counts its own.
    counts = counts.join(terms.select("lang", "place"), ["lang", "place"], "left_semi")

    sizes = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    groups = saved(docs.select(*GROUP).distinct().join(counts.groupBy(*GROUP).agg(F.sum("n").alias("total")), GROUP, "left")
                   .join(sizes, "lang", "left").na.fill(0, ["total", "terms"])
                   .withColumn("nr", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1), "sources")
    shares = saved(counts.join(groups, GROUP).select(*GROUP, "nr", "place", "n", _share(F.col("n"), F.col("total"), F.col("terms"))
                                                     .alias("p")), "term-shares")
    return _top_terms(shares, groups, terms, top).union(_pairs(shares, groups))


def _top_terms(shares: DataFrame, groups: DataFrame, terms: DataFrame, top: int) -> DataFrame:
    whole = groups.groupBy("lang").agg(F.sum("total").alias("total"), F.max("terms").alias("terms"))
    usual = (shares.groupBy("lang", "place").agg(F.sum("n").alias("n")).join(whole, "lang")
             .select("lang", "place", _share(F.col("n"), F.col("total"), F.col("terms")).alias("q")))
    order = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "place")
    ranked = (shares.join(usual, ["lang", "place"]).where("p > q")
              .select(*GROUP, "place", _apart(F.col("p"), F.col("q")).alias("value"))
              .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))
    return ranked.join(terms, ["lang", "place"]).select(*GROUP, F.lit("term").alias("part"),
                                                        F.col("term").cast("string").alias("item"), "value", "rank")


def _pairs(shares: DataFrame, groups: DataFrame) -> DataFrame:
    unused = _share(F.lit(0), F.col("total"), F.col("terms"))
    absent = (groups.where("terms > 0").groupBy("lang")
              .agg(F.array_sort(F.collect_list(F.struct("nr", unused.alias("p")))).alias("all"))
              .select("lang", F.col("all.p").alias("absent")))
    blocks = (shares.groupBy("lang", F.call_function("div", F.col("place"), F.lit(BLOCK)).alias("block"))
              .agg(F.collect_list(F.struct("nr", "place", "p")).alias("cells")))
    sums = (blocks.join(absent, "lang").select("lang", "absent", "cells")
            .mapInArrow(_pair_sums, "lang string, low long, high long, value long")
            .groupBy("lang", "low", "high").agg(F.sum("value").alias("value")))
    other = groups.select("lang", F.col("source").alias("item"), F.col("nr").alias("other"))
    both = groups.join(other, "lang").where("nr <> other")  # the result has a row for each of these
    valued = (both.withColumn("low", F.least("nr", "other").cast("long")).withColumn("high", F.greatest("nr", "other").cast("long"))
              .join(sums, ["lang", "low", "high"], "left"))
    value = F.coalesce("value", F.lit(0)).alias("value")
    order = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    return (valued.select(*GROUP, F.lit("pair").alias("part"), "item", value)
            .withColumn("rank", F.row_number().over(order)))
