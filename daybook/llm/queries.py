"""Each operator applied, with production settings, to the tables of a folder.

Every function takes ``(spark, tables_dir)`` and returns the operator's result
for the whole table, with digests in place of bulky outputs.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm import (benchmark_overlap, chat_format, exact_dedup, html_extract, mixing, packing,
                         quality_classifier, repeated_spans, simhash, source_divergence, vector_codes)
from daybook.llm import quality_rules as rules


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def rank_file() -> str:
    """The byte-level BPE ranks in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays for every group of equal texts."""
    return exact_dedup.duplicate_groups(_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix with weighted sources takes."""
    shares = mixing.document_shares(_table(spark, tables_dir, "documents"))
    return shares.select("doc_id", "size", "source_size", "target",
                         (F.col("copies") * F.col("size")).alias("taken"))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2,048 tokens."""
    pieces = packing.pack_documents(_table(spark, tables_dir, "documents"), rank_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near copies it belongs to."""
    groups = simhash.fingerprint_groups(_table(spark, tables_dir, "documents"), shingle=4, distance=4)
    return groups.select("doc_id", "fingerprint", "component_id")


def held_out() -> Column:
    """A quarter of the identifiers, kept out of all training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is of good quality, learnt from the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    model = quality_classifier.train_quality(docs, _table(spark, tables_dir, "labels"), held_out())
    return quality_classifier.score_quality(docs, model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, base rules and likeness to trusted text for every document.

    Trusted are all documents that are labelled good. Their identifiers grow with
    the table, so they are joined by sorting at any size and never broadcast.
    """
    docs = _table(spark, tables_dir, "documents")
    good = _table(spark, tables_dir, "labels").where("quality = 1").select("doc_id")
    trusted = docs.select("doc_id", "text").join(good.hint("merge"), "doc_id", "left_semi")
    return rules.rate_texts(docs, trusted)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return html_extract.extract_text(pages)


def repeats_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur elsewhere."""
    rest = repeated_spans.remove_repeats(_table(spark, tables_dir, "documents"), 200)
    return rest.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def formatted_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message with its repaired role and its part of the rendered transcript."""
    return chat_format.format_chats(_table(spark, tables_dir, "conversations"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document are passages of ten words from benchmark items."""
    found = benchmark_overlap.benchmark_overlap(_table(spark, tables_dir, "documents"),
                                                _table(spark, tables_dir, "benchmark"))
    digest = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        digest.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that set each one off."""
    return source_divergence.source_divergence(_table(spark, tables_dir, "documents"))


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A code of four bytes for each embedding, with its error and its label's."""
    codes = vector_codes.compress_vectors(_table(spark, tables_dir, "embeddings"))
    books = hashlib.sha256(",".join(map(str, codes.codebooks.reshape(-1).tolist())).encode()).hexdigest()
    return vector_codes.with_label_errors(codes.rows).select(
        "vec_id", F.lower(F.hex("entry")).alias("code"), "error", "label_error", F.lit(books).alias("codebooks_sha256"))
