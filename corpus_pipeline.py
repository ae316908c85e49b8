"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents that
the stage before it kept; all but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm import exact_dedup, mixing, packing, quality_classifier, simhash
from daybook.llm.queries import held_out, rank_file
from daybook.llm.storage import saved


def drop_poor_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the compression classifier takes for good ones."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = quality_classifier.train_quality(docs, labels, held_out())
    score = "score" + "_" * max(map(len, docs.columns))  # longer than any column's name, so new
    scored = quality_classifier.score_quality(docs, model, score)
    return scored.where(F.col(score) >= 0.7).drop(score)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of linked fingerprints."""
    return simhash.drop_near_copies(docs, shingle=4, distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the source mix takes them."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents with their token ids, placed in sequences of 2,048 tokens."""
    return packing.pack_documents(docs, rank_file())


STAGES = [
    ("quality classifier", drop_poor_texts),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the folder's documents, each one's result written before the next."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
