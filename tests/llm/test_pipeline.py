"""The whole pipeline over a small made-up collection, stage by stage and in one run."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _score double, doc string"


def _good(rng) -> str:
    return " ".join(rng.choice(["river", "stone", "house", "green", "walks", "light", "under"])
                    + rng.choice(["", "s", "ly"]) for _ in range(150))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """60 good texts, 40 junk ones, copies and near copies of good ones, and odd rows."""
    rng = random.Random(12)
    texts = [_good(rng) for _ in range(60)]
    texts += [" ".join(rng.choice(["WIN", "$$$", "now!!", "click"]) + str(rng.randrange(99)) for _ in range(150))
              for _ in range(40)]
    texts += [texts[i].replace(" ", "\n ", 2) for i in range(10)] + [texts[i].upper() for i in range(10, 20)]
    rows = [(i, t, "en", "ab"[i % 2], len(t), 0.5, "x") for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (None, texts[30], None, None, None, None, None), (500, None, "en", "a", 0, 0.1, "y")]
    path = str(tmp_path_factory.mktemp("pipeline"))
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 60)) for i in range(100)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_takes_effect_and_keeps_all_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    seen = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        seen.append(Counter(r.doc_id for r in docs.collect()))
    good, once, apart, mixed = seen
    assert set(range(60)) <= set(good) and not set(range(60, 100)) & set(good)
    assert good[3] == 3 and docs.where("_score = 0.5").count() > 0
    assert once[3] == 1 and not set(range(100, 110)) & set(once) and None not in once
    assert set(apart) - {500} == set(range(60)) and set(apart.values()) == {1}
    assert set(mixed) <= set(apart) and max(mixed.values()) <= 2


def test_a_run_packs_what_the_stages_keep(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    ends = packed.groupBy("sequence_id").agg(F.max(F.col("offset") + F.col("length")).alias("size"),
                                             F.sum("length").alias("filled")).collect()
    assert ends and all(r["size"] == r.filled <= 2048 for r in ends)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} <= {*range(60), 500}


def test_a_run_without_documents_is_empty(spark, folder, tmp_path):
    spark.read.parquet(f"{folder}/documents.parquet").where("false").write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/labels.parquet").where("false").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
