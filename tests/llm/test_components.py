"""Connected groups against a plain search, and joins on a key that most rows share."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from daybook.llm.components import components, looked_up


def test_groups_match_a_plain_search(spark):
    rng = random.Random(8)
    star = [(0, i) for i in range(1, 400)]
    chain = [(i, i + 1) for i in range(1000, 1060)]
    pairs = [(rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)]
    links = [*star, *chain, *pairs, (5, 5), (1, 0)]
    low = {n: n for link in links if link[0] != link[1] for n in link}
    for _ in low:
        before = dict(low)
        for a, b in links:
            if a != b:
                low[a] = low[b] = min(low[a], low[b])
        if before == low:
            break
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == low and len(found) == len(low)
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_rows_of_a_hot_key_spread_over_tasks(spark):
    rows = spark.range(30_000).selectExpr("id AS node", "if(id % 3 = 0, 7, id) AS root")
    table = spark.range(20_000).selectExpr("id AS root", "-id AS up")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "16",
                "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = looked_up(rows, "root", table, "node", "left")
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        assert len(sizes) == 16 and max(sizes) < 2 * sorted(sizes)[8]
        wrong = joined.where("NOT up <=> if(root < 20000, -root, NULL)").count()
        assert joined.count() == 30_000 and wrong == 0
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
