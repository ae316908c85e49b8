"""Network scoring, gradients and training against independent NumPy computations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from daybook.operators import features as G
from daybook.operators import mlp as M
from daybook.plans import training


def _random_net(rng, sizes, output):
    layers = [(rng.uniform(-1, 1, (sizes[i + 1], sizes[i])), rng.uniform(-1, 1, sizes[i + 1]))
              for i in range(len(sizes) - 1)]
    return M.Network(layers, output)


def _np_loss(net, x, y, loss):
    _, acts = M.mlp_kernel.forward(net.layers, net.output, x)
    p = acts[-1][:, 0]
    rows, _ = M.mlp_kernel.loss_and_dp(p, y, loss)
    return rows.mean()


@pytest.mark.parametrize("sizes,output,loss", [([4, 8, 1], "sigmoid", "bce"),
                                               ([8, 16, 8, 1], "identity", "mse"),
                                               ([10, 5, 3, 1], "sigmoid", "mse")])
def test_gradient_matches_finite_differences(spark, sizes, output, loss):
    rng = np.random.default_rng(7)
    net = _random_net(rng, sizes, output)
    x = rng.normal(size=(60, sizes[0]))
    y = (rng.uniform(size=60) > 0.5).astype(float) if loss == "bce" else rng.normal(size=60)
    df = spark.createDataFrame([(row.tolist(), float(t)) for row, t in zip(x, y)],
                               "features array<double>, label double").repartition(4)
    n, value, grad = M.mean_gradient(df, net, loss, sizes[0])
    assert n == 60 and value == pytest.approx(_np_loss(net, x, y, loss), rel=1e-9)
    theta, eps = net.flat(), 1e-6
    numeric = np.array([
        (_np_loss(net.with_flat(theta + eps * e), x, y, loss)
         - _np_loss(net.with_flat(theta - eps * e), x, y, loss)) / (2 * eps)
        for e in np.eye(len(theta))])
    assert grad == pytest.approx(numeric, rel=1e-4, abs=1e-7)


def test_bce_at_exact_zero_and_one(spark):
    net = M.Network([(np.array([[1000.0]]), np.array([0.0]))], "sigmoid")
    df = spark.createDataFrame([([1.0], 0.0), ([-1.0], 1.0), ([1.0], 1.0)],
                               "features array<double>, label double")
    scored = M.score(df, net)
    loss = M.mean_loss(scored, "bce").first()["loss"]
    assert loss == pytest.approx(200.0 / 3)
    n, value, grad = M.mean_gradient(df, net, "bce", 1)
    assert value == pytest.approx(200.0 / 3)
    assert np.all(np.isfinite(grad))


def test_spark_scores_equal_numpy_forward(spark):
    rng = np.random.default_rng(3)
    net = _random_net(rng, [8, 16, 8, 1], "identity")
    x = rng.normal(size=(25, 8))
    df = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)],
                               "id bigint, features array<double>")
    got = {r.id: r.score for r in M.score(df, net).collect()}
    _, acts = M.mlp_kernel.forward(net.layers, net.output, x)
    assert [got[i] for i in range(25)] == pytest.approx(acts[-1][:, 0].tolist(), rel=1e-12)


def _numpy_fit(net, x, y, loss, optimizer, lr, epochs):
    theta = net.flat()
    m = np.zeros_like(theta)
    v = np.zeros_like(theta)
    history = []
    for e in range(1, epochs + 1):
        cur = net.with_flat(theta)
        s = M.mlp_kernel.batch_sums(cur.layers, cur.output, loss, x, y)
        history.append(s[1] / s[0])
        g = s[2:] / s[0]
        if optimizer == "sgd":
            theta = theta - lr * g
        else:
            m = 0.9 * m + 0.1 * g
            v = 0.999 * v + 0.001 * g * g
            theta = theta - lr * (m / (1 - 0.9 ** e)) / (np.sqrt(v / (1 - 0.999 ** e)) + 1e-8)
    return history


@pytest.mark.parametrize("preset", ["n1", "n4", "n5"])
def test_fit_matches_single_machine_loop(spark, tables_dir, preset):
    p = training.PRESETS[preset]
    rows = training.training_rows(spark, tables_dir, preset)
    local = rows.collect()
    x = np.array([r.features for r in local])
    y = np.array([r.label for r in local])
    net = training.initial_network(spark, tables_dir, preset)
    expected = _numpy_fit(net, x, y, p.loss, p.optimizer, p.lr, 6)
    got = M.fit(rows.repartition(3), net, p.loss, p.optimizer, p.lr, 6, p.dim)
    assert [loss for _, loss in got.history] == pytest.approx(expected, rel=1e-9)


def test_generated_features_do_not_depend_on_partitioning(spark):
    base = spark.range(0, 400).withColumnRenamed("id", "row_id")
    one = G.normal_features(base.coalesce(1), "row_id", 4, 11)
    many = G.normal_features(base.repartition(7), "row_id", 4, 11)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))


def test_generated_distributions(spark):
    n, dim = 4000, 4
    base = spark.range(0, n).withColumnRenamed("id", "row_id")
    feats = G.normal_features(base, "row_id", dim, 5)
    values = np.array([v for r in feats.collect() for v in r.features])
    assert abs(values.mean()) < 5 / np.sqrt(n * dim)
    assert abs(values.var() - 1) < 5 * np.sqrt(2 / (n * dim))
    labels = np.array([r.label for r in G.random_labels(feats, "binary", 5).collect()])
    assert abs(labels.mean() - 0.5) < 5 * 0.5 / np.sqrt(n)
    lin = G.linear_target(feats, 5).collect()
    resid = np.array([r.label - (np.dot(r.features, r.w) + r.b) for r in lin])
    assert abs(resid.mean()) < 2.5 / np.sqrt(n)
    assert abs(resid.var() - 0.25) < 1.25 * np.sqrt(2 / n)
    logi = G.logistic_labels(feats, 5).collect()
    for r in logi[:200]:
        score = np.dot(r.features, G.LOGISTIC_WEIGHTS) + G.LOGISTIC_BIAS + r.noise
        assert r.label == (1.0 if score > 0 else 0.0)


def test_loss_history_every_fifth_epoch(spark, tables_dir):
    every5 = training.loss_history_every5(spark, tables_dir).orderBy("epoch").collect()
    assert [r.epoch for r in every5] == list(range(5, 55, 5))
    assert all(np.isfinite(r.loss) and r.loss > 0 for r in every5)


def test_trained_weights_are_written_and_scored(spark, tables_dir):
    fitted = training.run_fit(spark, tables_dir, "n3")
    weights = spark.read.parquet(fitted.extra["weights_path"])
    assert weights.count() == 9
    scores = training.delay_risk_scores(spark, tables_dir)
    assert scores.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    assert scores.count() == scores.select("metric_id").distinct().count()


def test_wide_networks_score_like_numpy(spark):
    rng = np.random.default_rng(1)
    net = [rng.normal(size=(300, 3)), rng.normal(size=300), rng.normal(size=(1, 300)), rng.normal(size=1)]
    weights = spark.createDataFrame(
        [(layer, u, w.tolist(), float(b)) for layer, (m, bs) in enumerate((net[:2], net[2:]), 1)
         for u, (w, b) in enumerate(zip(m, bs))], "layer int, unit int, weights array<double>, bias double")
    rows = [(i, rng.normal(size=3).tolist()) for i in range(50)] + [(90, [1.0, None, 2.0]), (91, [1.0]), (92, None),
                                                                    (93, [1.0, float("inf"), 2.0])]
    found = training.wide_scores(spark.createDataFrame(rows, "row_id long, features array<double>"), weights)
    want = {i: 1 / (1 + np.exp(-(np.maximum(net[0] @ x + net[1], 0) @ net[2][0] + net[3][0]))) for i, x in rows[:50]}
    assert {r.row_id: r.score for r in found.collect()} == pytest.approx(want)


def test_each_group_learns_from_its_own_rows_only(spark):
    rng = np.random.default_rng(4)
    net = _random_net(rng, [3, 4, 1], "sigmoid")
    rows = spark.createDataFrame([(g, rng.normal(size=3).tolist(), float(rng.integers(2)))
                                  for g, n in (("a", 90), ("A ", 7), ("é", 1)) for _ in range(n)],
                                 "group string, features array<double>, label double").repartition(5).cache()
    groups = spark.createDataFrame([("a",), ("A ",), ("é",), ("none",)], "group string")
    thetas = M.fit_per_group(rows, groups, net, "bce", 0.3, 3)
    found = {r.group: np.array(r.theta) for r in thetas.collect()}
    assert set(found) == {"a", "A ", "é", "none"}
    for group in ("a", "A ", "é"):
        alone = M.fit(rows.where(F.col("group") == group), net, "bce", "sgd", 0.3, 3, 3).network
        np.testing.assert_allclose(found[group], alone.flat(), rtol=1e-9, atol=1e-12)
    np.testing.assert_array_equal(found["none"], net.flat())
    units = M.group_network_rows(thetas.where("group = 'a'"), net).collect()
    np.testing.assert_array_equal(M.network_from_rows(units, "sigmoid").flat(), found["a"])


def test_corridor_networks_are_compared_on_later_days(spark, odd_dir, scratch):
    found = {r.corridor: r for r in training.delay_risk_by_corridor(spark, odd_dir, weights_path=f"{scratch}/w").collect()}
    both = {r.split: r for r in training.delay_risk_holdout(spark, odd_dir).collect()}
    assert sum(r.train_rows for r in found.values()) == both["train"].n_rows
    tested = [r for r in found.values() if r.test_rows]
    assert sum(r.test_rows for r in tested) == both["test"].n_rows
    common = sum(r.common_loss * r.test_rows for r in tested) / both["test"].n_rows
    assert common == pytest.approx(both["test"].loss)
    stored = spark.read.parquet(f"{scratch}/w")
    assert stored.columns == ["corridor", "layer", "unit", "weights", "bias"]
    some = tested[0]
    own = M.network_from_rows(stored.where(F.col("corridor") == some.corridor).collect(), "sigmoid")
    days = training.training_rows(spark, odd_dir, "n3").where(
        (F.col("corridor") == some.corridor) & (F.col("day") >= "2025-01-01"))
    assert M.mean_loss(M.score(days, own), "bce").first().loss == pytest.approx(some.own_loss)
