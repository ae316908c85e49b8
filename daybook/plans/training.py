"""Training runs of the six network presets, scoring, and generated training data.

Presets (initial weights come from the ``net_weights`` table):

====== ========= ======== ====== ===== ========= ===== ====== ==============
preset layers    output   loss   opt.  rate      epochs data
====== ========= ======== ====== ===== ========= ===== ====== ==============
n1     4-8-1     sigmoid  BCE    SGD   0.05      50    bin4_noise
n2     4-8-1     sigmoid  BCE    SGD   0.05      15    bin4_logit
n3     4-8-1     sigmoid  BCE    SGD   0.05      10    corridor_days (high_delay)
n4     8-16-8-1  identity MSE    Adam  0.01      30    reg8_linear
n5     10-5-3-1  sigmoid  MSE    SGD   0.01      20    reg10_noise
n6     10-5-3-1  sigmoid  MSE    SGD   0.01      20    bin10_noise
====== ========= ======== ====== ===== ========= ===== ====== ==============

Each fit keeps its rows persisted across epochs and writes the final weights
as a table (preset, layer, unit, weights, bias).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators import features as G
from daybook.operators import mlp as M
from daybook.session import fresh_location, fresh_table, written
from daybook.sources.tables import StoredTable, TableSpec
from daybook.sources.logs import read_table


@dataclass(frozen=True)
class Preset:
    name: str
    set_name: str | None
    dim: int
    output: str
    loss: str
    optimizer: str
    lr: float
    epochs: int


PRESETS = {
    "n1": Preset("n1", "bin4_noise", 4, "sigmoid", "bce", "sgd", 0.05, 50),
    "n2": Preset("n2", "bin4_logit", 4, "sigmoid", "bce", "sgd", 0.05, 15),
    "n3": Preset("n3", None, 4, "sigmoid", "bce", "sgd", 0.05, 10),
    "n4": Preset("n4", "reg8_linear", 8, "identity", "mse", "adam", 0.01, 30),
    "n5": Preset("n5", "reg10_noise", 10, "sigmoid", "mse", "sgd", 0.01, 20),
    "n6": Preset("n6", "bin10_noise", 10, "sigmoid", "mse", "sgd", 0.01, 20),
}

# Feature width of each training set in feature_rows.
SET_DIMS = {"bin4_noise": 4, "bin4_logit": 4, "reg8_linear": 8, "reg10_noise": 10,
            "bin10_noise": 10}

# Corridor-day metrics used as the high-delay features, in input order.
CORRIDOR_FEATURES = ("avg_speed_kmh", "incidents_reported", "rainfall_mm", "event_intensity")

FEATURE_PRESETS = ("n1", "n2", "n4", "n5", "n6")

GENERATED_SEED = 1337


def initial_network(spark: SparkSession, tables_dir: str, preset: str) -> M.Network:
    p = PRESETS[preset]
    return M.read_network(read_table(spark, tables_dir, "net_weights"), preset, p.output)


def feature_set(spark: SparkSession, tables_dir: str, set_name: str) -> DataFrame:
    """All rows of one training set of feature_rows."""
    return read_table(spark, tables_dir, "feature_rows").where(F.col("set_name") == set_name)


def corridor_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corridor days as (metric_id, features, label, day, corridor); features in a fixed order."""
    cd = read_table(spark, tables_dir, "corridor_days")
    feats = F.array(*[F.col(c).cast("double") for c in CORRIDOR_FEATURES])
    return cd.select("metric_id", feats.alias("features"),
                     F.col("high_delay").cast("double").alias("label"), "day", "corridor")


def training_rows(spark: SparkSession, tables_dir: str, preset: str) -> DataFrame:
    """Valid rows of a preset's training set: (row_id, features, label)."""
    p = PRESETS[preset]
    if p.set_name is None:
        rows = corridor_rows(spark, tables_dir).withColumnRenamed("metric_id", "row_id")
    else:
        rows = feature_set(spark, tables_dir, p.set_name).select("row_id", "features", "label")
    return rows.where(M.valid_rows(rows, p.dim))


def run_fit(spark: SparkSession, tables_dir: str, preset: str,
            weights_path: str | None = None) -> M.FitResult:
    """Train a preset from its initial weights and write the final weights table."""
    p = PRESETS[preset]
    net = initial_network(spark, tables_dir, preset)
    result = M.fit(training_rows(spark, tables_dir, preset), net, p.loss, p.optimizer, p.lr,
                   p.epochs, p.dim)
    path = weights_path or fresh_location(spark, f"weights-{preset}")
    M.network_frame(spark, result.network, preset).write.mode("append").parquet(path)
    result.extra["weights_path"] = path
    return result


def _history(spark: SparkSession, tables_dir: str, preset: str) -> DataFrame:
    return run_fit(spark, tables_dir, preset).history_frame(spark)


def fit_n1_bce_sgd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loss per epoch of n1 (4-8-1, BCE, SGD 0.05, 50 epochs) on bin4_noise."""
    return _history(spark, tables_dir, "n1")


def fit_n2_bce_sgd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loss per epoch of n2 (4-8-1, BCE, SGD 0.05, 15 epochs) on bin4_logit."""
    return _history(spark, tables_dir, "n2")


def fit_n3_delay_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loss per epoch of n3, the high-delay-day classifier, on corridor_days."""
    return _history(spark, tables_dir, "n3")


def fit_n4_adam_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loss per epoch of n4 (8-16-8-1, MSE, Adam 0.01, 30 epochs) on reg8_linear."""
    return _history(spark, tables_dir, "n4")


def fit_n5_mse_sgd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loss per epoch of n5 (10-5-3-1 sigmoid, MSE, SGD 0.01, 20 epochs) on reg10_noise."""
    return _history(spark, tables_dir, "n5")


def fit_n6_mse_sgd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loss per epoch of n6 (10-5-3-1 sigmoid, MSE, SGD 0.01, 20 epochs) on bin10_noise."""
    return _history(spark, tables_dir, "n6")


def loss_history_every5(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n1's learning curve at every fifth epoch."""
    return _history(spark, tables_dir, "n1").where(F.col("epoch") % 5 == 0)


def delay_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-delay probability and class of every corridor day, from the trained n3 weights."""
    fitted = run_fit(spark, tables_dir, "n3")
    trained = spark.read.parquet(fitted.extra["weights_path"])
    net = M.read_network(trained, "n3", PRESETS["n3"].output)
    rows = corridor_rows(spark, tables_dir)
    usable = rows.where(~F.exists("features", lambda x: x.isNull()))
    scored = M.score(usable, net, out="probability")
    return scored.select("metric_id", "probability",
                         (F.col("probability") > 0.5).cast("int").alias("predicted"))


def delay_risk_holdout(spark: SparkSession, tables_dir: str,
                       test_from: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """How well n3, trained on the days before ``test_from``, tells high-delay days from then on.

    One row for each of both splits, all of it from one aggregate over the scored days.
    """
    p = PRESETS["n3"]
    rows = training_rows(spark, tables_dir, "n3")
    fitted = M.fit(rows.where(F.col("day") < F.lit(test_from)), initial_network(spark, tables_dir, "n3"),
                   p.loss, p.optimizer, p.lr, p.epochs, p.dim)
    high, found = F.col("label") == 1, F.col("score") > 0.5
    split = F.when(F.col("day") < F.lit(test_from), "train").otherwise("test")
    figures = M.score(rows, fitted.network).groupBy(split.alias("split")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(M.loss_column(F.col("score"), F.col("label"), p.loss)).alias("loss"),
        F.avg((high == found).cast("int")).alias("accuracy"), F.count_if(high).alias("actual_high"),
        F.count_if(found).alias("predicted_high"), F.count_if(high & found).alias("found_high"))
    both = spark.range(2).select(F.when(F.col("id") == 0, "train").otherwise("test").alias("split"))
    return both.join(figures, "split", "left").na.fill(
        0, ["n_rows", "actual_high", "predicted_high", "found_high"])


def delay_risk_by_corridor(spark: SparkSession, tables_dir: str, test_from: dt.date = dt.date(2025, 1, 1),
                           weights_path: str | None = None) -> DataFrame:
    """Whether a corridor's own n3 network beats the common one on its days from ``test_from`` on.

    All networks learn from earlier days only. The corridors' final weights are written as a
    table (corridor, layer, unit, weights, bias).
    """
    p, net = PRESETS["n3"], initial_network(spark, tables_dir, "n3")
    rows = training_rows(spark, tables_dir, "n3").withColumnRenamed("corridor", "group").persist()
    try:
        early = F.col("day") < F.lit(test_from)
        corridors = rows.groupBy("group").agg(F.count_if(early).alias("train_rows"),
                                              F.count_if(F.col("day") >= F.lit(test_from)).alias("test_rows"))
        own = M.fit_per_group(rows.where(early), corridors, net, p.loss, p.lr, p.epochs)
        M.group_network_rows(own, net).withColumnRenamed("group", "corridor").write.parquet(
            weights_path or fresh_location(spark, "weights-by-corridor"))
        common = M.fit(rows.where(early), net, p.loss, p.optimizer, p.lr, p.epochs, p.dim).network
        shared = own.select("group", F.lit(common.flat().tolist()).cast("array<double>").alias("theta"))
        tests, out = rows.where(F.col("day") >= F.lit(test_from)), corridors
        for name, thetas in (("own_loss", own), ("common_loss", shared)):
            sums = M.group_gradient_sums(tests, thetas, net, p.loss)
            out = out.join(sums.select("group", (F.col("sums")[1] / F.col("sums")[0]).alias(name)), "group", "left")
        return written(spark, out.withColumnRenamed("group", "corridor"), "risk-by-corridor")
    finally:
        rows.unpersist()


def mlp_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every valid feature row through its preset at the initial weights."""
    parts = []
    for preset in FEATURE_PRESETS:
        net = initial_network(spark, tables_dir, preset)
        scored = M.score(training_rows(spark, tables_dir, preset), net)
        parts.append(scored.select(F.lit(preset).alias("preset"), "row_id", "score"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def initial_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and mean loss of each preset at its initial weights."""
    parts = []
    for preset in FEATURE_PRESETS:
        p = PRESETS[preset]
        net = initial_network(spark, tables_dir, preset)
        scored = M.score(training_rows(spark, tables_dir, preset), net)
        stats = M.mean_loss(scored, p.loss)
        parts.append(stats.select(F.lit(preset).alias("preset"), "n_rows",
                                  F.lit(p.loss).alias("loss_kind"), "loss"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def mlp_gradient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean-loss gradient of each preset at its initial weights, per unit."""
    parts = []
    for preset in FEATURE_PRESETS:
        p = PRESETS[preset]
        net = initial_network(spark, tables_dir, preset)
        _, _, grad = M.mean_gradient(training_rows(spark, tables_dir, preset), net, p.loss, p.dim)
        parts.append(M.gradient_frame(spark, net, grad, preset))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def training_set_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, valid rows and feature width of each training set present."""
    rows = read_table(spark, tables_dir, "feature_rows")
    dims = F.create_map(*[x for k, v in SET_DIMS.items() for x in (F.lit(k), F.lit(v))])
    dim = dims[F.col("set_name")]
    f, y = F.col("features"), F.col("label")
    valid = (y.isNotNull() & ~F.isnan(y) & (F.size(f) == dim)
             & ~F.exists(f, lambda x: x.isNull() | F.isnan(x)))
    return (rows.groupBy("set_name")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.coalesce(valid, F.lit(False))).alias("n_valid"))
            .select("set_name", "n_rows", "n_valid", dim.cast("int").alias("n_features")))


# -- generated training data ---------------------------------------------------------

def generated_features(spark: SparkSession, tables_dir: str, set_name: str = "bin4_logit",
                       seed: int = GENERATED_SEED) -> DataFrame:
    """Standard-normal vectors shaped like one training set: its row ids, its usual width.

    The width is the set's most common vector length, found by one grouped
    count and broadcast as a single row.
    """
    rows = feature_set(spark, tables_dir, set_name)
    lengths = rows.groupBy(F.size("features").alias("__dim")).agg(F.count(F.lit(1)).alias("__n"))
    mode = lengths.agg(F.max_by("__dim", F.struct(F.col("__n"), -F.col("__dim"))).alias("__dim"))
    joined = rows.select("row_id").crossJoin(F.broadcast(mode))
    return G.normal_features(joined, "row_id", F.col("__dim"), seed)


def normal_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reproducible standard-normal features shaped like bin4_logit."""
    return generated_features(spark, tables_dir)


def random_labels(spark: SparkSession, tables_dir: str, kind: str = "binary") -> DataFrame:
    """Generated features with labels unrelated to them (fair 0/1 or normal)."""
    return G.random_labels(generated_features(spark, tables_dir), kind, GENERATED_SEED)


def linear_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generated features with a noisy linear target."""
    return G.linear_target(generated_features(spark, tables_dir), GENERATED_SEED)


def logistic_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generated four-feature rows with logistic-threshold labels."""
    return G.logistic_labels(generated_features(spark, tables_dir), GENERATED_SEED)


def generated_training_run(spark: SparkSession, tables_dir: str,
                           seed: int = GENERATED_SEED, epochs: int = 10) -> DataFrame:
    """Train 4-8-1 (BCE, SGD 0.05) on generated logistic-label rows; losses per epoch."""
    data = G.logistic_labels(generated_features(spark, tables_dir, seed=seed), seed)
    net = M.uniform_init([4, 8, 1], seed, "sigmoid", G.uniform_py)
    result = M.fit(data.select("features", "label"), net, "bce", "sgd", 0.05, epochs, 4)
    print(f"Features: {result.n_rows} x 4, labels: {result.n_rows} x 1")
    history = result.history_frame(spark)
    losses = StoredTable(spark, fresh_table(spark, "loss_history"), TableSpec(columns=tuple(history.schema)))
    losses.replace(history)
    return losses.read()


# -- stored networks of any width -------------------------------------------------------

def wide_scores(rows: DataFrame, weights: DataFrame) -> DataFrame:
    """Score all rows whose features are finite and as many as the network takes.

    ``weights`` is a stored sigmoid network (layer, unit, weights, bias).
    """
    net = M.network_from_rows(weights.collect(), "sigmoid")  # the network's own size, whatever the table's
    width = net.layers[0][0].shape[1]
    finite = F.forall("features", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where((F.size("features") == width) & finite).select("row_id", "features")
    return M.score_wide(usable, net).select("row_id", "score")
