"""Small feed-forward networks over feature tables: scoring, losses, gradients, training.

* Scoring is one projection per layer built from Spark column expressions
  (dot products, ``greatest(z, 0)``, ``1 / (1 + exp(-z))``), so it runs inside
  whole-stage code with no Python.
* The full-batch gradient is a sum over rows. Each partition computes its
  sums with NumPy in an Arrow-batched ``mapInPandas`` task and returns one
  short vector; one Spark aggregate adds the vectors. Only parameters and
  summed gradients reach the driver, whatever the size of the table. The mean
  is taken once, by dividing by the total row count.
* Training persists the valid rows and runs one such job per epoch, recording
  the loss from before that epoch's update.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.operators import mlp_kernel
from daybook.session import written

register_pickle_by_value(mlp_kernel)

LOG_FLOOR = mlp_kernel.LOG_FLOOR

WEIGHTS_SCHEMA = T.StructType([
    T.StructField("preset", T.StringType()),
    T.StructField("layer", T.IntegerType()),
    T.StructField("unit", T.IntegerType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("bias", T.DoubleType()),
])


@dataclass
class Network:
    """Dense layers ``(W, b)``; ReLU between layers, ``output`` after the last."""

    layers: list[tuple[np.ndarray, np.ndarray]]
    output: str = "sigmoid"

    @property
    def sizes(self) -> list[int]:
        return [self.layers[0][0].shape[1]] + [w.shape[0] for w, _ in self.layers]

    @property
    def n_params(self) -> int:
        return mlp_kernel.n_params(self.layers)

    def flat(self) -> np.ndarray:
        return np.concatenate([np.concatenate([w.ravel(), b]) for w, b in self.layers])

    def with_flat(self, theta: np.ndarray) -> "Network":
        out, i = [], 0
        for w, b in self.layers:
            nw = theta[i:i + w.size].reshape(w.shape)
            i += w.size
            nb = theta[i:i + b.size]
            i += b.size
            out.append((nw.copy(), nb.copy()))
        return Network(out, self.output)


def network_from_rows(rows, output: str) -> Network:
    """Build a network from (layer, unit, weights, bias) rows; exact copies count once."""
    by_layer: dict[int, dict[int, tuple]] = {}
    for r in rows:
        by_layer.setdefault(int(r["layer"]), {})[int(r["unit"])] = (list(r["weights"]),
                                                                    float(r["bias"]))
    layers = []
    for layer in sorted(by_layer):
        units = by_layer[layer]
        ordered = [units[u] for u in sorted(units)]
        w = np.array([u[0] for u in ordered], dtype=float)
        b = np.array([u[1] for u in ordered], dtype=float)
        layers.append((w, b))
    return Network(layers, output)


def read_network(weights: DataFrame, preset: str, output: str) -> Network:
    """Parameters of one preset from a weights table (a few hundred values at most)."""
    rows = (weights.where(F.col("preset") == preset)
            .select("layer", "unit", "weights", "bias").distinct().collect())
    if not rows:
        raise ValueError(f"no weights for preset {preset!r}")
    return network_from_rows(rows, output)


def network_frame(spark: SparkSession, net: Network, preset: str) -> DataFrame:
    """The network as a weights table (preset, layer, unit, weights, bias)."""
    rows = []
    for li, (w, b) in enumerate(net.layers, start=1):
        for u in range(w.shape[0]):
            rows.append((preset, li, u, [float(v) for v in w[u]], float(b[u])))
    return spark.createDataFrame(rows, WEIGHTS_SCHEMA)


def uniform_init(sizes: list[int], seed: int, output: str, draw) -> Network:
    """Weights and biases uniform in ±1/√fan_in, from ``draw(seed, row, tag)`` in (0, 1)."""
    layers = []
    for li in range(1, len(sizes)):
        fan_in, units = sizes[li - 1], sizes[li]
        bound = 1.0 / np.sqrt(fan_in)
        w = np.array([[(2 * draw(seed, f"{li}:{u}", f"w{i}") - 1) * bound for i in range(fan_in)]
                      for u in range(units)])
        b = np.array([(2 * draw(seed, f"{li}:{u}", "b") - 1) * bound for u in range(units)])
        layers.append((w, b))
    return Network(layers, output)


# -- rows ------------------------------------------------------------------------

def valid_rows(df: DataFrame, dim: int, features: str = "features",
               label: str = "label") -> Column:
    """Predicate: label present and not NaN, features of length ``dim`` without null or NaN."""
    f, y = F.col(features), F.col(label)
    return (y.isNotNull() & ~F.isnan(y) & (F.size(f) == F.lit(dim))
            & ~F.exists(f, lambda x: x.isNull() | F.isnan(x)))


# -- scoring in Spark ---------------------------------------------------------------

def _affine(w_row: np.ndarray, bias: float, inputs: Column) -> Column:
    z = F.lit(float(bias))
    for i, wi in enumerate(w_row):
        z = z + F.lit(float(wi)) * inputs[i]
    return z


def score(df: DataFrame, net: Network, features: str = "features",
          out: str = "score") -> DataFrame:
    """Add the network output for each row's feature array, layer by layer."""
    cur = df.withColumn("__h0", F.col(features))
    last = len(net.layers) - 1
    for li, (w, b) in enumerate(net.layers):
        units = []
        for u in range(w.shape[0]):
            z = _affine(w[u], b[u], F.col(f"__h{li}"))
            if li < last:
                units.append(F.greatest(z, F.lit(0.0)))
            elif net.output == "sigmoid":
                units.append(F.lit(1.0) / (F.lit(1.0) + F.exp(-z)))
            else:
                units.append(z)
        cur = cur.withColumn(f"__h{li + 1}", F.array(*units))
    cur = cur.withColumn(out, F.col(f"__h{last + 1}")[0])
    return cur.drop(*[f"__h{i}" for i in range(last + 2)])


def score_wide(df: DataFrame, net: Network, features: str = "features", out: str = "score") -> DataFrame:
    """Like :func:`score`, by matrix products over batches of rows, for layers of many units.

    The network is sent to the tasks once; its size is that of its layers, whatever the
    table's. ``df`` must hold valid feature vectors only.
    """
    sent = df.sparkSession.sparkContext.broadcast((net.layers, net.output))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            layers, output = sent.value
            values = batch[features].flatten().to_numpy().reshape(batch.num_rows, layers[0][0].shape[1])
            for at, (weights, bias) in enumerate(layers, 1):
                values = values @ weights.T + bias
                if at < len(layers):
                    values = np.maximum(values, 0)
            result = 1 / (1 + np.exp(-values[:, 0])) if output == "sigmoid" else values[:, 0]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(result)], names=[*batch.schema.names, out])

    return df.mapInArrow(scored, T.StructType([*df.schema, T.StructField(out, T.DoubleType())]))


def loss_column(p: Column, y: Column, loss: str) -> Column:
    """Per-row loss: squared error, or cross-entropy with each log floored at -100.

    ``ln(0)`` is null in Spark and ``greatest`` skips nulls, which gives the floor.
    """
    if loss == "mse":
        return F.pow(p - y, 2)
    floor = F.lit(LOG_FLOOR)
    return -(y * F.greatest(F.log(p), floor) + (F.lit(1.0) - y) * F.greatest(F.log(1 - p), floor))


def mean_loss(scored: DataFrame, loss: str, score_col: str = "score",
              label: str = "label") -> DataFrame:
    """One row: number of rows and mean loss."""
    return scored.agg(F.count(F.lit(1)).alias("n_rows"),
                      F.avg(loss_column(F.col(score_col), F.col(label), loss)).alias("loss"))


# -- gradients -------------------------------------------------------------------------

def gradient_sums(rows: DataFrame, net: Network, loss: str, dim: int) -> np.ndarray:
    """``[n, loss sum, gradient sums…]`` over every row, by one Spark job.

    Each partition returns one vector of sums; the vectors are added by a
    Spark aggregate and only that one vector is returned.
    """
    layers = [(w.copy(), b.copy()) for w, b in net.layers]
    output = net.output
    width = 2 + net.n_params
    kernel = mlp_kernel.partition_sums

    def per_partition(batches):
        return kernel(batches, layers, output, loss, dim)

    sums = rows.select("features", "label").mapInPandas(per_partition, "sums array<double>")
    # One (position, value) row per partition and parameter, summed per position:
    # the plan has the same shape for every network, so it is planned cheaply.
    total = (sums.select(F.posexplode("sums").alias("pos", "v"))
             .groupBy("pos").agg(F.sum("v").alias("v")).collect())
    vec = np.zeros(width)
    for row in total:
        vec[row["pos"]] = row["v"]
    return vec


def mean_gradient(rows: DataFrame, net: Network, loss: str, dim: int):
    """(row count, mean loss, mean gradient as a flat vector)."""
    s = gradient_sums(rows, net, loss, dim)
    n = s[0]
    if n == 0:
        return 0, float("nan"), np.zeros(net.n_params)
    return int(n), s[1] / n, s[2:] / n


def gradient_frame(spark: SparkSession, net: Network, grad: np.ndarray,
                   preset: str) -> DataFrame:
    """A flat gradient as rows (preset, layer, unit, grad_weights, grad_bias)."""
    shaped = net.with_flat(grad)
    rows = []
    for li, (w, b) in enumerate(shaped.layers, start=1):
        for u in range(w.shape[0]):
            rows.append((preset, li, u, [float(v) for v in w[u]], float(b[u])))
    return spark.createDataFrame(
        rows, "preset string, layer int, unit int, grad_weights array<double>, grad_bias double")


# -- training -----------------------------------------------------------------------------

@dataclass
class FitResult:
    """Loss per epoch (before that epoch's update) and the trained network."""

    history: list[tuple[int, float]]
    network: Network
    n_rows: int = 0
    extra: dict = field(default_factory=dict)

    def history_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.history, "epoch int, loss double")


def fit(rows: DataFrame, net: Network, loss: str, optimizer: str, lr: float, epochs: int,
        dim: int) -> FitResult:
    """Full-batch training: one gradient job per epoch, plain SGD or Adam.

    ``rows`` must already hold only valid rows (see :func:`valid_rows`) with
    columns ``features`` and ``label``. They are persisted for the epochs and
    released afterwards.
    """
    data = rows.select("features", "label").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        theta = net.flat()
        m = np.zeros_like(theta)
        v = np.zeros_like(theta)
        beta1, beta2, eps = 0.9, 0.999, 1e-8
        history = []
        n_rows = 0
        for epoch in range(1, epochs + 1):
            n_rows, loss_value, g = mean_gradient(data, net.with_flat(theta), loss, dim)
            history.append((epoch, float(loss_value)))
            if optimizer == "sgd":
                theta = theta - lr * g
            elif optimizer == "adam":
                m = beta1 * m + (1 - beta1) * g
                v = beta2 * v + (1 - beta2) * g * g
                m_hat = m / (1 - beta1 ** epoch)
                v_hat = v / (1 - beta2 ** epoch)
                theta = theta - lr * m_hat / (np.sqrt(v_hat) + eps)
            else:
                raise ValueError(f"unknown optimizer {optimizer!r}")
        return FitResult(history, net.with_flat(theta), n_rows)
    finally:
        data.unpersist()


# -- one network per group ------------------------------------------------------------------

def group_gradient_sums(rows: DataFrame, thetas: DataFrame, net: Network, loss: str) -> DataFrame:
    """Per group: ``sums``, as :func:`gradient_sums` has them, under the group's own parameters.

    ``rows`` has group, features and label, all valid; ``thetas`` has group and theta, the
    flat parameters of a network shaped like ``net``. Every batch of rows is summed up
    where it lies, so a group of any size is spread over tasks.
    """
    sizes, output, kernel = net.sizes, net.output, mlp_kernel.group_sums

    def per_batch(batches):
        return kernel(batches, sizes, output, loss)

    parts = rows.select("group", "features", "label").join(thetas, "group").mapInPandas(
        per_batch, "group string, sums array<double>")
    totals = parts.select("group", F.posexplode("sums").alias("pos", "v")).groupBy("group", "pos").agg(F.sum("v").alias("v"))
    ordered = F.array_sort(F.collect_list(F.struct("pos", "v")))
    return totals.groupBy("group").agg(F.transform(ordered, lambda x: x["v"]).alias("sums"))


def fit_per_group(rows: DataFrame, groups: DataFrame, net: Network, loss: str, lr: float, epochs: int) -> DataFrame:
    """Full-batch gradient descent for all ``groups`` at once: (group, theta) after the last epoch.

    Every network starts as ``net`` and learns from its own group's ``rows`` only; a group
    without any keeps the initial parameters. The parameters stay in a table, written once
    per epoch, so neither the number of groups nor a lost executor matters to the driver.
    """
    thetas = groups.select("group", F.lit(net.flat().tolist()).cast("array<double>").alias("theta"))
    for _ in range(epochs):
        sums = group_gradient_sums(rows, thetas, net, loss)
        step = F.zip_with("theta", F.slice("sums", 3, net.n_params), lambda t, g: t - lr * g / F.col("sums")[0])
        thetas = written(rows.sparkSession, thetas.join(sums, "group", "left").select(
            "group", F.coalesce(step, "theta").alias("theta")), "group-networks")
    return thetas


def group_network_rows(thetas: DataFrame, net: Network) -> DataFrame:
    """Flat parameters per group as rows (group, layer, unit, weights, bias)."""
    units, at = [], 0
    for layer, (weights, bias) in enumerate(net.layers, 1):
        n, fan_in = weights.shape
        units += [F.struct(F.lit(layer).alias("layer"), F.lit(u).alias("unit"),
                           F.slice("theta", at + u * fan_in + 1, fan_in).alias("weights"),
                           F.col("theta")[at + n * fan_in + u].alias("bias")) for u in range(n)]
        at += weights.size + bias.size
    return thetas.select("group", F.explode(F.array(*units)).alias("u")).select("group", "u.*")
