"""NumPy kernel run inside Spark tasks: loss and gradient sums of a dense network.

This module imports only NumPy and pandas and is shipped to Python workers by
value, so executors need nothing installed beyond PySpark's own dependencies.
A network is a list of ``(W, b)`` pairs, ``W`` of shape (units, fan_in); hidden
layers use ReLU and the last layer ``sigmoid`` or ``identity``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

LOG_FLOOR = -100.0


def forward(layers, output: str, x: np.ndarray):
    """Pre-activations and activations of every layer for a batch ``x`` (n, d)."""
    acts, zs = [x], []
    a = x
    for i, (w, b) in enumerate(layers):
        z = a @ w.T + b
        zs.append(z)
        if i < len(layers) - 1:
            a = np.maximum(z, 0.0)
        elif output == "sigmoid":
            a = 1.0 / (1.0 + np.exp(-z))
        else:
            a = z
        acts.append(a)
    return zs, acts


def loss_and_dp(p: np.ndarray, y: np.ndarray, loss: str):
    """Per-row loss and its derivative with respect to the prediction.

    BCE floors each log at -100; a floored term contributes no gradient.
    """
    if loss == "mse":
        d = p - y
        return d * d, 2.0 * d
    with np.errstate(divide="ignore", invalid="ignore"):
        lp = np.log(p)
        lq = np.log(1.0 - p)
    lp_f = np.maximum(lp, LOG_FLOOR)
    lq_f = np.maximum(lq, LOG_FLOOR)
    rows = -(y * lp_f + (1.0 - y) * lq_f)
    with np.errstate(divide="ignore", invalid="ignore"):
        t1 = np.where((lp > LOG_FLOOR) & (y != 0.0), -y / p, 0.0)
        t2 = np.where((lq > LOG_FLOOR) & (y != 1.0), (1.0 - y) / (1.0 - p), 0.0)
    return rows, t1 + t2


def batch_sums(layers, output: str, loss: str, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """``[n, loss sum, gradient sums…]`` for one batch; parameters flattened layer by layer."""
    zs, acts = forward(layers, output, x)
    p = acts[-1][:, 0]
    rows, dp = loss_and_dp(p, y, loss)
    if output == "sigmoid":
        dz = (dp * p * (1.0 - p))[:, None]
    else:
        dz = dp[:, None]
    grads = []
    for i in range(len(layers) - 1, -1, -1):
        w, _ = layers[i]
        gw = dz.T @ acts[i]
        gb = dz.sum(axis=0)
        grads.append((gw, gb))
        if i > 0:
            dz = (dz @ w) * (zs[i - 1] > 0.0)
    grads.reverse()
    flat = [np.concatenate([gw.ravel(), gb]) for gw, gb in grads]
    return np.concatenate([[float(len(y)), float(rows.sum())], *flat])


def n_params(layers) -> int:
    return int(sum(w.size + b.size for w, b in layers))


def partition_sums(batches, layers, output: str, loss: str, dim: int):
    """mapInPandas body: one row holding the sums over every batch of a partition."""
    total = np.zeros(2 + n_params(layers))
    for pdf in batches:
        if len(pdf) == 0:
            continue
        x = np.vstack(pdf["features"].to_numpy()).astype(float).reshape(len(pdf), dim)
        y = pdf["label"].to_numpy(dtype=float)
        total += batch_sums(layers, output, loss, x, y)
    yield pd.DataFrame({"sums": [total.tolist()]})


def unflattened(theta: np.ndarray, sizes: list[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Layers of a network from its parameters in one vector; ``sizes`` starts with the inputs."""
    layers, at = [], 0
    for fan_in, units in zip(sizes, sizes[1:]):
        stop = at + fan_in * units
        layers.append((theta[at:stop].reshape(units, fan_in), theta[stop:stop + units]))
        at = stop + units
    return layers


def group_sums(batches, sizes: list[int], output: str, loss: str):
    """mapInPandas body: per batch and group the sums under the group's own parameters."""
    for pdf in batches:
        found = []
        for group, rows in pdf.groupby("group", sort=False):
            layers = unflattened(np.asarray(rows["theta"].iloc[0], dtype=float), sizes)
            x = np.vstack(rows["features"].to_numpy()).astype(float)
            found.append((group, batch_sums(layers, output, loss, x, rows["label"].to_numpy(dtype=float)).tolist()))
        yield pd.DataFrame(found, columns=["group", "sums"])
