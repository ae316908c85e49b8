"""Reproducible random features and labels, computed per row from a hash.

Spark's ``rand(seed)`` and ``randn(seed)`` depend on how rows are split into
partitions. Here every random number is a pure function of
``(seed, row id, tag)``: the first 13 hex digits of ``md5('seed:id:tag')``
give an integer ``h`` below 2^52, ``u = (h + 0.5) / 2^52`` is uniform in
(0, 1), and Box-Muller turns two such uniforms into a standard normal. The same
parameters give the same table at any partitioning and on any engine that has
md5.
"""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TWO_52 = float(2 ** 52)


def uniform(seed: int, row_id: Column, tag: Column | str) -> Column:
    """Uniform in (0, 1) from ``md5('seed:id:tag')``."""
    tag_col = F.lit(tag) if isinstance(tag, str) else tag
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), row_id.cast("string"), tag_col))
    h = F.conv(F.substring(digest, 1, 13), 16, 10).cast("double")
    return (h + F.lit(0.5)) / F.lit(_TWO_52)


def normal(seed: int, row_id: Column, tag: Column | str) -> Column:
    """Standard normal by Box-Muller over two hashed uniforms of ``tag``."""
    tag_col = F.lit(tag) if isinstance(tag, str) else tag
    u1 = uniform(seed, row_id, F.concat(tag_col, F.lit("/u1")))
    u2 = uniform(seed, row_id, F.concat(tag_col, F.lit("/u2")))
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def normal_vector(seed: int, row_id: Column, dim: Column | int, prefix: str) -> Column:
    """Array of ``dim`` independent standard normals tagged ``prefix0``, ``prefix1``, …"""
    n = F.lit(dim) if isinstance(dim, int) else dim
    return F.transform(F.sequence(F.lit(0), n - 1),
                       lambda j: normal(seed, row_id, F.concat(F.lit(prefix), j.cast("string"))))


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equally long double arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def normal_features(rows: DataFrame, id_col: str, dim: Column | int, seed: int) -> DataFrame:
    """One row per input row: ``id`` and a fresh vector of ``dim`` standard normals."""
    rid = F.col(id_col)
    return rows.select(rid.alias("id"), normal_vector(seed, rid, dim, "x").alias("features"))


def random_labels(df: DataFrame, kind: str, seed: int) -> DataFrame:
    """Attach labels independent of the features: fair 0/1 (``binary``) or normal."""
    rid = F.col("id")
    if kind == "binary":
        label = (uniform(seed, rid, "label") > F.lit(0.5)).cast("double")
    elif kind == "normal":
        label = normal(seed, rid, "label")
    else:
        raise ValueError(f"kind must be 'binary' or 'normal', not {kind!r}")
    return df.select("id", "features", label.alias("label"))


def linear_target(df: DataFrame, seed: int, noise_scale: float = 0.5) -> DataFrame:
    """Attach ``label = features·w + b + noise_scale·z`` with normal w, b (drawn once) and z.

    w and b come from a one-row table (hashed on a fixed id), broadcast to
    every row; z is drawn per row.
    """
    dims = df.select(F.max(F.size("features")).alias("__dim"))
    params = dims.select(normal_vector(seed, F.lit(-1), F.col("__dim"), "w").alias("w"),
                         normal(seed, F.lit(-1), "b").alias("b"))
    rid = F.col("id")
    z = normal(seed, rid, "noise")
    joined = df.crossJoin(F.broadcast(params))
    label = dot(F.col("features"), F.col("w")) + F.col("b") + F.lit(noise_scale) * z
    return joined.select("id", "features", "w", "b", label.alias("label"))


# Coefficients and intercept of the logistic-threshold rule.
LOGISTIC_WEIGHTS = (0.8, 0.6, 0.7, 0.5)
LOGISTIC_BIAS = -1.0


def logistic_labels(df: DataFrame, seed: int, noise_scale: float = 0.3,
                    weights: tuple[float, ...] = LOGISTIC_WEIGHTS,
                    bias: float = LOGISTIC_BIAS) -> DataFrame:
    """Attach ``label = 1`` when ``x·weights + bias + noise > 0``, with ``noise = 0.3·z``.

    A threshold, not a draw: the label follows exactly from features and noise.
    """
    rid = F.col("id")
    noise = F.lit(noise_scale) * normal(seed, rid, "noise")
    w = F.array(*[F.lit(float(v)) for v in weights])
    score = dot(F.col("features"), w) + F.lit(bias)
    return df.select("id", "features", noise.alias("noise")).withColumn(
        "label", ((score + F.col("noise")) > F.lit(0.0)).cast("double"))


def uniform_py(seed: int, row_id: int | str, tag: str) -> float:
    """The same hashed uniform as :func:`uniform`, computed in Python (for parameters)."""
    digest = hashlib.md5(f"{seed}:{row_id}:{tag}".encode()).hexdigest()
    return (int(digest[:13], 16) + 0.5) / _TWO_52
