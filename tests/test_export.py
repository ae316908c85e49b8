"""CSV export of a top-k result: one file, header, rank order, never over an existing folder."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from daybook.sources.export import export_csv


def test_export_writes_one_ordered_file(spark, scratch):
    df = spark.createDataFrame([(2, "beta", 4), (1, "alpha", 9), (3, None, 1)],
                               "rank int, system string, total bigint")
    path = os.path.join(scratch, "top")
    export_csv(df, path, {"system": "System", "total": "Total"}, [F.col("rank").asc()])
    files = glob.glob(os.path.join(path, "part-*.csv"))
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as fh:
        assert fh.read().splitlines() == ["System,Total", "alpha,9", "beta,4", ",1"]
    with pytest.raises(Exception):
        export_csv(df, path, {"system": "System", "total": "Total"}, [F.col("rank").asc()])
