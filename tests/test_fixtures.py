"""Hand-worked fixtures: small untidy incident, delay and sales files and one training step.

The CSV contents below are made up for the tests.
"""

from __future__ import annotations

import os

import numpy as np
import pytest
from daybook.operators import mlp as M
from daybook.plans import incidents as I
from daybook.plans import sales as S

UNTIDY_INCIDENTS = """Date,System,Incident_Type,Count
03/02/2025,alpha," scan ",4
03/02/2025,alpha,SCAN,9
20/04/2025,beta,Worm,4
5/4/2025,gamma,,
31/02/2025,beta,worm,7
31/12/2024,alpha,scan,1
01/01/2026,beta,worm,2
"""

UNTIDY_DELAYS = UNTIDY_INCIDENTS.replace(
    "Date,System,Incident_Type,Count", "Date,Corridor,Delay_Type,Minutes_Delayed")

UNTIDY_SALES = """Date,Product,Quantity,Price,Total
15/01/2023,pen,2,10,999
15/01/2023,pen,3,10,30
20/03/2023,ink,1,,
21/03/2023,,,40,5
junk,ink,4,20,80
"""


def _land(folder: str, name: str, text: str) -> str:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(text.replace("\n", "\r\n"))
    return folder


def _rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_missing_sales_file_is_skipped(spark, scratch, schema):
    table = S.sales_table(spark, f"{schema}.table")
    job = S.run_replace_sales_job(spark, os.path.join(scratch, "never-delivered"), table)
    assert job.found is False and job.clean.count() == 0
    assert job.clean.columns == ["sale_date", "product", "quantity", "price", "total"]
    assert not table.exists()


def test_one_training_step(spark):
    # A 1-1-1 network, both weights 1 and both biases 0, identity output.
    net = M.Network([(np.array([[1.0]]), np.array([0.0])), (np.array([[1.0]]), np.array([0.0]))],
                    "identity")
    rows = spark.createDataFrame([([1.0], 3.0), ([-1.0], 1.0)],
                                 "features array<double>, label double")
    n, loss, grad = M.mean_gradient(rows, net, "mse", 1)
    assert n == 2 and loss == pytest.approx(2.5)
    assert grad == pytest.approx([-2.0, -2.0, -2.0, -3.0])
    fit = M.fit(rows, net, "mse", "sgd", 0.1, 1, 1)
    assert fit.history == [(1, pytest.approx(2.5))]
    assert fit.network.flat() == pytest.approx([1.2, 0.2, 1.2, 0.3])
