"""The search through cells: equal to comparing all pairs, with a small part of the comparisons."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import types as T

from mercato.operators import models


@pytest.mark.parametrize("cell_rows", [3, 40])
def test_predictions_equal_brute_force_for_uneven_points(spark, cell_rows):
    """Cells of fewer than k points, a crowd, far single points, and queries where there are no points."""
    draw = np.random.default_rng(8)
    x = np.vstack([draw.normal(0, 0.01, (200, 3)), draw.normal(5, 3, (200, 3)), [[1e4, 0, 0], [0, -1e5, 3]]]).round(2)
    y, asked = draw.random(len(x)), np.vstack([x[::7], draw.uniform(-2e4, 2e4, (40, 3))])
    names = ["a", "b", "c"]
    train = spark.createDataFrame(pd.DataFrame(x, columns=names).assign(_rid=range(len(x)), y=y))
    query = spark.createDataFrame(pd.DataFrame(asked, columns=names).assign(_rid=range(len(asked))))
    got = {r["_rid"]: r["prediction"] for r in models.knn_predict(train, query, names, "y", 5, cell_rows).collect()}
    assert len(got) == len(asked)
    for i, q in enumerate(asked):
        d2 = sum((x[:, j] - q[j]) ** 2 for j in range(3))
        last = np.sort(d2)[4]
        near, tied = d2 < last, d2 == last
        assert got[i] == pytest.approx((y[near].sum() + (5 - near.sum()) * y[tied].mean()) / 5, rel=1e-12)
