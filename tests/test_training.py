"""Model jobs: the logistic fit against a direct Newton solve of the same objective, and the
invariants of the tree models, the value regressor, saving and scoring."""

import math
import threading

import numpy as np
import pytest
from pyspark.sql import functions as F


def _newton_logistic(X, y, w, iters=100):
    """Minimise sum_i w_i (log(1 + e^z_i) - y_i z_i) + 0.5 |beta|^2 with a free intercept."""
    n, p = X.shape
    A = np.hstack([X, np.ones((n, 1))])
    theta = np.zeros(p + 1)
    pen = np.ones(p + 1)
    pen[-1] = 0.0
    for _ in range(iters):
        z = A @ theta
        mu = 1 / (1 + np.exp(-z))
        g = A.T @ (w * (mu - y)) + pen * theta
        H = (A * (w * mu * (1 - mu))[:, None]).T @ A + np.diag(pen)
        step = np.linalg.solve(H, g)
        theta -= step
        if np.abs(step).max() < 1e-13:
            break
    return theta


def test_levels_are_ranked_over_many_partitions(spark):
    from retentia.operators import encoding as E
    texts = {"a": sorted({f"t{k * 7919 % 3000}" for k in range(3000)}), "b": ["", "Z", "a", "é", "😀"], "c": []}
    cells = spark.createDataFrame([(c, v) for c, values in texts.items() for v in [*values, *values, None]], "column string, value string").repartition(7)
    ranks = E.level_table(cells).collect()
    assert sorted(tuple(r) for r in ranks) == [(c, k, v) for c, values in texts.items() for k, v in enumerate(values)]
