"""The t-test p-value series agrees with numerical integration of Student's t density."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillscope.functions.stats import correlation_p_value


def two_sided_p(r: float, nu: int) -> float:
    if abs(r) >= 1:
        return 0.0
    t = abs(r) * math.sqrt(nu / (1 - r * r))
    # Tail mass beyond t by Simpson's rule on the density after x = tan(theta).
    theta = np.linspace(math.atan(t), math.pi / 2, 20001)
    x = np.tan(theta)
    dens = math.exp(math.lgamma((nu + 1) / 2) - math.lgamma(nu / 2)) / math.sqrt(nu * math.pi)
    f = dens * (1 + x * x / nu) ** (-(nu + 1) / 2) / np.cos(theta) ** 2
    f[-1] = 0.0 if nu > 1 else f[-2]
    h = theta[1] - theta[0]
    tail = h / 3 * (f[0] + f[-1] + 4 * f[1:-1:2].sum() + 2 * f[2:-1:2].sum())
    return 2 * tail


CASES = [(r, nu) for nu in (1, 2, 3, 4, 5, 7, 10, 11, 24, 61) for r in (-0.95, -0.3, 0.0, 0.12, 0.5, 0.8, 0.999)]


def test_matches_integration(spark):
    df = spark.createDataFrame(CASES, "r double, nu int")
    got = {(row.r, row.nu): row.p for row in df.select("r", "nu", correlation_p_value(F.col("r"), F.col("nu")).alias("p")).collect()}
    for r, nu in CASES:
        assert got[(r, nu)] == pytest.approx(two_sided_p(r, nu), abs=2e-6)


def test_edges(spark):
    df = spark.createDataFrame([(1.0, 5), (-1.0, 3), (None, 4), (0.5, 0)], "r double, nu int")
    got = [row.p for row in df.select(correlation_p_value(F.col("r"), F.col("nu")).alias("p")).collect()]
    assert got == [0.0, 0.0, None, None]
