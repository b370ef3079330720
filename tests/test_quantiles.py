"""Exact quantiles against numpy on made-up values."""

import math

import numpy as np
import pytest

from playlytics.operators.quantiles import exact_quantiles
from playlytics.plans.distributions import box_summary, value_counts

PICK = np.random.default_rng(4)
SHARES = [0.0, 0.25, 0.5, 0.75, 1.0]
VALUES = {
    "one": [3.5],
    "two": [1.0, 2.0],
    "equal": [7.0] * 50,
    "neighbouring doubles": [1.0, math.nextafter(1.0, 2), math.nextafter(1.0, 0)] * 3,
    "whole numbers": PICK.integers(-20, 20, 500).astype(float).tolist(),
    "far apart": np.exp(PICK.normal(size=400) * 4).tolist(),
    "one hot value": [0.0] * 300 + PICK.normal(size=301).tolist(),
}


@pytest.mark.parametrize("name", VALUES)
@pytest.mark.parametrize("parts", [2, 1000])
def test_quantiles_equal_sorting_all_values(spark, name, parts):
    counted = value_counts(spark.createDataFrame([(v,) for v in VALUES[name]], "x double")).checkpoint()
    n, found = exact_quantiles(counted, SHARES, parts)
    assert n == len(VALUES[name]) and found == pytest.approx(np.quantile(VALUES[name], SHARES).tolist(), rel=1e-12)


def test_no_values(spark):
    empty = spark.createDataFrame([], "x double")
    assert exact_quantiles(value_counts(empty), SHARES) == (0, [])
    assert box_summary(empty).collect() == []
