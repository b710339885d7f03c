"""The chi-squared tail against sums and areas of its density."""

import math

import numpy as np
import pytest

from clickwise.functions.distributions import gamma_tail


@pytest.mark.parametrize("degrees", [2, 4, 40, 1000, 20_000])
def test_even_degrees_are_a_poisson_sum(degrees):
    for x in (0.01 * degrees, 0.9 * degrees, degrees, 1.02 * degrees, 1.5 * degrees):
        logs = [k * math.log(x / 2) - x / 2 - math.lgamma(k + 1) for k in range(degrees // 2)]
        assert gamma_tail(degrees / 2, x / 2) == pytest.approx(math.fsum(map(math.exp, logs)), abs=1e-9)


@pytest.mark.parametrize("degrees", [3, 11, 4999])
def test_odd_degrees_are_the_area_under_the_density(degrees):
    a = degrees / 2
    for x in (0.8 * a, a, 1.1 * a):
        t = np.linspace(x, a + 40 * math.sqrt(a) + 60, 2_000_001)
        density = np.exp((a - 1) * np.log(t) - t - math.lgamma(a))
        assert gamma_tail(a, x) == pytest.approx(np.trapezoid(density, t), abs=1e-7)


def test_ends():
    assert gamma_tail(3, 0) == 1 and gamma_tail(3, math.inf) == 0 and gamma_tail(0.5, 2000) < 1e-300
