"""The exact one-sided upper confidence bound of an error rate."""

from __future__ import annotations

import math

import numpy as np


def binomial_upper_bound(n: int | None, e: int | None, confidence: float = 0.95) -> float | None:
    """Clopper-Pearson one-sided upper limit: the p with P(Binomial(n, p) <= e) = 1 - confidence.

    1.0 when every verified row is an error, None without verified rows. Solved by bisection on
    the binomial distribution function, summed in log space so that large ``n`` stays exact.
    """
    if n is None or e is None or n <= 0:
        return None
    n, e = int(n), int(e)
    if e >= n:
        return 1.0
    alpha = 1.0 - confidence
    if e == 0:
        return 1.0 - alpha ** (1.0 / n)
    k = np.arange(e + 1, dtype=float)
    log_choose = np.array([math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1)
                           for i in range(e + 1)])

    def cdf(p: float) -> float:
        terms = log_choose + k * math.log(p) + (n - k) * math.log1p(-p)
        top = terms.max()
        return float(math.exp(top) * np.exp(terms - top).sum())

    lo, hi = 0.0, 1.0
    for _ in range(200):
        mid = (lo + hi) / 2
        if cdf(mid) > alpha:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2
