"""Compute sketch thresholds from an acceptable false negative rate."""

from __future__ import annotations

import math
from itertools import accumulate


def binomial_lower_bound(
    num_trials: int, success_prob: float, max_tail_prob: float
) -> int:
    """Return the largest k such that P(X < k) <= ``max_tail_prob``, where X ~ Binomial(num_trials, success_prob)."""
    if success_prob == 1:
        return num_trials
    log_probs = (
        math.log(math.comb(num_trials, k))
        + k * math.log(success_prob)
        + (num_trials - k) * math.log1p(-success_prob)
        for k in range(num_trials + 1)
    )
    return sum(
        tail_prob <= max_tail_prob for tail_prob in accumulate(map(math.exp, log_probs))
    )
