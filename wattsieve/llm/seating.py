"""Blocked Gibbs sampling of per-dish table counts in a Pitman-Yor Chinese restaurant process.

A customer joins a table of size ``n`` with weight ``n - discount``, or opens a new table with
weight ``opening``. Marginalising over seating arrangements, ``c`` customers occupy ``t`` tables
with probability proportional to ``S(c, t) * opening ** t``, where ``S`` is the generalised Stirling
number (Teh, 2006). Predictions depend on the arrangement only through ``t``, so ``t`` is sampled
directly, and a dish with a billion customers costs no more than one with a few hundred.
"""

from __future__ import annotations

import numpy as np

from wattsieve.llm.blocks import group_indices_by_shard

MAX_TABULATED_CUSTOMERS = 256


def log_stirling_numbers(max_customers: int, discount: float) -> np.ndarray:
    """Tabulate ``log S(c, t)`` for ``c`` and ``t`` from 0 to ``max_customers``."""
    log_stirling = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_stirling[0, 0] = 0.0
    for c in range(max_customers):
        tables = np.arange(1, c + 1)
        log_stirling[c + 1, 1 : c + 2] = log_stirling[c, : c + 1]
        log_join_weights = log_stirling[c, tables] + np.log(c - discount * tables)
        log_stirling[c + 1, tables] = np.logaddexp(
            log_stirling[c + 1, tables], log_join_weights
        )
    return log_stirling


def _draw_from_stirling_numbers(customers, opening, discount, seeds) -> np.ndarray:
    log_stirling = log_stirling_numbers(int(customers.max(initial=0)), discount)
    uniform = (seeds >> np.uint64(11)) / 2.0**53
    tables = np.empty_like(customers)
    for count, indices in group_indices_by_shard(customers):
        log_weights = log_stirling[count, 1 : count + 1] + np.outer(
            np.log(opening[indices]), np.arange(count)
        )
        cumulative = np.exp(
            log_weights - log_weights.max(axis=1, keepdims=True)
        ).cumsum(axis=1)
        tables[indices] = 1 + (
            cumulative < uniform[indices, None] * cumulative[:, -1:]
        ).sum(axis=1)
    return tables


def _draw_from_saddle_point(customers, opening, discount, seeds) -> np.ndarray:
    """Sample table counts using a moment-matched binomial for the tables after the first.

    The mean and variance come from the saddle point ``z`` of the Stirling numbers' generating
    function, which solves ``customers = opening * z * (1 - z) ** (discount - 1)``.
    """
    extra_customers = customers - 1.0
    log_target = np.log(extra_customers / opening)
    logit = np.zeros(len(customers))
    for _ in range(30):
        log_z = -np.logaddexp(0, -logit)
        log_one_minus_z = -np.logaddexp(0, logit)
        slope = np.exp(log_one_minus_z) + (1 - discount) * np.exp(log_z)
        logit -= (log_z - (1 - discount) * log_one_minus_z - log_target) / slope
    mean = -opening * np.expm1(discount * log_one_minus_z) / discount
    variance_correction = extra_customers * np.exp(log_one_minus_z) / slope
    trials = np.ceil(
        mean**2 / np.maximum(variance_correction, mean**2 / extra_customers)
    ).clip(1, extra_customers)
    probability = np.minimum(mean / trials, 1.0)
    params = zip(seeds.tolist(), trials.astype(np.int64).tolist(), probability.tolist())
    return np.array(
        [1 + np.random.default_rng(s).binomial(n, p) for s, n, p in params], np.int64
    )


def draw_tables(
    customers: np.ndarray, opening: np.ndarray, discount: float, seeds: np.ndarray
) -> np.ndarray:
    """Resample the table count of each dish.

    Each dish is sampled independently with its own 64-bit seed. Sampling is exact up to
    ``MAX_TABULATED_CUSTOMERS`` and uses an asymptotic approximation above that.
    """
    tables = np.minimum(customers, 1)
    use_approx = customers > MAX_TABULATED_CUSTOMERS
    use_exact = (customers > 1) & ~use_approx
    for mask, sampler in (use_exact, _draw_from_stirling_numbers), (
        use_approx,
        _draw_from_saddle_point,
    ):
        tables[mask] = sampler(customers[mask], opening[mask], discount, seeds[mask])
    return tables
