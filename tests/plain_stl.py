"""Slow reference implementation of STL for a single series, used to verify the batched version."""

from functools import lru_cache

import numpy as np


@lru_cache(maxsize=8)
def neighbourhoods(length, window, overhang):
    points = np.arange(-overhang, length + overhang)
    width = min(window, length)
    left = np.clip(points - window // 2, 0, length - width)
    indices = left[:, None] + np.arange(width)
    distance = np.abs(indices - points[:, None])
    radius = distance.max(axis=1, keepdims=True) + max(window - length, 0) // 2
    return points, indices, (1 - (distance / radius) ** 3) ** 3


def make_loess_smoother(weights, window, overhang=0):
    """Return a function that applies weighted LOESS smoothing along the last axis of an array."""
    length = weights.shape[-1]
    points, indices, tricube = neighbourhoods(length, window, overhang)
    kernel = tricube * weights[..., indices]
    total_weight = kernel.sum(axis=-1, keepdims=True)
    kernel = kernel / np.where(total_weight > 0, total_weight, 1)
    centre = (kernel * indices).sum(axis=-1, keepdims=True)
    variance = (kernel * (indices - centre) ** 2).sum(axis=-1, keepdims=True)
    use_slope = np.sqrt(variance) > 0.001 * (length - 1)
    slope_factor = np.where(
        use_slope, (points[:, None] - centre) / np.where(use_slope, variance, 1), 0
    )
    kernel = kernel * (1 + slope_factor * (indices - centre))
    has_weight = total_weight[..., 0] > 0

    def smooth(values):
        fitted = (kernel * values[..., indices]).sum(axis=-1)
        fitted = np.where(
            has_weight, fitted, values[..., np.clip(points, 0, length - 1)]
        )
        if overhang:
            fitted[..., 0] = np.where(
                has_weight[..., 0], fitted[..., 0], fitted[..., 1]
            )
            fitted[..., -1] = np.where(
                has_weight[..., -1], fitted[..., -1], fitted[..., -2]
            )
        return fitted

    return smooth


def reference_stl(values, period, windows, robust_iterations=15):
    """Decompose a series and return its trend, seasonal and residual components."""
    length = len(values)
    subseries = [np.arange(phase, length, period) for phase in range(period)]
    groups = [
        np.array([s for s in subseries if len(s) == n])
        for n in {len(s) for s in subseries}
    ]
    trend, weights = np.zeros_like(values), np.ones_like(values)
    low_pass = make_loess_smoother(weights, windows[2])
    for _ in range(robust_iterations + 1):
        seasonal_smoothers = [
            make_loess_smoother(weights[group], windows[0], overhang=1)
            for group in groups
        ]
        trend_smoother = make_loess_smoother(weights, windows[1])
        for _ in range(2):
            extended = np.zeros(length + 2 * period, dtype=values.dtype)
            for group, smooth in zip(groups, seasonal_smoothers):
                indices = group[:, :1] + period * np.arange(group.shape[1] + 2)
                extended[indices] = smooth((values - trend)[group])
            moving_avg = extended
            for width in (period, period, 3):
                moving_avg = np.convolve(moving_avg, np.ones(width), "valid") / width
            seasonal = extended[period:-period] - low_pass(moving_avg)
            trend = trend_smoother(values - seasonal)
        residual = values - trend - seasonal
        scale = 6 * np.median(np.abs(residual))
        scaled_residual = (
            np.abs(residual) / scale if scale > 0 else np.zeros_like(values)
        )
        weights = np.where(
            scaled_residual <= 0.001,
            1,
            np.where(scaled_residual > 0.999, 0, (1 - scaled_residual**2) ** 2),
        )
    return trend, seasonal, residual
