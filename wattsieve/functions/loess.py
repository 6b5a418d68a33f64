"""Vectorized robust STL (Cleveland et al., 1990) for a small batch of series within one task.

Each series is a column of one array. A local linear fit needs only kernel-weighted sums, and the
kernel depends on a point's position in its window, not on the series. Each sum therefore takes a
few matrix products per segment for the whole batch, regardless of series length. A segment is:

- an entire series that is no longer than the window, with one kernel per distinct length;
- the first or last half window of a longer series, where the window can't be centred; or
- the interior of a longer series, which uses a single sliding kernel.

The tests compare the results with ``reference_stl``, the point-by-point implementation in
``tests/plain_stl.py``.
"""

from __future__ import annotations

from functools import lru_cache, partial

import numpy as np

from wattsieve.functions.kernel_sums import (
    MAX_BLOCK_ROWS,
    BlockSums,
    SlidingSums,
    StridedSums,
    Workspace,
    block_size,
    round_up_to_blocks,
)
from wattsieve.settings import StlSettings

# A local linear fit falls back to the local mean if the weighted standard deviation of its
# positions is at most this fraction of the series length.
MIN_SPREAD = 0.001
# Bisquare robustness weights: residuals are divided by six times the median absolute residual, then
# get full weight up to the first threshold and zero weight above the second.
RESIDUAL_UNITS = 6.0
FULL_WEIGHT_UP_TO = 0.001
NO_WEIGHT_BEYOND = 0.999
# A median residual below this fraction of the median value is rounding noise and is treated as 0.
NOISE_SHARE = 1e-10

# Number of polynomial coefficients of the tricube kernel on either side of its centre.
TRICUBE_TERMS = 10
# Moving averages are recomputed at this row interval so that rounding errors don't accumulate.
ROWS_PER_AVERAGING = 48


def _tricube_moments(distance, radius):
    """Return the tricube kernel multiplied by the distance to the powers 0, 1 and 2."""
    scaled_distance = np.minimum(np.abs(distance) / radius, 1)
    kernel = 1 - scaled_distance * scaled_distance * scaled_distance
    kernel *= kernel * kernel
    return np.array([kernel, kernel * distance, kernel * distance * distance])


@lru_cache(maxsize=32)
def _tricube_sums(half, count, slide):
    """Build an operator that sums the first ``count`` tricube moments over long series.

    It covers the interior of the series if ``slide`` is true, and their start otherwise.
    """
    num_terms = TRICUBE_TERMS + count - 1
    size = block_size(half, num_terms, count, slide)
    skip = int(slide and half % size == 1)
    if slide:
        points = half - skip + np.arange(size)[:, None]
        radius = half
        rows = 2 * half - skip + size - 1
    else:
        points = np.minimum(np.arange(round_up_to_blocks(half, size)), half - 1)[
            :, None
        ]
        radius, rows = 2 * half - points, 2 * half
    distance = np.arange(float(round_up_to_blocks(rows, size))) - points
    moments = _tricube_moments(distance, radius)[:count]
    pieces = np.where(moments[0] > 0, np.sign(distance) + 2, 0)
    if slide:
        return SlidingSums(moments, pieces, size, num_terms, skip)
    return BlockSums(moments, pieces, size, num_terms)


def _sum_whole(moments, series, count, space):
    kernels = moments[:count].reshape(-1, len(series))
    sums = np.matmul(kernels, series, out=space("sums", len(kernels), series.shape[1]))
    return sums.reshape(count, -1, series.shape[1])


def _sum_middle(half, rows, series, count, space):
    return _tricube_sums(half, count, True)(series, rows - 2 * half, space)


def _sum_start(half, overhang, series, count, space):
    sums = _tricube_sums(half, count, False)(series, half, space)
    if not overhang:
        return sums
    extrapolation_kernels = _tricube_moments(
        np.arange(1.0, len(series) + 1)[None], len(series)
    )
    return np.concatenate([extrapolation_kernels[:count] @ series, sums], axis=1)


def _iter_segments(lengths, window, overhang):
    """Yield each segment's sum function, series indices, and flat read and write indices.

    The first segment slices entire rows where possible to avoid fancy indexing. For series it
    doesn't apply to, its results are overwritten by a later segment or fall in the padding.
    """
    width, half = len(lengths), window // 2
    all_series = np.arange(width)
    long_series = np.flatnonzero(lengths > window)

    def slice_rows(start, end):
        return slice(start * width, end * width)

    if long_series.size:
        write_idx = slice_rows(overhang + half, overhang + lengths.max() - half)
        # Rows past the end have zero weight; reading any that exist avoids padding the last block.
        read_idx = slice_rows(0, lengths.max() + MAX_BLOCK_ROWS)
        yield partial(
            _sum_middle, half, int(lengths.max())
        ), all_series, read_idx, write_idx

        # Index the end of each series in reverse so that it can reuse the kernels for the start.
        def get_boundary_indices(rows, last_row):
            offsets = np.arange(rows)[:, None] * width
            return np.c_[
                long_series + offsets, long_series + last_row * width - offsets
            ].ravel()

        last_row = lengths[long_series] - 1
        flat_idx = get_boundary_indices(window, last_row), get_boundary_indices(
            overhang + half, last_row + 2 * overhang
        )
        yield partial(_sum_start, half, overhang), np.tile(long_series, 2), *flat_idx

    short_lengths, counts = np.unique(lengths[lengths <= window], return_counts=True)
    for i, length in enumerate(short_lengths[np.argsort(-counts)]):
        series_idx = np.flatnonzero(lengths == length)
        points = np.arange(-overhang, length + overhang)
        radius = np.maximum(points, length - 1 - points) + (window - length) // 2
        distance = np.arange(float(length)) - points[:, None]
        sum_fn = partial(_sum_whole, _tricube_moments(distance, radius[:, None]))
        if i == 0 and not long_series.size and 3 * len(series_idx) > width:
            yield sum_fn, all_series, slice_rows(0, length), slice_rows(0, len(points))
        else:
            flat_idx = np.arange(len(points))[:, None] * width + series_idx
            yield sum_fn, series_idx, flat_idx[:length].ravel(), flat_idx.ravel()


def _local_linear_factors(sums, min_variance, factors):
    """Write both factors of each local linear fit to ``factors``; return the zero-weight indices.

    ``sums`` holds the moments of the weights. Where the variance of the positions is at most
    ``min_variance``, the factors give the local mean instead.
    """
    (total, moment1, moment2), (level, slope) = sums, factors
    determinant = np.multiply(total, moment2, out=slope)
    determinant -= np.square(moment1, out=level)
    degenerate = np.flatnonzero(determinant <= min_variance.max() * total.max() ** 2)
    degenerate = degenerate[
        determinant[degenerate]
        <= min_variance[degenerate % len(min_variance)] * total[degenerate] ** 2
    ]
    zero_idx = degenerate[total[degenerate] <= 0]
    total[zero_idx] = 1
    determinant[degenerate], moment1[degenerate], moment2[degenerate] = (
        total[degenerate],
        0,
        1,
    )
    inverse = np.divide(1, determinant, out=determinant)
    np.multiply(moment2, inverse, out=level)
    np.multiply(moment1, inverse, out=slope)
    return zero_idx


class LoessSmoother:
    """Tricube-weighted local regression at every point of a batch of series in a flat array.

    The array is time-major: the first point of every series, then the second, and so on. With
    ``overhang=1`` each series is also extrapolated by one point at either end, so the result starts
    one row earlier.
    """

    def __init__(self, lengths, window, space, *, overhang=0, degree=1):
        width = len(lengths)
        rows = np.arange(-overhang, lengths.max() + overhang)[:, None]
        self.space, self.own_space = space, Workspace()
        self.stretches = list(_iter_segments(lengths, window, overhang))
        # The spread never exceeds the window length, so degree 0 always falls back to the mean.
        self.min_variance = (MIN_SPREAD * (lengths - 1)) ** 2 + (
            0 if degree else (window + 1) ** 2
        )
        self.inside = ((rows >= 0) & (rows < lengths)).ravel()
        self.shift = overhang * width
        # Flat index offset from each extrapolated point to its neighbour within the series.
        self.inwards = (((rows < 0) * 1 - (rows == lengths)) * self.shift).ravel()
        self.size = int(lengths.max()) * width
        self.padding = 0
        if lengths.max() > window:
            self.padding = MAX_BLOCK_ROWS * width
        self.last_writer = np.full(len(self.inside), -1, np.int32)
        for i, (*_, write_idx) in enumerate(self.stretches):
            self.last_writer[write_idx] = i
        self.weigh(None)

    def _sums(self, segment, values, count):
        sum_fn, series_idx, read_idx, _ = segment
        if isinstance(read_idx, slice):
            inputs = values[read_idx]
        else:
            inputs = values.take(
                read_idx, out=self.space("picked", len(read_idx)), mode="wrap"
            )
        return sum_fn(inputs.reshape(-1, len(series_idx)), count, self.space).reshape(
            count, -1
        )

    def _equal_sums(self, segment):
        """Return the three moment sums for uniform weights, shared by all series in a segment."""
        sum_fn, series_idx, read_idx, _ = segment
        num_values = read_idx.stop if isinstance(read_idx, slice) else len(read_idx)
        single_series_sums = sum_fn(
            np.ones((num_values // len(series_idx), 1)), 3, self.space
        )
        return single_series_sums.repeat(len(series_idx), axis=2).reshape(3, -1)

    def _weighted(self, values, weights):
        """Multiply the values by their weights, zero-padding to complete the last row."""
        if weights is None and len(values) >= self.size:
            return values
        weighted = self.space("weighted", self.size + self.padding)
        np.multiply(values, 1 if weights is None else weights, weighted[: len(values)])
        weighted[len(values) :] = 0
        return weighted

    def weigh(self, weights):
        """Precompute the fit factors that depend only on the weights; ``None`` means uniform."""
        self.weights, self.factors = weights, []
        padded = None if weights is None else self._weighted(weights, None)
        zero_idx_by_segment = []
        for i, segment in enumerate(self.stretches):
            _, series_idx, _, write_idx = segment
            sums = (
                self._equal_sums(segment)
                if padded is None
                else self._sums(segment, padded, 3)
            )
            factors = self.own_space(f"factors {i}", 2, sums.shape[1])
            zero_idx = _local_linear_factors(
                sums, self.min_variance[series_idx], factors
            )
            zero_idx = (
                write_idx.start + zero_idx
                if isinstance(write_idx, slice)
                else write_idx[zero_idx]
            )
            zero_idx_by_segment.append(zero_idx[self.last_writer[zero_idx] == i])
            # If all windows are symmetric, the linear fit equals the mean and one sum is enough.
            is_symmetric = (
                self.weights is None and np.abs(factors[1] * sums[0]).max() <= 1e-16
            )
            self.factors.append(factors[:1] if is_symmetric else factors)
        flat_idx = np.concatenate(zero_idx_by_segment)
        self.weightless = flat_idx[self.inside[flat_idx]]
        self.weightless_ends = flat_idx[self.inwards[flat_idx] != 0]

    def __call__(self, values):
        """Smooth all series using the weights last passed to ``weigh``.

        The output buffer is reused, so each call overwrites the previous result.
        """
        weighted = self._weighted(values, self.weights)
        fitted = self.own_space("fitted", len(self.inside))
        for segment, factors in zip(self.stretches, self.factors):
            terms = self._sums(segment, weighted, len(factors))
            write_idx = segment[-1]
            in_place = isinstance(write_idx, slice)
            fit = np.multiply(
                terms[0], factors[0], out=fitted[write_idx] if in_place else terms[0]
            )
            if len(factors) > 1:
                fit -= np.multiply(terms[1], factors[1], out=terms[1])
            if not in_place:
                fitted[write_idx] = fit
        # If its window has zero total weight, an observed point keeps its input value and an
        # extrapolated point copies its neighbour.
        fitted[self.weightless] = values[self.weightless - self.shift]
        end_idx = self.weightless_ends
        fitted[end_idx] = fitted[end_idx + self.inwards[end_idx]]
        return fitted


@lru_cache(maxsize=8)
def _cycle_kernels(period):
    """Build the two operators used to compute a block of moving averages.

    The first gives the block's initial value and first difference. The second is a matrix that
    integrates second differences from that starting point.
    """
    kernel = np.convolve(np.convolve(np.ones(period), np.ones(period)), np.ones(3))
    kernel = np.r_[kernel, 0]
    initial_sums = StridedSums(
        np.array([kernel, np.roll(kernel, 1) - kernel]), ROWS_PER_AVERAGING
    )
    points = np.arange(ROWS_PER_AVERAGING)[:, None]
    lag = points - np.arange(ROWS_PER_AVERAGING)
    second_diff_weights = np.maximum(lag - 1, 0) @ (np.abs(lag + 1) <= 1)
    return (
        initial_sums,
        np.c_[np.ones(len(points)), points, second_diff_weights] / kernel.sum(),
    )


def _cycle_averages(cycles, period, rows, space):
    """Apply successive moving averages of length ``period``, ``period`` and 3.

    Only the first ``rows`` rows of the result are valid. The combined kernel is piecewise linear
    with three breakpoints one period apart, so only each block's initial value and first difference
    are summed in full. Its remaining rows are derived from second differences.
    """
    initial_sums, integrator = _cycle_kernels(period)
    size = len(integrator)
    width = cycles.shape[1]
    padded_rows = round_up_to_blocks(rows, len(integrator))
    if len(cycles) < padded_rows + 2 * period:
        cycles = np.concatenate([cycles, np.zeros((size, width))])
    inputs = space("sums", padded_rows // size, 2 + size, width)
    inputs[:, :2] = initial_sums(cycles, len(inputs), space)
    diffs = space("weighted", padded_rows + period, width)
    np.subtract(cycles[period : period + len(diffs)], cycles[: len(diffs)], out=diffs)
    earlier, later = (
        diffs[lag : lag + padded_rows].reshape(-1, size, width) for lag in (0, period)
    )
    np.subtract(later, earlier, out=inputs[:, 2:])
    np.matmul(integrator, inputs, out=earlier)
    return diffs.ravel()


def _abs_values_and_medians(values, padding_idx, lengths, space):
    """Return the absolute values, with padding set to infinity, and their median per series."""
    width = len(lengths)
    abs_values = np.abs(values, out=space("sizes", len(values)))
    # Alternate the padding between +inf and -inf so that every median falls at the middle index.
    rows = len(abs_values) // width
    middle = len(abs_values) // width // 2
    abs_values[padding_idx] = np.where(padding_idx // width % 2, -np.inf, np.inf)
    partitioned = space("sums", width, rows)
    partitioned[:] = abs_values.reshape(rows, width).T
    partitioned.partition(middle)
    upper = partitioned[:, middle]
    lower = np.where(lengths % 2, upper, partitioned[:, :middle].max(axis=1, initial=0))
    abs_values[padding_idx] = np.inf
    return abs_values.reshape(rows, width), (lower + upper) / 2


def _robustness_weights(residuals, padding_idx, lengths, noise_floor, space):
    """Compute bisquare weights from residuals scaled by their series' median absolute residual."""
    scaled, median = _abs_values_and_medians(residuals, padding_idx, lengths, space)
    is_noise = median <= noise_floor
    scaled /= RESIDUAL_UNITS * np.where(is_noise, 1, median)
    scaled[scaled > NO_WEIGHT_BEYOND] = 1
    scaled[scaled <= FULL_WEIGHT_UP_TO] = 0
    scaled[:, is_noise] = 0
    weights = np.subtract(1, np.square(scaled, out=scaled), out=scaled).ravel()
    weights[padding_idx] = 0
    return np.square(weights, out=weights)


def decompose_stl(values: np.ndarray, lengths: np.ndarray, settings: StlSettings):
    """Decompose the series concatenated in ``values``; return trend and season in that layout."""
    period, (seasonal_window, trend_window, low_pass_window) = (
        settings.period,
        settings.windows,
    )
    rows = int(lengths.max())
    width = len(lengths)
    space = Workspace()
    valid_mask = np.arange(rows) < lengths[:, None]
    padding_idx = np.flatnonzero(~valid_mask.T)
    observed = np.zeros(valid_mask.shape)
    observed[valid_mask] = values
    # Scale each series by a power of two, which is lossless, to keep its sums from overflowing.
    exponents = np.frexp(np.abs(observed).max(axis=1, keepdims=True))[1]
    observed = np.ldexp(
        observed.T, -exponents.T, out=space("observed", rows, width)
    ).ravel()
    noise_floor = (
        NOISE_SHARE * _abs_values_and_medians(observed, padding_idx, lengths, space)[1]
    )

    # Viewed with one full cycle per row, the same array has one column per cycle-subseries.
    subseries_lengths = (
        (lengths - np.arange(period)[:, None] - 1) // period + 1
    ).ravel()
    smooth_cycles = LoessSmoother(
        subseries_lengths,
        seasonal_window,
        space,
        overhang=1,
        degree=settings.seasonal_degree,
    )
    smooth_trend = LoessSmoother(lengths, trend_window, space)
    smooth_low_pass = LoessSmoother(lengths, low_pass_window, space)

    trend, residuals = 0, space("rest", len(observed))
    for outer_pass in range(settings.reweightings + 1):
        for _ in range(settings.inner_passes):
            # Smooth the detrended cycle-subseries, subtract their low-pass component, then fit
            # the trend to the deseasonalized series.
            cycles = smooth_cycles(np.subtract(observed, trend, out=residuals))
            low_pass = _cycle_averages(cycles.reshape(-1, width), period, rows, space)
            season = cycles[period * width : (period + rows) * width]
            season -= smooth_low_pass(low_pass)
            trend = smooth_trend(np.subtract(observed, season, out=residuals))
        if outer_pass < settings.reweightings:
            residuals -= trend
            weights = _robustness_weights(
                residuals, padding_idx, lengths, noise_floor, space
            )
            smooth_cycles.weigh(weights)
            smooth_trend.weigh(weights)
    if settings.season_smoothing:
        season = LoessSmoother(lengths, settings.season_smoothing, space)(season)
    components = (component.reshape(rows, width).T for component in (trend, season))
    return tuple(np.ldexp(component, exponents)[valid_mask] for component in components)
