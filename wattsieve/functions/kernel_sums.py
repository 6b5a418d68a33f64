"""Weighted sums of series using long, piecewise polynomial kernels.

Each series is a column of an array whose rows are split into blocks. Where a kernel is a single
polynomial over a block, that block's contribution is computed from a few of its moments, exact up
to rounding error. Only blocks that contain a breakpoint are multiplied point by point.
"""

from __future__ import annotations

import math

import numpy as np

# Approximate cost of copying one value, relative to one multiplication in a matrix product.
COPY_COST = 12
VALUES_PER_CACHE_LINE = 8
MAX_BLOCK_ROWS = 80
# Blocks are multiplied in small batches so that their copies stay in the CPU cache.
VALUES_PER_PRODUCT = 48_000
# Limits how many blocks' moments are held in memory at once for very long series.
BLOCKS_PER_SWEEP = 256


def block_size(
    half_window: int, num_terms: int, num_kernels: int, sliding: bool
) -> int:
    """Return the lowest-cost block size for kernels whose pieces span ``half_window`` rows.

    Pieces should align with block boundaries. Sliding kernels may omit their last row, which is 0.
    """

    def estimate_cost(size):
        num_direct = (3 if sliding else 1) + 2 * (half_window % size > sliding)
        num_shared = (
            num_terms / 2 if sliding else (num_terms + num_kernels * num_terms) / 2
        )
        return (
            num_direct * (num_kernels * size + COPY_COST)
            + 2 * half_window * num_terms * num_shared / size**2
        )

    return min(range(12, MAX_BLOCK_ROWS), key=estimate_cost)


class Workspace:
    """A pool of scratch buffers, reused across the iterations of a fit for CPU cache locality.

    Arrays with the same name share memory and contain either zeros or previously written data.
    Buffers are cache-line aligned for fast SIMD reads.
    """

    def __init__(self):
        self._rooms, self._arrays = {}, {}

    def __call__(self, name: str, *shape: int) -> np.ndarray:
        """Return a view of the named buffer with the given shape, allocating it if needed."""
        if (name, shape) not in self._arrays:
            num_values = math.prod(shape)
            if len(self._rooms.get(name, ())) <= num_values:
                buffer = np.zeros(num_values + VALUES_PER_CACHE_LINE)
                offset = (
                    -(buffer.ctypes.data // buffer.itemsize) % VALUES_PER_CACHE_LINE
                )
                self._rooms[name] = buffer[offset:]
                self._arrays = {
                    key: view for key, view in self._arrays.items() if key[0] != name
                }
            self._arrays[name, shape] = self._rooms[name][:num_values].reshape(shape)
        return self._arrays[name, shape]


def round_up_to_blocks(num_rows: int, size: int) -> int:
    """Round ``num_rows`` up to a multiple of the block size."""
    return -(-num_rows // size) * size


def _orthonormal_basis(num_rows: int, num_terms: int) -> np.ndarray:
    """Build an orthonormal polynomial basis; projecting a series onto it gives its moments."""
    vandermonde = np.polynomial.legendre.legvander(
        np.linspace(-1, 1, num_rows), num_terms - 1
    )
    return np.linalg.qr(vandermonde)[0].T.copy()


def _blocks_and_moments(
    series: np.ndarray, num_blocks: int, basis: np.ndarray, workspace: Workspace
):
    """Return the first ``num_blocks`` blocks, zero-padded if needed, and their moments."""
    (num_terms, size), width = basis.shape, series.shape[1]
    if len(series) < num_blocks * size:
        series = np.concatenate(
            [series, np.zeros((num_blocks * size - len(series), width))]
        )
    blocks = series[: num_blocks * size].reshape(num_blocks, size, width)
    return blocks, np.matmul(
        basis, blocks, out=workspace("moments", num_blocks, num_terms, width)
    )


class BlockSums:
    """Multiply ``kernels[kernel, point, row]`` by a batch of series, in blocks of ``size``.

    ``pieces[point, row]`` labels the polynomial pieces, each with up to ``num_terms`` coefficients.
    """

    def __init__(self, kernels, pieces, size: int, num_terms: int):
        self.span = kernels.shape[2] // size
        self.basis = _orthonormal_basis(size, num_terms)
        num_kernels = len(kernels)
        num_groups = kernels.shape[1] // size
        kernels = kernels.reshape(num_kernels, num_groups, size, self.span, size)
        is_direct = np.ptp(pieces.reshape(kernels.shape[1:]), axis=(1, 3)) > 0
        direct_idx = np.argsort(~is_direct, kind="stable")[
            :, : is_direct.sum(axis=1).max()
        ]
        np.put_along_axis(is_direct, direct_idx, True, axis=1)
        direct_weights = np.take_along_axis(
            kernels, direct_idx[None, :, None, :, None], axis=3
        )
        self.direct = [
            slice(blocks[0], blocks[-1] + 1) if (np.diff(blocks) == 1).all() else blocks
            for blocks in direct_idx.T
        ]

        scale = np.maximum(np.abs(kernels).max(axis=(1, 2, 3, 4)), 1).reshape(
            -1, 1, 1, 1
        )
        coeffs = (
            (kernels @ self.basis.T) * ~is_direct[:, None, :, None] / scale[..., None]
        )
        coeffs = coeffs.swapaxes(0, 1).reshape(num_groups, num_kernels * size, -1)
        # All points in a block use the same polynomials, so the coefficient matrix is low-rank.
        shared_basis, singular_values, _ = np.linalg.svd(coeffs, full_matrices=False)
        shared_basis = shared_basis[
            ..., : (singular_values > 4e-16 * singular_values[:, :1]).sum(axis=1).max()
        ]
        self.condense = (shared_basis.swapaxes(1, 2) @ coeffs).reshape(
            -1, coeffs.shape[2]
        )
        shared_basis = (
            shared_basis.reshape(num_groups, num_kernels, size, -1).swapaxes(0, 1)
            * scale
        )
        output_weights = np.concatenate(
            [direct_weights.reshape(num_kernels, num_groups, size, -1), shared_basis],
            axis=3,
        )
        self.finish = np.ascontiguousarray(output_weights)

    def __call__(
        self, series: np.ndarray, num_points: int, workspace: Workspace | None = None
    ):
        """Return the sums at the first ``num_points`` points, indexed by kernel, point and series.

        If ``workspace`` is given, the result is stored in one of its buffers.
        """
        workspace = workspace or Workspace()
        width = series.shape[1]
        num_kernels, num_groups, size, num_inputs = self.finish.shape
        blocks, moments = _blocks_and_moments(series, self.span, self.basis, workspace)
        inputs = workspace("inputs", num_groups, num_inputs, width)
        for i, direct_idx in enumerate(self.direct):
            inputs[:, i * size : (i + 1) * size] = blocks[direct_idx]
        shared_inputs = inputs[:, len(self.direct) * size :]
        reduced_moments = workspace("runs", len(self.condense), width)
        np.matmul(self.condense, moments.reshape(-1, width), out=reduced_moments)
        shared_inputs[:] = reduced_moments.reshape(shared_inputs.shape)
        sums = np.matmul(
            self.finish,
            inputs,
            out=workspace("sums", num_kernels, num_groups, size, width),
        )
        return sums.reshape(num_kernels, -1, width)[:, :num_points]


class SlidingSums:
    """A sliding-window ``BlockSums`` whose kernels are defined for one block of points and shifted.

    Kernels start ``skip`` rows into the series, and piece 0 marks where they are zero. All other
    pieces span runs with the same number of blocks, so a run's moments are reused for each piece.
    """

    def __init__(self, kernels, pieces, size: int, num_terms: int, skip: int):
        self.span = kernels.shape[2] // size
        self.basis = _orthonormal_basis(size, num_terms)
        self.skip = skip
        pieces = pieces.reshape(size, self.span, size)
        piece_by_block = np.where(np.ptp(pieces, axis=(0, 2)) > 0, -1, pieces[0, :, 0])
        labels, starts, lengths = np.unique(
            piece_by_block, return_index=True, return_counts=True
        )
        self.runs = starts[labels > 0].tolist()
        self.run_blocks = min(lengths[labels > 0], default=1)
        covered_blocks = {
            start + offset for start in self.runs for offset in range(self.run_blocks)
        }
        self.direct = [
            int(i) for i in np.flatnonzero(piece_by_block) if i not in covered_blocks
        ]

        run_rows = self.run_blocks * size
        run_basis = _orthonormal_basis(run_rows, num_terms)
        self.condense = (run_basis.reshape(num_terms, -1, size) @ self.basis.T).reshape(
            num_terms, -1
        )
        direct_weights = [
            kernels[..., block * size :][..., :size] for block in self.direct
        ]
        coeffs = [
            kernels[..., block * size :][..., :run_rows] @ run_basis.T
            for block in self.runs
        ]
        self.finish = np.concatenate(direct_weights + coeffs, axis=2)

    def __call__(
        self, series: np.ndarray, num_points: int, workspace: Workspace | None = None
    ):
        """Return the sums at the first ``num_points`` points, indexed by kernel, point and series.

        If ``workspace`` is given, the result is stored in one of its buffers.
        """
        workspace = workspace or Workspace()
        width = series.shape[1]
        (num_kernels, size, num_inputs), (num_terms, window_len) = (
            self.finish.shape,
            self.condense.shape,
        )
        num_groups = -(-num_points // size)
        series = series[self.skip :]
        sums = workspace("sums", num_kernels, num_groups, size, width)
        for start in range(0, num_groups, BLOCKS_PER_SWEEP):
            chunk_sums = sums[:, start : start + BLOCKS_PER_SWEEP]
            num_blocks = chunk_sums.shape[1] + self.span - 1
            blocks, moments = _blocks_and_moments(
                series[start * size :], num_blocks, self.basis, workspace
            )
            run_moments = workspace(
                "runs", num_blocks - self.run_blocks + 1, num_terms, width
            )
            windows = np.ndarray(
                (len(run_moments), window_len, width),
                buffer=moments,
                strides=moments.strides,
            )
            np.matmul(self.condense, windows, out=run_moments)
            parts = [blocks[i:] for i in self.direct] + [
                run_moments[i:] for i in self.runs
            ]
            self._finish(parts, chunk_sums, workspace)
        return sums.reshape(num_kernels, -1, width)[:, :num_points]

    def _finish(
        self, parts: list[np.ndarray], sums: np.ndarray, workspace: Workspace
    ) -> None:
        """Fill ``sums``, batching kernels and blocks because larger matrix products are faster."""
        (num_kernels, num_groups, size, width), num_inputs = (
            sums.shape,
            self.finish.shape[2],
        )
        batch_size = max(VALUES_PER_PRODUCT // (num_inputs * width), 1)
        for start in range(0, num_groups, batch_size):
            end = min(start + batch_size, num_groups)
            inputs = workspace("inputs", num_inputs, end - start, width)
            np.concatenate(
                [part[start:end].swapaxes(0, 1) for part in parts], out=inputs
            )
            product = workspace("product", num_kernels * size, (end - start) * width)
            np.matmul(
                self.finish.reshape(-1, num_inputs),
                inputs.reshape(num_inputs, -1),
                out=product,
            )
            sums[:, start:end] = product.reshape(num_kernels, size, -1, width).swapaxes(
                1, 2
            )


class StridedSums:
    """Weighted sums for integer, piecewise linear ``kernels[kernel, row]`` with few breakpoints.

    The kernels advance with a stride of one block of ``size`` rows. Each block is read only once.
    """

    def __init__(self, kernels: np.ndarray, size: int):
        num_kernels, num_rows = kernels.shape
        blocks = np.pad(kernels, [(0, 0), (0, -num_rows % size)]).reshape(
            num_kernels, -1, size
        )
        is_nonlinear = np.diff(blocks, 2).any(axis=(0, 2))
        self.span = len(is_nonlinear)
        self.bent = np.flatnonzero(is_nonlinear).tolist()
        self.basis = np.vstack(
            [np.ones(size), np.arange(size), *blocks.swapaxes(0, 1)[is_nonlinear]]
        )
        linear_coeffs = np.stack(
            [blocks[..., 0], blocks[..., 1] - blocks[..., 0]], axis=2
        )
        self.lines = (linear_coeffs * ~is_nonlinear[:, None]).reshape(num_kernels, -1)

    def __call__(
        self, series: np.ndarray, strides: int, workspace: Workspace
    ) -> np.ndarray:
        """Return the sums at ``strides`` kernel positions, indexed by stride, kernel and series."""
        (num_kernels, window_len), width = self.lines.shape, series.shape[1]
        _, partial_sums = _blocks_and_moments(
            series, strides + self.span - 1, self.basis, workspace
        )
        moments = partial_sums[:, :2].copy()
        windows = np.ndarray(
            (strides, window_len, width), buffer=moments, strides=moments.strides
        )
        sums = np.matmul(
            self.lines, windows, out=workspace("runs", strides, num_kernels, width)
        )
        for i, block in enumerate(self.bent):
            sums += partial_sums[block : block + strides, 2 + i * num_kernels :][
                :, :num_kernels
            ]
        return sums
