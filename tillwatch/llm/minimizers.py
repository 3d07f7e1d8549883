"""Segment texts by minimizer so that identical windows always get the same key.

A window's *minimizer* is the minimum hash of its substrings of a given length. It depends only on
the window's bytes, and adjacent windows usually share it, so one segment can represent a whole run
of windows (Roberts et al., "Reducing Storage Requirements for Biological Sequence Comparison",
2004).

A boilerplate phrase would cause skew by mapping every window that contains it to one key. Windows
with such a *hot* minimizer are rekeyed using longer substrings, up to the full window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

MAX_RUN = 2**14
# Substring length at each level, as a fraction of the window length.
LEVELS = (0.16, 0.64, 0.92, 1.0)
_MULTIPLIER = 0x9E3779B97F4A7C15

# (minimizer, packed run, whether the run may contain duplicate windows)
Segment = tuple[int, int, bool]


def pack_run(start: int | np.ndarray, count: int | np.ndarray) -> int | np.ndarray:
    """Encode a run of ``count`` consecutive windows from byte offset ``start`` as one integer."""
    return start * MAX_RUN + count - 1


def unpack_run(run: int | np.ndarray) -> tuple:
    return run // MAX_RUN, run % MAX_RUN + 1


@dataclass(frozen=True)
class MinimizerSegmenter:
    """Segmenter for windows of ``window`` bytes. ``crowded`` holds each level's hot minimizers."""

    window: int
    crowded: tuple[frozenset[int], ...] = ()

    def avoiding(self, hot_minimizers: frozenset[int]) -> MinimizerSegmenter:
        return replace(self, crowded=(*self.crowded, hot_minimizers))

    def segments(self, data: bytes) -> Iterator[Segment]:
        """Yield segments whose runs cover each window of the text exactly once."""
        symbols = np.frombuffer(data, np.uint8)
        n_windows = len(data) - self.window + 1
        for start in range(0, n_windows, MAX_RUN):
            yield from self._cut(
                symbols, pack_run(start, min(MAX_RUN, n_windows - start)), 0
            )

    def bytes_of(self, data: bytes | np.ndarray, run: int) -> bytes | np.ndarray:
        """Return the slice of ``data`` covered by the run's windows."""
        start, count = unpack_run(run)
        return data[start : start + count + self.window - 1]

    def _cut(self, symbols: np.ndarray, run: int, level: int) -> list[Segment]:
        length = max(1, round(LEVELS[level] * self.window))
        hashes = self._hashes(self.bytes_of(symbols, run), length)
        minima = _sliding_minimum(hashes, self.window - length + 1)
        is_boundary = np.ones(len(minima) + 1, bool)
        is_boundary[1:-1] = minima[1:] != minima[:-1]
        bounds = np.flatnonzero(is_boundary)
        starts = bounds[:-1]
        # If a run continues past its minimizer's position, that substring occurs again in the run.
        may_repeat = np.logical_or.reduceat(
            (hashes[: len(minima)] == minima) & ~is_boundary[1:], starts
        )
        runs = pack_run(unpack_run(run)[0] + starts, bounds[1:] - starts)

        minimizers = minima[starts].tolist()
        segments = list(
            zip(minimizers, runs.tolist(), may_repeat.tolist(), strict=True)
        )
        if level == len(self.crowded) or self.crowded[level].isdisjoint(minimizers):
            return segments
        refined = []
        for segment in segments:
            is_hot = segment[0] in self.crowded[level]
            refined += (
                self._cut(symbols, segment[1], level + 1) if is_hot else [segment]
            )
        return refined

    def _hashes(self, symbols: np.ndarray, length: int) -> np.ndarray:
        """Compute each substring's polynomial hash. A collision only costs an extra comparison."""
        powers, inverses = self._powers
        prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * powers[: len(symbols)], out=prefix_sums[1:])
        differences = prefix_sums[length:] - prefix_sums[:-length]
        return (differences * inverses[: len(differences)]).view(np.int64)

    @cached_property
    def _powers(self) -> tuple[np.ndarray, np.ndarray]:
        exponents = np.arange(MAX_RUN + self.window, dtype=np.uint64)
        inverse = pow(_MULTIPLIER, -1, 2**64)
        return (
            np.uint64(_MULTIPLIER) ** (exponents + 1),
            np.uint64(inverse) ** exponents,
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values
