"""Improved consistent weighted sampling (Ioffe, 2010).

Two weighted sets produce the same sample with probability equal to their weighted Jaccard similarity.
"""

import numpy as np

from tenderloom.llm.hashing import combine

_TABLE_BITS = 11
_CHUNK_ELEMENTS = 256


class WeightedSampler:
    """Draws ``num_samples`` consistent samples from weighted sets of hashes.

    The algorithm needs random numbers for each element and sample. They are looked up in four precomputed tables,
    indexed by disjoint bits of the element's hash, which is much cheaper than generating them each time.
    """

    def __init__(self, num_samples: int, seed: int):
        rng = np.random.default_rng(seed)
        shape = (1 << _TABLE_BITS, num_samples)
        self._steps = rng.standard_gamma(2.0, shape, np.float32)
        self._phases = rng.random(shape, np.float32)
        self._halves = [
            rng.standard_exponential(shape, np.float32) + np.finfo(np.float32).tiny
            for _ in range(2)
        ]
        self._columns = np.arange(num_samples)

    def sample(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one hash per sample, combining the selected element and its quantized weight level."""
        min_draws = np.full(len(self._columns), np.inf, np.float32)
        selected = np.zeros(len(self._columns), np.uint64)
        selected_levels = np.zeros(len(self._columns), np.int64)
        for start in range(0, len(elements), _CHUNK_ELEMENTS):
            chunk = slice(start, start + _CHUNK_ELEMENTS)
            draws, levels = self._draw(elements[chunk], weights[chunk])
            min_rows = draws.argmin(axis=0)
            improved = np.flatnonzero(draws[min_rows, self._columns] < min_draws)
            min_draws[improved], selected_levels[improved] = (
                draws[min_rows[improved], improved],
                levels[min_rows[improved], improved],
            )
            selected[improved] = elements[chunk][min_rows[improved]]
        return combine(selected, selected_levels)

    def _draw(
        self, elements: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = [
            (elements >> np.uint64(_TABLE_BITS * table)).view(np.int64)
            % len(self._steps)
            for table in range(4)
        ]
        steps = self._steps[rows[0]]
        phases = self._phases[rows[1]]
        levels = np.floor(np.log(weights, dtype=np.float32)[:, None] / steps + phases)
        return (
            np.log(self._halves[0][rows[2]] + self._halves[1][rows[3]])
            - steps * (levels - phases + 1),
            levels,
        )
