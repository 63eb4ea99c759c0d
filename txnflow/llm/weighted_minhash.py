"""Improved consistent weighted sampling (Ioffe, 2010).

Two weighted sets draw the same sample with a probability equal to their weighted Jaccard
similarity: the sum of the element-wise minimum weights divided by the sum of the maximum weights.
"""

import numpy as np

from txnflow.llm.arrays import mix64

# Small enough for one batch's random numbers to fit in the CPU cache.
FEATURE_BATCH_SIZE = 256

# Two uniforms for each of the two Gamma(2) variables, plus one for beta.
_NUM_UNIFORMS = 5
_UNIFORM_BITS = 23


class WeightedSampler:
    """Draws `n_samples` independent samples, deriving each feature's randomness from its hash."""

    def __init__(self, n_samples: int, seed: int = 0) -> None:
        counters = np.arange(2 * _NUM_UNIFORMS * n_samples, dtype=np.uint64) + mix64(
            np.array([seed])
        )
        self._multipliers = (
            (mix64(counters) | 1)
            .astype(np.uint32)
            .reshape(2, _NUM_UNIFORMS, n_samples, 1)
        )
        self._rows = np.arange(n_samples)

    def sample(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return a hash of each sampled (feature, step), given 64-bit hashes and positive weights."""
        min_log_a = np.full(len(self._rows), np.inf, np.float32)
        samples = np.zeros(len(self._rows), np.int64)
        for start in range(0, len(features), FEATURE_BATCH_SIZE):
            batch_slice = slice(start, start + FEATURE_BATCH_SIZE)
            u = self._uniforms(features[batch_slice])
            r = -np.log(u[0] * u[1])
            c = -np.log(u[2] * u[3])
            beta = u[4]
            steps = np.floor(np.log(weights[batch_slice], dtype=np.float32) / r + beta)
            log_a = np.log(c) - r * (steps - beta + 1)
            min_indices = log_a.argmin(axis=1)
            is_new_min = log_a[self._rows, min_indices] < min_log_a
            min_log_a[is_new_min] = log_a[self._rows, min_indices][is_new_min]
            batch_samples = features[batch_slice][min_indices] + steps[
                self._rows, min_indices
            ].astype(np.int64)
            samples[is_new_min] = batch_samples[is_new_min]
        return mix64(mix64(samples) + self._rows.view(np.uint64))

    def _uniforms(self, features: np.ndarray) -> np.ndarray:
        low = features.astype(np.uint32)
        high = (features >> 32).astype(np.uint32)
        bits = low * self._multipliers[0] + high * self._multipliers[1]
        top_bits = (bits >> (32 - _UNIFORM_BITS)).view(np.int32).astype(np.float32)
        return (top_bits + 0.5) * 2.0**-_UNIFORM_BITS
