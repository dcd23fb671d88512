"""Binary quantization of randomly rotated unit vectors, with unbiased inner product estimates.

A code holds the sign bits of the rotated vector. Dividing the code-query inner product by a stored
correction factor (the inner product of the code and its own vector) removes the bias. The factor
also bounds the remaining error (Gao and Long, "RaBitQ", 2024). Queries are rotated and quantized to
four bits per component with stochastic rounding, which is also unbiased.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

SCHEMA = "code binary, factor double, levels binary, low double, step double"


class Codes(NamedTuple):
    """One row per vector: packed sign bits, correction factor, packed 4-bit levels and scale."""

    code: np.ndarray
    factor: np.ndarray
    levels: np.ndarray
    low: np.ndarray
    step: np.ndarray

    @classmethod
    def from_arrow(cls, table: pa.Table) -> "Codes":
        def column_to_numpy(column: pa.ChunkedArray) -> np.ndarray:
            if pa.types.is_floating(column.type):
                return column.to_numpy()
            return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(
                len(column), -1
            )

        return cls(*(column_to_numpy(table[name]) for name in cls._fields))

    def to_arrow(self) -> dict[str, pa.Array]:
        return {
            name: pa.array(
                values if values.ndim == 1 else [row.tobytes() for row in values]
            )
            for name, values in self._asdict().items()
        }

    def estimates(self, queries: "Codes") -> np.ndarray:
        """Estimate the pairwise inner products between these vectors and `queries`."""
        signs = np.unpackbits(self.code, axis=1) * 2.0 - 1
        corrected = signs / (np.sqrt(signs.shape[1]) * self.factor[:, None])
        levels = np.hstack([queries.levels & 15, queries.levels >> 4])
        dequantized = queries.low[:, None] + queries.step[:, None] * levels
        return corrected.astype(np.float32) @ dequantized.T.astype(np.float32)

    def standard_errors(self, queries: "Codes", cosine: float) -> np.ndarray:
        """Return a per-vector bound on the standard error at the given true cosine similarity."""
        n_bits = 8 * self.code.shape[1]
        sign_variance = (1 - self.factor**2) * (1 - cosine**2) / (n_bits - 1)
        return np.sqrt(sign_variance + queries.step.max() ** 2 / 4) / self.factor


class Quantizer:
    """Random-rotation quantizer for a fixed dimension, deterministic across tasks given a seed."""

    def __init__(self, dimension: int, seed: int):
        rng = np.random.default_rng([seed, dimension])
        n_bits = -(-dimension // 64) * 64
        q, r = np.linalg.qr(rng.standard_normal((n_bits, dimension)))
        self._rotation = (q * np.sign(np.diag(r))).T
        self._dither = rng.random(n_bits)

    def encode(self, unit_vectors: np.ndarray) -> Codes:
        """Quantize unit vectors, padding them to a multiple of 64 components."""
        rotated = unit_vectors @ self._rotation
        low = rotated.min(axis=1)
        step = np.ptp(rotated, axis=1) / 15
        scaled = (rotated - low[:, None]) / step[:, None]
        low_nibbles, high_nibbles = np.hsplit(
            np.minimum(scaled + self._dither, 15).astype(np.uint8), 2
        )
        factor = np.abs(rotated).sum(axis=1) / np.sqrt(rotated.shape[1])
        return Codes(
            np.packbits(rotated > 0, axis=1),
            factor,
            low_nibbles | high_nibbles << 4,
            low,
            step,
        )
