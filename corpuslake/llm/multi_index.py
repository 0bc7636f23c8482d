"""Binary quantization of vectors and per-shard multi-index hashing (Norouzi et al., 2012).

Each code is split into ``m`` substrings, each with its own hash table. By the pigeonhole principle, two codes
within Hamming distance ``m * s + a`` differ by at most ``s`` bits in one of the first ``a + 1`` substrings,
or by fewer than ``s`` bits in one of the others. Probing those keys finds every code within that distance.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np

from corpuslake.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

_ROTATION_ITERATIONS = 20


@dataclass(frozen=True)
class BinaryCoder:
    """Encodes a vector as the signs of its dot products with the columns of ``rotation``."""

    rotation: np.ndarray
    substring_bits: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_substrings: int, substring_bits: int, seed: int = 0
    ) -> BinaryCoder:
        """Learn a rotation that minimizes quantization error using iterative quantization (Gong and Lazebnik, 2011).

        Codes with more bits than the vector dimension use multiple rotations, each with its own random initialization.
        """
        rng = np.random.default_rng(seed)
        n_dims = sample.shape[1]
        unit_vectors = sample / np.linalg.norm(sample, axis=1, keepdims=True)
        bits = n_substrings * substring_bits
        rotations = []
        for bit_offset in range(0, bits, n_dims):
            rotation = np.linalg.qr(
                rng.normal(size=(n_dims, min(n_dims, bits - bit_offset)))
            ).Q
            for _ in range(_ROTATION_ITERATIONS if len(sample) > n_dims else 0):
                u, _, vt = np.linalg.svd(
                    unit_vectors.T @ np.sign(unit_vectors @ rotation),
                    full_matrices=False,
                )
                rotation = u @ vt
            rotations.append(rotation)
        return cls(np.hstack(rotations), substring_bits)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of substrings packed into 16-bit integers."""
        signs = (vectors @ self.rotation > 0).reshape(
            len(vectors), -1, self.substring_bits
        )
        return signs @ (1 << np.arange(self.substring_bits)).astype(np.uint16)


@cache
def _bit_flip_masks(bits: int, count: int) -> np.ndarray:
    """Return all masks of width ``bits`` with exactly ``count`` bits set."""
    return np.flatnonzero(np.bitwise_count(np.arange(1 << bits)) == count)


def _to_uint64_words(codes: np.ndarray) -> np.ndarray:
    """Pack codes into 64-bit words, one column per code."""
    padded = np.zeros((len(codes), -(-codes.shape[1] // 4) * 4), np.uint16)
    padded[:, : codes.shape[1]] = codes
    return padded.view(np.uint64).T.copy()


class MultiIndex:
    """Index over one shard's codes, with a hash table per substring that maps each value to its matching rows."""

    def __init__(self, codes: np.ndarray, substring_bits: int) -> None:
        self.size, self.tables = codes.shape
        self.bits = self.tables * substring_bits
        self._substring_bits = substring_bits
        keys = (np.arange(self.tables) << substring_bits | codes).ravel()
        self._counts = np.bincount(
            keys, minlength=self.tables << substring_bits
        ).astype(np.int32)
        self._starts = lengths_to_offsets(self._counts).astype(np.int32)
        self._rows = np.argsort(codes.T, kind="stable").ravel().astype(np.int32)
        self._words = _to_uint64_words(codes)

    def probe(self, codes: np.ndarray, radius: int) -> Ragged:
        """Return the distinct candidate rows for each query code at ``radius``.

        Combined with the candidates from all smaller radii, these include every row within Hamming distance ``radius``.
        Each radius increment probes the next table, flipping one more bit than that table's previous probe.
        """
        n_flips, table = divmod(radius, self.tables)
        keys = table << self._substring_bits | codes[:, table, None] ^ _bit_flip_masks(
            self._substring_bits, n_flips
        )
        counts = self._counts.take(keys)
        candidates = self._rows.take(
            concat_ranges(self._starts.take(keys.ravel()), counts.ravel())
        )
        return Ragged(candidates, lengths_to_offsets(counts.sum(axis=1)))

    def distances(self, codes: np.ndarray, candidates: Ragged) -> np.ndarray:
        """Compute the Hamming distance from each query code to each of its candidate rows."""
        distances = np.zeros(len(candidates.values), np.int32)
        row_idx = candidates.values.astype(np.intp)
        for index_words, query_words in zip(self._words, _to_uint64_words(codes)):
            distances += np.bitwise_count(
                index_words.take(row_idx) ^ np.repeat(query_words, candidates.lengths)
            )
        return distances
