"""Shingle sets, their MinHash bands and their odd sketches (Mitzenmacher, Pagh and Pham, 2014).

An odd sketch flips one bit for each MinHash sample. In the XOR of two sketches the shared samples cancel, so its
population count measures only the samples that differ. Similar sets have few of those, so at high similarities a
64-byte sketch is nearly as precise as the full MinHash signature.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import TypeVar

import numpy as np

from duecast.llm import arrays
from duecast.llm.text import Texts

SKETCH_BITS = 512
SKETCH_WORDS = SKETCH_BITS // 64
PARITY_WORDS = 32

Counts = TypeVar("Counts")


@dataclass(frozen=True)
class Resemblance:
    """Similarity threshold and MinHash LSH settings for near-duplicate detection.

    Attributes:
        shingle_words: Words per shingle. A shorter text is one shingle, and a text without words has none.
        min_percent: The minimum Jaccard similarity, in percent, at which two shingle sets are near-duplicates.
        n_bands, band_rows: Two sets are a candidate pair if all samples in any band match. With the defaults, the
            false negative rate is 1 in 190,000 at exactly 80% similarity, and 1 in 170 million at 85%.
        screen_risk: The probability that the sketch filter rejects a pair at exactly ``min_percent``.
    """

    shingle_words: int = 5
    min_percent: int = 80
    n_bands: int = 40
    band_rows: int = 6
    screen_risk: float = 1e-6

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.n_bands, self.band_rows) < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError("Sizes must be positive, and the similarity a percentage")

    @property
    def n_samples(self) -> int:
        return self.n_bands * self.band_rows

    def allows(self, n_differing: Counts, total_size: Counts) -> Counts:
        """Return whether two sets meet the threshold, given their symmetric difference size and summed sizes."""
        return (100 + self.min_percent) * n_differing <= (
            100 - self.min_percent
        ) * total_size

    def shingle_sets(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct 64-bit shingle hashes of each ASCII-lowercased text, and the per-text offsets."""
        words = Texts(
            texts.data | texts.between("A", "Z").view(np.uint8) << 5, texts.bounds
        ).words()
        offsets = words.bounds
        n_words = np.diff(offsets)
        padding = np.where(n_words > 0, np.maximum(self.shingle_words - n_words, 0), 0)
        padded = np.insert(
            words.hashes(), np.repeat(offsets[1:], padding), arrays.GOLDEN_RATIO_64
        )
        shingles = arrays.mix64(arrays.ngram_hashes(padded, self.shingle_words))

        n_shingles = np.maximum(n_words + padding - self.shingle_words + 1, 0)
        shingles = shingles[
            arrays.concat_ranges(
                arrays.lengths_to_offsets(n_words + padding)[:-1], n_shingles
            )
        ]
        offsets = arrays.lengths_to_offsets(n_shingles)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            shingles[start:end].sort()
        distinct_indices = np.flatnonzero(
            arrays.changes(shingles, arrays.offsets_to_segment_ids(offsets))
        )
        return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)

    def samples(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return one MinHash signature per non-empty set, with each minimum hashed with its permutation's index."""
        seeds = arrays.mix64(np.arange(self.n_samples))
        values = shingles.astype(np.uint32)
        permuted = np.empty(len(shingles), np.uint32)
        minima = np.empty((self.n_samples, len(starts)), np.uint32)
        for row, multiplier in zip(minima, seeds.astype(np.uint32) | 1):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts, out=row
            )
        return arrays.mix64(minima.T + seeds)

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per set and band. Keys from different bands do not collide."""
        return (
            signatures.reshape(len(signatures), self.n_bands, self.band_rows)
            .sum(axis=2)
            .astype(np.int64)
        )

    def max_differing_bits(self) -> int:
        """Return the Hamming distance that a pair at ``min_percent`` exceeds with probability below ``screen_risk``."""
        set_bit_fraction = np.arange(SKETCH_BITS + 1) / SKETCH_BITS

        def flip_random_bit(pmf: np.ndarray) -> np.ndarray:
            return np.roll(pmf * (1 - set_bit_fraction), 1) + np.roll(
                pmf * set_bit_fraction, -1
            )

        pmf, match_probability = (set_bit_fraction == 0).astype(
            float
        ), self.min_percent / 100
        for _ in range(self.n_samples):
            pmf = match_probability * pmf + (1 - match_probability) * flip_random_bit(
                flip_random_bit(pmf)
            )
        return int(np.searchsorted(np.cumsum(pmf), 1 - self.screen_risk))

    def estimate(self, n_differing_bits: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity from the Hamming distance between two sketches."""
        untouched_fraction = np.maximum(
            1 - 2 * n_differing_bits / SKETCH_BITS, np.finfo(float).tiny
        )
        return np.maximum(
            1 + SKETCH_BITS / (4 * self.n_samples) * np.log(untouched_fraction), 0.0
        )


def compute_odd_sketches(signatures: np.ndarray) -> np.ndarray:
    """Return the parity bitmap of each MinHash signature, packed into 64-bit words."""
    bit_indices = (signatures % np.uint64(SKETCH_BITS)).astype(
        np.int64
    ) + SKETCH_BITS * np.arange(len(signatures))[:, None]
    parities = (
        np.bincount(bit_indices.ravel(), minlength=SKETCH_BITS * len(signatures)) & 1
    )
    return np.packbits(parities).view(np.uint64).reshape(len(signatures), SKETCH_WORDS)


def compute_set_odd_sketches(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the odd sketch of each full set. Hamming distance is a lower bound on the symmetric difference size."""
    bitmaps = np.zeros((len(offsets) - 1, PARITY_WORDS), np.uint64)
    word_indices, bit_indices = np.divmod(
        shingles % np.uint64(64 * PARITY_WORDS), np.uint64(64)
    )
    np.bitwise_xor.at(
        bitmaps,
        (arrays.offsets_to_segment_ids(offsets), word_indices.astype(np.int64)),
        np.uint64(1) << bit_indices,
    )
    return bitmaps


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the number of differing bits between sketches whose words lie along the last axis."""
    return np.bitwise_count(left ^ right).sum(axis=-1, dtype=np.int64)
