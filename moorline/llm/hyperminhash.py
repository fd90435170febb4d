"""HyperMinHash sketches of shingle sets (Yu and Weber, "MinHash in LogLog Space", 2017).

The top bits of a shingle's hash select one of 256 buckets. Each bucket stores its minimum hash as a
16-bit register: five bits count the leading zeros, and ten hold the mantissa after the leading one.
Empty buckets are filled from other buckets, as in Shrivastava's densification (2017), so that LSH
banding also works for short texts. The top bit flags a densified register.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from moorline.llm.frames import text_slices
from moorline.llm.words import (
    LOWER_CASE_TABLE,
    Words,
    mix64,
    sorted_unique,
    window_hashes,
)
from moorline.operators.batches import group_starts

BUCKETS = 256

# At Jaccard similarity 0.8, only three pairs in a million fail to match in at least one band.
BANDS, BAND_REGISTERS = 42, 6

_MANTISSA_BITS = 10
_LEVELS = 31
_DENSIFIED_FLAG = 1 << 15
_DEVIATIONS = 5


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct word shingle hashes of each text, after ASCII lowercasing.

    A text with fewer than ``shingle_size`` words is a single shingle. One without words has none.
    """
    sets = []
    for chunk in text_slices(texts):
        words = Words.find(texts[chunk], LOWER_CASE_TABLE)
        hashes = words.hashes()
        shingles = window_hashes(hashes, shingle_size)
        for start, end in zip(
            words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True
        ):
            if end - start >= shingle_size:
                sets.append(sorted_unique(shingles[start : end - shingle_size + 1]))
            else:
                text_hash = (
                    [xxhash.xxh3_64_intdigest(hashes[start:end])] if end > start else []
                )
                sets.append(np.array(text_hash, np.uint64))
    return sets


def _build_densification_order() -> np.ndarray:
    """Return the donor bucket to probe during densification, indexed by attempt and bucket."""
    sort_keys = mix64(np.arange(1, BUCKETS**2 + 1, dtype=np.uint64)).reshape(
        BUCKETS, BUCKETS
    )
    return sort_keys.argsort(axis=0).astype(np.uint8)


_DENSIFICATION_ORDER = _build_densification_order()


@dataclass(frozen=True)
class Sketches:
    """A batch of sketches, with one row of registers and the exact cardinality for each set."""

    registers: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, sets: Sequence[np.ndarray]) -> "Sketches":
        """Build sketches from sorted sets of 64-bit hashes. Empty sets get all-zero registers."""
        sizes = np.array([len(hashes) for hashes in sets], np.int64)
        min_hashes = [hashes[group_starts(hashes >> 56)] for hashes in sets]
        rows = np.repeat(np.arange(len(sets)), list(map(len, min_hashes)))
        min_hashes = np.concatenate(min_hashes)
        fraction, exponent = np.frexp(((min_hashes << 8 >> 11) | 1).astype(float))
        level = np.minimum(54 - exponent, _LEVELS)
        mantissa = ((2 * fraction - 1) * 2**_MANTISSA_BITS).astype(np.int32)
        sparse_registers = np.zeros((len(sets), BUCKETS), "<u2")
        sparse_registers[rows, min_hashes >> 56] = level << _MANTISSA_BITS | mantissa

        registers = sparse_registers.copy()
        rows, buckets = np.nonzero((sparse_registers == 0) & (sizes > 0)[:, None])
        for donors in _DENSIFICATION_ORDER:
            if not len(rows):
                break
            donor_values = sparse_registers[rows, donors[buckets]]
            registers[rows, buckets] = donor_values | _DENSIFIED_FLAG
            rows = rows[donor_values == 0]
            buckets = buckets[donor_values == 0]
        return cls(registers, sizes)

    def first_shared_band(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the first matching LSH band for each pair of rows, or -1 if none matches."""
        equal = (self.registers[left] == self.registers[right])[
            :, : BANDS * BAND_REGISTERS
        ]
        columns = [equal[:, offset::BAND_REGISTERS] for offset in range(BAND_REGISTERS)]
        band_matches = np.logical_and.reduce(columns)
        return np.where(band_matches.any(axis=1), band_matches.argmax(axis=1), -1)

    def similarity(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the estimated Jaccard similarity and occupied bucket count for each pair of rows.

        Different hashes can compress to the same register value, so the expected number of
        collisions is subtracted from the match count.
        """
        a, b = self.registers[left], self.registers[right]
        matches = np.count_nonzero((a == b) & (a < _DENSIFIED_FLAG), axis=1)
        occupied = np.count_nonzero((a & b) < _DENSIFIED_FLAG, axis=1)
        only_left, only_right = (
            self.sizes[rows] * (1 - matches / occupied) for rows in (left, right)
        )
        return (
            matches - expected_collisions(only_left, only_right)
        ) / occupied, occupied

    def may_reach(
        self, left: np.ndarray, right: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Check if each pair's estimate is at most five standard deviations below ``threshold``.

        The buckets sample the union without replacement, so small sets have lower variance.
        """
        estimate, occupied = self.similarity(left, right)
        max_union_size = (self.sizes[left] + self.sizes[right]) / (1 + threshold)
        unsampled_fraction = np.maximum(1 - occupied / max_union_size, 0)
        stddev = np.sqrt(threshold * (1 - threshold) * unsampled_fraction / occupied)
        return estimate >= threshold - _DEVIATIONS * stddev - 1 / occupied


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of these sizes.

    A bucket's minimum hash is roughly exponentially distributed. For each leading-zero count,
    the product of the two densities is integrated over intervals one mantissa step wide.
    """
    left_rate = left_sizes / BUCKETS
    right_rate = right_sizes / BUCKETS
    rate = np.maximum(left_rate + right_rate, 1e-300)
    edges = 2.0 ** -np.arange(_LEVELS + 1)
    masses = np.diff(np.exp(-rate[:, None] * edges), axis=1)
    return (
        BUCKETS
        * left_rate
        * right_rate
        / rate
        * (masses @ edges[1:])
        / 2**_MANTISSA_BITS
    )
