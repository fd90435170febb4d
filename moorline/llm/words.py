"""Vectorised tokenisation and word hashing that avoid creating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACE = ord(" ")

# Byte translation tables. A word is a run of bytes that don't map to a space.
CASE_SENSITIVE_TABLE = bytes(
    SPACE if bytes([byte]).isspace() else byte for byte in range(256)
)
LOWER_CASE_TABLE = CASE_SENSITIVE_TABLE.lower()
LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else SPACE for byte in LOWER_CASE_TABLE
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], dtype=np.uint64)
_LONG_SPAN = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective 64-bit mix with full avalanche."""
    mixed = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def bounds_to_run_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def run_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each run of ``values``, returning zero for empty runs."""
    sums = np.zeros(len(bounds) - 1, values.dtype)
    non_empty = np.diff(bounds) > 0
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty])
    return sums


def run_hashes(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Combine each run of word hashes into one order-sensitive hash."""
    positions = np.arange(len(hashes)) - np.repeat(bounds[:-1], np.diff(bounds))
    return run_sums(
        mix64(hashes + positions.astype(np.uint64) * GOLDEN_RATIO_64), bounds
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width`` words starting at each word, by repeatedly doubling the window size."""
    windows = np.concatenate([hashes, np.zeros(width - 1, np.uint64)])
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        windows = mix64(windows[:-step] * GOLDEN_RATIO_64 + windows[step:])
        current_width += step
    return windows


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Much faster than ``np.unique`` on short arrays."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def text_bytes(texts: pa.Array, padding: str = "") -> tuple[bytes, np.ndarray]:
    """Pad each text on both sides and return the concatenated UTF-8 bytes and their offsets.

    Nulls are treated as empty strings.
    """
    pad = pa.scalar(padding, pa.large_string())
    empty = pa.scalar("", pa.large_string())
    filled = texts.cast(pa.large_string()).fill_null(empty)
    padded = pc.binary_join_element_wise(pad, filled, pad, empty)
    bounds = counts_to_bounds(pc.binary_length(padded).to_numpy())
    return padded.buffers()[2][: bounds[-1]].to_pybytes(), bounds


def span_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span of ``data``, reading eight bytes at a time."""
    uint64_view = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    lengths = ends - starts
    prefixes = uint64_view[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(prefixes + lengths.astype(np.uint64) * GOLDEN_RATIO_64)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_SPAN, 8):
        remaining = lengths[pending] - offset
        chunks = (
            uint64_view[starts[pending] + offset]
            & _PREFIX_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunks)
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes


@dataclass(frozen=True)
class Words:
    """A batch of tokenised texts, with words stored as byte spans of ``data``.

    Text ``i`` is ``data[text_bounds[i] + 1 : text_bounds[i + 1] - 1]``, and contains the words from
    ``bounds[i]`` up to ``bounds[i + 1]``. ``original`` is ``data`` before byte translation.
    """

    original: bytes
    data: bytes
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def find(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        """Tokenise the texts, splitting on bytes that ``translation_table`` maps to a space."""
        original, text_bounds = text_bytes(texts, " ")
        data = original.translate(translation_table)
        in_word = np.frombuffer(data, np.uint8) != SPACE
        edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        return cls(
            original,
            data,
            text_bounds,
            starts,
            ends,
            np.searchsorted(starts, text_bounds),
        )

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return span_hashes(self.data, self.starts, self.ends)
