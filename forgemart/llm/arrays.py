"""Words and word sequences as NumPy arrays of 64-bit hashes, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\p{L}\p{N}\p{M}]+"


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, followed by where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each start and length, end to end."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal values begins."""
    changes = np.ones(len(values), bool)
    changes[1:] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into stretches whose ``sizes`` add up to ``limit`` plus one item at most."""
    cuts = run_starts(offsets(sizes)[:-1] // limit)
    return (slice(start, end) for start, end in pairwise([*cuts.tolist(), len(sizes)]))


def chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Batches cut to about ``limit`` bytes of one column, to bound the arrays made from them."""
    for batch in batches:
        for rows in slice_by_size(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), limit
        ):
            yield batch[rows]


class WordBatch:
    """The words of several texts, end to end. Text ``i`` has words ``bounds[i]:bounds[i + 1]``.

    Words stand between ASCII white space. With ``folded``, they are the runs of letters and digits
    instead, in lower case.
    """

    def __init__(self, texts: pa.Array, folded: bool = False):
        if folded:
            texts = pc.replace_substring_regex(
                pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " "
            )
        encoded = texts.cast(pa.large_binary()).to_pylist()
        # The padding lets eight bytes be read at any position of a word.
        self._bytes = np.frombuffer(b" ".join([b"", *encoded, b" " * 8]), np.uint8)
        inside = _is_alphanumeric(self._bytes) if folded else ~_is_space(self._bytes)
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self._starts = edges[::2]
        self._lengths = edges[1::2] - edges[::2]
        self.bounds = np.searchsorted(
            self._starts, offsets([len(text) + 1 for text in encoded])
        )
        self.counts = np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A hash of each word, taken eight bytes at a time."""
        octets = np.ndarray(len(self._bytes) - 7, "<u8", self._bytes, strides=(1,))

        def piece(starts: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
            value = octets[starts] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
            return mix64(value + bytes_left.astype(np.uint64) * GOLDEN_GAMMA)

        hashes = piece(self._starts, self._lengths)
        long = np.flatnonzero(self._lengths > 8)
        further = (self._lengths[long] - 1) // 8
        word = np.repeat(long, further)
        skipped = 8 * concat_ranges(np.ones_like(further), further)
        np.add.at(
            hashes,
            word,
            piece(self._starts[word] + skipped, self._lengths[word] - skipped),
        )
        return hashes

    def span_hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """A hash of each run of words, in constant time whatever its length."""
        sums, inverse_powers = self._polynomial
        return mix64((sums[starts + lengths] - sums[starts]) * inverse_powers[starts])

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        count = len(self.hashes)
        sums = np.zeros(count + 1, np.uint64)
        np.cumsum(self.hashes * np.cumprod(np.full(count, GOLDEN_GAMMA)), out=sums[1:])
        return sums, np.cumprod(np.full(count, _GOLDEN_GAMMA_INVERSE))


def _is_space(codes: np.ndarray) -> np.ndarray:
    return (codes == ord(" ")) | _between(codes, "\t", "\r")


def _is_alphanumeric(codes: np.ndarray) -> np.ndarray:
    return _between(codes, "a", "z") | _between(codes, "0", "9") | (codes > 0x7F)


def _between(codes: np.ndarray, first: str, last: str) -> np.ndarray:
    return (codes >= ord(first)) & (codes <= ord(last))
