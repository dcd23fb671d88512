"""The words of texts as arrays of hashes, for use inside tasks.

A word is a run of letters, digits and combining marks, in lower case. Each Chinese or Japanese
character is a word of its own. Punctuation and white space only separate words.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CHUNK_BYTES = 2**20
_IDEOGRAPH_OR_SYMBOL = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\x00-\x7f\p{L}\p{N}\p{M}]"
)
_IS_WORD_BYTE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


@dataclass(frozen=True)
class Words:
    """All words of several texts in a row. Those of text `i` are `bounds[i]:bounds[i + 1]`."""

    hashes: np.ndarray
    bounds: np.ndarray
    content: bytes
    starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Splits `texts`. `starts` says where each word begins in the normalised `content`."""
        lower = pc.utf8_lower(texts.fill_null(""))
        spaced = pc.replace_substring_regex(lower, _IDEOGRAPH_OR_SYMBOL, r" \1 ")
        encoded = spaced.cast(pa.large_binary()).to_pylist()
        content = b" ".join([b"", *encoded, bytes(8)])
        inside = np.frombuffer(content.translate(_IS_WORD_BYTE), bool)
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        starts, ends = edges[::2].copy(), edges[1::2]
        bounds = np.searchsorted(
            starts, np.cumsum([0, *(len(text) + 1 for text in encoded)])
        )
        return cls(_hash_spans(content, starts, ends), bounds, content, starts)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """The number of the text that holds each of these words."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def grams(self, mask: str) -> np.ndarray:
        """For each position, a hash of the words under the ones of `mask`, across text bounds."""
        count = max(0, len(self.hashes) - len(mask) + 1)
        grams = np.full(count, int(mask, 2), np.uint64)
        for shift in (shift for shift, bit in enumerate(mask) if bit == "1"):
            grams *= _GOLDEN
            grams += self.hashes[shift : shift + count].view(np.uint64)
        return grams.view(np.int64)

    def within_text(self, positions: np.ndarray, span: int) -> np.ndarray:
        """Those `positions` from which `span` words lie in one text."""
        return positions[positions + span <= self.bounds[self.text_of(positions) + 1]]


def iter_chunk_slices(texts: pa.Array, size: int = _CHUNK_BYTES) -> Iterator[slice]:
    """Consecutive stretches of whole texts, of about `size` bytes, which bound a task's memory."""
    filled = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(filled // size)) + 1
    yield from (slice(*ends) for ends in pairwise([0, *cuts.tolist(), len(texts)]))
    # Arrow would otherwise hold on to the freed memory for the life of the worker.
    pa.default_memory_pool().release_unused()


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """`batches` cut into the `chunks` of one of their columns."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in iter_chunk_slices(batch[column], size)
    )


def _hash_spans(content: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Scrambles each eight bytes of a word together with their place in it, and adds them up."""
    limbs = (ends - starts + 7) >> 3
    first = np.cumsum(limbs) - limbs
    word = np.repeat(np.arange(len(starts)), limbs)
    place = np.arange(len(word)) - first[word]
    at = starts[word] + 8 * place
    values = np.ndarray(len(content) - 7, "<u8", content, strides=1)[at]
    values &= _LOW_BYTES[np.minimum(ends[word] - at, 8)]
    values += (place + 1).view(np.uint64) * _GOLDEN
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return np.add.reduceat(values ^ (values >> 31), first).view(np.int64)
